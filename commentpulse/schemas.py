"""Declared schemas of every input and output table.

Nothing is inferred: readers pass these schemas, so a drifting file fails
loudly instead of silently changing column types.
"""

from pyspark.sql.types import (ArrayType, BinaryType, BooleanType, DoubleType,
                               IntegerType, LongType, MapType, StringType,
                               StructField, StructType, TimestampType)


def _s(*fields):
    return StructType([StructField(n, t, True) for n, t in fields])


RAW_MESSAGES = _s(("seq", LongType()), ("event_time", TimestampType()), ("value", BinaryType()))

# The payload of a topic message: the union of the video, comment and chat
# shapes.  Shapes are told apart by which keys are present.
PAYLOAD = _s(("video_id", StringType()), ("comment_id", StringType()),
             ("live_chat_id", StringType()), ("message_id", StringType()),
             ("title", StringType()), ("description", StringType()),
             ("text", StringType()))

# The payload of producers that send nothing but a text.
PLAIN_MESSAGE = _s(("message", StringType()))

SEARCH_ITEM = _s(("id", _s(("kind", StringType()), ("videoId", StringType()))),
                 ("snippet", _s(("title", StringType()), ("description", StringType()),
                                ("publishedAt", StringType()))))
SEARCH_PAGES = _s(("poll_id", LongType()), ("query", StringType()),
                  ("fetched_at", TimestampType()), ("items", ArrayType(SEARCH_ITEM)))

DETAIL_ITEM = _s(("id", StringType()),
                 ("liveStreamingDetails", _s(("activeLiveChatId", StringType()),
                                             ("actualStartTime", StringType()),
                                             ("concurrentViewers", LongType()))))
VIDEO_DETAILS = _s(("poll_id", LongType()), ("video_id", StringType()),
                   ("fetched_at", TimestampType()), ("items", ArrayType(DETAIL_ITEM)))

COMMENT_ITEM = _s(("id", StringType()),
                  ("snippet", _s(("videoId", StringType()),
                                 ("topLevelComment", _s(("id", StringType()),
                                                        ("snippet", _s(("textDisplay", StringType()),
                                                                       ("likeCount", LongType()),
                                                                       ("publishedAt", StringType()))))),
                                 ("totalReplyCount", LongType()))))
COMMENT_PAGES = _s(("poll_id", LongType()), ("video_id", StringType()),
                   ("fetched_at", TimestampType()), ("items", ArrayType(COMMENT_ITEM)))

CHAT_ITEM = _s(("id", StringType()),
               ("snippet", _s(("type", StringType()), ("liveChatId", StringType()),
                              ("publishedAt", StringType()), ("hasDisplayContent", BooleanType()),
                              ("textMessageDetails", _s(("messageText", StringType()))))))
CHAT_PAGES = _s(("poll_id", LongType()), ("live_chat_id", StringType()),
                ("fetched_at", TimestampType()), ("items", ArrayType(CHAT_ITEM)))

LABELLED_TEXTS = _s(("review_id", LongType()), ("text", StringType()),
                    ("label", DoubleType()), ("rated_at", TimestampType()))
LABELLED_TOKENS = _s(("row_id", LongType()), ("cleaned_data", ArrayType(StringType())),
                     ("sentiment", StringType()))
STORED_RESULTS = _s(("doc_id", StringType()), ("seq", LongType()), ("text", StringType()),
                    ("negative_percentage", DoubleType()), ("neutral_percentage", DoubleType()),
                    ("positive_percentage", DoubleType()), ("compound", DoubleType()),
                    ("sentiment", StringType()), ("stored_at", TimestampType()))
LEXICON = _s(("token", StringType()), ("valence", DoubleType()))
MODIFIERS = _s(("token", StringType()), ("role", StringType()), ("weight", DoubleType()))

TABLES = {
    "raw_messages": RAW_MESSAGES,
    "search_pages": SEARCH_PAGES,
    "video_details": VIDEO_DETAILS,
    "comment_pages": COMMENT_PAGES,
    "chat_pages": CHAT_PAGES,
    "labelled_texts": LABELLED_TEXTS,
    "labelled_tokens": LABELLED_TOKENS,
    "stored_results": STORED_RESULTS,
    "lexicon": LEXICON,
    "modifiers": MODIFIERS,
}

# The scored result a writer stores for every text message.
SENTIMENT_RESULT = _s(("seq", LongType()), ("kind", StringType()), ("source_id", StringType()),
                      ("item_id", StringType()), ("text", StringType()),
                      ("negative_percentage", DoubleType()), ("neutral_percentage", DoubleType()),
                      ("positive_percentage", DoubleType()), ("compound", DoubleType()),
                      ("sentiment", StringType()))
REJECTS = _s(("seq", LongType()), ("raw", StringType()), ("reason", StringType()))
PARAMS = MapType(StringType(), StringType())
INT = IntegerType()
