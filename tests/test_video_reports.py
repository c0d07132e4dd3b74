"""Reports per video, on small tables made up for the tests and on the landed tables."""

from collections import defaultdict
from datetime import datetime
from fractions import Fraction

from commentpulse.operators import reports
from commentpulse.plans import ingest, scoring


def test_hours_that_turn_negative(spark):
    at = lambda hour, minute=0: datetime(2026, 3, 1, hour, minute)
    rows = [("comment", "v", at(1), 10.0), ("comment", "v", at(3), -5.01), ("chat", "c", at(3, 59), -4.99), ("chat", "c", at(4), -80.0),
            ("comment", "v", at(5), -4.99), ("comment", "v", at(6), -5.0), ("comment", None, at(1), -50.0), ("chat", "lost", at(1), -50.0),
            ("comment", "c", at(1), -9.0)]
    results = spark.createDataFrame(rows, "kind string, source_id string, event_time timestamp, compound double")
    chats = spark.createDataFrame([("v", "c"), ("v", "c"), ("w", "c")], "video_id string, live_chat_id string")
    got = {(r.video_id, r.hour.hour): (r.messages, round(r.mean_compound, 6), r.turned_negative)
           for r in reports.sentiment_trend_by_video(results, chats).collect()}
    assert got == {("v", 1): (1, 10.0, False), ("v", 3): (2, -5.0, True), ("v", 4): (1, -80.0, False), ("v", 5): (1, -4.99, False),
                   ("v", 6): (1, -5.0, True), ("w", 3): (1, -4.99, False), ("w", 4): (1, -80.0, True), ("c", 1): (1, -9.0, False)}


def test_trend_covers_every_message_of_a_video(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    chats = defaultdict(set)
    for r in ingest.active_chats(spark, tables).collect():
        chats[r.live_chat_id].add(r.video_id)
    want = defaultdict(list)
    for r in scoring.scored_messages(spark, tables).collect():
        for video in {r.source_id} - {None} if r.kind == "comment" else chats.get(r.source_id, ()):
            want[video, r.event_time.replace(minute=0, second=0, microsecond=0)].append(Fraction(round(r.compound * 100), 100))
    got = {(r.video_id, r.hour): (r.messages, round(r.mean_compound, 6)) for r in scoring.sentiment_trend_by_video(spark, tables).collect()}
    assert got == {k: (len(v), round(float(sum(v) / len(v)), 6)) for k, v in want.items()}


def test_duplicate_comment_text(spark):
    rows = [("comment", "v", "1", "Buy  NOW\n"), ("comment", "v", "1", "buy now"), ("comment", "v", "2", "\tbuy\x0bnow"), ("comment", "w", "3", "BUY NOW"),
            ("comment", "w", "4", "buy now!"), ("chat", "w", "5", "buy now!"), ("comment", "w", None, "buy now!"), ("comment", None, "6", "buy now!"),
            ("comment", "w", "7", " "), ("comment", "w", "8", ""), ("comment", "w", "9", "\n"), ("comment", "w", "4", "Buy now"), ("comment", "w", "5", None)]
    texts = spark.createDataFrame(rows, "kind string, source_id string, item_id string, text string")
    got = sorted(map(tuple, reports.duplicate_comment_text(texts).collect()))
    assert got == [("buy now", "v", 2, 4, 2), ("buy now", "w", 2, 4, 2)]
    assert reports.duplicate_comment_text(texts, min_threads=5).count() == 0
