"""Decode the raw message topic into typed, validated messages.

One topic carries three payload shapes (video, comment, chat) with no type tag,
plus dirty rows.  Every raw row is decoded into exactly one row with a
``status``:

* ``malformed`` -- null or empty bytes, or not exactly one JSON object (syntax
  errors, single quotes, arrays, scalars, anything but white space after the
  object);
* ``skipped``   -- a JSON object without a ``text`` key (videos, other shapes);
* ``bad_text``  -- ``text`` is JSON null or not a string;
* ``ok``        -- everything else, empty text included.

Decoding is JVM-side: the payload is parsed once into a VARIANT and fields are
taken from it by the declared payload schema, so no schema is inferred and
JSON types are checked exactly (a number is never coerced into text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import StringType, StructField, StructType

from commentpulse import schemas

# Appended after the payload inside a JSON array.  The parser stops after the
# first complete value, so trailing garbage after the object shows up as a
# missing or misplaced sentinel.
_SENTINEL = "\u0001end-of-payload"
_SENTINEL_JSON = "\\u0001end-of-payload"


def payload_string(value: Column) -> Column:
    """The payload bytes as UTF-8 text, invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


def parse_payloads(df: DataFrame, payload_schema: StructType, value_col: str = "value") -> DataFrame:
    """Add one column per field of any payload schema, and what the parser saw.

    ``df`` keeps its other columns.  Fields absent from the object, or holding a
    JSON value of another type, are null.  ``__payload`` is the payload as text,
    ``__valid`` tells whether it is one JSON object, and ``__type_x`` is the JSON
    type of field x, null if it is absent.  Repeated keys keep their last value (the
    session setting ``spark.sql.variant.allowDuplicateKeys`` must be on; see
    ``commentpulse.session``).
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    base = df.columns
    # The parse sits behind a one-element generator: filters on the decoded
    # fields cannot be pushed below a generator, so each payload is parsed
    # exactly once however the result is filtered later.  So does the choice of
    # the object, which all fields are taken from.
    parsed = F.try_parse_json(F.concat(F.lit("["), payload_string(F.col(value_col)),
                                       F.lit(',"' + _SENTINEL_JSON + '"]')))
    staged = df.select(*base, payload_string(F.col(value_col)).alias("__payload"),
                       F.explode(F.array(parsed)).alias("__wrapped"))
    w = F.col("__wrapped")
    # A JSON value is an object exactly if it begins with a brace.
    valid = (w.isNotNull()
             & F.startswith(F.ltrim(F.col("__payload"), F.lit(" \t\n\r")), F.lit("{"))
             & (F.try_variant_get(w, "$[1]", "string") == F.lit(_SENTINEL))
             & F.variant_get(w, "$[2]", "variant").isNull())
    staged = staged.select(*base, "__payload", F.explode(F.array(
        F.when(valid, F.variant_get(w, "$[0]", "variant")))).alias("__object"))
    obj = F.col("__object")
    staged = staged.select(*base, "__payload", "__object", obj.isNotNull().alias("__valid"), *[
        F.schema_of_variant(F.variant_get(obj, f"$.{f.name}", "variant")).alias(f"__type_{f.name}") for f in payload_schema.fields])

    def typed_field(f: StructField) -> Column:
        seen = F.col(f"__type_{f.name}")
        fits = seen == "STRING" if isinstance(f.dataType, StringType) else seen != "STRING"
        return F.when(fits, F.try_variant_get(obj, f"$.{f.name}", f.dataType.simpleString()))

    return staged.withColumns({f.name: typed_field(f) for f in payload_schema.fields}).drop("__object")


def declared_messages(raw: DataFrame, payload_schema: StructType = schemas.PLAIN_MESSAGE) -> DataFrame:
    """Every topic row with its payload as text and the fields of the caller's schema."""
    return parse_payloads(raw, payload_schema).select(
        "seq", F.col("__payload").alias("raw"), *[f.name for f in payload_schema.fields])


def decode_payloads(df: DataFrame, value_col: str = "value", keep_payload: bool = False) -> DataFrame:
    """Add ``status``, ``kind`` and one string column per field of the topic's payloads."""
    parsed = parse_payloads(df, schemas.PAYLOAD, value_col)

    def present(name: str):
        return F.col(f"__type_{name}").isNotNull()

    status = (F.when(~F.col("__valid"), "malformed")
              .when(~present("text"), "skipped")
              .when(F.col("__type_text") != "STRING", "bad_text")
              .otherwise("ok"))
    kind = (F.when(present("live_chat_id"), "chat")
            .when(present("comment_id"), "comment")
            .when(present("video_id"), "video"))
    out = parsed.withColumns({"status": status, "kind": kind})
    out = out.drop("__valid", *[f"__type_{f.name}" for f in schemas.PAYLOAD.fields])
    if keep_payload:
        return out.withColumnRenamed("__payload", "payload")
    return out.drop("__payload")


MESSAGE_COLUMNS = ["seq", "event_time", "status", "kind", "video_id", "comment_id",
                   "live_chat_id", "message_id", "title", "description", "text"]


def decode_messages(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """One decoded row per raw row; replays stay separate rows."""
    cols = MESSAGE_COLUMNS + (["payload"] if keep_payload else [])
    return decode_payloads(raw, keep_payload=keep_payload).select(*cols)


def reject_messages(decoded_with_payload: DataFrame) -> DataFrame:
    """Rows that cannot be scored, with the raw payload and the reason.

    Takes ``decode_messages(raw, keep_payload=True)``.
    """
    return (decoded_with_payload
            .where(F.col("status").isin("malformed", "bad_text"))
            .select("seq", F.col("payload").alias("raw"), F.col("status").alias("reason")))


def text_messages(decoded: DataFrame) -> DataFrame:
    """Comments and chat messages carrying a text to score (status ``ok``).

    ``source_id`` is the live chat for chat messages and the video otherwise;
    ``item_id`` is the message or comment id.  Texts are unchanged.
    """
    is_chat = F.col("kind") == "chat"
    return (decoded.where(F.col("status") == "ok")
            .select("seq", "event_time", "kind",
                    F.when(is_chat, F.col("live_chat_id")).otherwise(F.col("video_id")).alias("source_id"),
                    F.when(is_chat, F.col("message_id")).otherwise(F.col("comment_id")).alias("item_id"),
                    "text"))


def chat_only_messages(decoded: DataFrame) -> DataFrame:
    """Live chat messages only: status ``ok`` with a chat id."""
    return (decoded.where((F.col("status") == "ok") & F.col("live_chat_id").isNotNull())
            .select("seq", "event_time", "live_chat_id", "message_id", "text"))
