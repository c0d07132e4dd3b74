"""Streaming jobs against batch jobs over the same rows, with restarts and late files."""

import threading
import time

import pytest
from pyspark.sql import functions as F

from commentpulse.operators import models as mdl
from commentpulse.operators.ingest import video_chat
from commentpulse.sources.messages import decode_messages, text_messages
from commentpulse.sources.store import read_batches
from commentpulse.sources.tables import read_table
from commentpulse.streaming.jobs import read_topic, start_query
from commentpulse.streaming.live_chats import follow_live_chats, followed_chats
from commentpulse.streaming.model_versions import publish_model, version_path, versioned_model_scoring

NOW = {"availableNow": True}


def test_live_chats_are_followed_across_restarts(spark, data_dir, tmp_path):
    details, chat_pages = (read_table(spark, f"{data_dir}/odd", t) for t in ("video_details", "chat_pages"))
    # Made up for the test: a video that moves to another's chat, and back in a page that lands late.
    chats = [r[0] for r in details.selectExpr("get(items, 0).liveStreamingDetails.activeLiveChatId c").where("c <> ''").distinct().orderBy("c").collect()]
    def lookup(poll, chat, day):
        return details.where(F.get("items", 0)["liveStreamingDetails"]["activeLiveChatId"] == chat).limit(1).withColumns(
            {"video_id": F.lit("mover"), "poll_id": F.lit(poll).cast("bigint"), "fetched_at": F.lit(f"2027-01-0{day}").cast("timestamp")})
    details = details.union(lookup(1, chats[0], 1)).union(lookup(4, chats[1], 3)).union(lookup(5, chats[0], 2)).persist()
    root, landed = str(tmp_path / "tables"), {"details": details, "chats": chat_pages}
    for rest in (1, 0, 1):  # chat pages run ahead of their lookups, and one lot lands twice
        for name, pages in landed.items():
            late = rest if name == "chats" else 1 - rest
            pages.where(F.col("poll_id") % 2 == late).write.mode("append").parquet(str(tmp_path / name))
        follow_live_chats(spark, str(tmp_path / "details"), str(tmp_path / "chats"), root, str(tmp_path / "checkpoint"), trigger=NOW).awaitTermination()
    got, want = followed_chats(spark, root).collect(), video_chat(details, chat_pages).collect()
    assert len(got) == len(want) > 50 and set(got) == set(want)
    assert {r.live_chat_id for r in got if r.video_id == "mover"} <= {chats[1]}


def test_a_running_stream_takes_up_a_new_model(spark, data_dir, tmp_path):
    training, _ = mdl.split_reviews(read_table(spark, f"{data_dir}/sf0.001", "labelled_texts"))
    models, topic, checkpoint = (str(tmp_path / x) for x in ("models", "topic", "checkpoint"))
    raw = read_table(spark, f"{data_dir}/sf0.001", "raw_messages").where("seq < 300")
    for version, rows in ((1, training.where("review_id % 2 = 0")), (2, training)):
        mdl.fit_and_save(mdl.hashed_lr_pipeline(), rows, version_path(models, version))
    raw.limit(0).write.parquet(topic)
    start = lambda trigger: versioned_model_scoring(read_topic(spark, topic), models, str(tmp_path / "out"), checkpoint, trigger=trigger)
    query = start({"processingTime": "1 second"})
    for version, rows in ((1, raw.where("seq < 100")), (2, raw.where("seq between 100 and 199"))):
        publish_model(spark, models, version)
        rows.write.mode("append").parquet(topic)
        query.processAllAvailable()
    query.stop()
    publish_model(spark, models, 1)
    raw.where("seq >= 200").write.mode("append").parquet(topic)
    start(NOW).awaitTermination()
    got = {r.seq: r for r in read_batches(spark, str(tmp_path / "out")).collect()}
    texts = text_messages(decode_messages(raw)).select("seq", "text")
    assert {s: r.model_version for s, r in got.items()} == {r.seq: 2 if 100 <= r.seq < 200 else 1 for r in texts.collect()}
    for version in (1, 2):
        for r in mdl.class_probabilities(mdl.load_model(version_path(models, version)), texts, ["seq", "text"]).collect():
            if got[r.seq].model_version == version:
                assert got[r.seq].positive_probability == pytest.approx(r.positive_probability, abs=1e-12)
                assert (got[r.seq].message, got[r.seq].sentiment) == (r.text, r.sentiment)


def test_a_repeated_batch_keeps_its_model(spark, tmp_path):
    from commentpulse.streaming.model_versions import _version_of_batch
    publish_model(spark, str(tmp_path / "m"), 1)
    assert _version_of_batch(spark, str(tmp_path / "m"), str(tmp_path / "b0")) == 1
    publish_model(spark, str(tmp_path / "m"), 2)
    assert _version_of_batch(spark, str(tmp_path / "m"), str(tmp_path / "b0")) == 1
    assert _version_of_batch(spark, str(tmp_path / "m"), str(tmp_path / "b1")) == 2


def _land_topic(spark, path):
    """One file with one row group; its payloads are made up for the test."""
    rows = spark.range(1000).select(F.col("id").alias("seq"), F.current_timestamp().alias("event_time"), F.lit(b"{}").alias("value"))
    rows.coalesce(1).write.parquet(path)


def test_a_micro_batch_of_one_file_goes_to_all_tasks(spark, tmp_path):
    _land_topic(spark, str(tmp_path / "topic"))
    seen = []
    start_query(read_topic(spark, str(tmp_path / "topic")), "spread", str(tmp_path / "checkpoint"),
                lambda df, _: seen.extend(r[1] for r in df.groupBy(F.spark_partition_id()).count().collect()), NOW).awaitTermination()
    assert sum(seen) == 1000 and max(seen) < 400


def test_a_stopped_query_does_not_repeat_its_batch(spark, tmp_path):
    _land_topic(spark, str(tmp_path / "topic"))
    begun, calls = threading.Event(), []

    def cut_off(df, batch_id):
        calls.append(batch_id)
        begun.set()
        while query.isActive:
            time.sleep(0.1)
        raise RuntimeError("cut off by the stop")

    query = start_query(read_topic(spark, str(tmp_path / "topic")), "stopped", str(tmp_path / "checkpoint"), cut_off, {"processingTime": "1 second"})
    assert begun.wait(60)
    query.stop()
    time.sleep(2)  # a repeated attempt would begin after one second
    assert calls == [0]
