"""Jobs that follow texts, audiences and scores over time, against plain-Python versions."""

import datetime as dt
import random
from collections import Counter
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from commentpulse.functions.times import from_utc_text, hour_start, utc_text
from commentpulse.operators import reports
from commentpulse.operators.audience import audience_mood, chat_lookups
from commentpulse.operators.lexicon import WordRules
from commentpulse.plans.ingest import merge_history
from commentpulse.plans.rescoring import rescore, with_changes
from commentpulse.sources import pages
from commentpulse.sources.tables import read_table
from commentpulse.streaming.jobs import read_committed_json
from tests.brute_force import label, score_one

START = dt.datetime(2026, 3, 1)


def versions_of(threads):
    rows = sorted((r for r in threads if r.comment_id is not None), key=lambda r: (r.comment_id, r.fetched_at, r.poll_id, r.pos))
    for comment, seen in groupby(rows, key=lambda r: r.comment_id):
        runs = [list(run) for _, run in groupby(seen, key=lambda r: (r.text,))]
        for i, run in enumerate(runs):
            until = runs[i + 1][0].fetched_at if i + 1 < len(runs) else None
            yield comment, i + 1, run[0].video_id, run[0].text, run[0].fetched_at, until, len(run)


def test_comment_history_in_any_lots(spark, data_dir, tmp_path):
    threads = pages.comment_threads(read_table(spark, f"{data_dir}/odd", "comment_pages"))
    rng = random.Random(1)  # made up for the test: a comment edited back and forth, also within one page
    edited = [(1_000_000 + i, pos, "v", START + dt.timedelta(hours=7 * (i // 2)), "edited", rng.choice(["a", "a ", None])) for i in range(60) for pos in (1, 2)]
    threads = threads.unionByName(spark.createDataFrame(edited, threads.schema)).persist()
    want = set(versions_of(threads.collect()))
    assert sum(v[0] == "edited" for v in want) > 20
    lot = lambda rest: threads.where(F.col("poll_id") % 3 == rest)
    for name, lots in {"whole": [threads], "lots": [lot(1), lot(0), lot(1).union(lot(2))]}.items():
        for part in lots:
            got = merge_history(part, str(tmp_path / name)).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want


def test_audience_mood(spark, data_dir):
    details = read_table(spark, f"{data_dir}/odd", "video_details")
    lookups = chat_lookups(details)
    rng, rows = random.Random(2), lookups.collect()
    chats = sorted({r.live_chat_id for r in rows})
    times = [r.fetched_at for r in rows]
    messages = [(rng.choice([*chats[:4], "nobody's"]), rng.choice(times) + dt.timedelta(seconds=rng.choice([-1, 0, 0, 1, 600, 90_000])), float(rng.randint(-9, 9)))
                for _ in range(1500)]
    # Made up for the test: a second video with the first chat, and lookups at one time.
    twin = details.where(F.get("items", 0)["liveStreamingDetails"]["activeLiveChatId"] == chats[0]).withColumns({"video_id": F.lit("twin"), "poll_id": F.col("poll_id") + 10**6})
    lookups = chat_lookups(details.union(twin).union(twin.withColumn("poll_id", F.col("poll_id") + 10**6)))
    got = audience_mood(lookups, spark.createDataFrame(messages, "source_id string, event_time timestamp, compound double")).collect()
    rows = sorted(lookups.collect(), key=lambda r: (r.video_id, r.live_chat_id, r.fetched_at, r.poll_id))
    assert len(got) == len(rows)
    found = {r.poll_id: r for r in got}
    for _, own in groupby(rows, key=lambda r: (r.video_id, r.live_chat_id)):
        own = list(own)
        for r, after in zip(own, [*own[1:], None]):
            mine = [c for chat, t, c in messages if chat == r.live_chat_id and t >= r.fetched_at and (after is None or t < after.fetched_at)]
            change = None if after is None or None in (after.viewers, r.viewers) else after.viewers - r.viewers
            x = found[r.poll_id]
            assert (x.viewers, x.viewers_change, x.messages) == (r.viewers, change, len(mine))
            assert x.mean_compound == (pytest.approx(sum(mine) / len(mine)) if mine else None)


def test_messages_beside_an_audience_are_scored_once(spark, data_dir):
    lookups, scored = chat_lookups(read_table(spark, f"{data_dir}/odd", "video_details")), spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            scored.add(b.num_rows)
            yield b

    chat = lookups.first()
    messages = spark.range(0, 100, 1, 2).select(F.lit(chat.live_chat_id).alias("source_id"), F.lit(chat.fetched_at).alias("event_time"), F.lit(1.0).alias("compound"))
    assert audience_mood(lookups, messages.mapInArrow(count, messages.schema)).agg(F.sum("messages")).first()[0] >= 100
    assert scored.value == 100


def test_only_documents_with_changed_words_are_rescored(spark, data_dir, tmp_path):
    docs = read_table(spark, f"{data_dir}/odd", "stored_results").limit(300).persist()
    words, modifiers = read_table(spark, f"{data_dir}/odd", "lexicon"), read_table(spark, f"{data_dir}/odd", "modifiers")

    def plain(rows, lexicon):
        values, roles = {r.token: r.valence for r in lexicon.collect()}, {r.token: (r.role, r.weight) for r in modifiers.collect()}
        for r in rows:
            new = (r.negative_percentage, r.neutral_percentage, r.positive_percentage, r.compound, r.sentiment)
            if r.text is not None:
                neg, neu, pos, compound = score_one(r.text, values, roles)[1]
                new = (neg * 100, neu * 100, pos * 100, compound * 100, label(compound))
            yield r.doc_id, r.seq, r.text, *new, r.stored_at, r.sentiment, r.text is not None and new[-1] != r.sentiment

    first = rescore(str(tmp_path), docs, words, modifiers)
    scored = with_changes(first).collect()
    assert sorted(map(tuple, scored)) == sorted(plain(docs.collect(), words)) and any(r.changed for r in scored)
    common = [w for w, _ in Counter(w for r in scored for w in set((r.text or "").lower().split())).most_common(40)]
    changed = words.where(~F.col("token").isin(common[:20])).union(spark.createDataFrame([("zebra!", 1.0)] + [(w, 3.5) for w in common[:3]], words.schema))
    second = rescore(str(tmp_path), docs, changed, modifiers)
    got = with_changes(second).collect()
    assert sorted(map(tuple, got)) == sorted(plain(scored, changed)) and any(r.changed for r in got)
    assert 0 < second.read("changes", "doc_id string").count() < 300
    folders = dict(second.folders)
    assert rescore(str(tmp_path), docs, changed, modifiers).folders == folders


def test_hours_of_saved_predictions(spark, tmp_path):
    lines = [(i, START + dt.timedelta(minutes=17 * i), float(i % 3 != 0)) for i in range(50)]
    made = spark.createDataFrame(lines, "seq int, time timestamp, prediction double").select("seq", utc_text(F.col("time")).alias("created_at"), "prediction")
    schema, out = "seq int, created_at string, prediction double", str(tmp_path / "out")
    made.write.parquet(str(tmp_path / "in"))
    stream = spark.readStream.schema(schema).parquet(str(tmp_path / "in")).writeStream.format("json").option("path", out)
    stream.option("checkpointLocation", str(tmp_path / "checkpoint")).trigger(availableNow=True).start().awaitTermination()
    made.coalesce(1).write.json(str(tmp_path / "leftover"))
    for part in (tmp_path / "leftover").glob("part-*"):  # a file that no batch has committed
        (tmp_path / "out" / part.name).write_bytes(part.read_bytes())
    (tmp_path / "out").rename(tmp_path / "moved")
    read = read_committed_json(spark, str(tmp_path / "moved"), schema)
    want = Counter((t.replace(minute=0), "bad" if p else "good") for _, t, p in lines)
    try:
        for zone in ("UTC", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            rows = reports.prediction_trend(read, ["good", "bad"]).selectExpr("unix_seconds(hour) at", "predictions", "by_sentiment").collect()
            at = lambda t: int(t.replace(tzinfo=dt.timezone.utc).timestamp())
            assert {(r["at"], s): n for r in rows for s, n in r.by_sentiment.items()} == {(at(t), s): n for (t, s), n in want.items()}
            assert all(r.predictions == sum(r.by_sentiment.values()) for r in rows)
            odd = spark.sql("select timestamp_seconds(-1.5) t")
            assert odd.select(utc_text(F.col("t"))).first()[0] == "1969-12-31 23:59:58"
            assert odd.select(F.unix_seconds(hour_start(F.col("t"))), from_utc_text(F.lit("no time"))).first() == (-3600, None)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
