"""Keyed tables in buckets, and the jobs that merge landed pages into them, against plain-Python versions."""

import pytest
from pyspark.sql import functions as F

from commentpulse.operators.lexicon import WordRules
from commentpulse.plans.page_results import ITEM, OUTPUT, RESULT, merge_page_results
from commentpulse.sources import pages
from commentpulse.sources.buckets import BucketedTables
from commentpulse.sources.tables import read_table
from tests.brute_force import label, score_one


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_a_small_merge_rewrites_one_bucket(spark, tmp_path):
    tables = BucketedTables(spark, str(tmp_path), {"t": ["k"]}, buckets=8)
    rows = spark.range(200).select(F.col("id").alias("k"), F.lit(0).alias("v"))
    everywhere = tables.touched("t", rows)
    tables.commit({"t": (rows, everywhere)})
    assert everywhere == list(range(8)) and tables.read("t", "k bigint, v int").count() == 200
    for value in range(1, 6):
        before, one = dict(tables.folders["t"]), spark.createDataFrame([(7, value)], "k bigint, v int")
        touched = tables.touched("t", one)
        kept = tables.read("t", "k bigint, v int", touched).where("k <> 7")
        assert kept.count() < 60  # no other bucket is read
        tables.commit({"t": (kept.union(one), touched)})
        changed = [b for b in before if tables.folders["t"][b] != before[b]]
        assert changed == [str(b) for b in touched] and len(changed) == 1
    again = BucketedTables(spark, str(tmp_path), {"t": ["k"]}, buckets=99)
    assert again.buckets == 8
    assert {r.k: r.v for r in again.read("t", "k bigint, v int").collect()} == {k: 5 if k == 7 else 0 for k in range(200)}
    assert sum(1 for _ in tmp_path.glob("v-*/t/bucket=*")) == 7 + 4  # the current bucket and the last three it replaced
    tables.commit({"t": (rows.limit(0), touched)})
    assert str(touched[0]) not in tables.folders["t"]


def expected_results(tables, lexicon, modifiers):
    found = {("comment", r.video_id) for r in pages.search_videos(tables["search_pages"]).collect()}
    found |= {("chat", r.live_chat_id) for r in pages.active_chats(tables["video_details"]).collect()}
    rows = [("comment", r.comment_id, r.video_id, r) for r in pages.comment_threads(tables["comment_pages"]).collect()]
    rows += [("chat", r.message_id, r.live_chat_id, r) for r in pages.chat_messages(tables["chat_pages"]).collect()]
    newest = {}
    for kind, item, source, r in sorted(rows, key=lambda x: (x[3].fetched_at, x[3].poll_id, x[3].pos)):
        if item is not None and (kind, source) in found:
            newest[kind, item] = (source, r.text)
    results, rejects = set(), set()
    for (kind, item), (source, text) in newest.items():
        if text is None:
            rejects.add((kind, item))
        else:
            neg, neu, pos, compound = score_one(text, lexicon, modifiers)[1]
            results.add((kind, item, source, text, neg * 100, neu * 100, pos * 100, compound * 100, label(compound)))
    return results, rejects


def test_results_do_not_depend_on_the_order_of_pages(spark, odd, tmp_path):
    names = ("search_pages", "video_details", "comment_pages", "chat_pages")
    tables = {t: read_table(spark, odd, t) for t in names}
    # Made up for the test: later pages on which some texts are gone.
    gone = F.transform("items", lambda x: x.withField("snippet.topLevelComment.snippet.textDisplay", F.lit(None).cast("string")))
    tables["comment_pages"] = tables["comment_pages"].unionByName(tables["comment_pages"].where("poll_id % 5 = 1").withColumns(
        {"items": gone, "poll_id": F.col("poll_id") + 1_000_001, "fetched_at": F.expr("fetched_at + interval 60 days")}))
    words, modifiers = read_table(spark, odd, "lexicon"), read_table(spark, odd, "modifiers")
    want, rejects = expected_results(tables, {r.token: r.valence for r in words.collect()}, {r.token: (r.role, r.weight) for r in modifiers.collect()})
    assert len(want) > 100 and rejects
    rules = WordRules(words, modifiers)
    none, lot = {t: df.limit(0) for t, df in tables.items()}, lambda t, rest: {t: tables[t].where(F.col("poll_id") % 2 == rest)}
    orders = {"whole": [tables],
              "items first": [{t: tables[t] for t in ("comment_pages", "chat_pages")}, lot("search_pages", 1), {**lot("search_pages", 0), **lot("video_details", 1)},
                              {**lot("video_details", 0), **lot("comment_pages", 1)}],
              "mixed": [{**lot("comment_pages", 1), **lot("video_details", 0)}, {**lot("search_pages", 0), **lot("chat_pages", 0)},
                        {**lot("search_pages", 1), **lot("comment_pages", 0), **lot("chat_pages", 1), **lot("video_details", 1)}]}
    for name, lots in orders.items():
        for pages_of in lots:
            merged = merge_page_results(str(tmp_path / name), words, rules, **{**none, **pages_of})
        got = merged.read("results", RESULT).select(*OUTPUT).collect()
        assert len(got) == len(want) and set(map(tuple, got)) == want, name
        assert {(r.kind, r.item_id) for r in merged.read("rejects", ITEM).collect()} == rejects
        side = merged.read("side_items", "poll_id bigint, pos int, type string")
        assert side.count() == pages.chat_side_items(tables["chat_pages"]).count()
