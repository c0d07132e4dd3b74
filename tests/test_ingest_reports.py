"""Page flattening, joins, ranking and report operators against plain-Python
versions over the odd tables (nulls, repeats, repeated keys)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from commentpulse.operators import ingest, messages as msg, reports
from commentpulse.operators.ranking import global_rank
from commentpulse.operators.results import merge_results
from commentpulse.plans.ingest import merge_pages
from commentpulse.plans.scoring import upsert_results
from commentpulse.sources import pages
from commentpulse.sources.sorted_rows import read_page, sort_rows
from commentpulse.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_search_videos(spark, odd):
    sp = read_table(spark, odd, "search_pages")
    got = sorted((r.poll_id, r.pos, r.video_id) for r in pages.search_videos(sp).collect())
    want = []
    for page in sp.collect():
        kept = [i for i in (page["items"] or []) if i["id"]["kind"] == "tube#video" and i["id"]["videoId"] is not None]
        want += [(page.poll_id, k + 1, it["id"]["videoId"]) for k, it in enumerate(kept[:10])]
    assert got == sorted(want)


def test_comment_threads_and_chat_messages(spark, odd):
    cp = read_table(spark, odd, "comment_pages")
    got = sorted((r.poll_id, r.pos, r.comment_id) for r in pages.comment_threads(cp).collect())
    want = sorted((p.poll_id, k + 1, it["id"]) for p in cp.collect() for k, it in enumerate((p["items"] or [])[:10]))
    assert got == want
    ch = read_table(spark, odd, "chat_pages")
    got = sorted((r.poll_id, r.pos) for r in pages.chat_messages(ch).collect())
    side = sorted((r.poll_id, r.pos) for r in pages.chat_side_items(ch).collect())
    allp = sorted((p.poll_id, k + 1) for p in ch.collect() for k, _ in enumerate(p["items"] or []))
    assert sorted(got + side) == allp
    want = sorted((p.poll_id, k + 1) for p in ch.collect() for k, it in enumerate(p["items"] or [])
                  if it["snippet"]["textMessageDetails"] is not None)
    assert got == want


def test_active_chats(spark, odd):
    vd = read_table(spark, odd, "video_details")
    got = sorted((r.poll_id, r.live_chat_id) for r in pages.active_chats(vd).collect())
    want = []
    for r in vd.collect():
        items = r["items"] or []
        lsd = items[0]["liveStreamingDetails"] if items else None
        cid = lsd["activeLiveChatId"] if lsd else None
        if cid:
            want.append((r.poll_id, cid))
    assert got == sorted(want)


def test_threads_merge_in_any_order_and_once(spark, odd, tmp_path):
    threads = pages.comment_threads(read_table(spark, odd, "comment_pages"))
    seen = {}
    for r in sorted(threads.collect(), key=lambda r: (r.fetched_at, r.poll_id, r.pos)):
        if r.comment_id is not None:
            seen.setdefault(r.comment_id, []).append(r)
    want = {c: (rs[-1].video_id, rs[-1].text, rs[0].fetched_at, rs[-1].fetched_at, len(rs),
                len({r.text for r in rs} - {None}) > 1) for c, rs in seen.items()}
    odd_polls, even_polls = threads.where("poll_id % 2 = 1"), threads.where("poll_id % 2 = 0")
    for name, lots in {"a": [odd_polls, even_polls, odd_polls], "b": [even_polls, threads]}.items():
        for lot in lots:
            merged = merge_pages(lot, str(tmp_path / name), "comment_id", "video_id")
        assert {r[0]: tuple(r[1:]) for r in ingest.latest_comment_threads(merged).collect()} == want


def test_video_comments_and_chat(spark, odd):
    tables = {t: read_table(spark, odd, t) for t in ("search_pages", "comment_pages", "video_details", "chat_pages")}
    newest = lambda rows: max(rows, key=lambda r: (r.fetched_at, r.poll_id))
    found = {r.video_id for r in pages.search_videos(tables["search_pages"]).collect()}
    pairs = {}
    for r in pages.comment_threads(tables["comment_pages"]).collect():
        pairs.setdefault((r.video_id, r.comment_id), []).append(r)
    want = {(v, c, newest(rs).text, len(rs)) for (v, c), rs in pairs.items() if v in found}
    want |= {(v, None, None, 0) for v in found - {v for v, _ in pairs}}
    got = ingest.video_comments(tables["search_pages"], tables["comment_pages"]).collect()
    assert len(got) == len(want) and set(map(tuple, got)) == want

    lookups, messages = {}, {}
    for r in pages.active_chats(tables["video_details"]).collect():
        lookups.setdefault(r.video_id, []).append(r)
    for r in pages.chat_messages(tables["chat_pages"]).collect():
        messages.setdefault((r.live_chat_id, r.message_id), []).append(r)
    chats = {v: newest(rs).live_chat_id for v, rs in lookups.items()}
    want = {(v, m, c, newest(rs).text) for v, chat in chats.items() for (c, m), rs in messages.items() if c == chat}
    got = ingest.video_chat(tables["video_details"], tables["chat_pages"]).collect()
    assert want and len(got) == len(want) and set(map(tuple, got)) == want


def test_global_rank_matches_sort(spark, odd):
    stored = read_table(spark, odd, "stored_results")
    ranked = {r.doc_id: r["rank"] for r in reports.results_newest_first(stored).collect()}
    rows = stored.collect()
    key = lambda r: ((r.seq is None), -(r.seq or 0), -r.stored_at.timestamp(), tuple(-ord(c) for c in r.doc_id))
    want = {r.doc_id: i + 1 for i, r in enumerate(sorted(rows, key=key))}
    assert ranked == want
    page2 = reports.results_page(stored, 2, 10).collect()
    assert sorted(r["rank"] for r in page2) == list(range(11, 21))
    shown = reports.dashboard_page(stored, 2, 10).collect()
    assert {r.doc_id: r["rank"] for r in shown} == {r.doc_id: r["rank"] for r in page2} and shown[0].color in ("green", "red", "black")


def test_any_page_of_sorted_results(spark, odd, tmp_path, monkeypatch):
    stored = read_table(spark, odd, "stored_results")
    ranked = sorted(map(tuple, reports.results_newest_first(stored).collect()), key=lambda r: r[-1])
    root, order = str(tmp_path / "sorted"), reports.newest_first_order()
    n = sort_rows(stored, order, root, block_rows=64)
    assert n == len(ranked) > 200
    for page, size in ((1, 10), (7, 10), (-(-n // 30), 30), (2, 64), (n, 10)):
        rows = read_page(spark, root, stored.schema, page, size, block_rows=64)
        assert sorted(map(tuple, rows.collect()), key=lambda r: r[-1]) == ranked[(page - 1) * size:page * size]
        assert len({f.split("block=")[1].split("/")[0] for f in rows.inputFiles()}) <= 2
    monkeypatch.setattr(reports, "TOP_ROWS", 20)  # pages further down rank the whole table
    assert {r["rank"] for r in reports.results_page(stored, 5, 10).collect()} == set(range(41, 51))
    assert sort_rows(stored.limit(0), order, root) == 0 and read_page(spark, root, stored.schema, 1, 10).count() == 0


def test_late_messages_brute_force(spark, odd):
    raw = read_table(spark, odd, "raw_messages")
    got = {r.seq: r.lateness_seconds for r in msg.late_messages(raw, bucket=1000).collect()}
    rows = sorted(raw.select("seq", "event_time").collect())
    want, high = {}, None
    for r in rows:
        if high is not None:
            late = (high - r.event_time) / dt.timedelta(microseconds=1) / 1e6
            if late > 600:
                want[r.seq] = late
        high = r.event_time if high is None else max(high, r.event_time)
    assert got.keys() == want.keys()
    for k in want:
        assert got[k] == pytest.approx(want[k], abs=1e-6)


def test_merge_results_is_idempotent_and_order_free(spark, tmp_path):
    rows = [(1, "comment", "v", "c", "a"), (2, "comment", "v", "c", "b"), (3, "comment", "v", "c", "a"),
            (4, "chat", None, "m", "x"), (5, "chat", None, "m", "x")]
    df = spark.createDataFrame([(s, k, so, i, t, 0.0, 100.0, 0.0, 0.0, "neutral") for s, k, so, i, t in rows],
                               "seq bigint, kind string, source_id string, item_id string, text string, "
                               "negative_percentage double, neutral_percentage double, positive_percentage double, "
                               "compound double, sentiment string")
    whole = sorted((r.seq, r.first_seq, len(r.texts)) for r in merge_results(None, df).collect())
    assert whole == [(3, 1, 2), (4, 4, 1), (5, 5, 1)]
    a, b = df.where("seq <= 2"), df.where("seq > 2")
    split = merge_results(merge_results(None, b), a)
    again = merge_results(split, a)
    assert sorted((r.seq, r.first_seq, len(r.texts)) for r in again.collect()) == whole
    for name, lots in {"ab": [a, b, a], "ba": [b, a]}.items():
        for lot in lots:
            table = upsert_results(lot, str(tmp_path / name))
        assert sorted((r.seq, r.first_seq, len(r.texts)) for r in table.collect()) == whole


def test_dedup_messages_law(spark, odd):
    from commentpulse.sources.messages import decode_messages, text_messages
    texts = text_messages(decode_messages(read_table(spark, odd, "raw_messages")))
    out = msg.dedup_messages(texts)
    assert out.agg(F.sum("copies")).first()[0] == texts.count()
    assert out.select("seq").distinct().count() == out.count()
