"""The corpus operators against plain-Python versions, on small texts made up for the tests."""

import os
import random
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from commentpulse.llm import queries
from commentpulse.llm.decontaminate import benchmark_hits, without_benchmark_passages
from commentpulse.llm.line_templates import drop_boilerplate_lines
from commentpulse.llm.packing import pack_documents
from commentpulse.llm.quality import quality_verdicts
from commentpulse.llm.simhash import keep_one_per_group, near_duplicate_groups
from commentpulse.llm.suffix_dedup import remove_repeated_strings
from commentpulse.llm.token_counts import section_token_counts
from tests.llm import plain

SCHEMA = "doc_id bigint, text string, lang string, source string, row_id string, n_words string, words string"
ODD = [None, "", " \n\t ", "one", "One two", "Ünë twö three four", "a\r\nb\x0bc", "9", "😀 " * 30, "x" * 5000,
       "<|endoftext|> it's\n\n\n  spaced   out\n", "É É É É É É É É É É É É", "na " * 3000]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    vocabulary = ["The", "of", "and", "Tree,", "river", "é", "stone.", "4", "über", "RUN", "*", "#sky", "été", "low"]
    base = [" ".join(rng.choices(vocabulary, k=rng.randint(1, 120))).replace("low ", "low\n") for _ in range(60)]
    near = [t + " end" for t in base[:8]] + base[:5]
    return ODD + base + near + [base[20] + "\n" + base[21], base[22] * 3]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """Extra columns carry names that the operators use themselves."""
    rows = [(i, t, "en", ["a", "b", None][i % 3], "r", "n", "w") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[20]] + [(None, "no id here", None, None, None, None, None)] * 2, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_measures(docs, texts, empty):
    rows = quality_verdicts(docs).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.id is not None:
            assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == plain.quality_measures(texts[r.id])
    assert quality_verdicts(empty).count() == 0


def test_lines_common_on_a_host_deplete_documents(spark):
    own = [" ".join(f"{a}{b}" for a in "bcdfg" for b in letters) for letters in ("aei", "oua", "eio", "uae", "iou", "aou")]
    footer = "subscribe to the letter and share this page with all of your friends today"
    rows = [(i, f"{x}\n{footer}", "h") for i, x in enumerate(own)] + [(i, f"{footer} {i}\nshort", "h") for i in range(6, 9)]
    got = {r.id: r for r in quality_verdicts(spark.createDataFrame(rows, "doc_id int, text string, source string"), max_docs=4, min_rest=0.3).collect()}
    assert [i for i in got if not got[i].kept] == [6, 7, 8]
    assert got[0].removed_chars == 0 and got[1].removed_chars > 0
    again = spark.createDataFrame([(0, f"{own[0]}\n{footer}", "h")] + [(1, f"{footer} 1\nshort", "h")] * 12, "doc_id int, text string, source string")
    assert quality_verdicts(again, max_docs=4, min_rest=0.3).where("kept").count() == 13  # two documents, one of them in many rows
    elsewhere = spark.createDataFrame([(a, b, str(a)) for a, b, _ in rows], "doc_id int, text string, source string")
    assert quality_verdicts(elsewhere, max_docs=4, min_rest=0.3).where("kept").count() == 9


def test_benchmark_hits(spark, docs, texts, empty):
    items = [(1, texts[20]), (2, " ".join(texts[30].split()[3:20])), (3, "River AND"), (3, None), (4, ""), (10, texts[20]), (11, "😀"), (12, "zzz yyy")]
    table = spark.createDataFrame(items, "item_id int, text string")
    rows = benchmark_hits(docs, table).collect()
    assert len(rows) == len(texts) + 3
    for r in rows:
        if r.id is not None:
            want = plain.benchmark_hits(texts[r.id], items)
            assert (r.n_words, r.n_hit, len(r["items"])) == want[:3]
    kept = without_benchmark_passages(docs, table)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.id for r in rows if not r.n_hit}
    assert {r.n_hit for r in benchmark_hits(docs, table.limit(0)).collect()} == {0}
    assert benchmark_hits(empty, table).count() == 0


def test_near_duplicate_groups(spark, docs, texts, empty):
    got = near_duplicate_groups(docs).collect()
    fps = {i: plain.simhash(t) for i, t in enumerate(texts)}
    want = plain.groups(fps, lambda a, b: (a ^ b).bit_count() <= 3)
    assert len(got) == len(texts) + 3
    assert {(r.id, r.fp % 2**64, r.group_id) for r in got if r.id is not None} == {(i, fps[i], want[i]) for i in fps}
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id is not null").collect()) == sorted(set(want.values()))
    chosen = [20, 21, 22, 23, 30, 31, 32]
    assert len({want[i] for i in chosen}) == len(chosen)
    apart = [(7 if i < 30 else None, texts[i]) for i in chosen]
    again = keep_one_per_group(spark.createDataFrame([*apart, *apart, (None, texts[20])], "doc_id int, text string"))
    assert sorted(((r.doc_id, r.text) for r in again.collect()), key=str) == sorted(apart, key=str)
    assert near_duplicate_groups(empty).count() == 0


def test_packing_round_trip(docs, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, queries.token_ranks(), size=64, n_open=4).collect():
        assert r.length * 4 == len(r.ids) > 0
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, text in enumerate(texts):
        want = b"".join(x.to_bytes(4, "little") for x in [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0])
        if i != 20:  # stands in two rows
            own = sorted(pieces[i])
            assert b"".join(p[1] for p in own) == want and own[0][2] * 4 == len(want)
            assert [p[0] * 4 for p in own] == [sum(len(q[1]) for q in own[:k]) for k in range(len(own))]
    fill = []
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        fill.append(at)
    assert max(fill) == 64 and sum(f < 64 for f in fill) <= 1
    assert pack_documents(empty, queries.token_ranks()).count() == 0


def test_section_tokens_add_up(spark, docs, texts, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = defaultdict(dict)
    for r in section_token_counts(docs, queries.token_ranks()).collect():
        got[r.doc_id][r.line] = r.n_tokens
    for i, text in enumerate(texts):
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        assert len(got[i]) == (text or "").count("\n") + 1 and sum(got[i].values()) == len(encoded.ids)
    two = spark.createDataFrame([(1, "a title", "first line\nsecond")], "doc_id int, title string, text string")
    rows = section_token_counts(two, queries.token_ranks(), fields=("title", "text")).collect()
    assert [(r.field, r.line, r.n_tokens) for r in rows] == [("title", 0, 3), ("text", 0, 3), ("text", 1, 1)]
    assert section_token_counts(empty, queries.token_ranks()).count() == 0


def test_boilerplate_lines(spark, docs, empty):
    own = ["the old mill stands by the river since many years", "a second story tells of quite another town in spring"]
    rows = [(i, f"{own[i % 2]} {'x' * i}\nPosted by user{i} on day {i} of the year in town", "b") for i in range(12)]
    rows += [(i, f"copied text whose every line recurs in twelve documents\nand that is all there is to say {i} about it", "c") for i in range(12, 24)]
    table = spark.createDataFrame([*rows, (99, None, "d"), (100, "", "d")], "doc_id int, text string, template string")
    out = drop_boilerplate_lines(table, min_docs=10)
    got = {r.doc.doc_id: r for r in out.collect()}
    assert out.select("doc.*").columns == table.columns and len(got) == 26
    assert all(got[i].doc.text == rows[i][1] and got[i].n_dropped == 0 for i in (0, 12))  # the first holders
    assert all(got[i].doc.text == rows[i][1].split("\n")[0] and got[i].n_dropped == 1 for i in range(1, 12))
    assert all(got[i].doc.text == "" and got[i].n_dropped == 2 for i in range(13, 24))
    assert got[99].doc.text is None and got[100].doc.text == ""
    numbers = [(i, f"{i} 12.{i} 7{i} 33\nberlin {i} {i + 1} 4{i}\nthe first eight words of these lines are the same but {'z' * (i + 1)} follows") for i in range(12)]
    assert drop_boilerplate_lines(spark.createDataFrame(numbers, "doc_id int, text string")).where("n_dropped > 0").count() == 0
    nameless = spark.createDataFrame([(None, f"{'y' * i}\n{rows[1][1]}") for i in range(12)], "doc_id int, text string")
    assert sorted(r.n_dropped for r in drop_boilerplate_lines(nameless).collect()) == [0] + [2] * 11
    passage = " ".join(f"word{'abcdefghij'[i % 10]}{'xyz'[i // 10]}" for i in range(25))
    shared = [(i, f"{own[0]}\n{passage}\n{own[1]} {'z' * i}") for i in (3, 1)] + [(2, passage.replace("wordaz", "other"))]
    got = {r.doc.doc_id: r.doc.text for r in drop_boilerplate_lines(spark.createDataFrame(shared, "doc_id int, text string")).collect()}
    assert got == {1: shared[1][1], 2: shared[2][1], 3: f"{own[0]}\n{own[1]} zzz"}
    assert drop_boilerplate_lines(docs).count() == docs.count()
    assert drop_boilerplate_lines(empty).count() == 0


def test_repeated_strings(spark, docs, texts, empty):
    rng = random.Random(3)
    long = [" ".join(rng.choices(["ab", "ç", "def", "g"], k=150)) for _ in range(6)]
    texts = texts + long + [long[0][50:180] + long[1][:99] + long[1][200:301], long[2] + long[2], long[3][1:], "na" * 80, "x" + "na" * 80, long[4][:100], long[4][:99]]
    seen, want = set(), {}
    for i, text in enumerate(texts):
        raw, gone = (text or "").encode(), set()
        for s in range(len(raw) - 99):
            if raw[s:s + 100] in seen:
                gone |= set(range(s, s + 100))
            seen.add(raw[s:s + 100])
        want[i] = (len(raw), len(gone), sum(x - 1 not in gone for x in gone), bytes(b for x, b in enumerate(raw) if x not in gone))
    table = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)] + [(7, texts[7], 0)], "doc_id int, text string, anchor int").repartition(4)
    got = [(r.id, (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept))) for r in remove_repeated_strings(table).collect()]
    assert len(got) == len(texts) + 1 and dict(got) == want
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)  # shards of a few rows, so that anchors go on in the next
    try:
        assert {r.id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_strings(table, shard_rows=4).collect()} == want
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert remove_repeated_strings(docs).count() == docs.count()
    assert remove_repeated_strings(empty).count() == 0
