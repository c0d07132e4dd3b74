"""Spelling variants, hard negatives and the URL filter, on rows made up for the tests."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from commentpulse.llm.hard_negatives import mine_hard_negatives, whole_vectors
from commentpulse.llm.spelling import count_words, spelling_variants
from commentpulse.llm.urls import fit_url_model, judge_urls, with_url_scores
from tests.llm.plain import ASCII_LOWER


def one_edit_apart(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def variants(counts):
    form, near = {}, {}
    for word, n in counts.items():
        near[word] = [x for x in counts if one_edit_apart(word, x)]
        best = min(near[word], key=lambda x: (-counts[x], x), default=None)
        form[word] = best if best and counts[best] >= 5 * n else None
    for word, n in counts.items():
        root = word
        while form[root]:
            root = form[root]
        yield word, form[word], root, n, len(near[word]), counts.get(form[word])


@pytest.mark.parametrize("index_words", [50_000, 20])
def test_spelling_variants(spark, index_words):
    rng = random.Random(2)
    words = {"".join(rng.choices("abé", k=rng.randint(6, 8))) for _ in range(400)}
    words |= {"common" + "".join(rng.choices("abé", k=rng.randint(1, 4))) for _ in range(80)} | {"x" * 3000, "x" * 2999, "aaaaaa", "aaaaaaa"}
    counts = {w: 5 ** rng.randint(1, 9) for w in sorted(words)}
    got = spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n bigint"), index_words)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect())) == sorted(variants(counts))
    assert spelling_variants(spark.createDataFrame([], "word string, n bigint")).count() == 0


def test_word_counts_with_slips(spark):
    rng = random.Random(4)
    texts = [None, "", "ÉTÉ-étéétés 😀letters😀 ABCDEF×÷ß"] + [" ".join(rng.choices(["Garden", "rivers", "stONES", "Übermut", "short", "wide_lands"], k=60)) for _ in range(250)]
    rows = [(i, t, "w", "r") for i, t in enumerate(texts)] + [(None, "Garden " * 9, "w", "r")]
    want = Counter()
    for i, text, *_ in rows:
        for run in re.findall("[A-Za-zÀ-ÿ]+", text or ""):
            run = run.translate(ASCII_LOWER)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            want[run if h % 199 else run[:h % len(run)] + run[h % len(run) + 1:]] += 1
    want = {w: n for w, n in want.items() if len(w) >= 6 and n >= 5}
    docs = spark.createDataFrame(rows, "doc_id int, text string, word string, run string")
    assert dict(map(tuple, count_words(docs, slips=True).collect())) == want
    assert set(want) > {r.word for r in count_words(docs).collect()} > {"garden"}
    assert count_words(docs.limit(0)).count() == 0


def hard_negatives(rows):
    """All scores of all rows, sorted; repeated rows are given once."""
    whole = {i: (label, [int(np.floor(x * 256)) for x in v]) for i, label, v in rows
             if label is not None and v is not None and all(x is not None and np.isfinite(x) for x in v)}
    score = lambda a, b: sum(x * y for x, y in zip(whole[a][1], whole[b][1]))
    for a in (i for i in whole if i % 10 == 0):
        others = sorted((i for i in whole if i != a), key=lambda i: (-score(a, i), i))
        for p in [i for i in others if whole[i][0] == whole[a][0]][:5]:
            fits = [i for i in others if whole[i][0] != whole[a][0] and 30 * score(a, p) <= 100 * score(a, i) <= 90 * score(a, p)]
            yield from ((a, p, k, i, score(a, p), score(a, i)) for k, i in enumerate(fits[:10], 1))


@pytest.mark.parametrize("anchor_block", [10_000, 9])
def test_hard_negatives(spark, anchor_block):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(5, 6))
    rows = [(i, int(rng.integers(4)), (centres[i % 5] + rng.normal(size=6) / 2).round(1).tolist()) for i in range(400)]
    rows += [(400, 1, None), (410, None, [0.1] * 6), (420, 1, [float("nan")] + [0.5] * 5), (421, 1, [float("inf")] * 6), (430, 2, [None] * 6),
             (440, 3, [0.0] * 6), (450, 2, [0.5, 1.0]), (460, 77, [1.0] * 6), (470, 0, [])]
    table = spark.createDataFrame([(*r, "x") for r in [*rows, *rows[:40]]], "vec_id int, label int, embedding array<float>, score string").repartition(5)
    vectors = whole_vectors(table, "vec_id", "embedding", F.col("label"), 256)
    single = [(i, label, v and [x if x is None else float(np.float32(x)) for x in v]) for i, label, v in rows]
    got = sorted(map(tuple, mine_hard_negatives(vectors, F.col("id") % 10 == 0, anchor_block=anchor_block).collect()))
    assert got == sorted(hard_negatives(single)) and len(got) > 1000
    assert mine_hard_negatives(vectors.limit(0), F.col("id") % 10 == 0).count() == 0


RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def test_url_rules(spark):
    urls = {"http://A.Example.NET/en/x?y": ("a.example.net", "/en/x", "example.net/en/"), "http://example.net/EN/": ("example.net", "/EN/", "net/"),
            "https://net": ("net", "", None), "x://net/#/a": ("net", "/", "net/"), "http://notexample.com/de/": ("notexample.com", "/de/", None),
            "http://example.com/de/a#b?c": ("example.com", "/de/a", "example.com/de/"), "a.org/fr/": ("", "", None), None: ("", "", None), "": ("", "", None),
            "http://É.org/fr/\n2?http://x.net/": ("É.org", "/fr/\n2", "org/fr/"), "http://q.com?://z.net/": ("q.com", "", None), "://": ("", "", None)}
    table = spark.createDataFrame([(i, u, 0) for i, u in enumerate(urls)] * 2, "page_id int, url string, score int")
    got = judge_urls(table, RULES).collect()
    assert len(got) == 2 * len(urls)
    assert {r.id: (r.host, r.path, r.rule) for r in got} == dict(enumerate(urls.values()))
    assert all(r.verdict == dict(RULES).get(r.rule, r.verdict) and r.verdict in ("allow", "block") for r in got)
    assert judge_urls(table.limit(0), RULES).count() == 0
    assert {r.verdict for r in judge_urls(table, []).collect()} == {"allow"}  # nothing to learn from


def test_url_models_judge_new_urls(spark):
    rng = random.Random(6)
    good, bad = ["news", "garden", "school", "library", "museum"], ["casino", "pills", "jackpot", "freebets", "win"]

    def urls(n):
        for _ in range(n):
            words, verdict = rng.choice([(good, "allow"), (bad, "block")])
            yield f"http://{rng.choice(words)}{rng.choice(words)}.example/{rng.randint(1, 9999)}", verdict
    model = fit_url_model(spark.createDataFrame(list(urls(1500)), "url string, verdict string"))
    fresh = spark.createDataFrame([*urls(400), ("http://casino.example/" + "a1" * 20_000, "?"), (None, "?")], "url string, verdict string")
    rows = with_url_scores(fresh, model).collect()
    assert np.mean([(r.score >= model.threshold) == (r.verdict == "allow") for r in rows[:400]]) > 0.95
    assert rows[-1].score == 0


def test_url_models_of_any_size_score_alike(spark):
    labelled = spark.createDataFrame([(f"https://{'news' if n % 2 else 'spam'}{n % 37}.example.org/{n * 7919 % 1000}/a?b={n}", "allow" if n % 2 else "block")
                                      for n in range(400)], "url string, verdict string")
    fresh = spark.createDataFrame([(1, "https://news5.example.org/x"), (2, "https://spam9.example.org/77/a"), (3, None), (4, ""), (1, "https://news5.example.org/x"),
                                   (5, "ftp://é\U0001f600")], "id int, url string")
    whole, tables = fit_url_model(labelled), fit_url_model(labelled, max_runs=50)
    assert tables.threshold == whole.threshold
    scores = [sorted((r.id, r.score) for r in with_url_scores(fresh, model).collect()) for model in (whole, tables)]
    assert len(scores[0]) == len(scores[1]) == 6
    for (left, a), (right, b) in zip(*scores):
        assert left == right and abs(a - b) < 1e-9
