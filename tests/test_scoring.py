"""Decoding and lexicon scoring against the plain-Python model, plus the
worked examples of every scoring rule."""

import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from commentpulse.functions import text as textfn
from commentpulse.operators import lexicon as lex, sketches
from commentpulse.plans import scoring
from commentpulse.plans.scoring import upsert_results
from commentpulse.sources import messages
from commentpulse.sources.tables import read_table
from tests import brute_force as bf

TEST_LEXICON = [("good", 2.0), ("great", 3.0), ("love", 3.0), (":)", 2.0), ("meh", -0.1),
                ("bad", -2.5), ("awful", -3.0)]
TEST_MODIFIERS = [("very", "degree", 0.293), ("slightly", "degree", -0.293),
                  ("not", "negator", -0.74), ("but", "contrast", 1.5)]

# (text, neg, neu, pos, compound, label): the rules applied by hand.
WORKED = [
    ("good video", 0.0, 0.25, 0.75, 0.4588, "positive"),
    ("bad audio", 0.778, 0.222, 0.0, -0.5423, "negative"),
    ("part two tomorrow", 0.0, 1.0, 0.0, 0.0, "neutral"),
    ("very good", 0.0, 0.233, 0.767, 0.5095, "positive"),
    ("slightly bad", 0.762, 0.238, 0.0, -0.4951, "negative"),
    ("not good", 0.713, 0.287, 0.0, -0.3570, "negative"),
    ("GREAT stream", 0.0, 0.174, 0.826, 0.6940, "positive"),
    ("love this!!", 0.0, 0.179, 0.821, 0.6792, "positive"),
    ("good idea but awful sound", 0.524, 0.286, 0.190, -0.6705, "negative"),
    ("not very good", 0.574, 0.426, 0.0, -0.4013, "negative"),
    (":)", 0.0, 0.0, 1.0, 0.4588, "positive"),
    ("meh", 1.0, 0.0, 0.0, -0.0258, "neutral"),
    ("", 0.0, 0.0, 0.0, 0.0, "neutral"),
    ("   \t ", 0.0, 0.0, 0.0, 0.0, "neutral"),
]


@pytest.fixture(scope="module")
def word_lists(spark):
    return (spark.createDataFrame(TEST_LEXICON, "token string, valence double"),
            spark.createDataFrame(TEST_MODIFIERS, "token string, role string, weight double"))


def test_worked_examples(spark, word_lists):
    texts = spark.createDataFrame([(i, w[0]) for i, w in enumerate(WORKED)], "seq bigint, text string")
    got = {r.seq: r for r in lex.sentiment_results(texts, *word_lists).collect()}
    assert len(got) == len(WORKED)
    for i, (text, neg, neu, pos, comp, lab) in enumerate(WORKED):
        r = got[i]
        assert r.text == text
        assert r.negative_percentage == pytest.approx(neg * 100)
        assert r.neutral_percentage == pytest.approx(neu * 100)
        assert r.positive_percentage == pytest.approx(pos * 100)
        assert r.compound == pytest.approx(comp * 100)
        assert r.sentiment == lab


def test_percentages_not_rounded_again(spark):
    # 0.285 * 100 is 28.499999999999996 in binary floating point.
    assert spark.range(1).select((F.lit(0.285) * 100).alias("x")).first().x == 0.285 * 100


def test_label_boundaries(spark):
    from commentpulse.functions.scores import label_from_compound
    df = spark.createDataFrame([(0.05,), (0.0499,), (-0.0499,), (-0.05,)], "c double")
    assert [r.l for r in df.select(label_from_compound(F.col("c")).alias("l")).collect()] == \
        ["positive", "neutral", "neutral", "negative"]


# Payloads covering every decode rule; the dirty ones are made up for the test.
DECODE_CASES = [
    b'{"video_id":"v1","comment_id":"c1","text":"hi"}', b'{"text":""}', b'{"Text":"a"}',
    b'{"text":null}', b'{"text":5}', b'{bad', b"{'text':'a'}", b"", None, b"5", b"null",
    b'[{"text":"a"}]', b'{"text":"a","text":"b"}', b'{"text":"a","text":7}', b'{"text":"a"} x',
    b'{"text":"a"}  \n', b'{"live_chat_id":"lc","message_id":"m","text":"caf\\u00e9 \xff ok"}',
    b'{"text":"\\ud83d\\udc4d"}', b'{"text":{"a":1}}', b'{"live_chat_id":null,"text":"x"}',
    b'\xe2\x82', b'{"message":"m"}', b'{"video_id":"v","title":"t","description":"d"}',
    b'{"video_id":5,"text":"t"}', b'  {"text":"lead"}',
]


def test_decode_cases(spark):
    raw = spark.createDataFrame([(i, None, v) for i, v in enumerate(DECODE_CASES)],
                                "seq bigint, event_time timestamp, value binary")
    got = {r.seq: r.asDict() for r in messages.decode_messages(raw).collect()}
    for i, v in enumerate(DECODE_CASES):
        want = bf.decode_one(v)
        row = got[i]
        for k, val in want.items():
            assert row[k] == val, (v, k, row[k], val)


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_decode_and_score_match_brute_force(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    raw = read_table(spark, tables, "raw_messages")
    lexicon = read_table(spark, tables, "lexicon")
    modifiers = read_table(spark, tables, "modifiers")
    decoded = messages.decode_messages(raw)
    got_decode = {r.seq: r.asDict() for r in decoded.collect()}
    lex_map = {r.token: r.valence for r in lexicon.collect()}
    mod_map = {r.token: (r.role, r.weight) for r in modifiers.collect()}
    raws = raw.collect()
    assert len(got_decode) == len(raws)
    for r in raws:
        want = bf.decode_one(r.value)
        row = got_decode[r.seq]
        for k, val in want.items():
            assert row[k] == val, (r.seq, k)
    results = {r.seq: r for r in lex.sentiment_results(messages.text_messages(decoded), lexicon, modifiers,
                                                       carry=["kind", "source_id", "item_id"]).collect()}
    expected_ok = [r for r in raws if bf.decode_one(r.value)["status"] == "ok"]
    assert len(results) == len(expected_ok)
    for r in expected_ok:
        text = bf.decode_one(r.value)["text"]
        _, (neg, neu, pos, comp) = bf.score_one(text, lex_map, mod_map)
        got = results[r.seq]
        assert got.negative_percentage == neg * 100, (text, got)
        assert got.neutral_percentage == neu * 100, (text, got)
        assert got.positive_percentage == pos * 100, (text, got)
        assert got.compound == comp * 100, (text, got)
        assert got.sentiment == bf.label(comp)


def test_token_valences_match_brute_force(spark, data_dir):
    tables = f"{data_dir}/odd"
    raw = read_table(spark, tables, "raw_messages")
    lexicon = read_table(spark, tables, "lexicon")
    modifiers = read_table(spark, tables, "modifiers")
    texts = messages.text_messages(messages.decode_messages(raw))
    lex_map = {r.token: r.valence for r in lexicon.collect()}
    mod_map = {r.token: (r.role, r.weight) for r in modifiers.collect()}
    got = {}
    for r in lex.token_valences(texts, lexicon, modifiers).collect():
        got.setdefault(r.seq, {})[r.pos] = (r.token, r.hit, r.valence)
    for t in texts.collect():
        vals, _ = bf.score_one(t.text, lex_map, mod_map)
        toks = bf.tokens_of(t.text)
        assert len(got.get(t.seq, {})) == len(toks)
        for i, tok in enumerate(toks):
            g = got[t.seq][i + 1]
            assert g[0] == tok
            assert g[1] == (tok.lower() in lex_map)
            assert g[2] == pytest.approx(vals[i], abs=1e-12)


def test_upper_tokens(spark):
    from commentpulse.functions.text import is_upper
    tokens = {"GOOD": True, "𝐆𝐎𝐎𝐃": True, "Aĸ": False, "GOOd": False, "!!": False, "OK2": True, "中": False}
    rows = spark.createDataFrame([(t,) for t in tokens], "token string")
    assert {r.token: r.up for r in rows.select("token", is_upper(rows.token).alias("up")).collect()} == tokens


def test_stripping_is_faster_than_by_named_classes(spark):
    """The texts are made up for the test: every kind of white space and punctuation, and plain words."""
    marks = "".join(map(chr, range(33, 127)))
    odd = spark.createDataFrame([(f"{a}b{a}c{a} {a}bcd{a}\x0b{a}é{a}",) for a in marks if not a.isalnum()], "text string")
    for text, stripped in odd.select("text", textfn.strip_tokens(F.col("text"))).collect():
        a = text[0]
        assert stripped == f"b{a}c bcd\x0b{a}é{a}"
    texts = spark.range(0, 100_000, 1, 4).select(F.concat(F.lit("some plain words and (a few) marks, as in message "), "id", F.lit("!!")).alias("text")).persist()

    def seconds(column):
        began = time.monotonic()
        texts.select(column).write.format("noop").mode("overwrite").save()
        return time.monotonic() - began

    texts.count()
    named = F.regexp_replace("text", r"(?<!\S)\p{Punct}*+([^\s\p{Punct}]\S+[^\s\p{Punct}])\p{Punct}*+(?!\S)", "$1")
    assert texts.where(named != textfn.strip_tokens(F.col("text"))).isEmpty()
    listed, by_name = (min(seconds(c) for _ in range(5)) for c in (textfn.strip_tokens(F.col("text")), named))
    texts.unpersist()
    assert listed < 0.7 * by_name


def test_long_modifier_list(spark):
    """A modifier list of any length scores; its many words are made up for the test."""
    lexicon = spark.createDataFrame([("good", 2.0)], "token string, valence double")
    words = [(f"degree{i}", "degree", 0.5) for i in range(12_000)] + [("never", "negator", -0.5)]
    modifiers = spark.createDataFrame(words, "token string, role string, weight double")
    texts = spark.createDataFrame([(1, "degree11999 good"), (2, "never good"), (3, "good"), (4, "")], "seq bigint, text string")
    got = {r.seq: r.valence for r in lex.token_valences(texts, lexicon, modifiers).where("hit").collect()}
    assert got == {1: 2.5, 2: -1.0, 3: 2.0}


def test_declared_schema(spark):
    """Payloads are made up for the test."""
    payloads = [b'{"message": "hi", "n": 3}', b'{"message": 5}', b'{"n": "x", "message": ""}', b"oops", None]
    raw = spark.createDataFrame(list(enumerate(payloads)), "seq bigint, value binary")
    schema = StructType([StructField("message", StringType()), StructField("n", LongType())])
    got = {r.seq: tuple(r)[1:] for r in messages.declared_messages(raw, schema).collect()}
    assert got == {0: (payloads[0].decode(), "hi", 3), 1: (payloads[1].decode(), None, None),
                   2: (payloads[2].decode(), "", None), 3: ("oops", None, None), 4: (None, None, None)}


def _splits(df):
    """How often a row's text is split on its way through the query's plan."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("split(")


def test_each_text_is_tokenised_once(spark):
    texts = spark.createDataFrame([(1, '"Well-made," HE said: ok! :) ...'), (2, None), (3, "word " * 20_000)], "seq long, text string")
    tokens = lex.lexicon_tokens(texts)
    assert _splits(tokens) == 2  # as written, and in lower case
    assert tokens.where("seq = 3").count() == 20_000
    assert [tuple(r)[1:] for r in tokens.where("seq < 3").orderBy("pos").collect()] == [
        (1, "Well-made", "well-made", False), (2, "HE", "he", True), (3, "said", "said", False),
        (4, "ok!", "ok!", False), (5, ":)", ":)", False), (6, "...", "...", False)]


def test_frequent_words_tokenise_once(spark):
    texts = spark.createDataFrame([(1, "the " * 990 + "rare " * 3 + "often " * 7)], "seq long, text string")
    words = sketches.frequent_words(lex.lexicon_tokens(texts))
    assert _splits(words) == 2
    assert {tuple(r) for r in words.collect()} == {("the", 990), ("often", 7)}


def test_frequent_words_are_not_counted_beforehand(spark):
    unread = spark.range(1).select(F.raise_error(F.lit("read")).cast("string").alias("word"))
    assert sketches.frequent_words(unread).columns == ["word", "approx_count"]
    # Made-up words: many rare ones, and three that are frequent in all groups together.
    tokens = spark.range(100_000).select(F.when(F.col("id") % 100 < 3, F.concat(F.lit("often"), F.col("id") % 100))
                                         .otherwise(F.concat(F.lit("w"), F.col("id") % 9_973)).alias("word"))
    assert {tuple(r) for r in sketches.frequent_words(tokens).collect()} == {(f"often{i}", 1000) for i in range(3)}
    assert sketches.frequent_words(tokens.limit(0)).count() == 0


def test_a_merged_batch_is_scored_once(spark, tmp_path):
    scored = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            scored.add(b.num_rows)
            yield b

    seqs = spark.range(0, 100, 1, 2).select(F.col("id").alias("seq")).mapInArrow(count, "seq bigint")
    texts = seqs.select("seq", F.lit("chat").alias("kind"), F.lit("c").alias("source_id"), F.col("seq").cast("string").alias("item_id"),
                        F.lit("hi").alias("text"), *[F.lit(0.0).alias(c) for c in lex.RESULT_COLUMNS[:4]], F.lit("neutral").alias("sentiment"))
    assert upsert_results(texts, str(tmp_path / "merged")).count() == 100
    assert scored.value == 100


@pytest.mark.parametrize("job, kind", [(scoring.chat_sentiment_by_minute, "chat"), (scoring.sentiment_by_video, "comment"), (scoring.approx_compound_quantiles, "comment")])
def test_reports_on_one_kind_score_no_other(spark, data_dir, job, kind):
    plan = job(spark, f"{data_dir}/odd")._jdf.queryExecution().analyzed().toString()
    before_scoring = plan[plan.index("posexplode"):].splitlines()
    assert any("Filter (kind#" in line and f"= {kind})" in line for line in before_scoring)
