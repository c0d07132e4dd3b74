"""Video reception, lexicon suggestions and the choice of a classifier, against plain-Python versions."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from commentpulse.operators import models as mdl
from commentpulse.operators.reception import video_reception
from commentpulse.operators.suggestions import lexicon_suggestions
from commentpulse.plans import training
from commentpulse.sources import pages
from commentpulse.sources.store import path_exists
from commentpulse.sources.tables import read_table
from tests.brute_force import label, score_one, tokens_of


def word_lists(spark, tables):
    lexicon, modifiers = read_table(spark, tables, "lexicon"), read_table(spark, tables, "modifiers")
    return lexicon, modifiers, {r.token: r.valence for r in lexicon.collect()}, {r.token: (r.role, r.weight) for r in modifiers.collect()}


def test_video_reception(spark, data_dir):
    tables = f"{data_dir}/odd"
    lexicon, modifiers, valences, roles = word_lists(spark, tables)
    videos = pages.search_videos(read_table(spark, tables, "search_pages"))
    threads = pages.liked_threads(read_table(spark, tables, "comment_pages"))
    order = lambda r: (r.fetched_at, r.poll_id, r.pos)
    titles = {r.video_id: r.title for r in sorted(videos.collect(), key=order)}
    newest = {r.comment_id: r for r in sorted(threads.collect(), key=order) if r.comment_id is not None}
    comments = defaultdict(list)
    for r in newest.values():
        if r.text is not None:
            comments[r.video_id].append((r.likes or 0, score_one(r.text, valences, roles)[1][3] * 100))
    want = {}
    for video, title in titles.items():
        rows = comments.get(video, [])
        likes = sum(n for n, _ in rows)
        want[video] = (title, len(rows), likes, sum(c for _, c in rows) / len(rows) if rows else None,
                       sum(n * c for n, c in rows) / likes if likes else None)
    assert any(w[1] for w in want.values()) and not all(w[1] for w in want.values())
    for twice in (False, True):  # repeated pages change nothing
        got = video_reception(videos.union(videos) if twice else videos, threads.union(threads) if twice else threads, lexicon, modifiers).collect()
        assert len(got) == len(want)
        for r in got:
            assert (r.title, r.comments, r.likes) == want[r.video_id][:3]
            for value, wanted in zip((r.mean_compound, r.liked_compound), want[r.video_id][3:]):
                assert value is None if wanted is None else value == pytest.approx(wanted, abs=1e-9)


def expected_suggestions(reviews, valences, roles, least):
    reviews = [(r.text, r.label) for r in reviews if r.text is not None and r.label in (0, 1, 2)]
    mean = sum(y for _, y in reviews) / len(reviews)
    deviation = math.sqrt(sum((y - mean) ** 2 for _, y in reviews) / len(reviews))
    labels = defaultdict(list)
    for text, y in reviews:
        for word in {t.lower() for t in tokens_of(text)}:
            labels[word].append(y)
    lean = {w: sum(ys) / len(ys) - mean for w, ys in labels.items() if len(ys) >= least}
    squares = sum(x * x for w, x in lean.items() if w in valences)
    slope = sum(x * valences[w] for w, x in lean.items() if w in valences) / squares if squares else None
    return {w: (len(labels[w]), lean[w] + mean, None if slope is None else max(-4.0, min(4.0, slope * x)), abs(x) > 2 * deviation / math.sqrt(len(labels[w])))
            for w, x in lean.items() if w not in valences and w not in roles and any(c.isalpha() for c in w)}


@pytest.mark.parametrize("folder, least", [("odd", 3), ("sf0.01", 20)])
def test_lexicon_suggestions(spark, data_dir, folder, least):
    lexicon, modifiers, valences, roles = word_lists(spark, f"{data_dir}/{folder}")
    reviews = read_table(spark, f"{data_dir}/{folder}", "labelled_texts")
    for words, known in ((lexicon, valences), (lexicon.limit(0), {})):
        want = expected_suggestions(reviews.collect(), known, roles, least)
        got = lexicon_suggestions(reviews, words, modifiers, least).collect()
        assert len(got) == len(want) > 10
        for r in got:
            n, mean, valence, clear = want[r.word]
            assert (r.reviews, r.clear) == (n, clear) and r.mean_label == pytest.approx(mean)
            assert r.valence is None if valence is None else r.valence == pytest.approx(valence)
    assert lexicon_suggestions(reviews.limit(0), lexicon, modifiers).count() == 0


def test_the_best_classifier_is_published(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    _, _, valences, roles = word_lists(spark, tables)
    got = {r.candidate: r for r in training.choose_classifier(spark, tables).collect()}
    holdout = mdl.split_reviews(read_table(spark, tables, "labelled_texts"))[1]
    rows = holdout.collect()
    classes = {"negative": 0, "neutral": 1, "positive": 2}
    right = {"lexicon": sum(classes[label(score_one(r.text, valences, roles)[1][3])] == r.label for r in rows)}
    exact = {r.review_id: r.prediction for r in training.naive_bayes_term_scores(spark, tables).collect()}
    right["naive_bayes"] = sum(exact[r.review_id] == r.label for r in rows)
    assert {c: got[c].correct for c in right} == right
    assert all(r.reviews == len(rows) and r.accuracy == r.correct / len(rows) for r in got.values())
    best = min(got.values(), key=lambda r: (-r.correct, r.candidate))
    assert [c for c, r in got.items() if r.chosen] == [best.candidate]
    for name in ("hashed_lr", "hashed_nb"):
        assert path_exists(spark, training.model_path(spark, tables, name) + "/metadata")
    predicted = training.classify_texts(spark, tables, holdout)
    assert predicted.where("prediction = label").count() == best.correct


def test_equal_classifiers_and_an_empty_holdout(spark):
    rows = spark.createDataFrame([("good", 2.0), ("good", 2.0), ("bad", 0.0), ("", 0.0)], "text string, label double")
    words = spark.createDataFrame([("good", 3.0), ("bad", -3.0)], "token string, valence double")
    none = spark.createDataFrame([], "token string, role string, weight double")
    scorer = mdl.LexiconClassifier(words, none)
    assert Counter(map(tuple, scorer.transform(rows).collect())) == Counter(
        [("good", 2.0, 2.0), ("good", 2.0, 2.0), ("bad", 0.0, 0.0), ("", 0.0, 1.0)])
    assert [(s["candidate"], s["correct"], s["chosen"]) for s in mdl.compare_classifiers({"b": scorer, "a": scorer}, rows)] == [("a", 3, True), ("b", 3, False)]
    assert [(s["reviews"], s["accuracy"], s["chosen"]) for s in mdl.compare_classifiers({"a": scorer, "b": scorer}, rows.where(F.lit(False)))] == [
        (0, None, True), (0, None, False)]
