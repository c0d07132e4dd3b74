"""Feature stages and classifiers: row features equal the Spark ML stages,
naive Bayes term scores equal the fitted model, and saved models reload."""

from collections import Counter

import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.feature import HashingTF, StopWordsRemover
from pyspark.ml.linalg import DenseMatrix
from pyspark.sql import functions as F

from commentpulse.functions import text as textfn
from commentpulse.operators import features as feat, models as mdl
from commentpulse.operators.naive_bayes import term_scores
from commentpulse.plans import scoring, training
from commentpulse.sources.tables import read_table


def test_stop_words_match_stage(spark, data_dir):
    rows = read_table(spark, f"{data_dir}/odd", "labelled_tokens")
    ours = {r.row_id: r.words for r in feat.remove_stop_words(rows).collect()}
    stage = StopWordsRemover(inputCol="cleaned_data", outputCol="w", caseSensitive=False)
    theirs = {r.row_id: r.w for r in stage.transform(rows.where("cleaned_data is not null")).collect()}
    for k, v in theirs.items():
        assert ours[k] == v
    assert all(ours[r.row_id] is None for r in rows.where("cleaned_data is null").collect())


def test_tokenizer_and_cleaner_rules(spark):
    df = spark.createDataFrame([(1, " A  b!\tc "), (2, ""), (3, "   "), (4, None)], "review_id bigint, text string")
    assert {r.review_id: r.words for r in feat.tokenize_words(df).collect()} == \
        {1: ["", "a", "", "b!", "c"], 2: [""], 3: []}
    clean = spark.createDataFrame([("A well-made 2nd clip #Wow https://example.org/x",)], "text string")
    assert clean.select(textfn.clean_tokens(F.col("text")).alias("c")).first().c == \
        ["a", "wellmade", "nd", "clip", "wow"]


def test_hashed_counts_sum_to_token_count(spark, data_dir):
    reviews = read_table(spark, f"{data_dir}/odd", "labelled_texts")
    words = feat.tokenize_words(reviews)
    counts = feat.hashed_term_counts(words).groupBy("review_id").agg(F.sum("count").alias("n"))
    got = {r.review_id: r.n for r in counts.collect()}
    for r in words.collect():
        if r.words:
            assert got[r.review_id] == len(r.words)


def test_naive_bayes_scores_match_model(spark, data_dir):
    reviews = read_table(spark, f"{data_dir}/sf0.01", "labelled_texts")
    training, holdout = mdl.split_reviews(reviews)
    model = mdl.hashed_nb_pipeline().fit(training)
    fitted = {r.review_id: r.prediction for r in mdl.predictions(model, holdout, "review_id").collect()}
    exact = {r.review_id: r.prediction for r in term_scores(training, holdout).collect()}
    assert fitted == exact


def test_model_roundtrip(spark, data_dir, tmp_path):
    reviews = read_table(spark, f"{data_dir}/sf0.01", "labelled_texts")
    training, holdout = mdl.split_reviews(reviews)
    path = str(tmp_path / "lr")
    model = mdl.fit_and_save(mdl.hashed_lr_pipeline(), training, path)
    before = {r.review_id: r for r in mdl.predictions(model, holdout, "review_id").collect()}
    after = {r.review_id: r for r in mdl.predictions(mdl.load_model(path), holdout, "review_id").collect()}
    assert before.keys() == after.keys()
    for k in before:
        assert before[k].prediction == after[k].prediction
        assert before[k].probability == pytest.approx(after[k].probability, abs=1e-12)
    assert mdl.first_stage_params(model) == {"inputCol": "text", "outputCol": "words"}


@pytest.mark.parametrize("labels", [(0.0, 1.0, 2.0), (0.0, 1.0)])
def test_scoring_looks_up_only_the_words_of_a_text(spark, tmp_path, labels):
    """The reviews are made up for the test."""
    reviews = spark.createDataFrame([(i, f"word{i} and word{i % 7}", labels[i % len(labels)]) for i in range(60)],
                                    "review_id bigint, text string, label double")
    path = str(tmp_path / "lr")
    fitted = mdl.fit_and_save(mdl.hashed_lr_pipeline(), reviews, path)
    wanted = mdl.predictions(PipelineModel.load(path), reviews, "review_id").collect()
    for model in (fitted, mdl.load_model(path)):
        assert isinstance(model.stages[-1].coefficientMatrix, DenseMatrix)
        assert mdl.predictions(model, reviews, "review_id").collect() == wanted


def test_label_pairs_come_from_one_reading_of_the_topic(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    pairs = training.model_lexicon_agreement(spark, folder)
    assert pairs._jdf.queryExecution().optimizedPlan().toString().count("Relation [seq#") == 1
    lexicon = {r.seq: r.sentiment for r in scoring.sentiment_results(spark, folder).collect()}
    model = {r.seq: r.sentiment for r in training.batch_model_scoring(spark, folder).collect()}
    assert {(r[0], r[1]): r[2] for r in pairs.collect()} == Counter((lexicon[seq], model[seq]) for seq in lexicon)
