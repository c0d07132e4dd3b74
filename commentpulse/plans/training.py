"""Training, scoring and evaluation jobs of the text classifiers.

Models are saved below the session's work folder and loaded once per job.
A scoring job that finds no saved model fits it first.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, functions as F

from commentpulse.functions.scores import class_from_compound
from commentpulse.operators import evaluation as ev
from commentpulse.operators import lexicon as lex
from commentpulse.operators import models as mdl
from commentpulse.operators import suggestions
from commentpulse.plans.common import decoded, output_path, rules_version, table, texts, word_lists
from commentpulse.plans.scoring import RESULT_OUTPUT, sentiment_results
from commentpulse.sources import messages as decode
from commentpulse.sources.store import append_new, content_version, path_exists, read_pointer, write_pointer
from commentpulse.sources.tables import share_out


def model_path(spark: SparkSession, tables_dir: str, name: str, labels: str = "labelled_texts") -> str:
    """Where a model is saved; changed labels give a new place and so a new model."""
    return output_path(spark, tables_dir, "models", f"{name}-{content_version(table(spark, tables_dir, labels))}")


def _reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled reviews, shared out so that no task holds most of their features."""
    return share_out(table(spark, tables_dir, "labelled_texts"), "review_id")


def fit_hashed_lr(spark: SparkSession, tables_dir: str) -> PipelineModel:
    training, _ = mdl.split_reviews(_reviews(spark, tables_dir))
    return mdl.fit_and_save(mdl.hashed_lr_pipeline(), training, model_path(spark, tables_dir, "hashed_lr"))


def hashed_lr_model(spark: SparkSession, tables_dir: str) -> PipelineModel:
    """The saved hashed logistic regression (fitted first if none is saved)."""
    path = model_path(spark, tables_dir, "hashed_lr")
    if not path_exists(spark, path + "/metadata"):
        fit_hashed_lr(spark, tables_dir)
    return mdl.load_model(path)


def train_hashed_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the hashed logistic regression; predict the holdout."""
    _, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    model = fit_hashed_lr(spark, tables_dir)
    return mdl.predictions(model, holdout, "review_id")


def fit_hashed_nb(spark: SparkSession, tables_dir: str) -> PipelineModel:
    training, _ = mdl.split_reviews(_reviews(spark, tables_dir))
    return mdl.fit_and_save(mdl.hashed_nb_pipeline(), training, model_path(spark, tables_dir, "hashed_nb"))


def train_hashed_nb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the hashed naive Bayes; predict the holdout."""
    _, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    return mdl.predictions(fit_hashed_nb(spark, tables_dir), holdout, "review_id")


def naive_bayes_term_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact class scores of the hashed naive Bayes, from aggregates alone."""
    from commentpulse.operators.naive_bayes import term_scores
    training, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    return term_scores(training, holdout)


def _vocabulary_rows(spark: SparkSession, tables_dir: str):
    rows = share_out(table(spark, tables_dir, "labelled_tokens"), "row_id").where(
        F.col("sentiment").isNotNull() & F.col("cleaned_data").isNotNull())
    return rows.where(~mdl.is_holdout("row_id")), rows.where(mdl.is_holdout("row_id"))


def vocabulary_lr_model(spark: SparkSession, tables_dir: str, refit: bool = False) -> PipelineModel:
    path = model_path(spark, tables_dir, "vocabulary_lr", "labelled_tokens")
    if refit or not path_exists(spark, path + "/metadata"):
        training, _ = _vocabulary_rows(spark, tables_dir)
        return mdl.fit_and_save(mdl.vocabulary_lr_pipeline(), training, path)
    return mdl.load_model(path)


def train_vocabulary_lr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit and save the vocabulary classifier; predict the holdout as labels."""
    _, holdout = _vocabulary_rows(spark, tables_dir)
    model = vocabulary_lr_model(spark, tables_dir, refit=True)
    return mdl.vocabulary_predictions(model, holdout, "row_id")


def model_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout predictions of the saved hashed logistic regression, loaded once."""
    _, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    return mdl.predictions(hashed_lr_model(spark, tables_dir), holdout, "review_id")


def batch_model_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class probabilities and label of every message text from the saved model."""
    model = hashed_lr_model(spark, tables_dir)
    rows = texts(spark, tables_dir).select("seq", "text")
    out = mdl.class_probabilities(model, rows, ["seq", "text"])
    return out.select("seq", F.col("text").alias("message"), "positive_probability",
                      "negative_probability", "neutral_probability", "sentiment")


def chat_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted class of every live chat message, appended to a table by seq."""
    model = hashed_lr_model(spark, tables_dir)
    chats = decode.chat_only_messages(decoded(spark, tables_dir))
    out = model.transform(chats).select("seq", "live_chat_id", "message_id", F.col("text").alias("comment_text"),
                                        F.col("prediction").alias("analysis_result"))
    path = output_path(spark, tables_dir, "chat_predictions", content_version(table(spark, tables_dir, "labelled_texts")))
    append_new(out, path, ["seq"])
    return spark.read.parquet(path)


def combined_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lexicon results with the saved classifier's first-stage parameters."""
    params = mdl.first_stage_params(hashed_lr_model(spark, tables_dir))
    param_map = F.create_map(*[c for k, v in sorted(params.items()) for c in (F.lit(k), F.lit(v))])
    out = sentiment_results(spark, tables_dir).withColumn("params", param_map)
    path = output_path(spark, tables_dir, "combined_results", rules_version(spark, tables_dir), content_version(table(spark, tables_dir, "labelled_texts")))
    append_new(out, path, ["seq"])
    return spark.read.parquet(path).select(*RESULT_OUTPUT, "params")


def model_lexicon_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of (lexicon label, model label) pairs over all message texts.

    The model labels the rows that the lexicon has scored, so the topic is read once and nothing is joined.
    """
    model = hashed_lr_model(spark, tables_dir)
    scored = sentiment_results(spark, tables_dir).select("text", F.col("sentiment").alias("lexicon_sentiment"))
    return (mdl.class_probabilities(model, scored, ["lexicon_sentiment"])
            .groupBy("lexicon_sentiment", F.col("sentiment").alias("model_sentiment")).agg(F.count(F.lit(1)).alias("count")))


def _holdout_with_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    preds = train_hashed_lr(spark, tables_dir)
    return preds.join(holdout.select("review_id", "label"), "review_id")


def model_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout counts by true and predicted class of the hashed logistic regression."""
    return ev.confusion_matrix(_holdout_with_labels(spark, tables_dir))


def model_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-class precision, recall and F1, and accuracy, on the holdout."""
    m = ev.class_metrics(model_confusion_matrix(spark, tables_dir))
    return m.select("label", "support", "precision", "recall", "f1", "accuracy")


def _lexicon_review_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    lexicon, modifiers = word_lists(spark, tables_dir)
    reviews = mdl.labelled_reviews(_reviews(spark, tables_dir)).select("review_id", "text", "label")
    return lex.polarity_scores(reviews, lexicon, modifiers, key="review_id", carry=["label"])


def lexicon_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lexicon scorer's labels against the human review labels."""
    scored = _lexicon_review_scores(spark, tables_dir).withColumn("predicted", class_from_compound(F.col("compound")))
    return ev.confusion_matrix(scored, "label", "predicted")


def lexicon_class_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the lexicon scorer per class."""
    return ev.class_metrics(lexicon_confusion_matrix(spark, tables_dir), label="label", predicted="predicted")


def lexicon_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ROC curve and area of the lexicon compound for positive reviews."""
    scored = _lexicon_review_scores(spark, tables_dir).select(
        F.col("compound").alias("score"), (F.col("label") == 2.0).alias("positive"))
    return ev.roc_curve(scored)


def lexicon_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words the lexicon lacks, with the valence that the labelled reviews suggest."""
    return suggestions.lexicon_suggestions(_reviews(spark, tables_dir), *word_lists(spark, tables_dir))


def _choice_path(spark: SparkSession, tables_dir: str) -> str:
    return output_path(spark, tables_dir, "chosen_classifier")


def choose_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge the lexicon and both hashed classifiers on the same holdout, and publish the best for ``classify_texts``."""
    _, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    holdout = holdout.where(F.col("label").isin(*map(float, mdl.CLASS_NAMES)))
    models = {"logistic_regression": fit_hashed_lr(spark, tables_dir), "naive_bayes": fit_hashed_nb(spark, tables_dir)}
    candidates = {"lexicon": mdl.LexiconClassifier(*word_lists(spark, tables_dir)), **models}
    scores = mdl.compare_classifiers(candidates, holdout)
    places = {"lexicon": "", "logistic_regression": model_path(spark, tables_dir, "hashed_lr"), "naive_bayes": model_path(spark, tables_dir, "hashed_nb")}
    chosen = next(s["candidate"] for s in scores if s["chosen"])
    write_pointer(spark, _choice_path(spark, tables_dir), f"{chosen} {places[chosen]}")
    return spark.createDataFrame(scores, "candidate string, reviews bigint, correct bigint, accuracy double, chosen boolean")


def classify_texts(spark: SparkSession, tables_dir: str, rows: DataFrame) -> DataFrame:
    """``rows`` (``text`` among their columns) with the ``prediction`` of the classifier that was published last."""
    published = read_pointer(spark, _choice_path(spark, tables_dir))
    if published is None:
        raise FileNotFoundError("no classifier has been chosen yet; run choose_classifier first")
    path = published.partition(" ")[2]
    model = mdl.load_model(path) if path else mdl.LexiconClassifier(*word_lists(spark, tables_dir))
    return model.transform(rows).select(*rows.columns, "prediction")


def decision_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A decision tree on 1,024 hashed buckets; holdout predictions."""
    training, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    model = mdl.fit_and_save(mdl.tree_pipeline(), training, model_path(spark, tables_dir, "decision_tree"))
    return model.transform(holdout).select("review_id", "prediction")


def gbt_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gradient-boosted trees for 'is the review positive?'; holdout predictions."""
    training, holdout = mdl.split_reviews(_reviews(spark, tables_dir))
    target = (F.col("label") == 2.0).cast("double")
    model = mdl.fit_and_save(mdl.gbt_pipeline(), training.withColumn("target", target),
                             model_path(spark, tables_dir, "gbt"))
    out = model.transform(holdout.withColumn("target", target))
    return out.select("review_id", "prediction", vector_to_array("probability")[1].alias("probability"))


def cross_validated_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regularisation chosen by 3-fold cross-validation, best model refitted and saved."""
    training, _ = mdl.split_reviews(_reviews(spark, tables_dir))
    rows, best = mdl.cross_validated_lr(training)
    best.write().overwrite().save(model_path(spark, tables_dir, "hashed_lr_cv"))
    return spark.createDataFrame(rows, "reg_param double, mean_accuracy double, chosen boolean")


def vector_index_features(spark: SparkSession, tables_dir: str, buckets: int = 64,
                          max_categories: int = 4) -> DataFrame:
    """Hashed review features with few distinct values re-encoded as categories.

    Fits a ``VectorIndexer`` on small hashed count vectors: a bucket with at
    most ``max_categories`` distinct values becomes a categorical feature whose
    values are replaced by category indices.
    """
    from pyspark.ml.feature import HashingTF, Tokenizer
    reviews = mdl.labelled_reviews(_reviews(spark, tables_dir)).select("review_id", "text")
    words = Tokenizer(inputCol="text", outputCol="words").transform(reviews)
    feats = HashingTF(inputCol="words", outputCol="features", numFeatures=buckets).transform(words)
    model = mdl.vector_indexer(max_categories).fit(feats)
    categorical = sorted(model.categoryMaps.keys())
    out = model.transform(feats)
    return out.select("review_id", vector_to_array("features").alias("features"),
                      vector_to_array("indexed").alias("indexed"),
                      F.array(*[F.lit(int(c)) for c in categorical]).cast("array<int>").alias("categorical"))
