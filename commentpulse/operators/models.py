"""The three text classifiers and the training steps around them.

* hashed logistic regression: Tokenizer -> HashingTF(262,144) -> IDF ->
  LogisticRegression(maxIter=10, regParam=0.01);
* hashed naive Bayes: the same features -> NaiveBayes(multinomial, smoothing 1);
* vocabulary logistic regression: StopWordsRemover -> CountVectorizer ->
  IDF(minDocFreq=3) -> StringIndexer -> LogisticRegression(maxIter=100).

Models are fitted, saved and loaded with Spark ML; scoring is a
``model.transform`` over a whole table (or a stream), never one row at a time.
"""

from __future__ import annotations

from pyspark import SparkContext
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, NaiveBayes)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (CountVectorizer, HashingTF, IDF, IndexToString, StopWordsRemover,
                                StringIndexer, Tokenizer, VectorIndexer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, functions as F

from commentpulse.functions.scores import class_from_compound, label_from_probabilities
from commentpulse.operators import lexicon as lex
from commentpulse.operators.features import HASH_BUCKETS, MIN_DOC_FREQ, VOCABULARY_SIZE

# Class indices of the three-class review labels.
CLASS_NAMES = {0: "negative", 1: "neutral", 2: "positive"}
# Rows with review_id (or row_id) divisible by this are held out.
HOLDOUT_MODULUS = 5
# Buckets of the small hashed feature space of the tree models.
SMALL_BUCKETS = 1024


def is_holdout(id_col: str):
    return F.pmod(F.col(id_col), F.lit(HOLDOUT_MODULUS)) == 0


def labelled_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews usable for fitting: text and label present (a null label would
    be an unseen class)."""
    return reviews.where(F.col("text").isNotNull() & F.col("label").isNotNull())


def split_reviews(reviews: DataFrame, id_col: str = "review_id") -> tuple[DataFrame, DataFrame]:
    """(training rows, holdout rows) by the fixed id rule."""
    rows = labelled_reviews(reviews)
    return rows.where(~is_holdout(id_col)), rows.where(is_holdout(id_col))


def hashed_features(buckets: int = HASH_BUCKETS, idf: bool = True) -> list:
    stages = [Tokenizer(inputCol="text", outputCol="words"),
              HashingTF(inputCol="words", outputCol="tf" if idf else "features", numFeatures=buckets)]
    if idf:
        stages.append(IDF(inputCol="tf", outputCol="features"))
    return stages


def hashed_lr_pipeline(reg_param: float = 0.01) -> Pipeline:
    return Pipeline(stages=hashed_features() + [
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=10, regParam=reg_param)])


def hashed_nb_pipeline() -> Pipeline:
    return Pipeline(stages=hashed_features() + [
        NaiveBayes(featuresCol="features", labelCol="label", modelType="multinomial", smoothing=1.0)])


def vocabulary_lr_pipeline() -> Pipeline:
    return Pipeline(stages=[
        StopWordsRemover(inputCol="cleaned_data", outputCol="words", caseSensitive=False),
        CountVectorizer(inputCol="words", outputCol="tf", vocabSize=VOCABULARY_SIZE, minDF=1.0, minTF=1.0),
        IDF(inputCol="tf", outputCol="features", minDocFreq=MIN_DOC_FREQ),
        StringIndexer(inputCol="sentiment", outputCol="label"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, threshold=0.5)])


def with_dense_coefficients(model: PipelineModel) -> PipelineModel:
    """The same pipeline, with the coefficients of its logistic regression as a dense matrix.

    Fitting keeps the coefficients of a small vocabulary sparse.  A text is then scored
    by walking through the coefficients of every known word; in a dense matrix, only those of
    its own words are looked up.  The scores are equal to the last bit.
    """
    *features, last = model.stages
    if not isinstance(last, LogisticRegressionModel):
        return model
    fitted = last._java_obj
    coefficients = fitted.coefficientMatrix().toDense()
    # Spark has no setter for the matrix, so the model is made anew around it.
    java_model = SparkContext._active_spark_context._jvm.org.apache.spark.ml.classification.LogisticRegressionModel(
        last.uid, coefficients, fitted.interceptVector(), fitted.numClasses(), coefficients.numRows() > 1)
    return PipelineModel([*features, last._copyValues(LogisticRegressionModel(java_model))])


def fit_and_save(pipeline: Pipeline, training: DataFrame, path: str) -> PipelineModel:
    model = pipeline.fit(training)
    model.write().overwrite().save(path)
    return with_dense_coefficients(model)


def load_model(path: str) -> PipelineModel:
    """Load a saved pipeline once per job."""
    return with_dense_coefficients(PipelineModel.load(path))


def predictions(model: PipelineModel, rows: DataFrame, id_col: str) -> DataFrame:
    """(id, prediction, probability array) for every row."""
    out = model.transform(rows)
    return out.select(id_col, "prediction", vector_to_array("probability").alias("probability"))


def num_classes(model: PipelineModel) -> int:
    return int(model.stages[-1].numClasses)


def class_probabilities(model: PipelineModel, rows: DataFrame, keep: list[str]) -> DataFrame:
    """Probabilities of classes 0 (negative), 1 (neutral) and 2 (positive) and
    the label read from them (positive if >= 0.5, else negative if >= 0.5,
    else neutral).  A model with another class count is refused."""
    if num_classes(model) != len(CLASS_NAMES):
        raise ValueError(f"expected a {len(CLASS_NAMES)}-class model, got {num_classes(model)} classes")
    p = vector_to_array(F.col("probability"))
    out = model.transform(rows).select(*keep, "prediction", p[0].alias("negative_probability"),
                                       p[1].alias("neutral_probability"), p[2].alias("positive_probability"))
    return out.withColumn("sentiment", label_from_probabilities(
        F.col("negative_probability"), F.col("neutral_probability"), F.col("positive_probability")))


def first_stage_params(model: PipelineModel) -> dict[str, str]:
    """The explicitly set parameters of the model's first stage."""
    stage = model.stages[0]
    return {p.name: str(stage.getOrDefault(p)) for p in stage.params if stage.isSet(p)}


def label_names(model: PipelineModel) -> list[str]:
    """The sentiment that each class of the vocabulary model stands for."""
    return list(model.stages[3].labels)


def vocabulary_predictions(model: PipelineModel, rows: DataFrame, id_col: str) -> DataFrame:
    """Predictions of the vocabulary model, decoded through its label index."""
    decode = IndexToString(inputCol="prediction", outputCol="predicted_label", labels=label_names(model))
    out = decode.transform(model.transform(rows))
    return out.select(id_col, F.col("predicted_label").alias("prediction"),
                      vector_to_array("probability").alias("probability"))


def tree_pipeline(max_depth: int = 10) -> Pipeline:
    return Pipeline(stages=hashed_features(SMALL_BUCKETS, idf=False) + [
        DecisionTreeClassifier(featuresCol="features", labelCol="label", maxDepth=max_depth, seed=7)])


def gbt_pipeline(max_iter: int = 40, max_depth: int = 5) -> Pipeline:
    return Pipeline(stages=hashed_features(SMALL_BUCKETS, idf=False) + [
        GBTClassifier(featuresCol="features", labelCol="target", maxIter=max_iter, maxDepth=max_depth,
                      seed=7)])


def vector_indexer(max_categories: int = 4) -> VectorIndexer:
    return VectorIndexer(inputCol="features", outputCol="indexed", maxCategories=max_categories)


def cross_validated_lr(training: DataFrame, reg_params=(0.001, 0.01, 0.1), folds: int = 3,
                       id_col: str = "review_id"):
    """Grid search over the regularisation with fixed, hash-assigned folds.

    Returns (rows of (reg_param, mean_accuracy, chosen), refitted best model).
    The fold of a row depends only on its id, so it is the same for every grid
    point and every run.
    """
    with_folds = training.withColumn("fold", F.pmod(F.xxhash64(F.col(id_col)), F.lit(folds)).cast("int"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=10)
    pipeline = Pipeline(stages=hashed_features() + [lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, list(reg_params)).build()
    evaluator = MulticlassClassificationEvaluator(labelCol="label", predictionCol="prediction",
                                                  metricName="accuracy")
    cv = CrossValidator(estimator=pipeline, estimatorParamMaps=grid, evaluator=evaluator,
                        foldCol="fold", seed=7)
    cv_model = cv.fit(with_folds)
    scores = [(float(pm[lr.regParam]), float(m)) for pm, m in zip(grid, cv_model.avgMetrics)]
    best = max(scores, key=lambda s: (s[1], -s[0]))
    rows = [(rp, acc, rp == best[0]) for rp, acc in scores]
    return rows, cv_model.bestModel


class LexiconClassifier:
    """The lexicon scorer with the interface of a fitted model: adds a ``prediction``, by class index."""

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        self.lexicon, self.modifiers = lexicon, modifiers

    def transform(self, rows: DataFrame) -> DataFrame:
        # Rows need no key of their own: each is named where it is read, and its tokens don't leave that task.
        named = rows.withColumn("__row", F.monotonically_increasing_id())
        scored = lex.polarity_scores(named, self.lexicon, self.modifiers, key="__row", carry=rows.columns)
        return scored.select(*rows.columns, class_from_compound(F.col("compound")).alias("prediction"))


def compare_classifiers(candidates: dict[str, PipelineModel | LexiconClassifier], holdout: DataFrame) -> list[dict]:
    """How many holdout rows each candidate gets right; the best is ``chosen``, by name among equals."""
    scores = []
    for name, model in sorted(candidates.items()):
        reviews, correct = model.transform(holdout).agg(F.count(F.lit(1)), F.count_if(F.col("prediction") == F.col("label"))).first()
        scores.append({"candidate": name, "reviews": reviews, "correct": correct, "accuracy": correct / reviews if reviews else None})
    best = max(scores, key=lambda s: s["correct"])
    return [s | {"chosen": s is best} for s in scores]
