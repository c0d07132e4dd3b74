"""Words that the lexicon lacks, with a valence learnt from labelled reviews."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, functions as F

from commentpulse.functions import text as textfn
from commentpulse.operators.small_tables import broadcast_words

# Reviews that must hold a word before its labels say anything.
MIN_REVIEWS = 20
# Valences of the lexicon lie between the negative of this and this.
VALENCE_LIMIT = 4.0


def lexicon_suggestions(reviews: DataFrame, lexicon: DataFrame, modifiers: DataFrame, min_reviews: int = MIN_REVIEWS) -> DataFrame:
    """Per unlisted word of at least ``min_reviews`` reviews: how they are labelled, and the valence that suggests.

    A word leans by how far the mean label of its reviews lies from that of all.
    The words the lexicon does hold tell how much valence goes with how much lean
    (a least-squares line through zero), and the others are placed on that line.
    A word is ``clear`` if its lean is over two standard errors.

    A review's words are made distinct in its own row, so only counts per word
    are shuffled, and every review counts, repeated texts and ids included.
    """
    reviews = reviews.where(F.col("text").isNotNull() & F.col("label").isin(0.0, 1.0, 2.0)).select("text", F.col("label").cast("long").alias("label"))
    n, total, squares = reviews.agg(F.count("label"), F.coalesce(F.sum("label"), F.lit(0)), F.coalesce(F.sum(F.col("label") * F.col("label")), F.lit(0))).first()
    mean = total / n if n else 0.0
    deviation = math.sqrt(n * squares - total * total) / n if n else 0.0

    found = F.array_distinct(textfn.pieces(F.lower(textfn.strip_tokens(F.col("text")))))
    words = (reviews.select("label", F.explode(found).alias("word")).groupBy("word")
             .agg(F.count(F.lit(1)).alias("reviews"), (F.sum("label") / F.count(F.lit(1))).alias("mean_label"))
             .where(F.col("reviews") >= min_reviews).withColumn("lean", F.col("mean_label") - mean))
    listed = words.join(broadcast_words(lexicon.select(F.col("token").alias("word"), "valence")), "word")
    slope = listed.agg(F.try_divide(F.sum(F.col("lean") * F.col("valence")), F.sum(F.col("lean") * F.col("lean")))).scalar()
    known = broadcast_words(lexicon.select(F.col("token").alias("word")).union(modifiers.select("token")))
    valence = F.col("slope") * F.col("lean")
    return (words.where(F.col("word").rlike(r"\p{L}")).join(known, "word", "left_anti").withColumn("slope", slope)
            .select("word", "reviews", "mean_label",
                    F.when(valence > VALENCE_LIMIT, VALENCE_LIMIT).when(valence < -VALENCE_LIMIT, -VALENCE_LIMIT).otherwise(valence).alias("valence"),
                    (F.abs("lean") > 2 * deviation / F.sqrt("reviews")).alias("clear")))
