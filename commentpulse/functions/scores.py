"""Score rounding, labels and the emphasis term of lexicon scoring."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Label thresholds on the rounded, unscaled compound score.
POSITIVE_THRESHOLD = 0.05
NEGATIVE_THRESHOLD = -0.05

# Emphasis weights: each '!' (up to 4) adds 0.292; two or three '?' add 0.18
# each; more than three add 0.96 in total.
EXCLAMATION_WEIGHT = 0.292
EXCLAMATION_CAP = 4
QUESTION_WEIGHT = 0.18
QUESTION_CAP_VALUE = 0.96

# The normalisation constant of compound = s / sqrt(s^2 + alpha).
COMPOUND_ALPHA = 15.0


def round_half_up(x: Column, places: int) -> Column:
    """Round to ``places`` decimals, halves towards +infinity.

    Spark's ``round`` and ``bround`` round halves away from zero or to even;
    the scores round halves up.
    """
    scale = float(10 ** places)
    return F.floor(x * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def char_count(text: Column, ch: str) -> Column:
    """Occurrences of one character in ``text`` (0 for null)."""
    return F.coalesce(F.length(text) - F.length(F.replace(text, F.lit(ch), F.lit(""))), F.lit(0))


def emphasis(text: Column) -> Column:
    """Punctuation emphasis from the counts of '!' and '?' in the whole text."""
    bangs = char_count(text, "!")
    questions = char_count(text, "?")
    q = (F.when(questions <= 1, F.lit(0.0))
         .when(questions <= 3, questions * F.lit(QUESTION_WEIGHT))
         .otherwise(F.lit(QUESTION_CAP_VALUE)))
    return F.least(bangs, F.lit(EXCLAMATION_CAP)) * F.lit(EXCLAMATION_WEIGHT) + q


def label_from_compound(compound: Column) -> Column:
    """positive / negative / neutral from the rounded, unscaled compound."""
    return (F.when(compound >= POSITIVE_THRESHOLD, "positive")
            .when(compound <= NEGATIVE_THRESHOLD, "negative")
            .otherwise("neutral"))


def class_from_compound(compound: Column) -> Column:
    """The same decision as a class index: 2 positive, 0 negative, 1 neutral."""
    return (F.when(compound >= POSITIVE_THRESHOLD, 2.0)
            .when(compound <= NEGATIVE_THRESHOLD, 0.0)
            .otherwise(1.0))


def label_from_probabilities(negative: Column, neutral: Column, positive: Column) -> Column:
    """Label from class probabilities: positive if its probability is at least
    0.5, else negative if at least 0.5, else neutral.  Not the arg-max; the
    neutral probability is ignored on purpose."""
    return (F.when(positive >= 0.5, "positive")
            .when(negative >= 0.5, "negative")
            .otherwise("neutral"))
