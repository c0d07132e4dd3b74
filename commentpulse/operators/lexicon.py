"""Rule-based lexicon sentiment scoring as a Spark job.

Texts are scored from two tables: a lexicon ``(token, valence)`` and a modifier
list ``(token, role, weight)`` with roles ``degree``, ``negator`` and
``contrast``.  The rules (after Hutto and Gilbert's rule-based model for social
media text):

1. Split at runs of white space; strip ASCII punctuation from both ends of a
   piece unless two or fewer characters would remain.  Look the lower-cased
   token up in the lexicon; unknown tokens score 0.
2. Capitals: when some but not all tokens are upper case, an upper-case hit
   gains 0.733 in the direction of its valence.
3. Context: the tokens 1, 2 and 3 places back are visited in that order.  A
   visited lexicon hit has no effect; a degree word adds its weight times 1,
   0.95 or 0.9 in the direction of the current valence; a negator multiplies
   the valence by its weight.
4. Contrast: hits before the first contrast word are halved, hits after it
   are multiplied by its weight.
5. Punctuation emphasis (see ``functions.scores.emphasis``) is added to the sum
   and to the larger of the positive and negative mass.

Plan shape: each payload is read once.  Tokens are exploded from each text,
looked up in the lexicon with a broadcast join (the lexicon is a bounded word
list; its size is checked) and reduced to one row per text before the shuffle.
What the result keeps of a text travels with its first token only, so the text
is neither copied per token nor joined back.  The neighbour words needed by the
context rule are attached to each token from the text's own word array, so no
``lag`` over a window is needed and the same code runs inside streaming
micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.functions import scores, text as textfn
from commentpulse.operators.small_tables import broadcast_words

# Raise this whenever a rule below changes: stored results are kept per version.
RULES_VERSION = 1
# Capital emphasis added to an upper-case hit in a mixed-case text.
CAPS_BOOST = 0.733
# Weights of a degree word 1, 2 and 3 places back.
DISTANCE_FACTORS = (1.0, 0.95, 0.9)
# Factor for hits before the first contrast word.
BEFORE_CONTRAST = 0.5


def _keys(key) -> list[str]:
    return [key] if isinstance(key, str) else list(key)


def _with_tokens(df: DataFrame, key, text_col: str, extra: list[str]) -> DataFrame:
    """``__stripped``, the text without the punctuation around its tokens, and the arrays
    ``__tokens`` and ``__words``: its tokens as written and in lower case."""
    keys, stripped = _keys(key), F.col("__stripped")
    staged = df.select(*keys, *extra, textfn.strip_tokens(F.col(text_col)).alias("__stripped"))
    return staged.select(*keys, *extra, "__stripped", textfn.pieces(stripped).alias("__tokens"),
                         textfn.pieces(F.lower(stripped)).alias("__words"))


def lexicon_tokens(texts: DataFrame, key="seq", text_col: str = "text") -> DataFrame:
    """Positioned tokens ``(key, pos, token, word, upper)``; tokenless texts give no rows."""
    keys = _keys(key)
    # posexplode_outer plus a filter, rather than posexplode: for that one the optimizer
    # adds a filter on the array's size, which tokenises every text once more.
    tokens = (_with_tokens(texts, keys, text_col, [])
              .select(*keys, "__words", F.posexplode_outer("__tokens").alias("__at", "token")).where("token is not null"))
    return tokens.select(*keys, (F.col("__at") + 1).alias("pos"), "token", F.get("__words", F.col("__at")).alias("word"),
                         textfn.is_upper(F.col("token")).alias("upper"))


class WordRules:
    """Both word lists, ready for any number of scoring runs.

    Words are looked up by joins, so the lists may have any length.  Only the
    contrast words, a language's few adversative conjunctions, are inlined.
    """

    def __init__(self, lexicon: DataFrame, modifiers: DataFrame):
        self.lexicon = broadcast_words(lexicon.select(F.col("token").alias("__word"), F.col("valence").alias("__v0")))
        # A modifier word that is itself in the lexicon is a hit, and a visited
        # hit has no effect.
        self.context = broadcast_words(modifiers.where(F.col("role").isin("degree", "negator"))
                                       .join(lexicon, "token", "left_anti").select("token", "role", "weight"))
        self.modifiers = broadcast_words(modifiers.select(F.col("token").alias("__modifier")))
        self.contrast = {r.token: r.weight for r in modifiers.where("role = 'contrast'").select("token", "weight").collect()}

    def with_context(self, tokens: DataFrame, distance: int) -> DataFrame:
        """Adds the role and weight of the word ``distance`` places back, null unless it is a context modifier."""
        listed = self.context.select(F.col("token").alias(f"__prev{distance}"), F.col("role").alias(f"__role{distance}"),
                                     F.col("weight").alias(f"__weight{distance}"))
        return tokens.join(listed, F.col(f"__back{distance}") == F.col(f"__prev{distance}"), "left")

    def first_contrast(self, words: Column) -> Column:
        """1-based position of the first contrast word of a text (null if none)."""
        if not self.contrast:
            return F.lit(None).cast("int")
        # A word that does not occur has position 0; least() skips the nulls.
        found = [F.nullif(F.array_position(words, word), F.lit(0)) for word in self.contrast]
        return F.least(*found, F.lit(None)).cast("int")

    def contrast_weight(self, words: Column, first: Column) -> Column:
        """Weight of the contrast word at position ``first`` of the word array."""
        if not self.contrast:
            return F.lit(None).cast("double")
        weights = F.create_map(*[F.lit(x) for entry in self.contrast.items() for x in entry])
        return F.element_at(weights, F.get(words, first - 1))


def word_rules(lexicon: DataFrame, modifiers: DataFrame | WordRules) -> WordRules:
    """The rules of two word lists; rules that a caller has prepared already are used as they are."""
    return modifiers if isinstance(modifiers, WordRules) else WordRules(lexicon, modifiers)


def scored_tokens(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame | WordRules, key="seq",
                  text_col: str = "text", carry: list[str] | None = None, keep_tokenless: bool = False,
                  modifier_hits: bool = False, hits_only: bool = False) -> DataFrame:
    """Per token: key, pos, token, word, hit and adjusted valence; and ``modifier_hit`` if wanted.

    The ``carry`` columns, and ``tokens``, the number of the text's tokens, are filled on the first row of each
    text and null on the others.  With ``keep_tokenless``, a text without tokens has one row, with
    null ``pos``.  With ``hits_only``, tokens that the lexicon lacks are left out, except for each text's first row.
    Each rule is its own projection so the generated code stays small and every intermediate is computed once.
    """
    rules = word_rules(lexicon, modifiers)
    keys, carry = _keys(key), carry or []
    contrast = ["__contrast_pos", "__contrast_weight"]
    staged = _with_tokens(texts, key, text_col, carry)
    staged = staged.select(*keys, *carry, "__tokens", "__words", textfn.mixed_caps(F.col("__stripped")).alias("__mixed_caps"),
                           F.size("__tokens").alias("tokens"), rules.first_contrast(F.col("__words")).alias("__contrast_pos"))
    staged = staged.select("*", rules.contrast_weight(F.col("__words"), F.col("__contrast_pos")).alias("__contrast_weight"))
    # posexplode_outer for the same reason as in lexicon_tokens.
    exploded = staged.select(*keys, *carry, "tokens", "__words", "__mixed_caps", *contrast,
                             F.posexplode_outer("__tokens").alias("__at", "token"))
    if not keep_tokenless:
        exploded = exploded.where(F.col("token").isNotNull())
    first, at = F.coalesce(F.col("__at"), F.lit(0)) == 0, F.col("__at")
    carry = [*carry, "tokens"]
    df = exploded.select(*keys, *[F.when(first, F.col(c)).alias(c) for c in carry], "__mixed_caps", *contrast,
                         (at + 1).alias("pos"), "token", F.get("__words", at).alias("word"),
                         *[F.get("__words", at - d).alias(f"__back{d}") for d in (1, 2, 3)])
    df = df.join(rules.lexicon, F.col("word") == F.col("__word"), "left")
    if hits_only:
        df = df.where(F.col("__v0").isNotNull() | (F.coalesce(F.col("pos"), F.lit(1)) == 1))
    context = {d: [f"__role{d}", f"__weight{d}"] for d in (1, 2, 3)}
    for d in (1, 2, 3):
        df = rules.with_context(df, d)
    if modifier_hits:
        df = df.join(rules.modifiers, F.col("word") == F.col("__modifier"), "left")
    keep = [*keys, *carry, "pos", "token", "word", "hit", *(["modifier_hit"] if modifier_hits else [])]
    df = df.select(
        *keys, *carry, "__mixed_caps", *contrast, "pos", "token", "word", F.col("__v0").isNotNull().alias("hit"),
        *([F.col("__modifier").isNotNull().alias("modifier_hit")] if modifier_hits else []),
        *context[1], *context[2], *context[3],
        F.coalesce(F.col("__v0"), F.lit(0.0)).alias("__v"))
    v = F.col("__v")
    # Capitals.
    df = df.select(*keep, *contrast, *context[1], *context[2], *context[3],
                   F.when(F.col("hit") & F.col("__mixed_caps") & textfn.is_upper(F.col("token")),
                          v + F.lit(CAPS_BOOST) * F.signum(v)).otherwise(v).alias("__v"))
    # Degree words and negators 1, 2 and 3 places back, in that order.
    for d, factor in zip((1, 2, 3), DISTANCE_FACTORS):
        role, weight = F.col(f"__role{d}"), F.col(f"__weight{d}")
        later = [c for e in (1, 2, 3) if e > d for c in context[e]]
        df = df.select(*keep, *contrast, *later,
                       F.when(role == "degree", v + weight * F.lit(factor) * F.signum(v))
                       .when(role == "negator", v * weight)
                       .otherwise(v).alias("__v"))
    # The first contrast word.
    cpos = F.col("__contrast_pos")
    adjusted = (F.when(cpos.isNull(), v)
                .when(F.col("pos") < cpos, v * F.lit(BEFORE_CONTRAST))
                .when(F.col("pos") > cpos, v * F.col("__contrast_weight"))
                .otherwise(v))
    return df.select(*keep, F.when(F.col("hit"), adjusted).otherwise(F.lit(0.0)).alias("valence"))


def token_valences(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame | WordRules,
                   key="seq", text_col: str = "text") -> DataFrame:
    """Per token: ``(key, pos, token, hit, valence)`` after all context rules."""
    return scored_tokens(texts, lexicon, modifiers, key, text_col).select(
        *_keys(key), "pos", "token", "hit", "valence")


def polarity_from_sums(df: DataFrame, keep: list[str]) -> DataFrame:
    """Shares and compound from the sums of each text and its emphasis.

    Computed in a few projections so each intermediate is evaluated once."""
    df = df.select(*keep, "__e", F.col("__sum").alias("__s0"),
                   F.coalesce(F.col("__p"), F.lit(0.0)).alias("__p0"),
                   F.coalesce(F.col("__n"), F.lit(0.0)).alias("__n0"),
                   F.col("__z").cast("double").alias("__z0"))
    e, s0, p0, n0 = F.col("__e"), F.col("__s0"), F.col("__p0"), F.col("__n0")
    df = df.select(*keep, "__z0",
                   (s0 + F.signum(s0) * e).alias("__s"),
                   F.when(p0 > n0, p0 + e).otherwise(p0).alias("__pe"),
                   F.when(n0 > p0, n0 + e).otherwise(n0).alias("__ne"))
    df = df.select(*keep, "__s", "__pe", "__ne", "__z0",
                   (F.col("__pe") + F.col("__ne") + F.col("__z0")).alias("__total"))
    total, s = F.col("__total"), F.col("__s")

    def share(x):
        return F.when(total > 0, scores.round_half_up(x / total, 3)).otherwise(F.lit(0.0))

    return df.select(*keep, share(F.col("__ne")).alias("neg"), share(F.col("__z0")).alias("neu"),
                     share(F.col("__pe")).alias("pos"),
                     scores.round_half_up(s / F.sqrt(s * s + F.lit(scores.COMPOUND_ALPHA)), 4).alias("compound"))


def polarity_scores(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame | WordRules,
                    key="seq", text_col: str = "text",
                    carry: list[str] | None = None) -> DataFrame:
    """Per text: ``neg``, ``neu``, ``pos`` shares and ``compound`` (unscaled).

    ``key`` must identify a text uniquely.  ``carry`` columns (the text column
    included, if listed) are passed through unchanged.  Tokenless texts keep
    their row and score 0.

    Plan: a text's hits stay in the task that read it and are reduced there
    to one row with the four sums and the carried columns.  Only these rows are
    shuffled.  They are sorted first, so that a text's valences are always added
    in the order of its words.
    """
    keys = _keys(key)
    carry = [c for c in (carry or []) if c not in keys]
    rows = texts.select(*keys, F.col(text_col).alias("__text"), scores.emphasis(F.col(text_col)).alias("__e"),
                        *([F.struct(*carry).alias("__carried")] if carry else []))
    carried = ["__carried"] if carry else []
    tokens = scored_tokens(rows, lexicon, modifiers, key, "__text", ["__e", *carried], keep_tokenless=True, hits_only=True)
    if carry:
        tokens = tokens.sortWithinPartitions(*keys, "pos")
    v = F.col("valence")
    sums = tokens.groupBy(*keys).agg(
        F.sum(v).alias("__sum"),
        F.sum(F.when(v > 0, v + 1)).alias("__p"),
        F.sum(F.when(v < 0, -v + 1)).alias("__n"),
        (F.sum("tokens") - F.count(F.when(v != 0, True))).alias("__z"),
        F.max("__e").alias("__e"),
        *[F.first(c, ignorenulls=True).alias(c) for c in carried])
    sums = sums.select("*", *[F.col(f"__carried.{c}").alias(c) for c in carry])
    return polarity_from_sums(sums, [*keys, *carry])


RESULT_COLUMNS = ["negative_percentage", "neutral_percentage", "positive_percentage", "compound", "sentiment"]


def to_result(scored: DataFrame, key, carry: list[str], text_col: str = "text") -> DataFrame:
    """The stored six-field result from ``polarity_scores`` output: label from
    the rounded compound, then shares and compound times 100 (not rounded again)."""
    return scored.select(
        *_keys(key), *carry, text_col,
        (F.col("neg") * 100).alias("negative_percentage"),
        (F.col("neu") * 100).alias("neutral_percentage"),
        (F.col("pos") * 100).alias("positive_percentage"),
        (F.col("compound") * 100).alias("compound"),
        scores.label_from_compound(F.col("compound")).alias("sentiment"))


def sentiment_results(texts: DataFrame, lexicon: DataFrame, modifiers: DataFrame | WordRules,
                      key="seq", text_col: str = "text",
                      carry: list[str] | None = None) -> DataFrame:
    """Score texts and project the stored result columns."""
    carry = [c for c in (carry or []) if c not in _keys(key) + [text_col]]
    scored = polarity_scores(texts, lexicon, modifiers, key, text_col, carry + [text_col])
    return to_result(scored, key, carry, text_col)
