"""Personal data in texts: fixed formats, and further spans chosen by boosted trees.

Four formats are exact rules: e-mail addresses, IP addresses, payment cards and
international phone numbers.  Around them, generators with high recall propose
more spans, which may overlap: any longer run of digits, any long mixed string,
any address written with "(at)".  Gradient-boosted trees score each proposal by
its format and by the words before it, and a threshold calibrated on unseen
patterns for each kind selects the ones to report.  Proposals that overlap a span of
the fixed formats add nothing and are left out.

The trees are fitted on ``EXAMPLES``, filled with random digits and letters; they
need no labelled documents.

Positions count code points, with the end exclusive.  Defined results for odd
input: a null or empty text has no spans; repeated rows get the same spans each; an
empty table gives an empty result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from commentpulse.llm.common import stored

KINDS = ("email", "ip", "card", "phone", "secret")
#: Possessive repeats and the look-behinds keep each search linear; they find the same leftmost matches as plain repeats.
FIXED = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
PROPOSED = {
    "number": r"(?<![0-9A-Za-z])[(+]?[0-9](?:[\x20().-]{0,2}[0-9]){6,}+",
    "mixed": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])[A-Za-z0-9_+/=-]{20,}+",
    "at": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]++(?:(?:\.|\x20?[(\[]dot[)\]]\x20?)[A-Za-z0-9-]++)++",
}
CONTEXT_CHARS = 24
#: Words before a span that speak for or against personal data.
CUES = {
    "cue_phone": r"(?i)\b(?:phone|tel|telephone|telefon|call|mobile|cell|fax|whatsapp|reach|ring|text|sms|dial|contact|hotline)\b",
    "cue_card": r"(?i)\b(?:card|visa|mastercard|maestro|amex|credit|debit|payment|paid|pay|charge|cc|pan)\b",
    "cue_secret": r"(?i)(?:token|secret|password|passwd|passphrase|pwd|api.?key|access.?key|private.?key|bearer|credential|authorization|auth)",
    "cue_other": r"(?i)\b(?:order|invoice|version|isbn|issn|doi|part|serial|page|pages|ticket|commit|sha|checksum|digest|hash|md5|etag|build|article|path|file|url|slug|total|sum|population|"
                 r"count|about|was|were|in|from|since|between|id|item|sku|tracking|reference|ref|case|day|date|born|score|value|sold|seed|timestamp)\b",
}
#: Examples as (words before, span, personal or not); # is a digit, ? a hexadecimal digit, @ a letter or digit.
EXAMPLES = [
    ("call me on ", "(###) ###-####", 1), ("phone: ", "###-###-####", 1), ("tel ", "0## #### ####", 1), ("my mobile is ", "07### ######", 1),
    ("reach her at ", "### ### ####", 1), ("whatsapp ", "##########", 1), ("and then ", "(###) ###-####", 1), ("fax ", "0##-#######", 1),
    ("tel. ", "###-####", 1), ("ring us: ", "0#### ######", 1), ("text me at ", "###.###.####", 1), ("sms to ", "07#########", 1),
    ("dial ", "(0##) ########", 1), ("telefon ", "0### #######", 1), ("cell: ", "###-###-####", 1), ("hotline ", "0### ### ####", 1),
    ("contact: ", "(0###) ######", 1), ("his phone ", "### ####", 1), ("call ", "##########", 1), ("mobile ", "0# ## ## ## ##", 1),
    ("phone number ", "### ### ####", 1), ("my number was, by phone, ", "0### ######", 1), ("call in ", "###-####", 1), ("tel. from ", "(###) ### ####", 1),
    ("my card ", "#### #### #### ####", 1), ("visa ", "################", 1), ("paid by credit card ", "####-####-####-####", 1), ("debit ", "#### ###### #####", 1),
    ("amex ", "###############", 1), ("charge it to ", "#### #### #### ####", 1), ("payment with ", "################", 1), ("mastercard: ", "####-####-####-####", 1),
    ("the card number is ", "#### #### #### ####", 1), ("cc ", "################", 1), ("maestro ", "#### #### #### ####", 1), ("pay with card ", "################", 1),
    ('token = "', "????????????????????????????????????????", 1), ("api_key=", "@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@", 1), ("password: ", "@@@@@@@@@@@@@@@@@@@@@@", 1), ("secret ", "@@@@@@@@@@@@@@@@@@@@@@@@@@@@", 1),
    ("bearer ", "@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@", 1), ("private_key: ", "????????????????????????????????????????????????????????????????", 1), ("pwd=", "@@@@@@@@@@-@@@@@@@@@@", 1), ("access key ", "@@@@@@@@@@@@@@@@@@@@", 1),
    ("credentials ", "@@@@@@@@_@@@@@@@@@@@@@@@", 1), ("authorization: ", "@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@==", 1), ("passphrase ", "@@@@@-@@@@@-@@@@@-@@@@@", 1), ("auth_token='", "????????????????????????????????", 1),
    ("write to ", "@@@@@@ (at) @@@@@@.com", 1), ("contact ", "@@@@ [at] @@@@@@@ [dot] org", 1), ("is ", "@@@@@.@@@@(at)@@@@@.net", 1), ("the address ", "@@@@@ (at) @@@@@@ (dot) com", 1),
    ("mail ", "@@@@@@@[at]@@@@@.org", 1), ("ask ", "@@@ (at) @@@@@@@@@.de", 1), ("", "@@@@-@@@@ [at] @@@@ [dot] net", 1), ("from ", "@@@@@@(at)@@@@@@(dot)com", 1),
    ("order ", "##########", 0), ("invoice ", "########", 0), ("on the day ", "20##-##-##", 0), ("from ", "####-####", 0),
    ("isbn ", "978-#-##-######-#", 0), ("total ", "#######", 0), ("about ", "########", 0), ("version ", "##.##.####", 0),
    ("the population was ", "##########", 0), ("tracking number ", "############", 0), ("case no. ", "###-####", 0), ("between ", "####-####", 0),
    ("the score of ", "#######", 0), ("sku ", "###-###-####", 0), ("reference ", "### ### ####", 0), ("timestamp ", "##########", 0),
    ("sold in ", "20##.##.##", 0), ("issn of ", "####-####", 0), ("item ", "0#########", 0), ("born on the date ", "##-##-####", 0),
    ("serial ", "################", 0), ("the value ", "#.###############", 0), ("ticket ", "#### ####", 0), ("in ", "#### #### ####", 0),
    ("part number ", "####-####-####-####", 0), ("the sum of ", "###############", 0), ("isbn: ", "978##########", 0), ("tracking ", "#### #### #### #### ####", 0),
    ("seed ", "##################", 0), ("reference id ", "#### #### #### ####", 0), ("the count was ", "##############", 0), ("order no ", "################", 0),
    ("commit ", "????????????????????????????????????????", 0), ("sha ", "????????????????????????????????????????????????????????????????", 0), ("see the page ", "some-long-title-of-an-article-#", 0), ("file ", "path/to/a/picture/number_##", 0),
    ("checksum ", "????????????????????????????????", 0), ("build ", "release-candidate-build-####", 0), ("a ", "very_long_name_of_some_variable_#", 0), ("digest ", "????????????????????????????????????????", 0),
    ("md5 ", "????????????????????????????????", 0), ("the path ", "images/20##/##/summer-holiday", 0), ("etag ", "????????????????????????????", 0), ("hash of ", "@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@@", 0),
    ("slug ", "ten-things-to-do-in-20##", 0), ("the id ", "????????-????-????-????-????????????", 0), ("url ", "/news/world/article-########", 0), ("build id ", "@@@@@@@@@@@@@@@@@@@@@@@@", 0),
]
#: Parts of the examples that are held out in turn, whole patterns at a time, to find the thresholds.
FOLDS = 3
#: Examples in a leaf: more than two patterns have, so that no leaf learns a single pattern by heart.
MIN_LEAF = 80
FEATURES = ["n_chars", "n_digits", "n_letters", "n_blanks", "n_marks", "n_runs", "zero_first", "luhn", "is_card", "is_phone", "is_secret", "is_email", *CUES]


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _matches(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``row``, ``id`` and ``matches``: each pattern's leftmost matches, numbered, with the length and the end of the text since the last one."""
    found = docs.select("row", "id", "text", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"found_{k}") for k, p in patterns.items()])
    # Only texts with a match are split, so that most are searched once.
    gaps = found.select("row", "id", *[f"found_{k}" for k in patterns],
                        *[F.when(F.size(f"found_{k}") > 0, F.split("text", p)).alias(f"gaps_{k}") for k, p in patterns.items()])

    def numbered(kind: str) -> Column:
        gap = lambda i: F.get(f"gaps_{kind}", i)
        return F.transform(f"found_{kind}", lambda m, i: F.struct(
            F.lit(kind).alias("pattern"), i.alias("n"), F.length(gap(i)).alias("gap"), m.alias("found"), F.right(gap(i), F.lit(CONTEXT_CHARS)).alias("before")))

    return gaps.select("row", "id", F.concat(*map(numbered, patterns)).alias("matches"))


def _valid() -> Column:
    """Whether a match of a fixed format (``pattern``, ``found``) keeps the format's further rules."""
    found, n_digits = F.col("found"), F.length(_digits(F.col("found")))
    parts = F.forall(F.split(found, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)"), F.lit(256)) <= 255)
    return (F.when(F.col("pattern") == "ip", parts)
            .when(F.col("pattern") == "card", n_digits.between(16, 19) & F.call_function("luhn_check", _digits(found)))
            .when(F.col("pattern") == "phone", n_digits.between(8, 15)).otherwise(True))


def _spans(matches: DataFrame) -> DataFrame:
    """One row per valid match of a fixed format, and per proposal that overlaps none of them.

    Places are running sums over a text's matches, and overlaps are found from the
    last end before a proposal and the next start after its own.  So the work grows
    with the number of matches, however many one text has.
    """
    in_order = Window.partitionBy("row", "pattern").orderBy("n").rowsBetween(Window.unboundedPreceding, 0)
    length = F.length("found")
    spans = (matches.select("row", F.explode("matches").alias("m")).select("row", "m.*")
             .withColumn("end", F.sum(F.col("gap") + length).over(in_order).cast("int")).withColumn("start", F.col("end") - length)
             .withColumn("fixed", F.col("pattern").isin(*FIXED)).where(~F.col("fixed") | _valid()))
    up, down = (Window.partitionBy("row").orderBy(o).rangeBetween(Window.unboundedPreceding, 0) for o in (F.col("start"), F.col("start").desc()))
    last_end, next_start = F.max(F.when(F.col("fixed"), F.col("end"))).over(up), F.min(F.when(F.col("fixed"), F.col("start"))).over(down)
    overlaps = F.coalesce(F.col("last_end") > F.col("start"), F.lit(False)) | F.coalesce(F.col("next_start") < F.col("end"), F.lit(False))
    return (spans.withColumns({"last_end": last_end, "next_start": next_start}).where(F.col("fixed") | ~overlaps)
            .select("row", "fixed", "pattern", "start", "end", "found", "before"))


def _with_features(spans: DataFrame) -> DataFrame:
    """Adds the kind and the numeric ``FEATURES`` of proposals with ``found`` and ``before``."""
    found, digits = F.col("found"), _digits(F.col("found"))
    count = lambda pattern: F.regexp_count(found, F.lit(pattern))
    kind = (F.when(found.rlike(r"[(\[]at[)\]]"), "email").when(found.rlike("[A-Za-z]"), "secret")
            .when(F.length(digits) >= 13, "card").otherwise("phone"))
    columns = {
        "kind": kind, "n_chars": F.length(found), "n_digits": F.length(digits), "n_letters": count("[A-Za-z]"), "n_blanks": count(" "),
        "n_marks": count("[^0-9A-Za-z ]"), "n_runs": count("[0-9]+"), "zero_first": found.rlike(r"^[(+]?0").cast("int"),
        "luhn": F.call_function("luhn_check", digits).cast("int"), "is_card": (kind == "card").cast("int"), "is_phone": (kind == "phone").cast("int"),
        "is_secret": (kind == "secret").cast("int"), "is_email": (kind == "email").cast("int"), **{k: F.col("before").rlike(p).cast("int") for k, p in CUES.items()},
    }
    return spans.withColumns(columns)


def labelled_examples(spark: SparkSession, rows: int) -> DataFrame:
    """``rows`` examples with ``found``, ``before``, ``label`` and the number of their ``pattern``, filled from ``EXAMPLES`` the same way on every run."""
    shapes = F.array(*[F.struct(F.lit(b).alias("before"), F.lit(s).alias("shape"), F.lit(y).alias("label")) for b, s, y in EXAMPLES])
    pick = lambda letters, i: F.substring(F.lit(letters), (F.pmod(F.xxhash64("id", i), F.lit(len(letters))) + 1).cast("int"), F.lit(1))
    fill = F.transform(F.split("x.shape", ""), lambda c, i: F.when(c == "#", pick("0123456789", i)).when(c == "?", pick("0123456789abcdef", i))
                       .when(c == "@", pick("abcdefghijkmnpqrstuvwxyz23456789", i)).otherwise(c))
    drawn = spark.range(0, rows, 1, 1).withColumn("pattern", F.pmod("id", F.lit(len(EXAMPLES))).cast("int")).withColumn("x", F.get(shapes, "pattern"))
    # A fifth of the examples stand without their context, so that the format counts as well.
    bare = F.pmod(F.xxhash64("id"), F.lit(5)) == 0
    return drawn.select("id", "pattern", F.array_join(fill, "").alias("found"), F.when(bare, "").otherwise(F.col("x.before")).alias("before"),
                        F.col("x.label").cast("double").alias("label"))


def _scored(model: PipelineModel, spans: DataFrame) -> DataFrame:
    return model.transform(_with_features(spans)).withColumn("score", F.get(vector_to_array("probability"), 1))


def _fit(examples: DataFrame) -> PipelineModel:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    trees = GBTClassifier(maxIter=12, maxDepth=4, stepSize=0.3, minInstancesPerNode=MIN_LEAF, seed=7).fit(assembler.transform(_with_features(examples)))
    return PipelineModel([assembler, trees])


def held_out_scores(examples: DataFrame) -> DataFrame:
    """Every example, scored by trees that have seen no example of its pattern."""
    fold = F.pmod(F.xxhash64("pattern"), F.lit(FOLDS))
    parts = [_scored(_fit(examples.where(fold != k)), examples.where(fold == k)).select("kind", "label", "score") for k in range(FOLDS)]
    return reduce(DataFrame.union, parts)


def fit_selector(spark: SparkSession, rows: int = 3000, min_precision: float = 0.97) -> tuple[PipelineModel, dict[str, float]]:
    """The fitted trees, and for each kind the lowest score at which examples of unseen patterns reach ``min_precision``."""
    examples = labelled_examples(spark, rows)
    # At most a hundred steps for each kind reach the driver.
    steps = (held_out_scores(examples).groupBy("kind", F.floor(F.col("score") * 100).alias("step"))
             .agg(F.sum("label").alias("true"), F.count("*").alias("n")).orderBy(F.desc("step")).collect())
    thresholds = {}
    for kind in KINDS:
        true = n = 0
        for row in (r for r in steps if r.kind == kind):
            true, n = true + row.true, n + row.n
            if true >= min_precision * n and row.step >= 50:
                thresholds[kind] = row.step / 100
    return _fit(examples), thresholds


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id``, and ``fixed`` and ``added``, arrays of ``kind_no``, ``start``, ``end``, ``kind`` and ``score``."""
    texts = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    found = stored(_matches(texts, FIXED | PROPOSED), "personal-data")
    spans = stored(_spans(found), "personal-data-spans")

    model, thresholds = fit_selector(docs.sparkSession)
    threshold = F.coalesce(*[F.when(F.col("kind") == k, t) for k, t in thresholds.items()], F.lit(2.0))
    chosen = _scored(model, spans.where("not fixed")).where(F.col("score") >= threshold)
    fixed = spans.where("fixed").withColumns({"kind": F.col("pattern"), "score": F.lit(1.0)})
    number = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind")).cast("int")
    span = F.struct(number.alias("kind_no"), "start", "end", "kind", "score")
    both = fixed.select("row", "fixed", span.alias("span")).union(chosen.select("row", "fixed", span.alias("span")))
    listed = both.groupBy("row").agg(*[F.array_sort(F.collect_set(F.when(which, F.col("span")))).alias(name)
                                       for name, which in (("fixed", F.col("fixed")), ("added", ~F.col("fixed")))])
    none = F.array().cast(listed.schema["fixed"].dataType)
    return found.select("row", "id").join(listed, "row", "left").select("id", *[F.coalesce(c, none).alias(c) for c in ("fixed", "added")])
