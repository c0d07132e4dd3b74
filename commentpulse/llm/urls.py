"""URL filter: rules where they apply, else a character language model for each side.

One smoothed variable-order Markov model is counted over the URLs that the rules
allow and one over those that they block.  Any other URL is judged by the
difference of its two log-likelihoods per character, against a threshold that
is calibrated on labelled URLs that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import lower_ascii, stored

ALLOW, BLOCK = "allow", "block"
# Longest context in characters, and the size of the character inventory that unseen characters share.
CONTEXT = 5
ALPHABET = 256
# Models of at most this many character runs are sent to the tasks; larger ones stay tables, joined with the URLs.
MAX_RUNS = 500_000
# Scores are binned for calibration: this many bins per unit, within this distance from 0.
BINS, FARTHEST = 100, 10
_MIX = np.uint64(0x9E3779B97F4A7C15)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A to Z lower-cased, and path; both empty for a null URL or one without ``://``."""
    part = lambda group: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", group), F.lit(""))
    return lower_ascii(part(1)), part(2)


def matching_rule(host: Column, path: Column, rules: list[tuple[str, str]]) -> Column:
    """The longest of the (rule, verdict) pairs that fits, as a struct, or null.

    A rule is a host and a path, such as ``example.net/en/``.  It fits the host
    itself and all its subdomains, for paths that start with the rule's.
    """
    fitting = []
    for rule, verdict in sorted(rules, key=lambda r: (-len(r[0]), r[0])):
        name, slash, start = rule.partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))))
    return F.coalesce(*fitting, F.lit(None).cast("struct<rule:string,verdict:string>"))


def _runs(urls: pd.Series) -> tuple[np.ndarray, np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Row and validity of every character, and hashes of the runs that end there: with and without that character.

    Each URL stands behind ``CONTEXT`` blanks, so its first characters have contexts of their own.
    """
    texts = (" " * CONTEXT + urls.fillna("")).tolist()
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    row = np.repeat(np.arange(len(texts)), lengths)
    real = np.arange(len(codes)) - np.repeat(np.cumsum(lengths) - lengths, lengths) >= CONTEXT
    contexts, runs = [np.zeros(len(codes), np.uint64)], []
    for size in range(CONTEXT + 1):
        # The context is mixed once more before the character joins it; else doubled characters would all hash alike.
        before = (contexts[-1] ^ (contexts[-1] >> np.uint64(32))) * _MIX
        runs.append(((before ^ codes) * _MIX) ^ np.uint64(size + 1))
        if size < CONTEXT:
            earlier = np.concatenate([np.zeros(size + 1, np.uint64), codes[:-(size + 1)]]) if len(codes) else codes
            contexts.append((contexts[-1] ^ earlier) * _MIX + np.uint64(size + 1))
    return row, real, contexts, runs


@dataclass
class UrlModel:
    """Counts per side (allowed, blocked) of runs and contexts, sorted by hash, and the calibrated threshold."""

    runs: np.ndarray
    run_counts: np.ndarray
    contexts: np.ndarray
    context_counts: np.ndarray
    followers: np.ndarray
    threshold: float = 0.0

    @staticmethod
    def _at(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        if not len(keys):
            return np.zeros((len(wanted), 2))
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted)[:, None], values[at], 0)

    def scores(self, urls: pd.Series) -> np.ndarray:
        """Log-likelihood as an allowed URL less that as a blocked one, per character; 0 without characters."""
        row, real, contexts, runs = _runs(urls)
        row, p = row[real], np.full((int(real.sum()), 2), 1 / ALPHABET)
        for context, run in zip(contexts, runs):
            total, kinds = (self._at(self.contexts, v, context[real]) for v in (self.context_counts, self.followers))
            seen = self._at(self.runs, self.run_counts, run[real])
            p = np.where(total > 0, (seen + kinds * p) / np.maximum(total + kinds, 1), p)  # Witten-Bell smoothing
        ratio = np.log(p[:, 0]) - np.log(p[:, 1])
        return np.bincount(row, ratio, len(urls)) / np.maximum(np.bincount(row, minlength=len(urls)), 1)


@dataclass
class StoredUrlModel:
    """The same counts as two tables, for models too large for one machine, and the calibrated threshold.

    ``runs`` has the columns run, allowed and blocked; ``contexts`` has context, the
    two totals and the numbers of different followers on each side.
    """

    runs: DataFrame
    contexts: DataFrame
    threshold: float = 0.0

    def window_scores(self, windows: DataFrame) -> DataFrame:
        """``window`` and ``ratio``, the log-likelihood of its last character as allowed less that as blocked."""
        sizes = windows.select("window", F.posexplode(F.arrays_zip("runs", "contexts")).alias("size", "at"))
        found = (sizes.select("window", "size", F.col("at.runs").alias("run"), F.col("at.contexts").alias("context"))
                 .join(self.runs, "run", "left").join(self.contexts, "context", "left"))
        steps = found.na.fill(0).groupBy("window").agg(F.array_sort(F.collect_list(F.struct("size", *[
            c for c in found.columns if c not in ("window", "size", "run", "context")]))).alias("steps"))

        def likelihood(side: str) -> Column:
            smoothed = lambda p, s: (s[side] + s[f"{side}_kinds"] * p) / (s[f"{side}_total"] + s[f"{side}_kinds"])
            return F.aggregate("steps", F.lit(1 / ALPHABET), lambda p, s: F.when(s[f"{side}_total"] > 0, smoothed(p, s)).otherwise(p))

        return steps.select("window", (F.log(likelihood("allowed")) - F.log(likelihood("blocked"))).alias("ratio"))

    def with_scores(self, urls: DataFrame) -> DataFrame:
        """``urls`` with a column ``score``, as ``UrlModel.scores`` gives it.

        A character's likelihood depends on the few characters up to it, its window,
        so each different window is looked up once, however many URLs share it.
        """
        texts = stored(urls.where("url != ''").select("url").distinct().withColumn("id", F.monotonically_increasing_id()), "urls")
        windows = (texts.mapInPandas(_distinct_windows, "window bigint, runs array<bigint>, contexts array<bigint>")
                   .dropDuplicates(["window"]))
        scores = (texts.mapInPandas(_url_windows, "id bigint, window bigint, n bigint").join(self.window_scores(windows), "window")
                  .groupBy("id").agg((F.sum(F.col("n") * F.col("ratio")) / F.sum("n")).alias("score")))
        return (urls.join(texts.join(scores, "id").select("url", "score"), "url", "left")
                .select(*urls.columns, F.coalesce("score", F.lit(0.0)).alias("score")))


def _distinct_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        _, real, contexts, runs = _runs(rows["url"])
        window, at = np.unique(runs[-1][real].view(np.int64), return_index=True)
        table = lambda hashes: list(np.stack([h[real][at] for h in hashes], axis=1).view(np.int64))
        yield pd.DataFrame({"window": window, "runs": table(runs), "contexts": table(contexts)})


def _url_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        row, real, _, runs = _runs(rows["url"])
        table = pd.DataFrame({"id": rows["id"].to_numpy()[row[real]], "window": runs[-1][real].view(np.int64)})
        yield table.groupby(["id", "window"], as_index=False).size().rename(columns={"size": "n"})


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        row, real, contexts, runs = _runs(rows["url"])
        allowed = (rows["verdict"] == ALLOW).to_numpy()[row[real]]
        table = pd.DataFrame({"run": np.concatenate([r[real] for r in runs]).view(np.int64),
                              "context": np.concatenate([c[real] for c in contexts]).view(np.int64),
                              "allowed": np.tile(allowed, len(runs))})
        table["blocked"] = ~table["allowed"]
        yield table.groupby(["run", "context"], as_index=False)[["allowed", "blocked"]].sum().astype("int64")


def _local_model(table: pd.DataFrame) -> UrlModel:
    counts = table[["allowed", "blocked"]].to_numpy()
    order = np.argsort(table["run"].to_numpy().view(np.uint64))
    contexts, group = np.unique(table["context"].to_numpy().view(np.uint64), return_inverse=True)
    per_context = lambda values: np.stack([np.bincount(group, values[:, side], len(contexts)) for side in (0, 1)], axis=1)
    return UrlModel(table["run"].to_numpy().view(np.uint64)[order], counts[order], contexts, per_context(counts), per_context(counts > 0))


def _stored_model(counted: DataFrame) -> StoredUrlModel:
    counted = stored(counted, "url-runs")
    contexts = counted.groupBy("context").agg(*[c for side in ("allowed", "blocked") for c in (
        F.sum(side).alias(f"{side}_total"), F.count_if(F.col(side) > 0).alias(f"{side}_kinds"))])
    return StoredUrlModel(counted.drop("context"), stored(contexts, "url-contexts"))


def fit_url_model(labelled: DataFrame, max_runs: int = MAX_RUNS) -> UrlModel | StoredUrlModel:
    """Both models and the threshold from all rows of ``url`` and ``verdict`` (allow or block).

    One row in five, chosen by a hash of its URL, is held out to calibrate the
    threshold, the score at which the two sides' error rates add up to least.
    Runs are counted by Spark, and all of them count: up to ``max_runs`` go to
    the driver and the tasks, more stay in tables.  Without URLs of both sides every URL passes.
    """
    rows = labelled.where(F.col("url").isNotNull()).select("url", "verdict")
    held_out = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    counted = (rows.where(~held_out).mapInPandas(_count_runs, "run bigint, context bigint, allowed bigint, blocked bigint")
               .groupBy("run", "context").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    table = counted.limit(max_runs + 1).toPandas()
    model = _local_model(table) if len(table) <= max_runs else _stored_model(counted)
    sides = table[["allowed", "blocked"]].sum() if len(table) <= max_runs else pd.Series(model.runs.agg(F.sum("allowed"), F.sum("blocked")).first())
    edge = FARTHEST * BINS
    binned = F.floor(F.least(F.greatest(F.col("score"), F.lit(-FARTHEST)), F.lit(FARTHEST)) * BINS)
    bins = (with_url_scores(rows.where(held_out), model).groupBy(binned.cast("int").alias("bin"))
            .agg(F.count_if(F.col("verdict") == ALLOW).alias("allowed"), F.count_if(F.col("verdict") == BLOCK).alias("blocked")).toPandas())
    found = np.zeros((2 * edge + 1, 2))
    found[bins["bin"] + edge] = bins[["allowed", "blocked"]]
    if not (sides.all() and found.sum(axis=0).all()):
        model.threshold = -np.inf
        return model
    share = found / found.sum(axis=0)
    # errors[i]: allowed URLs below bin i, and blocked ones from it on; of equal bins the middle one.
    errors = np.cumsum(share[:, 0]) - share[:, 0] + np.cumsum(share[::-1, 1])[::-1]
    best = np.flatnonzero(np.isclose(errors, errors.min()))
    model.threshold = (best[len(best) // 2] - edge) / BINS
    return model


def with_url_scores(urls: DataFrame, model: UrlModel | StoredUrlModel) -> DataFrame:
    """``urls`` with a column ``score``; a null URL scores 0."""
    if isinstance(model, StoredUrlModel):
        return model.with_scores(urls)
    shared = urls.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(shared.value.scores(batch))

    return urls.withColumn("score", score("url"))


def judge_urls(pages: DataFrame, rules: list[tuple[str, str]], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id``, ``host``, ``path``, ``rule``, ``verdict`` and the models' ``score`` for every row.

    The URLs that a rule decides are the labelled examples.  Repeated rows stay;
    a null URL or id is no exception, an empty table gives none, and other
    columns are not read.
    """
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))
    rows = rows.select("*", *[part.alias(name) for part, name in zip(url_parts(F.col("url")), ("host", "path"))])
    rows = rows.withColumn("match", matching_rule(F.col("host"), F.col("path"), rules))
    model = fit_url_model(rows.where("match is not null").select("url", "match.verdict"))
    judged = F.when(F.col("score") < F.lit(model.threshold), BLOCK).otherwise(ALLOW)
    return with_url_scores(rows, model).select(
        "id", "host", "path", "match.rule", F.coalesce("match.verdict", judged).alias("verdict"), "score")
