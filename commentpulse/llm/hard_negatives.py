"""Hard negatives: for an anchor and a positive, the best-scoring rows of other labels in a band below the positive.

Maximum inner products are found with shared candidate lists.  Anchors are
clustered by direction.  For each cluster, candidates are sorted once by the
largest inner product that any member could reach, from the candidate's norm
and its angle to the cluster's centre less the cluster's own radius.  Every
member walks that list and stops where the bound proves that no later
candidate can enter its results, so the results are exact.

Anchors are a stated query set.  They go to the tasks in blocks of bounded
size, and each block meets all candidates where these are read.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window, functions as F

# Anchors in a block, anchors per cluster on average, and rounds of clustering.
ANCHOR_BLOCK, CLUSTER_SIZE, CLUSTER_ROUNDS = 10_000, 50, 8
# Candidates that share one sorted list, and how many of it are scored at a time.
LIST_ROWS, STRIDE = 50_000, 1_000
# Sums beyond this are not exact in double precision.
EXACT = 2.0 ** 53
# Room for rounding in the bounds.
SLACK = 1e-6
FOUND = "anchor bigint, query int, other bigint, score bigint"


def _matrix(vectors: pd.Series, width: int = 0) -> np.ndarray:
    """Vectors as rows; missing trailing components are 0."""
    width = max([width, *map(len, vectors)])
    if all(len(v) == width for v in vectors) and len(vectors):
        return np.stack(vectors.to_list()).astype(float)
    out = np.zeros((len(vectors), width))
    for row, vector in zip(out, vectors):
        row[:len(vector)] = vector
    return out


def _directions(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return vectors / np.maximum(norms, 1e-300)[:, None], norms


@dataclass
class AnchorBlock:
    """Anchors with their clusters, and what each searches for.

    Query q belongs to anchor ``owner[q]`` and wants scores from ``low[q]`` to
    ``high[q]``; owners ascend.
    """

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    centres: np.ndarray
    cluster: np.ndarray
    radius: np.ndarray
    owner: np.ndarray
    low: np.ndarray
    high: np.ndarray


def cluster_anchors(rows: pd.DataFrame) -> AnchorBlock:
    """Cluster a block of anchors by direction; each of them has one query without limits."""
    rows = rows.drop_duplicates("id")
    vectors = _matrix(rows["vector"])
    directions, norms = _directions(vectors)
    centres = directions[:: CLUSTER_SIZE].copy()
    for _ in range(CLUSTER_ROUNDS):
        cluster = np.argmax(directions @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, cluster, directions)
        moved, size = _directions(sums)
        centres = np.where(size[:, None] > 0, moved, centres)
    cluster = np.argmax(directions @ centres.T, axis=1)
    angle = np.arccos(np.clip((directions * centres[cluster]).sum(axis=1), -1, 1))
    radius = np.zeros(len(centres))
    np.maximum.at(radius, cluster, np.where(norms > 0, angle, 0))
    n = len(rows)
    return AnchorBlock(rows["id"].to_numpy(), rows["label"].to_numpy(), vectors, norms, centres, cluster, radius,
                       np.arange(n), np.full(n, -np.inf), np.full(n, np.inf))


class _Best:
    """The k best (score, id) of each query; higher scores first, then smaller ids."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.query, self.score, self.other = np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64)
        self.last = np.full(queries, -np.inf)

    def add(self, query: np.ndarray, score: np.ndarray, other: np.ndarray) -> None:
        touched = np.zeros(len(self.last), bool)
        touched[query] = True
        old = touched[self.query]
        q, s, o = (np.concatenate([a[old], b]) for a, b in ((self.query, query), (self.score, score), (self.other, other)))
        order = np.lexsort((o, -s, q))
        q, s, o = q[order], s[order], o[order]
        new = np.ones(len(q), bool)  # a repeated row counts once
        new[1:] = (q[1:] != q[:-1]) | (s[1:] != s[:-1]) | (o[1:] != o[:-1])
        q, s, o = q[new], s[new], o[new]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        self.last[q[rank == self.k - 1]] = s[rank == self.k - 1]
        top = rank < self.k
        self.query, self.score, self.other = (
            np.concatenate([a[~old], b[top]]) for a, b in ((self.query, q), (self.score, s), (self.other, o)))


def _walk(block: AnchorBlock, best: _Best, same_label: bool, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
    """Let every anchor walk its cluster's list of these candidates."""
    directions, norms = _directions(vectors)
    to_centre = np.arccos(np.clip(directions @ block.centres.T, -1, 1))
    for c in np.unique(block.cluster):
        bound = norms * np.cos(np.clip(to_centre[:, c] - block.radius[c], 0, np.pi))
        listed = np.argsort(-bound)
        queries = np.flatnonzero(block.cluster[block.owner] == c)
        for start in range(0, len(listed), STRIDE):
            reach = block.norms[block.owner[queries]] * bound[listed[start]]
            reach += SLACK * (1 + block.norms[block.owner[queries]] * norms.max())
            queries = queries[reach >= np.maximum(best.last[queries], block.low[queries])]
            if not len(queries):
                break
            part = listed[start:start + STRIDE]
            anchors, own = np.unique(block.owner[queries], return_inverse=True)
            scores = block.vectors[anchors] @ vectors[part].T
            fits = (block.labels[anchors][:, None] == labels[part]) == same_label
            fits &= block.ids[anchors][:, None] != ids[part]
            scores = np.where(fits, scores, -np.inf)[own]
            wanted = (scores >= np.maximum(best.last, block.low)[queries][:, None]) & (scores <= block.high[queries][:, None])
            q, i = np.nonzero(wanted & np.isfinite(scores))
            best.add(queries[q], scores[q, i], ids[part[i]])


def _search(candidates: DataFrame, block: AnchorBlock, k: int, same_label: bool) -> DataFrame:
    """The k best candidates of each query of the block, as ``anchor``, ``query``, ``rank``, ``other`` and ``score``."""
    shared = candidates.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block = shared.value
        best, waiting, held = _Best(len(block.owner), k), [], 0

        def walk() -> None:
            rows = pd.concat(waiting)
            vectors = _matrix(rows["vector"], block.vectors.shape[1])
            anchors = np.pad(block.vectors, ((0, 0), (0, vectors.shape[1] - block.vectors.shape[1])))
            if np.abs(vectors).max(initial=0) * np.abs(anchors).sum(axis=1).max(initial=0) >= EXACT:
                raise ValueError("components are too large for exact scores; scale the vectors down")
            if vectors.shape[1] > block.vectors.shape[1]:  # a longer vector: its further components meet zeros
                vectors = vectors[:, :block.vectors.shape[1]]
            _walk(block, best, same_label, rows["id"].to_numpy(), rows["label"].to_numpy(), vectors)

        for rows in batches:
            waiting.append(rows)
            held += len(rows)
            if held >= LIST_ROWS:
                walk()
                waiting, held = [], 0
        if held:
            walk()
        yield pd.DataFrame({"anchor": block.ids[block.owner[best.query]], "query": best.query,
                            "other": best.other, "score": best.score.astype(np.int64)})

    order = Window.partitionBy("anchor", "query").orderBy(F.desc("score"), "other")
    return (candidates.mapInPandas(search, FOUND).repartition("anchor", "query").distinct()
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, label: F.Column, scale: int) -> DataFrame:
    """``id``, ``label`` and the vector in whole steps of 1/``scale``.

    Rows with a null id or label, a null vector, or a null or non-finite component take no part.
    """
    real = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col(id_col).isNotNull() & label.isNotNull() & F.col(vector_col).isNotNull() & real)
            .select(F.col(id_col).alias("id"), label.cast("bigint").alias("label"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("vector")))


def mine_hard_negatives(vectors: DataFrame, is_anchor: F.Column, n_positives: int = 5, n_negatives: int = 10,
                        band: tuple[int, int] = (30, 90), anchor_block: int = ANCHOR_BLOCK) -> DataFrame:
    """Hard negatives for each anchor and each of its positives.

    ``vectors`` comes from ``whole_vectors``; ``is_anchor`` selects the anchors
    by ``id``.  An anchor's positives are the ``n_positives`` best other rows of
    its label.  Its negatives for a positive are the ``n_negatives`` best rows of
    other labels whose score lies between the two percentages of the positive's
    score.  Equal scores are taken by the smaller id; repeated rows count once; an
    anchor without positives or a positive without negatives gives no rows, nor
    does an empty table.
    """
    anchors, spark = vectors.where(is_anchor), vectors.sparkSession
    blocks = -(-anchors.count() // anchor_block)
    found = [spark.createDataFrame([], "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint")]
    for number in range(blocks):
        block = cluster_anchors(anchors.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == number).toPandas())
        if not len(block.ids):
            continue
        positives = _search(vectors, block, n_positives, same_label=True).toPandas().sort_values(["query", "rank"], ignore_index=True)
        score = positives["score"].to_numpy()
        block.owner = positives["query"].to_numpy(np.int64)
        block.low, block.high = -(-band[0] * score // 100).astype(float), (band[1] * score // 100).astype(float)
        listed = spark.createDataFrame(positives.reset_index()[["index", "other", "score"]].set_axis(
            ["query", "positive_id", "positive_score"], axis=1), "query int, positive_id bigint, positive_score bigint")
        negatives = _search(vectors, block, n_negatives, same_label=False)
        found.append(negatives.join(F.broadcast(listed), "query").select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("other").alias("negative_id"),
            "positive_score", F.col("score").alias("negative_score")))
    return reduce(DataFrame.unionByName, found)
