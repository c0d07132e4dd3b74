"""Spelling variants: words one edit apart, each led to the frequent form it most likely stands for.

A word and its variant share at least one half: an edit falls into one half
only.  So each word is searched twice in an index of the vocabulary, once from
its start and once from its end.  The near half must match exactly, and the
search goes on across the far half with one error allowed.

The index is an FM-index in both directions.  It holds the words between
delimiters, and a search narrows a range of suffix ranks letter by letter.
Spark deals the vocabulary out by halves of words, so that each index holds a
bounded number of words and all that a search can find.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import broadcast_if_small, lower_ascii, stored

# Runs of Latin letters; in 1 of SLIP_EVERY (document, run) pairs one letter is lost.
LETTERS = r"[A-Za-zÀ-ÿ]"
SLIP_EVERY = 199
MIN_LETTERS, MIN_COUNT = 6, 5
# A word is a variant of a near word that is at least so many times as frequent.
FORM_RATIO = 5
# Words in one index; the words of a half that more of them share are dealt to several.
INDEX_WORDS = 50_000
# Searches that run side by side.
SEARCHES = 20_000


def with_slips(run: Column, doc_id: Column) -> Column:
    """The run, without one letter where a checksum of document and run is divisible by ``SLIP_EVERY``."""
    h = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), run).cast("binary"))
    at = (h % F.length(run)).cast("int")
    return F.when(h % SLIP_EVERY == 0, F.concat(F.substring(run, F.lit(1), at), F.substring(run, at + 2, F.length(run)))).otherwise(run)


def count_words(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", slips: bool = False) -> DataFrame:
    """``word`` and ``n`` for runs of at least ``MIN_LETTERS`` letters found at least ``MIN_COUNT`` times."""
    runs = docs.select(F.col(id_col).alias("id"), F.explode(F.regexp_extract_all(text_col, F.lit(f"{LETTERS}{{{MIN_LETTERS},}}"), F.lit(0))).alias("run"))
    word = lower_ascii(F.col("run"))
    if slips:
        runs = runs.select("id", word.alias("run"))
        word = with_slips(F.col("run"), F.col("id"))
    return (runs.select(word.alias("word")).where(F.length("word") >= MIN_LETTERS)
            .groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COUNT))


class WordIndex:
    """FM-index of words, for searches that read a word from its first letter on.

    The words are stored backwards between delimiters, as such an index narrows
    its range by one letter to the left at a time.
    """

    def __init__(self, words: list[str]):
        text = np.frombuffer(("\0" + "".join(w[::-1] + "\0" for w in words)).encode("utf-32-le"), np.uint32)
        self.letters, text = np.unique(text, return_inverse=True)
        self.size = len(text)
        # Suffixes are ranked by as many letters as a search can read.
        rank, known, deepest = text.astype(np.int64), 1, max(map(len, words)) + 3
        while known < deepest:
            later = np.zeros(self.size, np.int64)
            later[:-known] = rank[known:] + 1
            rank = np.unique(rank * (self.size + 1) + later, return_inverse=True)[1]
            known *= 2
        self.suffixes = np.argsort(rank, kind="stable")
        before = text[self.suffixes - 1].astype(np.int64)
        self._steps = np.sort(before * (self.size + 1) + np.arange(self.size))
        self._word = np.cumsum(text == 0) - 1

    def extend(self, letter: np.ndarray | int, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffix ranks after one more letter."""
        base = np.asarray(letter, np.int64) * (self.size + 1)
        return self._steps.searchsorted(base + low), self._steps.searchsorted(base + high)

    def near(self, words: list[str], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``words``, indexed word) one edit apart whose first ``exact`` letters agree."""
        flat = np.frombuffer("".join(w + "\0" for w in words).encode("utf-32-le"), np.uint32)
        flat = np.where(np.isin(flat, self.letters), np.searchsorted(self.letters, flat), len(self.letters)).astype(np.int64)
        length = np.fromiter(map(len, words), np.int64, len(words))
        start = np.cumsum(length + 1) - length - 1
        who, zero = np.arange(len(words)), np.zeros(len(words), np.int64)
        low, high = self.extend(0, zero, zero + self.size)
        branches = []  # searches that have had their error: word, letters read, range

        def branch(at, read, lo, hi):
            open_ = hi > lo
            branches.append((at[open_], read[open_], lo[open_], hi[open_]))

        for read in range(int(length.max(initial=0)) + 1):
            may_err = exact[who] <= read
            at, lo, hi = who[may_err], low[may_err], high[may_err]
            own, more = flat[start[at] + read], length[at] > read
            if len(at):
                branch(at[more], np.full(more.sum(), read + 1), lo[more], hi[more])  # the word has one letter more
                for letter in range(1, len(self.letters)):
                    new_lo, new_hi = self.extend(letter, lo, hi)
                    branch(at, np.full(len(at), read), new_lo, new_hi)  # the other has one letter more
                    other = more & (own != letter)
                    branch(at[other], np.full(other.sum(), read + 1), new_lo[other], new_hi[other])
            low, high = self.extend(flat[start[who] + read], low, high)
            going = (high > low) & (length[who] > read)
            who, low, high = who[going], low[going], high[going]
            if not len(who):
                break
        found = []
        at, read, low, high = (np.concatenate(x) for x in zip(*branches)) if branches else (zero[:0],) * 4
        while len(at):
            low, high = self.extend(flat[start[at] + read], low, high)
            ended = (read == length[at]) & (high > low)
            found.append(np.stack([at[ended], self._word[self.suffixes[low[ended]]]]))
            going = (read < length[at]) & (high > low)
            at, read, low, high = at[going], read[going] + 1, low[going], high[going]
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return pairs[0], pairs[1]


def _near_in_group(rows: pd.DataFrame, from_end: bool) -> pd.DataFrame:
    """For each word that asks: how many listed words are near, and the most frequent of them.

    Words that also share the first half are left to the searches from the start.
    """
    listed = rows[rows["listed"]].drop_duplicates("word").sort_values("word", ignore_index=True)
    known, counts = listed["word"].tolist(), listed["n"].to_numpy()
    turn = (lambda w: w[::-1]) if from_end else (lambda w: w)
    # Neighbouring searches then read neighbouring parts of the index.
    asking = rows.loc[rows["asks"], ["word", "n"]].drop_duplicates("word").sort_values("word", key=lambda w: w.map(turn))
    index = WordIndex([turn(w) for w in known]) if known else None
    parts = []
    for begin in range(0, len(asking), SEARCHES):
        part = asking.iloc[begin:begin + SEARCHES]
        words = part["word"].tolist()
        half = np.array([len(w) - len(w) // 2 if from_end else len(w) // 2 for w in words])
        at, near = index.near([turn(w) for w in words], half) if index else (np.zeros(0, np.int64),) * 2
        if from_end:
            new = np.fromiter((words[a][:len(words[a]) // 2] != known[b][:len(words[a]) // 2] for a, b in zip(at, near)), bool, len(at))
            at, near = at[new], near[new]
        order = np.lexsort((near, -counts[near], at))
        at, near = at[order], near[order]
        first = np.flatnonzero(np.diff(at, prepend=-1))
        out = part.assign(n_near=np.bincount(at, minlength=len(words)), near=None, near_n=pd.array([None] * len(words), "Int64"))
        out.iloc[at[first], 3] = [known[b] for b in near[first]]
        out.iloc[at[first], 4] = counts[near[first]]
        parts.append(out)
    return pd.concat(parts) if parts else asking.assign(n_near=0, near=None, near_n=None)


def _search_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows arrive sorted by side and group; whole groups are indexed together up to the size of an index."""
    waiting = None
    for rows in batches:
        waiting = rows if waiting is None else pd.concat([waiting, rows], ignore_index=True)
        if len(waiting) >= INDEX_WORDS:
            last = waiting.iloc[-1]
            complete = ~((waiting["from_end"] == last["from_end"]) & (waiting["half"] == last["half"]) & (waiting["part"] == last["part"]))
            for from_end, group in waiting[complete].groupby("from_end"):
                yield _near_in_group(group, from_end)
            waiting = waiting[~complete]
    if waiting is not None:
        for from_end, group in waiting.groupby("from_end"):
            yield _near_in_group(group, from_end)


def near_words(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """``word``, ``n``, ``n_near`` (words one edit away) and ``best``, the most frequent of these, for every word."""
    size = F.length("word")
    halves = []
    for from_end in (False, True):
        # Halves as long as those of words that have one letter less, as many, or one more.
        lengths = [F.floor((size + d + int(from_end)) / 2).cast("int") for d in (-1, 0, 1)]
        halves += [F.struct(F.lit(from_end).alias("from_end"), k.alias("length"), (k == lengths[1]).alias("asks")) for k in lengths]
    rows = vocabulary.select("word", "n", F.explode(F.array_distinct(F.array(*halves))).alias("h"))
    half = F.when(F.col("h.from_end"), F.expr("right(word, h.length)")).otherwise(F.expr("left(word, h.length)"))
    rows = rows.select("word", "n", "h.from_end", "h.asks", half.alias("half"))
    large = (rows.groupBy("from_end", "half").agg(F.ceil(F.count(F.lit(1)) / index_words).cast("int").alias("parts"))
             .where("parts > 1"))
    # The words of a very common half are listed in several indexes, and each search visits them all.
    rows = rows.join(broadcast_if_small(stored(large, "common-halves")), ["from_end", "half"], "left")
    own = F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    rows = (rows.withColumn("own", own).withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
            .withColumn("listed", F.col("part") == F.col("own")).where("asks or listed"))
    found = (rows.select("from_end", "half", "part", "asks", "listed", "word", "n").repartition("from_end", "half", "part")
             .sortWithinPartitions("from_end", "half", "part")
             .mapInPandas(_search_groups, "word string, n bigint, n_near bigint, near string, near_n bigint"))
    best = F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("less"), "near"))
    return found.groupBy("word").agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the end of its chain of forms, for words that have a form.

    Each step reaches a form that is ``FORM_RATIO`` times as frequent, so the
    largest count bounds the length of all chains.  Each round doubles the
    steps taken.
    """
    links = forms.where("form is not null").select("word", F.col("form").alias("root"))
    most = forms.agg(F.max("n")).first()[0] or 1
    longest = max(1, int(math.log(most, FORM_RATIO)))
    for _ in range(math.ceil(math.log2(longest))):
        links = stored(links, "forms")
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        links = links.join(onward, "root", "left").select("word", F.coalesce("further", "root").alias("root"))
    return links


def spelling_variants(vocabulary: DataFrame, index_words: int = INDEX_WORDS) -> DataFrame:
    """Each word of a vocabulary (``word``, ``n``; words are distinct) with its ``form`` and ``root``.

    ``form`` is the most frequent word one edit away (ties: the first in code
    point order) if it is at least ``FORM_RATIO`` times as frequent, else null.
    ``root`` is reached by following forms; a word without a form is its own.
    Other columns are ``n``, ``n_near`` and ``form_n``.  An empty table gives none.
    """
    near = near_words(stored(vocabulary.select("word", "n"), "vocabulary"), index_words)
    leads = -F.col("best.less") >= FORM_RATIO * F.col("n")
    forms = stored(near.select("word", "n", "n_near", F.when(leads, F.col("best.near")).alias("form"),
                               F.when(leads, -F.col("best.less")).alias("form_n")), "near-words")
    return (forms.join(_last_forms(forms), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))
