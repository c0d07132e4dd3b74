"""Licence notices in documents, by a trained paragraph classifier.

Every line of every document is turned into hashed word pairs and
single words, and a logistic regression names its licence family or none.  It is
trained on the notices below, each in many variants with words left out, and on a
bounded sample of the documents' own paragraphs that mention no licence.

A paragraph that shares hardly any word pair with the notices of its family is no
licence.  Of the others, a prediction is confirmed when its probability reaches a threshold calibrated on
held-out variants and the paragraph shares most word pairs of one of the
family's notices.  What is not confirmed is of the class ``unknown``.

A notice can be wrapped over several lines.  So neighbouring lines are also joined
and classified as one: first those between which a word pair of a notice goes on,
then all lines up to the next blank one.  A joined paragraph is reported when it is
confirmed and none of its parts shares enough with a notice of the family by itself.

Defined results for odd input: null and empty texts have no paragraphs with
words; repeated rows give their paragraphs once each; an empty table gives an empty
result.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Callable

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, functions as F

from commentpulse.llm.common import stored

#: Notices by which works commonly state their licence.
NOTICES = {
    "apache": ["Licensed under the Apache License, Version 2.0",
               "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License",
               "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS"],
    "mit": ["Released under the MIT License", "This project is licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "bsd": ["Released under the BSD License", "Licensed under the 3-Clause BSD License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "You should have received a copy of the GNU General Public License along with this program"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 2.1",
             "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License"],
    "mpl": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0", "Licensed under the Mozilla Public License"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"],
    "public-domain": ["This work is dedicated to the public domain under CC0 1.0", "This is free and unencumbered software released into the public domain"],
    "reserved": ["All rights reserved", "Copyright 2020 by the author. All rights reserved", "All rights reserved. No part of this publication may be reproduced without permission"],
}
NONE = "none"
CLASSES = [NONE, *NOTICES]
#: Paragraphs with these words are left out of the examples of class none.
ABOUT_LICENCES = r"(?i)licen[sc]|copyright|rights reserved|public domain|creative commons|free software|warrant"
BUCKETS = 1 << 13
#: Share of a notice's word pairs below which a paragraph is no licence at all.
LEAST_SIMILARITY = 0.2


def _words(text: Column) -> Column:
    """Lower-case words without numbers, as a family does not depend on its version."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"\p{L}+"), F.lit(0))


def _pairs(words: str | Column) -> Column:
    return F.slice(F.transform(words, lambda w, i: F.concat_ws(" ", w, F.get(words, i + 1))), F.lit(1), F.greatest(F.size(words) - 1, F.lit(0)))


def _once(table: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column that is computed once per row: a generator keeps the planner from copying it into later filters."""
    return table.select("*", F.explode(F.array(value)).alias(name))


def _terms(table: DataFrame) -> DataFrame:
    """Adds ``pairs`` and ``terms`` (words and pairs) to a table with ``words``."""
    return _once(table, "pairs", _pairs("words")).withColumn("terms", F.concat("words", "pairs"))


def _notice_pairs() -> list[str]:
    """All word pairs of the notices."""
    words = [re.findall(r"[a-z]+", n.lower()) for own in NOTICES.values() for n in own]
    return sorted({f"{a} {b}" for w in words for a, b in itertools.pairwise(w)})


def _paragraphs(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("paragraph", "text"))


def _joined(table: DataFrame, parts: str, name: str, goes_on: Callable[[Column, Column], Column]) -> DataFrame:
    """Adds an array with the runs of those ``parts`` that go on in the next: first line, text, and the texts of the parts."""
    starts = F.filter(F.transform(parts, lambda x, i: F.when((i == 0) | ~goes_on(F.get(parts, i - 1)["text"], x["text"]), i)), lambda i: i.isNotNull())
    table = _once(table, "starts", starts)
    runs = F.transform("starts", lambda s, k: F.slice(parts, s + 1, F.coalesce(F.get("starts", k + 1), F.size(parts)) - s))
    table = _once(_once(table, "runs", runs), "texts", F.transform("runs", lambda run: F.transform(run, lambda x: x["text"])))
    joined = F.transform("texts", lambda own, k: F.struct(F.get(F.get("runs", k), 0)["line"].alias("line"), F.array_join(own, "\n").alias("text"), own.alias("parts")))
    return _once(table, name, joined).drop("starts", "runs", "texts")


def _lines_and_joined(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Single lines, without ``parts``, and paragraphs joined from several ``parts``; ``paragraph`` is the first line's number."""
    def wrapped(above: Column, below: Column) -> Column:
        pair = F.concat_ws(" ", F.regexp_extract(above, r"(?<!\p{L})(\p{L}++)\P{L}*+$", 1), F.regexp_extract(below, r"^\P{L}*+(\p{L}++)", 1))
        return F.lower(pair).isin(_notice_pairs())

    numbered = F.transform(F.split(text_col, "\n"), lambda x, i: F.struct(i.alias("line"), x.alias("text"), F.array().cast("array<string>").alias("parts")))
    table = docs.select(F.col(id_col).alias("id"), F.explode(F.array(numbered)).alias("lines"))
    table = _joined(table, "lines", "wrapped", wrapped)
    table = _joined(table, "wrapped", "blocks", lambda above, below: above.rlike(r"\S") & below.rlike(r"\S"))
    several = F.filter(F.concat("wrapped", "blocks"), lambda x: F.size(x["parts"]) > 1)
    return table.select("id", F.explode(F.concat("lines", several)).alias("x")).select("id", F.col("x.line").alias("paragraph"), "x.text", "x.parts")


def _examples(docs: DataFrame, id_col: str, text_col: str, variants: int, background: int) -> DataFrame:
    """Labelled ``words``: variants of the notices, and about ``background`` paragraphs of the documents."""
    spark = docs.sparkSession
    notices = spark.createDataFrame([(float(CLASSES.index(k)), n) for k, own in NOTICES.items() for n in own], "label double, text string")
    drawn = notices.withColumn("words", _words(F.col("text"))).withColumn("variant", F.explode(F.sequence(F.lit(0), F.lit(variants - 1))))
    # The first variant is the notice itself; the others lose about a seventh of their words.
    kept = F.filter("words", lambda w, i: (F.col("variant") == 0) | (F.pmod(F.xxhash64("variant", w, i), F.lit(7)) > 0))
    share = min(1.0, background / max(1, docs.count()))
    sampled = docs.where(F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_000)) < int(share * 1_000_000))
    plain = _paragraphs(sampled, id_col, text_col).where(~F.col("text").rlike(ABOUT_LICENCES)).groupBy("id").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    return drawn.select("label", kept.alias("words")).union(plain.select(F.lit(0.0), _words(F.col("text"))))


def _scored(model: PipelineModel, table: DataFrame) -> DataFrame:
    """Adds the class number ``predicted``, its probability and that of class none."""
    p = _once(model.transform(table).select(*table.columns, "probability"), "p", vector_to_array("probability"))
    best = F.array_max("p")
    return p.select(*table.columns, (F.array_position("p", best) - 1).cast("int").alias("predicted"), best.alias("probability"), F.get("p", 0).alias("p_none"))


def fit_licence_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", variants: int = 24,
                      background: int = 2000, min_precision: float = 0.98) -> tuple[PipelineModel, float]:
    """The classifier, and the lowest probability at which held-out variants are named right with ``min_precision``."""
    examples = stored(_terms(_examples(docs, id_col, text_col, variants, background)), "licence-examples")
    held_out = F.pmod(F.xxhash64("words"), F.lit(4)) == 0
    hashing = HashingTF(inputCol="terms", outputCol="features", numFeatures=BUCKETS, binary=True)
    fitted = LogisticRegression(regParam=0.002, maxIter=40, family="multinomial").fit(hashing.transform(examples.where(~held_out)))
    model = PipelineModel([hashing, fitted])
    # At most a hundred steps reach the driver.
    steps = (_scored(model, examples.where(held_out)).where("predicted > 0").groupBy(F.floor(F.col("probability") * 100).alias("step"))
             .agg(F.sum((F.col("predicted") == F.col("label")).cast("int")).alias("true"), F.count("*").alias("n")).orderBy(F.desc("step")).collect())
    threshold, true, n = 1.0, 0, 0
    for row in steps:
        true, n = true + row.true, n + row.n
        if true >= min_precision * n:
            threshold = row.step / 100
    return model, threshold


def scan_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_similarity: float = 0.6, **fit_options: object) -> DataFrame:
    """One row per licence line or joined paragraph: ``id``, ``paragraph``, ``text``, ``family`` (or ``unknown``), ``probability`` and ``similarity``.

    ``similarity`` is the share of a notice's word pairs found in the paragraph, for the notice of the family that fits best.
    """
    model, threshold = fit_licence_model(docs, id_col, text_col, **fit_options)
    # A paragraph without any word pair of the notices has a similarity of 0 and needs no prediction.
    paragraphs = _terms(_once(_lines_and_joined(docs, id_col, text_col), "words", _words(F.col("text"))))
    paragraphs = paragraphs.where(F.arrays_overlap("pairs", F.array(*map(F.lit, _notice_pairs()))))
    found = _scored(model, paragraphs).where("predicted > 0 and p_none < 0.5")
    notices = docs.sparkSession.createDataFrame([(CLASSES.index(k), n) for k, own in NOTICES.items() for n in own], "predicted int, notice string")
    notices = (notices.withColumn("words", _words(F.col("notice"))).select("predicted", F.array_distinct(_pairs("words")).alias("own"))
               .groupBy("predicted").agg(F.collect_list("own").alias("notices")))
    compared = found.join(F.broadcast(notices), "predicted")  # one row per family
    similar = lambda pairs: F.array_max(F.transform("notices", lambda own: F.size(F.array_intersect(own, pairs)) / F.size(own)))
    compared = _once(compared, "similarity", similar("pairs")).where(F.col("similarity") >= LEAST_SIMILARITY)
    compared = _once(compared, "part_words", F.transform("parts", _words))
    settled = F.exists("part_words", lambda words: similar(_pairs(words)) >= min_similarity)
    confirmed = (F.col("probability") >= threshold) & (F.col("similarity") >= min_similarity)
    family = F.when(confirmed, F.get(F.array(*map(F.lit, CLASSES)), F.col("predicted"))).otherwise("unknown")
    compared = compared.where((F.size("parts") == 0) | (confirmed & ~settled))
    return compared.select("id", "paragraph", "text", family.alias("family"), "probability", "similarity")
