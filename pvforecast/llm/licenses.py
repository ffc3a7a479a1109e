"""Finding license notices inside documents by MinHash bands over overlapping text windows.

Windows are twice as long as the notices of a size class and start half a window
apart, so a notice always lies whole in one of them and makes up a known part of
it. Bands of one minimum each then agree with high probability, and every match
is verified by exact shingle containment. A window can only agree with a notice
if it holds one of the shingles that are minima of the notice; documents without
any are passed over after one look. Notices under five words are found as they
stand.

Licenses often repeat each other's wording. Of two that match, one gives way if
the document lacks most of what only that one says.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from importlib.resources import files
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.common import ascii_lower, keep, read_corpus

MIN_PERCENT = 75
BANDS = 32
SHINGLE_WORDS = 5
MAX_TEMPLATES = 10_000

# Common license notices and their SPDX identifiers. More of them, and whole licenses, are in `license_texts`.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the License"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                       "provided that the following conditions are met"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
)


def license_templates() -> list[tuple[str, str]]:
    """License and text of every notice and whole license that is searched for by default."""
    folder = files("pvforecast.llm") / "license_texts"
    notices = [tuple(line.split("\t")) for line in (folder / "notices.tsv").read_text("utf-8").splitlines()]
    texts = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in folder.iterdir() if f.name.endswith(".txt")]
    return [*NOTICES, *notices, *sorted(texts)]


def _with_words(texts: DataFrame) -> DataFrame:
    """Add `words`, lower-cased. Going through `inline` splits a text once, not once for each use of its words."""
    words = F.filter(F.split(ascii_lower(F.col("text")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return texts.where("text is not null").select(
        *[c for c in texts.columns if c != "text"], F.inline(F.array(F.struct(words.alias("words"))))).where(
        F.size("words") > 0)


def _hash_words(at: Column, n_words: int) -> Column:
    """Hash of `n_words` words from `at` on."""
    return F.xxhash64(*(F.get("words", at + k) for k in range(n_words)))


def _shingle(at: Column) -> Column:
    """Hash of five words from `at` on; of all words in a shorter text."""
    return _hash_words(at, SHINGLE_WORDS)


def _starts() -> Column:
    return F.sequence(F.lit(0), F.greatest(F.size("words") - SHINGLE_WORDS, F.lit(0)))


def _hash_function(k: int) -> Callable[[Column], Column]:
    return lambda shingle: F.xxhash64(shingle, F.lit(k))


def _hash_and_shingle(k: int) -> Callable[[Column], Column]:
    return lambda shingle: F.struct(F.xxhash64(shingle, F.lit(k)).alias("least"), shingle.alias("shingle"))


def _bands() -> Column:
    return F.explode(F.array(*(F.struct(F.lit(k).alias("band"), F.col(f"band{k}").alias("least"))
                               for k in range(BANDS))))


def _windows(anchors: dict[int, list[int]]) -> Column:
    """The windows of a document's `shingles` that hold an anchor: span, window and the distinct shingles `found`.

    `positions` are those of all anchors, and `anchors` has the shingles that call for windows of a span. Window `w` starts
    at shingle `w * span` and is two spans long. They are cut out inside the
    document's row, so nothing is shuffled to form them.
    """
    def around(span: int) -> Column:
        near = F.filter("positions", lambda at: F.get("shingles", at).isin(anchors[span]))
        return F.flatten(F.transform(near, lambda at: F.array(
            *(F.struct(F.lit(span).alias("span"), (F.floor(at / span) - back).cast("int").alias("window"))
              for back in (0, 1)))))

    return F.transform(F.array_distinct(F.concat(*(around(span) for span in anchors))), lambda w: F.struct(
        w.span.alias("span"), w.window.alias("window"), F.array_distinct(F.slice(
            "shingles", F.greatest(w.window * w.span, F.lit(0)) + 1,
            F.when(w.window < 0, w.span).otherwise(2 * w.span))).alias("found")))


def _short_notices(shingles: dict[int, list[int]]) -> Column:
    """Where `words` has one of the notices under five words, as windows of that one shingle; their span is -(number of words)."""
    def places(n: int) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size("words") - n, F.lit(0)))
        return F.transform(F.filter(starts, lambda at: _hash_words(at, n).isin(shingles[n])), lambda at: F.struct(
            F.lit(-n).alias("span"), at.alias("window"), F.array(_hash_words(at, n)).alias("found")))

    return F.concat(*map(places, shingles))


def _sketches(templates: DataFrame) -> DataFrame:
    """Each template with its distinct shingles `wanted`, the span of its windows and, for each band, the least hash and its shingle."""
    texts = _with_words(templates.select("license", "text", F.xxhash64("license", "text").alias("template"))).dropDuplicates(["template"])
    sets = texts.select("license", "template", "words", F.inline(F.array(F.struct(
        F.array_distinct(F.transform(_starts(), _shingle)).alias("wanted")))))
    size = F.size("wanted")
    return sets.select(
        "license", "template", "wanted", size.cast("bigint").alias("n_shingles"),
        F.when(F.size("words") < SHINGLE_WORDS, -F.size("words")).otherwise(
            F.pow(2, F.ceil(F.log2(size))).cast("int")).alias("span"),
        F.when(F.size("words") < SHINGLE_WORDS, F.element_at("words", -1)).alias("last_word"),
        F.array(*(F.array_min(F.transform("wanted", _hash_and_shingle(k))) for k in range(BANDS))).alias("minima"))


def _gives_way(one: Column, other: Column) -> Column:
    """Whether the document has less than half of what only `one` says, and a larger part of what only `other` says."""
    def only(a: Column, b: Column) -> tuple[Column, Column]:
        said = F.concat(b.held, b.missing)
        return F.size(F.array_except(a.held, said)), F.greatest(F.size(F.array_except(F.concat(a.held, a.missing), said)), F.lit(1))

    (held, of), (other_held, of_other) = only(one, other), only(other, one)
    return (one.license != other.license) & (2 * held < of) & (held / of < other_held / of_other)


def find_notices(documents: DataFrame, templates: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """License notices in documents: doc_id, license, position of the window's first word, n_shared, n_shingles.

    One row for each document and license, for the window that holds most of a
    notice. `templates` has license and text, at most `MAX_TEMPLATES` rows, which
    bounds what is broadcast. Documents without words and null texts have no
    notice; templates under five words are one shingle of their own length.
    """
    if templates.count() > MAX_TEMPLATES:
        raise ValueError(f"at most {MAX_TEMPLATES} templates can be searched at once")
    sketches = keep(_sketches(templates), "license-templates")
    anchors, short, last_words = {}, {}, set()
    for span, shingle, word in sketches.select("span", F.explode("minima.shingle").alias("s"), "last_word").distinct().collect():
        (anchors if span > 0 else short).setdefault(abs(span), []).append(shingle)
        last_words |= {word} - {None}
    if not anchors and not short:
        return documents.sparkSession.createDataFrame(
            [], "doc_id bigint, license string, position int, n_shared bigint, n_shingles bigint")

    every = sorted({a for some in anchors.values() for a in some})
    hopes, windows = [], []
    if short:
        hopes.append(F.arrays_overlap("words", F.array(*map(F.lit, sorted(last_words)))))
        windows.append(_short_notices(short))
    if anchors:
        hopes.append(F.exists(_starts(), lambda at: _shingle(at).isin(every)))
        windows.append(_windows(anchors))
    hopeful = _with_words(documents.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("doc_id", "text").alias("row"))).where(reduce(or_, hopes))
    hashed = hopeful.select("doc_id", "row", "words", F.inline(F.array(F.struct(F.transform(_starts(), _shingle).alias("shingles")))))
    placed = hashed.select("*", F.inline(F.array(F.struct(F.filter(
        F.sequence(F.lit(0), F.size("shingles") - 1), lambda at: F.get("shingles", at).isin(every)).alias("positions")))))
    cut = placed.select("doc_id", "row", F.explode(F.concat(*windows)).alias("of")).select(
        "doc_id", "row", F.struct("of.span", "of.window").alias("in"), "of.found").select("*", *(
            F.array_min(F.transform("found", _hash_function(k))).alias(f"band{k}") for k in range(BANDS)))
    bands = sketches.select("template", "span", F.posexplode("minima").alias("band", "least")).select(
        "template", "span", F.struct("band", "least.least").alias("of"))
    matches = cut.select("row", "doc_id", "in", "found", _bands().alias("of")).join(F.broadcast(bands), "of").where(
        F.col("in.span") == F.col("span")).dropDuplicates(["row", "in", "template"])

    held = F.array_intersect("found", "wanted")
    start = F.when(F.col("span") < 0, F.col("in.window")).otherwise(F.greatest(F.col("in.window") * F.col("span"), F.lit(0)))
    verified = matches.drop("span").join(
        F.broadcast(sketches.select("license", "template", "wanted", "n_shingles", "span")), "template").select(
        "doc_id", "row", "license", "template", F.struct(
            F.size(held).cast("bigint").alias("n_shared"), (-start).alias("order"), "n_shingles",
            held.alias("held"), F.array_except("wanted", "found").alias("missing")).alias("match")).where(
        100 * F.col("match.n_shared") >= min_percent * F.col("match.n_shingles"))
    told = verified.groupBy("doc_id", "row", "license", "template").agg(F.max("match").alias("match")).groupBy("doc_id", "row").agg(
        F.collect_list(F.struct("license", "match.*")).alias("told"))
    left = told.select("doc_id", F.explode(F.filter("told", lambda one: ~F.exists(
        "told", lambda other: _gives_way(one, other)))).alias("of")).select("doc_id", "of.*")
    return left.groupBy("doc_id", "license").agg(F.max(F.struct("n_shared", "order", "n_shingles")).alias("best")).select(
        "doc_id", "license", (-F.col("best.order")).alias("position"), "best.n_shared", "best.n_shingles")


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents carry a common license or its notice, and where."""
    return find_notices(read_corpus(spark, data_dir, "documents"),
                        spark.createDataFrame(license_templates(), "license string, text string"))
