"""Finding licence notices in texts.

A text's lines, its paragraphs and the text as a whole are each compared with
licence templates by the Dice coefficient of their word bigrams. Two texts can
only be that alike when their sizes are close, so the templates' sizes bound
which lines and paragraphs are looked at: those with about as many words as a
template. Each passage counts for the licence that it is most like.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.llm import text

ALIKE = 0.8
#: Notices by which texts commonly state their licence.
TEMPLATES = {
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except '
                   "in compliance with the License. You may obtain a copy of the License at "
                   "http://www.apache.org/licenses/LICENSE-2.0"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            'associated documentation files (the "Software"), to deal in the Software without restriction, including '
            "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
            "copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    "GPL-2.0": ("This work is licensed under the GNU General Public License, version 2.",),
    "GPL-3.0": ("This work is licensed under the GNU General Public License, version 3.",
                "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
                "General Public License as published by the Free Software Foundation, either version 3 of the "
                "License, or (at your option) any later version."),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met:",),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",),
    "CC-BY-4.0": ("Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA-4.0": ("Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC-4.0": ("Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International "
                     "License."),
}


def normalised(value: Column) -> Column:
    """Lower case, with single spaces for signs, and no space at the ends of lines."""
    spaced = F.regexp_replace(F.lower(value), r"[^\p{L}\p{N}\n]+", " ")
    return F.trim(F.replace(F.replace(spaced, F.lit(" \n"), F.lit("\n")), F.lit("\n "), F.lit("\n")))


def bigrams(value: Column) -> Column:
    """The different pairs of neighbouring words in normalised text."""
    words = F.split(F.translate(value, "\n", " "), " ")
    pairs = F.size(words) - 1
    return F.array_distinct(F.zip_with(
        F.slice(words, F.lit(1), pairs), F.slice(words, F.lit(2), pairs), lambda a, b: F.concat(a, F.lit(" "), b)))


def once(value: Column) -> Column:
    """``value`` by way of a generator, so that later filters use the result and don't compute it again."""
    return F.explode_outer(F.array(value))


def find_licenses(docs: DataFrame, templates: Mapping[str, tuple[str, ...]] = TEMPLATES,
                  alike: float = ALIKE) -> DataFrame:
    """One row for each document and licence found: doc_id, license, score, notice.

    ``docs`` has doc_id and text. ``notice`` is the normalised passage most like one of the
    licence's templates, and ``score`` their Dice coefficient, at least ``alike``; the first
    in alphabetic order stands for equals. Null and empty texts and texts without a licence
    give no row. Rows that repeat a doc_id count as one document.
    """
    spark = docs.sparkSession
    # The templates are a fixed list, far smaller than any table.
    known = spark.createDataFrame([(k, t) for k, some in templates.items() for t in some], "license string, notice string")
    known = [(r.license, r.pairs) for r in known.select("license", bigrams(normalised(F.col("notice"))).alias("pairs")).collect()]
    sizes = [len(pairs) for _, pairs in known]
    least, most = min(sizes) * alike / (2 - alike), max(sizes) * (2 - alike) / alike
    all_pairs = F.lit(sorted({p for _, pairs in known for p in pairs}))

    whole, none = F.col("whole"), F.array().cast("array<string>")
    words = lambda value: F.length(value) - F.length(F.translate(value, " \n", "")) + 1
    passages = docs.select("doc_id", once(normalised(F.col("text"))).alias("whole")).select("doc_id", F.explode_outer(F.concat(
        F.split("whole", "\n"),
        F.when(whole.contains("\n\n"), F.split("whole", "\n\n+")).otherwise(none),
        F.when(whole.contains("\n") & (words(whole) <= most + 1), F.array("whole")).otherwise(none))).alias("notice"))
    found = (passages.where(words(F.col("notice")).between(least, most + 1))
             .select("doc_id", "notice", once(bigrams(F.col("notice"))).alias("pairs"))
             .where(F.arrays_overlap("pairs", all_pairs)))

    def score(size: Column, pairs: list[str]) -> Column:
        fits = size.between(len(pairs) * alike / (2 - alike), len(pairs) * (2 - alike) / alike)
        return F.when(fits, 2 * F.size(F.array_intersect("pairs", F.lit(pairs))) / (size + len(pairs)))

    scores = F.array(*(F.struct((-score(F.size("pairs"), pairs)).alias("below"), F.lit(name).alias("license"))
                       for name, pairs in known))
    return (found.select("doc_id", "notice", once(F.array_min(F.filter(scores, lambda s: s.below <= -alike))).alias("match"))
            .where("match is not null")
            .groupBy("doc_id", "match.license").agg(F.min(F.struct("match.below", "notice")).alias("best"))
            .select("doc_id", "license", (-F.col("best.below")).alias("score"), "best.notice"))


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences stated in all documents."""
    return find_licenses(text.documents(spark, data_dir))
