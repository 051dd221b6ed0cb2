"""Find licence notices in texts with a trained classifier of lines, each also read together with the lines that it runs on from and into.

A sparse logistic regression over words and pairs of words tells licence families apart.
"none" is a family of its own, learned from sentences that speak of licences without granting one. A line whose best
family is not probable enough is "unknown". A comparison with the family's template wording then confirms the prediction.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, NGram, RegexTokenizer, SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalspark.llm.staging import staged

#: Wordings by family; "none" has sentences without a licence.
TEMPLATES = {
    "MIT": ("Released under the MIT License.", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "SPDX-License-Identifier: MIT", "This project is licensed under the terms of the MIT license.",
            "Released under MIT.", "Distributed under MIT."),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "SPDX-License-Identifier: Apache-2.0",
                   "You may not use this file except in compliance with the License. You may obtain a copy at apache.org",
                   "Distributed under the Apache 2.0 license.", "Released under Apache-2.0.", "Distributed under Apache 2.0."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
            "Licensed under the GPL version 2 or later.", "Licensed under the GNU General Public License.",
            "Distributed under the GPL v3.", "Released under the GPL."),
    "BSD": ("Redistribution and use in source and binary forms, with or without modification, are permitted", "SPDX-License-Identifier: BSD-3-Clause",
            "Use of this source code is governed by a BSD-style license.", "Released under BSD-3-Clause.", "Distributed under BSD."),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0",
                "Released under MPL 2.0.", "Distributed under the MPL."),
    "CC-BY": ("Licensed under CC BY 4.0.", "CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "none": ("A driving license is required for this job.", "She lost her license after the accident.", "The restaurant has a license to sell wine.",
             "Copyright law protects authors.", "All rights reserved.", "The city will license new taxis next year.", "The license plate was stolen.",
             "Our licensed doctors work under pressure.", "The warranty does not cover damage by water.", "Permission was granted to build the house.",
             "The Apache helicopter landed.", "He studied at MIT.", "A mozilla of the public, in general."),
}
#: Names, abbreviations and stems of which every notice has one. MIT counts in capitals only, as "mit" is a common German word.
_TERMS = (r"(?i:licen[sc]|lizen[sz]|permission is|hereby granted|redistribut|copyleft|\bcommons\b|share-?alike|non-?commercial|\bspdx\b"
          r"|\b[al]?gpl|\bgnu\b|\bapache\b|\bbsd\b|\bmozilla\b|\bmpl\b|\bcc[ -]?(by|0)\b|\bby-(sa|nc|nd)\b)|\bMIT\b")
_ENDS = r"[.!?:;]\s*$"


def _words() -> list:
    """Lower-case words, and pairs of neighbours, as counts."""
    return [RegexTokenizer(inputCol="paragraph", outputCol="words", pattern="[^a-z0-9]+"),
            NGram(n=2, inputCol="words", outputCol="pairs"),
            SQLTransformer(statement="SELECT *, concat(words, pairs) AS terms FROM __THIS__")]


def train_licenses(spark: SparkSession, templates: dict[str, tuple[str, ...]] | None = None) -> tuple[PipelineModel, list[str]]:
    """Fit the classifier to the wordings and to each without some of its words; returns it with the families in its order."""
    templates = templates or TEMPLATES
    families = list(templates)
    rows = [(float(i), " ".join(words[:k] + words[k + gap:]))
            for i, family in enumerate(families) for text in templates[family]
            for words in [text.split()] for gap in (0, 1) for k in range(len(words) if gap else 1)]
    weights = {i: len(rows) / (len(families) * sum(r[0] == i for r in rows)) for i in range(len(families))}
    examples = spark.createDataFrame([(y, t, weights[int(y)]) for y, t in rows], "label double, paragraph string, weight double").coalesce(1)
    fit = LogisticRegression(featuresCol="counts", weightCol="weight", family="multinomial", elasticNetParam=0.5, regParam=0.002, maxIter=100)
    model = Pipeline(stages=[*_words(), CountVectorizer(inputCol="terms", outputCol="counts", binary=True), fit]).fit(examples)
    return model, families


def find_licenses(docs: DataFrame, least_probability: float = 0.6, least_shared: float = 0.75) -> DataFrame:
    """List the lines of all texts that hold or may hold a licence notice.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns doc_id, line (from 0), family,
    probability, confirmed, paragraph. A line that shows no licence by itself is read again together with the line before, if that ends
    within a sentence, and the line after, if it ends within one itself; ``paragraph`` is what was read. A notice over
    several lines is listed at each of them that has a licence term.
    family is "unknown" if no family reaches ``least_probability``; a line of family "none" is not
    listed. confirmed: at least ``least_shared`` of the words of one of the family's wordings
    occur in what was read. Null and empty texts have no lines; rows with a null or repeated doc_id are searched like others.
    """
    model, families = train_licenses(docs.sparkSession)
    lines = (docs.where(F.col("text").rlike(_TERMS)).select("doc_id", F.split("text", "\n").alias("lines"))
             .select("doc_id", F.posexplode(F.arrays_zip(
                 F.col("lines").alias("own"), F.slice(F.concat(F.array(F.lit("")), "lines"), 1, F.size("lines")).alias("before"),
                 F.slice("lines", 2, F.size("lines")).alias("after"))).alias("line", "near"))
             .select("doc_id", "line", F.coalesce("near.own", F.lit("")).alias("own"), "near.before", "near.after").where(F.col("own").rlike(_TERMS)))
    more = F.concat_ws(" ", F.when((F.trim("before") != "") & ~F.col("before").rlike(_ENDS), F.col("before")), "own",
                       F.when((F.trim("after") != "") & ~F.col("own").rlike(_ENDS), F.col("after")))
    read = _judged(_judged(lines.withColumn("more", more), "own", "alone", model, families), "more", "joined", model, families)
    read = staged(read.select("doc_id", "line", "alone", "joined"), "licence_lines")

    def grants(name: str) -> Column:
        return (F.col(f"{name}.probability") >= least_probability) & (F.col(f"{name}.family") != "none")

    found = read.select("doc_id", "line", F.when(~grants("alone") & grants("joined"), F.col("joined")).otherwise(F.col("alone")).alias("best"))
    sure = F.col("best.probability") >= least_probability
    return found.where(~sure | (F.col("best.family") != "none")).select(
        "doc_id", "line", F.when(sure, F.col("best.family")).otherwise("unknown").alias("family"), "best.probability",
        (sure & (F.col("best.shared") >= least_shared)).alias("confirmed"), "best.paragraph")


def _judged(lines: DataFrame, text: str, name: str, model: PipelineModel, families: list[str]) -> DataFrame:
    """Add a struct with the likeliest family of a text column, its probability, the share of a wording's words, and the text."""
    best = F.array_max("chances")
    wordings = F.create_map(*(x for family, texts in TEMPLATES.items() for x in (
        F.lit(family), F.array(*(F.array(*map(F.lit, _split(t))) for t in texts)))))
    return (model.transform(lines.withColumn("paragraph", F.col(text))).withColumn("chances", vector_to_array("probability"))
            .withColumn("likely", F.element_at(F.array(*map(F.lit, families)), F.array_position("chances", best).cast("int")))
            .withColumn("shared", F.array_max(F.transform(wordings[F.col("likely")], lambda t: F.size(F.array_intersect(t, "words")) / F.size(t))))
            .select(*lines.columns, F.struct(F.col("likely").alias("family"), best.alias("probability"), "shared", "paragraph").alias(name)))


def _split(text: str) -> list[str]:
    """The distinct words of a wording, cut as the classifier cuts them."""
    kept = "".join(c if c.isascii() and c.isalnum() else " " for c in text.lower())
    return list(dict.fromkeys(kept.split()))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in all documents."""
    return find_licenses(spark.read.parquet(f"{folder}/documents.parquet"))
