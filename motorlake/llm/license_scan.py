"""Scan for licence statements: a trained paragraph classifier, confirmed by comparison with templates.

Comment signs are taken off and wrapped lines joined; texts are then cut into lines and sentences.  Sparse word n-grams feed a logistic regression over licence
families and a class for everything else; a prediction counts only if it is as sure as unknown text almost
never is, and if the passage shares most of its word pairs with a known statement of that family.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
TERMS = 1 << 14
# Share of unknown passages that the calibrated probability may let through, and the overlap asked of templates.
FALSE_ALARMS = 0.005
OVERLAP = 0.6

# Usual statements of each family; one sentence to a line, as the licences and their notices word them.
STATEMENTS = {
    "MIT": """Released under the MIT License
Licensed under the MIT license
This project is licensed under the terms of the MIT license
SPDX-License-Identifier: MIT
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software""",
    "Apache": """Licensed under the Apache License, Version 2.0
Released under the Apache License
SPDX-License-Identifier: Apache-2.0
You may not use this file except in compliance with the License
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an AS IS BASIS""",
    "GPL": """This work is licensed under the GNU General Public License, version 3
Released under the GNU General Public License
Licensed under the GPL version 2
SPDX-License-Identifier: GPL-3.0-or-later
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation
You should have received a copy of the GNU General Public License along with this program""",
    "LGPL": """Licensed under the GNU Lesser General Public License, version 3
Released under the LGPL version 2.1
SPDX-License-Identifier: LGPL-2.1-only
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License""",
    "BSD": """Licensed under the BSD 3-Clause License
Released under the BSD license
SPDX-License-Identifier: BSD-3-Clause
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met
Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer""",
    "MPL": """Licensed under the Mozilla Public License, version 2.0
SPDX-License-Identifier: MPL-2.0
This Source Code Form is subject to the terms of the Mozilla Public License""",
    "CC-BY": """Licensed under CC BY 4.0
Released under CC BY-SA 4.0
This work is licensed under a Creative Commons Attribution 4.0 International License
This work is licensed under a Creative Commons Attribution-ShareAlike License""",
    "CC-BY-NC": """Licensed under CC BY-NC 4.0
Released under CC BY-NC-SA 4.0
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License""",
    "public domain": """Released under CC0 1.0
This work has been dedicated to the public domain
This is free and unencumbered software released into the public domain""",
    "AGPL": """Licensed under the GNU Affero General Public License, version 3
Released under the AGPL version 3
SPDX-License-Identifier: AGPL-3.0-only
You can redistribute it and/or modify it under the terms of the GNU Affero General Public License""",
    "ISC": """Licensed under the ISC License
SPDX-License-Identifier: ISC
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted""",
    "EPL": """Licensed under the Eclipse Public License, version 2.0
SPDX-License-Identifier: EPL-2.0
This program and the accompanying materials are made available under the terms of the Eclipse Public License""",
    "Boost": """Distributed under the Boost Software License, Version 1.0
SPDX-License-Identifier: BSL-1.0""",
    "zlib": """Licensed under the zlib License
SPDX-License-Identifier: Zlib
Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely""",
    "all rights reserved": """All rights reserved
Copyright by the author, all rights reserved
Copyright 2020 by the publisher and its licensors, all rights reserved""",
    UNKNOWN: """Bring your driving license and a copy of the contract to the desk
The license fee is due at the end of each month under the terms of your plan
The company was licensed to sell food and drinks in the city
A new album was released under the name of the band
Permission to enter the building is granted by the person at the door
Software of this version runs on most machines without any change
The general public may visit the work of the artist from May to June
The public library is open to any person free of charge
All rights to a refund end after thirty days
The rights of guests are explained at the reserved table
The above conditions are usual for this time of the year
Copyright law protects the author of a work
It was written by the free press and published in the north
The source of the river lies in the mountains and its water is clear
Copies of the form must be signed and returned to the office
She studied at MIT and later worked for the Mozilla foundation in the commons
The Apache helicopter landed near the creative arts centre""",
}
# Signs that open or close a line of a source comment, and line ends.
_COMMENT_SIGNS = r"(?m)^[ \t]*(?:(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--+|>+|(?i:rem|dnl)\b)[ \t]*)+|(?:\*+/|--+>)[ \t\r]*(?=\n|\z)|[ \t\r]+(?=\n)"
# A line goes on in the next one if that begins with a small letter, or if its own last word cannot end a statement.
_WRAPS = r"\n(?:(?<=\S\n)[ \t]*(?=[a-z])|(?<=\b(?i:the|a|an|of|and|or|by|to|in|for|with|under|all|this|gnu|general|public|creative|rights)\n)[ \t]*(?=\S))"
_PASSAGES = r"(?<=[.!?;])\s+|\s*\n\s*"


def marker_words(overlap: float = OVERLAP) -> list[str]:
    """Words of which a passage must hold one to share ``overlap`` of a known statement's word pairs.

    Of every statement the longest words are taken until more pairs hold one than such a passage can lack.
    """
    marked = set()
    for line in (line for family, lines in STATEMENTS.items() if family != UNKNOWN for line in lines.splitlines()):
        words = re.findall(r"[a-z0-9]+(?:[.-][a-z0-9]+)*", line.lower())
        pairs, chosen = set(zip(words, words[1:])), set()
        for word in sorted(set(words), key=lambda w: (w not in marked, -len(w), w)):
            if sum(not chosen.isdisjoint(pair) for pair in pairs) > (1 - overlap) * len(pairs) + 1e-9:
                break
            if len(word) > 3 or len(words) < 6:
                chosen.add(word)
        marked |= chosen
    return sorted(marked)


def unwrapped(text: Column) -> Column:
    """The text without comment signs, its wrapped lines joined by single spaces."""
    return F.regexp_replace(F.regexp_replace(text, _COMMENT_SIGNS, ""), _WRAPS, " ")


def terms(passage: Column) -> tuple[Column, Column]:
    """Words of a passage and its pairs of neighbouring words, without case and punctuation."""
    words = F.regexp_extract_all(F.lower(passage), F.lit(r"[\p{L}\p{N}]+(?:[.-][\p{L}\p{N}]+)*"), F.lit(0))
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")), lambda p: F.concat_ws(" ", p["a"], p["b"]))
    return words, pairs


def statements(spark: SparkSession) -> DataFrame:
    """The known statements: (family, passage)."""
    rows = [(family, line) for family, lines in STATEMENTS.items() for line in lines.splitlines()]
    return spark.createDataFrame(pa.table({"family": [r[0] for r in rows], "passage": [r[1] for r in rows]}))


def training_passages(known: DataFrame, copies: int = 30) -> DataFrame:
    """Variants of the statements, each word being lost now and then, with ``copy`` numbers."""
    words = F.split("passage", " ")
    spaced = known.withColumn("copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))))
    kept = F.filter(words, lambda word, at: (F.pmod(F.xxhash64("passage", "copy", at), F.lit(8)) > 0) | (F.col("copy") == 0))
    return spaced.select("family", "copy", F.array_join(kept, " ").alias("passage"))


class LicenceModel:
    """The fitted regression, its families, and the probability from which a family is believed."""

    def __init__(self, pipeline: PipelineModel, families: list[str], least: float):
        self.pipeline, self.families, self.least = pipeline, families, least

    def judge(self, passages: DataFrame) -> DataFrame:
        """Most likely licence family of every passage and its probability; ``unknown`` is never the answer."""
        scored = self.pipeline.transform(_with_terms(passages)).withColumn("_p", F.slice(vector_to_array("probability"), 2, len(self.families)))
        return (scored.withColumn("confidence", F.array_max("_p"))
                .withColumn("licence", F.element_at(F.array(*map(F.lit, self.families)), F.array_position("_p", F.col("confidence")).cast("int")))
                .drop("_p", "features", "probability", "rawPrediction", "prediction", "terms"))


def _with_terms(passages: DataFrame) -> DataFrame:
    words, pairs = terms(F.col("passage"))
    return passages.withColumn("pairs", pairs).withColumn("terms", F.concat(words, "pairs"))


def train(spark: SparkSession) -> LicenceModel:
    """Fit on variants of the known statements and calibrate on variants that were left out."""
    families = [f for f in STATEMENTS if f != UNKNOWN]
    label = F.array_position(F.array(*map(F.lit, [UNKNOWN, *families])), F.col("family")) - 1
    rows = _with_terms(training_passages(statements(spark))).withColumn("label", label.cast("double"))
    regression = LogisticRegression(maxIter=40, regParam=0.002, family="multinomial")
    fitted = Pipeline(stages=[HashingTF(inputCol="terms", outputCol="features", numFeatures=TERMS, binary=True), regression]).fit(rows.filter("copy % 3 < 2"))
    model = LicenceModel(fitted, families, 0.0)
    unknown = model.judge(rows.filter(f"copy % 3 = 2 and family = '{UNKNOWN}'").select("passage"))
    model.least = max(0.4, unknown.agg(F.percentile("confidence", F.lit(1 - FALSE_ALARMS))).first()[0])
    return model


def find_licences(docs: DataFrame, model: LicenceModel, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per licence statement: ``key``, ``nth`` passage, ``licence``, ``confidence``, ``overlap`` and the ``passage``.

    ``overlap`` is the share of a known statement's word pairs that the passage holds.  Texts without a
    statement, NULL and empty ones included, have no row.  Repeated rows are reported each.  Passages are given
    without comment signs and line breaks.
    """
    markers = r"(?<![\p{L}\p{N}])(?:" + "|".join(map(re.escape, marker_words())) + ")"
    marked = F.filter(F.transform(F.split("text", _PASSAGES), lambda p, at: F.struct(at.alias("nth"), p.alias("passage"))),
                      lambda p: F.lower(p["passage"]).rlike(markers))
    passages = (docs.select(F.col(key).alias("key"), unwrapped(F.col(text)).alias("text"))
                .select("key", F.explode(marked).alias("found"))
                .select("key", "found.nth", "found.passage"))
    judged = model.judge(passages).filter(F.col("confidence") >= model.least)
    known = statements(docs.sparkSession).filter(F.col("family") != UNKNOWN)
    templates = known.select("family", terms(F.col("passage"))[1].alias("pairs")).groupBy("family").agg(F.collect_list("pairs").alias("templates"))
    overlap = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, "pairs")) / F.size(F.array_distinct(t))))
    return (judged.join(F.broadcast(templates), judged["licence"] == templates["family"]).withColumn("overlap", overlap)
            .filter(F.col("overlap") >= OVERLAP).select(F.col("key").alias(key), "nth", "licence", "confidence", "overlap", "passage"))
