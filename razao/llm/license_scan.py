"""Finding licence notices in documents with a trained paragraph classifier."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizer, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import read_documents

UNKNOWN = "unknown"

# Names of licences, by family. Case, punctuation and the spelling "licence" make no difference.
NAMES = {
    "apache": ["Apache License", "Apache Software License", "Apache 2", "License: Apache"],
    "mit": ["MIT License", "MIT licensed", "License: MIT", "SPDX-License-Identifier: MIT", "licensed under MIT",
            "released under MIT"],
    "bsd": ["BSD License", "BSD 2-Clause", "BSD 3-Clause", "License: BSD", "BSD-style license"],
    "gpl": ["GNU General Public License", "GPL", "GPLv2", "GPLv3"],
    "lgpl": ["GNU Lesser General Public License", "GNU Library General Public License", "LGPL", "LGPLv2", "LGPLv3"],
    "agpl": ["GNU Affero General Public License", "AGPL", "AGPLv3"],
    "mpl": ["Mozilla Public License", "MPL 2", "MPL 1"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike", "Creative Commons Attribution Share Alike"],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives", "Creative Commons Attribution-NoDerivs"],
    "cc-by-nc": ["CC BY-NC", "Creative Commons Attribution-NonCommercial",
                 "Creative Commons Attribution Non-Commercial"],
    "public-domain": ["CC0", "public domain", "Unlicense"],
    "proprietary": ["All rights reserved"],
}

# Sentences by which licence texts are known even where they don't name themselves.
CLAUSES = {
    "apache": ["you may not use this file except in compliance with the License",
               "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND"],
    "mit": ["Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
            "The above copyright notice and this permission notice shall be included in all copies"],
    "bsd": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
            "Redistributions of source code must retain the above copyright notice"],
    "public-domain": ["This is free and unencumbered software released into the public domain"],
    "proprietary": ["Unauthorized copying of this file is strictly prohibited",
                    "This file is proprietary and confidential"],
}

# Licences outside the families: what is said of them belongs to the unknown class.
OTHER_LICENSES = ["Artistic License", "Common Development and Distribution License", "Zlib License",
                  "Microsoft Public License", "Academic Free License", "European Union Public License",
                  "SIL Open Font License", "license of our company", "license agreement", "license"]

# Made-up sentences: {} is a licence's name. The first group places a work under it ...
ANNOUNCEMENTS = ["{}", "{}, version 2.0, January 2004", "{} 4.0 International", "License: {}", "## License {}",
                 "SPDX-License-Identifier: {}-3.0-or-later", "Licensed under the {}.", "Licensed under {} 4.0.",
                 "This work is licensed under a {} 3.0 license.", "Released under the terms of the {}.",
                 "Released under the {}, version 3.", "Copyright 2020 the authors. Distributed under the {}.",
                 "This program is subject to the terms of the {} as published by its authors, v. 2.0.",
                 "You can redistribute it under the {}. See the file LICENSE for details.",
                 "The code is available under the {}", "This software is free and under {}"]
# ... and this one only speaks about it.
MENTIONS = ["The {} was written many years ago.", "She gave a talk about the {} and its history.",
            "Why did they not choose the {}?", "Many people find the {} hard to understand.",
            "We compared the {} with other ones in this article.", "He has never read the {}.",
            "A court had to decide what the {} means.", "The book explains the {} to beginners.",
            "Lawyers disagree about the {}.", "What is the difference between the {} and a contract?"]
REMARKS = ["", "The driver needs a valid license.", "She asked for permission to use the software.",
           "The public was free to copy the work.", "This version is released under pressure.",
           "All conditions of the warranty are in the file.", "General terms of the source and the form.",
           "You may not use this file before noon.", "The hotel is licensed to sell wine.",
           "All rights of the child are reserved for the next chapter.", "The commons need creative people."]

SAMPLE_PARAGRAPHS = 3_000       # about as many paragraphs of the documents teach the unknown class
HELD_OUT = 0.3                  # of the examples, which calibrate instead of teaching
LEAST_PROBABILITY = 0.5         # that a family is right; below, a paragraph is unknown
LEAST_CLAUSE = 0.8              # of a clause's words and word pairs; names have to be complete


def word_pairs(text: Column) -> Column:
    """Words and pairs of neighbouring words, without case and punctuation."""
    words = F.filter(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"),
                     lambda w: w != "")
    pairs = F.transform(F.arrays_zip(words.alias("a"), F.slice(words, 2, F.greatest(F.size(words), F.lit(1))).alias("b")),
                        lambda p: F.concat_ws(" ", p["a"], p["b"]))
    return F.concat(words, pairs)


def paragraphs_of(documents: DataFrame) -> DataFrame:
    """The lines of whole texts that are not blank, numbered from 0."""
    return documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "body")).filter(
        F.trim("body") != "")


def read_templates(spark: SparkSession) -> Column:
    """All names and clauses as one constant array of ``family, notice, terms, least``."""
    texts = [(f, n, 1.0) for f, names in NAMES.items() for n in names]
    texts += [(f, c, LEAST_CLAUSE) for f, clauses in CLAUSES.items() for c in clauses]
    rows = spark.createDataFrame(texts, "family string, notice string, least double").select(
        "family", "notice", "least", F.array_distinct(word_pairs(F.col("notice"))).alias("terms")).collect()
    return F.array(*[F.struct(F.lit(r.family).alias("family"), F.lit(r.notice).alias("notice"),
                              F.lit(r.terms).alias("terms"), F.lit(r.least).alias("least")) for r in rows])


def overlap(template: Column, terms: Column) -> Column:
    """The share of a template's terms that a paragraph has."""
    return F.size(F.array_intersect(template["terms"], terms)) / F.size(template["terms"])


def composed_examples() -> list[tuple[str, float]]:
    """Sentences about licences with the number of their family, 0 for the unknown class."""
    examples = [(text, 0.0) for text in REMARKS]
    for number, (family, names) in enumerate(NAMES.items(), 1):
        examples += [(a.format(n), float(number)) for n in names for a in ANNOUNCEMENTS]
        examples += [(m.format(n), 0.0) for n in names for m in MENTIONS]
        examples += [(s.format(c), float(number)) for c in CLAUSES.get(family, [])
                     for s in ("{}", "{}.", "Note: {}", "Copyright 2020 the authors. {}.", "{}, and so on")]
    return examples + [(s.format(n), 0.0) for n in OTHER_LICENSES for s in ANNOUNCEMENTS + MENTIONS]


def examples_of(documents: DataFrame, templates: Column) -> DataFrame:
    """Labelled paragraphs: composed ones, some of the documents, and these with a notice added.

    The documents' own paragraphs are chosen by hash; those that hold a
    licence's name or clause are left out, since nobody has labelled them.
    """
    composed = composed_examples()
    notices = F.array(*[F.struct(F.lit(b).alias("body"), F.lit(n).alias("label")) for b, n in composed if n > 0])
    total = max(documents.count(), 1)
    chosen = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30) < SAMPLE_PARAGRAPHS / total
    order = F.pmod(F.xxhash64("body", "paragraph"), F.lit(1 << 30))
    plain = paragraphs_of(documents.filter(chosen)).withColumn("order", order).filter(
        F.col("order") % 8 == 0).withColumn("terms", word_pairs(F.col("body"))).filter(
        ~F.exists(templates, lambda t: overlap(t, F.col("terms")) >= t["least"])).orderBy("order").limit(
        SAMPLE_PARAGRAPHS).select("body", "order")
    notice = F.get(notices, (F.col("order") / 8).cast("int") % F.size(notices))
    both = plain.select(F.explode(F.array(
        F.struct("body", F.lit(0.0).alias("label")),
        F.struct(F.concat_ws(" ", "body", notice["body"]).alias("body"), notice["label"].alias("label")))).alias("e"))
    return documents.sparkSession.createDataFrame(composed, "body string, label double").unionByName(
        both.select("e.*")).withColumn("terms", word_pairs(F.col("body"))).withColumn(
        "held_out", F.pmod(F.xxhash64("body"), F.lit(1000)) < HELD_OUT * 1000)


def best_family(judged: DataFrame) -> DataFrame:
    """Add the likeliest family's ``number`` and its ``raw`` probability, leaving the unknown class aside."""
    families = F.slice(vector_to_array("probability"), 2, len(NAMES))
    return judged.withColumn("raw", F.array_max(families)).withColumn(
        "number", F.array_position(families, F.col("raw")).cast("int"))


def train_classifier(documents: DataFrame, templates: Column) -> tuple[
        CountVectorizerModel, LogisticRegressionModel, IsotonicRegressionModel]:
    """Learn the families, then how often a prediction of some probability is right.

    The vocabulary is that of the composed sentences. The calibration comes
    from examples that the classifier has not seen.
    """
    examples = examples_of(documents, templates).repartition(4, "body").cache()
    vocabulary = CountVectorizer(inputCol="terms", outputCol="features", binary=True, minDF=2.0).fit(
        documents.sparkSession.createDataFrame(composed_examples(), "body string, label double").withColumn(
            "terms", word_pairs(F.col("body"))))
    rows = vocabulary.transform(examples)
    model = LogisticRegression(maxIter=40, regParam=2e-4, family="multinomial").fit(
        rows.filter("NOT held_out").select("features", "label"))
    unseen = best_family(model.transform(rows.filter("held_out"))).select(
        "raw", (F.col("number") == F.col("label")).cast("double").alias("right"))
    calibration = IsotonicRegression(featuresCol="raw", labelCol="right", predictionCol="calibrated").fit(unseen)
    examples.unpersist()
    return vocabulary, model, calibration


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Find the paragraphs that place something under a licence.

    Every paragraph of every whole text is classified by its words and word
    pairs. It is unknown, and left out, unless its likeliest family is right
    with a calibrated probability of LEAST_PROBABILITY, and a name or clause of
    that family confirms it. Licences outside the families are unknown, too.
    ``cc-by-nc`` includes the forms that also demand share-alike or forbid
    changes.

    Returns ``doc_id, paragraph, family, probability, notice, overlap, body``:
    ``notice`` is the name or clause found and ``overlap`` the share of it that
    the paragraph has. Null, empty and blank texts give no rows; repeated
    documents give theirs each time.
    """
    documents = documents.select("doc_id", "text")
    templates = read_templates(documents.sparkSession)
    vocabulary, model, calibration = train_classifier(documents, templates)
    judged = model.transform(vocabulary.transform(
        paragraphs_of(documents).withColumn("terms", word_pairs(F.col("body")))))
    # Most paragraphs are surely unknown; the rest go on to calibration and comparison.
    possible = best_family(judged).filter(F.col("raw") >= least_raw(calibration)).withColumn(
        "family", F.get(F.lit(list(NAMES)), F.col("number") - 1))
    matches = F.transform(F.filter(templates, lambda t: t["family"] == F.col("family")), lambda t: F.struct(
        overlap(t, F.col("terms")).alias("overlap"), F.size(t["terms"]).alias("size"), t["notice"].alias("notice"),
        t["least"].alias("least")))
    match = F.array_max(F.filter(matches, lambda m: m["overlap"] >= m["least"]))
    return calibration.transform(possible).withColumn("match", match).filter("match IS NOT NULL").select(
        "doc_id", "paragraph", "family", F.col("calibrated").alias("probability"), "match.notice", "match.overlap",
        "body")


def least_raw(calibration: IsotonicRegressionModel) -> float:
    """The smallest uncalibrated probability that is calibrated to LEAST_PROBABILITY."""
    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (low, middle) if calibration.predict(middle) >= LEAST_PROBABILITY else (middle, high)
    return high


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licence notices of all documents."""
    return scan_licenses(read_documents(spark, data_dir))
