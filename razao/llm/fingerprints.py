"""Document fingerprints that tell equal texts apart from edited ones and show where they differ.

A fingerprint is a Merkle tree written as text, ``root|sections|passages``.
Sections are a text's paragraphs (up to a line feed). Their leaves are its
passages, the stretches between punctuation marks. Each section hashes its
leaves, the root hashes the sections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECTION_DIGITS, LEAF_DIGITS = 16, 10

# A passage ends at the space after a punctuation mark.
PASSAGE_END = "(?<=[.,;:!?]) "


def with_fingerprint(rows: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the fingerprint of each whole text as column ``name``; null counts as empty.

    Equal texts have equal roots and fingerprints, others differ in both. An
    empty text is one section with one empty passage.
    """
    leaves, sections = f"_{name}_leaves", f"_{name}_sections"
    paragraphs = F.split(F.coalesce(F.col(text_column), F.lit("")), "\n")
    return (rows
            .withColumn(leaves, F.transform(paragraphs, lambda p: F.transform(F.split(p, PASSAGE_END), F.md5)))
            .withColumn(sections, F.transform(leaves, lambda s: F.md5(F.array_join(s, ""))))
            .withColumn(name, F.concat_ws(
                "|", F.md5(F.array_join(sections, "")),
                F.array_join(F.transform(sections, lambda s: F.substring(s, 1, SECTION_DIGITS)), ";"),
                F.array_join(F.transform(leaves, lambda s: F.array_join(
                    F.transform(s, lambda x: F.substring(x, 1, LEAF_DIGITS)), ",")), ";")))
            .drop(leaves, sections))


def _part(fingerprint: str, number: int) -> Column:
    return F.split(F.col(fingerprint), r"\|")[number]


def likeness(a: str, b: str) -> Column:
    """The share of passages that two fingerprints have in common, from 0 to 1; equal roots give 1."""
    mine, other = (F.array_distinct(F.split(_part(x, 2), "[;,]")) for x in (a, b))
    return F.when(_part(a, 0) == _part(b, 0), 1.0).otherwise(
        F.size(F.array_intersect(mine, other)) / F.greatest(F.size(mine), F.size(other)))


def edited_passages(a: str, b: str) -> Column:
    """Where text ``a`` differs from ``b``: (section, passage) numbers from 0.

    Only sections whose hash ``b`` lacks are searched; in these, passages
    that no section of ``b`` holds count as edited.
    """
    known_sections, known = F.split(_part(b, 1), ";"), F.split(_part(b, 2), "[;,]")
    branches = F.transform(
        F.arrays_zip(F.split(_part(a, 1), ";").alias("hash"), F.split(_part(a, 2), ";").alias("leaves")),
        lambda s, i: F.when(F.array_contains(known_sections, s["hash"]), F.array().cast("array<struct<section:int,passage:int>>"))
        .otherwise(F.filter(F.transform(F.split(s["leaves"], ","), lambda x, j: F.when(
            ~F.array_contains(known, x), F.struct(i.alias("section"), j.alias("passage")))),
            lambda x: x.isNotNull())))
    return F.flatten(branches)
