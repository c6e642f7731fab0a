"""Detect license notices anywhere in a document, using only built-in functions.

A notice is a small fraction of its document, so whole-text MinHash signatures would not match.
Both are therefore split into short overlapping windows of shingles. An LSH band collision between
windows produces a candidate document-template pair, which is then verified by computing exact
containment within a single span of the document.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_intersect,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    exists,
    explode,
    explode_outer,
    get,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from carrel.llm.corpus import document_key, null_to_empty
from carrel.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from carrel.operators.sieve import sift
from carrel.storage.scratch import materialize

# Limits the broadcast index of template bands, which has about three rows per character.
MAX_TEMPLATE_CHARS = 1_000_000


@dataclass(frozen=True)
class LshSettings:
    """Window and banding settings that keep the false negative rate below ``miss_probability``.

    Shingles default to three words, the length of the shortest notices. If a document contains two
    consecutive shingles of a template, or its only shingle, then some window of each contains them
    too, giving a Jaccard similarity of at least ``1 / window``. The number of bands is derived from
    this worst case.
    """

    shingle_words: int = 3
    window: int = 8
    stride: int = 7
    rows_per_band: int = 1
    miss_probability: float = 1e-5

    def __post_init__(self):
        if not 0 < self.stride < self.window or not 0 < self.miss_probability < 1:
            raise ValueError(
                "Windows must overlap, and miss_probability lie between 0 and 1"
            )

    @property
    def bands(self) -> int:
        """The minimum number of bands that satisfies ``miss_probability``."""
        collision_probability = (1 / self.window) ** self.rows_per_band
        return math.ceil(
            math.log(self.miss_probability) / math.log1p(-collision_probability)
        )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    *,
    min_containment: float = 0.8,
    max_stretch: float = 1.5,
    banding: LshSettings = LshSettings(),
) -> DataFrame:
    """Return ``(doc_id, license, category, containment, shared_shingles)`` per detected license.

    ``containment`` is the largest fraction of a template's distinct shingles found in any single
    span of the text, where a span has up to ``max_stretch`` times as many shingles as the template.
    This tolerates words inserted into a notice without matching widely scattered fragments.

    A match is dropped if a higher-scoring one contains all its shingles, as with two versions of a
    notice; ties are kept. Null, empty and unlicensed texts produce no rows. Rows with the same id
    and text are deduplicated, and null is treated as a valid id. Texts are never truncated, and
    scanning one uses about 30 times its size in memory.
    """
    if sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"Scan for at most {MAX_TEMPLATE_CHARS:,} characters of templates at once"
        )
    templates_df = _with_shingles(
        _create_templates_df(documents.sparkSession, templates), banding
    )
    texts = documents.select(document_key(), null_to_empty().alias("text"))
    band_index = _compute_lsh_bands(templates_df, "template", banding).distinct()
    candidates = materialize(
        _compute_lsh_bands(_with_shingles(texts, banding), "key", banding)
        .join(broadcast(band_index), "band")
        .groupBy("key")
        .agg(collect_set("template").alias("templates"))
    )

    candidate_texts = sift(texts, candidates.select("key"), "suspect").filter("suspect")
    doc_overlap = array_intersect("shingles", "wanted")
    span_overlap = col("shared")
    match = struct(
        (F.size(span_overlap) / F.size("wanted")).alias("containment"),
        F.size(span_overlap).alias("shared_shingles"),
        "license",
        "category",
        span_overlap.alias("shared"),
    )
    span = ceil(F.size("shingles") * max_stretch).cast("int")
    shingle_sets = templates_df.withColumns(
        {"wanted": array_distinct("shingles"), "span": span}
    )
    matches = (
        _with_shingles(candidate_texts.join(candidates, "key"), banding)
        .withColumn("template", explode("templates"))
        .join(broadcast(shingle_sets.drop("shingles")), "template")
        .filter(F.size(doc_overlap) / F.size("wanted") >= min_containment)
        .transform(_with_max_span_overlap)
        .groupBy("key")
        .agg(
            collect_set(when(match["containment"] >= min_containment, match)).alias(
                "matches"
            )
        )
    )
    return matches.select(
        "key.doc_id", inline(_select_best_matches(col("matches")))
    ).select("doc_id", "license", "category", "containment", "shared_shingles")


def _with_max_span_overlap(rows: DataFrame) -> DataFrame:
    """Add ``shared``, the largest intersection of ``wanted`` with any ``span`` of ``shingles``."""
    indices = _range(F.size("shingles"))
    starts = F.filter(indices, lambda i: array_contains("wanted", get("shingles", i)))

    def update_max_overlap(acc: Column, start: Column) -> Column:
        overlap = array_intersect("wanted", F.slice("shingles", start + 1, col("span")))
        return when(F.size(overlap) > F.size(acc), overlap).otherwise(acc)

    max_overlap = aggregate(starts, array().cast("array<bigint>"), update_max_overlap)
    return rows.withColumn("shared", max_overlap)


def _create_templates_df(
    spark: SparkSession, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    rows = [struct(*map(lit, (i, *template))) for i, template in enumerate(templates)]
    schema = (
        "array<struct<template: int, license: string, category: string, text: string>>"
    )
    return spark.range(1, numPartitions=1).select(inline(array(rows).cast(schema)))


def _with_shingles(rows: DataFrame, banding: LshSettings) -> DataFrame:
    """Replace ``text`` with ``shingles``, an ordered array of word shingle hashes."""
    size = banding.shingle_words
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}]++"), 0)
    hashes = transform(
        _range(F.size("words") - size + 1),
        lambda start: xxhash64(*(get("words", start + n) for n in range(size))),
    )
    return (
        rows.withColumn("words", words)
        .withColumn("shingles", hashes)
        .drop("text", "words")
    )


def _compute_lsh_bands(
    shingled: DataFrame, id_col: str, banding: LshSettings
) -> DataFrame:
    """Return one ``(<id_col>, band)`` row for each MinHash band of each window."""
    starts = _range(F.size("shingles"), banding.stride)
    windows = transform(starts, lambda i: F.slice("shingles", i + 1, banding.window))
    # Pad a short final window with its first shingle, which leaves its MinHash values unchanged.
    members = {
        f"member{n}": coalesce(get("window", n), get("window", 0))
        for n in range(banding.window)
    }
    minhashes = [
        least(
            *(xxhash64(col(member).bitwiseXOR(col(f"seed{row}"))) for member in members)
        )
        for row in range(banding.rows_per_band)
    ]
    seeds = {
        f"seed{row}": xxhash64("number", lit(row)) for row in range(len(minhashes))
    }
    return (
        shingled.select(id_col, explode_outer(windows).alias("window"))
        .filter(col("window").isNotNull())
        .withColumns(members)
        .select(id_col, *members, explode(_range(lit(banding.bands))).alias("number"))
        .withColumns(seeds)
        .select(id_col, xxhash64(*minhashes).alias("band"))
    )


def _range(stop: Column, step: int = 1) -> Column:
    """Return an array column equivalent to ``range(0, stop, step)``."""
    return when(stop > 0, sequence(lit(0), stop - 1, lit(step))).otherwise(array())


def _select_best_matches(matches: Column) -> Column:
    """Keep the best match per license, dropping any subsumed by a higher-scoring match."""

    def outranks(other: Column, match: Column) -> Column:
        scores = [
            struct(m["containment"], m["shared_shingles"]) for m in (other, match)
        ]
        is_subset = F.size(array_except(match["shared"], other["shared"])) == 0
        same_license = other["license"] == match["license"]
        return when(same_license, other > match).otherwise(
            is_subset & (scores[0] > scores[1])
        )

    return F.filter(
        matches, lambda match: ~exists(matches, lambda other: outranks(other, match))
    )
