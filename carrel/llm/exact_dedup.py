"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each stage groups only the candidates left by the previous one. A text is fully hashed only if it
shares its length and prefix with another, and only ids and hashes are shuffled to find duplicates.
Candidate groups are passed on as a Bloom filter of bounded size. With tens of millions of groups,
its false positive rate rises, which causes unnecessary hashing but never changes the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    left,
    lit,
    octet_length,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from carrel.llm.corpus import document_key, deduplicate_documents, null_to_empty
from carrel.operators.joins import lookup
from carrel.operators.sieve import sift
from carrel.storage.scratch import materialize

PREFIX_CHARS = 256


def find_exact_duplicates(
    documents: DataFrame,
    *,
    prefix_chars: int = PREFIX_CHARS,
    carry: Sequence[Column] = ()
) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, *carry)`` for each ``(doc_id, text)`` row.

    Texts are compared byte for byte, with null treated as empty. Each duplicate group keeps its
    largest ``doc_id``, with null ordered lowest. Rows with the same id and text each count toward
    ``group_size`` and get the same ``kept`` value.
    """
    text = null_to_empty()
    keyed = documents.select(
        struct("doc_id", *carry).alias("row"),
        text.alias("text"),
        octet_length(text).alias("length"),
        xxhash64(left(text, lit(prefix_chars))).alias("prefix"),
    )
    block_keys = materialize(keyed.select("length", "prefix"))
    same_length = sift(block_keys, _shared(block_keys, "length"), "survives").filter(
        "survives"
    )
    flagged = sift(keyed, _shared(same_length, "length", "prefix"), "survives")
    digest = when(col("survives"), unhex(sha2("text", 256)))
    hashed = materialize(flagged.select("row", digest.alias("digest")))

    candidates = hashed.filter(col("digest").isNotNull())
    groups = candidates.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    grouped = lookup(candidates, groups, "digest").unionByName(
        hashed.filter(col("digest").isNull()), allowMissingColumns=True
    )
    keep_id = coalesce("keep_id", "row.doc_id")
    return grouped.select(
        "row.doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        keep_id.eqNullSafe(col("row.doc_id")).alias("kept"),
        *(col("row")[name].alias(name) for name in hashed.select("row.*").columns[1:]),
    )


def drop_exact_duplicates(
    documents: DataFrame, *, prefix_chars: int = PREFIX_CHARS
) -> DataFrame:
    """Deduplicate documents by text, keeping the row with the largest ``doc_id``."""
    decisions = find_exact_duplicates(
        documents, prefix_chars=prefix_chars, carry=[document_key()]
    )
    return deduplicate_documents(documents, decisions.filter(col("group_size") > 1))


def _shared(df: DataFrame, *columns: str) -> DataFrame:
    """Return the combinations of ``columns`` values that occur in more than one row."""
    return df.groupBy(*columns).count().filter(col("count") > 1).select(*columns)
