"""Read corpus tables and apply key-level deduplication decisions to their documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, min_by, struct, xxhash64

from carrel.operators.sieve import sift
from carrel.storage.scratch import materialize


def read_corpus_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<folder>/<table>.parquet`` from any file system that Spark supports."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{table}.parquet")


def null_to_empty(text: Column | str = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Build a composite ``key`` of id and content hash, since ids may be null or reused."""
    return struct("doc_id", xxhash64(null_to_empty()).alias("content")).alias("key")


def deduplicate_documents(documents: DataFrame, decisions: DataFrame) -> DataFrame:
    """Apply deduplication decisions, returning one row per retained document.

    ``decisions`` has a ``(key, kept)`` row for each input row that has a duplicate; all other rows
    are retained. A Bloom filter limits the joins, and any resulting shuffle, to documents that are
    candidates for removal.
    """
    duplicates = materialize(
        decisions.groupBy("key", "kept")
        .count()
        .filter(~col("kept") | (col("count") > 1))
    )
    keyed = documents.select(document_key(), struct("*").alias("row"))
    flagged = sift(keyed, duplicates.select("key"), "suspect")
    candidates = flagged.filter("suspect")
    unaffected = flagged.filter("NOT suspect").unionByName(
        candidates.join(duplicates, "key", "left_anti")
    )
    deduplicated = (
        candidates.join(materialize(duplicates.filter("kept")), "key", "left_semi")
        .groupBy("key")
        .agg(min_by("row", col("row").cast("string")).alias("row"))
    )
    return unaffected.select("row").union(deduplicated.select("row")).select("row.*")
