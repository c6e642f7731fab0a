"""Loan version history (SCD Type 2), so figures reported before a correction can be traced."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_first, col, lit, when

from carrel.operators.changes import is_cancellation
from carrel.operators.joins import lookup
from carrel.operators.ordering import build_ranked_lists
from carrel.operators.sieve import sift
from carrel.sources.library import Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

_VALUE_COLUMNS = LOAN_COLUMNS[1:]


def loan_version_history(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``loan_versions``: each loan's initial and changed states, with validity intervals.

    Versions are numbered from 1 in ``change_id`` order, and each is valid until the next. The first
    run initializes the history from the loans. Later runs add unrecorded changes, which may arrive
    out of order, and renumber only the affected loans.
    """
    library = open_library(spark, source)
    table = StoredTable(output_folder(spark, output) / "loan_versions")
    history = table.read() if table.exists() else _initial_versions(library.loans)
    recorded_ids = history.select("change_id").filter(col("change_id").isNotNull())
    with Scratch():
        changes = library.loan_changes.distinct().join(
            recorded_ids, "change_id", "left_anti"
        )
        new_versions = materialize(_as_versions(changes))
        changed_loan_ids = materialize(new_versions.select("loan_id").distinct())
        # Most loans are unchanged, and the Bloom filter lets them be rewritten without a shuffle.
        flagged = sift(history, changed_loan_ids, "near")
        candidates = flagged.filter("near").drop("near")
        candidates = materialize(
            lookup(
                candidates, changed_loan_ids.withColumn("touched", lit(True)), "loan_id"
            )
        )
        existing_versions = candidates.filter("touched").select(*new_versions.columns)
        renumbered = _number_versions(existing_versions.union(new_versions))
        unchanged = flagged.filter("NOT near").drop("near")
        unchanged = unchanged.unionByName(
            candidates.filter("touched IS NULL").drop("touched")
        )
        return table.replace(unchanged.unionByName(renumbered))


def _initial_versions(loans: DataFrame) -> DataFrame:
    return loans.select(
        "loan_id",
        lit(1).cast("bigint").alias("version"),
        lit(None).cast("bigint").alias("change_id"),
        lit(None).cast("timestamp").alias("valid_from"),
        lit(None).cast("timestamp").alias("valid_to"),
        lit(False).alias("deleted"),
        *_VALUE_COLUMNS,
    )


def _as_versions(changes: DataFrame) -> DataFrame:
    return changes.select(
        "loan_id",
        "change_id",
        col("changed_at").alias("valid_from"),
        is_cancellation().alias("deleted"),
        *(when(~is_cancellation(), col(name)).alias(name) for name in _VALUE_COLUMNS),
    )


def _number_versions(versions: DataFrame) -> DataFrame:
    """Add ``version`` and ``valid_to``. A window would put all changes of a loan in one task."""
    ranked_lists = build_ranked_lists(
        versions, "loan_id", [asc_nulls_first("change_id")]
    )
    next_versions = ranked_lists.ranked.select(
        "loan_id", (col("rank") - 1).alias("rank"), col("valid_from").alias("valid_to")
    )
    numbered = ranked_lists.with_places().withColumnRenamed("place", "version")
    return numbered.join(next_versions, ["loan_id", "rank"], "left").drop("rank")
