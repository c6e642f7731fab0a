"""Build the three loan indexes, update them incrementally from the change log, and list them.

Changes are first recorded with their run number in the ``indexed_changes`` ledger, unless it already
has a later change for the same loan. Each index then catches up from the last run it applied. The
log can therefore arrive in any batches and in any order, and a run can be interrupted at any point.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from carrel.functions.columns import union_by_name
from carrel.operators.changes import is_cancellation, latest_changes
from carrel.operators.sieve import sift
from carrel.session import run_concurrently
from carrel.sources.library import Library, Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS
from carrel.storage.folders import Folder, output_folder
from carrel.storage.indexes import DateIndex, LoanIndex, open_index
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable, tiers_to_compact

INDEX_KEYS = {"member": ("member_id",), "book": ("book_id",), "dates": DateIndex.keys}


def loan_index_upkeep(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Create the indexes by member, book and dates, apply the change log, and count per key.

    An index is built from the loans only if it is missing; after that, a run writes just the loans
    that changed. ``loan_indexes`` lists the indexes, and ``--indexes`` lets any report read them.
    Returns the loan count, open loan count and highest loan id for each key of each index.
    """
    library = open_library(spark, source)
    folder = output_folder(spark, output)
    indexes = open_indexes(spark, folder.path)
    ledger = StoredTable(folder / "indexed_changes")
    changes = library.loan_changes
    if missing := [index for index in indexes.values() if not index.exists()]:
        loans = library.loans
        run_concurrently(spark, lambda index: index.build(loans), missing)
    last_run = _record_changes(changes, ledger)
    for position in {index.position() for index in indexes.values()} - {last_run}:
        stale_indexes = [
            index for index in indexes.values() if index.position() == position
        ]
        _update_indexes(
            stale_indexes, ledger.read().filter(col("run") > position), last_run
        )
    StoredTable(folder / "loan_indexes").replace(list_indexes(spark, folder.path))

    measures = {
        "loans": count("*"),
        "open_loans": count_if(col("end_date").isNull()),
        "last_loan_id": F.max("loan_id"),
    }
    agg_exprs = [measure.alias(name) for name, measure in measures.items()]
    counts = (
        index.per_key(*agg_exprs).withColumn("index_name", lit(name))
        for name, index in indexes.items()
    )
    return union_by_name(counts).select(
        "index_name", *sum(INDEX_KEYS.values(), ()), *measures
    )


def open_indexes(spark: SparkSession, output: str) -> dict[str, LoanIndex]:
    """Return the :func:`loan_index_upkeep` indexes in ``output`` by name, even if not yet built."""
    folder = Folder(spark, str(output))
    return {
        name: open_index(folder / f"{name}_index", keys)
        for name, keys in INDEX_KEYS.items()
    }


def with_indexes(spark: SparkSession, library: Library, output: str) -> Library:
    """Return the library with loan indexes attached, so each report reads the best-suited one."""
    indexes = open_indexes(spark, output).values()
    if len({index.position() for index in indexes}) > 1:
        raise RuntimeError(
            f"The upkeep of {output} was stopped midway; run it again first"
        )
    return library.with_loan_indexes(*indexes)


def list_indexes(spark: SparkSession, output: str) -> DataFrame:
    """List each stored index with its keys, buckets, hot keys, row counts and last applied run."""
    rows = []
    for name, index in open_indexes(spark, output).items():
        if index.exists():
            base, *deltas = (version.note for version in index.tiers())
            row_counts = base["rows"], [delta["rows"] for delta in deltas]
            layout = base.get("buckets"), base.get("heavy_keys")
            rows.append((name, index.keys, *layout, *row_counts, index.position()))
    return spark.createDataFrame(
        rows,
        "index_name string, keys array<string>, buckets int, heavy_keys array<bigint>,"
        " built_rows bigint, amended_rows array<bigint>, last_run int",
    ).coalesce(1)


def _record_changes(changes: DataFrame, ledger: StoredTable) -> int:
    """Record each loan's latest change if newer than the ledger's; return the last run number."""
    tiers = ledger.tiers() if ledger.exists() else []
    last_run = tiers[-1].number if tiers else 0
    with Scratch():
        incoming = materialize(
            latest_changes(changes).withColumn("run", lit(last_run + 1))
        )
        if tiers:
            candidates = sift(
                ledger.read(), incoming.select("loan_id"), "related"
            ).filter("related")
            latest_recorded = candidates.groupBy("loan_id").agg(
                F.max("change_id").alias("known")
            )
            newer = incoming.join(latest_recorded, "loan_id", "left").filter(
                "known IS NULL OR change_id > known"
            )
            incoming = materialize(newer.drop("known"))
        if not (row_count := incoming.count()):
            return last_run
        tiers_to_merge = tiers_to_compact(tiers, row_count)
        if tiers_to_merge:
            incoming = latest_changes(
                union_by_name(
                    [incoming, *(version.read() for version in tiers_to_merge)]
                )
            )
        ledger.stage_tier(incoming, tiers_to_merge).commit()
    return last_run + 1


def _update_indexes(indexes: list[LoanIndex], changes: DataFrame, run: int) -> None:
    """Apply changes to indexes that hold the same loans, reading the old rows from one of them."""
    with Scratch():
        latest = materialize(latest_changes(changes))
        old_rows = materialize(indexes[-1].with_ids(latest.select("loan_id")))
        new_rows = latest.filter(~is_cancellation()).select(*LOAN_COLUMNS)
        run_concurrently(
            changes.sparkSession,
            lambda index: index.amend(old_rows, new_rows, run),
            indexes,
        )
