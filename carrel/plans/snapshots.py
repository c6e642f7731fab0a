"""Snapshot-based change data capture (CDC) for loans, for databases without a change log."""

from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, isnull, lit, struct, when

from carrel.defaults import REPORT_DATE
from carrel.operators.ordering import rank_all
from carrel.plans.maintenance import loan_changes_merge
from carrel.plans.scripts import ControlTotalError
from carrel.sources.library import Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS, SCHEMAS, conform_to_schema
from carrel.storage.folders import Folder, output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

_VALUE_COLUMNS = LOAN_COLUMNS[1:]


def loan_snapshot_diff(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    later: str | None = None,
    today: date = REPORT_DATE,
    first_change_id: int = 1,
) -> DataFrame:
    """Diff the source's loans against a ``later`` snapshot and write ``loan_changes``.

    If ``later`` is omitted, ``merged_loans`` is first written from the source's change log and used
    as the later snapshot, so the result is that log's net effect. Returns each changed loan with
    its operation, its new values and, for updates, the names of the changed columns.
    """
    library = open_library(spark, source)
    folder = output_folder(spark, output)
    if later is None:
        later_loans = loan_changes_merge(spark, library, output=folder.path)
    else:
        later_loans = open_library(spark, later).loans
    snapshot_ts = datetime.combine(today, time(), UTC)
    change_log = store_snapshot_diff(
        library.loans,
        later_loans,
        folder / "loan_changes",
        snapshot_ts,
        first_change_id,
    )
    return change_log.select("loan_id", "op", *_VALUE_COLUMNS, "changed_columns")


def store_snapshot_diff(
    earlier: DataFrame,
    later: DataFrame,
    folder: Folder,
    snapshot_ts: datetime,
    first_change_id: int,
) -> DataFrame:
    """Overwrite and return the change log in ``folder`` if the snapshot row counts reconcile.

    Changes are timestamped with ``snapshot_ts`` and numbered in ``loan_id`` order. To continue an
    existing log, set ``first_change_id`` above its highest ``change_id``.
    """
    with Scratch():
        ranked = rank_all(materialize(diff_snapshots(earlier, later)), ["loan_id"])
        change_log = ranked.withColumns(
            {
                "change_id": col("rank") + (first_change_id - 1),
                "changed_at": lit(snapshot_ts),
            }
        )
        staged = StoredTable(folder).stage(
            change_log.select(*SCHEMAS["loan_changes"], "changed_columns")
        )
    op_counts = dict(staged.read().groupBy("op").count().collect())
    expected = earlier.count() + op_counts.get("insert", 0) - op_counts.get("delete", 0)
    if expected != (actual := later.count()):
        raise ControlTotalError(
            f"The changes lead to {expected} loans, but the later copy has {actual};"
            " a copy may repeat a loan_id"
        )
    return staged.commit()


def diff_snapshots(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Return one row per ``loan_id`` that differs between snapshots, using null-safe equality."""
    before, after = (
        conform_to_schema("loans", loans).select(
            "loan_id", struct(*_VALUE_COLUMNS).alias(name)
        )
        for name, loans in (("before", earlier), ("after", later))
    )
    op = (
        when(isnull("before"), "insert")
        .when(isnull("after"), "delete")
        .otherwise("update")
    )
    changed_columns = (
        when(~col(f"before.{name}").eqNullSafe(col(f"after.{name}")), name)
        for name in _VALUE_COLUMNS
    )
    return (
        before.join(after, "loan_id", "full")
        .filter(~col("before").eqNullSafe(col("after")))
        .select(
            "loan_id",
            op.alias("op"),
            "after.*",
            when(op == "update", concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
        )
    )
