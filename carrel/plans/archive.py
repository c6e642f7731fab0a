"""Archive and anonymize returned loans after their retention period."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from carrel.defaults import REPORT_DATE
from carrel.plans.scripts import ControlTotalError
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable


def loan_archive_run(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    today: date = REPORT_DATE,
    keep_days: int = 180,
) -> DataFrame:
    """Anonymize and archive loans returned over ``keep_days`` days ago; return per-member totals.

    Writes ``archived_loans``, ``live_loans`` and ``archived_member_totals``. The totals preserve
    each member's archived loan count and latest archived start date for reporting.

    Later runs process all loans not yet archived, including new loans and returns, and add only
    newly expired loans to the archive and totals. The live table is committed last and marks the
    run as complete. The next run overwrites any output of an incomplete run.

    Older versions of ``live_loans`` still contain the member ids of loans archived since. To purge
    them permanently, delete the folders listed by its ``StoredTable.outdated_folders``.
    """
    loans = open_library(spark, source).loans
    folder = output_folder(spark, output)
    archive, totals, live = (
        StoredTable(folder / name)
        for name in ("archived_loans", "archived_member_totals", "live_loans")
    )
    last_run = live.latest().number if live.exists() else 0
    is_expired = col("end_date") < today - timedelta(keep_days)

    with Scratch():
        pending, prior_archived_count = loans, 0
        if last_run:
            archived_ids = archive.read(as_of=last_run).select("loan_id")
            pending = materialize(loans.join(archived_ids, "loan_id", "left_anti"))
            prior_archived_count = archived_ids.count()
        expired = pending.filter(is_expired)
        archived_totals = _as_totals(expired, "archived_loans")
        if last_run:
            archived_totals = archived_totals.unionByName(totals.read(as_of=last_run))
        run = last_run + 1
        staged_archive = archive.stage(
            expired.drop("member_id"), number=run, partial=True
        )
        staged_totals = totals.stage(
            _sum_per_member(archived_totals, "archived_loans"), number=run
        )
        staged_live = live.stage(
            pending.filter(~is_expired | col("end_date").isNull()), number=run
        )

    input_count = loans.count()
    output_count = (
        prior_archived_count
        + staged_archive.read().count()
        + staged_live.read().count()
    )
    if input_count != output_count:
        raise ControlTotalError(
            f"There are {input_count} loans, but {output_count} archived and live ones"
        )
    for version in (staged_archive, staged_totals, staged_live):
        version.commit()
    live_totals = _as_totals(live.read(), "live_loans")
    combined_totals = live_totals.unionByName(totals.read(), allowMissingColumns=True)
    return _sum_per_member(combined_totals, "live_loans", "archived_loans")


def _as_totals(loans: DataFrame, count: str) -> DataFrame:
    return loans.select(
        "member_id", lit(1).alias(count), col("start_date").alias("last_loan")
    )


def _sum_per_member(totals: DataFrame, *count_columns: str) -> DataFrame:
    sums = (coalesce(F.sum(column), lit(0)).alias(column) for column in count_columns)
    return totals.groupBy("member_id").agg(*sums, F.max("last_loan").alias("last_loan"))
