"""Backfill the monthly report over the full loan history."""

from collections.abc import Iterator, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from carrel.reports.monthly import report_of_years
from carrel.sources.library import Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.tables import StoredTable


def monthly_report_backfill(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    rebuild: Sequence[int] = (),
    k: int = 3,
    loans_per_commit: int = 10**9,
) -> DataFrame:
    """Write the monthly report for every year with loans to ``monthly_report_history``.

    Years already stored are skipped unless listed in ``rebuild``, so a restart processes only the
    missing years. Work is committed in batches of about ``loans_per_commit`` loans: a large year
    is committed on its own, while small and mistyped years share one pass over the data. Rebuilding
    a year that no longer has any loans deletes its rows.
    """
    library = open_library(spark, source)
    table = StoredTable(output_folder(spark, output) / "monthly_report_history")
    dated_loans = library.loans.filter(col("start_date").isNotNull())
    counts_by_year = dict(dated_loans.groupBy(F.year("start_date")).count().collect())
    stored_years = _stored_years(table)
    pending_years = (counts_by_year.keys() - stored_years) | (
        stored_years & set(rebuild)
    )

    for years in _batch_years(sorted(pending_years), counts_by_year, loans_per_commit):
        years_with_loans = [year for year in years if year in counts_by_year]
        table.replace_periods(
            report_of_years(library, years_with_loans, k), "year", also=years
        )
    if not table.exists():
        table.replace_periods(report_of_years(library, [], k), "year")
    return table.read()


def _stored_years(table: StoredTable) -> set[int]:
    if not table.exists():
        return set()
    return {row.year for row in table.read().select("year").distinct().collect()}


def _batch_years(
    years: Sequence[int], counts_by_year: Mapping[int, int], loans_per_commit: int
) -> Iterator[list[int]]:
    batch, loan_count = [], 0
    for year in years:
        batch.append(year)
        loan_count += counts_by_year.get(year, 0)
        if loan_count >= loans_per_commit:
            yield batch
            batch, loan_count = [], 0
    if batch:
        yield batch
