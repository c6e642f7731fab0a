"""Load the CSV loan records sent by offline desks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    lit,
    nullif,
    regexp_extract,
    size,
    split,
    trim,
    when,
)

from carrel.functions.columns import any_true
from carrel.functions.text import is_blank
from carrel.operators.joins import lookup
from carrel.sources.library import Source, open_library
from carrel.sources.schemas import LOAN_COLUMNS, SCHEMAS
from carrel.storage.folders import output_folder
from carrel.storage.scratch import materialize
from carrel.storage.tables import StoredTable

_LOAN_TYPES = SCHEMAS["loans"]
_REJECTED_STATUSES = ("bad_shape", "bad_id", "bad_date")

# Accepted field formats: a null marker, an id, or a date with an optional time of day.
_NULL_MARKERS = ("", "\\N")
_PATTERNS = {
    "bigint": r"\A([0-9]+)\z",
    "date": r"\A([1-9][0-9]{3}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?\z",
}


def loan_csv_load(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Load raw lines into a typed loans table and return the status of each line.

    Writes ``loaded_loans`` (each loan's latest valid line), ``quarantined_lines`` (rejected lines,
    unchanged) and ``line_statuses``. Malformed lines never fail the job.
    """
    statuses, rejected = classify_lines(open_library(spark, source).loan_csv_lines)
    folder = output_folder(spark, output)
    staged_statuses = StoredTable(folder / "line_statuses").stage(statuses)
    staged_loans = StoredTable(folder / "loaded_loans").stage(
        loaded_loans(staged_statuses.read())
    )
    staged_quarantine = StoredTable(folder / "quarantined_lines").stage(rejected)
    staged_quarantine.commit()
    staged_loans.commit()
    return staged_statuses.commit()


def classify_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return every line's status and parsed loan, and the rejected lines with their raw text."""
    parsed = materialize(parse_lines(lines))
    duplicates = (
        parsed.filter(col("status").isNull())
        .groupBy("loan_id")
        .agg(F.max("line_id").alias("latest_line"), count("*").alias("lines"))
        .filter(col("lines") > 1)
    )
    superseded = when(col("line_id") < col("latest_line"), "superseded")
    statuses = lookup(parsed.drop("line"), duplicates, "loan_id").select(
        "line_id",
        coalesce("status", superseded, lit("loaded")).alias("status"),
        *LOAN_COLUMNS,
    )
    rejected = parsed.filter(col("status").isin(*_REJECTED_STATUSES)).select(
        "line_id", "status", "line"
    )
    return statuses, rejected


def loaded_loans(statuses: DataFrame) -> DataFrame:
    """Return the latest valid record for each loan."""
    return statuses.filter(col("status") == "loaded").select(*LOAN_COLUMNS)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed loan columns, or set ``status`` to why it was skipped or rejected.

    Fields are never quoted, and Spark's CSV reader would accept signs, quotes and loose date
    formats, so lines are split and validated with expressions. Only rejected lines keep their text.
    """
    num_fields = len(LOAN_COLUMNS)
    fields = lines.withColumn("fields", split("line", ",", num_fields + 1)).withColumns(
        {f"{name}_text": _field(position) for position, name in enumerate(LOAN_COLUMNS)}
    )
    typed = fields.withColumns({name: _cast_field(name) for name in LOAN_COLUMNS})
    status = (
        when(is_blank("line") | (col("loan_id_text") == "loan_id"), "skipped")
        .when(size("fields") != num_fields, "bad_shape")
        .when(col("loan_id").isNull() | _any_cast_failed("bigint"), "bad_id")
        .when(_any_cast_failed("date"), "bad_date")
    )
    return typed.withColumn("status", status).select(
        "line_id",
        "status",
        *(when(col("status").isNull(), col(name)).alias(name) for name in LOAN_COLUMNS),
        when(col("status").isin(*_REJECTED_STATUSES), col("line")).alias("line"),
    )


def _field(position: int) -> Column:
    text = trim(get("fields", position))
    return when(~text.isin(*_NULL_MARKERS), text)


def _cast_field(name: str) -> Column:
    """Cast a field to its declared type, returning null if it is null or cannot be parsed."""
    matched_text = regexp_extract(f"{name}_text", _PATTERNS[_LOAN_TYPES[name]], 1)
    return nullif(matched_text, lit("")).try_cast(_LOAN_TYPES[name])


def _any_cast_failed(kind: str) -> Column:
    names = [name for name in LOAN_COLUMNS if _LOAN_TYPES[name] == kind]
    return any_true(
        col(f"{name}_text").isNotNull() & col(name).isNull() for name in names
    )
