"""Change data capture (CDC) operators for applying the change log to loans."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from carrel.functions.dates import utc_date
from carrel.operators.ordering import latest_per_key


def is_checkout() -> Column:
    """Return whether a change inserts a new loan."""
    return col("op") == "insert"


def is_return() -> Column:
    """Return whether an update ends a loan on the change date; other updates are corrections."""
    return (col("op") == "update") & col("end_date").eqNullSafe(utc_date("changed_at"))


def is_cancellation() -> Column:
    """Return whether a change deletes its loan."""
    return col("op") == "delete"


def latest_changes(changes: DataFrame) -> DataFrame:
    """Deduplicate changes, keeping the one with the highest ``change_id`` for each loan."""
    return latest_per_key(changes.drop("changed_at"), "loan_id", "change_id")


def apply_changes(loans: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge the output of :func:`latest_changes` into loans: apply deletes and upsert the rest."""
    unchanged_df = loans.join(changes.select("loan_id"), "loan_id", "left_anti")
    return unchanged_df.unionByName(
        changes.filter(~is_cancellation()).select(*loans.columns)
    )
