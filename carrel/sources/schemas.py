"""Declared schemas and schema validation for the input tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit
from pyspark.sql.types import StructType

_LOAN_VALUE_TYPES = {
    "book_id": "bigint",
    "member_id": "bigint",
    "start_date": "date",
    "end_date": "date",
}

# The first column of each table is its primary key. Other columns are nullable, except loan_id, op
# and changed_at in loan_changes, and line in loan_csv_lines. Foreign keys may have no matching row.
SCHEMAS = {
    "authors": {"author_id": "bigint", "name": "string"},
    "members": {"member_id": "bigint", "name": "string"},
    "books": {
        "book_id": "bigint",
        "title": "string",
        "author_id": "bigint",
        "available": "int",
    },
    "loans": {"loan_id": "bigint", **_LOAN_VALUE_TYPES},
    "loan_changes": {
        "change_id": "bigint",
        "loan_id": "bigint",
        "op": "string",
        "changed_at": "timestamp",
        **_LOAN_VALUE_TYPES,
    },
    "loan_csv_lines": {"line_id": "bigint", "line": "string"},
}

LOAN_COLUMNS = tuple(SCHEMAS["loans"])

# Source types that are common in database exports and can be cast to each declared type.
_CONVERTIBLE_TYPES = {
    "bigint": {"tinyint", "smallint", "int"},
    "int": {"boolean", "tinyint", "smallint", "bigint"},
    "date": {"timestamp", "timestamp_ntz"},
    "timestamp": {"timestamp_ntz"},
    "string": set(),
}


class SchemaError(ValueError):
    """An input table or declared column is missing, or a column has an incompatible type."""


def validate_types(table: str, schema: StructType) -> dict[str, str]:
    """Return each declared column's type in ``schema``; raise if any is missing or incompatible."""
    types = {field.name.lower(): field.dataType.simpleString() for field in schema}
    errors = []
    for column, expected in SCHEMAS[table].items():
        if column not in types:
            errors.append(f"column {column} ({expected}) is missing")
        elif (
            types[column] != expected
            and types[column] not in _CONVERTIBLE_TYPES[expected]
        ):
            errors.append(f"column {column} is {types[column]}, expected {expected}")
    if errors:
        raise SchemaError(f"Table {table}: {'; '.join(errors)}")
    return {column: types[column] for column in SCHEMAS[table]}


def as_ddl(types: dict[str, str]) -> str:
    """Format column types as a DDL schema string for Spark's readers."""
    return ", ".join(f"{column} {data_type}" for column, data_type in types.items())


def conform_to_schema(table: str, df: DataFrame) -> DataFrame:
    """Validate ``df`` and select only the declared columns, cast to their declared types."""
    actual_types = validate_types(table, df.schema)
    return df.select(
        *(
            (
                column
                if actual_types[column] == expected
                else _cast_column(column, expected)
            )
            for column, expected in SCHEMAS[table].items()
        )
    )


def _cast_column(column: str, data_type: str) -> Column:
    if data_type == "timestamp":
        # Interpret timezone-naive timestamps as UTC, regardless of the session time zone.
        return (
            concat(col(column).cast("string"), lit("Z")).cast(data_type).alias(column)
        )
    return col(column).cast(data_type).alias(column)
