from datetime import UTC, datetime

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col

from carrel import Library, SchemaError
from carrel.reports import members, monthly
from carrel.sources.naming import FRENCH_NAMES
from carrel.sources.schemas import SCHEMAS
from tests.libraries import SMALL_LIBRARY, parse_date
from tests.support import rows_of


def test_report_requires_only_the_tables_it_reads(spark, small):
    library = Library.from_frames(members=Library.from_folder(spark, small).members)
    assert rows_of(members.member_count(spark, library)) == [(6,)]
    with pytest.raises(SchemaError, match="Table loans"):
        members.top_members(spark, library)


def test_schema_error_names_missing_table(spark, tmp_path):
    with pytest.raises(SchemaError, match="Table members: nothing is stored at"):
        members.member_count(spark, str(tmp_path))


def test_empty_directory_is_read_as_empty_table(spark, tmp_path):
    (tmp_path / "members.parquet").mkdir()
    assert rows_of(members.member_count(spark, str(tmp_path))) == [(0,)]


def test_schema_error_lists_all_missing_columns_and_type_mismatches(
    spark, small, tmp_path
):
    loans_df = Library.from_folder(spark, small).loans
    invalid_df = loans_df.drop("end_date").withColumn(
        "book_id", col("book_id").cast("string")
    )
    invalid_df.write.parquet(str(tmp_path / "loans.parquet"))
    message = r"book_id is string, expected bigint; column end_date \(date\) is missing"
    with pytest.raises(SchemaError, match=message):
        monthly.year_coverage(spark, str(tmp_path))


def test_exported_types_are_cast_and_extra_columns_dropped(spark, tmp_path):
    export_queries = {
        "books": "SELECT 'x' AS shelf, true AS available, 2S AS AUTHOR_ID, 'A' title, 1 book_id",
        "loan_changes": """
            SELECT 1 AS change_id, 2 AS loan_id, 'insert' AS op, 3 AS book_id, 4 AS member_id,
                at AS changed_at, at AS start_date, DATE '2025-03-10' AS end_date
            FROM VALUES (TIMESTAMP_NTZ '2025-03-09 02:30:00.000001') AS change(at)""",
    }
    for table, query in export_queries.items():
        spark.sql(query).write.parquet(str(tmp_path / f"{table}.parquet"))

    library = Library.from_folder(spark, str(tmp_path))

    assert library.books.dtypes == list(SCHEMAS["books"].items())
    assert rows_of(library.books) == [(1, "A", 2, 1)]
    changed_at = datetime(2025, 3, 9, 2, 30, 0, 1, UTC)
    assert rows_of(library.loan_changes) == [
        (
            1,
            2,
            "insert",
            changed_at,
            3,
            4,
            parse_date("2025-03-09"),
            parse_date("2025-03-10"),
        )
    ]


def test_views_can_be_queried_with_sql(spark, small):
    Library.from_folder(spark, small).create_views()
    query = (
        "SELECT title FROM books LEFT JOIN loans USING (book_id) WHERE loan_id IS NULL"
    )
    assert sorted(rows_of(spark.sql(query))) == [("Delta",), ("Omega",)]


def test_documented_replacements_for_mysql_functions_work(spark, small):
    Library.from_folder(spark, small).create_views()
    query = """
        SELECT
            date_format(start_date, 'MMMM'),
            date_format(start_date, 'yyyy-MM'),
            listagg(title, '; ') WITHIN GROUP (ORDER BY loan_id DESC),
            try_divide(count(*), 0)
        FROM loans JOIN books USING (book_id) JOIN members USING (member_id)
        WHERE name COLLATE UNICODE_CI_AI = 'ÁNA' AND month(start_date) = 1
        GROUP BY ALL"""
    assert rows_of(spark.sql(query)) == [("January", "2025-01", "Gamma; Alpha", None)]


def test_french_names_round_trip(spark, small):
    Library.from_folder(spark, small).create_views(FRENCH_NAMES)
    assert rows_of(
        spark.sql("SELECT count(*) FROM emprunt WHERE date_fin IS NULL")
    ) == [(3,)]
    library = Library.from_catalog(spark, naming=FRENCH_NAMES)
    assert {
        table: rows_of(getattr(library, table)) for table in SMALL_LIBRARY
    } == SMALL_LIBRARY


def test_with_tables_replaces_a_table(spark, small):
    library = Library.from_folder(spark, small)
    assert rows_of(members.top_members(spark, library, k=1)) == [("Ana", 4)]
    without_ana = library.with_tables(loans=library.loans.filter("member_id <> 1"))
    assert rows_of(members.top_members(spark, without_ana, k=1)) == [("Ben", 3)]


def test_jdbc_read_is_partitioned_by_key_range(spark, small, monkeypatch):
    # Mock the database with views; the JDBC URL and user are dummy values.
    Library.from_folder(spark, small).create_views(FRENCH_NAMES)
    jdbc_calls = []

    def mock_jdbc(reader, url, table, **options):
        jdbc_calls.append((table, options))
        return spark.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", mock_jdbc)
    library = Library.from_jdbc(
        spark, "jdbc:example://lending", FRENCH_NAMES, 4, user="reader"
    )

    assert rows_of(library.loans) == SMALL_LIBRARY["loans"]
    partition_options = {
        "column": "id_emprunt",
        "lowerBound": 1,
        "upperBound": 10,
        "numPartitions": 4,
    }
    assert jdbc_calls[-1] == (
        "emprunt",
        partition_options | {"properties": {"user": "reader"}},
    )
