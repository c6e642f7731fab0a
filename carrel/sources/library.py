"""Access to a lending library's tables, independent of the data source."""

from collections.abc import Callable, Iterable, Mapping
from functools import cached_property, partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count

from carrel.operators.joins import KeySample, lookup
from carrel.session import run_concurrently
from carrel.sources.jdbc import read_in_key_ranges
from carrel.sources.naming import DECLARED_NAMES, Naming, get_table_names
from carrel.sources.parquet import read_table
from carrel.sources.schemas import SCHEMAS, SchemaError, conform_to_schema
from carrel.sources.totals import LoanTotals, loan_totals
from carrel.storage.indexes import IndexLayout, DateIndex, LoanIndex
from carrel.storage.reading import open_stored
from carrel.storage.scratch import materialize

# Index layouts by key columns. Each is a full copy of the loans, split into key-disjoint parts.
LayoutsByKeys = Mapping[tuple[str, ...], IndexLayout]


class Library:
    """``authors 1-n books 1-n loans n-1 members``, plus the two loan ingestion feeds.

    Each table is loaded and validated against its declared schema on first access, so a report
    requires only the tables it reads.
    """

    def __init__(
        self,
        open_table: Callable[[str], DataFrame],
        layouts: LayoutsByKeys | None = None,
    ):
        self._open_table = open_table
        self._arranged = layouts or {}

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Library":
        """Create a library from tables stored as ``<folder>/<table>.parquet``."""
        return cls(partial(read_table, spark, folder))

    @classmethod
    def from_frames(cls, **frames: DataFrame) -> "Library":
        """Create a library from existing DataFrames, such as ``loans=spark.read.orc(...)``."""

        def raise_missing_table(table: str) -> DataFrame:
            raise SchemaError(f"Table {table}: no DataFrame was given for it")

        return cls(raise_missing_table).with_tables(**frames)

    @classmethod
    def from_catalog(
        cls,
        spark: SparkSession,
        database: str | None = None,
        naming: Naming = DECLARED_NAMES,
    ) -> "Library":
        """Create a library from Spark catalog tables or views, resolving names with ``naming``."""

        def open_table(table: str) -> DataFrame:
            names = get_table_names(table, naming)
            df = spark.table(f"{database}.{names.table}" if database else names.table)
            return conform_to_schema(table, names.as_declared(df))

        return cls(open_table)

    @classmethod
    def from_jdbc(
        cls,
        spark: SparkSession,
        url: str,
        naming: Naming = DECLARED_NAMES,
        connections: int = 16,
        **properties: str,
    ) -> "Library":
        """Create a library from JDBC tables, each read over parallel ``connections``.

        ``properties``, such as ``user``, are passed to the connection. Every scan queries the
        database again, so export the tables to Parquet before running more than a report or two.
        """

        def open_table(table: str) -> DataFrame:
            names = get_table_names(table, naming)
            key, *_ = (names.columns.get(column, column) for column in SCHEMAS[table])
            df = read_in_key_ranges(
                spark, url, names.table, key, connections, properties
            )
            return conform_to_schema(table, names.as_declared(df))

        return cls(open_table)

    @cached_property
    def authors(self) -> DataFrame:
        """One row per author."""
        return self._open_table("authors")

    @cached_property
    def members(self) -> DataFrame:
        """One row per person or institution that may borrow."""
        return self._open_table("members")

    @cached_property
    def books(self) -> DataFrame:
        """One row per catalog entry; ``available`` is 1 if on the shelf and 0 if checked out."""
        return self._open_table("books")

    @cached_property
    def loans(self) -> DataFrame:
        """One row per loan; ``end_date`` is null while the loan is open."""
        return self._open_table("loans")

    @cached_property
    def loan_changes(self) -> DataFrame:
        """The change log of inserts, updates and deletes; may contain duplicate deliveries."""
        return self._open_table("loan_changes")

    @cached_property
    def loan_csv_lines(self) -> DataFrame:
        """Numbered raw CSV lines from offline circulation desks."""
        return self._open_table("loan_csv_lines")

    @cached_property
    def totals(self) -> LoanTotals:
        """Loan aggregates per member and per day."""
        return loan_totals(self.loans_per)

    @cached_property
    def loan_sample(self) -> KeySample:
        """A sample for detecting member and book skew, shared so joins sample loans only once."""
        return KeySample(self.loans.select("member_id", "book_id"))

    @cached_property
    def books_with_loans(self) -> DataFrame:
        """Every book with its number of ``loans``, 0 if it was never borrowed."""
        loan_counts = self.loans_per("book_id", count("*").alias("loans"))
        return self.books.join(loan_counts, "book_id", "left").fillna(0, ["loans"])

    def loans_per(self, key: str, *aggregations: Column) -> DataFrame:
        """Aggregate loans by ``key``, avoiding a shuffle if that column is indexed."""
        return self.for_each(key, lambda loans: loans.groupBy(key).agg(*aggregations))

    def for_each(
        self, key: str, transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply a transform that processes the loans of each ``key`` value independently.

        If that column is indexed, the transform's aggregations and windows shuffle only hot keys.
        """
        layout = self._arranged.get((key,))
        return layout.each(transform) if layout else transform(self.loans)

    def loans_with(self, how: str = "left", **dimensions: DataFrame) -> DataFrame:
        """Join loans to dimension tables with unique join keys, such as ``book_id=books``.

        The first indexed key is joined without shuffling the loans. The remaining joins follow,
        with hot keys salted.
        """
        loans = self.loans
        if indexed_key := next(
            (key for key in dimensions if (key,) in self._arranged), None
        ):
            loans = self._arranged[(indexed_key,)].joined(
                dimensions.pop(indexed_key), how
            )
        for key, dimension in dimensions.items():
            loans = lookup(loans, dimension, key, how, skewed_like=self.loan_sample)
        return loans

    def checked(self) -> "Library":
        """Eagerly validate the four main tables, so a job fails before it writes anything."""
        for table in DECLARED_NAMES:
            getattr(self, table)
        return self

    def with_tables(self, **frames: DataFrame) -> "Library":
        """Return a copy with the given tables replaced, for example by merged or cleaned loans."""

        def open_table(table: str) -> DataFrame:
            return (
                conform_to_schema(table, frames[table])
                if table in frames
                else getattr(self, table)
            )

        return Library(open_table, None if "loans" in frames else self._arranged)

    def with_stored_loans(self, spark: SparkSession, path: str) -> "Library":
        """Return a copy that reads loans from the stored table or index at ``path``."""
        table = open_stored(spark, path)
        if isinstance(table, LoanIndex):
            return self.with_loan_indexes(table)
        return self.with_tables(loans=table.read())

    def with_loan_indexes(self, *indexes: LoanIndex) -> "Library":
        """Return a copy backed by current snapshots of ``indexes``, whose loans must match."""
        layouts = {index.keys: index.arrangement() for index in indexes}
        loans = reduce(DataFrame.union, layouts[indexes[0].keys].parts)
        return Library(self.with_tables(loans=loans)._open_table, layouts)

    def narrowed_to(self, years: Iterable[int]) -> "Library":
        """Return a library with loan partitions pruned to the given start years, if possible.

        Pruning requires a date index. Without one, loans from other years remain, so the report
        must still apply its own filter.
        """
        if DateIndex.keys not in self._arranged:
            return self
        (partitioned_loans,) = self._arranged[DateIndex.keys].parts
        return self.with_tables(
            loans=partitioned_loans.filter(col("year").isin(list(years)))
        )

    def with_stored_totals(self) -> "Library":
        """Return a copy with the loan aggregates materialized for reuse across reports."""
        aggregates = (self.books_with_loans, *self.totals)
        books, *totals = run_concurrently(
            self.loans.sparkSession, materialize, aggregates
        )
        library = self.with_tables()
        library.books_with_loans, library.totals = books, LoanTotals(*totals)
        return library

    def create_views(self, naming: Naming = DECLARED_NAMES) -> None:
        """Register the four main tables as temporary views, for ``spark.sql``."""
        for table, (name, columns) in naming.items():
            getattr(self, table).withColumnsRenamed(
                dict(columns)
            ).createOrReplaceTempView(name)


Source = str | Library


def open_library(spark: SparkSession, source: Source) -> Library:
    """Return ``source`` if it is already a library; otherwise open it as a folder path."""
    return source if isinstance(source, Library) else Library.from_folder(spark, source)
