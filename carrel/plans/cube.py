"""OLAP cube of loans by period, weekday and author with all subtotals, for dashboards.

Distinct counts are not additive, and grouping sets would shuffle each loan 36 times to get them.
Instead, loans are hashed by author into buckets of bounded size, and one task aggregates all levels
of a bucket at once. Those rows, nearly all of the cube, need no further aggregation. For hot authors
and for totals across authors, loans are bucketed by member and by book, which makes the per-bucket
distinct counts additive.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    dayofweek,
    get,
    lit,
    month,
    nullif,
    nullifzero,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
    year,
)

from carrel.functions.arithmetic import ratio
from carrel.functions.columns import union_by_name
from carrel.functions.dates import loan_days
from carrel.operators.joins import lookup
from carrel.session import task_count_for_rows
from carrel.sources.library import Library, Source, open_library
from carrel.storage.folders import output_folder
from carrel.storage.scratch import Scratch, materialize
from carrel.storage.tables import StoredTable

_CALENDAR_LEVELS = [
    (*period, *weekday)
    for period in ((), ("year",), ("year", "month"))
    for weekday in ((), ("weekday",))
]
# A cell is packed into one integer because Spark takes quadratic time to deduplicate struct arrays.
# Each entry is a field's (shift, width) in bits. A field that is null or not grouped by holds 0.
_BIT_FIELDS = {"level": (0, 3), "weekday": (3, 3), "month": (6, 4), "year": (10, 24)}
# Offset that makes the encoded year positive for any date.
_YEAR_OFFSET = 2**23
_MEASURES = ("loans", "members", "books", "finished", "days")
_SLICES_PER_TASK = 4


def lending_cube(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write ``lending_cube``: loans, distinct members and books, and mean duration at 12 levels.

    A level groups by no period, year or month, with or without weekday and author, and is named
    like ``year+month+author_id`` or ``total``. The table is partitioned by level. Within a level,
    a null grouping key represents undated loans or loans with an unknown author.
    """
    with Scratch():
        aggregates = _sums(open_library(spark, source))
        calendar_label = get(
            lit(["+".join(level) for level in _CALENDAR_LEVELS]), _decode_field("level")
        )
        author_label = when(col("by_author"), "author_id")
        level = concat_ws("+", nullif(calendar_label, lit("")), author_label)
        cube = aggregates.select(
            when(level == "", "total").otherwise(level).alias("level"),
            (nullifzero(_decode_field("year")) - _YEAR_OFFSET).alias("year"),
            *(
                nullifzero(_decode_field(name)).alias(name)
                for name in ("month", "weekday")
            ),
            "author_id",
            "loans",
            "members",
            "books",
            ratio("days", "finished").alias("avg_days"),
        )
        table = StoredTable(output_folder(spark, output) / "lending_cube")
        return table.replace(cube, partition_by=["level"])


def _sums(library: Library) -> DataFrame:
    """Aggregate the measures for each ``cell``, both overall and ``by_author``."""
    book_authors = library.books.select("book_id", "author_id")
    loans = library.loans.withColumns(
        {"cell": _encode_cell("start_date"), "days": loan_days()}
    )
    loans = lookup(loans, book_authors, "book_id", skewed_like=library.loan_sample)
    loans = materialize(
        loans.select("author_id", "cell", "member_id", "book_id", "days")
    )
    num_tasks = task_count_for_rows(loans.sparkSession, loan_count := loans.count())
    num_buckets = num_tasks * _SLICES_PER_TASK
    author_hash = xxhash64("author_id")
    # A hot author would fill a bucket alone, so this collects fewer than num_buckets rows.
    hot_authors = (
        loans.groupBy(author_hash)
        .count()
        .filter(col("count") > loan_count / num_buckets)
        .collect()
    )
    is_hot = author_hash.isin([hash_value for hash_value, _ in hot_authors])

    def bucket_by(df: DataFrame, *keys: str) -> GroupedData:
        df = df.withColumn("slice", pmod(xxhash64(*keys), lit(num_buckets)))
        return df.repartition(num_tasks, "slice").groupBy("slice")

    cold_buckets = bucket_by(loans.filter(~is_hot), "author_id")
    hot_author_books = loans.filter(is_hot).groupBy("author_id", "cell", "book_id")
    hot_author_books = hot_author_books.agg(
        count("*").alias("loans"),
        count("days").alias("finished"),
        F.sum("days").alias("days"),
    )
    hot_author_members = (
        loans.filter(is_hot).select("author_id", "cell", "member_id").distinct()
    )
    # Read from the source, where a visit's loans tend to be adjacent and so deduplicate map-side.
    members = library.loans.select(
        _encode_cell("start_date").alias("cell"), "member_id"
    ).distinct()
    partial_aggregates = [
        _aggregate_slices(cold_buckets, by_author=[False], distinct=["book"]),
        _aggregate_slices(
            bucket_by(hot_author_books, "book_id"),
            by_author=[False, True],
            distinct=["book"],
        ),
        _aggregate_slices(
            bucket_by(hot_author_members, "author_id", "member_id"),
            by_author=[True],
            distinct=["member"],
        ),
        _aggregate_slices(
            bucket_by(members, "member_id"), by_author=[False], distinct=["member"]
        ),
        loans.sparkSession.sql(
            "SELECT 0L AS cell, false AS by_author"
        ),  # Always emit the total.
    ]
    return (
        union_by_name(partial_aggregates)
        .groupBy("cell", "by_author", "author_id")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in _MEASURES))
        .unionByName(
            _aggregate_slices(
                cold_buckets, by_author=[True], distinct=["member", "book"]
            )
        )
    )


def _aggregate_slices(
    buckets: GroupedData, by_author: list[bool], distinct: list[str]
) -> DataFrame:
    """Aggregate each hash bucket (``slice``) at every level.

    Counts the ``distinct`` ids, and sums the loan measures if the input has a ``days`` column.
    Each row counts as one loan unless it has pre-aggregated ``loans`` and ``finished`` columns.
    """
    masks = [sum(map(_field_mask, level)) for level in _CALENDAR_LEVELS]

    # Nested so that they are serialized with the task and executors need not install the package.
    def dictionary_encode(column: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
        encoded = column.combine_chunks().dictionary_encode(null_encoding="encode")
        return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)

    def get_additive_measures(table: pa.Table) -> dict[str, np.ndarray]:
        if "days" not in table.column_names:
            return {}
        days = {"days": table["days"].fill_null(0).to_numpy()}
        if "loans" in table.column_names:
            return days | {
                name: table[name].to_numpy() for name in ("loans", "finished")
            }
        return days | {
            "loans": np.ones(len(table)),
            "finished": table["days"].is_valid().to_numpy(),
        }

    def aggregate_levels(table: pa.Table, per_author: bool) -> Iterator[pa.Table]:
        authors, author_idx = (
            dictionary_encode(table["author_id"])
            if per_author
            else (pa.nulls(1, "int64"), 0)
        )
        cells, cell_idx = dictionary_encode(table["cell"])
        base_groups, base_idx = np.unique(
            author_idx << 32 | cell_idx, return_inverse=True
        )
        sums = {
            name: np.bincount(base_idx, values)
            for name, values in get_additive_measures(table).items()
        }
        encoded_ids = {}
        for entity in distinct:
            not_null = table[f"{entity}_id"].is_valid().to_numpy()
            encoded_ids[f"{entity}s"] = (
                base_idx[not_null],
                dictionary_encode(table[f"{entity}_id"])[1][not_null],
            )
        author_idx, cell_idx = np.divmod(base_groups, 2**32)
        for level_id, mask in enumerate(masks):
            rollup_cells, rollup_idx = np.unique(
                (cells.to_numpy() & mask) + level_id, return_inverse=True
            )
            groups, group_idx = np.unique(
                author_idx << 32 | rollup_idx[cell_idx], return_inverse=True
            )
            aggregates = dict.fromkeys(_MEASURES, np.zeros(len(groups), np.int64))
            aggregates |= {
                name: np.bincount(group_idx, sums[name]).astype(np.int64)
                for name in sums
            }
            for name, (id_base_idx, id_codes) in encoded_ids.items():
                pairs = np.sort(group_idx[id_base_idx] << 32 | id_codes)
                distinct_pairs = pairs[np.diff(pairs, prepend=-1) != 0]
                aggregates[name] = np.bincount(
                    distinct_pairs >> 32, minlength=len(groups)
                )
            keys = {
                "cell": rollup_cells[groups % 2**32],
                "by_author": np.full(len(groups), per_author),
            }
            yield pa.table(
                keys | {"author_id": authors.take(groups >> 32)} | aggregates
            )

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        return pa.concat_tables(
            level
            for per_author in by_author
            for level in aggregate_levels(table, per_author)
        )

    measures_ddl = ", ".join(f"{name} bigint" for name in _MEASURES)
    schema = f"cell bigint, by_author boolean, author_id bigint, {measures_ddl}"
    return buckets.applyInArrow(aggregate_bucket, schema)


def _encode_cell(date_column: str) -> Column:
    fields = {
        "year": year(date_column) + _YEAR_OFFSET,
        "month": month(date_column),
        "weekday": dayofweek(date_column),
    }
    shifted = (
        shiftleft(value.cast("bigint"), _BIT_FIELDS[name][0])
        for name, value in fields.items()
    )
    return coalesce(sum(shifted), lit(0))


def _field_mask(name: str) -> int:
    shift, width = _BIT_FIELDS[name]
    return (2**width - 1) << shift


def _decode_field(name: str) -> Column:
    return shiftright(
        col("cell").bitwiseAND(_field_mask(name)), _BIT_FIELDS[name][0]
    ).cast("int")
