"""Exact monthly distinct counts of members and books, using bitmaps with one bit per month.

``count_distinct`` needs one row per month and id, whereas one bitmap row covers 64 months of an id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    explode,
    expr,
    floor,
    getbit,
    lit,
    month,
    pmod,
    posexplode,
    sequence,
    shiftright,
    year,
)

PRESENCE_KEYS = ["kind", "id", "era"]

_MEMBER, _BOOK, _MONTH = range(3)


def monthly_presence(loans: DataFrame) -> DataFrame:
    """Build bitmaps of active ``months`` per member and book, plus a ``loans`` count per month."""
    month_index = year("start_date") * 12 + month("start_date") - 1
    ids = array("member_id", "book_id", col("number").cast("bigint"))
    return (
        loans.filter(col("start_date").isNotNull())
        .withColumn("number", month_index)
        .select("number", posexplode(ids).alias("kind", "id"))
        .filter(col("id").isNotNull())
        .groupBy("kind", "id", shiftright("number", 6).alias("era"))
        .agg(
            expr("bit_or(shiftleft(1L, number & 63))").alias("months"),
            count_if(col("kind") == _MONTH).alias("loans"),
        )
    )


def monthly_counts(bitmaps: DataFrame) -> DataFrame:
    """Return ``loans``, ``active_members`` and ``books_borrowed`` for each month."""
    month_index, kind = col("number"), col("kind")
    return (
        bitmaps.withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("months", "bit") == 1)
        .groupBy((col("era") * 64 + col("bit")).alias("number"))
        .agg(
            F.sum("loans").alias("loans"),
            count_if(kind == _MEMBER).alias("active_members"),
            count_if(kind == _BOOK).alias("books_borrowed"),
        )
        .select(
            floor(month_index / 12).cast("int").alias("year"),
            (pmod(month_index, lit(12)) + 1).alias("month"),
            "loans",
            "active_members",
            "books_borrowed",
        )
    )
