"""Series read-through funnel, used to decide which sequels to stock."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_min,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    lit,
    regexp_extract,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from carrel.functions.columns import all_not_null
from carrel.functions.text import normalize_text
from carrel.operators.joins import lookup
from carrel.sources.library import Source, open_library
from carrel.storage.scratch import materialize

# Matches a normalized title, capturing the series title stem and the volume number.
_VOLUME_TITLE = r"(?s)^(.+), tome ([0-9]{1,4})\z"
_STEP_KEYS = ["series_id", "step"]


def series_read_through(spark: SparkSession, source: Source) -> DataFrame:
    """Count the readers of each series volume and how many ``reached`` it in order.

    A member reaches the lowest volume when they first borrow it, and each subsequent catalog volume
    when they first borrow it on or after the day they reached the previous one. ``readers`` counts
    all borrowers of the volume, and ``books`` its catalog entries, whose loans are combined. Loans
    with a null member id or start date are excluded.
    """
    library = open_library(spark, source)
    books = series_volumes(library.books)
    series_window = Window.partitionBy("series_id").orderBy("volume")
    volumes = materialize(
        books.groupBy("series_id", "volume")
        .agg(count("*").alias("books"))
        .withColumn("step", row_number().over(series_window))
    )
    steps = materialize(
        lookup(books, volumes, ["series_id", "volume"]).select("book_id", *_STEP_KEYS)
    )
    loans = library.loans.filter(all_not_null("member_id", "start_date"))
    # The arrays per member and series are bounded by the date range and four-digit volume numbers.
    histories = (
        lookup(loans, steps, "book_id", "inner", skewed_like=library.loan_sample)
        .groupBy(*_STEP_KEYS, "member_id")
        .agg(collect_set("start_date").alias("days"))
        .groupBy("series_id", "member_id")
        .agg(sort_array(collect_list(struct("step", "days"))).alias("history"))
    )
    was_reached = col("step") <= col("last_step")
    reader_counts = (
        histories.withColumn("last_step", _last_step_reached("history"))
        .select("series_id", "last_step", explode("history.step").alias("step"))
        .groupBy(*_STEP_KEYS)
        .agg(count("*").alias("readers"), count_if(was_reached).alias("reached"))
    )
    funnel = volumes.join(reader_counts, _STEP_KEYS, "left").fillna(
        0, ["readers", "reached"]
    )
    return funnel.select("series_id", "volume", "books", "readers", "reached")


def series_volumes(books: DataFrame) -> DataFrame:
    """Return ``(book_id, series_id, volume)`` for books whose title ends in ``, tome <number>``.

    Books belong to the same series if they share an ``author_id`` (null-safe) and the title before
    that suffix, ignoring case, accents and whitespace. ``series_id`` is their lowest ``book_id``.
    """
    normalized = books.select(
        "book_id", "author_id", normalize_text("title").alias("title")
    )
    stem, volume = (regexp_extract("title", _VOLUME_TITLE, group) for group in (1, 2))
    parsed = materialize(
        normalized.filter(col("title").rlike(_VOLUME_TITLE)).select(
            "book_id",
            struct(stem.alias("stem"), "author_id").alias("series"),
            volume.cast("int").alias("volume"),
        )
    )
    series_ids = parsed.groupBy("series").agg(F.min("book_id").alias("series_id"))
    return lookup(parsed, series_ids, "series", "inner").select(
        "book_id", "series_id", "volume"
    )


def _last_step_reached(history_col: str) -> Column:
    """Count the consecutive volumes a member reached, given ``(step, days)`` sorted by step."""

    def advance_step(acc: Column, volume: Column) -> Column:
        valid_days = F.filter(
            volume["days"], lambda day: greatest(day, acc["day"]) == day
        )
        can_advance = (volume["step"] == acc["step"] + 1) & (size(valid_days) > 0)
        next_state = struct(
            volume["step"].alias("step"), array_min(valid_days).alias("day")
        )
        return when(can_advance, next_state).otherwise(acc)

    initial_state = struct(lit(0).alias("step"), lit(None).cast("date").alias("day"))
    return aggregate(history_col, initial_state, advance_step)["step"]
