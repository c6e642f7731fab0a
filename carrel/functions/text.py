"""Normalization and string aggregation for manually entered names and titles."""

import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    collect_list,
    lit,
    pandas_udf,
    regexp_replace,
    size,
    sort_array,
    struct,
    trim,
    when,
)

from carrel.functions.columns import as_column


def is_blank(text: Column | str) -> Column:
    """Check whether a string is null, empty or contains only ASCII spaces."""
    return coalesce(trim(text), lit("")) == ""


def folded(text: Column | str) -> Column:
    """Fold case and accents: normalize to NFD, strip nonspacing marks and lowercase.

    Spark has no built-in Unicode normalization, so this expression runs as a pandas UDF.
    """

    # Defined locally so it is serialized with the task and executors don't need the package.
    @pandas_udf("string")
    def fold(texts: pd.Series) -> pd.Series:
        decomposed = texts.str.normalize("NFD")
        characters = set("".join(decomposed.dropna()))
        marks = {ord(c): None for c in characters if unicodedata.category(c) == "Mn"}
        return decomposed.str.translate(marks).str.lower()

    return fold(text)


def normalize_text(text: Column | str) -> Column:
    """Apply :func:`folded`, collapse consecutive whitespace to a single space and trim."""
    return trim(regexp_replace(folded(text), r"\p{IsWhite_Space}+", " "))


def ordered_string_agg(
    text: Column | str, order: Sequence[Column | str], separator: str
) -> Column:
    """Concatenate a group's non-null strings in ascending ``order``; null if there are none.

    Each group is collected in memory, so its size must be bounded (e.g. a top three). Use
    :func:`carrel.operators.lists.concat_per_group` for unbounded groups.
    """
    text = as_column(text)
    entry = when(
        text.isNotNull(), struct(struct(*order).alias("key"), text.alias("text"))
    )
    entries = collect_list(entry)
    return when(size(entries) > 0, array_join(sort_array(entries)["text"], separator))
