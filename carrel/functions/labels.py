"""Display labels used in reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, get, lit, when

from carrel.functions.columns import as_column

# Months start at January; weekdays start at Sunday to match ``dayofweek``.
ENGLISH_MONTHS = (
    "January February March April May June July August September October November December"
).split()
FRENCH_MONTHS = (
    "Janvier Février Mars Avril Mai Juin Juillet Août Septembre Octobre Novembre Décembre"
).split()
FRENCH_WEEKDAYS = "Dimanche Lundi Mardi Mercredi Jeudi Vendredi Samedi".split()

# Monthly activity levels, ordered from none to high.
ACTIVITY_LEVELS = (
    "Aucune activité",
    "Faible activité",
    "Activité modérée",
    "Forte activité",
)

# Placeholders for a month with no top title, in the main and detailed monthly reports respectively.
NO_LOANS = "Aucun emprunt ce mois"
NOT_AVAILABLE = "N/A"


def lookup_label(index: Column | str, labels: Sequence[str]) -> Column:
    """Return the label at a 1-based index, or null if the index is null."""
    return get(lit(list(labels)), as_column(index) - 1)


def activity_level(
    loan_count: Column | str, min_moderate: int, min_high: int
) -> Column:
    """Map a loan count to its activity level label."""
    loan_count = as_column(loan_count)
    none, low, moderate, high = ACTIVITY_LEVELS
    return (
        when(loan_count == 0, none)
        .when(loan_count < min_moderate, low)
        .when(loan_count < min_high, moderate)
        .otherwise(high)
    )


def title_with_loans() -> Column:
    """Format a book as ``Title (loans)``; null if the title is null."""
    return concat("title", lit(" ("), col("loans").cast("string"), lit(")"))
