"""Default reporting period and lending rules.

Library functions never read the system clock, so reruns are reproducible. Scheduled jobs pass
``today`` and ``year`` explicitly; the CLI derives both from the current date.
"""

from datetime import date

REPORT_DATE = date(2025, 10, 1)
REPORT_YEAR = REPORT_DATE.year

# A member or book with no loan for more than this many days counts as inactive.
IDLE_DAYS = 180

# Spark collation that compares and sorts titles by code point, without normalization.
CODE_POINT_ORDER = "UTF8_BINARY"
