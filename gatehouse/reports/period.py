"""Default reporting period."""

from datetime import date

from gatehouse.functions.times import DAY

FIRST_MONDAY = date(2024, 2, 5)

# The day after the period ends, used as the as-of date for staff and card snapshots.
REPORT_DAY = date(2024, 4, 1)

LAST_MONDAY = REPORT_DAY - 7 * DAY
