"""Default business dates for the built-in queries."""

from datetime import date

# The summer season: the range of stay dates used for sales, validation and price collection.
SEASON = (date(2026, 6, 1), date(2026, 8, 31))
SEASON_MONTHS = ((2026, 6), (2026, 7), (2026, 8))

# Exports before this date are treated as already loaded; the rest are treated as new.
CUTOVER_DATE = date(2026, 7, 1)

# The last stay date with recorded sales, and the date their export is due.
LAST_STAY_NIGHT = date(2026, 8, 15)
LAST_EXPORT_DATE = date(2026, 8, 16)

CALENDAR_RANGE = (date(2025, 1, 1), date(2027, 12, 31))
INTERRUPTED_COLLECTION_DAY = date(2026, 6, 25)
FIRST_COMPACTION_DATE = date(2026, 8, 1)

# Train/test split dates: models train on earlier data and score data from these dates onward.
BOOKING_HOLDOUT_START = date(2026, 7, 1)
SNAPSHOT_HOLDOUT_START = date(2026, 7, 15)
FORECAST_START = date(2026, 8, 2)
