"""Price-independent demand features for a stay date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.operators.joins import join_lookup

STAY_FEATURES = ("ln(1 + lead_days)", "lead_days / 30", "busy_night", "is_holiday")


def add_stay_features(snapshots: DataFrame, dates: DataFrame) -> DataFrame:
    """Add the `lead_days`, `busy_night` (Friday or Saturday check-in) and `is_holiday` columns."""
    holidays = (
        dates.filter("is_holiday")
        .selectExpr("full_date AS checkin_date", "is_holiday")
        .distinct()
    )
    return join_lookup(snapshots, holidays, ["checkin_date"]).withColumns(
        {
            "lead_days": F.expr(
                "greatest(datediff(checkin_date, date(snapshot_datetime)), 0)"
            ),
            "busy_night": F.weekday("checkin_date").isin(4, 5),
        }
    )
