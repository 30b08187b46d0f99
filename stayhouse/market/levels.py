"""Market price levels by date, by platform and adjusted for hotel mix."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.collection.platforms import ROAMVI, STAYLO
from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.numbers import percentage
from stayhouse.operators.medians import compute_exact_median
from stayhouse.schema import MONEY
from stayhouse.storage.scratch import materialize

QUANTILES = {"p10_vnd": 0.1, "p50_vnd": 0.5, "p90_vnd": 0.9}
QUANTILE_ACCURACY = 1_000
MIX_ITERATIONS = 20


def compute_price_quantiles(
    snapshots_df: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Compute approximate p10, p50 and p90 one-night prices per check-in date and platform, with subtotals.

    Each quantile is an observed price, with a relative rank error of at most 1 / `accuracy`.
    """
    approx_quantiles = F.percentile_approx(
        "discounted_price_vnd", list(QUANTILES.values()), accuracy
    )
    return (
        snapshots_df.filter(snapshot.is_one_night() & snapshot.has_price())
        .withColumn("platform", snapshot.platform())
        .rollup("checkin_date", "platform")
        .agg(
            F.count("*").alias("prices"),
            *(
                approx_quantiles[index].alias(name)
                for index, name in enumerate(QUANTILES)
            ),
        )
    )


def compute_rate_parity(snapshots_df: DataFrame, hotels_df: DataFrame) -> DataFrame:
    """Compare each hotel's lowest prices on the two platforms for the same check-in date and collection day."""
    price = F.col("discounted_price_vnd")
    comparisons_df = (
        snapshots_df.filter(snapshot.is_comparable())
        .groupBy("hotel_id", "checkin_date", snapshot.collection_day())
        .agg(
            F.min(F.when(STAYLO.matches(), price)).alias("staylo"),
            F.min(F.when(ROAMVI.matches(), price)).alias("roamvi"),
        )
        .withColumn("gap", F.col("staylo") - F.col("roamvi"))
    )
    gap = F.col("gap")
    parity_df = (
        comparisons_df.filter(gap.isNotNull())
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("comparisons"),
            F.count_if(gap < 0).alias("staylo_cheaper"),
            F.count_if(gap > 0).alias("roamvi_cheaper"),
            F.count_if(gap == 0).alias("equal_price"),
            F.max(F.abs(gap)).cast(MONEY).alias("max_gap_vnd"),
            F.avg(percentage(F.abs(gap), F.greatest("staylo", "roamvi"))).alias(
                "mean_gap_pct"
            ),
        )
    )
    hotel_names_df = hotels_df.select("hotel_id", "hotel_name")
    return parity_df.join(hotel_names_df, "hotel_id", "left").select(
        *hotel_names_df.columns, *parity_df.columns[1:]
    )


def compute_two_night_discounts(
    snapshots_df: DataFrame, hotels_df: DataFrame
) -> DataFrame:
    """Compute each competitor's median per-night discount for a two-night stay versus a one-night stay.

    Each comparison uses the lowest price of both stay lengths for the same platform, check-in date
    and collection day. Every identified hotel is a competitor unless `hotels_df` marks it as internal.
    """
    one_night_price, two_night_price = (
        F.min(F.when(F.col("search_los") == nights, F.col("discounted_price_vnd")))
        for nights in (1, 2)
    )
    comparisons_df = (
        snapshots_df.filter(snapshot.has_price() & snapshot.has_hotel())
        .groupBy(
            "hotel_id", snapshot.platform(), "checkin_date", snapshot.collection_day()
        )
        .agg(
            percentage(
                2 * one_night_price - two_night_price, 2 * one_night_price
            ).alias("discount_pct")
        )
        .dropna(subset="discount_pct")
    )
    cheaper_count = F.count_if(F.col("discount_pct") > 0).alias("cheaper_per_night")
    medians_df = compute_exact_median(
        comparisons_df, ["hotel_id"], "discount_pct", cheaper_count
    )
    return medians_df.join(
        hotels_df.filter(F.col("hotel_type") == "Internal"), "hotel_id", "left_anti"
    ).selectExpr(
        "hotel_id",
        "size AS comparisons",
        "cheaper_per_night",
        "median AS median_discount_pct",
    )


def compute_mix_adjusted_prices(
    snapshots_df: DataFrame, iterations: int = MIX_ITERATIONS
) -> DataFrame:
    """Compute the geometric mean price per check-in date, controlling for which hotels were listed.

    Log prices are decomposed into date and hotel fixed effects by alternating means. A hotel's
    prices, at most one per date, are collected into one row, so each iteration is a single scan that
    shuffles only per-date sums. The date effects are embedded in the query plan as an array literal.
    """
    prices_df = snapshots_df.filter(snapshot.is_comparable())
    epoch_days = sorted(
        day
        for (day,) in prices_df.select(F.unix_date("checkin_date")).distinct().collect()
    )
    days_array_sql = _array_literal_sql(epoch_days, "int")
    log_prices_df = (
        prices_df.groupBy("hotel_id", "checkin_date")
        .agg(F.log(F.min("discounted_price_vnd")).alias("y"))
        .selectExpr(
            "hotel_id",
            f"int(array_position({days_array_sql}, unix_date(checkin_date))) - 1 AS day",
            "y",
        )
    )
    hotel_prices_df = materialize(
        log_prices_df.groupBy("hotel_id").agg(
            F.sort_array(F.collect_list(F.struct("day", "y"))).alias("cells")
        ),
        "log-prices",
    )
    date_effects_df = _estimate_date_effects(hotel_prices_df, "0D")
    for _ in range(iterations - 1):
        effects_array_sql = _array_literal_sql(
            [
                effect
                for _, effect in sorted(
                    date_effects_df.select("day", "effect").collect()
                )
            ],
            "double",
        )
        residual_sum_sql = f"aggregate(cells, 0D, (sum, cell) -> sum + cell.y - {effects_array_sql}[cell.day])"
        date_effects_df = _estimate_date_effects(
            hotel_prices_df, f"{residual_sum_sql} / size(cells)"
        )
    return date_effects_df.selectExpr(
        f"date_from_unix_date({days_array_sql}[day]) AS checkin_date",
        "hotels",
        "exp(level) AS raw_price_vnd",
        "exp(effect) AS adjusted_price_vnd",
    )


def _estimate_date_effects(
    hotel_prices_df: DataFrame, hotel_effect_sql: str
) -> DataFrame:
    return (
        hotel_prices_df.selectExpr("cells", f"{hotel_effect_sql} AS hotel_effect")
        .selectExpr("inline(cells)", "hotel_effect")
        .groupBy("day")
        .agg(
            F.expr("count(*) AS hotels"),
            F.expr("avg(y) AS level"),
            F.expr("avg(y - hotel_effect) AS effect"),
        )
    )


def _array_literal_sql(numbers: Sequence[float], element_type: str) -> str:
    """Return SQL for a constant array. A single string is much faster to plan than one literal per element."""
    return f"try_cast(split('{','.join(map(repr, numbers))}', ',') AS array<{element_type}>)"
