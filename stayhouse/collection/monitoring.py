"""Monitor collection runs: success counts, coverage and pending searches."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stayhouse.collection.platforms import PLATFORMS, Platform
from stayhouse.functions import snapshots as snapshot
from stayhouse.functions.dates import date_spine_for_months
from stayhouse.functions.numbers import total
from stayhouse.functions.text import name_key
from stayhouse.operators.joins import join_lookup, union_all

Months = Sequence[tuple[int, int]]

TRAILING_DAYS = 7

# Theta sketches keep 2 ** 14 hashes: counts are exact up to that size and within about 0.8% above it.
SKETCH_SIZE_LOG2 = 14

# With this many counters, the frequent-items sketch error is below 0.03% of the row count.
MAX_TRACKED_NAMES = 10_000
MIN_FREQUENT_SHARE = 0.009


def build_search_grid(
    spark: SparkSession, months: Months, platforms: Sequence[Platform] = PLATFORMS
) -> DataFrame:
    """Return every search in a full run over the given (year, month) pairs, with its URL."""
    checkin_dates = date_spine_for_months(spark, months, "checkin_date")
    return union_all(
        checkin_dates.select(
            F.lit(platform.name).alias("source_platform"), "checkin_date"
        )
        .withColumn("search_los", F.explode(F.lit(list(platform.stay_lengths))))
        .withColumn("page_offset", F.explode(F.lit(list(platform.page_offsets))))
        .withColumn("checkout_date", F.date_add("checkin_date", "search_los"))
        .withColumn(
            "url", platform.search_url("checkin_date", "checkout_date", "page_offset")
        )
        for platform in platforms
    )


def find_pending_searches(
    snapshots: DataFrame, as_of: date, months: Months
) -> DataFrame:
    """Return the searches whose platform and check-in date have no successful snapshot collected on `as_of`."""
    completed = (
        snapshots.filter(snapshot.is_successful() & snapshot.collected_on(as_of))
        .select(snapshot.platform().alias("platform"), "checkin_date")
        .distinct()
    )
    searches = build_search_grid(snapshots.sparkSession, months).withColumn(
        "platform", snapshot.platform()
    )
    return join_lookup(searches, completed, completed.columns, "left_anti").drop(
        "platform"
    )


def build_nightly_summary(snapshots: DataFrame) -> DataFrame:
    """Count distinct snapshots, successes, warnings and each status per collection date and platform."""
    group_keys = ["collection_date", "platform"]
    status_counts = (
        snapshots.withColumns(
            {
                "collection_date": snapshot.collection_day(),
                "platform": snapshot.platform(),
            }
        )
        .groupBy(*group_keys, "scrape_status")
        .agg(F.count_distinct("snapshot_id").alias("records"))
    )
    status_counts_sql = "array_sort(collect_list(struct(scrape_status, scrape_status || '=' || records AS text))).text"
    warning_count = total(F.when(~snapshot.is_successful(), F.col("records")))
    return status_counts.groupBy(*group_keys).agg(
        total("records").alias("record_count"),
        (total("records") - warning_count).alias("success_count"),
        warning_count.alias("warning_count"),
        F.when(warning_count == 0, "ok").otherwise("warning").alias("status"),
        F.array_join(F.expr(status_counts_sql), ",").alias("status_counts"),
    )


def find_coverage_gaps(snapshots: DataFrame) -> DataFrame:
    """Return the gaps between successful collection days for each platform and check-in date."""
    covered_days = (
        snapshots.filter(snapshot.is_successful())
        .select(
            snapshot.platform().alias("platform"),
            "checkin_date",
            snapshot.collection_day().alias("day"),
        )
        .distinct()
    )
    previous_day = F.lag("day").over(
        Window.partitionBy("platform", "checkin_date").orderBy("day")
    )
    gaps = covered_days.select(
        "platform",
        "checkin_date",
        F.date_add(previous_day, 1).alias("gap_start"),
        F.date_sub("day", 1).alias("gap_end"),
        (F.datediff("day", previous_day) - 1).alias("missed_days"),
    )
    return gaps.filter(F.col("missed_days") > 0)


def estimate_market_coverage(snapshots: DataFrame) -> DataFrame:
    """Estimate distinct hotels and listings for each collection date and its trailing 7-day window.

    A single scan builds daily theta sketches, which are unioned for each trailing window.
    A union depends only on the set of values, so duplicates and row order do not affect the estimates.
    """
    listing_hash = F.xxhash64(
        *(part for name in snapshot.LISTING_KEY for part in (name, F.isnull(name)))
    )
    daily_sketches = (
        snapshots.filter(snapshot.is_successful())
        .groupBy(snapshot.collection_day().alias("night"))
        .agg(
            F.count("*").alias("rows"),
            F.theta_sketch_agg(
                F.when(snapshot.has_hotel(), F.col("hotel_id")), SKETCH_SIZE_LOG2
            ).alias("hotels"),
            F.theta_sketch_agg(listing_hash, SKETCH_SIZE_LOG2).alias("listings"),
        )
    )
    is_current_day = F.col("age") == 0
    estimates = (
        F.theta_sketch_estimate(
            F.theta_union_agg(F.when(in_window, F.col(name)), SKETCH_SIZE_LOG2)
        ).alias(name + suffix)
        for suffix, in_window in (
            ("", is_current_day),
            (f"_{TRAILING_DAYS}d", F.lit(True)),
        )
        for name in ("hotels", "listings")
    )
    return (
        daily_sketches.withColumn("age", F.explode(F.lit(list(range(TRAILING_DAYS)))))
        .groupBy(F.date_add("night", "age").alias("collection_date"))
        .agg(
            F.sum(F.when(is_current_day, F.col("rows"))).alias("snapshot_rows"),
            *estimates,
        )
        .filter(F.col("snapshot_rows") > 0)
    )


def find_frequent_names(
    snapshots: DataFrame, min_share: float = MIN_FREQUENT_SHARE
) -> DataFrame:
    """Return hotel names in roughly `min_share` or more of a platform's rows, using a fixed-size sketch per platform."""
    top_names = F.expr(
        f"approx_top_k(hotel_name, {int(1 / min_share) + 1}, {MAX_TRACKED_NAMES})"
    )
    return (
        snapshots.filter(F.col("competitor_hotel_name").isNotNull())
        .select(
            snapshot.platform().alias("platform"),
            name_key("competitor_hotel_name").alias("hotel_name"),
        )
        .groupBy("platform")
        .agg(top_names.alias("top"), F.count("*").alias("platform_rows"))
        .selectExpr(
            "platform", "inline(top) AS (hotel_name, appearances)", "platform_rows"
        )
        .filter(F.col("appearances") >= min_share * F.col("platform_rows"))
    )
