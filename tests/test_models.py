"""Test model accuracy on holdout data and check for label leakage."""

from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from stayhouse.defaults import (
    BOOKING_HOLDOUT_START,
    FORECAST_START,
    SNAPSHOT_HOLDOUT_START,
)
from stayhouse.models import demand, prices, profiles, queries, risks
from stayhouse.revenue.bookings import get_current_bookings
from stayhouse.schema import BOOKINGS, DATES, HOTELS, MEMBERS, REVENUE, SNAPSHOTS
from stayhouse.sources.dataset import read_table, read_tables
from tests.support.tables import assert_rows_equal, collect_dicts, run_sql


def _area_under_curve(labels, scores):
    num_positives = labels.sum()
    return (scores.rank()[labels].sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * (len(labels) - num_positives)
    )


def _perturb_holdout_rows(df, is_holdout, **values):
    """Overwrite the given columns with `values` for rows in the holdout period."""
    return df.withColumns(
        {
            name: F.when(is_holdout, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def test_cancellation_risk(spark, sample_dir):
    scored_df = queries.cancellation_model(spark, sample_dir)
    pdf = scored_df.toPandas()
    assert _area_under_curve(pdf.was_cancelled, pdf.cancel_probability) >= 0.7
    assert abs(pdf.cancel_probability.mean() - pdf.was_cancelled.mean()) <= 0.05

    bookings_df = get_current_bookings(read_table(spark, sample_dir, BOOKINGS))
    perturbed_df = _perturb_holdout_rows(
        bookings_df,
        F.col("check_in_date") >= BOOKING_HOLDOUT_START,
        status="Cancelled",
        export_date=date.max,
    )
    rescored_df = risks.predict_cancellation_risk(perturbed_df, BOOKING_HOLDOUT_START)
    assert_rows_equal(
        rescored_df.drop("was_cancelled"),
        collect_dicts(scored_df.drop("was_cancelled")),
    )


def test_sellout_risk(spark, sample_dir):
    scored_df = queries.sellout_risk_model(spark, sample_dir)
    pdf = scored_df.toPandas()
    assert _area_under_curve(pdf.sold_out, pdf.sellout_probability) >= 0.65

    snapshots_df, dates_df = read_tables(spark, sample_dir, SNAPSHOTS, DATES)
    perturbed_df = _perturb_holdout_rows(
        snapshots_df,
        F.col("snapshot_datetime") >= SNAPSHOT_HOLDOUT_START,
        is_sold_out="1",
        room_type_raw="",
    )
    rescored_df = risks.predict_sellout_risk(
        perturbed_df.union(perturbed_df), dates_df, SNAPSHOT_HOLDOUT_START
    )
    assert_rows_equal(
        rescored_df.drop("sold_out"), collect_dicts(scored_df.drop("sold_out"))
    )


def test_price_predictions(spark, sample_dir):
    scored_df = queries.competitor_price_model(spark, sample_dir)
    pdf = scored_df.toPandas()
    assert (
        (pdf.predicted_price_vnd / pdf.nightly_price_vnd - 1).abs() <= 0.15
    ).mean() >= 0.5

    snapshots_df, hotels_df, dates_df = read_tables(
        spark, sample_dir, SNAPSHOTS, HOTELS, DATES
    )
    tripled_prices = {
        name: F.col(name) * 3 for name in ("listed_price_vnd", "discounted_price_vnd")
    }
    perturbed_df = _perturb_holdout_rows(
        snapshots_df,
        F.col("snapshot_datetime") >= SNAPSHOT_HOLDOUT_START,
        **tripled_prices,
    )
    rescored_df = prices.predict_prices(
        perturbed_df, hotels_df, dates_df, SNAPSHOT_HOLDOUT_START
    )
    assert_rows_equal(
        rescored_df.drop("nightly_price_vnd"),
        collect_dicts(scored_df.drop("nightly_price_vnd")),
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    scored_df = queries.room_demand_forecast(spark, sample_dir)
    sales_sql = """SELECT room_type_id, full_date, coalesce(sum(rooms_sold), 0) AS rooms
               FROM fact_room_revenue_daily JOIN dim_date USING (date_key) GROUP BY ALL"""
    rooms_sold = {
        (row["room_type_id"], row["full_date"]): row["rooms"]
        for row in run_sql(sales_sql, sample_dir)
    }
    squared_error_reduction = 0
    for room_type, day, actual, forecast in scored_df.collect():
        baseline_day = FORECAST_START + timedelta(
            days=(day - FORECAST_START).days % 7 - 7
        )
        assert actual == rooms_sold.get((room_type, day), 0)
        squared_error_reduction += (
            actual - rooms_sold.get((room_type, baseline_day), 0)
        ) ** 2 - (actual - forecast) ** 2
    assert squared_error_reduction > 0

    revenue_df, dates_df, members_df = read_tables(
        spark, sample_dir, REVENUE, DATES, MEMBERS
    )
    perturbed_df = _perturb_holdout_rows(
        revenue_df, F.col("date_key") >= int(f"{FORECAST_START:%Y%m%d}"), rooms_sold=99
    )
    rescored_df = demand.forecast_rooms(
        perturbed_df, dates_df, members_df, FORECAST_START
    )
    assert_rows_equal(
        rescored_df.drop("actual_rooms"), collect_dicts(scored_df.drop("actual_rooms"))
    )


def test_star_estimates(spark, sample_dir):
    scored_df = queries.estimate_star_ratings(spark, sample_dir)
    pdf = scored_df.toPandas()
    assert (pdf.known_stars - pdf.estimated_stars).abs().mean() <= 0.6

    snapshots_df, hotels_df = read_tables(spark, sample_dir, SNAPSHOTS, HOTELS)
    result_with_duplicates = profiles.estimate_stars(
        snapshots_df.union(snapshots_df.where("checkin_date_key % 2 = 0")), hotels_df
    )
    assert result_with_duplicates.holdout_error <= 0.6
    assert_rows_equal(result_with_duplicates.hotels, collect_dicts(scored_df))
    unlabelled_result = profiles.estimate_stars(
        snapshots_df, hotels_df.withColumn("star_rating", F.lit(0))
    )
    assert (
        {row.estimated_stars for row in unlabelled_result.hotels.collect()}
        == {unlabelled_result.holdout_error}
        == {None}
    )


def test_competitor_clusters_are_compact_and_deterministic(spark, sample_dir):
    clustered_df = queries.competitive_sets(spark, sample_dir)
    pdf = clustered_df.toPandas()
    features = pdf.assign(price=np.log(pdf.median_price_vnd))[
        ["price", "sold_out_share"]
    ]
    features = (features - features.mean()) / features.std(ddof=0)
    within_cluster_squares = (
        features - features.groupby(pdf.set_id).transform("mean")
    ) ** 2
    assert within_cluster_squares.sum().sum() <= 0.35 * (features**2).sum().sum()
    assert_rows_equal(
        profiles.cluster_competitors(
            read_table(spark, sample_dir, SNAPSHOTS).repartition(5)
        ),
        collect_dicts(clustered_df),
    )


SOLD_OUT_SQL = "coalesce(lower(trim(is_sold_out, ' ')) IN ('true', '1'), false)"

# Per model: the prediction column, its valid range, and reference SQL for the remaining columns.
COVERAGE = {
    "cancellation_model": (
        ("cancel_probability", 0, 1),
        """SELECT booking_id, coalesce(lower(trim(newest.status, ' ')) = 'cancelled', false) AS was_cancelled
           FROM (FROM fact_booking WHERE booking_id IS NOT NULL
                 QUALIFY 1 = row_number() OVER (PARTITION BY booking_id ORDER BY export_date DESC, {ties})) AS newest
           WHERE check_in_date >= DATE '2026-07-01'""".format(
            ties=" DESC, ".join(BOOKINGS.columns)
        ),
    ),
    "sellout_risk_model": (
        ("sellout_probability", 0, 1),
        f"""SELECT DISTINCT snapshot_id, {SOLD_OUT_SQL} AS sold_out FROM fact_price_snapshot
            WHERE scrape_status = 'success' AND snapshot_datetime >= DATE '2026-07-15'""",
    ),
    "competitor_price_model": (
        ("predicted_price_vnd", 1e-9, 1e20),
        """SELECT DISTINCT snapshot_id, discounted_price_vnd / search_los AS nightly_price_vnd FROM fact_price_snapshot
           WHERE discounted_price_vnd > 0 AND search_los > 0 AND snapshot_datetime >= DATE '2026-07-15'""",
    ),
    "room_demand_forecast": (
        ("forecast_rooms", 0, 1e9),
        """SELECT member_id AS room_type_id, DATE '2026-08-02' + range::INT AS stay_date,
                  (SELECT coalesce(sum(rooms_sold), 0) FROM fact_room_revenue_daily JOIN dim_date USING (date_key)
                   WHERE room_type_id = member_id AND full_date - DATE '2026-08-02' = range) AS actual_rooms
           FROM dim_member, range(14) WHERE member_kind = 'room_type'""",
    ),
    "estimate_star_ratings": (
        ("estimated_stars", 1, 5),
        """SELECT hotel_id, if(star_rating BETWEEN 1 AND 5, star_rating, NULL) AS known_stars FROM dim_hotel
           WHERE hotel_id <> -1
             AND hotel_id IN (SELECT hotel_id FROM fact_price_snapshot
                              WHERE search_los = 1 AND discounted_price_vnd > 0)""",
    ),
    "competitive_sets": (
        ("set_id", 1, 5),
        f"""SELECT hotel_id, median(discounted_price_vnd::DOUBLE) FILTER (discounted_price_vnd > 0) AS median_price_vnd,
                   avg({SOLD_OUT_SQL}::INT) AS sold_out_share
            FROM (SELECT DISTINCT * FROM fact_price_snapshot)
            WHERE scrape_status = 'success' AND search_los = 1 AND hotel_id <> -1
            GROUP BY hotel_id HAVING median_price_vnd IS NOT NULL""",
    ),
}


@pytest.mark.parametrize(
    "answer, expected", list(COVERAGE.items()), indirect=["answer"], ids=COVERAGE
)
def test_every_row_is_scored_within_range_regardless_of_training_data_quality(
    answer, expected, data_dir
):
    (prediction_col, lower_bound, upper_bound), reference_sql = expected
    assert_rows_equal(answer.drop(prediction_col), run_sql(reference_sql, data_dir))
    assert all(
        lower_bound <= row[prediction_col] <= upper_bound for row in answer.collect()
    )
