"""Match a stream of reviews to a stream of bookings that may lag behind it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stayhouse.functions.text import row_digest
from stayhouse.operators.joins import join_lookup, flag_candidate_keys, union_all
from stayhouse.quality.quarantine import to_quarantine_records, quarantine
from stayhouse.schema import REVIEWS, Table
from stayhouse.session import run_concurrently
from stayhouse.storage.revisions import VersionedTable
from stayhouse.storage.scratch import materialize
from stayhouse.storage.warehouse import Warehouse
from stayhouse.streaming import runner

LOOKBACK_DAYS = 365
MAX_WAIT_DAYS = 30

_REVIEW_KEY_COLUMNS = {
    "booking_id": "string",
    "review_date": "date",
    "export_date": "date",
}

REVIEW_MATCHES = Table(
    "review_matches",
    {**_REVIEW_KEY_COLUMNS, "booking_export_date": "date"},
    key=tuple(_REVIEW_KEY_COLUMNS),
)
MATCHED_REVIEWS = Table(
    "matched_reviews", {**REVIEWS.columns, "digest": "binary"}, key=("digest",)
)

# Each micro-batch writes a full snapshot of the reviews still waiting, so only the latest load is current.
WAITING_REVIEWS = Table("waiting_reviews", REVIEWS.columns)
_EXPIRED_REVIEWS = Table("expired_reviews", REVIEWS.columns)
_BOOKING_NIGHTS = Table("booking_nights", {"booking_id": "string", "night": "date"})


def start_review_matching(
    reviews: DataFrame,
    bookings: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Record each review's earliest booking export within the match window in `review_matches`.

    A review is written to `matched_reviews` in the micro-batch that finds its booking, or quarantined once
    the booking stream has passed its wait window. A watermarked stream-stream join would drop rows when
    one stream lags. Here, arbitrarily late bookings are still matched to their reviews, so the final
    matches do not depend on how the streams interleave.
    """
    matches_table = VersionedTable(warehouse, REVIEW_MATCHES)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df.distinct(), "arrived")
        load_id = runner.make_load_id(REVIEW_MATCHES.name, batch_id)
        new_reviews_df = batch_df.filter("night IS NULL").drop("night")
        new_bookings_df = warehouse.append(
            _BOOKING_NIGHTS, batch_df.filter("night IS NOT NULL"), load_id
        )
        date_bounds = batch_df.agg(
            F.min("export_date"), F.min("night"), F.max("night")
        ).first()
        min_review_date, min_booking_date, max_booking_date = (
            F.lit(day).cast("date") for day in date_bounds
        )

        # Only new reviews need the booking history; new bookings are just joined to the existing matches.
        lookback_df = warehouse.read(_BOOKING_NIGHTS).filter(
            F.col("night") >= F.date_sub(min_review_date, LOOKBACK_DAYS)
        )
        candidates_df = flag_candidate_keys(
            lookback_df, new_reviews_df, ["booking_id"]
        ).filter("_listed")
        existing_df = matches_table.read(
            before=batch_id, matching=new_bookings_df.select("booking_id")
        ).filter(_is_within_wait_window(min_booking_date))
        booking_dates_df = union_all(
            [
                new_bookings_df,
                candidates_df,
                existing_df.selectExpr("booking_id", "booking_export_date AS night"),
            ]
        )
        matches_df = materialize(
            _match_reviews_to_bookings(
                union_all([new_reviews_df, existing_df]), booking_dates_df
            ),
            "matches",
        )
        matches_table.write(matches_df, batch_id)

        waiting_df = warehouse.read_load(
            WAITING_REVIEWS, runner.make_load_id(REVIEW_MATCHES.name, batch_id - 1)
        )
        retry_df = warehouse.read_without(_EXPIRED_REVIEWS, load_id).filter(
            _is_within_wait_window(min_booking_date)
        )
        pending_df = union_all(
            [new_reviews_df, waiting_df, retry_df.withColumn("expired", F.lit(True))]
        )
        _route_reviews(
            warehouse,
            join_lookup(pending_df, matches_df, REVIEW_MATCHES.key),
            max_booking_date,
            load_id,
        )

    streams = [
        reviews.select(*REVIEWS.columns),
        bookings.selectExpr("booking_id", "export_date AS night"),
    ]
    return runner.start(
        REVIEW_MATCHES.name,
        union_all(streams).dropna(subset="booking_id"),
        warehouse,
        process_batch,
        every,
    )


def _is_within_wait_window(booking_date: Column) -> Column:
    """Check that a booking exported on `booking_date` is at most `MAX_WAIT_DAYS` after the review's export."""
    return F.col("export_date") >= F.date_sub(booking_date, MAX_WAIT_DAYS)


def _match_reviews_to_bookings(reviews: DataFrame, bookings: DataFrame) -> DataFrame:
    """Find each review's earliest in-window booking export, collecting distinct dates first to avoid join fan-out."""
    booking_dates_df = bookings.groupBy("booking_id").agg(
        F.collect_set("night").alias("nights")
    )
    dates_in_window = f"filter(nights, night -> datediff(night, export_date) BETWEEN -{LOOKBACK_DAYS} AND {MAX_WAIT_DAYS})"
    joined_df = join_lookup(
        reviews.select(*_REVIEW_KEY_COLUMNS).distinct(),
        booking_dates_df,
        ["booking_id"],
    )
    return joined_df.selectExpr(
        *_REVIEW_KEY_COLUMNS, f"array_min({dates_in_window}) AS booking_export_date"
    )


def _route_reviews(
    warehouse: Warehouse, reviews: DataFrame, max_booking_date: Column, load_id: str
) -> None:
    """Store matched reviews, quarantine newly expired ones, and carry waiting ones over to the next batch."""
    reviews = materialize(reviews, "reviews")
    digest = row_digest(REVIEWS.columns).alias("digest")
    matched_df = reviews.dropna(subset="booking_export_date").select(
        *REVIEWS.columns, digest
    )
    unmatched_df = (
        reviews.filter("booking_export_date IS NULL AND expired IS NULL")
        .select(*REVIEWS.columns)
        .distinct()
    )
    is_waiting = F.coalesce(_is_within_wait_window(max_booking_date), F.lit(True))
    writes = [
        lambda: runner.deduplicate_across_batches(
            warehouse, MATCHED_REVIEWS, matched_df, "export_date", load_id
        ),
        lambda: warehouse.append(
            WAITING_REVIEWS, unmatched_df.filter(is_waiting), load_id
        ),
        lambda: _quarantine(
            warehouse,
            warehouse.append(
                _EXPIRED_REVIEWS, unmatched_df.filter(~is_waiting), load_id
            ),
            load_id,
        ),
    ]
    run_concurrently(warehouse.spark, lambda write: write(), writes)


def _quarantine(warehouse: Warehouse, orphans_df: DataFrame, load_id: str) -> None:
    quarantine(
        warehouse,
        to_quarantine_records(orphans_df, REVIEWS, F.lit("no parent for booking_id")),
        load_id,
    )


def get_review_outcomes(warehouse: Warehouse, as_of: date | None = None) -> DataFrame:
    """Label each review as 'matched', 'waited' (matched to a later booking export), 'waiting' or 'orphan'.

    `as_of` is the last export date for which bookings have arrived. If omitted, the streams are treated as ended.
    """
    is_window_open = F.date_add("export_date", MAX_WAIT_DAYS) > F.lit(as_of).cast(
        "date"
    )
    outcome = (
        F.when(F.col("booking_export_date") > F.col("export_date"), "waited")
        .when(F.col("booking_export_date").isNotNull(), "matched")
        .when(is_window_open, "waiting")
        .otherwise("orphan")
    )
    return (
        VersionedTable(warehouse, REVIEW_MATCHES).read().withColumn("outcome", outcome)
    )


def quarantine_waiting_reviews(warehouse: Warehouse) -> None:
    """Quarantine reviews that are still waiting for a booking. Call this after the streams have ended."""
    for load_id in warehouse.loads(WAITING_REVIEWS)[-1:]:
        _quarantine(
            warehouse, warehouse.read_load(WAITING_REVIEWS, load_id), f"{load_id}.end"
        )
