"""Definitions of the four analytic marts.

Each mart is defined once as a Spark SQL template with named inputs, so the same query can be run
against arbitrary DataFrames or published as a catalog view over the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from string import Formatter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayhouse.functions.numbers import rounded_mean_sql, rounded_ratio_sql
from stayhouse.functions.snapshots import RATING_PATTERN
from stayhouse.functions.text import TRUE_PATTERN
from stayhouse.schema import MONEY_TOTAL, TABLES, Table
from stayhouse.storage.warehouse import LOAD_BATCH, COLLECTED


@dataclass(frozen=True)
class Mart:
    """A SQL template whose `{placeholders}` reference warehouse tables or other marts."""

    name: str
    date_column: str
    query: str

    @property
    def inputs(self) -> set[str]:
        return {name for _, name, _, _ in Formatter().parse(self.query) if name}

    def build(self, table_reader: Callable[[Table], DataFrame]) -> DataFrame:
        """Build the mart from the tables `table_reader` returns. Rows without lineage are treated as imported."""

        def with_lineage(df: DataFrame) -> DataFrame:
            return (
                df if LOAD_BATCH in df.columns else df.withColumn(LOAD_BATCH, F.lit(0))
            )

        input_dfs = {
            name: (
                MARTS[name].build(table_reader)
                if name in MARTS
                else with_lineage(table_reader(TABLES[name]))
            )
            for name in self.inputs
        }
        return next(iter(input_dfs.values())).sparkSession.sql(self.query, **input_dfs)


COST_ANALYSIS = Mart(
    "mart_cost_analysis_daily",
    "stay_date",
    """
    SELECT day.full_date AS stay_date,
           category.member_name AS category_name,
           category.department,
           category.is_fixed_cost,
           cost.cost_amount AS amount
    FROM {fact_room_cost_daily} AS cost
    JOIN {dim_date} AS day ON day.date_key = cost.date_key
    JOIN {dim_member} AS category
      ON category.member_kind = 'cost_category' AND category.member_id = cost.cost_category_id
    """,
)

# Union the three fact tables and aggregate once, so the date dimension joins to one row per day.
PROFIT = Mart(
    "mart_profitpar_daily",
    "stay_date",
    f"""
    WITH entries (date_key, available, sold, net, gross, cost) AS (
        SELECT date_key, sellable_rooms, NULL, NULL, NULL, NULL FROM {{fact_room_inventory_daily}}
        UNION ALL
        SELECT date_key, NULL, rooms_sold, net_room_revenue, gross_room_revenue, NULL
        FROM {{fact_room_revenue_daily}}
        UNION ALL
        SELECT date_key, NULL, NULL, NULL, NULL, cost_amount FROM {{fact_room_cost_daily}}
    ),
    days AS (
        SELECT date_key,
               coalesce(sum(available), 0) AS rooms,
               coalesce(sum(sold), 0) AS rooms_sold,
               coalesce(sum(net), 0) AS revenue,
               coalesce(sum(gross), 0) AS gross_revenue,
               coalesce(sum(cost), 0) AS costs
        FROM entries
        GROUP BY date_key
        HAVING sum(available) IS NOT NULL OR sum(net) IS NOT NULL
    )
    SELECT full_date AS stay_date,
           rooms AS total_available_rooms,
           rooms_sold AS total_rooms_sold,
           revenue AS total_net_revenue,
           gross_revenue AS total_gross_revenue,
           costs AS total_cost,
           CAST(revenue - costs AS {MONEY_TOTAL}) AS net_profit,
           coalesce({rounded_ratio_sql("100 * (revenue - costs)", "revenue")}, 0) AS profit_margin_pct,
           coalesce({rounded_ratio_sql("revenue - costs", "rooms")}, 0) AS profitpar,
           coalesce({rounded_ratio_sql("revenue", "rooms")}, 0) AS revpar,
           coalesce({rounded_ratio_sql("revenue", "rooms_sold")}, 0) AS adr
    FROM days JOIN {{dim_date}} USING (date_key)
    """,
)

# Select the latest snapshot with an aggregate, so partial aggregation reduces skewed listings before the shuffle.
# Timestamp ties prefer collected snapshots over imported ones, then the highest snapshot ID.
COMPETITOR_PRICING = Mart(
    "mart_competitor_pricing_summary",
    "checkin_date",
    rf"""
    WITH listings AS (
        SELECT competitor_hotel_name,
               source_platform,
               max(struct(snapshot_datetime, {LOAD_BATCH} = {COLLECTED} AS collected, snapshot_id,
                          checkin_date, hotel_id, mapped_room_type_id,
                          discounted_price_vnd AS price, is_sold_out, rating_score)) AS newest
        FROM {{fact_price_snapshot}}
        GROUP BY checkin_date_key, competitor_hotel_name, source_platform, room_type_raw
    ),
    offers AS (
        SELECT competitor_hotel_name,
               source_platform,
               newest.*,
               IF(newest.rating_score RLIKE r'{RATING_PATTERN}',
                  CAST(newest.rating_score AS DECIMAL(3, 1)), NULL) AS rating
        FROM listings
    ),
    classes AS (
        SELECT checkin_date, source_platform, hotel_id, competitor_hotel_name, mapped_room_type_id,
               {rounded_mean_sql("price", 0)} AS avg_discounted_price_vnd,
               min(price) AS min_price_vnd,
               max(price) AS max_price_vnd,
               count_if(is_sold_out RLIKE r'{TRUE_PATTERN}') AS sold_out_count,
               CAST({rounded_mean_sql("rating", 1)} AS DECIMAL(3, 1)) AS avg_rating
        FROM offers
        GROUP BY ALL
    ),
    stars AS (SELECT hotel_id, max(star_rating) AS star_rating FROM {{dim_hotel}} GROUP BY hotel_id)
    SELECT checkin_date, source_platform, hotel_id, competitor_hotel_name, star_rating, mapped_room_type_id,
           avg_discounted_price_vnd, min_price_vnd, max_price_vnd, sold_out_count, avg_rating
    FROM classes LEFT JOIN stars USING (hotel_id)
    """,
)

# The market price is the unweighted mean of the summary's rounded averages, including the group's own listings.
OWN_VS_MARKET = Mart(
    "mart_own_vs_market_price",
    "checkin_date",
    f"""
    WITH market AS (
        SELECT checkin_date, {rounded_mean_sql("avg_discounted_price_vnd", 0)} AS price
        FROM {{mart_competitor_pricing_summary}}
        GROUP BY checkin_date
    )
    SELECT checkin_date,
           own.adr AS own_adr,
           market.price AS market_avg_price_vnd,
           {rounded_ratio_sql("100 * own.adr", "market.price")} AS price_index
    FROM market LEFT JOIN {{mart_profitpar_daily}} AS own ON own.stay_date = market.checkin_date
    """,
)

# Listed in dependency order for publishing: each mart comes after its upstream marts.
MARTS = {
    mart.name: mart
    for mart in (COST_ANALYSIS, PROFIT, COMPETITOR_PRICING, OWN_VS_MARKET)
}
MART_TABLES = tuple(
    table
    for table in TABLES.values()
    if any(table.name in mart.inputs for mart in MARTS.values())
)
