"""Advertising spend jobs: reporting and enrichment with daily weather data."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    broadcast,
    col,
    count,
    lit,
    rint,
    trunc,
    try_divide,
    when,
    year,
)

from emberline.functions.numeric import (
    bucket_label,
    fahrenheit_to_celsius,
    finite_or_null,
    percent,
)
from emberline.functions.temporal import count_month_boundaries
from emberline.operators import running
from emberline.operators.profiling import pivot
from emberline.sources.changes import delete_rows, update_table
from emberline.sources.parquet import register_input_view, read_table, row_position
from emberline.sources.tables import get_output_table_name, replace_table

log = logging.getLogger(__name__)

# Campaign location, and the thresholds and labels for cold (below 0 Celsius), hot (above 25) and all other days.
POSTAL_CODE = "30170"
COLD_THRESHOLD_CELSIUS = 0
HOT_THRESHOLD_CELSIUS = 25
COLD_LABEL = "Brrrr!"
HOT_LABEL = "Too hot!"
MILD_LABEL = "Not really"

# Recency classes keyed by the maximum months since a campaign last ran. Older campaigns get the default class.
RECENCY_CLASSES = {5: "L5", 10: "L10"}
DEFAULT_RECENCY_CLASS = "LB"

CHANNELS = ("social_media", "search_ads", "newsletter", "video_spots")


def with_temperature(
    spend_df: DataFrame, readings_df: DataFrame, postal_code: str = POSTAL_CODE
) -> DataFrame:
    """Inner join spend to the daily mean temperature in Celsius, rounding each reading to two decimals first."""
    # Whole hundredths of a degree sum exactly, so a mean of exactly 0 or 25 does not depend on row order.
    celsius_hundredths = rint(
        100
        * F.round(fahrenheit_to_celsius(finite_or_null("avg_temperature_air_2m_f")), 2)
    )
    daily_temperature_df = (
        readings_df.filter(col("postal_code") == postal_code)
        .groupBy(col("date_valid_std").cast("date").alias("spend_date"))
        .agg((avg(celsius_hundredths) / 100).alias("avg_temperature"))
    )
    # Safe to broadcast: the aggregate has one row per calendar day, regardless of the number of readings.
    return spend_df.join(broadcast(daily_temperature_df), "spend_date").select(
        *spend_df.columns, "avg_temperature"
    )


def enrich_with_weather(
    spark: SparkSession, spend_table: str, weather_table: str, target_table: str
) -> str:
    """Overwrite ``target_table`` with spend, mean temperature and ``is_it_cold``, and return a status message."""
    temperature = col("avg_temperature")
    label = (
        when(temperature < COLD_THRESHOLD_CELSIUS, COLD_LABEL)
        .when(temperature > HOT_THRESHOLD_CELSIUS, HOT_LABEL)
        .otherwise(MILD_LABEL)
    )
    enriched_df = with_temperature(spark.table(spend_table), spark.table(weather_table))
    replace_table(enriched_df.withColumn("is_it_cold", label), target_table)
    return (
        f"{target_table} now holds {spend_table} with the weather from {weather_table}"
    )


def campaign_weather_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write spend enriched with the daily mean temperature and a cold, hot or mild label."""
    spend_view, weather_view = (
        register_input_view(spark, data_dir, name)
        for name in ("campaign_spend", "weather_readings")
    )
    target_table = get_output_table_name(spark, "campaign_weather")
    log.info("%s", enrich_with_weather(spark, spend_view, weather_view, target_table))
    return spark.table(target_table)


def campaign_weather_update_delete(
    spark: SparkSession, data_dir: str, keep_from: dt.date = dt.date(2013, 12, 1)
) -> DataFrame:
    """Write spend with cold days labelled, then update the label of hot days and delete rows before ``keep_from``."""
    readings_df = read_table(spark, data_dir, "weather_readings")
    spend_df = with_temperature(
        read_table(spark, data_dir, "campaign_spend"), readings_df
    )
    target_table = get_output_table_name(spark, "recent_campaign_weather")
    temperature = col("avg_temperature")
    replace_table(
        spend_df.withColumn(
            "is_it_cold",
            when(temperature < COLD_THRESHOLD_CELSIUS, COLD_LABEL).otherwise(
                MILD_LABEL
            ),
        ),
        target_table,
    )
    updated_count = update_table(
        spark,
        target_table,
        {"is_it_cold": lit(HOT_LABEL)},
        temperature > HOT_THRESHOLD_CELSIUS,
    )
    delete_result = delete_rows(spark, target_table, col("spend_date") < keep_from)
    log.info("%s: %d rows updated, then %s", target_table, updated_count, delete_result)
    return spark.table(target_table)


def yearly_spend(spend_df: DataFrame) -> DataFrame:
    """Aggregate the row count and the total, mean, minimum and maximum cost by year and channel."""
    cost = col("total_cost")
    return spend_df.groupBy(year("spend_date").alias("spend_year"), "channel").agg(
        count("*").alias("line_count"),
        F.sum(cost).alias("total_cost"),
        # Divide as a double, because avg() on a decimal column rounds to a few decimal places.
        try_divide(F.sum(cost).cast("double"), count(cost)).alias("avg_cost"),
        F.min(cost).alias("min_cost"),
        F.max(cost).alias("max_cost"),
    )


def campaign_yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spend report, grouped and sorted by year and channel."""
    report_df = yearly_spend(read_table(spark, data_dir, "campaign_spend"))
    return report_df.orderBy(asc_nulls_last("spend_year"), "channel")


def campaign_costly_channels(
    spark: SparkSession, data_dir: str, mean_cost_above: float = 840.7
) -> DataFrame:
    """Query the ``yearly_spend`` view for years and channels with a high mean cost, and their share of total spend."""
    yearly_spend(read_table(spark, data_dir, "campaign_spend")).createOrReplaceTempView(
        "yearly_spend"
    )
    high_cost_df = spark.sql(
        """
        SELECT spend_year, channel, total_cost, avg_cost, (SELECT sum(total_cost) FROM yearly_spend) AS grand_total
        FROM yearly_spend
        WHERE avg_cost > :least
        """,
        args={"least": mean_cost_above},
    )
    return high_cost_df.withColumn("share_pct", percent("total_cost", "grand_total"))


def campaign_channel_pivot(
    spark: SparkSession, data_dir: str, channels: Sequence[str] = CHANNELS
) -> DataFrame:
    """Pivot monthly campaign spend into a total cost column and a mean clicks column for each of ``channels``."""
    spend_df = read_table(spark, data_dir, "campaign_spend").withColumn(
        "spend_month", trunc("spend_date", "month")
    )
    mean_clicks = try_divide(
        F.sum("total_clicks").cast("double"), count("total_clicks")
    )
    aggregations = {"cost": F.sum("total_cost"), "avg_clicks": mean_clicks}
    return pivot(
        spend_df, ["campaign", "spend_month"], "channel", channels, aggregations
    )


def campaign_running_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add a row number, running total and previous cost to each spend row, using a global sort order."""
    spend_df = read_table(spark, data_dir, "campaign_spend")
    measures = {
        "line_no": running.row_number(),
        "running_sum": running.running_sum("total_cost"),
        "previous_cost": running.previous("total_cost"),
    }
    # The row position breaks ties, so even heavily duplicated rows can be split across range partitions.
    order_cols = [
        "spend_date",
        "campaign",
        "channel",
        "total_cost",
        "total_clicks",
        "ads_served",
        "position",
    ]
    running_df = running.with_running_measures(
        spend_df.withColumn("position", row_position()), measures, order_cols
    )
    return running_df.select(
        "line_no", *spend_df.columns, "running_sum", "previous_cost"
    )


def compute_recency(spend_df: DataFrame, as_of: dt.date) -> DataFrame:
    """Return the last spend date, month boundaries crossed since, and recency class per campaign and channel."""
    last_spend_df = spend_df.groupBy("campaign", "channel").agg(
        F.max("spend_date").alias("last_day")
    )
    recency_class = bucket_label(
        "months_since",
        list(RECENCY_CLASSES),
        list(RECENCY_CLASSES.values()),
        default=DEFAULT_RECENCY_CLASS,
    )
    recency_df = last_spend_df.withColumn(
        "months_since", count_month_boundaries("last_day", lit(as_of))
    )
    return recency_df.withColumn("last_period", recency_class)


def get_recency_class(
    spend_df: DataFrame, campaign: str | None, channel: str | None, as_of: dt.date
) -> str | None:
    """Return the recency class of one campaign and channel, or ``None`` if no rows match."""
    matching_df = spend_df.filter(
        col("campaign").eqNullSafe(campaign) & col("channel").eqNullSafe(channel)
    )
    row = compute_recency(matching_df, as_of).first()
    return row and row.last_period


def campaign_recency(
    spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2014, 7, 15)
) -> DataFrame:
    """Classify each campaign and channel by the number of months since it last ran."""
    return compute_recency(read_table(spark, data_dir, "campaign_spend"), as_of)
