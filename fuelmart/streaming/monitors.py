"""Streaming metrics and alerts, persisted to tables as rows arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.analytics import measures
from fuelmart.analytics.series import find_price_jumps
from fuelmart.config import LoadConfig
from fuelmart.functions.dates import as_date, as_timestamp
from fuelmart.functions.sets import bitmap_bit_mask, bitmap_word_index
from fuelmart.operators.merge import dedupe_latest
from fuelmart.operators.validation import violates_column_rules
from fuelmart.plans.batches import build_validation_rules, is_station_fuel
from fuelmart.plans.freshness import (
    SOURCE_DIGESTS_KEY,
    find_changed_partitions,
    compute_partition_digests,
)
from fuelmart.schemas import (
    ISSUE,
    KEY,
    PRICE,
    PRODUCT,
    REGION,
    ROW_ID,
    SERIES,
    STATE,
    UNIT,
    WEEK,
)
from fuelmart.sources.tables import PartitionLayout, Table
from fuelmart.streaming.runner import run_available_now

# A row is stale if its week started more than this many days before its issue date.
STALE_AFTER_DAYS = 14

# Spark aligns windows to 1970-01-01, a Thursday; this offset moves the start to Sunday.
WINDOW_START_OFFSET = "3 days"


def monitor_data_quality(
    feed_df: DataFrame, config: LoadConfig, output_dir: str
) -> Table:
    """Maintain invalid and stale row counts per issue, deduplicating resent rows however late.

    The state is one bitmap of row ids per metric. Unlike `dropDuplicates`, this deduplicates before
    the shuffle and stores up to 64 ids per state row. Each trigger emits only the updated state
    rows and recomputes totals only for the affected issues.
    """
    rules = build_validation_rules(config)
    is_fuel = is_station_fuel(config)
    metrics = {
        "n_rows": F.lit(True),
        "n_fuel_rows": is_fuel,
        "n_no_date": is_fuel & violates_column_rules(rules, WEEK),
        "n_bad_state": is_fuel & violates_column_rules(rules, STATE),
        "n_bad_unit": is_fuel & violates_column_rules(rules, UNIT),
        "n_bad_price": is_fuel & violates_column_rules(rules, PRICE),
        "n_old": is_fuel & (F.datediff(ISSUE, as_date(WEEK)) > STALE_AFTER_DAYS),
    }
    bitmaps_df = feed_df.groupBy(ISSUE, bitmap_word_index(ROW_ID).alias("word")).agg(
        *[
            F.bit_or(F.when(condition, bitmap_bit_mask(ROW_ID)).otherwise(0)).alias(
                name
            )
            for name, condition in metrics.items()
        ]
    )

    def count_per_issue(df: DataFrame) -> DataFrame:
        return df.groupBy(ISSUE).agg(
            *[F.sum(F.bit_count(name)).alias(name) for name in metrics]
        )

    spark = feed_df.sparkSession
    layout = PartitionLayout(ISSUE)
    bitmap_table = Table(spark, f"{output_dir}/words", bitmaps_df.schema, layout)
    counts_table = Table(
        spark, f"{output_dir}/counts", count_per_issue(bitmaps_df).schema, layout
    )

    def update_counts(batch_df: DataFrame, _: str) -> None:
        # A replayed batch must be consumed again for its state to commit; bitwise OR is idempotent.
        bitmap_table.append(batch_df)
        digests = compute_partition_digests(bitmap_table)
        grouped = bitmap_table.read(
            find_changed_partitions(digests, counts_table)
        ).groupBy(ISSUE, "word")
        merged_df = grouped.agg(*[F.bit_or(name).alias(name) for name in metrics])
        counts_table.replace_partitions(
            count_per_issue(merged_df), note={SOURCE_DIGESTS_KEY: digests}, grouped=True
        )

    run_available_now(bitmaps_df, f"{output_dir}/progress", update_counts, "update")
    return counts_table


def track_regional_windows(
    fact_df: DataFrame, output_dir: str, weeks: int = 4
) -> Table:
    """Maintain mean price and range per region and product over sliding windows starting on Sundays.

    There is no watermark, so late rows are never dropped; state grows only with the date range.
    """
    window = F.window(
        as_timestamp(F.col(WEEK)), f"{weeks} weeks", "1 week", WINDOW_START_OFFSET
    )
    windowed_df = (
        fact_df.filter(F.isnotnull(REGION))
        .groupBy(window, REGION, PRODUCT)
        .agg(measures.row_count(), measures.mean_price(), *measures.price_range())
        .select(
            as_date("window.start").alias("window_start"),
            as_date("window.end").alias("window_end"),
            "*",
        )
        .drop("window")
    )
    table = Table(fact_df.sparkSession, f"{output_dir}/windows", windowed_df.schema)
    run_available_now(
        windowed_df,
        f"{output_dir}/progress",
        lambda df, _: table.replace(df),
        "complete",
    )
    return table


def alert_on_price_jumps(fact_df: DataFrame, output_dir: str) -> Table:
    """Append an alert whenever a series' price jumps. Rows must arrive in date order.

    The latest price per series is persisted and unioned with the next micro-batch, so the batch
    jump detection is reused and no Python runs per series.
    """
    spark = fact_df.sparkSession
    prices_df = fact_df.filter(F.col(PRICE) > 0).select(*KEY, PRICE)
    last_prices = Table(spark, f"{output_dir}/last_prices", prices_df.schema)
    alerts = Table(
        spark, f"{output_dir}/alerts", find_price_jumps(last_prices.read()).schema
    )

    def detect_jumps(batch_df: DataFrame, batch_tag: str) -> None:
        combined_df = last_prices.read().unionByName(batch_df)
        alerts.append(find_price_jumps(combined_df), batch_tag)
        last_prices.replace(dedupe_latest(combined_df, SERIES, [WEEK]))

    run_available_now(prices_df, f"{output_dir}/progress", detect_jumps)
    return alerts
