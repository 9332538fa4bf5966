"""Time-series analyses. A series is the weekly prices of one product in one area or state."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fuelmart.functions.dates import date_series
from fuelmart.functions.numbers import exceeds, falls_below
from fuelmart.schemas import AREA, PRICE, PRODUCT, STATE, WEEK


def get_location_columns(fact: DataFrame) -> list[str]:
    """Return the survey location columns. Workbook data has states but no areas."""
    return [STATE, AREA] if AREA in fact.columns else [STATE]


def get_series_columns(fact: DataFrame) -> list[str]:
    """Return the columns that identify a series at the fact table's grain."""
    return [*get_location_columns(fact), PRODUCT]


def get_key_columns(fact: DataFrame) -> list[str]:
    """Return the columns that identify a row at the fact table's grain."""
    return [WEEK, *get_series_columns(fact)]


def series_window(fact: DataFrame, *extra_partition_cols: Column) -> WindowSpec:
    """Return a per-series window. Area comes first because its high cardinality speeds up the sort."""
    return Window.partitionBy(
        *reversed(get_location_columns(fact)), PRODUCT, *extra_partition_cols
    )


def ordered_series_window(fact: DataFrame) -> WindowSpec:
    """Return a per-series window ordered by week."""
    return series_window(fact).orderBy(WEEK)


def same_weekday_window(fact: DataFrame) -> WindowSpec:
    """Return a window per series and weekday, so `lag` finds the row exactly a week earlier, if any."""
    return series_window(fact, F.dayofweek(WEEK)).orderBy(WEEK)


def find_gaps(fact: DataFrame) -> DataFrame:
    """Find consecutive rows more than a week apart and count the missing weeks between them."""
    gap_days = F.datediff("next_seen", "last_seen")
    next_seen = F.lead(WEEK).over(ordered_series_window(fact)).alias("next_seen")
    return (
        fact.select(
            *get_series_columns(fact), F.col(WEEK).alias("last_seen"), next_seen
        )
        .filter(gap_days > 7)
        .withColumn("n_missing", F.floor((gap_days - 1) / 7))
    )


def forward_fill_gaps(fact: DataFrame) -> DataFrame:
    """Return all rows plus one per missing week, forward-filled with the last known price."""
    fill_end = F.coalesce(
        F.date_sub(F.lead(WEEK).over(ordered_series_window(fact)), 1), F.col(WEEK)
    )
    is_filled = F.col(WEEK) > F.col("observed_on")
    return (
        fact.select(
            *get_series_columns(fact),
            PRICE,
            F.col(WEEK).alias("observed_on"),
            fill_end.alias("until"),
        )
        .withColumn(WEEK, date_series("observed_on", "until", "7 days"))
        .select(
            *get_key_columns(fact), PRICE, is_filled.alias("is_filled"), "observed_on"
        )
    )


def compute_rolling_statistics(fact: DataFrame) -> DataFrame:
    """Compute each row's rolling four-week mean and 52-week range.

    Window frames are defined in days, so they contain fewer rows where a series has gaps.
    """
    day_window = series_window(fact).orderBy("day")
    window_4w, window_52w = (
        day_window.rangeBetween(1 - 7 * weeks, 0) for weeks in (4, 52)
    )
    return fact.withColumn("day", F.unix_date(WEEK)).select(
        *get_key_columns(fact),
        F.count(PRICE).over(window_4w).alias("n_4w"),
        F.avg(PRICE).over(window_4w).alias("mean_4w"),
        F.min(PRICE).over(window_52w).alias("low_52w"),
        F.max(PRICE).over(window_52w).alias("high_52w"),
    )


def get_latest_prices(fact: DataFrame) -> DataFrame:
    """Return the latest, week-ago and year-ago prices of each series, along with its staleness.

    The year-ago price is the latest one from 52 to 56 weeks back, to tolerate short gaps.
    """
    age_days, price = F.col("age"), F.col(PRICE)
    max_week = fact.agg(F.max(WEEK)).scalar()
    return (
        fact.withColumn("age", F.datediff(F.max(WEEK).over(series_window(fact)), WEEK))
        .groupBy(*get_series_columns(fact))
        .agg(
            F.max(WEEK).alias("latest_week"),
            F.max(F.when(age_days == 0, price)).alias("latest_price"),
            F.max(F.when(age_days == 7, price)).alias("week_ago_price"),
            F.min_by(price, F.when(age_days.between(52 * 7, 56 * 7), age_days)).alias(
                "year_ago_price"
            ),
        )
        .withColumn("days_stale", F.datediff(max_week, "latest_week").cast("long"))
    )


def build_price_snapshot(fact: DataFrame, yardstick: str) -> DataFrame:
    """Return price, four-week mean, 52-week range and gap count as of each series' latest week.

    `price_ratio` divides that price by the price of the reference product `yardstick` in the same
    location and week.
    """
    age_days, price = F.col("age"), F.col(PRICE)
    location_week_window = Window.partitionBy(*get_location_columns(fact), WEEK)
    enriched = fact.withColumns(
        {
            "age": F.datediff(F.max(WEEK).over(series_window(fact)), WEEK),
            "after_gap": F.datediff(WEEK, F.lag(WEEK).over(ordered_series_window(fact)))
            > 7,
            "yardstick": F.max(F.when(F.col(PRODUCT) == yardstick, price)).over(
                location_week_window
            ),
        }
    )
    return enriched.groupBy(*get_series_columns(fact)).agg(
        F.max(WEEK).alias("latest_week"),
        F.max(F.when(age_days == 0, price)).alias("latest_price"),
        F.avg(F.when(age_days < 4 * 7, price)).alias("mean_4w"),
        F.min(F.when(age_days < 52 * 7, price)).alias("low_52w"),
        F.max(F.when(age_days < 52 * 7, price)).alias("high_52w"),
        F.count_if("after_gap").alias("n_gaps"),
        F.max(F.when(age_days == 0, F.try_divide(price, "yardstick"))).alias(
            "price_ratio"
        ),
    )


def find_price_jumps(
    prices: DataFrame, upper_ratio: float = 1.05, lower_ratio: float = 0.95
) -> DataFrame:
    """Find rows priced above `upper_ratio` or below `lower_ratio` times the series' previous price."""
    ratio = F.col(PRICE) / F.col("previous_price")
    direction = F.when(exceeds(ratio, upper_ratio), "rise").when(
        falls_below(ratio, lower_ratio), "fall"
    )
    return (
        prices.filter(F.col(PRICE) > 0)
        .select(
            *get_key_columns(prices),
            PRICE,
            F.lag(WEEK).over(ordered_series_window(prices)).alias("previous_week"),
            F.lag(PRICE).over(ordered_series_window(prices)).alias("previous_price"),
        )
        .withColumns({"price_ratio": ratio, "direction": direction})
        .filter(F.isnotnull("direction"))
    )
