"""State-level price comparisons."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.analytics import measures
from fuelmart.analytics.series import get_series_columns
from fuelmart.functions.dates import date_month, date_series, date_year, month_start
from fuelmart.functions.numbers import settled
from fuelmart.schemas import (
    MARGIN,
    MONTH,
    PRICE,
    PRODUCT,
    STATE,
    WEEK,
    WEEK_END,
    WHOLESALE,
    YEAR,
)


def rank_states(fact: DataFrame, product: str, top: int | None = None) -> DataFrame:
    """Rank states by a product's mean price, descending, limited to `top` rows if given.

    Ties are broken by state name. The window partition holds only one row per state.
    """
    means = (
        fact.filter(F.col(PRODUCT) == product)
        .groupBy(PRODUCT, STATE)
        .agg(
            measures.mean_price(),
            measures.row_count(),
            F.count_distinct(WEEK).alias("n_weeks"),
        )
    )
    rank_window = Window.partitionBy(PRODUCT).orderBy(
        settled(F.col("mean_price")).desc(), STATE
    )
    rank = F.row_number().over(rank_window).cast("long").alias("price_rank")
    ranking = means.select(STATE, rank, "mean_price", "n_rows", "n_weeks")
    return ranking if top is None else ranking.filter(F.col("price_rank") <= top)


def compute_rank_consistency(fact: DataFrame) -> DataFrame:
    """Count the weeks in which each state is the most expensive or in the top three, per product."""
    rank_window = Window.partitionBy(WEEK, PRODUCT).orderBy(
        settled(F.col("mean_price")).desc()
    )
    rank = F.col("rank")
    return (
        measures.compute_weekly_means(fact, PRODUCT, STATE)
        .withColumn("rank", F.rank().over(rank_window))
        .groupBy(PRODUCT, STATE)
        .agg(
            measures.row_count("n_weeks"),
            F.count_if(rank == 1).alias("weeks_dearest"),
            F.count_if(rank <= 3).alias("weeks_top_three"),
            F.avg(rank).alias("mean_rank"),
        )
    )


def build_weekly_rollup(fact: DataFrame) -> DataFrame:
    """Roll up areas to one row per week, state and product."""
    return fact.groupBy(WEEK, STATE, PRODUCT).agg(
        measures.row_count("n_areas"),
        F.zeroifnull(F.sum(measures.station_weight())).alias("total_stations"),
        measures.mean_price(),
        measures.weighted_price(),
        *measures.price_range(),
    )


def compute_event_price_change(
    fact: DataFrame, event_date: date, window_days: int = 56
) -> DataFrame:
    """Compute each state's price change between the `window_days` before and after an event.

    Only series with rows in both periods are included, so areas entering or leaving the survey
    cannot bias the result.
    """
    week, price = F.col(WEEK), F.col(PRICE)
    return (
        fact.filter(
            (week >= event_date - timedelta(window_days))
            & (week < event_date + timedelta(window_days))
        )
        .groupBy(*get_series_columns(fact))
        .agg(
            F.avg(F.when(week < event_date, price)).alias("before"),
            F.avg(F.when(week >= event_date, price)).alias("after"),
        )
        .dropna(subset=["before", "after"])
        .groupBy(STATE, PRODUCT)
        .agg(
            measures.row_count("n_areas"),
            F.avg("before").alias("price_before"),
            F.avg("after").alias("price_after"),
            settled(F.avg("after") - F.avg("before")).alias("price_change"),
        )
    )


def compute_event_price_levels(
    fact: DataFrame, event_date: date, window_days: int = 56
) -> DataFrame:
    """Compute each state's mean price in the `window_days` before and after an event, and beyond."""
    offset_days = F.datediff(WEEK, F.lit(event_date))
    periods = {
        "before": offset_days.between(-window_days, -1),
        "after": offset_days.between(0, window_days - 1),
        "later": offset_days >= window_days,
    }
    counts = [
        F.count_if(in_period).alias(f"n_{name}") for name, in_period in periods.items()
    ]
    means = [
        F.avg(F.when(in_period, F.col(PRICE))).alias(f"price_{name}")
        for name, in_period in periods.items()
    ]
    change = settled(F.col("price_after") - F.col("price_before"))
    return (
        fact.groupBy(STATE, PRODUCT)
        .agg(*counts, *means)
        .withColumn("price_change", change)
    )


def compute_calendar_month_prices(fact: DataFrame) -> DataFrame:
    """Compute monthly mean prices, weighting each row by the days it overlaps the month.

    A row with a null or invalid end date covers seven days. Rows are pre-aggregated by date range
    before exploding into months, so a far-future end date fans out one aggregate, not the fact rows.
    """
    end_date = F.when(F.col(WEEK_END) >= F.col(WEEK), F.col(WEEK_END)).otherwise(
        F.date_add(WEEK, 6)
    )
    overlap_days = (
        F.datediff(F.least("end", F.last_day("month")), F.greatest(WEEK, "month")) + 1
    )
    covered_days = F.sum(overlap_days * F.col("n_rows"))
    return (
        fact.groupBy(STATE, PRODUCT, WEEK, end_date.alias("end"))
        .agg(measures.row_count(), F.sum(PRICE).alias("total"))
        .withColumn(
            "month", date_series(month_start(WEEK), month_start("end"), "1 month")
        )
        .groupBy(
            STATE,
            PRODUCT,
            date_year("month").alias(YEAR),
            date_month("month").alias(MONTH),
        )
        .agg(
            covered_days.alias("covered_days"),
            (F.sum(overlap_days * F.col("total")) / covered_days).alias("mean_price"),
        )
    )


def compute_yearly_margins(fact: DataFrame) -> DataFrame:
    """Aggregate wholesale prices and margins by state, product and year over rows that have both."""
    is_complete = F.isnotnull(WHOLESALE) & F.isnotnull(MARGIN)
    retail, wholesale, margin = (
        F.when(is_complete, F.col(name)) for name in (PRICE, WHOLESALE, MARGIN)
    )
    return fact.groupBy(STATE, PRODUCT, date_year(WEEK).alias(YEAR)).agg(
        measures.row_count(),
        F.count_if(is_complete).alias("n_known"),
        F.sum(margin).alias("total_margin"),
        F.avg(retail).alias("mean_retail"),
        F.avg(wholesale.cast("double")).alias("mean_wholesale"),
        F.try_divide(F.sum(margin).cast("double"), F.sum(retail)).alias("margin_share"),
    )
