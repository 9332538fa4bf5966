"""Regional price trends. Null regions are excluded, and spelling variants are not normalized."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.analytics import measures
from fuelmart.analytics.series import same_weekday_window
from fuelmart.functions.dates import date_year
from fuelmart.functions.numbers import settled
from fuelmart.schemas import (
    DAY,
    MONTH,
    PRICE,
    PRODUCT,
    QUARTER,
    REGION,
    STATE,
    WEEK,
    YEAR,
)


def compute_regional_trend(
    fact: DataFrame,
    calendar: DataFrame,
    period_cols: Sequence[str] = (YEAR, MONTH, QUARTER),
) -> DataFrame:
    """Compute unweighted and station-weighted mean prices by product, region and `period_cols`.

    Rows are pre-aggregated by week before the calendar join, so neither side of the join grows
    with the number of areas.
    """
    weight = measures.station_weight().cast("double")
    weekly_totals = (
        fact.filter(F.isnotnull(REGION))
        .groupBy(PRODUCT, REGION, WEEK)
        .agg(
            measures.row_count(),
            F.sum(PRICE).alias("total"),
            F.sum(weight).alias("weight"),
            F.sum(weight * F.col(PRICE)).alias("weighted_total"),
        )
    )
    return (
        weekly_totals.join(calendar, F.col(WEEK) == F.col(DAY))
        .groupBy(PRODUCT, REGION, *period_cols)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            (F.sum("total") / F.sum("n_rows")).alias("mean_price"),
            (F.sum("weighted_total") / F.sum("weight")).alias("weighted_price"),
        )
    )


def compute_weekly_change(fact: DataFrame) -> DataFrame:
    """Compute each region's weekly mean price and its change from the previous available week."""
    region_window = Window.partitionBy(PRODUCT, REGION).orderBy(WEEK)
    previous_price = F.lag("mean_price").over(region_window)
    return measures.compute_weekly_means(fact, PRODUCT, REGION).withColumns(
        {
            "previous_week": F.lag(WEEK).over(region_window),
            "previous_price": previous_price,
            "price_change": settled(F.col("mean_price") - previous_price),
        }
    )


def compute_regional_gap(fact: DataFrame, regions: Mapping[str, str]) -> DataFrame:
    """Compute two regions' weekly mean prices and their difference (first minus second).

    `regions` maps each output column name to its region.
    """
    first_col, second_col = regions
    means = [
        F.avg(F.when(F.col(REGION) == region, F.col(PRICE))).alias(name)
        for name, region in regions.items()
    ]
    return (
        fact.filter(F.col(REGION).isin(*regions.values()))
        .groupBy(PRODUCT, WEEK)
        .agg(*means)
        .withColumn("price_gap", settled(F.col(first_col) - F.col(second_col)))
    )


def compute_yearly_gap(weekly_gap: DataFrame, cutoff_year: int) -> DataFrame:
    """Average `compute_regional_gap` output by year and compare with the mean before `cutoff_year`."""
    is_baseline = F.col(YEAR) < cutoff_year
    product_window = Window.partitionBy(PRODUCT)
    baseline_total, baseline_weeks = (
        F.sum(F.when(is_baseline, F.col(name))).over(product_window)
        for name in ("total", "n_weeks")
    )
    mean_gap = F.col("total") / F.col("n_weeks")
    baseline_gap = baseline_total / baseline_weeks
    return (
        weekly_gap.filter(F.isnotnull("price_gap"))
        .groupBy(PRODUCT, date_year(WEEK).alias(YEAR))
        .agg(measures.row_count("n_weeks"), F.sum("price_gap").alias("total"))
        .select(
            PRODUCT,
            YEAR,
            "n_weeks",
            mean_gap.alias("mean_gap"),
            baseline_gap.alias("gap_before"),
            settled(mean_gap - baseline_gap).alias("widening"),
        )
    )


def find_nationwide_moves(
    fact: DataFrame, states: DataFrame, threshold: float = 0.01
) -> DataFrame:
    """Find weeks in which a product's price rose, or fell, by more than `threshold` in every region.

    A region's change is the geometric mean over its series priced in both weeks, so areas entering
    or leaving the survey cannot cause a change. Regions come from `states`, not the fact table.
    """
    weekday_window = same_weekday_window(fact)
    log_change = F.log(PRICE) - F.lag(F.log(PRICE)).over(weekday_window)
    is_consecutive = F.datediff(WEEK, F.lag(WEEK).over(weekday_window)) == 7
    min_change = F.col("min_change")
    max_change = F.col("max_change")
    direction = F.when(min_change > threshold, "rise").when(
        max_change < -threshold, "fall"
    )
    n_regions = states.agg(F.count_distinct(REGION)).scalar()
    return (
        fact.select(
            PRODUCT, WEEK, STATE, F.when(is_consecutive, log_change).alias("step")
        )
        .filter(F.isnotnull("step"))
        .groupBy(PRODUCT, WEEK, STATE)
        .agg(measures.row_count(), F.sum("step").alias("total"))
        .join(states, STATE)
        .groupBy(PRODUCT, WEEK, REGION)
        .agg(settled(F.expm1(F.sum("total") / F.sum("n_rows"))).alias("change"))
        .groupBy(PRODUCT, WEEK)
        .agg(
            measures.row_count("n_regions"),
            F.min("change").alias("min_change"),
            F.max("change").alias("max_change"),
        )
        .filter((F.col("n_regions") == n_regions) & direction.isNotNull())
        .select(PRODUCT, WEEK, direction.alias("direction"), min_change, max_change)
    )


def compute_peaks_and_drawdowns(fact: DataFrame) -> DataFrame:
    """Compute each region's peak weekly price and maximum drawdown.

    Ties go to the earliest week. A price that never falls has a drawdown of 0 with null dates.
    """
    price = settled(F.col("mean_price"))
    tiebreaker = -F.unix_date(WEEK)
    running_window = Window.partitionBy(PRODUCT, REGION).orderBy(WEEK)
    running_max = F.max(F.struct(price.alias("price"), tiebreaker, WEEK)).over(
        running_window
    )
    drawdown = F.struct(
        settled(F.col("high.price") - price).alias("depth"), tiebreaker, WEEK, "high"
    )
    has_drawdown = F.col("fall.depth") > 0
    return (
        measures.compute_weekly_means(fact, PRODUCT, REGION)
        .withColumn("high", running_max)
        .groupBy(PRODUCT, REGION)
        .agg(F.max("high").alias("peak"), F.max(drawdown).alias("fall"))
        .select(
            PRODUCT,
            REGION,
            F.col("peak")[WEEK].alias("peak_week"),
            F.col("peak.price").alias("peak_price"),
            F.col("fall.depth").alias("deepest_fall"),
            F.when(has_drawdown, F.col("fall.high")[WEEK]).alias("fall_from"),
            F.when(has_drawdown, F.col("fall")[WEEK]).alias("fall_to"),
        )
    )
