"""Aggregates by location and period, precomputed for drill-down."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.analytics import measures
from fuelmart.analytics.series import get_location_columns
from fuelmart.functions.columns import explode_records
from fuelmart.functions.dates import month_label, month_start, quarter_label, year_label
from fuelmart.functions.sets import SKETCH_LG_CONFIG_K
from fuelmart.schemas import AREA, PRICE, PRODUCT, REGION, STATE, WEEK

ALL_LABEL = "ALL"

_LOCATION_KEY = (PRODUCT, "place_level", "place")


def build_price_cube(fact: DataFrame) -> DataFrame:
    """Aggregate each product by state, region and country per month, quarter, year and all time.

    Distinct area counts are not additive across months, but first occurrences are. Each area is
    therefore counted in the first month of a period in which it appears in a location. The fact
    table is scanned once, and only monthly aggregates are exploded by period level. If there is
    no area column, each state counts as one area.
    """
    month = F.col("month")
    previous_month = F.col("earlier_month")
    period_labels = {
        "month": month_label(month),
        "quarter": quarter_label(month),
        "year": year_label(month),
        "all": F.lit(ALL_LABEL),
    }
    is_first = {"all": previous_month.isNull()} | {
        level: previous_month.isNull() | (previous_month < F.trunc(month, level))
        for level in ("month", "quarter", "year")
    }
    new_area_counts = [
        F.count_if(is_first[level]).alias(f"new_in_{level}") for level in period_labels
    ]
    periods = explode_records(
        {
            "period_level": F.lit(level),
            "period_label": label,
            "n_areas": F.col(f"new_in_{level}"),
        }
        for level, label in period_labels.items()
    )
    cube_key = [*_LOCATION_KEY, "period_level", "period_label"]
    return (
        _aggregate_area_months(fact)
        .groupBy(*_LOCATION_KEY, month)
        .agg(*_rollup_aggregates(), *new_area_counts)
        .select("*", periods)
        .groupBy(*cube_key)
        .agg(*_rollup_aggregates(), F.sum("n_areas").alias("n_areas"))
        .withColumn("mean_price", F.col("total") / F.col("n_rows"))
        .select(*cube_key, "n_rows", "n_areas", "mean_price", "min_price", "max_price")
    )


def _aggregate_area_months(fact: DataFrame) -> DataFrame:
    """Aggregate each area by month at all three location levels, adding its previous month there."""
    locations = {
        "state": F.col(STATE),
        "region": F.coalesce(REGION, F.lit("UNKNOWN")),
        "country": F.lit(ALL_LABEL),
    }
    levels = explode_records(
        {"place_level": F.lit(level), "place": locations[level]} for level in locations
    )
    area_window = Window.partitionBy(
        get_location_columns(fact)[-1], *_LOCATION_KEY
    ).orderBy("month")
    return (
        fact.groupBy(
            *get_location_columns(fact),
            PRODUCT,
            REGION,
            month_start(WEEK).alias("month"),
        )
        .agg(measures.row_count(), F.sum(PRICE).alias("total"), *measures.price_range())
        .select("*", levels)
        .withColumn("earlier_month", F.lag("month").over(area_window))
    )


def _rollup_aggregates() -> list[Column]:
    return [
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    ]


def build_coverage_sketches(fact: DataFrame) -> DataFrame:
    """Return the row count and a mergeable HLL sketch of areas (max 16 kB) per state and month."""
    return fact.groupBy(STATE, month_start(WEEK).alias("month")).agg(
        measures.row_count(), F.hll_sketch_agg(AREA, SKETCH_LG_CONFIG_K).alias("areas")
    )


def coverage(sketches: DataFrame) -> DataFrame:
    """Estimate distinct area counts per state and overall, by month, year and all time."""
    locations = F.array(STATE, F.lit(ALL_LABEL))
    periods = F.array(month_label("month"), year_label("month"), F.lit(ALL_LABEL))
    return (
        sketches.withColumn("place", F.explode(locations))
        .withColumn("period_label", F.explode(periods))
        .groupBy("place", "period_label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("areas")).alias("n_areas"),
        )
    )
