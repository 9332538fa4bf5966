"""Predefined analytics queries over a dataset's staged prices."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fuelmart.analytics import cube, dispersion, regions, relations, series, states
from fuelmart.config import PETROL
from fuelmart.plans.calendar import build_covering_calendar
from fuelmart.plans.queries import load_workbooks_to_fact
from fuelmart.session import new_scratch_path
from fuelmart.sources.dataset import Dataset
from fuelmart.sources.tables import parquet_roundtrip

# Effective date of the state fuel tax cut.
TAX_CUT_DATE = date(2022, 7, 1)

NORTH_SOUTH_REGIONS = {"north_price": "NORTE", "south_price": "SUL"}


def dearest_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by their mean regular petrol price over the full history."""
    return states.rank_states(Dataset(spark, data_dir).staged, PETROL)


def state_rank_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each state ranks as the most expensive of the week."""
    return states.compute_rank_consistency(Dataset(spark, data_dir).staged)


def state_week_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up areas to one station-weighted price per week, state and product."""
    return states.build_weekly_rollup(Dataset(spark, data_dir).staged)


def tax_cut_before_after(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each state's prices in the eight weeks before and after the 2022 tax cut."""
    return states.compute_event_price_change(
        Dataset(spark, data_dir).staged, TAX_CUT_DATE
    )


def workbooks_to_tax_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks and compute each state's price change around the 2022 tax cut."""
    return states.compute_event_price_levels(
        load_workbooks_to_fact(spark, data_dir), TAX_CUT_DATE
    )


def workbooks_to_state_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the workbooks and return each state's latest prices, ranges and ratios to petrol."""
    snapshot = series.build_price_snapshot(
        load_workbooks_to_fact(spark, data_dir), yardstick=PETROL
    )
    return snapshot.withColumnRenamed("price_ratio", "petrol_ratio")


def day_weighted_monthly_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute calendar-month prices by prorating each week across the months it overlaps."""
    return states.compute_calendar_month_prices(Dataset(spark, data_dir).staged)


def retail_margin_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare wholesale prices and retail margins across states and years."""
    return states.compute_yearly_margins(Dataset(spark, data_dir).staged)


def regional_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly price trend per region and product using the calendar dimension."""
    fact = Dataset(spark, data_dir).staged
    return regions.compute_regional_trend(fact, build_covering_calendar(fact))


def regional_weekly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's week-over-week price change to highlight abrupt moves."""
    return regions.compute_weekly_change(Dataset(spark, data_dir).staged)


def north_south_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weekly price gap between the North and South regions."""
    return regions.compute_regional_gap(
        Dataset(spark, data_dir).staged, NORTH_SOUTH_REGIONS
    )


def north_south_gap_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each year's North-South price gap with the pre-2022 baseline."""
    return regions.compute_yearly_gap(
        north_south_gap(spark, data_dir), TAX_CUT_DATE.year
    )


def nationwide_price_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find weeks in which a product's price rose or fell by more than 1% in all regions at once."""
    dataset = Dataset(spark, data_dir)
    return regions.find_nationwide_moves(dataset.staged, dataset.states)


def peak_and_fall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each region's peak price and maximum drawdown."""
    return regions.compute_peaks_and_drawdowns(Dataset(spark, data_dir).staged)


def missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in every weekly price series."""
    return series.find_gaps(Dataset(spark, data_dir).staged)


def fill_missing_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill missing weeks in every price series with the last known price."""
    return series.forward_fill_gaps(Dataset(spark, data_dir).staged)


def moving_average_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four-week moving average and 52-week range of every price series."""
    return series.compute_rolling_statistics(Dataset(spark, data_dir).staged)


def latest_price_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest, week-ago and year-ago prices of each series, along with its staleness."""
    return series.get_latest_prices(Dataset(spark, data_dir).staged)


def ethanol_gasoline_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show where and when ethanol is more cost-effective than regular petrol."""
    return relations.compute_ethanol_parity(Dataset(spark, data_dir).staged)


def wholesale_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the pass-through of weekly wholesale price changes to retail prices."""
    return relations.compute_pass_through(Dataset(spark, data_dir).staged)


def price_dispersion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly price dispersion and identify the cheapest and most expensive areas."""
    return dispersion.compute_weekly_dispersion(Dataset(spark, data_dir).staged)


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag outliers relative to the national median price, such as misplaced decimal points."""
    return dispersion.find_outliers(Dataset(spark, data_dir).staged)


def clipped_weekly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sigma-clipped national weekly means that are robust to data entry errors."""
    return dispersion.compute_sigma_clipped_means(Dataset(spark, data_dir).staged)


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the dashboard's drill-down aggregates by product, location and period."""
    return cube.build_price_cube(Dataset(spark, data_dir).staged)


def approx_area_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct areas with prices by month, year and overall from stored HLL sketches."""
    sketches = cube.build_coverage_sketches(Dataset(spark, data_dir).staged)
    return cube.coverage(
        parquet_roundtrip(sketches, new_scratch_path(spark, "coverage"))
    )
