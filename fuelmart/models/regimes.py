"""Change-point detection that segments each state's price history into regimes."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelmart.analytics.measures import compute_weekly_means
from fuelmart.schemas import PRODUCT, STATE, WEEK
from fuelmart.session import enable_pickle_by_value

# Segmentations whose squared error is within this tolerance of the minimum are treated as ties.
TIE_TOLERANCE = 1e-9


def detect_price_regimes(fact: DataFrame, n_segments: int = 5) -> DataFrame:
    """Split the weekly means of each state and product into `n_segments` best-fitting segments.

    The fact table is aggregated to weekly means first, so the UDF receives one value per week.
    """
    enable_pickle_by_value()

    @F.pandas_udf("array<int>")
    def boundaries_udf(histories: pd.Series) -> pd.Series:
        return histories.map(lambda prices: find_optimal_boundaries(prices, n_segments))

    weeks = F.sort_array(F.collect_list(F.struct(WEEK, "mean_price")))
    bounds = F.col("bounds")
    segment_no = F.col("segment_no")
    start = bounds[segment_no - 1]
    n_weeks = bounds[segment_no] - bounds[segment_no - 1]
    segment = F.slice("weeks", start + 1, n_weeks)
    total = F.aggregate(
        segment["mean_price"], F.lit(0.0), lambda acc, price: acc + price
    )
    return (
        compute_weekly_means(fact, STATE, PRODUCT)
        .groupBy(STATE, PRODUCT)
        .agg(weeks.alias("weeks"))
        .withColumn("bounds", boundaries_udf("weeks.mean_price"))
        .withColumn("segment_no", F.explode(F.sequence(F.lit(1), F.size(bounds) - 1)))
        .select(
            STATE,
            PRODUCT,
            segment_no.cast("long"),
            F.array_min(segment[WEEK]).alias("first_week"),
            F.array_max(segment[WEEK]).alias("last_week"),
            n_weeks.cast("long").alias("n_weeks"),
            (total / n_weeks).alias("mean_price"),
        )
    )


def find_optimal_boundaries(values: np.ndarray, n_segments: int) -> list[int]:
    """Return the segment boundaries, from 0 to `len(values)`, that minimise the squared error.

    Uses Bellman's exact dynamic programming algorithm, filling the cost table backwards. The
    boundaries are then recovered forwards, so ties resolve to the earliest positions.
    """
    size = len(values)
    n_segments = min(n_segments, size)
    centred = values - values.mean()
    sums, squares = (
        np.concatenate(([0.0], np.cumsum(terms))) for terms in (centred, centred**2)
    )
    lengths = np.arange(1, size + 1)

    def segment_costs(start: int) -> np.ndarray:
        totals = sums[start + 1 :] - sums[start]
        return (
            squares[start + 1 :] - squares[start] - totals**2 / lengths[: size - start]
        )

    min_cost = np.full((n_segments + 1, size + 1), np.inf)
    min_cost[0, size] = 0.0
    for start in reversed(range(size)):
        min_cost[1:, start] = (segment_costs(start) + min_cost[:-1, start + 1 :]).min(
            axis=1
        )

    bounds, slack = [0], TIE_TOLERANCE
    for remaining in range(n_segments, 0, -1):
        start = bounds[-1]
        excess = (
            segment_costs(start)
            + min_cost[remaining - 1, start + 1 :]
            - min_cost[remaining, start]
        )
        best_index = int(np.argmax(excess <= slack))
        slack -= excess[best_index]
        bounds.append(start + 1 + best_index)
    return bounds
