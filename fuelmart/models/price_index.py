"""National weekly price index, adjusted for changes in the mix of reporting areas.

Log price is modelled as a weekly level plus an area effect, fitted by least squares with a ridge
penalty on the area effects. Given the levels, each area effect has a closed form. Substituting
it leaves one linear equation per week, with an additive term per area. Blocks of areas can
therefore be processed independently and summed in Spark, without iterating over the fact table.
"""

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fuelmart.operators.joins import broadcast_if_small
from fuelmart.schemas import AREA, PRICE, PRODUCT, STATE, WEEK
from fuelmart.session import enable_pickle_by_value

ROWS_PER_BLOCK = 400_000
AREAS_PER_STEP = 2_000
PENALTY = 1.0


def compute_mix_adjusted_index(
    fact: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Compute `plain_price` (the geometric mean) and `adjusted_price` per product and week.

    Each task holds one block of about `rows_per_block` rows and one weeks-by-weeks matrix.
    """
    enable_pickle_by_value()
    prices_df = fact.where(F.col(PRICE) > 0).withColumn("log_price", F.log(PRICE))
    product_window = Window.partitionBy(PRODUCT)
    weeks_df = broadcast_if_small(
        prices_df.groupBy(PRODUCT, WEEK)
        .agg(
            F.count("*").alias("n_rows"), F.exp(F.avg("log_price")).alias("plain_price")
        )
        .withColumns(
            {
                "position": F.row_number().over(product_window.orderBy(WEEK)) - 1,
                "n_weeks": F.count("*").over(product_window),
                "n_blocks": F.ceil(
                    F.sum("n_rows").over(product_window) / rows_per_block
                ),
            }
        )
    )
    block_id = F.pmod(F.xxhash64(STATE, AREA), "n_blocks").alias("block")
    levels_df = (
        prices_df.join(weeks_df, [PRODUCT, WEEK])
        .select(PRODUCT, block_id, STATE, AREA, "position", "n_weeks", "log_price")
        .groupBy(PRODUCT, "block")
        .applyInPandas(
            _build_block_equations,
            f"{PRODUCT} string, position int, terms array<double>",
        )
        .groupBy(PRODUCT, "position")
        .agg(
            vector_to_array(Summarizer.sum(array_to_vector(F.col("terms")))).alias(
                "terms"
            )
        )
        .groupBy(PRODUCT)
        .applyInPandas(
            _solve_equations, f"{PRODUCT} string, position int, level double"
        )
    )
    return levels_df.join(weeks_df, [PRODUCT, "position"]).select(
        PRODUCT, WEEK, "n_rows", "plain_price", F.exp("level").alias("adjusted_price")
    )


def _build_block_equations(block: pd.DataFrame) -> pd.DataFrame:
    """Return this block's terms for each week: one coefficient per level, then the right side."""
    n_weeks = block["n_weeks"].iloc[0]
    block = block.assign(area=block.groupby([AREA, STATE], dropna=False).ngroup())
    block = block.sort_values("area")
    area, week, log_price = (
        block[name].to_numpy() for name in ("area", "position", "log_price")
    )
    shrinkage = 1 / (np.bincount(area) + PENALTY)

    coefficients = np.diag(np.bincount(week, minlength=n_weeks).astype(float))
    for start in range(0, len(shrinkage), AREAS_PER_STEP):
        weights = shrinkage[start : start + AREAS_PER_STEP]
        rows = slice(*np.searchsorted(area, [start, start + len(weights)]))
        chunk_weeks, columns = np.unique(week[rows], return_inverse=True)
        incidence = np.zeros((len(weights), len(chunk_weeks)))
        np.add.at(incidence, (area[rows] - start, columns), 1)
        coefficients[np.ix_(chunk_weeks, chunk_weeks)] -= (
            incidence.T * weights
        ) @ incidence

    area_means = (np.bincount(area, log_price) * shrinkage)[area]
    terms = np.column_stack(
        [coefficients, np.bincount(week, log_price - area_means, n_weeks)]
    )
    return pd.DataFrame(
        {
            PRODUCT: block[PRODUCT].iloc[0],
            "position": np.arange(n_weeks),
            "terms": list(terms),
        }
    )


def _solve_equations(equations: pd.DataFrame) -> pd.DataFrame:
    equations = equations.sort_values("position")
    terms = np.stack(equations.pop("terms").to_numpy())
    return equations.assign(level=np.linalg.solve(terms[:, :-1], terms[:, -1]))
