"""Price relationships: ethanol-petrol parity and wholesale-to-retail pass-through."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fuelmart.analytics.measures import row_count
from fuelmart.analytics.series import get_location_columns, same_weekday_window
from fuelmart.config import ETHANOL, PETROL
from fuelmart.functions.dates import date_month, date_year
from fuelmart.functions.numbers import exceeds, settled
from fuelmart.schemas import MONTH, PRICE, PRODUCT, STATE, WEEK, WHOLESALE, YEAR

# Ethanol delivers about 70% of petrol's mileage per litre.
ETHANOL_BREAK_EVEN = 0.7


def compute_ethanol_parity(
    fact: DataFrame, break_even: float = ETHANOL_BREAK_EVEN
) -> DataFrame:
    """Aggregate ethanol-to-petrol price ratios, paired by location and week, per state and month."""

    def product_price(product: str) -> Column:
        return F.max(F.when(F.col(PRODUCT) == product, F.col(PRICE)))

    return (
        fact.filter(F.col(PRODUCT).isin(ETHANOL, PETROL) & (F.col(PRICE) > 0))
        .groupBy(*get_location_columns(fact), WEEK)
        .agg((product_price(ETHANOL) / product_price(PETROL)).alias("ratio"))
        .filter(F.isnotnull("ratio"))
        .groupBy(STATE, date_year(WEEK).alias(YEAR), date_month(WEEK).alias(MONTH))
        .agg(
            row_count("n_pairs"),
            F.avg("ratio").alias("mean_ratio"),
            F.count_if(~exceeds(F.col("ratio"), break_even)).alias("n_ethanol_better"),
        )
    )


def compute_pass_through(fact: DataFrame) -> DataFrame:
    """Fit an OLS regression of weekly retail on wholesale price changes, per state and product.

    Constant changes yield null coefficients or a null correlation. They are detected by comparing
    min and max, since a floating-point variance may not be exactly zero.
    """
    weekday_window = same_weekday_window(fact)

    def lag_diff(col_name: str) -> Column:
        return settled(F.col(col_name) - F.lag(col_name).over(weekday_window))

    changes = (
        fact.filter(F.isnotnull(WHOLESALE))
        .withColumn(WHOLESALE, F.col(WHOLESALE).cast("double"))
        .select(
            STATE,
            PRODUCT,
            F.datediff(WEEK, F.lag(WEEK).over(weekday_window)).alias("days"),
            lag_diff(WHOLESALE).alias("x"),
            lag_diff(PRICE).alias("y"),
        )
        .filter(F.col("days") == 7)
    )
    x_varies, y_varies = (F.min(name) < F.max(name) for name in ("x", "y"))
    covariance = F.covar_pop("x", "y")
    slope = F.when(x_varies, F.try_divide(covariance, F.var_pop("x")))
    correlation = F.try_divide(covariance, F.sqrt(F.var_pop("x") * F.var_pop("y")))
    return changes.groupBy(STATE, PRODUCT).agg(
        row_count("n_pairs"),
        settled(slope).alias("slope"),
        settled(F.avg("y") - slope * F.avg("x")).alias("intercept"),
        settled(F.when(x_varies & y_varies, correlation)).alias("correlation"),
    )
