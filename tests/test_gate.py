"""Test batch validation."""

import pytest
from pyspark.sql import functions as F

from fuelmart.config import LoadConfig
from fuelmart.operators.validation import CASES_PER_MESSAGE, ValidationError
from fuelmart.plans.batches import validate_batch
from fuelmart.schemas import PRICE, STATE
from tests.builders import feed, make_feed_row, values


def get_validation_error(batch_df) -> ValidationError:
    with pytest.raises(ValidationError) as exc_info:
        validate_batch(batch_df, LoadConfig())
    return exc_info.value


def test_valid_batch_passes_unchanged_regardless_of_unvalidated_columns(spark):
    edge_case_row = make_feed_row(
        1, regiao=None, margem_media_revenda="-3", num_postos=0
    )
    batch_df = feed(spark, edge_case_row, edge_case_row).withColumn("extra", F.lit("x"))
    assert validate_batch(batch_df, LoadConfig()) is batch_df


def test_single_error_reports_all_failures(spark):
    error = get_validation_error(
        feed(
            spark,
            make_feed_row(1),
            make_feed_row(2, estado="SÃO PAULO", unidade_medida="R$/L", price=0.0),
            make_feed_row(3, produto="GLP", price=-1.0),
            make_feed_row(4, data_inicial=None, estado=None, price=float("nan")),
            make_feed_row(5, price=None),
        )
    )
    assert error.problems == [
        "data_inicial fails not_null in 1 row(s)",
        "estado fails in_set in 1 row(s): 'SÃO PAULO'",
        "estado fails not_null in 1 row(s)",
        "preco_medio_revenda fails greater_than in 2 row(s): '-1.000', '0.000'",
        "preco_medio_revenda fails not_null in 2 row(s)",
        "produto fails in_set in 1 row(s): 'GLP'",
        "unidade_medida fails in_set in 1 row(s): 'R$/L'",
    ]
    assert all(problem in str(error) for problem in error.problems)


def test_types_are_not_coerced_and_correctly_typed_columns_are_still_validated(spark):
    batch_df = feed(spark, make_feed_row(1, produto="GLP")).drop(STATE)
    assert get_validation_error(
        batch_df.withColumn(PRICE, F.col(PRICE).cast("string"))
    ).problems == [
        "estado is missing",
        "preco_medio_revenda is string, not double",
        "produto fails in_set in 1 row(s): 'GLP'",
    ]


def test_error_retains_all_failure_cases_when_message_is_truncated(spark):
    invalid_states = [f"state {i:03}" for i in range(CASES_PER_MESSAGE + 4)]
    error = get_validation_error(
        feed(spark, *[make_feed_row(1, estado=state) for state in invalid_states])
    )
    assert str(error).endswith("and 4 more")
    assert values(error.failures, "failure_case") == invalid_states
