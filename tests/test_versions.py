"""Tests for payment deduplication: shuffle volume, and consistent results for hot and non-hot keys."""

import math

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    make_payment,
    collect_records,
    count_shuffled_rows,
)
from tillguard.operators import versions
from tillguard.operators.frames import from_records
from tillguard.schemas import TRANSACTION_SCHEMA


def make_payments_df(spark, n_rows: int, **expressions: str) -> DataFrame:
    """Build ``n_rows`` copies of a payment, overriding columns with SQL expressions over the row index ``id``."""
    columns = {name: F.lit(value) for name, value in make_payment().items()}
    columns |= {name: F.expr(sql) for name, sql in expressions.items()}
    return spark.range(0, n_rows, 1, 4).withColumns(columns).drop("id")


def test_non_hot_keys_are_shuffled_once(spark):
    df = make_payments_df(spark, 5000, transaction_id="id * 7 % 5000")
    assert (
        5000
        <= count_shuffled_rows(
            spark, lambda: versions.select_most_complete_versions(df).collect()
        )
        < 5100
    )


def test_hot_key_is_aggregated_before_shuffle(spark):
    df = make_payments_df(
        spark, 100_000, transaction_id="least(id, 1)", terminal_id="id % 50"
    )
    assert (
        count_shuffled_rows(
            spark, lambda: versions.select_most_complete_versions(df).collect()
        )
        < 500
    )
    expected = [
        make_payment(0, terminal_id=0, n_rows=1, n_versions=1),
        make_payment(1, terminal_id=49, n_rows=99_999, n_versions=50),
    ]
    assert_same_rows(
        collect_records(versions.select_most_complete_versions(df)), expected
    )


@pytest.mark.parametrize("hot", [[], [1, 3], [1, 2, 3, 4]])
def test_hot_and_non_hot_keys_agree_on_nulls_duplicates_and_special_floats(
    spark, monkeypatch, hot
):
    monkeypatch.setattr(versions, "_hot_ids", lambda df: hot, raising=False)
    id_only_row = dict.fromkeys(make_payment()) | {"transaction_id": 4}
    rows = [
        make_payment(None),
        *(
            make_payment(1, tx_amount=amount)
            for amount in (None, math.nan, math.inf, -math.inf)
        ),
        *(make_payment(2, tx_amount=amount) for amount in (0.0, -0.0, -1.0)),
        make_payment(3, tx_fraud=1, customer_id=None, terminal_id=None),
        make_payment(3, tx_datetime=None),
        *[make_payment(3, tx_time_days=None), id_only_row] * 2,
    ]
    actual = collect_records(
        versions.select_most_complete_versions(
            from_records(spark, rows, TRANSACTION_SCHEMA)
        ).orderBy("transaction_id")
    )
    assert actual == [
        make_payment(1, tx_amount=None, n_rows=4, n_versions=1),
        make_payment(2, tx_amount=0.0, n_rows=3, n_versions=2),
        make_payment(3, tx_time_days=None, n_rows=4, n_versions=3),
        id_only_row | {"n_rows": 2, "n_versions": 1},
    ]
    assert math.copysign(1, actual[1]["tx_amount"]) == 1
    assert versions.select_most_complete_versions(
        from_records(spark, [], TRANSACTION_SCHEMA)
    ).isEmpty()
