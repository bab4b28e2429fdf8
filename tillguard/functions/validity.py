"""Predicates for validating and filtering transaction rows."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillguard.functions.measures import is_finite
from tillguard.policy import UNKNOWN_CUSTOMER_ID
from tillguard.schemas import TRANSACTION_COLUMNS

MODEL_INPUT_COLUMNS = ("tx_datetime", "terminal_id", "tx_amount")


def is_present(name: str) -> Column:
    """Check that a column is not null. ``tx_amount`` must also be finite."""
    return is_finite(name) if name == "tx_amount" else F.isnotnull(name)


def is_scorable() -> Column:
    """Check that all model input columns are present."""
    return reduce(operator.and_, map(is_present, MODEL_INPUT_COLUMNS))


def is_complete() -> Column:
    """Check that all nine transaction columns are present."""
    return reduce(operator.and_, map(is_present, TRANSACTION_COLUMNS))


def is_labelled() -> Column:
    """Check that the label is 0 or 1. Any other value is treated as unlabelled."""
    return F.col("tx_fraud").isin(0, 1)


def is_fraud() -> Column:
    return F.col("tx_fraud") == 1


def has_known_customer() -> Column:
    return F.col("customer_id") != UNKNOWN_CUSTOMER_ID
