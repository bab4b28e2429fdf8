"""Responses to scoring requests, and feature skew between requests and delivered transactions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_scorable
from tillguard.model.scoring import with_probability
from tillguard.model.trees import FraudModel
from tillguard.operators.joins import salted_join
from tillguard.operators.versions import min_row_per_key
from tillguard.operators.wire import validate_requests
from tillguard.scratch import checkpoint

RESPONSE_SCHEMA = "request_id long, transaction_id long, fraud_probability double, reject_reason string"
REJECTION_SCHEMA = "request_id long, body string, reject_reason string"


def answers(requests: DataFrame, model: FraudModel) -> DataFrame:
    """Validate and score a batch or streaming DataFrame of requests.

    Accepted requests get a transaction id and fraud probability; rejected ones get ``reject_reason`` and ``body``.
    """
    is_accepted = F.isnull("reject_reason")
    return with_probability(validate_requests(requests), model).select(
        "request_id",
        *(
            F.when(is_accepted, F.col(name)).alias(name)
            for name in ("transaction_id", "fraud_probability")
        ),
        "reject_reason",
        F.when(~is_accepted, F.col("body")).alias("body"),
    )


def get_rejected_requests(responses: DataFrame) -> DataFrame:
    """Return the rejected requests from the output of ``answers``, with their body and rejection reason."""
    return responses.filter(F.isnotnull("reject_reason")).select(
        "request_id", "body", "reject_reason"
    )


def feature_skew(
    requests: DataFrame, deliveries: DataFrame, model: FraudModel
) -> DataFrame:
    """Return accepted requests whose hour, amount or terminal differs from the first delivery, with both scores."""
    accepted = validate_requests(requests).filter(F.isnull("reject_reason"))
    first_delivered = min_row_per_key(
        deliveries.filter(is_scorable()),
        ["transaction_id"],
        ["batch_time", "tx_datetime", "tx_amount", "terminal_id"],
    )
    matched = salted_join(
        checkpoint(
            accepted.select("request_id", "transaction_id", *MODEL_INPUT_COLUMNS)
        ),
        first_delivered.select(
            "transaction_id", F.struct(*MODEL_INPUT_COLUMNS).alias("delivered")
        ),
        ["transaction_id"],
        spread_by=["request_id"],
    )
    mismatch_flags = {
        "hour_differs": utc.hour("tx_datetime") != utc.hour("delivered.tx_datetime"),
        "amount_differs": F.col("tx_amount") != F.col("delivered.tx_amount"),
        "terminal_differs": F.col("terminal_id") != F.col("delivered.terminal_id"),
    }
    skewed = matched.withColumns(mismatch_flags).filter(F.greatest(*mismatch_flags))
    delivered_inputs = with_probability(skewed, model, "request_probability").select(
        "request_id",
        "transaction_id",
        *mismatch_flags,
        "request_probability",
        "delivered.*",
    )
    return with_probability(delivered_inputs, model, "delivered_probability").drop(
        *MODEL_INPUT_COLUMNS
    )
