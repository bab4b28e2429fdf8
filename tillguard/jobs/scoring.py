"""Batch scoring of transactions and requests with a saved model."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_scorable
from tillguard.model.scoring import with_prediction
from tillguard.model.trees import FraudModel
from tillguard.operators.frames import cached, from_records
from tillguard.plans.requests import answers, get_rejected_requests
from tillguard.schemas import REQUEST_SCHEMA
from tillguard.sources.registry import ModelStore
from tillguard.sources.stored import StoredTable
from tillguard.sources.tables import read_table, read_transactions

log = logging.getLogger(__name__)


class InvalidRequestError(ValueError):
    """Raised when a request is malformed or has an invalid field."""


class ScoredTable(NamedTuple):
    """The stored predictions and the number of unscorable rows skipped."""

    rows: DataFrame
    n_unscorable: int


def score_table(
    spark: SparkSession,
    source: str,
    model_store: str,
    target: str,
    model_path: str | None = None,
) -> ScoredTable:
    """Write a probability and prediction for every scorable transaction, and report the unscorable row count."""
    model = ModelStore(spark, model_store).load(model_path)
    transactions = read_transactions(spark, source).select(
        "transaction_id", *MODEL_INPUT_COLUMNS, "tx_fraud"
    )
    table = StoredTable(spark, target)
    table.replace(with_prediction(transactions.filter(is_scorable()), model))
    scored = table.read()
    n_unscorable = transactions.count() - scored.count()
    log.info(
        "Scored %s with %s; %d rows could not be scored.",
        source,
        model.path,
        n_unscorable,
    )
    return ScoredTable(scored, n_unscorable)


def answer_requests(
    spark: SparkSession,
    requests: str,
    model_store: str,
    target: str,
    model_path: str | None = None,
) -> DataFrame:
    """Validate and score requests, writing all responses to ``target/answers`` and rejects to ``target/rejected``."""
    model = ModelStore(spark, model_store).load(model_path)
    responses_table, rejected_table = (
        StoredTable(spark, f"{target}/{name}") for name in ("answers", "rejected")
    )
    with cached(
        answers(read_table(spark, requests, REQUEST_SCHEMA), model)
    ) as responses:
        rejected_table.replace(get_rejected_requests(responses))
        responses_table.replace(responses.drop("body"))
    return responses_table.read()


def answer_one(spark: SparkSession, body: str, model: FraudModel) -> float:
    """Return the fraud probability for one request body, with the same validation as ``answer_requests``.

    Each call runs a Spark job, so use it for spot checks and score production traffic in batch or streaming.
    """
    response = answers(
        from_records(spark, [{"body": body}], REQUEST_SCHEMA), model
    ).first()
    if response.reject_reason:
        raise InvalidRequestError(f"The request was refused: {response.reject_reason}.")
    return response.fraud_probability
