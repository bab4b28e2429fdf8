"""Streaming job that scores requests as they arrive."""

from pyspark.sql import DataFrame, SparkSession

from tillguard import files
from tillguard.model.trees import FraudModel
from tillguard.operators.frames import cached
from tillguard.plans.requests import (
    RESPONSE_SCHEMA,
    REJECTION_SCHEMA,
    answers,
    get_rejected_requests,
)
from tillguard.schemas import REQUEST_SCHEMA
from tillguard.streaming.job import StreamJob


class RequestScorer(StreamJob):
    """Writes one response per request in the ``requests`` directory, with a probability or a rejection reason.

    Rejected requests are also stored with their bodies in the ``rejected`` table.
    """

    def __init__(
        self,
        spark: SparkSession,
        requests: str,
        model: FraudModel,
        output: str,
        checkpoint: str | None = None,
    ):
        super().__init__(spark, output, checkpoint)
        self.requests = requests
        self.model = model
        self.answered = self.table("answers", RESPONSE_SCHEMA)
        self.rejected = self.table("rejected", REJECTION_SCHEMA)

    def stream(self) -> DataFrame:
        return answers(
            files.stream_parquet(self.spark, self.requests, REQUEST_SCHEMA), self.model
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            self.rejected.append(get_rejected_requests(batch), batch_id)
            self.answered.append(batch.drop("body"), batch_id)

    def result(self) -> DataFrame:
        """Return one response row per request."""
        return self.answered.read()
