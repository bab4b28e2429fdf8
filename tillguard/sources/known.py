"""An indexed copy of the transaction history for row existence checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.operators.cleaning import distinct_complete
from tillguard.schemas import TRANSACTION_SCHEMA
from tillguard.sources.stored import IdRangeTable, PersistedValue


class HistoryIndex:
    """The history's complete rows, deduplicated and sorted by id so that a lookup reads only the matching pages."""

    def __init__(self, spark: SparkSession, location: str):
        self._rows = IdRangeTable(spark, location, TRANSACTION_SCHEMA)
        self._last_micros = PersistedValue(
            spark, f"{location}/_settings/last_micros", "long"
        )

    def take_from(self, history: DataFrame) -> None:
        """Build the index from ``history``, unless a previous run has already built it."""

        def build_index_and_get_max_timestamp() -> int | None:
            self._rows.lay_out_for(history)
            self._rows.rewrite(distinct_complete(history))
            return history.agg(F.unix_micros(F.max("tx_datetime"))).first()[0]

        self._last_micros.keep(build_index_and_get_max_timestamp)

    @property
    def rows(self) -> DataFrame:
        return self._rows.read()

    def near(self, transactions: DataFrame) -> DataFrame:
        """Read the buckets that could contain any of ``transactions``, ignoring transactions newer than the history."""
        return self._rows.near(
            transactions.filter(F.unix_micros("tx_datetime") <= self._last_micros.value)
        )
