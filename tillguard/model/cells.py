"""Feature grid cells: groups of transactions that are indistinguishable to trees with given split points.

Trees depend on the amount and terminal only through the bins defined by the split points, and the
other four features are derived from the hour. With 32 bins per feature there are at most 32 * 32 * 24
cells, regardless of the number of transactions. Scoring is a lookup by cell; training counts rows per cell.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.features import DAY_PARTS, HOURS_PER_PART, scale
from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_scorable
from tillguard.model.trees import FraudModel
from tillguard.operators.quantiles import with_bin
from tillguard.operators.ranking import total_fraud_loss, class_counts

AMOUNT, TERMINAL = 0, 1
HOURS_PER_DAY = 24


@dataclass(frozen=True)
class Cells:
    """A feature grid defined by a scaler and ascending split points for the scaled amount and terminal id."""

    feature_std: tuple[float, ...]
    amount_cuts: tuple[float, ...]
    terminal_cuts: tuple[float, ...]

    @classmethod
    def of(cls, model: FraudModel) -> "Cells":
        return cls(model.feature_std, model.cuts(AMOUNT), model.cuts(TERMINAL))

    def __len__(self) -> int:
        return (
            (len(self.amount_cuts) + 1) * (len(self.terminal_cuts) + 1) * HOURS_PER_DAY
        )

    def with_square(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add the index of each row's (amount bin, terminal bin) pair; null if the row isn't scorable."""
        bin_pair_index = F.col("_amount_bin").cast("long") * (
            len(self.terminal_cuts) + 1
        ) + F.col("_terminal_bin")
        return self._with_bins(df).select(
            *df.columns, F.when(is_scorable(), bin_pair_index).alias(output_col)
        )

    def scaled_points(self) -> np.ndarray:
        """Return a features-by-cells matrix with one representative point per cell, ordered by bin pair, then hour."""
        axes = (
            [*self.amount_cuts, np.inf],
            [*self.terminal_cuts, np.inf],
            np.arange(HOURS_PER_DAY),
        )
        amount, terminal, hour = (
            axis.ravel() for axis in np.meshgrid(*axes, indexing="ij")
        )
        time_features = [
            hour,
            *(hour // HOURS_PER_PART == part for part in range(len(DAY_PARTS))),
        ]
        scaled = (
            value / std if std else np.zeros(len(self))
            for value, std in zip(time_features, self.feature_std[2:])
        )
        return np.stack([amount, terminal, *scaled])

    def pool(self, examples: DataFrame, *group_cols: str) -> DataFrame:
        """Aggregate per group and non-empty cell: its bins, ``fraud`` and ``good`` counts, and fraud loss (``at_stake``).

        Each row also has a representative time, terminal and amount, so it scores the same as every example in its cell.
        """
        return (
            self._with_bins(examples)
            .withColumnsRenamed(
                {"_amount_bin": "amount_bin", "_terminal_bin": "terminal_bin"}
            )
            .groupBy(
                *group_cols,
                "amount_bin",
                "terminal_bin",
                utc.hour("tx_datetime").alias("hour")
            )
            .agg(
                *(F.min(name).alias(name) for name in MODEL_INPUT_COLUMNS),
                *class_counts(),
                total_fraud_loss()
            )
        )

    def number(self) -> Column:
        """Return the cell's index into ``scaled_points`` for a row produced by ``pool``."""
        return (
            F.col("amount_bin") * (len(self.terminal_cuts) + 1) + F.col("terminal_bin")
        ) * HOURS_PER_DAY + F.col("hour")

    def _with_bins(self, df: DataFrame) -> DataFrame:
        amount = scale(F.col("tx_amount"), self.feature_std[AMOUNT])
        terminal = scale(F.col("terminal_id"), self.feature_std[TERMINAL])
        df = with_bin(df, amount, self.amount_cuts, "_amount_bin")
        return with_bin(df, terminal, self.terminal_cuts, "_terminal_bin")
