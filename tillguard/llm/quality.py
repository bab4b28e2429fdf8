"""An interpretable quality classifier: an additive model over surface-level text signals.

Executors compute the signals from whole texts. The model is fitted on a bounded sample of labelled rows with a few
features each. Scoring computes the signals and sums the model's lookup table values in one pass, without a shuffle.

Text is the only input. Null is treated as empty, and empty text is scored normally, with all signals 0. Identical
texts and duplicate rows get the same score. Rows with a label other than 0 or 1 are excluded from training, and with
no labelled rows every score is 0.5. The score is a column expression, so it cannot collide with existing columns.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.llm.additive import AdditiveModel, BoostingConfig, fit_additive_model
from tillguard.llm.labelled import sample_labelled_documents
from tillguard.llm.signals import SIGNALS, compute_signals
from tillguard.llm.texts import TextBlock, per_text

MAX_LABELLED_ROWS = 100_000


@dataclass(frozen=True)
class QualityClassifier:
    model: AdditiveModel

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str = "quality",
        max_rows: int = MAX_LABELLED_ROWS,
        boosting_config: BoostingConfig = BoostingConfig(),
    ) -> "QualityClassifier":
        """Train on at most ``max_rows`` of the ``documents`` whose ``doc_id`` is labelled in ``labels``."""
        sample_df = sample_labelled_documents(
            documents, labels.filter(F.col(label_col).isin(0, 1)), label_col, max_rows
        )
        signals_df = sample_df.select(
            per_text(_compute_signal_rows, "array<double>", "text").alias("signals"),
            "doc_id",
            "label",
        )
        # Deduplicate by id so that the row limit holds even if a labelled document is repeated.
        rows = (
            signals_df.groupBy("doc_id", "label")
            .agg(F.max("signals").alias("signals"))
            .toArrow()
            .sort_by("doc_id")
        )
        features = (
            rows["signals"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, len(SIGNALS))
        )
        return cls(
            fit_additive_model(
                features, rows["label"].to_numpy().astype(float), boosting_config
            )
        )

    def score(self, text: Column | str) -> Column:
        """Return the probability that the text is of good quality."""
        model = self.model
        return per_text(
            lambda block: pa.array(model.probabilities(compute_signals(block))),
            "double",
            text,
        )

    def shapes(self) -> dict[tuple[str, ...], np.ndarray]:
        """Return the shape functions: the per-bin log-odds contribution of each signal or pair of signals."""
        return {
            tuple(SIGNALS[index] for index in term): table
            for term, table in self.model.tables.items()
        }


def _compute_signal_rows(block: TextBlock) -> pa.Array:
    return pa.ListArray.from_arrays(
        len(SIGNALS) * np.arange(len(block) + 1), compute_signals(block).ravel()
    )
