"""Shuffle-free model scoring for batch and streaming DataFrames.

A model is constant within each grid cell, so it is evaluated once per cell and rows are joined to a
broadcast lookup table, entirely in generated JVM code. The table size depends only on the model and is
checked first; a model with too many cells falls back to tree traversal over Arrow batches.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.functions import utc
from tillguard.functions.features import scaled_features
from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_scorable
from tillguard.model.cells import HOURS_PER_DAY, Cells
from tillguard.model.trees import FraudModel
from tillguard.operators.frames import to_struct_array, explode_entries, union_all
from tillguard.operators.ranking import roc_auc, score_counts
from tillguard.operators.versions import sum_per_key
from tillguard.policy import DEFAULT_THRESHOLD

# Maximum number of margins in a lookup table (16 MB). A model with the default 32 bins has at most 24,576.
MAX_TABLE_VALUES = 2_000_000


def with_probability(
    df: DataFrame, model: FraudModel, output_col: str = "fraud_probability"
) -> DataFrame:
    """Add the model's fraud probability; null for rows that aren't scorable."""
    margins_df = _with_margins(df, model, [len(model.trees)])
    return margins_df.select(
        *df.columns,
        margin_to_probability(F.col(margins_df.columns[-1])).alias(output_col),
    )


def with_prediction(df: DataFrame, model: FraudModel) -> DataFrame:
    """Add ``fraud_probability`` and ``prediction`` (1.0 means decline), using the model's threshold if it has one."""
    probability = F.col("fraud_probability")
    is_declined = (
        probability > DEFAULT_THRESHOLD
        if model.threshold is None
        else probability >= model.threshold
    )
    return with_probability(df, model).withColumn(
        "prediction", is_declined.cast("double")
    )


def with_scores(
    df: DataFrame, models: dict[str, FraudModel], key_name: str
) -> DataFrame:
    """Add a ``scores`` array of structs, with each model's key as ``key_name`` and its probability as ``score``."""
    scored_df, score_cols = df, {}
    for index, (key, model) in enumerate(models.items()):
        scored_df = with_probability(scored_df, model, f"_score_{index}")
        score_cols[key] = F.col(f"_score_{index}")
    return scored_df.select(
        *df.columns, to_struct_array(score_cols, key_name, "score").alias("scores")
    )


def score_with_each_model(
    df: DataFrame, models: dict[str, FraudModel], key_name: str
) -> DataFrame:
    """Return each row once per model, in one pass, with the model's key as ``key_name`` and its probability as ``score``."""
    return with_scores(df, models, key_name).select(*df.columns, F.inline("scores"))


def margin_counts(
    pooled_df: DataFrame, model: FraudModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Count ``fraud`` and ``good`` rows by ``n_trees`` and ``margin``, using the first n trees for n in ``tree_counts``.

    ``pooled_df`` must come from ``Cells.pool``, with a grid at least as fine as the model's.
    """
    margins = explode_entries(
        {n_trees: F.col(_margin_column_name(n_trees)) for n_trees in tree_counts},
        "n_trees",
        "margin",
    )
    scored_df = _with_margins(
        pooled_df.select(*MODEL_INPUT_COLUMNS, "fraud", "good"), model, tree_counts
    )
    return sum_per_key(
        scored_df.select(margins, "fraud", "good"), ["n_trees", "margin"]
    )


def margin_aucs(count_dfs: Sequence[DataFrame]) -> list[dict[int, float | None]]:
    """Compute the exact ROC AUC by tree count from each model's ``margin_counts``, ranking all models in one pass."""
    group_cols = ["model", "n_trees"]
    aucs = [{} for _ in count_dfs]
    combined_df = union_all(
        df.withColumn("model", F.lit(index)) for index, df in enumerate(count_dfs)
    )
    for row in (
        roc_auc(combined_df.withColumnRenamed("margin", "score"), group_cols)
        .select(*group_cols, "roc_auc")
        .collect()
    ):
        aucs[row.model][row.n_trees] = row.roc_auc
    return aucs


def pooled_aucs(
    pooled_df: DataFrame, model: FraudModel, tree_counts: Sequence[int]
) -> dict[int, float | None]:
    """Compute the exact ROC AUC on pooled rows, truncating the model to each tree count; None unless both classes occur."""
    (aucs,) = margin_aucs([margin_counts(pooled_df, model, tree_counts)])
    return dict.fromkeys(tree_counts) | aucs


def pooled_auc(pooled_df: DataFrame, model: FraudModel) -> float | None:
    """Compute the full model's exact ROC AUC on pooled rows; None unless both classes occur."""
    return pooled_aucs(pooled_df, model, [len(model.trees)])[len(model.trees)]


def model_auc(examples: DataFrame, model: FraudModel) -> float | None:
    """Compute the model's exact ROC AUC on labelled rows; None unless both classes occur."""
    auc_row = roc_auc(
        score_counts(score_with_each_model(examples, {"": model}, "model"), ["model"]),
        ["model"],
    ).first()
    return auc_row.roc_auc if auc_row else None


def margin_to_probability(margin: Column) -> Column:
    """Convert a margin (the weighted sum of leaf values) to a fraud probability."""
    return 1 / (1 + F.exp(-2 * margin))


def _margin_column_name(n_trees: int) -> str:
    return f"_margin_{n_trees}"


def _with_margins(
    df: DataFrame, model: FraudModel, tree_counts: Sequence[int]
) -> DataFrame:
    """Add one margin column for each number of trees in ``tree_counts``."""
    cells = Cells.of(model)
    margin_cols = {
        n_trees: _margin_column_name(n_trees) for n_trees in sorted(tree_counts)
    }
    if len(cells) * len(margin_cols) <= MAX_TABLE_VALUES:
        return _look_up_margins(df, model, cells, margin_cols)
    return _traverse_trees(df, model, margin_cols)


def _look_up_margins(
    df: DataFrame, model: FraudModel, cells: Cells, margin_cols: dict[int, str]
) -> DataFrame:
    offsets = np.arange(0, len(cells) + 1, HOURS_PER_DAY)
    margins = model.margins(cells.scaled_points(), margin_cols)
    hourly_margins = {
        name: pa.ListArray.from_arrays(offsets, margin)
        for name, margin in zip(margin_cols.values(), margins)
    }
    lookup_df = df.sparkSession.createDataFrame(
        pa.table({"_square": np.arange(len(offsets) - 1), **hourly_margins})
    )
    return (
        cells.with_square(df, "_square")
        .join(F.broadcast(lookup_df), "_square", "left")
        .select(
            *df.columns,
            *(
                F.get(name, utc.hour("tx_datetime")).alias(name)
                for name in hourly_margins
            ),
        )
    )


def _traverse_trees(
    df: DataFrame, model: FraudModel, margin_cols: dict[int, str]
) -> DataFrame:
    @F.arrow_udf(", ".join(f"{name} double" for name in margin_cols.values()))
    def compute_margins(*features: pa.Array) -> pa.Array:
        matrix = np.stack(
            [feature.to_numpy(zero_copy_only=False) for feature in features]
        )
        return pa.StructArray.from_arrays(
            model.margins(matrix, margin_cols), list(margin_cols.values())
        )

    scored_df = df.withColumn(
        "_margins", compute_margins(*scaled_features(model.feature_std).values())
    )
    margins = (
        F.when(is_scorable(), F.col("_margins")[name]).alias(name)
        for name in margin_cols.values()
    )
    return scored_df.select(*df.columns, *margins)
