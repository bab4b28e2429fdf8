"""Column expressions for computing and scaling the model's six features."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillguard.functions import utc

FEATURES = ("tx_amount", "terminal_id", "hour", "night", "morning", "afternoon")

# One-hot encoding of the six-hour buckets with the last category dropped: evening is all zeros.
DAY_PARTS = FEATURES[3:]
HOURS_PER_PART = 6


def time_of_day(hour: Column) -> Column:
    """Map an hour to its six-hour bucket index (0 to 3)."""
    return (hour / HOURS_PER_PART).cast("int")


def features() -> dict[str, Column]:
    """Return the unscaled transaction features as double columns, keyed by name in model order."""
    hour = utc.hour("tx_datetime")
    bucket = time_of_day(hour)
    columns = [
        F.col("tx_amount"),
        F.col("terminal_id"),
        hour,
        *(bucket == index for index in range(len(DAY_PARTS))),
    ]
    return {name: col.cast("double") for name, col in zip(FEATURES, columns)}


def feature_stddevs(feature_cols: Sequence[Column | str] | None = None) -> Column:
    """Aggregate each feature's sample standard deviation into an array for scaling (0 with fewer than two rows).

    Pass ``feature_cols`` to reuse precomputed features.
    """
    return F.array(
        *(
            F.coalesce(F.stddev_samp(col), F.lit(0.0))
            for col in feature_cols or features().values()
        )
    )


def scale(col: Column, stddev: float) -> Column:
    """Divide by the standard deviation without centring. Zero-variance features are scaled to 0."""
    return col / stddev if stddev else F.lit(0.0)


def scaled_features(stddevs: Sequence[float]) -> dict[str, Column]:
    """Return the six feature columns scaled by ``stddevs``, keyed by name."""
    return {
        name: scale(col, stddev)
        for (name, col), stddev in zip(features().items(), stddevs)
    }
