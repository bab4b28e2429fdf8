"""Test data builders and simple, unoptimised reference implementations for verifying results."""

import math
import uuid
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillguard.schemas import MODEL_SCHEMA
from tillguard.sources.tables import INPUT_SCHEMAS

TABLE_SCHEMAS = {**INPUT_SCHEMAS, "saved_models": MODEL_SCHEMA[:4]}


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_payment(transaction_id: int | None = 1, **overrides) -> dict:
    """Build a valid, non-fraudulent payment record and apply ``overrides``."""
    return {
        "transaction_id": transaction_id,
        "tx_datetime": parse_utc("2024-01-02 03:00"),
        "customer_id": 7,
        "terminal_id": 100,
        "tx_amount": 50.0,
        "tx_time_seconds": 97_200,
        "tx_time_days": 1,
        "tx_fraud": 0,
        "tx_fraud_scenario": 0,
    } | overrides


def write_parquet(path: Path, rows: Sequence[dict], schema: StructType) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), path)
    return str(path)


def read_parquet(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, with timestamps converted to UTC."""
    rows = df.toArrow().to_pylist()
    return [
        {
            name: v.astimezone(UTC) if isinstance(v, datetime) else v
            for name, v in row.items()
        }
        for row in rows
    ]


def count_spark_jobs(spark, action) -> int:
    """Count the Spark jobs triggered by ``action()``."""
    return len(_capture_job_ids(spark, action))


def count_input_rows(spark, action) -> int:
    """Count the rows Spark reads from files while running ``action()``."""
    return sum(stage.inputRecords() for stage in _capture_stages(spark, action))


def count_shuffled_rows(spark, action) -> int:
    """Count the shuffle records Spark writes while running ``action()``."""
    return sum(stage.shuffleWriteRecords() for stage in _capture_stages(spark, action))


def _capture_stages(spark, action) -> list:
    tracker = spark.sparkContext.statusTracker()
    store = spark.sparkContext._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in _capture_job_ids(spark, action)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def _capture_job_ids(spark, action) -> list[int]:
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(job_group)


def get_query_plan(df: DataFrame, plan_type: str = "executedPlan") -> str:
    return getattr(df._jdf.queryExecution(), plan_type)().toString()


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(query))


def sql(data_dir: str, query: str) -> list[dict]:
    return query_duckdb(data_dir, query).to_pylist()


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows match in any order, allowing for floating-point error from summation order."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row.keys() == expected_row.keys()
        assert all(
            _is_close(actual_row[name], expected_row[name]) for name in expected_row
        ), f"{actual_row} != {expected_row}"


def compute_placement_values(
    scores: Sequence[float], labels: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of correctly ranked fraud/legitimate pairs per fraud row and per legitimate row."""
    scores = np.asarray(scores, dtype=float)
    is_fraud = np.asarray(labels) == 1
    concordance = (np.sign(scores[is_fraud][:, None] - scores[~is_fraud]) + 1) / 2
    return concordance.mean(axis=1), concordance.mean(axis=0)


def pairwise_auc(rows: Sequence[dict], score_col: str = "score") -> float | None:
    labels = [row["tx_fraud"] for row in rows]
    return (
        compute_placement_values([row[score_col] for row in rows], labels)[0].mean()
        if set(labels) == {0, 1}
        else None
    )


def delong_standard_error(
    fraud_placements: np.ndarray, legit_placements: np.ndarray
) -> float:
    """Return the standard error of an AUC from placement values, or of an AUC difference from their differences."""
    return math.sqrt(
        fraud_placements.var(ddof=1) / len(fraud_placements)
        + legit_placements.var(ddof=1) / len(legit_placements)
    )


def student_t_p_value(t: float, dof: int) -> float:
    """Compute the two-sided p-value by numerically integrating Student's t density."""
    x = np.linspace(0, abs(t), 400_001)
    scale = math.exp(math.lgamma((dof + 1) / 2) - math.lgamma(dof / 2)) / math.sqrt(
        dof * math.pi
    )
    return 1 - 2 * np.trapezoid(scale * (1 + x * x / dof) ** (-(dof + 1) / 2), x)


def predict_reference_probability(model: dict, row: dict) -> float:
    """Compute the fraud probability for one row by traversing a stored model's trees."""
    hour = row["tx_datetime"].astimezone(UTC).hour
    features = [
        row["tx_amount"],
        row["terminal_id"],
        hour,
        hour < 6,
        6 <= hour < 12,
        12 <= hour < 18,
    ]
    scaled = [
        value / std if std else 0.0
        for value, std in zip(features, model["feature_std"])
    ]
    margin = 0.0
    for tree in model["trees"]:
        node = tree["nodes"][0]
        while node["feature"] is not None:
            node = tree["nodes"][
                node[
                    (
                        "left_node"
                        if scaled[node["feature"]] <= node["threshold"]
                        else "right_node"
                    )
                ]
            ]
        margin += tree["weight"] * node["leaf_value"]
    return 1 / (1 + math.exp(-2 * margin))


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected


def _sort_key(row: dict) -> tuple:
    values = [row[name] for name in sorted(row)]
    non_float_key = tuple(
        str(v.timestamp() if isinstance(v, datetime) else v)
        for v in values
        if not isinstance(v, float)
    )
    return non_float_key, tuple(
        f"{v + 0.0:.7g}" for v in values if isinstance(v, float)
    )
