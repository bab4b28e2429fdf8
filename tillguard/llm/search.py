"""Exact top-k maximum inner product search over vectors sorted by descending L2 norm.

Three bounds prune most of the candidates (Li et al., "FEXIPRO", 2017; Teflioudi et al., "LEMP", 2015):

- Vectors are range-partitioned into *bands* by norm. Each query searches the highest-norm band to get a score
  threshold, then searches only the bands where the product of the norms can reach that threshold.
- Within a band, a query stops at the first vector whose norm is too small.
- Vectors are rotated into their SVD basis, which concentrates most of an inner product in the leading components.
  The partial sum over those, plus the product of the residual norms, bounds the score by Cauchy-Schwarz.

Remaining candidates are scored on the original components, using integer arithmetic for integer inputs, so rounding
does not affect the result. Each task holds one band and one block of queries.

Rows with a null id, a null vector, or a null or non-finite component are dropped. Vectors with fewer dimensions are
zero-padded. Ties go to the smaller id. Candidates are not deduplicated; queries are deduplicated by id, keeping the
lexicographically greatest vector. Other columns are never read. The result is empty if there are no queries or
no candidates.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tillguard.llm.arrays import sum_over_tasks
from tillguard.llm.cluster import distribute_package
from tillguard.llm.texts import positions_within_groups
from tillguard.operators.frames import from_records
from tillguard.scratch import materialised

# Target number of vector components per band and per query block, unless the caller sets tile_rows.
_TILE_COMPONENTS = 2**22
# Partial sums use the leading singular vectors that account for this fraction of the total squared norm.
_LEADING_ENERGY = 0.9
# Bounds are relaxed by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
_ROWS_PER_STEP = 256


def top_inner_products(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    exclude_self: bool = True,
    tile_rows: int | None = None,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for up to ``k`` top-scoring vectors per query.

    Both inputs need ``vec_id`` and ``embedding``. ``tile_rows`` is the number of rows per band and per query block.
    """
    if k < 1:
        raise ValueError("k must be at least 1.")
    spark = vectors_df.sparkSession
    distribute_package(spark)
    element_types = (
        df.schema["embedding"].dataType.elementType for df in (vectors_df, queries_df)
    )
    score_type = (
        "long"
        if all(isinstance(dtype, IntegralType) for dtype in element_types)
        else "double"
    )
    vectors_df = _with_l2_norm(_filter_valid_vectors(vectors_df, score_type))
    queries_df = (
        _filter_valid_vectors(queries_df, score_type)
        .groupBy("vec_id")
        .agg(F.max("embedding").alias("embedding"))
    )
    queries_df = materialised(_with_l2_norm(queries_df), "queries")
    agg_exprs = (
        F.count("*").alias("rows"),
        F.max(F.size("embedding")).alias("width"),
        F.max("length").alias("length"),
    )
    vector_stats = vectors_df.agg(*agg_exprs).first()
    query_stats = queries_df.agg(*agg_exprs).first()
    if not vector_stats.rows or not query_stats.rows:
        return from_records(
            spark, [], f"query_id long, rank int, vec_id long, score {score_type}"
        )
    if not vector_stats.length * query_stats.length * (1 + _TOLERANCE) < (
        2**63 if score_type == "long" else math.inf
    ):
        raise OverflowError(
            f"The vectors are so long that a score may not fit a {score_type}."
        )

    n_dims = max(vector_stats.width, query_stats.width, 1)
    tile_rows = tile_rows or max(_TILE_COMPONENTS // n_dims, 1)
    n_bands = max(
        math.ceil(vector_stats.rows / tile_rows), spark.sparkContext.defaultParallelism
    )
    n_blocks = math.ceil(query_stats.rows / tile_rows)
    banded_df = vectors_df.repartitionByRange(
        n_bands, F.desc("length"), "vec_id"
    ).withColumn("band", F.spark_partition_id())
    banded_df = materialised(banded_df, "bands")
    band_ids, max_norms = map(
        np.array,
        zip(*banded_df.groupBy("band").agg(F.max("length")).orderBy("band").collect()),
    )
    scan = _BandScan(*_compute_singular_vectors(banded_df, n_dims), k, exclude_self)

    def search_bands(candidates_df: DataFrame, probes_df: DataFrame) -> DataFrame:
        tiles_df = candidates_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        probes_df = probes_df.withColumn(
            "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
        )
        cogrouped = tiles_df.groupBy("band", "block").cogroup(
            probes_df.groupBy("band", "block")
        )
        return cogrouped.applyInArrow(
            lambda a, b: scan.run(a, b),
            f"query_id long, vec_id long, score {score_type}",
        )

    @F.arrow_udf("int")
    def find_last_band(norms: pa.Array, thresholds: pa.Array) -> pa.Array:
        required_norms = np.maximum(thresholds.to_numpy(), 0) / np.maximum(
            norms.to_numpy() * (1 + _TOLERANCE), np.finfo(float).tiny
        )
        return pa.array(
            band_ids[
                np.maximum(np.searchsorted(-max_norms, -required_norms, "right") - 1, 0)
            ],
            pa.int32(),
        )

    first_band = int(band_ids[0])
    initial_probes_df = queries_df.withColumns(
        {"band": F.lit(first_band), "to_beat": F.lit(-math.inf)}
    )
    initial_scores_df = materialised(
        search_bands(banded_df.filter(F.col("band") == first_band), initial_probes_df),
        "early-scores",
    )
    thresholds_df = initial_scores_df.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("bar")
    )
    bounded_queries_df = queries_df.join(thresholds_df, "vec_id", "left").withColumn(
        "to_beat", F.coalesce("bar", F.lit(-math.inf))
    )
    probes_df = bounded_queries_df.withColumn(
        "band",
        F.explode(F.sequence(F.lit(first_band), find_last_band("length", "to_beat"))),
    )
    remaining_scores_df = search_bands(
        banded_df.filter(F.col("band") > first_band),
        probes_df.filter(F.col("band") > first_band),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        initial_scores_df.unionByName(remaining_scores_df)
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _filter_valid_vectors(df: DataFrame, element_type: str) -> DataFrame:
    non_null_df = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast(f"array<{element_type}>")
    ).dropna()
    return non_null_df.filter(
        F.forall(
            "embedding",
            lambda x: F.coalesce(F.abs(x.cast("double")) < math.inf, F.lit(False)),
        )
    )


def _with_l2_norm(df: DataFrame) -> DataFrame:
    squared_norm = F.aggregate(
        "embedding", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return df.withColumn("length", F.sqrt(squared_norm))


def _to_matrix(vectors: pa.Array, n_dims: int) -> np.ndarray:
    values = vectors.flatten().to_numpy()
    matrix = np.zeros((len(vectors), n_dims), values.dtype)
    matrix[np.arange(n_dims) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


def _compute_singular_vectors(
    vectors_df: DataFrame, n_dims: int
) -> tuple[np.ndarray, int]:
    """Return the right singular vectors of the embedding matrix, as columns, and the number of leading components."""

    def accumulate_gram(gram: np.ndarray, batch: pa.RecordBatch) -> None:
        matrix = _to_matrix(batch["embedding"], n_dims).astype(float)
        gram += matrix.T @ matrix

    gram = sum_over_tasks(
        vectors_df.select("embedding"), accumulate_gram, (n_dims, n_dims), np.float64
    )
    rotation, energy, _ = np.linalg.svd(gram, hermitian=True)
    return (
        rotation,
        int(np.searchsorted(np.cumsum(energy), _LEADING_ENERGY * energy.sum())) + 1,
    )


@dataclass(frozen=True)
class _BandScan:
    rotation: np.ndarray
    n_leading: int
    k: int
    skip_own_id: bool

    def run(self, band: pa.Table, queries: pa.Table) -> pa.Table:
        """Return each query's top-k vectors in the band, pruning those that cannot reach its ``to_beat`` threshold."""
        score_type = band.schema.field("embedding").type.value_type
        schema = pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": score_type}
        )
        if not len(band) or not len(queries):
            return schema.empty_table()
        band_batches = list(
            self._steps(
                band.sort_by([("length", "descending"), ("vec_id", "ascending")])
            )
        )
        return pa.concat_tables(
            pa.table(self._best(batch, band_batches), schema=schema)
            for batch in self._steps(queries)
        )

    def _steps(self, table: pa.Table) -> Iterator[dict[str, np.ndarray]]:
        """Yield small row batches. The inner product of two ``bounding`` rows is an upper bound on the exact score."""
        for batch in table.combine_chunks().to_batches(_ROWS_PER_STEP):
            arrays = {
                name: batch[name].to_numpy()
                for name in ("vec_id", "length", "to_beat")
                if name in batch.schema.names
            }
            arrays["exact"] = _to_matrix(batch["embedding"], len(self.rotation))
            leading, residual = np.hsplit(
                arrays["exact"] @ self.rotation, [self.n_leading]
            )
            slack = math.sqrt(_TOLERANCE) * arrays["length"]
            arrays["bounding"] = np.column_stack(
                [leading, np.linalg.norm(residual, axis=1), slack]
            )
            yield arrays

    def _best(
        self, queries: dict[str, np.ndarray], band_batches: list[dict[str, np.ndarray]]
    ) -> list[np.ndarray]:
        thresholds = queries["to_beat"].copy()
        top_k = (
            np.empty(0, np.int64),
            np.empty(0, np.int64),
            np.empty(0, queries["exact"].dtype),
        )
        for batch in band_batches:
            active = np.flatnonzero(
                queries["length"] * batch["length"][0] * (1 + _TOLERANCE) >= thresholds
            )
            if not len(active):
                break
            row_idx, candidate_idx = np.nonzero(
                queries["bounding"][active] @ batch["bounding"].T
                >= thresholds[active, None]
            )
            query_idx = active[row_idx]
            if self.skip_own_id:
                not_self = (
                    queries["vec_id"][query_idx] != batch["vec_id"][candidate_idx]
                )
                query_idx = query_idx[not_self]
                candidate_idx = candidate_idx[not_self]
            scores = np.einsum(
                "ij,ij->i", queries["exact"][query_idx], batch["exact"][candidate_idx]
            )
            query_idx, vec_ids, scores = map(
                np.concatenate,
                zip(top_k, (query_idx, batch["vec_id"][candidate_idx], scores)),
            )
            order = np.lexsort((vec_ids, -scores, query_idx))
            ranks = positions_within_groups(np.bincount(query_idx))
            top_idx = order[ranks < self.k]
            kth_idx = order[ranks == self.k - 1]
            top_k = query_idx[top_idx], vec_ids[top_idx], scores[top_idx]
            thresholds[query_idx[kth_idx]] = np.maximum(
                thresholds[query_idx[kth_idx]], scores[kth_idx]
            )
        return [queries["vec_id"][top_k[0]], top_k[1], top_k[2]]
