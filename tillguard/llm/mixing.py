"""Resample a corpus to target mixture weights under soft domain assignments, using only DataFrame operations.

A classifier gives each document a posterior over the domains. At sampling rate r, a document of t tokens is expected
to contribute r * t * p tokens to a domain with posterior p, and r * t tokens to its source. The rates are fitted by
projected gradient descent on the squared errors between those totals and their targets. Per-document rates stay on
the executors; each step collects one row of totals per source to the driver.

Tokens are words separated by ASCII whitespace. Null or empty text has no tokens and does not affect the totals. A null
source is treated like any other source. Rows with the same id, source and text share a rate and a random draw. Targets
with no available tokens are redistributed proportionally. Other columns are preserved; empty input gives empty output.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.llm.cluster import uniform, get_unique_column_name
from tillguard.llm.domains import DomainClassifier
from tillguard.operators.frames import from_records
from tillguard.operators.joins import broadcast_if_small
from tillguard.scratch import checkpoint

MAX_SOURCES = 10_000

# Targets are weights by name (0 for missing names) or a function that derives them from the available token counts.
type Weights = Mapping[str | None, float]
type Targets = Weights | Callable[[Weights], Weights]

_JOIN_KEYS = ("doc_id", "source", "digest")
_STEPS_PER_CHECKPOINT = 12


def temperature_weights(exponent: float) -> Targets:
    """Weight by available tokens raised to ``exponent``: 1 preserves the proportions and 0 makes them uniform."""
    return lambda available: {
        name: tokens**exponent for name, tokens in available.items()
    }


@dataclass(frozen=True)
class TokenBalance:
    """Token counts per domain or per source: available, target, and expected under the fitted rates."""

    available: Weights
    target: Weights
    expected: Weights

    def gaps(self) -> list[float]:
        """Return (expected - target) / available: the gradient for a document entirely in each domain or source."""
        return [
            (self.expected[name] - self.target[name]) / (tokens or 1)
            for name, tokens in self.available.items()
        ]

    def loss(self) -> float:
        return sum(
            gap**2 * tokens for gap, tokens in zip(self.gaps(), self.available.values())
        )


@dataclass(frozen=True)
class Mixture:
    """A fitted mixture. ``plan`` holds ``n_tokens``, ``posterior``, ``rate`` and ``copies`` per distinct document.

    ``posterior`` and ``source_number`` follow the order of the names in ``domains`` and ``sources`` respectively.
    """

    plan: DataFrame
    domains: TokenBalance
    sources: TokenBalance

    def apply(self, documents: DataFrame) -> DataFrame:
        """Resample the rows the mixture was fitted on, emitting each ``copies`` times with all its columns."""
        temp_col = get_unique_column_name(documents, "drawn")
        changes_df = broadcast_if_small(
            self.plan.filter("copies != 1").select(
                F.struct(*_JOIN_KEYS, "copies").alias(temp_col)
            )
        )
        join_conditions = [
            col.eqNullSafe(changes_df[temp_col][key])
            for key, col in zip(_JOIN_KEYS, _build_join_keys(documents))
        ]
        copies = F.array_repeat(
            F.lit(True), F.coalesce(changes_df[temp_col]["copies"], F.lit(1))
        )
        return (
            documents.join(changes_df, join_conditions, "left")
            .withColumn(temp_col, F.explode(copies))
            .drop(temp_col)
        )


def fit_mixture(
    documents: DataFrame,
    classifier: DomainClassifier,
    domain_targets: Targets,
    source_targets: Targets | None = None,
    budget: float = 1.0,
    max_rate: float = math.inf,
    tolerance: float = 1e-3,
    max_steps: int = 200,
) -> Mixture:
    """Fit nonnegative sampling rates for ``budget`` times the available tokens, optionally capped at ``max_rate``.

    Sources are unconstrained unless they have targets. Gradient descent stops when the error relative to the mixture
    size is within ``tolerance`` or stops improving; infeasible targets give the least-squares solution. Each document
    gets floor(rate) copies, plus one more with probability equal to the fractional part, decided by its hash.
    """
    keyed_df = documents.select(
        *(
            key.alias(name)
            for key, name in zip(_build_join_keys(documents), _JOIN_KEYS)
        ),
        "text",
    )
    plan_df, sources = _index_sources(
        checkpoint(classifier.posteriors(keyed_df, _JOIN_KEYS))
    )

    def compute_token_totals(rate: Column) -> tuple[Weights, Weights]:
        tokens = rate * F.col("n_rows") * F.col("n_tokens")
        domain_sums = (
            F.sum(tokens * F.col("posterior")[k])
            for k in range(len(classifier.domains))
        )
        rows = dict(plan_df.groupBy("source").agg(F.array(*domain_sums)).collect())
        by_domain = {
            domain: sum(row[k] for row in rows.values())
            for k, domain in enumerate(classifier.domains)
        }
        return by_domain, {source: sum(rows[source]) for source in sources}

    available = compute_token_totals(F.lit(1.0))
    n_tokens = sum(available[0].values())
    target_specs = domain_targets, source_targets or temperature_weights(1)
    targets = [
        _compute_token_targets(spec, tokens, budget * n_tokens)
        for spec, tokens in zip(target_specs, available)
    ]
    # Scaled by available tokens, each set of targets adds at most 1 to the curvature, so these steps always descend.
    domain_step, source_step = (2 / 3, 2 / 3) if source_targets else (1.0, 0.0)
    plan_df, prev_loss = (
        plan_df.withColumn("rate", F.lit(float(min(budget, max_rate)))),
        math.inf,
    )
    for step in range(max_steps + 1):
        by_domain, by_source = map(
            TokenBalance, available, targets, compute_token_totals(F.col("rate"))
        )
        loss = by_domain.loss() + (by_source.loss() if source_targets else 0)
        if (
            loss <= (tolerance * budget) ** 2 * n_tokens
            or loss > (1 - tolerance) * prev_loss
            or step == max_steps
        ):
            break
        delta = sum(
            F.col("posterior")[k] * (domain_step * gap)
            for k, gap in enumerate(by_domain.gaps())
        )
        delta += F.lit([source_step * gap for gap in by_source.gaps()])[
            F.col("source_number")
        ]
        plan_df = plan_df.withColumn(
            "rate",
            F.least(
                F.greatest(F.col("rate") - delta, F.lit(0.0)), F.lit(float(max_rate))
            ),
        )
        plan_df, prev_loss = (
            checkpoint(plan_df) if (step + 1) % _STEPS_PER_CHECKPOINT == 0 else plan_df
        ), loss
    copies = F.floor(F.col("rate") + uniform(*_JOIN_KEYS, F.lit("mixture"))).cast("int")
    return Mixture(plan_df.withColumn("copies", copies), by_domain, by_source)


def _build_join_keys(documents: DataFrame) -> list[Column]:
    return [
        documents["doc_id"],
        documents["source"].cast("string"),
        F.xxhash64(documents["text"]),
    ]


def _index_sources(df: DataFrame) -> tuple[DataFrame, list[str | None]]:
    sources = [
        row.source
        for row in df.select("source")
        .distinct()
        .orderBy("source")
        .take(MAX_SOURCES + 1)
    ]
    if len(sources) > MAX_SOURCES:
        raise ValueError(
            f"There are more than {MAX_SOURCES} sources; group them first."
        )
    records = [
        {"name": source, "source_number": index} for index, source in enumerate(sources)
    ]
    lookup_df = F.broadcast(
        from_records(df.sparkSession, records, "name string, source_number int")
    )
    return (
        df.join(lookup_df, F.col("source").eqNullSafe(F.col("name"))).drop("name"),
        sources,
    )


def _compute_token_targets(
    target_spec: Targets, available: Weights, n_tokens: float
) -> Weights:
    weights = target_spec(available) if callable(target_spec) else target_spec
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Target weights must not be negative.")
    feasible = {
        name: weights.get(name, 0.0) if tokens else 0.0
        for name, tokens in available.items()
    }
    return {
        name: n_tokens * weight / (sum(feasible.values()) or 1)
        for name, weight in feasible.items()
    }
