"""A naive Bayes domain classifier on hashed word features, implemented entirely with DataFrame operations."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillguard.llm.labelled import sample_labelled_documents
from tillguard.scratch import checkpoint

MAX_LABELLED_ROWS = 20_000
MAX_DOMAINS = 64
# Fallback domain used when no training text has a domain label.
ANY_DOMAIN = "any"

# Together with MAX_DOMAINS, this keeps the broadcast model under 70 MB.
_NUM_BUCKETS = 2**17
_SMOOTHING = 0.1


@dataclass(frozen=True)
class DomainClassifier:
    domains: list[str]
    log_priors: list[float]
    # One row per hash bucket, with each domain's log-likelihood in ``weight_0``, ``weight_1`` and so on.
    weights: DataFrame

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_col: str,
        max_rows: int = MAX_LABELLED_ROWS,
    ) -> "DomainClassifier":
        """Train on up to ``max_rows`` documents whose ``doc_id`` has a ``label_col`` value in ``labels``."""
        sample = sample_labelled_documents(documents, labels, label_col, max_rows)
        words = sample.select(
            F.col("label").cast("string"), F.explode(_words()).alias("word")
        )
        counts = checkpoint(words.groupBy(_bucket(), "label").count())
        word_totals = dict(
            counts.groupBy("label").sum("count").orderBy("label").take(MAX_DOMAINS + 1)
        ) or {ANY_DOMAIN: 1}
        if len(word_totals) > MAX_DOMAINS:
            raise ValueError(f"{label_col} has more than {MAX_DOMAINS} values.")
        # Smooth relative frequencies rather than counts, so globally rare words do not favour the smallest domain.
        epsilon = _SMOOTHING / min(word_totals.values())
        weights = (
            F.log(
                F.sum(F.when(F.col("label") == domain, F.col("count")).otherwise(0))
                / n_words
                + epsilon
            ).alias(f"weight_{k}")
            for k, (domain, n_words) in enumerate(word_totals.items())
        )
        log_priors = [
            math.log(n_words / sum(word_totals.values()))
            for n_words in word_totals.values()
        ]
        return cls(
            list(word_totals),
            log_priors,
            checkpoint(counts.groupBy("bucket").agg(*weights)),
        )

    def posteriors(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Group by ``keys`` and return each group's ``n_rows`` with its text's ``n_tokens`` and ``posterior``.

        ``keys`` must uniquely determine ``text``. Words are not independent, so the summed log-likelihood is divided
        by the square root of the word count. This avoids overconfident predictions for short or mixed-domain texts.
        A text with no known words falls back to the prior.
        """
        words = df.select(*keys, F.posexplode_outer(_words()).alias("position", "word"))
        word_weights = words.select(*keys, "position", _bucket()).join(
            F.broadcast(self.weights), "bucket", "left"
        )
        sums = word_weights.groupBy(*keys).agg(
            F.count_if(F.coalesce("position", F.lit(0)) == 0).alias("n_rows"),
            F.coalesce(F.max("position") + 1, F.lit(0)).cast("long").alias("n_tokens"),
            *(
                F.coalesce(F.sum(f"weight_{k}"), F.lit(0.0)).alias(f"weight_{k}")
                for k in range(len(self.domains))
            ),
        )
        damping = F.col("n_rows") * F.sqrt(F.greatest("n_tokens", F.lit(1)))
        logits = F.array(
            *(
                F.col(f"weight_{k}") / damping + log_prior
                for k, log_prior in enumerate(self.log_priors)
            )
        )
        odds = sums.withColumn(
            "odds",
            F.transform(logits, lambda logit: F.exp(logit - F.array_max(logits))),
        )
        posterior = F.transform(
            "odds",
            lambda domain_odds: domain_odds
            / F.aggregate("odds", F.lit(0.0), lambda acc, x: acc + x),
        )
        return odds.select(*keys, "n_rows", "n_tokens", posterior.alias("posterior"))


def _words() -> Column:
    return F.regexp_extract_all(F.lower("text"), F.lit(r"\S+"), 0)


def _bucket() -> Column:
    return F.when(
        F.col("word").isNotNull(), F.xxhash64("word").bitwiseAND(_NUM_BUCKETS - 1)
    ).alias("bucket")
