"""Corpus operators configured with production parameters, each run over a full table in a data directory."""

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm import search, sharding, simhash
from tillguard.llm.cluster import lookup
from tillguard.llm.domains import DomainClassifier
from tillguard.llm.exact_dedup import ExactDeduplicator
from tillguard.llm.language_model import LanguageModel
from tillguard.llm.mixing import Mixture, fit_mixture, temperature_weights
from tillguard.llm.pieces import PieceTokenizer
from tillguard.llm.quality import QualityClassifier
from tillguard.llm.toxicity import ToxicityClassifier
from tillguard.scratch import new_scratch_path

SHARD_BYTES = 16 * 2**20
# Languages and sources are weighted by token count to this power, upsampling small ones and downsampling large ones.
MIXING_POWER = 0.5

# (number of folds, index of the held-out fold)
QUALITY_FOLD = (3, 1)
LANGUAGE_MODEL_FOLD = (5, 1)
TOXICITY_FOLD = (5, 0)

QUANTISATION_STEPS = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5

# DuckDB reference queries used by the tests. They are written for clarity and expect views named after the tables.
EXACT_DUPLICATE_GROUPS_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
       doc_id = max(doc_id) OVER copies AS kept, sha256(text) AS text_sha256
FROM normalised
WINDOW copies AS (PARTITION BY text)
"""

NEAREST_EMBEDDINGS_SQL = """
WITH quantised AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS embedding
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT query.vec_id AS query_id, other.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(query.embedding, other.embedding)]), 0) AS score
    FROM quantised AS query JOIN quantised AS other ON query.vec_id <> other.vec_id
    WHERE query.vec_id % 50 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scored
QUALIFY rank <= 5
"""


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the fold held out from training. Documents with a null id are never held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold,
        F.lit(False),
    )


def fit_toxicity_classifier(spark: SparkSession, data_dir: str) -> ToxicityClassifier:
    train_labels_df = read(spark, data_dir, "labels").filter(~held_out(*TOXICITY_FOLD))
    return ToxicityClassifier.fit(read(spark, data_dir, "documents"), train_labels_df)


def fit_balanced_mixture(
    spark: SparkSession, data_dir: str, documents_df: DataFrame
) -> Mixture:
    """Fit a mixture that preserves the total token count of ``documents_df``, using predicted languages as domains."""
    labelled_df = read(spark, data_dir, "documents")
    language_classifier = DomainClassifier.fit(labelled_df, labelled_df, "lang")
    return fit_mixture(
        documents_df,
        language_classifier,
        temperature_weights(MIXING_POWER),
        temperature_weights(MIXING_POWER),
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the retained id, size and text hash of each document's exact-duplicate group."""
    deduplicator = ExactDeduplicator(
        spark, table_path(data_dir, "documents"), new_scratch_path(spark, "exact-dedup")
    )
    deduplicator.catch_up()
    return deduplicator.decisions().drop("locator")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to size-limited shards, then read them back to report each document's shard assignment."""
    documents_df = read(spark, data_dir, "documents").drop("shard")
    output_dir = new_scratch_path(spark, "shards")
    manifest_df = sharding.write_shards(documents_df, output_dir, SHARD_BYTES)
    written_df = spark.read.schema("doc_id long, text string, shard string").parquet(
        f"{output_dir}/documents"
    )
    assigned_df = written_df.select(
        "doc_id",
        "shard",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
    )
    shards_df = manifest_df.withColumnsRenamed(
        {"n_documents": "shard_documents", "n_bytes": "shard_bytes"}
    )
    joined_df = lookup(assigned_df, shards_df, ["shard"], ["doc_id"])
    return joined_df.select(
        "doc_id",
        "n_bytes",
        *shards_df.columns,
        F.lit(SHARD_BYTES).cast("long").alias("byte_limit"),
    )


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its connected component of near-duplicates."""
    groups_df = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th vector, return the top five other vectors by inner product, after quantising to integers."""

    def quantise(component):
        return F.when(
            F.abs(component) < math.inf,
            F.floor(QUANTISATION_STEPS * component.cast("double")),
        )

    vectors_df = read(spark, data_dir, "embeddings").select(
        "vec_id", F.transform("embedding", quantise).alias("embedding")
    )
    return search.top_inner_products(
        vectors_df,
        vectors_df.filter(F.col("vec_id") % QUERY_STRIDE == 0),
        NUM_NEIGHBOURS,
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    documents_df = read(spark, data_dir, "documents")
    is_held_out = held_out(*QUALITY_FOLD)
    classifier = QualityClassifier.fit(
        documents_df, read(spark, data_dir, "labels").filter(~is_held_out)
    )
    return _build_predictions(documents_df, is_held_out, classifier.score("text"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    score = fit_toxicity_classifier(spark, data_dir).score("text")
    return _build_predictions(
        read(spark, data_dir, "documents"), held_out(*TOXICITY_FOLD), score
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a corpus language model and under its unigram baseline."""
    documents_df = read(spark, data_dir, "documents")
    is_held_out = held_out(*LANGUAGE_MODEL_FOLD)
    model = LanguageModel.fit(documents_df.filter(~is_held_out))
    train_tokens = F.lit(model.n_training_tokens).cast("long").alias("train_tokens")
    columns = (
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
    return model.score(documents_df).select(*columns)


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids, the hash of the decoded text, and whether it matches the original."""
    tokenizer = PieceTokenizer.load(spark)
    documents_df = read(spark, data_dir, "documents").select(
        "doc_id", "text", F.sha2("text", 256).alias("text_sha256")
    )
    decoded_df = tokenizer.encode(documents_df).withColumn(
        "decoded_sha256", F.sha2(tokenizer.decode("token_ids"), 256)
    )
    round_trip = (
        F.col("decoded_sha256").eqNullSafe(F.col("text_sha256")).alias("round_trip")
    )
    n_tokens = F.array_size("token_ids").cast("long").alias("n_tokens")
    return decoded_df.select(
        "doc_id", n_tokens, "token_ids", "decoded_sha256", round_trip
    )


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's language posteriors, sampling rate and copy count, with the applicable token targets."""
    mixture = fit_balanced_mixture(spark, data_dir, read(spark, data_dir, "documents"))
    domains, domain_targets = (
        F.lit(list(values)) for values in zip(*mixture.domains.target.items())
    )
    source_targets = F.lit(list(mixture.sources.target.values())).cast("array<double>")
    return mixture.plan.select(
        "doc_id",
        "source",
        "n_tokens",
        F.map_from_arrays(domains, "posterior").alias("posterior"),
        "rate",
        "copies",
        F.map_from_arrays(domains, domain_targets).alias("domain_target_tokens"),
        source_targets[F.col("source_number")].alias("source_target_tokens"),
    )


def _build_predictions(
    documents_df: DataFrame, is_held_out: Column, score: Column
) -> DataFrame:
    scored_df = documents_df.select(
        "doc_id", is_held_out.alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
