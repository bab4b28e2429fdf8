"""Corpus preprocessing pipeline: toxicity filtering, exact and near deduplication, data mixing, and tokenization.

Each stage takes the Spark session, the previous stage's output, and the data directory, whose labelled tables are used
to train the classifiers. All stages except the last preserve the input columns, including extra ones. See the
``tillguard.llm`` modules for the handling of nulls, empty texts and duplicate rows. Empty input always produces empty
output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.llm import exact_dedup, queries, simhash
from tillguard.llm.pieces import PieceTokenizer
from tillguard.scratch import materialised


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents classified as toxic. Null and empty texts are treated as non-toxic."""
    return queries.fit_toxicity_classifier(spark, sf_dir).drop_toxic(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping one row with the largest id. Ignore ASCII case and treat null text as empty."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per connected component of SimHash near-duplicates. Texts with no words form one group."""
    return simhash.drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to the target language and source weights. Null counts as a single source."""
    return queries.fit_balanced_mixture(spark, sf_dir, docs).apply(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with SentencePiece ``token_ids`` and ``n_tokens``. Both are null when the text is null."""
    return (
        PieceTokenizer.load(spark)
        .encode(docs)
        .drop("text")
        .withColumn("n_tokens", F.array_size("token_ids"))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("mixing", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each stage's output as Parquet for the next."""
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialised(stage(spark, docs, sf_dir), name)
    return docs
