"""Size-limited samples of labelled documents for training classifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillguard.llm.cluster import uniform
from tillguard.scratch import checkpoint


def sample_labelled_documents(
    documents_df: DataFrame, labels_df: DataFrame, label_col: str, max_rows: int
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for up to ``max_rows`` labelled documents, sampled by id hash.

    Null ids, null labels and labels with no matching document are ignored. If an id has several labels, the largest
    is used. Only ids are shuffled: the sample is broadcast for the join with the texts.
    """
    valid_labels_df = labels_df.select(
        "doc_id", F.col(label_col).alias("label")
    ).dropna()
    valid_labels_df = valid_labels_df.groupBy("doc_id").agg(
        F.max("label").alias("label")
    )
    valid_labels_df = checkpoint(
        valid_labels_df.join(documents_df.select("doc_id").distinct(), "doc_id", "semi")
    )
    # Downsample to about twice the limit first, so the final top-k stays small regardless of the number of tasks.
    sample_key = uniform("doc_id", F.lit("labelled sample"))
    candidates_df = valid_labels_df.filter(
        sample_key < (2 * max_rows + 100) / max(valid_labels_df.count(), 1)
    )
    sample_df = checkpoint(candidates_df.orderBy(sample_key, "doc_id").limit(max_rows))
    return documents_df.select("doc_id", "text").join(F.broadcast(sample_df), "doc_id")
