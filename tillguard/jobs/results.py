"""Jobs that join labels to the result topic's scores and backfill missing results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_labelled, is_scorable
from tillguard.model.scoring import with_prediction
from tillguard.model.trees import FraudModel
from tillguard.operators.frames import union_all
from tillguard.operators.joins import prefilter_by_keys
from tillguard.operators.versions import max_row_per_key, min_row_per_key
from tillguard.operators.wire import (
    decode_valid_results,
    result_payload,
    scorable_transactions,
)
from tillguard.schemas import DELIVERY_SCHEMA, PAST_SCORE_SCHEMA, TOPIC_ORDER
from tillguard.scratch import checkpoint, staged
from tillguard.sources.stored import StoredTable
from tillguard.sources.tables import read_table, read_transactions
from tillguard.sources.topics import FolderTopic, Topic

_KEY_COLUMNS = ["transaction_id"]

# The archive keeps the transaction version that sorts last, preferring labelled rows, then the latest delivery.
_BEST_RECORD_ORDER = (
    "has_label",
    "batch_time",
    "tx_datetime",
    "tx_fraud",
    "tx_amount",
    "customer_id",
    "terminal_id",
    "tx_fraud_scenario",
)
# Backfilled results use the version that sorts first, which is the earliest the scorer could have received.
_FIRST_SEEN_ORDER = (
    "is_delivery",
    *TOPIC_ORDER,
    "batch_time",
    "tx_datetime",
    "tx_amount",
    "terminal_id",
)


def archive_scores(
    spark: SparkSession,
    results: Topic,
    history: str,
    deliveries: str,
    target: str,
    run_id: str = "live",
) -> DataFrame:
    """Write each transaction's first published score and latest label to the archive used for evaluation.

    Unlabelled transactions are retained. A rerun overwrites the table, so later deliveries update labels without
    changing scores. The history is prefiltered by key, so only rows that may match a result are shuffled.
    """
    first_results = min_row_per_key(
        decode_valid_results(results.read(spark)),
        _KEY_COLUMNS,
        [*TOPIC_ORDER, "fraud_probability"],
    )
    archive = StoredTable(spark, target)
    with staged(
        first_results.selectExpr(
            *_KEY_COLUMNS, "fraud_probability AS score", "msg_time AS decided_at"
        )
    ) as scores:
        delivery_rows = read_table(spark, deliveries, DELIVERY_SCHEMA)
        versions = delivery_rows.unionByName(
            read_transactions(spark, history), allowMissingColumns=True
        )
        versions = prefilter_by_keys(
            versions.filter(is_scorable()), scores.select(*_KEY_COLUMNS)
        )
        best_records = max_row_per_key(
            versions.withColumn("has_label", is_labelled().eqNullSafe(True)),
            _KEY_COLUMNS,
            _BEST_RECORD_ORDER,
        )
        labelled = scores.join(best_records, _KEY_COLUMNS).withColumn(
            "run_id", F.lit(run_id)
        )
        archive.replace(
            labelled.select(*PAST_SCORE_SCHEMA.names, "decided_at", "batch_time")
        )
    return archive.read()


def repair_results(
    spark: SparkSession,
    source: Topic,
    results: Topic,
    history: str,
    deliveries: str,
    model: FraudModel,
    sink: Topic,
) -> DataFrame:
    """Score new transactions that have no valid result, publish them to ``sink`` and return the published rows.

    A transaction is new if its ID is not in the history. Its first scorable message is used, falling back to its
    first delivery. Existing results in ``sink`` are also checked, so a rerun publishes only what is still missing.
    """
    if isinstance(sink, FolderTopic) and sink != results:
        sink.create(spark)
    topics = [results] if sink == results else [results, sink]
    scored_ids = (
        decode_valid_results(union_all(topic.read(spark) for topic in topics))
        .select(*_KEY_COLUMNS)
        .distinct()
    )
    message_rows = scorable_transactions(source.read(spark)).withColumn(
        "is_delivery", F.lit(False)
    )
    delivery_rows = (
        read_table(spark, deliveries, DELIVERY_SCHEMA)
        .filter(is_scorable())
        .withColumn("is_delivery", F.lit(True))
    )
    first_seen = min_row_per_key(
        message_rows.unionByName(delivery_rows, allowMissingColumns=True).dropna(
            subset=_KEY_COLUMNS
        ),
        _KEY_COLUMNS,
        _FIRST_SEEN_ORDER,
    )
    unscored = checkpoint(first_seen.join(scored_ids, _KEY_COLUMNS, "anti"))

    historical_ids = prefilter_by_keys(
        read_transactions(spark, history).select(*_KEY_COLUMNS),
        unscored.select(*_KEY_COLUMNS),
    ).distinct()
    source_type = (
        F.when(F.col("is_delivery"), "delivery").otherwise("message").alias("source")
    )
    scored = checkpoint(
        with_prediction(
            unscored.join(historical_ids, _KEY_COLUMNS, "anti").select(
                *_KEY_COLUMNS, source_type, *MODEL_INPUT_COLUMNS
            ),
            model,
        )
    )
    sink.publish(scored.select(result_payload()))
    return scored
