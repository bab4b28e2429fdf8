"""Declared schemas of the tables and topics."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def record(*base_fields: StructField, **fields: DataType) -> StructType:
    """Build a struct from ``base_fields`` followed by one nullable field per keyword argument."""
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


TRANSACTION_SCHEMA = record(
    transaction_id=LongType(),
    tx_datetime=TimestampType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_time_seconds=IntegerType(),
    tx_time_days=IntegerType(),
    tx_fraud=IntegerType(),
    tx_fraud_scenario=IntegerType(),
)
TRANSACTION_COLUMNS = tuple(TRANSACTION_SCHEMA.names)

# A scoring request is a transaction without its two label columns.
REQUEST_BODY_SCHEMA = TRANSACTION_SCHEMA[:7]

DELIVERY_SCHEMA = record(*TRANSACTION_SCHEMA, batch_time=TimestampType())

MESSAGE_SCHEMA = record(
    msg_partition=LongType(),
    msg_offset=LongType(),
    msg_time=TimestampType(),
    payload=BinaryType(),
)
MESSAGE_POSITION = ("msg_partition", "msg_offset")
TOPIC_ORDER = ("msg_time", *MESSAGE_POSITION)

REQUEST_SCHEMA = record(
    request_id=LongType(), received_at=TimestampType(), body=StringType()
)

PAST_SCORE_SCHEMA = record(
    transaction_id=LongType(),
    run_id=StringType(),
    tx_datetime=TimestampType(),
    customer_id=LongType(),
    terminal_id=LongType(),
    tx_amount=DoubleType(),
    tx_fraud=IntegerType(),
    tx_fraud_scenario=IntegerType(),
    score=DoubleType(),
)

RUN_SCHEMA = record(
    run_id=StringType(),
    experiment=StringType(),
    started_at=TimestampType(),
    params=MapType(StringType(), StringType()),
    roc_auc=DoubleType(),
    val_roc_auc=DoubleType(),
    test_bootstrap_roc_auc=DoubleType(),
    p_value=DoubleType(),
    model_path=StringType(),
)
RUN_METRICS = tuple(
    field.name for field in RUN_SCHEMA if field.dataType == DoubleType()
)

_NODE_SCHEMA = record(
    feature=IntegerType(),
    threshold=DoubleType(),
    left_node=IntegerType(),
    right_node=IntegerType(),
    leaf_value=DoubleType(),
)
MODEL_SCHEMA = record(
    model_path=StringType(),
    saved_at=TimestampType(),
    feature_std=ArrayType(DoubleType()),
    trees=ArrayType(record(weight=DoubleType(), nodes=ArrayType(_NODE_SCHEMA))),
    threshold=DoubleType(),
    features=ArrayType(StringType()),
)
