"""JSON encoding and decoding for transactions, results and scoring requests. Supports batch and streaming."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, LongType, StructType, TimestampType

from tillguard.functions import json_values
from tillguard.functions.validity import MODEL_INPUT_COLUMNS, is_complete
from tillguard.operators.frames import with_columns_once
from tillguard.schemas import (
    REQUEST_BODY_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTION_SCHEMA,
    record,
)

MALFORMED = "malformed"

# Spark's default timestamp format only has millisecond precision.
_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "ignoreNullFields": "true",
}

# Consumers of the result topic expect the probabilities in the JSON format of a dense MLlib vector.
_DENSE_VECTOR = 1
_RESULT_TEMPLATE = (
    '{"transaction_id":%,"probability":{"type":1,"values":[#,#]},"prediction":#}'
)
_RESULT_SCHEMA = record(
    transaction_id=LongType(),
    good_probability=DoubleType(),
    fraud_probability=DoubleType(),
    prediction=DoubleType(),
)


def json_payload(*columns: Column | str) -> Column:
    """Serialise columns as a single-line JSON object, omitting nulls and using microsecond UTC timestamps."""
    return F.to_json(F.struct(*columns), _JSON_OPTIONS).alias("payload")


def transaction_payload() -> Column:
    """Serialise the nine transaction columns as a message for the input topic."""
    return json_payload(*TRANSACTION_COLUMNS)


def result_payload() -> Column:
    """Serialise a scored row's id, class probabilities (good, fraud) and prediction."""
    fraud_prob = F.col("fraud_probability")
    probability = F.struct(
        F.lit(_DENSE_VECTOR).alias("type"),
        F.array(1 - fraud_prob, fraud_prob).alias("values"),
    )
    return json_payload(
        "transaction_id", probability.alias("probability"), "prediction"
    )


def decode_transactions(messages: DataFrame) -> DataFrame:
    """Decode ``payload`` into the nine transaction columns and add ``reject_reason``.

    An invalid field becomes null without affecting the others. The reason is null for scorable rows;
    otherwise it is 'malformed' or the name of the first missing model input.
    """
    decoded = _with_fields(
        messages,
        _extract_field_tokens("payload", TRANSACTION_SCHEMA),
        TRANSACTION_SCHEMA,
    )
    return decoded.withColumn(
        "reject_reason", _reject_reason(MODEL_INPUT_COLUMNS)
    ).drop("_tokens")


def message_status() -> Column:
    """Classify a decoded message as 'malformed', 'unscorable', 'partial' or 'complete'."""
    reason = F.col("reject_reason")
    return (
        F.when(reason == MALFORMED, MALFORMED)
        .when(reason.isNotNull(), "unscorable")
        .when(is_complete(), "complete")
        .otherwise("partial")
    )


def scorable_transactions(messages: DataFrame) -> DataFrame:
    """Decode messages and keep those the model can score."""
    return decode_transactions(messages).filter(F.isnull("reject_reason"))


def decode_valid_results(messages: DataFrame) -> DataFrame:
    """Decode result messages into columns, keeping those with an id, exactly two probabilities and a prediction."""

    def flatten(
        transaction_id: Column, probability: Column, prediction: Column
    ) -> Column:
        values = json_values.extract_nested_array(probability, "values")
        return F.concat(F.array(transaction_id), values, F.array(prediction))

    tokens = F.coalesce(
        json_values.extract_layout_tokens(F.col("payload"), _RESULT_TEMPLATE),
        json_values.extract_object_tokens(
            F.col("payload"), ["transaction_id", "probability", "prediction"], flatten
        ),
    )
    decoded = _with_fields(messages, tokens, _RESULT_SCHEMA)
    return (
        decoded.filter(F.size("_tokens") == len(_RESULT_SCHEMA))
        .dropna(subset=_RESULT_SCHEMA.names)
        .drop("_tokens")
    )


def validate_requests(requests: DataFrame) -> DataFrame:
    """Parse the seven required fields from ``body`` and add ``reject_reason``.

    Callers may send numbers as strings and integers as ``7.0``. The reason is null for valid requests;
    otherwise it is 'malformed' or the name of the first missing or invalid field.
    """
    return (
        _parse_requests(requests)
        .withColumn("reject_reason", _reject_reason(REQUEST_BODY_SCHEMA.names))
        .drop("_tokens")
    )


def request_errors(requests: DataFrame) -> DataFrame:
    """Return one row per request and failed field, with ``problem`` set to 'missing', 'null' or 'invalid'.

    A body that is not a JSON object produces a single row with field 'body' and problem 'malformed'.
    """
    failed_fields = F.array(
        *(F.when(F.isnull(name), name) for name in REQUEST_BODY_SCHEMA.names)
    )
    error_fields = F.when(F.isnull("_tokens"), F.array(F.lit("body"))).otherwise(
        failed_fields
    )
    error_type = (
        F.when(F.isnull("_tokens"), MALFORMED)
        .when(F.get("_tokens", "position").isNotNull(), "invalid")
        .when(F.array_contains(F.json_object_keys("body"), F.col("field")), "null")
        .otherwise("missing")
    )
    return (
        _parse_requests(requests)
        .select("*", F.posexplode(error_fields).alias("position", "field"))
        .filter(F.isnotnull("field"))
        .select("request_id", "field", error_type.alias("problem"))
    )


def _parse_requests(requests: DataFrame) -> DataFrame:
    return _with_fields(
        requests,
        _extract_field_tokens("body", REQUEST_BODY_SCHEMA),
        REQUEST_BODY_SCHEMA,
        lenient=True,
    )


def _extract_field_tokens(json_col: str, schema: StructType) -> Column:
    """Extract one token per field, trying the common layout first: all fields, in order, without whitespace."""
    placeholders = {
        TimestampType(): json_values.TIME_SLOT,
        DoubleType(): json_values.NUMBER_SLOT,
    }
    layout = (
        "{"
        + ",".join(
            f'"{f.name}":{placeholders.get(f.dataType, json_values.INTEGER_SLOT)}'
            for f in schema
        )
        + "}"
    )
    text = F.col(json_col)
    return F.coalesce(
        json_values.extract_layout_tokens(text, layout),
        json_values.extract_object_tokens(text, schema.names),
    )


def _with_fields(
    df: DataFrame, tokens: Column, schema: StructType, lenient: bool = False
) -> DataFrame:
    """Add ``_tokens`` (null for malformed input) and parse each schema field from the token at its position."""
    # One column per token keeps the generated method below the JVM's size limit for JIT compilation.
    token_cols = {
        f"_read_{name}": F.get("_read", position)
        for position, name in enumerate(schema.names)
    }
    parsed_cols = {
        field.name: _parse_token(F.col(token_col), field.dataType, lenient)
        for field, token_col in zip(schema, token_cols)
    }
    tokenised = df.withColumn("_read", tokens).withColumns(token_cols)
    return with_columns_once(
        tokenised, {**parsed_cols, "_tokens": F.col("_read")}
    ).drop("_read", *token_cols)


def _parse_token(token: Column, data_type: DataType, lenient: bool) -> Column:
    if data_type == TimestampType():
        return json_values.as_timestamp(token)
    if data_type == DoubleType():
        return (
            json_values.as_lenient_number(token)
            if lenient
            else json_values.as_number(token)
        )
    return (
        json_values.as_lenient_integer(token, data_type)
        if lenient
        else json_values.as_integer(token, data_type)
    )


def _reject_reason(required_cols: Iterable[str]) -> Column:
    return F.coalesce(
        F.when(F.isnull("_tokens"), MALFORMED),
        *(F.when(F.isnull(name), name) for name in required_cols),
    )
