"""Tests for schema enforcement, stored tables, topics, the model store and the run log."""

import math
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_payment,
    collect_records,
    write_parquet,
)
from tillguard import scratch
from tillguard.model.trees import DEFAULT_BOOSTING_PARAMS, FraudModel, Node, Tree
from tillguard.operators.frames import from_records, from_values
from tillguard.operators.joins import prefilter_by_keys
from tillguard.operators.versions import sum_per_key
from tillguard.schemas import MESSAGE_SCHEMA, MODEL_SCHEMA, TRANSACTION_SCHEMA
from tillguard.session import object_store_settings, scheduler_pool, run_concurrently
from tillguard.sources import known, stored
from tillguard.sources.registry import ModelNotFoundError, ModelStore, Run, RunLog
from tillguard.sources.stored import PartialAggregateTable, StoredTable
from tillguard.sources.tables import SchemaError, conform_to_schema, read_table
from tillguard.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_records,
    open_topic,
)

STUMP = FraudModel(
    (2.0, 1.0, 1.0, 0.5, 0.0, 0.5),
    (Tree(1.0, (Node(0, 0.1, 1, 2), Node(leaf_value=-1.0), Node(leaf_value=0.3))),),
)


def make_numbers_df(spark, *values):
    return from_values(spark, "n long", values).coalesce(1)


def read_table_numbers(table, **read_kwargs) -> list[int]:
    return sorted(row.n for row in table.read(**read_kwargs).collect())


class TestDeclaredSchema:
    def test_casts_types_and_drops_extra_columns(self, spark):
        raw_df = from_records(spark, [make_payment()], TRANSACTION_SCHEMA).withColumns(
            {
                "transaction_id": F.col("transaction_id").cast("int"),
                "tx_datetime": F.lit("2024-01-02 03:00:00").cast("timestamp_ntz"),
                "tx_amount": F.lit("50"),
                "tx_fraud": F.lit(0.0),
                "note": F.lit("extra"),
            }
        )
        conformed_df = conform_to_schema(raw_df, TRANSACTION_SCHEMA)
        assert conformed_df.schema.simpleString() == TRANSACTION_SCHEMA.simpleString()
        assert collect_records(conformed_df) == [make_payment()]

    def test_missing_column_fails_fast(self, spark):
        with pytest.raises(SchemaError, match="tx_fraud"):
            conform_to_schema(
                from_records(spark, [], TRANSACTION_SCHEMA).drop("tx_fraud"),
                TRANSACTION_SCHEMA,
            )

    @pytest.mark.parametrize(
        ("name", "value"),
        [
            ("tx_time_days", 2**31),
            ("terminal_id", 1.5),
            ("tx_amount", "much"),
            ("tx_datetime", "soon"),
        ],
    )
    def test_invalid_or_lossy_cast_raises(self, spark, name, value):
        raw_df = from_records(spark, [make_payment()], TRANSACTION_SCHEMA).withColumn(
            name, F.lit(value)
        )
        with pytest.raises(PySparkException, match=f"{name} does not fit"):
            conform_to_schema(raw_df, TRANSACTION_SCHEMA).collect()


def read_parquet_numbers(table) -> list[int]:
    return sorted(row.n for row in table.spark.read.parquet(table.location).collect())


class TestStoredTable:
    def test_all_readers_see_only_latest_overwrite(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path))
        for values in ([1, 2], [3], [], [4]):
            table.replace(make_numbers_df(spark, *values))
            assert read_table_numbers(table) == read_parquet_numbers(table) == values
            assert len(list(tmp_path.rglob("*.parquet"))) == 1
        assert collect_records(read_table(spark, str(tmp_path), table.schema)) == [
            {"n": 4}
        ]

    def test_failed_write_leaves_table_unchanged(self, spark, tmp_path):
        table = StoredTable(spark, str(tmp_path), "n long")
        failing_df = spark.range(8).selectExpr(
            "if(id < 7, id, raise_error('lost')) AS n"
        )
        with pytest.raises(Exception, match="lost"):
            table.replace(failing_df)
        assert not table.exists() and read_table_numbers(table) == []
        table.replace(make_numbers_df(spark, 1))
        with pytest.raises(Exception, match="lost"):
            table.replace(failing_df)
        assert read_table_numbers(table) == read_parquet_numbers(table) == [1]

    def test_batch_appends_are_idempotent_and_preserve_existing_files(
        self, spark, tmp_path
    ):
        table, compacted = (
            StoredTable(spark, str(tmp_path / name), "n long")
            for name in ("table", "copy")
        )
        for batch_id in range(18):
            files_before = set(table.read().inputFiles())
            table.append(make_numbers_df(spark, batch_id), batch_id)
            assert len(files_before ^ set(table.read().inputFiles())) == 1
        table.append(make_numbers_df(spark, 17), 17)
        assert (
            read_table_numbers(table) == read_parquet_numbers(table) == list(range(18))
        )
        assert read_table_numbers(table, as_of=7) == list(range(8))

        stored.compact(spark, table.location, compacted.location)
        compacted.append(make_numbers_df(spark, 18), 18)
        assert read_table_numbers(compacted) == list(range(19)) and list(
            filter(compacted.has, range(19))
        ) == [17, 18]

    def test_upsert_merges_by_key_and_lookup_prunes_buckets(self, spark, tmp_path):
        table = PartialAggregateTable(
            spark,
            str(tmp_path),
            "key long, n long",
            ["key"],
            sum_per_key,
            F.expr("key div 2"),
        )
        for batch_id, keys in enumerate([[1, 1, 2, 3], [1, 4], [1, 4, 4]]):
            table.upsert(
                from_records(
                    spark, [{"key": key, "n": 1} for key in keys], table.schema
                ),
                batch_id,
            )
        assert dict(table.read().collect()) == {1: 4, 2: 1, 3: 1, 4: 3}
        keys_df = from_values(spark, "key long", [1, 4, 9])
        assert [
            dict(table.lookup(keys_df, as_of).collect()) for as_of in (-1, 0, 1)
        ] == [{}, {1: 2}, {1: 3, 4: 1}]
        assert {
            Path(uri).parents[1].name for uri in table.lookup(keys_df, 2).inputFiles()
        } == {"bucket=0", "bucket=2"}


def test_replay_burst_scans_small_fraction_of_history(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "ROWS_PER_BUCKET", 100_000)
    df = spark.range(1_000_000).withColumns(
        {name: F.lit(value) for name, value in make_payment().items()}
    )
    df = df.withColumn("transaction_id", F.col("id")).drop("id")
    history = known.HistoryIndex(spark, str(tmp_path))
    # Scale the Parquet page size down to match the small test history.
    spark.conf.set("parquet.page.row.count.limit", "100")
    try:
        history.take_from(df)
    finally:
        spark.conf.unset("parquet.page.row.count.limit")

    replayed_df = from_records(
        spark,
        [make_payment(tx_id) for tx_id in range(7, 1_000_000, 2500)],
        TRANSACTION_SCHEMA,
    )
    matched_df = prefilter_by_keys(
        history.near(replayed_df), replayed_df.select("transaction_id", "tx_datetime")
    )
    assert len(matched_df.collect()) == 400
    scan = (
        matched_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert 400 <= scan.metrics().apply("numOutputRows").value() <= 100_000
    assert history.near(replayed_df.limit(1)).count() < 110_000
    assert not history.near(
        replayed_df.withColumn("tx_datetime", F.lit(parse_utc("2024-07-01 00:00")))
    ).inputFiles()


class TestSharedFolder:
    def test_staging_uses_checkpoint_dir_and_cleans_up_on_exit(self, spark):
        with scratch.staged(make_numbers_df(spark, 1)) as staged_df:
            (staged_file,) = (
                Path(uri.removeprefix("file://")) for uri in staged_df.inputFiles()
            )
            assert (
                staged_file.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
                and staged_file.exists()
            )
        assert not staged_file.parent.exists()

    def test_cluster_requires_explicit_checkpoint_dir(self):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


class TestTopics:
    def test_published_messages_have_unique_partition_offset_pairs(
        self, spark, tmp_path
    ):
        topic = FolderTopic(str(tmp_path))
        for _ in range(2):
            topic.publish(
                spark.range(0, 20, 1, 4).select(
                    F.col("id").cast("string").alias("payload")
                )
            )
        messages = collect_records(topic.read(spark))
        assert (
            len(
                {
                    (message["msg_partition"], message["msg_offset"])
                    for message in messages
                }
            )
            == 40
        )
        assert sorted(int(message["payload"]) for message in messages) == sorted(
            [*range(20)] * 2
        )

    def test_parses_topic_uris(self):
        assert open_topic("s3a://bucket/topic") == FolderTopic("s3a://bucket/topic")
        topic = open_topic(
            "kafka://a:9092,b:9092/payments?failOnDataLoss=false&kafka.security.protocol=SSL"
        )
        assert topic.sink_options() == {
            "kafka.bootstrap.servers": "a:9092,b:9092",
            "topic": "payments",
            "kafka.security.protocol": "SSL",
        }
        assert topic.source_options()["failOnDataLoss"] == "false"
        assert KafkaTopic("a:9092", "payments").source_options() == {
            "kafka.bootstrap.servers": "a:9092",
            "subscribe": "payments",
            "startingOffsets": "earliest",
            "failOnDataLoss": "true",
            "maxOffsetsPerTrigger": "100000000",
            "maxRecordsPerPartition": "500000",
        }
        with pytest.raises(ValueError, match="servers/topic"):
            open_topic("kafka://a:9092")

    def test_converts_kafka_records_to_message_schema(self, spark):
        schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
        record = {
            "value": b"{}",
            "partition": 2,
            "offset": 7,
            "timestamp": parse_utc("2024-06-24 10:00"),
        }
        messages_df = from_kafka_records(from_records(spark, [record], schema))
        assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
        assert list(collect_records(messages_df)[0].values()) == [
            2,
            7,
            parse_utc("2024-06-24 10:00"),
            b"{}",
        ]


class TestRegistry:
    def test_model_save_load_round_trip(self, spark, tmp_path):
        store = ModelStore(spark, str(tmp_path / "models"))
        with pytest.raises(ModelNotFoundError):
            store.load()
        first = store.save(STUMP, Run("a"))
        second = store.save(replace(STUMP, trees=(), threshold=math.inf), Run("a"))
        assert store.load(first.path) == first != second == store.load()
        assert [len(group) for group in store.in_groups(1)] == [1, 1]
        assert list(store.in_groups(5, skip=second.path)) == [[first]]
        with pytest.raises(ModelNotFoundError):
            store.load("models/purged")

    def test_supports_concurrent_saves(self, spark, tmp_path):
        store = ModelStore(spark, str(tmp_path))
        saved_paths = run_concurrently(
            spark,
            lambda run: store.save(STUMP, run).path,
            [Run("a") for _ in range(16)],
        )
        for models_df in (store.table(), spark.read.parquet(store.location)):
            assert sorted(row.model_path for row in models_df.collect()) == sorted(
                saved_paths
            )

    def test_rejects_model_with_mismatched_features(self, spark, tmp_path):
        record = replace(STUMP, path="models/other").to_record() | {
            "features": ["customer_id"]
        }
        with pytest.raises(ValueError, match="customer_id"):
            ModelStore(
                spark,
                write_parquet(tmp_path / "models.parquet", [record], MODEL_SCHEMA),
            ).load()

    def test_champion_is_best_run_with_loadable_model(self, spark, tmp_path):
        store = ModelStore(spark, str(tmp_path / "models"))
        log = RunLog(spark, str(tmp_path / "runs"))
        assert log.champion("daily", store) is None
        saved_model = store.save(STUMP, Run("daily"))
        for run, model, auc in [
            (Run("daily", "b"), saved_model, 0.8),
            (Run("daily", "a"), saved_model, 0.8),
            (Run("daily", "failed"), saved_model, math.nan),
            (Run("daily", "purged"), replace(saved_model, path="models/purged"), 0.9),
            (Run("Daily", "other"), saved_model, 0.9),
        ]:
            log.record(run, DEFAULT_BOOSTING_PARAMS, model, test_bootstrap_roc_auc=auc)
        assert log.champion("daily", store) == ("a", saved_model)
        assert_same_rows(
            collect_records(
                log.table().filter("run_id = 'a'").select(F.explode("params"))
            ),
            [
                {"key": k, "value": v}
                for k, v in {
                    "maxDepth": "5",
                    "maxIter": "20",
                    "subsamplingRate": "1.0",
                }.items()
            ],
        )
        with pytest.raises(ValueError, match="accuracy"):
            log.record(Run("daily"), DEFAULT_BOOSTING_PARAMS, saved_model, accuracy=1.0)


def test_object_store_settings_contain_no_credentials():
    assert not any(
        "key" in name for name in object_store_settings("https://store.example")
    )


def test_scheduler_pool_is_reset_on_exit(spark):
    with scheduler_pool(spark, "scoring"):
        assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") == "scoring"
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None
