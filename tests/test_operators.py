"""Tests comparing DataFrame operators with plain Python references on groups that span many slices."""

import math
import random
import time
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    parse_utc,
    make_payment,
    get_query_plan,
    collect_records,
)
from tillguard.operators import cleaning, joins, ordered, quantiles
from tillguard.operators.frames import from_records, from_values
from tillguard.schemas import TRANSACTION_SCHEMA

SERIES_SCHEMA = "group string, time long, amount long"


@pytest.fixture(scope="module")
def series() -> list[dict]:
    """Build skewed data with a hot group, a single-row group, and long runs of positive amounts."""
    rng = random.Random(1)
    sizes = {"hot": 900, "one": 1, "small": 40, "unbroken": 300}
    return [
        {
            "group": group,
            "time": timestamp,
            "amount": 1 if group == "unbroken" or rng.random() < 0.99 else -3,
        }
        for group, size in sizes.items()
        for timestamp in rng.sample(range(10_000), size)
    ]


def group_and_sort_by_time(series: list[dict]) -> dict[str, list[dict]]:
    rows = sorted(series, key=lambda row: (row["group"], row["time"]))
    return {
        group: list(group_rows)
        for group, group_rows in groupby(rows, lambda row: row["group"])
    }


def test_skewed_group_is_distributed_across_slices(spark, series):
    sliced_df = ordered.with_slice_id(
        from_records(spark, series, SERIES_SCHEMA), ["group"], ["time"]
    )
    assert (
        max(Counter(row[ordered.SLICE_COLUMN] for row in sliced_df.collect()).values())
        < len(series) / 4
    )


@pytest.mark.parametrize(
    "value",
    [
        "element_at(array(double('nan'), double('inf'), -double('inf'), 0D, -0D, null, id * 1e300), int(id % 7) + 1)",
        "timestamp_micros(if(id % 5 = 0, (id - 300) * 1000000000000000, id))",
        "concat(repeat('é\"', int(id % 3)), char(id % 128))",
        "cast(id / 7 AS decimal(38, 9))",
    ],
    ids=["doubles", "times", "strings", "decimals"],
)
def test_slice_ids_are_monotonic_across_data_types(spark, value):
    sliced_df = ordered.with_slice_id(
        spark.range(600).selectExpr(f"{value} AS value"), [], ["value"]
    )
    by_value_df = (
        sliced_df.groupBy("value")
        .agg(F.collect_set(ordered.SLICE_COLUMN))
        .orderBy("value")
    )
    slice_ids = [ids for (ids,) in by_value_df.drop("value").collect()]
    assert (
        all(len(ids) == 1 for ids in slice_ids)
        and slice_ids == sorted(slice_ids)
        and slice_ids[0] != slice_ids[-1]
    )


def test_running_sums_include_ties(spark, series):
    tied_rows = [row | {"time": row["time"] // 50} for row in series]
    expected = [
        row
        | {
            "so_far": sum(
                other["amount"] for other in rows if other["time"] <= row["time"]
            )
        }
        | {"total": sum(other["amount"] for other in rows)}
        for rows in group_and_sort_by_time(tied_rows).values()
        for row in rows
    ]
    df = from_records(spark, tied_rows, SERIES_SCHEMA)
    result_df = ordered.with_running_sums(
        df, ["group"], ["time"], {"so_far": "amount"}, {"total": "amount"}
    )
    assert_same_rows(collect_records(result_df), expected)


def test_preceding_max_crosses_slices(spark, series):
    expected = [
        row | {"previous": rows[index - 1]["time"] if index else None}
        for rows in group_and_sort_by_time(series).values()
        for index, row in enumerate(rows)
    ]
    df = from_records(spark, series, SERIES_SCHEMA)
    result_df = ordered.with_preceding_max(
        df, ["group"], ["time"], F.col("time"), "previous"
    )
    assert_same_rows(collect_records(result_df), expected)


def test_streaks_cross_slices(spark, series):
    expected = []
    for group, rows in group_and_sort_by_time(series).items():
        streaks = [
            len(list(run))
            for is_positive, run in groupby(row["amount"] > 0 for row in rows)
            if is_positive
        ]
        expected.append(
            {
                "group": group,
                "n_rows": len(rows),
                "n_hits": sum(streaks),
                "longest_streak": max(streaks),
            }
        )
    result_df = ordered.longest_streaks(
        from_records(spark, series, SERIES_SCHEMA),
        ["group"],
        ["time"],
        F.col("amount") > 0,
    )
    assert_same_rows(collect_records(result_df), expected)


@pytest.mark.parametrize("most_collected", [quantiles.MAX_COLLECTED_ROWS, 1])
@pytest.mark.parametrize("size", [1, 2, 7, 60_001])
def test_quantiles_are_exact(spark, size, most_collected):
    rng = random.Random(size)
    values = [5.0 if rng.random() < 1 / 3 else rng.gauss(0, 10) for _ in range(size)]
    probabilities = [
        Fraction(1, 10),
        Fraction(1, 4),
        Fraction(1, 2),
        Fraction(3, 4),
        Fraction(1),
    ]
    actual = quantiles.exact_quantiles(
        from_values(spark, "x double", values), "x", probabilities, most_collected
    )
    assert actual == [
        sorted(values)[math.ceil(probability * size) - 1]
        for probability in probabilities
    ]


def test_boundary_value_falls_in_lower_bin(spark):
    edges = [-1.0, 0.0, 2.5]
    values = [-9.0, -1.0, -0.0, 0.0, 5e-324, 2.5, 2.6]
    binned_df = quantiles.with_bin(
        from_values(spark, "x double", values), F.col("x"), edges, "bin"
    )
    result_df = quantiles.with_bin_from_array(
        binned_df.withColumn("cuts", F.lit(edges)), "x", "cuts", len(edges), "below"
    )
    assert result_df.select("bin", "below").collect() == [
        (sum(edge < value for edge in edges),) * 2 for value in values
    ]


@pytest.mark.parametrize(("most_rows", "hinted"), [(3, True), (2, False)])
def test_broadcasts_only_within_row_limit(spark, most_rows, hinted):
    input_df = spark.range(100)
    keys_df = from_values(spark, "id long", [3, 3, 250])
    filtered_df = joins.filter_by_keys(input_df, keys_df, most_rows)
    joined_df = input_df.join(joins.broadcast_if_small(keys_df, most_rows), "id")
    assert (filtered_df.collect(), joined_df.count()) == ([(3,)], 2)
    assert [
        ("strategy=broadcast" in get_query_plan(df, "optimizedPlan"))
        for df in (filtered_df, joined_df)
    ] == [hinted] * 2


def test_prefilter_keeps_all_matches_without_shuffle(spark):
    input_df = spark.range(100)
    keys_df = from_values(spark, "id long", [6, None, 3])
    for max_rows, expected_ids in [(3, [3, 6]), (2, [3, 4, 5, 6])]:
        filtered_df = joins.prefilter_by_keys(input_df, keys_df, max_rows)
        assert [
            row.id for row in filtered_df.collect()
        ] == expected_ids and "hashpartitioning" not in get_query_plan(filtered_df)
    assert joins.prefilter_by_keys(input_df, keys_df.limit(0)).isEmpty()


def test_prefilter_uses_second_column_to_prune_hot_key(spark):
    df = spark.range(100).withColumn("key", F.lit(7))
    assert joins.prefilter_by_keys(
        df, df.filter("id IN (3, 90)").select("key", "id")
    ).collect() == [(3, 7), (90, 7)]


def test_timestamp_keys_match_during_ambiguous_dst_hour(spark):
    timestamps_df = from_values(
        spark,
        "landed timestamp",
        [parse_utc("2024-10-27 00:30"), parse_utc("2024-10-27 01:30")],
    )
    try:
        with pytest.MonkeyPatch.context() as patch:
            patch.setenv("TZ", "CET-1CEST,M3.5.0,M10.5.0/3")
            time.tzset()
            assert joins.filter_by_keys(timestamps_df, timestamps_df).count() == 2
    finally:
        time.tzset()


@pytest.mark.parametrize(
    "text",
    ["0001-01-01T00:00:00+05:00", "1500-06-01T12:00:00Z", "9999-12-31T23:59:59-05:00"],
)
def test_timestamp_keys_match_for_extreme_dates(spark, text):
    timestamps_df = from_values(spark, "text string", [text]).select(
        F.col("text").cast("timestamp")
    )
    assert (
        joins.filter_by_keys(timestamps_df, timestamps_df).count() == 1
        and joins.filter_by_keys(timestamps_df, timestamps_df.limit(0)).isEmpty()
    )


def test_salted_join_matches_regular_join(spark, series):
    df = from_records(spark, series, SERIES_SCHEMA)
    lookup_df = from_values(spark, "group string", ["hot", "one", "absent"]).withColumn(
        "label", F.upper("group")
    )
    for how in ("inner", "left"):
        salted_df = joins.salted_join(df, lookup_df, ["group"], ["time"], how)
        assert_same_rows(
            collect_records(salted_df),
            collect_records(df.join(lookup_df, "group", how)),
        )


def test_pair_summaries_returns_each_pair_once(spark):
    names = ["B", "a", "b", "é", "z"]
    pairs_df = joins.pair_summaries(
        from_values(spark, "name string", names), "name"
    ).select("a.name", "b.name")
    assert sorted(pairs_df.collect()) == list(combinations(sorted(names), 2))


def test_duplicates_of_one_row_are_distributed_across_tasks(spark):
    df = from_records(
        spark,
        [make_payment()] * 101 + [make_payment(2, customer_id=-9999)] * 2,
        TRANSACTION_SCHEMA,
    )
    removed_df = cleaning.removed_rows(
        cleaning.count_duplicates(df), None, copies_per_task=7
    )
    actual = removed_df.select(
        "transaction_id", "rule", F.spark_partition_id()
    ).collect()
    assert Counter(row[:2] for row in actual) == {
        (1, "repeat"): 100,
        (2, "repeat"): 1,
        (2, "unknown_customer"): 1,
    }
    assert max(Counter(row[2] for row in actual).values()) < 50
