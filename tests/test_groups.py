"""Running aggregates, top-N, duplicate numbering and joins on skewed keys."""

import random
from collections import Counter
from unittest import mock

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, spark_partition_id

from assaynet.operators import groups, running
from assaynet.operators.running import GroupOrder
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    keys = ["hot", "hot", "hot", None, "a", "b"]
    return [
        (rng.choice(keys), n - 200, rng.choice([None, *range(-9, 9)]))
        for n in range(600)
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return spark.createDataFrame(rows, "key string, position bigint, value bigint")


@pytest.mark.parametrize("block_rows", [25, 100_000])
@pytest.mark.parametrize("plan", [GroupOrder.by_quantiles, GroupOrder.by_span])
def test_running_aggregates_match_brute_force(frame, rows, plan, block_rows):
    order = plan(frame, ["key"], "position", block_rows)
    assert (order.cut is None) == (block_rows > len(rows))
    result_df = order.accumulate(
        frame,
        total=running.running_sum("value"),
        peak=running.running_max("value"),
        earlier_low=running.preceding_min("value"),
        whole=running.group_sum("value"),
    )

    def agg(agg_func, key, end):
        values = [
            v
            for k, position, v in rows
            if k == key and position < end and v is not None
        ]
        return agg_func(values) if values else None

    expected = [
        (
            k,
            p,
            v,
            agg(sum, k, p + 1),
            agg(max, k, p + 1),
            agg(min, k, p),
            agg(sum, k, 10**9),
        )
        for k, p, v in rows
    ]
    assert_same_rows(to_tuples(result_df), expected)


@pytest.mark.parametrize(
    ("most", "parts"),
    [
        (1, [({"a", "b", None}, False), ({"hot"}, True)]),
        (0, [({"a", "b", None, "hot"}, True)]),
    ],
)
def test_splits_only_large_groups_unless_their_count_exceeds_limit(
    frame, monkeypatch, most, parts
):
    monkeypatch.setattr(running, "_MAX_LARGE_GROUPS", most)
    actual = GroupOrder.by_span(frame, ["key"], "position", 200).separate(frame)
    assert [
        ({row[0] for row in to_tuples(df)}, bool(order.cut)) for df, order in actual
    ] == parts


def test_hot_key_with_clustered_values_is_split_evenly(spark):
    skewed_df = spark.range(20_000).selectExpr(
        "0 AS key", "1 - pow(id / 2e4, 4) / 1e3 AS score"
    )
    blocks_df = GroupOrder.by_quantiles(skewed_df, ["key"], "score", 1000).cut(
        skewed_df
    )
    assert blocks_df.groupBy("_block").count().agg(F.max("count")).first()[0] < 2000


@pytest.mark.parametrize("by", [[], ["key"]])
@pytest.mark.parametrize("limit", [0, 3, 1200])
def test_top_n_per_group_matches_brute_force(spark, by, limit):
    rows = [("hot" if n % 3 else None, n) for n in range(3000)]
    df = spark.createDataFrame(rows, "key string, n int").repartition(2)
    counts, expected = Counter(), []
    for key, n in reversed(rows):
        group = key if by else ""
        counts[group] += 1
        if counts[group] <= limit:
            expected.append((key, n, counts[group]))
    assert_same_rows(
        to_tuples(groups.top_n_per_group(df, by, [desc("n")], limit)), expected
    )


def test_latest_per_key_treats_null_time_as_oldest(spark):
    rows = [(1, None, 9), (1, 5, 1), (1, 5, 2), (2, None, 3)]
    df = spark.createDataFrame(rows, "key int, time int, id int")
    latest_df = groups.latest_per_key(df, ["key"], ["time", "id"])
    assert_same_rows(to_tuples(latest_df), [(1, 5, 2), (2, None, 3)])


def test_numbers_duplicates_and_spreads_hot_key_across_tasks(spark):
    counts = {"hot": 1005, None: 50, "rare": 1}
    df = spark.createDataFrame(
        [(key,) for key in Counter(counts).elements()], "key string"
    )
    numbered_df = groups.number_copies(df, copies_per_task=50)
    result = to_tuples(numbered_df.withColumn("task", spark_partition_id()))
    expected = [(key, index) for key, count in counts.items() for index in range(count)]
    assert_same_rows([row[:2] for row in result], expected)
    assert max(Counter(task for _, _, task in result).values()) < 400


def test_row_keys_distinguish_duplicates_and_null_positions(spark):
    rows = [(1, None, [0.0, None]), (1, None, [None, 0.0]), (None, 1, [None, 0.0])] * 2
    keyed_df = groups.with_row_key(
        spark.createDataFrame(rows, "a int, b int, c array<double>")
    )
    assert keyed_df.select("row_key").distinct().count() == len(rows)


@pytest.mark.parametrize("limit", ["COPIES_PER_TASK", "BROADCAST_ROWS"])
def test_duplicates_over_limit_are_redistributed_without_changing_row_keys(
    spark, monkeypatch, limit
):
    df = spark.createDataFrame(
        [("hot",)] * 9 + [(None,)] * 2 + [("rare",)], "key string"
    )
    expected = to_tuples(groups.with_row_key(df))
    monkeypatch.setattr(groups, limit, 1)
    with mock.patch.object(groups, "number_copies", wraps=groups.number_copies) as spy:
        assert_same_rows(to_tuples(groups.with_row_key(df)), expected)
    assert not spy.call_args.kwargs["all_rare"]


def test_salted_left_join_matches_plain_left_join(spark, frame):
    lookup_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("unused", 3)], "key string, extra int"
    )
    assert_same_rows(
        to_tuples(groups.salted_left_join(frame, lookup_df, "key", "position")),
        to_tuples(frame.join(lookup_df, "key", "left")),
    )
