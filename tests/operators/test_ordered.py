"""Test the skew-aware operators, which split hot keys into slices, against plain Python on the same rows."""

import math
import random
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from starhouse.operators.joins import as_of_join, sum_over_intervals
from starhouse.operators.keys import assign_new_surrogate_keys, with_surrogate_keys
from starhouse.operators.quantiles import exact_quantiles
from starhouse.operators.timeline import Timeline
from tests.support.compare import to_sorted_rows

SCHEMA = "key bigint, time int, id bigint, value bigint"


@pytest.fixture(scope="module")
def points():
    """Return skewed rows with two hot keys (one of them null) and many low-frequency keys.

    Non-null values are sparse enough that some slices contain only nulls.
    """
    rng = random.Random(7)
    keys = [1] * 40 + [None] * 20 + list(range(2, 42))
    return [
        (
            rng.choice(keys),
            rng.randrange(60),
            row_id,
            rng.randrange(-9, 9) if rng.random() < 0.03 else None,
        )
        for row_id in range(2000)
    ]


def test_timeline_propagates_values_across_slices(spark, points):
    df = spark.createDataFrame(points, SCHEMA)
    timeline = Timeline(df, ["key"], ["time", "id"])
    result_df = timeline.previous(df, before=F.col("value"), neighbour=F.col("id"))
    result_df = timeline.sum_before(
        timeline.following(result_df, after=F.col("value")), total=F.col("value")
    )

    expected = []
    for key in {point[0] for point in points}:
        key_rows = sorted(point[1:] for point in points if point[0] == key)
        for position, (_, row_id, _) in enumerate(key_rows):
            preceding_values = [
                value for _, _, value in key_rows[:position] if value is not None
            ]
            following_values = [
                value for _, _, value in key_rows[position + 1 :] if value is not None
            ]
            previous_id = key_rows[position - 1][1] if position else None
            expected.append(
                (
                    row_id,
                    previous_id,
                    *(preceding_values[-1:] or [None]),
                    *(following_values[:1] or [None]),
                    sum(preceding_values),
                )
            )
    assert to_sorted_rows(
        result_df, "id", "neighbour", "before", "after", "total"
    ) == sorted(expected)


def test_unrepresentative_sample_does_not_change_result(spark, points):
    df = spark.createDataFrame(points, SCHEMA)
    results = [
        to_sorted_rows(
            Timeline(sample_df, ["key"], ["time", "id"]).previous(
                df, before=F.col("id")
            ),
            "id",
            "before",
        )
        for sample_df in (
            df,
            df.limit(0),
            df.withColumn("key", F.lit(2).cast("bigint")),
        )
    ]
    assert results[0] == results[1] == results[2]


@pytest.mark.parametrize("forward", [False, True])
def test_as_of_join_includes_exact_time_matches(spark, points, forward):
    left_rows = [point for point in points if point[0]]
    right_rows = [(key, time) for key in (1, 2, 3) for time in range(10, 50, 7)]
    result_df = as_of_join(
        spark.createDataFrame(left_rows, SCHEMA),
        spark.createDataFrame(right_rows, "key bigint, marked int"),
        ["key"],
        row_time="time",
        row_id="id",
        mark_time="marked",
        forward=forward,
    )

    def find_as_of_match(key, time):
        if forward:
            return min(
                (
                    right_time
                    for right_key, right_time in right_rows
                    if right_key == key and right_time >= time
                ),
                default=None,
            )
        return max(
            (
                right_time
                for right_key, right_time in right_rows
                if right_key == key and right_time <= time
            ),
            default=None,
        )

    assert to_sorted_rows(result_df, "id", "marked") == [
        (row_id, find_as_of_match(key, time)) for key, time, row_id, _ in left_rows
    ]


def test_sums_over_overlapping_intervals(spark, points):
    intervals = [
        (key, start, start + size)
        for key in (1, 2, 99)
        for start in range(-5, 65, 3)
        for size in (0, 1, 20)
    ]
    result_df = sum_over_intervals(
        spark.createDataFrame(intervals, "key bigint, opens int, closes int"),
        spark.createDataFrame(points, SCHEMA),
        ["key"],
        start="opens",
        end="closes",
        point_time="time",
        point_id="id",
        amounts={"points": F.lit(1), "total": F.col("value")},
        first="first_time",
    )
    expected = []
    for key, start, end in intervals:
        matched_points = [
            point for point in points if point[0] == key and start <= point[1] < end
        ]
        first_time = min((point[1] for point in matched_points), default=None)
        expected.append(
            (
                key,
                start,
                end,
                len(matched_points),
                sum(point[3] or 0 for point in matched_points),
                first_time,
            )
        )
    assert to_sorted_rows(result_df) == expected


def test_exact_quantiles(spark, points):
    rows = [point for point in points if point[0]]
    quantiles = {"low": Fraction(1, 10), "middle": Fraction(1, 2), "top": Fraction(1)}
    expected = []
    for key in sorted({row[0] for row in rows}):
        times = sorted(row[1] for row in rows if row[0] == key)
        expected.append(
            (
                key,
                len(times),
                *[
                    times[math.ceil(quantile * len(times)) - 1]
                    for quantile in quantiles.values()
                ],
            )
        )
    assert (
        to_sorted_rows(
            exact_quantiles(
                spark.createDataFrame(rows, SCHEMA), ["key"], "time", quantiles
            )
        )
        == expected
    )


@pytest.mark.parametrize("size", [0, 1, 2, 5000])
def test_surrogate_keys_are_consecutive_and_independent_of_partitioning(spark, size):
    df = spark.range(size).selectExpr("id * id - 100 AS member")
    expected = [(n * n - 100, n + 10) for n in range(size)]
    for partitioned_df in (df.coalesce(1), df.repartition(7)):
        assert (
            to_sorted_rows(
                with_surrogate_keys(partitioned_df, "sk", ["member"], start=10)
            )
            == expected
        )


def test_new_surrogate_keys_start_at_one_when_only_unknown_member_exists(spark):
    dimension_df = spark.createDataFrame([("unknown", -1)], "name string, sk bigint")
    incoming_df = spark.createDataFrame([("b",), ("unknown",), ("a",)], "name string")
    assert to_sorted_rows(
        assign_new_surrogate_keys(dimension_df, incoming_df, "name", "sk")
    ) == [("a", 1), ("b", 2)]
