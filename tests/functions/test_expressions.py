from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starhouse.functions import dates, measures, text


def evaluate(spark, schema, rows, column):
    return [
        row[0] for row in spark.createDataFrame(rows, schema).select(column).collect()
    ]


def evaluate_on_texts(spark, texts, column):
    return evaluate(spark, "text string", [(value,) for value in texts], column)


def test_word_count_counts_non_trailing_spaces(spark):
    expected = {
        "a b": 2,
        "a  b": 3,
        " a": 2,
        "a b  ": 2,
        "": 1,
        "  ": 1,
        "a\nb": 1,
        "å\u00a0ö é": 2,
        None: None,
    }
    assert evaluate_on_texts(spark, expected, text.word_count("text")) == list(
        expected.values()
    )


def test_normalize_text_key_ignores_only_case_and_trailing_spaces(spark):
    expected = {"ÖRN  ": "örn", " Orn": " orn", "a\t": "a\t", "a\u00a0": "a\u00a0"}
    assert evaluate_on_texts(spark, expected, text.normalize_text_key("text")) == list(
        expected.values()
    )


def test_text_length_counts_characters(spark):
    assert evaluate_on_texts(
        spark, ["åä ", " \U0001f600", ""], text.text_length("text")
    ) == [2, 2, 0]


def test_map_values_falls_back_to_default(spark):
    level = text.map_values("text", {"Publish": 8}, default=1)
    assert evaluate_on_texts(
        spark, ["PUBLISH ", " Publish", "Archive", None], level
    ) == [8, 1, 1, 1]


def test_label_sort_key_orders_accented_letters_with_base_letters(spark):
    labels_df = spark.createDataFrame(
        [(label,) for label in ["zon", "Örn", "Oslo", "ale", "Bok"]], "label string"
    )
    sorted_rows = labels_df.orderBy(text.label_sort_key("label")).collect()
    assert [row.label for row in sorted_rows] == ["ale", "Bok", "Örn", "Oslo", "zon"]


@pytest.mark.parametrize(
    ("start", "end", "seconds"),
    [
        ("2024-01-01 00:00:00.900", "2024-01-01 00:00:01.100", 1),
        ("2024-01-01 00:00:01.100", "2024-01-01 00:00:00.900", -1),
        ("2024-01-01 00:00:00.100", "2024-01-01 00:00:00.900", 0),
        ("1969-12-31 23:59:59.500", "1970-01-01 00:00:00.500", 1),
        ("2024-03-31 01:00:00", "2024-03-31 03:30:00", 9000),
        ("2024-10-27 01:00:00", "2024-10-27 03:30:00", 9000),
    ],
)
def test_elapsed_seconds_counts_wall_clock_second_boundaries(
    spark, start, end, seconds
):
    timestamps = [
        dates.timestamp_ntz_lit(datetime.fromisoformat(value)) for value in (start, end)
    ]
    assert (
        spark.range(1).select(dates.elapsed_seconds(*timestamps)).first()[0] == seconds
    )


def test_date_keys_handle_timestamp_in_dst_gap(spark):
    timestamp = dates.timestamp_ntz_lit(datetime(2024, 3, 31, 2, 30))
    row = (
        spark.range(1)
        .select(
            dates.date_key(timestamp),
            dates.week_key(timestamp),
            dates.hour_start(timestamp),
        )
        .first()
    )
    assert tuple(row) == (20240331, 202413, datetime(2024, 3, 31, 2))


def test_date_and_month_key_conversions(spark):
    next_month = dates.month_index_to_key(dates.month_key_to_index(F.lit(202412)) + 1)
    row = (
        spark.range(1)
        .select(dates.date_key_to_date(F.lit(20240229)), next_month)
        .first()
    )
    assert tuple(row) == (date(2024, 2, 29), 202501)


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([1, 2], 1),
        ([-1, -2], -1),
        ([None], None),
        ([4, None], 4),
        ([2**60 + 1, 2**60 + 1], 2**60 + 1),
    ],
)
def test_integer_avg_is_exact_and_truncates_toward_zero(spark, values, mean):
    assert evaluate(
        spark,
        "value bigint",
        [(value,) for value in values],
        measures.integer_avg("value"),
    ) == [mean]


def test_escalation_flag_requires_strictly_lower_clearance(spark):
    levels = [(1, 2), (2, 2), (3, 2), (None, 2)]
    flags = evaluate(
        spark,
        "actor int, required int",
        levels,
        measures.escalation_flag("actor", "required"),
    )
    assert flags == [True, False, False, False]
