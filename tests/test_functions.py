"""Column expressions, checked against hand-computed values or Python built-ins."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from modelyard.functions import entries, model_columns, names, numbers, text, times
from modelyard.sources.tables import literal_table
from tests.support import assert_same_rows

ENTRIES_TYPE = "ARRAY<STRUCT<key: STRING, value: INT>>"


@pytest.fixture
def check(spark):
    """Return a helper that checks a column function against (input, expected) pairs for a given input type."""

    def assert_cases(function, data_type, cases):
        input_df = literal_table(
            spark,
            enumerate(value for value, _ in cases),
            f"place INT, given {data_type}",
        )
        assert_same_rows(
            input_df.select("place", function(F.col("given"))),
            enumerate(expected for _, expected in cases),
        )

    return assert_cases


def test_millis_round_trip_in_dst_gap(check):
    dst_gap_time = datetime(2025, 3, 9, 2, 30, 0, 123_000)
    check(
        times.from_millis,
        "BIGINT",
        [(1_741_487_400_123, dst_gap_time), (0, datetime(1970, 1, 1)), (None, None)],
    )
    check(
        times.from_known_millis,
        "BIGINT",
        [(1_741_487_400_123, dst_gap_time), (0, None), (1_741_487_400 * 10**9, None)],
    )
    just_before_epoch = datetime(1969, 12, 31, 23, 59, 59, 999_999)
    check(
        times.to_millis,
        "TIMESTAMP_NTZ",
        [
            (dst_gap_time.replace(microsecond=123_999), 1_741_487_400_123),
            (just_before_epoch, -1),
        ],
    )


def test_display_time_truncates_fractional_seconds(check):
    cases = [
        (1_741_487_400_999, "2025-03-09 02:30:00"),
        (0, "1970-01-01 00:00:00"),
        (-1, "1969-12-31 23:59:59"),
    ]
    check(times.display_time, "BIGINT", [*cases, (None, "N/A")])


def test_utc_day_uses_utc_boundaries(check):
    check(
        times.utc_day,
        "BIGINT",
        [
            (0, date(1970, 1, 1)),
            (86_399_999, date(1970, 1, 1)),
            (-1, date(1969, 12, 31)),
        ],
    )


def test_timestamps_without_offset_are_parsed_as_utc():
    assert times.parse_millis("1970-01-02") == 86_400_000
    assert times.parse_millis("1970-01-01T02:00:00.005+02:00") == 5


def test_is_finite_and_is_number_never_return_null(check):
    values = [1.0, -math.inf, math.inf, math.nan, None]
    check(
        numbers.is_finite,
        "DOUBLE",
        list(zip(values, [True, False, False, False, False])),
    )
    check(
        numbers.is_number, "DOUBLE", list(zip(values, [True, True, True, False, False]))
    )


@pytest.mark.parametrize(
    "lowest, highest", [(5, 5), (0, 19), (-7, 93), (-(2**63), 2**63 - 1)]
)
def test_equal_width_buckets_are_exact_over_any_range(check, lowest, highest):
    def assign_bucket(value):
        return numbers.equal_width_bucket(
            value, F.lit(lowest).cast("bigint"), F.lit(highest).cast("bigint"), 20
        )

    steps = [lowest, (lowest + highest) // 2, (lowest + highest + 1) // 2, highest]
    check(
        assign_bucket,
        "BIGINT",
        [(step, (step - lowest) * 20 // (highest - lowest + 1)) for step in steps],
    )


def test_strip_space_and_title_case_match_python(check):
    samples = [
        "",
        " \t a b 　\n",
        "a" + " " * 50_000 + "b ",
        "f1score",
        "PRÉCISION_moyenne",
        "p95.latency ms",
        "_x",
    ]
    check(text.strip_space, "STRING", [(sample, sample.strip()) for sample in samples])
    check(
        text.title_case,
        "STRING",
        [(sample, sample.replace("_", " ").title()) for sample in samples],
    )


def test_parse_id_accepts_only_ascii_integers_in_bigint_range(check):
    invalid_inputs = ["", " ", "3.0", "1e2", "1_0", "+", "1 2", "٣", str(2**63), None]
    valid_cases = [(" 3 ", 3), ("+007", 7), ("-5", -5), (str(2**63 - 1), 2**63 - 1)]
    check(
        text.parse_id,
        "STRING",
        [*valid_cases, *((value, None) for value in invalid_inputs)],
    )


def test_maps_serialize_to_json_with_sorted_keys(check):
    cases = [
        ([("b", None), ("é", 'x"'), ("B", "")], '{"B":"","b":null,"é":"x\\""}'),
        ([], None),
        (None, None),
    ]
    check(text.sorted_json, "MAP<STRING, STRING>", cases)


def test_clean_table_list_preserves_order_and_duplicates(check):
    check(
        names.clean_table_list,
        "ARRAY<STRING>",
        [([" b ", "", None, "\t", "a", "b"], ["b", "a", "b"]), (None, [])],
    )


def test_keeps_last_entry_per_key_even_if_value_is_null(check):
    input_entries = [
        ("b", 1),
        None,
        ("a", 2),
        (None, 3),
        ("b", None),
        ("A", 4),
        (None, 5),
        ("a", 0),
    ]
    check(
        entries.last_entries,
        ENTRIES_TYPE,
        [(input_entries, [("A", 4), ("a", 0), ("b", None)]), ([None], []), (None, [])],
    )
    check(
        lambda column: entries.last_value(column, "a"),
        ENTRIES_TYPE,
        [(input_entries, 0), ([("b", 1)], None), ([], None), (None, None)],
    )
    check(
        lambda column: entries.last_value(column, "b"),
        ENTRIES_TYPE,
        [(input_entries, None)],
    )


def test_header_labels_are_derived_from_column_names(check):
    labels = {
        "train_r2_score": "TRAIN: R2 Score",
        "Evaluation_rmse": "EVALUATION: Rmse",
        "training_loss": "Training Loss",
        "test": "Test",
        "val_": "VAL: ",
        "param_use_param_cache": "Param: Use Param Cache",
        "param_train_size": "Param: Train Size",
    }
    check(model_columns.header_label, "STRING", list(labels.items()))
