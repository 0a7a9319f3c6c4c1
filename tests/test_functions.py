"""Edge cases for timestamp parsing, time labels and numeric functions. Malformed inputs are synthetic."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col, explode, lit
from pyspark.sql.types import IntegerType

from doortally.functions import clock, labels
from doortally.functions.numbers import parse_integer, rounded_mean
from doortally.functions.timetext import parse_instant, parse_wall_time
from doortally.periods import Arrivals
from tests.awkward import INVALID_TIMESTAMPS
from tests.rows import local_time, naive_time


@pytest.fixture
def apply(spark):
    """Return a helper that applies a column function to the inputs and collects the results in input order."""

    def evaluate(column_fn, *inputs):
        result_df = (
            spark.range(1)
            .select(explode(lit(list(inputs))).alias("value"))
            .select(column_fn(col("value")))
        )
        return result_df.toArrow()[0].to_pylist()

    return evaluate


def test_supported_timestamp_formats_parse_to_same_instant(apply):
    timestamps = [
        "2024-03-04 09:05:07.25+07:00",
        "2024-03-04T09:05:07.250000 +0700",
        "2024-03-04T02:05:07.25Z",
    ]
    timestamps += [
        "2024-03-04 02:05:07.25",
        "2024-03-04 01:35:07.25-00:30",
        "2024-03-03 08:05:07.25 -1800",
    ]
    assert set(apply(parse_instant, *timestamps)) == {local_time("09:05:07.25")}


def test_parse_wall_time_discards_offset_even_in_session_dst_gap(apply):
    assert apply(parse_wall_time, "2024-03-10 02:30:00Z") == [
        naive_time("2024-03-10 02:30")
    ]


def test_invalid_timestamps_parse_to_null(apply):
    assert set(apply(parse_instant, *INVALID_TIMESTAMPS, "2024-03-10 10:60:00")) == {
        None
    }


def test_time_labels_wrap_at_midnight(apply):
    def get_labels(label_fn):
        return apply(
            lambda instant: label_fn(clock.local_micros(instant, "+07:00")),
            local_time("08:05"),
            local_time("23:57"),
        )

    assert get_labels(labels.five_minute_label) == ["08:05 - 08:10", "23:55 - 00:00"]
    assert get_labels(labels.hour_label) == ["08:00 - 09:00", "23:00 - 00:00"]
    assert apply(labels.peak_hour_label, "08:05 - 08:10", "23:55 - 00:00") == [
        "08:00 - 9:00",
        "23:00 - 0:00",
    ]


def test_format_local_timestamp_handles_negative_offset_before_epoch(apply):
    text = "1969-12-31 20:29:59.000001-03:30"
    assert apply(
        lambda value: labels.format_local_timestamp(parse_instant(value), "-03:30"),
        text,
    ) == [text]


def test_bucket_start_and_slice_end_are_inclusive(apply):
    assert apply(
        clock.bucket_start, local_time("10:05"), local_time("10:04:59.999999")
    ) == [local_time("10:05"), local_time("10:00")]
    assert apply(
        clock.slice_end, local_time("10:05"), local_time("10:05:00.000001")
    ) == [local_time("10:05"), local_time("10:10")]


def test_poll_window_truncates_to_minute_and_rejects_naive_datetime():
    assert Arrivals.poll_at(local_time("10:07:30")) == Arrivals(
        local_time("10:02"), local_time("10:07")
    )
    with pytest.raises(ValueError, match="no UTC offset"):
        Arrivals.poll_at(datetime(2024, 3, 4))


def test_parse_integer_truncates_fractions_and_returns_null_for_overflow_or_invalid_input(
    apply,
):
    texts = [
        "007",
        "3.9",
        "-0.5",
        "-2147483648",
        "2147483648",
        "+1",
        " 1",
        "1e3",
        "3.",
        "１２",
        "",
    ]
    assert (
        apply(lambda text: parse_integer(text, IntegerType()), *texts)
        == [7, 3, 0, -(2**31)] + [None] * 7
    )


@pytest.mark.parametrize(
    ("numbers", "mean"),
    [([2, 3], 3), ([1, 1, 2], 1), ([2**63 - 1, 2**63 - 2], 2**63 - 1)],
)
def test_mean_rounds_half_up_without_overflow(spark, numbers, mean):
    assert (
        spark.range(1)
        .select(explode(lit(numbers)).alias("n"))
        .agg(rounded_mean("n"))
        .first()[0]
        == mean
    )
