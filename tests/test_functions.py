"""Tests that column expressions match Python's numeric, rounding and datetime semantics."""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from tests.compare import collect_rows
from tillstream.functions import money, numbers, text, times


def evaluate(spark, column_fn, values):
    input_df = spark.createDataFrame(pa.table({"value": list(values)}))
    return [row[0] for row in collect_rows(input_df.select(column_fn(col("value"))))]


def check(spark, column_fn, cases):
    assert dict(zip(cases, evaluate(spark, column_fn, cases))) == cases


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield spark
    spark.conf.unset("spark.sql.ansi.enabled")


def test_parse_integer(either_mode):
    valid_cases = dict.fromkeys(["6", " 6 ", "\t+6\n", "\xa06", "0006"], 6)
    valid_cases |= {"-0": 0, str(2**63 - 1): 2**63 - 1}
    invalid_inputs = [
        None,
        "",
        " ",
        "6.0",
        "1e3",
        "1,200",
        "1_000",
        "6 pcs",
        "+-4",
        "٦",
        "6\0",
        str(2**63),
    ]
    check(
        either_mode, numbers.parse_integer, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_decimal(either_mode):
    valid_cases = {
        "2.55": 2.55,
        ".85": 0.85,
        "3.": 3.0,
        " -2.5E-1 ": -0.25,
        "1e999": math.inf,
    }
    invalid_inputs = [
        None,
        "",
        ".",
        "2,55",
        "2.5d",
        "1f",
        "0x1p3",
        "1e",
        "£2",
        "nan",
        "inf",
        "1 2",
    ]
    check(
        either_mode, numbers.parse_decimal, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_float_accepts_infinity_and_nan(spark):
    check(
        spark,
        numbers.parse_float,
        {"INF": math.inf, " -Infinity": -math.inf, "infinit": None},
    )
    assert all(
        map(math.isnan, evaluate(spark, numbers.parse_float, ["nan", "-NaN", " +NAN "]))
    )


def test_whole_part(either_mode):
    cases = {
        17.9: 17,
        -5.5: -5,
        -0.5: 0,
        -(2.0**63): -(2**63),
        2.0**63: None,
        -1e30: None,
    }
    check(either_mode, numbers.whole_part, cases | {math.inf: None})


def test_rounding_matches_python_at_every_magnitude(spark):
    rng = random.Random(1)
    values = [
        2.675,
        0.125,
        0.375,
        1.005,
        -2.675,
        -0.001,
        5e-324,
        1.7e308,
        math.inf,
        math.nan,
    ]
    for _ in range(30_000):
        values.append(rng.randrange(1, 500) * (rng.randrange(1, 10**5) / 1000))
    for digits in range(1, 19):
        ties = [(rng.randrange(10**digits) * 10 + 5) / 1000 for _ in range(1000)]
        values += [
            value for tie in ties for value in (tie, -tie, math.nextafter(tie, 0))
        ]
    rounded = evaluate(spark, money.round_to_cents, values)
    assert [repr(value) for value in rounded] == [
        repr(round(value, 2)) for value in values
    ]


def test_sum_money_preserves_precision_with_large_amount(spark):
    amounts_df = spark.range(200_001).select(
        when(col("id") == 0, 5e12).otherwise(0.01).alias("x")
    )
    assert amounts_df.coalesce(1).agg(money.sum_money("x")).first()[0] == 5e12 + 2000


def test_parse_strict_time(either_mode):
    timestamp = datetime(2024, 1, 2, 8, 6, 0)
    valid_cases = dict.fromkeys(
        ["2024-01-02 08:06:00", "2024-1-2 8:6:0", "2024-01-02   08:06:00"], timestamp
    )
    # This timestamp falls in a daylight saving gap in the session time zone.
    valid_cases["2024-10-06 02:15:00"] = datetime(2024, 10, 6, 2, 15)
    invalid_inputs = [
        "2024-01-02",
        "2024-01-02 08:06",
        "2024-01-02T08:06:00",
        "2024-01-02 08:06:00.5",
    ]
    invalid_inputs += [
        " 2024-01-02 08:06:00",
        "2024-01-02 08:06:00\n",
        "1/2/2024 8:06:00",
        "NaT",
        "",
        None,
    ]
    invalid_inputs += [
        "2023-02-29 08:06:00",
        "2024-01-02 08:06:60",
        "2024-01-02 24:00:00",
        "0000-01-02 1:1:1",
    ]
    check(
        either_mode,
        times.parse_strict_time,
        valid_cases | dict.fromkeys(invalid_inputs),
    )


def test_parse_mixed_time(either_mode):
    valid_cases = {
        "2024-3-8": datetime(2024, 3, 8),
        " 3/8/2024  9:05 ": datetime(2024, 3, 8, 9, 5),
        "03/08/2024T9:5": datetime(2024, 3, 8, 9, 5),
        "1969-12-31T23:59:59.999999999999": datetime(1969, 12, 31, 23, 59, 59),
    }
    invalid_inputs = [
        "27/3/2024",
        "3/8/24",
        "2024-03",
        "2024-03-08 9",
        "2024-03-08 9:05.5",
        "2024-03-08T",
    ]
    invalid_inputs += [
        "2024-03-08 T9:05",
        "2024-03-08 09:05:00Z",
        "\t2024-03-08",
        "2024-02-30",
        "now",
        None,
    ]
    check(
        either_mode, times.parse_mixed_time, valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_datetime_parts_use_utc(spark):
    rng = random.Random(2)
    epoch_seconds = [rng.randint(-(10**9), 2 * 10**9) for _ in range(500)]
    timestamps = [
        datetime(1970, 1, 1) + timedelta(seconds=second) for second in epoch_seconds
    ]
    input_df = spark.createDataFrame(
        pa.table({"t": pa.array(timestamps, pa.timestamp("us", "UTC"))})
    )
    extractors = (times.utc_text, times.utc_day, times.utc_month, times.utc_hour)
    actual_df = input_df.select(
        *(extract("t") for extract in extractors), times.window_start("t", 20)
    )
    assert collect_rows(actual_df) == [
        (
            str(t),
            t.date(),
            date(t.year, t.month, 1),
            t.hour,
            t.replace(second=t.second // 20 * 20),
        )
        for t in timestamps
    ]


def test_window_start_rejects_zero_duration():
    with pytest.raises(ValueError, match="at least a second"):
        times.window_start("t", 0)


def test_decode_utf8_returns_null_for_invalid_bytes(spark):
    # Intentionally malformed: an invalid byte, a truncated sequence, an overlong encoding and a surrogate.
    invalid_inputs = [b"a\xffb", b"\xe2\x82", b"\xc0\x80", b"\xed\xa0\x80"]
    check(
        spark,
        text.decode_utf8,
        {b"": "", "é😀\r\n".encode(): "é😀\r\n"} | dict.fromkeys(invalid_inputs),
    )


def test_folder_names_are_path_safe_and_unique(spark):
    values = [
        "",
        "a",
        "A",
        "a ",
        "a/b",
        "a_b",
        "../a",
        "\xe9",
        "é",
        "霧",
        "x" * 900,
        "x" * 901,
    ]
    names = evaluate(spark, text.folder_name, values)
    assert len({name.lower() for name in names}) == len(values)
    assert all(
        name.isascii() and len(name) < 80 and not {"/", "."} & set(name)
        for name in names
    )
