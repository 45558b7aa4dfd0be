"""Unit tests for column expressions."""

import csv
import io
import math
import random
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.made_up import BYTE_ORDER_MARK, NAN, to_delimited_text
from tidymart.functions import delimited, geo, missing, numbers, text, times


@pytest.fixture
def check(frame):
    """Return a helper that checks a column expression against a dict of inputs and expected outputs."""

    def assert_cases(expression, cases, dtype="string"):
        results = (
            frame(f"value {dtype}", [(value,) for value in cases])
            .select(expression(F.col("value")))
            .collect()
        )
        assert dict(zip(cases, [row[0] for row in results], strict=True)) == cases

    return assert_cases


def test_na_strings_require_exact_match(check):
    unchanged = {value: value for value in (" ", "na", "Null", "NA ", "none", "0")}
    check(
        lambda _: missing.null_if_na_string("value"),
        dict.fromkeys(missing.NA_VALUES) | unchanged,
    )


def test_count_true_handles_thousands_of_flags(spark):
    flag = F.col("id") == 0
    assert spark.range(1).select(
        missing.count_true([flag] * 2000), missing.count_true([])
    ).first() == (2000, 0)


def test_parse_integer_accepts_only_signed_64_bit_integers(check):
    rejected = dict.fromkeys(
        ["9223372036854775808", "1.0", " 1", "1\n", "1e3", "1L", "", "-", "٣", None]
    )
    check(
        numbers.parse_integer,
        {"007": 7, "+5": 5, "-9223372036854775808": -(2**63), **rejected},
    )


def test_parse_decimal_accepts_only_decimal_and_scientific_notation(check):
    rejected = dict.fromkeys(
        ["4,5", "inf", "NaN", "1d", "0x10", ".", "1e", " 1", "12 kg"]
    )
    check(
        numbers.parse_decimal,
        {"4.": 4.0, ".5": 0.5, "-1.5E2": -150.0, "+3": 3.0, **rejected},
    )


def test_whole_numbers_truncate_toward_zero(check):
    check(
        numbers.whole_number,
        {4.9: 4, -4.9: -4, NAN: None, math.inf: None, 1e19: None, None: None},
        "double",
    )
    check(numbers.whole_number, {2**63 - 1: 2**63 - 1}, "bigint")
    exact = {"9223372036854775807.9": 2**63 - 1, "4.99999999999999999999": 4}
    check(
        numbers.whole_number,
        {
            "4.0": 4,
            "-1.5": -1,
            "-.5": 0,
            "45e-1": 4,
            "1e30": None,
            "five": None,
            **exact,
        },
    )


@pytest.mark.parametrize(
    ("kind", "value"),
    [("double", None), ("double", NAN), ("double", math.inf), ("string", "x")],
)
def test_strict_int_raises_on_invalid_input(frame, kind, value):
    with pytest.raises(PySparkException, match="Cannot make a whole number"):
        frame(f"value {kind}", [(value,)]).select(
            numbers.strict_int(F.col("value"))
        ).collect()


def test_cents_corrects_floating_point_error(check):
    check(numbers.cents, {19.99: 1999, 0.29: 29, -1.15: -115, None: None}, "double")


@pytest.mark.parametrize(
    "formats", [times.STANDARD_FORMATS, times.STANDARD_FORMATS[::-1]]
)
def test_parse_timestamp_requires_full_match_and_preserves_local_time(check, formats):
    rejected = [
        "2018",
        "2018-02-30",
        "2018-01-02 24:00",
        "2018-01-02T03:04:05",
        "2018-01-02 03:04:05.5",
        " 2018-01-02",
    ]
    cases = {
        "2018-1-2 3:04:05": datetime(2018, 1, 2, 3, 4, 5),
        "2018-01-02 03:04": datetime(2018, 1, 2, 3, 4),
        "2017-10-15": datetime(2017, 10, 15),
        "2017-10-15 00:30:00": datetime(2017, 10, 15, 0, 30),
        "1500-03-01": datetime(1500, 3, 1),
        **dict.fromkeys([*rejected, None]),
    }
    check(lambda value: times.parse_timestamp(value, formats), cases)


def test_parse_timestamp_uses_first_matching_format(check):
    cases = {
        "02/01/2018": datetime(2018, 1, 2),
        "01/13/2018": datetime(2018, 1, 13),
        "2018-01-02": None,
    }
    check(lambda value: times.parse_timestamp(value, ["d/M/yyyy", "M/d/yyyy"]), cases)


def test_format_timestamp_omits_timezone_and_fractional_seconds(check):
    cases = {
        datetime(2017, 10, 15, 0, 30, 1, 999999): "2017-10-15 00:30:01",
        datetime(987, 1, 2): "0987-01-02 00:00:00",
        None: None,
    }
    check(times.format_timestamp, cases, "timestamp_ntz")


def test_durations_ignore_daylight_saving(frame):
    df = frame(
        "a timestamp_ntz, b timestamp_ntz",
        [(datetime(2017, 10, 14, 18), datetime(2017, 10, 15, 6))],
    )
    a, b = F.col("a"), F.col("b")
    durations = df.select(
        times.seconds_between(b, a),
        times.days_between(a, b),
        times.calendar_days_between(a, b),
    )
    assert durations.first() == (-43200, 0.5, 1)


def test_great_circle_distances(frame):
    point_pairs = [
        (1.5, 2.5, 1.5, 2.5),
        (0.0, 0.0, 0.0, 90.0),
        (10.0, 20.0, -10.0, -160.0),
        (None, 0.0, 0.0, 0.0),
    ]
    km = geo.great_circle_km(*map(F.col, "abcd"))
    actual = [
        row[0]
        for row in frame("a double, b double, c double, d double", point_pairs)
        .select(km)
        .collect()
    ]
    assert actual == [
        0.0,
        pytest.approx(6371 * math.pi / 2),
        pytest.approx(6371 * math.pi),
        None,
    ]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_delimited_parsing_matches_csv_module(frame, separator):
    rng = random.Random(3)

    def random_field():
        return "".join(
            rng.choices(
                ["a", "é", " ", ",", "\t", '"', "\n", "\r\n", "\\", "📦"],
                k=rng.randrange(4),
            )
        )

    def random_table():
        return [
            [random_field() for _ in range(rng.randrange(5))]
            for _ in range(rng.randrange(6))
        ]

    files = [
        to_delimited_text(random_table(), separator, rng.choice(["\n", "\r\n"]))
        for _ in range(400)
    ]
    files += [content.rstrip("\r\n") for content in files] + [
        f'5" disk{separator}b\nc',
        '"' + 'x""\n' * 30_000 + '"',
    ]
    records = delimited.split_records(F.col("text"), F.lit(separator))
    rows = F.transform(
        records, lambda record: delimited.split_fields(record, F.lit(separator))
    )
    for content, actual in (
        frame("text string", [(content,) for content in files])
        .select("text", rows)
        .collect()
    ):
        assert actual == [
            row
            for row in csv.reader(io.StringIO(content, newline=""), delimiter=separator)
            if row
        ]


def test_detect_separator_uses_only_header(check):
    cases = {
        "a\tb\n1,2": "\t",
        "a,b\n1\t2": ",",
        "\r\n\na\tb": "\t",
        '"a\nb"\tc': "\t",
        "": ",",
    }
    check(delimited.detect_separator, cases)


def test_strips_only_leading_byte_order_mark(check):
    check(
        delimited.strip_byte_order_mark,
        {f"{BYTE_ORDER_MARK}a{BYTE_ORDER_MARK}": f"a{BYTE_ORDER_MARK}", "a": "a"},
    )


def test_detects_unterminated_quoted_fields(check):
    cases = {
        'a,"b': True,
        '"a""': True,
        '"': True,
        'a,"b"': False,
        'a,5" disk': False,
        '"a""",b': False,
        "a": False,
    }
    check(lambda line: delimited.ends_inside_quotes(line, F.lit(",")), cases)


def test_spelling_variants_share_match_key(check):
    spellings = [
        "São Tomé",
        " SÃO  TOMÉ ",
        "sa\N{COMBINING TILDE}o-tome",
        "saotome",
        "são tomé, ab",
        "sao\ttome ,\nx",
    ]
    check(
        lambda name: text.name_match_key(text.normalize_place_name(name)),
        dict.fromkeys(spellings, "saotome") | {"?": ""},
    )
