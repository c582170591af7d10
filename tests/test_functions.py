"""Tests for column expressions, focused on inputs where the closest Spark built-in behaves differently."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import expr, lit, struct

from tillhouse.functions import dates, keys, sql_literal, money, text
from tillhouse.functions.csv_fields import parse_field
from tillhouse.schemas import BOOLEAN, INTEGER, NUMBER, TEXT, TIME
from tillhouse.session import create_small_df


@pytest.fixture
def apply(spark):
    """Provide a helper that evaluates an expression over column ``x`` and maps each input to its result."""

    def evaluate(expression, inputs, data_type="string"):
        df = create_small_df(spark, [(value,) for value in inputs], f"x {data_type}")
        column = expr(expression) if isinstance(expression, str) else expression
        return dict(zip(inputs, df.select(column).toArrow().column(0).to_pylist()))

    return evaluate


def test_capitalizes_words_after_any_separator(apply):
    cases = {
        "vila d'ÁGUA-sul 2A": "Vila D'Água-Sul 2a",
        "a\tb\nc": "A\tB\nC",
        "": "",
        None: None,
    }
    assert apply(text.capitalize_words_sql("x"), cases) == cases


def test_category_labels_treat_digits_as_word_boundaries(apply):
    cases = {"3d_filament": "3D Filament", "BED__bath": "Bed  Bath", "café's": "Café'S"}
    assert apply(text.format_category_label("x"), cases) == cases


def test_surrogate_and_composite_keys_use_md5_and_propagate_nulls(apply):
    assert apply(keys.surrogate_key("x"), ["c1", None]) == {
        "c1": "a9f7e97965d6cf799a529102a973b8b9",
        None: None,
    }
    item_keys = apply(keys.composite_key(lit("o1"), "x"), [1, None], "bigint")
    assert item_keys == {1: "d6deb0c4ae1b1259b4e11dd05bf8d397", None: None}


def test_formats_whole_number_doubles_as_integers(apply):
    cases = {1.0: "1", 1e12: "1000000000000", 1.5: "1.5", None: None}
    assert apply(keys.format_whole_number("x"), cases, "double") == cases


def test_calendar_attributes(apply):
    attributes = struct(dates.date_key("x"), *dates.calendar_attributes("x").values())
    (sunday,) = apply(attributes, [date(2018, 9, 2)], "date").values()
    assert list(sunday.values()) == [
        20180902,
        2018,
        3,
        9,
        "September",
        2,
        0,
        "Sunday",
        True,
    ]


def test_durations_ignore_daylight_saving(apply):
    start = expr("timestamp_ntz'2023-03-12 00:00:00'")
    cases = {
        datetime(2023, 3, 12, 2, 30, 0, 1): 9_000_000_001,
        datetime(2023, 3, 11, 23, 59, 59): -1_000_000,
    }
    assert apply(dates.micros_between(start, "x"), cases, TIME) == cases


def test_money_sums_are_exact(spark):
    assert spark.range(10).agg(money.money_sum(lit(0.1))).first()[0] == 1.0


def test_format_money_rounds_half_to_even(apply):
    cases = {50: "R$ 0", 150: "R$ 2", 123_450: "R$ 1,234", 123_451: "R$ 1,235"}
    assert apply(money.format_money("x"), cases, "bigint") == cases
    assert apply(money.format_money(lit(500), per="x"), [0, 2], "bigint") == {
        0: None,
        2: "R$ 2",
    }


@pytest.mark.parametrize(
    ("data_type", "cases"),
    [
        (TEXT, {"NA": None, " NA": " NA", "\\N": None, "007": "007"}),
        (
            INTEGER,
            {
                " +7 ": 7,
                "7.0": None,
                "9223372036854775808": None,
                "7\n": None,
                "٧": None,
            },
        ),
        (
            NUMBER,
            {
                "1.25e1": 12.5,
                "5.": 5.0,
                ".5": 0.5,
                "1d": None,
                "Infinity": None,
                "NaN": None,
                "12,50": None,
            },
        ),
        (BOOLEAN, {"TRUE": True, "false": False, "y": None, "1": None}),
        (
            TIME,
            {
                "2024-02-29": datetime(2024, 2, 29),
                "2023-03-12 02:30:00.000001": datetime(2023, 3, 12, 2, 30, 0, 1),
                **dict.fromkeys(
                    ["2023-02-29", "2024", "2024-01-01T10:00:00", "2024-01-01 24:00:00"]
                ),
            },
        ),
    ],
)
def test_parses_fields_strictly(apply, data_type, cases):
    assert apply(parse_field("x", data_type), cases) == cases


@pytest.mark.parametrize(
    "value", ["it's", "back\\slash\\", "${spark.master}", "two\nlines", -5, 1e-7, True]
)
def test_sql_literal_round_trip(spark, value):
    assert spark.sql(f"SELECT {sql_literal(value)}").first()[0] == value
