import datetime
import math

import pytest
from pyspark.sql import functions as F

from mansard.functions import cells
from mansard.functions.numbers import safe_divide
from mansard.operators.column_types import distinct_by_value, read_inferred
from mansard.sources.literals import create_small_dataframe
from tests.builders import settings
from tests.comparison import assert_rows_equal, rows_of


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def read(request, spark):
    """Yield a helper that checks a parser's output for each raw cell, with ANSI mode on and off."""

    def assert_parses(parser, expected: dict) -> None:
        raw_df = create_small_dataframe(
            spark, [(cell,) for cell in expected], "cell string"
        )
        assert (
            dict(rows_of(raw_df.select("cell", parser("cell").alias("value"))))
            == expected
        )

    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_parses


def test_only_exact_missing_tokens_become_null(read):
    unchanged = {cell: cell for cell in ["na", " NA", "Null", " ", "0", "01"]}
    read(cells.text, dict.fromkeys([None, *cells.MISSING_TOKENS]) | unchanged)


def test_parses_numbers(read):
    valid = {
        "12": 12,
        " 1.5\t": 1.5,
        "+.5": 0.5,
        "3.": 3,
        "-2E3": -2000,
        "1e999": math.inf,
    }
    infinite = {"inf": math.inf, "+Infinity": math.inf, " -INF ": -math.inf}
    invalid = [
        "1,5",
        "1 000",
        "12f",
        "12d",
        "0x1p3",
        "1_0",
        "NaN",
        ".",
        "e3",
        "١٢",
        "1\u2028",
    ]
    read(cells.number, valid | infinite | dict.fromkeys([None, "", *invalid]))


def test_parses_integers(read):
    valid = {
        "2": 2,
        "2.0": 2,
        "-8": -8,
        "1e3": 1000,
        "999999999999999": 999_999_999_999_999,
    }
    read(
        cells.whole_number, valid | dict.fromkeys(["2.5", "1e15", "1e30", "inf", "T2"])
    )


def test_parses_dates(read):
    valid = {
        "2021-3-5": datetime.date(2021, 3, 5),
        "2020-02-29": datetime.date(2020, 2, 29),
    }
    invalid = [
        "2022-02-29",
        "2021-03",
        "21-03-05",
        "2021-03-05 ",
        "2021-03-05\n",
        "0000-01-01",
    ]
    read(cells.date, valid | dict.fromkeys(["05/03/2021", "2021-03-05T00", *invalid]))


def test_parses_dates_with_custom_format(read):
    expected = {"05/03/2021": datetime.date(2021, 3, 5), "2021-03-05": None}
    read(lambda column: cells.date(column, "dd/MM/yyyy"), expected)


def test_parses_districts(read):
    valid = {"75111": 11, "75101": 1, "75056": 56, "751-4": -4, "7517 ": 7, "9": 9}
    read(
        cells.district,
        valid | dict.fromkeys(["751XX", "75.0", "751.", "75  ", "NA", None]),
    )


def test_normalizes_case_and_whitespace(read):
    expected = {" Allée  du\ttest\n": "ALLÉE DU TEST", "a\xa0b": "A\xa0B", " \n": None}
    read(lambda column: cells.normalize_text(F.col(column)), expected)


def test_safe_divide_follows_floating_point_semantics(read):
    def evaluate_fraction(column):
        dividend, divisor = (F.split(column, "/")[i].cast("double") for i in (0, 1))
        return safe_divide(dividend, divisor)

    defined = {
        "1/4": 0.25,
        "1/0": math.inf,
        "-1/0": -math.inf,
        "1/inf": 0,
        "inf/0": math.inf,
    }
    read(evaluate_fraction, defined | {"0/0": None, "inf/inf": None})


def test_infers_types_from_all_values_unless_overridden(spark):
    raw_df = create_small_dataframe(
        spark,
        [
            ("1", "1", "1", "NA", "01"),
            (" 2 ", "2.0", "1er", None, "02"),
            ("", "3", "3", "", "03"),
        ],
        "a string, `b.c` string, d string, e string, code string",
    )
    typed_df = read_inferred(raw_df, as_text=["code"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "string",
        "string",
    ]
    assert rows_of(typed_df) == [
        (1, 1.0, "1", None, "01"),
        (2, 2.0, "1er", None, "02"),
        (None, 3.0, "3", None, "03"),
    ]


def test_deduplication_compares_only_fully_numeric_columns_by_value(spark):
    rows = [("12", "5"), ("12.0", "5"), ("12", "5.0"), ("NA", "x"), (None, "x")]
    raw_df = create_small_dataframe(spark, rows, "numbers string, mixed string")
    distinct_df = distinct_by_value(raw_df, spelled=["numbers"], copies="copies")
    assert_rows_equal(distinct_df, [("12", "5", 2), ("12", "5.0", 1), (None, "x", 2)])
