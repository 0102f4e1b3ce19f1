"""Numeral, price and date rules."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from estatelens.functions import (
    coerce_measure,
    is_missing_token,
    parse_currency,
    parse_decimal,
    parse_integer,
    parse_sale_date,
    strip_number_format,
    to_double_lenient,
)


def values(spark, texts, expr):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(expr(F.col("t"))).collect()]


def test_report_price_rule(spark):
    texts = [" 1,250,000 ", '"1,250,000"', "1250000.0", "1250000", "price", "$5", "", None,
             "1.250.000", "unknown", "-12.5", "+3", "1e5", "5.", ".5"]
    assert values(spark, texts, to_double_lenient) == [
        1250000.0, 1250000.0, 1250000.0, 1250000.0, None, None, None, None,
        None, None, -12.5, 3.0, None, None, None]


def test_strip_keeps_dollar_and_other_spaces(spark):
    assert values(spark, ['"$1, 2"', "a\tb"], strip_number_format) == ["$12", "a\tb"]


def test_plain_numerals(spark):
    assert values(spark, ["2,420", "2420", "2.25", " 3", None], parse_decimal) == [None, 2420.0, 2.25, None, None]
    assert values(spark, ["3", "3.0", "99999999999", "-2", "x"], parse_integer) == [3, None, None, -2, None]
    assert values(spark, ["99999999999"], lambda c: parse_integer(c, "bigint")) == [99999999999]


def test_currency_rule(spark):
    assert values(spark, ["$1,250.50", None, "10,375"], parse_currency) == [1250.5, None, 10375.0]
    with pytest.raises(Exception, match="unreadable number"):
        values(spark, ["abc"], parse_currency)
    assert values(spark, ["abc"], lambda c: parse_currency(c, strict=False)) == [None]


def test_missing_tokens(spark):
    texts = ["NA", "N/A", "", "None", "null", "nan", "#N/A", "na", " NA", "No", None]
    assert values(spark, texts, is_missing_token) == [True] * 7 + [False, False, False, True]


def test_sale_dates(spark):
    texts = ["20141022T000000", "20210230T000000", "2023-05-14", "05/14/2023", "20210101T250000", None]
    assert values(spark, texts, parse_sale_date) == [dt.date(2014, 10, 22), None, None, None, None, None]


def test_measure_coercion(spark):
    assert values(spark, ["No View", "2", "Average"], coerce_measure) == [None, 2.0, None]
    scores = {"No View": 0, "Average": 2}
    assert values(spark, ["No View", "Average", "Other", None], lambda c: coerce_measure(c, scores)) == [
        0.0, 2.0, None, None]


def test_price_rule_on_generated_text(spark):
    """Spark's price rule agrees with a plain-Python statement of it on many generated strings."""
    import random
    import re

    rng = random.Random(5)
    alphabet = '0123456789+-.,"$ aT'
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 9))) for _ in range(4000)]
    texts += ["0", "-0", "+0.0", "007", "1.", ".1", "1..2", '" 1 , 2 "']

    def expected(t):
        s = t.replace('"', "").replace(",", "").replace(" ", "")
        return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None

    got = values(spark, texts, to_double_lenient)
    assert got == [expected(t) for t in texts]


def test_model_feed_rules_on_generated_text(spark):
    """The model feed's missing tokens and currency rule agree with a plain-Python statement of them."""
    import random
    import re

    from estatelens.operators.cleaning import training_field
    from estatelens.schema import MISSING_TOKENS

    rng = random.Random(9)
    alphabet = "0123456789$,.-+ N/Aan"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]
    texts += list(MISSING_TOKENS) + [None, "$1,250,000.00", "10,375", "na", " NA"]

    def expected(t):
        if t is None or t in MISSING_TOKENS:
            return None
        s = t.replace("$", "").replace(",", "")
        return float(s) if re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", s) else None

    df = spark.createDataFrame([(t,) for t in texts], "price string")
    got = [r[0] for r in df.select(training_field("price", strict=False)).collect()]
    assert got == [expected(t) for t in texts]


def test_a_final_line_break_is_no_part_of_a_numeral(spark):
    row = spark.createDataFrame([("123\n", "20230514T000000\n")], "n string, d string").select(
        to_double_lenient("n"), parse_integer("n"), parse_sale_date("d")).first()
    assert tuple(row) == (None, None, None)
