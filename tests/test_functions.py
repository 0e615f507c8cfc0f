from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from casebook.functions import email_ok, format_brl, hex_id, parse_amount, parse_case_id, parse_page


def one_col(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_parse_amount_valid(spark):
    got = one_col(spark, ["120", " 12.5 ", "1e2", "1.005", "-3", "+7", "0", "999999.99", "1E+2", "\t8\n"], parse_amount)
    assert got == [
        Decimal("120.00"), Decimal("12.50"), Decimal("100.00"), Decimal("1.01"), Decimal("-3.00"),
        Decimal("7.00"), Decimal("0.00"), Decimal("999999.99"), Decimal("100.00"), Decimal("8.00"),
    ]


def test_parse_amount_invalid(spark):
    got = one_col(
        spark,
        ["10,50", "", "abc", "NaN", "1000000", "R$ 50,00", "1_000", "0x10", "Infinity", "999999.995", "-1000000", None, "1.", ".5"],
        parse_amount,
    )
    assert got == [None] * 14


def test_parse_amount_rounds_on_third_decimal_only(spark):
    # Many digits after a 4 must not round up twice.
    got = one_col(spark, ["1.00499999999999999999999", "2.675", "-2.675", "0.004", "-0.005"], parse_amount)
    assert got == [Decimal("1.00"), Decimal("2.68"), Decimal("-2.68"), Decimal("0.00"), Decimal("-0.01")]
    got = one_col(spark, ["1.00499999999999999999e0", "100.4999999999999999999999e-2", "0.0000000000000000000000015e24"], parse_amount)
    assert got == [Decimal("1.00"), Decimal("1.00"), Decimal("1.50")]


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.from_regex(r"[+-]?[0-9]{1,9}(\.[0-9]{1,9})?([eE][+-]?[0-9]{1,2})?", fullmatch=True), min_size=50, max_size=75))
def test_parse_amount_equals_exact_rounding(spark, texts):
    def exact(text):
        # Digits enough for every generated text, so nothing is rounded twice.
        with localcontext(prec=200):
            value = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
            return value if abs(value) < 1000000 else None

    texts = [t for t in texts if t.isascii()]
    assert one_col(spark, texts, parse_amount) == [exact(t) for t in texts]


def test_format_brl(spark):
    values = [Decimal(v) if v is not None else None for v in ["0", "1234.5", "-1234.56", "0.125", None, "999999.99", "-3"]]
    got = one_col(spark, values, format_brl, "decimal(10,3)")
    nb = " "
    assert got == [
        f"R${nb}0,00", f"R${nb}1.234,50", f"-R${nb}1.234,56", f"R${nb}0,13", None, f"R${nb}999.999,99", f"-R${nb}3,00",
    ]


def test_email_rule(spark):
    passes = one_col(spark, ["a@b", "a@b.org", "", "x.y+z@sub-domain.example"], email_ok)
    fails = one_col(spark, ["ab", "a b@c", "a@-b", "é@b", "a@b-", "a@b\n", "a@@b"], email_ok)
    assert passes == [True] * 4
    assert fails == [False] * 7


def test_parse_page(spark):
    raw = [None, "", "  ", "1", "3", " 3", "01", "+2", "0", "-1", "-99999999999999999999", "2.5", "1e1", "abc",
           "99999999999999999999"]
    got = one_col(spark, raw, parse_page)
    assert got == [1, 1, 1, 1, 3, 3, 1, 2, 1, 1, 1, None, None, None, None]


def test_parse_case_id(spark):
    raw = ["123", "000123", "-5", "-0", "abc", "12a", "1.5", "undefined", " 12", "12 ", "", "99999999999999999999", "12\n"]
    got = one_col(spark, raw, parse_case_id)
    assert got == [123, 123, -5, 0, None, None, None, None, None, None, None, None, None]


def test_hex_id_is_8_lower_hex_and_stable(spark):
    df = spark.range(1000).select(hex_id("salt", F.col("id"), F.lit(0)).alias("k"))
    keys = [r.k for r in df.collect()]
    assert all(len(k) == 8 and k == k.lower() and int(k, 16) >= 0 for k in keys)
    again = [r.k for r in spark.range(1000).repartition(7).orderBy("id").select(hex_id("salt", F.col("id"), F.lit(0)).alias("k")).collect()]
    assert again == keys
    other = [r.k for r in spark.range(1000).select(hex_id("pepper", F.col("id"), F.lit(0)).alias("k")).collect()]
    assert other != keys


@pytest.mark.parametrize("value", ["1e999", "1e-999"])
def test_parse_amount_extreme_exponents(spark, value):
    got = one_col(spark, [value], parse_amount)
    assert got == ([None] if value == "1e999" else [Decimal("0.00")])
