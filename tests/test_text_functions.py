"""Column functions on hand-made edge cases."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shelfwatch.functions import text


def one_col(spark, values, fn, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_brand_slug(spark):
    got = one_col(spark, ["Paula's Choice", "La Roche-Posay", "St.Ives", " Mai's Garden\t", "Dr.Vela",
                          "Fecha & Linlin"], text.brand_slug)
    assert got == ["paulas-choice", "la-roche-posay", "st.ives", "mais-garden", "dr.vela", "fecha-&-linlin"]


def test_brand_slug_is_idempotent(spark):
    values = ["A b'c", " ' x ", "Ünï Côdé  Brand", "tab\tinside"]
    once = one_col(spark, values, text.brand_slug)
    twice = one_col(spark, once, text.brand_slug)
    assert once == twice


def test_price_digits(spark):
    got = one_col(spark, ["369.000₫", "", "Liên hệ", None, "150k - 200k", "-5"], text.price_digits)
    assert got == [369000, 0, None, 0, 150200, 5]


def test_price_first_of_range(spark):
    got = one_col(spark, ["150k - 200k", "-5", None, "369.000₫"], text.price_first_of_range)
    assert got == [150, 0, 0, 369000]


def test_sold_counts(spark):
    vals = ["Đã bán 4425", "4.425", "2,1k", "667", "1.200", "-3", "4,1m", "150 mua", "1.234.567", "none"]
    assert one_col(spark, vals, text.sold_first_run) == [4425, 4, 2, 667, 1, 3, 4, 150, 1, 0]
    assert one_col(spark, vals, text.sold_strict) == [0, 0, 0, 667, 0, 0, 0, 0, 0, 0]
    assert one_col(spark, ["2,1k", "4,1m", "150 mua", "1.234.567", "none", "..", " 12 K"],
                   text.sold_abbreviated) == [2100, 4100000, 150, None, 0, None, 12000]


def test_discounts(spark):
    df = spark.createDataFrame(
        [(223000, 279000), (369000, 730000), (71000, 100000), (0, 100000), (5, 0), (9, 5)],
        "price long, market long")
    signed = [r[0] for r in df.select(text.discount_signed("price", "market")).collect()]
    assert signed == [-20, -49, -28, -100, 0, 0]
    r = spark.createDataFrame([(300000, 250000), (100, 120), (100, 0)], "original long, sale long")
    rounded = [x[0] for x in r.select(text.discount_rounded("original", "sale")).collect()]
    assert rounded == [Decimal("16.67"), Decimal("-20.00"), Decimal("0.00")]


def test_price_labels(spark):
    df = spark.createDataFrame([(223000, " ₫"), (1234999, "₫"), (0, "₫")], "p long, s string")
    got = [r[0] for r in df.select(text.price_label("p", F.col("s"))).collect()]
    assert got == ["223.000 ₫", "1.234.000₫", "0.000₫"]


def test_product_keys(spark):
    assert one_col(spark, ["shop-123", "123", "shop-x", "None"], text.numeric_id) == [123, 123, None, None]
    assert one_col(spark, ["/products/phan-nuoc", "/other/x", None], text.product_handle) == [
        "phan-nuoc", "/other/x", None]


def test_strip_unicode_white_space(spark):
    got = one_col(spark, ["\t Acme  ", "　x "], text.strip_ws)
    assert got == ["Acme", "x"]
