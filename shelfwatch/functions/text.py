"""Column functions for the shops' display texts: slugs, prices, sold counts,
discounts and labels.

All but ``composed`` are built-in Catalyst expressions (whole-stage codegen, no
Python), so they can be used in any projection over any table size.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space, as str.strip() removes it (Java's \s is ASCII unless (?U)).
_WS = r"[\s\x1c-\x1f]"
_EDGE_WS = rf"(?U)^{_WS}+|{_WS}+$"


def _c(col: "Column | str") -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_ws(col: "Column | str") -> Column:
    """Remove Unicode white space (tabs included) at both ends."""
    return F.regexp_replace(_c(col), _EDGE_WS, "")


def brand_slug(col: "Column | str") -> Column:
    """Collection-URL slug: lower-case, strip, spaces to '-', apostrophes removed.

    Dots, '&', accents and inner tabs stay, so ``slug(slug(b)) == slug(b)``.
    """
    lowered = strip_ws(F.lower(_c(col)))
    return F.replace(F.replace(lowered, F.lit(" "), F.lit("-")), F.lit("'"), F.lit(""))


def price_digits(col: "Column | str") -> Column:
    """Every ASCII digit of a price text, in order, as a number.

    '' or NULL gives 0; a non-empty text without digits (or past bigint) gives
    NULL, the caller's reject signal.
    """
    t = _c(col)
    digits = F.regexp_replace(t, "[^0-9]", "")
    return (
        F.when(t.isNull() | (t == ""), F.lit(0).cast("bigint"))
        .when(digits == "", F.lit(None).cast("bigint"))
        .otherwise(digits.try_cast("bigint"))
    )


def price_first_of_range(col: "Column | str") -> Column:
    """Digits of the part before the first '-', 0 when there are none or NULL."""
    t = _c(col)
    head = F.substring_index(t, "-", 1)
    digits = F.regexp_replace(head, "[^0-9]", "")
    return F.when(t.isNull() | (digits == ""), F.lit(0).cast("bigint")).otherwise(
        digits.try_cast("bigint")
    )


def sold_first_run(col: "Column | str") -> Column:
    """First run of ASCII digits, 0 when there is none ('4.425' gives 4)."""
    run = F.regexp_extract(_c(col), "[0-9]+", 0)
    return F.when(run == "", F.lit(0).cast("bigint")).otherwise(run.try_cast("bigint"))


def sold_strict(col: "Column | str") -> Column:
    """The stripped text when it is all ASCII digits, else 0 ('1.200', '-3' give 0)."""
    s = strip_ws(_c(col))
    return F.when(s.rlike(r"^[0-9]+\z"), s.try_cast("bigint")).otherwise(F.lit(0).cast("bigint"))


def sold_abbreviated(col: "Column | str") -> Column:
    """Abbreviated counts: decimal comma, 'k' thousands, 'm' millions.

    The suffix counts only when no other letter follows it, so '150 mua' is 150.
    A run of digits and dots that is not a number gives NULL; no run gives 0.
    """
    t = F.replace(F.lower(_c(col)), F.lit(","), F.lit("."))
    pattern = r"(?U)^[^0-9.]*([0-9.]+)\s*(\p{L}?)(\p{L}?)"
    run = F.regexp_extract(t, pattern, 1)
    first = F.regexp_extract(t, pattern, 2)
    second = F.regexp_extract(t, pattern, 3)
    scale = (
        F.when((first == "k") & (second == ""), F.lit(1000))
        .when((first == "m") & (second == ""), F.lit(1000000))
        .otherwise(F.lit(1))
    )
    value = F.floor(F.try_multiply(run.try_cast("decimal(38,10)"), scale)).try_cast("bigint")
    return (
        F.when(t.isNull() | (run == ""), F.lit(0).cast("bigint"))
        .when(~run.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.lit(None).cast("bigint"))
        .otherwise(value)
    )


def discount_signed(price: "Column | str", market: "Column | str") -> Column:
    """(price - market) / market * 100 in doubles, divided first, truncated to int.

    0 when market is 0 or the price is not below it; (71000, 100000) gives -28.
    """
    p, m = _c(price).cast("double"), _c(market).cast("double")
    pct = (p - m) / m * F.lit(100.0)
    return F.when((m == 0) | (p >= m), F.lit(0)).otherwise(pct.try_cast("int"))


def discount_rounded(original: "Column | str", sale: "Column | str") -> Column:
    """(original - sale) / original * 100 rounded half-up to 2 places in decimals.

    0 unless both are above 0; a sale above the original gives a negative value,
    NULL where that has more than ten digits.
    """
    o = _c(original).cast("decimal(20,0)")
    s = _c(sale).cast("decimal(20,0)")
    pct = F.round((o - s) * F.lit(100).cast("decimal(3,0)") / o, 2)
    return (
        F.when((o > 0) & (s > 0), pct)
        .otherwise(F.lit(0))
        .try_cast("decimal(12,2)")
    )


def price_label(price: "Column | str", suffix: "Column | str") -> Column:
    """trunc(price / 1000) grouped by '.', then '.000' and the shop's suffix.

    223000 with ' ₫' gives '223.000 ₫'; 0 with '₫' gives '0.000₫'.
    """
    thousands = (_c(price).try_cast("decimal(38,6)") / F.lit(1000).cast("decimal(4,0)")).try_cast("bigint")
    grouped = F.replace(F.format_number(thousands, 0), F.lit(","), F.lit("."))
    return F.concat(grouped, F.lit(".000"), _c(suffix))


def numeric_id(product_id: "Column | str") -> Column:
    """Part of product_id after its last '-', as a number when all ASCII digits."""
    tail = F.substring_index(_c(product_id), "-", -1)
    return F.when(tail.rlike(r"^[0-9]+\z"), tail.try_cast("bigint"))


def product_handle(url: "Column | str") -> Column:
    """The URL with one leading '/products/' removed (the whole prefix, not a set)."""
    u = _c(url)
    return F.regexp_replace(u, "^/products/", "")


def url_path(url: "Column | str") -> Column:
    """The path of a URL as written, without query and fragment; any text is accepted."""
    return F.regexp_extract(_c(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*://[^/?#]*)?([^?#]*)", 1)


@F.pandas_udf(StringType())
def _nfc(texts: pd.Series) -> pd.Series:
    return texts.map(lambda text: unicodedata.normalize("NFC", text), na_action="ignore")


def composed(col: "Column | str") -> Column:
    """Text in Unicode form NFC, so that an accent is always part of its letter.
    Spark has no such function; an Arrow batch goes through Python for it."""
    return _nfc(_c(col))


def distinct_words(col: "Column | str") -> Column:
    """The distinct words of a text in lower case: runs of letters, marks and
    digits. Pass text in one Unicode form (see ``composed``)."""
    return F.array_distinct(F.regexp_extract_all(F.lower(_c(col)), F.lit(r"([\p{L}\p{M}\p{Nd}]+)"), 1))
