"""Hashed surrogate keys for the star schema.

A key is the lower-case hex MD5 of the natural columns cast to text and joined
with hyphens, each NULL replaced by a fixed token. The formula is the one the
warehouse's dimension keys have always used, so keys stay comparable with
tables built earlier.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands for a NULL natural value inside a hashed key.
NULL_KEY_TOKEN = "_dbt_utils_surrogate_key_null_"

_SCIENTIFIC = r"^(-?)([0-9])(?:\.([0-9]*))?E(-?[0-9]+)$"


def double_text(col: Column | str) -> Column:
    """Render a double as plain decimal text with at least one fraction digit.

    Spark prints doubles outside [1e-3, 1e7) in scientific notation
    (``1.0E7``); keys need plain notation (``10000000.0``), so the mantissa
    digits are shifted by the exponent. Values inside the range keep Spark's
    shortest round-trip text (``3.0``, ``0.42``).
    """
    c = F.col(col) if isinstance(col, str) else col
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCIENTIFIC, 1)
    lead = F.regexp_extract(s, _SCIENTIFIC, 2)
    frac = F.regexp_replace(F.regexp_extract(s, _SCIENTIFIC, 3), "0+$", "")
    exp = F.regexp_extract(s, _SCIENTIFIC, 4).try_cast("int")
    digits = F.concat(lead, frac)
    ndig = F.length(digits)
    int_len = exp + 1
    # exponent >= 0: the point moves right, padding with zeros if needed
    int_part = F.when(ndig <= int_len, F.rpad(digits, int_len, "0")).otherwise(
        F.substring(digits, 1, int_len)
    )
    frac_part = F.when(ndig <= int_len, F.lit("0")).otherwise(
        F.substr(digits, int_len + 1)
    )
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    # exponent < 0: leading zeros after the point
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, positive).otherwise(negative)
    # Only magnitudes outside [1e-3, 1e7) print in scientific notation; the
    # cheap numeric test keeps the text rewrite off the common path.
    a = F.abs(c)
    outside = (a >= F.lit(1e7)) | ((a < F.lit(1e-3)) & (a > F.lit(0.0)))
    return F.when(outside & s.rlike(_SCIENTIFIC), plain).otherwise(s)


def surrogate_key(*cols: Column | str) -> Column:
    """MD5 key of the given columns: values cast to text, NULLs tokenised, joined by ``-``.

    Doubles must be passed through :func:`double_text` first, as
    :func:`product_key` does, so their text is plain decimal notation.
    """
    parts = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        parts.append(F.coalesce(col.cast("string"), F.lit(NULL_KEY_TOKEN)))
    return F.md5(F.concat_ws("-", *parts))


def product_key(stock_code: Column | str, description: Column | str, price: Column | str) -> Column:
    """Key of a product member: stock code, wording and unit price."""
    p = F.col(price) if isinstance(price, str) else price
    return surrogate_key(stock_code, description, double_text(p))


def customer_key(customer_id: Column | str, country: Column | str) -> Column:
    """Key of a customer member: customer number and country text."""
    return surrogate_key(customer_id, country)
