"""Key expressions.

Keys are compared exactly, as stored: no trimming, case folding or Unicode
normalisation.  A missing key is the empty string, which is what the record
factory of the stream jobs produces.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def key_or_empty(key="key") -> Column:
    """The key with null mapped to the empty string."""
    return F.coalesce(_col(key), F.lit(""))


def _utf16_hex(key) -> Column:
    return F.hex(F.encode(key_or_empty(key), "UTF-16BE"))


def utf16_parity(key="key") -> Column:
    """Parity (0 or 1) of the 32-bit Java ``String.hashCode`` of the key.

    The hash is ``h = 31 * h + unit`` over the UTF-16 code units.  31 is odd,
    so the parity of the hash is the parity of the sum of the code units,
    which is the parity of the number of odd code units.  In the UTF-16BE
    hex text every unit is four digits and its parity is that of the last
    digit, so the expression keeps each fourth digit, drops the even ones and
    takes the parity of what is left -- all in whole-stage generated code.
    """
    last_digits = F.regexp_replace(_utf16_hex(key), "...(.)", "$1")
    odd_digits = F.translate(last_digits, "02468ACE", "")
    return (F.length(odd_digits) % 2).cast("int")


def java_string_hash(key="key") -> Column:
    """The exact 32-bit Java ``String.hashCode`` of the key (null as "").

    Folds ``h * 31 + unit`` modulo 2^32 in BIGINT over the UTF-16 code units
    and maps the result to the signed INT range.
    """
    hexs = _utf16_hex(key)
    units = F.transform(F.regexp_extract_all(hexs, F.lit("(....)"), 1),
                        lambda u: F.conv(u, 16, 10).cast("bigint"))
    folded = F.aggregate(units, F.lit(0).cast("bigint"),
                         lambda h, u: F.pmod(h * 31 + u, F.lit(4294967296)))
    return F.when(folded >= 2147483648, folded - 4294967296).otherwise(folded).cast("int")
