"""SQL fragments shared by the DuckDB statements of the jobs.

They restate, for DuckDB, the record conventions of the library: a null
key is the empty key, routing parity is that of the sum of the key's
UTF-16 code units, and times are whole epoch milliseconds.
"""

#: Parity (0/1) of the sum of UTF-16 code units of the text in ``{k}``:
#: code points below U+10000 are one unit, others a surrogate pair.
UTF16_PARITY = ("(list_sum(list_transform(string_split({k}, ''), lambda c: "
                "CASE WHEN c = '' THEN 0 WHEN unicode(c) < 65536 THEN unicode(c) "
                "ELSE 55296 + ((unicode(c) - 65536) >> 10) + 56320 + (unicode(c) & 1023) END)) % 2)")


def parity(expr: str) -> str:
    return UTF16_PARITY.format(k=expr)


def ts_of_ms(expr: str) -> str:
    """TIMESTAMPTZ of epoch milliseconds, exact to the millisecond."""
    return f"(to_timestamp(0) + to_milliseconds({expr}))"


def floor_ms(expr: str, step: int) -> str:
    return f"(({expr}) - (((({expr}) % {step}) + {step}) % {step}))"
