"""Compact JSON text built from string columns with built-in expressions.

Only the quote, the backslash and the control characters U+0000 to U+001F are escaped, the last
as ``\\u00xx`` with lower-case hex; every other character is written as it is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_CONTROL = "[\\x00-\\x1f]"


def json_string(col: Column | str) -> Column:
    """The JSON string literal (quotes included) of a string column."""
    c = F.col(col) if isinstance(col, str) else col
    escaped = F.replace(F.replace(c, F.lit("\\"), F.lit("\\\\")), F.lit('"'), F.lit('\\"'))
    with_controls = escaped
    for code in range(32):
        with_controls = F.replace(with_controls, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    body = F.when(c.rlike(_CONTROL), with_controls).otherwise(escaped)
    return F.concat(F.lit('"'), body, F.lit('"'))


def json_object(fields: list[str]) -> Column:
    """A one-line JSON object of string columns, in the given order."""
    parts = []
    for i, name in enumerate(fields):
        prefix = ("{" if i == 0 else ",") + '"' + name + '":'
        parts += [F.lit(prefix), json_string(name)]
    return F.concat(*parts, F.lit("}"))
