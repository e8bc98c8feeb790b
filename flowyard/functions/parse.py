"""Strict and lenient parsing of delimited fields.

A field is an integer only when it is written as decimal digits with an
optional sign; ``4.5``, ``4O`` and the empty string are not integers, and a
value that does not fit the target type is rejected rather than wrapped.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

from flowyard.functions.text import split_keep_all

_INT_TRIMMED = r"\A\s*([+-]?[0-9]+)\s*\z"
_INT_EXACT = r"\A([+-]?[0-9]+)\z"
_UNSIGNED_EXACT = r"\A([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_int(c, dtype: str = "int", *, trim: bool = True, signed: bool = True) -> Column:
    """Integer value of a string field, or null when it is not an integer.

    ``trim`` ignores white space around the digits; ``signed`` allows a
    leading ``+`` or ``-``.  Out-of-range values give null.
    """
    pattern = _INT_TRIMMED if trim else (_INT_EXACT if signed else _UNSIGNED_EXACT)
    if trim and not signed:
        pattern = r"\A\s*([0-9]+)\s*\z"
    c = _col(c)
    digits = F.regexp_extract(c, pattern, 1)
    return F.when(c.rlike(pattern), digits.try_cast(dtype))


_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_object(line) -> Column:
    """Whether a text is one JSON object and nothing else.

    JSON functions stop reading after the first value.  The text is therefore
    read as the first of two array items; the second is a hash of the text,
    which only comes out if the object ends where the text does.
    """
    line = _col(line)
    mark = F.xxhash64(line).cast("string")
    items = F.from_json(F.concat(F.lit("["), line, F.lit(","), mark, F.lit("]")), "array<string>", _STRICT_JSON)
    whole = line.rlike(r"\A\s*\{") & (F.size(items) == 2) & (F.get(items, 1) == mark)
    return F.coalesce(whole, F.lit(False))


def fields(line, delimiter: str) -> Column:
    """All fields of a delimited line (empty fields kept)."""
    return split_keep_all(line, delimiter)


def field(parts, index: int) -> Column:
    """0-based field of a split line; null when the line is too short."""
    return F.get(_col(parts), index)


def date_parts(c) -> tuple[Column, Column, Column]:
    """Year, month and day of a ``y-m-d`` text with optional padding.

    The text must split on ``-`` into exactly three integers (white space
    around each part ignored); there is no calendar check, so ``2011-02-30``
    is day 30 of February.  Anything else gives three nulls.
    """
    parts = F.split(_col(c), "-", -1)
    ys, ms, ds = (parse_int(F.get(parts, i)) for i in range(3))
    ok = (F.size(parts) == 3) & ys.isNotNull() & ms.isNotNull() & ds.isNotNull()
    return (F.when(ok, ys), F.when(ok, ms), F.when(ok, ds))
