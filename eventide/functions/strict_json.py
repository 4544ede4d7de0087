"""Parsing text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_MARKER = "fingerprint of the text"


def parse_json(text: Column, schema: str) -> Column:
    """``text`` as a struct of ``schema``; null unless the whole text is one JSON object.

    The parser stops at the end of the first value and reports what it has read of a
    broken one. So the text is placed in an array, before an object with its own
    fingerprint. Text that ends before or after its first value gives another number of
    elements, and no text can contain its own fingerprint to hide that.
    """
    own = F.xxhash64(text).cast("string")
    listed = F.concat(F.lit("["), text, F.lit(f',{{"{_MARKER}":"'), own, F.lit('"}]'))
    parsed = F.from_json(listed, f"array<struct<{schema}, `{_MARKER}` string>>", _OPTIONS)
    return F.when((F.size(parsed) == 2) & (F.get(parsed, F.lit(1))[_MARKER] == own), F.get(parsed, F.lit(0)))


def with_columns_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Like ``withColumns``, but filters on the new columns cannot repeat their calculation."""
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*(c.alias(n) for n, c in columns.items())))))
