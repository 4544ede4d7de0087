"""Token matching on event types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A token is a run of letters, decimal digits and underscores.
TOKEN_SEPARATOR = r"[^\p{L}\p{Nd}_]+"


def has_token(text: Column, term: str | None) -> Column:
    """True when lower-cased ``text`` split into tokens contains the lower-cased, trimmed term.

    An empty or blank term matches nothing, and null text never matches.
    """
    needle = (term or "").strip().lower()
    if not needle:
        return F.lit(False)
    tokens = F.split(F.lower(text), TOKEN_SEPARATOR)
    return F.coalesce(F.array_contains(tokens, F.lit(needle)), F.lit(False))
