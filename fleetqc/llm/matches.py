"""All matches of a pattern in a text, with what lies between them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pieces(text: Column, pattern: str) -> Column:
    """The text cut at the matches: an array of ``gap`` and the ``match`` after it, null after the last gap.

    Null if the text is null or has no match, which costs a single search.
    Matches are the leftmost ones that do not overlap, and never empty.
    """
    cut = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("match"))
    return F.when(text.rlike(pattern), cut.cast("array<struct<gap:string,match:string>>"))
