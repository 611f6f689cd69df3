"""Small text helpers shared by the operators that read whole texts inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_CHARS = 1 << 20


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """The whole text in consecutive pieces of about ``size`` characters, cut at spaces.

    A very long text is worked on piece by piece, so that its words never all exist as
    Python objects at once. A text without spaces stays in one piece.
    """
    start = 0
    while len(text) - start > size:
        end = text.find(" ", start + size)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def word_count(text: Column) -> Column:
    """Number of words, a word being a run of characters other than ASCII white space."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
