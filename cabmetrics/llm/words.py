"""Words of a text, as every text operator here counts them.

A word is a maximal run of characters other than the space and the ASCII
controls tab to carriage return.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACING = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of ``text`` in order; none for a missing or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACING), "")


def word_count(text: Column) -> Column:
    return F.size(words(text)).cast("long")


def blocks(texts: Iterable[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """``texts`` in order, missing ones as empty, in lists that end once they hold ``size`` characters."""
    block, held = [], 0
    for text in texts:
        block.append(text or "")
        held += len(block[-1])
        if held >= size:
            yield block
            block, held = [], 0
    if block:
        yield block
