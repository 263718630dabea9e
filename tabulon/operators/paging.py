"""Page labels for results cut into fixed-size pages (one spreadsheet sheet each).

A result that fits on one page goes to ``page``; a longer one to ``1. page``,
``2. page`` and so on, each full except the last, which is never empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions import rules


def page_number(row_index: Column, page_rows: int) -> Column:
    """1-based page number of a 0-based row index."""
    return (F.floor(row_index / F.lit(page_rows)) + F.lit(1)).cast("bigint")


def page_label(row_index: Column, total_rows: int, page_rows: int = rules.PAGE_ROWS) -> Column:
    """``page`` when everything fits one page, else ``1. page``, ``2. page`` and so on."""
    if total_rows <= page_rows:
        return F.lit(rules.SINGLE_PAGE_NAME)
    return F.concat(page_number(row_index, page_rows).cast("string"), F.lit(". page"))


def page_count(total_rows: int, page_rows: int = rules.PAGE_ROWS) -> int:
    """Pages needed for ``total_rows`` (at least one, even when empty)."""
    return max(1, -(-total_rows // page_rows))
