"""Day-first timestamp parsing without time zones or format guessing.

Accepted texts: ``d.M.yyyy`` with a one- or two-digit day and month and a
four-digit year, optionally followed by `` H:m`` and optionally ``:s``; or ISO
``yyyy-MM-dd HH:mm:ss``. Anything else, including impossible dates such as
``31.02.2021 10:00``, gives null. The shape is checked with a pattern, the
parts are split out once, and the timestamp is built from them, so the session
time zone plays no part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DAY_FIRST = r"^[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}(?: [0-9]{1,2}:[0-9]{1,2}(?::[0-9]{1,2})?)?\z"
ISO = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_SEPARATORS = r"[-.: ]"


def _parts(text: Column) -> Column:
    """The numeric parts as year, month, day, hour, minute, second; null if the shape is wrong."""
    return F.when(text.rlike(DAY_FIRST), F.concat(F.lit("d"), text)).when(
        text.rlike(ISO), F.concat(F.lit("i"), text))


def _split(tagged: Column) -> Column:
    return F.split(F.substring(tagged, 2, 64), _SEPARATORS)


def _build(tagged: Column, parts: Column) -> Column:
    def part(i: int) -> Column:
        return F.coalesce(F.try_element_at(parts, F.lit(i)), F.lit("0")).cast("int")

    day_first = F.try_make_timestamp_ntz(part(3), part(2), part(1), part(4), part(5), part(6))
    iso = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), part(6))
    kind = F.substring(tagged, 1, 1)
    # make_timestamp rolls second 60 into the next minute; such a time is not valid text.
    valid_second = part(6) < F.lit(60)
    return F.when((kind == F.lit("d")) & valid_second, day_first).when(
        (kind == F.lit("i")) & valid_second, iso).otherwise(F.lit(None).cast("timestamp_ntz"))


def parse_day_first(text: Column) -> Column:
    """Parse day-first (or ISO) text to ``timestamp_ntz``; null when it cannot be read.

    For a column that is itself expensive to compute, prefer ``with_day_first``,
    which evaluates it once.
    """
    tagged = _parts(text)
    return _build(tagged, _split(tagged))


def with_day_first(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: ``text`` parsed day-first, with ``text`` and its shape check evaluated once per row."""
    tagged, parts = f"__{name}_tagged", f"__{name}_parts"
    return (
        df.withColumn(tagged, _parts(text))
        .withColumn(parts, _split(F.col(tagged)))
        .withColumn(name, _build(F.col(tagged), F.col(parts)))
        .drop(tagged, parts)
    )


def parse_each_day_first(texts: Column) -> Column:
    """An array of ``d.M.yyyy H:m`` texts as timestamps; null where a text is anything else."""
    parts = F.transform(texts, lambda text: F.when(text.rlike(DAY_FIRST), F.split(text, _SEPARATORS).cast("array<int>")))
    return F.transform(parts, lambda p: F.try_make_timestamp_ntz(
        F.get(p, F.lit(2)), F.get(p, F.lit(1)), F.get(p, F.lit(0)), F.get(p, F.lit(3)), F.get(p, F.lit(4)), F.lit(0)))
