"""Transfusion expressions: lab readings from free text and product classes.

Lab readings keep the audit's long-standing reading rules on purpose: the
first ``LABEL = number`` anywhere in the history wins, labels are not anchored
to a word start (``SGPT = 40`` reads as PT 40, while ``aPTT = 31`` gives no
PT), and only a dot is a decimal mark, so ``INR = 1,8`` reads as 1.0. A
decimal comma can therefore flip the plasma verdict.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabulon.functions import rules
from tabulon.functions.timeparse import parse_each_day_first


def lab_value(history: Column, label: str) -> Column:
    """The number of the first ``label = number`` in ``history``, as a double."""
    pattern = rules.LAB_VALUE_PATTERN.format(label=re.escape(label))
    return F.nullif(F.regexp_extract(history, pattern, 1), F.lit("")).cast("double")


def history_time_text(history: Column) -> Column:
    """The first date and time written in ``history``, as text; null if there is none."""
    return F.nullif(F.regexp_extract(history, rules.HISTORY_TIME_PATTERN, 0), F.lit(""))


def newest_reading(history: Column, label: str, until: Column, hours: int) -> Column:
    """The latest reading of ``label`` in the ``hours`` up to ``until``: a struct of ``time`` and ``value``.

    A reading's time is the nearest one written before it; readings without a time, or with
    an impossible one, are left out. Among equal times the last in the text counts. Both
    fields are null if no reading is left.
    """
    # A label is matched without using up its text, as its number may belong to the next time.
    pattern = F.lit(f"({rules.ENTRY_TIME_PATTERN})|(?={rules.LAB_VALUE_PATTERN.format(label=re.escape(label))})")
    steps = F.arrays_zip(
        parse_each_day_first(F.regexp_extract_all(history, pattern, F.lit(1))).alias("time"),
        F.regexp_extract_all(history, pattern, F.lit(2)).alias("number"))
    no_time = F.lit(None).cast("timestamp_ntz")
    start = F.struct(no_time.alias("near"), no_time.alias("time"), F.lit(None).cast("double").alias("value"))

    def step(best: Column, found: Column) -> Column:
        near, time = best["near"], best["time"]
        is_reading = found["number"] != F.lit("")
        recent = (near <= until) & (near >= until - F.make_dt_interval(hours=F.lit(hours)))
        better = is_reading & F.coalesce(recent & (time.isNull() | (near >= time)), F.lit(False))
        return F.struct(
            F.when(is_reading, near).otherwise(found["time"]).alias("near"),
            F.when(better, near).otherwise(time).alias("time"),
            F.when(better, found["number"].try_cast("double")).otherwise(best["value"]).alias("value"))

    return F.aggregate(steps, start, step, lambda best: F.struct(best["time"].alias("time"), best["value"].alias("value")))


def timed_readings(history: Column, label: str, number: str) -> Column:
    """All readings in ``history`` as an array of ``lab``, ``time`` and ``number`` text.

    ``label`` and ``number`` are patterns. A reading's time is the nearest one written before it, or
    null if that is impossible or missing.
    """
    # A number is matched without using up its text, as it may belong to the next time.
    pattern = F.lit(f"({rules.ENTRY_TIME_PATTERN})|({label}) = (?=({number}))")
    steps = F.arrays_zip(
        parse_each_day_first(F.regexp_extract_all(history, pattern, F.lit(1))).alias("time"),
        F.regexp_extract_all(history, pattern, F.lit(2)).alias("lab"),
        F.regexp_extract_all(history, pattern, F.lit(3)).alias("number"))
    start = F.struct(F.lit(None).cast("timestamp_ntz").alias("near"),
                     F.array().cast("array<struct<lab:string,time:timestamp_ntz,number:string>>").alias("found"))

    def step(held: Column, next_: Column) -> Column:
        reading = F.struct(next_["lab"].alias("lab"), held["near"].alias("time"), next_["number"].alias("number"))
        return F.when(next_["lab"] == "", F.struct(next_["time"].alias("near"), held["found"].alias("found"))).otherwise(
            F.struct(held["near"].alias("near"), F.concat(held["found"], F.array(reading)).alias("found")))

    return F.aggregate(steps, start, step, lambda held: held["found"])


def mentions(text: Column, needle: str) -> Column:
    """Case-sensitive literal containment; false for null text."""
    return F.coalesce(text.contains(F.lit(needle)), F.lit(False))


def matches_any(text: Column, needles) -> Column:
    """True when ``text`` contains any of ``needles`` (case-sensitive); false for null."""
    out = F.lit(False)
    for needle in needles:
        out = out | mentions(text, needle)
    return out


def is_stale(age: Column) -> Column:
    """Evidence strictly older than the stale limit; null ages are not stale."""
    limit = F.make_dt_interval(hours=F.lit(rules.STALE_AFTER_HOURS))
    return F.coalesce(age > limit, F.lit(False))


def hospital_from_file(file_name: Column) -> Column:
    """The file name without one trailing ``.xlsx``; other names stay unchanged."""
    suffix = rules.WORKBOOK_SUFFIX
    return F.when(
        file_name.endswith(F.lit(suffix)),
        file_name.substr(F.lit(1), F.length(file_name) - F.lit(len(suffix))),
    ).otherwise(file_name)
