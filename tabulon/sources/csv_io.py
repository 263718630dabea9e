"""Headed UTF-8 CSV extracts that round-trip text exactly.

Writing quotes fields that need it and doubles inner quotes, keeps padded
spaces, and writes null and empty text alike as an empty field. Reading takes
every field as text (no type guessing, so ``04`` keeps its zero), allows line
breaks inside quoted fields, and reads an empty field as null; optionally a
list of missing-value tokens also reads as null.

An extract is a folder of part files, each with its own header, written in
parallel; ``multiLine`` reading cannot split a file, so parallelism comes from
the number of parts, and a part holds at most ``PART_ROWS`` rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

PART_ROWS = 200_000
WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
    "quoteAll": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": "",
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "dateFormat": "yyyy-MM-dd",
}
READ_OPTIONS = {
    "header": "true",
    "inferSchema": "false",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def upper_column_names(df: DataFrame) -> DataFrame:
    """The same rows with every column name upper-cased."""
    return df.toDF(*[c.upper() for c in df.columns])


def write_csv_extract(df: DataFrame, path: str, mode: str = "overwrite", keep_empty: bool = False) -> int:
    """Write ``df`` as a headed CSV extract with upper-cased names; return the rows written.

    Empty text and null are both written as an empty field. With ``keep_empty``, empty text is
    written in quotes, so that reading the file tells the two apart.

    The count is an observed metric of the write itself, not a second pass.
    """
    observation = Observation("csv_extract")
    observed = upper_column_names(df).observe(observation, F.count(F.lit(1)).alias("rows"))
    options = WRITE_OPTIONS | ({"emptyValue": '""'} if keep_empty else {})
    observed.write.mode(mode).options(**options).option("maxRecordsPerFile", PART_ROWS).csv(path)
    return int(observation.get["rows"])


def read_csv_strings(spark: SparkSession, path: str, null_tokens: Iterable[str] | None = None,
                     keep_empty: bool = False) -> DataFrame:
    """Read a headed CSV extract with every column as text.

    An empty field reads as null; with ``keep_empty``, a field of two quotes is empty text. With ``null_tokens``, fields equal to one of
    the tokens read as null too; every other field is kept exactly.
    """
    # Any null mark that no field can hold keeps Spark from reading quoted empty text as null.
    options = READ_OPTIONS | ({"nullValue": "\0"} if keep_empty else {})
    df = spark.read.options(**options).csv(path)
    if null_tokens is None:
        return df
    tokens = [F.lit(t) for t in null_tokens]
    return df.select(*[
        F.when(F.col(f"`{c}`").isin(*tokens), F.lit(None).cast("string")).otherwise(F.col(f"`{c}`")).alias(c)
        for c in df.columns
    ])
