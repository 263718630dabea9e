"""Published datasets as catalog tables.

A published table is an external Parquet table whose data lives in one
version folder under a publish root. Creating writes the first version and
registers the table with its description and properties in one statement.
Replacing writes a new version folder and then points the table at it with a
single metadata change, so readers see either all old rows or all new rows,
and the table keeps its description and properties. A failed replace leaves
the old version in force; rerunning it writes a fresh version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CERTIFIED_PROPERTY = "certified"
PUBLISH_MODES = ("create", "replace")


class TableExistsError(RuntimeError):
    """Creating a published table that already exists."""
    pass


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _table_location(spark: SparkSession, table: str) -> str:
    for row in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect():
        if row["col_name"] == "Location":
            return row["data_type"]
    raise ValueError(f"table {table} has no location")


def _new_version_path(root: str) -> str:
    return f"{root.rstrip('/')}/version-{uuid.uuid4().hex}"


def create_published(
    df: DataFrame,
    table: str,
    root: str,
    description: str,
    properties: dict[str, str] | None = None,
) -> str:
    """Create ``table`` from ``df`` under ``root``, described and certified.

    Fails without writing anything when the table already exists.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        raise TableExistsError(f"published table {table} already exists")
    path = _new_version_path(root)
    df.write.mode("errorifexists").parquet(path)
    props = {CERTIFIED_PROPERTY: "true", **(properties or {})}
    prop_sql = ", ".join(f"{_quote(k)} = {_quote(v)}" for k, v in props.items())
    spark.sql(
        f"CREATE TABLE {table} USING parquet LOCATION {_quote(path)} "
        f"COMMENT {_quote(description)} TBLPROPERTIES ({prop_sql})"
    )
    return path


def replace_published(df: DataFrame, table: str) -> str:
    """Replace every row of the existing ``table`` with ``df``, matching columns by name.

    The new rows go to a fresh version folder beside the current one; the table
    is then pointed at it in one metadata change, keeping description and
    properties.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        raise ValueError(f"published table {table} does not exist; create it first")
    target = spark.table(table)
    missing = [c for c in target.columns if c not in df.columns]
    if missing:
        raise ValueError(f"rows for {table} lack columns {missing}")
    aligned = df.select(*[df[c].cast(target.schema[c].dataType).alias(c) for c in target.columns])
    current = _table_location(spark, table)
    path = _new_version_path(current.rsplit("/", 1)[0])
    aligned.write.mode("errorifexists").parquet(path)
    spark.sql(f"ALTER TABLE {table} SET LOCATION {_quote(path)}")
    spark.sql(f"REFRESH TABLE {table}")
    return path


def publish(
    df: DataFrame,
    table: str,
    mode: str,
    root: str | None = None,
    description: str | None = None,
) -> str:
    """Publish ``df`` as ``table`` with mode ``create`` or ``replace``; any other mode raises."""
    if mode == "create":
        if root is None or description is None:
            raise ValueError("creating a published table needs a root folder and a description")
        return create_published(df, table, root, description)
    if mode == "replace":
        return replace_published(df, table)
    raise ValueError(f"unknown publish mode {mode!r}; use one of {PUBLISH_MODES}")


def table_properties(spark: SparkSession, table: str) -> dict[str, str]:
    """The table's properties, such as ``certified``."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
