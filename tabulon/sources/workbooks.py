"""Folders of ``.xlsx`` workbooks as DataFrames, and DataFrames as workbooks.

Scanning lists the workbooks directly inside a folder (exact, case-sensitive
``.xlsx`` suffix, no subfolders), reads their bytes with Spark's
``binaryFile`` source, one file per task, and decodes them in Python workers
with ``mapInArrow``. Decoding is the expensive step, so the decoded rows are
checkpointed once and every later output reads the checkpoint.

Exporting writes one workbook per group and page: a task writes the sorted rows
of a page as they come, under a temporary name, and renames the file into place, so a
retried task never leaves a half-written workbook.

Executors must be able to import this package.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions import labs, rules
from tabulon.session import filesystem as open_filesystem
from tabulon.session import scratch_path, ship_package
from tabulon.sources import xlsx

_BATCH_ROWS = 20_000


def _file_name(path_col):
    return F.regexp_extract(path_col, r"([^/]+)$", 1)


def _require_readable(spark: SparkSession, folder: str) -> list[str]:
    """Names of the folder's spreadsheet files; fails if it does not exist or Spark would skip one.

    Spark's file sources leave out names that start with an underscore.
    """
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(path):
        raise FileNotFoundError(f"no such workbook folder: {folder}")
    names = [f.getPath().getName() for f in files.listStatus(path) if f.isFile()]
    names = [name for name in names if name.endswith((".xlsx", ".xls")) and not name.startswith(".")]
    skipped = sorted(name for name in names if name.startswith("_"))
    if skipped:
        raise ValueError(f"{len(skipped)} workbooks start with an underscore and would be skipped, rename them: {skipped[:5]}")
    return names


def list_workbooks(spark: SparkSession, folder: str) -> DataFrame:
    """Spreadsheet files directly in ``folder``: path, file name, format and hospital.

    Only file metadata is read here, never the contents. A missing folder is an error.
    """
    if not _require_readable(spark, folder):
        return spark.createDataFrame([], "path string, file_name string, format string, hospital string")
    files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.{{xlsx,xls}}").select("path")
    name = _file_name(F.col("path"))
    return files.select(
        "path", name.alias("file_name"),
        F.when(name.endswith(rules.WORKBOOK_SUFFIX), "xlsx").otherwise("xls").alias("format"),
        labs.hospital_from_file(name).alias("hospital"),
    )


def legacy_workbooks(listing: DataFrame) -> list[str]:
    """Names of all legacy ``.xls`` workbooks in a listing."""
    return [row["file_name"] for row in listing.where("format = 'xls'").select("file_name").orderBy("file_name").collect()]


def require_xlsx(listing: DataFrame) -> DataFrame:
    """Fail and name every legacy ``.xls`` workbook when a listing holds any; otherwise return it."""
    if legacy := legacy_workbooks(listing):
        raise ValueError(f"{len(legacy)} legacy .xls workbooks cannot be read, convert them to .xlsx: {', '.join(legacy)}")
    return listing


def _decoder(columns: Sequence[str]):
    schema = pa.schema([("hospital", pa.string())] + [(c, pa.string()) for c in columns])

    def decode(batches):
        for batch in batches:
            paths = batch.column("path").to_pylist()
            contents = batch.column("content")
            for i, path in enumerate(paths):
                name = path.rsplit("/", 1)[-1]
                hospital = name[: -len(rules.WORKBOOK_SUFFIX)] if name.endswith(rules.WORKBOOK_SUFFIX) else name
                buffer = []
                for row in xlsx.read_table(contents[i].as_py(), columns):
                    buffer.append([hospital, *row])
                    if len(buffer) >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*buffer))), schema=schema)
                        buffer = []
                if buffer:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(col, type=pa.string()) for col in zip(*buffer)], schema=schema)

    return decode, schema


def scan_workbooks(spark: SparkSession, folder: str, columns: Sequence[str]) -> DataFrame:
    """Rows of every ``.xlsx`` workbook directly in ``folder``, tagged with ``hospital``.

    The first sheet's first row is the header; cells are read as text and
    matched to ``columns`` by header name. A header-only workbook adds no row.
    Fails clearly when a legacy ``.xls`` workbook is present.
    """
    listed = require_xlsx(list_workbooks(spark, folder))
    decode, schema = _decoder(list(columns))
    ddl = ", ".join(f"`{f.name}` string" for f in schema)
    if not listed.take(1):
        return spark.createDataFrame([], ddl)
    ship_package(spark)
    conf = spark.conf
    saved = conf.get("spark.sql.files.openCostInBytes")
    # A file's opening cost equal to a whole partition puts each workbook in its own task.
    conf.set("spark.sql.files.openCostInBytes", conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        files = spark.read.format("binaryFile").load(f"{folder.rstrip('/')}/*.xlsx").select("path", "content")
        return files.mapInArrow(decode, ddl).checkpoint(eager=True)
    finally:
        conf.set("spark.sql.files.openCostInBytes", saved)


def _writer(out_dir: str, header: Sequence[str], labels: dict[str, str]):
    """Writes each run of rows with the same group and page as a workbook, while the rows pass by."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = open_filesystem(out_dir)
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for (key, page), cells in groupby(rows, key=itemgetter(0, 1)):
            folder = f"{root}/{str(key).replace('/', '_')}"
            filesystem.create_dir(folder, recursive=True)
            final = f"{folder}/{page}.xlsx"
            temporary = f"{folder}/.{page}.{uuid.uuid4().hex}.tmp"
            with filesystem.open_output_stream(temporary) as stream:
                written = xlsx.write_workbook(stream, page, [labels.get(c, c) for c in header], map(itemgetter(slice(2, None)), cells))
            filesystem.move(temporary, final)
            yield pa.RecordBatch.from_pydict(
                {"group": pa.array([key], pa.string()), "page": [page], "row_count": [written], "path": [final]})

    return write


def export_workbooks(rows: DataFrame, group: str, out_dir: str, columns: Sequence[str],
                     labels: dict[str, str] | None = None) -> DataFrame:
    """Write one workbook per ``group`` value and ``page`` under ``out_dir/<group>/<page>.xlsx``.

    ``rows`` must carry ``group``, ``page`` and ``row_index``; each workbook
    holds ``row_index`` then ``columns``, headed by ``labels`` where given. Spark sorts the rows
    and a task writes them as they come, so its memory does not grow with the sheet.
    Returns the manifest: group, page, row count and path of every workbook. The files are
    written once, before this returns; reading the manifest does not write them again.
    """
    ship_package(rows.sparkSession)
    header = ["row_index", *columns]
    manifest = f"`{group}` string, page string, row_count bigint, path string"
    ordered = rows.select(F.col(group).cast("string").alias("group"), "page", *header) \
        .repartition("group", "page").sortWithinPartitions("group", "page", "row_index")
    written = ordered.mapInArrow(_writer(out_dir, header, dict(labels or {})), "group string, page string, row_count bigint, path string")
    path = scratch_path(rows.sparkSession, "workbook-manifest")
    written.withColumnRenamed("group", group).write.parquet(path)
    return rows.sparkSession.read.schema(manifest).parquet(path)
