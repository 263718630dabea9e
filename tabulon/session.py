"""Session helpers: a configured SparkSession and a shared scratch folder.

Jobs that must cut lineage or stage intermediate files write under the folder
the cluster names in ``spark.checkpoint.dir``. On a local session without that
setting a private temporary folder is created once and registered, so tests and
laptops work without configuration; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "tabulon", master: str | None = None, **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the running session. Only a local-mode
    session may fall back to a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        root = tempfile.mkdtemp(prefix="tabulon-")
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the checkpoint root for one run's outputs."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def filesystem(uri: str):
    """The pyarrow file system and path for a local path or a cluster URI (``hdfs://``, ``s3://``...)."""
    from pyarrow import fs as pafs

    if "://" in uri:
        return pafs.FileSystem.from_uri(uri)
    return pafs.LocalFileSystem(), uri[len("file:"):] if uri.startswith("file:") else uri


def hadoop_path(spark: SparkSession, path: str):
    """A Hadoop ``Path`` and its file system, to look at folders as Spark sees them."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def write_bytes(uri: str, data: bytes) -> None:
    """Write a small file to a local or cluster file system path."""
    filesystem_, path = filesystem(uri)
    filesystem_.create_dir(path.rsplit("/", 1)[0], recursive=True)
    with filesystem_.open_output_stream(path) as out:
        out.write(data)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the session's Python workers.

    Jobs that run Python on executors (workbook codecs, grouped Arrow
    functions) call this once per session; the package is zipped into the
    checkpoint root and added with ``addPyFile``.
    """
    import io
    import pathlib
    import zipfile

    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package = pathlib.Path(__file__).resolve().parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for path in sorted(package.rglob("*")):
            if path.is_file() and "__pycache__" not in path.parts:
                zf.write(path, str(path.relative_to(package.parent)))
    target = f"{checkpoint_root(spark)}/code-{uuid.uuid4().hex[:12]}/{package.name}.zip"
    write_bytes(target, buffer.getvalue())
    sc.addPyFile(target)
    _SHIPPED.add(sc.applicationId)
