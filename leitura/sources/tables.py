"""Reading source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of the Parquet source ``name`` under ``root`` (file or folder)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the Parquet source ``name`` under ``root``."""
    return spark.read.parquet(table_path(root, name))


def source_scan(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a source with every column it has, as discovered at run time.

    The column list comes from the source's own metadata, so columns added
    upstream appear without a code change. Nothing is cast, trimmed or
    filtered; the projection is explicit so later steps see a fixed order.
    """
    df = spark.read.format(fmt).load(path)
    return df.select(*df.columns)


def _fs_status(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(p) if fs.exists(p) else None


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder (on any Hadoop file system)."""
    st = _fs_status(spark, path)
    return bool(st is not None and st.isDirectory())


def stream_location(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """(folder, file name filter) from which to stream source ``name``.

    A source written as a folder of part files is streamed as that folder,
    so files added later are picked up; a single file is streamed from its
    parent folder through a file-name filter.
    """
    path = table_path(root, name)
    if is_folder(spark, path):
        return path, None
    return root.rstrip("/"), f"{name}.parquet"
