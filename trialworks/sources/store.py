"""The table store: written tables that later jobs read instead of recomputing.

A store scope is a fingerprint of the input tables (path, size, modification
time) and of this package's code, so a changed input or a new release never
reads a stale table. Every write makes a new version in a folder of its own;
Spark's commit protocol publishes it by its ``_SUCCESS`` marker, and readers
take the newest complete version.
"""

from __future__ import annotations

import hashlib
import os
import time
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from trialworks.session import store_root
from trialworks.sources.tables import table_path

_PACKAGE_DIR = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))


def _code_version() -> str:
    digest = hashlib.sha1()
    for folder, _, files in sorted(os.walk(_PACKAGE_DIR)):
        for name in sorted(files):
            if name.endswith((".py", ".sql")):
                with open(os.path.join(folder, name), "rb") as handle:
                    digest.update(name.encode())
                    digest.update(handle.read())
    return digest.hexdigest()[:12]


CODE_VERSION = _code_version()


def hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def path_signature(spark: SparkSession, path: str) -> str:
    fs, hpath = hadoop_path(spark, path)
    if not fs.exists(hpath):
        return f"{path}:missing"
    status = fs.getFileStatus(hpath)
    summary = fs.getContentSummary(hpath)
    return f"{path}:{summary.getLength()}:{summary.getFileCount()}:{status.getModificationTime()}"


def input_scope(spark: SparkSession, data_dir: str, tables: Iterable[str], extra: str = "") -> str:
    """Fingerprint of the named input tables, the code and any parameters."""
    digest = hashlib.sha1(CODE_VERSION.encode())
    for name in sorted(set(tables)):
        digest.update(path_signature(spark, table_path(data_dir, name)).encode())
    digest.update(extra.encode())
    return digest.hexdigest()[:16]


class TableStore:
    """Named Parquet tables under one scope folder of the store root."""

    def __init__(self, spark: SparkSession, scope: str, root: str | None = None):
        self.spark = spark
        self.root = (root or store_root(spark)).rstrip("/")
        self.scope = scope

    def path(self, name: str) -> str:
        return f"{self.root}/{self.scope}/{name}"

    def _newest(self, name: str) -> str | None:
        """Folder of the table's newest complete version."""
        fs, folder = hadoop_path(self.spark, self.path(name))
        done = fs.globStatus(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "v*/_SUCCESS"))
        return max((str(f.getPath().getParent()) for f in done or []), default=None)

    def complete(self, name: str) -> bool:
        return self._newest(name) is not None

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self._newest(name))

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the table's newest version and return the written table read back.

        Older versions stay, so frames that still read them go on working; a stop during the write leaves the
        version before it in place. Old versions may be removed by age once no job reads them."""
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path(name)}/v{time.time_ns():020d}")
        return self.read(name)

    def get_or_build(self, name: str, build: Callable[[], DataFrame],
                     partition_by: list[str] | None = None) -> DataFrame:
        """Read the stored table when complete, else build, write and read it."""
        if self.complete(name):
            return self.read(name)
        return self.write(build(), name, partition_by)
