"""Where jobs keep their outputs, and how tables are replaced safely.

All outputs live under a shared folder: the session's ``spark.checkpoint.dir``
(a cluster-wide path such as HDFS or object storage), or a root the caller
passes.  Nothing is written to a machine-local temporary folder.

A search table is *replaced* by publishing a new version next to the old
ones (``<root>/version=000002``) and never by deleting or overwriting files in
place, so readers of the previous version keep working and a failed rebuild
leaves the last good version current.  A version counts only once Spark's
commit protocol has written its ``_SUCCESS`` marker.  Old versions are left
for the operator's retention policy.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid

from pyspark.sql import DataFrame, SparkSession

_VERSION_RE = re.compile(r"^version=(\d+)$")


def work_root(spark: SparkSession) -> str:
    """The shared working folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    base = (root or work_root(spark)).rstrip("/")
    return f"{base}/seekframe/{job}/{stamp}-{uuid.uuid4().hex[:10]}"


class FileSystem:
    """Listing and existence checks through Hadoop's FileSystem API."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, p: str):
        return self._jvm.org.apache.hadoop.fs.Path(p)

    def _fs(self, p: str):
        return self._path(p).getFileSystem(self._conf)

    def exists(self, p: str) -> bool:
        return bool(self._fs(p).exists(self._path(p)))

    def children(self, p: str) -> list[str]:
        """Names of the entries directly under ``p`` (empty if it is missing)."""
        if not self.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs(p).listStatus(self._path(p))]

    def committed(self, p: str) -> bool:
        return self.exists(f"{p.rstrip('/')}/_SUCCESS")


def write_once(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to the shared work folder and read back, so that every
    reader sees the same rows and none computes them again."""
    path = new_run_dir(df.sparkSession, job)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def versions(spark: SparkSession, root: str) -> list[int]:
    fs = FileSystem(spark)
    out = []
    for name in fs.children(root):
        m = _VERSION_RE.match(name)
        if m and fs.committed(f"{root}/{name}"):
            out.append(int(m.group(1)))
    return sorted(out)


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/version={version:06d}"


def next_version_path(spark: SparkSession, root: str) -> str:
    """Path of the version after all that exist at ``root``, finished or not."""
    taken = [int(m.group(1)) for m in (_VERSION_RE.match(n) for n in FileSystem(spark).children(root)) if m]
    return version_path(root, (max(taken) + 1) if taken else 1)


def publish_version(df: DataFrame, root: str) -> str:
    """Write ``df`` as the next version of the table at ``root``; return its path."""
    path = next_version_path(df.sparkSession, root)
    df.write.mode("errorifexists").parquet(path)
    return path


def current_path(spark: SparkSession, root: str) -> str | None:
    vs = versions(spark, root)
    return version_path(root, vs[-1]) if vs else None


def read_current(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """The latest committed version of the table at ``root``."""
    path = current_path(spark, root)
    if path is None:
        raise FileNotFoundError(f"no committed version under {root}")
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path)
