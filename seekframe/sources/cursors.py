"""The backfill cursor log: which source ids an index has already copied.

Saves are appended as new files, never rewritten, so the log is its own
history.  The current cursor of an index is the save with the latest
``saved_at``; ties go to the highest ``last_id``.  A log can start from an
existing table of saves (``seed``), which is read but never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seekframe.sources.storage import FileSystem
from seekframe.sources.tables import INDEX_CURSORS


class CursorLog:
    def __init__(self, spark: SparkSession, root: str, seed: DataFrame | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed
        # Latest save seen per index by this object, so saving needs no read.
        self._latest: dict[str, tuple[int, dt.datetime]] = {}

    def saves(self) -> DataFrame:
        """Every save: the seed's and this log's."""
        parts = []
        if self.seed is not None:
            parts.append(self.seed.select(*INDEX_CURSORS.fieldNames()))
        if FileSystem(self.spark).exists(self.root):
            parts.append(self.spark.read.schema(INDEX_CURSORS).parquet(self.root))
        if not parts:
            return self.spark.createDataFrame([], INDEX_CURSORS)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def latest(self) -> DataFrame:
        """One row per index: its current cursor."""
        w = Window.partitionBy("index_name").orderBy(F.col("saved_at").desc(), F.col("last_id").desc())
        return (
            self.saves()
            .withColumn("_n", F.row_number().over(w))
            .where(F.col("_n") == 1)
            .drop("_n")
        )

    def _current_row(self, index_name: str):
        return (
            self.saves()
            .where(F.col("index_name") == index_name)
            .orderBy(F.col("saved_at").desc(), F.col("last_id").desc())
            .select("last_id", "saved_at")
            .first()
        )

    def current(self, index_name: str) -> int | None:
        row = self._current_row(index_name)
        if row is None:
            return None
        self._latest[index_name] = (int(row["last_id"]), row["saved_at"])
        return int(row["last_id"])

    def _next_time(self, index_name: str) -> dt.datetime:
        """Now, or just after the index's latest save if that is later."""
        if index_name not in self._latest:
            self.current(index_name)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        if index_name in self._latest:
            now = max(now, self._latest[index_name][1] + dt.timedelta(microseconds=1))
        return now

    def save(self, index_name: str, last_id: int) -> None:
        """Append a save that is strictly later than every earlier one."""
        now = self._next_time(index_name)
        row = self.spark.createDataFrame([(index_name, int(last_id), now)], INDEX_CURSORS)
        row.coalesce(1).write.mode("append").parquet(self.root)
        self._latest[index_name] = (int(last_id), now)

    def save_in_order(self, index_name: str, saves: DataFrame, last_id: int, count: int) -> None:
        """Append ``count`` saves at once: ``place`` from 0 and ``last_id``, each
        a microsecond after the one before; the last one is ``last_id``."""
        now = self._next_time(index_name)
        after = F.make_dt_interval(secs=(F.col("place") / 1_000_000).cast("decimal(18,6)"))
        rows = saves.select(F.lit(index_name).alias("index_name"), F.col("last_id").cast("bigint").alias("last_id"), (F.lit(str(now)).cast("timestamp_ntz") + after).alias("saved_at"))
        rows.write.mode("append").parquet(self.root)
        self._latest[index_name] = (int(last_id), now + dt.timedelta(microseconds=count - 1))
