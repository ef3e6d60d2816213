"""Idempotent keyed sinks for streams: a change log with periodic snapshots.

Every micro-batch writes the complete new rows of the keys it changed to the
partition ``epoch=<batch id>`` of a Parquet log, with dynamic partition
overwrite, so a micro-batch replayed after a failure rewrites exactly its own
partition.  A key may own one row (a monthly aggregate) or many (a system's
outage sessions); the current rows of a key are those of the latest epoch
that wrote it.

Every ``compact_every`` epochs the current table is folded into a snapshot
``v=<epoch>``.  The log is kept in sections ``until=<epoch>`` that each end
with a snapshot.  Readers open the latest committed snapshot and only the
sections after it, so reads stay proportional to the number of keys plus the
recent log, however long the stream has run; older sections and snapshots are
no longer read and may be archived.  A snapshot is derived only from epochs up
to its own, so replaying that epoch rewrites it identically.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sunledger.plans.workspace import child_folders, exists


def _numbers(folders: list[str], prefix: str) -> list[int]:
    """The numbers after the prefix in folder names, in ascending order."""
    return sorted(int(name.removeprefix(prefix)) for name in folders if name.startswith(prefix))


class KeyedLog:
    """A keyed table kept as an epoch-partitioned change log plus snapshots.

    Snapshots are ordered by the key column ``prune_by``, if given, so that reads
    of a few of its values skip most of them.
    """

    def __init__(self, root: str, keys: Sequence[str], schema: T.StructType, compact_every: int = 20, prune_by: str | None = None):
        self.root = root.rstrip("/")
        self.keys = list(keys)
        self.schema = schema
        self.columns = [f.name for f in schema.fields]
        self.compact_every = compact_every
        self.prune_by = prune_by

    def _snapshot(self, version: int) -> str:
        return f"{self.root}/snapshot/v={version}"

    def _section(self, epoch: int) -> str:
        """The part of the log that holds an epoch, named after the snapshot that takes it in."""
        return f"{self.root}/log/until={max(1, -(-epoch // self.compact_every)) * self.compact_every}"

    def _latest_snapshot(self, spark: SparkSession, limit: int | None) -> int | None:
        versions = _numbers(child_folders(spark, f"{self.root}/snapshot"), "v=")
        older = (v for v in reversed(versions) if limit is None or v < limit)
        return next((v for v in older if exists(spark, f"{self._snapshot(v)}/_SUCCESS")), None)

    def _log_after(self, spark: SparkSession, start: int) -> DataFrame | None:
        ends = [end for end in _numbers(child_folders(spark, f"{self.root}/log"), "until=") if end > start]
        if not ends:
            return None
        with_epoch = T.StructType([*self.schema.fields, T.StructField("epoch", T.LongType())])
        log = spark.read.schema(with_epoch).option("basePath", f"{self.root}/log")
        return log.parquet(*map(self._section, ends)).where(F.col("epoch") > F.lit(start))

    def current(self, spark: SparkSession, below: int | None = None, snapshots_before: int | None = None) -> DataFrame:
        """The current rows, as of all epochs (or only those before ``below``).

        ``snapshots_before`` limits the snapshots used, so a snapshot can be
        rebuilt without reading itself.
        """
        limit = snapshots_before if snapshots_before is not None else below
        start = self._latest_snapshot(spark, limit)
        parts = []
        if start is not None:
            parts.append(spark.read.schema(self.schema).parquet(self._snapshot(start)).withColumn("epoch", F.lit(start).cast("long")))
        recent = self._log_after(spark, -1 if start is None else start)
        if recent is not None:
            if below is not None:
                recent = recent.where(F.col("epoch") < F.lit(below))
            parts.append(recent.select(*self.columns, F.col("epoch").cast("long")))
        if not parts:
            return spark.createDataFrame([], self.schema)
        rows = parts[0]
        for p in parts[1:]:
            rows = rows.unionByName(p)
        newest = rows.groupBy(*self.keys).agg(F.max("epoch").alias("epoch"))
        return rows.join(newest, [*self.keys, "epoch"], "left_semi").select(*self.columns)

    def write(self, rows: DataFrame, epoch_id: int) -> None:
        """Record the complete new rows of the keys changed by micro-batch ``epoch_id``."""
        epoch = int(epoch_id)
        (
            rows.select(*self.columns)
            .withColumn("epoch", F.lit(epoch).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(self._section(epoch))
        )
        if epoch > 0 and epoch % self.compact_every == 0:
            folded = self.current(rows.sparkSession, below=epoch + 1, snapshots_before=epoch)
            ordered = folded.orderBy(self.prune_by) if self.prune_by else folded
            ordered.write.mode("overwrite").parquet(self._snapshot(epoch))

    def current_of(self, keys: DataFrame, below: int) -> DataFrame:
        """The current rows of some keys, as of the epochs before ``below``."""
        rows = self.current(keys.sparkSession, below=below)
        if self.prune_by:
            values = keys.agg(F.collect_set(self.prune_by)).first()[0]  # such as the months of a micro-batch
            rows = rows.where(F.col(self.prune_by).isin(values))
        return rows.join(keys, self.keys, "left_semi")



def change_log_writer(log: KeyedLog, transform: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function recording each micro-batch's updated rows in a keyed log."""

    def write(batch: DataFrame, epoch_id: int) -> None:
        log.write(transform(batch) if transform else batch, epoch_id)

    return write


def folding_writer(log: KeyedLog, step: Callable[[DataFrame, DataFrame], DataFrame], touched: Callable[[DataFrame], DataFrame]):
    """foreachBatch function folding each micro-batch into the current rows of the keys it touches.

    ``touched(batch)`` gives the distinct keys of a micro-batch; ``step(previous,
    batch)`` returns the complete new rows of those keys from their previous
    rows.  Only touched keys are read and rewritten.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        try:
            log.write(step(log.current_of(touched(batch), below=int(epoch_id)), batch), epoch_id)
        finally:
            batch.unpersist()

    return write
