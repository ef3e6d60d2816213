"""Cutting lineage in iterative jobs.

Iterative operators (label propagation, repeated merges) would otherwise grow
their plans every round and recompute from the sources after an executor
loss.  A reliable checkpoint writes the rows to the session's checkpoint
folder, which a cluster places on shared storage, so lost executors never
lose them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from sunledger.plans.workspace import checkpoint_root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise df in the checkpoint folder and return a frame reading it."""
    spark = df.sparkSession
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return df.checkpoint(eager=True)
