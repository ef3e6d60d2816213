"""Where jobs keep what they write: the cluster's shared checkpoint folder.

Jobs that write tables (the report, stored readings, streaming checkpoints)
put them under the folder named by ``spark.checkpoint.dir``, which a cluster
sets to shared storage.  Each run takes a fresh sub-folder, so concurrent or
repeated runs never overwrite each other's scratch data.  Only a local-mode
session without that setting gets a folder of its own under the system's
temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set one only for a local session that has none."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    master = sc.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs that write"
        )
    root = tempfile.mkdtemp(prefix="sunledger-checkpoints-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the checkpoint root."""
    root = checkpoint_root(spark)
    return _join(root, f"{name}-{uuid.uuid4().hex[:12]}")


def _join(root: str, leaf: str) -> str:
    if "://" in root:
        return root.rstrip("/") + "/" + leaf
    return os.path.join(root, leaf)


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when path names an existing folder on the session's file system."""
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under path; empty when path does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isDirectory()]


MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, path: str) -> None:
    """Leave a commit marker in a folder a job has finished writing.

    Dynamic partition overwrites leave no marker of their own; restartable
    jobs write this one after such a write completes and test for it (or for
    Spark's own marker) before redoing the step.
    """
    fs, _ = _fs(spark, path)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path.rstrip("/") + "/" + MARKER)
    fs.create(marker, True).close()


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a write to path finished: Spark's _SUCCESS or our commit marker is there."""
    root = path.rstrip("/")
    return exists(spark, root + "/_SUCCESS") or exists(spark, root + "/" + MARKER)


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under path; empty when path does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath) if s.isFile()]


def create_file(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that others see complete or not at all; raise FileExistsError if it exists."""
    folder, _, name = path.rpartition("/")
    fs, draft = _fs(spark, f"{folder}/.{name}.{uuid.uuid4().hex}")
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    sc = spark.sparkContext
    hadoop = sc._jvm.org.apache.hadoop.fs
    no_options = sc._gateway.new_array(getattr(hadoop, "Options$Rename"), 0)
    try:
        hadoop.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration()).rename(draft, hadoop.Path(path), no_options)
    except Exception as err:
        fs.delete(draft, False)
        if "AlreadyExists" in str(err):
            raise FileExistsError(f"{path} was written by another job; run this one again") from err
        raise
