"""Tables and files that a job keeps on storage shared by all machines."""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from sunledger.plans.workspace import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write df as Parquet to a fresh shared folder and return a frame that reads it.

    Later steps then read rows that survive the loss of any executor, and the
    work behind df is done once however often the result is used.
    """
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for files that tasks write themselves."""
    folder = run_folder(spark, name)
    files, path = located(folder)
    files.create_dir(path, recursive=True)
    return folder


def located(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that serves a path or URI, and the path within it."""
    return fs.FileSystem.from_uri(arrow_uri(path))


def arrow_uri(path: str) -> str:
    """A path as Spark names it in the form that Arrow understands."""
    scheme, colon, rest = path.partition(":")
    if scheme in ("s3a", "s3n"):
        return "s3:" + rest
    if scheme == "dbfs":  # mounted as a local folder on every machine
        return "/dbfs/" + rest.lstrip("/")
    if scheme == "file" and not rest.startswith("//"):
        return "file://" + rest
    return path
