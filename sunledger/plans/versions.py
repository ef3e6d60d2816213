"""Versions of the stored readings, each of which readers see whole or not at all.

A store is a folder of batches that are never changed once written:

    readings/batch=<name>/system_id=<id>/   the readings of a batch
    months/batch=<name>/                    their sums by system and month
    versions/<number>.json                  which batch holds each system's current rows

A delivery adds a batch and then one small version file, by a rename that
fails if another writer was first.  Whoever reads meanwhile keeps the version
that they started with.  The version file also names all columns, so no data
file is opened to learn them.  ``retire`` takes old readings out of the store
and keeps their monthly sums, as a batch without readings.  No file is
deleted: ``unused_batches`` tells which batches may be.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, functions as F, types as T

from sunledger.operators.compliance import MONTH_KEY, monthly_sums
from sunledger.plans.workspace import create_file, file_names

UNNAMED = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder for rows of null system_id


@dataclass(frozen=True)
class Version:
    """One state of a store: by batch, the systems whose current rows it holds, and the batches that hold no others.

    ``retired`` lists, by batch, the systems whose readings from before ``keep_from`` exist as sums only.
    """

    number: int
    schema: T.StructType
    systems: dict[str, list[int | None]]
    whole: list[str]
    retired: dict[str, list[int | None]] = field(default_factory=dict)
    keep_from: str | None = None

    def to_json(self) -> str:
        return json.dumps({k: v for k, v in vars(self).items() if k != "number"} | {"schema": self.schema.jsonValue()})

    def without(self, systems: set[int | None]) -> tuple[dict[str, list[int | None]], list[str]]:
        """Its batches and its whole batches once the current rows of some systems lie elsewhere."""
        left = _others(self.systems, systems)
        return left, [b for b in self.whole if left.get(b) == self.systems[b]]


def _others(by_batch: dict[str, list[int | None]], systems: set[int | None]) -> dict[str, list[int | None]]:
    left = {batch: [s for s in ids if s not in systems] for batch, ids in by_batch.items()}
    return {batch: ids for batch, ids in left.items() if ids}


def version_path(root: str, number: int) -> str:
    return f"{root.rstrip('/')}/versions/{number:09d}.json"


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    names = file_names(spark, f"{root.rstrip('/')}/versions")
    return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))


def read_version(spark: SparkSession, root: str, number: int | None = None) -> Version | None:
    """A version of the store, by default the newest; None for a store without versions."""
    numbers = version_numbers(spark, root)
    if number is None and not numbers:
        return None
    number = numbers[-1] if number is None else number
    if number not in numbers:
        raise FileNotFoundError(f"the store at {root} has no version {number}")
    found = json.loads(spark.read.text(version_path(root, number), wholetext=True).first()[0])
    return Version(number, **found | {"schema": T.StructType.fromJson(found["schema"])})


def merged_schema(known: T.StructType, new: T.StructType) -> T.StructType:
    """All columns of both by name.  A column must keep its type, as older files aren't rewritten."""
    fields = {f.name.lower(): f for f in known.fields}
    for field in new.fields:
        old = fields.setdefault(field.name.lower(), T.StructField(field.name, field.dataType))
        if old.dataType != field.dataType:
            raise ValueError(f"column {field.name} is {field.dataType.simpleString()}, but {old.dataType.simpleString()} in the store")
    return T.StructType(list(fields.values()))


def _write_readings(readings: DataFrame, root: str, batch: str) -> set[int | None]:
    """Write the readings and monthly sums of a new batch; returns its systems."""
    spark = readings.sparkSession
    # Adaptive execution cuts a large system's rows into several tasks and packs small systems together.
    (readings.hint("rebalance", "system_id").sortWithinPartitions("system_id", "measured_on")
     .write.partitionBy("system_id").parquet(f"{root}/readings/batch={batch}"))
    stored = spark.read.schema(readings.schema).parquet(f"{root}/readings/batch={batch}")
    monthly_sums(stored).write.parquet(f"{root}/months/batch={batch}")
    return _systems(spark.read.parquet(f"{root}/months/batch={batch}"))


def _systems(rows: DataFrame) -> set[int | None]:
    return {r.system_id for r in rows.select("system_id").distinct().collect()}  # one id a system


def _ordered(systems: set[int | None]) -> list[int | None]:
    return sorted(systems, key=lambda s: (s is None, s))


def add_batch(readings: DataFrame, root: str, name: str) -> Version | None:
    """Store readings as a batch and publish the version in which they replace all older ones of their systems.

    A batch of this name that the newest version still holds whole is not
    written again, so a job may be repeated.  Readings without rows change nothing.
    Sums of retired readings stay, except those of systems whose readings are
    delivered anew from before the time up to which they were retired.
    """
    spark, root = readings.sparkSession, root.rstrip("/")
    before = read_version(spark, root)
    if before and any(b.rpartition("-")[0] == name for b in before.whole):
        return before
    batch = f"{name}-{uuid.uuid4().hex[:12]}"
    delivered = _write_readings(readings, root, batch)
    if not delivered:
        return before
    systems, whole, retired = {batch: _ordered(delivered)}, [batch], {}
    if before:
        left, left_whole = before.without(delivered)
        systems, whole, retired = systems | left, whole + left_whole, before.retired
    if retired:
        stored = spark.read.schema(readings.schema).parquet(f"{root}/readings/batch={batch}")
        retired = _others(retired, _systems(stored.where(_is_older(before.keep_from))))
    schema = merged_schema(before.schema if before else T.StructType(), readings.schema)
    version = Version(before.number + 1 if before else 1, schema, systems, whole, retired, before.keep_from if before else None)
    create_file(spark, version_path(root, version.number), version.to_json())
    return version


def _is_older(keep_from: str) -> Column:
    return F.col("measured_on") < F.lit(keep_from).cast("timestamp_ntz")


def retire(spark: SparkSession, root: str, keep_from: str) -> Version:
    """Publish a version without the readings from before ``keep_from``, whose monthly sums it keeps.

    What remains of the systems concerned is written to a batch of its own, so
    their former batches are no longer used.  A run that stops early publishes
    nothing, and one that finds nothing older changes nothing.
    """
    root = root.rstrip("/")
    before = read_version(spark, root)
    if before is None:
        raise FileNotFoundError(f"there are no stored readings at {root}")
    readings = read_readings(spark, root, before)
    old = readings.where(_is_older(keep_from))
    unique = uuid.uuid4().hex[:12]
    sums = f"retired-{unique}"
    monthly_sums(old).write.parquet(f"{root}/months/batch={sums}")
    concerned = _systems(spark.read.parquet(f"{root}/months/batch={sums}"))
    if not concerned:
        return before
    ids = spark.createDataFrame([(s,) for s in _ordered(concerned)], "id long")
    rest = readings.where(~_is_older(keep_from)).join(ids, F.col("system_id").eqNullSafe(F.col("id")), "left_semi")
    remaining = _write_readings(rest, root, f"kept-{unique}")
    systems, whole = before.without(concerned)
    if remaining:
        systems, whole = systems | {f"kept-{unique}": _ordered(remaining)}, [*whole, f"kept-{unique}"]
    latest = max(keep_from, before.keep_from or keep_from)
    version = Version(before.number + 1, before.schema, systems, whole, before.retired | {sums: _ordered(concerned)}, latest)
    create_file(spark, version_path(root, version.number), version.to_json())
    return version


def read_readings(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The readings of a version.  Only folders of current rows are listed, and a filter on system_id leaves out all others."""
    root = f"{root.rstrip('/')}/readings"
    paths = []
    for batch, ids in version.systems.items():
        folder = f"{root}/batch={batch}"
        paths += [folder] if batch in version.whole else [f"{folder}/system_id={UNNAMED if s is None else s}" for s in ids]
    if not paths:  # all are retired
        return spark.createDataFrame([], version.schema)
    return spark.read.schema(version.schema).option("basePath", root).parquet(*paths).select(*version.schema.names)


def read_months(spark: SparkSession, root: str, version: Version) -> DataFrame:
    """The sums of a version by system and month, without a look at its readings.  Retired readings count as ever."""
    root = f"{root.rstrip('/')}/months"
    batches = version.systems | version.retired
    schema = monthly_sums(spark.createDataFrame([], version.schema)).schema
    months = spark.read.schema(schema.add("batch", "string")).option("basePath", root).parquet(*(f"{root}/batch={b}" for b in batches))
    current = spark.createDataFrame([(b, s) for b, ids in batches.items() for s in ids], "batch string, system_id long")
    sums = [c for c in months.columns if c not in (*MONTH_KEY, "batch")]
    found = months.join(current, ["batch", "system_id"], "left_semi").select(*MONTH_KEY, *sums)
    if not version.retired:
        return found
    return found.groupBy(*MONTH_KEY).agg(*(F.sum(c).alias(c) for c in sums))  # a month may be retired in part


def unused_batches(spark: SparkSession, root: str, keep_versions: int = 1) -> list[str]:
    """Batches that none of the newest versions reads any more."""
    read = [read_version(spark, root, n) for n in version_numbers(spark, root)]
    used = [{*version.systems, *version.retired} for version in read]
    return sorted(set().union(*used) - set().union(*used[-keep_versions:]))
