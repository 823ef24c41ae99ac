"""Reading and writing the Parquet tables, and the shared working folder.

Raw tables are read with their declared schema so that a file with extra or re-typed
columns fails loudly instead of silently changing a plan. Outputs are written with
``overwrite`` so that a rerun replaces earlier output rather than adding to it.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from kpiwatch.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one raw table of ``base_dir`` with its declared schema."""
    reader = spark.read
    schema = TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Write ``df`` as Parquet; facts are partitioned (by date) so later reads prune."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared working folder, as named by ``spark.checkpoint.dir``.

    On a cluster the setting must point at shared storage. Only a local session without
    the setting gets a fresh folder of its own, which is then registered as the
    checkpoint folder so that ``checkpoint()`` works too.
    """
    sc = spark.sparkContext
    conf = sc.getConf().get("spark.checkpoint.dir", None)
    if conf:
        return conf
    app = sc.applicationId
    if app in _LOCAL_DIRS:
        return _LOCAL_DIRS[app]
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running kpiwatch jobs")
    path = tempfile.mkdtemp(prefix="kpiwatch-")
    sc.setCheckpointDir(os.path.join(path, "rdd-checkpoints"))
    _LOCAL_DIRS[app] = path
    return path


# Working folders created for local sessions that had no checkpoint setting, by application.
_LOCAL_DIRS: dict[str, str] = {}


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each execution that starts here as soon as it ends."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name, "false")
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back, which cuts its lineage.

    Unlike a checkpoint, which computes its last stage once to count it and again to save it,
    this computes ``df`` once, and columns take less room than serialized rows. What was shuffled
    on the way is deleted at once, so a job of many steps needs the disk of its largest one.
    """
    path = new_run_dir(df.sparkSession, purpose)
    with _shuffles_freed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


class Scratch:
    """Tables that a job of several steps stores for itself: they are emptied when it ends, or before with :meth:`emptied`."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark, self._folder, self._full = spark, new_run_dir(spark, purpose), set()

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self.emptied(*self._full)

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """:func:`written` under ``name``, which isn't to be in use."""
        path = os.path.join(self._folder, name)
        self._full.add(name)
        with _shuffles_freed(self._spark):
            df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def emptied(self, *names: str) -> None:
        """Free the disk of the tables of these names, if they were stored."""
        for name in self._full.intersection(names):
            write_table(self._spark.range(0, 0, 1, 1), os.path.join(self._folder, name))
            self._full.discard(name)
