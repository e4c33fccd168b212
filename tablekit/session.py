"""Session and storage helpers shared by the jobs."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

#: The folders that the running chain of steps has written so far.
_chain: ContextVar[list[str] | None] = ContextVar("chain", default=None)

# Settings every job relies on: adaptive execution (runtime broadcast of small
# sides, skew-join splitting, partition coalescing) and a fixed time zone.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app_name: str = "tablekit",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the jobs expect."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for intermediate tables and checkpoints.

    Taken from ``spark.checkpoint.dir``. Only a local session may do without
    one: a fresh folder is created and registered for it. On a cluster a
    missing setting is an error, as executors would write to their own disks.
    """
    sc = spark.sparkContext
    registered = sc._jsc.sc().getCheckpointDir()
    registered = registered.get() if registered.isDefined() else None
    path = spark.conf.get("spark.checkpoint.dir", None) or registered
    if not path:
        if not sc.master.split("[")[0] == "local":
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        path = tempfile.mkdtemp(prefix="tablekit-ckpt-")
        delete_at_exit(spark, path)
        spark.conf.set("spark.checkpoint.dir", path)
    if not registered:
        sc.setCheckpointDir(path)
    return path


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Have a folder that this run made removed when the driver's JVM ends,
    so that results which still read it stay usable until then. Within
    ``store_steps`` it goes as soon as the step's result is stored."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).deleteOnExit(target)
    if _chain.get() is not None:
        _chain.get().append(path)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique path under the shared folder for one run of one job."""
    return os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize_shared(df, name: str):
    """Write ``df`` as Parquet to a new folder under the shared folder and
    read it back: cuts the lineage (a lost executor does not force a
    recomputation from the sources) and lets several branches of a job read
    one computed table instead of recomputing it. The copy goes when the
    driver ends."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)


def store_steps(df: DataFrame, steps: Iterable[tuple[str, Callable[[DataFrame], DataFrame]]]) -> DataFrame:
    """Apply named steps in turn, each to the stored result of the one before.

    Once a step's result is written, its input (if a step made it) and every
    table that the step stored on the way are removed, so that a long chain
    needs room for one step only. A step must therefore not hand tables that it
    stored to anything but its own result. ``df`` itself is never removed.
    """
    spark = df.sparkSession
    shared_dir(spark)  # made first, so that the folder itself isn't part of the chain
    written: list[str] = []
    outer = _chain.set(written)
    try:
        for name, step in steps:
            df = materialize_shared(step(df), name)
            for path in written[:-1]:
                target = spark._jvm.org.apache.hadoop.fs.Path(path)
                target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
            del written[:-1]
    finally:
        _chain.reset(outer)
    if _chain.get() is not None:
        _chain.get().extend(written)
    return df


def checkpoint_shared(df):
    """Eager ``checkpoint`` into the shared checkpoint folder (registered
    from ``spark.checkpoint.dir``, or a local one in a local run): the table
    is computed once and later uses read it back, also after a lost executor."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)
