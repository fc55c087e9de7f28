"""Session helpers: time zones, shared scratch folders and table loading."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

TZ_KEY = "spark.sql.session.timeZone"
SPREAD_KEY = "spark.mailrake.spreadScans"


def zone_session(spark: SparkSession, zone: str = "UTC") -> SparkSession:
    """Return a session whose time zone is ``zone``.

    Formatting and calendar functions follow the session zone, so jobs that print local
    times run in a child session with the zone set; the caller's session is left alone.
    """
    if spark.conf.get(TZ_KEY) == zone:
        return spark
    child = spark.newSession()
    child.conf.set(TZ_KEY, zone)
    return child


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a local
    session without the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    configured = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running mailrake jobs")
    local = tempfile.mkdtemp(prefix="mailrake-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/mailrake-{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet to a fresh shared folder and read it back.

    Cuts lineage (iterative jobs, results used twice) and survives executor loss, since
    the written files live in the shared folder rather than on one machine.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path)


class Scratch:
    """Tables written for one computation, each removed once it is used up and all at the end of a ``with`` block."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.written: list[tuple[DataFrame, str]] = []

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Like :func:`materialize`."""
        path = scratch_path(self.spark, name)
        self.written.append((None, path))
        df.write.parquet(path)
        self.written[-1] = self.spark.read.parquet(path), path
        return self.written[-1][0]

    def remove(self, *tables: DataFrame) -> None:
        """Remove tables that :meth:`table` returned; what was computed from them must be written by now."""
        for table, path in [x for x in self.written if any(x[0] is table for table in tables)]:
            self._delete(path)
            self.written = [x for x in self.written if x[1] != path]

    def _delete(self, path: str) -> None:
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        for _, path in self.written:
            self._delete(path)


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan out to all cores, if the session asks for it.

    A scan yields one task per file split or row group, so an input stored as one row group is
    parsed by a single task. Setting ``spark.mailrake.spreadScans`` to ``true`` shuffles scans
    that have fewer splits than there are cores. It is off by default, as on a large cluster
    that would move whole tables before they are parsed.
    """
    if df.sparkSession.conf.get(SPREAD_KEY, "false") != "true":
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def materialize_observed(df: DataFrame, name: str, *metrics: Column) -> tuple[DataFrame, Row]:
    """:func:`materialize` that also returns aggregate ``metrics`` over the written rows,
    gathered during the write itself (Spark's ``Observation``) rather than by a second job."""
    spark = df.sparkSession
    observation = Observation(f"{name}-{uuid.uuid4().hex[:8]}")
    path = scratch_path(spark, name)
    df.observe(observation, *metrics).write.parquet(path)
    values = observation.get
    return spark.read.parquet(path), Row(**values)


def table(spark: SparkSession, tables_dir: str, name: str, parallel: bool = False) -> DataFrame:
    """Read one Parquet table ``name`` from ``tables_dir``; ``parallel`` marks a
    scan that heavy parsing follows, which the session may spread (see :func:`spread`)."""
    df = spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))
    return spread(df) if parallel else df
