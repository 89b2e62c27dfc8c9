"""Session helpers: building a session and finding the shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, shuffle_partitions: int | None = None, app: str = "zonal",
                  driver_memory: str | None = None) -> SparkSession:
    """A session configured the way the jobs expect: UTC, AQE on, no UI.  Master,
    partition count and memory keep the cluster's settings unless they are passed."""
    conf = {
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.master": master,
        "spark.sql.shuffle.partitions": shuffle_partitions,
        "spark.driver.memory": driver_memory,
    }
    return SparkSession.builder.appName(app).config(
        map={k: str(v) for k, v in conf.items() if v is not None}).getOrCreate()


def _configured_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get(CHECKPOINT_KEY, None)
    if value:
        return value
    jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
    if jdir.isDefined():
        return jdir.get()
    return None


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which every
    executor can reach.  Only a local-mode session without that setting gets a fresh
    temporary folder, which is then registered as the checkpoint folder.
    """
    found = _configured_dir(spark)
    if found:
        return found.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="zonal-work-")
    spark.sparkContext.setCheckpointDir(path)
    return path


def run_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the work folder for one run of one job."""
    base = work_dir(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(base)
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder under the work folder where the job ``name`` keeps what it makes of the
    tables in ``base_dir``.  It is the same in every run: a stream goes on there where it
    stopped, and other jobs keep a folder for each of their results in it."""
    return f"{work_dir(spark)}/{name}-{zlib.crc32(base_dir.rstrip('/').encode()):08x}"


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python code can touch a local or mounted folder; paths of
    other file systems are refused."""
    if "://" in path and not path.startswith("file:"):
        raise ValueError(f"{path}: not a path that can be opened as a file; use a shared mount")
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df):
    """Cut the lineage of ``df`` with a reliable checkpoint to the checkpoint folder.

    Each round of an iterative job starts from stored state, so a lost executor
    costs only the current round.  The input is persisted while it is checkpointed:
    an unpersisted ``Dataset.checkpoint`` computes its input twice (once to count
    it, once to write it)."""
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(work_dir(spark))
    cached = df.persist()
    out = cached.checkpoint()
    cached.unpersist()
    return out


@contextmanager
def shuffles_released(spark: SparkSession) -> Iterator[None]:
    """Queries run herein remove their shuffle files when they end, not when the session
    happens to collect garbage."""
    before = spark.conf.get(CLEANUP_KEY, None)
    spark.conf.set(CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_KEY)
        else:
            spark.conf.set(CLEANUP_KEY, before)


def _written(df, name: str):
    spark = df.sparkSession
    path = run_dir(spark, name)
    with shuffles_released(spark):
        df.write.parquet(path)
    return path, spark.read.schema(df.schema).parquet(path)


def stored(df, name: str):
    """``df`` written to a new folder under the work folder, to be read from there.  It takes
    less disk than :func:`materialize`: the table is compressed and its shuffles are removed."""
    return _written(df, name)[1]


@contextmanager
def stored_for_now(df, name: str):
    """Like :func:`stored`, for a table that is needed herein only: its folder is removed."""
    path, out = _written(df, name)
    try:
        yield out
    finally:
        context = df.sparkSession.sparkContext
        folder = context._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)


class RoundState:
    """Keeps the state of an iterative job across rounds.

    Each round's state is persisted (memory, spilling to disk); every ``every``-th
    round it is also reliably checkpointed, so lineage never spans more than
    ``every`` rounds and a lost executor recomputes at most that many rounds.
    States older than the last checkpoint are released.  The default checkpoints
    every round: round states here are small, and plans over several cached rounds
    were measured to cost more than the checkpoint writes they save."""

    def __init__(self, every: int = 1):
        self.every = every
        self.rounds = 0
        self.held = []

    def keep(self, df):
        self.rounds += 1
        if self.rounds % self.every == 0:
            out = materialize(df)
            self.release()
        else:
            out = df.persist()
            self.held.append(out)
        return out

    def release(self) -> None:
        for d in self.held:
            d.unpersist()
        self.held = []
