"""Session settings and the shared work folder.

Jobs that write intermediate or final tables put them under the folder the
cluster names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them.  The library never invents a
machine-local folder; a caller that runs without that setting (a unit test,
say) sets it first.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

# Settings the jobs are written for.  AQE re-plans joins from measured sizes
# and splits skewed shuffle partitions; timestamps are UTC throughout.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Deduplicated request ids stay in the state of the streams for good.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "casebook", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder."""
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work folder for one run of ``job``."""
    return f"{work_dir(spark)}/casebook/{job}-{uuid.uuid4().hex[:12]}"


# Folders written by ``materialize`` inside the innermost ``scratch`` block of
# the running thread.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


def materialize(df, name: str = "stage"):
    """Write ``df`` to a fresh table in the work folder and read it back.

    Used where an intermediate result feeds several later steps: the work is
    done once, the lineage is cut, and a lost executor does not send the job
    back to the raw inputs.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    if (made := _made.get()) is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def remove_made(spark: SparkSession, path: str) -> None:
    """Remove a folder this process wrote, through Hadoop's file system API.
    Sessions without a JVM gateway (Spark Connect) leave it in place."""
    try:
        context = spark.sparkContext
    except (AttributeError, NotImplementedError):
        return
    hpath = context._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(context._jsc.hadoopConfiguration()).delete(hpath, True)


@contextmanager
def scratch(spark: SparkSession):
    """Remove the intermediate tables written inside the block when it ends.

    For jobs whose result is read back from their own output folder: once the
    outputs are written, nothing reads the intermediates any more.  Only
    folders ``materialize`` created inside the block are removed.
    """
    made: list[str] = []
    token = _made.set(made)
    try:
        yield
    finally:
        _made.reset(token)
        for path in made:
            remove_made(spark, path)


@contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """Give a session setting another value for the jobs run inside the block."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key) if before is None else spark.conf.set(key, before)
