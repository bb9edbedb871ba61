"""Session settings and the shared working folder.

Jobs that store layers or cut lineage need a folder every executor can reach.
The cluster names it in ``spark.checkpoint.dir``; jobs read it from the
session.  Only a local-mode session without that setting gets a private
temporary folder, which is what tests and laptops use.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession

# Settings every tradelake session should carry: adaptive execution re-plans
# shuffles at runtime (coalescing small partitions, splitting skewed ones).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "tradelake", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return (spark.conf.get("spark.master", "") or "").startswith("local")


def _context_checkpoint_dir(spark: SparkSession) -> str | None:
    """A checkpoint directory set on the context, where the session exposes one."""
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        # Sessions without a local context (Spark Connect) carry only the setting.
        return None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or a directory set on the context).  A local
    session without one gets a fresh temporary folder; a cluster session without
    one is an error, because a machine-local folder is not visible to executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = _context_checkpoint_dir(spark)
    if current:
        return current.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    folder = tempfile.mkdtemp(prefix="tradelake-")
    try:
        spark.sparkContext.setCheckpointDir(folder)
    except Exception:
        # Without a local context the folder is still used for staged tables.
        return folder
    return _context_checkpoint_dir(spark).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one run of a job."""
    return f"{checkpoint_root(spark)}/tradelake-runs/{name}-{uuid.uuid4().hex[:12]}"


# The tables to remove at the end of each open block, the innermost block last.
_temporary: ContextVar[tuple[list[tuple[SparkSession, str]], ...]] = ContextVar("temporary", default=())


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Remove every table that ``stage`` writes inside the block once the block ends.

    A frame that still reads such a table must not leave the block: store the
    result, or stage it with ``keep``.
    """
    tables: list[tuple[SparkSession, str]] = []
    token = _temporary.set((*_temporary.get(), tables))
    try:
        yield
    finally:
        _temporary.reset(token)
        for spark, path in tables:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, name: str = "stage", observe=(), keep: bool = False):
    """Materialise ``df`` once for several passes, cutting its lineage.

    The rows are written as a Parquet table in a new folder under the shared
    checkpoint folder and read back.  Later passes then scan a columnar table
    (reading only the columns they need) instead of recomputing the plan, and
    a lost executor costs a re-read rather than a recomputation.

    With ``observe`` (aggregate expressions), they are computed while the rows
    are written and the result is ``(frame, {name: value})``.  With ``keep`` the
    table outlives the innermost block of ``temporary_stages``.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    blocks = _temporary.get()[: -1 if keep else None]
    if blocks:
        blocks[-1].append((spark, path))
    observation = None
    if observe:
        observation = Observation(name)
        df = df.observe(observation, *observe)
    df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    staged = spark.read.parquet(path)
    if observation is not None:
        return staged, dict(observation.get)
    return staged
