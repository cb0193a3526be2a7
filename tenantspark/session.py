"""Session settings and the shared work folder used by jobs that write tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC wall clock for date parts and formatting,
# adaptive execution to size shuffles, pick broadcast joins from measured sizes
# and split skewed partitions (one tenant may own a third of the rows).
JOB_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tenantspark",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create or fetch a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in JOB_SETTINGS.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings that results depend on (UTC) to an existing session, and those for many folders.

    Tenants have folders of their own. By default each folder is listed by a task of its own,
    up to 10,000 a table, whose overhead exceeds what it finds.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage that every executor reaches.
    Only a local-mode session without the setting gets a fresh folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs that write")
    root = tempfile.mkdtemp(prefix="tenantspark-")
    spark.sparkContext.setCheckpointDir(root)
    return (spark.sparkContext.getCheckpointDir() or root).rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a Spark job has written ``path`` to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def add_part(part: DataFrame, store: str) -> None:
    """Write ``part`` to a folder of its own under ``store``, in one job."""
    part.write.mode("errorifexists").parquet(f"{store.rstrip('/')}/part-{uuid.uuid4().hex}")


def read_parts(spark: SparkSession, store: str, schema: str) -> DataFrame:
    """All parts under ``store`` whose jobs finished; what stopped jobs left behind is never read."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{store.rstrip('/')}/part-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    paths = [mark.getPath().getParent().toString() for mark in found]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def run_all(*jobs):
    """Run independent Spark actions (such as writes of different tables) concurrently.

    Spark schedules jobs submitted from several threads side by side, so
    independent writes overlap instead of queueing; the first error is raised.
    """
    from concurrent.futures import ThreadPoolExecutor
    if len(jobs) <= 1:
        return [job() for job in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(job) for job in jobs]
        return [f.result() for f in futures]
