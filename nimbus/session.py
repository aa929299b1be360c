"""Where jobs keep intermediate and versioned output: the cluster's shared checkpoint folder."""

import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    When the session names the folder but its context has no checkpoint folder yet, the
    context is pointed at it, so ``DataFrame.checkpoint`` writes there too.
    """
    context = spark.sparkContext
    folder = context.getCheckpointDir()
    if not folder:
        named = spark.conf.get("spark.checkpoint.dir", None)
        if not named:
            raise RuntimeError("spark.checkpoint.dir must name a folder shared by all executors")
        context.setCheckpointDir(named)
        folder = context.getCheckpointDir() or named
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run's output."""
    return f"{shared_dir(spark)}/nimbus/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store the path names."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(place)


def list_in_groups(spark: SparkSession) -> None:
    """Let a listing of many folders take a few tasks per core, each for many folders, and not one task per folder.

    Every task costs time and sends its own report to the driver. A smaller number in the session's settings stays.
    """
    name = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    spark.conf.set(name, str(min(int(spark.conf.get(name)), 4 * spark.sparkContext.defaultParallelism)))
