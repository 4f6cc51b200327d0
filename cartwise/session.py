"""Where jobs keep durable intermediate and result data.

Jobs cut long lineages and write result tables in the folder that the session
names in ``spark.checkpoint.dir``, which all executors share; where it is unset,
in the SQL warehouse folder. No job uses a machine-local temporary folder.
"""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The folder for tables that outlive an executor."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def job_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for ``job`` under the shared root, one per distinct input key."""
    tag = hashlib.sha1("\x1f".join(keys).encode()).hexdigest()[:12] if keys else "default"
    return f"{shared_root(spark)}/cartwise/{job}/{tag}"


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def _remove_at_exit(spark: SparkSession, path: str) -> None:
    with contextlib.suppress(Exception):  # the JVM may be gone by now
        remove_folder(spark, path)


def stage_folder(spark: SparkSession) -> str:
    """A fresh folder for the intermediate tables of one job run, deleted when the process ends.

    A lazily evaluated result may read the tables at any time until then. A
    job that has committed its result can call :func:`remove_folder` earlier.
    """
    path = job_folder(spark, "stage", uuid.uuid4().hex)
    atexit.register(_remove_at_exit, spark, path)
    return path


def stage_table(df: DataFrame, root: str | None = None) -> DataFrame:
    """Write ``df`` once as Parquet and return a DataFrame reading it back.

    This cuts the lineage: what reads the table survives lost executors
    without computing ``df`` again.
    """
    path = f"{root or stage_folder(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
