"""File system, checkpoint and caching helpers for the cluster's shared storage.

All temporary files go under `spark.checkpoint.dir`, so they survive executor loss.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` objects for a path."""
    sc = spark.sparkContext
    hadoop_path = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration()), hadoop_path


def escape_glob_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"[\[\]{}*?\\]", r"\\\g<0>", path)


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def get_or_create_marker_timestamp(spark: SparkSession, path: str) -> int:
    """Create an empty marker file if missing, and return its mtime in epoch milliseconds."""
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    file_system.createNewFile(hadoop_path)
    return file_system.getFileStatus(hadoop_path).getModificationTime()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = resolve_hadoop_path(spark, path)
    return file_system.getContentSummary(hadoop_path).getLength()


def list_child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the SparkContext if needed.

    Only a local session may leave it unconfigured; it then gets a temporary folder that is deleted
    when the application exits.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if folder is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="loanloom-")
        file_system, hadoop_path = resolve_hadoop_path(spark, folder)
        file_system.deleteOnExit(hadoop_path)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    folder = f"{get_checkpoint_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
    file_system, hadoop_path = resolve_hadoop_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    return folder


def checkpoint_frame(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to shared storage, truncating its lineage."""
    get_checkpoint_folder(frame.sparkSession)
    return frame.checkpoint()


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the `with` block so that several outputs can reuse it."""
    try:
        yield frame.persist()
    finally:
        frame.unpersist()
