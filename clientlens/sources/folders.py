"""Numbered output folders such as ``v=00000003``, on any file system Spark can write to."""

from __future__ import annotations

from pyspark.sql import SparkSession


def numbered_folders(spark: SparkSession, root: str, name: str, complete: bool = True) -> dict[int, str]:
    """Paths of the folders ``name=<number>`` directly under ``root``, by number.

    With ``complete``, only those whose writing job has finished."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    base = hadoop.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(base):
        return {}
    found = {}
    for status in fs.listStatus(base):
        key, _, number = status.getPath().getName().partition("=")
        if key == name and number.isdigit() and (not complete or fs.exists(hadoop.Path(status.getPath(), "_SUCCESS"))):
            found[int(number)] = f"{root}/{key}={number}"
    return dict(sorted(found.items()))
