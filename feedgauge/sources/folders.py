"""List and overwrite directories on any file system that Spark can read."""

from __future__ import annotations

import re

from pyspark.sql import DataFrameWriter, SparkSession

SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under ``folder`` that match a glob, relative to ``folder``."""
    escaped_folder = re.sub(r"([\\*?\[\]{}])", r"\\\1", folder)
    glob = spark._jvm.org.apache.hadoop.fs.Path(f"{escaped_folder}/{pattern}")
    file_system = glob.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    paths = spark._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(
        file_system.globStatus(glob)
    )
    if not paths:
        return []
    # Fetch all paths from the JVM as one string; a Py4J call per path would be slow.
    listing = spark._jvm.scala.Predef.genericWrapArray(paths).mkString("\0")
    depth = pattern.count("/") + 1
    return sorted("/".join(path.split("/")[-depth:]) for path in listing.split("\0"))


def replace(spark: SparkSession, writer: DataFrameWriter, folder: str) -> None:
    """Write to ``folder``, overwriting any previous Spark output, complete or partial.

    Raises if the directory is non-empty and not Spark output, so a mistyped path cannot lose data.
    """
    if not find(spark, folder, "{_SUCCESS,_temporary}") and find(spark, folder, "*"):
        raise FileExistsError(
            f"{folder} holds files that are not the output of a Spark job"
        )
    writer.options(**SUCCESS_MARKER_OPTIONS, partitionOverwriteMode="static").mode(
        "overwrite"
    ).save(folder)
