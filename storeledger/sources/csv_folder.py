"""Reading a folder of delivered files, at any depth, as rows of (path, arrived_at, content)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeledger.session import scratch_path
from storeledger.sources.paths import hadoop_path, matching_paths

ENDING = ".csv"


def _hidden_entries(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Folders, and delivered files, at any depth whose own name starts with a dot or underscore.

    Patterns select them inside the file system, one depth after another, so
    the names of other files are never listed here.
    """
    folders, files = [], []
    at = root
    while matching_paths(spark, f"{at}/*/"):
        hidden = matching_paths(spark, f"{at}/{{_,.}}*")
        for entry in hidden:
            path, fs = hadoop_path(spark, entry)
            if fs.getFileStatus(path).isDirectory():
                folders.append(entry)
            elif entry.endswith(ENDING):
                files.append(entry)
        at += "/*"
    return folders, files


def _below(column: str, root: str) -> Column:
    return F.substring(column, len(root) + 2, 1 << 30)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Every file below ``folder`` whose name ends in ``.csv``: its path there, when it was last written, and its text.

    Spark's readers pass over names that start with a dot or underscore.
    Folders with such names are therefore read as roots of their own. Files with such names, which should be few,
    are copied under other names to the session's checkpoint folder first.
    """
    path, fs = hadoop_path(spark, folder)
    root = fs.makeQualified(path).toString().rstrip("/")
    folders, hidden = _hidden_entries(spark, root)

    def files(roots: list[str]) -> DataFrame:
        reader = spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", f"*{ENDING}")
        return reader.load(roots)

    found = [files([root, *folders]).withColumn("path", _below("path", root))]
    if hidden:
        copies, target_fs = hadoop_path(spark, scratch_path(spark, "deliveries"))
        copies = target_fs.makeQualified(copies).toString()
        jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        names = []
        for number, entry in enumerate(hidden):
            source, _ = hadoop_path(spark, entry)
            target, _ = hadoop_path(spark, f"{copies}/{number}{ENDING}")
            jvm.org.apache.hadoop.fs.FileUtil.copy(fs, source, target_fs, target, False, conf)
            written = fs.getFileStatus(source).getModificationTime()
            names.append((target.toString(), entry[len(root) + 1 :], written))
        named = spark.createDataFrame(names, "path string, own_path string, written long")
        renamed = files([copies]).join(named, "path")
        found.append(
            renamed.select(F.col("own_path").alias("path"), F.timestamp_millis("written").alias("modificationTime"), "length", "content")
        )
    rows = reduce(DataFrame.unionByName, found)
    return rows.select("path", F.col("modificationTime").alias("arrived_at"), F.col("content").cast("string").alias("content"))
