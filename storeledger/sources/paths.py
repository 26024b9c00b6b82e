"""Single small files and folder listings on any file system that Spark can reach."""

from __future__ import annotations

import os
import re
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, path: str):
    """The path and its file system."""
    found = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return found, found.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """What a pattern of the file system matches, names that start with a dot or underscore included."""
    path, fs = hadoop_path(spark, pattern)
    return [found.getPath().toString() for found in fs.globStatus(path) or []]


def highest_number(spark: SparkSession, folder: str, ending: str) -> int:
    """The highest number among files named by a number and ``ending``; 0 if there is none."""
    path, fs = hadoop_path(spark, f"{folder}/*{ending}")
    # One call for all names, as there may be many.
    names = spark.sparkContext._jvm.org.apache.commons.lang3.ArrayUtils.toString(fs.globStatus(path))
    return max(map(int, re.findall(rf"/(\d+){re.escape(ending)}\b", names)), default=0)


def read_text(spark: SparkSession, path: str) -> str:
    found, fs = hadoop_path(spark, path)
    stream = fs.open(found)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_file(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` with ``text``, whole and at once; False, and no change, if it exists already.

    The text is written beside it and then given its name. The file system has to
    refuse a name that is taken, as HDFS and local disks do.
    """
    jvm = spark.sparkContext._jvm
    target, fs = hadoop_path(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(target.getParent(), f".draft-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    try:
        if fs.getUri().getScheme() == "file":
            # Renaming on a local disk replaces a file that exists; linking doesn't.
            os.link(draft.toUri().getPath(), target.toUri().getPath())
            return True
        options = jvm.org.apache.hadoop.fs.Options.Rename
        refusing = spark.sparkContext._gateway.new_array(options, 1)
        refusing[0] = options.NONE
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
            fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration()
        )
        context.rename(draft, target, refusing)
        return True
    except FileExistsError:
        return False
    except Py4JJavaError as error:
        if "FileAlreadyExistsException" in str(error.java_exception.getClass().getName()):
            return False
        raise
    finally:
        if fs.exists(draft):
            fs.delete(draft, False)
