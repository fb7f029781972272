"""Small file-system operations through Hadoop's FileSystem, so they work on any
cluster file system (HDFS, object stores, local) the session can reach."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, hpath = _fs_and_path(spark, path)
    fs.mkdirs(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path``; empty if it does not exist."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(str(status.getPath().getName()) for status in fs.listStatus(hpath))


def publish_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file with its whole content at once; False if it already exists.

    The text is written under another name first, so nobody reads half of it, and moved only
    to a name that is free.
    """
    fs, target = _fs_and_path(spark, path)
    fs.mkdirs(target.getParent())
    _, draft = _fs_and_path(spark, f"{target.getParent().toString()}/_{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    keep = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
    keep[0] = hadoop.Options.Rename.NONE
    context = hadoop.FileContext.getFileContext(target.toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), keep)
    except Py4JJavaError as error:
        fs.delete(draft, False)
        if "FileAlreadyExists" in str(error.java_exception):
            return False
        raise
    return True


def read_text(spark: SparkSession, path: str) -> str:
    """The whole content of a small file."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def rename(spark: SparkSession, source: str, target: str) -> bool:
    fs, src = _fs_and_path(spark, source)
    _, dst = _fs_and_path(spark, target)
    return bool(fs.rename(src, dst))


def files_matching(spark: SparkSession, folder: str, prefix: str) -> list[str]:
    """Full paths of the files in ``folder`` whose names start with ``prefix``."""
    fs, hpath = _fs_and_path(spark, folder)
    return sorted(str(status.getPath().toString()) for status in fs.listStatus(hpath)
                  if str(status.getPath().getName()).startswith(prefix))


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created itself in this run."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)
