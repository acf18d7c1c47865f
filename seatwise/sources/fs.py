"""Small file-system helpers on the Hadoop FileSystem API, so that markers and
version folders work the same on local disks, HDFS and object stores."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory())


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file; fails if it already exists.

    The text goes to a hidden file that is then renamed, so a stop in between
    never leaves a file that is empty or cut short.
    """
    if exists(spark, path):
        raise FileExistsError(path)
    folder, _, name = path.rpartition("/")
    draft = f"{folder}/.{name}-{uuid.uuid4().hex}"
    fs, hpath = _fs(spark, draft)
    out = fs.create(hpath, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not rename(spark, draft, path):
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    jvm = spark.sparkContext._jvm
    reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
    lines = []
    line = reader.readLine()
    while line is not None:
        lines.append(line)
        line = reader.readLine()
    reader.close()
    return "\n".join(lines)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names in a folder, without hidden files."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    names = (str(status.getPath().getName()) for status in fs.listStatus(hpath))
    return sorted(name for name in names if not name.startswith("."))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, _ = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    return bool(fs.rename(jvm.org.apache.hadoop.fs.Path(src), jvm.org.apache.hadoop.fs.Path(dst)))
