"""Small files on the shared file system that several jobs agree on."""

from __future__ import annotations

import os
import uuid
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def create_once(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file with this text, complete from the start; False if it exists already.

    Of several jobs that create the same file at once, exactly one gets True. That needs a file system whose
    rename is atomic and never replaces a file (HDFS and its like), or a local or network mount with hard links.
    """
    fs, target = _file_system(spark, path)
    draft = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target.getParent(), f"_{uuid.uuid4().hex}")
    if fs.exists(target):
        return False
    if fs.getScheme() == "file":
        folder, name = (unquote(urlparse(str(p.toUri())).path) for p in (target.getParent(), target))
        os.makedirs(folder, exist_ok=True)
        own = f"{folder}/{draft.getName()}"
        with open(own, "x", encoding="utf-8") as out:
            out.write(text)
        try:
            os.link(own, name)
            return True
        except FileExistsError:
            return False
        finally:
            os.unlink(own)
    out = fs.create(draft, False)
    out.write(bytearray(text.encode()))
    out.close()
    if fs.rename(draft, target):
        return True
    fs.delete(draft, False)
    return False


def names(spark: SparkSession, folder: str) -> list[str]:
    """The names of a folder's finished files, in order; none if there is no such folder."""
    fs, target = _file_system(spark, folder)
    if not fs.exists(target):
        return []
    return sorted(n for n in (status.getPath().getName() for status in fs.listStatus(target)) if n[0] not in "_.")


def read_text(spark: SparkSession, path: str) -> str:
    fs, target = _file_system(spark, path)
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def state_of(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of a table's files: another text once the table has changed."""
    fs, target = _file_system(spark, path)
    files = fs.listFiles(target, True)
    found = []
    while files.hasNext():
        status = files.next()
        found.append(f"{status.getPath().getName()} {status.getLen()} {status.getModificationTime()}")
    return "\n".join(sorted(found))
