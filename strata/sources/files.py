"""Folder operations through the Hadoop FileSystem of the session.

Used to publish a fully written folder with one rename (atomic on HDFS and
on local disks), to list landed folders and to remove a staging folder that
the same run created.  Works for any Hadoop-compatible store.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; the parent of ``dst`` is created first."""
    fs, s = _fs(spark, src)
    jvm = spark.sparkContext._jvm
    d = jvm.org.apache.hadoop.fs.Path(dst)
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder that the calling run created itself."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty if it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def glob_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths of the folders that match ``pattern``."""
    fs, p = _fs(spark, pattern)
    return sorted(s.getPath().toString() for s in fs.globStatus(p) or () if s.isDirectory())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds at least one visible file below it."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        name = it.next().getPath().getName()
        if not name.startswith(("_", ".")):
            return True
    return False


def write_text(spark: SparkSession, path: str, text: str) -> bool:
    """Write a small control file (schema, state, cursor, commit marker) once, atomically.

    The text goes to a hidden sibling that is renamed into place.  Control
    files are never replaced: when ``path`` already exists (a replayed batch
    writing the same content) nothing is written and False is returned.
    """
    fs, p = _fs(spark, path)
    if fs.exists(p):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f"_tmp_{p.getName()}_{uuid.uuid4().hex[:8]}")
    fs.mkdirs(p.getParent())
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        return False
    return True


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small control file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the visible files directly below ``path``."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p)
                  if s.isFile() and not s.getPath().getName().startswith(("_", ".")))
