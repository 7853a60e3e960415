"""File-system operations on the cluster's storage, through Hadoop's FileSystem.

Used only for metadata work that Spark's writers do not cover: moving the
committed parts of one job into their snapshot folders, checking that a path
exists and removing the staging folders a job created itself.  Paths may be
local, HDFS or an object store; the file system is resolved from the path.
"""

from __future__ import annotations

import secrets
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

MOVERS = 32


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


def list_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """(path, size) of the plain files directly inside ``folder``, sorted by name."""
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        if status.isFile():
            out.append((status.getPath().toString(), int(status.getLen())))
    return sorted(out)


def list_dirs(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def move_all(spark: SparkSession, pairs: list[tuple[str, str]]) -> None:
    """Rename files, given as (source, target) in folders that exist, many at a time."""
    if not pairs:
        return
    fs, _ = _fs(spark, pairs[0][0])
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path

    def move(pair: tuple[str, str]) -> None:
        if not fs.rename(path(pair[0]), path(pair[1])):
            raise OSError(f"could not move {pair[0]} to {pair[1]}")

    with ThreadPoolExecutor(MOVERS) as pool:
        list(pool.map(move, pairs))


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this process created in the same run (staging only)."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (commit markers) that readers see whole or not at all; an existing one is refused."""
    fs, p = _fs(spark, path)
    _, unfinished = _fs(spark, f"{path}.{secrets.token_hex(4)}.tmp")
    out = fs.create(unfinished, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(unfinished, p):
        fs.delete(unfinished, False)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
