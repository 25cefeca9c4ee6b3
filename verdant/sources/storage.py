"""Small file-system helpers over the Hadoop FileSystem API, so they work on any cluster URI.

Used for directory listings, completion markers and the pointer files that switch a table to a
new version; table data itself is always read and written by Spark.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_status(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, modification time, length) of the entries directly under ``path``."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        (str(s.getPath().getName()), int(s.getModificationTime()), int(s.getLen())) for s in fs.listStatus(p)
    )


def list_files_recursive(spark: SparkSession, path: str) -> list[str]:
    """Paths of every file under ``path``, relative to it, sorted."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    root = str(fs.makeQualified(p).toString()).rstrip("/") + "/"
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        full = str(it.next().getPath().toString())
        out.append(full[len(root):] if full.startswith(root) else full)
    return sorted(out)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small write-once text file (a marker); fails if it already exists.

    The content goes to a hidden sibling first and is renamed into place, so readers see
    either no file or the whole file.
    """
    fs, p = _fs_path(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(p.getParent(), f".{p.getName()}.{uuid.uuid4().hex[:12]}.inprogress")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small text file."""
    fs, p = _fs_path(spark, path)
    stream = fs.open(p)
    try:
        return str(spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def begin_run(spark: SparkSession, folder: str, marker: str) -> int:
    """Record that the files of ``folder`` are about to be written; returns the run's number.
    From now on the folder counts as incomplete until :func:`finish_run`."""
    started = [n for n in list_names(spark, folder) if n.startswith(f"{marker}_STARTED-")]
    run = int(started[-1].rsplit("-", 1)[1]) + 1 if started else 1
    write_text(spark, f"{folder}/{marker}_STARTED-{run:06d}", str(run))
    return run


def finish_run(spark: SparkSession, folder: str, marker: str, run: int) -> None:
    """Record that run ``run`` wrote everything."""
    write_text(spark, f"{folder}/{marker}-{run:06d}", str(run))


def is_complete(spark: SparkSession, folder: str, marker: str) -> bool:
    """Whether the last run that began to write into ``folder`` also finished."""
    names = list_names(spark, folder)
    started = [n.rsplit("-", 1)[1] for n in names if n.startswith(f"{marker}_STARTED-")]
    return bool(started) and f"{marker}-{started[-1]}" in names


def move_new(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` when ``dst`` does not exist yet (creating its parent).
    Returns False, changing nothing, when ``dst`` exists or ``src`` does not."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    if not fs.exists(s) or fs.exists(d):
        return False
    fs.mkdirs(d.getParent())
    return bool(fs.rename(s, d))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Remove a scratch folder that the calling job created in this same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
