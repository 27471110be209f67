"""Small file-system helpers over Hadoop's FileSystem, so they work on any store Spark reads."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath, jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    jpath, fs = _fs(spark, path)
    return bool(fs.exists(jpath))


def size(spark: SparkSession, path: str) -> int:
    """Length in bytes of a file (0 when it does not exist)."""
    jpath, fs = _fs(spark, path)
    return int(fs.getFileStatus(jpath).getLen()) if fs.exists(jpath) else 0


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath) if st.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this same run."""
    jpath, fs = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder; ``target`` must not exist."""
    source, fs = _fs(spark, path)
    final, _ = _fs(spark, target)
    if fs.exists(final) or not fs.rename(source, final):
        raise OSError(f"could not move {path} to {target}")


def make_parent(spark: SparkSession, path: str) -> None:
    """Create the folder that ``path`` lies in, if need be."""
    jpath, fs = _fs(spark, path)
    fs.mkdirs(jpath.getParent())


def fingerprint(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """Bytes, number of files and time of the last change of a table's file or folder."""
    jpath, fs = _fs(spark, path)
    summary = fs.getContentSummary(jpath)
    return summary.getLength(), summary.getFileCount(), fs.getFileStatus(jpath).getModificationTime()


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of all entries (files and folders) in ``path``, sorted; empty when missing."""
    jpath, fs = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file so that it appears complete or not at all.

    The text goes to a temporary name beside ``path`` first and is renamed into
    place; readers never see a partial file. Meant for a few megabytes at most
    (training state, manifests), not for data.
    """
    import uuid

    jvm = spark.sparkContext._jvm
    final, fs = _fs(spark, path)
    if fs.exists(final):
        raise FileExistsError(path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex[:8]}")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not move {tmp} to {path}")


def read_small_file(spark: SparkSession, path: str) -> str:
    """Read a small text file written by ``write_small_file``."""
    jvm = spark.sparkContext._jvm
    jpath, fs = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode("utf-8")
    finally:
        stream.close()
