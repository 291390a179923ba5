"""Small file-system checks through Hadoop's FileSystem, so they work on any
cluster storage Spark can write to (local, HDFS, object stores)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct sub-folders of ``path`` (empty if it is absent)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write one small UTF-8 file (manifests and markers), replacing it."""
    fs, hpath = _path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    fs, hpath = _path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def join_parts(spark: SparkSession, folder: str) -> None:
    """Turn the part files that a write has just left in ``folder`` into one, in
    their order.  The bytes are copied in small pieces, never held as a whole."""
    fs, hpath = _path(spark, folder)
    parts = sorted((st.getPath() for st in fs.listStatus(hpath) if st.getPath().getName().startswith("part-")),
                   key=lambda p: (len(p.getName()), p.getName()))
    if len(parts) < 2:
        return
    jvm = spark.sparkContext._jvm
    joined = jvm.org.apache.hadoop.fs.Path(hpath, "_joined")
    out = fs.create(joined, True)
    try:
        for part in parts:
            source = fs.open(part)
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    for part in parts:
        fs.delete(part, False)
    fs.rename(joined, parts[0])


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the files under ``paths``: names, sizes and
    modification times.  It changes when any input file changes."""
    import hashlib

    digest = hashlib.sha1()
    for path in sorted(paths):
        fs, hpath = _path(spark, path)
        if not fs.exists(hpath):
            digest.update(f"{path}:absent\n".encode())
            continue
        files = fs.listFiles(hpath, True)
        entries = []
        while files.hasNext():
            st = files.next()
            entries.append(f"{st.getPath().toString()}:{st.getLen()}:{st.getModificationTime()}")
        for entry in sorted(entries):
            digest.update(entry.encode() + b"\n")
    return digest.hexdigest()[:16]


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _path(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct entries of ``path`` (empty if it is absent)."""
    fs, hpath = _path(spark, path)
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath)]
