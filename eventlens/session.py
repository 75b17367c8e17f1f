"""Session helpers: the shared scratch folder and small file-system calls.

Jobs cut long lineages and stage intermediate tables under the folder the
cluster names in ``spark.checkpoint.dir``, never on a machine-local path.
File-system calls go through Hadoop's ``FileSystem`` so they work the same on
HDFS, object stores and local disks.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, a folder under the session's warehouse
    directory, the place the session already stores its tables, is used and
    registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = f"{warehouse.rstrip('/')}/_eventlens_checkpoints"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh folder name under the checkpoint folder for one run of one job."""
    return f"{checkpoint_root(spark)}/eventlens/{purpose}/{uuid.uuid4().hex}"


# Files opened or renamed at a time: a store answers each such call late, but many together.
PARALLEL_CALLS = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder; empty if it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return []
    return _relative_paths(spark, fs.listStatus(jpath), 1)


def _relative_paths(spark: SparkSession, statuses, depth: int) -> list[str]:
    """Paths of file statuses below the folder ``depth`` levels up, fetched in one call however many there are."""
    if not len(statuses):
        return []
    jvm, root = spark.sparkContext._jvm, statuses[0].getPath()
    for _ in range(depth):
        root = root.getParent()
    text = jvm.org.apache.commons.lang3.ArrayUtils.toString(jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses))
    # "{root/a,root/b}": a name may hold a comma, but no slash and so not the root.
    return f",{text[1:-1]}".split(f",{root.toString().rstrip('/')}/")[1:]


def find_files(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Paths below a folder that match a glob pattern, relative to it and in order."""
    fs, jpath = _fs(spark, f"{folder}/{pattern}")
    return sorted(_relative_paths(spark, fs.globStatus(jpath), pattern.count("/") + 1))


def move_files(spark: SparkSession, targets: dict[str, str]) -> None:
    """Rename many files of one file system, from each key to its value, into folders made where missing."""
    if not targets:
        return
    fs, new_path = _fs(spark, next(iter(targets)))[0], spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for folder in {target.rpartition("/")[0] for target in targets.values()}:
        fs.mkdirs(new_path(folder))

    def rename(old: str) -> None:
        if not fs.rename(new_path(old), new_path(targets[old])):
            raise OSError(f"could not move {old} to {targets[old]}")

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        list(pool.map(rename, targets))


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file, replacing any file of that name."""
    fs, jpath = _fs(spark, path)
    out = fs.create(jpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_file(spark: SparkSession, path: str, text: str) -> bool:
    """Make a small text file appear complete, in one step; False if one of that name is there already."""
    folder, _, name = path.rpartition("/")
    hidden = f"{folder}/.{name}-{uuid.uuid4().hex}"
    write_marker(spark, hidden, text)
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath) and fs.rename(_fs(spark, hidden)[1], jpath):
        return True
    remove_own_path(spark, hidden)
    return False


def join_files(spark: SparkSession, folder: str, path: str, header: str) -> None:
    """Join a header and the part files of a folder, in order of their names, into one new file.

    Bytes are copied through a small buffer; compressed parts are unpacked on the way. The
    file gets its name when it is complete.
    """
    jvm = spark.sparkContext._jvm
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    hidden = f"{path}.{uuid.uuid4().hex}.tmp"
    fs, target = _fs(spark, hidden)
    out = fs.create(target, False)
    try:
        out.write(bytearray(header.encode("utf-8")))
        for name in sorted(n for n in list_dir(spark, folder) if n.startswith("part-")):
            parts, part = _fs(spark, f"{folder}/{name}")
            stream, codec = parts.open(part), codecs.getCodec(part)
            stream = codec.createInputStream(stream) if codec else stream
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()
    finally:
        out.close()
    if not fs.rename(target, _fs(spark, path)[1]):
        remove_own_path(spark, hidden)
        raise FileExistsError(path)


def read_text(spark: SparkSession, path: str) -> str:
    """A whole small text file."""
    fs, jpath = _fs(spark, path)
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each text file, which may be compressed; empty if there is none.

    Classes are looked up once and not per file, as each look-up asks the JVM anew.
    """
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    new_path, text_reader, line_reader = jvm.org.apache.hadoop.fs.Path, jvm.java.io.InputStreamReader, jvm.java.io.BufferedReader
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)

    def read(path: str) -> str:
        jpath = new_path(path)
        stream, codec = jpath.getFileSystem(conf).open(jpath), codecs.getCodec(jpath)
        try:
            return line_reader(text_reader(codec.createInputStream(stream) if codec else stream, "UTF-8")).readLine() or ""
        finally:
            stream.close()

    with ThreadPoolExecutor(PARALLEL_CALLS) as pool:
        return list(pool.map(read, paths))


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


def materialize(df: DataFrame, purpose: str, *partition_by: str) -> DataFrame:
    """Write ``df`` once under the checkpoint folder and return it read back.

    Used where one intermediate result feeds several branches of a plan:
    each branch would otherwise be optimised separately and recompute it.
    The read-back table also ends the lineage, so a lost executor re-reads
    files instead of replaying the whole chain.  Rows are kept in one folder per
    value of the ``partition_by`` columns, so a branch reads only those it wants.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.mode("error").partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.parquet(path)
