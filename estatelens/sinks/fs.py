"""Small file-system operations through Hadoop's FileSystem API.

Going through Hadoop keeps the sinks working on any file system the cluster
can reach (HDFS, object stores, local disks), not only on the machine that
runs the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    """The path's file system and Hadoop path.

    A checksummed file system (the local one) is unwrapped to its raw form, so
    moving a file does not drag a hidden ``.crc`` sidecar into a shared folder.
    """
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if jvm.org.apache.hadoop.fs.ChecksumFileSystem._java_lang_class.isInstance(filesystem):
        filesystem = filesystem.getRawFileSystem()
    return filesystem, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_files(spark: SparkSession, folder: str, suffix: str = "") -> list[str]:
    """Full paths of the plain files directly in ``folder`` whose names end in ``suffix``."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p)
                  if s.isFile() and s.getPath().getName().endswith(suffix))


def rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file over another in one step, so that at any moment the old or the new one is there."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    fs, s = _fs_and_path(spark, src)
    if jvm.org.apache.hadoop.fs.RawLocalFileSystem._java_lang_class.isInstance(fs):
        return rename(spark, src, dst)  # local moves replace the target
    rename_options = getattr(jvm.org.apache.hadoop.fs, "Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_options, 1)
    options[0] = rename_options.OVERWRITE
    jvm.org.apache.hadoop.fs.FileContext.getFileContext(s.toUri(), conf).rename(
        s, jvm.org.apache.hadoop.fs.Path(dst), options)


def copy(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = _fs_and_path(spark, src)
    other, d = _fs_and_path(spark, dst)
    spark.sparkContext._jvm.org.apache.hadoop.fs.FileUtil.copy(
        fs, s, other, d, False, spark.sparkContext._jsc.hadoopConfiguration())


def delete(spark: SparkSession, path: str, recursive: bool = True) -> None:
    """Delete a path this library created in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, recursive)


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def single_part(spark: SparkSession, folder: str, suffix: str) -> str:
    """The one data file a single-task write left in ``folder``."""
    parts = [f for f in list_files(spark, folder, suffix) if not f.rsplit("/", 1)[-1].startswith(("_", "."))]
    if len(parts) != 1:
        raise OSError(f"expected one {suffix} part in {folder}, found {len(parts)}")
    return parts[0]


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file at ``path``."""
    fs, p = _fs_and_path(spark, path)
    fs.create(p, True).close()


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (milliseconds since the epoch)."""
    fs, p = _fs_and_path(spark, path)
    fs.setTimes(p, int(millis), -1)
