"""Small file-system questions answered through Hadoop's FileSystem API.

Works for any path Spark can read (local, HDFS, S3A, ABFS...).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs_, p = _fs_path(spark, path)
    return bool(fs_.exists(p) and fs_.getFileStatus(p).isDirectory())


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a file within one file system; fails if the target exists."""
    fs_, p = _fs_path(spark, src)
    _, q = _fs_path(spark, dst)
    if not fs_.rename(p, q):
        raise OSError(f"could not rename {src} to {dst}")


def copy(spark: SparkSession, src: str, dst: str) -> None:
    """Copy a file; fails if the target exists."""
    jvm = spark.sparkContext._jvm
    fs_, p = _fs_path(spark, src)
    to, q = _fs_path(spark, dst)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    if not jvm.org.apache.hadoop.fs.FileUtil.copy(fs_, p, to, q, False, False, conf):
        raise OSError(f"could not copy {src} to {dst}")


def set_modification_time(spark: SparkSession, path: str, millis: int) -> None:
    """Set a file's modification time (supported by local and HDFS file systems)."""
    fs, p = _fs_path(spark, path)
    fs.setTimes(p, int(millis), -1)


def list_leaf_files(spark: SparkSession, root: str) -> list[str]:
    """Paths of the files directly or indirectly under ``root`` (metadata only)."""
    fs, p = _fs_path(spark, root)
    it = fs.listFiles(p, True)
    out = []
    while it.hasNext():
        out.append(it.next().getPath().toString())
    return out


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text`` (UTF-8), failing if it already exists."""
    fs_, p = _fs_path(spark, path)
    out = fs_.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small UTF-8 file."""
    fs_, p = _fs_path(spark, path)
    source = fs_.open(p)
    try:
        return bytes(source.readAllBytes()).decode("utf-8")
    finally:
        source.close()


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders directly in ``folder``; none if it does not exist."""
    fs_, p = _fs_path(spark, folder)
    return [status.getPath().getName() for status in fs_.listStatus(p)] if fs_.exists(p) else []


def qualified(spark: SparkSession, path: str) -> str:
    """The full form of a path, with its file system."""
    fs_, p = _fs_path(spark, path)
    return fs_.makeQualified(p).toString()


class OwnFolders:
    """The folders that one run of a job has made, which alone it may remove again."""

    def __init__(self, spark: SparkSession):
        self._spark, self._made = spark, set()

    def new(self, folder: str) -> str:
        """Claim a folder that does not exist yet."""
        if exists(self._spark, folder):
            raise FileExistsError(folder)
        self._made.add(qualified(self._spark, folder))
        return folder

    def remove(self, path: str) -> bool:
        """Remove ``path`` with all it holds if it lies in a folder of this run; otherwise leave it and return False."""
        full = qualified(self._spark, path)
        if ".." in full.split("/") or not any(f"{full}/".startswith(f"{f}/") for f in self._made):
            return False
        fs_, p = _fs_path(self._spark, full)
        return bool(fs_.delete(p, True))
