"""Folder utilities for Hadoop-compatible file systems and the cluster's shared scratch space."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import ExitStack
from functools import cache
from hashlib import sha256
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"
"""Name of the empty file that marks a folder as fully written."""


class Folder:
    """A folder path with file system operations that the DataFrame API does not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._made_here = False

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def _locate(self):
        hadoop_path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return (
            hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration()),
            hadoop_path,
        )

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers and writers."""
        fs, hadoop_path = self._locate()
        return fs.makeQualified(hadoop_path).toUri().toString()

    def exists(self) -> bool:
        fs, hadoop_path = self._locate()
        return fs.exists(hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, hadoop_path = self._locate()
        if not fs.exists(hadoop_path):
            return []
        return sorted(
            status.getPath().getName() for status in fs.listStatus(hadoop_path)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, hadoop_path = self._locate()
        return fs.getContentSummary(hadoop_path).getLength()

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted full paths under this folder that match ``pattern``."""
        fs, hadoop_path = (self / pattern)._locate()
        return sorted(
            status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
        )

    def touch(self, name: str) -> None:
        """Create an empty file. This is atomic on every file system."""
        fs, hadoop_path = (self / name)._locate()
        fs.create(hadoop_path, False).close()

    def write(self, name: str, content: bytes) -> str:
        """Create a small file and return its fully qualified URI."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.create(hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return (self / name).uri()

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        fs, hadoop_path = (self / name)._locate()
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def pin(self, value: str) -> bool:
        """Store the hash of ``value`` on first use and return whether it matches the stored hash."""
        digest = sha256(value.encode()).hexdigest()
        if not self.names():
            self.touch(digest)
        return self.names() == [digest]

    def create(self) -> Folder:
        """Create this folder if it does not exist."""
        fs, hadoop_path = self._locate()
        fs.mkdirs(hadoop_path)
        return self

    def hand_over(self, name: str, target: Folder) -> None:
        """Atomically move a file to ``target``, unless it already exists there."""
        fs, source_path = (self / name)._locate()
        _, target_path = (target / name)._locate()
        if not fs.exists(target_path) and not fs.rename(source_path, target_path):
            raise OSError(f"Could not move {name} from {self.path} to {target.path}")

    def create_unique(self, prefix: str, *, temporary: bool = False) -> Folder:
        """Create a uniquely named subfolder. If ``temporary``, it is deleted on Spark shutdown."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        fs, hadoop_path = child._locate()
        fs.mkdirs(hadoop_path)
        if temporary:
            fs.deleteOnExit(hadoop_path)
        child._made_here = True
        return child

    def discard(self) -> None:
        """Delete this folder. Raise ``PermissionError`` unless ``create_unique`` returned it."""
        fs, hadoop_path = self._locate_own()
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)

    def clear(self) -> None:
        """Empty this folder. Raise ``PermissionError`` unless ``create_unique`` returned it."""
        fs, hadoop_path = self._locate_own()
        fs.delete(hadoop_path, True)
        fs.mkdirs(hadoop_path)

    def _locate_own(self):
        if not self._made_here:
            raise PermissionError(f"{self.path} was not created by this run")
        return self._locate()


@cache
def _get_local_scratch_root() -> str:
    return Path(tempfile.mkdtemp(prefix="ledgerpulse-")).as_uri()


def get_scratch_root(spark: SparkSession) -> Folder:
    """The folder in ``spark.checkpoint.dir``.

    Every executor can reach it, so what is written there survives the loss of any of them. Only a
    session that runs in one process may leave the setting out.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root and sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return Folder(spark, root or _get_local_scratch_root())


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Create a folder under the scratch root that is deleted when the application exits."""
    return get_scratch_root(spark).create_unique(prefix, temporary=True)


class ScratchSpace(ExitStack):
    """Temporary storage for a computation's intermediate tables, materialised to truncate lineage.

    Fails fast if no shared folder is configured, even when the input is too small to need one.
    """

    def __init__(self, spark: SparkSession):
        super().__init__()
        self.spark = spark
        self._root = get_scratch_root(spark)

    def folder(self) -> Folder:
        """Create a folder that is deleted when the ``with`` block or the application exits."""
        folder = self._root.create_unique("scratch", temporary=True)
        self.callback(folder.discard)
        return folder

    def save(self, df: DataFrame) -> DataFrame:
        """Materialise ``df``. The copy is valid until the ``with`` block or the application exits."""
        path = self.folder().path
        df.write.mode("append").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)
