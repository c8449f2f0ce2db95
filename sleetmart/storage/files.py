"""Hadoop file system helpers and the shared folder for intermediate results."""

import tempfile
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

from sleetmart.session import runs_in_one_process

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Looking up a class by its fully qualified name takes one JVM call instead of one per package.
_HADOOP_PATH = "org.apache.hadoop.fs.Path"


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    def resolve(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects for this folder."""
        path = getattr(self.spark._jvm, _HADOOP_PATH)(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def absolute_path(self) -> str:
        """Return the fully qualified path, including its scheme."""
        file_system, path = self.resolve()
        return file_system.makeQualified(path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self.resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        file_system, path = self.resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        file_system, path = self.resolve()
        file_system.mkdirs(path)

    def mark(self, name: str) -> None:
        """Write an empty marker file to the folder."""
        self.write_text(name, "")

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to the folder."""
        file_system, path = (self / name).resolve()
        with closing(file_system.create(path)) as stream:
            stream.write(text.encode())

    def read_text(self, name: str) -> str:
        """Read a small text file from the folder."""
        file_system, path = (self / name).resolve()
        with closing(file_system.open(path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def claim(self) -> "Folder":
        """Write an ownership marker next to the folder and return the folder. Raise if it is non-empty and unmarked.

        Every overwrite calls this first, so the library can only replace data that it wrote itself.
        """
        parent_path, _, name = self.absolute_path().rpartition("/")
        parent = Folder(self.spark, parent_path)
        marker_name = f"_{name}.sleetmart"
        if not (parent / marker_name).exists():
            if self.names():
                raise FileExistsError(
                    f"{self} holds files that sleetmart did not write"
                )
            parent.mark(marker_name)
        return self

    def move_to(self, target: "Folder") -> None:
        """Rename the folder to ``target``."""
        file_system, path = self.resolve()
        if not file_system.rename(path, target.resolve()[1]):
            raise OSError(f"Could not move {self} to {target}")


def shared_folder(spark: SparkSession) -> Folder:
    """Return the folder shared by all executors, setting the checkpoint directory if it is unset.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Only a single-process session falls back
    to a temporary folder.
    """
    spark_context = spark.sparkContext
    checkpoint_dir = spark_context.getCheckpointDir()
    path = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if path is None:
        if not runs_in_one_process(spark):
            raise ValueError(
                f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        path = tempfile.mkdtemp(prefix="sleetmart-")
    if checkpoint_dir is None:
        spark_context.setCheckpointDir(path)
    return Folder(spark, path)


def output_folder(spark: SparkSession, path: str | None = None) -> Folder:
    """Return a job's output folder: ``path`` if given, otherwise a unique subfolder of the shared folder."""
    return (
        Folder(spark, path)
        if path
        else shared_folder(spark) / f"sleetmart-{uuid.uuid4().hex}"
    )
