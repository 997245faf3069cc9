"""Hadoop FileSystem helpers for listing folders and handling small marker files."""

from __future__ import annotations

import tempfile
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"


class Folder:
    """A folder on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._handle = self._system.makeQualified(hadoop_path)
        self.path: str = self._handle.toString()

    def child(self, name: str) -> Folder:
        """Return the subfolder `name`."""
        return Folder(self.spark, f"{self.path}/{name}")

    def overlaps(self, other: Folder) -> bool:
        """Return whether the two folders are the same or one contains the other."""
        shorter_path, longer_path = sorted((f"{self.path}/", f"{other.path}/"), key=len)
        return longer_path.startswith(shorter_path)

    def create(self) -> Folder:
        """Create the folder and its parents if they do not exist."""
        self._system.mkdirs(self._handle)
        return self

    def exists(self) -> bool:
        """Return whether the folder exists, even if it is empty."""
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._handle)
        )

    def read_text(self, name: str) -> str | None:
        """Return the contents of a small file, or None if it does not exist."""
        file_path = self._handle.suffix(f"/{name}")
        if not self._system.exists(file_path):
            return None
        stream = self._system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a new small file to a temporary path and rename it, so readers never see a partial write."""
        temp_path = self._handle.suffix(f"/.draft-{uuid.uuid4().hex}")
        self._write(temp_path, text)
        if not self._system.rename(temp_path, self._handle.suffix(f"/{name}")):
            raise OSError(f"Could not write {self.path}/{name}")

    def update_text(self, name: str, text: str) -> None:
        """Overwrite a small file in place. Not atomic: an interrupted write leaves it empty."""
        self._write(self._handle.suffix(f"/{name}"), text)

    def smallest_data_file(self) -> str:
        """Return the name of the smallest data file. The folder must contain at least one."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._system.listStatus(self._handle)
        }
        return min(filter(_is_data, sizes), key=sizes.get)

    def move_data_files(self, target: Folder, name: str) -> None:
        """Move the data file `name`, or those under the folder `name`, to the same relative path in `target`.

        Existing files in `target` are preserved. Retrying an interrupted move resumes it.
        """
        if not _is_data(name):
            return
        if self._system.getFileStatus(self._handle.suffix(f"/{name}")).isDirectory():
            source = self.child(name)
            destination = target.child(name)
            for child_name in source.names():
                source.move_data_files(destination, child_name)
        else:
            self._move(name, target.create())

    def _write(self, file_path: JavaObject, text: str) -> None:
        stream = self._system.create(file_path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _move(self, name: str, target: Folder) -> None:
        if not self._system.rename(
            self._handle.suffix(f"/{name}"), target._handle.suffix(f"/{name}")
        ):
            raise OSError(f"Could not move {self.path}/{name} to {target.path}")


class TempFolder(Folder):
    """A uniquely named temporary folder, created on instantiation. The library deletes no other folders."""

    def __init__(self, parent: Folder, label: str) -> None:
        self.name = f"{label}_{uuid.uuid4().hex[:16]}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}")
        self.create()

    def hand_over(self, name: str, target: Folder) -> None:
        """Move one entry of this folder into `target`."""
        self._move(name, target)

    def discard(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._handle, True)

    def discard_at_exit(self) -> None:
        """Mark the folder for deletion when the Spark application exits."""
        self._system.deleteOnExit(self._handle)


def get_checkpoint_folder(spark: SparkSession) -> Folder:
    """Return the cluster's checkpoint folder, used for data that must survive executor loss."""
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tripmill-"))
        path = sc.getCheckpointDir()
    return Folder(spark, path)


def create_scratch_folder(spark: SparkSession, label: str) -> TempFolder:
    """Create a temporary folder under the checkpoint folder, deleted when the Spark application exits."""
    folder = TempFolder(get_checkpoint_folder(spark), label)
    folder.discard_at_exit()
    return folder


def _is_data(name: str) -> bool:
    return not name.startswith(("_", "."))
