"""Hadoop file system helpers, and scratch paths in the cluster's shared checkpoint directory."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# URI schemes of object stores, where a directory rename is a non-atomic, file-by-file copy.
_OBJECT_STORE_SCHEMES = ("cos", "gs", "oss", "s3", "s3a", "s3n", "wasb", "wasbs")


class Folder:
    """A directory, accessed through the same Hadoop file system that Spark uses to read and write it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(self.location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def full_name(self) -> str:
        """Return the normalized, fully qualified URI of the directory."""
        return self._files.makeQualified(self._path(self.location)).toString()

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(self / name))

    def make(self, name: str) -> None:
        self._files.mkdirs(self._path(self / name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._files.rename(self._path(self / name), self._path(self / new_name)):
            raise OSError(f"could not rename {self / name} to {new_name}")

    def size_of(self, name: str) -> int:
        return self._files.getContentSummary(self._path(self / name)).getLength()

    def require_atomic_renames(self) -> None:
        if self.full_name().partition(":")[0] in _OBJECT_STORE_SCHEMES:
            raise ValueError(
                f"{self.location} is on a file system that can't rename a folder atomically"
            )

    def claim(self, staging_dir: str, name: str) -> bool:
        """Rename a staging directory to ``name``. If another writer wins the race, leave it as is and return False."""
        if not self.has(name):
            self.rename(staging_dir, name)
        # A rename that loses the race moves the staging directory inside the existing target, so move it back.
        if self.has(f"{name}/{staging_dir}"):
            self.rename(f"{name}/{staging_dir}", staging_dir)
        return not self.has(staging_dir)

    @contextmanager
    def draft(self) -> Iterator[str]:
        """Create a hidden, uniquely named staging directory. It is deleted on exit unless it has been renamed."""
        name = f"_draft-{uuid.uuid4().hex}"
        self.make(name)
        try:
            yield name
        finally:
            self._files.delete(self._path(self / name), True)

    def read_json(self, name: str) -> dict:
        stream = self._files.open(self._path(self / name))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, name: str, content: dict, again: bool = False) -> None:
        """Write a JSON file, failing if it exists. Set ``again`` to overwrite a file that the caller owns."""
        stream = self._files.create(self._path(self / name), again)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()


def checkpoint_folder(spark: SparkSession) -> str:
    """This application's part of the shared folder named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        shared_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not shared_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(shared_dir or tempfile.mkdtemp(prefix="gevel-"))
    return sc.getCheckpointDir()


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared checkpoint directory."""
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_folder(
        spark
    )
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
