"""Folder operations on any file system that Spark supports."""

import logging
import tempfile
import uuid
from dataclasses import dataclass

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Folder:
    """A path on local disk, HDFS or an object store, accessed with the session's credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def full_path(self) -> str:
        """The fully qualified path, with scheme and host, independent of the working directory."""
        fs, path = self._locate()
        return fs.makeQualified(path).toString()

    @property
    def uri(self) -> str:
        """The fully qualified path as a percent-encoded URI, for non-Spark clients."""
        fs, path = self._locate()
        return fs.makeQualified(path).toUri().toASCIIString()

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder."""
        return OwnFolder(self.spark, (self / f"{prefix}-{uuid.uuid4().hex}").path)

    def exists(self) -> bool:
        """Return whether a folder or file exists at the path."""
        fs, path = self._locate()
        return fs.exists(path)

    def is_file(self) -> bool:
        """Return whether the path points to a file."""
        fs, path = self._locate()
        return fs.exists(path) and fs.getFileStatus(path).isFile()

    def entries(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        fs, path = self._locate()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def write_text(self, name: str, text: str = "") -> None:
        """Create a small text file. Fail without overwriting if it already exists."""
        fs, path = (self / name)._locate()
        stream = fs.create(path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self, name: str) -> str:
        """Read the contents of a small text file."""
        fs, path = (self / name)._locate()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def _locate(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return path.getFileSystem(hadoop_conf), path


class OwnFolder(Folder):
    """A folder this run created with :meth:`Folder.new_child`. Only these can be deleted."""

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        fs, path = self._locate()
        fs.delete(path, True)
        fs.cancelDeleteOnExit(path)

    def create_until_exit(self) -> None:
        """Create the folder and mark it for deletion when the Spark application exits."""
        fs, path = self._locate()
        fs.mkdirs(path)
        fs.deleteOnExit(path)


def shared_folder(spark: SparkSession) -> Folder:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a session that runs on one machine may leave the setting out.
    """
    context = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not path:
        if context.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="carrel-"))
        path = context.getCheckpointDir()
    return Folder(spark, path)


def output_folder(spark: SparkSession, output: str | None) -> Folder:
    """Return a job's ``output`` folder, defaulting to a new subfolder of the shared folder."""
    if output is not None:
        return Folder(spark, str(output))
    folder = shared_folder(spark).new_child("carrel-output")
    log.info("No output folder was given; writing to %s", folder.path)
    return folder
