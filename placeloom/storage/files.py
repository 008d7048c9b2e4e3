"""Small control files and folder listings on any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the Hadoop file system that contains `root`."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toUri().toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def modified_times(self, folder: str) -> dict[str, float]:
        """Map each entry name to its modification time in seconds. Empty if the folder does not exist."""
        if not self.exists(folder):
            return {}
        entries = self._fs.listStatus(self._path(folder))
        return {
            entry.getPath().getName(): entry.getModificationTime() / 1000
            for entry in entries
        }

    def names(self, folder: str) -> list[str]:
        return sorted(self.modified_times(folder))

    def any_entry(self, folder: str) -> str | None:
        """Return the path of an arbitrary entry without listing the whole folder."""
        if not self.exists(folder):
            return None
        entries = self._fs.listStatusIterator(self._path(folder))
        return entries.next().getPath().toString() if entries.hasNext() else None

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map the URI of each file that matches a glob pattern to its size in bytes."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        return {
            match.getPath().toUri().toString(): match.getLen()
            for match in matches
            if match.isFile()
        }

    def read_text(self, path: str) -> str:
        """Return the contents of a small file, or an empty string if it does not exist."""
        if not self.exists(path):
            return ""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str = "") -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, source: str, target: str) -> None:
        """Rename a completed folder to its final path, which must not already exist."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not publish {source} as {target}")


class ManagedFolder(Files):
    """A new folder with a random name. It is the only kind of path that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent)
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"
        self.make_folder(self.path)

    def discard(self) -> None:
        self._fs.delete(self._path(self.path), True)

    def discard_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path(self.path))
