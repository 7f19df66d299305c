"""File system operations that Spark's readers and writers do not provide.

They use the session's Hadoop FileSystem API, so they work on any storage that Spark can access.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on shared storage. All names are relative to its root."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = root.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(root).getFileSystem(hadoop_conf)

    def path(self, name: str) -> str:
        """Return the full path of ``name``."""
        return f"{self.root}/{name}"

    def uri(self, name: str) -> str:
        """Return the fully qualified URI of ``name``, including the file system scheme."""
        return self._files.makeQualified(self._handle(name)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory ``name`` exists."""
        return self._files.exists(self._handle(name))

    def children(self, name: str) -> list[str]:
        """Return the sorted entry names in the directory ``name``."""
        statuses = self._files.listStatus(self._handle(name))
        return sorted(status.getPath().getName() for status in statuses)

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._files.open(self._handle(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, content: bytes) -> None:
        """Create a small file atomically by writing a staging file and renaming it."""
        staging_name = f"{name}.{uuid4().hex}.draft"
        stream = self._files.create(self._handle(staging_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(staging_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, raising ``FileExistsError`` if ``target`` exists."""
        if self.exists(target):
            raise FileExistsError(self.path(target))
        self._files.mkdirs(self._handle(target).getParent())
        if not self._files.rename(self._handle(source), self._handle(target)):
            raise OSError(f"Could not move {self.path(source)} to {self.path(target)}.")

    def make_temporary(self, prefix: str) -> str:
        """Create a subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._handle(name))
        self._files.deleteOnExit(self._handle(name))
        return self.path(name)

    @contextmanager
    def borrowed(self, prefix: str) -> Iterator[str]:
        """Create a subdirectory that is deleted on context exit, and yield its path."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._handle(name))
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._handle(name), True)

    @contextmanager
    def offered(self, name: str, write_fn: Callable[[str], None]) -> Iterator[None]:
        """Publish a subdirectory atomically, and delete it if the context exits successfully.

        ``write_fn`` is called with a staging path to write to. A directory left by a failed run is
        reused and not deleted.
        """
        if self.exists(name):
            yield
            return
        staging_name = f"_drafts/{uuid4().hex}"
        write_fn(self.path(staging_name))
        self.move(staging_name, name)
        yield
        self._files.delete(self._handle(name), True)

    def _handle(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
