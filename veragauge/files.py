"""File utilities built on the Hadoop FileSystem API, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._settings = spark._jsc.hadoopConfiguration()
        self._fs = self._path(location).getFileSystem(self._settings)
        self._temporary: list[str] = []

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._fs.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified ``path``, including the file system scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names of the files and directories that match a glob."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Return the size in bytes of each file that matches a glob, keyed by path."""
        return {
            status.getPath().toString(): status.getLen()
            for status in self._glob(pattern)
        }

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sort order, or None if nothing matches."""
        statuses = self._glob(pattern)
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def head(self, path: str, num_bytes: int) -> bytes:
        """Read the first ``num_bytes`` bytes of a file, decompressing it if needed."""
        codec_factory = getattr(
            self._jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self._settings).getCodec(self._path(path))
        stream = self._fs.open(self._path(path))
        try:
            return bytes(
                (codec.createInputStream(stream) if codec else stream).readNBytes(
                    num_bytes
                )
            )
        finally:
            stream.close()

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, directory: str, name: str, text: str) -> None:
        """Atomically create a small text file, never overwriting an existing one."""
        temp_path = f"{directory}/_{uuid.uuid4().hex}"
        self.write_bytes(temp_path, text.encode())
        target_path = f"{directory}/{name}"
        if self.exists(target_path) or not self._fs.rename(
            self._path(temp_path), self._path(target_path)
        ):
            raise FileExistsError(f"{target_path} was written by another job")

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path(path))

    def temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a uniquely named directory under ``parent`` that is deleted when Spark exits."""
        temp_dir = f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._fs.deleteOnExit(self._path(temp_dir))
        self._temporary.append(temp_dir)
        return temp_dir

    def remove_temporary_folders(self) -> None:
        """Immediately delete the temporary directories created by this instance."""
        while self._temporary:
            temp_dir = self._path(self._temporary.pop())
            self._fs.delete(temp_dir, True)
            self._fs.cancelDeleteOnExit(temp_dir)

    def _glob(self, pattern: str):
        return self._fs.globStatus(self._path(pattern)) or []
