"""Basic file operations via the Hadoop FileSystem API, for any storage that Spark can read."""

import os
from datetime import UTC, datetime

from pyspark.sql import SparkSession

# File systems where rename is atomic and never overwrites an existing file.
_EXCLUSIVE_RENAME_SCHEMES = ("hdfs", "webhdfs", "swebhdfs", "abfs", "abfss", "ofs")


class HadoopFolder:
    """A folder on a Hadoop file system. Names are relative to it, and no operation deletes data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def location(self) -> str:
        """The fully qualified path, including the scheme."""
        return self._files.makeQualified(self._at("")).toString()

    def exists(self, name: str) -> bool:
        return self._files.exists(self._at(name))

    def is_file(self, name: str) -> bool:
        return self._files.isFile(self._at(name))

    def modified(self, name: str) -> datetime:
        millis = self._files.getFileStatus(self._at(name)).getModificationTime()
        return datetime.fromtimestamp(millis / 1000, UTC)

    def children(self, name: str = "") -> list[str]:
        statuses = self._files.listStatus(self._at(name)) if self.exists(name) else []
        return [status.getPath().getName() for status in statuses]

    def make(self, name: str = "") -> None:
        self._files.mkdirs(self._at(name))

    def move(self, source: str, target: str) -> bool:
        """Atomically rename `source` unless `target` exists, and return whether it was renamed.

        If concurrent writers move files to the same target, exactly one succeeds. Raises `OSError`
        on file systems that cannot guarantee this.
        """
        uri = self._files.resolvePath(self._at("")).toUri()
        if uri.getScheme() not in ("file", *_EXCLUSIVE_RENAME_SCHEMES):
            raise OSError(
                f"{self.path} is on a file system that cannot rename atomically"
            )
        try:
            if uri.getScheme() == "file":
                _move_posix_no_overwrite(
                    f"{uri.getPath()}/{source}", f"{uri.getPath()}/{target}"
                )
            elif self.exists(target) or not self._files.rename(
                self._at(source), self._at(target)
            ):
                raise OSError(f"could not move {self / source} to {self / target}")
        except OSError:
            if self.exists(target):
                return False
            raise
        return True

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write `text` to a new file, failing if the file already exists."""
        stream = self._files.create(self._at(name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def _at(self, name: str):
        return self._path_class(self / name)


def _move_posix_no_overwrite(source: str, target: str) -> None:
    """Move `source` without overwriting an existing file or non-empty directory.

    POSIX rename fails on a non-empty target directory but overwrites files, so files use a hard link.
    """
    if os.path.isdir(source):
        os.rename(source, target)
    else:
        os.link(source, target)
        os.unlink(source)
