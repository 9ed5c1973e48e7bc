"""File system operations that the DataFrame API lacks, for any Hadoop-compatible storage."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Storage:
    """Wrapper around the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths that match ``pattern``."""
        return sorted(
            status.getPath().toString()
            for status in self._files.globStatus(self._path(pattern)) or []
        )

    def uri(self, path: str) -> str:
        """Return the fully qualified URI, so that non-Hadoop clients resolve the same location."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._files.isDirectory(self._path(path))

    def write(self, path: str, text: str) -> None:
        """Create a small text file and any missing parent directories. The file must not already exist."""
        with closing(self._files.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read(self, path: str) -> str:
        """Return the contents of a small text file."""
        with closing(self._files.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()
