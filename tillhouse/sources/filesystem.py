"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Hadoop FileSystem wrapper for small text files and renames, using the session's credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._client = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._client.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._client.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        return [
            status.getPath().toString()
            for status in self._client.globStatus(self._path(pattern)) or []
        ]

    def make_folder(self, path: str) -> None:
        self._client.mkdirs(self._path(path))

    def remove_folder(self, path: str) -> None:
        self._client.delete(self._path(path), True)

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, raising `FileExistsError` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._client.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._client.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._client.create(self._path(path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def claim_folder(self, folder: str, filename: str, text: str) -> bool:
        """Atomically create `folder` containing a text file. Return False if another writer created it first.

        Uses a directory rename, which never replaces a non-empty directory; a file rename could overwrite its target.
        """
        writer_id = uuid.uuid4().hex
        staging_folder = f"{folder}.{writer_id}.draft"
        self.write_text(f"{staging_folder}/{filename}", text)
        self.write_text(f"{staging_folder}/won-by-{writer_id}", "")
        if not self.exists(folder):
            self._client.rename(self._path(staging_folder), self._path(folder))
        return self.exists(f"{folder}/won-by-{writer_id}")
