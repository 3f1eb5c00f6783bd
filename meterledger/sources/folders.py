"""Helpers for small metadata files on the cluster's configured Hadoop file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified_path = self._hadoop_path(path)
        self._files = unqualified_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._files.makeQualified(unqualified_path)
        self.path: str = self._location.toString()
        self._temporary = []

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self._files.exists(self._location):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._location)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def exists(self) -> bool:
        """Return whether the path is a directory. Some file systems reject lookups under a regular file."""
        return self._files.isDirectory(self._location)

    def has(self, name: str) -> bool:
        return self._files.exists(self._entry(name))

    def read(self, name: str) -> str:
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = self._entry(f".draft-{uuid4().hex}")
        target_path = self._entry(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{self.path}/{name} was added by another writer")

    def move(self, name: str, target: "Folder") -> None:
        """Move an entry to another folder on the same file system, failing if the name already exists there."""
        self._files.mkdirs(target._location)
        if target.has(name) or not self._files.rename(
            self._entry(name), target._entry(name)
        ):
            raise OSError(f"could not move {self.path}/{name} to {target.path}")

    def add_temporary_folder(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        folder = self._entry(f"{prefix}-{uuid4().hex}")
        self._files.mkdirs(folder)
        self._files.deleteOnExit(folder)
        self._temporary.append(folder)
        return folder.toString()

    def remove_temporary_folders(self) -> None:
        """Immediately delete only the temporary subfolders created by this instance."""
        while self._temporary:
            self._files.delete(self._temporary.pop(), True)

    def _entry(self, name: str):
        return self._hadoop_path(self._location, name)
