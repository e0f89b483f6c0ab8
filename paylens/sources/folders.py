"""Directory listings and small marker files on any Hadoop file system available to Spark."""

from pyspark.sql import SparkSession


class Folder:
    """A folder identified by a path or URI. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/") or path
        self._spark = spark
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def full_path(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._root).toString()

    def uri(self) -> str:
        """Return the fully qualified URI, with special characters escaped."""
        return self._files.makeQualified(self._root).toUri().toString()

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._files.makeQualified(self._root).depth()

    def matching(self, pattern: str, folders: bool = False) -> list["Folder"]:
        """List the files matching a relative glob pattern, or the folders if ``folders`` is set."""
        entries = self._files.globStatus(self._to_path(f"{self.path}/{pattern}")) or []
        paths = (entry.getPath() for entry in entries if entry.isDirectory() == folders)
        return [Folder(self._spark, path.toString()) for path in paths]

    def exists(self) -> bool:
        return self._files.exists(self._root)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the folder is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str | None:
        """Return the content of a small file, or None if it does not exist."""
        path = self._to_path(self._root, name)
        if not self._files.exists(path):
            return None
        stream = self._files.open(path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = self._to_path(self._root, f"{name}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._to_path(self._root, name)):
            raise OSError(f"Could not write {self.path}/{name}.")

    def make(self) -> None:
        """Create this folder if it does not exist."""
        if not self._files.mkdirs(self._root):
            raise OSError(f"Could not make {self.path}.")

    def rename(self, path: str) -> "Folder":
        """Move this folder to ``path``, which must not already exist."""
        destination = Folder(self._spark, path)
        if destination.exists() or not self._files.rename(
            self._root, destination._root
        ):
            raise OSError(f"Could not rename {self.path} to {path}.")
        return destination

    def make_child(self, name: str) -> "OwnFolder":
        """Create a subfolder. Raise if the path already exists."""
        child = OwnFolder(self._spark, f"{self.path}/{name}")
        if self._files.exists(child._root):
            raise FileExistsError(f"{child.path} already exists.")
        child.make()
        return child

    def make_temporary_child(self, name: str) -> "OwnFolder":
        """Create a subfolder that is deleted when the application exits."""
        child = self.make_child(name)
        self._files.deleteOnExit(child._root)
        return child


class OwnFolder(Folder):
    """A folder created by this application. Only these folders may be deleted."""

    def remove(self) -> None:
        self._files.delete(self._root, True)
