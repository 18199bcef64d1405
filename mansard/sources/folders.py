"""File utilities built on the Hadoop FileSystem API, so they work on any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession

# Files created by this process, which it is therefore allowed to delete.
_created_files: set[str] = set()


class Folder:
    """A directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path_class = self._hadoop.Path
        hadoop_path = self._path_class(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()
        self._exit_hooks = self._fs
        if self.uri.startswith("file:"):
            # Avoid writing hidden .crc checksum files, which can break other tools.
            self._fs = self._fs.getRawFileSystem()

    def _child(self, name: str):
        return self._path_class(self._path, name)

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._fs.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def holds(self, name: str) -> bool:
        """Return whether ``name`` exists in the directory."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Return the contents of a small text file."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, content: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_name = self._draft(content)
        if self.holds(name) or not self._fs.rename(
            self._child(temp_name), self._child(name)
        ):
            raise FileExistsError(f"{self.uri}/{name} was written by someone else")

    def put_text(self, name: str, content: str) -> None:
        """Atomically create or overwrite a small text file."""
        self.put(name, self, self._draft(content))

    def put(self, name: str, source: "Folder", source_name: str) -> None:
        """Atomically move a file from ``source`` to ``name``, overwriting any existing file."""
        paths = source._child(source_name), self._child(name)
        if not self._fs.rename(*paths):
            # Most file systems need FileContext's OVERWRITE option to rename onto an existing file.
            rename_options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
            rename_options[0] = self._hadoop.Options.Rename.OVERWRITE
            context = self._hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(*paths, rename_options)

    def adopt(self, name: str, source: "Folder") -> None:
        """Move a file with :meth:`put`, keeping its name, and track it if it is newly created."""
        if not self.holds(name):
            _created_files.add(f"{self.uri}/{name}")
        self.put(name, source, name)

    def drop_own(self, name: str) -> None:
        """Delete a file only if this process created it."""
        if f"{self.uri}/{name}" in _created_files:
            self._fs.delete(self._child(name), False)
            _created_files.remove(f"{self.uri}/{name}")

    def copy(self, name: str, target_name: str) -> None:
        """Copy a small file within the directory."""
        source = self._child(name)
        target = self._child(target_name)
        self._hadoop.FileUtil.copy(
            self._fs, source, self._fs, target, False, self._fs.getConf()
        )

    def _draft(self, content: str) -> str:
        temp_name = f".{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(content.encode()))
        finally:
            stream.close()
        return temp_name


class TemporaryFolder(Folder):
    """A new, uniquely named directory. This is the only kind of directory the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self.create()

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._fs.delete(self._path, True)

    def remove_entry(self, name: str) -> None:
        """Delete a single file or subdirectory."""
        self._fs.delete(self._child(name), True)

    def remove_on_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._exit_hooks.deleteOnExit(self._path)
