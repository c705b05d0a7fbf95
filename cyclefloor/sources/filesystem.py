"""File system operations that Spark's readers and writers do not provide.

Listing uses the session's Hadoop file system. Executor tasks have no access to the JVM, so they
read and write individual files on the same storage through Arrow.
"""

import shutil
import tempfile
import uuid
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

# Map Hadoop URI schemes to their Arrow equivalents where they differ.
ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, path = resolve_hadoop_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or []]


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create ``folder`` if needed and return its fully qualified URI for use on any node."""
    fs, path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toUri().toASCIIString()


def touch(spark: SparkSession, location: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, path = resolve_hadoop_path(spark, location)
    fs.createNewFile(path)


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path


class TaskFolder:
    """Executor-side access to a shared folder. Readers and retries never see partial writes."""

    def __init__(self, folder_uri: str) -> None:
        parsed_uri = urlsplit(folder_uri)
        if parsed_uri.scheme == "file":
            self._storage = arrow_fs.LocalFileSystem()
            self._folder = unquote(parsed_uri.path)
        else:
            scheme = ARROW_SCHEMES.get(parsed_uri.scheme, parsed_uri.scheme)
            uri = parsed_uri._replace(scheme=scheme).geturl()
            self._storage, self._folder = arrow_fs.FileSystem.from_uri(uri)
        self._made = {self._folder}

    def write(self, name: str, content: bytes | pa.Buffer) -> None:
        """Create or replace a file via a hidden temporary file. ``name`` may include subfolders."""
        parent = f"{self._folder}/{name}".rpartition("/")[0]
        if parent not in self._made:
            self._storage.create_dir(parent)
            self._made.add(parent)
        temp_path = f"{parent}/.draft-{uuid.uuid4().hex}"
        with self._storage.open_output_stream(temp_path, compression=None) as stream:
            stream.write(content)
        self._storage.move(temp_path, f"{self._folder}/{name}")

    def exists(self, name: str) -> bool:
        """Return whether the file ``name`` exists."""
        return self._storage.get_file_info(f"{self._folder}/{name}").is_file

    def read(self, name: str) -> pa.Buffer:
        """Read a file into a buffer."""
        with self._storage.open_input_file(f"{self._folder}/{name}") as file:
            return file.read_buffer()

    def memory_map(self, name: str) -> pa.Buffer:
        """Memory-map a file, first copying it to a local temporary file if it is remote."""
        path = f"{self._folder}/{name}"
        if isinstance(self._storage, arrow_fs.LocalFileSystem):
            return pa.memory_map(path).read_buffer()
        with (
            self._storage.open_input_stream(path, compression=None) as remote_stream,
            tempfile.NamedTemporaryFile() as local_copy,
        ):
            shutil.copyfileobj(remote_stream, local_copy)
            local_copy.flush()
            return pa.memory_map(local_copy.name).read_buffer()
