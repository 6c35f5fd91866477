"""Task-side file I/O in a shared folder on any file system supported by PyArrow."""

import hashlib
import uuid
from collections.abc import Iterable
from pathlib import Path
from urllib.parse import quote, urlparse

import pyarrow as pa
from pyarrow import fs
from pyspark import SparkFiles

# Maps Hadoop URI schemes to their PyArrow equivalents.
SCHEME_ALIASES = {"s3a": "s3", "s3n": "s3"}


class SharedFolder:
    """A folder shared between tasks, identified by its fully qualified URI."""

    def __init__(self, uri: str):
        parsed_uri = urlparse(quote(uri, safe="/:@"))
        self.file_system, self.path = fs.FileSystem.from_uri(
            f"{SCHEME_ALIASES.get(parsed_uri.scheme, parsed_uri.scheme)}://{parsed_uri.netloc}{parsed_uri.path}"
        )

    def write(self, name: str, chunks: Iterable[bytes | memoryview]) -> None:
        """Write a file atomically, so failed or duplicate task attempts are safe."""
        self.file_system.create_dir(self.path)
        temp_path = f"{self.path}/.{uuid.uuid4().hex}"
        with self.file_system.open_output_stream(
            temp_path, compression=None, buffer_size=2**20
        ) as stream:
            for chunk in chunks:
                stream.write(chunk)
        self.file_system.move(temp_path, f"{self.path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for range reads."""
        return self.file_system.open_input_file(f"{self.path}/{name}")

    def memory_map(self, name: str) -> pa.Buffer:
        """Memory-map a file, so it is paged in on demand and shared by all workers on a machine."""
        path = f"{self.path}/{name}"
        with pa.memory_map(
            path
            if isinstance(self.file_system, fs.LocalFileSystem)
            else self._fetched(path)
        ) as file:
            return file.read_buffer()

    def _fetched(self, path: str) -> str:
        """Return a remote file's cached path in this executor's SparkFiles directory, downloading on first use."""
        info = self.file_system.get_file_info(path)
        cache_key = hashlib.sha256(
            f"{path} {info.size} {info.mtime_ns}".encode()
        ).hexdigest()
        local_path = Path(SparkFiles.getRootDirectory(), cache_key)
        if not local_path.exists():
            temp_path = local_path.with_suffix(f".{uuid.uuid4().hex}")
            fs.copy_files(path, str(temp_path), source_filesystem=self.file_system)
            temp_path.replace(local_path)
        return str(local_path)
