"""Direct binary file I/O from Spark tasks, on any file system that Arrow supports."""

import hashlib
import uuid
from types import TracebackType

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession

from doortally.sources import files


def prepare_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified URI of an output folder. Raises if it is not empty, to prevent overwrites."""
    if files.list_folder(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    return files.get_qualified_uri(spark, folder)


def open_file(folder_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random access with ``read_at``."""
    file_system, folder = FileSystem.from_uri(folder_uri)
    return file_system.open_input_file(f"{folder}/{name}")


class TaskFile:
    """A temporary file that is renamed to ``name`` on success, so executor loss never leaves partial output there.

    The name ends in a content digest, which makes writes idempotent. A retried or speculative task that writes the
    same bytes replaces the file with an identical copy, and one that writes different bytes cannot overwrite the
    output of the attempt that Spark commits.
    """

    def __init__(self, folder_uri: str, stem: str, suffix: str):
        self._file_system, self._folder = FileSystem.from_uri(folder_uri)
        self._stem = stem
        self._suffix = suffix
        self._digest = hashlib.sha256()
        self._unfinished = f"{self._folder}/_{stem}-{uuid.uuid4().hex}.open"
        self.size = 0

    def __enter__(self) -> "TaskFile":
        self._file_system.create_dir(self._folder)
        self._stream = self._file_system.open_output_stream(
            self._unfinished, compression=None, buffer_size=1 << 20
        )
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._stream.close()
        if error is None:
            self._file_system.move(self._unfinished, f"{self._folder}/{self.name}")
        else:
            self._file_system.delete_file(self._unfinished)

    @property
    def name(self) -> str:
        return f"{self._stem}-{self._digest.hexdigest()[:12]}{self._suffix}"

    def append(self, data: bytes) -> int:
        """Write ``data`` and return its offset."""
        self._stream.write(data)
        self._digest.update(data)
        self.size += len(data)
        return self.size - len(data)
