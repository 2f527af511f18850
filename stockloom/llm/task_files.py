"""Reading and writing shared files from inside tasks, on any file system that Arrow can reach."""

import re
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext

_GZIP_WBITS = 16 + zlib.MAX_WBITS
_COMPRESSION_LEVEL = 4


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def unique_attempt_filename() -> str:
    """A file name that no other attempt of any task uses, so that a retry overwrites nothing."""
    return f"part-{TaskContext.get().partitionId():05d}-{uuid4().hex}"


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write a new file, which gets its name only once it is complete."""
    file_system, path = _resolve_filesystem(uri)
    file_system.create_dir(path.rpartition("/")[0])
    with file_system.open_output_stream(f"{path}.open", buffer_size=2**20) as stream:
        yield stream
    file_system.move(f"{path}.open", path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for reads at any offset."""
    file_system, path = _resolve_filesystem(uri)
    return file_system.open_input_file(path)


def append_gzip_member(stream: pa.NativeFile, content: bytes) -> tuple[int, int]:
    """Write content as a gzip member of its own, and return the member's offset and length."""
    compressor = zlib.compressobj(_COMPRESSION_LEVEL, wbits=_GZIP_WBITS)
    return stream.tell(), stream.write(
        compressor.compress(content) + compressor.flush()
    )


def read_gzip_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """The content of the gzip member in a byte range."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
