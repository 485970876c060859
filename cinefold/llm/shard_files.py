"""Direct file I/O from tasks, for formats that have no Spark writer.

Each task attempt writes to a unique file name and records it in a manifest table that Spark commits. Readers use the
manifest, so orphaned files from failed or duplicate attempts are never read, and no renames or deletes are needed.
"""

import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def _resolve_filesystem(folder: str) -> tuple[fs.FileSystem, str]:
    if folder.startswith(("/", "file:")):
        return fs.LocalFileSystem(use_mmap=True), "/" + folder.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))


def create(folder: str, suffix: str) -> tuple[str, pa.NativeFile]:
    """Create a shard file for the current task and return its name and output stream. Names sort by partition id."""
    file_system, path = _resolve_filesystem(folder)
    file_system.create_dir(path)
    name = f"shard-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}{suffix}"
    return name, file_system.open_output_stream(
        f"{path}/{name}", compression=None, buffer_size=1 << 20
    )


def open_file(folder: str, name: str) -> pa.NativeFile:
    """Open a file for random access, using memory mapping for local files and range reads otherwise."""
    file_system, path = _resolve_filesystem(folder)
    return file_system.open_input_file(f"{path}/{name}")
