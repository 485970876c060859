"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from typing import ClassVar
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as a fully qualified URI, so that every process resolves it to the same location."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.isFile(hadoop_path)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.exists(hadoop_path)


def get_input_file_sizes(df: DataFrame, at_most: int) -> list[int] | None:
    """Return the size in bytes of each input file of ``df``.

    If there are more than ``at_most`` files, return ``None`` without fetching any paths from the JVM.
    """
    uris = df._jdf.inputFiles()
    if len(uris) > at_most:
        return None
    resolved_paths = (
        _resolve_hadoop_path(df.sparkSession, unquote(uri)) for uri in uris
    )
    return [
        file_system.getFileStatus(hadoop_path).getLen()
        for file_system, hadoop_path in resolved_paths
    ]


class ManifestLog:
    """A log of JSON manifests, versioned consecutively from 1. The latest describes a folder's current contents."""

    def __init__(self, spark: SparkSession, folder: str):
        self._file_system, self._folder = _resolve_hadoop_path(
            spark, f"{folder}/_manifests"
        )

    def latest_version(self) -> int:
        """Return the latest version, or 0 if there is none. Exponential search avoids listing a long history."""
        upper_bound = 1
        while not self._is_absent(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=self._is_absent
            )
            - 1
        )

    def read(self, version: int) -> dict:
        """Read and parse the manifest for ``version``."""
        stream = self._file_system.open(self._location(version))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def publish(self, version: int, manifest: dict) -> None:
        """Publish a manifest atomically. Raise ``FileExistsError`` if another writer already published this version."""
        temp_path = self._folder.suffix(f"/{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest, indent=1).encode())
        finally:
            stream.close()
        if not (
            self._is_absent(version)
            and self._file_system.rename(temp_path, self._location(version))
        ):
            self._file_system.delete(temp_path, False)
            raise FileExistsError(self._location(version).toString())

    def _location(self, version: int):
        return self._folder.suffix(f"/{version}.json")

    def _is_absent(self, version: int) -> bool:
        return not self._file_system.exists(self._location(version))


class OwnedFolder:
    """A uniquely named folder that this process creates and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._spark = spark
        self.name = f"{prefix}-{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def size(self) -> int:
        """Return the total size of the folder in bytes."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        return file_system.getContentSummary(hadoop_path).getLength()

    def discard(self) -> None:
        """Delete the folder immediately."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.delete(hadoop_path, True)

    def discard_at_exit(self) -> None:
        """Delete the folder when the application exits."""
        file_system, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        file_system.mkdirs(hadoop_path)
        file_system.deleteOnExit(hadoop_path)


class VersionedOutput:
    """Versions of a job's full output under one path, with a manifest pointing to the current version.

    Publishing a new version deletes the previous one if this process wrote it. Versions written by other runs are
    never deleted here, only listed by :meth:`superseded`.
    """

    _written: ClassVar[dict[str, OwnedFolder]] = {}

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._manifests = ManifestLog(spark, path)

    def current(self) -> str | None:
        """Return the folder of the latest published version, or ``None`` if there is none."""
        version = self._manifests.latest_version()
        return self._folder_of(version) if version else None

    def superseded(self) -> list[str]:
        """Return the folders of earlier versions that still exist."""
        previous_folders = map(
            self._folder_of, range(1, self._manifests.latest_version())
        )
        return [folder for folder in previous_folders if exists(self._spark, folder)]

    @contextmanager
    def new(self) -> Iterator[str]:
        """Yield a folder that is published as the current version on success, or deleted if the block raises."""
        version = self._manifests.latest_version() + 1
        folder = OwnedFolder(self._spark, self._path, f"v{version}")
        try:
            yield folder.path
        except Exception:
            folder.discard()
            raise
        self._manifests.publish(version, {"folder": folder.name})
        output_path = qualify_path(self._spark, self._path)
        previous_folder, self._written[output_path] = (
            self._written.get(output_path),
            folder,
        )
        if previous_folder and previous_folder._spark is self._spark:
            previous_folder.discard()

    def _folder_of(self, version: int) -> str:
        return f"{self._path}/{self._manifests.read(version)['folder']}"
