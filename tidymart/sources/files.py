"""Utilities for folders and small metadata files on any Hadoop-compatible file system."""

import json
import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from itertools import count
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tidymart.operators.frames import create_small_df

_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*,*=*,stages}"
_GLOB_CHARACTERS = re.compile(r"[][{}*?\\]")
_SCOPED_SCRATCH: ContextVar[list[str]] = ContextVar("scoped_scratch")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path matches literally."""
    return _GLOB_CHARACTERS.sub(r"\\\g<0>", path)


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the absolute URI of a path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at the path."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, excluding dotfiles, or an empty list if it does not exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if not name.startswith("."))


def list_input_uris(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every input file of a scan, including empty files. The listing stays in the JVM."""
    spark = scan.sparkSession
    jvm = scan.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        scan._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("uri")


def list_hidden_uris(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``uri`` of each file or folder Spark ignores, except ``_SUCCESS`` and ``.crc`` files."""
    fs, hidden_uris = _get_filesystem_and_path(spark, folder)[0], []

    def glob_at_depth(depth: int, pattern: str) -> list:
        return (
            fs.globStatus(
                _get_filesystem_and_path(
                    spark, f"{_escape_glob(folder)}{'/[^_.]*' * depth}/{pattern}"
                )[1]
            )
            or []
        )

    for depth in count():
        hidden_uris += [
            status.getPath().toUri().toString()
            for status in glob_at_depth(depth, "[_.]*")
        ]
        if not glob_at_depth(depth, "[^_.]*"):
            break
    return create_small_df(
        spark,
        [(uri,) for uri in hidden_uris if not uri.endswith(("/_SUCCESS", ".crc"))],
        "uri string",
    )


def get_file_fingerprint(spark: SparkSession, path: str) -> list[int]:
    """Return a metadata fingerprint for detecting changes to a file, folder or glob. No content is read."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if fs.isFile(hadoop_path):
        status = fs.getFileStatus(hadoop_path)
        return [status.getLen(), status.getModificationTime()]
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return list(
        files.selectExpr(
            "sum(length)", "bit_xor(xxhash64(path, length, modificationTime))"
        ).first()
    )


def require_replaceable(spark: SparkSession, path: str) -> None:
    """Raise unless the path is missing, an empty folder, or a fully or partially written Spark table or model."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    if not fs.exists(hadoop_path) or not fs.listStatusIterator(hadoop_path).hasNext():
        return
    _, output_glob = _get_filesystem_and_path(
        spark, f"{_escape_glob(path)}/{_SPARK_OUTPUT_GLOB}"
    )
    if not fs.globStatus(output_glob):
        raise FileExistsError(
            f"{path} holds something other than an earlier result and will not be replaced"
        )


def create_empty_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if needed and return its qualified URI. Raise if it exists and is not empty."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if fs.exists(hadoop_path) and fs.listStatusIterator(hadoop_path).hasNext():
        raise FileExistsError(f"{folder} is not empty")
    fs.mkdirs(hadoop_path)
    return get_qualified_uri(spark, folder)


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a small JSON file."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def write_json_atomically(spark: SparkSession, path: str, content: Any) -> None:
    """Write a small JSON file atomically by renaming a temporary file. Raise if the target already exists."""
    folder, name = path.rsplit("/", 1)
    fs, target_path = _get_filesystem_and_path(spark, path)
    _, temp_path = _get_filesystem_and_path(spark, f"{folder}/.{name}.{uuid4().hex}")
    stream = fs.create(temp_path, False)
    try:
        stream.write(json.dumps(content).encode())
    finally:
        stream.close()
    if fs.exists(target_path) or not fs.rename(temp_path, target_path):
        raise FileExistsError(f"{path} was written by another job")


@cache
def _get_local_shared_folder() -> str:
    return tempfile.mkdtemp(prefix="tidymart-")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach and that outlives each of them: ``spark.checkpoint.dir``.

    Only a session that runs on a single machine may leave it unset, and then gets a temporary folder.
    """
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _get_local_shared_folder()


def resolve_output_folder(
    spark: SparkSession, output: str | None, job_name: str
) -> str:
    """Return a job's output folder: ``output`` if given, otherwise a unique path in the shared folder."""
    return (
        output.rstrip("/")
        if output
        else f"{get_shared_folder(spark)}/{job_name}-{uuid4().hex}"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder for intermediate data, deleted by the enclosing :class:`Scratch` or on application exit."""
    folder = f"{get_shared_folder(spark)}/scratch-{uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    _SCOPED_SCRATCH.get([]).append(folder)
    return folder


class Scratch:
    """Track the scratch folders of a job step so they can be deleted as soon as they are no longer needed.

    As a context manager, it tracks the folders the current thread creates within the block and deletes them on exit.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: list[str] = []

    @contextmanager
    def gathering(self) -> Iterator["Scratch"]:
        """Track the folders created within the block, and keep them until :meth:`release` is called."""
        token = _SCOPED_SCRATCH.set(self._folders)
        try:
            yield self
        finally:
            _SCOPED_SCRATCH.reset(token)

    def release(self) -> None:
        """Delete the tracked folders."""
        while self._folders:
            fs, hadoop_path = _get_filesystem_and_path(self._spark, self._folders.pop())
            fs.delete(hadoop_path, True)
            fs.cancelDeleteOnExit(hadoop_path)

    def __enter__(self) -> "Scratch":
        self._token = _SCOPED_SCRATCH.set(self._folders)
        return self

    def __exit__(self, *exc_info: object) -> None:
        _SCOPED_SCRATCH.reset(self._token)
        self.release()
