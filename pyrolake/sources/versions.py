"""Datasets that change as a whole: complete versions and a log that names the current one.

A change writes new data folders first and then adds one entry to the log.  The entry lists
every folder of the new version, so a version may take over folders from the one before and
replace only some days.  Readers follow the newest complete entry.  A job that fails at any
step leaves the version before it in force, and of two jobs that change the same version
only the first succeeds.

A plain Parquet folder without a log is its own first version.  Folders of earlier versions
stay where they are, for readers that still use them.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

LOG_FOLDER = "_versions"
# The part that holds rows of any day.
WHOLE = ""


class ConcurrentChangeError(RuntimeError):
    """Another job has changed the dataset since this one read it."""


@dataclass(frozen=True)
class Version:
    """A complete state: the folders of each part, and the last batch applied of each stream."""

    number: int = 0
    parts: Mapping[str, Sequence[str]] = field(default_factory=dict)
    applied: Mapping[str, int] = field(default_factory=dict)

    def folders(self, parts: Sequence[str] | None = None) -> list[str]:
        return [f for name, folders in self.parts.items() if parts is None or name in parts for f in folders]


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and the path as it names it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _log_numbers(spark: SparkSession, path: str) -> list[int]:
    fs, log = file_system(spark, f"{path.rstrip('/')}/{LOG_FOLDER}")
    if not fs.exists(log):
        return []
    names = (s.getPath().getName() for s in fs.listStatus(log))
    return sorted((int(n) for n in names if n.isdigit()), reverse=True)


def _entry(path: str, number: int) -> str:
    return f"{path.rstrip('/')}/{LOG_FOLDER}/{number:012d}"


def current_version(spark: SparkSession, path: str) -> Version:
    """The newest complete version of the dataset; without any data, one without folders."""
    for number in _log_numbers(spark, path):
        fs, entry = file_system(spark, _entry(path, number))
        stream = fs.open(entry)
        try:
            text = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        try:
            found = json.loads(text)
        except ValueError:  # its job failed while writing the entry, so it never took effect
            continue
        return Version(number, found["parts"], found["applied"])
    fs, folder = file_system(spark, path)
    return Version(0, {WHOLE: [path]} if fs.exists(folder) else {})


def commit(spark: SparkSession, path: str, before: Version, parts: Mapping[str, Sequence[str]],
           applied: Mapping[str, int] | None = None) -> Version:
    """Make ``parts`` the current version, in place of ``before``.

    Raises :class:`ConcurrentChangeError` if another job got there first.
    """
    newest = current_version(spark, path).number
    if newest != before.number:
        raise ConcurrentChangeError(f"{path} is at version {newest}, no longer at {before.number}")
    number = max([before.number, *_log_numbers(spark, path)]) + 1
    version = Version(number, dict(parts), {**before.applied, **(applied or {})})
    fs, entry = file_system(spark, _entry(path, number))
    try:
        stream = fs.create(entry, False)  # fails if the entry is there
    except Exception as exc:
        if fs.exists(entry):
            raise ConcurrentChangeError(f"{path} has a version {number} already") from exc
        raise
    stream.write(json.dumps({"parts": version.parts, "applied": version.applied}).encode())
    stream.close()
    return version


def new_folder(path: str) -> str:
    """A folder below the dataset for new data, which plain readers of the dataset don't see."""
    return f"{path.rstrip('/')}/_data/{uuid.uuid4().hex}"


def read_version(spark: SparkSession, version: Version, schema: T.StructType | None = None,
                 parts: Sequence[str] | None = None) -> DataFrame:
    """The rows of a version, or of some of its parts; ``schema`` is needed where there may be none."""
    folders = version.folders(parts)
    if not folders:
        return spark.createDataFrame([], schema)
    return (spark.read.schema(schema) if schema else spark.read).parquet(*folders)
