"""Files in the cluster's shared folder, and objects sent to all tasks."""

from __future__ import annotations

import pickle
import re

from pyarrow import fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import SparkSession


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder or file and its path there; a plain path is a local one."""
    if uri.startswith("file:") or ":" not in uri.split("/")[0]:
        return fs.LocalFileSystem(), re.sub(r"^file:/+", "/", uri)
    return fs.FileSystem.from_uri(uri)


def task_file(kind: str) -> str:
    """A name that no other task, and no other attempt of this one, uses."""
    task = TaskContext.get()
    return f"{kind}-{task.partitionId():06d}-{task.taskAttemptId()}"


class Shared:
    """An object that every task can load, also on executors without a copy of this library.

    Spark pickles what it broadcasts by reference to its module. Bytes that hold
    the classes themselves don't need the module.
    """

    def __init__(self, spark: SparkSession, value: object):
        self._pickled = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    def load(self):
        return pickle.loads(self._pickled.value)
