"""Folders of the cluster's shared file system, seen from the driver."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folders:
    """Looks up, makes and moves folders; paths are texts with or without a scheme."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def _open(self, path: str):
        place = self._path(path)
        return place.getFileSystem(self._settings), place

    def exists(self, path: str) -> bool:
        files, place = self._open(path)
        return files.exists(place)

    def names(self, path: str) -> list[str]:
        """The folders directly inside ``path``, sorted; hidden ones are left out."""
        files, place = self._open(path)
        if not files.exists(place):
            return []
        found = [item.getPath().getName() for item in files.listStatus(place) if item.isDirectory()]
        return sorted(name for name in found if name[0] not in "_.")

    def make(self, path: str) -> None:
        files, place = self._open(path)
        files.mkdirs(place)

    def move(self, source: str, target: str) -> None:
        """Give a folder another place, where none may be yet."""
        files, place = self._open(source)
        goal = self._path(target)
        files.mkdirs(goal.getParent())
        if files.exists(goal) or not files.rename(place, goal):
            raise OSError(f"cannot move {source} to {target}")
