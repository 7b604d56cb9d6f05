"""Sets of tables that change for readers all at once.

A run writes its tables to new folders, which nobody reads yet.  Publishing
writes one small file that names the folders of every table; readers follow the
newest of these files.  A run that stops before it leaves the old set whole, and
needs no cleaning up before it starts again.  A table may consist of several
folders, so that a run which only adds rows writes nothing but them.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession


class PublishedSet:
    """The tables under one root folder, on any file system that Spark reaches and that renames files in one step."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root.rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self._root).getFileSystem(spark._jsc.hadoopConfiguration())

    def _versions(self) -> list[str]:
        found = self._files.globStatus(self._path(f"{self._root}/sets/*.json")) or []
        return sorted(status.getPath().getName() for status in found)

    def folders(self) -> dict[str, list[str]]:
        """The folders of each table in the newest set; empty before the first is published."""
        versions = self._versions()
        if not versions:
            return {}
        text = self._spark.read.text(f"{self._root}/sets/{versions[-1]}", wholetext=True).first()[0]
        return {name: [f"{self._root}/{folder}" for folder in folders] for name, folders in json.loads(text).items()}

    def tables(self) -> dict[str, DataFrame]:
        """All tables of the newest set; later sets don't change what they read."""
        return {name: self._spark.read.parquet(*folders) for name, folders in self.folders().items()}

    def new_run(self) -> str:
        """A folder for the tables of one run."""
        return f"{self._root}/runs/{uuid.uuid4().hex[:12]}"

    def publish(self, folders: dict[str, list[str]]) -> None:
        """Make these folders, all under the root, the newest set.

        Fails if another run has published since the last look, instead of hiding its set.
        """
        versions = self._versions()
        number = int(versions[-1].split(".")[0]) + 1 if versions else 1
        listed = {name: [folder.removeprefix(f"{self._root}/") for folder in of] for name, of in folders.items()}
        draft = self._path(f"{self._root}/sets/{uuid.uuid4().hex}.draft")
        target = self._path(f"{self._root}/sets/{number:08d}.json")
        file = self._files.create(draft, False)
        file.write(bytearray(json.dumps(listed).encode()))
        file.close()
        if self._files.exists(target) or not self._files.rename(draft, target):
            raise RuntimeError(f"set {number} under {self._root} was published by another run")
