"""Commit marks of scheduled runs: which steps of which run are finished.

A mark is an empty file, which shared file systems create in one piece, so a run that
stops at any moment leaves each step either marked or not. A restarted run skips what is
marked and repeats the step that was under way; steps must therefore be repeatable.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import SparkSession

FINISHED = "finished"


class RunJournal:
    """Marks under ``<root>/<run>/<step>``. Runs are named so that later ones sort last."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.root = root.rstrip("/")

    def is_marked(self, run: str, step: str) -> bool:
        return self._files.exists(self._path(f"{self.root}/{run}/{step}"))

    def mark(self, run: str, step: str) -> None:
        self._files.create(self._path(f"{self.root}/{run}/{step}"), True).close()

    def step(self, run: str, name: str, work: Callable[[], object]) -> None:
        """Do ``work`` unless an earlier attempt of this run has finished it."""
        if not self.is_marked(run, name):
            work()
            self.mark(run, name)

    def finished_runs(self) -> list[str]:
        """Names of the runs whose last step is marked, in order."""
        root = self._path(self.root)
        if not self._files.exists(root):
            return []
        names = [status.getPath().getName() for status in self._files.listStatus(root)]
        return sorted(n for n in names if self.is_marked(n, FINISHED))
