"""Numbered step tables of an iterative run, saved so a run can resume.

Each step ``k`` is written to ``<folder>/step=<k>/attempt=<run id>``. Spark
writes the ``_SUCCESS`` marker only after every file of the attempt is in place,
so an attempt without it is never read; a restarted run writes a new attempt
next to an interrupted one instead of touching it. Reading step ``k`` takes any
complete attempt: all complete attempts of a deterministic step hold the same
rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.session import is_complete_table, list_subfolders, new_run_folder, remove_own_folder


class StepStore:
    """Saved steps under one folder (a path on any Hadoop file system)."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.run_id = uuid.uuid4().hex[:12]
        self._written: list[str] = []
        self._schemas: dict[int, object] = {}

    def _step_folder(self, step: int) -> str:
        return f"{self.folder}/step={step}"

    def claim(self, settings: str) -> None:
        """Keep what a run's steps depend on beside them; raise if the folder belongs to another run."""
        path = f"{self.folder}/settings"
        if is_complete_table(self.spark, path):
            before = self.spark.read.text(path, wholetext=True).first()[0].strip()
            if before != settings:
                raise ValueError(f"{self.folder} holds the steps of another run ({before}), not of this one ({settings})")
        else:
            self.spark.createDataFrame([(settings,)], "value string").coalesce(1).write.mode("overwrite").text(path)

    def complete_path(self, step: int) -> str | None:
        """Path of a complete attempt of ``step``, or None."""
        base = self._step_folder(step)
        for name in list_subfolders(self.spark, base):
            if name.startswith("attempt=") and is_complete_table(self.spark, f"{base}/{name}"):
                return f"{base}/{name}"
        return None

    def last_complete_step(self, upto: int) -> int | None:
        """The largest step in ``0..upto`` with a complete attempt."""
        for step in range(upto, -1, -1):
            if self.complete_path(step) is not None:
                return step
        return None

    def write(self, step: int, df: DataFrame) -> str:
        """Write ``df`` as a new attempt of ``step`` and return its path."""
        path = f"{self._step_folder(step)}/attempt={self.run_id}"
        df.write.mode("errorifexists").parquet(path)
        self._written.append(path)
        self._schemas[step] = df.schema
        return path

    def read(self, step: int) -> DataFrame:
        own = f"{self._step_folder(step)}/attempt={self.run_id}"
        if own in self._written:
            # Written by this run: the schema is known, so no footer is read.
            return self.spark.read.schema(self._schemas[step]).parquet(own)
        path = self.complete_path(step)
        if path is None:
            raise FileNotFoundError(f"step {step} has no complete attempt under {self.folder}")
        return self.spark.read.parquet(path)

    def read_steps(self, steps: range) -> DataFrame:
        """Rows of several steps with an INT ``step`` column."""
        from pyspark.sql import functions as F

        frames = [self.read(s).withColumn("step", F.lit(s).cast("int")) for s in steps]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def drop_own(self, step: int) -> None:
        """Remove the attempt of ``step`` this run wrote (for scratch runs)."""
        path = f"{self._step_folder(step)}/attempt={self.run_id}"
        if path in self._written:
            remove_own_folder(self.spark, path)
            self._written.remove(path)


def saved(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the session's checkpoint folder and read back, so that its plan starts anew."""
    path = new_run_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
