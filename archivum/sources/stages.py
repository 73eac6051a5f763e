"""Intermediate tables of a run that can be taken up again after it was stopped."""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from archivum.session import PARQUET_COMPRESSION, materialize


class StageTables:
    """Tables that a run computes once and then reads.

    With a ``folder``, each finished table gets a line in the folder's manifest. A run that is started again with the
    same folder reads those tables and computes only the others; a table whose write was cut short has no line and is
    written anew elsewhere. ``inputs`` describes what the run reads: the folder can't be used after a change of it.
    Without a folder, tables last as long as the session's checkpoints and belong to this object alone.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None, inputs: str = ""):
        self.spark, self.folder, self.computed = spark, folder and folder.rstrip("/"), []
        self._finished: dict[str, tuple[str, str]] = {}
        if folder is None:
            return
        try:
            lines = spark.read.schema("name string, place string, columns string").json(f"{self.folder}/manifest/*").collect()
        except AnalysisException:
            lines = []
        self._finished = {line.name: (line.place, line.columns) for line in lines}
        started = self._finished.get("inputs")
        if started is None:
            self._note("inputs", inputs, "")
        elif started[0] != inputs:
            raise ValueError(f"the tables or settings have changed since the run in {folder} was started; start a new run")

    def _note(self, name: str, place: str, columns: str) -> None:
        line = self.spark.range(0, 1, 1, 1).select(
            F.lit(name).alias("name"), F.lit(place).alias("place"), F.lit(columns).alias("columns"))
        line.write.json(f"{self.folder}/manifest/{name}-{uuid.uuid4().hex}")
        self._finished[name] = (place, columns)

    def keep(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The table ``name``: as it was finished earlier, or else built, written and read back."""
        if self.folder is None:
            return materialize(build())
        if name not in self._finished:
            table, place = build(), f"{name}/{uuid.uuid4().hex}"
            table.write.option("compression", PARQUET_COMPRESSION).parquet(f"{self.folder}/{place}")
            self._note(name, place, table.schema.json())
            self.computed.append(name)
        place, columns = self._finished[name]
        return self.spark.read.schema(StructType.fromJson(json.loads(columns))).parquet(f"{self.folder}/{place}")
