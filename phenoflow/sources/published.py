"""A folder of Parquet tables whose parts are replaced one by one and never changed in place.

A part is what a job finishes as a whole: a band of latitude, a clustering run, a
season.  New rows of some parts are written beside the old ones; then one small
file is added to the list of publications, which makes them current all at once.
Readers see the rows of the last publication of each part.  What a stopped job
wrote without publishing is never seen, and a rerun asks the list what is done.

One job publishes to a folder at a time.  Nothing is deleted here, so readers keep
the rows they began with; old files can be removed by their age.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_LIST = "number long, name string, part string, written string, note string"


@dataclass(frozen=True)
class PublishedTables:
    """Tables under `root`; every one has a column `part` and is split into folders by it."""

    spark: SparkSession
    root: str

    def write(self, name: str, rows: DataFrame, *further: str) -> str:
        """Write new rows of some parts of a table, not yet to be seen; returns their mark.

        `further` columns split each part's folder again, for filters to skip files.
        """
        mark = uuid.uuid4().hex
        rows.write.partitionBy("part", *further).parquet(f"{self.root}/{name}/written={mark}")
        return mark

    def publish(self, entries: list[tuple[str, str, str]], note: str | None = None) -> None:
        """Make what was written current: (table, part, mark) for each part, all at once."""
        number = (self.publications().agg(F.max("number")).first()[0] or 0) + 1
        listed = [(number, name, str(part), mark, note) for name, part, mark in entries]
        self.spark.createDataFrame(listed, _LIST).coalesce(1).write.mode("append").parquet(f"{self.root}/publications")

    def publications(self) -> DataFrame:
        """Every part ever published: its number in order, table, part, mark and note."""
        try:
            return self.spark.read.schema(_LIST).parquet(f"{self.root}/publications")
        except AnalysisException:  # nothing was published yet
            return self.spark.createDataFrame([], _LIST)

    def parts(self, name: str) -> dict[str, str]:
        """The current parts of a table and their marks, also of parts without rows."""
        listed = self.publications().filter(F.col("name") == name).collect()  # one row for each time a part was published
        return {r["part"]: r["written"] for r in sorted(listed, key=lambda r: r["number"])}

    def read(self, name: str, schema: T.StructType | str, parts: list[str] | None = None) -> DataFrame:
        """The current rows of a table, or of some of its parts.

        `schema` names all columns; files of other parts, and of parts since replaced, are not read.
        """
        current = {part: mark for part, mark in self.parts(name).items() if parts is None or part in parts}
        fields = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
        if not current:
            return self.spark.createDataFrame([], fields)
        typed = T.StructType([*fields, *[T.StructField(c, T.StringType()) for c in ("written", "part") if c not in fields.names]])
        chosen = F.concat_ws("/", "written", "part").isin([f"{mark}/{part}" for part, mark in current.items()])
        return self.spark.read.schema(typed).parquet(f"{self.root}/{name}").filter(chosen).select(*fields.names)


def shared_folder(spark: SparkSession, name: str) -> str:
    """A new folder that all executors see, for a job that was given none."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.sql.warehouse.dir")
    return f"{shared.rstrip('/')}/{name}-{uuid.uuid4().hex}"
