"""Reads a folder of headed CSV exports as the readings of a data set.

Exports lie in one sub-folder per file, `<exports>/file_id=<id>/`.  Every file's
own header says what its columns are, so their order may differ between files
and further columns do no harm.  A line with a field that can't be read never
becomes a missing reading: it is listed by `unreadable` instead.
Fields may be quoted, but may not contain line breaks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.plans.storage import keep_table, materialize
from phenoflow.sources.tables import READINGS_SCHEMA, Tables

# Header name of each readings column.
HEADER = {"lat": "lat_y", "lon": "lon_x", "obs_time": "tanggal", "ndvi": "NDVI", "cloud_pct": "cloud_pct"}
# Columns that every export has; a line naming them all is a header.
REQUIRED = ["lat_y", "lon_x", "tanggal", "NDVI"]


@dataclass(frozen=True)
class CsvExports(Tables):
    """A data set whose readings come from CSV exports; the other tables lie in `root`."""

    exports: str

    def _lines(self) -> DataFrame:
        """Every line with its file and `line_no`, which rises with the line's place in the file.

        A large file is read in splits of a megabyte at least: the split's place
        comes first, then the order in which its task reads the lines.
        """
        names = F.transform(F.split("value", ","), lambda x: F.regexp_replace(x, r'^[\s"\x{FEFF}]+|[\s"]+$', ""))
        split = F.floor(F.col("_metadata.file_block_start") / (1 << 20)).cast("long")
        place = F.shiftleft(split, 33) + F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
        lines = self.spark.read.text(self.exports).select(
            F.col("file_id").cast("long").alias("file_id"), F.col("_metadata.file_path").alias("path"),
            place.alias("line_no"), "value", names.alias("names"))
        named = F.size(F.array_intersect("names", F.array(*map(F.lit, REQUIRED)))) == len(REQUIRED)
        likely = reduce(and_, [F.col("value").contains(name) for name in REQUIRED])  # spares data lines the closer look
        return lines.where(F.trim("value") != "").withColumn("is_header", F.when(likely, named).otherwise(False))

    @cached_property
    def _parsed(self) -> DataFrame:
        """Data lines with their typed fields and `broken`, the names of those that can't be read.

        The text is parsed once; all later steps read the typed rows.
        """
        lines = self._lines()
        headers = materialize(lines.where("is_header").groupBy("path").agg(F.min_by("names", "line_no").alias("header")))
        width = headers.agg(F.max(F.size("header"))).first()[0] or 1
        fields = F.from_csv("value", ", ".join(f"c{i} string" for i in range(width)))
        data = lines.where(~F.col("is_header")).drop("names", "is_header").join(F.broadcast(headers), "path", "left").withColumn("_f", fields)
        values = data.withColumn("_v", F.array(*[F.col("_f")[f"c{i}"] for i in range(width)]))
        text = {c: F.get("_v", (F.array_position("header", F.lit(h)) - 1).cast("int")) for c, h in HEADER.items()}
        typed = {c: F.trim(t).try_cast(READINGS_SCHEMA[c].dataType) for c, t in text.items()}
        broken = [F.when(text[c].isNotNull() & typed[c].isNull(), F.lit(h)) for c, h in HEADER.items()]
        no_header = F.when(F.col("header").isNull(), F.lit("header"))
        parsed = values.select(
            "file_id", "path", "line_no", "value", *[typed[c].alias(c) for c in HEADER],
            F.array_compact(F.array(no_header, *broken)).alias("broken"))
        line = F.when(F.size("broken") > 0, F.col("value")).alias("line")
        return keep_table(parsed.select("file_id", "path", "line_no", line, *HEADER, "broken"), "parsed")

    def readings(self) -> DataFrame:
        return self._parsed.where(F.size("broken") == 0).select(*READINGS_SCHEMA.names)

    def unreadable(self) -> DataFrame:
        """Lines left out, with their file and the fields that can't be read."""
        return self._parsed.where(F.size("broken") > 0).select("file_id", "path", "line_no", "line", "broken")
