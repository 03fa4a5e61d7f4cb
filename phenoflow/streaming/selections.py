"""Keeps each session's selection current as its actions arrive, in whatever order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from phenoflow.operators.selection import selection_edits
from phenoflow.plans.storage import materialize
from phenoflow.sources.published import PublishedTables
from phenoflow.sources.tables import ACTIONS_SCHEMA

#: Sessions are stored in so many groups; a batch writes only the groups of its own sessions.
GROUPS = 32
SELECTED = "session_id long, location_no long, location_id string, grid_row int, grid_col int"


def follow_actions(store: PublishedTables, selectable: DataFrame, arrivals: str, files_at_once: int = 1) -> None:
    """Take in every file of actions in the folder `arrivals`; call again to go on after a stop.

    A session with new actions is replayed over all it has received, so a late action
    takes its place by `seq`.  Actions and selections are published together: a batch
    that a stop cut off is taken in as a whole, and one repeated changes nothing.
    """
    group = F.pmod("session_id", F.lit(GROUPS)).cast("string").alias("part")
    key = ["session_id", "seq"]

    def take_in(batch: DataFrame, number: int) -> None:
        known = store.read("actions", ACTIONS_SCHEMA)
        new = materialize(batch.dropDuplicates(key).join(known, key, "left_anti").select("*", group))
        touched = [r["part"] for r in new.select("part").distinct().collect()]  # one row for each group
        if not touched:
            return
        sessions = new.select("session_id").distinct()
        received = materialize(store.read("actions", ACTIONS_SCHEMA, touched).select("*", group).unionByName(new))
        replayed = selection_edits(received.drop("part").join(sessions, "session_id", "left_semi"), selectable)
        others = store.read("selected", SELECTED, touched).join(sessions, "session_id", "left_anti")
        written = [(name, store.write(name, rows)) for name, rows in
                   (("actions", received), ("selected", others.unionByName(replayed).select("*", group)))]
        store.publish([(name, part, mark) for name, mark in written for part in touched])

    stream = store.spark.readStream.schema(ACTIONS_SCHEMA).option("maxFilesPerTrigger", files_at_once).parquet(arrivals)
    query = (stream.writeStream.foreachBatch(take_in)
             .option("checkpointLocation", f"{store.root}/taken").trigger(availableNow=True).start())
    query.awaitTermination()


def current_selections(store: PublishedTables) -> DataFrame:
    """The selected locations of every session, by the actions received so far."""
    return store.read("selected", SELECTED)
