"""Map selections: brush discs, seeded random draws, id lists and their replay.

Analysts edit a selection per session with paint and erase brushes, random
draws and pasted id lists.  Each action becomes a table of the locations it
touches, and replaying the actions in seq order gives the final selection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoflow.functions.scalars import normalized_action

DEFAULT_RADIUS = 3
MAX_RADIUS = 14
DEFAULT_SAMPLE = 100

# Oversampling of the hash threshold for random draws: keep about
# 2n + 64 candidates so that a shortfall, handled exactly, is rare.
_CANDIDATE_FACTOR = 2
_CANDIDATE_SLACK = 64

# Locations are few bytes but meet every random action, so they are dealt
# to this many tasks for each core whatever their size.
_TASKS_PER_CORE = 2


def normalized_actions(actions: DataFrame) -> DataFrame:
    """Actions once each, with `act`, the lower-case trimmed action word."""
    return actions.dropDuplicates(["session_id", "seq"]).withColumn(
        "act", normalized_action(F.col("action")))


def selectable_locations(observations: DataFrame) -> DataFrame:
    """(season, location) pairs: locations with at least one observation in the season."""
    return observations.select(
        "season", "location_no", "location_id", "grid_row", "grid_col").distinct()


def session_seasons(actions: DataFrame) -> DataFrame:
    """Each session's season: the season of its action with the highest seq."""
    return actions.groupBy("session_id").agg(
        F.max_by("season", "seq").alias("season"),
        F.count_distinct("seq").alias("n_actions"),
        F.max("acted_at").alias("last_acted_at"),
    )


def select_disc(actions: DataFrame, selectable: DataFrame) -> DataFrame:
    """Locations inside each paint or erase brush disc: (dr)^2 + (dc)^2 <= radius^2.

    Each valid action expands to the at most 29^2 cell offsets of its disc,
    which are then equi-joined with the selectable locations, so the cost
    follows the actions and the matched cells, not the grid.
    """
    radius = F.coalesce(F.col("radius"), F.lit(DEFAULT_RADIUS))
    brushes = (
        normalized_actions(actions)
        .where(F.col("act").isin("paint", "erase"))
        .withColumn("_r", radius)
        .where(F.col("_r").between(1, MAX_RADIUS)
               & F.col("grid_row").isNotNull() & F.col("grid_col").isNotNull())
    )
    offsets = F.sequence(-F.col("_r"), F.col("_r"))
    cells = (
        brushes.select("session_id", "seq", "season", "act", "grid_row", "grid_col", "_r",
                       F.explode(offsets).alias("_dr"))
        .select("*", F.explode(offsets).alias("_dc"))
        .where(F.col("_dr") * F.col("_dr") + F.col("_dc") * F.col("_dc") <= F.col("_r") * F.col("_r"))
        .select("session_id", "seq", "season", F.col("act").alias("action"),
                (F.col("grid_row") + F.col("_dr")).alias("grid_row"),
                (F.col("grid_col") + F.col("_dc")).alias("grid_col"))
    )
    return cells.join(selectable, ["season", "grid_row", "grid_col"]).select(
        "session_id", "seq", "action", "location_no", "location_id", "grid_row", "grid_col")


def _draw_key(seed, session, seq, location_no):
    """Uniform pseudo-random key in [0, 1) of one (action, location) pair."""
    h = F.xxhash64(seed, session, seq, location_no)
    return h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2 ** 63))


def select_random(actions: DataFrame, selectable: DataFrame) -> DataFrame:
    """For each random action, exactly min(n, selectable) locations, uniform, seeded.

    Every (action, location) pair gets a hash key; the sample is the n
    smallest keys.  Only pairs under a threshold sized for about 2n + 64
    candidates are ranked, so no task ranks a whole season.  Actions whose
    threshold left fewer than min(n, available) candidates are ranked again over
    all their pairs, so the sample is always exact.

    The actions go to the locations, which are dealt to all cores: a pair is tested
    where its location lies, and only candidates are shuffled.
    """
    action = ["session_id", "seq"]
    draws = (
        normalized_actions(actions)
        .where(F.col("act") == "random")
        .select("session_id", "seq", "season", "sample_seed",
                F.when(F.col("sample_size") >= 1, F.col("sample_size"))
                .otherwise(F.lit(DEFAULT_SAMPLE)).alias("_n"))
    )
    sizes = selectable.groupBy("season").agg(F.count(F.lit(1)).alias("_avail"))
    draws = draws.join(sizes, "season").withColumn("_want", F.least("_n", "_avail")).withColumn(
        "_frac", (F.col("_n") * _CANDIDATE_FACTOR + _CANDIDATE_SLACK) / F.col("_avail"))
    tasks = _TASKS_PER_CORE * selectable.sparkSession.sparkContext.defaultParallelism
    dealt = selectable.select("season", "location_no", "location_id").repartition(tasks, "location_no")

    def pairs(some: DataFrame) -> DataFrame:
        return dealt.join(F.broadcast(some), "season").withColumn(  # one row for each random action
            "_u", _draw_key(F.col("sample_seed"), F.col("session_id"), F.col("seq"), F.col("location_no")))

    candidates = pairs(draws).where(F.col("_u") < F.col("_frac"))
    counts = candidates.groupBy(*action).agg(F.count(F.lit(1)).alias("_c"))
    short = draws.join(counts, action, "left").where(F.coalesce(F.col("_c"), F.lit(0)) < F.col("_want")).drop("_c")
    ranked_pool = candidates.join(F.broadcast(short.select(*action)), action, "left_anti").unionByName(pairs(short))
    order = Window.partitionBy(*action).orderBy("_u", "location_no")
    return (
        ranked_pool.withColumn("_rank", F.row_number().over(order))
        .where(F.col("_rank") <= F.col("_n"))
        .select("session_id", "seq", "location_no", "location_id")
    )


def _payload_ids(payload):
    """Whether a payload is a JSON array with an element, and its elements as text.

    Spark's parser stops at the end of the first value, so the payload is parsed
    inside of an array that ends with a mark.  Text that breaks off, goes on after
    the array or closes the outer one leaves the mark out of place.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    text = F.regexp_replace(payload, r"^\s+|\s+$", "")
    mark = F.md5(text)  # no text holds its own digest
    whole = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')), "array<string>", strict)
    complete = (F.size(whole) == 2) & (F.get(whole, F.lit(1)) == mark) & text.startswith("[")
    parsed = F.from_json(text, "array<string>", strict)
    return F.coalesce(complete & (F.size(parsed) >= 1), F.lit(False)), parsed


def id_list_actions(actions: DataFrame) -> DataFrame:
    """'ids' actions with `valid` and the parsed `ids` array."""
    valid, parsed = _payload_ids(F.col("payload"))
    return (
        normalized_actions(actions)
        .where(F.col("act") == "ids")
        .select("session_id", "seq", "season", valid.alias("valid"), parsed.alias("ids"))
    )


def selection_from_json(actions: DataFrame, selectable: DataFrame) -> DataFrame:
    """Distinct known location ids listed in each valid ids action's JSON array."""
    listed = (
        id_list_actions(actions).where("valid")
        .select("session_id", "seq", "season", F.explode("ids").alias("location_id"))
        .distinct()
    )
    return listed.join(selectable, ["season", "location_id"]).select(
        "session_id", "seq", "location_no", "location_id")


def selection_edits(actions: DataFrame, selectable: DataFrame) -> DataFrame:
    """Final selected locations per session after replaying its actions in seq order.

    clear, random and a valid ids list reset the set; only the last reset of
    a session matters, so only that one is drawn or looked up.  After it, the latest paint or erase touching a
    location decides whether it is in.  This is one `max_by` per
    (session, location), so sessions of any size replay in parallel.
    """
    acts = normalized_actions(actions)
    ids = id_list_actions(actions)
    resets = (
        acts.where(F.col("act").isin("clear", "random")).select("session_id", "seq")
        .unionByName(ids.where("valid").select("session_id", "seq"))
        .groupBy("session_id").agg(F.max("seq").alias("_reset"))
    )
    last = actions.join(resets.withColumnRenamed("_reset", "seq"), ["session_id", "seq"], "left_semi")
    base = (
        select_random(last, selectable).select("session_id", "seq", "location_no")
        .unionByName(selection_from_json(last, selectable).select("session_id", "seq", "location_no"))
        .withColumn("_in", F.lit(True))
    )
    strokes = (
        select_disc(actions, selectable)
        .join(resets, "session_id", "left")
        .where(F.col("_reset").isNull() | (F.col("seq") > F.col("_reset")))
        .select("session_id", "seq", "location_no", (F.col("action") == "paint").alias("_in"))
    )
    decided = base.unionByName(strokes).groupBy("session_id", "location_no").agg(
        F.max_by("_in", "seq").alias("_in"))
    cells = selectable.select("location_no", "location_id", "grid_row", "grid_col").distinct()
    return decided.where("_in").join(cells, "location_no").select(
        "session_id", "location_no", "location_id", "grid_row", "grid_col")


def selection_count(actions: DataFrame, selected: DataFrame) -> DataFrame:
    """Per session: its season, selected locations, distinct actions, last action time."""
    sizes = selected.groupBy("session_id").agg(F.count(F.lit(1)).alias("_n"))
    return session_seasons(actions).join(sizes, "session_id", "left").select(
        "session_id", "season",
        F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n_selected"),
        F.col("n_actions").cast("long").alias("n_actions"), "last_acted_at")


def selection_export(selected: DataFrame) -> DataFrame:
    """Each non-empty selection as ids in row-major cell order, with the JSON id list."""
    order = Window.partitionBy("session_id").orderBy("grid_row", "grid_col", "location_no")
    listed = selected.groupBy("session_id").agg(
        F.sort_array(F.collect_list(F.struct("grid_row", "grid_col", "location_no", "location_id")))
        .alias("_cells"))
    json_ids = listed.select("session_id", F.to_json(F.col("_cells")["location_id"]).alias("ids_json"))
    return (
        selected.withColumn("position", F.row_number().over(order).cast("int"))
        .join(json_ids, "session_id")
        .select("session_id", "position", "location_no", "location_id", "ids_json")
    )


def selection_audit(actions: DataFrame, selectable: DataFrame, selected: DataFrame) -> DataFrame:
    """Actions that were ignored or only partly applied, and sessions whose export is refused.

    One row per problem: 'unknown_action', 'bad_brush', 'invalid_ids',
    'unknown_ids' (with how many listed elements are no selectable location)
    and 'empty_selection' (at the session's last action).
    """
    brush = F.col("act").isin("paint", "erase")
    usable = (F.col("grid_row").isNotNull() & F.col("grid_col").isNotNull()
              & F.coalesce("radius", F.lit(DEFAULT_RADIUS)).between(1, MAX_RADIUS))
    known = F.coalesce(F.col("act").isin("paint", "erase", "clear", "random", "ids"), F.lit(False))
    ignored = normalized_actions(actions).select(
        "session_id", "seq", F.when(~known, "unknown_action").when(brush & ~usable, "bad_brush").alias("problem"))
    lists = id_list_actions(actions)
    invalid = lists.where(~F.col("valid")).select("session_id", "seq", F.lit("invalid_ids").alias("problem"))
    refused = actions.groupBy("session_id").agg(F.max("seq").alias("seq")).join(
        selected.select("session_id").distinct(), "session_id", "left_anti").withColumn("problem", F.lit("empty_selection"))
    places = selectable.select("season", "location_id", F.lit(True).alias("_found")).distinct()
    unknown = (
        lists.where("valid").select("session_id", "seq", "season", F.explode("ids").alias("location_id"))
        .join(places, ["season", "location_id"], "left").where(F.col("_found").isNull())
        .groupBy("session_id", "seq").agg(F.count(F.lit(1)).alias("n_unknown")))
    whole = ignored.where(F.col("problem").isNotNull()).unionByName(invalid).unionByName(refused)
    return whole.withColumn("n_unknown", F.lit(None).cast("long")).unionByName(
        unknown.select("session_id", "seq", F.lit("unknown_ids").alias("problem"), "n_unknown"))


def seeded_pick(keys: DataFrame, key: str, n: int, seed: int) -> DataFrame:
    """min(n, rows) distinct `key` values, uniform and stable for a seed.

    Ranks by a hash of (seed, key), so the choice does not depend on
    partitioning; a global top-n keeps at most n rows per task.
    """
    u = F.xxhash64(F.lit(seed), F.col(key))
    return keys.select(key).distinct().orderBy(u, F.col(key)).limit(n)
