"""Which submitted id lists count as JSON arrays; the payloads are made up, many of them broken on purpose."""

import json

from phenoflow.operators import selection

PAYLOADS = [
    '["LOC_0001"]', ' \n["LOC_0001", "LOC_0002"]\t', '["LOC_0001", ["x"]]', '["LOC_0001", {"a": [1]}]', '["LOC_0001", 5, null, true]', "[1]",
    '["LOC_0001", "a]b", "c\\"d"]', '["\\u004cOC_0001"]', "[[]]", '["LOC_0001"]"x"', '["LOC_0001"] ["LOC_0002"]', '["LOC_0001"], ["LOC_0002"]', '["LOC_0001"]] , [["LOC_0002"]',
    '["LOC_0001"', '["LOC_0001",', '["LOC_0001" "LOC_0002"]', "['LOC_0001']", '{"ids": ["LOC_0001"]}', '"LOC_0001"', "[]", "[ ]", "", " ", None, "null", "LOC_0001", "[LOC_0001]", '["loc_0001", " LOC_0001"]']


def _plain(payload):
    try:
        found = json.loads(payload)
    except (TypeError, ValueError):
        return None
    return {x for x in found if isinstance(x, str)} if isinstance(found, list) and found else None


def test_payloads_are_read_like_json(spark):
    actions = spark.createDataFrame(
        [(1, i, "2023", "Ids ", p) for i, p in enumerate(PAYLOADS)],
        "session_id long, seq int, season string, action string, payload string").selectExpr(
        "*", "int(null) grid_row", "int(null) grid_col", "int(null) radius", "int(null) sample_size", "bigint(null) sample_seed", "cast(null as timestamp_ntz) acted_at")
    selectable = spark.createDataFrame([("2023", i, f"LOC_{i:04d}", 0, i) for i in range(4)], "season string, location_no long, location_id string, grid_row int, grid_col int")
    valid = {r["seq"]: r["valid"] for r in selection.id_list_actions(actions).collect()}
    assert valid == {i: _plain(p) is not None for i, p in enumerate(PAYLOADS)}
    found = {i: set() for i in range(len(PAYLOADS))}
    for r in selection.selection_from_json(actions, selectable).collect():
        found[r["seq"]].add(r["location_id"])
    known = {f"LOC_{i:04d}" for i in range(4)}
    assert found == {i: (_plain(p) or set()) & known for i, p in enumerate(PAYLOADS)}
