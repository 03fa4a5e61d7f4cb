"""Reports of one run by hand: two locations in a cluster, one alone, noise and unselected ones (made-up values)."""

import datetime as dt

import pytest

from phenoflow.operators import phenology

DAY = [dt.date(2023, 1, d) for d in range(1, 5)]
# location: cluster, cell, values on days 1 to 3
LOCATIONS = {
    0: (0, (0, 0), [0.2, 0.6, 0.6]), 1: (0, (0, 1), [0.4, 0.8, 0.8]), 2: (1, (1, 0), [None, 0.5, 0.1]),
    3: (-1, (1, 1), [0.9, 0.9, 0.9]), 4: (None, (1, 1), [0.1, 0.1, 0.1]), 5: (None, (2, 0), [0.3, 0.3, 0.3]), 6: (10, (0, 0), [None] * 3)}


@pytest.fixture(scope="module")
def runs(spark):
    return spark.createDataFrame([(7, "2023")], "run_id long, season string")


@pytest.fixture(scope="module")
def statuses(spark, runs):
    places = [("2023", i, f"LOC_{i:04d}", *cell) for i, (_, cell, _) in LOCATIONS.items()] + [("2024", 9, "LOC_0009", 2, 1)]
    labels = [(7, i, c) for i, (c, _, _) in LOCATIONS.items() if c is not None]
    return phenology.status_label(
        spark.createDataFrame(places, "season string, location_no long, location_id string, grid_row int, grid_col int"),
        spark.createDataFrame(labels, "run_id long, location_no long, cluster_id int"), runs)


@pytest.fixture(scope="module")
def labelled(spark, statuses):
    rows = [(7, i, f"LOC_{i:04d}", day, v, *cell) for i, (_, cell, values) in LOCATIONS.items() for day, v in zip(DAY, values)]
    daily = spark.createDataFrame(rows, "run_id long, location_no long, location_id string, obs_date date, value_smooth double, grid_row int, grid_col int")
    return phenology.attach_labels(daily, statuses)


@pytest.fixture(scope="module")
def profile(labelled):
    return phenology.cluster_profile(phenology.filter_clustered(labelled)).cache()


def test_labels_reach_every_row(statuses, labelled):
    found = {r["location_no"]: (r["cluster_id"], r["status"]) for r in statuses.collect()}
    assert found == {0: (0, "Cluster 0"), 1: (0, "Cluster 0"), 2: (1, "Cluster 1"), 3: (-1, "Noise"),
                     4: (-2, "Unselected"), 5: (-2, "Unselected"), 6: (10, "Cluster 10")}
    assert labelled.count() == 21
    assert {r["location_no"] for r in phenology.filter_clustered(labelled).collect()} == {0, 1, 2, 6}


def test_clusters_are_ordered_by_number(statuses):
    order = phenology.cluster_order(statuses).orderBy("position").collect()
    assert [(r["status"], r["position"]) for r in order] == [("Cluster 0", 0), ("Cluster 1", 1), ("Cluster 10", 2)]


def test_profile_means_and_spread(profile):
    found = {(r["cluster_id"], r["obs_date"].day): (r["mean"], r["std"], r["n_members"]) for r in profile.collect()}
    half = pytest.approx(0.141421, abs=1e-6)
    assert found == {
        (0, 1): (pytest.approx(0.3), half, 2), (0, 2): (pytest.approx(0.7), half, 2), (0, 3): (pytest.approx(0.7), half, 2),
        (1, 1): (None, None, 0), (1, 2): (0.5, None, 1), (1, 3): (0.1, None, 1), **{(10, d): (None, None, 0) for d in (1, 2, 3)}}


def test_peak_is_the_earliest_highest_day(profile):
    assert {r["cluster_id"]: (r["peak_date"], r["peak_value"]) for r in phenology.peak_date(profile).collect()} == {
        0: (DAY[1], pytest.approx(0.7)), 1: (DAY[1], 0.5)}


def test_metrics_come_from_the_mean_curve(profile, labelled):
    found = {r["cluster_id"]: r for r in phenology.phenology_metrics(profile, phenology.filter_clustered(labelled)).collect()}
    assert set(found) == {0, 1}
    r = found[0]
    assert (r["status"], r["n_locations"], r["peak_date"]) == ("Cluster 0", 2, DAY[1])
    assert [r[c] for c in ("peak_value", "min_value", "amplitude", "mean_value", "mean_std")] == pytest.approx(
        [0.7, 0.3, 0.4, 0.566667, 0.141421], abs=1e-6)
    assert found[1]["mean_std"] is None and found[1]["mean_value"] == pytest.approx(0.3)


def test_bands_share_the_limits_of_the_run(profile):
    found = {(r["status"], r["obs_date"].day): r for r in phenology.profile_bands(profile).collect()}
    assert found["Cluster 0", 2]["lower"] == pytest.approx(0.558579, abs=1e-6)
    assert found["Cluster 1", 2]["lower"] is None
    for r in found.values():
        assert (r["y_min"], r["y_max"]) == (pytest.approx(0.3 - 0.141421 - 0.05, abs=1e-6), pytest.approx(0.7 + 0.141421 + 0.05, abs=1e-6))


def test_map_shows_the_highest_location_of_each_cell(statuses, runs):
    found = {(r["grid_row"], r["grid_col"]): r["code"] for r in phenology.cluster_raster(statuses, runs, 3, 2).collect()}
    assert found == {(0, 0): 5, (0, 1): 3, (1, 0): 4, (1, 1): 1, (2, 0): 1, (2, 1): 0}


def test_whole_series_are_labelled_where_they_are(spark, statuses):
    curves = spark.createDataFrame([(7, 3, "LOC_0003", 1, 1, DAY[0], [0.9, 0.8]), (7, 4, "LOC_0004", 1, 1, DAY[1], [0.1])],
                                   "run_id long, location_no long, location_id string, grid_row int, grid_col int, first_date date, smooth array<float>")
    found = phenology.attach_labels(curves, statuses)
    assert {(r["location_no"], r["first_date"], len(r["smooth"]), r["cluster_id"], r["status"]) for r in found.collect()} == {
        (3, DAY[0], 2, -1, "Noise"), (4, DAY[1], 1, -2, "Unselected")}
    joined = found._jdf.queryExecution().sparkPlan().toString().split("\n")[1]
    assert "BroadcastHashJoin" in joined and "LeftOuter" in joined
