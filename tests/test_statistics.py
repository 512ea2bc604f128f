"""Brute-force checks for running totals, quantiles, ranking metrics, dataset splits and joins."""

import hashlib
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from loanloom import frames
from loanloom.frames import create_small_df
from loanloom.operators import neighbours
from loanloom.operators.joins import lookup_join, salted_lookup_join
from loanloom.operators.ordering import with_running_totals
from loanloom.operators.split import (
    DEFAULT_SPLIT,
    ClassCounts,
    SplitSettings,
    fit_split,
)
from tests.building import values

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_dataframe(spark, **columns):
    return spark.createDataFrame(pa.table(columns)).repartition(5)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_span_partitions_for_skewed_group(spark, descending):
    rng = np.random.default_rng(0)
    groups = rng.choice(["hot", "a", "b", None], 600, p=[0.85, 0.05, 0.05, 0.05])
    df = make_dataframe(
        spark, g=groups, x=rng.permutation(600), n=rng.integers(0, 9, 600)
    )
    actual = with_running_totals(df, ["g"], "x", ["n"], descending).toPandas()
    actual = actual.sort_values("x", ascending=not descending)
    assert len(actual) == 600
    assert actual.n_through.equals(actual.groupby("g", dropna=False).n.cumsum())
    assert actual.n_total.equals(actual.groupby("g", dropna=False).n.transform("sum"))


def test_split_sizes_are_exact_and_stratified():
    sizes = DEFAULT_SPLIT.sizes(ClassCounts(n_repaid=282_686, n_defaults=24_825))
    assert [counts.n_rows for counts in sizes.values()] == [184_506, 61_502, 61_503]
    assert [counts.n_defaults for counts in sizes.values()] == [14_895, 4_965, 4_965]


@pytest.mark.parametrize("n_rows", [0, 1, 7, 30_000])
def test_split_assigns_contiguous_hash_ranges_per_class(spark, n_rows):
    settings = SplitSettings(val_share=0.3, test_share=0.1, seed=7)
    rows = [(key - 3, [1, 0, None, 0, 0][key % 5]) for key in range(n_rows)]
    df = create_small_df(spark, rows, "sk_id_curr bigint, target smallint").repartition(
        4
    )
    split = fit_split(df, settings)
    assigned = split.assign(df).collect()
    assigned.sort(
        key=lambda row: hashlib.md5(f"7:{row.sk_id_curr}".encode()).hexdigest()
    )
    for label in (0, 1):
        split_sizes = Counter(
            {name: split.sizes[name][label] for name in ("test", "val", "train")}
        )
        assert [r.split_name for r in assigned if r.target == label] == list(
            split_sizes.elements()
        )
    assert all(row.split_name == "unlabelled" for row in assigned if row.target is None)


def test_duplicate_applications_are_assigned_to_same_split(spark):
    rows = [(key, 0) for key in (1, 2, 3, None) for _ in range(10)]
    df = create_small_df(spark, rows, "sk_id_curr bigint, target smallint")
    assert fit_split(df).assign(df).distinct().count() == 4


@pytest.mark.parametrize("max_broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_lookup_joins_match_left_join_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    df = make_dataframe(spark, id=range(400), key=[1, 1, None, 2] * 100)
    lookup_df = make_dataframe(spark, key=[1, 3], found=["one", "three"])
    expected = values(df.join(lookup_df, "key", "left"))
    assert values(salted_lookup_join(df, lookup_df, "key", "id")) == expected
    assert values(lookup_join(df, lookup_df, ["key"])) == expected


@pytest.mark.parametrize("shift", [0.0, 5.0], ids=["mixed", "far_apart"])
def test_nearest_neighbours_are_exact_across_cells_and_shards(
    spark, monkeypatch, shift
):
    monkeypatch.setattr(neighbours, "CANDIDATES_PER_CELL", 30)
    monkeypatch.setattr(neighbours, "SAMPLES_PER_CELL", 3)
    monkeypatch.setattr(neighbours, "QUERIES_PER_TASK", 100)
    rng, n = np.random.default_rng(3), 1500
    groups = rng.random(n) < 0.6
    points = rng.random((n, 3)) ** 3
    points[: n // 3] = points[0]
    points[:, 0] = points[:, 0].round(1) + shift * groups
    df = make_dataframe(
        spark, id=range(n), side=groups, point=points.tolist(), value=np.arange(n) / 2
    )

    actual = (
        neighbours.find_nearest_cross_group_neighbours(df).toPandas().sort_values("id")
    )
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[groups[:, None] == groups] = np.inf
    np.testing.assert_allclose(actual.distance, distances.min(axis=1))
    np.testing.assert_allclose(
        actual.distance, distances[actual.id, actual.neighbour_id]
    )
    pd.testing.assert_series_equal(
        actual.neighbour_value, actual.neighbour_id / 2, check_names=False
    )
    assert neighbours.find_nearest_cross_group_neighbours(df.where("side")).isEmpty()
