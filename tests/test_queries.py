"""Tests for the built-in queries against their SQL definitions or documented guarantees."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

import numpy as np
import pytest

from loanloom.models.forest import Forest
from loanloom.models.run import ModelRun
from loanloom.operators import sampled_importance
from loanloom.queries import evaluation, explanations, preprocessing
from loanloom.queries.definitions import SQL_FOLDER, render_sql_definition
from loanloom.queries.index import discover_queries
from loanloom.sources import registry
from loanloom.sources.catalog import APPLICATIONS
from loanloom.sources.registry import ModelRegistry
from loanloom.sources.tables import read_table, scratch_table
from tests.building import (
    reference_auc,
    reference_average_precision,
    rows_of,
    make_stump,
    make_toy_run,
)
from tests.comparing import assert_same_rows, run_sql

SQL_QUERY_NAMES = [
    name for name in discover_queries() if (SQL_FOLDER / f"{name}.sql").exists()
]


def run_reference_query(name, data_dir):
    return run_sql(render_sql_definition(name), data_dir).to_pandas()


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each selected query to a future of its (actual, expected) results.

    Query planning dominates the runtime, so four queries run concurrently.
    """

    def run_query_and_reference(name):
        actual = discover_queries()[name](spark, data_dir).toArrow()
        return actual, run_sql(render_sql_definition(name), data_dir)

    selected_tests = " ".join(item.name for item in request.session.items)
    query_names = [name for name in SQL_QUERY_NAMES if f"[{name}]" in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(run_query_and_reference, name) for name in query_names
        }


@pytest.mark.parametrize("name", SQL_QUERY_NAMES)
def test_query_matches_sql_definition(results, name):
    actual, expected = results[name].result()
    assert actual.num_rows > 0
    assert_same_rows(actual, expected)


def test_approx_medians_are_within_rank_error(spark, data_dir):
    features_pdf = run_reference_query("feature_matrix", data_dir).dropna(
        subset="num_value"
    )
    features_pdf = features_pdf.query(
        "column_name != 'days_employed' or num_value != 365243"
    )
    sorted_values = {
        name: np.sort(group.num_value)
        for name, group in features_pdf.groupby("column_name")
    }
    medians = preprocessing.approx_medians(spark, data_dir).collect()
    assert len(medians) == 159
    for name, n, median in medians:
        assert n == len(sorted_values[name])
        min_rank = max(1, int(0.499 * n))
        max_rank = min(n, int(np.ceil(0.501 * n)) + 1)
        assert (
            sorted_values[name][min_rank - 1] - 1e-7
            <= median
            <= sorted_values[name][max_rank - 1] + 1e-7
        )


def test_approx_evaluation_is_within_tolerance_across_run_batches(
    spark, data_dir, monkeypatch
):
    monkeypatch.setattr(registry, "NODES_PER_GROUP", 4000)
    assert len(list(ModelRegistry(spark, data_dir).load_in_groups())) > 1
    scores_by_run = dict(
        list(run_reference_query("labelled_margins", data_dir).groupby("run_id"))
    )
    estimates = evaluation.approx_evaluation(spark, data_dir).collect()
    assert sorted(row.run_id for row in estimates) == sorted(scores_by_run)
    for row in estimates:
        margins = scores_by_run[row.run_id].margin.to_numpy()
        labels = scores_by_run[row.run_id].label.to_numpy()
        assert (row.n_rows, row.n_defaults) == (len(labels), labels.sum())
        assert row.roc_auc == pytest.approx(reference_auc(margins, labels), abs=0.002)
        assert (
            abs(row.avg_precision - reference_average_precision(margins, labels))
            <= 0.01
        )


def test_importance_is_exact_for_small_dataset(spark, data_dir):
    shap_pdf = run_reference_query("shap_values", data_dir)
    expected = shap_pdf.shap_value.abs().groupby(shap_pdf.feature_no).mean()
    actual = (
        explanations.approx_importance(spark, data_dir)
        .toPandas()
        .set_index("feature_no")
    )
    assert actual.sort_values("importance_rank").mean_abs_shap.is_monotonic_decreasing
    assert not actual.drop(index=expected.index).mean_abs_shap.any()
    assert (actual.mean_abs_shap[expected.index] - expected).abs().max() < 1e-9


def test_sample_grows_until_rare_feature_importance_is_within_tolerance(
    spark, monkeypatch
):
    rare_rate = 0.01
    sample_fractions = []
    original_sample = sampled_importance._sampled
    applications_df = spark.range(1_500_000).selectExpr(
        "id AS sk_id_curr", f"double(id < 1500000 * {rare_rate}) AS ext_source_2"
    )
    tree = replace(
        make_stump(1, 0.5, 0.0, 1.0), cover=np.array([1, 1 - rare_rate, rare_rate])
    )
    run = ModelRun(make_toy_run().encoding, Forest(0.0, (tree,)))

    def load_table(table):
        return applications_df if table == APPLICATIONS else rows_of(spark, table)

    def spy_sample(population, fraction):
        sample_fractions.append(fraction)
        return original_sample(population, fraction)

    monkeypatch.setattr(sampled_importance, "_sampled", spy_sample)
    estimate = (
        sampled_importance.estimate_feature_importance(load_table, run)
        .where("importance_rank = 1")
        .first()
    )
    expected = 2 * rare_rate * (1 - rare_rate)
    assert (
        len(sample_fractions) > 1
        and 1e-9 < abs(estimate.mean_abs_shap - expected) <= 0.055 * expected
    )


def test_drop_sparse_columns_preserves_sentinel_values(spark, data_dir, monkeypatch):
    written_dfs = []

    def spy_scratch_table(df, purpose):
        written_dfs.append(scratch_table(df, purpose))

    monkeypatch.setattr(preprocessing, "scratch_table", spy_scratch_table)
    report_df = preprocessing.drop_sparse_columns(spark, data_dir)
    dropped_columns = [row.column_name for row in report_df.collect() if row.is_dropped]
    expected_df = read_table(spark, data_dir, APPLICATIONS).drop(*dropped_columns)
    assert dropped_columns and written_dfs[0].dtypes == expected_df.dtypes
    sentinel_filter = "days_employed = 365243"
    assert (
        written_dfs[0].where(sentinel_filter).count()
        == expected_df.where(sentinel_filter).count()
        > 0
    )


def test_similar_profile_audit_finds_nearest_neighbour_of_other_gender(spark, data_dir):
    columns = ["amt_income_total", "amt_credit", "amt_annuity", "ext_source_2"]
    applicants_pdf = run_reference_query("scored_applications", data_dir).dropna(
        subset=columns
    )
    applicants_pdf = applicants_pdf[
        applicants_pdf.code_gender.isin(["F", "M"])
    ].set_index("sk_id_curr")
    points = (
        (applicants_pdf[columns].astype(float).rank(method="min") - 1)
        / len(applicants_pdf)
    ).to_numpy()
    distances = np.linalg.norm(points[:, None] - points, axis=2)
    distances[np.equal.outer(*[applicants_pdf.code_gender.to_numpy()] * 2)] = np.inf

    actual = evaluation.similar_profile_audit(spark, data_dir).toPandas()
    applicant_idx, neighbour_idx = (
        applicants_pdf.index.get_indexer(ids)
        for ids in (actual.sk_id_curr, actual.neighbour_id)
    )
    probability = applicants_pdf.default_probability.to_numpy()
    assert sorted(applicant_idx) == list(range(len(applicants_pdf)))
    np.testing.assert_allclose(actual.distance, distances.min(axis=1)[applicant_idx])
    np.testing.assert_allclose(actual.distance, distances[applicant_idx, neighbour_idx])
    expected_gaps = probability[applicant_idx] - probability[neighbour_idx]
    np.testing.assert_allclose(actual.probability_gap, expected_gaps, atol=1e-12)
