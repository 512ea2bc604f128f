"""Tests for row-level features, rollups, the feature matrix and loan table quality checks."""

import math
import re

import pytest

from loanloom.frames import create_small_df
from loanloom.functions.derived import (
    with_domain_features,
    with_payment_behaviour,
    with_utilisation,
)
from loanloom.functions.missing import normalize_numeric_columns
from loanloom.operators.matrix import build_application_features, feature_matrix
from loanloom.operators.quality import compute_history_coverage, check_key_integrity
from loanloom.operators.rollups import HISTORY_FEATURES, aggregate_bureau_balance
from loanloom.operators.scoring import score
from loanloom.sources import catalog
from loanloom.sources.tables import make_table_loader, table_path
from tests.building import make_in_memory_loader, rows_of, make_toy_run, values


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("table", catalog.LOAN_TABLES, ids=lambda table: table.name)
def test_catalog_schema_matches_stored_table(spark, tiny_dir, table):
    stored_df = spark.read.parquet(table_path(tiny_dir, table))
    assert stored_df.dtypes == [(field.name, field.sql_type) for field in table.fields]


def test_days_late_is_null_for_unpaid_instalments(spark):
    payment_days = [-13.0, -8.0, None, math.nan]
    rows = (
        {"days_instalment": -10.0, "days_entry_payment": day} for day in payment_days
    )
    payments_df = normalize_numeric_columns(
        rows_of(spark, catalog.INSTALLMENTS_PAYMENTS, *rows)
    )
    assert values(with_payment_behaviour(payments_df), "days_late") == [
        (None,),
        (None,),
        (0,),
        (2,),
    ]


def test_utilisation_is_uncapped(spark):
    rows = (
        {"amt_balance": 100.0, "amt_credit_limit_actual": limit}
        for limit in (0.0, -1e-9)
    )
    balances_df = with_utilisation(rows_of(spark, catalog.CREDIT_CARD_BALANCE, *rows))
    assert values(balances_df, "utilisation") == [(None,), (pytest.approx(1e11),)]


def test_domain_features_require_input_columns_and_only_std_ignores_nulls(spark):
    schema = "EXT_SOURCE_1 double, ext_source_2 double, ext_source_3 double, amt_credit double"
    row = with_domain_features(
        create_small_df(spark, [(0.2, 0.4, None, 5.0)], schema)
    ).first()
    assert dict(list(row.asDict().items())[4:]) == {
        "ext_source_prod23": None,
        "ext_source_prod123": None,
        "ext_source_mean": None,
        "ext_source_std": pytest.approx(0.141421356),
    }


def test_missing_history_differs_from_history_with_missing_values(spark):
    load_table = make_in_memory_loader(
        spark,
        applications=[
            {"sk_id_curr": key, "target": t} for key, t in enumerate([0, 1, None, 2])
        ],
        bureau=[
            {"sk_id_curr": 0, "amt_credit_sum_debt": math.nan},
            {"sk_id_bureau": 5},
        ],
    )
    features_df = feature_matrix(load_table)
    with_history, without_history = sorted(features_df.collect())
    assert len(features_df.columns) == 177
    assert (with_history.bureau_count, with_history.bureau_amt_debt_sum) == (0, 0)
    assert with_history.bureau_active_ratio is None
    assert {without_history[name] for name in HISTORY_FEATURES} == {None}


def test_bureau_balance_rollup_deduplicates_credits_per_applicant(spark):
    bureau_rows = ({"sk_id_bureau": 7, "sk_id_curr": key} for key in (1, 1, 2, None))
    balance_rows = (
        {"sk_id_bureau": 7, "months_balance": -3, "status": s}
        for s in ("0", "3", "C", " 5")
    )
    rollup_df = aggregate_bureau_balance(
        rows_of(spark, catalog.BUREAU_BALANCE, *balance_rows),
        rows_of(spark, catalog.BUREAU, *bureau_rows),
    )
    assert values(rollup_df) == [(1, 1, 4, -3, 1.5, 3), (2, 1, 4, -3, 1.5, 3)]


def test_quality_checks_include_empty_tables(spark):
    bureau_keys = [(7, 1), (7, 9), (8, 9), (9, None)]
    load_table = make_in_memory_loader(
        spark,
        applications=[{"sk_id_curr": 1, "target": 1}, {"sk_id_curr": 2}],
        bureau=[
            {"sk_id_bureau": bureau_id, "sk_id_curr": key}
            for bureau_id, key in bureau_keys
        ],
    )
    key_checks = values(check_key_integrity(load_table))
    coverage = values(compute_history_coverage(load_table))
    assert (len(key_checks), len(coverage)) == (12, 10)
    assert key_checks[1:4] == [
        ("bureau", "sk_id_bureau", "primary", 4, 0, 1, 2),
        ("bureau", "sk_id_curr", "foreign", 4, 1, 1, 2),
        ("bureau_balance", "sk_id_bureau", "foreign", 0, 0, 0, 0),
    ]
    assert coverage[:2] == [
        ("bureau", False, 1, 0, 0, 0, None),
        ("bureau", True, 1, 1, 1, 1, 1.0),
    ]


def test_feature_matrix_shuffles_each_table_once_without_python_udfs(spark, tiny_dir):
    plan = physical_plan(feature_matrix(make_table_loader(spark, tiny_dir)))
    assert (
        plan.count("Exchange")
        == plan.count("Exchange hashpartitioning(sk_id_curr")
        == 6
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", plan)


def test_scoring_prunes_unused_columns_and_adds_no_shuffle(spark, tiny_dir):
    features_df = build_application_features(make_table_loader(spark, tiny_dir))
    plan = physical_plan(score(features_df, make_toy_run(), ["sk_id_curr"]))
    scanned_columns = set(
        re.findall(r"(\w+)#", "".join(re.findall(r"FileScan parquet \[.*?\]", plan)))
    )
    assert scanned_columns == {
        "sk_id_curr",
        "ext_source_2",
        "code_gender",
        "sk_id_bureau",
    }
    assert plan.count("Exchange") == 6
