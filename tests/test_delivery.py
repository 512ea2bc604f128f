"""Tests for reading, loading and merging CSV deliveries. Malformed records are synthetic."""

import uuid
from decimal import Decimal

import pytest
from loanloom.frames import create_small_df
from loanloom.functions.parsing import split_csv_line, cast_cell
from loanloom.operators.rollups import BUREAU_ROLLUP
from loanloom.plans.scoring import score_delivery
from loanloom.sources.catalog import APPLICATIONS, BUREAU, BUREAU_BALANCE, LOAN_TABLES
from loanloom.sources.tables import read_table
from tests.building import rows_of, values, write_files


def evaluate_sql_expr(spark, sql_expr, inputs):
    df = create_small_df(spark, [(text,) for text in inputs], "text string")
    return dict(df.selectExpr("text", sql_expr).collect())


def test_lines_are_split_and_unquoted(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b",c': ["a,b", "c"],
        '"say ""hi""",""': ['say "hi"', ""],
        '"""",","': ['"', ","],
        ' a ,"$1\\",é': [" a ", "$1\\", "é"],
        f'"{"x," * 20_000}"': ["x," * 20_000],
    }
    assert evaluate_sql_expr(spark, split_csv_line("text"), expected) == expected


@pytest.mark.parametrize(
    ("sql_type", "fitting", "unfit"),
    [
        (
            "int",
            {"12.0": 12, " +7 ": 7, "1.2e1": 12, "5.": 5, "-.0": 0},
            ["12.5", "1e-30", "3e9"],
        ),
        (
            "smallint",
            {"-32768": -32768, "007": 7},
            ["32768", "1,5", "0x1", "\t1", "NA"],
        ),
        (
            "bigint",
            {"9007199254740993": 9007199254740993},
            ["9223372036854775808", "1e999"],
        ),
        (
            "double",
            {".5": 0.5, " -1E3 ": -1000.0},
            ["1e999", "1d", "Infinity", "NaN", "1 2", "."],
        ),
        (
            "decimal(15,2)",
            {"-2.675": Decimal("-2.68"), "1e2": Decimal(100)},
            ["1e13", "ten"],
        ),
        (
            "string",
            {" NA": " NA", "none": "none", " ": " "},
            ["", "NA", "#N/A N/A", None],
        ),
    ],
)
def test_cast_cell_returns_typed_value_or_null(spark, sql_type, fitting, unfit):
    expected = fitting | dict.fromkeys(unfit)
    assert evaluate_sql_expr(spark, cast_cell("text", sql_type), expected) == expected


def test_score_delivery_joins_history_on_applicant_key(spark, tmp_path, toy_registry):
    files = {
        "application_test.csv": "sk_id_curr,ext_source_2\n1,0.9\n1,0.1\n,0.9",
        "bureau.csv": "sk_id_bureau,sk_id_curr\n7,1\n8,1\n9,\n10,",
    }
    scores_df = score_delivery(
        write_files(tmp_path / "in", files), toy_registry, str(tmp_path)
    )
    assert values(scores_df, "sk_id_curr", "risk_band") == [
        (None, "LOW"),
        (1, "HIGH"),
        (1, "MEDIUM"),
    ]


def test_rollup_refresh_shuffles_only_partial_aggregates(spark, tiny_dir, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    affected_keys_df = spark.range(1000).toDF("sk_id_curr")
    rollup_df = BUREAU_ROLLUP.of(
        read_table(spark, tiny_dir, BUREAU), only=affected_keys_df
    )
    plan = rollup_df._jdf.queryExecution().executedPlan().toString()
    plan_above_scan = plan[: plan.index("FileScan")]
    assert plan_above_scan.rindex("Exchange") < plan_above_scan.rindex("partial_count")
