"""Tests for fitting a feature encoding on training data and applying it to new data."""

import math

import pytest
from pyspark.ml import Pipeline, PipelineModel

from loanloom import frames
from loanloom.frames import create_small_df
from loanloom.functions.missing import replace_sentinel
from loanloom.ml import (
    NeverEmployedFlag,
    Preprocessor,
    PreprocessorModel,
    SparseColumnFilter,
)
from loanloom.operators import preprocessing
from loanloom.operators.categories import sparse_one_hot_encode, ordinal_encode
from loanloom.operators.preprocessing import (
    build_binary_feature,
    encode,
    fit_encoding,
    build_one_hot_features,
)
from loanloom.sources.registry import load_encoding, save_encoding
from tests.building import values

# A synthetic category level containing every character that needs escaping in a SQL literal.
SPECIAL_CHARS_TEXT = "it's \\ `a` ${env:HOME}\n"

TRAIN = {
    "sk_id_curr bigint": range(10),
    "target int": [0, 1] * 5,
    "`job title` string": ["b", "b", SPECIAL_CHARS_TEXT, None, "Unknown"] * 2,
    "code_gender string": ["M", "F"] * 4 + [None] * 2,
    "days_employed int": [365243] * 6 + [1, 2, 3, 4],
    "mostly_missing double": [1.0] * 3 + [math.nan] * 7,
    "is_new boolean": [True] * 10,
}


@pytest.fixture(scope="module")
def train(spark):
    return create_small_df(spark, zip(*TRAIN.values()), ", ".join(TRAIN))


@pytest.fixture(scope="module")
def encoding(train):
    return fit_encoding(train)


def test_sentinel_is_replaced_with_null_and_flagged(spark):
    df = create_small_df(spark, zip([365243, 365244, None]), "days_employed int")
    assert values(replace_sentinel(df)) == [(None, 0), (None, 1), (365244, 0)]
    renamed_df = df.toDF("days_birth")
    assert replace_sentinel(renamed_df) is renamed_df


def test_encoding_orders_features_by_type_and_excludes_key_label_and_sparse_columns(
    encoding,
):
    assert [(feature.name, feature.fill_value) for feature in encoding] == [
        ("num__days_employed", 2.5),
        ("num__days_employed_anom", 1),
        ("bin__code_gender", 0),
        ("cat__job title_Unknown", 1),
        ("cat__job title_b", 0),
        (f"cat__job title_{SPECIAL_CHARS_TEXT}", 0),
    ]


def test_missing_threshold_of_one_keeps_sparse_columns(train):
    assert "mostly_missing" in {
        feature.input_column for feature in fit_encoding(train, 1.0)
    }


def test_saved_encoding_applies_to_new_data(spark, tmp_path, encoding):
    save_encoding(spark, encoding, str(tmp_path / "encoding"))
    reloaded = load_encoding(spark, str(tmp_path / "encoding"))
    assert reloaded == encoding
    rows = [
        (1, "M", SPECIAL_CHARS_TEXT, 9.0),
        (2, "m", "unseen", 9.0),
        (3, None, None, 9.0),
    ]
    df = create_small_df(
        spark, rows, "id int, code_gender string, `job title` string, extra double"
    )
    assert values(encode(df, reloaded, ["id"])) == [
        (1, [2.5, 1, 1, 0, 0, 1]),
        (2, [2.5, 1, -1, 0, 0, 0]),
        (3, [2.5, 1, 0, 1, 0, 0]),
    ]


def test_mode_imputation_breaks_ties_by_level_order():
    assert build_binary_feature("x", {"b": 2, "a": 1, "c": 2, None: 9}).fill_value == 1
    assert build_binary_feature("x", {None: 9}).fill_value == -1


@pytest.mark.parametrize(
    ("n_levels", "pooled"), [(19, ()), (20, ("00",)), (21, ("00", "01"))]
)
def test_infrequent_levels_are_grouped_at_twenty_or_more_levels(n_levels, pooled):
    features = build_one_hot_features("x", {f"{i:02}": 1 for i in range(n_levels)})
    assert len(features) == min(n_levels, 20)
    assert {f.name: f.levels for f in features}.get("cat__x_infrequent", ()) == pooled


@pytest.mark.parametrize("max_broadcast_bytes", [frames.MAX_BROADCAST_BYTES, 0])
def test_join_based_encoders_work_with_and_without_broadcast(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    levels = ["é", "é", "Z", "a", None, "unseen"]
    df = create_small_df(
        spark, [(*x, None) for x in enumerate(levels)], "id int, x string, y string"
    )
    args = df, df.filter("id < 5"), ["x", "y"], ["id"]
    ordinal_rows = values(ordinal_encode(*args))
    one_hot_rows = values(sparse_one_hot_encode(*args, 2))
    assert [row[1:] for row in ordinal_rows] == [
        (code, -1) for code in (2, 2, 0, 1, 2, -1)
    ]
    assert [row[2:] for row in one_hot_rows[::2]] == [
        *[(0, "cat__x_é", 2)] * 2,
        *[(1, "cat__x_infrequent", 2)] * 3,
        (None, None, 2),
    ]
    assert {row[1:] for row in one_hot_rows[1::2]} == {("y", 0, "cat__y_Unknown", 1)}


def test_lookup_table_encoding_matches_inline_encoding_after_reload(
    spark, tmp_path, monkeypatch
):
    numeric_levels = [f"{i % 70:02}" for i in range(100)]
    levels = [
        None,
        "Unknown",
        SPECIAL_CHARS_TEXT,
        *numeric_levels,
        "66",
        "66",
        "unseen",
    ]
    rows = [(i, level, level) for i, level in enumerate(levels)]
    df = create_small_df(spark, rows, "sk_id_curr int, code_gender string, job string")
    train_df = df.filter("job IS DISTINCT FROM 'unseen'")
    key_columns = ["sk_id_curr"]
    expected = values(encode(df, fit_encoding(train_df), key_columns))

    monkeypatch.setattr(preprocessing, "MAX_LISTED_LEVELS", 25)
    model = Preprocessor().fit(train_df)
    lookup_features = [
        feature.name for feature in model.encoding if feature.level_table
    ]
    assert lookup_features == ["bin__code_gender", "cat__job_infrequent"]
    save_encoding(spark, model.encoding, str(tmp_path / "encoding"))
    model.save(str(tmp_path / "stage"))
    for reloaded in (
        load_encoding(spark, str(tmp_path / "encoding")),
        PreprocessorModel.load(str(tmp_path / "stage")).encoding,
    ):
        assert reloaded[-1].level_table.startswith(str(tmp_path))
        assert values(encode(df, reloaded, key_columns)) == expected


def test_reloaded_cleaning_pipeline_applies_fitted_transforms(spark, train, tmp_path):
    stages = [NeverEmployedFlag(), SparseColumnFilter(max_missing_share=0.5)]
    Pipeline(stages=stages).fit(train).save(str(tmp_path / "cleaning"))
    pipeline_model = PipelineModel.load(str(tmp_path / "cleaning"))
    schema = "days_employed int, mostly_missing double, code_gender string"
    new_df = create_small_df(spark, [(365243, 1.0, None)], schema)
    cleaned_row = pipeline_model.transform(new_df).first()
    assert cleaned_row.asDict() == {"code_gender": None, "days_employed_anom": 1}
    assert pipeline_model.transform(new_df.select("code_gender")).columns == [
        "code_gender"
    ]
