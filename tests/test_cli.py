"""CLI tests on a small set of synthetic applications and requests."""

import json

import numpy as np
import pytest

from loanloom.cli import main
from loanloom.sources.registry import ModelRegistry
from tests.building import request, values, write_files


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory, toy_registry):
    root = tmp_path_factory.mktemp("cli")
    files = {
        "csv/application_train.csv": "SK_ID_CURR,TARGET,DPD\n1,0,0\n2,1,1\n3,0,0\n4,1,1\n5,0,0",
        "csv/bureau.csv": "SK_ID_BUREAU,SK_ID_CURR\n7,1",
        "requests/1.json": json.dumps(request(1, {"application_id": "a"}), default=str),
        "credits/1.json": json.dumps({"sk_id_bureau": 7, "sk_id_curr": 1}),
    }
    write_files(root, files)
    main(["load", f"{root}/csv", f"{root}/tables"])
    main(["build-features", f"{root}/tables", str(root)])
    main(["export", toy_registry.folder, f"{root}/models"])
    return root


@pytest.mark.parametrize(
    ("command", "written", "n_rows"),
    [
        ("score-book ~/tables ~/models", "scores", 5),
        ("score-delivery ~/csv ~/models", "scores", 5),
        ("score-requests --format=json ~/requests ~/models", "responses", 1),
        ("merge-applications ~/csv ~/tables", "applications/*-changes", 5),
        ("merge-bureau ~/csv ~/tables", "features/*-changes", 1),
        ("load-multiline bureau ~/csv/bureau.csv", "bureau.parquet", 1),
        ("rescore ~/csv ~/tables ~/models", "scores/*-changes", 5),
        ("measure-latency --format=json ~/requests ~/models", "responses", 1),
        ("report class_balance ~/tables --save", "", 3),
        ("stream-responses --format=json ~/requests ~/models", "responses", 1),
        (
            "stream-with-history --format=json ~/requests ~/models ~/feature_store",
            "responses",
            1,
        ),
        ("stream-rollover --format=json ~/requests ~/models", "responses", 1),
        (
            "stream-monitor --format=json ~/requests ~/models",
            "daily_summary/*-changes",
            1,
        ),
        (
            "stream-latest --format=json ~/requests ~/models",
            "latest_scores/*-changes",
            1,
        ),
        ("stream-rollup --format=json bureau ~/credits", "features/*-changes", 1),
        ("stream-load bureau.csv ~/csv", "bureau.parquet", 1),
    ],
    ids=lambda value: str(value).partition(" ")[0],
)
def test_command_writes_its_output(spark, folders, tmp_path, command, written, n_rows):
    main(
        [arg.replace("~", str(folders)) for arg in command.split()]
        + [f"{tmp_path}/out"]
    )
    assert spark.read.parquet(f"{tmp_path}/out/{written}").count() == n_rows


@pytest.mark.parametrize(
    ("commands", "shown"),
    [
        (["check-delivery ~/csv"], "n_too_long"),
        (["check-leakage ~/csv"], "near_perfect"),
        (["check-files ~/csv"], "sk_id_bureau"),
        (
            ["importance ~/tables ~/models --run-id toy --features 1"],
            "num__ext_source_2",
        ),
        (["refit ~/tables ~/models", "show-run ~/models"], "made_from"),
        (["retrain ~/tables ~/models ~/export --max-trees 1"], "promoted"),
    ],
)
def test_command_prints_its_report(folders, capsys, commands, shown):
    for command in commands:
        main([arg.replace("~", str(folders)) for arg in command.split()])
    assert shown in capsys.readouterr().out


def test_run_command_scores_end_to_end_and_can_be_rerun(spark, tmp_path):
    external_scores = np.random.default_rng(0).random(300)
    train_rows = [
        f"{key},{x < 0.3:d},{x},{x < 0.3:d}" for key, x in enumerate(external_scores)
    ]
    files = {
        "application_train.csv": "\n".join(
            ["SK_ID_CURR,TARGET,EXT_SOURCE_2,NPL", *train_rows]
        ),
        "application_test.csv": "EXT_SOURCE_2,SK_ID_CURR\n0.1,1000\n0.9,",
    }
    input_dir = write_files(tmp_path / "in", files)
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        main(["run", input_dir, output_dir, "--max-trees", "3", "--high-from", "0.5"])

    registry = ModelRegistry(spark, f"{output_dir}/models")
    scores_df = spark.read.parquet(f"{output_dir}/scores")
    assert len(registry.entries()) == 2
    assert values(scores_df.groupBy("model_run_id", "top_feature").count()) == [
        (registry.entry().run_id, "num__ext_source_2", 302)
    ]
    unlabelled_df = scores_df.filter("split_name = 'unlabelled'")
    assert values(unlabelled_df, "sk_id_curr", "risk_band") == [
        (None, "MEDIUM"),
        (1000, "HIGH"),
    ]
    assert (
        spark.read.parquet(f"{output_dir}/leakage")
        .filter("column_name = 'npl'")
        .count()
        == 3
    )


def test_command_exits_with_error_when_no_model_exists(spark, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="train a model first"):
        main(["importance", tiny_dir, str(tmp_path)])
