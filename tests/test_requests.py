"""Tests for validating and scoring JSON requests. All payloads, valid or not, are synthetic."""

import json
from random import Random

import pytest

from loanloom.frames import create_small_df
from loanloom.functions.risk import (
    RiskBands,
    format_feature_label,
    format_signed_number,
)
from loanloom.models.encoding import NUMERIC, Feature
from loanloom.models.forest import sigmoid
from loanloom.operators.drift import (
    compute_input_drift,
    find_out_of_range_values,
    compute_score_drift,
)
from loanloom.operators.responses import align_model_inputs, score_requests
from loanloom.plans.scoring import write_responses, validate_requests
from loanloom.sources.catalog import APPLICATIONS, SCORE_REQUESTS
from loanloom.sources.registry import ModelRegistry, NoModelError
from loanloom.sources.requests import CALLER_ID, parse_and_validate_requests
from tests.building import request, rows_of, make_toy_run, values

MALFORMED_PAYLOADS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"text"',
    "[]",
    "[{}]",
    "{",
    '{"a": "cut',
    "{'a': 1}",
    '{"a": 1,}',
    '{"a": NaN}',
    '{"a": 01}',
    '{"A": TRUE}',
    '{"a": "\\x"}',
    '{"a": "two\nlines"}',
    "{} x",
    "{}{}",
    "{},{}",
    "{}]",
    'null,{"A": 1}',
    '{},{"closed":""}]',
    '{"application_id": "LN-1"} {}',
    "a=1&b=2",
    '{"application_id": "LN-1"},7',
    '[{"A": 1}]',
    '{"a": 1} // note',
    '{"amt_credit": "a lot"}]}',
    '{"amt_credit": [1,,2]}',
]
VALID_PAYLOADS = [
    "{}",
    ' {\n"ext_source_1" : 1, "ext_source_2": 0, "ext_source_3": true }\n',
    '{"amt_credit": " -1.5e3 ", "cnt_children": 2.0, "days_birth": "-9", "code_gender": null}',
    '{"amt_credit": "a lot", "AMT_CREDIT": 5}',
    '{"Amt_Credit": [], "amt_credit": null}',
    '{"note": {"A": 1, "A": [2, "\\"]"]}, "bureau_count": "many", "": 0, "closed": "x"}',
    '{"note": "' + 'LONG \\" TEXT: ' * 5000 + '"}',
    '{"amt_credit": 1e999, "amt_annuity": "1e999", "amt_goods_price": -1e999}',
    '{"AMT_CREDIT": 1e999}',
    '{"note": ' + "7" * 1100 + "}",
    '{"note": ' + "[" * 1100 + "]" * 1100 + "}",
]
INVALID_PAYLOADS = {
    '{"ext_source_1": 1e999, "amt_credit": "\\"Infinity\\""}': "amt_credit,ext_source_1",
    '{"ext_source_2": 1.01, "ext_source_1": "-0.1"}': "ext_source_1,ext_source_2",
    '{"cnt_children": 2.5, "application_id": 7}': "application_id,cnt_children",
    '{"code_gender": true, "flag_own_car": ["Y"]}': "code_gender,flag_own_car",
    '{"amt_credit": "true", "amt_annuity": "NaN"}': "amt_annuity,amt_credit",
    '{"amt_credit": 5, "\\u0041mt_credit": ""}': "amt_credit",
    '{"AMT_CREDIT": {"value": 5}, "CODE_GENDER": 5}': "amt_credit,code_gender",
}


def make_request_log(spark, *payloads):
    return rows_of(
        spark, SCORE_REQUESTS, *(request(*args) for args in enumerate(payloads))
    )


def test_payloads_are_validated_against_request_schema(spark):
    parsed_rows = parse_and_validate_requests(
        make_request_log(spark, *MALFORMED_PAYLOADS, *VALID_PAYLOADS, *INVALID_PAYLOADS)
    ).collect()
    actual = {
        row.payload: (row.outcome, row.failed_fields, row.application_id)
        for row in parsed_rows
    }
    assert actual == {
        **dict.fromkeys(MALFORMED_PAYLOADS, ("malformed", None, None)),
        **dict.fromkeys(VALID_PAYLOADS, ("valid", None, None)),
        **{
            payload: ("invalid", fields, None)
            for payload, fields in INVALID_PAYLOADS.items()
        },
    }


def reference_parse_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        pairs = json.loads(
            payload, parse_constant=reject_constant, object_pairs_hook=tuple
        )
    except ValueError:
        return True, None
    if not isinstance(pairs, tuple):
        return True, None
    caller_id = {name.lower(): value for name, value in pairs}.get("application_id")
    return False, caller_id if isinstance(caller_id, str) else None


def test_parsing_matches_strict_json_parser_on_fuzzed_payloads(spark):
    rng, payloads = Random(0), set()
    seed_payload = r'{"application_id":"a\\\"b","amt_credit":[1,{"x":"y"}],"note":{"a":[null]},"b":-1e3}'
    while len(payloads) < 20_000:
        characters = list(seed_payload.replace("note", rng.choice(["note", "NOTE"])))
        for _ in range(rng.randint(1, 3)):
            index = rng.randrange(len(characters))
            noise = rng.choice(["", *'{}[]",:\\ 0Ax\n'])
            characters[index] = noise + rng.choice(["", characters[index]])
        payloads.add("".join(characters))
    parsed_df = parse_and_validate_requests(make_request_log(spark, *payloads))
    for payload, outcome, caller_id in parsed_df.select(
        "payload", "outcome", CALLER_ID
    ).collect():
        assert (outcome == "malformed", caller_id) == reference_parse_payload(
            payload
        ), payload


@pytest.mark.parametrize("name", ["application_id", "Application_ID"])
def test_parsing_preserves_string_values(spark, name):
    texts = [
        "",
        " padded ",
        '"a":"b"',
        "ends in \\",
        '\\"',
        "}{",
        "Ünï 🙂",
        "5",
        "null",
        "a\nb",
    ]
    parsed_df = parse_and_validate_requests(
        make_request_log(spark, *({name: text} for text in texts))
    )
    assert values(parsed_df, "request_id", "application_id") == list(enumerate(texts))


def test_validation_casts_valid_requests_and_reports_rejection_reasons(spark, tmp_path):
    requests_df = make_request_log(
        spark, {"CNT_CHILDREN": "2.0", "agent": {"id": 1}}, {"days_birth": "old"}
    )
    valid_df, rejected_df = validate_requests(requests_df, str(tmp_path))
    assert values(valid_df, "cnt_children", "extra_fields") == [
        (2, {"agent": '{"id":1}'})
    ]
    ((payload, reason),) = values(rejected_df, "payload", "reason")
    assert payload == '{"days_birth": "old"}' and "days_birth" in reason


def test_derived_inputs_override_payload_values(spark):
    columns = [
        "days_employed",
        "days_employed_anom",
        "employed_to_age_ratio",
        "bureau_count",
    ]
    encoding = [Feature(name, NUMERIC, name, -7.0) for name in columns]
    payload = dict(zip(columns, [365243, 0, 99, "many"])) | {"days_birth": -2}
    aligned_df = align_model_inputs(
        parse_and_validate_requests(make_request_log(spark, payload), encoding),
        encoding,
    )
    assert values(aligned_df, "feature_no", "feature_value", "was_missing") == [
        (0, -7.0, True),
        (1, 1.0, False),
        (2, -365243.0, False),
        (3, -7.0, True),
    ]


def test_response_lists_top_drivers_in_rank_order(spark, tmp_path, toy_registry):
    requests_df = make_request_log(
        spark, {"application_id": "a", "ext_source_2": 0.9, "code_gender": "M"}, "{"
    )
    (response,) = write_responses(
        requests_df, toy_registry, str(tmp_path), n_reasons=4
    ).collect()
    assert response[:5] == (0, "a", round(sigmoid(-3.25), 6), "LOW", "toy")
    assert response.shap_explanation.top_drivers == [
        ("num__ext_source_2", -1.0, "DECREASES_RISK"),
        ("num__bureau_count", -0.5, "DECREASES_RISK"),
        ("bin__code_gender", 0.25, "INCREASES_RISK"),
        ("num__amt_credit", 0.0, "DECREASES_RISK"),
    ]
    assert values(spark.read.parquet(f"{tmp_path}/rejected"), "payload") == [("{",)]


def test_missing_model_raises_before_writing_responses(spark, tmp_path):
    with pytest.raises(NoModelError):
        write_responses(
            make_request_log(spark, {}),
            ModelRegistry(spark, str(tmp_path)),
            str(tmp_path),
        )
    assert not list(tmp_path.iterdir())


def test_risk_band_lower_bounds_are_inclusive(spark):
    probabilities = [None, 0.0499996, 0.05, 0.149, 0.15, 0.8]
    df = create_small_df(spark, zip(probabilities), "p double")
    actual = values(df.select("p", RiskBands().of("p"), RiskBands(0.15, 0.9).of("p")))
    assert [row[1] for row in actual] == [
        None,
        "LOW",
        "MEDIUM",
        "MEDIUM",
        "HIGH",
        "HIGH",
    ]
    assert [row[2] for row in actual] == [None, "LOW", "LOW", "LOW", "MEDIUM", "MEDIUM"]
    with pytest.raises(ValueError):
        RiskBands(0.2, 0.1)


def test_formats_signed_numbers_and_feature_labels(spark):
    numbers_df = create_small_df(spark, zip([-0.0625, -1e-9, 0.0, 12.5]), "x double")
    assert [
        text for _, text in values(numbers_df.select("x", format_signed_number("x")))
    ] == [
        "-0.063",
        "-0.000",
        "+0.000",
        "+12.500",
    ]
    names_df = create_small_df(
        spark, [("cat__num__type_Own flat / house",)], "name string"
    )
    assert (
        names_df.select(format_feature_label("name")).first()[0]
        == "num  type Own flat / house"
    )


def test_monitoring_handles_empty_baseline(spark):
    parsed_df = parse_and_validate_requests(
        make_request_log(spark, {"code_gender": "", "amt_credit": 5})
    )
    empty_df = rows_of(spark, APPLICATIONS)
    assert values(find_out_of_range_values(parsed_df, empty_df)) == [
        (0, "code_gender", "unseen", None, "")
    ]
    drift_df = compute_input_drift(parsed_df, empty_df)
    assert values(drift_df, "missing_share", "psi")[:2] == [(0, None), (1, None)]


def test_score_drift_ks_distance_includes_scores_below_weekly_minimum(spark):
    run = make_toy_run(base_margin=-1)
    hours_per_week = 7 * 24
    events = [
        (0, 0.9),
        (0, 0.9),
        (0, 0.9),
        (hours_per_week - 10, 0.1),
        (hours_per_week, 0.1),
    ]
    rows = (
        request(i, {"ext_source_2": x}, hours) for i, (hours, x) in enumerate(events)
    )
    parsed_df = parse_and_validate_requests(
        rows_of(spark, SCORE_REQUESTS, *rows), run.used_inputs
    )
    drift_df = compute_score_drift(score_requests(parsed_df, run, ["sent_at"]))
    assert values(drift_df, "n_requests", "high_share", "ks_distance") == [
        (1, 1, 0.75),
        (4, 0.25, 0),
    ]
