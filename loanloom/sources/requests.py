"""Schema validation and field extraction for raw JSON score requests."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.frames import with_columns_evaluated_once
from loanloom.functions.derived import EXTERNAL_SCORE_COLUMNS, with_domain_features
from loanloom.functions.sql import quoted, string_literal_list
from loanloom.functions.strict_json import (
    IS_MALFORMED,
    NO_SIZE_LIMITS,
    as_number,
    as_text,
    is_field_present,
    with_parsed_json,
)
from loanloom.models.encoding import NUMERIC, Feature
from loanloom.sources.catalog import SCORE_REQUESTS
from loanloom.sources.storage import cached

# The declared request fields by type. All are optional, and undeclared fields are allowed.
TEXT_FIELDS = (
    "code_gender",
    "flag_own_car",
    "flag_own_realty",
    "name_income_type",
    "name_education_type",
    "name_family_status",
    "name_housing_type",
    "name_contract_type",
    "organization_type",
    "occupation_type",
)
AMOUNT_FIELDS = (
    "amt_income_total",
    "amt_credit",
    "amt_annuity",
    "amt_goods_price",
    "cnt_fam_members",
)
INTEGER_FIELDS = ("days_birth", "days_employed", "region_rating_client", "cnt_children")
NUMERIC_FIELDS = AMOUNT_FIELDS + EXTERNAL_SCORE_COLUMNS + INTEGER_FIELDS
CALLER_ID = "application_id"


def read_requests(
    spark: SparkSession, path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read request files using the `score_requests` table schema."""
    return spark.read.load(path, file_format, SCORE_REQUESTS.schema)


def field(name: str) -> str:
    """Return SQL for a parsed request field, which is null if absent, null or of the wrong type."""
    return f"fields.{quoted(name)}"


def _failed_fields_sql() -> str:
    rules = {
        **dict.fromkeys((CALLER_ID, *TEXT_FIELDS, *AMOUNT_FIELDS), "IS NOT NULL"),
        **dict.fromkeys(EXTERNAL_SCORE_COLUMNS, "BETWEEN 0 AND 1"),
        **dict.fromkeys(INTEGER_FIELDS, "% 1 = 0"),
    }
    failure_exprs = (
        f"if({is_field_present(name)} AND ({field(name)} {rule}) IS NOT TRUE, '{name}', NULL)"
        for name, rule in sorted(rules.items())
    )
    return f"concat_ws(',', {', '.join(failure_exprs)})"


def parse_and_validate_requests(
    requests: DataFrame, features: Iterable[Feature] = ()
) -> DataFrame:
    """Parse each `payload` of a batch or streaming DataFrame once and validate it.

    Adds `outcome` ('malformed', 'invalid' or 'valid'), the comma-separated `failed_fields` of an
    invalid request, its `application_id`, and the struct `fields` with the declared fields and
    the inputs of `features`. Field names are case-insensitive, and the last value of a duplicate
    key is used. Text must be a JSON string; a number may also be a boolean or a string in decimal
    notation.
    """
    field_parsers = {
        **{
            f.input_column: as_number if f.kind == NUMERIC else as_text
            for f in features
        },
        **dict.fromkeys((CALLER_ID, *TEXT_FIELDS), as_text),
        **dict.fromkeys(NUMERIC_FIELDS, as_number),
    }
    fields_sql = ", ".join(
        f"{parser(name)} AS {quoted(name)}" for name, parser in field_parsers.items()
    )
    parsed_df = with_parsed_json(requests, "payload", field_parsers).selectExpr(
        "*", f"struct({fields_sql}) AS fields"
    )
    validation_exprs = {
        "is_malformed": IS_MALFORMED,
        "failures": _failed_fields_sql(),
        "caller_id": field(CALLER_ID),
    }
    return with_columns_evaluated_once(parsed_df, validation_exprs).selectExpr(
        *requests.columns,
        """CASE WHEN is_malformed THEN 'malformed' WHEN failures != '' THEN 'invalid'
            ELSE 'valid' END AS outcome""",
        "if(is_malformed, NULL, nullif(failures, '')) AS failed_fields",
        f"if(is_malformed, NULL, caller_id) AS {CALLER_ID}",
        "fields",
    )


def filter_valid_requests(validated_df: DataFrame) -> DataFrame:
    return validated_df.filter("outcome = 'valid'")


def filter_rejected_requests(validated_df: DataFrame) -> DataFrame:
    """Return the malformed and invalid requests with their original columns and a `reason`."""
    reason_expr = """if(outcome = 'malformed', 'the payload is not one JSON object',
        concat('fields of the wrong type or out of range: ', failed_fields)) AS reason"""
    return validated_df.filter("outcome != 'valid'").selectExpr(
        "* EXCEPT (fields)", reason_expr
    )


@contextmanager
def triaged(
    requests: DataFrame, features: Iterable[Feature]
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the valid and rejected requests, parsed once and cached for the `with` block.

    Only rejected requests keep their payload, which accounts for most of a request's size.
    """
    rejected_payload = F.expr("if(outcome = 'valid', NULL, payload)")
    with cached(
        parse_and_validate_requests(requests, features).withColumn(
            "payload", rejected_payload
        )
    ) as validated_df:
        yield filter_valid_requests(validated_df), filter_rejected_requests(
            validated_df
        )


def to_typed_requests(valid_df: DataFrame) -> DataFrame:
    """Flatten declared fields into typed columns, keeping the rest as strings in `extra_fields`."""
    declared_names_sql = string_literal_list((CALLER_ID, *TEXT_FIELDS, *NUMERIC_FIELDS))
    is_extra = f"(name, text) -> lower(name) NOT IN ({declared_names_sql})"
    payload_map = f"from_json(payload, 'map<string, string>', map({NO_SIZE_LIMITS}))"
    return valid_df.selectExpr(
        "* EXCEPT (payload, outcome, failed_fields, fields)",
        *map(field, TEXT_FIELDS + AMOUNT_FIELDS + EXTERNAL_SCORE_COLUMNS),
        *(f"try_cast({field(name)} AS BIGINT) AS {name}" for name in INTEGER_FIELDS),
        f"map_filter({payload_map}, {is_extra}) AS extra_fields",
    )


def build_request_features(
    validated_df: DataFrame, keep: Sequence[str], fallbacks: Collection[str] = ()
) -> DataFrame:
    """Build the feature matrix from the request fields, passing through the `keep` columns.

    Derived features are always recomputed from the payload's fields, ignoring any values the
    caller sent for them. The columns named in `fallbacks` fill in fields missing from the payload.
    """
    feature_exprs = (
        (
            f"coalesce({field(name)}, {name}) AS {name}"
            if name in fallbacks
            else field(name)
        )
        for name in validated_df.schema["fields"].dataType.names
        if name not in keep
    )
    return with_domain_features(validated_df.selectExpr(*keep, *feature_exprs))
