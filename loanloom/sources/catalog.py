"""Schema and key definitions for every table the library reads."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

APPLICANT_KEY = "sk_id_curr"
CREDIT_KEY = "sk_id_bureau"
LOAN_KEY = "sk_id_prev"
LABEL = "target"
IS_LABELLED = f"{LABEL} IN (0, 1)"


class Field(NamedTuple):
    """A column definition. `max_length` is audited, not enforced: strings are never truncated."""

    name: str
    sql_type: str
    max_length: int | None = None


@dataclass(frozen=True)
class Table:
    """A table definition. A foreign key references the primary key with the same column name."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None
    foreign_keys: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.sql_type}" for field in self.fields)


def _typed_fields(sql_type: str, names: str) -> list[Field]:
    return [Field(name, sql_type) for name in names.split()]


def _string_fields(max_length: int, names: str) -> list[Field]:
    return [Field(name, "string", max_length) for name in names.split()]


def _fields(*groups: list[Field]) -> tuple[Field, ...]:
    return tuple(chain.from_iterable(groups))


# Measures of the applicant's building; each has a mean, a mode and a median column.
_BUILDING_MEASURES = (
    """apartments basementarea years_beginexpluatation years_build commonarea
    elevators entrances floorsmax floorsmin landarea livingapartments livingarea
    nonlivingapartments nonlivingarea""".split()
)

APPLICATIONS = Table(
    "applications",
    _fields(
        _typed_fields("bigint", APPLICANT_KEY),
        _typed_fields("smallint", LABEL),
        _string_fields(50, "name_contract_type"),
        _string_fields(1, "code_gender flag_own_car flag_own_realty"),
        _typed_fields("int", "cnt_children"),
        _typed_fields(
            "decimal(15,2)", "amt_income_total amt_credit amt_annuity amt_goods_price"
        ),
        _string_fields(100, "name_type_suite name_income_type name_education_type"),
        _string_fields(100, "name_family_status name_housing_type"),
        _typed_fields("double", "region_population_relative"),
        _typed_fields("int", "days_birth days_employed"),
        _typed_fields("double", "days_registration"),
        _typed_fields("int", "days_id_publish"),
        _typed_fields("double", "own_car_age"),
        _typed_fields(
            "smallint", "flag_mobil flag_emp_phone flag_work_phone flag_cont_mobile"
        ),
        _typed_fields("smallint", "flag_phone flag_email"),
        _string_fields(100, "occupation_type"),
        _typed_fields("double", "cnt_fam_members"),
        _typed_fields("smallint", "region_rating_client region_rating_client_w_city"),
        _string_fields(20, "weekday_appr_process_start"),
        _typed_fields("smallint", "hour_appr_process_start"),
        _string_fields(100, "organization_type"),
        _typed_fields(
            "smallint", "reg_region_not_live_region reg_region_not_work_region"
        ),
        _typed_fields("smallint", "live_region_not_work_region reg_city_not_live_city"),
        _typed_fields("smallint", "reg_city_not_work_city live_city_not_work_city"),
        _typed_fields("double", "ext_source_1 ext_source_2 ext_source_3"),
        [
            Field(f"{measure}_{statistic}", "double")
            for statistic in ("avg", "mode", "medi")
            for measure in _BUILDING_MEASURES
        ],
        _string_fields(100, "fondkapremont_mode housetype_mode"),
        _typed_fields("double", "totalarea_mode"),
        _string_fields(100, "wallsmaterial_mode"),
        _string_fields(10, "emergencystate_mode"),
        _typed_fields("double", "obs_30_cnt_social_circle def_30_cnt_social_circle"),
        _typed_fields("double", "obs_60_cnt_social_circle def_60_cnt_social_circle"),
        _typed_fields("double", "days_last_phone_change"),
        [Field(f"flag_document_{number}", "smallint") for number in range(2, 22)],
        _typed_fields("double", "amt_req_credit_bureau_hour amt_req_credit_bureau_day"),
        _typed_fields("double", "amt_req_credit_bureau_week amt_req_credit_bureau_mon"),
        _typed_fields("double", "amt_req_credit_bureau_qrt amt_req_credit_bureau_year"),
    ),
    primary_key=APPLICANT_KEY,
)

BUREAU = Table(
    "bureau",
    _fields(
        _typed_fields("bigint", f"{CREDIT_KEY} {APPLICANT_KEY}"),
        _string_fields(50, "credit_active"),
        _string_fields(20, "credit_currency"),
        _typed_fields("int", "days_credit credit_day_overdue"),
        _typed_fields(
            "double", "days_credit_enddate days_enddate_fact amt_credit_max_overdue"
        ),
        _typed_fields("int", "cnt_credit_prolong"),
        _typed_fields(
            "double", "amt_credit_sum amt_credit_sum_debt amt_credit_sum_limit"
        ),
        _typed_fields("double", "amt_credit_sum_overdue"),
        _string_fields(100, "credit_type"),
        _typed_fields("int", "days_credit_update"),
        _typed_fields("double", "amt_annuity"),
    ),
    primary_key=CREDIT_KEY,
    foreign_keys=(APPLICANT_KEY,),
)

BUREAU_BALANCE = Table(
    "bureau_balance",
    _fields(
        _typed_fields("bigint", CREDIT_KEY),
        _typed_fields("int", "months_balance"),
        _string_fields(10, "status"),
    ),
    foreign_keys=(CREDIT_KEY,),
)

PREVIOUS_APPLICATIONS = Table(
    "previous_applications",
    _fields(
        _typed_fields("bigint", f"{LOAN_KEY} {APPLICANT_KEY}"),
        _string_fields(50, "name_contract_type"),
        _typed_fields(
            "double",
            "amt_annuity amt_application amt_credit amt_down_payment amt_goods_price",
        ),
        _string_fields(20, "weekday_appr_process_start"),
        _typed_fields("smallint", "hour_appr_process_start"),
        _string_fields(5, "flag_last_appl_per_contract"),
        _typed_fields("smallint", "nflag_last_appl_in_day"),
        _typed_fields(
            "double", "rate_down_payment rate_interest_primary rate_interest_privileged"
        ),
        _string_fields(100, "name_cash_loan_purpose"),
        _string_fields(50, "name_contract_status"),
        _typed_fields("int", "days_decision"),
        _string_fields(100, "name_payment_type"),
        _string_fields(50, "code_reject_reason"),
        _string_fields(100, "name_type_suite"),
        _string_fields(50, "name_client_type"),
        _string_fields(100, "name_goods_category"),
        _string_fields(50, "name_portfolio name_product_type"),
        _string_fields(100, "channel_type"),
        _typed_fields("double", "sellerplace_area"),
        _string_fields(100, "name_seller_industry"),
        _typed_fields("double", "cnt_payment"),
        _string_fields(50, "name_yield_group"),
        _string_fields(100, "product_combination"),
        _typed_fields(
            "double", "days_first_drawing days_first_due days_last_due_1st_version"
        ),
        _typed_fields(
            "double", "days_last_due days_termination nflag_insured_on_approval"
        ),
    ),
    primary_key=LOAN_KEY,
    foreign_keys=(APPLICANT_KEY,),
)

POS_CASH_BALANCE = Table(
    "pos_cash_balance",
    _fields(
        _typed_fields("bigint", f"{LOAN_KEY} {APPLICANT_KEY}"),
        _typed_fields("int", "months_balance"),
        _typed_fields("double", "cnt_instalment cnt_instalment_future"),
        _string_fields(50, "name_contract_status"),
        _typed_fields("int", "sk_dpd sk_dpd_def"),
    ),
    foreign_keys=(LOAN_KEY, APPLICANT_KEY),
)

INSTALLMENTS_PAYMENTS = Table(
    "installments_payments",
    _fields(
        _typed_fields("bigint", f"{LOAN_KEY} {APPLICANT_KEY}"),
        _typed_fields("double", "num_instalment_version"),
        _typed_fields("int", "num_instalment_number"),
        _typed_fields(
            "double", "days_instalment days_entry_payment amt_instalment amt_payment"
        ),
    ),
    foreign_keys=(LOAN_KEY, APPLICANT_KEY),
)

CREDIT_CARD_BALANCE = Table(
    "credit_card_balance",
    _fields(
        _typed_fields("bigint", f"{LOAN_KEY} {APPLICANT_KEY}"),
        _typed_fields("int", "months_balance"),
        _typed_fields(
            "double", "amt_balance amt_credit_limit_actual amt_drawings_atm_current"
        ),
        _typed_fields("double", "amt_drawings_current amt_drawings_other_current"),
        _typed_fields(
            "double",
            "amt_drawings_pos_current amt_inst_min_regularity amt_payment_current",
        ),
        _typed_fields(
            "double", "amt_payment_total_current amt_receivable_principal amt_recivable"
        ),
        _typed_fields("double", "amt_total_receivable cnt_drawings_atm_current"),
        _typed_fields("int", "cnt_drawings_current"),
        _typed_fields("double", "cnt_drawings_other_current cnt_drawings_pos_current"),
        _typed_fields("double", "cnt_instalment_mature_cum"),
        _string_fields(50, "name_contract_status"),
        _typed_fields("int", "sk_dpd sk_dpd_def"),
    ),
    foreign_keys=(LOAN_KEY, APPLICANT_KEY),
)

LOAN_TABLES = (
    APPLICATIONS,
    BUREAU,
    BUREAU_BALANCE,
    PREVIOUS_APPLICATIONS,
    POS_CASH_BALANCE,
    INSTALLMENTS_PAYMENTS,
    CREDIT_CARD_BALANCE,
)

CSV_LINES = Table(
    "csv_lines",
    _fields(
        _typed_fields("bigint", "file_id"),
        _typed_fields("string", "file_name"),
        _typed_fields("bigint", "line_no"),
        _typed_fields("string", "line_text"),
    ),
)

SCORE_REQUESTS = Table(
    "score_requests",
    _fields(
        _typed_fields("bigint", "request_id"),
        _typed_fields("timestamp_ntz", "sent_at received_at"),
        _typed_fields("bigint", APPLICANT_KEY),
        _typed_fields("string", "payload"),
    ),
)

MODEL_RUNS = Table(
    "model_runs",
    _fields(
        _typed_fields("string", "run_id experiment"),
        _typed_fields("timestamp_ntz", "started_at"),
        _typed_fields("double", "base_margin"),
    ),
)

MODEL_FEATURES = Table(
    "model_features",
    _fields(
        _typed_fields("string", "run_id"),
        _typed_fields("bigint", "feature_no"),
        _typed_fields("string", "feature_name kind input_column"),
        _typed_fields("double", "fill_value"),
        _typed_fields("array<string>", "levels"),
    ),
)

MODEL_NODES = Table(
    "model_nodes",
    _fields(
        _typed_fields("string", "run_id"),
        _typed_fields("bigint", "tree_no node_no feature_no"),
        _typed_fields("double", "threshold"),
        _typed_fields("bigint", "left_node right_node"),
        _typed_fields("double", "leaf_value cover"),
    ),
)

MODEL_FACTS = Table(
    "model_facts",
    _fields(
        _typed_fields("string", "run_id section name"), _typed_fields("double", "value")
    ),
)
