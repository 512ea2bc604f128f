"""Audits of group fairness, gender counterfactuals and individual fairness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from loanloom.frames import aggregate
from loanloom.functions.risk import DEFAULT_BANDS, RiskBands, margin_to_probability
from loanloom.models.run import ModelRun
from loanloom.operators.model_reports import by_segment
from loanloom.operators.neighbours import find_nearest_cross_group_neighbours
from loanloom.operators.ordering import with_percentile_ranks
from loanloom.operators.scoring import Scenario, predict_scenario_margins, score
from loanloom.sources.catalog import APPLICANT_KEY, LABEL
from loanloom.sources.storage import checkpoint_frame

PROTECTED_ATTRIBUTES = {
    "gender": "code_gender",
    "age": "floor(days_birth / -3650) * 10",
}
PROFILE_COLUMNS = ("amt_income_total", "amt_credit", "amt_annuity", "ext_source_2")

_HAS_BINARY_GENDER = "code_gender IN ('F', 'M')"

# (rate column, column for its gap to the overall rate, denominator population)
_FLAG_RATES = (
    ("flag_rate", "flag_rate_gap", "rows"),
    ("true_positive_rate", "tpr_gap", "defaults"),
    ("false_positive_rate", "fpr_gap", "repaid"),
)
_POPULATION_FILTERS = {
    "rows": "true",
    "defaults": f"{LABEL} = 1",
    "repaid": f"{LABEL} = 0",
}


def compute_group_fairness(
    labelled_df: DataFrame, run: ModelRun, bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Compute demographic parity and equalised odds for the HIGH band, by gender and age decade."""
    scored_df = score(labelled_df, run, [LABEL, "code_gender", "days_birth"], bands)
    aggregations = {}
    for name, condition in _POPULATION_FILTERS.items():
        aggregations[f"n_{name}"] = f"count_if({condition})"
        aggregations[f"flagged_{name}"] = (
            f"count_if({condition} AND risk_band = 'HIGH')"
        )
    group_keys = ["attribute", "group_name"]
    counts_df = aggregate(
        by_segment(scored_df, PROTECTED_ATTRIBUTES, *group_keys),
        group_keys,
        aggregations,
    )

    def rate_expr(population: str) -> str:
        return f"try_divide(flagged_{population}, n_{population})"

    def overall_rate_expr(population: str) -> str:
        window = "OVER (PARTITION BY attribute)"
        return f"try_divide(sum(flagged_{population}) {window}, sum(n_{population}) {window})"

    return counts_df.selectExpr(
        *group_keys,
        "n_rows",
        "n_defaults",
        *(f"{rate_expr(population)} AS {name}" for name, _, population in _FLAG_RATES),
        *(
            f"{rate_expr(population)} - {overall_rate_expr(population)} AS {gap}"
            for _, gap, population in _FLAG_RATES
        ),
    )


def score_gender_counterfactual(
    features_df: DataFrame, run: ModelRun, bands: RiskBands = DEFAULT_BANDS
) -> DataFrame:
    """Return each applicant's score and risk band before and after flipping only their gender."""
    counterfactual = Scenario(
        run, {"code_gender": "translate(code_gender, 'FM', 'MF')"}
    )
    margins_df = predict_scenario_margins(
        features_df.filter(_HAS_BINARY_GENDER),
        [Scenario(run), counterfactual],
        [APPLICANT_KEY, "code_gender"],
    )
    return (
        margins_df.withColumn(
            "default_probability", margin_to_probability("margins[0]")
        )
        .withColumn("risk_band", bands.of("default_probability"))
        .withColumn("flipped_probability", margin_to_probability("margins[1]"))
        .withColumn("flipped_band", bands.of("flipped_probability"))
        .selectExpr("* EXCEPT (margins)", "risk_band != flipped_band AS band_changed")
    )


def compute_similar_profile_gaps(
    features_df: DataFrame, run: ModelRun, columns: Sequence[str] = PROFILE_COLUMNS
) -> DataFrame:
    """Compare each applicant's score with that of their nearest neighbour of the other gender.

    Distance is measured between financial profiles with one percentile rank per column (the share
    of applicants with a smaller value), which puts amounts and scores on the same scale.
    Applicants with missing profile values are excluded.
    """
    eligible_df = features_df.filter(_HAS_BINARY_GENDER).dropna(subset=list(columns))
    passthrough_exprs = [
        f"{APPLICANT_KEY} AS id",
        "code_gender = 'F' AS side",
        *columns,
    ]
    scored_df = score(eligible_df, run, passthrough_exprs).select(
        "id", "side", "default_probability", *columns
    )
    profiles_df = with_percentile_ranks(checkpoint_frame(scored_df), columns, "point")
    pairs_df = find_nearest_cross_group_neighbours(
        profiles_df.withColumnRenamed("default_probability", "value")
    )
    return pairs_df.selectExpr(
        f"id AS {APPLICANT_KEY}",
        "neighbour_id",
        "distance",
        "value AS default_probability",
        "value - neighbour_value AS probability_gap",
    )
