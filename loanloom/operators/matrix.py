"""The feature matrix: each application with its history features and domain features."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.frames import aggregate, union_all
from loanloom.functions.derived import with_domain_features
from loanloom.functions.missing import normalize_numeric_columns
from loanloom.operators.joins import lookup_join
from loanloom.operators.rollups import HISTORY_FEATURES, ROLLUPS
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS, IS_LABELLED
from loanloom.sources.tables import TableLoader


def filter_labelled(applications: DataFrame) -> DataFrame:
    """Return the applications whose outcome is known."""
    return applications.filter(IS_LABELLED)


def build_application_features(loader: TableLoader) -> DataFrame:
    """Return every application, labelled or not, with 46 history and 9 domain features.

    Each table is shuffled once, by applicant: the join reuses the partitioning of the rollups.
    If an applicant has no rows in a history table, its features are null, including the counts.
    """
    return join_history_features(loader(APPLICATIONS), build_history_features(loader))


def join_history_features(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Left-join the history features to the applications and add the domain features."""
    joined = normalize_numeric_columns(applications).join(
        history.hint("merge"), APPLICANT_KEY, "left"
    )
    return with_domain_features(joined)


def build_record_features(loader: TableLoader) -> DataFrame:
    """Like `build_application_features`, for delivered records with duplicate or null keys.

    Any number of records may share a key, so history is added with a skew-tolerant lookup join.
    """
    records = normalize_numeric_columns(loader(APPLICATIONS))
    return with_domain_features(
        lookup_join(records, build_history_features(loader), [APPLICANT_KEY])
    )


def feature_matrix(loader: TableLoader) -> DataFrame:
    """Build the training table: the labelled applications with all their features."""
    return filter_labelled(build_application_features(loader))


def build_history_features(
    loader: TableLoader, applicants: DataFrame | None = None
) -> DataFrame:
    """Build the 46 history features of applicants with history, optionally only for `applicants`.

    Each rollup has at most one row per applicant, so a union followed by an aggregation by
    applicant is equivalent to a full outer join, without the sorts or another shuffle.
    """
    unioned = union_all(
        rollup.of(loader(rollup.table), applicants) for rollup in ROLLUPS
    )
    return aggregate(
        unioned, [APPLICANT_KEY], {name: f"max({name})" for name in HISTORY_FEATURES}
    )
