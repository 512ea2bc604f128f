"""Cleaning and encoding queries: single steps on applications, end to end on the feature matrix.

The single steps are fitted on the labelled applications and applied to all applications.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import (
    aggregate,
    get_numeric_columns,
    create_small_df,
    unpivot_table,
    get_string_columns,
    union_all,
)
from loanloom.functions import missing
from loanloom.operators.categories import sparse_one_hot_encode, ordinal_encode
from loanloom.operators.matrix import feature_matrix, filter_labelled
from loanloom.operators.preprocessing import (
    BINARY_COLUMNS,
    NON_FEATURE_COLUMNS,
    cleaned,
    count_missing,
    unpivot_encoded,
    fit_encoding,
    impute_with_medians,
)
from loanloom.operators.quantiles import approximate_medians
from loanloom.operators.split import fit_split
from loanloom.plans.features import (
    prepare_design,
    write_design_matrix,
    write_feature_matrix,
)
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS, LABEL
from loanloom.sources.registry import save_encoding
from loanloom.sources.storage import create_scratch_folder
from loanloom.sources.tables import (
    read_repartitioned,
    read_table,
    scratch_table,
    make_table_loader,
)


def replace_sentinel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the never-employed sentinel in `days_employed` and flag the affected rows."""
    applications = missing.replace_sentinel(read_table(spark, data_dir, APPLICATIONS))
    return applications.select(APPLICANT_KEY, "days_employed", "days_employed_anom")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the applications without sparse columns and return missing-value stats per column."""
    applications = read_repartitioned(spark, data_dir, APPLICATIONS, APPLICANT_KEY)
    columns = [name for name in applications.columns if name not in NON_FEATURE_COLUMNS]
    missing_stats = count_missing(filter_labelled(cleaned(applications)), columns)
    sparse_columns = missing_stats.sparse_columns()
    scratch_table(applications.drop(*sparse_columns), "dense-applications")
    return create_small_df(
        spark,
        [
            (name, n, missing_stats.share(name), name in sparse_columns)
            for name, n in missing_stats.n_missing.items()
        ],
        "column_name string, n_missing bigint, missing_share double, is_dropped boolean",
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric columns with exact medians, write the result and return it unpivoted."""
    imputed = impute_with_medians(
        read_repartitioned(spark, data_dir, APPLICATIONS, APPLICANT_KEY)
    ).drop(LABEL)
    return unpivot_table(
        scratch_table(imputed, "filled-applications"), [APPLICANT_KEY]
    ).drop("text_value")


def encode_binary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode the four binary string columns, using the mode if missing and -1 if unseen."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    return ordinal_encode(
        applications, filter_labelled(applications), BINARY_COLUMNS, [APPLICANT_KEY]
    )


def encode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode non-binary string columns in sparse form, with at most 20 indicators each."""
    applications = read_table(spark, data_dir, APPLICATIONS)
    columns = get_string_columns(applications, BINARY_COLUMNS)
    return sparse_one_hot_encode(
        applications, filter_labelled(applications), columns, [APPLICANT_KEY]
    )


def fit_preprocessor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the encoding on the feature matrix's train split, save it and list its features."""
    output_dir = create_scratch_folder(spark, "encoding")
    matrix = write_feature_matrix(make_table_loader(spark, data_dir), output_dir)
    encoding = fit_encoding(fit_split(matrix).rows_of(matrix, "train"))
    save_encoding(spark, encoding, f"{output_dir}/encoding")
    saved_encoding = spark.read.parquet(f"{output_dir}/encoding")
    stored_levels = [
        spark.read.parquet(feature.level_table).selectExpr(
            f"{feature_no}L AS feature_no", "level"
        )
        for feature_no, feature in enumerate(encoding)
        if feature.level_table
    ]
    levels = union_all(
        [
            saved_encoding.selectExpr("feature_no", "explode(levels) AS level"),
            *stored_levels,
        ]
    )
    agg_exprs = {"level_list": "array_join(sort_array(collect_list(level)), '|')"}
    level_lists = aggregate(levels, ["feature_no"], agg_exprs)
    return (
        saved_encoding.drop("levels")
        .join(level_lists, "feature_no", "left")
        .fillna({"level_list": ""})
    )


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the design matrix for all splits and return it unpivoted, omitting zero indicators."""
    output_dir = create_scratch_folder(spark, "design")
    design = prepare_design(
        write_feature_matrix(make_table_loader(spark, data_dir), output_dir)
    )
    return unpivot_encoded(
        write_design_matrix(design, output_dir), design.encoding
    ).select(APPLICANT_KEY, "feature_no", "split_name", "feature_name", "feature_value")


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each numeric feature's median in one pass, with at most 0.05% rank error."""
    matrix = feature_matrix(make_table_loader(spark, data_dir))
    columns = get_numeric_columns(matrix, NON_FEATURE_COLUMNS)
    return approximate_medians(missing.replace_sentinel(matrix), columns)
