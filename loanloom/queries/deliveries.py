"""Validate and merge a delivery whose files were landed in the `csv_lines` table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from loanloom.frames import unpivot_table
from loanloom.ml import NeverEmployedFlag, SparseColumnFilter, SparseColumnFilterModel
from loanloom.operators.leakage import leakage_by_file
from loanloom.operators.matrix import filter_labelled
from loanloom.operators.quality import check_schema_conformance
from loanloom.plans import merging
from loanloom.plans.ingest import ParquetFolder, load_delivery
from loanloom.session import run_concurrently
from loanloom.sources.catalog import APPLICANT_KEY, APPLICATIONS, BUREAU, CSV_LINES
from loanloom.sources.delivery import ANY_FILE, SOURCES, Delivery, Source, sources_of
from loanloom.sources.storage import create_scratch_folder
from loanloom.sources.tables import read_repartitioned, read_table, overwrite_table


def _load_delivery(
    spark: SparkSession, data_dir: str, sources: Sequence[Source] = SOURCES
) -> Delivery:
    lines = read_repartitioned(spark, data_dir, CSV_LINES, "file_id", "line_no")
    return Delivery.from_line_table(lines, sources)


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivery's missing, invalid and overlong values for each column in the schema."""
    return check_schema_conformance(_load_delivery(spark, data_dir))


def union_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union labelled and unlabelled applications by column name and return the table unpivoted."""
    output_dir = create_scratch_folder(spark, "tables")
    delivery = _load_delivery(spark, data_dir, sources_of(APPLICATIONS))
    report = load_delivery(
        delivery, ParquetFolder(spark, output_dir), output_dir, [APPLICATIONS]
    )
    overwrite_table(report, f"{output_dir}/load_report")
    return unpivot_table(read_table(spark, output_dir, APPLICATIONS), [APPLICANT_KEY])


def file_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag columns with possible target leakage in each landed file, regardless of file name."""
    flags = leakage_by_file(_load_delivery(spark, data_dir, [ANY_FILE]))
    return flags.withColumnRenamed("source_file", "file_id")


def replay_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save two cleaning stages fitted on existing applications and apply them to the delivery."""
    output_dir = create_scratch_folder(spark, "cleaning")
    labelled_df = filter_labelled(read_table(spark, data_dir, APPLICATIONS))
    flag_stage = NeverEmployedFlag()
    flag_stage.save(f"{output_dir}/flag")
    SparseColumnFilter().fit(flag_stage.transform(labelled_df)).save(
        f"{output_dir}/filter"
    )

    sources = sources_of(APPLICATIONS)
    df = _load_delivery(spark, data_dir, sources).typed(sources)
    df = NeverEmployedFlag.load(f"{output_dir}/flag").transform(df)
    df = SparseColumnFilterModel.load(f"{output_dir}/filter").transform(df)
    return unpivot_table(
        overwrite_table(df, f"{output_dir}/applications"), [APPLICANT_KEY]
    )


def upsert_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert delivered applications into the existing ones and return the result unpivoted."""
    store = merging.ApplicationStore(
        spark, create_scratch_folder(spark, "applications")
    )
    delivery, _ = run_concurrently(
        spark,
        lambda: _load_delivery(spark, data_dir, sources_of(APPLICATIONS)),
        lambda: store.start(read_table(spark, data_dir, APPLICATIONS)),
    )
    store.merge(delivery)
    unpivoted_df = unpivot_table(
        store.applications.read(), [APPLICANT_KEY, "merge_action"]
    )
    return unpivoted_df.selectExpr("* EXCEPT (merge_action)", "merge_action")


def refresh_bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a delivery and return the bureau features, marking affected rows as `refreshed`."""
    store = merging.BureauStore(spark, create_scratch_folder(spark, "bureau"))
    delivery, _ = run_concurrently(
        spark,
        lambda: _load_delivery(spark, data_dir, sources_of(BUREAU)),
        lambda: store.start(read_table(spark, data_dir, BUREAU)),
    )
    affected_keys = store.merge(delivery).selectExpr(APPLICANT_KEY, "true AS refreshed")
    return (
        store.features.read()
        .join(affected_keys, APPLICANT_KEY, "left")
        .fillna({"refreshed": False})
    )
