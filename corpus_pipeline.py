"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage consumes the full output of the previous one. Its result is checkpointed to Parquet,
so losing an executor only requires recomputing the current stage.

All stages process texts without truncation, treat rows with a null id like any other, and return
no rows for empty input. All but the last pass extra columns through unchanged.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.jaccard_join import drop_near_duplicates
from loanloom.llm.language_id import train_classifier
from loanloom.llm.line_dedup import strip_boilerplate_before_dedup
from loanloom.llm.mixing import SourceMixer
from loanloom.llm.packing import pack_documents
from loanloom.llm.queries import read_documents
from loanloom.llm.workspace import Workspace
from loanloom.session import build_session


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on `lang` and drop texts unlikely to be in a known language.

    Null, empty and letterless texts are dropped, as are all rows if there are no training labels.
    Unlabelled rows are classified like the rest, and retained rows are unchanged.
    """
    return train_classifier(docs).keep_identified(docs)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove each source's boilerplate lines, counting a near-duplicate cluster as one page.

    No rows are dropped, and boilerplate-only texts are unchanged. `n_chars` is recomputed.
    """
    cleaned_df = strip_boilerplate_before_dedup(docs, site="source")
    return cleaned_df.withColumn("n_chars", F.length("text").cast("bigint"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents at a Jaccard threshold of 0.8, keeping the smallest id per cluster.

    Texts without words never match and are kept. Rows with the same id and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources, keeping smaller ones in full and temperature-sampling larger ones.

    No document is duplicated or modified. Rows with a null source are treated as their own source.
    """
    mixer = SourceMixer(docs)
    return mixer.select(mixer.tempered_weights())


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack documents into sequences of up to 1024 ids, treating null text as empty."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", drop_boilerplate),
    ("jaccard_join", drop_near_copies),
    ("source_mixing", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed segments."""
    workspace = Workspace(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = workspace.store(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument("data_dir", help="folder that holds documents.parquet")
    parser.add_argument("output_dir", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
