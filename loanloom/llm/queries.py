"""Queries that run the corpus operators with default settings on a session and data directory."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanloom.llm.chat import format_chats, parse_turns, extract_loss_text
from loanloom.llm.columns import expand_struct
from loanloom.llm.exact_dedup import DigestIndex
from loanloom.llm.jaccard_join import similarity_groups
from loanloom.llm.language_id import train_classifier
from loanloom.llm.licenses import scan_licenses
from loanloom.llm.line_dedup import remove_boilerplate
from loanloom.llm.lm_scoring import MaxentModel
from loanloom.llm.mixing import SourceMixer
from loanloom.llm.multi_index import MultiIndex
from loanloom.llm.packing import pack_documents
from loanloom.sources.storage import create_scratch_folder, size_in_bytes

SQL_FOLDER = Path(__file__).parent / "sql"

# Spark's minimum file split size. With less data than this per core, some cores sit idle.
_MIN_SPLIT_BYTES = 4 * 1024 * 1024


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `documents` table, repartitioning if it has several splits but fewer than cores."""
    path = f"{data_dir}/documents.parquet"
    n_cores = spark.sparkContext.defaultParallelism
    docs = spark.read.parquet(path)
    if _MIN_SPLIT_BYTES < size_in_bytes(spark, path) < n_cores * _MIN_SPLIT_BYTES:
        return docs.repartition(n_cores, "doc_id")
    return docs


def held_out(n_folds: int) -> Column:
    """Flag one in `n_folds` documents as held out, by id checksum. Null ids are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(0)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, using a new digest index."""
    n_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    index = DigestIndex(spark, create_scratch_folder(spark, "digest-index"), n_buckets)
    return index.add(read_documents(spark, data_dir))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a classifier trained with a 20% holdout."""
    docs = read_documents(spark, data_dir)
    predictions = train_classifier(docs.filter(~held_out(5))).identify(docs)
    return predictions.select(
        "doc_id", held_out(5).alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a training order that covers every document, with temperature-scaled source weights.

    The most downweighted source is read exactly once; the others repeat to meet their weights.
    """
    mixer = SourceMixer(read_documents(spark, data_dir))
    weights = mixer.tempered_weights()
    mixed = mixer.mix(weights, total=mixer.covering_total(weights))
    schedule_cols = (
        "slot",
        "block_offset",
        "block",
        "release",
        "deadline",
        "epoch",
        "target_weight",
    )
    return mixed.select("doc_id", "source", *schedule_cols)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a model trained with a 10% holdout."""
    docs = read_documents(spark, data_dir)
    scores = MaxentModel.train(docs.filter(~held_out(10))).score(docs)
    return scores.select("doc_id", held_out(10).alias("held_out"), *scores.columns[1:])


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best licence match, its passage, and all matched licence names."""
    matches = F.col("license_matches")
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "license",
        "dice",
        F.get(matches, 0).passage.alias("passage"),
        F.array_join(F.sort_array(F.array_distinct(matches.license)), ",").alias(
            "all_licenses"
        ),
    )


def text_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove per-site boilerplate lines from each document, using `source` as the site."""
    cleaned = remove_boilerplate(read_documents(spark, data_dir), site="source")
    return cleaned.select("doc_id", "source", "text", "n_lines", "n_lines_dropped")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find five approximate nearest neighbours for each embedding whose id is a multiple of 50."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return MultiIndex(vectors).search(vectors.filter("vec_id % 50 = 0"), k=5)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents, using five-word shingles and a Jaccard threshold of 0.8."""
    return similarity_groups(read_documents(spark, data_dir))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each piece's position in the packed sequences and the checksum of its token ids."""
    pieces = pack_documents(read_documents(spark, data_dir))
    layout_cols = ("doc_tokens", "sequence_id", "offset", "context_size", "step_id")
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), *layout_cols
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then hash the turns and loss text parsed back from the output.

    Matching digests of the input confirm that formatting is lossless and the loss mask is correct.
    """
    text = F.col("text")
    parsed = F.struct(
        parse_turns(text).alias("turns"),
        extract_loss_text(text, F.col("loss_spans")).alias("loss"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return expand_struct(format_chats(turns), parsed).select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length(text).cast("bigint").alias("formatted_chars"),
        "n_messages",
    )
