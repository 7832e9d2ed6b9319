"""Entry points that run the corpus operators with production settings, given a Spark session and a data directory.

The directory contains ``documents`` (doc_id, text), ``labels`` (doc_id, quality, toxic) and ``benchmark``
(item_id, text).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    zeroifnull,
)

from stallhouse.llm.decontamination import benchmark_overlaps
from stallhouse.llm.expressions import text_or_empty
from stallhouse.llm.jaccard_join import JaccardJoin
from stallhouse.llm.labels import in_fold
from stallhouse.llm.licenses import scan_licenses
from stallhouse.llm.packing import tokenize_and_chunk, pack_chunks
from stallhouse.llm.quality_classifier import train_quality_model, with_quality_score
from stallhouse.llm.quality_rules import classify_with_learned_rules
from stallhouse.llm.repeats import remove_repeats
from stallhouse.llm.token_store import (
    compute_checksums,
    read_token_store,
    write_token_store,
)
from stallhouse.llm.tokenization import tokenizer_file
from stallhouse.llm.toxicity import train_toxicity_model, with_toxicity_score
from stallhouse.scratch import create_temp_folder
from stallhouse.sources.files import escape_glob_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob_path(f"{data_dir}/{name}.parquet"))


def read_labels(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    """Read ``doc_id`` and the ``kind`` column, aliased to ``label``, from the labels table."""
    return read_table(spark, data_dir, "labels").select(
        "doc_id", col(kind).alias("label")
    )


def quality_held_out() -> Column:
    """Return a predicate for the third of the documents held out to evaluate the quality classifier."""
    return in_fold(1, 3)


def _select_predictions(
    scored_docs: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scored_docs.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, whether it is kept, and the learned rule that rejects it, if any."""
    classified = classify_with_learned_rules(
        read_table(spark, data_dir, "documents"),
        read_labels(spark, data_dir, "quality"),
    )
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return classified.select("doc_id", *count_cols, "base_failed", "kept", "rule")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being good, using a classifier trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs, read_labels(spark, data_dir, "quality").filter(~quality_held_out())
    )
    return _select_predictions(with_quality_score(docs, model), quality_held_out(), 0.5)


def stored_token_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a temporary token store and read back each one's position, length and checksum."""
    path = create_temp_folder(spark, "token-store")
    write_token_store(
        read_table(spark, data_dir, "documents"), path, tokenizer_file(), end_id=0
    )
    return compute_checksums(read_token_store(spark, path))


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 400-byte substrings and return per-document removal counts and a hash of the remaining text.

    ``n_passage_bytes`` counts the bytes in repeated passages of 50 words or more, which may be under 400 bytes long.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(docs, min_length=400, passage_words=50)
    passage_bytes = aggregate(
        "passages", lit(0), lambda total, span: span["end"] - span["start"] + total
    )
    n_bytes = octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        passage_bytes.cast("long").alias("n_passage_bytes"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, using language models trained without the ``held_out`` labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    model = train_toxicity_model(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _select_predictions(with_toxicity_score(docs, model), held_out, 0.3)


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a Jaccard similarity of at least 0.8 on five-word shingles."""
    return JaccardJoin(
        read_table(spark, data_dir, "documents"), width=5, percent=80
    ).components()


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position and token id checksum."""
    chunks = tokenize_and_chunk(
        read_table(spark, data_dir, "documents"), tokenizer_file(), end_id=2
    )
    return pack_chunks(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains a benchmark passage, how many items it matches, and the best match."""
    overlaps = benchmark_overlaps(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    best_match = array_max(arrays_zip("overlaps.matched_words", "overlaps.item_id"))
    return overlaps.select(
        "doc_id",
        (size("overlaps") > 0).alias("contaminated"),
        size(array_distinct("overlaps.item_id")).cast("long").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        zeroifnull(best_match["matched_words"]).cast("long").alias("matched_words"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence phrase matches, all its licence labels, and its highest detection confidence."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.start").cast("long").alias("first_word"),
        array_max("phrases.start").cast("long").alias("last_word"),
        format_labels(col("phrases.label")).alias("base_labels"),
        format_labels(concat("phrases.label", "detections.label")).alias("labels"),
        zeroifnull(array_max("detections.confidence")).alias("score"),
    )
