"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the directory containing the ``labels`` and ``benchmark``
tables. Its result is checkpointed to Parquet, so losing an executor only recomputes part of one stage.
All stages except the last preserve their input columns, regardless of name. No stage requires non-null or unique ids
or truncates text, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit, octet_length, regexp_count

from stallhouse.llm.decontamination import decontaminate
from stallhouse.llm.expressions import temp_column_name
from stallhouse.llm.jaccard_join import JaccardJoin
from stallhouse.llm.packing import tokenize_and_chunk, pack_chunks
from stallhouse.llm.quality_classifier import train_quality_model, with_quality_score
from stallhouse.llm.queries import quality_held_out, read_labels, read_table
from stallhouse.llm.repeats import without_repeats
from stallhouse.llm.storage import stored
from stallhouse.llm.tokenization import tokenizer_file

# A repeated passage is removed if it reaches either threshold. The suffix array finds passages averaging at least five
# bytes per word; shorter ones are found by word-level matching.
PASSAGE_BYTES, PASSAGE_WORDS = 400, 50


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents with a quality score of at least 0.5. Null and empty texts are scored by the bias term alone."""
    model = train_quality_model(
        docs, read_labels(spark, sf_dir, "quality").filter(~quality_held_out())
    )
    score_col = temp_column_name(docs, "score")
    return (
        with_quality_score(docs, model, score_col)
        .filter(col(score_col) >= 0.5)
        .drop(score_col)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Texts without words are always kept."""
    return JaccardJoin(docs, width=5, percent=80).one_per_component()


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated passages and update ``n_chars``. No rows are dropped, and null text stays null."""

    def meets_min_length(text: Column) -> Column:
        return (octet_length(text) >= PASSAGE_BYTES) | (
            regexp_count(text, lit(r"\S+")) >= PASSAGE_WORDS
        )

    deduped = without_repeats(
        docs,
        min_length=5 * PASSAGE_WORDS,
        only_if=meets_min_length,
        min_words=PASSAGE_WORDS,
    )
    if "n_chars" not in docs.columns:
        return deduped
    return deduped.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token ``ids`` and sequence position. Null or empty text yields only EOS."""
    return pack_chunks(
        tokenize_and_chunk(docs, tokenizer_file(), end_id=2).withColumn(
            "ids_crc32", crc32("ids")
        )
    )


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
