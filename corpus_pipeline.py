"""Prepare documents for training: filter, deduplicate, decontaminate and pack them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm import decontamination, line_dedup, packing, quality, similarity_join
from carelens.llm.language_mixture import held_out
from carelens.llm.tables import written
from carelens.sources.tables import read_table


def _with_rest(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and all other columns in one, so that no name of theirs meets an operator's own."""
    return docs.select("doc_id", "text", F.struct(F.lit(True).alias("present"), *(F.col(c) for c in docs.columns if c not in ("doc_id", "text"))).alias("rest"))


def _as_before(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from rows that ``_with_rest`` made."""
    return rows.select(*(F.col(c) if c in ("doc_id", "text") else F.col("rest").getField(c).alias(c) for c in docs.columns))


def accept_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the classifier rejects; it learns from four fifths of the labels."""
    model = quality.train(docs, read_table(spark, data_dir, "labels").filter(~held_out()))
    return _as_before(quality.score_quality(_with_rest(docs), model).filter("predicted = 1"), docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that earlier documents hold, and documents of which nothing is left then."""
    kept = line_dedup.drop_repeated_lines(_with_rest(docs)).filter("n_dropped = 0 or trim(text) <> ''")
    lines = _as_before(kept, docs)
    return lines.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else lines


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain items of the benchmark."""
    return decontamination.decontaminate(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; each one's result is written before the next starts."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
