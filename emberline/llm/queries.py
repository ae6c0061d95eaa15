"""Predefined report queries. Each applies one operator to a whole table in ``data_dir``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_size,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)

from emberline.llm import chat, packing, quality, toxicity
from emberline.llm.decontamination import find_contamination
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.neighbour_search import VectorIndex
from emberline.llm.substring_dedup import remove_repeated_passages
from emberline.session import spread
from emberline.sources.parquet import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "documents"))


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours, by inner product, of each embedding whose id is a multiple of ``query_every``."""
    vectors = read_table(spark, data_dir, "embeddings")
    return VectorIndex(vectors).search(
        vectors.filter(col("vec_id") % query_every == 0), k
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, min_bytes: int = 50
) -> DataFrame:
    """Report how much of each document duplicates an earlier one, with a digest of the deduplicated text."""
    return remove_repeated_passages(read_documents(spark, data_dir), min_bytes).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, min_coverage: float = 0.5
) -> DataFrame:
    """Report whether each document contains benchmark items, how many, and their maximum coverage."""
    docs = read_documents(spark, data_dir)
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(docs, benchmark, min_coverage=min_coverage).select(
        "doc_id",
        "contaminated",
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("coverage"),
        size("matches").cast("long").alias("n_items"),
        to_json("matches").alias("evidence"),
    )


def similar_documents(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.9
) -> DataFrame:
    """Return each document's shingle count and the smallest id in its connected component of similar documents."""
    return JaccardJoin(
        read_documents(spark, data_dir), shingle_words, threshold
    ).components()


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Expand conversations into training examples, and summarise each conversation by parsing them back.

    The turns come from its longest example and the trainable text from all the loss masks, so the digests verify that
    nothing was dropped, injected or trained on twice. ``formatted_chars`` is the total length of its examples.
    """
    examples_df = chat.build_prefix_target_examples(turns, keep_unanswered=True)
    parsed_df = examples_df.withColumn(
        "turns", when(col("is_whole"), chat.parse_turns(col("text")))
    )
    lines = transform(
        "turns", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    summary_df = parsed_df.groupBy("conv_id").agg(
        F.max(array_size("turns")).cast("long").alias("n_turns"),
        F.max(sha2(array_join(lines, ""), 256)).alias("turns_sha256"),
        sort_array(
            collect_list(struct("n_turns", chat.trainable_text().alias("text")))
        ).alias("replies"),
        F.sum(length("text")).alias("formatted_chars"),
        count_if("is_trainable").alias("n_examples"),
    )
    loss_text = array_join("replies.text", "")
    loss_cols = length(loss_text).cast("long").alias("loss_chars"), sha2(
        loss_text, 256
    ).alias("loss_sha256")
    return summary_df.select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        *loss_cols,
        "formatted_chars",
        "n_examples",
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. These documents have no URL, so source and language are used as host and path."""
    docs = read_documents(spark, data_dir)
    model = quality.train_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored_df = quality.score_quality(docs, model, host="source", path="lang")
    return scored_df.select(
        "doc_id", "keep", "quality", "text_score", "host_prior", "path_prior"
    )


def build_checksummed_chunks(
    docs: DataFrame, tokenizer_dir: str = "", capacity: int = 2048
) -> DataFrame:
    """Tokenise and chunk ``docs``, and checksum each chunk's ids. The directory defaults to ``$TOKENIZER_DIR``."""
    chunks = packing.tokenize_and_chunk(
        docs,
        f"{tokenizer_dir or os.environ['TOKENIZER_DIR']}/{TOKENIZER_FILE}",
        capacity,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str = "", capacity: int = 2048
) -> DataFrame:
    """Return the sequence id and offset of every chunk of every tokenised document."""
    chunks = build_checksummed_chunks(
        read_documents(spark, data_dir), tokenizer_dir, capacity
    )
    return packing.pack_chunks(chunks.drop("ids"), capacity)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.3
) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 25% holdout set."""
    docs = read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    model = toxicity.train_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= threshold).cast("int").alias("predicted"),
    )
