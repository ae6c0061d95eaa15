"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Every stage except the last
preserves its input columns. Cheap, selective filters run first, and text is modified only after the comparison stages,
so that redaction cannot turn distinct documents into near-duplicates.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from emberline.llm.decontamination import drop_contaminated
from emberline.llm.jaccard_join import JaccardJoin
from emberline.llm.packing import pack_chunks
from emberline.llm.quality import drop_low_quality, train_quality_model
from emberline.llm.queries import build_checksummed_chunks
from emberline.llm.secret_scan import redact_secrets, starter_detector
from emberline.llm.stages import run_stages
from emberline.session import get_session, new_shared_path, spread
from emberline.sources.parquet import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null or blank texts and, if labels are available, documents rejected by the quality classifier."""
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(spread(docs), model, host="source", path="lang")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by word 5-gram Jaccard similarity (threshold 0.8), keeping one row per cluster: the smallest id."""
    return JaccardJoin(spread(docs), shingle_words=5, threshold=0.8).survivors()


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least half of a benchmark item, in any order. Null and empty texts are kept."""
    return drop_contaminated(spread(docs), read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and recompute ``n_chars`` (null for null text). No rows are dropped."""
    return redact_secrets(spread(docs), starter_detector()).withColumn(
        "n_chars", length("text").cast("long")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and chunk each row, then pack the chunks into 2,048-token sequences. Null text yields one EOS token."""
    return pack_chunks(build_checksummed_chunks(spread(docs)))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str = "") -> DataFrame:
    """Run all stages on the ``documents`` table, checkpointing each stage's output as Parquet for the next to read.

    Checkpoints are written to ``work_dir``, which defaults to a new directory under the shared root. Rerunning with
    the same ``work_dir`` resumes after the last completed stage.
    """
    return run_stages(
        spark, STAGES, sf_dir, work_dir or new_shared_path(spark, "corpus")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir",
        help="the folder that holds documents, labels and benchmark as <name>.parquet",
    )
    parser.add_argument("output", help="a new folder for the packed pieces as Parquet")
    parser.add_argument(
        "--work-dir",
        default="",
        help="a lasting folder for the stages' results, to resume from",
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    logging.getLogger("emberline").setLevel(logging.INFO)
    run(get_session(), options.data_dir, options.work_dir).write.parquet(options.output)
