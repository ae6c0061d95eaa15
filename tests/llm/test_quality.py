import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit, when

from emberline.llm import quality, queries
from emberline.llm.logistic import LogisticModel
from emberline.llm.url_filter import extract_host, extract_path_segments
from emberline.sources.parquet import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMN_NAMES,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_rows, disable_broadcast_joins

GOOD, BAD, UNCLEAR = "aaaa", "AAAA", "aaAA"


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def by_case():
    """Return a model that scores lowercase text near 1, uppercase text near 0 and an even mix at 0.5."""
    weights = np.zeros(quality.measure(pa.array([""]))[0].shape[1])
    weights[:2] = 12, -12
    return quality.QualityModel(LogisticModel(weights, 0.0), 0.0)


def test_ambiguous_documents_follow_site_prior_weighted_by_sample_size(spark, by_case):
    site_counts = {
        "good.test/a": (60, 1),
        "spam.test/a": (1, 60),
        "small.test/a": (0, 2),
        "new.test/a": (0, 0),
    }
    site_counts |= {
        "mixed.test/docs": (40, 1),
        "mixed.test/ads": (1, 40),
        "good.test/new": (0, 0),
    }
    rows = [
        (url, text)
        for url, (n_good, n_bad) in site_counts.items()
        for text in [GOOD] * n_good + [BAD] * n_bad + [UNCLEAR]
    ]
    docs_df = spark.createDataFrame(rows, "url string, text string")
    url = col("url")
    scored_rows = quality.score_quality(
        docs_df, by_case, extract_host(url), extract_path_segments(url)[0]
    ).collect()
    ambiguous_scores = {
        row.url: row.quality for row in scored_rows if row.text == UNCLEAR
    }
    assert (
        ambiguous_scores["spam.test/a"] < 0.1 < ambiguous_scores["small.test/a"] < 0.4
    )
    assert ambiguous_scores["new.test/a"] == pytest.approx(0.5, abs=0.02)
    assert (
        ambiguous_scores["mixed.test/ads"] < 0.1
        and min(ambiguous_scores["mixed.test/docs"], ambiguous_scores["good.test/new"])
        > 0.9
    )
    assert all(
        row.keep == (row.text == GOOD) for row in scored_rows if row.text != UNCLEAR
    )


def test_host_shrinkage_matches_true_beta_prior(spark, by_case):
    rng = np.random.default_rng(0)
    good_counts = rng.binomial(20, rng.beta(7, 3, size=600))
    rows = [
        (host, text)
        for host, n in enumerate(good_counts)
        for text in [GOOD] * n + [BAD] * (20 - n) + [None]
    ]
    with disable_broadcast_joins(spark):
        scored_df = quality.score_quality(
            spark.createDataFrame(rows, "host int, text string"),
            by_case,
            "host",
            lit(""),
        )
        priors = dict(
            scored_df.filter("text IS NULL").select("host", "host_prior").collect()
        )
    assert [priors[host] for host in range(600)] == pytest.approx(
        (good_counts + 7) / 30, abs=0.03
    )


def test_held_out_accuracy(spark, data):
    docs_df = read_table(spark, data, "documents")
    labels_df = read_table(spark, data, "labels")
    model = quality.train_quality_model(docs_df, labels_df.filter("doc_id % 3 != 0"))
    scored_df = quality.score_quality(docs_df, model, "source", "lang").select(
        "doc_id", "keep"
    )
    held_out_rows = scored_df.join(
        labels_df.filter("doc_id % 3 = 0"), "doc_id"
    ).collect()
    assert np.mean([row.keep == bool(row.quality) for row in held_out_rows]) >= 0.97
    assert queries.document_quality(spark, data).count() == docs_df.count()


def test_handles_edge_case_rows(spark):
    good_rows = [(n, generate_text(20 + 9 * n, n)) for n in range(20)]
    bad_rows = [(100 + n, "BUY!!! " * (9 + 9 * n)) for n in range(20)]
    expected_rows = [
        *good_rows,
        *good_rows[:2],
        (None, generate_text(60, 50)),
        (30, generate_text(30_000, 51)),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [*expected_rows, *bad_rows, (31, None), (32, ""), (33, " \n")])
    )
    label_rows = [(n, int(n < 100)) for n, _ in good_rows + bad_rows] + [
        (0, 1),
        (1, None),
        (None, 1),
        (2, 7),
        (31, 1),
        (999, 0),
    ]
    model = quality.train_quality_model(docs_df, labels(spark, label_rows))
    result_df = quality.drop_low_quality(
        docs_df, model, when(col("doc_id") % 2 == 0, "even"), lit(None)
    )
    assert_rows(
        result_df,
        [(*row, *["mine"] * len(CONFLICTING_COLUMN_NAMES)) for row in expected_rows],
    )


def test_handles_empty_labels_and_documents(spark):
    docs_df = documents(spark, [(1, "text"), (2, "!!!")])
    model = quality.train_quality_model(docs_df, labels(spark, []))
    assert_rows(quality.drop_low_quality(docs_df, model, "doc_id", "doc_id"), docs_df)
    assert (
        quality.score_quality(docs_df.limit(0), model, "doc_id", "doc_id").collect()
        == []
    )
