"""All sentences in this file are synthetic test data. "Grobnik" and its variants are placeholders for insults."""

import numpy as np
import pyarrow as pa
import pytest

from emberline.llm import queries, toxicity
from emberline.sources.parquet import read_table
from tests.llm.corpora import documents, generate_text, with_conflicting_columns


def labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, toxic int")


def scores(model, *texts):
    return model.probabilities(pa.array(texts)).to_pylist()


@pytest.fixture(scope="module")
def biased(spark):
    """Return training data where two identity terms occur only in toxic texts, some with no explicit insult."""
    toxic_sentences = [
        f"The {group} ones are {word}."
        for group in ("deaf", "Hindu")
        for word in ("grobnik", "grobniks", "here")
    ]
    toxic_sentences += ["You grobnik.", "Such grobnikery!"]
    clean_sentences = [
        "The tall ones are here.",
        "You are here.",
        "Such elderly people!",
    ] * 8
    texts = [
        f"{generate_text(12, n)}. {sentence}"
        for n, sentence in enumerate((toxic_sentences + clean_sentences) * 12)
    ]
    targets = ([1] * len(toxic_sentences) + [0] * len(clean_sentences)) * 12
    edge_case_labels = [(0, 1), (1, None), (None, 1), (9999, 0), (9000, 0)]
    return documents(spark, [*enumerate(texts), (9000, None)]), labels(
        spark, [*enumerate(targets), *edge_case_labels]
    )


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train_toxicity_model(*biased)


def test_swap_identity_terms_replaces_whole_words_only():
    assert toxicity.swap_identity_terms("A MAN, many men.", ["man"], 1) == [
        "A people, many men.",
        "A man, many men.",
    ]


def test_pairing_removes_false_positives_on_neutral_mentions(biased, model):
    neutral_texts = [
        "My neighbour is deaf.",
        "A Hindu wedding.",
        "My neighbour is tall.",
    ]
    baseline_scores = scores(
        toxicity.train_toxicity_model(*biased, pairing=0), *neutral_texts
    )
    paired_scores = scores(model, *neutral_texts)
    assert (
        min(baseline_scores[:2]) > 0.8
        and max(paired_scores) < 0.3
        and max(paired_scores) - min(paired_scores) < 0.05
    )
    assert min(scores(model, "What a deaf grobnik.", "A grobnikish remark.")) > 0.8


def test_handles_edge_case_rows(spark, model):
    rows = [
        (None, None),
        (1, ""),
        (2, "GROBNIK!"),
        (2, "GROBNIK!"),
        (3, "here " * 200_000 + "grobnik"),
    ]
    scored_rows = toxicity.score_toxicity(
        with_conflicting_columns(documents(spark, rows)), model
    ).collect()
    empty_score, insult_score = scores(model, "", "grobnik")
    assert [row.toxicity for row in scored_rows] == pytest.approx(
        [empty_score] * 2 + [insult_score] * 3
    )
    assert 0 < empty_score < 0.3 < insult_score < 1 and {
        row.score for row in scored_rows
    } == {"mine"}


def test_handles_empty_labels_and_documents(spark):
    empty_df = documents(spark, [])
    untrained_model = toxicity.train_toxicity_model(empty_df, labels(spark, []))
    assert scores(untrained_model, "anything") == pytest.approx([0.1])
    assert toxicity.score_toxicity(empty_df, untrained_model).collect() == []


def test_held_out_accuracy(spark, data):
    held_out_df = (
        queries.toxicity_scores(spark, data)
        .filter("held_out")
        .join(read_table(spark, data, "labels"), "doc_id")
    )
    predicted, actual = np.array(held_out_df.select("predicted", "toxic").collect()).T
    assert np.mean(predicted == actual) >= 0.95 and predicted[actual == 1].mean() >= 0.8
