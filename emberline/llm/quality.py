"""Score document quality by combining a text classifier with a prior for the document's site.

The classifier uses text features only. Its probabilities are aggregated by host and by path, and each level's rate is
shrunk toward its parent: a path toward its host, a host toward the corpus. The shrinkage strength is estimated from the
between-group variance (a beta-binomial model, fitted by the method of moments). A document's prior is the leave-one-out
smoothed rate, and Bayes' rule combines the prior with the classifier's likelihood ratio.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, greatest, least, lit, log, struct

from emberline.functions.columns import as_column
from emberline.llm import arrays
from emberline.llm.frames import (
    labelled_sample,
    apply_text_udf,
    checkpoint_to_storage,
    with_group_aggregates,
)
from emberline.llm.logistic import LogisticModel
from emberline.llm.model_files import read_model, write_model
from emberline.llm.texts import TextBatch
from emberline.operators.joins import join_materialized
from emberline.session import unique_name

# Byte classes whose frequencies are used as features. All other ASCII characters form an extra class, the symbols.
_LETTERS = string.ascii_lowercase + "".join(map(chr, range(128, 256)))
_CHAR_CLASSES = (
    _LETTERS,
    string.ascii_uppercase,
    string.digits,
    " \t\r",
    "\n",
    ".,;:?'\"-()",
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_CHAR_CLASSES)
            if chr(byte) in chars
        ),
        len(_CHAR_CLASSES),
    )
    for byte in range(256)
)
# Bounds on the prior strength: the weight of the parent's rate, as a pseudo-count of documents.
_WEAKEST, _STRONGEST = 2.0, 1e6
# Keeps priors away from 0 and 1, so that the site alone never determines a document's score.
_PRIOR_FLOOR = 1e-3


def measure(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a feature matrix with one row per text, and each text's word count."""
    texts = TextBatch.of(column)
    words = texts.words(texts.not_blank())
    n_words = np.diff(words.offsets)
    n_classes = len(_CHAR_CLASSES) + 1
    bins = arrays.offsets_to_row_indices(texts.offsets) * n_classes + np.frombuffer(
        texts.data.tobytes().translate(_BYTE_TO_CLASS), np.uint8
    )
    class_counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    word_stats = [
        arrays.row_sums(words.lengths <= 3, words.offsets),
        arrays.row_sums(
            (words.hashes == np.roll(words.hashes, -1)) & (words.remaining > 1),
            words.offsets,
        ),
        *(
            n_words
            - np.diff(arrays.unique_per_row(words.grams(size), words.offsets)[1])
            for size in (1, 3)
        ),
    ]
    per_word = 1 / np.maximum(n_words, 1)
    ratios = np.column_stack(
        [
            class_counts / np.maximum(texts.lengths, 1)[:, None],
            *(stat * per_word for stat in word_stats),
        ]
    )
    mean_word_length = arrays.row_sums(words.lengths, words.offsets) * per_word
    return (
        np.column_stack(
            [ratios, np.sqrt(ratios), np.log1p(mean_word_length), np.log1p(n_words)]
        ),
        n_words,
    )


@dataclass(frozen=True)
class QualityModel:
    """A classifier and the log-odds of good documents in its training set."""

    classifier: LogisticModel
    training_log_odds: float

    def log_odds(self, column: pa.Array) -> pa.Array:
        """Return the log-odds that each text is good, or null for a text without words."""
        features, n_words = measure(column)
        return pa.array(self.classifier.logits(features), mask=n_words == 0)

    def save(self, path: str) -> None:
        write_model(
            path,
            "quality",
            **vars(self.classifier),
            training_log_odds=self.training_log_odds,
        )

    @classmethod
    def load(cls, path: str) -> QualityModel:
        params = read_model(path, "quality")
        return cls(
            LogisticModel(params["weights"], float(params["intercept"])),
            float(params["training_log_odds"]),
        )


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> QualityModel:
    """Fit on at most ``max_rows`` documents that ``labels`` (``doc_id``, ``quality``) marks 1 for good or 0 for bad.

    With no labelled documents the model is uninformative, and every text with words is kept.
    """
    n_features = measure(pa.array([""]))[0].shape[1]

    def extract_features(column: pa.Array) -> pa.Array:
        return arrays.to_list_array(
            measure(column)[0].ravel(), np.arange(len(column) + 1) * n_features
        )

    sample = labelled_sample(docs, labels, "quality", max_rows).filter(
        col("text").rlike(r"\S")
    )
    rows = sample.select(
        "doc_id",
        "label",
        apply_text_udf(sample, extract_features, "array<double>").alias("measurements"),
    )
    rows = rows.toArrow().sort_by("doc_id")
    features = arrays.flatten(rows["measurements"])[0].reshape(-1, n_features)
    y = rows["label"].to_numpy()
    return QualityModel(
        LogisticModel.fit(features, y), math.log((y.sum() + 1) / (len(y) - y.sum() + 1))
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    host: Column | str,
    path: Column | str,
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``text_score``, ``host_prior``, ``path_prior``, their combination ``quality``, and ``keep``.

    ``keep`` is true when ``quality`` is at least ``threshold``. For documents with a URL, derive the two levels with
    ``url_filter.extract_host`` and ``extract_path_segments``. A null host or path is grouped with the empty string. A
    text without words scores 0, is not kept and does not contribute to its site's prior. Duplicate rows each count.
    The documents are read twice, and are shuffled only if there are too many sites to broadcast.
    """
    keys = [unique_name("host"), unique_name("path")]
    stats_col = unique_name("site")
    logit_col = unique_name("log_odds")
    key_exprs = [
        coalesce(as_column(level).cast("string"), lit("")) for level in (host, path)
    ]
    df = docs.withColumns(dict(zip(keys, key_exprs)))
    log_odds = apply_text_udf(docs, model.log_odds, "double")
    doc_count = col(logit_col).isNotNull().cast("int")
    text_score = coalesce(_sigmoid(col(logit_col)), lit(0.0))

    path_stats = df.withColumn(logit_col, log_odds).groupBy(*keys)
    path_stats = checkpoint_to_storage(
        path_stats.agg(F.sum(doc_count).alias("n"), F.sum(text_score).alias("good"))
    )
    host_totals = F.sum("n").alias("host_n"), F.sum("good").alias("host_good")
    path_stats = checkpoint_to_storage(
        with_group_aggregates(path_stats, keys[:1], *host_totals)
    )
    global_rate, host_strength, path_strength = _fit_priors(path_stats)

    stats_df = path_stats.select(
        *keys, struct("n", "good", "host_n", "host_good").alias(stats_col)
    )
    df = join_materialized(df, [stats_df], keys).withColumn(logit_col, log_odds)
    stats = col(stats_col)
    host_prior = _smooth_rate(
        stats["host_good"] - text_score,
        stats["host_n"] - doc_count,
        lit(global_rate),
        host_strength,
    )
    path_prior = _smooth_rate(
        stats["good"] - text_score, stats["n"] - doc_count, host_prior, path_strength
    )
    posterior = (
        col(logit_col) - model.training_log_odds + log(path_prior / (1 - path_prior))
    )
    # Round to remove floating-point differences caused by summation order.
    quality = coalesce(F.round(_sigmoid(posterior), 9), lit(0.0))
    scores = {
        "text_score": text_score,
        "host_prior": host_prior,
        "path_prior": path_prior,
        "quality": quality,
    }
    return df.withColumns(
        {**scores, "keep": (doc_count > 0) & (quality >= threshold)}
    ).drop(*keys, stats_col, logit_col)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, host: Column | str, path: Column | str
) -> DataFrame:
    """Return the rows of ``docs`` that ``score_quality`` keeps, unchanged."""
    site_cols = as_column(host).alias("host"), as_column(path).alias("path")
    scored_df = score_quality(
        docs.select(struct("*").alias("row"), "text", *site_cols), model, "host", "path"
    )
    return scored_df.filter("keep").select("row.*")


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + exp(-log_odds))


def _smooth_rate(
    positives: Column, count: Column, parent_rate: Column, strength: float
) -> Column:
    rate = (positives + strength * parent_rate) / (count + strength)
    return least(greatest(rate, lit(_PRIOR_FLOOR)), lit(1 - _PRIOR_FLOOR))


def _fit_priors(path_stats: DataFrame) -> tuple[float, float, float]:
    """Return the corpus-wide rate of good documents, and the host and path prior strengths as pseudo-counts.

    Each strength comes from a one-way analysis of variance: the between-group variation in excess of sampling noise.
    """
    n = col("n").cast("double")
    host_n = col("host_n").cast("double")
    rate = col("good") / n
    host_rate = col("host_good") / host_n
    share = n / host_n
    variance = host_rate * (1 - host_rate)
    terms = {
        "documents": n,
        "good": col("good"),
        "hosts": share,
        "host_squares": n * host_rate**2,
        "host_sizes": n * host_n,
        "path_spread": n * (rate - host_rate) ** 2,
        "path_chance": variance * (1 - share),
        "path_scale": variance * (1 - share) * (n - 1),
    }
    sums = (
        path_stats.filter("n > 0")
        .agg(*[F.sum(term).alias(name) for name, term in terms.items()])
        .first()
    )
    if not sums.documents:
        return 0.5, _STRONGEST, _STRONGEST
    global_rate = sums.good / sums.documents
    dof = sums.hosts - 1
    scale = sums.documents - sums.host_sizes / sums.documents - (sums.hosts - 1)
    ss_between = sums.host_squares - sums.documents * global_rate**2
    variance = global_rate * (1 - global_rate)
    return (
        (sums.good + 1) / (sums.documents + 2),
        _estimate_prior_strength(ss_between, variance * dof, variance * scale),
        _estimate_prior_strength(sums.path_spread, sums.path_chance, sums.path_scale),
    )


def _estimate_prior_strength(
    ss_between: float, ss_expected: float, scale: float
) -> float:
    if ss_between <= ss_expected or scale <= 1e-9:
        return _STRONGEST
    return min(max(scale / (ss_between - ss_expected) - 1, _WEAKEST), _STRONGEST)
