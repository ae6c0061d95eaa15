"""A toxicity classifier with a penalty on its sensitivity to identity terms.

Toxic text often mentions an identity group, so a standard classifier learns to treat the identity term as toxic and
flags neutral text about that group. To mitigate this, each labelled sentence with an identity term is paired with
counterfactual copies in which the term is swapped, and the squared logit difference is added to the loss
(counterfactual logit pairing; Garg et al., 2019).

The classifier is a sparse logistic regression on binary features: whether a word or word prefix occurs, and whether it
repeats. An insult therefore has the same weight regardless of text length, and inflected forms share prefix features.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, log, when

from emberline.llm import arrays
from emberline.llm.frames import labelled_sample, apply_text_udf, checkpoint_to_storage
from emberline.llm.model_files import read_model, write_model
from emberline.llm.texts import (
    BYTE_MASKS,
    WordSpans,
    split_normalized_words,
    slice_text_column,
)
from emberline.session import ship_library

# Identity terms covering gender, sexuality, religion, origin, disability and age.
IDENTITY_TERMS = tuple(
    """woman women man men female male transgender trans nonbinary gay lesbian bisexual queer homosexual heterosexual
    christian christians catholic catholics muslim muslims jewish jews hindu hindus buddhist buddhists sikh sikhs
    atheist atheists black white asian asians african africans arab arabs european hispanic latino latina mexican
    mexicans chinese indian indigenous immigrant immigrants refugee refugees blind deaf disabled autistic
    elderly""".split()
)
# Always used as a replacement, so identity term weights shrink toward zero and not just toward each other.
NEUTRAL_TERM = "people"

_STEM_LENGTHS = (4, 5, 6, 7)
# Flag bit in a feature hash, set when the token occurs more than once in the text.
_REPEATED = np.uint64(1)
_MIN_DOC_FREQUENCY = 3
_MIN_LIFT = 2.0
_MAX_PASSES = 60
_SENTENCE_END = re.compile(r"(?<=[.!?])\s+|\n")
_CHANGES_ARROW_TYPE = pa.list_(
    pa.struct({"lost": pa.list_(pa.int32()), "gained": pa.list_(pa.int32())})
)
_CHANGES_DDL = "array<struct<lost: array<int>, gained: array<int>>>"


class Vocabulary:
    """A set of features, indexed by their position in the sorted ``hashes``."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        self._features = arrays.HashIndex(self.hashes)
        self._strings = arrays.HashIndex(np.unique(hashes & ~_REPEATED))

    def of(self, column: pa.Array) -> pa.ListArray:
        """Return the feature indices of each text."""
        known_tokens = []
        for hashes, rows in _strings(split_normalized_words(column)):
            matches = self._strings.find(hashes)[0]
            known_tokens.append((hashes[matches], rows[matches]))
        features, offsets = _features(known_tokens, len(column))
        matches, feature_indices = self._features.find(features)
        return arrays.to_list_array(
            feature_indices.astype(np.int32), np.searchsorted(matches, offsets)
        )


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: Vocabulary
    weights: np.ndarray
    intercept: float

    def probabilities(self, column: pa.Array) -> pa.Array:
        features, offsets = arrays.flatten(self.vocabulary.of(column))
        return pa.array(
            arrays.sigmoid(
                self.intercept + arrays.row_sums(self.weights[features], offsets)
            )
        )

    def save(self, path: str) -> None:
        write_model(
            path,
            "toxicity",
            features=self.vocabulary.hashes,
            weights=self.weights,
            intercept=self.intercept,
        )

    @classmethod
    def load(cls, path: str) -> ToxicityModel:
        state = read_model(path, "toxicity")
        return cls(
            Vocabulary(state["features"]), state["weights"], float(state["intercept"])
        )


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    pairing: float = 5.0,
    identity_terms: Sequence[str] = IDENTITY_TERMS,
    swaps: int = 3,
    max_rows: int = 25_000,
    max_features: int = 4096,
) -> ToxicityModel:
    """Train on up to ``max_rows`` whole documents labelled 1 or 0 in ``labels`` (``doc_id``, ``toxic``).

    Sentences with identity terms are paired with counterfactual copies that use the neutral term and ``swaps`` sampled
    terms instead. ``pairing`` weights their mean squared logit difference relative to the document's loss; 0 disables
    the penalty. Only the ``max_features`` features most predictive of toxicity are used. Null labels are ignored, and
    with no labels every text scores 0.1.
    """
    ship_library(docs.sparkSession)
    sample = checkpoint_to_storage(labelled_sample(docs, labels, "toxic", max_rows))
    selected_hashes = _select_features(sample, max_features)
    vocabulary = Vocabulary(selected_hashes)
    examples = sample.select(
        "doc_id",
        "label",
        apply_text_udf(sample, vocabulary.of, "array<int>").alias("features"),
    )

    changes = apply_text_udf(
        sample,
        partial(_counterfactual_changes, vocabulary, identity_terms, swaps),
        _CHANGES_DDL,
    )
    changes = (
        sample.select(changes.alias("changes"))
        .select(inline("changes"))
        .groupBy("lost", "gained")
        .count()
    )
    update_order = np.searchsorted(vocabulary.hashes, selected_hashes)
    weights, intercept = _fit(
        examples.toArrow().sort_by("doc_id"),
        changes.toArrow(),
        pairing / (swaps + 1),
        update_order,
    )
    nonzero = np.flatnonzero(weights)
    return ToxicityModel(
        Vocabulary(vocabulary.hashes[nonzero]), weights[nonzero], intercept
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``toxicity`` score from 0 to 1 based only on the text. Null or empty text gets the intercept-only score."""
    return docs.withColumn(
        "toxicity", apply_text_udf(docs, model.probabilities, "double")
    )


def swap_identity_terms(sentence: str, terms: Sequence[str], swaps: int) -> list[str]:
    """Return copies with all identity terms replaced: one with the neutral term and ``swaps`` with sampled terms."""
    pattern = _compile_terms_pattern(terms)
    rng = Random(zlib.crc32(sentence.encode()))
    return [
        pattern.sub(term, sentence)
        for term in (NEUTRAL_TERM, *rng.choices(terms, k=swaps))
    ]


def _compile_terms_pattern(terms: Sequence[str]) -> re.Pattern:
    return re.compile(
        rf"\b(?:{'|'.join(map(re.escape, terms)) or '(?!)'})\b", re.IGNORECASE
    )


def _strings(words: WordSpans) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield token hashes and their row indices, first for whole words and then for each prefix length."""
    rows = arrays.offsets_to_row_indices(words.offsets)
    leading_bytes = words.texts.octets[words.starts]
    lengths = words.lengths
    yield words.hashes & ~_REPEATED, rows
    for prefix_length in _STEM_LENGTHS:
        long_enough = np.flatnonzero(lengths >= prefix_length)
        rows = rows[long_enough]
        leading_bytes = leading_bytes[long_enough]
        lengths = lengths[long_enough]
        yield arrays.mix64(leading_bytes & BYTE_MASKS[prefix_length]) & ~_REPEATED, rows


def _features(
    tokens: Iterable[tuple[np.ndarray, np.ndarray]], num_rows: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return feature hashes and row offsets: one feature per distinct token in a row, plus one if it repeats."""
    hashes, rows = map(np.concatenate, zip(*tokens))
    order = np.argsort(hashes)
    order = order[
        np.argsort(rows[order].astype(np.min_scalar_type(num_rows)), kind="stable")
    ]
    hashes = hashes[order]
    is_new_row = arrays.run_start_mask(rows[order])
    hashes[~(arrays.run_start_mask(hashes) | is_new_row)] |= _REPEATED
    distinct = arrays.run_start_mask(hashes) | is_new_row
    return hashes[distinct], arrays.lengths_to_offsets(
        np.bincount(rows[order[distinct]], minlength=num_rows)
    )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in (
            batch[row_slice] for row_slice in slice_text_column(batch["text"], 4 << 20)
        ):
            hashes, offsets = _features(
                _strings(split_normalized_words(chunk["text"])), len(chunk)
            )
            features, inverse, counts = np.unique(
                hashes, return_inverse=True, return_counts=True
            )
            toxic_counts = np.bincount(
                inverse, np.repeat(chunk["label"].to_numpy(), np.diff(offsets))
            ).astype(float)
            yield pa.record_batch(
                {"feature": features.view(np.int64), "n": counts, "toxic": toxic_counts}
            )


def _select_features(sample: DataFrame, limit: int) -> np.ndarray:
    """Select features overrepresented in toxic documents, in descending order of likelihood-ratio statistic."""
    total, total_toxic = sample.agg(
        F.count("*"), coalesce(F.sum("label"), lit(0.0))
    ).first()
    counts = sample.mapInArrow(_count_features, "feature long, n long, toxic double")
    counts = counts.groupBy("feature").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")
    )
    n, toxic = col("n"), col("toxic")

    def log_likelihood(successes: Column, trials: Column) -> Column:
        return sum(
            when(count > 1e-9, count * log(count / trials)).otherwise(0)
            for count in (successes, trials - successes)
        )

    is_predictive = (toxic >= _MIN_DOC_FREQUENCY) & (
        toxic * (total - total_toxic) > _MIN_LIFT * (n - toxic) * total_toxic
    )
    statistic = log_likelihood(toxic, n) + log_likelihood(
        total_toxic - toxic, total - n
    )
    top_features = (
        counts.filter(is_predictive).orderBy(statistic.desc(), "feature").limit(limit)
    )
    return top_features.toArrow()["feature"].to_numpy().view(np.uint64)


def _counterfactual_changes(
    vocabulary: Vocabulary, terms: Sequence[str], swaps: int, column: pa.Array
) -> pa.Array:
    """For each text and swap, return the features ``lost`` and ``gained`` by the sentences with identity terms."""
    words = split_normalized_words(column)
    terms_pattern = _compile_terms_pattern(terms)
    matches, _ = arrays.HashIndex(
        np.unique(split_normalized_words(pa.array(terms, pa.string())).hashes)
    ).find(words.hashes)
    changes: list[list[tuple]] = [[] for _ in range(len(column))]
    for row in np.unique(arrays.offsets_to_row_indices(words.offsets)[matches]):
        sentences = "\n".join(
            filter(terms_pattern.search, _SENTENCE_END.split(column[row].as_py()))
        )
        variants = pa.array([sentences, *swap_identity_terms(sentences, terms, swaps)])
        original, *counterfactuals = map(set, vocabulary.of(variants).to_pylist())
        changes[row] = [
            (sorted(original - swapped), sorted(swapped - original))
            for swapped in counterfactuals
        ]
    return pa.array(changes, _CHANGES_ARROW_TYPE)


def _build_inverted_index(column: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each value in a list column to the indices of the rows that contain it."""
    values, offsets = arrays.flatten(column)
    rows = arrays.offsets_to_row_indices(offsets)
    return {
        value: rows[indices] for value, indices in arrays.iter_group_indices(values)
    }


def _fit(
    examples: pa.Table,
    changes: pa.Table,
    pair_weight: float,
    update_order: np.ndarray,
    lasso: float = 0.2,
    ridge: float = 0.1,
) -> tuple[np.ndarray, float]:
    """Minimise log loss plus the pairing and elastic net penalties by coordinate descent.

    Weights are constrained to be non-negative, so benign words cannot offset toxic ones. Ten featureless
    pseudo-documents, one of them toxic, keep the intercept finite.
    """
    labels = np.append(examples["label"].to_numpy(), [1] + [0] * 9)
    docs_by_feature = _build_inverted_index(examples["features"])
    lost_index = _build_inverted_index(changes["lost"])
    gained_index = _build_inverted_index(changes["gained"])
    empty = np.zeros(0, np.int32)
    penalty_weights = 2 * pair_weight * changes["count"].to_numpy()
    logit_diffs = np.zeros(len(changes))
    weights = np.zeros(len(update_order))
    intercept = float(np.log(labels.mean() / (1 - labels.mean())))
    logits = np.full(len(labels), intercept)

    def update_weight(feature: int) -> float:
        docs = docs_by_feature[feature]
        lost_pairs = lost_index.get(feature, empty)
        gained_pairs = gained_index.get(feature, empty)
        probs = arrays.sigmoid(logits[docs])
        gradient = probs.sum() - labels[docs].sum() + lasso + ridge * weights[feature]
        gradient += (
            penalty_weights[lost_pairs] @ logit_diffs[lost_pairs]
            - penalty_weights[gained_pairs] @ logit_diffs[gained_pairs]
        )
        if gradient >= 0 and not weights[feature]:
            return 0.0
        hessian = (
            probs @ (1 - probs)
            + ridge
            + penalty_weights[lost_pairs].sum()
            + penalty_weights[gained_pairs].sum()
        )
        step = max(min(-gradient / hessian, 2.0), -2.0, -weights[feature])
        weights[feature] += step
        logits[docs] += step
        logit_diffs[lost_pairs] += step
        logit_diffs[gained_pairs] -= step
        return abs(step)

    for epoch in range(_MAX_PASSES):
        # Sweep all features every tenth pass; otherwise update only the active set (nonzero weights).
        for feature in (
            update_order if epoch % 10 == 0 else update_order[weights[update_order] > 0]
        ).tolist():
            for _ in range(5):
                if update_weight(feature) < 0.5:
                    break
        probs = arrays.sigmoid(logits)
        step = float(np.clip((labels - probs).sum() / (probs @ (1 - probs)), -1, 1))
        intercept += step
        logits += step
    return weights, intercept
