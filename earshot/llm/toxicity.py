"""Toxic span tagging with a conditional random field (CRF), and document toxicity scoring.

Labels are only available per document, so training uses weak supervision: it finds *cues* (word
prefixes associated with toxic documents), labels the tokens that match one, and fits the CRF to
those token labels. A logistic regression then maps a document's marginals to its score.
"""

from __future__ import annotations

from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from earshot.functions.sql import alias_columns
from earshot.llm import crf
from earshot.llm.batches import (
    item_start_mask,
    list_array,
    map_texts,
    find_item_indexes,
    runs,
    slice_by_size,
    struct_array,
)
from earshot.llm.documents import valid_text, with_struct_fields
from earshot.llm.samples import sample_per_label
from earshot.llm.words import Words, split_words
from earshot.sources.scratch import ScratchSpace

THRESHOLD = 0.5

# A word's features are its prefixes of these lengths; the longest usually covers the whole word.
_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8, 24)
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_TOKENS_PER_BATCH = 1 << 15
_CRF_SCHEMA = (
    "block int, features array<long>, weights array<double>, transitions array<double>"
)
_MIN_WEIGHT = 0.005
# Ignore smaller marginals, as their sum would only reflect the length of the text.
_MIN_MARGINAL = 0.03


@dataclass(frozen=True)
class ToxicityModel:
    """Model weights for the sorted ``features``, the tag ``transitions`` and the ``summary``.

    The summary is a logistic regression that maps a text's marginals to its toxicity probability.
    """

    features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray
    summary: np.ndarray | None = None

    def marginals(self, words: Words) -> np.ndarray:
        """Return the probability that each word is part of a toxic span."""
        padded_features = np.pad(self.features, (0, 1))
        weights = np.pad(self.weights, (0, 1))
        emissions = np.zeros(len(words.vocabulary))
        for features in _hash_features(words.vocabulary).T:
            indexes = np.searchsorted(self.features, features)
            emissions += np.where(
                padded_features[indexes] == features, weights[indexes], 0
            )
        marginals = np.empty(len(words.kinds))
        for batch, bounds in _iter_text_batches(words):
            marginals[batch] = crf.marginals(
                emissions[words.kinds[batch]], self.transitions, bounds
            )
        return marginals

    def judge(self, texts: pa.Array) -> pa.Array:
        """Predict the ``score`` and toxic ``spans`` of each text."""
        words = split_words(texts)
        marginals = self.marginals(words)
        starts, stops = runs(marginals >= THRESHOLD, words.bounds)
        spans = struct_array(
            start=words.starts[starts].astype(np.int32),
            stop=words.stops[stops - 1].astype(np.int32),
        )
        return struct_array(
            score=_sigmoid(
                _aggregate_marginals(marginals, words.bounds) @ self.summary
            ),
            spans=list_array(spans, np.searchsorted(starts, words.bounds)),
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
    block_bytes: int = 3 << 20,
) -> ToxicityModel:
    """Train a model on the documents labelled 0 or 1 in ``labels`` (doc_id, toxic).

    Samples at most ``sample_rows`` ids and ``sample_bytes`` of distinct text per class. Each task
    fits a CRF to about ``block_bytes`` of the sample, and the resulting weights are averaged.

    Null labels and labels with no matching document are ignored; an id with conflicting labels is
    treated as toxic. Without toxic examples, the model classifies nothing as toxic.
    """
    valid_labels = (
        labels.filter("doc_id IS NOT NULL AND int(toxic) IN (0, 1)")
        .groupBy("doc_id")
        .agg(*alias_columns(label="any(int(toxic) = 1)"))
    )
    (toxic_prior,) = valid_labels.selectExpr(
        "(count_if(label) + 0.5D) / (count(*) + 2)"
    ).first()
    clean_labels, toxic_labels = (
        valid_labels.filter(F.col("label") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(sample_rows)
        for label in (False, True)
    )
    texts = docs.select("doc_id", valid_text().alias("text"))
    sample = sample_per_label(
        texts.join(F.broadcast(clean_labels.union(toxic_labels)), "doc_id"),
        sample_bytes,
    )
    with ScratchSpace(docs.sparkSession) as scratch:
        sample, num_blocks = scratch.store_and_measure(
            sample, f"nvl(sum(octet_length(text)), 0) div {block_bytes} + 1"
        )
        block_expr = f"int(pmod(xxhash64(text), {num_blocks})) AS block"
        sample = sample.selectExpr("*", block_expr).repartitionById(num_blocks, "block")
        tagger = _fit_averaged_tagger(
            sample, find_cues(sample, scratch), penalty=1 / num_blocks
        )
        return replace(tagger, summary=_fit_summary(sample, tagger, toxic_prior))


def find_cues(
    sample: DataFrame,
    scratch: ScratchSpace,
    min_lift: float = 5.0,
    min_llr: float = 8.0,
) -> set[tuple[int, str]]:
    """Return the (length, prefix) pairs associated with texts whose ``label`` is true.

    A cue must be at least ``min_lift`` times as frequent in those texts as in the rest, with a
    log-likelihood ratio of at least ``min_llr``. Occurrences are deduplicated by their neighbouring
    words, so that rare words in a duplicated text do not become cues. A partial-word prefix must
    qualify even without its most frequent word; otherwise a single insult would flag harmless
    words that share its prefix.
    """
    occurrences = sample.mapInArrow(
        lambda rows: map(_extract_word_contexts, rows),
        "label boolean, word string, amid long",
    )
    word_counts, toxic_rate = scratch.store_and_measure(
        occurrences.distinct()
        .groupBy("word")
        .agg(*alias_columns(toxic="count_if(label)", uses="count(*)")),
        "nvl((sum(toxic) + 1) / (sum(uses) + 2), 0.5)",
    )
    excluded_count_expr = f"if(length < {_PREFIX_LENGTHS[-1]}, max(toxic), 0)"
    llr_expr = f"""toxic * ln(toxic / (toxic + clean) / {toxic_rate}D)
        + nvl(clean * ln(clean / (toxic + clean) / {1 - toxic_rate}D), 0)"""
    cues = (
        word_counts.selectExpr("*", f"explode(array{_PREFIX_LENGTHS}) AS length")
        .groupBy("length", *alias_columns(beginning="left(word, length)"))
        .agg(
            *alias_columns(
                toxic=f"sum(toxic) - {excluded_count_expr}", clean="sum(uses - toxic)"
            )
        )
        .filter(f"toxic * {1 - toxic_rate}D >= clean * {min_lift * toxic_rate}D")
        .filter(f"if(toxic > 0, {llr_expr}, 0) >= {min_llr}")
    )
    return {(cue.length, cue.beginning) for cue in cues.collect()}


def _extract_word_contexts(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Return one row per token, with its text's label and a hash of its two neighbours."""
    words = split_words(rows["text"])
    token_hashes = _hash_features(words.vocabulary)[words.kinds, -1]
    has_previous = ~item_start_mask(words.bounds)
    return pa.record_batch(
        {
            "label": np.repeat(rows["label"], np.diff(words.bounds)),
            "word": pa.array(words.vocabulary, pa.string()).take(words.kinds),
            "amid": 31 * np.roll(token_hashes, 1) * has_previous
            + np.roll(token_hashes * has_previous, -1),
        }
    )


def label_tokens(
    words: Words, labels: np.ndarray, cues: Collection[tuple[int, str]]
) -> np.ndarray:
    """Return a mask of the tokens that match a cue and belong to a text labelled toxic."""
    matches_cue = [
        any((n, word[:n]) in cues for n in _PREFIX_LENGTHS) for word in words.vocabulary
    ]
    return np.array(matches_cue, bool)[words.kinds] & np.repeat(
        labels, np.diff(words.bounds)
    )


def _fit_averaged_tagger(
    sample: DataFrame, cues: set[tuple[int, str]], penalty: float
) -> ToxicityModel:
    """Fit one CRF per ``block`` of the sample and average their weights."""

    def fit_block(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("label", "ascending"), ("place", "ascending")])
        words = split_words(rows["text"].combine_chunks())
        model = fit_tagger(
            words, label_tokens(words, rows["label"].to_numpy(), cues), penalty
        )
        columns = [
            rows["block"][:1],
            [model.features],
            [model.weights],
            [model.transitions.ravel()],
        ]
        return pa.table(columns, ["block", "features", "weights", "transitions"])

    models = (
        sample.groupBy("block")
        .applyInArrow(fit_block, _CRF_SCHEMA)
        .toArrow()
        .sort_by("block")
    )
    if not models:
        return fit_tagger(split_words(pa.array([""])), np.zeros(0, bool))
    features, weights, transitions = (
        np.concatenate(col.to_numpy()) for col in models.columns[1:]
    )
    features, feature_ids = np.unique_inverse(features)
    mean_transitions = transitions.reshape(-1, 2, 2).mean(axis=0)
    return ToxicityModel(
        features, np.bincount(feature_ids, weights) / len(models), mean_transitions
    )


def fit_tagger(
    words: Words, tags: np.ndarray, penalty: float = 1.0, iterations: int = 40
) -> ToxicityModel:
    """Fit a CRF to ``tags`` by maximum likelihood with an L2 ``penalty``; ``summary`` is unset."""
    features, feature_ids = np.unique_inverse(_hash_features(words.vocabulary))
    num_features = len(features)

    def sum_by_feature(token_values: np.ndarray) -> np.ndarray:
        return _sum_per_feature(
            feature_ids,
            np.bincount(words.kinds, token_values, len(feature_ids)),
            num_features,
        )

    toxic_rate = (tags.sum() + 0.01) / (len(tags) + 100)
    prior = np.append(
        np.zeros(num_features),
        np.log([1 - toxic_rate, toxic_rate, 1 - toxic_rate, toxic_rate]),
    )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        emissions = params[:num_features][feature_ids].sum(axis=1)
        transitions = params[num_features:].reshape(2, 2)
        loss = penalty / 2 * np.square(params - prior).sum()
        gradient = penalty * (params - prior)
        errors = np.empty(len(tags))
        for batch, bounds in _iter_text_batches(words):
            batch_loss, errors[batch], transition_gradient = crf.log_loss(
                emissions[words.kinds[batch]], transitions, bounds, tags[batch]
            )
            loss += batch_loss
            gradient[num_features:] += transition_gradient.ravel()
        gradient[:num_features] += sum_by_feature(errors)
        return loss, gradient

    curvature = penalty + np.append(
        sum_by_feature(tags + toxic_rate), np.full(4, tags.sum())
    )
    params = crf.minimize(objective, prior, curvature, iterations)
    weights = params[:num_features]
    transitions = params[num_features:].reshape(2, 2)
    keep_mask = np.abs(weights) >= _MIN_WEIGHT
    return ToxicityModel(features[keep_mask], weights[keep_mask], transitions)


def _fit_summary(
    sample: DataFrame, tagger: ToxicityModel, toxic_prior: float
) -> np.ndarray:
    """Fit the document-level logistic regression, reweighting classes to their corpus priors."""

    def extract_features(texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        return pa.array(
            _aggregate_marginals(tagger.marginals(words), words.bounds).tolist()
        )

    rows = sample.select(
        "label", map_texts(extract_features, "array<double>", F.col("text"))
    ).collect()
    table = np.array(sorted([label, *values] for label, values in rows)).reshape(-1, 4)
    labels = table[:, 0].astype(int)
    features = table[:, 1:]
    class_priors = np.array([1 - toxic_prior, toxic_prior])
    class_counts = np.bincount(labels, minlength=2)
    sample_weights = (class_priors * len(labels) / class_counts.clip(min=1))[labels]
    prior = np.zeros(features.shape[1])
    prior[-1] = 1

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        logits = features @ params
        loss = sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        gradient = (sample_weights * (_sigmoid(logits) - labels)) @ features
        return loss + np.square(params - prior).sum() / 2, gradient + params - prior

    return crf.minimize(
        objective, prior, 1 + sample_weights @ np.square(features) / 20, 200
    )


def _aggregate_marginals(marginals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and log expected toxic words (total and per 100)."""
    lengths = np.diff(bounds)
    candidates = np.flatnonzero(marginals >= _MIN_MARGINAL)
    expected_counts = np.bincount(
        find_item_indexes(bounds, candidates), marginals[candidates], len(lengths)
    )
    expected_percent = 100 * expected_counts / (lengths + 50)
    log_features = (
        np.log(value + _MIN_MARGINAL) for value in (expected_counts, expected_percent)
    )
    return np.column_stack([np.ones(len(lengths)), *log_features])


def _iter_text_batches(words: Words) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield a token slice and batch-relative text boundaries for each batch of whole texts."""
    for text_slice in slice_by_size(words.bounds, _TOKENS_PER_BATCH):
        bounds = words.bounds[text_slice.start : text_slice.stop + 1]
        yield slice(bounds[0], bounds[-1]), bounds - bounds[0]


def _hash_features(vocabulary: list[str]) -> np.ndarray:
    """Return one row of prefix feature hashes per word."""
    max_length = _PREFIX_LENGTHS[-1]
    code_points = (
        np.array(vocabulary, f"U{max_length}").view(np.uint32).reshape(-1, max_length)
    )
    features = np.empty((len(code_points), len(_PREFIX_LENGTHS)), np.uint64)
    hashes = np.zeros(len(code_points), np.uint64)
    for length, column in enumerate(code_points.T, 1):
        hashes = (hashes + column + 1) * _HASH_MULTIPLIER
        if length in _PREFIX_LENGTHS:
            features[:, _PREFIX_LENGTHS.index(length)] = hashes
    return features.view(np.int64)


def _sum_per_feature(
    feature_ids: np.ndarray, word_values: np.ndarray, num_features: int
) -> np.ndarray:
    return sum(
        np.bincount(column, word_values, num_features) for column in feature_ids.T
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add the ``score`` (toxicity probability of the full text) and toxic ``spans`` columns.

    A span (``start``, ``stop``, as zero-based UTF-8 byte offsets) is a run of words that are each
    more likely toxic than not. Null or empty text gets no spans and a low score. Every row,
    including duplicates, is scored independently from its text alone, without a shuffle. Empty
    input returns an empty DataFrame.
    """
    return with_struct_fields(docs, _build_prediction_column(model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` whose :func:`score` is below ``threshold``."""
    return docs.filter(_build_prediction_column(model).score < threshold)


def _build_prediction_column(model: ToxicityModel) -> Column:
    return_type = "score double, spans array<struct<start int, stop int>>"
    return map_texts(model.judge, return_type, valid_text())
