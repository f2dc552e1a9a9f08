"""Licence detection: classify each paragraph by licence family, then confirm by template matching.

The classifier is a multinomial logistic regression on binary unigram and bigram features. It
learns the families from synthetic notices, and the ``unknown`` class from hard negatives and
prose sampled from the corpus. Its probabilities are calibrated on a held-out set.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, posexplode, xxhash64

from ledgermatch.llm.arrays import to_binary_array, run_start_mask, flatten_bytes
from ledgermatch.llm.frames import text_or_empty, sample_by_hash, with_computed_columns
from ledgermatch.llm.license_texts import (
    CLAUSES,
    NEGATION_PATTERN,
    LICENSE_NAMES,
    HARD_NEGATIVES,
    NAME_SEPARATOR_PATTERN,
    compose_notice,
    embed_in_prose,
    get_templates,
    get_vocabulary_texts,
)
from ledgermatch.llm.minimize import minimize

UNKNOWN = "unknown"
CLASSES = (UNKNOWN, *LICENSE_NAMES)

PROSE_PARAGRAPHS = 1000
PROSE_CHARS = 2000

# Minimum fraction of a template's bigrams that a paragraph must contain to confirm a prediction.
CONFIRMATION_THRESHOLD = 0.8

_NOTICES_PER_FAMILY = 120
_COPIES_PER_HARD_NEGATIVE = 12
_PENALTY = 0.05

# Lowercases ASCII letters and maps all non-alphanumeric bytes to spaces.
_NORMALIZATION_TABLE = bytes(
    byte if bytes([byte]).isalnum() else ord(" ") for byte in range(256)
).lower()


@dataclass(frozen=True)
class NGramVocabulary:
    """Maps the model's unigrams and bigrams to feature indices."""

    words: pa.Array
    pairs: np.ndarray

    @classmethod
    def of(cls, vocabulary: Sequence[str], examples: Sequence[str]) -> NGramVocabulary:
        """Index the words in ``vocabulary`` and the bigrams they form in ``examples``."""
        words = pa.array(
            sorted(set(_words(pa.array(vocabulary)).flatten().to_pylist()) - {""})
        )
        _, word_ids, bigram_starts = _encode_known_words(pa.array(examples), words)
        seen = np.zeros((len(words), len(words)), bool)
        seen[word_ids[bigram_starts], word_ids[bigram_starts + 1]] = True
        return cls(
            words, np.where(seen, np.cumsum(seen).reshape(seen.shape) + len(words), 0)
        )

    def __len__(self) -> int:
        return 1 + len(self.words) + np.count_nonzero(self.pairs)

    def present(self, paragraphs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-grams' row and feature indices, sorted by row. Every row has feature 0."""
        word_rows, word_ids, bigram_starts = _encode_known_words(paragraphs, self.words)
        rows = np.concatenate(
            [np.arange(len(paragraphs)), word_rows, word_rows[bigram_starts]]
        )
        bigram_ids = self.pairs[word_ids[bigram_starts], word_ids[bigram_starts + 1]]
        features = np.concatenate(
            [np.zeros(len(paragraphs), np.int64), word_ids + 1, bigram_ids]
        )
        entries = np.sort(rows << 32 | features)
        entries = entries[run_start_mask(entries)]
        return entries >> 32, entries & 0xFFFFFFFF


@dataclass(frozen=True)
class LicenseModel:
    """Calibrated classifier. ``weights`` has one row per class and one column per n-gram."""

    ngrams: NGramVocabulary
    weights: np.ndarray

    def probabilities(self, paragraphs: pa.Array) -> np.ndarray:
        """Return each paragraph's class probabilities, in ``CLASSES`` order."""
        return np.exp(
            _log_softmax(_logits(self.weights, *self.ngrams.present(paragraphs)))
        ).T


class TemplateMatcher:
    """Matches paragraphs against the templates of each licence family."""

    def __init__(self) -> None:
        self._pairs = {
            family: _extract_bigrams(pa.array(get_templates(family)))
            for family in LICENSE_NAMES
        }
        self._mentions = {family: _mention_pattern(family) for family in LICENSE_NAMES}

    def match(self, bigrams: set, family: str) -> float:
        """Return the highest fraction of any ``family`` template's bigrams found in ``bigrams``."""
        return max(
            len(template & bigrams) / len(template) for template in self._pairs[family]
        )

    def without(self, text: str, families: Iterable[str]) -> str:
        """Remove the names and clauses of ``families`` from normalized ``text``."""
        for family in families:
            text = self._mentions[family].sub("", text)
        return text

    def match_grant(self, text: str, family: str, predicted: Iterable[str]) -> float:
        """Return the ``match`` score, ignoring negated grants and other predicted families."""
        other_families = (other for other in predicted if other != family)
        grant_text = self.without(
            re.sub(NEGATION_PATTERN, "not ", text), other_families
        )
        return self.match(set(pairwise(grant_text.split())), family)


def fit_license_model(
    docs: DataFrame, max_paragraphs: int = PROSE_PARAGRAPHS, seed: int = 0
) -> LicenseModel:
    """Train the classifier, using paragraphs from ``docs`` as negative examples.

    Samples up to ``max_paragraphs`` paragraphs by hash, each of at most ``PROSE_CHARS`` characters,
    and excludes those that match a template. An empty corpus still produces a usable model.
    """
    sampled_docs = sample_by_hash(docs, xxhash64("doc_id"), max_paragraphs)
    paragraphs = sampled_docs.select(
        "doc_id", posexplode(F.split("text", "\n")).alias("nth", "text")
    )
    sampled_paragraphs = (
        paragraphs.filter(length("text").between(1, PROSE_CHARS))
        .select(xxhash64("doc_id", "nth").alias("draw"), "text")
        .orderBy("draw", "text")
        .limit(max_paragraphs)
    )
    return train_classifier([row.text for row in sampled_paragraphs.collect()], seed)


def train_classifier(paragraphs: Sequence[str], seed: int = 0) -> LicenseModel:
    """Fit on three quarters of the examples, and calibrate on the rest."""
    matcher = TemplateMatcher()
    rng = random.Random(seed)
    prose = [
        text
        for text, bigrams in zip(
            paragraphs, _extract_bigrams(pa.array(paragraphs, pa.string()))
        )
        if all(
            matcher.match(bigrams, family) < CONFIRMATION_THRESHOLD
            for family in LICENSE_NAMES
        )
    ]
    sentences = [(text, UNKNOWN) for text in HARD_NEGATIVES * _COPIES_PER_HARD_NEGATIVE]
    sentences += [
        (compose_notice(label, rng), label)
        for label in [*LICENSE_NAMES] * _NOTICES_PER_FAMILY
    ]
    examples = [(embed_in_prose(text, prose, rng), label) for text, label in sentences]
    examples += [(text, UNKNOWN) for text in [*prose, *[""] * _NOTICES_PER_FAMILY]]
    rng.shuffle(examples)

    ngrams = NGramVocabulary.of(get_vocabulary_texts(), [text for text, _ in sentences])
    texts = pa.array([text for text, _ in examples])
    targets = np.array(
        [[label == class_name for _, label in examples] for class_name in CLASSES],
        float,
    )
    n_holdout = len(examples) // 4
    weights = _fit_weights(
        *ngrams.present(texts[n_holdout:]), targets[:, n_holdout:], len(ngrams)
    )
    scale, unknown_bias = _calibrate(
        _logits(weights, *ngrams.present(texts[:n_holdout])), targets[:, :n_holdout]
    )
    weights = weights * scale
    weights[CLASSES.index(UNKNOWN), 0] += unknown_bias
    return LicenseModel(ngrams, weights)


def scan_licenses(
    docs: DataFrame, model: LicenseModel, separator: str = "\n"
) -> DataFrame:
    """Classify every paragraph of each document's full ``text``, without a shuffle.

    Paragraphs are split on ``separator``. When it is a newline, lines spanned by a sentence are
    also classified and confirmed as one passage, so hard wrapping cannot hide a clause or a
    negation. Findings made only at passage level are assigned to its first line. Adds or replaces:

    - ``findings``: each ``family`` predicted for a ``paragraph`` (zero-based), with its
      ``probability``, ``template_match`` score and ``confirmed`` flag. A paragraph can have
      several findings. A negated grant, such as "not licensed under", does not confirm one.
    - ``licenses``: the confirmed families, sorted and deduplicated.

    Both are empty for null or empty text. Rows are scanned independently, using only ``text``.
    """
    matcher = TemplateMatcher()

    def scan_batch(texts: pa.Array) -> tuple[list, list]:
        split = pc.split_pattern(texts, separator)
        paragraphs = split.flatten()
        doc_offsets = split.offsets.to_numpy()
        bounds = np.arange(len(paragraphs) + 1)
        if separator == "\n":
            bounds = _passage_bounds(paragraphs, doc_offsets)

        findings = [[] for _ in texts]
        confirmed = [set() for _ in texts]
        for idx, family, probability, score in _match_predictions(
            paragraphs, bounds, model, matcher
        ):
            doc_idx = np.searchsorted(doc_offsets, idx, "right") - 1
            paragraph_idx = idx - doc_offsets[doc_idx]
            is_confirmed = score >= CONFIRMATION_THRESHOLD
            findings[doc_idx].append(
                (paragraph_idx, family, probability, score, is_confirmed)
            )
            if is_confirmed:
                confirmed[doc_idx].add(family)
        return list(map(sorted, confirmed)), findings

    schema = (
        "licenses array<string>, findings array<struct<paragraph: int, family: string, "
        "probability: double, template_match: double, confirmed: boolean>>"
    )
    return with_computed_columns(docs, schema, scan_batch, text_or_empty())


def _passage_bounds(lines: pa.Array, doc_offsets: np.ndarray) -> np.ndarray:
    """Return passage offsets, splitting at document ends, blank lines and sentence-ending lines."""
    is_blank = pc.invert(pc.match_substring_regex(lines, r"[\pL\pN]"))
    ends_passage = pc.or_(is_blank, pc.match_substring_regex(lines, r"[.!?]\s*$"))
    is_boundary = np.append(True, ends_passage.to_numpy(zero_copy_only=False))
    is_boundary[:-1] |= is_blank.to_numpy(zero_copy_only=False)
    is_boundary[doc_offsets] = True
    return np.flatnonzero(is_boundary)


def _match_predictions(
    paragraphs: pa.Array,
    bounds: np.ndarray,
    model: LicenseModel,
    matcher: TemplateMatcher,
) -> Iterator[tuple]:
    """Yield each prediction's paragraph index, family, probability and passage match score."""
    grouped = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), paragraphs)
    passages = pc.binary_join(grouped, pa.scalar(" ", paragraphs.type))
    by_passage: dict[int, list[tuple]] = {}
    for idx, families in _predict(paragraphs, model, matcher).items():
        predictions = by_passage.setdefault(
            np.searchsorted(bounds, idx, "right") - 1, []
        )
        predictions += [(idx, *item) for item in families.items()]
    multiline = np.flatnonzero(np.diff(bounds) > 1)
    for i, families in _predict(passages.take(multiline), model, matcher).items():
        predictions = by_passage.setdefault(multiline[i], [])
        seen = {family for _, family, _ in predictions}
        predictions[:0] = [
            (bounds[multiline[i]], *item)
            for item in families.items()
            if item[0] not in seen
        ]

    hits = np.array(sorted(by_passage), np.int64)
    for hit, text in zip(hits, _normalize_paragraphs(passages.take(hits))):
        families = dict.fromkeys(family for _, family, _ in by_passage[hit])
        scores = {
            family: matcher.match_grant(text, family, families) for family in families
        }
        for idx, family, probability in by_passage[hit]:
            yield idx, family, probability, scores[family]


def _predict(
    paragraphs: pa.Array, model: LicenseModel, matcher: TemplateMatcher
) -> dict[int, dict]:
    """Return ``{index: {family: probability}}`` for paragraphs not classified as ``unknown``.

    After each prediction, the family's names and clauses are removed and the paragraph is
    reclassified. This repeats as long as it yields a new family that the paragraph mentions.
    """
    predictions: dict[int, dict] = {}
    indices: Sequence[int] = range(len(paragraphs))
    while indices:
        probabilities = model.probabilities(paragraphs)
        remainders = {}
        hits = np.flatnonzero(probabilities.argmax(axis=1) != CLASSES.index(UNKNOWN))
        for hit, text in zip(hits, _normalize_paragraphs(paragraphs.take(hits))):
            family = CLASSES[probabilities[hit].argmax()]
            families = predictions.setdefault(indices[hit], {})
            remainder = matcher.without(text, [family])
            if not families or (family not in families and remainder != text):
                families[family], remainders[indices[hit]] = (
                    probabilities[hit].max(),
                    remainder,
                )
        indices = list(remainders)
        paragraphs = pa.array(list(remainders.values()), pa.string())
    return predictions


def _mention_pattern(family: str) -> re.Pattern:
    mentions = _normalize_paragraphs(
        pa.array([*LICENSE_NAMES[family], *CLAUSES.get(family, [])])
    )
    longest_first = "|".join(sorted(mentions, key=len, reverse=True))
    return re.compile(rf"\b(?:{longest_first})\b{NAME_SEPARATOR_PATTERN}")


def _normalize_paragraphs(paragraphs: pa.Array) -> list[str]:
    """Lowercase each paragraph, strip punctuation and collapse whitespace."""
    return [" ".join(filter(None, words)) for words in _words(paragraphs).to_pylist()]


def _words(paragraphs: pa.Array) -> pa.ListArray:
    data, offsets = flatten_bytes(paragraphs)
    normalized_bytes = (
        data.tobytes().translate(_NORMALIZATION_TABLE).replace(b"licenc", b"licens")
    )
    normalized = to_binary_array(np.frombuffer(normalized_bytes, np.uint8), offsets)
    return pc.ascii_split_whitespace(normalized.view(pa.string()))


def _extract_bigrams(paragraphs: pa.Array) -> list[set]:
    return [set(pairwise(text.split())) for text in _normalize_paragraphs(paragraphs)]


def _encode_known_words(
    paragraphs: pa.Array, vocabulary: pa.Array
) -> tuple[np.ndarray, ...]:
    """Return the rows and ids of in-vocabulary words, and the indices where their bigrams start."""
    words = _words(paragraphs)
    word_ids = pc.index_in(words.flatten(), vocabulary).fill_null(-1).to_numpy()
    positions = np.flatnonzero(word_ids >= 0)
    rows = pc.list_parent_indices(words).to_numpy()[positions]
    return (
        rows,
        word_ids[positions],
        np.flatnonzero((np.diff(positions) == 1) & (np.diff(rows) == 0)),
    )


def _logits(weights: np.ndarray, rows: np.ndarray, features: np.ndarray) -> np.ndarray:
    row_starts = np.flatnonzero(run_start_mask(rows))
    return np.array(
        [
            np.add.reduceat(class_weights[features], row_starts)
            for class_weights in weights
        ]
    )


def _log_softmax(logits: np.ndarray) -> np.ndarray:
    shifted = logits - logits.max(axis=0)
    return shifted - np.log(np.exp(shifted).sum(axis=0))


def _fit_weights(
    rows: np.ndarray, features: np.ndarray, targets: np.ndarray, n_features: int
) -> np.ndarray:
    def loss(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(
            _logits(weights.reshape(-1, n_features), rows, features)
        )
        errors = np.exp(log_probs) - targets
        gradient = np.concatenate(
            [np.bincount(features, e[rows], n_features) for e in errors]
        )
        return (
            _PENALTY / 2 * (weights @ weights) - (targets * log_probs).sum(),
            gradient + _PENALTY * weights,
        )

    return minimize(loss, np.zeros(len(CLASSES) * n_features)).reshape(-1, n_features)


def _calibrate(logits: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit a scale for all logits and a bias for ``unknown``, using Platt's smoothed targets."""
    counts = targets.sum(axis=1) @ targets
    smoothed = (targets * counts + 1 / len(CLASSES)) / (counts + 1)
    is_unknown = np.array([[class_name == UNKNOWN] for class_name in CLASSES])

    def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        log_probs = _log_softmax(params[0] * logits + params[1] * is_unknown)
        errors = np.exp(log_probs) - smoothed
        gradient = np.array([(errors * logits).sum(), (errors * is_unknown).sum()])
        return -(smoothed * log_probs).sum(), gradient

    return minimize(loss, np.array([1.0, 0.0]))
