"""Cheap text quality metrics, labeling functions based on them, and hashed text features."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from rosterdock.llm.arrays import (
    get_string_bytes,
    hash_shingles,
    hash_words,
    get_lengths,
    lengths_to_offsets,
    mix64,
    split_words,
)

TEXT_METRICS = (
    "words",
    "letters",
    "symbols",
    "capitals",
    "plain_words",
    "short_words",
    "letterless_words",
    "sentence_ends",
    "top_word",
    "stutter",
    "repeated_pairs",
    "repeated_phrases",
)

_PHRASE_WORDS = 5
_SHORT_WORD_BYTES = 4
_QUANTIZATION_LEVELS = 16
_FULL_EVIDENCE_WORDS = 10

_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _PUNCTUATION, _SYMBOL, _CONTINUATION = (
    _KINDS
) = range(8)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
for _kind, _members in {
    _SPACE: b" \t\n\v\f\r",
    _LETTER: [*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)],
    _CAPITAL: range(ord("A"), ord("Z") + 1),
    _DIGIT: b"0123456789",
    _STOP: b".?!",
    _PUNCTUATION: b",;:'\"()-",
    _CONTINUATION: range(0x80, 0xC0),
}.items():
    _BYTE_CLASSES[list(_members)] = _kind


@dataclass(frozen=True)
class LabelingFunction:
    """Votes good if a metric is within [``low``, ``high``] and junk otherwise. Abstains below ``min_words`` words."""

    measure: str
    low: float = 0.0
    high: float = 1.0
    min_words: int = 1

    def vote(self, metrics: np.ndarray) -> np.ndarray:
        """Return 1 (good), -1 (junk) or 0 (abstain) for each row of ``TEXT_METRICS`` values."""
        value = metrics[:, TEXT_METRICS.index(self.measure)]
        return np.where((self.low <= value) & (value <= self.high), 1, -1) * (
            metrics[:, 0] >= self.min_words
        )


# Loose thresholds for prose in languages with space-delimited words. Most kinds of junk violate several.
PROSE_LABELING_FUNCTIONS = (
    LabelingFunction("letters", low=0.75, min_words=20),
    LabelingFunction("symbols", high=0.06),
    LabelingFunction("capitals", high=0.5, min_words=10),
    LabelingFunction("plain_words", low=0.65, min_words=10),
    LabelingFunction("short_words", low=0.12, high=0.85, min_words=30),
    LabelingFunction("letterless_words", high=0.3, min_words=20),
    LabelingFunction("sentence_ends", low=0.01, high=0.4, min_words=100),
    LabelingFunction("top_word", high=0.25, min_words=25),
    LabelingFunction("stutter", high=0.2, min_words=15),
    LabelingFunction("stutter", high=0.4, min_words=8),
    LabelingFunction("repeated_pairs", high=0.7, min_words=20),
    LabelingFunction("repeated_phrases", high=0.6, min_words=20),
)


class TextProfile:
    """Quality metrics for a batch of texts (``measures``, one row per text) and the inputs for feature hashing.

    All metrics except ``words`` are ratios. ``letters`` and ``symbols`` are relative to the visible characters, with
    all non-ASCII characters counted as letters, and ``capitals`` is relative to the letters. The rest are relative
    to the word count: plain words have a letter and at most one non-letter, short words consist of a few letters,
    and ``stutter`` counts words that repeat the previous word.
    """

    def __init__(self, texts: pa.Array) -> None:
        self._size = len(texts)
        words, word_counts = split_words(texts)
        self._owners = np.repeat(np.arange(self._size), word_counts)
        self._hashes = hash_words(words)

        text_class_bins = (
            np.repeat(np.arange(self._size) * len(_KINDS), get_lengths(texts))
            + _BYTE_CLASSES[get_string_bytes(texts)]
        )
        class_counts = np.bincount(
            text_class_bins, minlength=self._size * len(_KINDS)
        ).reshape(self._size, -1)
        letter_counts = class_counts[:, _LETTER] + class_counts[:, _CAPITAL]
        visible_counts = np.maximum(
            class_counts[:, _LETTER:_CONTINUATION].sum(axis=1), 1
        )

        byte_classes = _BYTE_CLASSES[get_string_bytes(words)]
        word_lengths = get_lengths(words)
        offsets = lengths_to_offsets(word_lengths)
        non_letter_counts = np.diff(
            lengths_to_offsets((byte_classes >= _DIGIT) & (byte_classes <= _SYMBOL))[
                offsets
            ]
        )
        first_class = byte_classes[offsets[:-1]]
        last_class = byte_classes[offsets[1:] - 1]
        self._shapes = (
            (np.minimum(word_lengths, 15) * 4 + np.minimum(non_letter_counts, 3)) * 8
            + first_class
        ) * 8 + last_class
        repeats_previous = (np.diff(self._hashes) == 0) & (np.diff(self._owners) == 0)

        def word_ratio(text_indices: np.ndarray) -> np.ndarray:
            return np.bincount(text_indices, minlength=self._size) / np.maximum(
                word_counts, 1
            )

        def duplicate_ngram_ratio(ngram_size: int) -> np.ndarray:
            shingles, shingle_counts = hash_shingles(
                self._hashes, word_counts, ngram_size
            )
            text_indices = np.repeat(np.arange(self._size), shingle_counts)
            return word_ratio(text_indices) - word_ratio(
                self._tally(text_indices, shingles)[0]
            )

        top_word_counts = np.zeros(self._size, np.int64)
        text_indices, _, frequencies = self._tally(self._owners, self._hashes)
        np.maximum.at(top_word_counts, text_indices, frequencies)
        metrics = {
            "words": word_counts,
            "letters": letter_counts / visible_counts,
            "symbols": class_counts[:, _SYMBOL] / visible_counts,
            "capitals": class_counts[:, _CAPITAL] / np.maximum(letter_counts, 1),
            "plain_words": word_ratio(
                self._owners[
                    (non_letter_counts <= 1) & (non_letter_counts < word_lengths)
                ]
            ),
            "short_words": word_ratio(
                self._owners[
                    (non_letter_counts == 0) & (word_lengths <= _SHORT_WORD_BYTES)
                ]
            ),
            "letterless_words": word_ratio(
                self._owners[non_letter_counts == word_lengths]
            ),
            "sentence_ends": word_ratio(self._owners[last_class == _STOP]),
            "top_word": top_word_counts / np.maximum(word_counts, 1),
            "stutter": word_ratio(self._owners[1:][repeats_previous]),
            "repeated_pairs": duplicate_ngram_ratio(2),
            "repeated_phrases": duplicate_ngram_ratio(_PHRASE_WORDS),
        }
        self.measures = np.column_stack([metrics[name] for name in TEXT_METRICS])

    @staticmethod
    def _tally(
        text_indices: np.ndarray, hashes: np.ndarray, bits: int = 40
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each distinct (text index, top ``bits`` bits of the hash) pair and its count."""
        pairs, counts = np.unique(
            text_indices << bits | (hashes >> np.uint64(64 - bits)).view(np.int64),
            return_counts=True,
        )
        return pairs >> bits, pairs & ((1 << bits) - 1), counts

    def features(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse features in COO format: sorted text indices, ``bits``-bit feature indices, and values.

        The features are the relative frequencies of words and word shapes, plus an indicator for every quantization
        level that each metric exceeds. Ratios over only a few words are noisy, so very short texts are down-weighted.
        """
        word_counts = self.measures[:, 0]
        feature_groups = []
        for hashes in (self._hashes, mix64(self._shapes.astype(np.uint64))):
            text_indices, feature_indices, frequencies = self._tally(
                self._owners, hashes, bits
            )
            feature_groups.append(
                (text_indices, feature_indices, frequencies / word_counts[text_indices])
            )
        scaled_metrics = np.column_stack(
            [np.log2(word_counts + 1) / _QUANTIZATION_LEVELS, self.measures[:, 1:]]
        )
        text_indices, levels = np.nonzero(
            (
                scaled_metrics[:, :, None]
                > (np.arange(_QUANTIZATION_LEVELS) + 0.5) / _QUANTIZATION_LEVELS
            ).reshape(self._size, -1)
        )
        feature_indices = (
            mix64(~levels.astype(np.uint64)) >> np.uint64(64 - bits)
        ).view(np.int64)
        feature_groups.append(
            (
                text_indices,
                feature_indices,
                np.full(len(text_indices), _QUANTIZATION_LEVELS**-0.5),
            )
        )
        text_indices, feature_indices, values = map(
            np.concatenate, zip(*feature_groups)
        )
        values *= np.minimum(word_counts / _FULL_EVIDENCE_WORDS, 1)[text_indices]
        order = np.argsort(text_indices, kind="stable")
        return (
            text_indices[order],
            feature_indices[order].astype(np.int32),
            values[order].astype(np.float32),
        )
