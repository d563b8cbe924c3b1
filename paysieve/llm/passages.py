"""Split text into a bag of passages, each with a fixed-size feature vector."""

from __future__ import annotations

import string
import zlib

import numpy as np

# Byte classes whose frequencies are used as features. All other ASCII bytes share one extra class.
_BYTE_CLASSES = [
    b" \t\r\x0b\x0c",
    b"\n",
    b"aeiou",
    b"bcdfghjklmnpqrstvwxyz",
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"\"'`",
    b"()[]{}",
    b"-_/\\@",
    b"#*$%&",
    b"|<>=+^~",
    bytes(range(128, 256)),
]
_NUM_WHITESPACE_CLASSES = 2
_NUM_BYTE_CLASSES = len(_BYTE_CLASSES) + 1
_BYTE_TO_CLASS = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES)
                if byte in members
            ),
            _NUM_BYTE_CLASSES - 1,
        )
        for byte in range(256)
    ],
    np.uint8,
)
_NUM_WORD_LENGTH_BINS = 16
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15 - 2**64

PASSAGE_WORDS = 64
NUM_RATIO_FEATURES = _NUM_BYTE_CLASSES + _NUM_WORD_LENGTH_BINS + 3
WORD_BUCKETS = 2**15
PASSAGE_DTYPE = np.dtype(
    [("shares", "<f4", NUM_RATIO_FEATURES), ("words", "<u2", PASSAGE_WORDS)]
)


def extract_passages(text: bytes) -> np.ndarray:
    """Split the full text into passages of roughly equal length and extract their features.

    ``words`` holds one-based word hash buckets, padded with 0. ``shares`` holds ratio features in
    [0, 1] for each byte class, each word length, distinct words, trigrams seen earlier in the
    text, and passage length relative to the maximum. Text with no words yields one all-zero passage.
    """
    words = text.lower().split()
    if not words:
        return np.zeros(1, PASSAGE_DTYPE)
    num_passages = -(-len(words) // PASSAGE_WORDS)
    passage_ids = np.arange(len(words)) * num_passages // len(words)
    word_counts = np.bincount(passage_ids)[:, None]
    hashes = np.fromiter(map(zlib.crc32, words), np.int64, len(words))

    def count_by_passage(
        ids: np.ndarray, bins: np.ndarray | int, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            ids * num_bins + bins, minlength=num_passages * num_bins
        ).reshape(num_passages, num_bins)

    byte_classes = _BYTE_TO_CLASS.take(np.frombuffer(b" " + text + b" ", np.uint8))
    in_word = byte_classes >= _NUM_WHITESPACE_CLASSES
    starts, ends = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    boundaries = np.concatenate([[0], starts[word_counts.cumsum()[:-1]], [len(text)]])
    byte_counts = boundaries[1:] - boundaries[:-1]

    trigram_hashes = (
        hashes[:-2] * _ODD_MULTIPLIER + hashes[1:-1]
    ) * _ODD_MULTIPLIER + hashes[2:]
    is_repeated_trigram = np.ones(len(trigram_hashes), bool)
    is_repeated_trigram[np.unique(trigram_hashes, return_index=True)[1]] = False
    sorted_keys = np.sort(passage_ids << 32 | hashes)
    duplicate_word_passage_ids = (
        sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] >> 32
    )
    ratios = [
        count_by_passage(
            np.arange(num_passages).repeat(byte_counts),
            byte_classes[1:-1],
            _NUM_BYTE_CLASSES,
        )
        / byte_counts[:, None],
        count_by_passage(
            passage_ids,
            np.minimum(ends - starts, _NUM_WORD_LENGTH_BINS) - 1,
            _NUM_WORD_LENGTH_BINS,
        )
        / word_counts,
        1 - count_by_passage(duplicate_word_passage_ids, 0, 1) / word_counts,
        count_by_passage(passage_ids[2:][is_repeated_trigram], 0, 1) / word_counts,
        word_counts / PASSAGE_WORDS,
    ]
    passages = np.zeros(num_passages, PASSAGE_DTYPE)
    passages["shares"] = np.sqrt(np.concatenate(ratios, axis=1))
    passages["words"][np.arange(PASSAGE_WORDS) < word_counts] = 1 + hashes % (
        WORD_BUCKETS - 1
    )
    return passages
