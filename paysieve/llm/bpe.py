"""Byte-level byte pair encoding (BPE) implemented as a tree reduction.

Encodings form a monoid: the encodings of two adjacent texts can be combined by re-encoding only
a window around their boundary. A text is recursively halved into short leaves, whose encodings
are merged bottom-up. The same reduction runs at two levels: over the pieces (pre-tokens) matched
by the split pattern, and over the tokens of a long piece.

Null text is treated as empty and has no tokens. Rows are encoded independently, so duplicates are
preserved and empty input gives empty output. Special tokens are encoded as plain text.
Letters and digits follow Unicode 16, as in the tiktoken library.
Texts are never truncated, and encoding time is roughly linear in text length.
"""

from __future__ import annotations

import base64
import heapq
import operator
import re
import struct
from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate, pairwise
from pathlib import Path
from typing import Any

import numpy as np
import regex
from pyspark.sql import DataFrame

from paysieve.functions.columns import column, record
from paysieve.llm.columns import make_scalar_udf, sanitize_text, with_struct_fields

# Split into contractions, letters, digits, other symbols and whitespace. Tokens never span pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Letters and digits assigned after Unicode 16. The ``regex`` library recognizes them, but
# tiktoken treats them as other symbols.
_NEWER_UNICODE_CLASS = (
    r"[\u0558\u058B-\u058C\u088F\u0C5C\u0CDC\u208F\u209D-\u209F\uA7CE-\uA7CF\uA7D2\uA7D4\uA7DD"
    r"\uA7E2\uA7F1\uAB6C-\uAB6D\U000107BB-\U000107BF\U00010940-\U00010959\U00010EC5-\U00010EC7"
    r"\U00010ED9-\U00010EEE\U00011B0A\U00011DB0-\U00011DDB\U00011DE0-\U00011DE9\U00011DF1"
    r"\U0001246F\U00012475-\U0001247F\U00012550-\U00012686\U00016EA0-\U00016EB8"
    r"\U00016EBB-\U00016ED3\U00016FF2-\U00016FF6\U000187F8-\U000187FF\U00018CD6-\U00018CDA"
    r"\U00018D09-\U00018D20\U00018D80-\U00018DF2\U00018E00-\U00019191\U000191A0-\U000191D2"
    r"\U0001B123-\U0001B128\U0001B168\U0001D6A6\U0001DF1F-\U0001DF24\U0001DF2B-\U0001DF81"
    r"\U0001DF90-\U0001DF96\U0001DFCD-\U0001DFFF\U0001E6C0-\U0001E6DE\U0001E6E0-\U0001E6E2"
    r"\U0001E6E4-\U0001E6E5\U0001E6E7-\U0001E6ED\U0001E6F0-\U0001E6F4\U0001E6FE-\U0001E6FF"
    r"\U0002B73A-\U0002B73F\U0002B81E\U0002CEA2-\U0002CEAD\U000323B0-\U00033479"
    r"\U0003D000-\U0003FC3F]"
)
# Check one broad range first so that most characters skip the full character class.
_NEWER_UNICODE_PATTERN = re.compile(rf"[^\x00-\u0557](?<={_NEWER_UNICODE_CLASS})")

_LEAF_IDS = 1024
_REMEMBERED_PIECES = 500_000
_MAX_CACHED_PIECE_CHARS = 48
# Up to this many bytes, a linear scan for the lowest-ranked pair is faster than a heap.
_MAX_LINEAR_SCAN_BYTES = 64
_NO_MERGE = 2**31

# A piece's text and packed ids. Long pieces have None: encoding waits until their bounds are final.
Piece = tuple[str, bytes | None]


class Tokenizer:
    """Encodes and decodes individual texts. ``ranks`` maps each token to its id, which is also
    its merge priority. Leaf sizes affect only performance.
    """

    def __init__(
        self, ranks: Mapping[bytes, int], leaf_chars: int = 1024, leaf_bytes: int = 24
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self._leaf_chars = leaf_chars
        # The last slot stays None as a sentinel for out-of-vocabulary ids.
        self._tokens = np.full(max(ranks.values()) + 2, None)
        self._tokens[list(ranks.values())] = np.array(list(ranks), object)
        self._pattern = regex.compile(SPLIT_PATTERN)
        self._pieces = _PieceEncoder(ranks, leaf_bytes)

    @classmethod
    def from_file(cls, path: str | Path, **leaf_sizes: int) -> Tokenizer:
        """Load a tokenizer from a file with one Base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, **leaf_sizes
        )

    def encode(self, text: str) -> np.ndarray:
        """Return the token ids of ``text`` as little-endian 32-bit integers."""
        pieces = _tree_reduce(
            text, self._leaf_chars, self._encode_leaf, self._join_pieces
        )
        packed = b"".join([ids or self._pieces.encode(piece) for piece, ids in pieces])
        return np.frombuffer(packed, "<i4")

    def decode(self, ids: Sequence[int]) -> bytes | None:
        """Decode ``ids`` to bytes, or return ``None`` if any id is not in the vocabulary."""
        try:
            return _tree_reduce(
                np.asarray(ids, np.int64), _LEAF_IDS, self._decode_leaf, operator.add
            )
        except TypeError:
            return None

    def _encode_leaf(self, text: str) -> list[Piece]:
        return list(map(self._pieces.__getitem__, self._split(text)))

    def _split(self, text: str) -> list[str]:
        masked, n_masked = _NEWER_UNICODE_PATTERN.subn("?", text)
        pieces = self._pattern.findall(masked, concurrent=False)
        if not n_masked:
            return pieces
        return [
            text[start:end]
            for start, end in pairwise(accumulate(map(len, pieces), initial=0))
        ]

    def _decode_leaf(self, ids: np.ndarray) -> bytes:
        return b"".join(self._tokens[ids.clip(-1, len(self._tokens) - 1)].tolist())

    def _join_pieces(self, left: list[Piece], right: list[Piece]) -> list[Piece]:
        """Merge adjacent piece lists by re-splitting the text around their boundary.

        The pattern has no lookbehind and at most two characters of lookahead. All but a window's
        last two pieces are therefore final, and existing pieces after a shared split stay valid.
        """

        def reencode(pieces: list[Piece]) -> list[Piece]:
            return self._encode_leaf("".join([text for text, _ in pieces]))

        return _merge_at_boundary(left, right, reencode, margin=2)


def encode(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Tokenize each text, adding the ``n_tokens`` count and the ``ids`` array."""

    def encode_text(value: str) -> tuple:
        ids = tokenizer.encode(value)
        return len(ids), ids

    return with_struct_fields(
        docs,
        make_scalar_udf(encode_text, "n_tokens long, ids array<int>")(
            sanitize_text(text)
        ),
    )


def decode(encoded_df: DataFrame, tokenizer: Tokenizer, ids: str = "ids") -> DataFrame:
    """Add the ``decoded`` bytes, which may end with an incomplete character.

    A null array decodes to empty bytes. An array containing a null or unknown id decodes to null.
    """
    decode_udf = make_scalar_udf(lambda value: tokenizer.decode(value or []), "binary")
    return with_struct_fields(encoded_df, record(decoded=decode_udf(column(ids))))


def round_trip(docs: DataFrame, tokenizer: Tokenizer, text: str = "text") -> DataFrame:
    """Encode and decode in one pass. Adds ``n_tokens``, ``packed_ids`` as little-endian 32-bit
    integers, and the ``decoded`` bytes.
    """

    def encode_and_decode(value: str) -> tuple:
        ids = tokenizer.encode(value)
        return len(ids), ids.tobytes(), tokenizer.decode(ids)

    result_type = "n_tokens long, packed_ids binary, decoded binary"
    return with_struct_fields(
        docs, make_scalar_udf(encode_and_decode, result_type)(sanitize_text(text))
    )


class _PieceEncoder(dict):
    """Encodes individual pieces and acts as a bounded cache for short ones."""

    def __init__(self, ranks: Mapping[bytes, int], leaf_bytes: int):
        self._ranks = dict(ranks)
        self._leaf_bytes = leaf_bytes
        self._tokens = {rank: token for token, rank in ranks.items()}
        self._byte_ids = [ranks[bytes([byte])] for byte in range(256)]
        # Merge table: left id -> right id -> merged id.
        self._merges: dict[int, dict[int, int]] = {rank: {} for rank in self._tokens}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    self._merges[ranks[token[:split]]][ranks[token[split:]]] = rank

    def __missing__(self, text: str) -> Piece:
        if len(text) > _MAX_CACHED_PIECE_CHARS:
            return text, None
        if len(self) >= _REMEMBERED_PIECES:
            # Evict the newest entries: common pieces are cached early, so these recur least often.
            for _ in range(_REMEMBERED_PIECES // 4):
                self.popitem()
        piece = self[text] = text, self.encode(text)
        return piece

    def encode(self, text: str) -> bytes:
        data = text.encode()
        if data in self._ranks:
            ids = [self._ranks[data]]
        else:
            ids = _tree_reduce(data, self._leaf_bytes, self._merge, self._join_ids)
        return struct.pack(f"<{len(ids)}i", *ids)

    def _join_ids(self, left: list[int], right: list[int]) -> list[int]:
        """Merge adjacent token id lists by re-encoding the bytes around their boundary.

        A token sequence is the correct encoding of its bytes if and only if every adjacent pair
        is, because the first merge across any boundary would also occur for that pair alone. If a
        window's outer tokens are unchanged, every adjacent pair comes from a correct encoding.
        """

        def reencode(ids: list[int]) -> list[int]:
            return self._merge(b"".join(map(self._tokens.__getitem__, ids)))

        return _merge_at_boundary(left, right, reencode, margin=1)

    def _merge(self, data: bytes) -> list[int]:
        """Encode bytes by repeatedly merging the lowest-ranked adjacent pair, leftmost first."""
        merges = self._merges
        ids = list(map(self._byte_ids.__getitem__, data))
        ranks = [
            merges[first].get(second, _NO_MERGE) for first, second in pairwise(ids)
        ]
        if len(ids) > _MAX_LINEAR_SCAN_BYTES:
            return self._merge_by_heap(ids, ranks)
        while ranks and (rank := min(ranks)) < _NO_MERGE:
            pos = ranks.index(rank)
            ids[pos] = rank
            del ids[pos + 1], ranks[pos]
            if pos:
                ranks[pos - 1] = merges[ids[pos - 1]].get(rank, _NO_MERGE)
            if pos < len(ranks):
                ranks[pos] = merges[rank].get(ids[pos + 1], _NO_MERGE)
        return ids

    def _merge_by_heap(self, ids: list, ranks: list[int]) -> list[int]:
        """Merge in place using a min-heap and a doubly linked list; removed tokens become None."""
        end = len(ids)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = [(rank, pos) for pos, rank in enumerate(ranks) if rank < _NO_MERGE]
        heapq.heapify(heap)

        def get_pair_rank(pos: int) -> int | None:
            if pos >= 0 and ids[pos] is not None and next_pos[pos] < end:
                return self._merges[ids[pos]].get(ids[next_pos[pos]])
            return None

        while heap:
            rank, pos = heapq.heappop(heap)
            if get_pair_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = rank, None
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for changed_pos in (prev_pos[pos], pos):
                    if (rank := get_pair_rank(changed_pos)) is not None:
                        heapq.heappush(heap, (rank, changed_pos))
        return [token for token in ids if token is not None]


def _tree_reduce(
    data: Sequence, leaf_size: int, leaf_fn: Callable, merge_fn: Callable
) -> Any:
    if len(data) <= leaf_size:
        return leaf_fn(data)
    middle = len(data) // 2
    left, right = data[:middle], data[middle:]
    return merge_fn(
        _tree_reduce(left, leaf_size, leaf_fn, merge_fn),
        _tree_reduce(right, leaf_size, leaf_fn, merge_fn),
    )


def _merge_at_boundary(
    left: list, right: list, reencode: Callable[[list], list], margin: int
) -> list:
    """Re-encode a boundary window, doubling it until ``margin`` items at each end are unchanged."""
    radius = 2 * margin
    while True:
        head, tail = left[-radius:], right[:radius]
        window = reencode(head + tail)
        prefix_stable = len(left) <= radius or window[:margin] == head[:margin]
        suffix_stable = len(right) <= radius or window[-margin:] == tail[-margin:]
        if prefix_stable and suffix_stable:
            return left[:-radius] + window + right[radius:]
        radius *= 2
