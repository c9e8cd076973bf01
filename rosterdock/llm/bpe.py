"""Byte-level BPE encoding and decoding using a given rank file.

A text is pre-tokenized into pieces by a regex, and each piece starts as one token per byte. A segment tree over
the byte positions stores, for every active token, the rank of its merge with the next, packed with its position.
The root is therefore the leftmost pair with the lowest rank. A merge updates three leaves: the merged token, the
removed right-hand token and the preceding active token. Each update propagates to the root in logarithmic time.
"""

import base64
import sys
from collections.abc import Mapping
from functools import cached_property
from itertools import accumulate, chain, pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.arrays import (
    to_list_array,
    get_string_bytes,
    get_lengths,
    lengths_to_offsets,
)
from rosterdock.llm.frames import make_chunked_udf, literal_name_col, text_or_empty

# The pre-tokenization pattern used with the public 50k byte-level rank files.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces of up to this many bytes are merged in vectorized batches. Longer ones are too rare to benefit.
_VECTORIZED_MAX_BYTES = 64
_VECTORIZED_BATCH_LEAVES = 1 << 16
_BYTES_PER_BATCH = 1 << 20
_SENTINEL = (1 << 31) - 1


def _build_new_unicode_pattern() -> str:
    """Build a pattern for the letters and digits that ``regex`` recognizes but Arrow's older Unicode tables lack."""
    all_chars = (
        np.r_[:0xD800, 0xE000 : sys.maxunicode]
        .astype("<u4")
        .tobytes()
        .decode("utf-32-le")
    )
    alnum_chars = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    code_points = [
        *map(
            ord,
            alnum_chars.filter(pc.invert(pc.utf8_is_alnum(alnum_chars))).to_pylist(),
        ),
        sys.maxunicode,
    ]
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


class Vocabulary:
    """A BPE vocabulary and its pre-tokenization pattern. A token's rank is also its id."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        merges = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        self.pattern = pattern
        self._newest = _build_new_unicode_pattern()
        self._tokens = pa.array(
            [tokens_by_rank.get(rank) for rank in range(max(tokens_by_rank) + 1)],
            pa.binary(),
        )
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _SENTINEL])

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a file with one base64 token and its rank per line. Only the driver needs the file."""
        with open(path, "rb") as rank_file:
            entries = filter(None, map(bytes.split, rank_file))
            return cls(
                {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
            )

    @cached_property
    def _merge_of_pair(self) -> dict[int, int]:
        return dict(zip(self._pairs.tolist(), self._merged.tolist()))

    def _merge_alone(self, piece: bytes) -> list[int]:
        """Return the token ids of a single piece of any length."""
        size = len(piece)
        get_rank = self._merge_of_pair.get
        ids = [*self._byte_ids[np.frombuffer(piece, np.uint8)].tolist(), _SENTINEL]
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        tree = [0] * size + [
            get_rank(a << 32 | b, _SENTINEL) * size + pos
            for pos, (a, b) in enumerate(pairwise(ids))
        ]
        for node in range(size - 1, 0, -1):
            tree[node] = min(tree[2 * node], tree[2 * node + 1])

        def update_leaf(pos: int) -> None:
            node = size + pos
            min_key = (
                get_rank(ids[pos] << 32 | ids[next_pos[pos]], _SENTINEL) * size + pos
            )
            while node and tree[node] != min_key:
                tree[node] = min_key
                node, min_key = node >> 1, min(min_key, tree[node ^ 1])

        while tree[1] < _SENTINEL * size:
            rank, pos = divmod(tree[1], size)
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, _SENTINEL
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (removed_pos, pos, max(prev_pos[pos], 0)):
                update_leaf(changed_pos)
        return [token for token in ids if token != _SENTINEL]

    def _merges_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(left << 32 | right)]

    def _merge_in_lockstep(self, pieces: pa.Array, depth: int) -> pa.ListArray:
        """Return the token ids of pieces of up to ``2 ** depth`` bytes, applying one merge per piece in each step.

        Each piece has its own segment tree. The trees are concatenated in one array, and a token and its
        linked-list pointers are stored at the index of its leaf.
        """
        width = 1 << depth
        ids = np.full((len(pieces), 2 * width), _SENTINEL)
        ids[:, width:][np.arange(width) < get_lengths(pieces)[:, None]] = (
            self._byte_ids[get_string_bytes(pieces)]
        )
        ids = np.append(ids, _SENTINEL)
        next_pos = np.arange(1, len(ids) + 1)
        prev_pos = np.arange(-1, len(ids) - 1)
        tree = np.full(len(ids) - 1, _SENTINEL << 32)
        active = np.flatnonzero(ids != _SENTINEL)
        tree[active] = self._merges_of(ids[active], ids[active + 1]) << 32 | active
        nodes = tree.reshape(len(pieces), 2 * width)
        for node in range(width - 1, 0, -1):
            np.minimum(nodes[:, 2 * node], nodes[:, 2 * node + 1], out=nodes[:, node])

        def update_leaves(leaves: np.ndarray, ranks: np.ndarray | int) -> None:
            base = leaves & -2 * width
            min_key = ranks << 32 | leaves
            pos = leaves
            for _ in range(depth):
                tree[pos] = min_key
                min_key = np.minimum(min_key, tree[pos ^ 1])
                pos = (base + pos) >> 1
            tree[pos] = min_key

        roots = np.arange(1, len(tree), 2 * width)
        while len(roots := roots[tree[roots] < _SENTINEL << 32]):
            rank, pos = tree[roots] >> 32, tree[roots] & 0xFFFFFFFF
            removed_pos = next_pos[pos]
            ids[pos], ids[removed_pos] = rank, _SENTINEL
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            update_leaves(removed_pos, _SENTINEL)
            for changed_pos in (pos, prev_pos[pos[pos % width > 0]]):
                update_leaves(
                    changed_pos,
                    self._merges_of(ids[changed_pos], ids[next_pos[changed_pos]]),
                )
        active = np.flatnonzero(ids != _SENTINEL)
        return to_list_array(
            ids[active].astype(np.int32),
            np.bincount(active // (2 * width), minlength=len(pieces)),
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return the token ids of each piece. A piece already in the vocabulary maps directly to that token."""
        vocab_ids = pc.index_in(pieces, self._tokens)
        in_vocab = vocab_ids.is_valid().to_numpy(zero_copy_only=False)
        depths = np.where(
            in_vocab, 0, np.ceil(np.log2(np.maximum(get_lengths(pieces), 1)))
        ).astype(int)
        encoded = [to_list_array(vocab_ids.drop_null(), in_vocab[depths == 0])]
        for depth in np.unique(depths[depths > 0]).tolist():
            bucket = pieces.filter(depths == depth)
            if 1 << depth > _VECTORIZED_MAX_BYTES:
                encoded.append(
                    pa.array(
                        map(self._merge_alone, bucket.to_pylist()), pa.list_(pa.int32())
                    )
                )
            else:
                step = _VECTORIZED_BATCH_LEAVES >> depth
                encoded += [
                    self._merge_in_lockstep(bucket[i : i + step], depth)
                    for i in range(0, len(bucket), step)
                ]
        return pa.concat_arrays(encoded).take(
            np.argsort(np.argsort(depths, kind="stable"))
        )

    def _split(self, texts: pa.Array) -> list[list[str]]:
        """Pre-tokenize each text. As in tiktoken, the newest Unicode letters and digits count as symbols."""
        find_pieces = regex.compile(self.pattern).findall
        originals = texts.to_pylist()
        masked = pc.replace_substring_regex(texts, self._newest, chr(sys.maxunicode))
        pieces = [find_pieces(text, concurrent=False) for text in masked.to_pylist()]
        for i in pc.indices_nonzero(pc.not_equal(masked, texts)).to_pylist():
            spans = pairwise(accumulate(map(len, pieces[i]), initial=0))
            pieces[i] = [originals[i][start:end] for start, end in spans]
        return pieces

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Each distinct piece in the batch is encoded only once."""
        pieces = self._split(texts)
        distinct = pa.array(
            list(chain.from_iterable(pieces)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_pieces(distinct.dictionary).take(distinct.indices)
        return to_list_array(
            ids.flatten(),
            np.diff(ids.offsets.to_numpy()[lengths_to_offsets(list(map(len, pieces)))]),
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if it contains a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._tokens.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._tokens)))
        )
        return pc.binary_join(to_list_array(tokens, get_lengths(ids)), b"")


def encode_texts(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    text_column: str = "text",
    ids_column: str = "token_ids",
) -> DataFrame:
    """Add each full text's token ids as ``ids_column``, replacing any existing column. No shuffle is needed.

    Special tokens are not supported and are encoded as ordinary text. A null or empty text has no ids, and invalid
    UTF-8 is treated as U+FFFD. Rank ties merge leftmost first, and a piece of n bytes takes O(n log n) time. Rows
    are encoded independently, including duplicates, and an empty input gives an empty result.
    """
    encode_udf = make_chunked_udf(vocabulary.encode, "array<int>", _BYTES_PER_BATCH)
    return documents.withColumn(
        ids_column, encode_udf(F.make_valid_utf8(text_or_empty(text_column)))
    )


def decode_ids(
    documents: DataFrame,
    vocabulary: Vocabulary,
    *,
    ids_column: str = "token_ids",
    bytes_column: str = "decoded",
) -> DataFrame:
    """Decode each row's token ids into ``bytes_column``, replacing any existing column.

    The result is binary because a token sequence may end inside a multi-byte character. A null or empty list gives
    empty bytes, and a list with a null or unknown id gives null.
    """
    return documents.withColumn(
        bytes_column,
        make_chunked_udf(vocabulary.decode, "binary")(literal_name_col(ids_column)),
    )
