"""URL allow/block filtering by glob rules, using a bit-parallel Shift-And automaton.

Each position of each rule is one bit in a state vector made of as many 64-bit words as needed. Each input byte
shifts the whole state and masks it with the positions that accept that byte, while positions before a wildcard
also retain their bit. All rules therefore advance simultaneously, vectorized across URLs with NumPy.
"""

import string
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterdock.llm.arrays import (
    to_struct_array,
    get_string_bytes,
    get_lengths,
    lengths_to_offsets,
)
from rosterdock.llm.frames import make_chunked_udf, text_or_empty, with_struct_fields

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_STATE_WORDS_PER_BATCH = 1 << 18
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_BYTES = np.arange(256)
_NO_BYTE = _BYTES < 0
_ANY_BYTE = _BYTES >= 0
_HOST_BYTE = _BYTES != ord("/")
_UTF8_CONTINUATION = _BYTES >> 6 == 0b10


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host (including its subdomains) and a path prefix, such as ``example.org/en/``.

    In the pattern, ``?`` matches one character and ``*`` matches any number. Wildcards in the host never match
    into the path. A pattern without a path matches every path, including the empty one.
    """

    verdict: str
    pattern: str

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK) or not self.pattern.partition("/")[0]:
            raise ValueError(
                f"a rule needs a host and the verdict {ALLOW} or {BLOCK}: {self}"
            )


def _compile_pattern(pattern: str) -> list[list[np.ndarray]]:
    """Compile a pattern to automaton positions, each a pair of byte masks: its incoming transition and its self-loop.

    The automaton's input is a dot, the host, a slash and the path. The first position consumes subdomains, and
    the last consumes the rest of the path.
    """
    host, slash, path = pattern.partition("/")
    positions = [[_NO_BYTE, _NO_BYTE]]
    for glob, wildcard_mask in (
        (f"*.{host.translate(_ASCII_LOWER)}/", _HOST_BYTE),
        (f"{slash}{path}*", _ANY_BYTE),
    ):
        for byte in glob.encode():
            if byte == ord("*"):
                positions[-1][1] = wildcard_mask
            elif byte == ord("?"):
                positions.append(
                    [wildcard_mask & ~_UTF8_CONTINUATION, _UTF8_CONTINUATION]
                )
            else:
                positions.append([_BYTES == byte, _NO_BYTE])
    return positions


class _Automaton:
    """Bit masks for all rules, packed in precedence order so the lowest set accepting bit identifies the best match."""

    def __init__(self, rules: Iterable[UrlRule], default: str) -> None:
        rules = sorted(
            set(rules),
            key=lambda rule: (-len(rule.pattern), rule.verdict != BLOCK, rule.pattern),
        )
        self.patterns = pa.array([*(rule.pattern for rule in rules), None], pa.string())
        self.verdicts = pa.array(
            [*(rule.verdict for rule in rules), default], pa.string()
        )
        num_words = sum(len(rule.pattern.encode()) + 3 for rule in rules) // 64 + 1
        self.enter, self.stay = np.zeros((2, 256, num_words), np.uint64)
        self.initial, self.final = np.zeros((2, num_words), np.uint64)
        self.ends = np.zeros(len(rules), np.int64)
        bit_offset = 0
        for rule_idx, rule in enumerate(rules):
            self.initial[bit_offset // 64] |= np.uint64(1 << bit_offset % 64)
            for enter_mask, stay_mask in _compile_pattern(rule.pattern):
                word = bit_offset // 64
                bit = np.uint64(1 << bit_offset % 64)
                self.enter[enter_mask, word] |= bit
                self.stay[stay_mask, word] |= bit
                bit_offset += 1
            self.final[word] |= bit
            self.ends[rule_idx] = bit_offset

    def _winners(self, urls: pa.Array) -> np.ndarray:
        lengths = get_lengths(urls)
        content = get_string_bytes(urls)
        longest_first = np.argsort(-lengths)
        starts = lengths_to_offsets(lengths)[longest_first]
        states = np.tile(self.initial, (len(urls), 1))
        for byte_idx, num_active in enumerate(
            len(urls) - np.cumsum(np.bincount(lengths))[:-1]
        ):
            state = states[:num_active]
            byte = content[starts[:num_active] + byte_idx]
            shifted = state << np.uint64(1)
            shifted[:, 1:] |= state[:, :-1] >> np.uint64(63)
            state[:] = (shifted & self.enter[byte]) | (state & self.stay[byte])

        states &= self.final
        word = (states != 0).argmax(axis=1)
        bits = states[np.arange(len(states)), word]
        lowest_set_bit = 64 * word + np.bitwise_count(~bits & (bits - np.uint64(1)))
        rule_indices = np.where(
            bits != 0,
            np.searchsorted(self.ends, lowest_set_bit, side="right"),
            len(self.ends),
        )
        return rule_indices[np.argsort(longest_first)]

    def judge(self, urls: pa.Array) -> pa.StructArray:
        batch_size = max(1, _STATE_WORDS_PER_BATCH // len(self.initial))
        rule_indices = np.concatenate(
            [
                self._winners(urls[i : i + batch_size])
                for i in range(0, len(urls), batch_size)
            ]
        )
        return to_struct_array(
            rule=self.patterns.take(rule_indices),
            verdict=self.verdicts.take(rule_indices),
        )


def canonicalize_url(url: Column) -> Column:
    """Parse a URL into its ``host``, with A-Z lowercased, and its ``path``, without the query or fragment.

    The host is everything between the first ``://`` and the path, so it includes any user name and port; use a
    pattern like ``example.org:*`` to match ports. Both fields are empty if the URL has no ``://``.
    """
    host = F.translate(
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 1),
        string.ascii_uppercase,
        string.ascii_lowercase,
    )
    return F.struct(
        host.alias("host"),
        F.regexp_extract(url, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )


def apply_url_rules(
    pages: DataFrame,
    rules: Iterable[UrlRule],
    *,
    default: str = ALLOW,
    url_column: str = "url",
) -> DataFrame:
    """Add each row's canonical ``host`` and ``path``, the longest matching ``rule``, and its ``verdict``.

    Block rules take precedence over allow rules of equal length. If no rule matches, the rule is null and the
    verdict is ``default``. Null URLs are treated as empty, and long URLs are never truncated. Rows are evaluated
    independently, including duplicates, and empty input produces empty output. The four new columns overwrite
    existing columns of the same name. No shuffle is needed; the masks use 64 bytes per rule character.
    """
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"the default verdict must be {ALLOW} or {BLOCK}")
    match_udf = make_chunked_udf(
        _Automaton(rules, default).judge, "rule string, verdict string"
    )
    canonical_df = with_struct_fields(
        pages, canonicalize_url(text_or_empty(url_column))
    )
    return with_struct_fields(
        canonical_df, match_udf(F.concat(F.lit("."), "host", F.lit("/"), "path"))
    )
