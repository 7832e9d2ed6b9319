"""Tokenize batches of text and compute 64-bit hashes of words and word n-grams."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stallhouse.llm.batches import (
    eight_byte_windows,
    flatten_bytes,
    offsets_to_parent_indices,
    run_starts,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

_SPACE = 32
_VECTORISED_BYTES = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of SplitMix64.
GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


class TokenizedTexts(NamedTuple):
    """A tokenized batch. Text ``i`` contains words ``offsets[i]:offsets[i + 1]``, each a byte span in ``data``."""

    hashes: np.ndarray
    offsets: np.ndarray
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        return offsets_to_parent_indices(self.offsets)

    def previous(self, values: np.ndarray, fill_value: int = 0) -> np.ndarray:
        """Lag ``values`` by one word within each text, using ``fill_value`` for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.offsets[:-1][self.counts() > 0]] = fill_value
        return shifted

    def is_first(self, keys: np.ndarray) -> np.ndarray:
        """Return a mask marking the first occurrence of each 64-bit key within each text."""
        composite_keys = mix64(keys.view(np.uint64)) + self.owners().view(np.uint64)
        order = np.argsort(composite_keys)
        mask = np.zeros(len(keys), bool)
        mask[np.minimum.reduceat(order, run_starts(composite_keys[order]))] = True
        return mask

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum the per-word values for each text."""
        has_words = self.counts() > 0
        sums = np.zeros(len(has_words))
        sums[has_words] = np.add.reduceat(
            values, self.offsets[:-1][has_words], dtype=np.float64
        )
        return sums


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_1
    values ^= values >> np.uint64(27)
    values *= _MIX_2
    values ^= values >> np.uint64(31)
    return values


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> TokenizedTexts:
    """Split texts on the separator bytes, optionally lowercasing A-Z. A space is always a separator."""
    raw, text_offsets = flatten_bytes(texts)
    table = bytes.maketrans(separators, b" " * len(separators))
    data = np.frombuffer(
        raw.tobytes().translate(table.lower() if lower else table), np.uint8
    )

    in_word = data != _SPACE
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    ends = np.flatnonzero(in_word > continues_word[1:]) + 1
    return TokenizedTexts(
        _hash_spans(data, starts, ends - starts),
        np.searchsorted(starts, text_offsets),
        data,
        starts,
        ends,
    )


def _hash_spans(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    windows = eight_byte_windows(data)
    hashes = mix64(
        (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        + lengths.astype(np.uint64) * GOLDEN
    )
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _VECTORISED_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(
            hashes[pending]
            + (
                windows[starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
        )
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(
            data[starts[index] : starts[index] + lengths[index]]
        )
    return hashes


def compute_rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for shift in range(1, width):
        combined *= GOLDEN
        combined += hashes[shift : shift + num_windows]
    return mix64(combined)
