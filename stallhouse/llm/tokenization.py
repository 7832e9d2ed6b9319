"""Encode full texts as token IDs using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import codecs
import json
import os
import re
import string
from collections.abc import Callable, Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from stallhouse.llm.batches import (
    binary_column,
    flatten_bytes,
    lengths_to_offsets,
    slice_bounds,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"


def _byte_class(members: bytes) -> bytes:
    return bytes(byte in members for byte in range(256))


_LETTER = _byte_class(string.ascii_letters.encode())
_PUNCTUATION = _byte_class(b".,;:!?#$%&*")
_PRINTABLE = _byte_class(bytes(range(0x21, 0x7F)))
# Unicode whitespace starts with an ASCII control character, a space, or one of four UTF-8 lead bytes.
_NON_SPACE_START = _byte_class(
    bytes(set(range(0x21, 0x100)) - {0xC2, 0xE1, 0xE2, 0xE3})
)
# Runs of Latin and Cyrillic letters, which the pre-tokenizer regex never splits under any Unicode version.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ſЀ-џ]+")
# Byte-level BPE alphabet: non-printable bytes map to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path to a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _safe_split_points(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return byte offsets that the byte-level pre-tokenizer regex never matches across, regardless of context."""
    raw = data.tobytes()

    def in_class(byte_class: bytes) -> np.ndarray:
        return np.frombuffer(raw.translate(byte_class), bool)

    is_split = np.zeros(len(data) + 1, bool)
    is_non_space = in_class(_NON_SPACE_START)
    is_split[:-2] = (data[:-1] == ord(" ")) & is_non_space[1:]
    is_split[text_offsets[1:] - 1] = False
    is_line_end = in_class(_PRINTABLE)[:-1] & (data[1:] == ord("\n"))
    is_split[1:-1] |= in_class(_LETTER)[:-1] & in_class(_PUNCTUATION)[1:] | is_line_end
    is_split[2:-1] |= is_line_end[:-1] & is_non_space[2:]
    is_split[text_offsets] = True
    return np.flatnonzero(is_split)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether encoding the fragments between safe split points gives the same IDs as encoding the full text."""
    pre_tok = config.get("pre_tokenizer") or {}
    if (
        pre_tok.get("type") != "ByteLevel"
        or pre_tok.get("add_prefix_space")
        or not pre_tok.get("use_regex", True)
    ):
        return False
    for token in config.get("added_tokens", []):
        content = np.frombuffer(token["content"].encode(), np.uint8)
        is_unsplit = (
            " " not in token["content"]
            and len(_safe_split_points(content, np.array([0, len(content)]))) == 2
        )
        is_context_dependent = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if (
            not is_unsplit
            or is_context_dependent
            or _PLAIN_WORD.fullmatch(token["content"])
        ):
            return False
    return not config.get("normalizer") and not config["model"].get("dropout")


class Encoder:
    """Batch encoder that matches ``Tokenizer.encode(text, add_special_tokens=False)`` but runs several times faster.

    Byte-level BPE encodes each word independently, and a batch has about ten times as many words as distinct words.
    Words are therefore deduplicated before encoding, and plain words go directly to the tokenizer's model. Other
    tokenizer types fall back to encoding full texts.
    """

    def __init__(
        self,
        tokenizer_json: str,
        by_word: bool,
        end_id: int,
        special_tokens_as_text: bool,
    ):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = special_tokens_as_text
        self._model = self._tokenizer.model
        self._by_word = by_word
        self._end_id = end_id

    def encode(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield sub-batches with their concatenated token IDs and text offsets, appending ``end_id`` to each text."""
        sub_batches = [batch[rows] for rows in slice_bounds(batch["text"])]
        splits = [self._fragments(sub_batch["text"]) for sub_batch in sub_batches]
        dict_encoded = pa.chunked_array(
            [fragments for fragments, _ in splits], pa.binary()
        ).dictionary_encode()
        distinct_fragments = (
            dict_encoded.chunks[-1].dictionary
            if dict_encoded.num_chunks
            else pa.array([], pa.binary())
        )
        ids_by_fragment = self._encode_each(distinct_fragments.cast(pa.string()))
        indices = pa.chunked_array(
            [chunk.indices for chunk in dict_encoded.chunks], pa.int32()
        )
        for sub_batch, (fragments, fragment_offsets) in zip(sub_batches, splits):
            encoded = ids_by_fragment.take(indices[: len(fragments)].to_numpy())
            indices = indices[len(fragments) :]
            offsets = encoded.offsets.to_numpy()[fragment_offsets].astype(np.int64)
            ids = np.insert(encoded.values.to_numpy(), offsets[1:], self._end_id)
            yield sub_batch, ids, offsets + np.arange(len(offsets))

    def _fragments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        data, offsets = flatten_bytes(texts)
        split_points = (
            _safe_split_points(data, offsets) if self._by_word else np.unique(offsets)
        )
        return binary_column(data, split_points), np.searchsorted(split_points, offsets)

    def _encode_each(self, fragments: pa.Array) -> pa.Array:
        ids, lengths = [np.zeros(0, "<i4")], []
        for rows in slice_bounds(fragments, 1 << 14):
            encoded = list(
                map(self._ids, fragments[rows].to_numpy(zero_copy_only=False).tolist())
            )
            ids.append(np.fromiter(chain.from_iterable(encoded), "<i4"))
            lengths.extend(map(len, encoded))
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(np.array(lengths, np.int64)), np.concatenate(ids)
        )

    def _ids(self, fragment: str) -> list[int]:
        if self._by_word and _PLAIN_WORD.fullmatch(fragment):
            byte_level_text, _ = codecs.charmap_decode(
                fragment.encode(), "strict", _BYTE_ALPHABET
            )
            return [token.id for token in self._model.tokenize(byte_level_text)]
        return self._tokenizer.encode_batch_fast([fragment], add_special_tokens=False)[
            0
        ].ids


def encoder_factory(
    spark: SparkSession,
    tokenizer_path: str,
    end_id: int,
    special_tokens_as_text: bool = False,
) -> Callable[[], Encoder]:
    """Return a factory that each task calls to create its own ``Encoder``.

    The tokenizer file is read on the driver and broadcast, so executors do not need a local copy.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    by_word = _encodes_words_independently(json.loads(tokenizer_json))
    tokenizer_broadcast = spark.sparkContext.broadcast(tokenizer_json)

    def create_encoder() -> Encoder:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Encoder(
            tokenizer_broadcast.value, by_word, end_id, special_tokens_as_text
        )

    return create_encoder
