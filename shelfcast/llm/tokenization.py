"""Encode texts with the ``tokenizers`` library, caching per word when the result is identical."""

from __future__ import annotations

import codecs
import json
import os
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from shelfcast.llm.ragged import lengths_to_offsets
from shelfcast.llm.texts import (
    TEXT_COL,
    StringMemoizer,
    is_ascii_letter,
    to_flat_bytes,
    from_flat_bytes,
    limit_batch_bytes,
    non_spaces,
    release_memory_after,
    iter_text_slices,
)

# Token ids are stored in binary columns as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
MAX_DEFINITION_BYTES = 64 << 20

EncodedRows = tuple[pa.RecordBatch, np.ndarray, np.ndarray]

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
BYTE_SYMBOLS = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# Pipeline of tokenizers that lowercase, drop whitespace and encode each run of letters separately.
_WORDWISE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORDWISE_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {
            "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
        },
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# A matching word is a single pre-token, and normalization only lowercases it.
_LATIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_definition(path: str) -> dict:
    """Load a tokenizer's JSON definition, which must be small enough to broadcast."""
    if Path(path).stat().st_size > MAX_DEFINITION_BYTES:
        raise ValueError(f"{path} is larger than {MAX_DEFINITION_BYTES} bytes")
    return json.loads(Path(path).read_bytes())


@dataclass(frozen=True)
class DocumentEncoder:
    """Encodes full texts without adding special tokens, then appends ``end_id`` to each."""

    definition: Broadcast
    wordwise: bool
    end_id: int

    @classmethod
    def from_file(cls, spark: SparkSession, path: str, end_id: int) -> DocumentEncoder:
        """Create an encoder from a local JSON file. It is broadcast, so executors need no copy."""
        limit_batch_bytes(spark)
        definition = read_definition(path) | {"truncation": None, "padding": None}
        broadcast_definition = spark.sparkContext.broadcast(json.dumps(definition))
        return cls(
            broadcast_definition, _supports_wordwise_encoding(definition), end_id
        )

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[EncodedRows]:
        """Yield the rows, flat token ids and row offsets for each size-bounded input slice."""
        return release_memory_after(self._encoded_slices(batches))

    def _encoded_slices(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[EncodedRows]:
        encode_texts = None
        for batch in batches:
            if encode_texts is None:
                tokenizer = Tokenizer.from_str(self.definition.value)
                encode_texts = (
                    _WordwiseEncoder if self.wordwise else _FullTextEncoder
                )(tokenizer)
            for row_slice in iter_text_slices(batch[TEXT_COL]):
                id_lists = encode_texts(batch[TEXT_COL][row_slice])
                ids = id_lists.values.to_numpy()
                offsets = id_lists.offsets.to_numpy()
                ids_with_eos = np.insert(ids, offsets[1:], self.end_id).astype(
                    ID_TYPE, copy=False
                )
                yield batch[row_slice], ids_with_eos, offsets + np.arange(len(offsets))


def _supports_wordwise_encoding(definition: dict) -> bool:
    return (
        (definition["normalizer"] or {}).get("normalizers") == _WORDWISE_NORMALIZERS
        and (definition["pre_tokenizer"] or {}).get("pretokenizers")
        == _WORDWISE_PRE_TOKENIZERS
        and all(
            re.fullmatch(r"<[^\s.,]+>", token["content"])
            for token in definition["added_tokens"]
        )
    )


class _FullTextEncoder:
    """Runs the full tokenizer pipeline on every text."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode = tokenizer.encode

    def __call__(self, texts: pa.Array) -> pa.Array:
        strings = texts.to_numpy(zero_copy_only=False)
        return _to_id_list_array(
            self._encode(text, add_special_tokens=False).ids for text in strings
        )


class _WordwiseEncoder:
    """Encodes texts word by word, caching the ids of each distinct word.

    Splits on whitespace and between a letter and a comma or full stop, since no token spans those.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._ids_of = StringMemoizer(_WordEncoder(tokenizer))

    def __call__(self, texts: pa.Array) -> pa.Array:
        data, text_starts = to_flat_bytes(texts)
        in_word = non_spaces(data)
        is_letter = is_ascii_letter(data)
        # U+00C0 to U+00FF are all letters, except for the multiplication and division signs.
        is_letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
        is_punctuation = (data == ord(",")) | (data == ord("."))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = ~(in_word[:-1] & in_word[1:]) | (
            is_letter[:-1] & is_punctuation[1:]
        )
        is_boundary[text_starts] = True
        starts = np.flatnonzero(in_word & is_boundary[:-1])
        ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
        ids = self._ids_of(
            from_flat_bytes(
                data[in_word], lengths_to_offsets(ends - starts), pa.string()
            )
        )
        text_offsets = ids.offsets.take(np.searchsorted(starts, text_starts))
        return pa.LargeListArray.from_arrays(text_offsets, ids.values)


class _WordEncoder:
    """Encodes individual words, passing plain Latin words directly to the tokenizer's model."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._encode_any = _FullTextEncoder(tokenizer)
        self._tokenize = tokenizer.model.tokenize

    def __call__(self, words: pa.Array) -> pa.Array:
        is_latin = pc.match_substring_regex(words, _LATIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        parts = self._encode_any(words.filter(~is_latin)), self._encode_latin(
            words.filter(is_latin)
        )
        return pa.concat_arrays(parts).take(
            np.argsort(np.argsort(is_latin, kind="stable"))
        )

    def _encode_latin(self, words: pa.Array) -> pa.Array:
        data, offsets = to_flat_bytes(pc.utf8_lower(words))
        symbols = codecs.charmap_decode(data.tobytes(), "strict", BYTE_SYMBOLS)[0]
        pre_tokens = (symbols[start:end] for start, end in pairwise(offsets.tolist()))
        return _to_id_list_array(
            [token.id for token in tokens] for tokens in map(self._tokenize, pre_tokens)
        )


def _to_id_list_array(id_lists: Iterable[list[int]]) -> pa.Array:
    flat_ids: list[int] = []
    offsets = [0]
    for ids in id_lists:
        flat_ids += ids
        offsets.append(len(flat_ids))
    return pa.LargeListArray.from_arrays(offsets, pa.array(flat_ids, pa.uint32()))
