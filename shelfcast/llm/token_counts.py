"""Count byte-level BPE tokens using vectorized, rank-synchronous merging.

The distinct pre-tokens of a batch are stored in one ragged array of symbols. In each iteration,
all pre-tokens simultaneously merge every occurrence of their lowest-ranked pair. A pre-token with
no mergeable pair is finished, and its remaining symbols are its tokens. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, pre_tokenizers

from shelfcast.llm.ragged import lengths_to_offsets, segment_sums
from shelfcast.llm.texts import (
    StringMemoizer,
    TextWorker,
    is_ascii_whitespace,
    to_flat_bytes,
    from_flat_bytes,
    apply_text_udf,
    text_or_empty,
)
from shelfcast.llm.tokenization import BYTE_SYMBOLS, read_definition

# The pre-tokenization regex used by byte-level tokenizers.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# End of the Latin Unicode blocks, within which regex engines agree on character classes.
_LATIN_END = chr(0x250)
_NO_MERGE = np.iinfo(np.int32).max


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``n_bytes`` (UTF-8) and ``n_tokens`` columns, overwriting any with the same names.

    Counts match the ``tokenizers`` library without added special tokens; a special token that
    appears in the text counts as one. Null and empty texts count as 0. Rows are counted
    independently, so duplicate rows, long texts and empty tables need no special handling.
    """
    definition = read_definition(tokenizer_file)
    _validate_byte_level_bpe(definition)
    merges = MergeTable.of(definition["model"])
    special_tokens = [token["content"] for token in definition["added_tokens"]]
    return docs.withColumns(
        {
            "n_bytes": F.octet_length(text_or_empty()).cast("bigint"),
            "n_tokens": apply_text_udf(
                lambda: _make_token_counter(merges, special_tokens), "bigint"
            ),
        }
    )


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules stored as lookup arrays.

    Attributes:
        byte_ids: Symbol id of each byte.
        pairs: Sorted mergeable pairs, each packed as ``left << 32 | right``.
        ranks: Merge rank of each entry in ``pairs``.
        merged: Symbol id produced by each merge, indexed by rank.
        adjacent: For bytes ``[a, b]``, whether any token contains ``a`` directly followed by ``b``.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray
    adjacent: np.ndarray

    @classmethod
    def of(cls, model: dict) -> MergeTable:
        """Build the table from the ``model`` section of a tokenizer definition."""
        vocab = model["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(BYTE_SYMBOLS)}
        adjacent = np.zeros((256, 256), bool)
        for left, right in merges:
            adjacent[symbol_to_byte[left[-1]], symbol_to_byte[right[0]]] = True
        pairs = np.array(
            [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
        )
        ranks = np.argsort(pairs).astype(np.int32)
        merged = np.array([vocab[left + right] for left, right in merges], np.int32)
        byte_ids = np.array([vocab[symbol] for symbol in BYTE_SYMBOLS], np.int64)
        return cls(byte_ids, pairs[ranks], ranks, merged, adjacent)

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the tokens in each pre-token delimited by the byte offsets."""
        # Split at boundaries no token can span, so very long pre-tokens need far fewer iterations.
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.adjacent[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_counts = self._surviving_symbols(self.byte_ids[data], np.diff(boundaries))
        return segment_sums(token_counts, np.searchsorted(boundaries, offsets))

    def _surviving_symbols(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        counts = lengths.copy()
        active = np.arange(len(lengths))
        ranks = self._ranks_at(symbols, np.arange(len(symbols)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            target_ranks = np.repeat(min_ranks, lengths)
            keep_mask = target_ranks != _NO_MERGE
            merge_idx = _drop_overlapping_pairs(
                np.flatnonzero(keep_mask & (ranks == target_ranks))
            )
            symbols[merge_idx] = self.merged[ranks[merge_idx]]
            keep_mask[merge_idx + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[merge_idx] = True

            lengths = lengths - np.diff(np.searchsorted(merge_idx, offsets))
            counts[active] = lengths
            active = active[min_ranks != _NO_MERGE]
            lengths = lengths[min_ranks != _NO_MERGE]
            keep_idx = np.flatnonzero(keep_mask)
            symbols = symbols[keep_idx]
            ranks = ranks[keep_idx]
            changed_idx = np.flatnonzero(changed[keep_idx])
            for stale_idx in (changed_idx, np.maximum(changed_idx - 1, 0)):
                ranks[stale_idx] = self._ranks_at(symbols, stale_idx)
        return counts

    def _ranks_at(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        pairs = symbols[positions] << 32 | symbols.take(positions + 1, mode="clip")
        pair_idx = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return np.where(self.pairs[pair_idx] == pairs, self.ranks[pair_idx], _NO_MERGE)


def _drop_overlapping_pairs(positions: np.ndarray) -> np.ndarray:
    """Keep every other pair, from the left, in each run of overlapping pairs such as ``aaaa``."""
    run_starts = np.where(np.diff(positions, prepend=-2) > 1, positions, 0)
    return positions[(positions - np.maximum.accumulate(run_starts)) & 1 == 0]


def _make_token_counter(merges: MergeTable, special_tokens: list[str]) -> TextWorker:
    split_latin = regex.compile(PRE_TOKEN_PATTERN).findall
    split_unicode = pre_tokenizers.Split(
        Regex(PRE_TOKEN_PATTERN), "isolated"
    ).pre_tokenize_str
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_re = regex.compile("|".join(map(regex.escape, longest_first)) or "(?!)")

    def pre_tokenize(chunk: str) -> list[str]:
        if special_re.search(chunk):
            # Replace each special token with a single-byte placeholder, which also counts as one.
            return [
                t
                for part in special_re.split(chunk)
                for t in ("x", *pre_tokenize(part))
            ][1:]
        if chunk.isascii() or max(chunk) < _LATIN_END:
            return split_latin(chunk)
        return [pre_token for pre_token, _ in split_unicode(chunk)]

    def count_chunk_tokens(chunks: pa.Array) -> pa.Array:
        strings = chunks.to_numpy(zero_copy_only=False)
        pre_tokens = pa.array(
            [pre_tokenize(chunk) for chunk in strings], pa.list_(pa.string())
        )
        encoded = pre_tokens.values.dictionary_encode()
        counts = merges.count(*to_flat_bytes(encoded.dictionary))
        return pa.array(
            segment_sums(
                counts[encoded.indices.to_numpy()], pre_tokens.offsets.to_numpy()
            )
        )

    cached_counter = StringMemoizer(count_chunk_tokens)

    def count_text_tokens(texts: pa.Array) -> pa.Array:
        data, text_starts = to_flat_bytes(texts)
        chunk_offsets = _find_chunk_offsets(data, text_starts)
        counts = cached_counter(
            from_flat_bytes(data, chunk_offsets, pa.string())
        ).to_numpy()
        return pa.array(
            segment_sums(counts, np.searchsorted(chunk_offsets, text_starts))
        )

    return count_text_tokens


def _find_chunk_offsets(data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
    """Split where whitespace follows a visible character, which is always a pre-token boundary."""
    is_visible = (data > 0x20) & (data < 0x7F)
    # U+00C0 to U+07FF are two bytes long in UTF-8, and none of them is whitespace.
    is_visible[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & is_ascii_whitespace(data[1:])
    is_boundary[text_starts] = True
    return np.flatnonzero(is_boundary)


def _validate_byte_level_bpe(definition: dict) -> None:
    model = definition["model"]
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        model["type"] == "BPE"
        and not any(model.get(option) for option in model_options)
        and definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            t["lstrip"]
            or t["rstrip"]
            or t["single_word"]
            or regex.search(r"\s", t["content"])
            for t in definition["added_tokens"]
        )
    )
    if not is_supported:
        raise ValueError(
            "only plain byte-level BPE tokenizers without a normalizer can be counted"
        )
