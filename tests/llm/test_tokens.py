"""Tests for token files and token counts, using the tokenizers library as the reference."""

import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from xxhash import xxh64_digest

from shelfcast.llm import frame_of_reference, queries, texts
from shelfcast.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import (
    read_token_files,
    read_token_range,
    write_token_files,
)
from shelfcast.llm.tokenization import DocumentEncoder, tokenizer_path
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def reference_token_ids(name: str, all_texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in all_texts
    ]


def stream_order(row: tuple) -> tuple:
    doc_id, text = row
    text_hash = int.from_bytes(
        xxh64_digest((text or "").encode(), 42), "big", signed=True
    )
    return doc_id is not None, doc_id or 0, text_hash


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def generate_fuzz_texts(count: int) -> list[str]:
    """Generate deliberately garbled strings that cover unusual character combinations."""
    rng = random.Random(7)
    fragments = [
        *"aAe.,'!1 \n\t\xa0\x85\x1féÉßİ語🙂",
        "  ",
        "'s",
        "'ll",
        "the",
        "<|endoftext|>",
    ]
    fragments += ["\N{COMBINING ACUTE ACCENT}", "\N{EM SPACE}", "\N{IDEOGRAPHIC SPACE}"]
    random_texts = [
        "".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(count)
    ]
    code_points = [
        *range(1, 0x300),
        *range(0x300, 0xD800, 53),
        *range(0xE000, 0x32000, 211),
    ]
    return [
        *random_texts,
        " ".join(f"a{chr(cp)}1{chr(cp)} {chr(cp)}" for cp in code_points),
    ]


@settings(deadline=None, database=None)
@given(
    runs=st.lists(st.tuples(st.integers(0, 32), st.integers(0, 400)), max_size=5),
    percentile=st.floats(0.1, 100),
    start=st.integers(-5, 900),
    length=st.integers(0, 900),
)
def test_encoding_round_trips_arbitrary_values_and_ranges(
    runs, percentile, start, length
):
    rng = np.random.default_rng(0)
    values = np.array(
        [v for bits, n in runs for v in rng.integers(1 << bits, size=n)], np.uint32
    )
    payload = frame_of_reference.encode(values, percentile)
    assert frame_of_reference.decode(payload).tolist() == values.tolist()
    expected = values[max(start, 0) : max(start + length, 0)]
    assert (
        frame_of_reference.decode(payload, start, start + length).tolist()
        == expected.tolist()
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = np.random.default_rng(0).integers(40_000, 40_016, 25_600).astype(np.uint32)
    values[::50] = 2**32 - 1
    patched_size, unpatched_size = (
        len(frame_of_reference.encode(values, percentile)) for percentile in (90, 100)
    )
    assert (
        8 * patched_size / len(values) < 5.5 and 8 * unpatched_size / len(values) > 32
    )
    with pytest.raises(ValueError, match="payload"):
        frame_of_reference.decode(bytes(40))


@pytest.mark.parametrize("name", [TRAINING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_files_store_documents_in_id_order(spark, tmp_path, monkeypatch, name):
    monkeypatch.setattr(texts, "SLICE_BYTES", 2000)
    monkeypatch.setattr(texts, "MEMO_BYTES", 50_000)
    numbered_texts = enumerate(
        [*EDGE_CASE_TEXTS, *generate_fuzz_texts(600), generate_text(60_000, 1)],
        start=-20,
    )
    rows = [
        (None, "no id"),
        (-30, "one"),
        (-30, "one"),
        (-30, "other"),
        *numbered_texts,
    ]
    rows.sort(key=stream_order)
    ids = [
        doc_tokens + [1]
        for doc_tokens in reference_token_ids(name, [text for _, text in rows])
    ]
    shuffled_df = make_documents_df(spark, random.Random(1).sample(rows, len(rows)))
    encoder = DocumentEncoder.from_file(spark, tokenizer_path(name), end_id=1)

    write_token_files(
        with_conflicting_columns(shuffled_df, "shard"), encoder, str(tmp_path), shards=3
    )

    actual = sorted(
        read_token_files(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    starts = accumulate(map(len, ids), initial=0)
    assert actual == [
        (row[0], start, as_bytes(doc_tokens))
        for row, start, doc_tokens in zip(rows, starts, ids)
    ]
    range_rows = sorted(read_token_range(spark, str(tmp_path), 700, 9000).collect())
    stream = [token for doc_tokens in ids for token in doc_tokens]
    assert len(range_rows) > 1 and b"".join(row.ids for row in range_rows) == as_bytes(
        stream[700:9000]
    )


def test_heavily_duplicated_row_is_distributed_across_shards(spark, tmp_path):
    encoder = DocumentEncoder.from_file(
        spark, tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    docs = spark.range(900, numPartitions=6).selectExpr(
        "7L AS doc_id", "'word' AS text"
    )
    write_token_files(docs, encoder, str(tmp_path), shards=3)
    starts = [row.start for row in read_token_files(spark, str(tmp_path)).collect()]
    assert sorted(starts) == list(range(0, 1800, 2))
    assert (
        spark.read.parquet(f"{tmp_path}/segments").select("shard").distinct().count()
        == 3
    )


def test_empty_input_writes_empty_stream(spark, tmp_path):
    encoder = DocumentEncoder.from_file(
        spark, tokenizer_path(TRAINING_TOKENIZER), end_id=1
    )
    write_token_files(make_documents_df(spark, []), encoder, str(tmp_path))
    assert read_token_files(spark, str(tmp_path)).collect() == []


def test_token_counts_match_tokenizers_library(spark):
    rng = random.Random(2)
    long_words = [
        "".join(rng.choices(letters, k=60_000)) for letters in ("acgt", "etaoinshrdlu")
    ]
    all_texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *generate_fuzz_texts(3000),
        *long_words,
        generate_text(200_000, 3),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, enumerate(all_texts)), "n_tokens", "n_bytes"
    )
    counts_df = count_tokens(docs, tokenizer_path(COUNTING_TOKENIZER)).drop("text")
    expected = zip(all_texts, reference_token_ids(COUNTING_TOKENIZER, all_texts))
    assert sorted(counts_df.collect()) == [
        (n, len(ids), len((text or "").encode()))
        for n, (text, ids) in enumerate(expected)
    ]


def test_arrow_batches_of_long_texts_respect_byte_limit(spark):
    def get_batch_sizes(batch: pa.Array) -> pa.Array:
        return pa.repeat(batch.nbytes, len(batch))

    texts.limit_batch_bytes(spark)
    long_texts_df = spark.range(200, numPartitions=1).selectExpr(
        "repeat(string(id % 10), 100000) AS text"
    )
    sizes = long_texts_df.select(
        F.arrow_udf(get_batch_sizes, "bigint")("text")
    ).collect()
    assert max(size for [size] in sizes) < 1.1 * texts.BATCH_BYTES


def test_count_tokens_accepts_empty_input_and_requires_byte_level_tokenizer(spark):
    empty_df = make_documents_df(spark, [])
    assert count_tokens(empty_df, tokenizer_path(COUNTING_TOKENIZER)).collect() == []
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(empty_df, tokenizer_path(TRAINING_TOKENIZER))


def test_queries_match_tokenizers_library(spark, small_dir):
    documents_df = read_table(spark, small_dir, "documents")
    docs = dict(sorted(documents_df.select("doc_id", "text").collect()))
    ids = [
        doc_tokens + [1]
        for doc_tokens in reference_token_ids(TRAINING_TOKENIZER, docs.values())
    ]
    starts = accumulate(map(len, ids), initial=0)
    assert sorted(queries.token_file_index(spark, small_dir).collect()) == [
        (doc_id, start, len(doc_tokens), zlib.crc32(as_bytes(doc_tokens)))
        for doc_id, start, doc_tokens in zip(docs, starts, ids)
    ]
    counts = map(len, reference_token_ids(COUNTING_TOKENIZER, docs.values()))
    assert sorted(queries.token_counts(spark, small_dir).collect()) == [
        (doc_id, len(docs[doc_id].encode()), n, n > 1024)
        for doc_id, n in zip(docs, counts)
    ]
