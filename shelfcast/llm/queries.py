"""Predefined corpus queries. Each takes a SparkSession and the directory containing the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.decontamination import OVERLAP_COL, find_benchmark_overlap
from shelfcast.llm.divergence import GROUP, TERM, DivergenceTermMatrix
from shelfcast.llm.embedding_dedup import group_similar_embeddings
from shelfcast.llm.identifiers import IDENTIFIER_TYPES
from shelfcast.llm.license_scan import scan_licenses
from shelfcast.llm.line_dedup import DROPPED_LINES, N_LINES, remove_repeated_lines
from shelfcast.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from shelfcast.llm.pigeonhole import FINGERPRINT_COL
from shelfcast.llm.sanitisation import PII_COL, TERM_KIND, find_personal_data
from shelfcast.llm.simhash import group_near_duplicates
from shelfcast.llm.texts import DOC_ID_COL, TEXT_COL
from shelfcast.llm.token_counts import count_tokens
from shelfcast.llm.token_files import read_token_files, write_token_files
from shelfcast.llm.tokenization import ID_TYPE, DocumentEncoder, tokenizer_path
from shelfcast.llm.toxicity import (
    THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_on_labels,
)
from shelfcast.sources.tables import read_table
from shelfcast.sources.workspace import create_temporary_workspace

DOCUMENTS_TABLE = "documents"
LABELS_TABLE = "labels"
BENCHMARK_TABLE = "benchmark"
EMBEDDINGS_TABLE = "embeddings"

TRAINING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
FILE_END_ID = 1
SEQUENCE_END_ID = 0
SEQUENCE_LENGTH = 2048
TOKEN_LIMIT = 1024
BOILERPLATE_MIN_DOCUMENTS = 10


def is_held_out() -> Column:
    """Return whether a document is in the 25% holdout set, which is excluded from training."""
    return F.crc32(F.col(DOC_ID_COL).cast("string")) % 4 == 2


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model on the labels outside the holdout set."""
    return train_on_labels(docs, labels.filter(~is_held_out()))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    docs = _read_documents(spark, data_dir)
    scored_df = score_toxicity(
        docs, train_toxicity_model(docs, read_table(spark, data_dir, LABELS_TABLE))
    )
    return scored_df.select(
        DOC_ID_COL,
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
        _format_spans(F.col("spans"), "start", "end").alias("spans"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's identifier counts by kind, identifier span hash and all PII spans."""

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(PII_COL, lambda span: span["kind"] == kind)).cast(
            "bigint"
        )

    identifier_spans = F.filter(PII_COL, lambda span: span["kind"] != TERM_KIND)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        DOC_ID_COL,
        *(
            count_spans(identifier.kind).alias(f"n_{identifier.kind}")
            for identifier in IDENTIFIER_TYPES
        ),
        F.sha2(_format_spans(identifier_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col(PII_COL), "kind", "start", "end").alias("spans"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    groups_df = group_near_duplicates(_read_documents(spark, data_dir))
    return groups_df.withColumn(
        FINGERPRINT_COL, F.format_string("%016x", FINGERPRINT_COL)
    )


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files and read back each document's offset, length and checksum."""
    encoder = DocumentEncoder.from_file(
        spark, tokenizer_path(TRAINING_TOKENIZER), FILE_END_ID
    )
    output_dir = create_temporary_workspace(spark, "token-files").path
    write_token_files(_read_documents(spark, data_dir), encoder, output_dir)
    return read_token_files(spark, output_dir).select(
        DOC_ID_COL,
        "start",
        (F.length("ids") / ID_TYPE.itemsize).cast("bigint").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document's benchmark contamination: overlapping words and matched items."""
    benchmark_df = read_table(spark, data_dir, BENCHMARK_TABLE)
    overlap_df = find_benchmark_overlap(_read_documents(spark, data_dir), benchmark_df)
    return overlap_df.select(DOC_ID_COL, f"{OVERLAP_COL}.*").select(
        DOC_ID_COL,
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with its checksum."""
    pieces_df = (
        _split_documents(docs).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    )
    return pack_pieces(pieces_df, SEQUENCE_LENGTH)


def build_training_sequences(docs: DataFrame) -> DataFrame:
    """Assemble the sequences described by ``build_packing_plan``, including their token ids."""
    return assemble_sequences(pack_pieces(_split_documents(docs), SEQUENCE_LENGTH))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``build_packing_plan`` on all documents."""
    return build_packing_plan(_read_documents(spark, data_dir))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds ``TOKEN_LIMIT``."""
    counts_df = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path(COUNTING_TOKENIZER)
    )
    over_limit = F.col("n_tokens") > TOKEN_LIMIT
    return counts_df.select(
        DOC_ID_COL, "n_bytes", "n_tokens", over_limit.alias("over_limit")
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group and whether it is the representative."""
    return group_similar_embeddings(read_table(spark, data_dir, EMBEDDINGS_TABLE))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, most restrictive license category and notice spans."""
    return scan_licenses(_read_documents(spark, data_dir)).select(
        DOC_ID_COL,
        F.size("notices").cast("bigint").alias("n_notices"),
        F.array_join("licenses", ",").alias("licenses"),
        "category",
        F.array_max("notices.containment").alias("containment"),
        _format_spans(F.col("notices"), "license", "start", "end").alias("spans"),
    )


def boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's boilerplate line count and a hash of the remaining text."""
    docs = _read_documents(spark, data_dir)
    return remove_repeated_lines(
        docs, BOILERPLATE_MIN_DOCUMENTS, keep_first=False
    ).select(
        DOC_ID_COL,
        N_LINES,
        F.size(DROPPED_LINES).cast("bigint").alias("n_dropped"),
        F.sha2(F.coalesce(TEXT_COL, F.lit("")), 256).alias("kept_sha256"),
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise source divergences per language and each source's most distinctive terms."""
    matrix = DivergenceTermMatrix.of(read_table(spark, data_dir, DOCUMENTS_TABLE))

    def select_part(part_name: str, df: DataFrame, item_col: str) -> DataFrame:
        label_cols = F.lit(part_name).alias("part"), F.col(item_col).alias("item")
        return df.select(*GROUP, *label_cols, "value", "rank")

    pairs_df = select_part("pair", matrix.divergences(), "other")
    return pairs_df.unionByName(select_part("term", matrix.distinctive_terms(), TERM))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, DOCUMENTS_TABLE).select(DOC_ID_COL, TEXT_COL)


def _split_documents(docs: DataFrame) -> DataFrame:
    path = tokenizer_path(TRAINING_TOKENIZER)
    encoder = DocumentEncoder.from_file(docs.sparkSession, path, SEQUENCE_END_ID)
    return tokenize_and_split(docs, encoder, SEQUENCE_LENGTH)


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, with each span's fields joined by colons."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
    )
    return F.array_join(formatted, ",")
