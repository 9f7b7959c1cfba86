"""Pipeline that turns raw documents into packed training sequences.

The stages filter toxic documents, remove near duplicates, drop documents that overlap the
benchmark, mask PII, and pack the remaining text. Each stage takes a Spark session, the output of
the previous stage, and the directory of the input tables. Handling of null, empty and duplicate
rows is defined by the underlying operators; extra columns pass through unchanged. Each stage
processes full texts of any length and returns an empty DataFrame for empty input.

When run as a script, it persists each stage's output and the sequences, and resumes if interrupted.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.llm.decontamination import drop_contaminated
from shelfcast.llm.queries import (
    BENCHMARK_TABLE,
    DOCUMENTS_TABLE,
    LABELS_TABLE,
    build_packing_plan,
    train_toxicity_model,
    build_training_sequences,
)
from shelfcast.llm.sanitisation import sanitise
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.toxicity import drop_toxic
from shelfcast.session import build_session
from shelfcast.sources.location import Location
from shelfcast.sources.provenance import record_or_verify_provenance
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import read_table, table_path
from shelfcast.sources.workspace import release, scratch_scope


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by a model trained on ``labels``. Null and empty texts are kept."""
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, LABELS_TABLE))
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each SimHash cluster. Texts with no words form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share an n-gram with ``benchmark``. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK_TABLE))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask identifiers and generalise the terms that disclose them, without dropping documents.

    ``n_chars`` is updated for modified texts. All other rows are unchanged.
    """
    return sanitise(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk to a training sequence. A null or empty text is one end-of-text token."""
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("pii", mask_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, DOCUMENTS_TABLE)
    for _, stage in STAGES:
        with scratch_scope() as checkpoint:
            result_df = checkpoint(stage(spark, docs, sf_dir))
        release(docs)
        docs = result_df
    return docs


def publish(spark: SparkSession, sf_dir: str, output: str) -> dict[str, DataFrame]:
    """Write the output of each cleaning stage, then the ``sequences`` with their token ids.

    Each table is written to its own subdirectory of ``output`` and only counts as existing once
    it is complete. An interrupted run resumes from the first missing table. An output directory
    built from different input is rejected.
    """
    output_dir = Location(spark, output)
    record_or_verify_provenance(
        output_dir,
        [
            table_path(sf_dir, name)
            for name in (DOCUMENTS_TABLE, LABELS_TABLE, BENCHMARK_TABLE)
        ],
    )
    stages = [
        *STAGES[:-1],
        ("sequences", lambda _spark, docs, _dir: build_training_sequences(docs)),
    ]
    df = read_table(spark, sf_dir, DOCUMENTS_TABLE)
    stage_outputs = {}
    for name, stage in stages:
        table = StoredTable(output_dir / name)
        if not table.exists():
            with scratch_scope():
                table.add(stage(spark, df, sf_dir))
        df = stage_outputs[name] = table.read()
    return stage_outputs


def main(argv: Sequence[str] | None = None) -> None:
    """Publish the corpus and print the row count after each stage."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the stages and the sequences"
    )
    args = parser.parse_args(argv)
    for name, df in publish(build_session(), args.input, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
