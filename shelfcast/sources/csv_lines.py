"""Read CSV files as a table of numbered lines: line_id, folder, file_name, line_no and raw_text.

Large files are split across tasks like any text input; line numbers are reconstructed afterwards.
A file without a CSV extension is neither parsed nor silently skipped: it produces a single row
with line number 0 and null text, which validation quarantines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import join_lookup
from shelfcast.sources.csv_records import join_quoted_lines
from shelfcast.sources.location import Location
from shelfcast.sources.tables import CSV_LINES, table_path
from shelfcast.sources.workspace import materialize

SALES_FOLDER = "train"
REQUESTS_FOLDER = "test"
FILE_KEY = ["folder", "file_name"]
FOLDERS = (SALES_FOLDER, REQUESTS_FOLDER)
SKIPPED_FILE_PREDICATE = "line_no = 0 AND raw_text IS NULL"

# Case-insensitive .csv, optionally followed by a compression suffix that Spark supports.
_CSV_EXTENSION_PATTERN = r"\.(?i:csv)(\.(gz|bz2|deflate|lz4|snappy|zst))?\z"
_SPLIT_KEY = [*FILE_KEY, "split_start"]


def resolve_input_paths(
    spark: SparkSession, input_dir: str, folders: Sequence[str] = FOLDERS
) -> list[str]:
    """Return the path of the lines table if it exists, otherwise the existing subfolder paths."""
    lines_path = table_path(input_dir, CSV_LINES)
    if Location(spark, lines_path).exists():
        return [lines_path]
    candidates = [Location(spark, input_dir) / name for name in folders]
    paths = [folder.path for folder in candidates if folder.exists()]
    if not paths:
        raise FileNotFoundError(f"{input_dir} has no folder {' or '.join(folders)}")
    return paths


def read_lines(
    spark: SparkSession,
    input_dir: str,
    folders: Sequence[str] = FOLDERS,
    multiline: bool = False,
) -> DataFrame:
    """Read the lines located by ``resolve_input_paths``; see ``read_files`` for ``multiline``."""
    paths = resolve_input_paths(spark, input_dir, folders)
    if paths != [table_path(input_dir, CSV_LINES)]:
        return read_files(spark, paths, multiline)
    lines_df = spark.read.parquet(*paths)
    return join_quoted_lines(lines_df, FILE_KEY) if multiline else lines_df


def read_files(
    spark: SparkSession, paths: list[str], multiline: bool = False
) -> DataFrame:
    """Read numbered lines from the given files and folders.

    With ``multiline``, a line break inside quotes is part of the field and does not end the record.
    Without it, an unmatched quote corrupts only its own line, which suits hand-edited files.
    """
    lines_df = number_lines(
        _with_file_metadata(spark.read.text(paths, lineSep="\n" if multiline else None))
    )
    return join_quoted_lines(lines_df, FILE_KEY) if multiline else lines_df


def stream_text(
    spark: SparkSession, input_dir: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream the text of incoming files; apply ``number_lines`` to each micro-batch."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(f"{input_dir}/{{{','.join(FOLDERS)}}}/*"))


def number_lines(text: DataFrame) -> DataFrame:
    """Number the lines of each file from 1 without shuffling a whole file into one task.

    A task reads a split in order and assigns its lines consecutive row IDs. A line's number is its
    position within the split plus the line count of the file's preceding splits. Its ``line_id``
    is that number plus a 63-bit hash of the file key, so it is stable across batches and tasks.
    """
    is_csv = F.col("file_name").rlike(_CSV_EXTENSION_PATTERN)
    line_cols = {
        "place": F.monotonically_increasing_id(),
        "raw_text": F.when(is_csv, text.raw_text),
    }
    lines_df = materialize(text.withColumns(line_cols))
    splits_df = lines_df.groupBy(_SPLIT_KEY).agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy(FILE_KEY).orderBy("split_start")
    )
    offsets_df = splits_df.select(
        *_SPLIT_KEY, (cumulative_lines - F.col("last")).alias("offset")
    )
    position_in_file = F.col("place") + F.col("offset")
    line_no = F.when(is_csv, position_in_file).otherwise(0)
    line_id = F.shiftright(F.xxhash64(*FILE_KEY), 1) + line_no
    return (
        join_lookup(lines_df, offsets_df, _SPLIT_KEY)
        .filter(is_csv | (position_in_file == 1))
        .select(
            line_id.alias("line_id"), *FILE_KEY, line_no.alias("line_no"), "raw_text"
        )
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).alias("folder"),
        F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B"))).alias(
            "file_name"
        ),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.col("value").alias("raw_text"),
    )
