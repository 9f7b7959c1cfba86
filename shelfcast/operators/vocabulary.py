"""The item vocabulary maps names to codes. Out-of-vocabulary items share one unknown code.

A vocabulary is fitted on a sample of the sales rows, which leaves a few rare items unknown.
Their features are masked so that the models learn to handle unseen products.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.columns import ITEM_CODE_COL, ITEM_COL, KEY_COLS
from shelfcast.functions.sql import rewrite
from shelfcast.operators.ranking import with_position
from shelfcast.settings import Settings

KNOWN = "known"

_SAMPLING_BUCKETS = 1 << 30
# Duplicates of a row are sampled in chunks of this size, distributed across tasks.
_COPIES_PER_TASK = 100_000


def sample_sales(sales: DataFrame, settings: Settings) -> DataFrame:
    """Sample a ``vocabulary_share`` fraction of the rows, returning only keys and measures.

    Each row is sampled independently, using a seeded hash of its content and its index among its
    duplicates. The sample is therefore independent of row order and partitioning.
    """
    content_cols = [
        name for name in sales.columns if name in (*KEY_COLS, *settings.measures)
    ]
    # Group by the hash too, since grouping by value does not distinguish 0.0 from -0.0.
    groups_df = sales.groupBy(
        *content_cols, _content_hash(settings).alias("_hash")
    ).agg(F.first(F.struct(*content_cols)).alias("_row"), F.count("*").alias("_copies"))
    return _sample_copies(groups_df.drop(*content_cols), settings).select("_row.*")


def sampled_keys(
    sales: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    """Return the distinct non-null values of the given key columns in ``sample_sales``.

    For most rows the first copy is sampled, so they are combined map-side before the shuffle.
    """
    hashed_df = sales.select(*keys, _content_hash(settings).alias("_hash")).dropna()
    undecided_hash = F.when(~_is_sampled(F.lit(1), settings), F.col("_hash")).alias(
        "_undecided"
    )
    copy_count = (
        F.when(F.isnull("_undecided"), 1).otherwise(F.count("*")).alias("_copies")
    )
    grouped = hashed_df.select("*", undecided_hash).groupBy(*keys, "_undecided")
    sampled_df = _sample_copies(
        grouped.agg(F.min("_hash").alias("_hash"), copy_count), settings
    )
    return sampled_df.select(*keys).distinct()


def fit_vocabulary(sales: DataFrame, settings: Settings) -> DataFrame:
    """Build a vocabulary from the items in the sampled sales rows."""
    return number_items(sampled_keys(sales, [ITEM_COL], settings))


def number_items(items: DataFrame) -> DataFrame:
    """Assign zero-based codes to distinct items, ordered by name."""
    return with_position(items, [ITEM_COL], ITEM_CODE_COL)


def unknown_code(vocabulary: DataFrame) -> DataFrame:
    """Return a single row with the out-of-vocabulary code: the largest known code plus one."""
    return vocabulary.agg(
        F.coalesce(F.max(ITEM_CODE_COL) + 1, F.lit(0)).cast("long").alias(ITEM_CODE_COL)
    )


def all_codes(vocabulary: DataFrame) -> DataFrame:
    """Return the vocabulary's codes plus the unknown code."""
    return vocabulary.select(ITEM_CODE_COL).unionByName(unknown_code(vocabulary))


def encode(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the item code and a ``known`` flag to rows aggregated per item or key."""
    code = F.coalesce(ITEM_CODE_COL, unknown_code(vocabulary).scalar())
    joined_df = df.join(vocabulary.select(ITEM_COL, ITEM_CODE_COL), ITEM_COL, "left")
    return joined_df.withColumns(
        {KNOWN: F.col(ITEM_CODE_COL).isNotNull(), ITEM_CODE_COL: code}
    )


def decode(df: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add the item name for each code, or null for the unknown code."""
    return df.join(vocabulary.select(ITEM_COL, ITEM_CODE_COL), ITEM_CODE_COL, "left")


def mask_unknown(encoded_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Set the given columns to null for out-of-vocabulary items."""
    return rewrite(encoded_df, f"if({KNOWN}, {{0}}, null)", columns)


def _content_hash(settings: Settings) -> Column:
    """Return a seeded hash of the keys and measures, cast to string to preserve null positions."""
    return F.xxhash64(
        F.lit(settings.seed), F.struct(*KEY_COLS, *settings.measures).cast("string")
    )


def _sample_copies(groups_df: DataFrame, settings: Settings) -> DataFrame:
    """Explode each group into ``_copies`` rows and sample them. Large groups are split across tasks."""
    chunk_start = F.explode(F.sequence(F.lit(1), "_copies", F.lit(_COPIES_PER_TASK)))
    chunk_end = F.least("_copies", F.col("_first") + _COPIES_PER_TASK - 1)
    num_partitions = int(
        groups_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    chunks_df = groups_df.withColumn("_first", chunk_start).repartition(
        num_partitions, "_hash", "_first"
    )
    copies_df = chunks_df.withColumn(
        "_copy", F.explode(F.sequence("_first", chunk_end))
    )
    return copies_df.filter(_is_sampled(F.col("_copy"), settings))


def _is_sampled(copy_index: Column, settings: Settings) -> Column:
    bucket = F.pmod(F.xxhash64("_hash", copy_index.cast("bigint")), _SAMPLING_BUCKETS)
    return bucket < settings.vocabulary_share * _SAMPLING_BUCKETS
