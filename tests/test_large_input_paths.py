"""The code paths used above a size threshold match the direct implementations."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfcast.operators import medians
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import with_position
from shelfcast.operators.spine import Spine
from shelfcast.operators.totals import add_totals
from tests.helpers import assert_same_rows


def make_median_edge_cases(size: int, month: int) -> pd.DataFrame:
    """Generate columns whose median ranks cover every kind of histogram bucket."""
    rng = np.random.default_rng(size)
    columns = {
        "long_tail": rng.lognormal(4, 2, size),
        "signed": rng.normal(0, 1e-200, size),
        "crowded": 1e9 + rng.integers(0, 10_000, size) * 1e-6,
        "nested": 1 + 2.0 ** -rng.integers(1, 52, size),
        "tied": rng.choice([0.0, -0.0, 7.0], size),
        "two_ends": np.resize([-1e300, 3e300], size),
        "sparse": np.where(rng.random(size) < 0.01, rng.random(size), np.nan),
        "absent": np.full(size, np.nan),
    }
    return pd.DataFrame({"year": 2020, "month": month, **columns})


@pytest.mark.parametrize("buckets", [medians.BUCKETS, 16])
def test_histogram_search_returns_exact_medians(spark, monkeypatch, buckets):
    monkeypatch.setattr(medians, "BUCKETS", buckets)
    sizes = [1, 2, 3, 10, 101, 9000, 9001]
    pdf = pd.concat(
        [
            make_median_edge_cases(size, month)
            for month, size in enumerate(sizes, start=1)
        ]
    )
    df = spark.createDataFrame(pa.Table.from_pandas(pdf, preserve_index=False))
    columns = list(pdf.columns[2:])

    result = medians.period_medians(df, columns, Spine.of_dated(df), direct_values=0)

    result = result.orderBy("month").toArrow().to_pandas()
    assert list(result["row_count"]) == sizes
    np.testing.assert_array_equal(
        result[columns], pdf.groupby("month")[columns].median()
    )


@pytest.mark.parametrize("direct_values", [0, medians.MAX_DIRECT_VALUES])
def test_medians_from_merged_value_counts_match_full_dataset(spark, direct_values):
    batches = [
        pd.concat(
            [make_median_edge_cases(size, 1), make_median_edge_cases(size + 1, 2)]
        )
        for size in (30, 400)
    ]
    columns = ["long_tail", "tied", "sparse", "absent"]
    batch_dfs = (
        spark.createDataFrame(pa.Table.from_pandas(pdf.assign(sku_name="a")))
        for pdf in batches
    )
    counts_df = add_totals(
        *(medians.value_counts(df, columns) for df in batch_dfs), medians.VALUE_KEY
    )
    result = medians.medians_from_counts(counts_df, columns, direct_values)
    period_groups = pd.concat(batches).groupby(["year", "month"])
    expected = (
        period_groups.size().to_frame("row_count").join(period_groups[columns].median())
    )
    assert_same_rows(result, expected.reset_index())


@pytest.mark.parametrize("direct_values", [0, 1000])
def test_overall_median_averages_two_middle_values(spark, direct_values):
    squares_df = spark.range(100).selectExpr(
        "double(id * id) AS value", "double(null) AS nothing"
    )
    assert (
        medians.overall_median(squares_df, "value", direct_values)
        == (49**2 + 50**2) / 2
    )
    assert medians.overall_median(squares_df, "nothing", direct_values) is None


def test_salted_join_matches_broadcast_join(spark):
    skewed_df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 0, nullif(id % 50, 7)) AS key"
    )
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 2 AS doubled")
    salted_df = join_lookup(skewed_df, lookup_df, ["key"], broadcast_bytes=0)
    assert_same_rows(salted_df, skewed_df.join(lookup_df, "key", "left"))
    assert_same_rows(salted_df, join_lookup(skewed_df, lookup_df, ["key"]))


def test_positions_are_contiguous_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    names_df = session.range(5000).select(
        F.md5(F.col("id").cast("string")).alias("name")
    )
    ranked_df = with_position(names_df, ["name"], "position")
    assert ranked_df.rdd.getNumPartitions() > 1
    assert [row.position for row in sorted(ranked_df.collect())] == list(range(5000))


@pytest.mark.parametrize("quantiles", [(0.44, 0.56), (0.0, 0.1), (0.9, 1.0)])
def test_first_histogram_is_small_and_median_is_exact_despite_biased_sample(
    spark, monkeypatch, quantiles
):
    histogram_sizes = []
    original_narrow = medians._narrow
    monkeypatch.setattr(medians, "LIKELY_QUANTILES", quantiles)
    monkeypatch.setattr(
        medians,
        "_narrow",
        lambda h, by: histogram_sizes.append(h.count()) or original_narrow(h, by),
    )
    df = spark.range(3001, numPartitions=2).selectExpr("pow(2, id / 100) AS value")
    assert medians.overall_median(df, "value", direct_values=0) == 2**15
    assert histogram_sizes[0] < 200
