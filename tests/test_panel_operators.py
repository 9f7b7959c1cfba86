"""Hand-computed cases for cleaning, the spine, padding, features, imputation, folds and splits."""

import logging

import pytest
from pyspark.sql import functions as F

from shelfcast import Settings
from shelfcast.functions.periods import (
    forecast_id,
    in_periods,
    shift_period,
    format_period,
)
from shelfcast.functions.seasonal import CYCLE_LENGTHS, build_seasonal_features
from shelfcast.operators.cleaning import DataDictionary, invalid_rows, prune_sales
from shelfcast.operators.context import extend_context, scoring_rows
from shelfcast.operators.features import build_features
from shelfcast.operators.folds import assign_folds
from shelfcast.operators.panel import aggregate_panel, drop_padding, pad_periods
from shelfcast.operators.spine import Spine
from shelfcast.plans.preparation import filled_features
from shelfcast.sources.small_tables import collect_bounded, create_local_dataframe
from tests.helpers import KEY, assert_same_rows, period, make_sales_df
from tests.samples import TINY_SALES

MEASURES = ("sellin", "sellout")
SHORT_WINDOW = Settings(windows=(2,))


@pytest.fixture
def sales(spark):
    return make_sales_df(spark, TINY_SALES)


def codes(spark, *sku_names):
    return create_local_dataframe(
        spark, enumerate(sku_names), "sku_coded bigint, sku_name string"
    )


def months(spark, *year_months):
    keys = [("A", *year_month) for year_month in year_months]
    return create_local_dataframe(spark, keys, "sku_name string, year int, month int")


def test_features_preserve_item_gaps_and_skip_months_missing_from_spine(spark, sales):
    panel_df = build_features(
        sales, codes(spark, "A", "B", "C"), Spine.of(sales), SHORT_WINDOW
    )
    columns = [
        "sellin",
        "rel_sellout",
        "sellin_target_0",
        "sellin_target_1",
        "sellin_2month_MM",
    ]
    rows = panel_df.orderBy(KEY).select(*columns, "sellout_target_0").collect()
    assert rows == [
        (20, 1.25, 20, None, None, 0),
        (20, None, None, 40, 20, None),
        (40, 1 / 3, None, None, None, None),
        (40, 0, 60, 50, None, 0),
        (60, None, 50, None, 50, 20),
        (50, 1, None, None, 55, 30),
        (None, 1, None, None, None, None),
        (10, None, None, 80, None, None),
        (80, 5 / 3, None, None, None, None),
    ]


def test_period_medians_are_fitted_after_item_imputation_and_impute_new_items(
    spark, sales
):
    fitted = filled_features(
        sales, codes(spark, "A", "B"), Spine.of(sales), SHORT_WINDOW
    )
    imputed_sellin = [row.sellin for row in fitted.filled.orderBy(KEY).collect()]
    assert imputed_sellin == [20, 20, 40, 40, 60, 50, 50, 40, 45]

    new_item_df = create_local_dataframe(spark, [("D",)], "sku_name string")
    scoring_df = scoring_rows(
        fitted.unfilled, new_item_df, period(2021, 3), fitted.medians, ["sellin"]
    )
    assert scoring_df.collect() == [("D", 3, 2021, True, 45)]


@pytest.mark.parametrize(("mask_labels", "label"), [(False, 80), (True, None)])
def test_unknown_items_keep_labels_unless_mask_labels_is_set(
    spark, sales, mask_labels, label
):
    settings = Settings(mask_labels=mask_labels)
    panel_df = build_features(sales, codes(spark), Spine.of(sales), settings)
    row = panel_df.filter("sku_name = 'C' AND month = 12").first()
    assert (row.sku_coded, row.sellin, row.month_sin, row.sellin_target_1) == (
        0,
        None,
        None,
        label,
    )


def test_padding_is_reversible_and_preserves_observed_nulls(sales):
    panel_df = aggregate_panel(sales, MEASURES)
    padded_df = pad_periods(panel_df, Spine.of(sales), MEASURES, pad_value=-1.0)
    assert [row.sellin for row in padded_df.filter("NOT observed").collect()] == [
        -1,
        -1,
        -1,
    ]
    assert_same_rows(drop_padding(padded_df), panel_df)


def test_extend_context_adds_monthly_placeholders_for_missing_items(spark, sales):
    items_df = create_local_dataframe(spark, [("A",), ("D",)], "sku_name string")
    context_df = extend_context(
        aggregate_panel(sales, MEASURES), items_df, period(2021, 1), lookback=2
    )
    assert sorted(
        context_df.filter("requested").select(*KEY, "placeholder").collect()
    ) == [
        ("A", 2020, 12, False),
        ("D", 2020, 12, True),
        ("D", 2021, 1, True),
    ]


def test_spine_position_counts_earlier_periods_even_for_unobserved_months(spark):
    spine = Spine.of(
        months(spark, (-3, 5), (2020, 12), (2021, 1), (2021, 3), (2_000_000_000, 1))
    )
    year_months = [
        (-9, 1),
        (-3, 5),
        (1999, 1),
        (2021, 1),
        (2021, 2),
        (2021, 3),
        (2_000_000_000, 2),
    ]
    positions = months(spark, *year_months).select(spine.position()).collect()
    assert [position for [position] in positions] == [0, 0, 1, 2, 3, 3, 5]
    with pytest.raises(ValueError, match="calendar months"):
        spine.calendar()


def test_spine_around_counts_only_observed_periods():
    spine = Spine((10, 11, 15, 16, 20, 21, 22), row_count=7)
    assert spine.around([11, 21], before=2, after=0) == [10, 11, 16, 20, 21]
    assert spine.around([15], before=0, after=2) == [15, 16, 20]


def test_in_periods_filters_rows(sales):
    filtered_df = sales.filter(in_periods({period(2020, 11), period(2021, 1)}))
    assert sorted(row.month for row in filtered_df.collect()) == [1, 11, 11, 11]
    assert sales.filter(in_periods([])).isEmpty()


def test_shift_period_rolls_over_year_and_ids_are_not_zero_padded(spark):
    shifted_df = months(spark, (2020, 11), (2021, 8)).withColumns(shift_period(4))
    assert shifted_df.select(forecast_id(), format_period()).collect() == [
        ("A_3_2021", "3/2021"),
        ("A_12_2021", "12/2021"),
    ]


def test_seasonal_cycle_length_is_max_observed_value(spark):
    november = (
        months(spark, (2020, 11))
        .withColumns(build_seasonal_features(range(1, 13)))
        .first()
    )
    assert [november[name] for name in CYCLE_LENGTHS] == [11, 2, 5, 2, 1]
    february = (
        months(spark, (2020, 2)).withColumns(build_seasonal_features({2, 8})).first()
    )
    assert (february.month_sin, february.month_cos, february["2month_series_sin"]) == (
        1,
        0,
        None,
    )


def test_periods_are_assigned_largest_first_to_smallest_fold(spark):
    df = months(
        spark, *((2020, month) for month in range(1, 6) for _ in range(6 - month))
    )
    assert [row.fold for row in assign_folds(df, 3).orderBy("month").collect()] == [
        0,
        1,
        2,
        2,
        1,
    ]


def test_invalid_rows_include_rejection_reason(spark):
    keys = [
        (None, 2020, 1),
        ("A", None, 1),
        ("A", 2020, None),
        ("A", 2020, 13),
        ("A", 2020, 1),
    ]
    rejected_df = invalid_rows(make_sales_df(spark, [(*key, 1, 1) for key in keys]))
    reasons = [row.reason for row in rejected_df.collect()]
    assert reasons == [
        "missing sku_name",
        "missing year",
        "missing month",
        "impossible month",
    ]


def test_prune_sales_validates_required_columns_and_warns_on_undroppable_columns(
    sales, caplog
):
    with pytest.raises(ValueError, match="sellout"):
        prune_sales(sales.drop("sellout"), MEASURES)
    dictionary = DataDictionary(categories=frozenset({"sellin", "colour", "size"}))
    with caplog.at_level(logging.WARNING):
        pruned_df = prune_sales(
            sales.withColumn("size", F.lit("L")), MEASURES, dictionary
        )
    assert pruned_df.columns == ["sku_name", "month", "year", *MEASURES]
    assert [record.args for record in caplog.records] == [("colour",), ("sellin",)]


def test_csv_dictionary_is_indexed_by_record_not_line(spark, tmp_path):
    path = tmp_path / "dictionary.csv"
    path.write_text(
        "Column Name,Meaning\n" + "".join(f'c{i},"two\nlines"\n' for i in range(38))
    )
    dictionary = DataDictionary.from_csv(spark, str(path))
    assert len(dictionary.documented) == 38
    assert dictionary.categories == {"c36", "c37"}


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError, match="at most 3 rows"):
        collect_bounded(spark.range(4), 3, "rows")


@pytest.mark.parametrize(
    "wrong",
    [
        {"folds": 1},
        {"horizon": 0},
        {"measures": ()},
        {"windows": (0,)},
        {"vocabulary_share": 0},
    ],
)
def test_invalid_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        Settings(**wrong)
