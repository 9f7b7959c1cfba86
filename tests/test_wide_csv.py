"""Tests that CSV validation does not duplicate parsing expressions for each measure column."""

from shelfcast.operators import csv_validation
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.sources.tables import CSV_LINES, STREAM_SCHEMAS


def test_measures_share_one_parser_and_first_invalid_measure_is_reported(
    spark, monkeypatch
):
    monkeypatch.setattr(csv_validation, "materialize", lambda df: df)
    measures = [f"m{i}" for i in range(30)]
    # These lines and their invalid values are synthetic test data.
    suffixes = ['" 2e1 ",NA,-inf', "1e999,,3", "inf,1d,0x1p3", "1,2,Infinity"]
    lines = [",".join(["sku_name", "year", "month", *measures])]
    lines += ["a,2020,1," + "1," * 27 + suffix for suffix in suffixes]
    rows = [
        (line_no, "train", "a.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]
    lines_df = create_local_dataframe(spark, rows, STREAM_SCHEMAS[CSV_LINES])
    narrow_df, wide_df = (
        csv_validation.validate_lines(lines_df, "train", measures[:n]) for n in (1, 30)
    )

    plans = [
        df._jdf.queryExecution().analyzed().toJSON() for df in (narrow_df, wide_df)
    ]
    assert plans[0].count("RLike") == plans[1].count("RLike") > 0
    assert [
        (row.m27, row.m28, row.m29, row.reason) for row in sorted(wide_df.collect())[1:]
    ] == [
        (20.0, None, None, None),
        (None, None, 3.0, None),
        (None, None, None, "unusable m28"),
        (1.0, 2.0, None, "unusable m29"),
    ]
