"""Tests for ingesting CSV files from disk. The malformed lines are synthetic."""

import csv
import gzip
import random
from itertools import pairwise
from pathlib import Path

import pytest

from shelfcast.operators.joins import join_lookup
from shelfcast.plans.ingestion import CsvIngestion
from shelfcast.queries import ingestion, ingestion_sql
from shelfcast.sources import csv_lines, csv_records
from shelfcast.sources.csv_lines import FILE_KEY, read_lines, stream_text
from shelfcast.sources.small_tables import create_local_dataframe
from shelfcast.streaming.csv_files import CsvLoader
from shelfcast.streaming.runtime import run_streams
from tests.helpers import assert_matches_sql, list_intermediate_folders

MEASURES = ("sellin", "sellout")
HEADER = "sku_name,month,year,sellin,sellout"


def write_csv(path: Path, lines: list[str], line_end: str = "\n") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + line_end for line in lines).encode())


def test_lines_are_numbered_across_file_splits(spark, tmp_path):
    lines = [HEADER, *(f"item{i},1,2020,1,1" if i % 7 else "" for i in range(900))]
    write_csv(tmp_path / "train" / "large file+1.csv", lines)
    write_csv(
        tmp_path / "test" / "small.csv", ["﻿sku_name,month,year", "a,1,2021"], "\r\n"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    session.conf.set("spark.sql.files.openCostInBytes", 0)

    actual = read_lines(session, str(tmp_path)).drop("line_id").collect()

    assert sorted(actual) == [
        ("test", "small.csv", 1, "sku_name,month,year"),
        ("test", "small.csv", 2, "a,1,2021"),
        *(("train", "large file+1.csv", *line) for line in enumerate(lines, start=1)),
    ]


def test_rejected_lines_are_quarantined_with_reason(spark, tmp_path, location):
    bad_lines = {
        '"a,1,2020,1,1': "broken quoting",
        "a,1,2020,1": "wrong number of fields",
        "NA,1,2020,1,1": "unusable sku_name",
        "a,1,FY20,1,1": "unusable year",
        "a,Mar,2020,1,1": "unusable month",
        "a,1,2020,3 pcs,1": "unusable sellin",
        'a,1,2020,1,"1,5"': "unusable sellout",
    }
    write_csv(
        tmp_path / "train" / "a.csv",
        [HEADER, *bad_lines, "a,03,2020.0,inf, 120e-1 ", ""],
    )
    write_csv(tmp_path / "train" / "b.csv", ["sku_name,month,year", "a,1,2020"])
    job = CsvIngestion.for_sales(location, MEASURES)

    job.load(read_lines(spark, str(tmp_path)))

    assert job.accepted.read().drop("line_id").collect() == [("a", 3, 2020, None, 12.0)]
    assert sorted(job.quarantine.read().drop("line_id", "folder").collect()) == [
        *(
            ("a.csv", line_no, *entry)
            for line_no, entry in enumerate(bad_lines.items(), start=2)
        ),
        ("b.csv", 2, "a,1,2020", "no usable header"),
    ]


def test_every_non_blank_line_is_accepted_or_rejected(spark, data_dir):
    rejected_df = ingestion.rejected_csv_lines(spark, data_dir)
    assert rejected_df.filter("reason IS NULL").isEmpty()
    assert_matches_sql(
        rejected_df.drop("reason"), data_dir, ingestion_sql.REJECTED_LINES
    )


def test_hand_edited_files_are_validated_line_by_line(spark, medium_dir):
    audit_df = ingestion.audit_uploads(spark, medium_dir)
    assert_matches_sql(audit_df, medium_dir, ingestion_sql.UPLOAD_FILE_RECORDS)


@pytest.fixture(scope="module")
def remarks() -> list[tuple]:
    """Build rows with embedded newlines, quotes, and text that resembles records or headers."""
    tokens = [
        "\n",
        "\r\n",
        "\r",
        '"',
        '""',
        ",",
        "\\",
        " ",
        "é🙂",
        "\na,1,2020,1,x\n",
        HEADER,
        "#",
    ]
    rng = random.Random(6)
    texts = [
        "".join(rng.choices(tokens, k=rng.choice([1, 1, 4, 40]))) for _ in range(150)
    ]
    return [
        (f"{texts[-n]}{n}", n % 14, 2020, n / 7, text) for n, text in enumerate(texts)
    ]


@pytest.mark.parametrize(("split_bytes", "line_end"), [(1 << 20, "\n"), (211, "\r\n")])
def test_multiline_records_are_parsed_at_any_split_size(
    spark, tmp_path, location, remarks, monkeypatch, split_bytes, line_end
):
    (tmp_path / "train").mkdir()
    for name, rows in (("a.csv", remarks[:100]), ("b.csv", remarks[100:])):
        with open(tmp_path / "train" / name, "w", encoding="utf-8", newline="") as file:
            writer = csv.writer(file, lineterminator=line_end)
            writer.writerows([("sku_name", "month", "year", "sellin", "remark"), *rows])
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 17)
    job = CsvIngestion.for_sales(location, ["sellin"], ["remark"])

    def reset_split_size_and_join(*args):
        session.conf.unset("spark.sql.files.maxPartitionBytes")
        return join_lookup(*args)

    # Use tiny splits only for the raw text, not for the tables derived from it.
    monkeypatch.setattr(csv_lines, "join_lookup", reset_split_size_and_join)
    job.load(read_lines(session, str(tmp_path), multiline=True))

    accepted = job.accepted.read().drop("line_id").collect()
    assert sorted(accepted) == sorted(row for row in remarks if 1 <= row[1] <= 12)
    rejected = job.quarantine.read().orderBy("file_name", "line_no").collect()
    assert {row.reason for row in rejected} == {"unusable month"}
    rejected_remarks = [next(csv.reader([row.raw_text]))[-1] for row in rejected]
    assert rejected_remarks == [row[-1] for row in remarks if row[1] in (0, 13)]


def test_unclosed_or_overlong_quoted_fields_do_not_merge_lines(spark, tmp_path):
    lines = ['"a', 'b"', '"stray', "c", "d", 'stray"', '"never closed', "e"]
    write_csv(tmp_path / "train" / "a.csv", lines)
    records_df = csv_records.join_quoted_lines(
        read_lines(spark, str(tmp_path)), FILE_KEY, 3
    )
    expected = [(1, '"a\nb"'), *enumerate(lines[2:], start=3)]
    assert sorted(records_df.select("line_no", "raw_text").collect()) == expected


@pytest.mark.parametrize("block_lines", [1, 7, 1000])
def test_record_boundaries_match_stdlib_csv_reader(spark, monkeypatch, block_lines):
    rng = random.Random(block_lines)
    rows = []
    expected = []
    for name in ("a.csv", "b.csv", "c.csv"):
        lines = [
            "".join(rng.choices('"",,a ', k=rng.randrange(7))) for _ in range(400)
        ] + ['a"']
        rows += [
            (line_no, "train", name, line_no, line)
            for line_no, line in enumerate(lines, 1)
        ]
        reader = csv.reader(line + "\n" for line in lines)
        ends = [0, *(reader.line_num for _ in reader)]
        expected += [
            (name, start + 1, "\n".join(lines[start:end]))
            for start, end in pairwise(ends)
        ]
    schema = (
        "line_id long, folder string, file_name string, line_no long, raw_text string"
    )
    monkeypatch.setattr(csv_records, "BLOCK_LINES", block_lines)
    records_df = csv_records.join_quoted_lines(
        create_local_dataframe(spark, rows, schema), FILE_KEY
    )
    assert (
        sorted(records_df.select("file_name", "line_no", "raw_text").collect())
        == expected
    )


def test_parser_recovers_after_stray_quotes(spark, tmp_path, location):
    invalid = ['12" pan,1,2020,1,"two\nlines"', '"unclosed,1,2020,1,\nb,1,2020,1,"x"']
    valid = [
        'a,1,2020,1,"one\nfake,1,2020,1,\nmore"',
        'c,1,2020,1,"say ""\n"""',
        "d,1,2020,1,",
    ]
    header = "sku_name,month,year,sellin,remark"
    write_csv(
        tmp_path / "train" / "a.csv",
        [header, invalid[0], valid[0], invalid[1], *valid[1:]],
    )
    job = CsvIngestion.for_sales(location, ["sellin"], ["remark"])

    job.load(read_lines(spark, str(tmp_path), multiline=True))

    accepted = dict(job.accepted.read().select("sku_name", "remark").collect())
    assert accepted == {"a": "one\nfake,1,2020,1,\nmore", "c": 'say "\n"', "d": None}
    rejected = dict(job.quarantine.read().select("raw_text", "reason").collect())
    assert rejected == dict.fromkeys(invalid, "broken quoting")


def test_full_sales_table_round_trips_through_csv(spark, medium_dir):
    loaded_df = ingestion.load_multiline_sales(spark, medium_dir)
    assert_matches_sql(loaded_df, medium_dir, ingestion_sql.CLEANED_FULL_SALES)


def test_new_files_are_ingested_exactly_once_across_restarts(spark, tmp_path, location):
    input_dir = tmp_path / "inbox"

    def run_loader() -> CsvLoader:
        job = CsvLoader(location, MEASURES)
        run_streams(job.sinks(stream_text(spark, str(input_dir))))
        return job

    write_csv(input_dir / "train" / "1.csv", [HEADER, "a,1,2020,1,1", HEADER])
    run_loader()
    write_csv(
        input_dir / "train" / "2.csv",
        ["sellout,sellin,year,month,sku_name", "2,3,2020,2,b", ""],
    )
    write_csv(input_dir / "test" / "1.csv", ["sku_name,month,year", "a,3,2020"])
    run_loader()
    job = run_loader()

    sales = job.sales.accepted.read().drop("line_id").collect()
    assert sorted(sales) == [("a", 1, 2020, 1, 1), ("b", 2, 2020, 3, 2)]
    assert job.requests.accepted.read().drop("line_id").collect() == [("a", 3, 2020)]
    assert sorted(job.file_records().collect()) == [
        ("test", "1.csv", 1, 0, 0),
        ("train", "1.csv", 1, 1, 0),
        ("train", "2.csv", 1, 0, 1),
    ]


@pytest.mark.parametrize("streamed", [False, True])
def test_every_file_is_read_or_recorded_as_skipped(spark, tmp_path, location, streamed):
    input_dir = tmp_path / "inbox"
    for name in ("a.csv", "B.CSV", "c.csv.bak"):
        write_csv(input_dir / "train" / name, [HEADER, f"{name},1,2020,1,1"])
    (input_dir / "train" / "d.csv.gz").write_bytes(
        gzip.compress(f"{HEADER}\nd,1,2020,1,1".encode())
    )
    job = CsvLoader(location, MEASURES)

    if streamed:
        run_streams(job.sinks(stream_text(spark, str(input_dir))))
    else:
        job.sales.load(read_lines(spark, str(input_dir)))

    assert {row.sku_name for row in job.sales.accepted.read().collect()} == {
        "a.csv",
        "B.CSV",
        "d",
    }
    skipped = job.sales.quarantine.read().select("file_name", "reason").collect()
    assert skipped == [("c.csv.bak", "not a CSV file")]


def test_micro_batches_clean_up_staging_and_assign_unique_line_ids(
    spark, tmp_path, location
):
    for i in range(5):
        write_csv(tmp_path / "inbox" / "train" / f"{i}.csv", [HEADER, "a,1,2020,1,1"])
    job = CsvLoader(location, MEASURES)
    dirs_before = list_intermediate_folders(spark)

    run_streams(
        job.sinks(stream_text(spark, str(tmp_path / "inbox"), files_per_batch=1))
    )

    assert job.sales.accepted.version() == 4
    assert list_intermediate_folders(spark) <= dirs_before
    assert job.sales.accepted.read().select("line_id").distinct().count() == 5
