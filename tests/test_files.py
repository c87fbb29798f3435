"""Tests for reading text-based input files and writing results."""

import gzip
import random

import pytest

from pairomics import Design
from pairomics.settings import InvalidInput
from pairomics.sources.expression import read_expression
from pairomics.sources.results import ResultFolder
from pairomics.sources.scanner import read_scanner_reports
from pairomics.sources.tables import read_table
from tests import awkward_tables
from tests.brute_force import group_by_key
from tests.helpers import (
    INF,
    assert_same_rows,
    frame,
    collect_rows,
    fetch_sql_rows,
    read_csv_records,
)


def write_files(directory, files):
    directory.mkdir(exist_ok=True)
    for name, text in files.items():
        (directory / str(name)).write_bytes(text.encode())
    return str(directory)


def test_parsed_scanner_reports_match_sql_reference(spark, tmp_path, tables):
    reports_df = read_scanner_reports(
        spark, write_files(tmp_path, awkward_tables.SCANNER_FILES)
    )
    assert_same_rows(
        collect_rows(reports_df), fetch_sql_rows(tables, "read_scanner_hits")[1]
    )


def test_csv_is_read_as_single_study_in_file_order(spark, tmp_path):
    text = (
        f"{awkward_tables.BOM}Protein_ID, Gene ,Note,WT.1,KD 1\r\n"
        'P1,"A, ""b""",x,1.5,n.d.\r\n'
        "P2,,y,-Inf, 2e1\r\n"
    )
    path = tmp_path / "proteins.csv.gz"
    path.write_bytes(gzip.compress(text.encode()))
    df = read_expression(spark, path, Design(["wt.1"], ["KD 1"]))
    assert df.columns == [
        "row_id",
        "protein_id",
        "gene",
        "Note",
        "wt.1",
        "KD 1",
        "study_id",
    ]
    assert sorted(collect_rows(df)) == [
        (1, "P1", 'A, "b"', "x", 1.5, None, 1),
        (2, "P2", None, "y", None, 20.0, 1),
    ]
    with pytest.raises(InvalidInput, match="missing columns: s1, s2"):
        read_expression(spark, path)


def test_csv_round_trips_special_characters_and_overwrites_previous_output(
    spark, tmp_path
):
    # Generate synthetic strings from characters that CSV parsers treat specially.
    rng = random.Random(9)
    alphabet = 'a ,"\\#\t\r\n\N{NO-BREAK SPACE}\N{GREEK SMALL LETTER BETA}'
    texts = ["".join(rng.choices(alphabet, k=rng.randint(1, 5))) for _ in range(3000)]
    rows = [(text, rng.choice([None, INF, 1e-320, rng.random()])) for text in texts]
    rows += [("NULL", 0.0), ("NaN", 0.0), (None, 0.0)]
    df = frame(spark, "text string, number double", rows)
    results = ResultFolder(spark, tmp_path)
    results.write_csv(table=df)
    results.write_csv(table=df)
    assert_same_rows(
        collect_rows(results.read_csv("table", df.schema)), rows, relative=0, absolute=0
    )
    external_reader_texts = [
        row["text"] for row in read_csv_records(tmp_path / "table")
    ]
    assert sorted(external_reader_texts) == sorted(text or "" for text, _ in rows)


def test_arrays_and_timestamps_are_serialized_to_csv_losslessly(spark, tmp_path):
    df = spark.sql(
        "SELECT array(1, 2) AS runs, timestamp_ntz'2025-01-02 03:04:05.000006' AS at"
    )
    ResultFolder(spark, tmp_path).write_csv(table=df)
    assert read_csv_records(tmp_path / "table") == [
        {"runs": "[1,2]", "at": "2025-01-02T03:04:05.000006"}
    ]


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path / "summary", {"thesis.txt": "years of work"})
    with pytest.raises(InvalidInput, match="no results"):
        ResultFolder(spark, tmp_path).write_csv(summary=spark.range(1))
    assert (tmp_path / "summary" / "thesis.txt").exists()
