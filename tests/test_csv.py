"""Tests that CSV records are read intact and malformed ones quarantined, using synthetic files."""

import csv
import io
import random
import re

import pytest

from pairomics.cli import main
from pairomics.jobs.csv_files import analyze_csv_files
from pairomics.operators.skew import TASK_ROWS_SETTING
from pairomics.plans.catalog import QUERIES
from pairomics.settings import InvalidInput
from pairomics.sources.csv_records import read_records
from pairomics.sources.expression import load_expression, read_expression
from pairomics.sources.results import ResultFolder
from pairomics.workspace import materialize
from tests.helpers import (
    assert_same_rows,
    get_current_plan,
    collect_rows,
    read_csv_records,
)

HEADER = "Protein_ID,Gene,Note,S1,S2,S3,R1,R2,R3\n"
MULTILINE_ROW = 'P1,TP53,"first\nsecond",10,11,12,12,13.5,13.9'
DECIMAL_COMMA_ROW = "P3,MYC,x,23,4,9,10,9,8,10.3"


def test_short_records_are_kept_and_extra_empty_field_is_quarantined(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a").write_text(
        f"{HEADER}P1,é,,1,2\n\nP2,,,1,1,1,2,2,2,\n", "latin1"
    )
    (tmp_path / "in" / "b").write_text(f'{HEADER.lower()}P3,"open,1\nP4,x\n')
    results = ResultFolder(spark, tmp_path / "out")
    actual = analyze_csv_files(str(tmp_path / "in"), results, encoding="ISO-8859-1")
    expected = [
        (1, "ok", "é", 1.5),
        (2, "quarantined", None, None),
        (3, "quarantined", None, None),
    ]
    expected.append((4, "ok", "x", None))
    assert_same_rows(
        collect_rows(actual, "row_id", "status", "gene", "mean_s"), expected
    )


def test_invalid_ids_and_unbalanced_quotes_are_quarantined(spark, tmp_path):
    ids = ["1", " 2 ", "x3", "4.5", "", "9" * 20]
    lines = [f'{row_id},P,"big" gene,,1,2,3,4,5,6' for row_id in ids]
    lines += [
        '7,P,"MYC,"note",1,2,3,4,5,6',
        'x8,P,G,,"1,2,3,4,5,6',
        "x9,P,G,,1,2,3,4,5,6,7",
    ]
    (tmp_path / "in.csv").write_text("\n".join([f"row_id,{HEADER}", *lines]))
    loaded = load_expression(spark, tmp_path / "in.csv")
    assert sorted(collect_rows(loaded.intensities, "row_id", "r3")) == [
        (1, 6.0),
        (2, 6.0),
    ]
    expected = [(None, row_id or None, "bad_id") for row_id in ids[2:]]
    expected += [(7, "7", "stray_quote"), (None, "x8", "stray_quote")]
    expected += [(None, "x9", "surplus_fields")]
    assert_same_rows(
        collect_rows(loaded.quarantined, "row_id", "record_id", "problem"), expected
    )


def test_no_single_task_sorts_an_entire_file(spark, tmp_path, monkeypatch, configure):
    num_tasks = spark.sparkContext.defaultParallelism + 4
    configure({TASK_ROWS_SETTING: 400 // num_tasks})
    monkeypatch.setattr(
        "pairomics.sources.csv_boundaries._BLOCK_LINES", 3, raising=False
    )
    plans, materialized_dfs = [], []

    def materialize_spy(df):
        plans.append(get_current_plan(df))
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    for module in ("csv_boundaries", "csv_records"):
        monkeypatch.setattr(f"pairomics.sources.{module}.materialize", materialize_spy)
    notes = [
        '"one",x',
        '"a\nb",x',
        '"23.4,x',
        '"a' + "\nb" * 7 + '",x',
        '"a\nb","c\nd"',
    ]
    texts = [f'{n},"P",{notes[n % 5]}' for n in range(200)]
    (tmp_path / "large.csv").write_text("\n".join(["id,protein,note,more", *texts]))
    records = read_records(spark, str(tmp_path))[1]
    expected = [(text, "stray_quote" if "23.4" in text else None) for text in texts]
    assert sorted(collect_rows(records, "text", "problem")) == sorted(expected)

    quote_state_dfs = [df for df in materialized_dfs if "inside" in df.columns]
    rows_per_task = [
        n
        for df in quote_state_dfs
        for _, n in collect_rows(df.groupBy("_metadata.file_name").count())
    ]
    assert max(rows_per_task) < 200
    assert not re.search(r"SortAggregate.*text#", "\n".join(plans))


def test_quotes_beyond_max_record_lines_do_not_form_multiline_record(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("pairomics.sources.csv_boundaries.MAX_RECORD_LINES", 50)
    lines = [
        "id,a",
        '0,"open',
        *(f"{n},x" for n in range(1, 99)),
        '99,5"',
        '100,"a\nb"',
    ]
    (tmp_path / "in.csv").write_text("\n".join(lines))
    actual = collect_rows(
        read_records(spark, str(tmp_path))[1].orderBy("place"), "text", "problem"
    )
    assert actual == [(lines[1], "stray_quote"), *((line, None) for line in lines[2:])]


def test_rejects_files_with_mismatched_headers(spark, tmp_path):
    (tmp_path / "a").write_text(HEADER)
    (tmp_path / "b").write_text(HEADER.replace("S1,S2", "S2,S1"))
    with pytest.raises(InvalidInput, match="differ"):
        read_expression(spark, tmp_path, file_format="csv")


def test_columns_are_aligned_by_name_and_files_missing_columns_are_quarantined(
    spark, tmp_path
):
    files = {
        "a": f"{HEADER}{MULTILINE_ROW}\n{DECIMAL_COMMA_ROW}\n",
        "b": "r3,r2,r1,s3,s2,s1, GENE ,Lab,lab\n6,5,4,3,2,1,MYC,north,south\n6,5\n",
        "c": "Gene,S1,S2,S3,R1,R2,R3\nEGFR,1,2,3,4,5,6,7\n",
        "d": "Gene,S1,Unseen\nKRAS,1,x\n",
        "e": 'Gene,"S1,S2,S3,R1,R2,R3\nBRAF,1,2,3,4,5,6\n',
        "f": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_text(text)
    loaded = load_expression(spark, tmp_path, file_format="csv", columns="by_name")
    assert "Unseen" not in loaded.intensities.columns
    assert sorted(
        collect_rows(
            loaded.intensities, "row_id", "gene", "Note", "s1", "r3", "Lab", "lab_10"
        )
    ) == [
        (1, "TP53", "first\nsecond", 10, 13.9, None, None),
        (3, "MYC", None, 1, 6, "north", "south"),
        (4, None, None, None, 6, None, None),
    ]
    assert sorted(collect_rows(loaded.quarantined, "row_id", "problem")) == [
        (2, "surplus_fields"),
        (5, "surplus_fields"),
        (6, "missing_columns"),
        (7, "missing_columns"),
    ]
    with pytest.raises(InvalidInput, match="no file has"):
        load_expression(spark, tmp_path / "d", file_format="csv", columns="by_name")


def test_file_missing_study_id_is_quarantined_when_other_files_have_it(spark, tmp_path):
    (tmp_path / "a").write_text(f"{HEADER}{MULTILINE_ROW}")
    (tmp_path / "b").write_text(f"Study_ID,{HEADER}7,{MULTILINE_ROW}")
    loaded = load_expression(spark, tmp_path, file_format="csv", columns="by_name")
    assert collect_rows(loaded.intensities, "row_id", "study_id") == [(2, "7")]
    assert collect_rows(loaded.quarantined, "row_id", "problem") == [
        (1, "missing_columns")
    ]


def test_cli_analyzes_directory_with_one_file_per_study(spark, tables, tmp_path):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    upregulated = "10;11;12;12;13,5;13,9"
    unchanged = "9;9,1;9,2;9,1;9;9,2"
    (input_dir / "liver").write_text(
        f"Gene;S1;S2;S3;R1;R2;R3\nTP53;{upregulated}\nMYC;{unchanged}\n"
    )
    (input_dir / "lung").write_text(
        f"R1;R2;R3;S1;S2;S3;Lab;Gene\n{upregulated};north;TP53\n"
    )
    reader_args = [
        "--format",
        "csv",
        "--reader",
        "sep=;",
        "decimal=,",
        "columns=by_name",
        "studies=by_file",
    ]
    main(
        [
            "analyze",
            str(input_dir),
            str(output_dir),
            "--annotations",
            tables,
            *reader_args,
        ]
    )

    def read_column_by_study(table, column):
        return {
            row["study_id"].rpartition("/")[2]: float(row[column])
            for row in read_csv_records(output_dir / table)
        }

    assert read_column_by_study("summary", "proteins") == {"liver": 2, "lung": 1}
    fold_changes = read_column_by_study("significant_proteins", "log2fc")
    assert fold_changes == pytest.approx({"liver": 6.4 / 3, "lung": -6.4 / 3})


def test_decimal_commas_are_parsed_only_in_replicate_columns(spark, tmp_path):
    path = tmp_path / "in.csv"
    path.write_text(
        HEADER.replace(",", ";") + "P1;TP53;1,5;23,4; -0,5 ;2,3e+01;7;1.234;1,2,3\n"
    )
    actual = read_expression(spark, path, sep=";", decimal=",")
    expected = ("1,5", 23.4, -0.5, 23, 7, None, None)
    assert collect_rows(actual, "Note", "s1", "s2", "s3", "r1", "r2", "r3") == [
        expected
    ]


@pytest.mark.parametrize("option", ["decimal", "columns", "studies", "unknown"])
def test_rejects_invalid_reader_options(spark, tmp_path, option):
    with pytest.raises(InvalidInput, match=option):
        read_expression(spark, tmp_path / "in.csv", **{option: "?"})


def test_exported_results_round_trip(spark, tables, tmp_path):
    exported_df = QUERIES["export_results"](spark, tables, str(tmp_path))
    csv_df = read_expression(spark, tmp_path / "results_csv", file_format="csv")
    typed_df = csv_df.selectExpr(
        *(f"CAST({name} AS {dtype})" for name, dtype in exported_df.dtypes)
    )
    assert_same_rows(
        collect_rows(typed_df), collect_rows(exported_df), relative=0, absolute=0
    )
    parquet_df = spark.read.parquet(str(tmp_path / "results_parquet")).replace("", None)
    assert_same_rows(
        collect_rows(parquet_df), collect_rows(exported_df), relative=0, absolute=0
    )
