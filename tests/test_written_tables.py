"""Tests that read back the output files written by queries and end-to-end analyses."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pairomics.plans.catalog import QUERIES
from tests.helpers import frame, read_csv_records


def test_malformed_upload_lines_are_written_with_raw_text(spark, tables, tmp_path):
    QUERIES["read_expression_files"](spark, tables, str(tmp_path))
    assert sorted(
        tuple(row.values()) for row in read_csv_records(tmp_path / "unreadable_lines")
    ) == [
        ("1", "4", "stray_quote", 'P2,"open,1,2,3,4'),
        ("1", "5", "surplus_fields", "P3,C,1,2,3,4,5,6"),
    ]
