"""Schemas and readers for the Parquet input tables, each a file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession

_REPLICATE_SCHEMA = "s1 double, s2 double, s3 double, r1 double, r2 double, r3 double"
_PROTEIN_ROW_SCHEMA = f"row_id bigint, study_id bigint, protein_id string, gene string, {_REPLICATE_SCHEMA}"

SCHEMAS = {
    "protein_intensities": f"{_PROTEIN_ROW_SCHEMA}, quantified_at timestamp_ntz",
    "intensity_revisions": (
        f"revision_id bigint, {_PROTEIN_ROW_SCHEMA}, withdrawn boolean, revised_at timestamp_ntz"
    ),
    "uploads": (
        "upload_id bigint, file_name string, control_cols array<string>, case_cols array<string>, "
        "p_cutoff double, fc_cutoff double, uploaded_at timestamp_ntz"
    ),
    "upload_lines": "upload_id bigint, line_no bigint, line_text string",
    "gene_sets": "library string, organism string, term string, gene string",
    "gmt_lines": "line_id bigint, library string, line_text string",
    "interactions": (
        "interaction_id bigint, node1 string, node2 string, score double, reported_at timestamp_ntz"
    ),
    "interaction_responses": (
        "response_id bigint, status_code int, body string, fetched_at timestamp_ntz"
    ),
    "protein_sequences": "seq_id bigint, gene string, residues string",
    "fasta_lines": "file_id bigint, line_no bigint, line_text string",
    "scanner_lines": "file_id bigint, line_no bigint, line_text string",
    "motif_library": "motif string, regex string, motif_role string",
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that readers match the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory using its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def stream_table(
    spark: SparkSession, data_dir: str, table_name: str, batch_bytes: int = 256 * 2**30
) -> DataFrame:
    """Read a table as a file stream, with about ``batch_bytes`` of input per micro-batch."""
    # The file source treats a plain path as a directory. A glob also matches a single file.
    escaped_dir = escape_glob_path(data_dir)
    reader = spark.readStream.schema(SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    return reader.parquet(table_path(escaped_dir, "{" + table_name + "}"))
