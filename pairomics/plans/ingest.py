"""Queries that parse and analyze raw text from user uploads and external tools."""

from pyspark.sql import DataFrame, SparkSession

from pairomics.jobs.responses import analyze_responses
from pairomics.jobs.uploads import VERDICT_COLUMNS, analyze_uploads
from pairomics.sources import uploads
from pairomics.sources.fasta import parse_fasta
from pairomics.sources.gmt import parse_gmt
from pairomics.sources.responses import parse_responses
from pairomics.sources.results import ResultFolder
from pairomics.sources.scanner import parse_scanner_reports
from pairomics.sources.tables import read_table
from pairomics.workspace import materialize


def validate_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded CSV file against its design and report the reason for any failure.

    The validation result is ``bad_design``, ``no_rows``, ``missing_column`` or ``ok``.
    """
    return uploads.validate_uploads(*_read_upload_tables(spark, data_dir)).select(
        *VERDICT_COLUMNS
    )


def read_expression_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse valid uploads into a long-format intensity table and quarantine malformed lines.

    Non-numeric and non-finite values become null. A line is malformed if it has an unclosed quote
    or too many fields.
    """
    designs, lines = _read_upload_tables(spark, data_dir)
    validated = materialize(uploads.validate_uploads(designs, lines))
    parsed = uploads.parse_uploads(validated, lines)
    ResultFolder(spark, output_dir).write_csv(
        unreadable_lines=uploads.unreadable_lines(parsed)
    )
    return uploads.intensities_by_sample(uploads.readable_records(parsed))


def csv_differential_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and write differential expression per valid upload, using its design and cutoffs."""
    return analyze_uploads(
        *_read_upload_tables(spark, data_dir), ResultFolder(spark, output_dir)
    )


def _read_upload_tables(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "uploads"), read_table(
        spark, data_dir, "upload_lines"
    )


def read_gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-supplied GMT libraries into one row per term and gene."""
    return parse_gmt(read_table(spark, data_dir, "gmt_lines"))


def read_fasta_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user-supplied FASTA files into one sequence per record."""
    return parse_fasta(read_table(spark, data_dir, "fasta_lines"))


def read_scanner_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate motif scanner reports into hits and positions per gene and motif."""
    return parse_scanner_reports(read_table(spark, data_dir, "scanner_lines"))


def read_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse scored pairs from the interaction service's saved responses.

    Failed requests, header lines and incomplete lines are skipped. No score threshold is applied.
    """
    return parse_responses(read_table(spark, data_dir, "interaction_responses"))


def response_network_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and analyze one network per saved response, and write its edges and statistics."""
    responses = read_table(spark, data_dir, "interaction_responses")
    return analyze_responses(responses, ResultFolder(spark, output_dir))
