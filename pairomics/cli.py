"""Comparative proteomics of paired samples on Apache Spark."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pairomics.jobs.analysis import run_analysis
from pairomics.jobs.reports import PATHWAY_LIBRARY, PROCESS_LIBRARY
from pairomics.jobs.term_reports import plot_term_reports
from pairomics.jobs.upload_analysis import interpret_uploads
from pairomics.jobs.uploads import analyze_upload_folder
from pairomics.plans.catalog import QUERIES
from pairomics.session import get_spark
from pairomics.settings import (
    DEFAULT_CUTOFFS,
    DEFAULT_DESIGN,
    FDR_CUTOFFS,
    Cutoffs,
    Design,
    InvalidInput,
)
from pairomics.sources.annotations import Annotations
from pairomics.sources.responses import LAST_FIELD
from pairomics.sources.results import ResultFolder
from pairomics.sources.tables import SCHEMAS
from pairomics.sources.uploads import read_upload_files
from pairomics.workspace import materialize, temporary_tables


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")
        return
    spark = get_spark(options.master)
    with temporary_tables(spark):
        try:
            options.run(spark, options).show()
        except InvalidInput as error:
            parser.exit(2, f"{parser.prog}: {error}\n")


def _run_analyze_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    design = Design(options.control, options.case)
    default_cutoffs = FDR_CUTOFFS if options.adjusted else DEFAULT_CUTOFFS
    log2fc = default_cutoffs.log2fc if options.log2fc is None else options.log2fc
    cutoffs = Cutoffs(options.p, log2fc, options.min_score)
    if options.annotations:
        annotations = Annotations.from_folder(spark, options.annotations)
    else:
        library_paths = {
            PATHWAY_LIBRARY: options.pathways,
            PROCESS_LIBRARY: options.processes,
        }
        libraries = {library: path for library, path in library_paths.items() if path}
        annotations = Annotations.from_files(
            spark,
            libraries,
            options.interactions,
            options.sequences,
            options.organism,
            options.score_field,
        )
    reader_options = {
        key: value for key, _, value in (pair.partition("=") for pair in options.reader)
    }
    return run_analysis(
        spark,
        options.input,
        annotations,
        options.output,
        design,
        cutoffs,
        options.format,
        options.adjusted,
        **reader_options,
    )


def _run_uploads_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    uploads = spark.read.json(options.designs, SCHEMAS["uploads"], mode="FAILFAST")
    results = ResultFolder(spark, options.output)
    if not options.annotations:
        return analyze_upload_folder(uploads, options.folder, results)
    lines = materialize(read_upload_files(uploads, options.folder))
    annotations = Annotations.from_folder(spark, options.annotations)
    return interpret_uploads(uploads, lines, annotations, results)


def _run_terms_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    results = ResultFolder(spark, options.output)
    return plot_term_reports(options.reports, results, options.top, sep=options.sep)


def _run_query_command(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    query = QUERIES[options.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = query(
        spark, options.data_dir, *([options.output] if accepts_output_dir else [])
    )
    results = ResultFolder(spark, options.output)
    results.write_parquet(f"{options.name}.parquet", result)
    return spark.read.parquet(results.location(f"{options.name}.parquet"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pairomics", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if not run through spark-submit"
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the ready-made queries")

    query = commands.add_parser(
        "query", help="run one ready-made query over a data folder"
    )
    query.set_defaults(run=_run_query_command)
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument("data_dir", help="folder of Parquet tables")
    query.add_argument("output", help="folder for the results")

    uploads = commands.add_parser(
        "uploads", help="test many CSV files, each with its own design"
    )
    uploads.set_defaults(run=_run_uploads_command)
    uploads.add_argument(
        "designs", help="JSON lines with the columns of the uploads table"
    )
    uploads.add_argument("folder", help="folder of the CSV files")
    uploads.add_argument("output", help="folder for the results")
    uploads.add_argument(
        "--annotations", help="data folder; with it, the whole analysis is run"
    )

    terms = commands.add_parser(
        "terms", help="rank and plot the terms of saved enrichment reports"
    )
    terms.set_defaults(run=_run_terms_command)
    terms.add_argument(
        "reports", help="CSV files with Term, Overlap and Adjusted P-value"
    )
    terms.add_argument("output", help="folder for the results")
    terms.add_argument(
        "--top", type=int, default=20, help="terms to plot for each report"
    )
    terms.add_argument("--sep", default=",", help="the files' field separator")

    analyze = commands.add_parser("analyze", help="run the whole comparison")
    analyze.set_defaults(run=_run_analyze_command)
    add = analyze.add_argument
    add("input", help="table of intensities")
    add("output", help="folder for the result tables")
    add(
        "--format", choices=["csv", "parquet"], help="if the input's name does not tell"
    )
    add("--reader", nargs="+", default=[], metavar="KEY=VALUE", help="such as sep=;")
    add("--control", nargs="+", default=DEFAULT_DESIGN.control, help="control columns")
    add(
        "--case",
        nargs="+",
        default=DEFAULT_DESIGN.case,
        help="case columns, paired by position",
    )
    add("--p", type=float, default=DEFAULT_CUTOFFS.p, help="p-value cutoff")
    add(
        "--adjusted",
        action="store_true",
        help="call hits on false-discovery-adjusted p-values",
    )
    add(
        "--log2fc", type=float, help="fold change cutoff: 0.585, or 1.5 with --adjusted"
    )
    add(
        "--min-score",
        type=float,
        default=DEFAULT_CUTOFFS.interaction_score,
        help="for edges",
    )
    add("--annotations", help="data folder with gene sets, interactions and sequences")

    add = analyze.add_argument_group(
        "annotation files, used without --annotations"
    ).add_argument
    add("--pathways", help="GMT files of pathways")
    add("--processes", help="GMT files of biological processes")
    add("--interactions", help="saved tab-separated answers of the interaction service")
    add("--score-field", type=int, default=LAST_FIELD, help="their score field, from 1")
    add("--sequences", help="FASTA files")
    add("--organism", default="human", help="how the results name the organism")
    return parser
