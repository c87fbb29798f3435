"""Readers and writers for Parquet tables, CSV, GMT, FASTA, scanner reports and service responses.

Every text format has a ``parse_*`` function for lines that are already in a DataFrame, and a
``read_*`` function for files in a directory.
"""
