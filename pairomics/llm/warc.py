"""Read and write web pages as WARC 1.1 records (ISO 28500) in seekable Zstandard bundles.

Payloads are deduplicated. Later pages with identical bytes become ``revisit`` records that reference
the ``response`` holding the payload, and readers resolve that reference through the index. Duplicates
are detected by digest, so only pages that are likely duplicates are shuffled.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from pairomics.functions.expressions import add_columns, literal, aggregate_by
from pairomics.llm.bundles import BundleLayout, BundleStore
from pairomics.llm.documents import DOC_KEY, with_doc_key, attach_sparse_decisions
from pairomics.operators.skew import skew_join
from pairomics.session import ensure_parallelism
from pairomics.workspace import materialize

# The standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"

_LINE_END = literal("\r\n")
_BLANK_LINE = literal("\r\n\r\n")


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    layout: BundleLayout = BundleLayout(),
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to a new directory.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest
    id becomes the response and the others become revisits. ``captured_at`` is the timestamp of all
    records and defaults to now.

    Null html is written as an empty payload, and a very large payload gets its own frame. A null or
    empty URL is written as ``about:blank``, and URL characters outside visible ASCII are
    percent-encoded. Null ids sort last, and rows with the same id become separate records in a
    deterministic order. Other columns are ignored, and empty input produces an archive with no bundles.
    """
    docs = pages.selectExpr("page_id AS doc_id", "html AS text", "url")
    keyed_docs = ensure_parallelism(with_doc_key(docs, "url"), *DOC_KEY)
    annotated_docs = attach_sparse_decisions(
        keyed_docs, _find_revisits(keyed_docs, min_revisit_bytes)
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    BundleStore(pages.sparkSession, path).write(
        _build_records(_add_digest_and_record_id(annotated_docs), warc_date),
        ".warc",
        layout,
    )


def read_records(
    spark: SparkSession, path: str, ids: DataFrame | None = None
) -> DataFrame:
    """Read all records of an archive, or only those whose ``record_id`` is in ``ids``.

    Each row has the ``record_id``, ``record_type``, ``page_id``, ``url``, all WARC ``headers`` and the
    record's own ``payload``, which is empty for a revisit.
    """
    store = BundleStore(spark, path)
    return _parse_records(store.read(_get_index_entries(store, ids)))


def read_pages(
    spark: SparkSession, path: str, ids: DataFrame | None = None, **payload_exprs: str
) -> DataFrame:
    """Like :func:`read_records`, but resolve each revisit to the payload of the page it ``refers_to``.

    ``payload_exprs`` are optional named SQL expressions over ``payload`` to return instead of it.
    They are evaluated once per stored payload, before any shuffle.
    """
    payload_exprs = payload_exprs or {"payload": "payload"}
    projections = [
        f"{expression} AS {name}" for name, expression in payload_exprs.items()
    ]
    page_cols = ["record_id", "record_type", "page_id", "url"]
    store = BundleStore(spark, path)
    entries = _get_index_entries(store, ids)
    responses, revisits = (
        _parse_records(store.read(entries.filter(entries["kind"] == kind)))
        for kind in ("response", "revisit")
    )
    revisits = materialize(
        revisits.selectExpr(*page_cols, "headers['WARC-Refers-To'] AS original")
    )
    originals = read_records(spark, path, revisits.selectExpr("original AS record_id"))
    originals = originals.selectExpr(
        "record_id AS original", "page_id AS refers_to", *projections
    )
    resolved = skew_join(revisits, originals, ["original"], "left").drop("original")
    return resolved.unionByName(
        responses.selectExpr(*page_cols, *projections), allowMissingColumns=True
    )


def find_corrupt_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``record_id``, ``bundle``, ``frame`` and ``problem`` of each unreadable page.

    The problem is ``missing_bundle``, ``bad_seek_table``, ``bad_frame``, or ``lost_original`` for an
    intact revisit whose original is unreadable. All other ids in the index can be passed to
    :func:`read_pages`. An intact or empty archive returns no rows.
    """
    store = BundleStore(spark, path)
    frame_keys = ["bundle", "frame"]
    corrupt_frames = materialize(store.damaged_frames())
    corrupt_records = store.index.join(corrupt_frames, frame_keys).select(
        "record_id", *frame_keys, "problem"
    )
    if corrupt_frames.isEmpty():
        return corrupt_records
    intact_revisits = store.index.filter("kind = 'revisit'").join(
        corrupt_frames, frame_keys, "left_anti"
    )
    references = _parse_records(store.read(intact_revisits)).selectExpr(
        "record_id", "headers['WARC-Refers-To'] original"
    )
    dangling_refs = skew_join(
        references,
        corrupt_records.selectExpr("record_id AS original"),
        ["original"],
        "left_semi",
    )
    orphaned_revisits = intact_revisits.join(dangling_refs, "record_id", "left_semi")
    return corrupt_records.union(
        orphaned_revisits.selectExpr("record_id", *frame_keys, "'lost_original'")
    )


def _get_index_entries(store: BundleStore, ids: DataFrame | None) -> DataFrame:
    if ids is None:
        return store.index
    return store.index.join(
        ids.select("record_id").distinct(), "record_id", "left_semi"
    )


def _add_digest_and_record_id(docs: DataFrame) -> DataFrame:
    """Add the payload ``digest`` and a deterministic ``record_id`` that is stable across reruns."""
    # In UUID version 8, all bits except the version and variant are implementation-defined.
    uuid_regex_args = (
        "'(.{8})(.{4})(.{3})(.{3})(.{12}).*', '<urn:uuid:$1-$2-8$3-8$4-$5>'"
    )
    return add_columns(
        docs,
        digest="sha2(text, 256)",
        record_id=f"regexp_replace(sha2(concat_ws(' ', doc, copy, digest, row.url), 256), {uuid_regex_args})",
    )


def _find_revisits(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the key of each page with a duplicate payload and the record id of its ``original``."""
    eligible_docs = _add_digest_and_record_id(
        docs.filter(f"octet_length(text) >= {min_bytes}")
    )
    digests = materialize(eligible_docs.select(*DOC_KEY, "digest", "record_id"))
    originals = aggregate_by(
        digests,
        ["digest"],
        original="min_by(record_id, struct(doc, copy))",
        pages="count(*)",
    )
    duplicates = skew_join(digests, originals.filter("pages > 1"), ["digest"])
    return duplicates.filter("record_id != original").select(*DOC_KEY, "original")


def _build_records(pages: DataFrame, warc_date: str) -> DataFrame:
    encoded_char_sql = (
        "IF(char RLIKE '[!-~]', char, regexp_replace(hex(char), '..', '%$0'))"
    )
    encoded_url_sql = (
        f"array_join(transform(split(row.url, ''), char -> {encoded_char_sql}), '')"
    )
    http_headers = {
        "Content-Type": "'text/html; charset=utf-8'",
        "Content-Length": "octet_length(text)",
    }
    warc_headers = {
        "WARC-Type": "kind",
        "WARC-Record-ID": "record_id",
        "WARC-Date": literal(warc_date),
        "WARC-Target-URI": f"nvl(nullif(_url, ''), {literal(UNKNOWN_URL)})",
        "WARC-Payload-Digest": "concat('sha256:', digest)",
        "WARC-Profile": f"nvl2(original, {literal(REVISIT_PROFILE)}, NULL)",
        "WARC-Refers-To": "original",
        "Page-ID": "doc_id",
        "Content-Type": "'application/http;msgtype=response'",
        "Content-Length": "octet_length(_block)",
    }
    return add_columns(
        pages,
        kind="nvl2(original, 'revisit', 'response')",
        _url=f"IF(row.url RLIKE '[^!-~]', {encoded_url_sql}, row.url)",
        _block=f"concat({_header_block_sql('HTTP/1.1 200 OK', http_headers)}, nvl2(original, '', text))",
        record=f"binary(concat({_header_block_sql('WARC/1.1', warc_headers)}, _block, {_BLANK_LINE}))",
    )


def _header_block_sql(first_line: str, fields: dict[str, str]) -> str:
    """Return SQL for a header block and its terminating blank line. Null fields are omitted."""
    lines = ", ".join(f"concat('{name}: ', {value})" for name, value in fields.items())
    return (
        f"concat(concat_ws({_LINE_END}, {literal(first_line)}, {lines}), {_BLANK_LINE})"
    )


def _parse_records(records: DataFrame) -> DataFrame:
    # The WARC and HTTP headers are both ASCII, so their character lengths equal their byte lengths.
    return add_columns(
        records,
        _warc=f"substring_index(string(record), {_BLANK_LINE}, 1)",
        _heads=f"length(substring_index(string(record), {_BLANK_LINE}, 2))",
        headers=f"str_to_map(substring(_warc, instr(_warc, {_LINE_END}) + 2), {_LINE_END}, ': ')",
        record_id="headers['WARC-Record-ID']",
        record_type="headers['WARC-Type']",
        page_id="bigint(headers['Page-ID'])",
        url=f"nullif(headers['WARC-Target-URI'], {literal(UNKNOWN_URL)})",
        _size="int(headers['Content-Length']) - (_heads - length(_warc))",
        payload=f"substring(record, _heads + length({_BLANK_LINE}) + 1, _size)",
    ).drop("record")
