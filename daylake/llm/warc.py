"""Write web pages to WARC archives and read captures back, reassembling segmented records.

Archives have one gzip member per record. A response that is too large for one record is split into
`continuation` records, which may be in other files. The reader streams each file once and shuffles only
the segmented records, keyed by origin id. It validates segment numbers and total length before decoding.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    every,
    length,
    lit,
    max_by,
    min_by,
    sha2,
    sort_array,
    struct,
    unhex,
    when,
)

from daylake.errors import SettingsError
from daylake.llm.documents import broadcast_if_small, deduplicate_by_id
from daylake.llm.tasks import (
    SLICE_BYTES,
    Batches,
    Columns,
    Checkpointer,
    map_batches,
    create_output_folder,
    rebatch_by_bytes,
    open_task_input,
    task_output,
)
from daylake.llm.warc_format import (
    WarcFormatError,
    extract_http_payload,
    build_http_response,
    parse_records,
    record,
)
from daylake.operators.lookup import skew_safe_join

# Characters allowed in a URI without percent-encoding.
_URI_SAFE_CHARS = "!#$%&'()*+,/:;=?@[]"
_HEADER_SCHEMA = "file string, record_type string, record_id string, page_id long, url string, original_id string, digest string"
_HEADER_COLUMNS = [column.split()[0] for column in _HEADER_SCHEMA.split(",")]
_CAPTURES_SCHEMA = f"{_HEADER_SCHEMA}, payload binary, problem string"
_RECORDS_SCHEMA = (
    f"{_CAPTURES_SCHEMA}, origin_id string, segment long, total_length long"
)


@dataclass(frozen=True)
class ArchiveOptions:
    """WARC writer options: file, segment and HTTP chunk sizes, and the minimum payload size for revisit records."""

    file_bytes: int = 1 << 30
    segment_bytes: int = 1 << 15
    chunk_bytes: int = 1 << 12
    revisit_bytes: int = 1000
    captured: datetime = field(default_factory=lambda: datetime.now(UTC))

    def __post_init__(self) -> None:
        if min(self.file_bytes, self.segment_bytes, self.chunk_bytes) < 1:
            raise SettingsError("files, segments and chunks need a positive size")


def write_warc(
    pages_df: DataFrame, folder: str, options: ArchiveOptions | None = None
) -> None:
    """Write (page_id, url, html) rows to WARC files in a new folder.

    Identical payloads of at least `revisit_bytes` are deduplicated: the highest page_id is written as a
    response and the others as revisits of it. Null html is treated as empty, a null url becomes
    `about:blank`, and characters not allowed in a URI are percent-encoded. Rows with a null id are
    dropped, and for duplicate ids the row with the greatest html is kept. Other columns are ignored,
    and empty input produces a folder with no archives.
    """
    spark, options, checkpointer = (
        pages_df.sparkSession,
        options or ArchiveOptions(),
        Checkpointer(pages_df.sparkSession),
    )
    folder = create_output_folder(spark, folder)
    payload = coalesce("html", lit("")).cast("binary").alias("payload")
    deduped_df = deduplicate_by_id(
        pages_df.select(col("page_id").cast("long"), "url", payload),
        "page_id",
        "payload",
    )

    candidates_df = deduped_df.filter(length("payload") >= options.revisit_bytes)
    digests_df = checkpointer.save(
        candidates_df.select("page_id", unhex(sha2("payload", 256)).alias("digest"))
    )
    originals_df = digests_df.groupBy("digest").agg(
        F.max("page_id").alias("original"), count("*").alias("copies")
    )
    revisits_df = skew_safe_join(
        digests_df, originals_df.filter("copies > 1"), "digest", "inner"
    ).filter("page_id != original")
    captures_df = deduped_df.join(
        broadcast_if_small(
            checkpointer.save(revisits_df.select("page_id", "original"))
        ),
        "page_id",
        "left",
    )
    namespace = uuid.uuid5(uuid.NAMESPACE_URL, folder)

    def write_partition(batches: Batches) -> Iterator[Columns]:
        captures = chain.from_iterable(
            batch.to_pylist()
            for batch in rebatch_by_bytes(batches, "payload", SLICE_BYTES)
        )
        records = chain.from_iterable(
            _serialize_page_records(page, namespace, options) for page in captures
        )
        for file_index, first_record in enumerate(records):
            file_name = (
                f"part-{TaskContext.get().partitionId():07d}-{file_index:07d}.warc.gz"
            )
            with task_output(f"{folder}/{file_name}") as stream:
                bytes_written = 0
                for warc_record in chain([first_record], records):
                    bytes_written += stream.write(
                        zlib.compress(warc_record, 1, wbits=31)
                    )
                    if bytes_written >= options.file_bytes:
                        break
            yield ([file_name],)

    map_batches(
        captures_df.sortWithinPartitions("page_id"), write_partition, "file string"
    ).write.text(f"{folder}/_manifest")
    checkpointer.release()


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read response and revisit records from all `.warc` and `.warc.gz` files under a folder.

    Returns `file`, `record_type`, `record_id`, `page_id`, `url`, `original_id` (the record that a revisit
    refers to), the declared `digest` and a response's `payload`. Corrupt records have a null payload and
    an error in `problem`: missing or conflicting segments, a total length mismatch, invalid framing or a
    SHA-1 mismatch. A truncated file yields the records read so far, plus one row with only the file and error.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup="true"
    )
    paths_df = reader.load(folder).select("path")

    def read_partition(batches: Batches) -> Iterator[Columns]:
        paths = chain.from_iterable(batch["path"].to_pylist() for batch in batches)
        return _to_column_batches(chain.from_iterable(map(_read_file, paths)))

    records_df = Checkpointer(spark).save(
        map_batches(paths_df, read_partition, _RECORDS_SCHEMA)
    )
    reassembled_df = _reassemble_segments(records_df.filter("origin_id IS NOT NULL"))
    return (
        records_df.filter("origin_id IS NULL")
        .select(*reassembled_df.columns)
        .unionByName(reassembled_df)
    )


def resolve_revisits(
    captures_df: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy `columns` and the page id (as `refers_to`) onto each revisit from its response, or null if unmatched."""
    original = struct("page_id", *columns).alias("original")
    responses_df = captures_df.filter("record_type = 'response'").select(
        col("record_id").alias("original_id"), original
    )
    revisits_df = captures_df.filter("record_type = 'revisit'")
    resolved_df = skew_safe_join(
        revisits_df, responses_df.dropDuplicates(["original_id"]), "original_id"
    )
    resolved_columns = {name: col("original")[name] for name in columns} | {
        "refers_to": col("original.page_id")
    }
    non_revisits_df = captures_df.filter("record_type IS DISTINCT FROM 'revisit'")
    return non_revisits_df.unionByName(
        resolved_df.withColumns(resolved_columns).drop("original"),
        allowMissingColumns=True,
    )


def _serialize_page_records(
    page: dict, namespace: uuid.UUID, options: ArchiveOptions
) -> Iterator[bytes]:
    def make_record_id(page_id: int, segment_number: int = 1) -> str:
        return f"<{uuid.uuid5(namespace, f'{page_id}/{segment_number}').urn}>"

    common_headers = {
        "WARC-Date": f"{options.captured.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_SAFE_CHARS),
    }
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
    } | common_headers
    headers["Page-ID"], headers["WARC-Payload-Digest"] = (
        page["page_id"],
        _sha1_labels(page["payload"])[0],
    )
    headers["Content-Type"] = "application/http; msgtype=response"
    if page["original"] is not None:
        headers["WARC-Type"], headers["WARC-Refers-To"] = "revisit", make_record_id(
            page["original"]
        )
        headers["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        yield record(headers, build_http_response(None, options.chunk_bytes))
        return
    block = build_http_response(page["payload"], options.chunk_bytes)
    segment_bytes = options.segment_bytes
    yield record(
        headers | ({"WARC-Segment-Number": 1} if len(block) > segment_bytes else {}),
        block[:segment_bytes],
    )
    for segment_number, start in enumerate(
        range(segment_bytes, len(block), segment_bytes), 2
    ):
        segment_headers = {
            "WARC-Type": "continuation",
            "WARC-Record-ID": make_record_id(page["page_id"], segment_number),
        } | common_headers
        (
            segment_headers["WARC-Segment-Origin-ID"],
            segment_headers["WARC-Segment-Number"],
        ) = (headers["WARC-Record-ID"], segment_number)
        if start + segment_bytes >= len(block):
            segment_headers["WARC-Segment-Total-Length"] = len(block)
        yield record(segment_headers, block[start : start + segment_bytes])


def _sha1_labels(payload: bytes) -> tuple[str, str]:
    """Return the payload's SHA-1 in WARC digest format, encoded as base32 and as hex."""
    digest = hashlib.sha1(payload, usedforsecurity=False).digest()
    return f"sha1:{base64.b32encode(digest).decode()}", f"sha1:{digest.hex()}"


def _read_file(path: str) -> Iterator[tuple]:
    """Yield rows matching `_RECORDS_SCHEMA`. For segments, `payload` holds the raw block."""
    with open_task_input(path) as raw_stream:
        stream = io.BufferedReader(raw_stream, 1 << 20)
        try:
            for headers, block in parse_records(
                gzip.open(stream) if path.endswith(".gz") else stream
            ):
                if row := _to_row(path, headers, block):
                    yield row
        except (WarcFormatError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield path, *[None] * len(
                _HEADER_COLUMNS
            ), f"the file breaks off: {error}", None, None, None


def _to_row(path: str, headers: dict[str, str], block: bytes) -> tuple | None:
    def parse_int_header(name: str) -> int | None:
        value = headers.get(name, "")
        return (
            int(value)
            if value.removeprefix("-").isdecimal() and int(value).bit_length() < 64
            else None
        )

    record_type, record_id, digest = (
        headers.get(f"warc-{name}") for name in ("type", "record-id", "payload-digest")
    )
    header_values = (
        path,
        record_type,
        record_id,
        parse_int_header("page-id"),
        headers.get("warc-target-uri"),
        headers.get("warc-refers-to"),
        digest,
    )
    if record_type == "revisit":
        return *header_values, None, None, None, None, None
    if record_type == "continuation" or (
        record_type == "response" and "warc-segment-number" in headers
    ):
        origin_id = headers.get("warc-segment-origin-id", record_id or path)
        return (
            *header_values,
            block,
            None,
            origin_id,
            parse_int_header("warc-segment-number") or 0,
            parse_int_header("warc-segment-total-length"),
        )
    return (
        (*header_values, *_decode(block, digest), None, None, None)
        if record_type == "response"
        else None
    )


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Reassemble segments into one `_CAPTURES_SCHEMA` row per origin.

    Only origins that pass validation are aggregated, and duplicate segments are deduplicated before the
    shuffle, so no task holds more data for an origin than its total length.
    """

    def concat_and_decode(batches: Batches) -> Iterator[tuple]:
        for batch in batches:
            for header, segments in zip(
                batch["head"].to_pylist(), batch["parts"], strict=True
            ):
                blocks = {
                    segment["segment"]: segment["payload"]
                    for segment in segments.as_py()
                }
                yield *header.values(), *_decode(
                    b"".join(blocks.values()), header["digest"]
                )

    invalid_df = Checkpointer(segments_df.sparkSession).save(
        _find_invalid_origins(segments_df)
    )
    sorted_segments = sort_array(collect_set(struct("segment", "payload"))).alias(
        "parts"
    )
    first_header = F.min(struct("segment", struct(*_HEADER_COLUMNS).alias("head")))[
        "head"
    ].alias("head")
    grouped_df = (
        segments_df.join(invalid_df, "origin_id", "left_anti")
        .groupBy("origin_id")
        .agg(first_header, sorted_segments)
    )
    reassembled_df = map_batches(
        grouped_df,
        lambda batches: _to_column_batches(concat_and_decode(batches)),
        _CAPTURES_SCHEMA,
    )
    return reassembled_df.unionByName(
        invalid_df.select("head.*", "problem"), allowMissingColumns=True
    )


def _find_invalid_origins(segments_df: DataFrame) -> DataFrame:
    """Return `head` and `problem` for origins with missing or inconsistent segments, using only lengths and digests."""
    hashed_df = segments_df.withColumns(
        {"length": length("payload"), "content": sha2("payload", 256)}
    )
    segment_stats_df = hashed_df.groupBy("origin_id", "segment").agg(
        F.min(struct(*_HEADER_COLUMNS)).alias("head"),
        F.max("length").alias("length"),
        F.max("total_length").alias("total_length"),
        (F.min("content") == F.max("content")).alias("agree"),
    )
    declared_length = max_by("total_length", "segment")
    is_complete = (
        every("agree")
        & (F.min("segment") == 1)
        & (F.max("segment") == count("*"))
        & declared_length.isNotNull()
    )
    error_message = when(~is_complete, "segments are missing or in conflict")
    error_message = error_message.when(
        F.sum("length") != declared_length, "the segments don't have their total length"
    )
    origins_df = segment_stats_df.groupBy("origin_id").agg(
        min_by("head", "segment").alias("head"), error_message.alias("problem")
    )
    return origins_df.filter("problem IS NOT NULL")


def _decode(block: bytes, digest: str | None) -> tuple[bytes | None, str | None]:
    """Decode a response to (payload, None), or (None, error) on failure. A non-HTTP block is used as the payload."""
    try:
        payload = extract_http_payload(block) if block.startswith(b"HTTP/") else block
    except WarcFormatError as error:
        return None, str(error)
    declared_digest = (digest or "").lower()
    if declared_digest.startswith("sha1:") and declared_digest not in map(
        str.lower, _sha1_labels(payload)
    ):
        return None, "the payload doesn't have its digest"
    return payload, None


def _to_column_batches(rows: Iterator[tuple]) -> Iterator[Columns]:
    buffer, buffer_size = [], 0
    for row in rows:
        buffer.append(row)
        buffer_size += sum(
            len(value) for value in row if isinstance(value, str | bytes)
        )
        if buffer_size >= SLICE_BYTES:
            yield list(zip(*buffer, strict=True))
            buffer, buffer_size = [], 0
    if buffer:
        yield list(zip(*buffer, strict=True))
