"""Write web pages as ZIP-packaged WARC archives, and read such packages without extracting them.

Packages follow the WACZ layout: WARC files stored uncompressed under `archive/`, and CDXJ indexes under
`indexes/`. The reader gets member offsets from the ZIP central directory and record offsets from the
indexes. The resulting byte ranges are repartitioned so that many tasks can read one large package.

Tasks open packages through Arrow, so any file system that Arrow can resolve from a URI is supported.
"""

import gzip
import hashlib
import io
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import chain, groupby, islice
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm import warc_records
from ordermart.llm.zip_directory import DEFLATED, STORED, ZipMember, list_members
from ordermart.operators.joins import broadcast_if_small, lookup
from ordermart.sources.folders import Folder
from ordermart.sources.parquet_files import write_parquet
from ordermart.sources.scratch import materialize, working_tables

RECORDS_PER_PACKAGE = 100_000
SPLIT_BYTES = 4 * 1024**2

_ROWS_PER_BATCH = 256
_ARCHIVE = "data.warc.gz"
_INDEX = "indexes/index.cdxj"
_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URI_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_RECORD_FIELDS = {
    "page_id": ("long", pa.int64()),
    "url": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "refers_to_record": ("string", pa.string()),
    "stated_digest": ("string", pa.string()),
    "payload_bytes": ("long", pa.int64()),
    "payload_digest": ("string", pa.string()),
    "payload": ("binary", pa.binary()),
}


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    records_per_package: int = RECORDS_PER_PACKAGE,
) -> DataFrame:
    """Write one record for each row of `page_id`, `url` and `html`. Return `path` and `records` per package.

    Payloads of at least `min_revisit_bytes` are deduplicated: the page with the smallest ID is written as a
    response and its duplicates as revisits. Null IDs sort last, and tied rows are all written as responses.
    Null HTML becomes an empty payload, and a null or empty URL becomes `about:blank`.

    Each task attempt writes packages under new names. The returned manifest, stored in
    `<output_dir>/manifest`, lists only packages from successful attempts, so use it to locate the output.
    """
    warc_date = (
        (captured_at or datetime.now(timezone.utc))
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    output_folder = Folder(pages_df.sparkSession, output_dir)
    output_folder.make_subfolder("packages")
    prefix = f"{output_folder.absolute_path}/packages"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        for first_row in rows:
            path = f"{prefix}/{uuid.uuid4().hex}.wacz"
            record_count = _write_package(
                path,
                chain([first_row], islice(rows, records_per_package - 1)),
                warc_date,
            )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    typed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        payload.alias("payload"),
    )
    hashed_df = typed_df.withColumn("sha", F.sha1("payload"))
    with working_tables(pages_df.sparkSession, "web-archives") as store:
        payload_groups = hashed_df.filter(
            F.length("payload") >= min_revisit_bytes
        ).groupBy("sha")
        payload_groups = payload_groups.agg(
            F.min("page_id").alias("original_id"), F.count("*").alias("pages")
        )
        duplicates_df = store(payload_groups.filter(F.col("pages") > 1).drop("pages"))
        records_df = lookup(hashed_df, broadcast_if_small(duplicates_df), "sha").drop(
            "sha"
        )
        return write_parquet(
            records_df.mapInArrow(write_partition, "path string, records long"),
            f"{output_dir}/manifest",
        )


def read_archives(
    packages_df: DataFrame, with_payloads: bool = True, split_bytes: int = SPLIT_BYTES
) -> DataFrame:
    """Read all indexed records from the packages in the `path` column, skipping null and duplicate paths.

    The output columns are `page_id` (null for third-party archives), `url`, `record_type`, `record_id`,
    `refers_to_record`, `stated_digest`, `payload_bytes`, `payload_digest` and `payload`. The last three
    describe the record's own payload, which is empty for a revisit. A corrupt package fails the read.
    """
    fields = {
        name: types
        for name, types in _RECORD_FIELDS.items()
        if with_payloads or name != "payload"
    }
    arrow_schema = pa.schema(
        {name: arrow_type for name, (_, arrow_type) in fields.items()}
    )

    def locate_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            chain.from_iterable(_record_ranges(row["path"]) for row in _rows(batches))
        )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(_read_ranges(_rows(batches)), arrow_schema)

    # These rows are tiny but expensive to process, so AQE must not coalesce their partitions by size.
    num_partitions = int(
        packages_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(num_partitions, "path")
        .distinct()
    )
    ranges_df = paths_df.mapInArrow(
        locate_records, "path string, offset long, length long"
    )
    repartitioned_df = ranges_df.repartition(
        num_partitions, "path", F.floor(F.col("offset") / split_bytes)
    )
    schema_ddl = ", ".join(
        f"{name} {spark_type}" for name, (spark_type, _) in fields.items()
    )
    return repartitioned_df.sortWithinPartitions("path", "offset").mapInArrow(
        read_partition, schema_ddl
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from its response, and add the response's page ID as `refers_to`.

    These columns are null if the response is not in `records_df`. Other records keep their own payloads.
    """
    records_df = materialize(records_df, "warc-records")
    payload_columns = [
        name for name in records_df.columns if name.startswith("payload")
    ]
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = records_df.filter(~is_revisit & F.col("record_id").isNotNull())
    responses = responses.groupBy(F.col("record_id").alias("refers_to_record"))
    responses = responses.agg(
        F.first(F.struct(F.col("page_id").alias("refers_to"), *payload_columns)).alias(
            "response"
        )
    )
    revisits_df = lookup(
        records_df.filter(is_revisit).drop(*payload_columns),
        responses,
        "refers_to_record",
    )
    resolved_df = revisits_df.select("*", "response.*").drop("response")
    return records_df.filter(~is_revisit).unionByName(
        resolved_df, allowMissingColumns=True
    )


def _write_package(path: str, pages: Iterable[dict], warc_date: str) -> int:
    fs, fs_path = _resolve_file_system(path)
    index_lines = []
    checksum = hashlib.sha256()
    offset = 0
    with fs.open_output_stream(fs_path, buffer_size=1024**2) as file, zipfile.ZipFile(
        file, "w"
    ) as package:
        with package.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for page in pages:
                headers, block = _build_page_record(page, warc_date)
                record = warc_records.format_record(headers, block)
                entry = {"digest": headers["WARC-Payload-Digest"], "filename": _ARCHIVE}
                entry |= {"offset": offset, "length": len(record)}
                index_lines.append(
                    warc_records.format_index_line(
                        headers["WARC-Target-URI"], warc_date, entry
                    )
                )
                checksum.update(record)
                offset += archive.write(record)
        index_data = "".join(sorted(index_lines)).encode()
        package.writestr(_INDEX, index_data)
        members = [
            (f"archive/{_ARCHIVE}", checksum, offset),
            (_INDEX, hashlib.sha256(index_data), len(index_data)),
        ]
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": size,
            }
            for name, digest, size in members
        ]
        package.writestr(
            "datapackage.json",
            json.dumps({"profile": "data-package", "resources": resources}),
        )
    return len(index_lines)


def _build_page_record(
    page: dict, warc_date: str
) -> tuple[dict[str, str | None], bytes]:
    digest = warc_records.payload_digest(page["payload"])
    is_revisit = page["original_id"] not in (None, page["page_id"])

    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"

    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["original_id"]) if is_revisit else None,
        _PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    return headers, warc_records.http_header(len(page["payload"])) + (
        b"" if is_revisit else page["payload"]
    )


def _record_ranges(path: str) -> Iterator[dict]:
    with _open(path) as file:
        members = list(list_members(file))
        archive_ranges = {
            member.name.removeprefix("archive/"): (
                member.data_offset(file),
                member.size,
            )
            for member in members
            if member.name.startswith("archive/") and member.method == STORED
        }
        indexes = [
            member
            for member in members
            if member.name.removesuffix(".gz").endswith((".cdx", ".cdxj"))
        ]
        if not indexes:
            raise ValueError(f"{path} has no CDXJ index.")
        for line in chain.from_iterable(
            _read_index_lines(file, index) for index in indexes
        ):
            name, offset, length = warc_records.parse_index_line(line)
            archive_offset, archive_size = archive_ranges.get(name, (0, -1))
            if not 0 <= offset <= offset + length <= archive_size:
                raise ValueError(
                    f"{path} indexes a record outside its uncompressed archives: {name} at {offset}."
                )
            yield {"path": path, "offset": archive_offset + offset, "length": length}


def _read_index_lines(file: pa.NativeFile, index: ZipMember) -> Iterator[bytes]:
    stream = file.get_stream(index.data_offset(file), index.size)
    if index.method == DEFLATED:
        stream = io.BytesIO(
            zlib.decompress(
                file.read_at(index.size, index.data_offset(file)), -zlib.MAX_WBITS
            )
        )
    elif index.method != STORED:
        raise ValueError(
            f"The index {index.name} is compressed by an unsupported method."
        )
    lines = (
        gzip.GzipFile(fileobj=stream)
        if index.name.endswith(".gz")
        else io.BufferedReader(stream, 1024**2)
    )
    return (line for line in lines if line.strip() and not line.startswith(b"!"))


def _read_ranges(ranges: Iterable[dict]) -> Iterator[dict]:
    for path, byte_ranges in groupby(ranges, itemgetter("path")):
        with _open(path) as file:
            # Ranges are sorted by offset, so one buffered read covers many records.
            reader = io.BufferedReader(file, 256 * 1024)
            for byte_range in byte_ranges:
                reader.seek(byte_range["offset"])
                headers, payload = warc_records.parse_record(
                    reader.read(byte_range["length"])
                )
                page_id = headers.get(_PAGE_ID_FIELD.lower())
                yield {
                    "page_id": int(page_id) if page_id else None,
                    "url": headers.get("warc-target-uri"),
                    "record_type": headers.get("warc-type"),
                    "record_id": headers.get("warc-record-id"),
                    "refers_to_record": headers.get("warc-refers-to"),
                    "stated_digest": headers.get("warc-payload-digest"),
                    "payload_bytes": len(payload),
                    "payload_digest": warc_records.payload_digest(payload),
                    "payload": payload,
                }


def _open(path: str) -> pa.NativeFile:
    fs, fs_path = _resolve_file_system(path)
    return fs.open_input_file(fs_path)


def _resolve_file_system(path: str) -> tuple[FileSystem, str]:
    """Return the Arrow file system and path. Unlike Hadoop, Arrow needs percent-encoded URIs and `s3:`, not `s3a:`."""
    return FileSystem.from_uri(
        path if path.startswith("/") else quote(re.sub("^s3a:", "s3:", path), "/:@")
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch[start : start + _ROWS_PER_BATCH].to_pylist()


def _to_record_batches(
    rows: Iterator[dict], schema: pa.Schema | None = None
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(batch_rows, schema)
