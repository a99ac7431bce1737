"""Tests for WACZ round trips, third-party packages and corrupt packages. All pages are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import zipfile
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ordermart.llm.web_archives import read_archives, resolve_revisits, write_archives
from ordermart.llm.zip_directory import list_members
from tests.comparison import assert_same_rows
from tests.marketplaces import make_df

EDGE_CASE_HTML = (
    "<p>é\U0001f44d\0</p>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nPK\x05\x06"
)
LARGE_HTML = "<li>item</li>" * 200_000

# Input (page_id, url, html), followed by the expected (record_type, refers_to).
PAGES = [
    (7, "http://example.org/a b?q=é", EDGE_CASE_HTML, "revisit", 3),
    (3, "https://example.org/\r\nWARC-Type: other", EDGE_CASE_HTML, "response", None),
    (3, "https://example.org/\r\nWARC-Type: other", EDGE_CASE_HTML, "response", None),
    (None, "http://example.org/no-id", EDGE_CASE_HTML, "revisit", 3),
    (None, "", "only here", "response", None),
    (0, None, None, "response", None),
    (5, "no scheme", "", "revisit", 0),
    (-2, "http://www.example.net/#top", LARGE_HTML, "response", None),
]


def pages(spark, rows):
    return (
        make_df(spark, "page_id long, url string, html string", rows)
        .repartition(2)
        .withColumn("payload", F.lit(1))
    )


def paths(spark, *files):
    return make_df(spark, "path string", [(file and str(file),) for file in files])


def write_third_party_package(
    path, index_name="indexes/index.cdx.gz", index_method=zipfile.ZIP_STORED, shift=0
):
    """Write a WACZ with two 100-record WARCs (one gzipped), ZIP extra fields and a fake EOCD signature comment."""
    index_lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\x05\x06" + b"!" * 40
        for name, encode in {"one.warc.gz": gzip.compress, "twö.warc": bytes}.items():
            content = b""
            for i in range(100):
                body = f"{name} {i}".encode()
                header = f"WARC/1.0\r\nwarc-type:\r\n resource\r\nContent-Length: {len(body)}\r\n\r\n"
                record = encode(header.encode() + body + b"\r\n\r\n")
                entry = {
                    "filename": name,
                    "offset": str(len(content) + shift),
                    "length": str(len(record)),
                }
                index_lines.append(
                    f"org,example)/{i} 20200101000000 {json.dumps(entry)}"
                )
                content += record
            with package.open(f"archive/{name}", "w", force_zip64=True) as member:
                member.write(content)
        index = "\n".join(index_lines).encode()
        package.writestr(
            index_name,
            gzip.compress(index) if index_name.endswith(".gz") else index,
            index_method,
        )
    return path


def test_round_trip_preserves_pages_and_duplicates_refer_to_min_page_id(
    spark, tmp_path
):
    output_dir = tmp_path / "100% of the team's pages"
    packages_df = write_archives(
        pages(spark, [page[:3] for page in PAGES]),
        str(output_dir),
        records_per_package=3,
    )
    write_third_party_package(output_dir / "packages" / "left by a lost task.wacz")
    records_df = resolve_revisits(read_archives(packages_df))

    def build_expected_row(page_id, _, html, *rest):
        payload = (html or "").encode()
        return (
            page_id,
            payload,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            *rest,
        )

    columns = (
        "page_id",
        "payload",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    assert_same_rows(
        records_df.select(*columns).collect(),
        [build_expected_row(*page) for page in PAGES],
    )
    assert records_df.filter("stated_digest != 'sha1:' || payload_digest").isEmpty()
    assert (
        records_df.filter("page_id = 7").first().url
        == "http://example.org/a%20b?q=%C3%A9"
    )

    for path, record_count in packages_df.collect():
        with zipfile.ZipFile(Path(path.removeprefix("file:"))) as package:
            assert package.testzip() is None and record_count <= 3
            assert (
                gzip.decompress(package.read("archive/data.warc.gz")).count(
                    b"\r\nWARC-Record-ID: "
                )
                == record_count
            )


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    rows = [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "ab"), (4, "u", "ab")]
    records_df = read_archives(
        write_archives(pages(spark, rows), str(tmp_path), min_revisit_bytes=3)
    )
    assert records_df.filter("record_type = 'revisit'").select(
        "page_id", "payload"
    ).collect() == [(2, b"")]


@pytest.mark.parametrize(
    "zip64_from, index_name, index_method",
    [
        (100, "indexes/index.cdx.gz", zipfile.ZIP_STORED),
        (2**31, "indexes/all.cdxj", zipfile.ZIP_DEFLATED),
    ],
)
def test_reads_third_party_package_in_parallel(
    spark, tmp_path, monkeypatch, zip64_from, index_name, index_method
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_from)
    path = write_third_party_package(tmp_path / "crawl.wacz", index_name, index_method)
    assert (b"PK\x06\x06" in path.read_bytes()) == (zip64_from == 100)
    df = read_archives(paths(spark, path, path, None), split_bytes=500).withColumn(
        "task", F.spark_partition_id()
    )
    rows = df.collect()
    expected = [
        f"{name} {i}".encode()
        for name in ("one.warc.gz", "twö.warc")
        for i in range(100)
    ]
    assert sorted(row.payload for row in rows) == sorted(expected)
    assert {row.record_type for row in rows} == {"resource"} and len(
        {row.task for row in rows}
    ) > 3


@pytest.mark.parametrize(
    "damage, message",
    [({"shift": 3}, "outside"), ({"index_name": "notes"}, "no CDXJ index")],
)
def test_read_fails_on_invalid_or_missing_index(spark, tmp_path, damage, message):
    with pytest.raises(Exception, match=message):
        read_archives(
            paths(spark, write_third_party_package(tmp_path / "crawl.wacz", **damage))
        ).collect()


def test_rejects_truncated_zip_file():
    content = write_third_party_package(io.BytesIO()).getvalue()
    for truncated in (b"", content[:-1], content[:1_000], content[50:]):
        with pytest.raises(ValueError, match="ZIP file"):
            list(list_members(pa.BufferReader(truncated)))


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert resolve_revisits(
        read_archives(write_archives(pages(spark, []), str(tmp_path)))
    ).isEmpty()
