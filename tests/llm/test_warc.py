import base64
import gzip
import hashlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from ledgertide.llm.tables import SCHEMAS
from ledgertide.llm.warc import coalesce_read_ranges, read_index, read_warc, write_warc
from tests.llm.support import generate_prose, with_clashing_columns

# Synthetic inputs: a page body that looks like a WARC record, and a URL with an embedded WARC header.
RECORD_LIKE_BODY = "a\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"
HEADER_INJECTION_URL = "http://example.org/ü b\r\nWARC-Type: revisit"
PAGES = [
    *(
        (page_id, f"http://example.org/{page_id}", "é" * 500)
        for page_id in (1, 9, 9, 4, 4, None)
    ),
    *((page_id, "http://example.org/small", "x" * 999) for page_id in (10, 11)),
    (12, None, None),
    (-13, "", ""),
    (14, HEADER_INJECTION_URL, RECORD_LIKE_BODY),
    (15, "http://example.org/long", generate_prose(1, 300_000)),
]


def pages(spark, rows):
    return spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)


def test_edge_case_pages_round_trip(either_spark, folder):
    write_warc(with_clashing_columns(pages(either_spark, PAGES)), folder)
    expected = [
        (
            page_id,
            url,
            *(("revisit", 9) if page_id in (1, 4) else ("response", None)),
            (html or "").encode(),
        )
        for page_id, url, html in PAGES
    ]
    assert Counter(map(tuple, read_warc(folder).collect())) == Counter(expected)


def test_index_ranges_cover_files_and_hold_valid_warc_records(spark, folder, tmp_path):
    write_warc(pages(spark, PAGES), folder, file_bytes=600)
    end_offsets = Counter()
    for entry in read_index(folder).orderBy("file", "offset").collect():
        assert entry.offset == end_offsets[entry.file]
        end_offsets[entry.file] += entry.length
        record = gzip.decompress(
            (tmp_path / "records" / entry.file).read_bytes()[
                entry.offset : end_offsets[entry.file]
            ]
        )
        header, block = record.split(b"\r\n\r\n", 1)
        version, *lines = header.decode("ascii").split("\r\n")
        fields = dict(line.split(": ") for line in lines)
        assert version == "WARC/1.1" and len(fields) == len(lines)
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert (
            base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
            == entry.digest
        )
        payload = block[:-4].split(b"\r\n\r\n", 1)[1]
        assert (
            hashlib.sha1(payload).hexdigest() == entry.digest
            if entry.refers_to is None
            else payload == b""
        )
    assert len(end_offsets) > 2
    assert end_offsets == {
        path.name: path.stat().st_size for path in (tmp_path / "records").iterdir()
    }


def test_filter_reads_only_matching_records_and_detects_corruption(
    spark, folder, tmp_path
):
    write_warc(
        pages(
            spark,
            [
                (page_id, f"u{page_id}", generate_prose(page_id % 20, 300))
                for page_id in range(40)
            ],
        ),
        folder,
    )
    entry = read_index(folder).where("page_id = 30").first()
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + 40)
        # Intentionally corrupt the record.
        file.write(bytes(20))
    selected_rows = read_warc(folder, F.col("url").isin("u3", "u29", "u31")).collect()
    assert {row.page_id: row.payload.decode() for row in selected_rows} == {
        n: generate_prose(n % 20, 300) for n in (3, 29, 31)
    }
    with pytest.raises(PythonException, match="damaged"):
        read_warc(folder, "page_id = 10").collect()


def test_coalesces_nearby_read_ranges_up_to_size_limit():
    locations = [
        ("a", 0, 9),
        ("a", 100, 9),
        ("a", 100, 9),
        ("a", 5000, 9),
        ("a", 10**6, 9),
        ("b", 10**6, 10**7),
    ]
    locations += [("b", 10**6, 10**7)]
    entries = [
        {"file": file, "offset": offset, "length": 100, "payload_bytes": size}
        for file, offset, size in locations
    ]
    assert list(coalesce_read_ranges(entries)) == [
        slice(0, 4),
        slice(4, 5),
        slice(5, 6),
        slice(6, 7),
    ]


def test_empty_input_writes_empty_archive(spark, folder):
    write_warc(pages(spark, []), folder)
    assert read_warc(folder).collect() == []
