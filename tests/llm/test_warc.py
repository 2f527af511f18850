"""Tests for WARC archives and the capture index. All pages are synthetic test data."""

import base64
import gzip
import hashlib

import pyarrow as pa
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from stockloom.llm import queries
from stockloom.llm.capture_index import (
    plan_block_probes,
    find_captures,
    find_site_captures,
    to_surt_key,
    write_index,
)
from stockloom.llm.warc import read_records, restore_pages, write_archives
from tests.helpers import assert_same_rows, values
from tests.llm.corpus import make_df, prose, with_clashing_columns

PAGES_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
ROWS = [
    *((n, f"https://site{n % 7}.example.org/{n}", prose(n)) for n in range(60)),
    *((n, "http://hot.example.net/", "same") for n in range(100, 130)),
    (200, None, None),
    (201, "", ""),
    (202, "http://é.example.org/a b\r\nWARC-Type: x", "é\r\n\r\nWARC/1.1\r\n\x00😀"),
    (203, "http://notexample.org/", prose(203, 200_000)),
    (204, "http://example.org:8080/", "twice"),
    (204, "http://example.org:8080/", "twice"),
    (None, "no scheme", "same"),
    (None, "no scheme", "alone"),
]


def compute_expected_metadata(rows):
    for page_id, _, html in rows:
        payload = (html or "").encode()
        matching_ids = [
            n
            for n, _, other_html in rows
            if (other_html or "") == (html or "") and n is not None
        ]
        canonical_id = min(matching_ids, default=None)
        type_and_reference = (
            ("response", None) if page_id == canonical_id else ("revisit", canonical_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


@pytest.fixture(scope="module")
def collection(spark, tmp_path_factory):
    collection_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    pages_df = with_clashing_columns(make_df(spark, ROWS, PAGES_SCHEMA))
    write_index(
        write_archives(pages_df, str(collection_dir)),
        str(collection_dir),
        block_lines=4,
    )
    return collection_dir


def test_pages_round_trip_through_index(spark, collection):
    collection_dir = str(collection)
    records_df = read_records(
        find_captures(make_df(spark, ROWS, PAGES_SCHEMA), collection_dir),
        collection_dir,
    )
    columns = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
    assert_same_rows(records_df.select(columns), list(compute_expected_metadata(ROWS)))
    assert_same_rows(
        restore_pages(records_df),
        [(page_id, url, html or "") for page_id, url, html in ROWS],
    )


def test_archives_are_well_formed_and_revisits_reference_responses(collection):
    data = b"".join(
        gzip.decompress(p.read_bytes()) for p in collection.glob("archives/*.warc.gz")
    )
    records = []
    while data:
        header, _, data = data.partition(b"\r\n\r\n")
        version, *lines = header.decode("ascii").split("\r\n")
        records.append(dict(line.split(": ", 1) for line in lines))
        length = int(records[-1]["Content-Length"])
        assert version == "WARC/1.1" and data[length : length + 4] == b"\r\n\r\n"
        data = data[length + 4 :]
    response_ids = {
        r["WARC-Record-ID"] for r in records if r["WARC-Type"] == "response"
    }
    assert len(records) == len(ROWS)
    assert {
        r["WARC-Refers-To"] for r in records if r["WARC-Type"] == "revisit"
    } < response_ids


def test_surt_keys_reverse_host_labels(spark):
    expected = {
        "https://me@WWW.Example.org:443/a?b#c": "org,example)/a?b",
        "http://a.b.net:81": "net,b,a:81)/",
        "b.net/x y": "net,b)/x%20y",
        "": ")/",
    }
    keys_df = spark.range(1).select(*(to_surt_key(F.lit(url)) for url in expected))
    assert values(keys_df) == [tuple(expected.values())]


def test_lookups_read_only_required_blocks(spark, collection):
    collection_dir = str(collection)
    keys = ["org,example,site3)/10", "net,example,hot)/", "zz)/"]
    ranges_df = spark.createDataFrame(
        [(key, key + " ") for key in keys], "low string, high string"
    )
    block_counts = dict(
        values(plan_block_probes(ranges_df, collection_dir).groupBy("low").count())
    )
    assert (
        block_counts.keys() == set(keys[:2])
        and block_counts[keys[0]] == 1
        and 8 <= block_counts[keys[1]] <= 10
    )

    captures_df = find_site_captures(
        spark.createDataFrame([("example.org",)], "host string"), collection_dir
    )
    assert_same_rows(
        captures_df.select("page_id"), [(n,) for n in (*range(60), 202, 204, 204)]
    )


def test_small_payloads_stay_responses_across_many_shards(spark, tmp_path, as_if_large):
    pages_df = make_df(spark, ROWS, PAGES_SCHEMA)
    collection_dir = str(tmp_path)
    write_index(
        write_archives(pages_df, collection_dir, min_revisit_bytes=5),
        collection_dir,
        block_lines=4,
    )
    assert len(list(tmp_path.glob("index/*.cdx.gz"))) > 4
    records_df = read_records(find_captures(pages_df, collection_dir), collection_dir)
    assert_same_rows(
        records_df.select("page_id", "record_type"), [(r[0], "response") for r in ROWS]
    )


def test_read_records_raises_on_digest_mismatch(spark, tmp_path):
    captures_df = write_archives(
        make_df(spark, [(1, "a", "intact")], PAGES_SCHEMA), str(tmp_path)
    )
    (archive,) = tmp_path.glob("archives/*.warc.gz")
    # Deliberately corrupt the payload.
    corrupted = gzip.compress(
        gzip.decompress(archive.read_bytes()).replace(b"intact", b"broken")
    )
    archive.write_bytes(corrupted)
    with pytest.raises(PythonException, match="does not match its digest"):
        read_records(
            captures_df.withColumn("length", F.lit(len(corrupted))), str(tmp_path)
        ).collect()


def test_empty_table(spark, tmp_path):
    collection_dir = str(tmp_path)
    write_index(
        write_archives(make_df(spark, [], PAGES_SCHEMA), collection_dir), collection_dir
    )
    assert read_records(
        find_captures(make_df(spark, ROWS[:2], PAGES_SCHEMA), collection_dir),
        collection_dir,
    ).isEmpty()


def test_query_returns_metadata_for_every_sample_page(spark, sample_dir):
    rows = values(queries.read_table(spark, sample_dir, "pages"))
    assert_same_rows(
        queries.archive_round_trip(spark, sample_dir),
        list(compute_expected_metadata(rows)),
    )
