"""A two-level index from URLs to their captures in a collection of archives.

Index lines are sorted by SURT key, whose reversed host keeps a site's pages together, and are
stored in gzip blocks. A sparse directory has one row per block. A lookup binary-searches the
directory and then reads only the byte ranges of the blocks that may contain its keys.

Blocks and directory are sharded by key range, so no task needs the whole directory, and the
captures of a hot URL are spread across many blocks and tasks.
"""

import json
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockloom.llm.expressions import ascii_lower, text_or_empty
from stockloom.llm.task_files import (
    append_gzip_member,
    unique_attempt_filename,
    create,
    open_random_access,
    read_gzip_member,
)
from stockloom.sources import files

_CAPTURE_SCHEMA = "page_id long, url string, archive string, offset long, length long"
_SHARD_SCHEMA = "first string, last string, shard string"
_PROBE_SCHEMA = "shard string, offset long, length long, low string, high string"
_URL_PARTS_PATTERN = r"^(?:[^:/?#]*://)?(?:[^/?#]*@)?([^:/?#]*)([^/?#]*)/?([^#]*)"


def to_surt_key(url: Column) -> Column:
    """``org,example)/a?b`` for ``https://www.Example.org:443/a?b#c``."""
    host, port, path_and_query = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    host_labels = F.split(
        F.regexp_replace(ascii_lower(host), r"^www\d*\.|\.$", ""), r"\."
    )
    port_suffix = F.when(port.isin(":80", ":443"), "").otherwise(port)
    key = F.concat(
        F.array_join(F.reverse(host_labels), ","),
        port_suffix,
        F.lit(")/"),
        path_and_query,
    )
    return F.regexp_replace(key, r"[\x00-\x20]", "%20")


def write_index(captures: DataFrame, base_path: str, block_lines: int = 256) -> None:
    """Write the index for a collection's captures. Null URLs are indexed as empty strings."""
    base_uri = files.as_uri(captures.sparkSession, base_path)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lines = (line for batch in batches for line in zip(*batch.to_pydict().values()))
        if not (block := list(islice(lines, block_lines))):
            return
        shard, directory = unique_attempt_filename(), []
        with create(f"{base_uri}/index/{shard}.cdx.gz") as stream:
            while block:
                text = "".join(f"{key} {capture}\n" for key, capture in block)
                directory.append(
                    [
                        block[0][0],
                        block[-1][0],
                        *append_gzip_member(stream, text.encode()),
                    ]
                )
                block = list(islice(lines, block_lines))
        with create(f"{base_uri}/index/{shard}.directory.json") as stream:
            stream.write(json.dumps(directory).encode())
        first_key = directory[0][0]
        last_key = directory[-1][1]
        yield pa.record_batch(
            {"first": [first_key], "last": [last_key], "shard": [shard]}
        )

    capture = F.to_json(F.struct("page_id", "archive", "offset", "length", "url"))
    lines = captures.select(
        to_surt_key(text_or_empty("url")).alias("key"), capture.alias("capture")
    )
    sorted_lines = lines.repartitionByRange("key", "capture").sortWithinPartitions(
        "key", "capture"
    )
    sorted_lines.mapInArrow(write_shard, _SHARD_SCHEMA).write.parquet(
        f"{base_path}/shards"
    )


def find_overlapping_spans(
    spans: Sequence[Sequence], low: str, high: str
) -> Sequence[Sequence]:
    """Filter sorted spans ``(first key, last key, ...)`` to those overlapping ``[low, high)``."""
    start = bisect_left(spans, low, key=itemgetter(1))
    return spans[start : bisect_left(spans, high, start, key=itemgetter(0))]


def plan_block_probes(key_ranges: DataFrame, base_path: str) -> DataFrame:
    """Map each key range ``(low, high)`` to the shard and byte range of every overlapping block.

    Only the shard list, one row per task that wrote the index, is sent to every task.
    """
    spark = key_ranges.sparkSession
    base_uri = files.as_uri(spark, base_path)
    shards = sorted(
        map(
            tuple,
            spark.read.schema(_SHARD_SCHEMA).parquet(f"{base_path}/shards").collect(),
        )
    )

    def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranges_by_shard = defaultdict(list)
            for low, high in zip(*batch.to_pydict().values()):
                for _, _, shard in find_overlapping_spans(shards, low, high):
                    ranges_by_shard[shard].append((low, high))
            for shard, shard_ranges in ranges_by_shard.items():
                with open_random_access(
                    f"{base_uri}/index/{shard}.directory.json"
                ) as file:
                    directory = json.loads(file.read())
                probes = [
                    {
                        "shard": shard,
                        "offset": offset,
                        "length": length,
                        "low": low,
                        "high": high,
                    }
                    for low, high in shard_ranges
                    for _, _, offset, length in find_overlapping_spans(
                        directory, low, high
                    )
                ]
                if probes:
                    yield pa.RecordBatch.from_pylist(probes)

    partitioned_ranges = (
        key_ranges.select("low", "high").distinct().repartitionByRange("low")
    )
    return partitioned_ranges.sortWithinPartitions("low").mapInArrow(
        build_probes, _PROBE_SCHEMA
    )


def _read_captures_in_ranges(key_ranges: DataFrame, base_path: str) -> DataFrame:
    base_uri = files.as_uri(key_ranges.sparkSession, base_path)

    def read_shard_captures(shard: str, probes: Iterator[tuple]) -> Iterator[str]:
        with open_random_access(f"{base_uri}/index/{shard}.cdx.gz") as file:
            for byte_range, block_probes in groupby(probes, itemgetter(1, 2)):
                lines = read_gzip_member(file, *byte_range).decode().split("\n")[:-1]
                keys, captures = zip(*(line.split(" ", 1) for line in lines))
                matched_indices = set()
                for *_, low, high in block_probes:
                    matched_indices.update(
                        range(bisect_left(keys, low), bisect_left(keys, high))
                    )
                yield from (captures[i] for i in sorted(matched_indices))

    def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probes = (
            probe for batch in batches for probe in zip(*batch.to_pydict().values())
        )
        for shard, shard_probes in groupby(probes, itemgetter(0)):
            captures = read_shard_captures(shard, shard_probes)
            while capture_batch := list(islice(captures, 10_000)):
                yield pa.record_batch({"capture": capture_batch})

    probes_by_block = plan_block_probes(key_ranges, base_path).repartition(
        "shard", "offset"
    )
    sorted_probes = probes_by_block.sortWithinPartitions("shard", "offset")
    raw_captures = sorted_probes.mapInArrow(read_blocks, "capture string")
    return raw_captures.select(
        F.inline(F.array(F.from_json("capture", _CAPTURE_SCHEMA)))
    )


def find_captures(urls: DataFrame, base_path: str) -> DataFrame:
    """Return each capture matching the key of any ``url`` once. Unknown URLs match nothing."""
    key = to_surt_key(text_or_empty("url"))
    # Keys contain no spaces or lower code points, so this range matches only the exact key.
    key_ranges = urls.select(key.alias("low")).withColumn(
        "high", F.concat("low", F.lit(" "))
    )
    return _read_captures_in_ranges(key_ranges, base_path)


def find_site_captures(hosts: DataFrame, base_path: str) -> DataFrame:
    """Return each capture from any ``host`` or its subdomains once, regardless of port."""
    reversed_host = F.substring_index(to_surt_key(text_or_empty("host")), ")", 1)
    key_ranges = [
        F.struct(
            F.concat(reversed_host, F.lit(delimiter)).alias("low"),
            F.concat(reversed_host, F.lit(chr(ord(delimiter) + 1))).alias("high"),
        )
        for delimiter in "),:"
    ]
    return _read_captures_in_ranges(
        hosts.select(F.inline(F.array(*key_ranges))), base_path
    )
