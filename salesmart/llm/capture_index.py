"""A two-level index of web captures, keyed by reversed-host (SURT-style) URL.

Index lines use the CDXJ format, ``key timestamp {json}``. They are sorted by key and split into
independently compressed *blocks*. Each index partition has a sparse *directory* holding the key and
byte range of every block. A lookup is a binary search of the directory and one range read per block.
"""

from __future__ import annotations

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    from_json,
    inline,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    to_json,
    when,
)

from salesmart.llm.files import create_file, read_range
from salesmart.llm.tasks import Batches, map_rows
from salesmart.session import fixed_partition_count
from salesmart.sources.folders import Folder

# Matches a URL's scheme, user info, host, port, path and query, capturing the last four.
_URL_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#]*?)(:\d*)?(/[^?#]*)?(?:\?([^#]*))?(?:#|\z)"
_BYTE_RANGE_SCHEMA = "file string, offset long, length long"


class _Extent(NamedTuple):
    """Key range and compressed byte range of a block or a partition's directory."""

    first_key: str
    last_key: str
    file: str
    offset: int
    length: int


def url_key(url_col: str) -> Column:
    """``com,example,blog)/post?a=1&b=2`` for ``https://Blog.example.com/post?b=2&a=1#top``.

    The pages of a site, and the sites of a domain, thus sort together. Scheme, user, ``www.`` and
    default ports are dropped. Any text gives a key; null gives that of the empty text.
    """
    url = regexp_replace(lower(coalesce(url_col, lit(""))), r"[\x00-\x20\x7f]", "%20")
    host, port, path, query = (
        regexp_extract(url, _URL_PATTERN, group) for group in (1, 2, 3, 4)
    )
    return concat(
        array_join(reverse(split(regexp_replace(host, r"^www\.", ""), r"\.")), ","),
        when(port.isin(":80", ":443"), "").otherwise(port),
        lit(")"),
        when(path == "", "/").otherwise(path),
        when(query == "", "").otherwise("?"),
        array_join(sort_array(split(query, "&")), "&"),
    )


def _parse_key(line: str) -> str:
    return line[: line.index(" ")]


def _find_covering_extents(extents: Sequence[_Extent], key: str) -> Sequence[_Extent]:
    start = bisect_left(extents, key, key=attrgetter("last_key"))
    return extents[start : bisect_right(extents, key, key=attrgetter("first_key"))]


def write_index(
    captures_df: DataFrame, path: str, timestamp: str, lines_per_block: int
) -> None:
    """Index rows by ``url``, storing all columns as JSON. Each task writes one index partition."""
    index_uri = Folder(captures_df.sparkSession, path).uri

    def write_partition(batches: Batches) -> Iterator[dict]:
        lines = (line for batch in batches for line in batch["line"].to_pylist())
        if not (block := list(islice(lines, lines_per_block))):
            return
        directory = []
        file_name, sink = create_file(index_uri, "blocks", ".cdxj.gz")
        with sink:
            while block:
                key_range, offset = (
                    _parse_key(block[0]),
                    _parse_key(block[-1]),
                ), sink.tell()
                length = sink.write(gzip.compress("\n".join([*block, ""]).encode(), 6))
                directory.append(_Extent(*key_range, file_name, offset, length))
                block = list(islice(lines, lines_per_block))
        file_name, sink = create_file(index_uri, "directories", ".json.gz")
        with sink:
            length = sink.write(gzip.compress(json.dumps(directory).encode()))
        yield _Extent(
            directory[0].first_key, directory[-1].last_key, file_name, 0, length
        )._asdict()

    line = concat_ws(" ", url_key("url"), lit(timestamp), to_json(struct("*")))
    sorted_df = captures_df.select(line.alias("line")).orderBy("line")
    partitions_df = map_rows(
        sorted_df,
        write_partition,
        f"first_key string, last_key string, {_BYTE_RANGE_SCHEMA}",
    )
    partitions_df.write.parquet(f"{path}/parts")


def find_captures(urls_df: DataFrame, path: str, schema: str) -> DataFrame:
    """Look up indexed rows by ``url`` key, returning each matching row once.

    Only the partition metadata (one row per write task) is broadcast. Reads are distributed by
    block, so a URL with many captures is spread across tasks.
    """
    spark = urls_df.sparkSession
    index_uri = Folder(spark, path).uri
    num_partitions = fixed_partition_count(spark)
    partition_rows = spark.read.parquet(f"{path}/parts").collect()
    partitions_bc = spark.sparkContext.broadcast(
        sorted(_Extent(*row) for row in partition_rows)
    )

    def locate_blocks(batches: Batches) -> Iterator[dict]:
        @lru_cache(maxsize=2)
        def read_directory(partition: _Extent) -> list[_Extent]:
            content = gzip.decompress(
                read_range(
                    index_uri, partition.file, partition.offset, partition.length
                )
            )
            return [_Extent(*block) for block in json.loads(content)]

        return (
            {"key": key, **block._asdict()}
            for batch in batches
            for key in batch["key"].to_pylist()
            for partition in _find_covering_extents(partitions_bc.value, key)
            for block in _find_covering_extents(read_directory(partition), key)
        )

    def read_matching_lines(batches: Batches) -> Iterator[dict]:
        @lru_cache(maxsize=1)
        def read_block(file_name: str, offset: int, length: int) -> list[str]:
            content = gzip.decompress(read_range(index_uri, file_name, offset, length))
            return content.decode().split("\n")[:-1]

        for batch in batches:
            for key, *byte_range in zip(*batch.to_pydict().values()):
                lines = read_block(*byte_range)
                start = bisect_left(lines, key, key=_parse_key)
                end = bisect_right(lines, key, start, key=_parse_key)
                yield from ({"line": line} for line in lines[start:end])

    keys_df = urls_df.select(url_key("url").alias("key")).distinct()
    keys_df = keys_df.repartitionByRange(num_partitions, "key").sortWithinPartitions(
        "key"
    )
    blocks_df = map_rows(keys_df, locate_blocks, f"key string, {_BYTE_RANGE_SCHEMA}")
    blocks_df = blocks_df.repartition(
        num_partitions, "file", "offset"
    ).sortWithinPartitions("file", "offset")
    lines_df = map_rows(blocks_df, read_matching_lines, "line string")
    return lines_df.select(inline(array(from_json(split("line", " ", 3)[2], schema))))
