"""WARC archives of web pages with a two-level capture index.

Each record is a gzip member of its own, so it can be read alone. The index
sorts captures by reversed host and path and stores them in compressed blocks.
Each index file ends with a sparse directory of its blocks' first keys; the
directory table has one row for each file. A lookup searches the files, the
directory of one, then one block, and reads just the record's bytes.

Archives go to the shared folder through ``pyarrow.fs``, under new names for
every attempt; only files of successful tasks are listed in the tables.
"""

from __future__ import annotations

import gzip
import hashlib
import pickle
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter
from urllib.parse import quote

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.session import broadcast_if_small, fresh_path, shared_dir

LEAST_REVISIT_BYTES = 100
BLOCK_CAPTURES = 2_000
DATE = "1970-01-01T00:00:00Z"
CAPTURES = "page_id long, url_key string, file string, start long, size long"
DIRECTORY = "first_key string, first_page long, file string, start long, size long"
RECORDS = "page_id long, record_type string, refers_to long, payload_bytes long, payload_digest string"


def url_key(url: Column) -> Column:
    """Sort key of a url: labels of the host in reverse, then the rest; empty for null."""
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)$", 1)
    found = F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)
    return F.coalesce(F.when(F.instr(url, "://") > 0, found).otherwise(url), F.lit(""))


def _record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{page_id}>",
        f"WARC-Date: {DATE}",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, rest = data.split(b"\r\n\r\n", 1)
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(headers["Content-Length"])].split(b"\r\n\r\n", 1)
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def _store(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder)


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)``; return the captures.

    Of equal payloads of at least 100 bytes, the page with the smallest id is
    stored and the others refer to it. Rows may share an id. A null html is an empty payload. Pages
    without an id could not be named by any record and are not archived.
    """
    shared_dir(pages.sparkSession)
    store, top = _store(folder)
    store.create_dir(top, recursive=True)
    own = pages.where(F.col("page_id").isNotNull()).select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    own = own.withColumn("digest", F.sha2("payload", 256))
    digests = own.where(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    firsts = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages")).where("pages > 1")
    again = digests.join(firsts, "digest").where("page_id <> refers_to").select("page_id", "digest", "refers_to").distinct().checkpoint()

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _store(folder)
        name = f"{uuid.uuid4().hex}.warc.gz"
        at = 0
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for rows in parts:
                found = []
                for page_id, url, key, payload, digest, refers_to in zip(*(rows[c] for c in ("page_id", "url", "url_key", "payload", "digest", "refers_to")), strict=True):
                    data = gzip.compress(_record(page_id, url, bytes(payload), digest, None if pd.isna(refers_to) else int(refers_to)), 5, mtime=0)
                    out.write(data)
                    found.append((page_id, key, name, at, len(data)))
                    at += len(data)
                yield pd.DataFrame(found, columns=["page_id", "url_key", "file", "start", "size"])

    joined = own.withColumn("url_key", url_key(F.col("url"))).join(broadcast_if_small(again), ["page_id", "digest"], "left")
    return joined.mapInPandas(run, CAPTURES).checkpoint()


def build_index(captures: DataFrame, folder: str) -> DataFrame:
    """Store the sorted captures in compressed blocks; return where each index file keeps its directory."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _store(folder)
        name, at = f"{uuid.uuid4().hex}.idx", 0
        blocks = []
        with store.open_output_stream(f"{top}/{name}", compression=None) as out:
            for rows in parts:
                for i in range(0, len(rows), BLOCK_CAPTURES):
                    some = rows.iloc[i : i + BLOCK_CAPTURES]
                    keys = list(zip(some["url_key"], some["page_id"].tolist(), strict=True))
                    places = list(zip(some["file"], some["start"].tolist(), some["size"].tolist(), strict=True))
                    data = zlib.compress(pickle.dumps((keys, places)))
                    out.write(data)
                    blocks.append((keys[0], at, len(data)))
                    at += len(data)
            data = zlib.compress(pickle.dumps(blocks))
            out.write(data)
        if blocks:
            yield pd.DataFrame([(*blocks[0][0], name, at, len(data))], columns=["first_key", "first_page", "file", "start", "size"])

    tasks = int(captures.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = captures.repartitionByRange(tasks, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.mapInPandas(run, DIRECTORY).checkpoint()


def find_captures(wanted: DataFrame, directory: DataFrame, folder: str) -> DataFrame:
    """Places of the records for ``wanted(url_key, page_id)``; a null page asks for all captures of the url.

    Every task gets the list of index files, at most one for each shuffle
    partition. It reads the directories and blocks of its own key range only.
    """
    spark = wanted.sparkSession
    shared = spark.sparkContext.broadcast(sorted(((r["first_key"], r["first_page"]), r["file"], r["start"], r["size"]) for r in directory.collect()))

    def holding(parts: list[tuple], low: tuple, high: tuple) -> list[tuple]:
        """Parts that may hold keys from low to high; equal keys may begin in the part before."""
        first = itemgetter(0)
        return parts[max(bisect_left(parts, low, key=first) - 1, 0) : bisect_right(parts, high, key=first)]

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _store(folder)

        @lru_cache(maxsize=4)  # lookups come in order: the directory and block in use, and those before them
        def load(name: str, start: int, size: int):
            with store.open_input_file(f"{top}/{name}") as file:
                return pickle.loads(zlib.decompress(file.read_at(size, start)))

        for rows in parts:
            found = []
            for key, page_id in zip(rows["url_key"], rows["page_id"], strict=True):
                low, high = ((key, -(1 << 63)), (key, (1 << 63) - 1)) if pd.isna(page_id) else ((key, int(page_id)),) * 2
                for _, name, *place in holding(shared.value, low, high):
                    for _, *block in holding(load(name, *place), low, high):
                        keys, places = load(name, *block)
                        for k in range(bisect_left(keys, low), bisect_right(keys, high)):
                            found.append((keys[k][1], key, *places[k]))
            yield pd.DataFrame(found, columns=["page_id", "url_key", "file", "start", "size"])

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = wanted.select("url_key", "page_id").repartitionByRange(tasks, "url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return ordered.mapInPandas(run, CAPTURES)


def read_records(places: DataFrame, folder: str) -> DataFrame:
    """Read the records at ``places(file, start, size)``, in the order they lie in their files."""

    def run(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, top = _store(folder)
        name, file = None, None
        for rows in parts:
            found = []
            for where, start, size in zip(rows["file"], rows["start"], rows["size"], strict=True):
                if where != name:
                    if file:
                        file.close()
                    name, file = where, store.open_input_file(f"{top}/{where}")
                headers, http, payload = parse_record(gzip.decompress(file.read_at(size, start)))
                kept = headers["WARC-Type"] == "response"
                refers = None if kept else int(headers["WARC-Refers-To"][10:-1])
                digest = hashlib.sha256(payload).hexdigest() if kept else headers["WARC-Payload-Digest"].removeprefix("sha256:")
                found.append((int(headers["WARC-Record-ID"][10:-1]), headers["WARC-Type"], refers, len(payload) if kept else int(http["Content-Length"]), digest))
            done = pd.DataFrame(found, columns=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest"])
            yield done.astype({"refers_to": "Int64"})
        if file:
            file.close()

    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.select("file", "start", "size").repartitionByRange(tasks, "file", "start").sortWithinPartitions("file", "start").mapInPandas(run, RECORDS)


def archive_pages(pages: DataFrame, folder: str) -> DataFrame:
    """Archive pages, index them, look each one up again and read its record."""
    captures = write_archives(pages, folder)
    directory = build_index(captures, folder)
    wanted = pages.where(F.col("page_id").isNotNull()).select(url_key(F.col("url")).alias("url_key"), F.col("page_id").cast("long")).distinct()
    return read_records(find_captures(wanted, directory, folder), folder)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What the archives of the pages table hold: ``page_id, payload_bytes, payload_digest, record_type, refers_to``."""
    found = archive_pages(spark.read.parquet(f"{base_dir}/pages.parquet"), fresh_path(spark, "warc"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
