"""Web pages in WARC files with a two-level capture index.

An archive is a folder:

- ``pages/*.warc.gz``: one gzip member per record. A page whose content equals
  that of an earlier one is a short revisit record that names it.
- ``index/*.cdx.gz``: one line per record (address key, page id, file, offset,
  length), sorted by key and id over all files, in gzip blocks.
- ``index/*.blocks``: the sparse directory, with the first key of each block of
  the index file of the same name and its place.
- ``index.json``: the index files in order, each with its first key.

A lookup searches the list of files, then one directory, then one block, each
by bisection, and reads the record's bytes alone."""

import datetime as dt
import gzip
import hashlib
import json
import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NO_ID = -(1 << 63)  # stands for a null id, and sorts first like one
_READ = 8 << 20  # neighbouring records are read together up to this size


def address_key(url: Column) -> Column:
    """Sort key of a web address: its host from the top domain down, then the
    rest without the fragment, such as ``org,example)/a?b=1``. Pages of a
    domain are neighbours. A null address has an empty key."""
    plain = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]|#.*$", "")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(?:www\.)?([^/?#]*)(.*)$"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(plain, parts, 1)), r"\.")), ",")
    return F.when(plain.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(plain, parts, 2))).otherwise(plain)


def _record(row: dict, date: str) -> bytes:
    """A WARC record. A revisit keeps the headers of its response alone."""
    revisit, payload = row["refers_to"] is not None, row["payload"] or b""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    url = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", row["url"] or "")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{row['id']}>",
            f"WARC-Date: {date}", f"WARC-Target-URI: {url}", f"WARC-Payload-Digest: sha256:{row['digest']}",
            "Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        head += [f"WARC-Refers-To: <urn:page:{row['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _headers(text: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])


def parse_record(record: bytes) -> dict:
    """Fields of a record that ``write_archive`` made. The size and digest of a
    response are those of the bytes that were read; a revisit repeats them."""
    head, _, block = record.partition(b"\r\n\r\n")
    warc = _headers(head)
    http, _, payload = block[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    revisit = warc["WARC-Type"] == "revisit"
    told = warc["WARC-Payload-Digest"].removeprefix("sha256:")
    digest = told if revisit else hashlib.sha256(payload).hexdigest()
    if digest != told:
        raise ValueError(f"damaged record {warc['WARC-Record-ID']}")

    def page(name: str) -> int | None:
        number = int(warc[name].removeprefix("<urn:page:").removesuffix(">"))
        return None if number == _NO_ID else number

    return {"page_id": page("WARC-Record-ID"), "url": warc["WARC-Target-URI"], "record_type": warc["WARC-Type"],
            "refers_to": page("WARC-Refers-To") if revisit else None, "payload_digest": digest,
            "payload_bytes": int(_headers(http)["Content-Length"]), "payload": None if revisit else payload}


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder given as path or URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", folder))


def _write_records(rows: DataFrame, folder: str, date: str) -> DataFrame:
    """Write each partition to a WARC file and return the place of each record."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        task = TaskContext.get()
        # A repeated task writes a file of its own; the index names those of the tasks that counted.
        name, at = f"{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz", 0
        with files.open_output_stream(f"{path}/pages/{name}", compression=None) as out:
            for batch in batches:
                lengths = []
                for row in batch.to_pylist():
                    member = gzip.compress(_record(row, date), 6, mtime=0)
                    out.write(member)
                    lengths.append(len(member))
                offsets = []
                for length in lengths:
                    offsets.append(at)
                    at += length
                yield pa.RecordBatch.from_arrays(
                    [batch.column("key"), batch.column("id"), pa.array([name] * len(lengths), pa.string()),
                     pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())], ["key", "id", "file", "offset", "length"])

    return rows.mapInArrow(run, "key string, id bigint, file string, offset bigint, length bigint")


def _write_index(places: DataFrame, folder: str, block_lines: int) -> list:
    """Write the sorted places as index files; one row per file comes back."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        task = TaskContext.get()
        name, at, blocks, waiting = f"{task.partitionId():06d}-{task.taskAttemptId()}", 0, [], []
        with files.open_output_stream(f"{path}/index/{name}.cdx.gz", compression=None) as out:
            def close(lines: list[tuple]) -> None:
                nonlocal at
                block = gzip.compress("".join("\t".join(map(str, x)) + "\n" for x in lines).encode(), 6, mtime=0)
                out.write(block)
                blocks.append([*lines[0][:2], at, len(block)])
                at += len(block)

            for batch in batches:
                waiting += zip(*(c.to_pylist() for c in batch.columns), strict=True)
                while len(waiting) >= block_lines:
                    close(waiting[:block_lines])
                    waiting = waiting[block_lines:]
            if waiting:
                close(waiting)
        if blocks:
            with files.open_output_stream(f"{path}/index/{name}.blocks", compression=None) as out:
                out.write(json.dumps(blocks).encode())
            yield pa.RecordBatch.from_pydict({"key": [blocks[0][0]], "id": [blocks[0][1]], "name": [name]})

    ranged = places.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ranged.mapInArrow(run, "key string, id bigint, name string").collect()


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html",
                  revisit_bytes: int = 100, captured_at: dt.datetime | None = None, block_lines: int = 2048) -> None:
    """Write one record per row of ``pages`` to the new archive ``folder``,
    which all machines must share (a path, or a URI that Arrow can open).

    Of pages with equal content of at least ``revisit_bytes`` bytes, the one
    with the smallest id is kept as a response and the others revisit it;
    shorter ones are all responses. A null content is empty, a null address is
    written as an empty one. Rows that share an id are written one by one; a
    null id counts as the smallest. Other columns are ignored. An empty table
    gives an archive without records.

    Contents move once, to meet the id that they refer to. A content that very
    many pages share is one row there. The driver keeps one row per index file."""
    spark = pages.sparkSession
    files, path = _open(folder)
    for part in ("pages", "index"):
        files.create_dir(f"{path}/{part}")
    date = (captured_at or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    rows = pages.select(F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id"), F.col(url_col).alias("url"),
                        address_key(F.col(url_col)).alias("key"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    shared = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last").drop("last"))
    told = rows.join(shared, "digest", "left").select(
        "key", "id", "url", "digest", "payload", F.when(F.col("first") < F.col("id"), F.col("first")).alias("refers_to"))
    _write_records(told, folder, date).write.parquet(f"{folder}/places")
    parts = sorted(_write_index(spark.read.parquet(f"{folder}/places"), folder, block_lines))
    with files.open_output_stream(f"{path}/index.json") as out:
        out.write(json.dumps([list(p) for p in parts]).encode())


class CaptureIndex:
    """The index of an archive, searched by (address key, page id)."""

    def __init__(self, folder: str):
        self._files, self._path = _open(folder)
        parts = json.loads(self._read("index.json"))
        self._firsts, self._names = [(p[0], p[1]) for p in parts], [p[2] for p in parts]
        # Lookups come in order, so the last directory and block serve the next ones.
        self._directory = lru_cache(2)(self._directory)
        self._block = lru_cache(2)(self._block)

    def _read(self, name: str, offset: int = 0, length: int | None = None) -> bytes:
        with self._files.open_input_file(f"{self._path}/{name}") as f:
            return f.read_at(f.size() if length is None else length, offset)

    def _directory(self, part: int) -> tuple[list[tuple], list[list]]:
        blocks = json.loads(self._read(f"index/{self._names[part]}.blocks"))
        return [(b[0], b[1]) for b in blocks], blocks

    def _block(self, part: int, offset: int, length: int) -> tuple[list[tuple], list[list[str]]]:
        text = gzip.decompress(self._read(f"index/{self._names[part]}.cdx.gz", offset, length)).decode()
        lines = [line.split("\t") for line in text.split("\n")[:-1]]
        return [(line[0], int(line[1])) for line in lines], lines

    def find(self, key: str, page: int) -> Iterator[tuple[str, int, int]]:
        """File, offset and length of the records of a page at an address."""
        want = (key, page)
        part = max(0, bisect_left(self._firsts, want) - 1)
        while part < len(self._firsts) and self._firsts[part] <= want:
            firsts, blocks = self._directory(part)
            at = max(0, bisect_left(firsts, want) - 1)
            while at < len(firsts) and firsts[at] <= want:
                keys, lines = self._block(part, *blocks[at][2:])
                line = bisect_left(keys, want)
                while line < len(keys) and keys[line] == want:
                    yield lines[line][2], int(lines[line][3]), int(lines[line][4])
                    line += 1
                at += 1
            part += 1


def find_captures(wanted: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """Places (``file``, ``offset``, ``length``) of all records of the wanted
    pages, each given by its address and id. Repeated rows count once; pages
    that the archive doesn't hold give no rows.

    Lookups are sorted like the index, so that each block is read by about one
    task, and a host or address with very many pages is spread over tasks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = CaptureIndex(folder)
        for batch in batches:
            found = [place for key, page in zip(batch.column("key").to_pylist(), batch.column("id").to_pylist(), strict=True)
                     for place in index.find(key, page)]
            yield pa.RecordBatch.from_pydict({
                "file": pa.array([f[0] for f in found], pa.string()), "offset": pa.array([f[1] for f in found], pa.int64()),
                "length": pa.array([f[2] for f in found], pa.int64())})

    keys = wanted.select(address_key(F.col(url_col)).alias("key"),
                         F.coalesce(F.col(id_col).cast("bigint"), F.lit(_NO_ID)).alias("id")).distinct()
    ranged = keys.repartitionByRange("key", "id").sortWithinPartitions("key", "id")
    return ranged.mapInArrow(run, "file string, offset bigint, length bigint")


def read_captures(captures: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records at the places that ``find_captures`` gives: ``page_id``,
    ``url``, ``record_type`` (``response`` or ``revisit``), ``refers_to`` (the
    page that a revisit repeats), ``payload_bytes`` and ``payload_digest`` of
    the whole content and, unless left out, the ``payload`` of responses.

    Records that lie side by side in a file are read at once."""
    fields = [("page_id", pa.int64(), "bigint"), ("url", pa.string(), "string"), ("record_type", pa.string(), "string"),
              ("refers_to", pa.int64(), "bigint"), ("payload_bytes", pa.int64(), "bigint"),
              ("payload_digest", pa.string(), "string"), *([("payload", pa.binary(), "binary")] if with_payload else [])]

    def told(records: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[name] for r in records], kind) for name, kind, _ in fields],
                                          [name for name, *_ in fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, path = _open(folder)
        for batch in batches:
            runs: list[tuple[str, int, list[int]]] = []
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                last = runs[-1] if runs else None
                if last and last[0] == name and last[1] + sum(last[2]) == offset and len(last[2]) < 256 and sum(last[2]) < _READ:
                    last[2].append(length)
                else:
                    runs.append((name, offset, [length]))
            for name, offset, lengths in runs:
                with files.open_input_file(f"{path}/pages/{name}") as f:
                    data, at, records = f.read_at(sum(lengths), offset), 0, []
                for length in lengths:
                    records.append(parse_record(gzip.decompress(data[at:at + length])))
                    at += length
                yield told(records)

    near = captures.repartition("file", F.floor(F.col("offset") / _READ)).sortWithinPartitions("file", "offset")
    return near.mapInArrow(run, ", ".join(f"{name} {kind}" for name, _, kind in fields))
