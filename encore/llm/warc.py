"""Web archives written in parallel: sorted records in files of bounded size, equal for equal input.

Records are ordered by page id and cut into ranges of nearly equal size; the cuts depend on the pages
alone, not on the cluster. One task writes a range as gzip-compressed WARC files, starting a new file
when the last one has reached its compressed size. A file is written under a temporary name that holds
the task attempt and renamed when complete, so a task that runs again replaces it by the same bytes.
The archive is complete once its manifest, a Parquet table of the files, exists; readers use only that.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.sharding import minimax_cuts
from encore.llm.storage import stored

MANIFEST = "file string, first_id long, last_id long, records long, bytes long, sha1 string"
RECORDS = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
CHUNK = 1 << 20


def file_system(location: str) -> tuple[FileSystem, str]:
    """pyarrow's file system for a Hadoop path, and the path in it."""
    return FileSystem.from_uri(re.sub("^file:/+", "file:///", location))


def record_id(page_id: int, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}:{digest}').urn}>"


def warc_record(page_id: int, url: str | None, payload: bytes, date: str, original: int | None) -> bytes:
    """One record with fresh headers. With ``original``, a revisit record, which leaves the payload out."""
    digest = hashlib.sha1(payload)
    label = "sha1:" + base64.b32encode(digest.digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    fields = [("WARC-Type", "response" if original is None else "revisit"),
              ("WARC-Record-ID", record_id(page_id, digest.hexdigest())), ("WARC-Date", date),
              # A line end in an address would end the header.
              ("WARC-Target-URI", re.sub(r"[\r\n]+", " ", url or "")), ("X-Page-ID", str(page_id)),
              ("WARC-Payload-Digest", label), ("WARC-Block-Digest", "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode())]
    if original is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", record_id(original, digest.hexdigest())), ("X-Refers-To-Page-ID", str(original))]
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    return b"WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields).encode() + b"\r\n" + block + b"\r\n\r\n"


class _File:
    """A WARC file under its temporary name until ``commit``."""

    def __init__(self, folder: str, name: str) -> None:
        self.fs, root = file_system(folder)
        self.name, self.path = name, f"{root}/{name}"
        self.temporary = f"{root}/_{name}.{TaskContext.get().taskAttemptId()}"
        self.out = self.fs.open_output_stream(self.temporary, compression=None)
        self.digest, self.bytes, self.ids = hashlib.sha1(), 0, []
        self.records = 0

    def add(self, page_id: int, record: bytes) -> None:
        packer = zlib.compressobj(6, zlib.DEFLATED, 31)  # a gzip member of its own, without a time
        data = packer.compress(record) + packer.flush()
        self.out.write(data)
        self.digest.update(data)
        self.bytes, self.records, self.ids = self.bytes + len(data), self.records + 1, [*self.ids[:1], page_id]

    def commit(self) -> dict:
        self.out.close()
        self.fs.move(self.temporary, self.path)
        return {"file": self.name, "first_id": self.ids[0], "last_id": self.ids[-1], "records": self.records,
                "bytes": self.bytes, "sha1": self.digest.hexdigest()}


def range_number(key: F.Column, cuts: list[int]) -> F.Column:
    """How many of the sorted ``cuts`` lie below ``key``: a lookup, as there can be many thousands of them."""
    borders = np.array(cuts, dtype=np.int64)

    @F.pandas_udf("int")
    def number(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(borders, keys.to_numpy()).astype(np.int32))
    return number(key)


def write_archive(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", file_bytes: int = 1 << 25,
                  range_bytes: int = 1 << 28, revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to the new ``folder`` and return its manifest.

    Of records with equal payloads of at least ``revisit_bytes`` bytes, the one with the largest
    ``page_id`` keeps the payload and the others refer to it. A null html is an empty payload and a null
    url an empty address. Repeated rows become repeated records. An empty table gives an empty manifest.
    ``range_bytes`` counts before compression; it is several times ``file_bytes``, so that mostly the
    compressed size decides where files end.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    facts = stored(pages.select("page_id", F.length(payload).cast("long").alias("size"), F.sha1(payload).alias("digest")), "page-digests")
    originals = (facts.where(F.col("size") >= revisit_bytes).groupBy("digest")
                 .agg(F.max("page_id").alias("refers_to"), F.min("page_id").alias("first")).where("first < refers_to"))
    revisits = facts.join(originals, "digest").where("page_id < refers_to").select("page_id", "digest", "refers_to").distinct()

    low, high, total = facts.agg(F.min("page_id"), F.max("page_id"), F.sum(F.col("size") + 500)).first()
    spread = max(0, 62 - (high - low).bit_length()) if total else 0
    key = F.shiftleft(F.col("page_id") - F.lit(low or 0), spread)
    cuts = minimax_cuts(facts.select(key.alias("key"), (F.col("size") + 500).alias("size")), -(-total // range_bytes)) if total else []
    part = range_number(key, cuts[:-1]).alias("part")

    # A revisit's note sorts directly before its page, so the pages themselves are shuffled only once.
    rows = (pages.select(part, "page_id", F.lit(None).cast("string").alias("digest"), F.lit(None).cast("long").alias("refers_to"),
                         F.col("url").cast("string").alias("url"), payload.alias("payload"))
            .union(revisits.select(part, "page_id", "digest", "refers_to", F.lit(None), F.lit(None)))
            .repartitionById(max(1, len(cuts)), "part").sortWithinPartitions("part", "page_id", F.col("digest").isNull(), "url", "payload"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, current, number, notes = None, None, 0, {}
        done = []
        for batch in batches:
            for row in batch.to_pylist():
                if row["digest"] is not None:
                    notes = {k: v for k, v in notes.items() if k[0] == row["page_id"]} | {(row["page_id"], row["digest"]): row["refers_to"]}
                    continue
                if out and (row["part"] != current or out.bytes >= file_bytes):
                    done.append(out.commit())
                    out = None
                if row["part"] != current:
                    current, number = row["part"], 0
                if out is None:
                    out = _File(folder, f"part-{current:05d}-{number:04d}.warc.gz")
                    number += 1
                original = notes.get((row["page_id"], hashlib.sha1(row["payload"]).hexdigest())) if notes else None
                out.add(row["page_id"], warc_record(row["page_id"], row["url"], row["payload"], date, original))
        if out:
            done.append(out.commit())
        if done:
            yield pa.RecordBatch.from_pylist(done)

    fs, root = file_system(folder)
    fs.create_dir(root)
    rows.mapInArrow(write, MANIFEST).write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema(MANIFEST).parquet(f"{folder}/manifest")


def read_records(fs: FileSystem, path: str) -> Iterator[dict]:
    """Records of one archive file; holds one record at a time."""
    with fs.open_input_stream(path, compression=None) as source:
        rest = source.read(CHUNK)
        while rest:
            member, pieces = zlib.decompressobj(31), []
            while not member.eof:
                pieces.append(member.decompress(rest))
                rest = member.unused_data if member.eof else source.read(CHUNK)
                if not rest and not member.eof:
                    raise ValueError(f"{path} ends inside a record")
            rest = rest or source.read(CHUNK)
            head, _, block = b"".join(pieces).partition(b"\r\n\r\n")
            fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
            block = block[:int(fields["Content-Length"])]
            http, _, payload = block.partition(b"\r\n\r\n")
            whole = fields["WARC-Type"] == "response"
            digest = hashlib.sha1(payload).hexdigest() if whole else base64.b32decode(fields["WARC-Payload-Digest"][5:]).hex()
            yield {"page_id": int(fields["X-Page-ID"]), "url": fields["WARC-Target-URI"], "record_type": fields["WARC-Type"],
                   "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]), "payload_digest": digest,
                   "refers_to": int(fields["X-Refers-To-Page-ID"]) if not whole else None, "payload": payload if whole else None}


def read_archive(manifest: DataFrame, folder: str, payloads: bool = True) -> DataFrame:
    """Records of the files in ``manifest``, with the columns of ``RECORDS``.

    Digests of response records are computed from the payload read. Without ``payloads`` that column is null.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = file_system(folder)
        schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary())])
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows, size = [], 0
                for record in read_records(fs, f"{root}/{name}"):
                    rows.append(record if payloads else record | {"payload": None})
                    size += 500 + len(rows[-1]["payload"] or b"")
                    if size > 8 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, schema)
    # A number keeps Spark from merging the few bytes of file names into one partition.
    tasks = min(manifest.count(), 8 * manifest.sparkSession.sparkContext.defaultParallelism)
    return manifest.select("file").repartition(max(1, tasks), "file").mapInArrow(read, RECORDS)
