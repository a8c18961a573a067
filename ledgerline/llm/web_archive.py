"""WARC archives written in page order by many tasks, and read back.

Records are range-sorted by page between boundaries that depend on the pages alone, so the same pages give the
same files. Each task rolls to a new file once the compressed size is reached. Files get temporary names first; a
stored manifest of the successful attempts says which ones are renamed, and readers open only what the final
manifest, in the folder ``manifest`` beside the files, lists. Leftovers of lost tasks are thus never read.
"""

from __future__ import annotations

import gzip
import hashlib
import math
import urllib.parse
import uuid
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

# Pages with less content are always stored in full.
LEAST_REVISIT = 100
FILE_BYTES = 256 << 20
# Content of one range of pages: large in a large archive, smaller where that gives the first tasks something to do.
RANGE_BYTES = 1 << 30
SMALL_RANGE_BYTES, SMALL_RANGES = 16 << 20, 64
# Pages looked at for each boundary.
SAMPLED = 100
DATE = "2000-01-01T00:00:00Z"
FILES = "temporary string, name string, records long, bytes long"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
END = b"\r\n"
# The standard's name for a revisit whose payload equals that of the record it refers to.
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, f'{page}:{digest}')}>"


def _record(page: int | None, url: str | None, payload: bytes, digest: str, refers: int | None, date: str) -> bytes:
    """One compressed record; a revisit keeps the HTTP headers and leaves the payload out."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers is None else b"")
    head = {"WARC-Type": "response" if refers is None else "revisit", "WARC-Record-ID": _record_id(page, digest), "WARC-Date": date,
            "WARC-Target-URI": None if url is None else urllib.parse.quote(url, safe="%/:?#[]@!$&'()*+,;=~"),
            "WARC-Payload-Digest": f"sha256:{digest}", "Page-ID": page, "Content-Type": "application/http; msgtype=response",
            "WARC-Refers-To": None if refers is None else _record_id(refers, digest), "Refers-To-Page-ID": refers,
            "WARC-Profile": None if refers is None else SAME_PAYLOAD,
            "Content-Length": len(block)}
    lines = "".join(f"{name}: {value}\r\n" for name, value in head.items() if value is not None)
    return gzip.compress(b"WARC/1.1\r\n" + lines.encode() + END + block + END + END, 6, mtime=0)


def _first_copies(pages: DataFrame, least: int) -> DataFrame:
    """``(page_id, digest, refers_to)`` of pages whose payload an earlier page has."""
    content = F.coalesce("html", F.lit("")).cast("binary")
    keys = pages.select("page_id", F.sha2(content, 256).alias("digest"), F.octet_length(content).alias("size")).where(F.col("size") >= least)
    firsts = keys.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return keys.join(firsts, "digest").where("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()


def _ranges(pages: DataFrame) -> tuple[int, Column]:
    """The number of ranges the pages are written in, and the range of a page.

    The boundaries are taken from the ids whose hash is smallest. Unlike Spark's own sample for a range partitioning,
    these are the same in every run, however the pages are stored.
    """
    size, n = pages.agg(F.sum(F.octet_length("html").cast("long")), F.count("page_id")).first()
    parts = max(math.ceil((size or 0) / RANGE_BYTES), min(SMALL_RANGES, math.ceil((size or 0) / SMALL_RANGE_BYTES)), 1)
    share = min(1.0, SAMPLED * parts / max(n, 1))
    lowest = F.xxhash64("page_id") <= int(-(1 << 63) + share * ((1 << 64) - 1025))
    ids = sorted(row["page_id"] for row in pages.where(F.col("page_id").isNotNull() & lowest).select("page_id").collect())
    bounds = sorted({ids[len(ids) * part // parts] for part in range(1, parts)}) if ids else []
    if not bounds:
        return 1, F.lit(0)

    def below(values: Column) -> Column:
        return F.size(F.filter(values, lambda bound: bound < F.col("page_id")))
    # First among every width-th boundary, then among those up to the next.
    width, every = math.isqrt(len(bounds)) + 1, F.array(*map(F.lit, bounds))
    block = below(F.array(*map(F.lit, bounds[width - 1::width]))) * width
    return len(bounds) + 1, block + below(F.slice(every, block + 1, F.lit(width)))


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder and its path there; Hadoop's scheme for S3 has another name in Arrow."""
    return fs.FileSystem.from_uri("s3://" + folder[6:] if folder.startswith("s3a://") else folder)


def write_archive(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES, least: int = LEAST_REVISIT, date: str = DATE) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) to WARC files in a new ``folder`` and return their manifest.

    ``folder`` is a path that all executors share. Of pages with equal content of at least ``least`` bytes the
    smallest page_id is a response and the others revisit it; of rows that also share the id, the first in url
    order is the response. A null html is empty, null ids come first, and no pages give no files.
    """
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.lit("").alias("digest"), F.lit(None).cast("long").alias("refers_to"))
    # Each revisit's reference travels as a row of its own just before its page, so the pages are shuffled once.
    notes = _first_copies(rows, least).select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"),
                                              "digest", "refers_to")
    parts, part = _ranges(rows)
    sorted_ = rows.unionByName(notes).repartitionById(parts, part).sortWithinPartitions("page_id", F.desc("digest"), "url", "html")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, (system, root) = TaskContext.get(), _opened(folder)
        system.create_dir(root, recursive=True)
        out, name, records, done = None, "", 0, []
        current, known = object(), {}

        def close() -> None:
            done.append((f"{name}.{task.taskAttemptId()}.tmp", name, records, out.tell()))
            out.close()

        for batch in batches:
            for page, url, source, digest, refers in zip(*(column for column in batch.columns)):
                page, digest = page.as_py(), digest.as_py()
                if page != current:
                    current, known = page, {}
                if digest:
                    known[digest] = refers.as_py()
                    continue
                payload = (source.as_py() or "").encode()
                digest = hashlib.sha256(payload).hexdigest()
                if out is None:
                    name, records = f"pages-{task.partitionId():05d}-{len(done):05d}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}.{task.taskAttemptId()}.tmp", compression=None)
                out.write(_record(page, url.as_py(), payload, digest, known.get(digest), date))
                records += 1
                if page is not None and len(payload) >= least:
                    known.setdefault(digest, page)
                if out.tell() >= file_bytes:
                    close()
                    out = None
        if out is not None:
            close()
        columns = list(zip(*done)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int64(), pa.int64()))],
                                         ["temporary", "name", "records", "bytes"])

    def commit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        for batch in batches:
            for temporary, name in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                # A retried task finds some files renamed already.
                if system.get_file_info(f"{root}/{temporary}").type != fs.FileType.NotFound:
                    system.move(f"{root}/{temporary}", f"{root}/{name}")
            yield batch

    written = cut_lineage(sorted_.mapInArrow(run, FILES), "written")
    written.mapInArrow(commit, FILES).select("name", "records", "bytes").write.parquet(f"{folder}/manifest")
    return pages.sparkSession.read.schema("name string, records long, bytes long").parquet(f"{folder}/manifest")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The decompressed records of an archive, one at a time."""
    unzip, parts, data = zlib.decompressobj(31), [], stream.read(1 << 20)
    while data:
        parts.append(unzip.decompress(data))
        data = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(31), []
        data = data or stream.read(1 << 20)
    if parts:
        raise ValueError("the archive ends inside a record")


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """The records of the files in ``manifest``, as rows of ``RECORDS``; size and digest are those of the full payload.

    A stored payload that does not match its digest raises an error. A revisit has a null ``payload``.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _opened(folder)
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary())
        for name in (name for batch in batches for name in batch.column(0).to_pylist()):
            rows, size = [], 0
            with system.open_input_stream(f"{root}/{name}", compression=None) as stream:
                for record in _members(stream):
                    rows.append(_parsed(record))
                    size += len(record)
                    if size >= 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RECORD_NAMES)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], RECORD_NAMES)

    # The list of files is tiny, so the planner would read all of them in one task unless told their number.
    return manifest.select("name").repartition(max(1, manifest.count()), "name").mapInArrow(run, RECORDS)


RECORD_NAMES = [column.split()[0] for column in RECORDS.split(", ")]


def _parsed(record: bytes) -> tuple:
    head, _, rest = record.partition(END + END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(END + END)
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and hashlib.sha256(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, refers = (int(fields[name]) if name in fields else None for name in ("Page-ID", "Refers-To-Page-ID"))
    size = int(http.rpartition(b"Content-Length: ")[2])
    return page, size, digest, kind, refers, payload if kind == "response" else None
