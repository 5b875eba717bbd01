"""Web archives (WARC) in Zstandard: written from pages, each distinct payload once, and read back.

An archive is a run of Zstandard frames. A leading skippable frame holds the dictionary that all
others are compressed with, and each further frame holds one record, so a record can be read alone.
The dictionary is trained for each archive on its first pages. Pages with the same payload as
another one become ``revisit`` records, which name the record that has the payload.

Spark's text writer puts the frames into files, on any file system it knows. What it writes after
each row is set to an empty skippable frame, which Zstandard readers pass over.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from itertools import chain

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelake.functions.evaluation import evaluate_once
from hirelake.llm.tables import map_texts
from hirelake.session import new_run_folder

#: First bytes of a frame that holds data, of one that holds the dictionary, and of all skippable ones.
DATA_FRAME = bytes.fromhex("28b52ffd")
DICTIONARY_FRAME = bytes.fromhex("5d2a4d18")
SKIPPABLE_FRAMES = range(0x184D2A50, 0x184D2A60)
#: An empty skippable frame.
BETWEEN_RECORDS = "P*M\x18\0\0\0\0"

DICTIONARY_BYTES, SAMPLE_BYTES = 32 << 10, 2 << 20
#: Payloads below this many bytes are always stored: naming another record would take as much room.
MIN_SHARED_BYTES = 100
#: Parts that the copies of one payload are dealt over.
SALTS = 32
#: Bytes handed on at once by a Python worker.
OUTPUT_BYTES = 8 << 20

RECORD_ID = "<urn:page:{}>"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()), ("refers_to", pa.string()),
                    ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary()),
                    ("problem", pa.string())])


def _header(first: str, fields: dict[str, object]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def make_record(page_id: int | None, url: str | None, payload: bytes, digest: str, first_id: int | None, date: str) -> bytes:
    """A response record, or one that revisits the record of page ``first_id``."""
    http = _header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block = http if first_id is not None else http + payload
    return _header("WARC/1.1", {
        "WARC-Type": "response" if first_id is None else "revisit", "WARC-Record-ID": RECORD_ID.format(page_id),
        "WARC-Date": date,
        # A line break in an address would end its field.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Refers-To": None if first_id is None else RECORD_ID.format(first_id),
        "WARC-Profile": None if first_id is None else REVISIT_PROFILE, "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)}) + block + b"\r\n\r\n"


def _compressor(sample: list[bytes]) -> tuple[zstandard.ZstdCompressor, list[bytes]]:
    """A compressor and the frame with its dictionary; none if the sample is too small for one."""
    try:
        dictionary = zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True), []
    dictionary.precompute_compress(level=3)
    stored = zstandard.ZstdCompressor().compress(dictionary.as_bytes())
    return (zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True),
            [DICTIONARY_FRAME + struct.pack("<I", len(stored)) + stored])


def compress_records(records: Iterator[bytes]) -> Iterator[bytes]:
    """The frames of one archive."""
    sample, size = [], 0
    for record in records:
        sample.append(record)
        size += len(record)
        if size >= SAMPLE_BYTES:
            break
    if sample:
        compressor, first = _compressor(sample)
        yield from first
        yield from map(compressor.compress, chain(sample, records))


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (zip(*(column.to_pylist() for column in batch.slice(i, 100).columns)) for batch in batches
            for i in range(0, batch.num_rows, 100))
    frames, size = [], 0
    for frame in compress_records(make_record(*row) for part in rows for row in part):
        frames.append(frame)
        size += len(frame)
        if size >= OUTPUT_BYTES:
            yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})
            frames, size = [], 0
    yield pa.RecordBatch.from_pydict({"frame": pa.array(frames, pa.binary())})


def with_first_copies(pages: DataFrame) -> DataFrame:
    """``page_id, url, payload, digest`` and ``first_id``, the page whose record has the payload.

    ``first_id`` is null for pages that keep their own payload. The copies of one payload are counted
    before they meet, and then dealt over several tasks.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    marked = evaluate_once(pages, "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"),
                           F.pmod(F.xxhash64("page_id", "url"), F.lit(SALTS)).alias("salt"))
    groups = (marked.where(F.octet_length("payload") >= MIN_SHARED_BYTES).groupBy("digest")
              .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
              .select("digest", "first", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))).alias("salt")))
    return marked.join(groups, ["digest", "salt"], "left").select(
        "page_id", "url", "payload", "digest", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first_id"))


def write_archives(pages: DataFrame, folder: str) -> None:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) to new files in ``folder``.

    Of pages with the same payload the one with the smallest id has it. A null ``html`` is an empty
    payload. A null ``url`` leaves the address out; control characters and spaces in one are escaped.
    Rows without an id revisit others but are never revisited. Rows that repeat the smallest id all
    keep their payload. Further columns are left out.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    frames = map_texts(with_first_copies(pages).withColumn("date", F.lit(date)), _write, "frame binary")
    frames.select(F.col("frame").cast("string")).write.options(
        lineSep=BETWEEN_RECORDS, maxRecordsPerFile=0, compression="none").text(folder)


def frame_end(data: memoryview, start: int) -> int:
    """Where the data frame that begins at ``start`` ends; a cut-off frame raises ``ValueError``."""
    try:
        at = start + zstandard.frame_header_size(data[start:start + 18])
        last = False
        while not last:
            head = int.from_bytes(data[at:at + 3], "little") if at + 3 <= len(data) else -1
            last, kind, size = head & 1, head >> 1 & 3, head >> 3
            at += 3 + (1 if kind == 1 else size)  # A block of one repeated byte stores it once.
            if head < 0 or at > len(data):
                raise ValueError("frame is cut off")
        at += 4 * zstandard.get_frame_parameters(data[start:start + 18]).has_checksum
    except zstandard.ZstdError as error:
        raise ValueError("frame header is damaged") from error
    if at > len(data):
        raise ValueError("frame is cut off")
    return at


def archive_frames(data: memoryview) -> Iterator[bytes]:
    """The content of each data frame of an archive; damage raises ``ValueError``."""
    reader, at = zstandard.ZstdDecompressor(), 0
    while at < len(data):
        magic = bytes(data[at:at + 4])
        if int.from_bytes(magic, "little") in SKIPPABLE_FRAMES:
            end = at + 8 + int.from_bytes(data[at + 4:at + 8], "little")
            if at + 8 > len(data) or end > len(data):
                raise ValueError("frame is cut off")
            if at == 0 and magic == DICTIONARY_FRAME:
                found = bytes(data[8:end])
                if found[:4] == DATA_FRAME:
                    found = reader.decompressobj().decompress(found)
                reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(found))
        elif magic == DATA_FRAME:
            end = frame_end(data, at)
            try:
                yield reader.decompressobj().decompress(data[at:end])
            except zstandard.ZstdError as error:
                raise ValueError("frame is damaged") from error
        else:
            raise ValueError("not a Zstandard frame")
        at = end


def _fields(head: bytes) -> tuple[str, dict[str, str]]:
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(record: bytes) -> dict:
    """A record's fields as in ``RECORD``; ``problem`` says what is wrong with it, if anything."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, fields = _fields(head)
    block, digest, problem = rest[:-4], fields.get("warc-payload-digest", ""), None
    missing = [name for name in ("warc-type", "warc-record-id", "warc-date", "content-length") if name not in fields]
    if not re.fullmatch(r"WARC/1\.[01]", version):
        problem = "not a WARC record"
    elif missing:
        problem = f"no field {missing[0]}"
    elif fields["content-length"] != str(len(block)) or rest[-4:] != b"\r\n\r\n":
        problem = "wrong length"
    payload, size = block, len(block)
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = _fields(http)[1].get("content-length", "")
        revisited = fields.get("warc-type") == "revisit"
        size = int(stated) if stated.isdecimal() and revisited else len(payload)
        if not problem and stated and not revisited and stated != str(len(payload)):
            problem = "wrong payload length"
    if fields.get("warc-type") == "revisit":
        payload = None
    elif not problem and digest.startswith("sha256:") and digest[7:] != sha256(payload).hexdigest():
        problem = "wrong payload digest"
    return {"record_id": fields.get("warc-record-id"), "record_type": fields.get("warc-type"), "uri": fields.get("warc-target-uri"),
            "refers_to": fields.get("warc-refers-to"), "payload_bytes": size, "payload_digest": digest.removeprefix("sha256:") or None,
            "payload": payload, "problem": problem}


def archive_records(data: memoryview) -> Iterator[dict]:
    """Every record of an archive; where it can't be read on, one last row says why."""
    try:
        yield from map(parse_record, archive_frames(data))
    except ValueError as error:
        yield {"problem": str(error)}


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for content in (value for batch in batches for value in batch.column("content")):
        rows, size = [], 0
        for row in archive_records(memoryview(content.as_buffer())):
            rows.append(row)
            size += len(row.get("payload") or b"")
            if size >= OUTPUT_BYTES:
                yield pa.RecordBatch.from_pylist(rows, RECORD)
                rows, size = [], 0
        yield pa.RecordBatch.from_pylist(rows, RECORD)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """One row for every record of the archives in ``folder``, checked against its own fields.

    Columns: ``record_id, record_type, uri, refers_to, payload_bytes, payload_digest, payload`` (null
    for a revisit, whose length and digest are those of the payload it stands for) and ``problem``,
    which is null for a sound record. A damaged archive gives the records before the damage and
    one row that has only ``problem``. One task reads an archive and holds it in memory.
    """
    archives = spark.read.format("binaryFile").load(folder).select("content")
    schema = ", ".join(f"{f.name} {({pa.int64(): 'long', pa.binary(): 'binary'}).get(f.type, 'string')}" for f in RECORD)
    return archives.mapInArrow(_read, schema)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to archives and read back: what kind of record each has and whose payload."""
    folder = f"{new_run_folder(spark, 'archives')}/pages"
    write_archives(spark.read.parquet(f"{root.rstrip('/')}/pages.parquet"), folder)
    page = lambda name: F.regexp_extract(name, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return read_archives(spark, folder).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"),
        "problem")
