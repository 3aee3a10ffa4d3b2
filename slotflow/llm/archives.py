"""Converting ARC web archives to WARC, and reading WARC archives.

An ARC file opens with a version block that names the fields of its record headers;
each record is a header line, then as many bytes as the line declares.  The converter
gives every record what WARC asks for and ARC lacks: an identifier made from its
address and time, an ISO date, payload digests, and a type.  A capture whose payload an
earlier capture already holds becomes a revisit that refers to it.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.llm.batches import slices
from slotflow.session import run_folder

# Fields of a record header line, by version of the ARC format.
ARC_FIELDS = {
    b"1": ("url", "ip", "date", "type", "length"),
    b"2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "file", "length"),
}
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CAPTURES = ("uri string, ip string, captured string, mime string, head binary, payload binary, "
            "payload_digest string, payload_bytes bigint")
RECORDS = ("uri string, captured string, record_id string, record_type string, payload_digest string, "
           "payload_bytes bigint, refers_to_uri string, payload binary")


def _opened(content: bytes) -> bytes:
    return gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content


def read_arc(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and document of every record of an ARC file, gzipped or plain.

    A record whose header line is damaged is skipped: reading goes on at the next line
    that has the right fields.  A document cut off by the end of the file is left out.
    """
    data, at, fields = _opened(content), 0, ARC_FIELDS[b"1"]
    while at < len(data):
        end = data.find(b"\n", at)
        end = len(data) if end < 0 else end
        parts = data[at:end].rstrip(b"\r").split(b" ")
        if parts[0].startswith(b"filedesc:") and parts[-1].isdigit():
            version = data[end + 1:end + 2]
            fields = ARC_FIELDS.get(version, fields)
            at = end + 1 + int(parts[-1])
        elif len(parts) == len(fields) and parts[-1].isdigit() and re.fullmatch(rb"\d{12,14}", parts[2]):
            start, at = end + 1, end + 1 + int(parts[-1])
            if at <= len(data):
                yield dict(zip(fields, (p.decode("utf-8", "replace") for p in parts))), data[start:at]
        else:
            at = end + 1


def _split_http(document: bytes, mime: str) -> tuple[bytes, bytes]:
    """HTTP head and body; a document without a head gets one."""
    if document.startswith(b"HTTP/"):
        head, gap, body = document.partition(b"\r\n\r\n")
        return head + gap, body
    return f"HTTP/1.1 200 OK\r\nContent-Type: {mime}\r\nContent-Length: {len(document)}\r\n\r\n".encode(), document


def captures(archives: DataFrame) -> DataFrame:
    """One row for each record of the ARC files in the binary column ``content``."""
    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, document in read_arc(content.as_py() or b""):
                    head, body = _split_http(document, fields["type"])
                    rows.append((fields["url"], fields["ip"], fields["date"].ljust(14, "0"), fields["type"], head, body,
                                 hashlib.sha256(body).hexdigest(), len(body)))
                if rows:
                    kinds = [pa.string()] * 4 + [pa.binary()] * 2 + [pa.string(), pa.int64()]
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                                                     names=[c.split()[0] for c in CAPTURES.split(", ")])

    return archives.select("content").mapInArrow(run, CAPTURES)


def record_id(uri: str, captured: str) -> str:
    """The same capture has the same identifier in every conversion."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{captured} {uri}')}>"


def _iso(captured: str) -> str:
    y = captured
    return f"{y[:4]}-{y[4:6]}-{y[6:8]}T{y[8:10]}:{y[10:12]}:{y[12:14]}Z"


def _record(row: dict) -> bytes:
    again = row["first"] is not None and (row["first"]["captured"], row["first"]["uri"]) != (row["captured"], row["uri"])
    block = row["head"] if again else row["head"] + row["payload"]
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if again else 'response'}",
             f"WARC-Record-ID: {record_id(row['uri'], row['captured'])}", f"WARC-Date: {_iso(row['captured'])}",
             f"WARC-Target-URI: {row['uri']}", f"WARC-IP-Address: {row['ip']}",
             f"WARC-Payload-Digest: sha256:{row['payload_digest']}", f"X-Payload-Length: {row['payload_bytes']}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if again:
        first = row["first"]
        lines += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: {record_id(first['uri'], first['captured'])}",
                  f"WARC-Refers-To-Target-URI: {first['uri']}", f"WARC-Refers-To-Date: {_iso(first['captured'])}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(found: DataFrame, folder: str, least: int = 100, file_bytes: int = 8 << 20) -> DataFrame:
    """Write captures as gzipped WARC files into ``folder``; returns the files' names.

    Of captures with equal payloads of at least ``least`` bytes the earliest (then the
    smallest address) is a response, the others are revisits.  Each file is written once
    under a name of its own, and only the files of finished tasks are listed in the table
    beside them, so a task that ran twice does no harm.
    """
    first = (found.where(F.col("payload_bytes") >= least).groupBy(F.col("payload_digest").alias("same"))
             .agg(F.min(F.struct("captured", "uri")).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"))
    rows = found.join(first, F.col("payload_digest") == F.col("same"), "left").drop("same")

    def run(batches):
        store, root = pa.fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        for batch in slices(batches, "payload", file_bytes):
            name = f"{uuid.uuid4().hex}.warc.gz"
            with store.open_output_stream(f"{root}/{name}", compression=None) as out:
                for row in batch.to_pylist():
                    out.write(gzip.compress(_record(row), 1))
            yield pa.RecordBatch.from_pydict({"name": [name], "records": [batch.num_rows]})

    rows.mapInArrow(run, "name string, records bigint").write.parquet(f"{folder}-files")
    return found.sparkSession.read.parquet(f"{folder}-files")


def read_warc(spark: SparkSession, folder: str, files: DataFrame, payloads: bool = True) -> DataFrame:
    """The response and revisit records of the listed WARC files, without payloads if they aren't wanted."""
    names = [c.split()[0] for c in RECORDS.split(", ")]

    def parse(content: bytes) -> Iterator[tuple]:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=io.BytesIO(content)))
        while line := stream.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := stream.readline().rstrip(b"\r\n")):
                name, _, value = line.decode("utf-8", "replace").partition(":")
                fields[name.lower()] = value.strip()
            _, _, body = stream.read(int(fields["content-length"])).partition(b"\r\n\r\n")
            kind, digest, size = fields["warc-type"], fields["warc-payload-digest"].partition(":")[2], int(fields["x-payload-length"])
            if kind == "response" and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
                raise ValueError(f"the payload of {fields['warc-record-id']} does not match its digest")
            yield (fields["warc-target-uri"], re.sub(r"\D", "", fields["warc-date"]), fields["warc-record-id"], kind, digest,
                   size, fields.get("warc-refers-to-target-uri"), body if payloads and kind == "response" else None)

    def run(batches):
        for batch in batches:
            for content in batch.column(0):
                rows = list(parse(content.as_py()))
                kinds = [pa.string()] * 5 + [pa.int64(), pa.string(), pa.binary()]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(folder)
            .join(files.select("name"), F.element_at(F.split("path", "/"), -1) == F.col("name"), "left_semi")
            .select("content").mapInArrow(run, RECORDS))


def convert(archives: DataFrame, folder: str | None = None, payloads: bool = False) -> DataFrame:
    """Convert ARC files (binary column ``content``) to WARC files and read those back.

    ``folder`` is a path or address that the executors share, by default a new one in the
    checkpoint folder.  Returns a row for each record (see :func:`read_warc`).
    """
    spark = archives.sparkSession
    folder = folder or run_folder(spark, "warc")
    files = write_warc(captures(archives), folder)
    if files.isEmpty():
        return spark.createDataFrame([], RECORDS)
    return read_warc(spark, folder, files, payloads)
