"""Web archives: the older ARC format is read and converted to WARC, and WARC files are written and read."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import materialize, new_run_dir

#: Fields of a record's header line in each version of the ARC format.
ARC_FIELDS = {
    1: ("url", "ip", "date", "content_type", "length"),
    2: ("url", "ip", "date", "content_type", "status", "checksum", "location", "offset", "filename", "length"),
}
ARC_COLUMNS = "archive string, offset long, url string, ip string, date string, content_type string, head string, payload binary"
WARC_COLUMNS = "record_id string, record_type string, refers_to string, target_uri string, date string, payload_digest string, payload_bytes long, head string, payload binary"


def _opened(content: bytes) -> io.BufferedIOBase:
    return gzip.open(io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)


def _split_http(content: bytes) -> tuple[str | None, bytes]:
    """The HTTP header with its blank line, and what follows; no header for anything but an HTTP response."""
    end = re.search(rb"\r?\n\r?\n", content) if content.startswith(b"HTTP/") else None
    return (content[: end.end()].decode("latin-1"), content[end.end() :]) if end else (None, content)


def parse_arc(archive: str, content: bytes) -> Iterator[tuple]:
    """Records of one ARC file, plain or gzipped, as ARC_COLUMNS; its own description comes first and is not returned.

    The description names the format's version, which says how many fields a
    header line has.  URLs may hold spaces, so fields are counted from the
    end.  The last one is the length of what follows.
    """
    with _opened(content) as f:
        version = None
        while True:
            offset, line = f.tell(), f.readline()
            if not line:
                return
            if not line.strip():
                continue
            parts = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
            if not parts[-1].isdigit():
                raise ValueError(f"{archive}: no record header at byte {offset}")
            body = f.read(int(parts[-1]))
            if len(body) < int(parts[-1]):
                raise ValueError(f"{archive}: the record at byte {offset} is cut off")
            if version is None:
                version = int(body.split(b" ", 1)[0])
                if version not in ARC_FIELDS:
                    raise ValueError(f"{archive}: unknown ARC version {version}")
                continue
            names = ARC_FIELDS[version]
            values = dict(zip(names, line.decode("utf-8", "replace").rstrip("\r\n").rsplit(" ", len(names) - 1)))
            head, payload = _split_http(body)
            yield archive, offset, values["url"], values["ip"], values["date"], values["content_type"], head, payload


def parse_warc(content: bytes) -> Iterator[tuple]:
    """Records of one WARC file, plain or gzipped, as WARC_COLUMNS; payload_bytes is that of the full payload, also for revisits."""
    with _opened(content) as f:
        while line := f.readline():
            if not line.strip():
                continue
            fields = {}
            while (line := f.readline()).strip():
                name, _, value = line.decode().partition(":")
                fields[name.lower()] = value.strip()
            head, payload = _split_http(f.read(int(fields["content-length"])))
            size = int(fields.get("x-payload-length", len(payload)))
            digest = fields.get("warc-payload-digest", "").removeprefix("sha256:")
            yield fields["warc-record-id"], fields["warc-type"], fields.get("warc-refers-to"), fields.get("warc-target-uri"), fields["warc-date"], digest, size, head, payload


def _parsed(files: DataFrame, parse, columns: str, part_bytes: int = 8 << 20) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows, size = [], 0
                for row in parse(path.as_py(), content.as_py()):
                    rows.append(row)
                    size += len(row[-1])
                    if size > part_bytes:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    arrow = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    names, kinds = zip(*[(n, arrow[t]) for n, t in (c.split(" ") for c in columns.split(", "))])
    return files.select("path", "content").mapInArrow(read, columns)


def read_arc(files: DataFrame) -> DataFrame:
    """Records of ARC files; ``files`` has path and content, as Spark's binaryFile source gives them."""
    return _parsed(files, parse_arc, ARC_COLUMNS)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Records of all WARC files in a folder: those that ``write_warc`` made, and others whose names hold .warc."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{txt,warc}*").load(path)
    return _parsed(files, lambda _, content: parse_warc(content), WARC_COLUMNS)


def arc_to_warc(records: DataFrame, order: Column, least_bytes: int = 100) -> DataFrame:
    """Turn ARC records (see ``read_arc``) into WARC records, one each: record (its bytes, less the last line break).

    The record id is made of the archive's name and the record's place in it,
    so that a rerun gives the same.  HTTP responses whose payload another one
    has too, of ``least_bytes`` or more, become revisits of the one that comes
    first by ``order``, and keep only their HTTP header.  What did not come
    by HTTP becomes a resource.
    """
    digest = F.sha2("payload", 256)
    h = F.sha2(F.concat_ws(" ", "archive", "offset"), 256)
    uuid = F.concat_ws("-", *[F.substring(h, a, n) for a, n in ((1, 8), (9, 4))], F.concat(F.lit("8"), F.substring(h, 14, 3)), F.concat(F.lit("8"), F.substring(h, 18, 3)), F.substring(h, 21, 12))
    rows = records.select("*", digest.alias("digest"), F.octet_length("payload").alias("size"), F.concat(F.lit("<urn:uuid:"), uuid, F.lit(">")).alias("id"), order.alias("order"))
    shared = F.col("head").isNotNull() & (F.col("size") >= least_bytes)
    first = rows.filter(shared).groupBy("digest").agg(F.min(F.struct("order", "id"))["id"].alias("first_id"))
    rows = rows.join(first, "digest", "left").withColumn("revisit", shared & (F.col("first_id") != F.col("id")))
    # ARC dates have 14 digits, some old ones 12.
    date = F.regexp_replace(F.rpad("date", 14, "0"), r"(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)", "$1-$2-$3T$4:$5:$6Z")
    body = F.concat(F.encode(F.coalesce("head", F.lit("")), "ISO-8859-1"), F.when(F.col("revisit"), F.lit(b"")).otherwise(F.col("payload")))
    lines = [
        ("WARC-Type", F.when(F.col("revisit"), "revisit").when(F.col("head").isNotNull(), "response").otherwise("resource")),
        ("WARC-Record-ID", F.col("id")),
        ("WARC-Date", date),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-IP-Address", F.when(F.col("ip") != "0.0.0.0", F.col("ip"))),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("WARC-Refers-To", F.when(F.col("revisit"), F.col("first_id"))),
        ("WARC-Profile", F.when(F.col("revisit"), "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        ("X-Payload-Length", F.when(F.col("revisit"), F.col("size").cast("string"))),
        ("Content-Type", F.when(F.col("head").isNotNull(), "application/http; msgtype=response").otherwise(F.col("content_type"))),
        ("Content-Length", F.octet_length(body).cast("string")),
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *[F.concat(F.lit(f"{name}: "), value) for name, value in lines], F.lit("\r\n"))
    return rows.select(F.concat(F.encode(header, "UTF-8"), body, F.lit(b"\r\n")).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write WARC records (see ``arc_to_warc``) as gzipped files, one for each partition."""
    # The text writer puts the bytes out as they are; the second line break after a record is its separator.
    records.select(F.col("record").cast("string")).write.option("lineSep", "\r\n").option("compression", "gzip").text(path)


def convert(spark: SparkSession, archives: DataFrame, path: str, order: Column) -> DataFrame:
    """Convert ARC files to WARC files under ``path`` and return the records read back from them."""
    # Written once, since each record is looked at twice.
    parsed = materialize(read_arc(archives), new_run_dir(spark, "arc-records"), "zstd")
    write_warc(arc_to_warc(parsed, order), path)
    return read_warc(spark, path)
