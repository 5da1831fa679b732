"""Converting legacy ARC archives to WARC, and reading WARC archives back.

An ARC archive begins with a version block that names the fields of its header lines; every
record is such a line and as many bytes as it declares. The converter gives each record the
identifier, timestamp, type and digests that WARC asks for. A payload that occurs several times
is written once, as a response; its other records are revisits that refer to it.

WARC files are written by Spark's text writer with the record separator between records, each
file one gzip stream, and read whole, one record at a time.
"""

from __future__ import annotations

import gzip
import hashlib
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.common import ship_package

# Header fields by version, for archives whose version block doesn't name them.
ARC_FIELDS = {
    1: ["URL", "IP-address", "Archive-date", "Content-type", "Archive-length"],
    2: ["URL", "IP-address", "Archive-date", "Content-type", "Result-code", "Checksum", "Location", "Offset", "Filename",
        "Archive-length"],
}
ARC_RECORD = "key long, position long, uri string, ip string, date string, mime string, http binary, payload binary"
SEPARATOR = "\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"


def parse_arc(content: bytes) -> Iterator[tuple]:
    """(position, uri, ip, date, mime, http header or None, payload) of each record.

    A url may hold spaces: the other fields are counted from the end of the line. Parsing stops at
    a header line that declares no length.
    """
    at, is_first = 0, True
    fields = ARC_FIELDS[1]
    while at < len(content):
        if content[at] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end if end >= 0 else len(content)].decode("utf-8", "replace").rstrip("\r\n")
        start = at
        at = end + 1 if end >= 0 else len(content)
        is_version_block, is_first = is_first and line.startswith("filedesc://"), False
        if is_version_block:
            size = line.rsplit(" ", 1)[-1]
            if not size.isdigit():
                return
            lines = content[at:at + int(size)].decode("utf-8", "replace").splitlines()
            version = int(lines[0].split(" ")[0]) if lines and lines[0][:1].isdigit() else 1
            fields = lines[1].split() if len(lines) > 1 and lines[1].strip() else ARC_FIELDS.get(version, ARC_FIELDS[1])
            at += int(size)
            continue
        values = dict(zip(fields, line.rsplit(" ", len(fields) - 1)))
        size = values.get(fields[-1], "")
        if not size.isdigit():
            return
        block = content[at:at + int(size)]
        at += int(size)
        http = None
        if block.startswith(b"HTTP/") and (split := block.find(b"\r\n\r\n")) >= 0:
            http, block = block[:split + 4], block[split + 4:]
        yield start, values.get("URL"), values.get("IP-address"), values.get("Archive-date"), values.get("Content-type"), http, block


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of archives given as (key, content): one row per record, with the archive's key."""
    ship_package(archives.sparkSession)
    names = ["key", "position", "uri", "ip", "date", "mime", "http", "payload"]

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(None if pd.isna(key) else int(key), *record) for key, content in zip(batch["key"], batch["content"])
                    if content is not None for record in parse_arc(content)]
            yield pd.DataFrame(rows, columns=names).astype({"key": "Int64"})

    return archives.select("key", "content").mapInPandas(parse, ARC_RECORD)


def _identifier(*parts: Column) -> Column:
    """A urn:uuid that depends on ``parts`` alone, so that a repeated conversion gives the same."""
    return F.regexp_replace(F.md5(F.concat_ws("|", *[p.cast("string") for p in parts])),
                            r"^(.{8})(.{4})(.{4})(.{4})(.{12})$", "<urn:uuid:$1-$2-$3-$4-$5>")


def warc_records(records: DataFrame, least_revisit_bytes: int = 1000) -> DataFrame:
    """WARC records as (record binary), from rows of ``read_arc``.

    Of equal payloads of at least ``least_revisit_bytes``, the record with the highest key (then
    position) is the response and the others revisit it. Repeated rows of that record are all
    responses; so are records without a key if no other has one.
    """
    records = records.withColumn("digest", F.sha1("payload")).withColumn("bytes", F.octet_length("payload"))
    place = F.struct("key", "position")
    originals = (records.filter(F.col("bytes") >= least_revisit_bytes).groupBy("digest")
                 .agg(F.max(place).alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    joined = records.join(originals, "digest", "left")
    revisits = F.coalesce(F.col("original") != place, F.lit(False)) & F.col("original.key").isNotNull()
    http = F.coalesce("http", F.encode(F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: "), F.coalesce("mime", F.lit("application/octet-stream")), F.lit(SEPARATOR)), "UTF-8"))
    stored = F.when(revisits, F.lit(b"")).otherwise(F.col("payload"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    optional = lambda name, value: F.coalesce(line(name, value), F.lit(""))
    header = F.concat(
        F.lit("WARC/1.0\r\n"), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", _identifier(F.col("key"), F.col("position"), F.col("digest"))),
        line("WARC-Date", F.coalesce(F.regexp_replace(
            "date", r"^(\d{4})(\d\d)(\d\d)(\d\d)(\d\d)(\d\d)$", "$1-$2-$3T$4:$5:$6Z"), F.lit("1970-01-01T00:00:00Z"))),
        optional("WARC-Target-URI", F.col("uri")), optional("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        F.when(revisits, F.concat(
            line("WARC-Profile", F.lit(REVISIT_PROFILE)),
            line("WARC-Refers-To", _identifier(F.col("original.key"), F.col("original.position"), F.col("digest"))),
            line("Refers-To-Key", F.col("original.key")))).otherwise(F.lit("")),
        optional("Source-Key", F.col("key")), line("Source-Position", F.col("position")), line("Payload-Length", F.col("bytes")),
        F.lit("Content-Type: application/http; msgtype=response\r\n"),
        line("Content-Length", F.octet_length(http) + F.octet_length(stored)), F.lit("\r\n"))
    return joined.select(F.concat(F.encode(header, "UTF-8"), http, stored).alias("record"))


def write_warc(records: DataFrame, folder: str) -> None:
    """Write WARC records to gzip files in ``folder``, one file per partition."""
    # The cast keeps all bytes as they are, and the writer adds the separator after each record.
    records.select(F.col("record").cast("string")).write.option("lineSep", SEPARATOR).option("compression", "gzip").text(folder)


def parse_warc(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            fields[name.strip().lower()] = value.strip()
        yield fields, stream.read(int(fields["content-length"]))


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """The records of all archives in ``folder``: key, record_id, record_type, uri, date, refers_to (a
    key), payload_bytes, payload_digest (of the full payload, also for revisits) and payload."""
    ship_package(spark)
    schema = ("key long, record_id string, record_type string, uri string, date string, refers_to long, "
              "payload_bytes long, payload_digest string, payload binary")
    names = [part.strip().split(" ")[0] for part in schema.split(",")]

    def rows(content: bytes) -> Iterator[tuple]:
        for fields, block in parse_warc(gzip.GzipFile(fileobj=io.BytesIO(content))):
            payload = block[block.find(b"\r\n\r\n") + 4:]
            revisit = fields["warc-type"] == "revisit"
            number = lambda name: int(fields[name]) if name in fields else None
            yield (number("source-key"), fields["warc-record-id"], fields["warc-type"], fields.get("warc-target-uri"),
                   fields["warc-date"], number("refers-to-key"), number("payload-length") if revisit else len(payload),
                   fields["warc-payload-digest"].removeprefix("sha1:") if revisit else hashlib.sha1(payload).hexdigest(),
                   None if revisit else payload)

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                part, size = [], 0
                for row in rows(content):
                    part.append(row)
                    size += row[6]
                    if size > 1 << 24:
                        yield frame(part)
                        part, size = [], 0
                yield frame(part)

    def frame(part: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(part, columns=names).astype({"key": "Int64", "refers_to": "Int64"})

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder)
    return files.select("content").mapInPandas(parse, schema)


def convert_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Convert ARC archives, given as (key, content), to WARC files in ``folder`` and read them back."""
    write_warc(warc_records(read_arc(archives)), folder)
    return read_warc(archives.sparkSession, folder)
