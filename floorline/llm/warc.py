"""Convert legacy ARC archives to WARC, and read WARC archives."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from floorline.llm.batches import map_stream

RECORDS_PER_FILE = 1000
RECORD_END = "\r\n\r\n"


def arc_records(name: str, content: bytes) -> Iterator[dict]:
    """The records of one ARC file.

    Its first record declares the version and names the fields of all header
    lines: version 1 has five, version 2 adds result code, checksum, location,
    offset and file name. A record's content has the declared length; a file
    that ends before is an error.
    """
    at, fields = 0, None
    while at < len(content):
        if content[at:at + 1] == b"\n":  # between records
            at += 1
            continue
        end = content.index(b"\n", at)
        values = content[at:end].decode("utf-8").split(" ")
        length = int(values[-1])
        block = content[end + 1:end + 1 + length]
        if len(block) < length:
            raise ValueError(f"{name}: record at {at} is cut short")
        if fields is None:
            fields = block.split(b"\n")[1].decode().lower().split(" ")
        else:
            header = dict(zip(fields, values, strict=True))
            head, gap, payload = block.partition(b"\r\n\r\n")
            if not (header["url"].startswith("http") and gap):
                head, payload = b"", block
            date = header["archive-date"].ljust(14, "0")
            yield {
                "record_id": f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{name}#{at}')}", "uri": header["url"],
                "ip": header["ip-address"], "content_type": header["content-type"],
                "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:14]}Z",
                "head": head.decode("latin-1"), "payload": payload, "payload_bytes": len(payload),
                "digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            }
        at = end + 1 + length


def warc_records(content: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields, in lower case, and block of each record of an uncompressed WARC file."""
    at = 0
    while at < len(content):
        end = content.index(b"\r\n\r\n", at)
        lines = content[at:end].decode("utf-8").split("\r\n")
        if not lines[0].startswith("WARC/"):
            raise ValueError(f"no record at {at}")
        fields = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}
        at = end + 4 + int(fields["content-length"])
        yield fields, content[end + 4:at]
        at += 4


def parse_arc(archives: DataFrame) -> DataFrame:
    """Records of rows of ``name, content``, each row one ARC file; names are unique."""
    def convert(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for name, content in zip(batch["name"], batch["content"]):
                found = list(arc_records(name, content))
                if found:
                    yield {key: [record[key] for record in found] for key in found[0]}

    return map_stream(archives.select("name", "content"), convert,
                      "record_id string, uri string, ip string, content_type string, date string, head string, "
                      "payload binary, payload_bytes long, digest string")


def convert_archives(archives: DataFrame, folder: str, order: Column | None = None) -> None:
    """Write the records of ARC files as WARC files to ``folder``.

    Of records with equal payloads the first by ``order`` (nulls last; else by
    date), then by identifier, is a response. The others become revisits that
    refer to it and keep only their HTTP headers.
    """
    records = parse_arc(archives)
    order = F.col("date") if order is None else order
    first = records.groupBy("digest").agg(
        F.count("*").alias("n"), F.min(F.struct(order.isNull(), order, "record_id")).getField("record_id").alias("first")
    ).where("n > 1").select("digest", "first")
    revisit = F.col("record_id") != F.coalesce("first", "record_id")
    # Headers are kept byte for byte; latin-1 gives each byte one character.
    head = F.encode("head", "ISO-8859-1")
    block = F.when(F.col("head") == "", F.col("payload")).otherwise(
        F.concat(head, F.lit(b"\r\n\r\n"), F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))))
    block = F.when(revisit & (F.col("head") == ""), F.lit(b"")).otherwise(block)
    kind = F.when(revisit, "revisit").when(F.col("head") == "", "resource").otherwise("response")
    content_type = F.when(F.col("head") == "", F.col("content_type")).otherwise("application/http; msgtype=response")
    fields = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind),
        F.format_string("WARC-Record-ID: <%s>", "record_id"), F.concat(F.lit("WARC-Target-URI: "), "uri"),
        F.concat(F.lit("WARC-Date: "), "date"), F.concat(F.lit("WARC-IP-Address: "), "ip"),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), "digest"),
        F.concat(F.lit("X-Payload-Length: "), F.col("payload_bytes").cast("string")),
        F.when(revisit, F.format_string("WARC-Refers-To: <%s>", "first")),
        F.when(revisit, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.concat(F.lit("Content-Type: "), content_type),
        F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string")))
    record = F.concat(fields.cast("binary"), F.lit(RECORD_END.encode()), F.col("block")).cast("string")
    (records.join(first, "digest", "left").withColumn("block", block).select(record.alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(folder))


def read_warc(spark, folder: str) -> DataFrame:
    """``record_id, record_type, refers_to_id, payload_bytes, digest, head, payload`` of all records in a folder."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(folder).select("content")

    def convert(batches: Iterator[dict]) -> Iterator[dict]:
        for batch in batches:
            for content in batch["content"]:
                found = list(warc_records(gzip.decompress(content)))
                parts = [block.partition(b"\r\n\r\n") if f["content-type"].startswith("application/http")
                         else (b"", b"", block) for f, block in found]
                yield {
                    "record_id": [f["warc-record-id"].strip("<>") for f, _ in found],
                    "record_type": [f["warc-type"] for f, _ in found],
                    "refers_to_id": [f["warc-refers-to"].strip("<>") if "warc-refers-to" in f else None
                                     for f, _ in found],
                    "payload_bytes": [int(f["x-payload-length"]) for f, _ in found],
                    "digest": [f["warc-payload-digest"].removeprefix("sha1:") for f, _ in found],
                    "head": [head.decode("latin-1") for head, _, _ in parts],
                    "payload": [payload for _, _, payload in parts],
                }

    return map_stream(files, convert, "record_id string, record_type string, refers_to_id string, "
                                      "payload_bytes long, digest string, head string, payload binary")
