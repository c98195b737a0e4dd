"""Web archives: pages to WARC files, and WARC files to captures.

Each page is written as a transaction of three records: the request, the response
and metadata. A page whose payload another one has already is a ``revisit``: its
record names the first one in place of repeating the payload. Reading back joins
the records of a transaction by the identifiers in ``WARC-Concurrent-To`` and
returns one nested row per capture.

Spark reads and writes the files as text whose lines end in CRLF, so they can lie
in any store that Spark reaches.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gradeframe.llm.store import stored

#: Payloads below so many bytes are always written out.
LEAST_SHARED = 100

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CRLF = "\r\n"
BATCH_BYTES = 4 << 20

RECORD = ("record_id string, record_type string, target_uri string, captured_at string, concurrent_to array<string>, "
          "refers_to string, declared_digest string, fields map<string,string>, payload binary")


def _lines(**values: Column | str) -> Column:
    """Header lines ``Name: value``; those without a value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{name.replace('_', '-')}: "), value if isinstance(value, Column) else F.lit(
        value), F.lit(CRLF)), F.lit("")) for name, value in values.items()])


def _record(kind: Column | str, record_id: Column, block: Column, **more: Column | str) -> Column:
    head = _lines(WARC_Type=kind, WARC_Record_ID=F.concat(F.lit("<"), record_id, F.lit(">")), **more,
                  Content_Length=F.octet_length(block).cast("string"))
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), head, F.lit(CRLF), block)


def _uuid(*values: Column) -> Column:
    """An identifier made from the values, which is the same in every attempt of a task."""
    made = F.md5(F.concat_ws("\n", *[F.coalesce(v.cast("string"), F.lit("-")) for v in values]))
    return F.regexp_replace(made, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "urn:uuid:$1-$2-8$3-a$4-$5")


def write_archives(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> None:
    """Write every row of ``pages`` to compressed WARC files in the new ``folder``.

    Of equal payloads of 100 bytes or more, the page with the smallest id holds the
    payload; a page without an id does so only where no other has one. Null counts
    as an empty payload. A null url gives no target; white space and control
    characters in one are written as ``%20``. Other columns are not written.
    """
    payload = F.coalesce(F.col(html).cast("string"), F.lit(""))
    target = F.regexp_replace(F.col(url).cast("string"), r"[\x00-\x20\x7F]", "%20")
    rows = pages.select(F.col(page_id).alias("page_id"), target.alias("url"), payload.alias("payload"),
                        F.sha2(payload, 256).alias("digest")).withColumn("id", _uuid(F.col("page_id"), F.col("url"), F.col("digest")))
    first = stored(rows.where(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.min(F.struct(F.col("page_id").isNull().alias("no_id"), "page_id", "id")).alias("first"),
        F.count(F.lit(1)).alias("copies")).where("copies > 1").select("digest", "first"))
    rows = rows.join(first, "digest", "left").withColumn("again", F.coalesce(F.col("first.id") != F.col("id"), F.lit(False)))

    again, uri, answer = F.col("again"), F.col("url"), F.concat(F.lit("<"), F.col("id"), F.lit(">"))
    common = {"WARC_Date": F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'"),
              "WARC_Target_URI": uri}
    host = F.regexp_extract(uri, "^[a-zA-Z]+://([^/?#]*)", 1)
    path = F.regexp_extract(uri, "^[a-zA-Z]+://[^/?#]*([^#]*)", 1)
    request = F.concat(F.lit("GET "), F.when(path.startswith("/"), path).otherwise(F.concat(F.lit("/"), F.coalesce(path, F.lit("")))),
                       F.lit(f" HTTP/1.1{CRLF}"), _lines(Host=host), F.lit(CRLF))
    head = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}"), _lines(
        Content_Type="text/html; charset=utf-8", Content_Length=F.octet_length("payload").cast("string")), F.lit(CRLF))
    notes = _lines(page_id=F.col("page_id").cast("string"), original_page_id=F.when(again, F.col("first.page_id").cast("string")))
    records = F.array(
        _record("request", _uuid(F.lit("request"), F.col("id")), request, **common, WARC_Concurrent_To=answer,
                Content_Type="application/http;msgtype=request"),
        _record(F.when(again, "revisit").otherwise("response"), F.col("id"), F.concat(head, F.when(again, "").otherwise(F.col("payload"))),
                **common, WARC_Payload_Digest=F.concat(F.lit("sha256:"), F.col("digest")),
                WARC_Profile=F.when(again, SAME_PAYLOAD), WARC_Refers_To=F.when(again, F.concat(F.lit("<"), F.col("first.id"), F.lit(">"))),
                Content_Type="application/http;msgtype=response"),
        _record("metadata", _uuid(F.lit("metadata"), F.col("id")), notes, **common, WARC_Concurrent_To=answer,
                Content_Type="application/warc-fields"))
    rows.select(F.explode(records)).write.option("lineSep", CRLF * 2).option("compression", "gzip").text(folder)


def parse_records(lines: Iterator[bytes]) -> Iterator[tuple[dict[bytes, list[bytes]], bytes]]:
    """Header fields (names in lower case) and content of each record of one file.

    Only ``Content-Length`` says where a record ends, so its content may look like
    records itself. Bytes between records are passed over; the last record of a
    file that breaks off has the content that is there.
    """
    for line in lines:
        if not line.startswith(b"WARC/"):
            continue
        fields: dict[bytes, list[bytes]] = {}
        for line in itertools.takewhile(bool, lines):
            name, _, value = line.partition(b":")
            fields.setdefault(name.strip().lower(), []).append(value.strip())
        length, size, parts = int(fields.get(b"content-length", [b"0"])[0]), -2, []
        while size < length and (line := next(lines, None)) is not None:
            parts.append(line)
            size += 2 + len(line)
        yield fields, b"\r\n".join(parts)[:length]


def _row(fields: dict[bytes, list[bytes]], content: bytes) -> tuple:
    def field(name: bytes) -> str | None:
        return fields[name][0].decode(errors="replace").strip("<>") if name in fields else None

    kind, payload = field(b"content-type") or "", content
    named = content if kind.startswith("application/warc-fields") else b""
    if kind.startswith("application/http"):
        named, _, payload = content.partition(b"\r\n\r\n")
    pairs = [line.partition(":") for line in named.decode(errors="replace").split("\r\n")]
    return (field(b"warc-record-id"), field(b"warc-type"), field(b"warc-target-uri"), field(b"warc-date"),
            [v.decode(errors="replace").strip("<>") for v in fields.get(b"warc-concurrent-to", [])], field(b"warc-refers-to"),
            field(b"warc-payload-digest"), list({name.strip().lower(): value.strip() for name, colon, value in pairs if colon}.items()),
            payload)


def read_records(spark: SparkSession, *paths: str) -> DataFrame:
    """All records of WARC files: identifiers without their brackets, the HTTP or
    metadata ``fields`` by names in lower case, and the ``payload`` after them.

    A compressed file is read by one task, record by record. Plain files may be
    split on reading; their lines are first brought back in order.
    """
    lines = spark.read.option("lineSep", CRLF).text(list(paths))
    files = lines.inputFiles()
    lines = lines.select(F.col("value").cast("binary").alias("line"), F.col("_metadata.file_path").alias("file"),
                         F.col("_metadata.file_block_start").alias("block"))
    if not all(f.endswith(".gz") for f in files):
        lines = lines.withColumn("row", F.monotonically_increasing_id()).repartition("file").sortWithinPartitions("file", "block", "row")
    kinds = [pa.string()] * 4 + [pa.list_(pa.string())] + [pa.string()] * 2 + [pa.map_(pa.string(), pa.string()), pa.binary()]
    names = [part.split()[0] for part in RECORD.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = ((file, line) for batch in batches for file, line in zip(batch["file"].to_pylist(), batch["line"].to_pylist()))
        rows, size = [], 0
        for _, own in itertools.groupby(every, lambda pair: pair[0]):
            for fields, content in parse_records(line for _, line in own):
                rows.append(_row(fields, content))
                size += len(content)
                if size > BATCH_BYTES or len(rows) == 10_000:
                    yield table(rows)
                    rows, size = [], 0
        yield table(rows)

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(v, k) for v, k in zip(list(zip(*rows)) or [()] * len(kinds), kinds)], names)

    return lines.select("file", "line").mapInArrow(run, RECORD)


def assemble(records: DataFrame, payloads: bool = True) -> DataFrame:
    """One row per capture (a response, revisit or resource) with its ``request`` and ``metadata``.

    ``payload_bytes`` and ``payload_digest`` (SHA-256) are those of the full payload:
    of a response as it is there, of a revisit as its record states them. Without
    ``payloads`` the column ``payload`` is left out. Either side may name the other
    in ``WARC-Concurrent-To``. Records that occur in several files count once.
    Requests and metadata without a capture make a row without one.
    """
    full = F.col("record_type") != "revisit"
    records = stored(records.withColumns({
        "payload_bytes": F.when(full, F.octet_length("payload")).otherwise(F.col("fields")["content-length"]).cast("bigint"),
        "payload_digest": F.when(full, F.sha2("payload", 256)).otherwise(F.regexp_replace("declared_digest", "^sha256:", "")),
    }).drop("declared_digest", *[] if payloads else ["payload"]))
    captures = records.where(F.col("record_type").isin("response", "revisit", "resource"))
    parts = records.where(F.col("record_type").isin("request", "metadata")).dropDuplicates(["record_id"])
    links = parts.select("record_id", F.explode("concurrent_to").alias("capture")).unionByName(
        captures.select(F.explode("concurrent_to").alias("record_id"), F.col("record_id").alias("capture"))).distinct()
    is_request = F.col("record_type") == "request"
    grouped = parts.join(links, "record_id", "left").groupBy(F.coalesce("capture", "record_id").alias("record_id")).agg(
        F.min_by(F.struct("target_uri", "captured_at", "fields"), F.when(is_request, F.col("record_id"))).alias("request"),
        F.collect_list(F.when(~is_request, F.col("fields"))).alias("metadata"))
    return captures.drop("concurrent_to").dropDuplicates(["record_id"]).join(grouped, "record_id", "full_outer")
