"""Web archives (WARC 1.1): writing captures, reading records, joining transactions.

A capture is a transaction of records: the request, the response (or a revisit, when
an earlier response had the same payload) and metadata. They name each other in
``WARC-Concurrent-To`` headers, in either direction and possibly through one
another; ``assemble_captures`` follows those identifiers and gives one nested row per capture.

Archives are written by Spark's text writer: the blank lines that end a record are
its line separator, and records keep their bytes. Files are gzip streams of a
bounded number of records, read back one file per task.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geotone.functions.joins import bounded_broadcast
from geotone.session import new_run_dir

CRLF = "\r\n"
RECORDS_PER_FILE = 15_000
READ_ROWS = 500
MAIN_TYPES = ("response", "revisit", "resource")
RECORD = ("record_id string, record_type string, target_uri string, concurrent_to array<string>, refers_to string, "
          "payload_bytes long, payload_digest string, fields map<string,string>, payload binary")


def first_payloads(pages: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``row, first``: for every row whose payload an earlier one already has, that one's ``row``.

    ``pages`` has ``row``, ``id`` and ``payload``. Earlier is the lesser id, then the lesser row;
    NULL ids come last. Payloads under ``least_bytes`` never repeat another.
    """
    sums = (pages.where(F.octet_length("payload") >= least_bytes)
            .select("row", "id", F.sha2(F.col("payload").cast("binary"), 256).alias("digest")).checkpoint())
    earliest = F.min(F.struct(F.col("id").isNull().alias("nameless"), "id", "row"))["row"]
    firsts = sums.groupBy("digest").agg(earliest.alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    return sums.join(firsts, "digest").where("row <> first").select("row", "first")


def _record(kind: Column | str, record: Column, block: Column, *headers: tuple[str, Column]) -> Column:
    """One record without the blank lines that end it; headers with a NULL value are left out."""
    kind = F.lit(kind) if isinstance(kind, str) else kind
    lines = [F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), kind), F.concat(F.lit("WARC-Record-ID: "), record)]
    lines += [F.concat(F.lit(f"{name}: "), value) for name, value in headers]
    lines.append(F.concat(F.lit("Content-Length: "), F.octet_length(block)))
    return F.concat(F.concat_ws(CRLF, *lines), F.lit(CRLF * 2), block)


def write_captures(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url",
                   payload_col: str = "html", date: str = "2025-01-01T00:00:00Z", least_bytes: int = 100) -> None:
    """Write a request, a response or revisit, and a metadata record for every row of ``pages``.

    A NULL payload is empty. A NULL URL leaves the target header out, a NULL id the page-id
    field; line ends in a URL are removed. Rows may repeat: each is a capture of its own.
    """
    payload = F.coalesce(F.col(payload_col).cast("string"), F.lit(""))
    url = F.regexp_replace(url_col, r"[\r\n]", "")
    # Records are named by row numbers. Storing the rows keeps those the same each time they are
    # read; page texts take far less room compressed than in a checkpoint.
    numbered = new_run_dir(pages.sparkSession, "numbered-pages")
    (pages.select(F.col(id_col).alias("id"), url.alias("url"), payload.alias("payload"))
     .withColumn("row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(numbered))
    rows = pages.sparkSession.read.parquet(numbered)
    revisits = first_payloads(rows, least_bytes)
    rows = rows.join(bounded_broadcast(revisits), "row", "left")

    def name(kind: str, of: str) -> Column:
        h = F.md5(F.concat_ws("/", F.lit(path), F.lit(kind), F.col(of).cast("string")))
        parts = [F.substring(h, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
        return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))

    again = F.col("first").isNotNull()
    main, when = name("response", "row"), ("WARC-Date", F.lit(date))
    target = ("WARC-Target-URI", F.col("url"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{CRLF}Content-Type: text/html; charset=utf-8{CRLF}Content-Length: "),
                    F.octet_length("payload"), F.lit(CRLF * 2))
    digest = F.concat(F.lit("sha256:"), F.sha2(F.col("payload").cast("binary"), 256))
    response = _record(
        F.when(again, "revisit").otherwise("response"), main, F.when(again, http).otherwise(F.concat(http, F.col("payload"))),
        when, target, ("Content-Type", F.lit("application/http; msgtype=response")), ("WARC-Payload-Digest", digest),
        ("WARC-Refers-To", F.when(again, name("response", "first"))),
        ("WARC-Profile", F.when(again, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")))
    asked = F.concat(F.lit("GET "), F.coalesce("url", F.lit("/")), F.lit(f" HTTP/1.1{CRLF * 2}"))
    request = _record("request", name("request", "row"), asked, when, target, ("WARC-Concurrent-To", main),
                      ("Content-Type", F.lit("application/http; msgtype=request")))
    page = F.coalesce(F.concat(F.lit("page-id: "), F.col("id").cast("string"), F.lit(CRLF)), F.lit(""))
    metadata = _record("metadata", name("metadata", "row"), page,
                       when, target, ("WARC-Concurrent-To", name("request", "row")), ("Content-Type", F.lit("application/warc-fields")))
    (rows.select(F.explode(F.array(request, response, metadata)).alias("value"))
     .write.option("lineSep", CRLF * 2).option("compression", "gzip").option("zlib.compress.level", "BEST_SPEED")
     .option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, list[str]], bytes]]:
    """Headers (lower-case names) and block of each whole record; a record cut short or packed wrongly ends the archive."""
    try:
        while line := stream.readline():
            if not line.startswith(b"WARC/"):
                continue
            headers: dict[str, list[str]] = {}
            while (line := stream.readline()).strip():
                name, _, value = line.decode("utf-8", "replace").partition(":")
                headers.setdefault(name.strip().lower(), []).append(value.strip())
            size = int(headers.get("content-length", ["0"])[0])
            block = stream.read(size)
            if len(block) < size:
                return
            yield headers, block
    except (EOFError, gzip.BadGzipFile, zlib.error):
        return


def describe_record(headers: dict[str, list[str]], block: bytes, payloads: bool) -> tuple:
    """One row of ``RECORD``. A revisit reports the size and digest of the payload it stands for."""
    one = lambda name: headers.get(name, [None])[0]
    kind, payload, fields = one("warc-type"), block, {}
    if (one("content-type") or "").startswith("application/http"):
        head, _, payload = block.partition(b"\r\n\r\n")
        fields = dict(x.split(": ", 1) for x in head.decode("utf-8", "replace").split(CRLF)[1:] if ": " in x)
    elif one("content-type") == "application/warc-fields":
        fields = dict(x.split(": ", 1) for x in block.decode("utf-8", "replace").split(CRLF) if ": " in x)
    size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    if kind == "revisit":
        size = int(fields.get("Content-Length", 0))
        digest = (one("warc-payload-digest") or "").rpartition(":")[2] or None
    return (one("warc-record-id"), kind, one("warc-target-uri"), headers.get("warc-concurrent-to", []),
            one("warc-refers-to"), size, digest, fields, payload if payloads else None)


def read_records(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record of the archives below ``path``, plain or gzip. Without ``payloads`` that column is NULL."""
    names = [c.split()[0] for c in RECORD.split(", ")]

    def parse(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for content in frame["content"]:
                raw = io.BytesIO(content)
                stream = io.BufferedReader(gzip.GzipFile(fileobj=raw)) if content[:2] == b"\x1f\x8b" else raw
                rows = []
                for headers, block in parse_records(stream):
                    rows.append(describe_record(headers, block, payloads))
                    if len(rows) == READ_ROWS:
                        yield pd.DataFrame(rows, columns=names)
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select("content").mapInPandas(parse, RECORD)


def nearest_captures(records: DataFrame) -> DataFrame:
    """``record_id, capture``: the response, revisit or resource record that each other record
    reaches in the fewest steps along concurrent-to identifiers (the least identifier of several).

    Each step looks only at links of records that no step has reached yet, so usual archives,
    whose metadata lie two steps away, take two, and a longer chain costs only its own links.
    """
    is_main = F.col("record_type").isin(*MAIN_TYPES)
    mains = records.where(is_main).select("record_id")
    named = records.select("record_id", F.explode("concurrent_to").alias("other"))
    either = named.unionByName(named.select(F.col("other").alias("record_id"), F.col("record_id").alias("other")))
    links = either.join(mains, "record_id", "left_anti").checkpoint()
    reached = mains.select("record_id", F.col("record_id").alias("capture"))
    found = reached.where(F.lit(False))
    while not links.isEmpty():
        last = reached.withColumnRenamed("record_id", "other")
        reached = links.join(last, "other").groupBy("record_id").agg(F.min("capture").alias("capture")).checkpoint()
        if reached.isEmpty():
            break
        found = found.unionByName(reached)
        links = links.join(reached, "record_id", "left_anti").checkpoint()
    return found


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id, response, request, metadata`` (an array).

    ``response`` holds the response, revisit or resource record. Other records reach it
    by concurrent-to identifiers of either side, through any number of other
    records. Records that reach none share a row, with a NULL response, with
    the record they name. Without records there are no captures.
    """
    found = nearest_captures(records)
    own = F.when(F.col("record_type").isin(*MAIN_TYPES), F.col("record_id"))
    capture = F.coalesce(own, "capture", F.get("concurrent_to", F.lit(0)), "record_id")
    row = F.struct(*[c for c in records.columns if c != "concurrent_to"])
    return (records.join(found, "record_id", "left").groupBy(capture.alias("capture_id"))
            .agg(F.first(F.when(F.col("record_type").isin(*MAIN_TYPES), row), True).alias("response"),
                 F.first(F.when(F.col("record_type") == "request", row), True).alias("request"),
                 F.collect_list(F.when(F.col("record_type") == "metadata", row)).alias("metadata")))
