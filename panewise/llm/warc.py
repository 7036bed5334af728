"""WARC archives: written by Spark, read back through a Python data source.

The reader plans one partition for each archive file, takes equality filters
on record type and other headers to the files, parses a record's header
first and passes over the payload of records or columns nobody asked for.
"""

from __future__ import annotations

import gzip
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, InputPartition
from pyspark.sql.types import StructType

VERSION = b"WARC/1.1"
#: Column and header field of each record.
HEADERS = {
    "record_type": "WARC-Type", "record_id": "WARC-Record-ID", "target_uri": "WARC-Target-URI",
    "date": "WARC-Date", "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To",
    "payload_length": "X-Payload-Length",
}
SCHEMA = ", ".join([f"{c} string" for c in HEADERS] + ["payload binary"])
ROWS_AT_ONCE, BYTES_AT_ONCE = 1000, 8 << 20


class ArchivePart(InputPartition):
    def __init__(self, path: str):
        super().__init__(path)
        self.path = path


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType, columns: list[str]):
        self.path, self.names, self.wanted = path, schema.names, set(columns)
        self.equal: dict[str, str] = {}

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            if isinstance(f, EqualTo) and len(f.attribute) == 1 and f.attribute[0] in HEADERS and f.attribute[0] not in self.equal:
                self.equal[f.attribute[0]] = f.value
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        files, root = pafs.FileSystem.from_uri(self.path)
        found = files.get_file_info(pafs.FileSelector(root, recursive=True)) if files.get_file_info(root).type == pafs.FileType.Directory \
            else [files.get_file_info(root)]
        names = sorted(x.path for x in found if x.is_file and not x.base_name.startswith(("_", ".")))
        head = self.path[:len(self.path) - len(root)] if self.path.endswith(root) else ""
        return [ArchivePart(head + n) for n in names] or [ArchivePart("")]

    def read(self, partition: ArchivePart) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        files, path = pafs.FileSystem.from_uri(partition.path)
        kinds = pa.schema([(c, pa.binary() if c == "payload" else pa.string()) for c in self.names])
        with files.open_input_stream(path, compression=None, buffer_size=1 << 20) as raw:
            rows, held = [], 0
            for row in self.records(gzip.GzipFile(fileobj=raw) if path.endswith(".gz") else raw):
                rows.append(row)
                held += len(row["payload"] or b"")
                if len(rows) >= ROWS_AT_ONCE or held >= BYTES_AT_ONCE:
                    yield pa.RecordBatch.from_pylist(rows, schema=kinds)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema=kinds)

    def records(self, stream) -> Iterator[dict]:
        """Rows of the records that pass the filters.  A block's length comes
        from its header, so a payload may hold anything, even records."""
        left = b""
        while True:
            while b"\r\n\r\n" not in left.lstrip(b"\r\n"):
                more = stream.read(1 << 16)
                if not more:
                    if left.strip():
                        raise ValueError(f"an archive ends inside a record header: {left[:80]!r}")
                    return
                left += more
            left = left.lstrip(b"\r\n")
            head, _, left = left.partition(b"\r\n\r\n")
            lines = head.split(b"\r\n")
            if not lines[0].startswith(b"WARC/"):
                raise ValueError(f"not a WARC record: {lines[0][:80]!r}")
            fields = {k.strip().lower().decode(): v.strip().decode("utf-8", "replace") for k, _, v in (x.partition(b":") for x in lines[1:])}
            row = {c: fields.get(h.lower()) for c, h in HEADERS.items()}
            length = int(fields["content-length"])
            keep = all(row[c] == v for c, v in self.equal.items())
            payload = [left[:length]] if keep and "payload" in self.wanted else None
            missing, left = length - len(left), left[length:]
            while missing > 0:
                more = stream.read(min(missing, 1 << 20))
                if not more:
                    raise ValueError(f"an archive ends inside record {row['record_id']}")
                missing -= len(more)
                if payload is not None:
                    payload.append(more)
            if keep:
                yield row | {"payload": None if payload is None else b"".join(payload)}


class WarcSource(DataSource):
    """``spark.read.format("warc").load(folder)``: a row for each record, with
    the columns of ``HEADERS`` and the payload.  The option ``columns`` may
    name those that will be used; a payload not among them is null."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> DataSourceReader:
        names = self.options.get("columns")
        return ArchiveReader(self.options["path"], schema, names.split(",") if names else schema.names)


def read_archives(spark: SparkSession, path: str, columns: list[str] | None = None) -> DataFrame:
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcSource)
    reader = spark.read.format("warc")
    return (reader.option("columns", ",".join(columns)) if columns else reader).load(path)


def _field(name: str, value: Column) -> Column:
    """A header line, or nothing for a null; control characters are encoded."""
    clean = F.regexp_replace(value, r"[\x00-\x20\x7F]", "%20")
    return F.coalesce(F.concat(F.lit(f"{name}: "), clean, F.lit("\r\n")), F.lit(""))


def plan_records(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """(page_id, url, html, digest, first_id): of pages with equal payloads of
    ``least_bytes`` or more, first_id is the largest id, to which the others
    refer; for smaller ones it is the page's own."""
    body = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                        body.alias("html"), F.sha1(body).alias("digest"))
    large = rows.filter(F.length("html") >= least_bytes)
    named = (large.groupBy(F.col("digest").alias("same")).agg(F.max("page_id").alias("last_id"), F.count("*").alias("n"))
             .filter("n > 1").select("same", "last_id"))
    return (rows.join(named, rows["digest"] == named["same"], "left")
            .select("page_id", "url", "html", "digest", F.coalesce("last_id", "page_id").alias("first_id")))


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z", least_bytes: int = 1000,
                   records_per_file: int = 50_000) -> None:
    """Write a WARC record for each page (page_id, url, html) to new gzip
    files in ``path``, at most ``records_per_file`` in each.

    A page whose payload equals that of a page with a larger id becomes a
    revisit record without payload, if the payload has ``least_bytes`` or
    more.  Null html is an empty payload.  Rows that repeat the largest id are
    all responses, and so are rows without an id.  Other columns are ignored.
    """
    planned = plan_records(pages, least_bytes)
    again = F.coalesce(F.col("page_id") < F.col("first_id"), F.lit(False))
    urn = lambda c: F.concat(F.lit("<urn:page:"), F.col(c).cast("string"), F.lit(">"))
    block = F.when(again, F.lit(b"")).otherwise(F.col("html"))
    head = F.concat(
        F.lit(VERSION.decode() + "\r\n"), _field("WARC-Type", F.when(again, "revisit").otherwise("response")),
        _field("WARC-Record-ID", urn("page_id")), _field("WARC-Target-URI", F.col("url")), _field("WARC-Date", F.lit(date)),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        _field("WARC-Refers-To", F.when(again, urn("first_id"))),
        _field("X-Payload-Length", F.length("html").cast("string")),
        _field("Content-Length", F.length(block).cast("string")), F.lit("\r\n"))
    record = F.concat(head.cast("binary"), block).cast("string")
    (planned.select(record.alias("value")).write.option("lineSep", "\r\n\r\n").option("compression", "gzip")
     .option("maxRecordsPerFile", records_per_file).text(path))


def archive_index(pages: DataFrame, path: str) -> DataFrame:
    """Write the pages to archives in ``path``, read these back and return
    (page_id, payload_bytes, payload_digest, record_type, refers_to) of each
    record; size and digest are those of the full payload."""
    write_archives(pages, path)
    records = read_archives(pages.sparkSession, path)
    page = lambda c: F.regexp_extract(c, r"<urn:page:(-?\d+)>", 1).try_cast("long")
    full = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(full, F.length("payload")).otherwise(F.col("payload_length").cast("int")).cast("long").alias("payload_bytes"),
        F.when(full, F.sha1("payload")).otherwise(F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"))
