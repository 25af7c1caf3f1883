"""WARC archives: a writer and a PySpark data source that reads them.

The reader plans one partition for each archive file and reads the header of each record first.
Filters on header columns are pushed into it, and a record that they reject, or whose payload nobody
asked for, is skipped without being read or decoded.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull

from panelforge.session import new_work_folder
from panelforge.sources.tables import read_table

#: Header of each column of the source; payload and the record's full header come after them.
HEADER_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "date": "warc-date",
    "payload_digest": "warc-payload-digest",
    "payload_bytes": "x-payload-bytes",
    "refers_to": "warc-refers-to",
}
RECORDS_PER_FILE = 10_000
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_LINE = "\r\n"


@dataclass
class ArchiveFile(InputPartition):
    path: str


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system that a path or URI names, and the path in it."""
    return fs.FileSystem.from_uri(path.replace("file:/", "file:///", 1) if path.startswith("file:/") and not path.startswith("file:///") else path)


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, with_payload: bool):
        self.path, self.with_payload = path, with_payload
        self.wanted: list[tuple[str, frozenset | None, bool]] = []

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        """Take over equality, membership and null tests on header columns; Spark applies the others."""
        for f in filters:
            header = HEADER_COLUMNS.get(f.attribute[0]) if isinstance(f, (EqualTo, In, IsNull, IsNotNull)) else None
            if header is None:
                yield f
            elif isinstance(f, (IsNull, IsNotNull)):
                self.wanted.append((header, None, isinstance(f, IsNotNull)))
            else:
                self.wanted.append((header, frozenset([f.value] if isinstance(f, EqualTo) else f.value), True))

    def partitions(self) -> list[ArchiveFile]:
        store, root = open_store(self.path)
        given = store.get_file_info(root)
        found = [given] if given.is_file else store.get_file_info(fs.FileSelector(root, recursive=True))
        return [ArchiveFile(f.path) for f in found if f.is_file and f.base_name[0] not in "._"]

    def accepts(self, header: dict[str, str]) -> bool:
        return all((header.get(name) in values) if values is not None else (name in header) == present for name, values, present in self.wanted)

    def read(self, partition: ArchiveFile) -> Iterator[tuple]:
        store, _ = open_store(self.path)
        source = store.open_input_file(partition.path)
        with gzip.open(source) if partition.path.endswith(".gz") else io.BufferedReader(source, 1 << 20) as archive:
            while line := archive.readline():
                if not line.strip():
                    continue
                if not line.startswith(b"WARC/"):
                    raise ValueError(f"{partition.path} is damaged: a record starts with {line[:40]!r}")
                header = {}
                while (line := archive.readline()).strip():
                    name, _, value = line.decode("utf-8", "replace").partition(":")
                    header[name.strip().lower()] = value.strip()
                length, payload = int(header["content-length"]), None
                if self.with_payload and self.accepts(header):
                    payload = archive.read(length)
                    if header.get("content-type", "").startswith("application/http"):
                        payload = payload.partition(b"\r\n\r\n")[2]
                else:
                    archive.seek(length, io.SEEK_CUR)
                if self.accepts(header):
                    yield (*[header.get(h) for h in HEADER_COLUMNS.values()], header, payload)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").option("payload", "false").load(folder)``; payloads are read by default.

    A payload is the bytes behind the HTTP header, or the whole block of a record that has none.
    """

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} string" for c in HEADER_COLUMNS) + ", header map<string,string>, payload binary"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() != "false")


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """The records of all WARC files below ``path``; without ``payload`` that column is null."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def base32(digest: Column) -> Column:
    """A column of 40 hex digits in upper-case base32: five digits make four letters."""
    letters = []
    for i in range(0, 40, 5):
        bits = F.conv(F.substring(digest, i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(_BASE32), F.shiftright(bits, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def _lines(**headers: Column) -> Column:
    """Header lines; those with a null value are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(f"{k.replace('_', '-')}: "), v.cast("string"), F.lit(_LINE)), F.lit("")) for k, v in headers.items()])


def write_archives(pages: DataFrame, path: str, date: str = "2000-01-01T00:00:00Z") -> None:
    """Write one record for each page (page_id, url, html) as gzipped WARC files in the new folder ``path``.

    Of pages with equal html, those with the largest page_id are response records; the others are
    revisit records that name it and hold no payload.  Null html is an empty payload.  Pages without an
    id are revisits if any equal page has one.  Blanks and control characters in a url are escaped.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    rows = pages.select("page_id", F.regexp_replace("url", r"[\x00-\x20\x7F]", "%20").alias("url"), html.alias("html"))
    rows = rows.withColumn("digest", F.sha1(F.col("html").cast("binary")))
    newest = rows.groupBy("digest").agg(F.max("page_id").alias("newest"))
    rows = rows.join(newest, "digest")
    first = F.coalesce(F.col("page_id") == F.col("newest"), F.col("newest").isNull())
    size = F.octet_length("html")
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_LINE}Content-Type: text/html; charset=utf-8{_LINE}Content-Length: "), size, F.lit(_LINE * 2))
    block = F.concat(http, F.when(first, F.col("html")).otherwise(""))
    headers = _lines(
        WARC_Type=F.when(first, "response").otherwise("revisit"),
        WARC_Record_ID=name("page_id"),
        WARC_Date=F.lit(date),
        WARC_Target_URI=F.col("url"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), base32(F.col("digest"))),
        X_Payload_Bytes=size,
        WARC_Refers_To=F.when(~first, name("newest")),
        WARC_Profile=F.when(~first, "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        Content_Type=F.lit("application/http; msgtype=response"),
        Content_Length=F.octet_length(block),
    )
    record = F.concat(F.lit(f"WARC/1.1{_LINE}"), headers, F.lit(_LINE), block, F.lit(_LINE))
    rows.select(record).write.option("lineSep", _LINE).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def archive_report(spark: SparkSession, path: str) -> DataFrame:
    """Per record below ``path``: page, payload size and digest, type, and the page a revisit refers to.

    Size and digest of a response are those of the payload read back; a revisit has none, and its header counts.
    """
    page = lambda c: F.regexp_extract(c, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("long").alias(c.replace("record_id", "page_id"))
    responses = read_archives(spark, path).where("record_type = 'response'")
    revisits = read_archives(spark, path, payload=False).where("record_type = 'revisit'")
    return responses.select(
        page("record_id"), F.octet_length("payload").cast("long").alias("payload_bytes"), base32(F.sha1("payload")).alias("payload_digest"),
        "record_type", page("refers_to"),
    ).unionByName(revisits.select(
        page("record_id"), F.col("payload_bytes").cast("long").alias("payload_bytes"), F.substring_index("payload_digest", ":", -1).alias("payload_digest"),
        "record_type", page("refers_to"),
    ))


def run_archive_report(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of ``folder`` in the shared folder and report on what the archives hold."""
    path = new_work_folder(spark, "web-archive")
    write_archives(read_table(spark, folder, "pages"), path)
    return archive_report(spark, path)
