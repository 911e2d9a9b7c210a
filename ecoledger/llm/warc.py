"""WARC archives: writing pages, and reading large archives in parallel.

An archive is cut into blocks anywhere, and a page may quote what looks like
the start of a record. So every task reports the possible records of its
block and where each one's successor would begin. Starting at the beginning
of each file, these links are followed in jumps of doubling length. Only what
they reach is a record.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_path
from .common import stored

GAP = b"\r\n\r\n"  # ends a record's header, and its content
MAGIC = b"WARC/1."
BETWEEN = GAP + MAGIC  # unlike GAP alone, it can't overlap itself, so blocks agree on where it stands
LENGTH = re.compile(rb"\r\nContent-Length:[ \t]*(\d+)", re.I)
SHORTEST_REVISITED = 100


def write_archives(pages: DataFrame, path: str, date: str = "2024-01-01T00:00:00Z") -> None:
    """Write one record per row of ``pages`` (page_id, url, html) as WARC files under ``path``.

    Of pages with equal content of at least 100 bytes, the one with the smallest page_id is
    stored as a response, and the others refer to it without repeating the content.
    Shorter ones are all responses, and so are rows without a page_id. A null html is an empty payload.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    rows = rows.withColumn("digest", F.sha2(F.col("html").cast("binary"), 256))
    long = rows.where(F.octet_length("html") >= SHORTEST_REVISITED)
    shared = stored(long.groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
                    .where("copies > 1").select("digest", "first"), "shared-payloads")
    revisits = F.coalesce(F.col("page_id") != F.col("first"), F.lit(False))
    content = F.when(revisits, "").otherwise(F.col("html"))

    def name(page: Column) -> Column:
        return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))

    uri = F.replace(F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisits, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), name(F.col("page_id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), uri), F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(revisits, F.concat(F.lit("WARC-Refers-To: "), name(F.col("first")))),
        F.when(revisits, "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), F.octet_length(content).cast("string")))
    records = rows.join(shared, "digest", "left").select(F.concat(header, F.lit(GAP.decode()), content).alias("value"))
    records.write.option("lineSep", GAP.decode()).text(path)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, int, Iterator[tuple[int, bytes]]]]:
    """Split a task's lines by file and block: (file, first byte asked for, possible records).

    A possible record is what follows a magic word, with its place from the block's first line on.
    """
    def lines():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    source = lines()
    ahead = next(source, None)

    def possible(file: str, block: int) -> Iterator[tuple[int, bytes]]:
        nonlocal ahead
        at = 0
        while ahead is not None and ahead[:2] == (file, block):
            value, ahead = ahead[2], next(source, None)
            if block == at == 0 and value.startswith(MAGIC):
                at, value = len(MAGIC), value[len(MAGIC):]
            for piece in value.split(BETWEEN):
                yield at, piece
                at += len(piece) + len(BETWEEN)

    while ahead is not None:
        file, block = ahead[:2]
        yield file, block, possible(file, block)


def _successor(at: int, piece: bytes) -> int | None:
    """Where the next record would begin if ``piece`` is one."""
    header = piece.partition(GAP)[0]
    length = header[:3] in (b"0\r\n", b"1\r\n") and LENGTH.search(header)
    return at + len(header) + len(GAP) + int(length[1]) + len(BETWEEN) if length else None


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block its length, and each candidate with the last record and the exit of the chain it starts."""
    for file, block, pieces in _blocks(batches):
        size = at = 0
        after: dict[int, int] = {}
        for at, piece in pieces:
            if successor := _successor(at, piece):
                after[at] = successor
            size = at + len(piece) + len(BETWEEN)
        chains: dict[int, tuple[int, int]] = {}
        for start in sorted(after, reverse=True):
            successor = after[start]
            if successor in chains:
                chains[start] = chains[successor]
            elif successor > at:  # beyond the last place where a record can begin
                chains[start] = (start, successor)
        starts = sorted(chains)
        n = len(starts) + 1
        yield pa.RecordBatch.from_arrays(
            [pa.array([file] * n), pa.array([block] * n, pa.int64()), pa.array([size] * n, pa.int64()),
             pa.array([None, *starts], pa.int64()), pa.array([None, *(chains[s][0] for s in starts)], pa.int64()),
             pa.array([None, *(chains[s][1] for s in starts)], pa.int64())],
            names=["file", "block", "size", "start", "last", "next"])


def _reachable(found: DataFrame) -> dict[tuple[str, int], tuple]:
    """Per block its place in the file, the first true record in it, and the record that runs into it.

    This is one short entry per block of the archives (128 MB by default), which bounds what the driver holds.
    """
    before = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    place = F.coalesce(F.sum("size").over(before), F.lit(0)).alias("place")
    places = stored(found.where("start IS NULL").select("file", "block", place), "warc-blocks")
    nodes = stored(found.where("start IS NOT NULL").join(places, ["file", "block"]).select(
        "file", "block", *[(F.col("place") + F.col(c)).alias(c) for c in ("start", "last", "next")]), "warc-candidates")

    reached, jumps = nodes.where(F.col("start") == len(MAGIC)).select("file", "start"), nodes.select("file", "start", "next")
    longest = places.groupBy("file").count().agg(F.max("count")).first()[0] or 1
    for _ in range((longest - 1).bit_length()):
        ahead = reached.join(jumps, ["file", "start"]).select("file", F.col("next").alias("start"))
        reached = stored(reached.unionByName(ahead).distinct(), "warc-reached")
        further = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("further"))
        jumps = stored(jumps.join(further, ["file", "next"]).select("file", "start", F.col("further").alias("next")),
                       "warc-jumps")

    entries = {(r["file"], r["block"]): (r["start"], r["last"], r["next"])
               for r in nodes.join(reached, ["file", "start"], "left_semi").collect()}
    known, owner, last_file = {}, None, None
    for file, block, place in sorted(tuple(row) for row in places.collect()):
        if file != last_file or owner and place >= owner[1] - len(BETWEEN):
            owner = None
        entry, last_file = entries.get((file, block)), file
        known[file, block] = (place, entry and entry[0], owner and owner[0])
        owner = entry[1:] if entry else owner
    return known


RECORD = pa.schema([("file", pa.string()), ("offset", pa.int64()), ("place", pa.int64()), ("header", pa.string()),
                    ("content", pa.binary())])


def _record_parts(pieces: Iterator[tuple[int, bytes]], place: int, entry: int | None,
                  owner: int | None) -> Iterator[tuple]:
    """(complete, record, place, header, content) of every record in a block, and of what belongs to ``owner``."""
    def part(end: int) -> tuple:
        data = b"".join(parts)
        if record == owner:
            return False, record, place, None, data
        header, _, content = data.partition(GAP)
        return end >= following - len(BETWEEN), record, place, header.decode("utf-8", "replace"), content

    record, following, parts, end = owner, entry, [], place
    for at, piece in pieces:
        if place + at == following:
            if record is not None:
                yield part(end)
            record, following, parts = following, place + _successor(at, piece), []
        parts += [piece, BETWEEN]
        end = place + at + len(piece) + len(BETWEEN)
    if record is not None:
        yield part(end)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """All records of the WARC files under ``path``: file, offset, header and content (binary).

    Archives may be of any size and are read in blocks. What follows a damaged record in the
    same file can't be told from quoted text and is left out.
    """
    lines = (spark.read.option("lineSep", BETWEEN.decode()).text(path)
             .select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").cast("binary").alias("value")))
    known = _reachable(stored(lines.mapInArrow(
        _candidates, "file string, block long, size long, start long, last long, next long"), "warc-chains"))

    def records(complete: bool):
        """The records that end in the block where they start, or else the parts of the others."""
        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for file, block, pieces in _blocks(batches):
                for whole, *row in _record_parts(pieces, *known[file, block]):
                    if whole == complete:
                        rows.append((file, *row))
                        size += len(row[-1])
                    if size >= 1 << 23 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD.types)],
                                                         schema=RECORD)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), RECORD.types)],
                                                 schema=RECORD)
        return read

    fields = "file string, offset long, place long, header string, content binary"
    result = lines.mapInArrow(records(True), fields).select("file", "offset", "header", "content")
    if any(owner is not None for *_, owner in known.values()):
        parts = lines.mapInArrow(records(False), fields).groupBy("file", "offset").agg(
            F.max("header").alias("header"), F.sort_array(F.collect_list(F.struct("place", "content"))).alias("parts"))
        joined = F.aggregate("parts", F.lit(b""), lambda content, part: F.concat(content, part["content"]))
        result = result.unionByName(parts.select("file", "offset", "header", joined.alias("content")))
    length = F.regexp_extract("header", r"(?i)\nContent-Length:[ \t]*(\d+)", 1).cast("int")
    return result.withColumn("content", F.substring("content", F.lit(1), length))


def archived_pages(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to, url) of the records that ``write_archives`` wrote.

    A revisit has the size of the payload that it refers to.
    """
    def field(name: str) -> Column:
        return F.nullif(F.regexp_extract("header", rf"\n{name}: ([^\r]*)", 1), F.lit(""))

    def page(name: str) -> Column:
        return F.regexp_extract(field(name), r"<urn:page:(-?\d+)>", 1).try_cast("long")

    found = stored(records.select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("content").cast("long").alias("own_bytes"),
        F.when(field("WARC-Type") == "revisit", F.substring_index(field("WARC-Payload-Digest"), ":", -1))
        .otherwise(F.sha2("content", 256)).alias("payload_digest"),
        field("WARC-Type").alias("record_type"), page("WARC-Refers-To").alias("refers_to"),
        field("WARC-Target-URI").alias("url")), "archived-pages")
    revisits = found.where("record_type = 'revisit'")
    sizes = found.join(revisits.select(F.col("refers_to").alias("page_id"), "payload_digest").distinct(),
                       ["page_id", "payload_digest"], "left_semi").where("record_type = 'response'").select(
        F.col("page_id").alias("refers_to"), "payload_digest", F.col("own_bytes").alias("referred_bytes")).distinct()
    sizes = stored(sizes, "referred-payloads")
    return found.join(sizes, ["refers_to", "payload_digest"], "left").select(
        "page_id", F.coalesce("referred_bytes", "own_bytes").alias("payload_bytes"), "payload_digest", "record_type",
        "refers_to", "url")


def archive_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages in the cluster's shared folder and list what the archives hold."""
    path = scratch_path(spark, "archives")
    write_archives(spark.read.parquet(f"{root}/pages.parquet"), path)
    return archived_pages(read_archives(spark, path))
