"""Near-duplicate documents by SimHash.

Each text becomes a 64-bit fingerprint. To find fingerprints that differ in
few bits, every fingerprint is embedded as the bit counts of its 32 two-bit
segments. The Manhattan distance of two such vectors never exceeds the
number of differing bits, so a range join on the vectors finds every link.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import document_id, stored, with_text_columns
from .components import connected_components

HASH_SEED = 42
MAX_BITS = 2
CHUNK = 1 << 16
ODD_BITS = 0x5555555555555555
# The 64 bits fall into five bands of whole segments: first bit and width of each.
BANDS = ((0, 12), (12, 14), (26, 12), (38, 14), (52, 12))


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """Signed 64-bit SimHash over word shingles, repeats included; zero for a text without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    ones, total = np.zeros(64, np.int64), len(words) - size + 1
    for at in range(0, total, CHUNK):
        part = words[at:min(at + CHUNK, total) + size - 1]
        hashes = np.fromiter((xxhash.xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                              for shingle in zip(*(part[k:] for k in range(size)))), np.uint64)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def with_fingerprints(documents: DataFrame, text: str = "text", shingle_words: int = 3) -> DataFrame:
    return with_text_columns(documents, text, lambda t: (fingerprint(t, shingle_words),), "fingerprint long")


def segment_counts(fp: Column) -> Column:
    """Bit counts of the 32 two-bit segments, each in the place of its segment."""
    low, high = (x.bitwiseAND(F.lit(ODD_BITS)) for x in (fp, F.shiftrightunsigned(fp, 1)))
    return low.bitwiseXOR(high).bitwiseOR(F.shiftleft(low.bitwiseAND(high), 1))


def manhattan(a: Column, b: Column) -> Column:
    """Manhattan distance of two vectors of segment counts (0, 1 or 2 in each place)."""
    differs = a.bitwiseXOR(b)
    low = differs.bitwiseAND(F.lit(ODD_BITS))
    high = F.shiftrightunsigned(differs, 1).bitwiseAND(F.lit(ODD_BITS))
    return F.bit_count(low) + 2 * F.bit_count(high.bitwiseAND(F.bitwise_not(low)))


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >= 1 << 63 else mask


def _grid_cells(counts: Column) -> Column:
    """Cells of a vector: its places in all bands but two, for every choice of the two.

    Vectors at a distance of two or less differ in two bands at most, so they share a cell.
    """
    cells = []
    for number, kept in enumerate(combinations(BANDS, len(BANDS) - MAX_BITS)):
        mask = _signed(sum(((1 << width) - 1) << first for first, width in kept))
        cells.append(F.struct(F.lit(number).alias("grid"), counts.bitwiseAND(F.lit(mask)).alias("cell")))
    return F.array(*cells)


def near_links(nodes: DataFrame, crowded: int = 64) -> DataFrame:
    """Links (a, b) that connect all of ``nodes`` (node, fp; distinct fp) within two bits.

    Cells with up to ``crowded`` members are joined with themselves. Members
    of fuller cells are linked without comparing pairs: fingerprints that lie
    one bit or less from a common point are at most two bits apart, so each is
    linked to the smallest around every such point. Both ways are exact.
    """
    cells = (nodes.withColumn("counts", segment_counts(F.col("fp")))
             .select("node", "fp", "counts", F.inline(_grid_cells(F.col("counts")))))
    shared = stored(cells.groupBy("grid", "cell").agg(F.count("*").alias("members")).where("members > 1"),
                    "simhash-cells")
    members = stored(cells.join(shared, ["grid", "cell"]), "simhash-members")

    few = members.where(F.col("members") <= crowded)
    a, b = few.alias("a"), few.alias("b")
    near = ((F.col("a.fp") < F.col("b.fp")) & (F.col("a.grid") == F.col("b.grid"))
            & (F.col("a.cell") == F.col("b.cell"))
            & (manhattan(F.col("a.counts"), F.col("b.counts")) <= MAX_BITS)
            & (F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= MAX_BITS))
    links = a.join(b, near).select(F.col("a.node").alias("a"), F.col("b.node").alias("b"))

    many = members.where(F.col("members") > crowded).select("node", "fp").distinct()
    flips = F.array(*[F.lit(_signed(1 << bit)) for bit in range(64)], F.lit(0))
    points = stored(many.select("node", "fp", F.explode(flips).alias("flip"))
                    .select("node", F.col("fp").bitwiseXOR(F.col("flip")).alias("point")), "simhash-points")
    smallest = stored(points.groupBy("point").agg(F.min("node").alias("b"), F.count("*").alias("n"))
                      .where("n > 1").select("point", "b"), "simhash-smallest")
    stars = points.join(smallest, "point").where(F.col("node") != F.col("b")).select(F.col("node").alias("a"), "b")
    return links.unionByName(stars).distinct()


def near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3) -> DataFrame:
    """One row per document: its key, fingerprint and ``component_id``.

    Documents are linked when their fingerprints differ in two bits or fewer, and ``component_id`` is the smallest key reachable over links.
    Texts without words share fingerprint zero. Rows without a key get no
    component; repeated rows are returned as often as they occur.
    """
    prints = stored(with_fingerprints(documents.select(key, text), text, shingle_words).select(key, "fingerprint"),
                    "fingerprints")
    nodes = stored(prints.where(F.col(key).isNotNull()).groupBy(F.col("fingerprint").alias("fp"))
                   .agg(F.min(key).alias("node")), "simhash-nodes")
    roots = connected_components(near_links(nodes))
    component = stored(nodes.join(roots, "node", "left")
                       .select(F.col("fp").alias("fingerprint"), F.coalesce("component", "node").alias("component_id")),
                       "simhash-components")
    found = prints.join(component, "fingerprint", "left")
    return found.select(key, "fingerprint", F.when(F.col(key).isNotNull(), F.col("component_id")).alias("component_id"))


def without_near_duplicates(documents: DataFrame, key: str = "doc_id", text: str = "text",
                            shingle_words: int = 3) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest key.

    Texts alone form the groups, so different texts stay even if they share a
    key or have none. A document without a key stays if its whole group has none.
    """
    marked = documents.withColumn("_id", document_id(key, text))
    prints = stored(with_fingerprints(marked.select(key, "_id", text), text, shingle_words)
                    .select(key, "_id", "fingerprint"), "fingerprints")
    order = F.struct(F.col(key).isNull().alias("keyless"), F.col(key).alias("key"), F.col("_id").alias("id"))
    nodes = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(order).alias("first")), "simhash-nodes")
    roots = connected_components(near_links(nodes.select(F.col("fp").alias("node"), "fp")))
    first = stored(nodes.join(roots, F.col("fp") == F.col("node"), "left").groupBy(F.coalesce("component", "fp"))
                   .agg(F.min("first").alias("first")).select(F.col("first.id").alias("_id")), "first-documents")
    return marked.join(first, "_id", "left_semi").dropDuplicates(["_id"]).select(*[F.col(f"`{c}`") for c in documents.columns])


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint and duplicate group of every document."""
    found = near_duplicates(spark.read.parquet(f"{root}/documents.parquet"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
