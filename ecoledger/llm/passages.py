"""Removal of passages that an earlier document already contains.

A passage is a window of 13 words. Comparing every window of a corpus moves
a lot of data, so short anchors are compared first, and only at positions
whose remainder modulo a period lies in a difference cover: whatever the
positions of two equal windows, one shift leads from both to such a position
inside the window. Equal windows therefore share an anchor, and only windows
around an anchor found in another document are compared whole.

Both comparisons move packed arrays of hashes, dealt out by hash. Each task
settles what repeats among its own documents before it asks the others, so
a passage that very many documents share is asked for once a task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .common import stored

WINDOW = 13
# Difference covers by period: some shift moves any two remainders into the cover.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}
PART_BYTES = 16 << 20  # of text, whose hashes one task compares at a time
FLUSH_ENTRIES = 1 << 20
NO_KEY = 2 ** 63 - 1

# What is known of one window or anchor: its hash (96 bits), document, text and first word.
FIELDS = {"hash": np.int64, "check": np.int32, "doc": np.int64, "variant": np.int32, "place": np.int32}
ASKED = "part int, settled boolean, hash array<long>, check array<int>, doc array<long>, variant array<int>, place array<int>"
FOUND = "part int, doc array<long>, variant array<int>, place array<int>"
RUNS = "doc long, variant int, runs array<int>"
CLEANED = T.StructType().add("n_words", "long").add("n_removed", "long").add("kept_text", "string")


def cover_period(window: int) -> int:
    """The longest period that leaves anchors of at least its own length."""
    return max(period for period in COVERS if 2 * period <= window + 1)


class WordHashes(dict):
    """64-bit hashes of words, remembered for the words of recent texts."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh64_intdigest(word)
        if len(word) <= 32:
            if len(self) >= 1 << 20:
                self.clear()
            self[word] = value
        return value


def window_hashes(words: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Two independent hashes of every run of ``size`` words, given the words' hashes."""
    count, found = len(words) - size + 1, []
    for base in (0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93):
        total = np.zeros(count, np.uint64)
        for at, factor in enumerate(np.full(size, base, np.uint64).cumprod(dtype=np.uint64)):
            total += words[at:at + count] * factor
        found.append(total)
    return found[0].view(np.int64), (found[1] >> np.uint64(32)).astype(np.uint32).view(np.int32)


def repeats(entries: dict, anywhere: bool) -> tuple[np.ndarray, np.ndarray]:
    """Which entries also stand in a smaller document (or, with ``anywhere``, in any other), and which in the smallest."""
    order = np.lexsort((entries["doc"], entries["check"], entries["hash"]))
    hashes, check, doc = (entries[name][order] for name in ("hash", "check", "doc"))
    new = np.ones(len(order), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (check[1:] != check[:-1])
    starts, group = np.flatnonzero(new), np.cumsum(new) - 1
    smallest, largest = doc[starts][group], doc[np.append(starts[1:], len(doc)) - 1][group]
    found, first = np.empty(len(order), bool), np.empty(len(order), bool)
    found[order] = largest > smallest if anywhere else doc > smallest
    first[order] = doc == smallest
    return found, first


def _lists(entries: dict, names: list[str], group: np.ndarray) -> tuple[np.ndarray, list[pa.Array]]:
    """The entries of each group as lists: the first entry of each group, and one array of lists per name."""
    order = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    offsets = pa.array(np.append(starts, len(order)), pa.int32())
    return order[starts], [pa.ListArray.from_arrays(offsets, pa.array(entries[name][order])) for name in names]


def _dealt(values: np.ndarray, parts: int) -> np.ndarray:
    """A part for each value, evenly dealt whatever the values."""
    mixed = values.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
    return (mixed * np.uint64(parts) >> np.uint64(32)).astype(np.int32)


def _asked(found: list[dict], parts: int, anywhere: bool) -> Iterator[pa.RecordBatch]:
    """Settle what repeats among the documents at hand; ask about the rest, once for each hash."""
    entries = {name: np.concatenate([f[name] for f in found]).astype(kind, copy=False) for name, kind in FIELDS.items()}
    repeated, first = repeats(entries, anywhere)
    for settled, chosen, dealt_by in ((True, repeated, entries["doc"] + entries["variant"]), (False, first, entries["hash"])):
        if chosen.any():
            kept = {name: values[chosen] for name, values in entries.items()}
            part = _dealt(dealt_by[chosen], parts)
            at, lists = _lists(kept, list(FIELDS), part)
            if settled:
                lists[:2] = [pa.nulls(len(at), column.type) for column in lists[:2]]
            yield pa.RecordBatch.from_arrays([pa.array(part[at]), pa.array([settled] * len(at)), *lists],
                                             ["part", "settled", *FIELDS])


def _flat(table: pa.Table, names: list[str]) -> dict:
    return {name: pa.compute.list_flatten(table.column(name)).to_numpy() for name in names}


def _runs(found: dict, before: int, after: int) -> pa.Table:
    """Runs of words, as first word and end in turn, that reach from ``before`` to ``after`` each place of a document."""
    order = np.lexsort((found["place"], found["variant"], found["doc"]))
    doc, variant, place = (found[name][order] for name in ("doc", "variant", "place"))
    other = np.ones(len(order) + 1, bool)
    other[1:-1] = (doc[1:] != doc[:-1]) | (variant[1:] != variant[:-1])
    begins = other.copy()
    begins[1:-1] |= np.diff(place) > before + after
    first = np.flatnonzero(begins[:-1])
    runs = np.column_stack((np.maximum(place[first] - before, 0), place[begins[1:]] + after)).astype(np.int32)
    at, (lists,) = _lists({"runs": runs.ravel()}, ["runs"], np.repeat(np.cumsum(other[:-1])[first], 2))
    return pa.table({"doc": doc[first][at // 2], "variant": variant[first][at // 2], "runs": lists})


def repeated_runs(texts: DataFrame, hashes, parts: int, anywhere: bool, before: int, after: int) -> DataFrame:
    """(doc, variant, runs) of the words around entries that other documents repeat.

    ``hashes`` turns a row of ``texts`` (doc, variant and further columns)
    into the first words, hashes and second hashes of its entries.
    """
    columns, flush = texts.columns, FLUSH_ENTRIES

    def ask(batches):
        found, size = [], 0
        for batch in batches:
            for doc, variant, *rest in zip(*(batch.column(name).to_pylist() for name in columns)):
                places, first, second = hashes(*rest)
                found.append({"hash": first, "check": second, "doc": np.full(len(places), doc),
                              "variant": np.full(len(places), variant), "place": places})
                size += len(places)
                if size >= flush:
                    yield from _asked(found, parts, anywhere)
                    found, size = [], 0
        if size:
            yield from _asked(found, parts, anywhere)

    def answer(table: pa.Table) -> pa.Table:
        names = ["doc", "variant", "place"]
        known = _flat(table.filter(table.column("settled")), names)
        asked = _flat(table.filter(pa.compute.invert(table.column("settled"))), list(FIELDS))
        repeated, _ = repeats(asked, anywhere)
        found = {name: np.concatenate((known[name], asked[name][repeated])) for name in names}
        part = _dealt(found["doc"] + found["variant"], parts)
        at, lists = _lists(found, names, part)
        return pa.table({"part": part[at], **dict(zip(names, lists))})

    def join(table: pa.Table) -> pa.Table:
        return _runs(_flat(table, ["doc", "variant", "place"]), before, after)

    found = texts.mapInArrow(ask, ASKED).repartition(parts, "part").groupBy("part").applyInArrow(answer, FOUND)
    return found.repartition(parts, "part").groupBy("part").applyInArrow(join, RUNS)


def _remover():
    @F.pandas_udf(CLEANED)
    def clean(text: pd.Series, runs: pd.Series) -> pd.DataFrame:
        rows = []
        for whole, removed in zip(text, runs):
            words = whole.encode().split()
            kept, at = [], 0
            for first, end in zip(removed[::2], removed[1::2]) if removed is not None else ():
                kept += words[at:first]
                at = end
            kept += words[at:]
            rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
        return pd.DataFrame(rows, columns=CLEANED.names)
    return clean


def _anchor_hashes(window: int):
    period = cover_period(window)
    size, known, cover = window - period + 1, WordHashes(), np.isin(np.arange(period), COVERS[period])

    def hashes(text: str):
        words = text.encode().split()
        if len(words) < window:
            return (np.zeros(0, np.int64),) * 3
        first, _ = window_hashes(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), size)
        places = np.flatnonzero(np.resize(cover, len(first)))
        return places, first[places], np.zeros(len(places), np.int32)  # whole windows are compared afterwards
    return hashes


def _window_hashes(window: int):
    known = WordHashes()

    def hashes(text: str, runs: list[int]):
        words, found = text.encode().split(), [(np.zeros(0, np.int64),) * 3]
        for first, end in zip(runs[::2], runs[1::2]):
            part = words[first:end + window - 1]
            if len(part) >= window:
                both = window_hashes(np.fromiter(map(known.__getitem__, part), np.uint64, len(part)), window)
                found.append((np.arange(first, first + len(both[0])), *both))
        return tuple(np.concatenate(values) for values in zip(*found))
    return hashes


def without_repeated_passages(documents: DataFrame, key: str = "doc_id", text: str = "text",
                              window: int = WINDOW) -> DataFrame:
    """(key, n_words, n_removed, kept_text): each document without the passages that a smaller key's document holds.

    Every word goes that lies in a run of ``window`` words which also occurs
    in a document with a smaller (whole-number) key; the texts are compared as they
    came, not as they are left. The kept words are joined by one space. A null text has no
    words. Documents without a key come after all others. Rows that share a
    key, or have none, remove nothing from each other.
    """
    whole: Column = F.coalesce(F.col(text), F.lit(""))
    size = documents.agg(F.sum(F.octet_length(whole))).first()[0] or 0
    parts, period = 1 + size // PART_BYTES, cover_period(window)
    texts = documents.select(F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.hash(whole).alias("variant"),
                             whole.alias("text"))
    near = stored(repeated_runs(texts, _anchor_hashes(window), parts, True, period - 1, 1), "shared-anchors")
    removed = stored(repeated_runs(texts.join(near, ["doc", "variant"]), _window_hashes(window), parts, False, 0, window),
                     "repeated-passages")
    cleaned = (documents.select(F.col(key).alias("own"), whole.alias("text"),
                                F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY)).alias("doc"), F.hash(whole).alias("variant"))
               .join(removed, ["doc", "variant"], "left"))
    return cleaned.select(F.col("own").alias(key), _remover()("text", "runs").alias("cleaned")).select(key, "cleaned.*")


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Word counts of every document and a digest of the words it keeps."""
    found = without_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
