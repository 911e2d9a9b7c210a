"""Fill-in-the-middle examples: documents rearranged so that a model learns to write a missing middle.

Each document is a piece table: a list of descriptors (buffer, start, end)
over two buffers that never change, the document's UTF-8 text and the
control marks. Cutting splits descriptors, an arrangement lists them in
another order with marks between them, and the inverse arrangement restores
the text. Only a finished example is ever written out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = (PREFIX + SUFFIX + MIDDLE).encode()
# Order of the parts in each form; a part follows its mark.
ORDERS = {"psm": (0, 2, 1), "spm": (2, 0, 1)}
MARK_OF_PART = {0: 0, 1: 6, 2: 3}  # where the marks of prefix, middle and suffix start in MARKS
TEXT_BUFFER, MARK_BUFFER = 0, 1
CHUNK = 1 << 20

Piece = tuple[int, int, int]
EXAMPLE = (T.StructType().add("n", "long").add("form", "string").add("prefix_chars", "long").add("middle_chars", "long")
           .add("output", "string").add("output_sha256", "string"))


def _unit_starts(text: bytes) -> Iterator[np.ndarray]:
    """Byte offsets at which units start, chunk by chunk: a run of A-Z and a-z is one unit, any other character another."""
    after_letter = False
    for at in range(0, len(text), CHUNK):
        part = np.frombuffer(text, np.uint8, min(CHUNK, len(text) - at), at)
        letter = ((part | 32) >= 97) & ((part | 32) <= 122)
        follows = np.concatenate(([after_letter], letter[:-1]))
        # The further bytes of a character are 0b10xxxxxx.
        yield at + np.flatnonzero(np.where(letter, ~follows, (part & 0xC0) != 0x80))
        after_letter = bool(letter[-1])


def count_units(text: bytes) -> int:
    return sum(len(starts) for starts in _unit_starts(text))


def unit_offset(text: bytes, units: int) -> int:
    """Byte offset behind the first ``units`` units."""
    for starts in _unit_starts(text):
        if units < len(starts):
            return int(starts[units])
        units -= len(starts)
    return len(text)


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that covers offset ``at`` of the table's content; pieces may be empty."""
    before = 0
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= before + end - start:
            middle = start + at - before
            return [*pieces[:i], (buffer, start, middle), (buffer, middle, end), *pieces[i + 1:]]
        before += end - start
    return [*pieces, (TEXT_BUFFER, 0, 0)]


def arrange(parts: list[Piece], form: str) -> list[Piece]:
    """Prefix, middle and suffix in the order of ``form``, each behind its mark."""
    placed = []
    for part in ORDERS[form]:
        placed += [(MARK_BUFFER, MARK_OF_PART[part], MARK_OF_PART[part] + 3), parts[part]]
    return placed


def restore(pieces: list[Piece], form: str) -> list[Piece]:
    """The inverse of ``arrange``: the parts without their marks, in the order of the text."""
    parts = pieces[1::2]
    return [parts[ORDERS[form].index(part)] for part in range(3)]


def read_pieces(output: bytes, form: str) -> list[Piece]:
    """The piece table of a written example, found by its marks."""
    starts = [output.index(MARKS[at:at + 3]) for at in (MARK_OF_PART[part] for part in ORDERS[form])]
    pieces = []
    for start, end in zip(starts, [*starts[1:], len(output)]):
        pieces += [(TEXT_BUFFER, start, start + 3), (TEXT_BUFFER, start + 3, end)]
    return pieces


def content(pieces: list[Piece], text: bytes) -> Iterator[memoryview]:
    buffers = memoryview(text), memoryview(MARKS)
    return (buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: list[Piece], text: bytes) -> str:
    """SHA-256 of a table's content, without writing the content out."""
    sha = hashlib.sha256()
    for part in content(pieces, text):
        sha.update(part)
    return sha.hexdigest()


def _characters(piece: Piece, text: bytes) -> int:
    _, start, end = piece
    chunks = (np.frombuffer(text, np.uint8, min(CHUNK, end - at), at) for at in range(start, end, CHUNK))
    return sum(int(np.count_nonzero((chunk & 0xC0) != 0x80)) for chunk in chunks)


def _example(text: str, form: str, first: int, second: int) -> tuple:
    data = text.encode()
    units, table = count_units(data), [(TEXT_BUFFER, 0, len(data))]
    if form == "plain":
        return units, form, None, None, text, digest(table, data)
    ends = sorted((first % (units + 1), second % (units + 1)))
    for end in ends:
        table = cut(table, unit_offset(data, end))
    placed = arrange(table, form)
    return (units, form, _characters(table[0], data), _characters(table[1], data),
            b"".join(content(placed, data)).decode(), digest(placed, data))


@F.pandas_udf(EXAMPLE)
def _examples(text: pd.Series, form: pd.Series, first: pd.Series, second: pd.Series) -> pd.DataFrame:
    rows = [_example(*row) for row in zip(text, form, first, second)]
    return pd.DataFrame(rows, columns=EXAMPLE.names, dtype=object)


def _draws(key: Column, seed: int) -> list[Column]:
    """Four whole numbers below 2^32 that depend on the seed and a document's key alone."""
    digits = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digits, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(documents: DataFrame, key: str = "doc_id", text: str = "text", seed: int = 1,
                   rearranged_percent: int = 90, suffix_first_percent: int = 20) -> DataFrame:
    """One row per document: its key and its training example.

    ``rearranged_percent`` of the documents are cut in three at two random
    units and put in the form prefix, suffix, middle (psm) or suffix,
    prefix, middle (spm). The others, empty texts and texts that contain a
    mark stay ``plain``. ``output`` is the example's text and
    ``output_sha256`` its digest. A null text counts as empty. The draws
    follow from key and seed, so documents alike in key and text (or without
    a key and alike in text) get the same example in every run.
    """
    first, second, rearranged, suffix_first = _draws(F.col(key), seed)
    whole = F.coalesce(F.col(text), F.lit(""))
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked = marked | F.contains(whole, F.lit(mark))
    form = (F.when((whole == "") | marked | (rearranged % 100 >= rearranged_percent), "plain")
            .when(suffix_first % 100 < suffix_first_percent, "spm").otherwise("psm"))
    made = documents.select(F.col(key), _examples(whole, form, first, second).alias("example"))
    return made.select(key, "example.*")


@F.pandas_udf(T.StringType())
def restored(output: pd.Series, form: pd.Series) -> pd.Series:
    """The document's text, rebuilt from an example's output and form alone."""
    def text(output: str, form: str) -> str:
        if form == "plain":
            return output
        data = output.encode()
        return b"".join(content(restore(read_pieces(data, form), form), data)).decode()
    return pd.Series([text(*row) for row in zip(output, form)], dtype=object)


def infill_documents(spark: SparkSession, root: str) -> DataFrame:
    """Digests of every document's example and of the text rebuilt from it."""
    examples = fill_in_middle(spark.read.parquet(f"{root}/documents.parquet"))
    return examples.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                           F.sha2(restored("output", "form"), 256).alias("restored_sha256"))
