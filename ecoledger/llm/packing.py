"""Packing tokenised documents into training sequences of several sizes.

Every task packs the documents it reads, in one pass and without a shuffle,
so neither long documents nor common sources burden a single task.
"""

from __future__ import annotations

import json
import os
import struct
from bisect import bisect_right, insort
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

TIERS = (512, 1024, 2048, 4096)
END_ID = 2
ID_BYTES = 4
MARKS = frozenset(".,;:!?")
CACHED_WORDS = 250_000
VOCABULARY = "word_bpe_49k.json"


class Remembered(dict):
    """Values of a function, kept until there are too many."""

    def __init__(self, function: Callable[[str], bytes], most: int):
        super().__init__()
        self.function, self.most = function, most

    def __missing__(self, key: str) -> bytes:
        if len(self) >= self.most:
            self.clear()
        value = self[key] = self.function(key)
        return value


class WordEncoder:
    """Token ids of whole texts as little-endian 32-bit numbers.

    The tokenizer splits texts into pieces that never hold white space, and
    encodes each by itself. So every distinct word and piece is encoded once
    and then looked up, which gives the same ids in a fraction of the time.
    """

    def __init__(self, tokenizer_json: str, cached_words: int = CACHED_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        splits = json.loads(tokenizer_json)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(splits[0]["pattern"]["Regex"])
        # The vocabulary spells bytes as printable characters. A text with all bytes of UTF-8 shows which.
        sample = "".join(map(chr, [*range(0x800), *range(0x800, 0xD800, 0x800), 0xE000, 0xF000,
                                   *range(0x10000, 0x110000, 0x10000)]))
        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(sample)[0][0]
        self.spelling = dict(zip(sample.encode(), spelled))
        self.pieces = Remembered(self._encode_piece, cached_words)
        self.words = Remembered(self._encode_word, cached_words)

    def encode(self, text: str) -> bytes:
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))

    def _encode_word(self, word: str) -> bytes:
        if "<" in word or not word.isprintable():  # may hold a special token or white space
            return self._joined(self.tokenizer.encode(word, add_special_tokens=False).ids)
        # Lower case and composed characters need the tokenizer's own rules beyond Latin-1 only.
        plain = word.lower() if word.isascii() or max(word) <= "\xff" else self.tokenizer.normalizer.normalize_str(word)
        if plain.isalpha():
            return self.pieces[plain]
        if plain[-1:] in MARKS and plain[:-1].isalpha():
            return self.pieces[plain[:-1]] + self.pieces[plain[-1]]
        return b"".join(map(self.pieces.__getitem__, self.pattern.findall(plain)))

    def _encode_piece(self, piece: str) -> bytes:
        symbols = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.spelling)
        return self._joined([token.id for token in self.tokenizer.model.tokenize(symbols)])

    @staticmethod
    def _joined(ids: list[int]) -> bytes:
        return struct.pack(f"<{len(ids)}I", *ids)


    @staticmethod
    def suits(tokenizer_json: str) -> bool:
        """Whether the tokenizer lower-cases texts, drops white space and encodes each piece by itself."""
        settings = json.loads(tokenizer_json)
        rules = [rule["type"] for rule in (settings["normalizer"] or {}).get("normalizers", [])]
        splits = (settings["pre_tokenizer"] or {}).get("pretokenizers", [])
        return (rules == ["NFC", "Replace", "Lowercase"] and [split["type"] for split in splits] == ["Split", "ByteLevel"]
                and splits[0]["behavior"] == "Removed" and splits[0]["invert"])


class TextEncoder:
    """Token ids of whole texts from any tokenizer, in the form that ``WordEncoder`` gives."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)

    def encode(self, text: str) -> bytes:
        return WordEncoder._joined(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, cached_words: int) -> WordEncoder | TextEncoder:
    return WordEncoder(tokenizer_json, cached_words) if WordEncoder.suits(tokenizer_json) else TextEncoder(tokenizer_json)


class Packer:
    """Fills windows of the tiers' sizes with pieces (document, start, ids).

    What a document has beyond whole windows of the longest tier goes to the
    smallest tier that holds it, so each window starts with one piece of more
    than half its size. The rest of the window takes the longest waiting
    pieces of shorter tiers that fit, and the last one is cut to the gap.
    """

    def __init__(self, tiers: tuple = TIERS, buffer_tokens: int = 1 << 20, step_tokens: int = 1 << 16):
        self.tiers, self.buffer_tokens, self.step_tokens = tiers, buffer_tokens, step_tokens
        self.waiting: list = []  # (length, order, document, start, ids), sorted
        self.tokens = self.order = self.sequences = self.steps = 0
        self.queues = defaultdict(list)

    def add(self, document, ids: bytes) -> Iterator[tuple]:
        length, longest = len(ids) // ID_BYTES, self.tiers[-1]
        whole = length - length % longest
        for start in range(0, whole, longest):
            yield from self._queue(longest, [(document, start, self._cut(ids, start, start + longest))])
        if whole < length:
            self._wait(document, whole, self._cut(ids, whole, length))
        if self.tokens >= self.buffer_tokens:
            yield from self._pack()

    def finish(self) -> Iterator[tuple]:
        yield from self._pack()
        left = [piece[2:] for piece in self.waiting]
        self.waiting, size = [], 0
        while left:  # windows of the tiers' sizes as far as the rest reaches
            total = sum(len(ids) for *_, ids in left) // ID_BYTES
            size = max([t for t in self.tiers if t <= total], default=total)
            window, left = self._take(left, size)
            self.queues[size].append(window)
        rest = sorted(((size, w) for size, ws in self.queues.items() for w in ws), key=lambda x: -x[0])
        step, filled = [], 0
        for size, window in rest:
            if filled + size > self.step_tokens:
                yield from self._emit(step)
                step, filled = [], 0
            step.append((size, window))
            filled += size
        if step:
            yield from self._emit(step)

    @staticmethod
    def _cut(ids: bytes, start: int, end: int) -> bytes:
        return ids[start * ID_BYTES:end * ID_BYTES]

    def _wait(self, document, start: int, ids: bytes) -> None:
        self.order += 1
        self.tokens += len(ids) // ID_BYTES
        insort(self.waiting, (len(ids) // ID_BYTES, self.order, document, start, ids), key=lambda p: p[:2])

    def _pop(self, at: int) -> tuple:
        length, _, document, start, ids = self.waiting.pop(at)
        self.tokens -= length
        return document, start, ids

    def _take(self, pieces: list, size: int) -> tuple[list, list]:
        """The first ``size`` tokens of the pieces, and what is left."""
        taken, gap = [], size
        for at, (document, start, ids) in enumerate(pieces):
            length = len(ids) // ID_BYTES
            if length > gap:
                if gap:
                    taken.append((document, start, self._cut(ids, 0, gap)))
                return taken, [(document, start + gap, self._cut(ids, gap, length)), *pieces[at + 1:]]
            taken.append((document, start, ids))
            gap -= length
        return taken, []

    def _pack(self) -> Iterator[tuple]:
        while self.waiting and self.tokens >= self.tiers[0]:
            longest = self.waiting[-1][0]
            size = max(next(t for t in self.tiers if t >= longest), self.tiers[0])
            if size > self.tokens:
                size = max(t for t in self.tiers if t <= self.tokens)
            window, gap = [], size
            while gap:
                at = bisect_right(self.waiting, gap, key=lambda p: p[0]) - 1 if window else len(self.waiting) - 1
                document, start, ids = self._pop(max(at, 0))
                length = len(ids) // ID_BYTES
                if length > gap:
                    self._wait(document, start + gap, self._cut(ids, gap, length))
                    ids, length = self._cut(ids, 0, gap), gap
                window.append((document, start, ids))
                gap -= length
            yield from self._queue(size, window)

    def _queue(self, size: int, window: list) -> Iterator[tuple]:
        """Training steps hold windows of one size and the same number of tokens."""
        queue = self.queues[size]
        queue.append(window)
        if len(queue) * size >= self.step_tokens:
            yield from self._emit([(size, w) for w in queue])
            queue.clear()

    def _emit(self, step: list) -> Iterator[tuple]:
        for _, window in step:
            offset = 0
            for document, start, ids in window:
                yield document, start, ids, self.sequences, offset, self.steps
                offset += len(ids) // ID_BYTES
            self.sequences += 1
        self.steps += 1


PIECE_FIELDS = ("start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, step_id long")


def pack_documents(documents: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text",
                   cached_words: int = CACHED_WORDS) -> DataFrame:
    """Pack all documents into windows of 512 to 4,096 tokens.

    ``vocabulary`` is the path of a ``tokenizers`` file. Returns one row per
    piece: the document's key, the piece's place in the document (``start``),
    its ids, and its place in a sequence. Windows are full but for the last
    one or so of each task. A null text counts as empty and gives the closing
    id alone; repeated rows are packed as often as they occur. Each worker
    remembers the ids of up to ``cached_words`` words, which takes about a kilobyte each.
    """
    with open(vocabulary, encoding="utf-8") as file:
        tokenizer_json = file.read()
    chosen = documents.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    key_type = chosen.schema["_key"].dataType.simpleString()
    end = END_ID.to_bytes(ID_BYTES, "little")

    def rows(batches: Iterator[pa.RecordBatch], packer: Packer) -> Iterator[tuple]:
        encoder = _encoder(tokenizer_json, cached_words)
        for batch in batches:
            for document, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(content.as_py() or "") + end
                yield from packer.add((document, len(ids) // ID_BYTES), ids)
        yield from packer.finish()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 32
        out, key_field = [], None
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        key_field = head.schema.field(0).type

        def chained():
            yield head
            yield from batches

        def table(found: list) -> pa.RecordBatch:
            documents_, starts, ids, sequences, offsets, steps = zip(*found)
            return pa.RecordBatch.from_arrays(
                [pa.array([d[0] for d in documents_], key_field), pa.array(starts, pa.int64()),
                 pa.array([len(i) // ID_BYTES for i in ids], pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([d[1] for d in documents_], pa.int64()), pa.array([first + s for s in sequences], pa.int64()),
                 pa.array(offsets, pa.int64()), pa.array([first + s for s in steps], pa.int64())],
                names=["_key", "start", "length", "ids", "doc_tokens", "sequence_id", "offset", "step_id"])

        for row in rows(chained(), Packer()):
            out.append(row)
            if len(out) == 4096:
                yield table(out)
                out = []
        if out:
            yield table(out)

    return chosen.mapInArrow(pack, f"_key {key_type}, {PIECE_FIELDS}").withColumnRenamed("_key", key)


def pack_corpus(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place, length and checksum of every packed piece of the documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = pack_documents(spark.read.parquet(f"{root}/documents.parquet"), os.path.join(folder, VOCABULARY))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset", "step_id")
