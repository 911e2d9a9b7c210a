import os
import struct

import pytest
from tokenizers import Tokenizer

from ecoledger.llm.packing import END_ID, Packer, WordEncoder, pack_documents

# Made-up texts with scripts, marks and controls that tokenizers treat in their own way.
ODD = ["", None, "İstanbul ΣΑΣ ς Ünï éa ñ. 中文 字,", "don't CAN'T 's a's. x<|endoftext|>y <s>", "a\xa0b\tc\x1cd e \x85 ½² ªº µ ß",
       "👍🏽 hi\u200dx 1234,5 ...!!!", "\x00 \ufffd ŉ ǅ", "word " * 9000, "a", "a"]


def test_encoder_gives_the_tokenizers_ids(vocabulary):
    with open(vocabulary, encoding="utf-8") as file:
        encoder = WordEncoder(file.read())
    for text in filter(None, ODD):
        ids = encoder.encode(text)
        assert list(struct.unpack(f"<{len(ids) // 4}I", ids)) == encoder.tokenizer.encode(text, add_special_tokens=False).ids


def test_every_token_is_packed_once(spark, vocabulary):
    rows = [(i, text, "extra") for i, text in enumerate(ODD)] + [(None, "no key", None)]
    rows += [(100 + i, f"text number {i} " * (i * 13 % 700), None) for i in range(150)]
    pieces = pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start string").repartition(3), vocabulary).collect()
    tokenizer, documents, sequences = Tokenizer.from_file(vocabulary), {}, {}
    for p in pieces:
        assert len(p["ids"]) == 4 * p["length"]
        documents.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"]), p["doc_tokens"]))
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for key, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        found = sorted(documents[key])
        assert b"".join(ids for _, ids, _ in found) == struct.pack(f"<{len(want)}I", *want)
        assert {n for *_, n in found} == {len(want)}
    padding = 0
    for parts in sequences.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 4096
        padding += 0 if at.bit_count() == 1 else 4096 - at
    assert padding <= 3 * 4096
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_other_tokenizers_keep_their_own_ids(spark, vocabulary):
    other = os.path.join(os.path.dirname(vocabulary), "byte_bpe_50k.json")
    with open(vocabulary, encoding="utf-8") as known, open(other, encoding="utf-8") as unknown:
        assert WordEncoder.suits(known.read()) and not WordEncoder.suits(unknown.read())
    rows = list(enumerate(text for text in ODD if text is not None))
    tokenizer, found = Tokenizer.from_file(other), {}
    for p in pack_documents(spark.createDataFrame(rows, "doc_id long, text string"), other).collect():
        found.setdefault(p["doc_id"], []).append((p["start"], bytes(p["ids"])))
    for key, text in rows:
        want = [*tokenizer.encode(text, add_special_tokens=False).ids, END_ID]
        assert b"".join(ids for _, ids in sorted(found[key])) == struct.pack(f"<{len(want)}I", *want)


@pytest.mark.parametrize("lengths", [[5000] * 3, [1] * 700, [300, 600, 1100, 2100, 4096] * 40, [4095] * 30])
def test_steps_hold_the_same_number_of_tokens(lengths):
    packer, steps = Packer(buffer_tokens=20_000, step_tokens=8192), {}
    rows = [row for i, n in enumerate(lengths) for row in packer.add(i, bytes(4 * n))] + list(packer.finish())
    for *_, ids, _, _, step in rows:
        steps[step] = steps.get(step, 0) + len(ids) // 4
    assert sum(steps.values()) == sum(lengths)
    assert sum(tokens != 8192 for tokens in steps.values()) <= 2
