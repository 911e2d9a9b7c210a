import random

import numpy as np
import pytest

from ecoledger.llm import passages


def cleaned(rows, window):
    """Compares every window of every document."""
    words = [(float("inf") if key is None else key, (text or "").encode().split()) for key, text in rows]
    first = {}
    for key, found in words:
        for i in range(len(found) - window + 1):
            seen = tuple(found[i:i + window])
            first[seen] = min(key, first.get(seen, key))
    result = []
    for key, found in words:
        gone = set()
        for i in range(len(found) - window + 1):
            if first[tuple(found[i:i + window])] < key:
                gone.update(range(i, i + window))
        kept = [w for i, w in enumerate(found) if i not in gone]
        result.append((len(found), len(gone), b" ".join(kept).decode()))
    return sorted(result)


@pytest.mark.parametrize("window, flush", [(13, 1 << 20), (13, 50), (5, 200), (2, 1 << 20), (30, 1 << 20)])
def test_removes_what_comparing_all_windows_removes(spark, monkeypatch, window, flush):
    monkeypatch.setattr(passages, "FLUSH_ENTRIES", flush)
    monkeypatch.setattr(passages, "PART_BYTES", 4000)
    rng = random.Random(window)
    shared = [[f"s{rng.randrange(40)}" for _ in range(rng.randrange(window - 1, 3 * window))] for _ in range(12)]
    rows = []
    for key in rng.sample(range(-50, 1000), 90):
        words = []
        for _ in range(rng.randrange(6)):
            words += [f"w{rng.randrange(10 ** 6)}" for _ in range(rng.randrange(20))] + rng.choice(shared)
        rows.append((key, " ".join(words)))
    rows += [(2000 + i, rows[0][1]) for i in range(20)]
    rows += [(None, rows[1][1]), (None, rows[1][1] + " end"), (1, None), (2, " \n\t"), (3, "é x \x0b y"), (rows[2][0], rows[0][1]),
             (rows[3][0], rows[3][1]), (4000, "a " * 300), (4001, "a " * 300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS doc", "'x' AS n_words", "2 AS variant")
    found = passages.without_repeated_passages(docs, window=window).collect()
    assert sorted((r.n_words, r.n_removed, r.kept_text) for r in found) == cleaned(rows, window)
    assert sorted(map(str, (r.doc_id for r in found))) == sorted(str(key) for key, _ in rows)


def test_empty_table(spark):
    assert passages.without_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_covers_hold_both_ends_of_every_difference():
    for period, cover in passages.COVERS.items():
        held = np.isin(np.arange(period), cover)
        assert all((held & np.roll(held, shift)).any() for shift in range(period))
