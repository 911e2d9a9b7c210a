import numpy as np
import pytest

from ecoledger.llm import simhash
from ecoledger.llm.components import connected_components


def groups(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n
    for a, b in links:
        low, high = sorted((root(a), root(b)))
        parent[high] = low
    return {n: root(n) for n in nodes}


@pytest.mark.parametrize("crowded", [1, 64])
def test_links_connect_what_comparing_all_pairs_connects(spark, crowded):
    rng = np.random.default_rng(5)
    prints = {0, -1}
    for centre in rng.integers(-2 ** 63, 2 ** 63 - 1, 12):
        for _ in range(15):
            flips = rng.choice(64, rng.integers(0, 5), replace=False)
            prints.add(int(np.int64(centre) ^ np.bitwise_or.reduce(np.left_shift(np.int64(1), flips), initial=np.int64(0))))
    prints = sorted(prints)
    pairs = [(i, j) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (2 ** 64 - 1)).bit_count() <= 2]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fp long")
    links = [tuple(r) for r in simhash.near_links(nodes, crowded).collect()]
    assert groups(links, range(len(prints))) == groups(pairs, range(len(prints)))
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(pairs, "a long, b long")).collect()}
    assert found == {n: c for n, c in groups(pairs, range(len(prints))).items() if any(n in p for p in pairs)}


def test_documents_with_odd_texts(spark):
    long = " ".join(f"w{i}" for i in range(3000))
    rows = [(5, long), (3, long.upper()), (9, long + " end"), (7, None), (2, " \n"), (8, ""), (4, "one two"), (6, "one two"),
            (6, "one two"), (None, long), (1, "something else entirely")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS fingerprint", "1 AS component_id")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    component = {r["doc_id"]: r["component_id"] for r in got}
    assert component == {5: 3, 3: 3, 9: component[9], 7: 2, 2: 2, 8: 2, 4: 4, 6: 4, None: None, 1: 1}
    assert {r["fingerprint"] for r in got if r["doc_id"] in (2, 7, 8)} == {0}
    assert simhash.near_duplicates(docs.limit(0)).count() == 0


def test_chain_of_links_is_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(500, 500), (601, 600)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**{i: 0 for i in range(101)}, 600: 600, 601: 600}
