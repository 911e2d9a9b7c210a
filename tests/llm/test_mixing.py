from collections import Counter

from ecoledger.llm import mixing
from ecoledger.llm.mixing import cycled_weights, mix_sources, mixed_documents

SCHEMA = "doc_id long, text string, source string, target string"


def documents(spark):
    rows = [(i, "word " * (i % 37 + 1), "abc"[i % 3], "extra") for i in range(300)]
    rows += [(300 + i, "one two\nthree", None, "extra") for i in range(50)]
    rows += [(400, None, "a", None), (401, " \n", "b", None), (402, "", "empty", None), (None, "x y", "c", None)]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_source_meets_its_target(spark):
    docs = documents(spark)
    mix = mix_sources(docs, cycled_weights(docs)).collect()
    assert len(mix) == docs.count()
    by_source = {}
    for row in mix:
        assert 0 <= row["taken"] <= 2 * row["size"]
        by_source.setdefault(row["source"], []).append(row)
    total = sum(row["size"] for row in mix)
    targets = {s: rows[0]["target"] for s, rows in by_source.items()}
    for source, rows in by_source.items():
        assert sum(r["size"] for r in rows) == rows[0]["source_size"]
        assert abs(sum(r["taken"] for r in rows) - targets[source]) <= 1
        assert targets[source] <= 2 * rows[0]["source_size"] + 1e-6
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    again = mix_sources(docs.repartition(7), cycled_weights(docs)).collect()
    assert sorted(map(str, again)) == sorted(map(str, mix))


def test_documents_of_the_mix_are_whole(spark):
    docs = documents(spark).where("doc_id IS NOT NULL").selectExpr("*", "7 AS size", "'own' AS taken", "doc_id AS _copies")
    mix = {r["doc_id"]: r for r in mix_sources(docs.drop("size", "taken"), cycled_weights(docs)).collect()}
    mixed = mixed_documents(docs, cycled_weights(docs))
    assert mixed.columns == docs.columns
    rows, texts = mixed.collect(), {r["doc_id"]: r["text"] for r in docs.collect()}
    assert all(r["text"] == texts[r["doc_id"]] and (r["size"], r["taken"], r["_copies"]) == (7, "own", r["doc_id"]) for r in rows)
    copies = Counter(r["doc_id"] for r in rows)
    differ = [i for i, r in mix.items() if copies[i] * r["size"] != r["taken"]]
    assert len({docs_source(i) for i in differ}) == len(differ)
    assert all(abs(copies[i] * mix[i]["size"] - mix[i]["taken"]) <= mix[i]["size"] / 2 for i in differ)


def docs_source(i):
    return "abc"[i % 3] if i < 300 else i // 100


def test_only_sources_with_a_part_to_choose_rank_documents(spark, monkeypatch):
    rows = [(i, "word " * (i % 37 + 1), "small" if i < 30 else "large", "extra") for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    weights = spark.createDataFrame([("small", 50), ("large", 50)], "source string, weight int")
    kept, store = {}, mixing.stored
    monkeypatch.setattr(mixing, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    mix = mix_sources(docs, weights).collect()
    assert all(r["taken"] == 2 * r["size"] for r in mix if r["source"] == "small")
    assert [r["source"] for r in kept["coarse-cut"].withColumnRenamed("_s", "source").collect()] == ["large"]


def test_empty_table(spark):
    docs = documents(spark).limit(0)
    assert mix_sources(docs, cycled_weights(docs)).count() == 0
