"""Documents made up for the tests, some without a key of their own."""

import pytest

pytest.importorskip("ecoledger.llm")

import corpus_pipeline

SCHEMA = "doc_id long, source string, text string"
TEXTS = [" ".join(f"{name}{i}" for i in range(200)) for name in ("ash", "birch", "cedar", "elm", "fir")]


def texts_by_key(df):
    return sorted(((r["doc_id"], r["text"]) for r in df.collect()), key=str)


def test_near_duplicates_keep_one_document_of_every_group(spark):
    ash, birch, cedar, elm, fir = TEXTS
    rows = [(None, "s", ash), (None, "s", ash.upper()), (None, "s", birch), (None, "s", cedar), (7, "s", cedar), (9, "s", cedar),
            (3, "s", elm), (3, "s", fir), (3, "s", fir)]
    got = texts_by_key(corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, SCHEMA), ""))
    assert [(key, text.lower()) for key, text in got] == sorted(
        [(None, ash), (None, birch), (7, cedar), (3, elm), (3, fir)], key=str)


def test_mix_counts_documents_with_missing_and_repeated_keys_by_themselves(spark):
    rows = [(None if i % 2 else 5, "s", f"n{i} " + "word " * (i % 40)) for i in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    words = {text: len(text.split()) for _, _, text in rows}
    got = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert abs(sum(len(r["text"].split()) for r in got) - 1.5 * sum(words.values())) <= max(words.values()) / 2
    copies = {text: sum(r["text"] == text for r in got) for text in words}
    assert sum(n in (1, 2) for n in copies.values()) >= len(rows) - 1
    assert {copies[text] for key, _, text in rows if key is None} >= {1, 2}


def test_whole_run_with_odd_rows_and_clashing_columns(spark, tmp_path):
    good = [(i, "s", " ".join("".join(chr(97 + n) for n in (k % 26, k // 26, i % 26, i // 26)) for k in range(200))) for i in range(60)]
    odd = [(100, "s", None), (101, None, ""), (None, "t", "### | " * 100), (102, "t", "same words " * 100)]
    names = ("size", "taken", "score", "n_words", "good_probability", "fingerprint")
    docs = spark.createDataFrame(good + odd, SCHEMA).selectExpr("*", *[f"doc_id AS {name}" for name in names])
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(103)], "doc_id long, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        assert all(r["text"] == texts[r["doc_id"]] and {r[n] for n in names} == {r["doc_id"]} for r in kept.collect()), name
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0, name
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert packed and {r["doc_id"] for r in packed} <= set(range(60))
