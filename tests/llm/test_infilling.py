import hashlib
import re

from ecoledger.llm import infilling


def example(doc_id, text):
    """The same example by plain string operations."""
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    name = "1:" + ("" if doc_id is None else str(doc_id))
    h = [int(hashlib.sha256(name.encode()).hexdigest()[i:i + 8], 16) for i in range(0, 32, 8)]
    a, b = sorted(x % (len(units) + 1) for x in h[:2])
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return len(units), "plain", None, None, text
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_plain_string_operations_and_restore_their_texts(spark):
    texts = ["", None, "a", "Zażółć gęślą jaźń, 42 times!", "🙂🙃 two  words\n", "<P> a mark", "ends in <", "P>start",
             "中文 text" * 50, "x" * 3000, "é", "\x00 a"]
    rows = [(i, texts[i % len(texts)]) for i in range(600)] + [(None, "no key at all"), (5, texts[5]), (5, "another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS n", "'x' AS form", "'y' AS output")
    made = infilling.fill_in_middle(docs).withColumn("back", infilling.restored("output", "form")).collect()
    assert len(made) == len(rows)
    expected = sorted(((*example(*row), row[1] or "") for row in rows), key=str)
    assert sorted(((r.n, r.form, r.prefix_chars, r.middle_chars, r.output, r.back) for r in made), key=str) == expected
    assert {r.form for r in made} == {"plain", "psm", "spm"}
    assert all(r.output_sha256 == hashlib.sha256(r.output.encode()).hexdigest() for r in made)
    assert infilling.fill_in_middle(docs.limit(0)).count() == 0


def test_units_are_found_across_chunks(monkeypatch):
    monkeypatch.setattr(infilling, "CHUNK", 4)
    text = "abcdef é 漢字abc..🙂xyz A"
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    data = text.encode()
    assert infilling.count_units(data) == len(units)
    for k in range(len(units) + 1):
        assert infilling.unit_offset(data, k) == len("".join(units[:k]).encode())
