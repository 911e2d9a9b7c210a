import math

from ecoledger.llm import licences


def test_named_places():
    words = licences.text_words("The MIT-License, mit license; CC BY 4. GNU general\npublic LICENSE apache licenses")
    assert sorted(licences.named_places(words)) == [(1, "mit"), (3, "mit"), (5, "cc-by"), (8, "gpl")]


def test_index_finds_what_comparing_all_blocks_finds():
    notice = licences.NOTICES[6][0].split()
    texts = [notice, notice[:-1], notice[:-5], notice[::-1], ["filler"] * 50 + notice + ["filler"] * 90, [], ["the"] * 200, notice * 9]
    texts += [text.split() + ["x"] * 31 for text, _ in licences.NOTICES]
    for frequency in ({}, {"the": 900, "license": 50, "permission": 3}):
        index = licences.NoticeIndex(licences.NOTICES, frequency)
        for words in texts:
            want = []
            for start in range(0, max(len(words) - 32, 1), 32):
                block = set(words[start:start + 64])
                for text, label in licences.NOTICES:
                    shared = len(block & set(text.split()))
                    if shared >= math.ceil(0.9 * len(set(text.split())) - 1e-9):
                        want.append((label, start, shared / len(set(text.split()))))
            assert sorted(index.matches(words)) == sorted(want)


def test_long_notices_are_found_wherever_they_stand():
    for length in (45, 100):
        notice = [f"w{i}" for i in range(length)]
        index = licences.NoticeIndex([(" ".join(notice), "long")], {})
        for before in range(0, 250, 7):
            found = index.matches(["filler"] * before + notice + ["filler"] * 90)
            assert max(share for *_, share in found) == 1


def test_documents(spark):
    rows = [(1, None), (2, ""), (3, "Released under the MIT License."), (4, "x " * 100_000 + licences.NOTICES[8][0]), (4, "none"),
            (None, "Apache\u00a0License is not a match, apache license is"), (5, "CC BY-NC: licensed under CC BY-NC 4.0")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'extra' AS labels")
    got = [(r["doc_id"], r["n_words"], r["n_base"], r["first_word"], r["base_labels"], r["labels"], r["score"])
           for r in licences.scan_licences(df).collect()]
    assert got == [(1, 0, 0, None, "", "", 0.0), (2, 0, 0, None, "", "", 0.0), (3, 5, 1, 3, "mit", "mit", 1.0),
                   (4, 100_021, 0, None, "", "bsd", 1.0), (4, 1, 0, None, "", "", 0.0), (None, 8, 1, 5, "apache", "apache", 1.0),
                   (5, 10, 2, 0, "cc-by", "cc-by,cc-by-nc", 1.0)]
    assert licences.scan_licences(df.limit(0)).count() == 0


def test_blocks_without_enough_words_after_the_first_shared_one_are_not_compared():
    index = licences.NoticeIndex([("a b c d e f g h i j", "x"), ("k l m n o p q r s t", "y")], {})

    class Compared(frozenset):
        def intersection(self, other):
            raise AssertionError("compared")

    index.notices = [(Compared(notice), needed, label) for notice, needed, label in index.notices]
    assert index.matches("b i j".split()) == []
    assert index.matches("a b c d e l m n".split()) == []
