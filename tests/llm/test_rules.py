from collections import Counter

import re

from ecoledger.llm import rules

# Made-up texts with one fault each.
PLAIN = " ".join(f"word{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(120)).replace("word", "")
FAULTS = {"symbols": " ".join(w + "###" for w in PLAIN.split()), "capitals": " ".join(w.upper() + "!!" for w in PLAIN.split()),
          "tables": PLAIN.replace(" ", " | ")}


def slow_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if seen[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(line in lines[:i] for i, line in enumerate(lines)), len(repeated))


def test_counts_match_a_plain_reading():
    for text in ["", " \n\n", "a b c a b c", "a a a a", "x\x85y\xa0z é\u2003w", "l\nl\n l\nl\r\n\n", "<a|b> #1 a b\tc a b c\nd", *FAULTS.values()]:
        assert rules.text_stats(text)[:5] == slow_counts(text)


def test_faulty_texts_go_and_good_ones_stay(spark):
    rows = [(i, PLAIN + f" t{i}", "good", True) for i in range(80)]
    rows += [(1000 + i, text + " a" * (i % 3), name, True) for name, text in FAULTS.items() for i in range(6)]
    rows += [(2000, None, "short", None), (2001, "too short", "short", None), (None, PLAIN, "good", None),
             (7, PLAIN + " t7", "good", True), (2002, "same words here " * 50, "repeats", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind string, n_words boolean")
    judged = rules.with_quality_probability(rules.with_text_stats(docs)).select("kind", rules.kept().alias("kept")).collect()
    assert len(judged) == len(rows)
    assert all(r["kept"] == (r["kind"] == "good") for r in judged)
    assert rules.with_quality_probability(rules.with_text_stats(docs.limit(0))).count() == 0


def test_a_rule_that_misfires_loses_weight():
    # The second rule reports a fault on a third of the texts that the first finds sound.
    chances = rules.fit_votes([((1, 0, 0), 600), ((1, -1, 0), 300), ((-1, 0, -1), 80), ((0, -1, 0), 5)])
    assert chances[1, -1, 0] > 0.5 > chances[-1, 0, -1]
