"""Licence scan: named licences, and an exact set-similarity join with licence notices.

A text block is a run of words, at least twice as long as the longest notice.
Neighbouring blocks overlap by half, so every notice lies whole in one of them. A block matches a notice if it
holds at least the threshold's share of the notice's words. Words are ordered
by their frequency in the whole corpus, rarest first. A matching block must
then hold one of the notice's first words, and enough words of notices from there on,
which leaves few blocks to compare.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import with_text_columns

WORDS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
BLOCK_WORDS = 64  # more where a notice needs it
THRESHOLD = 0.9

# Names of licences, as words that stand one after the other, and their labels.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

# First sentences of public licence notices, and their labels.
NOTICES = (
    ("licensed under the apache license version 2 0", "apache-2.0"),
    ("you may not use this file except in compliance with the license", "apache-2.0"),
    ("this work is licensed under the gnu general public license version 3", "gpl-3.0"),
    ("this program is free software you can redistribute it and or modify it under the terms of the gnu general "
     "public license", "gpl"),
    ("this library is free software you can redistribute it and or modify it under the terms of the gnu lesser general "
     "public license", "lgpl"),
    ("released under the mit license", "mit"),
    ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
     "documentation files", "mit"),
    ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
     "granted", "isc"),
    ("redistribution and use in source and binary forms with or without modification are permitted provided that the "
     "following conditions are met", "bsd"),
    ("this source code form is subject to the terms of the mozilla public license v 2 0", "mpl-2.0"),
    ("licensed under cc by nc 4 0", "cc-by-nc"),
    ("licensed under cc by sa 4 0", "cc-by-sa"),
    ("this work is licensed under a creative commons attribution 4 0 international license", "cc-by"),
    ("this is free and unencumbered software released into the public domain", "unlicense"),
)
FIELDS = ("n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
          "score double, matches array<struct<label:string,first_word:int,containment:double>>")


def text_words(text: str) -> list[str]:
    return WORDS.findall(text.encode().lower().decode())  # bytes.lower() changes A-Z alone


def named_places(words: list[str], phrases: dict[str, str] = PHRASES) -> list[tuple[int, str]]:
    """(first word, label) wherever the words of a phrase stand one after the other."""
    joined, places = f" {' '.join(words)} ", []
    for phrase, label in phrases.items():
        at, counted, word = joined.find(f" {phrase} "), 0, 0
        while at >= 0:
            word, counted = word + joined.count(" ", counted, at), at
            places.append((word, label))
            at = joined.find(f" {phrase} ", at + 1)
    return places


class NoticeIndex:
    """Finds the notices that a block of words contains to the threshold's share."""

    def __init__(self, notices: Iterable[tuple[str, str]], frequency: dict[str, int], threshold: float = THRESHOLD):
        texts = [(text.split(), label) for text, label in notices]
        rarest_first = sorted({w for words, _ in texts for w in words}, key=lambda word: (frequency.get(word, 0), word))
        self.ranks = {word: rank for rank, word in enumerate(rarest_first)}
        self.step = max([BLOCK_WORDS // 2, *(len(words) for words, _ in texts)])
        self.notices, self.first_words = [], {}
        for number, (words, label) in enumerate(texts):
            ranks = sorted({self.ranks[word] for word in words})
            needed = math.ceil(threshold * len(ranks) - 1e-9)
            self.notices.append((frozenset(ranks), needed, label))
            for rank in ranks[:len(ranks) - needed + 1]:
                self.first_words.setdefault(rank, []).append(number)
        self.telling = {rarest_first[rank] for rank in self.first_words}

    def matches(self, words: list[str]) -> list[tuple[str, int, float]]:
        """(label, first word of the block, containment) for every block and notice that match."""
        found = []
        if self.telling.isdisjoint(words):
            return found
        for start in range(0, max(len(words) - self.step, 1), self.step):
            # Words that no notice has can't be shared, so they count neither for length nor for position.
            block = sorted(self.ranks[word] for word in self.ranks.keys() & words[start:start + 2 * self.step])
            left: dict[int, int] = {}  # the block's words from the first one shared with a notice on
            for place, rank in enumerate(block):
                for number in self.first_words.get(rank, ()):
                    left.setdefault(number, len(block) - place)
            for number, most in sorted(left.items()):
                notice, needed, label = self.notices[number]
                shared = len(notice.intersection(block)) if most >= needed else 0
                if shared >= needed:
                    found.append((label, start, shared / len(notice)))
        return found


def word_frequencies(documents: DataFrame, words: Iterable[str], text: str = "text") -> dict[str, int]:
    """How often each of ``words`` occurs in all texts."""
    wanted = frozenset(words)

    @F.pandas_udf("map<string,long>")
    def count(texts: pd.Series) -> pd.Series:
        found = Counter()
        for content in texts:
            found.update(word for word in text_words(content or "") if word in wanted)
        return pd.Series([dict(found)] + [{}] * (len(texts) - 1))

    counted = documents.select(F.explode(count(text)).alias("word", "n"))
    return {row["word"]: row["n"] for row in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


def scan_licences(documents: DataFrame, notices: tuple = NOTICES, text: str = "text") -> DataFrame:
    """Add the columns ``FIELDS`` to every document.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of named
    licences; ``matches`` lists the blocks that contain a notice. ``labels``
    joins both. ``score`` is 1 for a named licence, otherwise the highest containment, or 0.
    A null text counts as empty. ``notices`` is a short list of short texts.
    """
    index = NoticeIndex(notices, word_frequencies(documents, {w for words, _ in notices for w in words.split()}, text))

    def scan(content: str) -> tuple:
        words = text_words(content)
        places, matches = named_places(words), index.matches(words)
        base = sorted({label for _, label in places})
        starts = [start for start, _ in places]
        return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(base),
                ",".join(sorted({*base, *(label for label, *_ in matches)})),
                1.0 if places else max((share for *_, share in matches), default=0.0),
                [{"label": m[0], "first_word": m[1], "containment": m[2]} for m in matches])

    return with_text_columns(documents, text, scan, FIELDS)


def scan_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Licences named or quoted in every document."""
    documents = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return scan_licences(documents).drop("text", "matches")
