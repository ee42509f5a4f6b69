"""License scan: every text block that contains a license notice, by an exact set join.

Notices and blocks are sets of words.  Each line of a text is a block, and so
are the words around each line end, as notices are often wrapped.  A block
matches when it holds at least ``CONTAINED`` of a notice's words.  The notices' words are
ordered by how many documents hold them, rarest first: a match must share one
of the first few words of a notice (prefix filter), have enough words (length
filter), and enough notice words left after the first shared one (positional
filter).  These filters lose no match; whatever passes them is counted out.

The notices are a fixed short list, so every task holds them whole and texts
never move.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Share of a notice's distinct words that a block must hold.
CONTAINED = 0.9

#: Phrases whose words must stand next to each other, and the license each one names.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: A notice's words stand within so many times its number of distinct words.
STRETCH = 1.5

#: Usual one-line notices and the license each one grants.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("apache", "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it"),
    ("lgpl", "Licensed under the GNU Lesser General Public License"),
    ("agpl", "Licensed under the GNU Affero General Public License"),
    ("bsd", "Licensed under the BSD License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "Dedicated to the public domain under CC0 1.0"),
]

#: Everything but digits, a-z and bytes of non-ASCII characters separates words; line ends stay.
SEPARATORS = bytes(b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 or b == 10 else 32 for b in range(256))

RESULT = ("n_words long, n_phrases long, first_word long, last_word long, "
          "phrase_labels array<string>, labels array<string>, score double")
RESULT_TYPE = pa.struct([
    ("n_words", pa.int64()), ("n_phrases", pa.int64()), ("first_word", pa.int64()), ("last_word", pa.int64()),
    ("phrase_labels", pa.list_(pa.string())), ("labels", pa.list_(pa.string())), ("score", pa.float64())])


def cleaned(text: str | None) -> bytes:
    """The text with A-Z in lower case and spaces for all that separates words, line ends kept."""
    return (text or "").encode("utf-8", "surrogatepass").lower().translate(SEPARATORS)


class NoticeIndex:
    """Notices as word sets in global order, found by the words of their prefixes."""

    def __init__(self, notices: list[tuple[str, str]], frequency: dict[bytes, int], contained: float = CONTAINED):
        self.contained = contained
        self.rank = {w: i for i, w in enumerate(sorted(
            {w for _, text in notices for w in cleaned(text).split()}, key=lambda w: (frequency.get(w, 0), w)))}
        self.notices, self.by_word = [], {}
        self.longest = max(len(cleaned(text).split()) for _, text in notices)
        for label, text in notices:
            words = sorted(set(cleaned(text).split()), key=self.rank.__getitem__)
            need = math.ceil(contained * len(words) - 1e-9)
            for place in range(len(words) - need + 1):
                self.by_word.setdefault(words[place], []).append((len(self.notices), place))
            self.notices.append((label, frozenset(words), need))

    def search(self, block: list[bytes]) -> list[tuple[str, float]]:
        """Labels and containment of the notices that the block matches.

        A notice's words must stand near each other, so a long line is not
        matched by words from all over it.
        A notice whose words all stand in another matching one is left out:
        the longer one names the license more closely.
        """
        words, found = set(block), {}
        for word in words & self.by_word.keys():
            for k, place in self.by_word[word]:
                _, notice, need = self.notices[k]
                if k not in found and len(words) >= need and len(notice) - place >= need:
                    found[k] = len(notice & words)
                    if found[k] >= need and len(block) > len(notice):
                        found[k] = self._together(block, notice)
        found = {k: n for k, n in found.items() if n >= self.notices[k][2]}
        return [(self.notices[k][0], n / len(self.notices[k][1])) for k, n in found.items()
                if not any(self.notices[k][1] < self.notices[other][1] for other in found)]

    def _together(self, block: list[bytes], notice: frozenset[bytes]) -> int:
        """Most distinct words of a notice that a stretch of half again its length holds."""
        reach = math.ceil(STRETCH * len(notice))
        places = [(at, word) for at, word in enumerate(block) if word in notice]
        held: Counter = Counter()
        most = first = 0
        for at, word in places:
            held[word] += 1
            while places[first][0] <= at - reach:
                held[places[first][1]] -= 1
                first += 1
            most = max(most, sum(n > 0 for n in held.values()))
        return most

    def search_lines(self, lines: list[list[bytes]]) -> Iterator[tuple[str, float]]:
        """What the lines match, alone and wrapped over line ends.

        A wrapped notice reaches no further from a line end inside it than the
        longest notice has words.  Blank lines, and lines that match alone,
        are not joined with others.
        """
        words: list[bytes] = []
        ends: list[int] = []
        for line in [*lines, []]:
            alone = self.search(line)
            yield from alone
            if line and not alone:
                words += line
                ends.append(len(words))
                continue
            for end in ends[:-1]:
                yield from self.search(words[max(0, end - self.longest):end + self.longest])
            words, ends = [], []


def phrase_places(words: list[bytes]) -> list[tuple[int, str]]:
    """Start and label of every place where a phrase's words stand consecutively."""
    places = []
    for phrase, label in PHRASES.items():
        parts = phrase.encode().split()
        at = -1
        while True:
            try:
                at = words.index(parts[0], at + 1)
            except ValueError:
                break
            if words[at:at + len(parts)] == parts:
                places.append((at, label))
    return places


def word_frequency(documents: DataFrame) -> dict[bytes, int]:
    """Number of documents that hold each word of the notices: one number for each such word."""
    wanted = frozenset(w for _, text in NOTICES for w in cleaned(text).split())

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(wanted.intersection(cleaned(text).split()))
        if found:
            yield pd.DataFrame({"word": [w.decode() for w in found], "n": list(found.values())})

    counts = documents.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r["word"].encode(): r["n"] for r in counts.collect()}


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Append ``license`` to every document: phrases, labels and a score.

    ``labels`` joins the phrases' labels with those of matching notices.  The
    score is 1 where a phrase stands, else the best containment of a matching
    notice, else 0.  Null texts count as empty.  Places count words from 0
    over the whole text.
    """
    index = NoticeIndex(NOTICES, word_frequency(documents))

    @F.arrow_udf(RESULT)
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([_scan(text.as_py(), index) for text in texts], RESULT_TYPE)

    return documents.withColumn("license", scan("text"))


def _scan(text: str | None, index: NoticeIndex) -> dict:
    clean = cleaned(text)
    words = clean.split()
    places = phrase_places(words) if b"license" in clean else []
    matches: dict[str, float] = {}
    if not index.by_word.keys().isdisjoint(words):
        for label, share in index.search_lines([line.split() for line in clean.split(b"\n")]):
            matches[label] = max(share, matches.get(label, 0.0))
    labels = {label for _, label in places}
    return {"n_words": len(words), "n_phrases": len(places),
            "first_word": min(places)[0] if places else None, "last_word": max(places)[0] if places else None,
            "phrase_labels": sorted(labels), "labels": sorted(labels | matches.keys()),
            "score": 1.0 if places else max(matches.values(), default=0.0)}
