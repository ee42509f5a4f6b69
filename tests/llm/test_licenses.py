from __future__ import annotations

import math
import random

from shoplens.llm.licenses import CONTAINED, NOTICES, STRETCH, NoticeIndex, cleaned, scan_licenses

DOCS = "doc_id long, text string, license string"


def test_filters_lose_no_match():
    rng = random.Random(5)
    words = sorted({w for _, t in NOTICES for w in cleaned(t).split()})
    index = NoticeIndex(NOTICES, {w: rng.randrange(100) for w in words})
    for _ in range(2000):
        base = cleaned(rng.choice(NOTICES)[1]).split()
        block = [w for w in base if rng.random() > 0.07] + rng.choices(words, k=rng.randrange(6))
        sets = [(label, set(cleaned(t).split())) for label, t in NOTICES]
        hits = [(label, n) for label, n in sets if CONTAINED * len(n) - 1e-9 <= max(
            len(n & set(block[i:i + math.ceil(STRETCH * len(n))])) for i in range(len(block)))]
        want = {label for label, n in hits if not any(n < other for _, other in hits)}
        assert {label for label, _ in index.search(block)} == want


def test_phrases_places_and_labels(rows):
    data = [(1, "Under the MIT\nLicense, or the mit-license.", None), (2, "licensed under CC BY-NC 4.0!", None), (3, None, None),
            (4, "GNU Lesser General Public License", None), (5, "the license of MIT", None), (5, "é " * 50_000, None)]
    got = {(r.doc_id, r.license.n_words): r.license for r in scan_licenses(rows(data, DOCS)).collect()}
    first = got[1, 8]
    assert (first.n_phrases, first.first_word, first.last_word, first.labels, first.score) == (2, 2, 6, ["mit"], 1.0)
    assert got[2, 7].labels == ["cc-by-nc"] and got[2, 7].phrase_labels == []
    assert got[3, 0].score == 0 and got[3, 0].first_word is None
    assert got[4, 5].phrase_labels == ["gpl"] and got[5, 4].labels == [] and got[5, 50_000].score == 0
    assert scan_licenses(rows([], DOCS)).collect() == []


def test_wrapped_notices(rows):
    data = [(1, "Some tool\n# Licensed under a Creative Commons\n# Attribution 4.0 International License\n# and more", None),
            (2, "It is licensed\r\nunder\r\nCC BY-NC\r\n4.0 " + "word " * 50, None),
            (3, "Licensed under CC BY 4.0\nNC 17 is a part number", None),
            (4, "Licensed under a Creative Commons\n\nAttribution 4.0 International License", None),
            (5, "Licensed under a Creative Commons\n" + "word " * 50 + "\nAttribution 4.0 International License", None)]
    got = {r.doc_id: r.license.labels for r in scan_licenses(rows(data, DOCS)).collect()}
    assert got == {1: ["cc-by"], 2: ["cc-by-nc"], 3: ["cc-by"], 4: [], 5: []}


def test_words_scattered_over_a_long_line_are_no_notice(rows):
    said = "Our software was released in May. The MIT press wrote under protest that a driving license is no license to speed."
    data = [(1, said, None), (2, said + " It is released under the MIT license. " + said, None),
            (3, "word " * 3000 + "licensed under CC BY-SA 4.0, " + "word " * 3000, None)]
    got = {r.doc_id: r.license.labels for r in scan_licenses(rows(data, DOCS)).collect()}
    assert got == {1: [], 2: ["mit"], 3: ["cc-by-sa"]}
