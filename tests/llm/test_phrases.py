"""Phrase collocations against a count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np

from voltcast.llm import phrases

rng = random.Random(3)
# A control character and accents are parts of words.
WORDS = ["Alder", "birch", "été", "x", "The", "of", "größe", "\x00z", "cedar"]
GAPS = [" ", " ", " ", " ", "  ", "\t", ", ", ". ", "\n"]
ROWS = [(rng.choice(["en", "fr", None, "und"]),
         "".join(rng.choice(WORDS) + rng.choice(GAPS) for _ in range(rng.randint(0, 80))))
        for _ in range(300)] + [("en", None), (None, None), ("de", ""), ("en", " . ")]
ROWS += ROWS[:20]


def expected(min_count: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in ROWS:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").replace("A", "a").replace("T", "t")):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for k in range(1, 6):
                counts[lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        found = {p: a for p, a in own.items() if len(p) > 1 and a >= min_count}
        rows = []
        for p, a in found.items():
            if any(len(q) > len(p) and b >= a and f" {' '.join(p)} " in f" {' '.join(q)} " for q, b in found.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, nth, p.decode(), -a, left, right, totals[lang], -score)
                for nth, (score, a, p, left, right) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_match_a_full_count(spark):
    docs = spark.createDataFrame([(*r, 1, "kept") for r in ROWS], "lang string, text string, n int, phrase string")
    want = expected(12, 50)
    assert len(want) > 50
    # One trie for all, then a handful of words and phrases at a time.
    for sent in (phrases.MAX_SENT, 25):
        assert sorted(map(tuple, phrases.collocations(docs, 50, 12, max_sent=sent).collect())) == want
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_trie_follows_exactly_the_given_transitions():
    own = np.random.default_rng(2)
    pairs = np.unique(own.integers(1, 300, (4000, 2)), axis=0)
    child = np.arange(len(pairs)) + 300
    trie = phrases.Trie(pairs[:, 0], pairs[:, 1], child)
    states, words = np.meshgrid(np.arange(300), np.arange(320))
    want = np.zeros((300, 320), int)
    want[pairs[:, 0], pairs[:, 1]] = child
    assert (trie.step(states.ravel(), words.ravel()) == want.T.ravel()).all()


def test_documents_give_ranked_phrases(spark, tmp_path):
    text = "new york is far; new york is near. " * 120
    spark.createDataFrame([(1, text, None)], "doc_id long, text string, lang string").write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = phrases.document_collocations(spark, str(tmp_path)).collect()
    assert [r.phrase for r in rows] == ["new york is", "new york is far", "new york is near"]
    assert rows[1].asDict() == {"lang": "und", "rank": 2, "phrase": "new york is far", "a": 120, "l": 240, "r": 120,
                                "n": 960, "score": 4000}
