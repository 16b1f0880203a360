"""Collocations against counting by hand."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from stratus.llm.phrases import collocations, split_words


def by_hand(rows: list[tuple], least: int, share: int, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 5):
                counts[lang or "und"].update(zip(*[words[i:] for i in range(k)]))
    result = []
    for lang, f in counts.items():
        kept = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        found = []
        for p, a in kept.items():
            if any(len(q) > len(p) and 100 * b >= share * a and any(q[i:i + len(p)] == p for i in range(len(q))) for q, b in kept.items()):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        result += [(lang, rank, p.decode(), -a, left, right, totals[lang], -s)
                   for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(result)


def test_collocations_are_those_counted_by_hand(spark):
    # Texts made up for the test: frequent phrases among random words, odd separators, empty and null rows.
    draw = np.random.default_rng(11)
    words = [*(f"w{k}" for k in range(12)), "New York", "new york city", "over and over and over", "É;É", "x\ty", "end.\n", "a b"]
    rows = [(" ".join(draw.choice(words, draw.integers(1, 60))), ["en", "fr", None, "und"][k % 4]) for k in range(400)]
    rows += [("", "en"), (None, "en"), ("  \n", "xx"), ("word", "en"), ("joined", "en")] + [("the same line again", "en")] * 40
    frame = spark.createDataFrame([(*r, 1.5) for r in rows], "text string, lang string, n double")
    for least, share, top in ((30, 80, 2000), (8, 50, 25)):
        found = sorted(map(tuple, collocations(spark, frame, least, share, top).collect()))
        assert found == by_hand(rows, least, share, top) and len(found) > 30
    assert collocations(spark, frame.limit(0)).count() == 0


def test_words_end_with_their_text_and_pieces_with_their_marks():
    texts = pa.array(["One two", "three", None, "", "a,b\tC", "d"])
    _, starts, ends, pieces, data = split_words(texts, np.zeros(len(texts), np.uint64))
    assert [bytes(data[a:b]).decode() for a, b in zip(starts, ends, strict=True)] == ["one", "two", "three", "a", "b", "c", "d"]
    assert (np.diff(pieces) > 0).tolist() == [False, True, True, True, False, True]
