"""Toxicity scores on held-out texts, and on odd ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm import toxicity
from stratus.llm.toxicity import fit_toxicity, score_toxicity, split_words, windows


@pytest.fixture(scope="module")
def marked(spark):
    """Texts made up for the test: every fourth has forms of an invented insult among plain words."""
    draw = np.random.default_rng(2)
    plain = ["".join(draw.choice(list("abcdefgh"), draw.integers(2, 7))) for _ in range(400)]
    rows = []
    for k in range(800):
        text = draw.choice(plain, draw.integers(5, 300)).tolist()
        if k % 4 == 0:
            for at in range(0, len(text), 40):
                text[at] = "zorgl" + str(draw.choice(plain))
        rows.append((k, " ".join(text), int(k % 4 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_new_forms_of_insults_are_found_in_held_out_texts(spark, marked):
    net = fit_toxicity(marked.drop("toxic"), marked.select("doc_id", "toxic"), F.col("doc_id") % 5 != 0)
    held_out = score_toxicity(marked.filter("doc_id % 5 = 0"), net).collect()
    assert np.mean([(r.toxicity >= 0.5) == bool(r.toxic) for r in held_out]) > 0.97

    # One insult near the end of a very long text counts as well.
    long = "abc def " * 30_000
    odd = spark.createDataFrame([(1, None, 0.5), (2, "", None), (2, " .,\n", None), (None, long, None), (4, long + "zorglab gaf zorglhh", None),
                                 (4, long + "zorglab gaf zorglhh", None)], "doc_id long, text string, toxicity double")
    found = [(r.doc_id, r.toxicity) for r in score_toxicity(odd, net).collect()]
    assert len(found) == 6 and found[0][1] == found[1][1] == found[2][1] == net.base == pytest.approx(0.25, abs=0.02)
    assert found[3][1] < 0.5 < found[4][1] == found[5][1]
    assert score_toxicity(odd.limit(0), net).count() == 0


def test_without_labels_all_texts_score_alike(marked):
    net = fit_toxicity(marked, marked.select("doc_id", F.lit(0).alias("toxic")), F.lit(True))
    assert score_toxicity(marked, net).agg(F.max("toxicity")).first()[0] < 0.01
    empty = fit_toxicity(marked, marked.select("doc_id", F.lit(None).cast("int").alias("toxic")), F.lit(True))
    assert {r[0] for r in score_toxicity(marked, empty).select("toxicity").distinct().collect()} == {0.5}


def test_windows_overlap_and_cover_every_word():
    texts = pa.array([" ".join(f"w{k}" for k in range(n)) for n in (0, 1, 63, 64, 65, 112, 113, 500)] + ["joined"])
    words = split_words(texts)
    assert words.counts.tolist() == [0, 1, 63, 64, 65, 112, 113, 500, 1]
    first, text = windows(words)
    start = np.cumsum(words.counts) - words.counts
    for k, n in enumerate(words.counts.tolist()):
        own = first[text == k] - start[k]
        assert own.tolist() == list(range(0, len(own) * toxicity.STRIDE, toxicity.STRIDE))
        assert not n or own[-1] < n <= own[-1] + toxicity.WINDOW
