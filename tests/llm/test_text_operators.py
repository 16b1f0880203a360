"""Token counts, pieces, packing, quality and language on small rows, held against plain libraries."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from stratus.llm.language_id import fit_language_id, identify_languages
from stratus.llm.packing import Limits, pack, pack_documents
from stratus.llm.pieces import PieceTable, decode_pieces, encode_pieces, read_model
from stratus.llm.quality import fit_quality, score_quality
from stratus.llm.sampling import labelled_sample
from stratus.llm import token_counts, tokens
from stratus.llm.token_counts import count_tokens

# Texts made up for the tests: odd white space, accents, special strings, long words, repeats.
TEXTS = ["", None, "a", "  two  blanks\n\nand lines\t ", "it's <|endoftext|> here<|endoftext|>", "é ü ñ 🙂  x 　 y",
         "x" * 3000, "the cat sat. " * 400, "the cat sat. " * 400, "\r;\r {\r", "12345 !!! ???", "Straße ＡＢＣ é"]


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts(spark):
    rows = [(k, t, "extra", 1.5) for k, t in enumerate(TEXTS)] + [(None, "no id", None, None), (3, TEXTS[3], "again", 0.0)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, quality_score double")


@pytest.mark.parametrize("common", [0, 8, 1000])
def test_token_counts_are_the_librarys(texts, monkeypatch, common):
    from tokenizers import Tokenizer

    monkeypatch.setattr(token_counts, "COMMON", common)
    library = Tokenizer.from_file(tokenizer("byte_bpe_50k.json"))
    rows = count_tokens(texts, tokenizer("byte_bpe_50k.json")).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        n = len(library.encode(text, add_special_tokens=False))
        assert (r.n_tokens, r.n_bytes, r.over_limit) == (n, len(text.encode()), n > 512)


def test_pieces_are_the_librarys_and_decode_to_the_text(texts):
    from sentencepiece import SentencePieceProcessor

    model = read_model(tokenizer("piece_bpe_32k.model"))
    library = SentencePieceProcessor(model_proto=model)
    for r in decode_pieces(encode_pieces(texts, model), model).collect():
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.text == text and r.ids == library.encode(text) and r.restored


def test_a_vocabulary_with_probabilities_takes_the_best_path():
    table = PieceTable(read_model(tokenizer("piece_bpe_32k.model")))
    table.merges = False
    table.scores = np.random.default_rng(1).uniform(-9, -1, len(table.scores))
    score = dict(zip(table.ids.tolist(), table.scores.tolist(), strict=True))
    piece = {table.spelt[i].as_py().decode(): i for i in table.ids.tolist()}

    def best(word: str) -> float:
        sums = [0.0] + [-1e9] * len(word)
        for end in range(1, len(word) + 1):
            sums[end] = max(sums[k] + score[piece[word[k:end]]] for k in range(end) if word[k:end] in piece)
        return sums[-1]

    words = [" the", " straw", " international", "abc", " a"]
    sizes, ids = table.encode(pa.array(words, pa.large_string()))
    for word, own in zip(words, np.split(ids, np.cumsum(sizes)[:-1]), strict=True):
        assert sum(score[i] for i in own.tolist()) == pytest.approx(best(word), abs=1e-4)


def test_packing_places_every_id_once(texts):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer("word_bpe_49k.json"))
    rows = pack_documents(texts.filter("n_tokens = 'extra'").coalesce(1), tokenizer("word_bpe_49k.json"), 2, Limits(256, 5, 256), with_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
        pieces[r.doc_id].append((r.start, r.ids))
        sequences[r.sequence_id].append((r.offset, r.length))
    for k, text in enumerate(TEXTS):
        assert sum((ids for _, ids in sorted(pieces[k])), []) == [*library.encode(text or "", add_special_tokens=False).ids, 2]
    for found in sequences.values():
        assert len(found) <= 5 and sum(n for _, n in found) <= 256
        assert [at for at, _ in sorted(found)] == np.cumsum([0, *(n for _, n in sorted(found))])[:-1].tolist()


def test_chunks_are_encoded_a_few_at_a_time(monkeypatch):
    from tokenizers import Tokenizer

    monkeypatch.setattr(tokens, "ENCODED_CHUNKS", 3)
    path = tokenizer("word_bpe_49k.json")
    lengths, ids = tokens.chunk_tokens.__wrapped__(tokens.read_tokenizer(path), keep_ids=True).encode_chunks(pa.array(TEXTS[2:]))
    expected = [Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids for text in TEXTS[2:]]
    assert lengths.tolist() == [len(x) for x in expected] and ids.tolist() == sum(expected, [])


def test_packing_keeps_every_limit_and_whole_examples():
    draw = np.random.default_rng(4)
    examples = [(k, np.arange(n), int(draw.integers(0, n))) for k, n in enumerate(draw.integers(1, 90, 400).tolist())]
    limits = Limits(tokens=100, segments=4, loss_tokens=60)
    seen = set()
    for sequence in pack(iter(examples), limits, cut=False, slots=64):
        loss = sum(max(start + n - max(start, examples[key][2]), 0) for key, _, start, n in sequence)
        assert len(sequence) <= 4 and sum(x[3] for x in sequence) <= 100 and loss <= 60
        seen |= {(key, start + k) for key, _, start, n in sequence for k in range(n)}
    assert len(seen) == sum(len(ids) for _, ids, _ in examples)


@pytest.fixture(scope="module")
def marked(spark):
    """Texts made up for the test: plain ones in two invented languages, and a third of them spoilt by symbols."""
    draw = np.random.default_rng(2)
    words = {"aa": ["the", "thing", "with", "other", "that"], "bb": ["für", "schön", "auch", "nicht", "über"]}
    rows = []
    for k in range(600):
        lang = "aa" if k % 2 else "bb"
        text = draw.choice(words[lang], 40)
        rows.append((k, " ".join(w + "###" for w in text) if k % 3 == 0 else " ".join(text), lang, int(k % 3 != 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, quality int")


def test_samples_hold_a_span_of_long_texts(spark):
    # Texts made up for the test; label b is found in a very long text only.
    rows = [(1, "short", "a"), (2, "é" * 150_000, "b"), (3, None, "a")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, label string")
    found, counts = labelled_sample(frame, frame.select("doc_id", "label"), 10)
    assert found.to_pylist() == [{"doc_id": 1, "text": "short", "label": "a"}, {"doc_id": 2, "text": "é" * 50_000, "label": "b"}]
    assert counts == {"a": 2, "b": 1}


def test_quality_scores_separate_held_out_texts(marked, texts):
    weights = fit_quality(marked.drop("quality"), marked.select("doc_id", "quality"), F.col("doc_id") % 5 != 0)
    held_out = score_quality(marked.filter("doc_id % 5 = 0"), weights).collect()
    assert all((r.quality_score >= 0.5) == bool(r.quality) for r in held_out)
    odd = score_quality(texts, weights)
    assert odd.count() == texts.count() and odd.filter("quality_score between 0 and 1").count() == texts.count()
    assert score_quality(texts.limit(0), weights).count() == 0


def test_languages_of_held_out_texts_are_found(marked, texts):
    net = fit_language_id(marked, F.col("doc_id") % 5 != 0)
    held_out = identify_languages(marked.filter("doc_id % 5 = 0"), net).collect()
    assert np.mean([r.lang == r.lang_pred for r in held_out]) > 0.97
    found = {r.doc_id: (r.lang_pred, r.lang_score) for r in identify_languages(texts, net).collect()}
    assert found[0] == found[1] == found[10] == ("und", 0.0) and found[6][0] in ("aa", "bb")
