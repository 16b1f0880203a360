"""The jobs over a folder of tables, on small tables made up for the test, against plain step-by-step versions."""

from __future__ import annotations

import hashlib
import zlib

import numpy as np
import pytest

import corpus_pipeline
from stratus.llm import queries


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up documents: two languages, poor ones full of signs, near copies, and odd rows."""
    draw = np.random.default_rng(5)
    words = {"en": [f"the{k}ing" for k in range(80)], "de": [f"über{k}ß" for k in range(80)]}
    found = {}
    for k in range(240):
        found[k] = " ".join(draw.choice(words["en" if k % 2 else "de"], 40)) + (" $$ %% ##" * 8 if k % 6 == 0 else "")
    found |= {300: found[1] + " more", 301: found[1], 302: "", 303: None, 304: "😀a", 305: "12 34"}
    return found


@pytest.fixture(scope="module")
def folder(spark, texts, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(k, t, None if k >= 300 else "en" if k % 2 else "de", "web") for k, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{path}/documents.parquet")
    labels = [(k, int(k % 6 != 0), int(k % 6 == 0)) for k in texts if k < 300]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def fold(doc_id: int, folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % folds


def test_edited_texts_start_with_the_next_document(spark, folder, texts):
    found = {r.doc_id: r for r in queries.document_fingerprints(spark, folder).collect()}
    ids = sorted(texts)
    assert sorted(found) == ids
    for k, after in zip(ids, [*ids[1:], ids[0]], strict=True):
        text, following = texts[k] or "", texts[after] or ""
        half = len(text) // 2
        edited = text[:len(text) - half] + following[:half]
        assert (found[k].n_chars, found[k].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= found[k].near_edited <= 1 and (found[k].near_next == 1 if following == text else found[k].near_next <= 1)
    assert found[1].fingerprint == found[301].fingerprint != found[3].fingerprint


def test_classifiers_hold_out_their_folds_and_judge_them_right(spark, folder, texts):
    clear = [k for k in texts if k < 300]
    quality = {r.doc_id: r for r in queries.document_quality(spark, folder).collect()}
    assert {k: r.held_out for k, r in quality.items()} == {k: fold(k, 5) == 0 for k in texts}
    assert all(r.predicted == int(r.score >= 0.3) and 0 <= r.score <= 1 for r in quality.values())
    unseen = [k for k in clear if fold(k, 5) == 0]
    assert np.mean([quality[k].predicted == int(k % 6 != 0) for k in unseen]) > 0.9

    languages = {r.doc_id: r for r in queries.document_languages(spark, folder).collect()}
    assert {k: r.held_out for k, r in languages.items()} == {k: fold(k, 4) == 2 for k in texts}
    assert {languages[k].lang_pred for k in (302, 303, 305)} == {"und"}
    unseen = [k for k in clear if fold(k, 4) == 2]
    assert np.mean([languages[k].lang_pred == ("en" if k % 2 else "de") for k in unseen]) > 0.9


def test_the_pipeline_keeps_good_documents_once_and_packs_them(spark, folder, texts):
    packed = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in packed}
    good = {k for k in texts if k < 240 and k % 6}
    assert len(good - kept) <= 0.05 * len(good) and not kept & {300, 301, 302, 303, 305}
    assert len(kept & {k for k in texts if k < 240 and k % 6 == 0}) <= 4
    pieces = {k: sorted((r.start, r.length, r.doc_tokens) for r in packed if r.doc_id == k) for k in kept}
    assert all(sum(n for _, n, _ in p) == p[0][2] for p in pieces.values())
