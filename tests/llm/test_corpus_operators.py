"""Fingerprints, neighbours, archives, likelihoods and near copies against brute force on small rows."""

from __future__ import annotations

import datetime as dt
import gzip
import hashlib
import math
import re
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from stratus.llm.archives import read_archives, resolve_revisits, write_archives
from stratus.llm.components import clusters_of_keys, connected_components
from stratus.llm.fingerprints import fingerprint, likeness, with_next_row
from stratus.llm import fingerprints, jaccard_join, language_model, neighbours
from stratus.llm.jaccard_join import drop_near_copies, jaccard_groups, link_sets
from stratus.llm.language_model import count_words, fit, learn_turn, read_symbols, read_vocabulary, score_documents, score_symbols
from stratus.llm.neighbours import nearest_neighbours


def shingles(text: str | None) -> set:
    words = re.findall(r"[^ \t\n\x0b\f\r]+", (text or "").lower())
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


@pytest.fixture(scope="module")
def documents(spark):
    """Texts made up for the test: random words, edited copies, exact copies, and odd rows."""
    draw = np.random.default_rng(9)
    texts = [" ".join(draw.choice([f"w{k}" for k in range(300)], draw.integers(6, 120))) for _ in range(60)]
    for k in range(40):
        words = texts[k].split()
        words[draw.integers(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0], texts[0].upper(), "", None, " \n ", "short text", "Short  text", "short texts"]
    return spark.createDataFrame([(7 * k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, node string")


def smallest_linked(sets: dict) -> dict:
    """Per key of sets, the smallest key reachable over pairs that share three quarters, by comparing all pairs."""
    group = {k: k for k in sets}
    for a in sets:
        for b in sets:
            if a < b and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) > 0:
                low, high = sorted((group[a], group[b]))
                group = {k: low if g == high else g for k, g in group.items()}
    return group


@pytest.mark.parametrize("block", [500, 8])
def test_near_copies_are_grouped_as_by_brute_force(spark, documents, monkeypatch, block):
    # Texts made up for the test: all but the first ones share a passage; near copies of one form a large group.
    monkeypatch.setattr(jaccard_join, "BLOCK_SETS", block)
    draw = np.random.default_rng(6)
    passage = [f"p{k}" for k in range(30)]
    rows = [(r.doc_id, r.text) for r in documents.collect()]
    rows += [(1000 + k, " ".join([*passage, *(f"u{k}-{j}" for j in range(20))])) for k in range(30)]
    base = [f"c{k}" for k in range(80)]
    for k in range(40):
        words = list(base)
        words[draw.integers(80)] = f"x{k}"
        rows.append((2000 + k, " ".join(words)))
    sets = {k: shingles(t) for k, t in rows}
    group = smallest_linked(sets)
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard_groups(spark, frame).collect()}
    assert found == {k: (len(s), group[k]) for k, s in sets.items()}


def test_rows_without_or_with_repeated_ids_keep_their_links_and_documents(spark):
    # Texts made up for the test.
    one, two, three = ([f"{c}{k}" for k in range(60)] for c in "abc")
    rows = [(1, " ".join(one)), (1, " ".join(two)), (2, " ".join(two[:-1])), (None, " ".join(three)), (None, " ".join(three[:-1])),
            (3, " ".join(three[1:])), (None, " ".join([*one[:30], *three[:20]])), (None, None), (4, ""), (4, " "), (5, " ".join(one)), (5, " ".join(one))]
    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, row_key string")
    found = Counter((r.doc_id, r.component_id) for r in jaccard_groups(spark, frame).collect())
    assert found == Counter({(1, 1): 2, (2, 1): 1, (None, 3): 2, (3, 3): 1, (None, None): 2, (4, 4): 2, (5, 1): 2})
    kept = Counter((r.doc_id, r.text) for r in drop_near_copies(spark, frame).collect())
    assert kept == Counter([rows[0], rows[1], rows[5], rows[6], *rows[7:10]])
    assert drop_near_copies(spark, frame).columns == frame.columns
    assert jaccard_groups(spark, frame.limit(0)).count() == drop_near_copies(spark, frame.limit(0)).count() == 0


def test_clusters_join_nodes_that_share_keys(spark):
    rows = [(k, k // 2) for k in range(20)] + [(k, 100 + (k + 1) // 2) for k in range(10)] + [(50, 7), (60, 200)]
    found = {r.node: r.component for r in clusters_of_keys(spark, spark.createDataFrame(rows, "node long, key long")).collect()}
    assert found == {**{k: 0 for k in range(10)}, **{k: k - k % 2 for k in range(10, 20)}, 50: 14}


def test_the_tree_finds_all_links_of_a_large_block():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 1 << 62, (40, 60), dtype=np.uint64)
    sets = [np.unique(np.r_[base[k % 40][draw.random(60) < 0.93], draw.integers(0, 1 << 62, 3, dtype=np.uint64)]) for k in range(600)]
    want = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a % 40, a, 40):
            common = len(np.intersect1d(sets[a], sets[b]))
            if 100 * common >= 75 * (len(sets[a]) + len(sets[b]) - common) and want[a] != want[b]:
                low, high = sorted((want[a], want[b]))
                want = [low if w == high else w for w in want]
    assert link_sets(np.concatenate(sets), np.array([len(s) for s in sets]), 75).tolist() == want


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 130)] + [(5, k) for k in range(6, 40)] + [(50, 50), (60, 61), (61, 60)]
    found = {r.node: r.component for r in connected_components(spark, spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 100 for k in range(100, 131)}, **{k: 5 for k in range(5, 40)}, 60: 60, 61: 60}


def test_fingerprints_estimate_shared_shingles(documents, monkeypatch):
    monkeypatch.setattr(fingerprints, "RANGE_ROWS", 10)
    made = documents.drop("node").withColumn("codes", fingerprint(F.col("text")))
    pairs = with_next_row(made, "doc_id", ["doc_id", "text", "codes"]).withColumn("near", likeness("codes", "next_codes")).collect()
    ids = sorted(r.doc_id for r in pairs)
    assert {r.doc_id: r.next_doc_id for r in pairs} == dict(zip(ids, ids[1:] + ids[:1], strict=True))
    first = {r.doc_id // 7: r for r in made.collect()}
    both = made.filter("doc_id < 280").select("doc_id", "codes", "text").join(
        made.select((F.col("doc_id") - 420).alias("doc_id"), F.col("codes").alias("other"), F.col("text").alias("edited")), "doc_id")
    errors = [r.near - len(shingles(r.text) & shingles(r.edited)) / len(shingles(r.text) | shingles(r.edited))
              for r in both.withColumn("near", likeness("codes", "other")).collect()]
    assert len(errors) == 40 and abs(np.mean(errors)) < 0.05
    assert first[0].codes == first[100].codes == first[101].codes and first[102].codes == first[103].codes == []


def test_neighbours_are_the_nearest_by_cosine(spark):
    draw = np.random.default_rng(5)
    vectors = draw.standard_normal((400, 16)).astype(np.float32)
    vectors[200:260] = vectors[0]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1050, [0.0] * 16), (1100, [1.0] * 15 + [None]), (1150, [float("nan")] * 16), (1200, [1.0] * 3), (None, rows[1][1]), rows[5]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_neighbours(frame, F.col("vec_id") % 50 == 0).collect()}
    assert len(found) == 40
    wide = vectors.astype(float)
    for q in range(0, 400, 50):
        scores = (wide * wide[q]).sum(axis=1) / np.sqrt((wide ** 2).sum(axis=1)) / np.sqrt((wide[q] ** 2).sum())
        scores[q] = -2
        best = np.lexsort((np.arange(400), -scores))[:5]
        assert [found[q, k + 1][0] for k in range(5)] == best.tolist()
        assert [found[q, k + 1][1] for k in range(5)] == pytest.approx(scores[best].tolist(), abs=1e-12)


def test_neighbours_among_many_equal_vectors_and_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_CODES", 50)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 3)
    draw = np.random.default_rng(6)
    vectors = draw.standard_normal((300, 8))
    vectors[20:290] = vectors[0]
    frame = spark.createDataFrame([(k, v.tolist(), "x") for k, v in enumerate(vectors)], "vec_id long, embedding array<double>, mark string")
    found = nearest_neighbours(frame, F.col("vec_id") % 50 == 0).groupBy("query_id").agg(F.sort_array(F.collect_list("vec_id")).alias("near")).collect()
    assert {r.query_id: r.near for r in found} == {0: [20, 21, 22, 23, 24]} | {q: [0, 20, 21, 22, 23] for q in range(50, 300, 50)}
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0
    assert nearest_neighbours(frame.filter("vec_id < 3"), F.lit(True)).count() == 6


def test_archives_hold_equal_payloads_once_and_give_all_back(spark, workdir):
    # Pages made up for the test; one payload holds what separates records.
    long, tricky = "ä" * 600, "a\r\n\r\nWARC/1.1\r\n\r\n" * 90
    pages = [(1, "u", long), (2, None, long), (9, "u\r\nx", long), (3, "u", "small"), (4, "u", "small"), (5, "u", None), (6, "u", tricky), (7, "u", tricky)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("payload", F.lit(0))
    write_archives(frame, f"{workdir}/warc")
    records = read_archives(spark, f"{workdir}/warc")
    written = {dt.datetime.fromisoformat(r.record_date) for r in records.select("record_date").collect()}
    assert len(written) == 1 and abs(written.pop() - dt.datetime.now(dt.UTC)) < dt.timedelta(hours=1)
    assert {r.page_id: r.payload.decode() for r in records.filter("payload is not null").collect()} == {
        9: long, 3: "small", 4: "small", 5: "", 7: tricky}
    found = {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in resolve_revisits(records).collect()}
    original = {1: 9, 2: 9, 6: 7}
    assert found == {k: (len((h or "").encode()), hashlib.sha1((h or "").encode()).hexdigest(),
                         "revisit" if k in original else "response", original.get(k)) for k, _, h in pages}


def test_archives_compressed_record_by_record_are_read_in_full(spark, workdir):
    # Records made up for the test, as crawlers write them: each compressed on its own, responses with their HTTP header.
    def record(kind, content, block):
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nwarc-record-id:<urn:uuid:{len(block)}>\r\nContent-Type: {content}\r\nContent-Length: {len(block)}\r\n\r\n"
        return gzip.compress(head.encode() + block + b"\r\n\r\n")

    blocks = [b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"page\r\n\r\n" * k for k in range(50)]
    members = [record("warcinfo", "application/warc-fields", b"software: x\r\n"), *[record("response", "application/http; msgtype=response", b) for b in blocks]]
    folder = Path(workdir) / "crawl"
    folder.mkdir()
    (folder / "a.warc.gz").write_bytes(b"".join(members))
    rows = read_archives(spark, str(folder)).collect()
    assert [r.record_type for r in rows] == ["warcinfo"] + ["response"] * 50
    assert [bytes(r.payload) for r in rows[1:]] == [b"page\r\n\r\n" * k for k in range(50)]
    assert [r.record_id for r in rows[1:]] == [f"<urn:uuid:{len(b)}>" for b in blocks] and {r.page_id for r in rows} == {None}

    (folder / "b.warc.gz").write_bytes(gzip.compress(b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"))
    with pytest.raises(Exception, match="ends within record"):
        read_archives(spark, str(folder)).collect()


def test_likelihoods_follow_counts_and_beat_them(spark, documents):
    # Texts made up for the test: after each word only one other follows.
    ring = [f"n{k}" for k in range(30)]
    rows = [(k, " ".join(ring[(k + j) % 30] for j in range(60))) for k in range(300)] + [(300, None), (301, "never seen words"), (302, "")]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r for r in score_documents(spark, frame, F.col("doc_id") % 5 != 1).collect()}
    tokens = {k: [*(t or "").split(), None] for k, t in rows}
    counts = Counter(w for k, t in tokens.items() if k % 5 != 1 for w in t)
    total = sum(counts.values())
    for k, words in tokens.items():
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in words)
        assert found[k].base_score == pytest.approx(base) and found[k].n_known == sum(counts[w] > 0 for w in words)
        assert (found[k].n_tokens, found[k].train_tokens) == (len(words), total)
    held_out = [k for k in range(300) if k % 5 == 1]
    assert sum(found[k].score for k in held_out) > 0.5 * sum(found[k].base_score for k in held_out)


def test_the_most_frequent_words_are_shared_when_too_many_have_one_count(spark, monkeypatch):
    monkeypatch.setattr(language_model, "SHARED_WORDS", 5)
    counts = spark.createDataFrame([(k, k % 64, 200_000 + k) for k in range(20)], "word long, kind int, n long")
    vocabulary = read_vocabulary(counts)
    assert vocabulary.words.tolist() == [15, 16, 17, 18, 19] and vocabulary.total == 20 * 200_000 + 190


def test_words_are_looked_up_among_others_with_the_same_leading_bits():
    words = np.array([1, 5, 6, 9, 1 << 63, (1 << 64) - 2], np.uint64)
    known = language_model.Vocabulary(words, np.arange(6), np.arange(6), 6, 6, np.zeros(1), np.zeros(1))
    asked = np.array([9, 0, 1, 7, (1 << 64) - 1, (1 << 64) - 2, 1 << 63, 1 << 40], np.uint64)
    assert known.look_up(asked, np.zeros(8, np.int64))[1].tolist() == [3, -1, 0, -1, -1, 5, 4, -1]


def test_the_network_learns_from_all_text_without_a_sample(spark):
    # Texts made up for the test: after each word only one other follows.
    rows = [(k, " ".join(f"n{(k + j) % 30}" for j in range(60))) for k in range(300)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    found = score_documents(spark, frame, F.lit(True), sample=0).agg(F.sum("score"), F.sum("base_score")).first()
    assert found[0] > 1.02 * found[1]
    vocabulary = read_vocabulary(count_words(frame))
    symbols = read_symbols(frame, vocabulary).cache()
    assert sum(len(r.symbols) for r in symbols.collect()) == 2 * 61 * len(rows)
    start = fit(np.zeros(0, np.int64), 0, vocabulary.symbol_counts)
    run = np.frombuffer(symbols.first().symbols, np.int16).astype(np.int64)
    net = learn_turn(start, symbols, 0, 0.02, rows=8)
    before, after = (score_symbols(n, run, np.array([len(run)]), 0)[0] for n in (start, net))
    assert after > 0.7 * before


def test_averaged_weights_do_not_depend_on_how_tasks_are_grouped(spark, monkeypatch):
    draw = np.random.default_rng(3)
    rows = [(draw.integers(0, 40, 900).astype(np.int16).tobytes(),) for _ in range(5)]
    symbols = spark.createDataFrame(spark.sparkContext.parallelize(rows, 5), "symbols binary")
    start = fit(np.zeros(0, np.int64), 0, np.ones(language_model.FREQUENT + language_model.KINDS))
    together = learn_turn(start, symbols, 0, 0.02, rows=8)
    monkeypatch.setattr(language_model, "SUMMED_TASKS", 2)
    apart = learn_turn(start, symbols, 0, 0.02, rows=8)
    assert any(np.abs(a - b).max() > 1e-3 for a, b in zip(start.parts(), apart.parts(), strict=True))
    for a, b in zip(together.parts(), apart.parts(), strict=True):
        np.testing.assert_allclose(a, b, atol=1e-6)
