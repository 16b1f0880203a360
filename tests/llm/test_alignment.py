"""Token alignment against walking over the tokens of each text."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import numpy as np

from stratus.llm.alignment import align_tokens
from stratus.llm.pieces import read_model
from stratus.llm.tokens import read_tokenizer


def test_alignment_is_that_of_walking_over_the_tokens(spark):
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
    a, b = Tokenizer.from_file(paths[0]), SentencePieceProcessor(model_file=paths[1])
    a.encode_special_tokens = True
    # Texts made up for the test: special strings, characters that only bytes can spell, blanks, a character that stands for a blank.
    texts = ["", None, " ", "Hello world, unbelievable!", "it's <|endoftext|> here <s>", "  two  blanks\n\nand\tlines ", "é ü 🙂 漢字 ñandú",
             "not▁restored", "x" * 500, "Straße ＡＢＣ", "same words again", "same words again"]
    words = np.random.default_rng(8).choice(["token", "ization", "antidis", "establish", "The", "42,", "naïve", "qzx"], (60, 9))
    rows = [(k, t) for k, t in enumerate(texts + ["".join(w) if k % 2 else " ".join(w) for k, w in enumerate(words)])]

    want, links, counts = {}, {}, Counter()

    def ends(tokens: list[bytes]) -> list[int]:
        return np.cumsum([len(t) for t in tokens]).tolist()

    for k, text in rows:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        spelt_a = [_bytes(a.id_to_token(i)) for i in ids_a]
        spelt_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode() for i in ids_b]
        if text is None or not b"".join(spelt_a) == b"".join(spelt_b) == (" " + text).encode():
            ids_a = ids_b = spelt_a = spelt_b = []
        at_a, at_b = ({end: j for j, end in enumerate(ends(s))} for s in (spelt_a, spelt_b))
        cuts = [(at_a[end], at_b[end]) for end in sorted(at_a.keys() & at_b.keys())]
        groups = [(ids_a[i + 1:x + 1], ids_b[j + 1:y + 1]) for (i, j), (x, y) in zip([(-1, -1), *cuts], cuts, strict=False)]
        links[k] = [(ids_a[i], ids_b[j]) for i, j in cuts]
        counts.update(links[k])
        said = ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups)
        want[k] = (len(ids_a), len(ids_b), len(groups), len(cuts), hashlib.sha256(said.encode()).hexdigest() if groups else "")
    assert want[7][0] == 0 < want[4][0]
    highest = {j: max(n for (_, y), n in counts.items() if y == j) for _, j in counts}

    frame = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_a string")
    found = align_tokens(spark, frame, read_tokenizer(paths[0]), read_model(paths[1]))
    for r in found.collect():
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.groups_sha256) == want[r.doc_id], rows[r.doc_id]
        assert r.count_sum == sum(counts[p] for p in links[r.doc_id])
        assert r.n_best == sum(counts[p] == highest[p[1]] for p in links[r.doc_id])
    assert found.count() == len(rows)
    assert align_tokens(spark, frame.limit(0), read_tokenizer(paths[0]), read_model(paths[1])).count() == 0


def _bytes(token: str) -> bytes:
    """What a byte-level token stands for: visible characters are their own bytes, others count on from U+0100."""
    hidden = [*range(33), *range(127, 161), 173]
    return bytes(hidden[ord(c) - 256] if ord(c) >= 256 else ord(c) for c in token)
