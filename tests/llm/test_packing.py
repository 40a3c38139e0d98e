import random
import struct
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tripflow.llm import packing as pk


def odd_texts():
    """Made-up texts: special marks, accents, control characters, long and empty ones."""
    rng = random.Random(2)
    texts = ["", None, " \n", "a\x1cb c\x85d é ́x <|endoftext|> don't 'S x\xa0y it's.'s end.,; no?'re ÀÉ. ŒUVRE, ﬁn ½x 12a",
             "ΟΔΟΣ Ā​ w é.", "x" * 9000]
    return texts + [" ".join(rng.choice(["The", "word,", "naïve!", "42", "übergross", "a|b"]) for _ in range(rng.choice([3, 500, 6000])))
                    for _ in range(40)]


def test_pieces_round_trip(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, piece int")
    path = pk.default_tokenizer()
    rows = pk.pack_documents(docs, path).collect()
    whole, sequences = defaultdict(list), defaultdict(list)
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids = struct.unpack(f"<{r.length}I", r.ids)
        assert r.start == len(whole[r.doc_id])
        whole[r.doc_id] += ids
        sequences[r.sequence_id].append((r.offset, r.length))
    tokenizer = Tokenizer.from_file(path)
    assert dict(whole) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= pk.SEQUENCE_TOKENS
    total = sum(map(len, whole.values()))
    assert len(sequences) <= -(-total // pk.SEQUENCE_TOKENS) + 1

    digest = {(r.doc_id, r.piece): r.ids_crc32 for r in pk.packing_digest(docs, path).collect()}
    assert digest == {(r.doc_id, r.piece): zlib.crc32(r.ids) for r in rows}
    assert pk.pack_documents(docs.limit(0), path).count() == 0


def test_crossover_keeps_every_piece_once():
    rng = np.random.default_rng(4)
    lengths = rng.integers(400, 1200, 300)
    a = pk.Packing(lengths, 2048).best_fit(rng.permutation(300).tolist())
    b = pk.Packing(lengths, 2048).best_fit(rng.permutation(300).tolist())
    child = a.crossed(b, 0.3, rng)
    assert sorted(p for pieces in child.bins for p in pieces) == list(range(300))
    assert all(lengths[x].sum() == 2048 - r >= 0 for x, r in zip(child.bins, child.room))


def test_evolution_never_packs_worse_than_best_fit():
    rng = np.random.default_rng(6)
    for seed in range(3):
        lengths = rng.integers(300, 1000, 400)
        plain = pk.Packing(lengths, 2048).best_fit(np.argsort(-lengths, kind="stable").tolist())
        first = pk.evolve(lengths, 2048, [], 0)
        again = pk.evolve(lengths, 2048, [first, pk.evolve(lengths, 2048, [], 1)], 2)
        assert again.max() <= first.max() < len(plain.bins)
