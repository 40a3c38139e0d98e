import random

import numpy as np
import pytest

from tripflow.llm import decontamination as dc
from tripflow.llm.shingles import rolling, word_hashes


def made_up(seed):
    """Invented items, and documents that hold them whole, changed a little, or changed a lot."""
    rng = random.Random(seed)
    text = lambda n: " ".join(f"v{rng.randrange(3000)}" for _ in range(n))
    items = [(i, text(rng.choice([15, 22, 40, 60, 300]))) for i in range(80)] + [(900, "only three words"), (901, ""), (902, None)]
    docs, truth = [], {}
    for i, item in items[:80]:
        words = item.split()
        docs.append((i, f"{text(rng.randrange(200))} {item}. {text(rng.randrange(200))}"))
        truth[i] = {i}
        if len(words) >= 60:  # one changed word leaves over 0.8 of the shingles
            docs.append((100 + i, " ".join([text(50), *words[:30], "changed", *words[31:], text(9)])))
            truth[100 + i] = {i}
        docs.append((500 + i, " ".join(w if k % 4 else "other" for k, w in enumerate(words))))
    docs += [(700, items[0][1]), (701, ""), (702, None), (703, "said only three words there"), (704, text(4000))]
    return items, docs, truth | {700: {0}, 703: {900}}


def test_finds_items_and_nothing_else(spark):
    items, docs, truth = made_up(1)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame([(i, t, 1.0) for i, t in docs], "doc_id long, text string, similarity double")
    rows = dc.benchmark_passages(table, benchmark).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, set()).add(r.item_id)
    assert found == truth
    assert len(rows) == sum(map(len, truth.values()))

    kept = dc.drop_contaminated(table, benchmark)
    assert kept.columns == table.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(i for i, _ in docs if i not in truth)
    assert dc.benchmark_passages(table, benchmark.limit(0)).count() == 0
    assert dc.benchmark_passages(table.limit(0), benchmark).count() == 0
    assert dc.drop_contaminated(table, benchmark.limit(0)).count() == len(docs)


def test_no_fingerprint_within_the_radius_is_missed():
    rng = np.random.default_rng(0)
    own = dc.WindowClass(16)
    own.items = [(k, rng.integers(0, 2**63, 16).astype(np.uint64)) for k in range(5)]
    own.close()
    for distance in range(dc.RADIUS + 1):
        for _ in range(200):
            flips = sum(1 << int(b) for b in rng.choice(64, distance, replace=False))
            parts = np.array([int(own.prints[2]) ^ flips], np.uint64).view(np.uint16)
            assert any(own.near[b][parts[b]] for b in range(dc.BLOCKS))


@pytest.mark.parametrize("shift", range(8))
def test_exact_copies_are_found_at_any_place(shift):
    items, _, _ = made_up(2)
    index = dc.BenchmarkBlock(items[:80], 0.8)
    for item, text in items[:80]:
        found = index.passages([" ".join(f"u{k}" for k in range(shift)) + f" {text} " + " ".join(f"z{k}" for k in range(30))])[0]
        assert found[item] == (1.0, shift) if len(rolling(word_hashes(text))) <= dc.LONGEST_WINDOW else item in found


@pytest.mark.parametrize("length", [245, 300, 484, 1000])
def test_long_items_are_compared_whole(length):
    words, other = ([f"{name}{k}" for k in range(length)] for name in "wx")
    index = dc.BenchmarkBlock([(1, " ".join(words))], 0.8)
    changed = [w if k % 60 else "changed" for k, w in enumerate(words)]
    docs = [[*other, *words, *other], words, [*other, *changed], [*other[:50], *words[-5:], *other], [*other, *words[:length * 7 // 10], *other], words[-length // 2:]]
    found = index.passages([" ".join(d) for d in docs])
    assert found[:2] == [{1: (1.0, length)}, {1: (1.0, 0)}]
    assert found[2][1][0] >= 0.8 and found[3:] == [{}, {}, {}]


def test_passages_just_over_the_threshold_are_found():
    rng = random.Random(3)
    word = lambda: f"v{rng.randrange(10**6)}"
    items = [[word() for _ in range(rng.randrange(49, 54))] for _ in range(3000)]
    index = dc.BenchmarkBlock([(k, " ".join(words)) for k, words in enumerate(items)], 0.8)
    docs = [" ".join([*(word() for _ in range(60 + k % 7)), *words[:20], "changed", *words[21:], *(word() for _ in range(60))]) for k, words in enumerate(items)]
    missed = [k for k, found in enumerate(index.passages(docs)) if k not in found]
    assert len(missed) <= len(items) // 1000


def test_an_item_alone_in_its_batch_is_found():
    rng = random.Random(4)
    items = [" ".join(f"v{rng.randrange(10**6)}" for _ in range(n)) for n in range(1, 100) for _ in range(10)]
    for item in items:
        assert dc.BenchmarkBlock([(1, item)], 0.8).passages([item]) == [{1: (1.0, 0)}]
