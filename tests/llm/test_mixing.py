import random
import re
from collections import Counter, defaultdict

from tripflow.llm import mixing

KIND = "doc_id long, text string, source string, size string, target int"


def made_up():
    """Invented documents of seven sources, with odd rows."""
    rng = random.Random(2)
    rows = [(k, " ".join(["wörd"] * rng.choice([1, 5, 40, 300])), rng.choice(["a", "b", "c", "é", "Z", "", None]), "clash", 1) for k in range(900)]
    rows += [(9000, None, "a", None, None), (9001, " \n\t", "b", None, None), (9002, None, "no words", None, None), (9003, "x y z", "tiny", None, None)]
    return rows + [(None, "of no id", "a", None, None)] * 3 + [(9004, "repeated row", "b", None, None)] * 70 + [(9005, "long " * 300_000, "c", None, None)]


def brute_force_targets(sizes, weights, most):
    """Share by weight; whatever is over a source's limit goes to the rest, until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    total, held = sum(sizes.values()), {}
    while True:
        rest = [s for s in order if s not in held]
        share = (total - sum(held.values())) / sum(weight[s] for s in rest)
        over = [s for s in rest if weight[s] * share > most * sizes[s]]
        if not over:
            return held | {s: weight[s] * share for s in rest}
        held |= {s: most * sizes[s] for s in over}


def test_targets_and_taken_words(spark):
    rows = made_up()
    docs = spark.createDataFrame(rows, KIND)
    found = mixing.mix_documents(docs).collect()
    words = lambda text: len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    assert Counter((r.doc_id, r.source, r.size) for r in found) == Counter((i, s, words(t)) for i, t, s, _, _ in rows)
    sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
    for r in found:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        largest[r.source] = max(largest[r.source], r.size)
        assert r.taken == r.size * r.copies and 0 <= r.copies <= 3
    targets = brute_force_targets(sizes, (1, 2, 3), 3)
    assert all(abs(r.target - targets[r.source]) < 1e-6 and r.source_size == sizes[r.source] for r in found)
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6 for s in sizes)
    repeated = [r.copies for r in found if r.doc_id == 9004]
    assert max(repeated) - min(repeated) <= 1

    again = mixing.mix_documents(docs.repartition(7, "text").drop("size", "target")).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, found))
    assert mixing.mix_documents(docs.limit(0)).count() == 0
    assert {r.copies for r in mixing.mix_documents(docs.filter("text is null")).collect()} == {0}


def test_each_document_is_taken_as_often_as_wanted(spark):
    docs = spark.createDataFrame([(k, "w " * (1 + k % 9), "ab"[k % 2]) for k in range(60)], "doc_id long, text string, source string")
    taken = Counter()
    for seed in range(5):
        for r in mixing.mix_documents(docs, seed=seed).collect():
            taken[r.source, r.size > 4] += r.copies / 5
            rate = r.target / r.source_size
            assert int(rate) <= r.copies <= int(rate) + 1
    for (source, long), copies in taken.items():
        wanted = sum((2 / 3 if source == "a" else 4 / 3) for k in range(60) if "ab"[k % 2] == source and (1 + k % 9 > 4) == long)
        assert abs(copies - wanted) < 4


def test_sources_are_numbered_across_tasks(spark):
    rows = spark.range(1000).selectExpr("(id * 7919) % 1000 as n").repartition(8)
    assert all(r.n == r.number for r in mixing.numbered(rows, rows.n.asc()).collect())
