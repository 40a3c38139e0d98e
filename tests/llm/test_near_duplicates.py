import random

import pytest
from pyspark.sql import functions as F

from tripflow.llm import near_duplicates as nd
from tripflow.llm.groups import connected_groups
from tripflow.llm.shingles import shingle_set

KIND = "doc_id long, text string, row_id string"


def made_up_texts():
    """Invented word lists: copies, near copies of several strengths, and unrelated texts."""
    rng = random.Random(3)
    texts = []
    for _ in range(25):
        words = [f"w{rng.randrange(4000)}" for _ in range(rng.choice([6, 40, 300]))]
        texts.append(" ".join(words))
        for edits in (0, 1, 2, 5, 9):
            changed = list(words)
            for _ in range(edits):
                changed[rng.randrange(len(changed))] = f"x{rng.randrange(10**6)}"
            texts.append(" ".join(changed))
    return texts + ["", None, "  \n", "!!", "!!", "one two", "One, two!"]


def brute_force(texts):
    sets = [set(shingle_set(t).tolist()) for t in texts]
    links = {i: set() for i in range(len(texts))}
    for i, a in enumerate(sets):
        for j, b in enumerate(sets):
            if i != j and a and b and len(a & b) >= 0.8 * len(a | b):
                links[i].add(j)
    group = {}
    for i in links:
        reach, todo = set(), [i]
        while todo:
            k = todo.pop()
            if k not in reach:
                reach.add(k)
                todo += links[k]
        group[i] = min(reach)
    return {i: len(x) for i, x in links.items()}, group


@pytest.mark.parametrize("block", [nd.BLOCK, 3])
def test_links_and_classes_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(nd, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], KIND)
    found = nd.near_duplicates(docs).collect()
    links, group = brute_force(texts)
    assert {r.doc_id: r.n_links for r in found} == links
    first = {}
    for r in sorted(found):
        first.setdefault(r.class_id, r.doc_id)
    assert {r.doc_id: first[r.class_id] for r in found} == group

    kept = nd.keep_one_per_class(docs)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert sorted(group[i] for i in ids) == sorted(set(group.values()))


def test_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f", None)] * 3 + [(1, None, None)] * 2, KIND)
    rows = nd.near_duplicates(docs).collect()
    assert sorted(r.n_links for r in rows) == [0, 0, 2, 2, 2]
    assert len({r.class_id for r in rows}) == 3
    assert nd.keep_one_per_class(docs).count() == 3
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_groups_of_a_long_chain(spark):
    links = spark.range(60).select(F.col("id").alias("a"), F.when(F.col("id") % 30 == 29, F.col("id")).otherwise(F.col("id") + 1).alias("b"))
    rows = connected_groups(links).collect()
    assert {r.node: r.group_id for r in rows} == {n: n - n % 30 for n in range(60)}
