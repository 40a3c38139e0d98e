import hashlib
import random
from collections import defaultdict

from tripflow.llm import prefix_trie as pt


def brute_force(conversations):
    """All nodes of the trie of ``conversations`` (id to list of (role, text)), by definition."""
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(conv)
    rows = set()
    for node, own in members.items():
        below = [n for n in members if n[:len(node)] == node]
        children = lambda x: [n for n in members if len(n) == len(x) + 1 and n[:len(x)] == x]
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows.add((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children(node)),
                  sum(not children(n) for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def made_up(seed, n):
    """Invented dialogues that share many openings; some are copies, some have no turn."""
    rng = random.Random(seed)
    said = [("user", "hello"), ("user", ""), ("assistant", "héllo"), ("", "what?"), ("user", "a:b"), ("usera", ":b")]
    out = {0: [], 7: [("user", "alone"), *said * 30]}
    for conv in range(10, 10 + n):
        base = list(out[rng.choice(list(out))])
        out[conv] = base[:rng.randrange(len(base) + 1)] + rng.choices(said, k=rng.randrange(4))
    return out


def frames(spark, conversations):
    rows = [(c, k if k else None, role or None, text or None, "clash") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 1, "user", "of no conversation", "clash")], "conv_id long, turn long, role string, text string, depth string")
    return turns.repartition(5), spark.createDataFrame([(c,) for c in conversations], "conv_id long")


def test_nodes_equal_brute_force(spark, monkeypatch):
    conversations = made_up(1, 60)
    turns, ids = frames(spark, conversations)
    expected = brute_force(conversations)
    found = pt.conversation_trie(turns, ids).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)
    monkeypatch.setattr(pt, "TIER", 4)  # several tiers
    assert {tuple(r) for r in pt.conversation_trie(turns, ids).collect()} == expected

    spoken = {c: t for c, t in conversations.items() if t}
    assert {tuple(r) for r in pt.conversation_trie(turns).collect()} == brute_force(spoken)
    assert pt.conversation_trie(turns.limit(0)).count() == 0


def test_very_long_text_and_repeated_rows(spark):
    long = "ä" * 2_000_000
    turns = spark.createDataFrame([(1, 1, "user", long), (2, 1, "user", long), (2, 1, "user", long)], "conv_id int, turn int, role string, text string")
    assert {tuple(r) for r in pt.conversation_trie(turns).collect()} == brute_force({1: [("user", long)], 2: [("user", long)] * 2})


def test_queue_spills_and_keeps_its_order():
    rng = random.Random(3)
    queue, expected = pt.SpillingQueue(limit=7), defaultdict(list)
    for _ in range(500):
        item = (rng.randrange(60), rng.randrange(3), rng.random())
        queue.push(item)
        expected[item[:2]].append(item)
    assert len(queue.runs) > 50
    for key in sorted({(a, b) for a in range(60) for b in range(3)}):
        assert sorted(queue.pop_key(key)) == sorted(expected[key])
        if key == (20, 1):  # items may still come in for later keys
            for k in range(30):
                queue.push((40, 1, k))
                expected[40, 1].append((40, 1, k))
