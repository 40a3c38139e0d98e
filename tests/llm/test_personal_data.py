import hashlib
import random
import re

from tripflow.llm import personal_data as pd

KIND = "doc_id long, text string, found string"


def plain(text):
    """The four forms as whole patterns, on short texts."""
    out = [(0, *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [(1, *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) <= 255 for p in m[0].split("."))]
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        total = sum(int(d) if k % 2 == 0 else sum(map(int, str(2 * int(d)))) for k, d in enumerate(reversed(digits)))
        if 13 <= len(digits) <= 19 and total % 10 == 0:
            out.append((2, *m.span()))
    return out + [(3, *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15]


def test_forms_equal_brute_force():
    rng = random.Random(1)
    # Invented fragments of addresses and numbers in any order.
    bits = ["a.b", "@", "@x.org", "mail", ".", "..", "-", " ", "  ", "+", "+1", "255", "256", "001", "7", "4111 1111 1111 1111", "4111111111111111",
            "(0", ")", "é", "\n", "١", "10.0.0.1", "555-7713", "%", "0000000000000"]
    for _ in range(20000):
        text = "".join(rng.choice(bits) for _ in range(rng.choice([2, 4, 8, 14])))
        assert pd.entities(text) == plain(text), text


def test_spans_and_contexts_are_whole_words():
    # Invented names longer than any window.
    name, word = "n" * 500, "w" * 300
    (found,) = pd.mentions(f"see {name}@here now")
    assert (found["start"], found["end"], found["pattern"]) == (4, 509, None)
    assert [m["pattern"] for m in pd.mentions(f"{word} is 0171/5550199")] == [None]
    assert [m["pattern"] for m in pd.mentions(f"{word} phone is 0171/5550199")] == ["phone is"]
    rng = random.Random(2)
    for _ in range(3000):
        text = "".join(rng.choice(["a", "7", " ", "\n", "b" * 90]) for _ in range(12))
        spans = sorted(sorted(rng.sample(range(len(text) + 1), 2)) for _ in range(4))
        borders = pd.Borders(text)
        for start, end in spans:
            low, high = start, end
            while low and not text[low - 1].isspace():
                low -= 1
            while high < len(text) and not text[high].isspace():
                high += 1
            assert borders.around(start, end) == (low, high), (text, start, end)


def test_long_runs_take_linear_time():
    for text in ("a@b.c," * 10**5, "x" + "12345;" * 10**5, "a" * 10**6, "1" * 10**6, "@" * 10**5, "1 " * 10**5, "a@" * 10**5, "1." * 10**5):
        pd.mentions(text)


def test_contexts_reveal_identifiers_of_other_forms(spark):
    # Invented people; "member badge" numbers have no form of their own.
    docs = [(i, f"Hello there, my phone is +1 (555) 555-{1000 + i} thanks") for i in range(12)]
    docs += [(50, "well, my phone is 0171/5550199 thanks"), (51, "order number 99887766 shipped"), (52, None), (53, "")]
    docs += [(54, "well, my phone is 0171/5550199 thanks")]
    table = spark.createDataFrame([(i, t, "clash") for i, t in docs], KIND)
    rows = {r.doc_id: r for r in pd.personal_data_digest(table).collect()}
    assert len(rows) == len(docs)
    assert rows[50].spans == rows[54].spans == "phone:18:30" and rows[50].n_phone == 0
    assert [rows[i].spans for i in (51, 52, 53)] == ["", "", ""]
    for i, t in docs:
        said = ",".join(f"{pd.KINDS[k]}:{s}:{e}" for k, s, e in plain(t or ""))
        assert rows[i].base_sha256 == hashlib.sha256(said.encode()).hexdigest()
    assert pd.personal_data_digest(table.limit(0)).count() == 0


def test_contexts_reveal_numbers_written_in_groups(spark):
    # Invented people and numbers; the card number fails its checksum.
    docs = [(i, f"Hello there, my phone is +1 (555) 555-{1000 + i} thanks") for i in range(60)]
    numbers = ["555-867-5309", "0171 555 0199", "(0171) 555/0199", "1234 5678 9012 3456", "55501 2", "99887766"]
    docs += [(100 + k, f"well, my phone is {n}, thanks") for k, n in enumerate(numbers)]
    docs += [(200, "call 99887766 12 times"), (201, "on 10.0.0.1 99887766 runs"), (202, "in 2019 12 people"), (203, "my phone is 1 2 3 4 thanks")]
    rows = {r.doc_id: r.spans for r in pd.personal_data_digest(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert [rows[100 + k] for k in range(len(numbers))] == [f"phone:18:{18 + len(n)}" for n in numbers]
    assert [rows[k] for k in range(200, 204)] == ["phone:5:13", "ip:3:11,phone:12:20", "", ""]


def test_chains_of_contexts_are_followed_to_their_end(spark):
    # Made-up identifiers: each step shares its two contexts with the step before it, and only the first has a known form.
    rows = [(3 if step == 0 else pd.UNKNOWN, f"{step}-{k}", f"{way} {place}")
            for step, size in enumerate([729, 243, 81, 27, 9, 3]) for k in range(size)
            for place in (step - 1, step) if 0 <= place < 5 for way in ("at", "by")]
    learnt = pd.learnt_identifiers(spark.createDataFrame(rows, "kind int, value string, pattern string")).collect()
    assert {(r.value, r.kind) for r in learnt if not r.value.startswith("0-")} == {(value, 3) for kind, value, _ in rows if kind == pd.UNKNOWN}
    assert len({r.value for r in learnt}) == len(learnt)
