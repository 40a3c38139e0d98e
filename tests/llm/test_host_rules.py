import random
import re

from tripflow.llm import host_rules as hr

KIND = "doc_id long, text string, source string, host string, kept string"


def brute_force(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
            sum(x in lines[:i] for i, x in enumerate(lines)), len(inside), len(lines))


def test_measures_equal_brute_force():
    rng = random.Random(5)
    # Invented words with odd white space, symbols and letters of several bytes.
    texts = ["", None, " \n\t", "a" * 5000, "x y z \x1c w", "é ñ#$% |\n\n \n|"]
    texts += ["".join(rng.choice(["ab", "é", "c#", "日本", "x"]) + rng.choice(["  ", " ", "\n", "\t", " ", " "])
                      for _ in range(rng.choice([5, 9, 60, 200]))) for _ in range(60)]
    for text in texts:
        assert hr.measure(text) == brute_force(text), text


def rows():
    """Made-up documents: one host mostly of symbol junk, one clean host, odd rows."""
    good = " ".join(f"word{i}" for i in range(40))
    junk = " ".join(f"w{i}##" for i in range(40))
    out = [(i, f"{good} {i}", "clean", None, None) for i in range(200)]
    out += [(1000 + i, f"{junk} {i}", "bad", None, None) for i in range(180)]
    out += [(2000 + i, f"{good} {i}", "bad", None, None) for i in range(20)]
    return out + [(3000, f"{junk} 1", "clean", None, None), (3001, None, None, None, None), (None, "", "bad", None, None),
                  (3002, good, None, None, None), (3002, good, None, None, None)]


def test_the_host_decides_how_many_failures_pass(spark):
    """The same document, with one or two soft failures, at hosts of different quality."""
    good = " ".join(f"word{i}" for i in range(40))
    one, two = " ".join(f"w{i}##" for i in range(40)), "".join(f"##\nw{i} x{i}\n" for i in range(20))
    filler = {"good": (good, good), "middling": (good, good, one), "bad": (one, one, good)}
    rows = [(f"{host} {n}", f"{text} {n}", host, None, None) for host, texts in filler.items() for n in range(300) for text in texts[n % len(texts):][:1]]
    rows += [(f"{host} one", one, host, None, None) for host in filler] + [(f"{host} two", two, host, None, None) for host in filler]
    kept = {r.doc_id: r.kept for r in hr.judge_documents(spark.createDataFrame(rows, KIND.replace("doc_id long", "doc_id string"))).collect()}
    assert [kept[f"{host} one"] for host in filler] == [True, True, False]
    assert [kept[f"{host} two"] for host in filler] == [True, False, False]


def test_soft_failures_go_with_their_host(spark):
    docs = spark.createDataFrame(rows(), KIND)
    found = hr.judge_documents(docs).collect()
    assert len(found) == len(rows())
    kept = {r.doc_id: r.kept for r in found}
    assert all(kept[i] for i in [*range(200), *range(2000, 2020), 3002])
    assert not any(kept[i] for i in range(1000, 1180))
    assert kept[3000]  # one soft failure at a good host
    assert not kept[3001] and not kept[None]
    assert all(not r.kept for r in found if r.base_failed)

    left = hr.keep_good_documents(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(r.doc_id for r in found if r.kept)
    assert hr.judge_documents(docs.limit(0)).count() == 0 == hr.keep_good_documents(docs.limit(0)).count()
