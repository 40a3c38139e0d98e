import random

import numpy as np

from tripflow.llm import grades, languages, toxicity
from tripflow.llm.grams import gram_buckets, labelled_sample

LABELS = "doc_id long, toxic int, quality int"


def made_up_documents(n, seed=0):
    """Invented texts; label 1 has some of a few rude words, grades differ by their filler."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        toxic, grade = int(rng.random() < 0.3), rng.randrange(3)
        words = [f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.choice('lmnrs')}{rng.choice('aeiou')}" for _ in range(60)]
        words += rng.choices(["zzkrit", "qwoxel", "vruppish"], k=4 * toxic) + ["junk%%%", "plainly", "excellent"][grade:grade + 1] * 8
        rng.shuffle(words)
        rows.append((i, " ".join(words), toxic, grade))
    return rows


def test_toxic_texts_and_unseen_misspellings(spark):
    rows = made_up_documents(800)
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _, _ in rows] + [(9001, None, 0.0), (9002, "", 0.0), (None, "x", 0.0)], "doc_id long, text string, score double")
    labels = spark.createDataFrame([(i, y, 1) for i, _, y, _ in rows] + [(None, 1, 1), (5, None, None)], LABELS)
    found = {r.doc_id: r for r in toxicity.toxicity_scores(docs, labels).collect()}
    assert len(found) == len(rows) + 3 and all(0 <= r.score <= 1 for r in found.values())
    hidden = [(found[i].predicted, y) for i, _, y, _ in rows if found[i].held_out]
    assert 150 < len(hidden) < 250 and np.mean([p == y for p, y in hidden]) > 0.95
    weights, bias = toxicity.fit([t for _, t, _, _ in rows], [y for _, _, y, _ in rows])
    misspelt, clean = (weights[gram_buckets(t)].mean() for t in ("bala zzkriit qwoxxel", "bala mene dusa"))
    assert misspelt > clean
    assert {r.score for r in toxicity.toxicity_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_expected_grades_follow_the_order(spark):
    rows = made_up_documents(600, 1)
    docs = spark.createDataFrame([(i, t) for i, t, _, _ in rows] + [(9001, None)], "doc_id long, text string")
    graded = spark.createDataFrame([(i, g) for i, _, _, g in rows if i < 400], "doc_id long, grade int")
    found = {r.doc_id: r for r in grades.expected_grades(docs, graded).collect()}
    means = [np.mean([found[i].expected_grade for i, _, _, g in rows if i >= 400 and g == k]) for k in range(3)]
    assert means[0] < 0.5 < 0.7 < means[1] < 1.3 < 1.5 < means[2]
    assert np.mean([found[i].kept == (g > 0) for i, _, _, g in rows if i >= 400]) > 0.95
    assert grades.expected_grades(docs, graded.limit(0)).filter("kept or expected_grade != 0").count() == 0


def test_language_from_text_host_and_markup(spark):
    # Two invented languages.
    rng = random.Random(4)
    word = {"aa": lambda: "".join(rng.choices(["lo", "mi", "ra"], k=3)), "bb": lambda: "".join(rng.choices(["krt", "usk", "zop"], k=2))}
    text = lambda lang, n: " ".join(word[lang]() for _ in range(n))
    docs = spark.createDataFrame([(i, text(g, 50), g) for i in range(40) for g in [("aa", "bb")[i % 2]]] + [(99, "x", None)], "doc_id long, text string, lang string")
    page = lambda lang, says, n: f"<html lang='{says}'><script>var zopusk = 'krtzop'</script><p>{text(lang, n)}</p></html>"
    rows = [(i, f"https://a{i % 3}.site.org/p{i}", page("aa", "aa", 30)) for i in range(30)]
    rows += [(100 + i, f"https://b{i % 3}.other.org/p{i}", page("bb", "bb", 30)) for i in range(30)]
    rows += [(200, "https://b1.other.org/empty", "<html></html>"), (201, "https://new.site.org/", None), (202, None, page("bb", "aa", 30)),
             (203, None, None), (204, "https://b1.other.org/x", "<html lang=bb></html>"), (None, "https://a1.site.org/", page("aa", "aa", 9))]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], "page_id long, url string, html string, lang string")
    found = {r.page_id: r for r in languages.page_languages(pages, docs).collect()}
    assert len(found) == len(rows)
    assert all(found[i].language == "aa" for i in [*range(30), 201, None])
    assert all(found[i].language == "bb" for i in [*range(100, 130), 200, 202, 204])
    assert found[200].text_language is None and found[203].language in ("aa", "bb")
    assert languages.page_languages(pages.limit(0), docs).count() == 0
    assert languages.page_languages(pages, docs.limit(0)).filter("language is null").count() == len(rows)


def test_repeated_documents_take_one_place_in_the_sample(spark):
    docs = spark.createDataFrame([(1, "copied")] * 500 + [(k, f"text {k}") for k in range(2, 12)], "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in range(1, 12)], "doc_id long, label int")
    sample = [tuple(r) for r in labelled_sample(docs.coalesce(1), labels, 11).collect()]
    assert sorted(sample) == sorted([("copied", 1), *((f"text {k}", k % 2) for k in range(2, 12))])
