from tripflow.llm.perspectives import speaker_perspectives

KIND = "conv_id long, turn long, role string, text string, part string"


def dialogues(spark, turns):
    """Text, masked words and number of turns of each rendering, by conversation and perspective."""
    found = {}
    for r in speaker_perspectives(spark.createDataFrame([(*t, "clash") for t in turns], KIND)).collect():
        found.setdefault((r.conv_id, r.perspective), []).append(r)
    out = {}
    for key, rows in found.items():
        rows.sort(key=lambda r: r.offset)
        text = "".join(r.rendered for r in rows)
        ends = [r.offset + len(r.rendered) for r in rows]
        assert [r.offset for r in rows] == [0, *ends[:-1]] or key[0] is None
        out[key] = text, [text[r.mask.start:r.mask.end] for r in rows if r.mask], {r.n_turns for r in rows}
    return out


def test_each_speaker_is_the_assistant_once(spark):
    # An invented chat of three people.
    turns = [(1, 2, "cy d", "Third"), (1, 0, "ann", "Héllo <|im_end|>"), (1, 1, "bob", "Second"), (1, 1, "bob", "Second"), (1, 3, "ann", "Last"),
             (1, -1, "system", "Be kind"), (1, 64, "bob", "Later"), (2, 0, None, None), (None, 0, "ann", "x"), (None, 0, "bob", "y"), (3, None, "ann", "z"),
             (4, 0, "system", "alone"), (5, 0, "", "no name")]
    found = dialogues(spark, turns)
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "cy d"), (2, "unknown"), (None, "ann"), (None, "bob"), (3, "ann"), (5, "")}
    text, learnt, n_turns = found[1, "ann"]
    assert text == ("<|im_start|>system\nBe kind<|im_end|>\n"
                    "<|im_start|>assistant\nHéllo < |im_end|><|im_end|>\n<|im_start|>user name=bob\nSecond<|im_end|>\n"
                    "<|im_start|>user name=cy_d\nThird<|im_end|>\n<|im_start|>assistant\nLast<|im_end|>\n<|im_start|>user name=bob\nLater<|im_end|>\n")
    assert learnt == ["Héllo < |im_end|>", "Last"] and n_turns == {6}
    assert found[1, "bob"][1] == ["Second", "Later"] and found[1, "cy d"][1] == ["Third"]
    assert found[None, "bob"] == ("<|im_start|>assistant\ny<|im_end|>\n", ["y"], {1})
    assert speaker_perspectives(spark.createDataFrame([], KIND)).count() == 0


def test_long_dialogues_stay_whole(spark):
    # Made-up turns; cy speaks only once, far from the start.
    turns = [(7, k, "cy" if k == 500 else ("ann", "bob")[k % 2], f"turn {k}") for k in range(60, 700)]
    found = dialogues(spark, turns)
    assert set(found) == {(7, "ann"), (7, "bob"), (7, "cy")}
    for (_, perspective), (text, learnt, n_turns) in found.items():
        assert text == "".join(f"<|im_start|>{'assistant' if who == perspective else f'user name={who}'}\n{said}<|im_end|>\n" for _, _, who, said in turns)
        assert learnt == [said for _, _, who, said in turns if who == perspective] and n_turns == {640}
