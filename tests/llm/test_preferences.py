from shoplens.llm.preferences import preference_examples

SCHEMA = "conv_id long, turn long, role string, text string"


def text(pieces):
    return "".join(p["text"] for p in pieces)


def test_shared_turns_become_the_prompt(spark):
    # Made-up chat turns.
    start = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi <|im_end|>")]
    chosen = spark.createDataFrame(start + [(1, 2, "assistant", "Hello!"), (1, 3, "user", None), (1, 4, "assistant", "Bye")], SCHEMA)
    rejected = spark.createDataFrame(start + [(1, 2, "assistant", "What?")], SCHEMA)
    [row] = preference_examples(chosen, rejected).collect()
    assert row["prompt"] == "<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>user\nHi < |im_end|><|im_end|>\n"
    assert text(row["rejected"]) == "<|im_start|>assistant\nWhat?<|im_end|>\n"
    assert [p["text"] for p in row["chosen"] if p["trained"]] == ["Hello!<|im_end|>", "Bye<|im_end|>"]
    assert "user\n<|im_end|>" in text(row["chosen"])


def test_odd_conversations(spark):
    # Made-up chat turns: equal ones, one on a single side, repeated rows, nulls, a prefix of the other.
    chosen = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (1, 1, "assistant", "b"), (2, 0, None, None), (3, 0, "user", "x"),
                                    (None, None, None, None)], SCHEMA)
    rejected = spark.createDataFrame([(1, 0, "user", "a"), (1, 1, "assistant", "b"), (3, 0, "user", "x"), (3, 1, "assistant", "y")], SCHEMA)
    rows = {r["conv_id"]: r for r in preference_examples(chosen, rejected).collect()}
    assert set(rows) == {1, 2, 3, None}
    assert rows[1]["prompt_turns"] == 2 and rows[1]["chosen"] == rows[1]["rejected"] == []
    assert rows[2]["prompt"] == "" and text(rows[2]["chosen"]) == "<|im_start|>user\n<|im_end|>\n" and rows[2]["rejected"] == []
    assert rows[3]["chosen"] == [] and text(rows[3]["rejected"]) == "<|im_start|>assistant\ny<|im_end|>\n"
    assert preference_examples(chosen.limit(0), rejected.limit(0)).isEmpty()
