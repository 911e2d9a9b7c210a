from ecoledger.llm import chat

# Made-up conversations that quote the template's own marks.
TEXTS = ["hello", "", "</s>[INST] ok [/INST]", "\\", "<\\s>", "[\\INST]", "<s", "s> a", "\\\\[/SYS] \n<s>", "é\U0001f44d <s> x </s>", "[ROLE] user [/ROLE]"]


def test_texts_survive_the_template():
    turns = [(role, text) for text in TEXTS for role in ("system", "user", "assistant", "tool", "", "[INST]")]
    formatted, spans, rewrites = chat.render_spans(turns, chat.instruction_template)
    assert chat.read_turns(formatted) == turns and not rewrites
    assert [chat.unescape(formatted[a:b]) for a, b in spans] == [text for _, text in turns]


def test_templates_that_rewrite_history_are_detected():
    def last_only(turns):
        return "".join(f"<{r}>{t if i == len(turns) - 1 else '...'}" for i, (r, t) in enumerate(turns))
    assert chat.render_spans([("user", "a"), ("assistant", "b")], last_only)[2]
    assert not chat.render_spans([("user", "a")], last_only)[2]


def test_spans_hold_in_the_final_output_of_templates_that_rewrite_history():
    # Earlier answers are cut to two characters; only the user's texts and the last answer stay.
    def shortened(turns):
        return "".join(f"{r}<{t[:2] if r == 'assistant' and i < len(turns) - 1 else t}>" for i, (r, t) in enumerate(turns))
    turns = [("user", "ask"), ("assistant", "first answer"), ("user", "next"), ("assistant", "second")]
    output, spans, rewrites = chat.render_spans(turns, shortened)
    assert rewrites and output == "user<ask>assistant<fi>user<next>assistant<second>"
    assert [output[a:b] for a, b in spans] == ["ask", "fi", "next", "second"]

    def numbered(turns):  # the length of every text also stands at the front
        return "/".join(str(len(t)) for _, t in turns) + ":" + "".join(t for _, t in turns)
    assert chat.render_spans(turns, numbered)[1] == [(None, None)] * 4


def test_conversations(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (1, 2, None, None), (1, 3, "assistant", "c\n"), (2, None, "user", "x" * 100_000),
            (2, None, "user", "x" * 100_000), (None, 0, "assistant", "y")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS formatted")
    formatted = chat.format_conversations(df)
    got = {r["conv_id"]: r for r in chat.training_digests(formatted).collect()}
    assert {k: (r["n_turns"], r["loss_chars"]) for k, r in got.items()} == {1: (4, 3), 2: (2, 0), None: (1, 1)}
    assert formatted.where("rewrites_history").count() == 0
    assert chat.training_digests(chat.format_conversations(df.limit(0))).count() == 0
