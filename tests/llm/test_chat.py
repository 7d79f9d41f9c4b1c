"""Chat formatting: an exact round trip, texts within the budget, and every learned text in one part."""

import random

from touchline.llm import chat

SCHEMA = "conv_id long, turn long, role string, text string, part string"


def _rows():
    rng = random.Random(11)
    # Chat turns made up for the test, with control strings and characters of several bytes.
    bits = ["<|im_end|>", "<|im_start|>assistant ok", "<\\|im_end|>", "<", "|", "\\", "\n", "é", "🎈", "word ", "%0A", "<|im_end|>\n"]
    rows = []
    for conv in range(40):
        roles = ["system"] * (conv % 3 == 0) + ["user", "assistant"] * rng.randint(0, 12) + ["user"] * (conv % 2)
        for turn, role in enumerate(roles):
            rows.append((conv, turn, role, "".join(rng.choices(bits, k=rng.randint(0, 60))), "x"))
    rows += [(50, 0, "assistant", None, None), (51, None, None, "no role", None), (51, 0, "a\nb%0A<|im_end|>", "", None),
             (52, 0, "system", "only", None), (53, 0, "user", "long " * 40_000, None), (53, 1, "assistant", "ok", None),
             (54, 0, "user", "twice", None), (54, 0, "user", "twice", None), (None, 0, "assistant", "no id", None)]
    return rows


def _expected(rows):
    convs = {}
    for conv, turn, role, text, _ in sorted(rows, key=lambda r: [(x is not None, x or 0) if i < 2 else (x is not None, x or "")
                                                                 for i, x in enumerate(r[:4])]):
        convs.setdefault(conv, []).append((role or "", text or ""))
    return convs


def test_round_trip_budget_and_mask(spark):
    rows, budget, history = _rows(), 300, 80
    parts = chat.format_conversations(spark.createDataFrame(rows, SCHEMA).repartition(4), budget, history).cache()
    want = _expected(rows)
    back = {r.conv_id: r for r in chat.read_conversations(parts).collect()}
    assert {k: [tuple(t) for t in r.turns] for k, r in back.items()} == want
    assert {k: r.learned for k, r in back.items()} == {k: [t for role, t in v if role == "assistant"] for k, v in want.items()}
    several = 0
    for p in parts.collect():
        pieces = p.text.split(chat.END)[:-1]
        cost = [-(-len((x + chat.END).encode()) // 4) for x in pieces]
        fresh = len(p.text[p.new_from:].split(chat.END)) - 1
        first = want[p.conv_id][0]
        assert sum(cost) <= budget or fresh == 1
        if p.part > 1:
            several += 1
            assert pieces[0].startswith(chat.START + "system") == (first[0] == "system")
            assert sum(cost[first[0] == "system":len(cost) - fresh]) <= history
        assert all(s.start >= p.new_from for s in p.loss)
    assert several > 20


def test_empty_table(spark):
    parts = chat.format_conversations(spark.createDataFrame([], SCHEMA))
    assert parts.count() == chat.read_conversations(parts).count() == 0


def test_no_python_in_the_plan(spark):
    table = spark.createDataFrame(_rows()[:9], SCHEMA)
    plan = chat.read_conversations(chat.format_conversations(table))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
