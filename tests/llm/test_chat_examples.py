"""Chat examples hold every turn and train on every reply exactly once."""

import hashlib
import random
from collections import defaultdict

from estrela.llm.chat_examples import chat_digests, chat_examples

SCHEMA = "conv_id bigint, turn bigint, role string, text string, chars string, example string"

# Made-up turns; the pieces imitate the marks between turns.
PIECES = ["### ", "#", "</turn>", "</turn>\n", "\\", "\\n", ": ", ":", " ", "\n", "assistant", "user", "é🙂", "$1", "<", ""]


def _rows():
    random.seed(2)
    rows = []
    for conv in range(60):
        for turn in range(random.randint(1, 9)):
            role = random.choice(["user", "assistant", "assistant", "system", None, "a: b\n", "x:", "\\"])
            text = random.choice([None, "".join(random.choice(PIECES) for _ in range(random.randint(0, 12)))])
            rows.append((conv, turn, role, text, "c", "e"))
    return rows + rows[:3] + [(100, turn, "assistant" if turn % 2 else "user", "word " * turn, "", "") for turn in range(150)] + [
        (None, 1, "user", "hello", "", ""), (None, None, "assistant", "first", "", "")]


def test_turns_and_replies_read_back_exactly(spark):
    turns = defaultdict(list)
    for conv, turn, role, text, *_ in _rows():
        turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    expected = {}
    for conv, said in turns.items():
        said.sort()
        whole, replies = "".join(f"{r}\n{t}\n" for *_, r, t in said), "".join(t for *_, r, t in said if r == "assistant")
        expected[conv] = (len(said), hashlib.sha256(whole.encode()).hexdigest(), len(replies), hashlib.sha256(replies.encode()).hexdigest())
    found = chat_digests(chat_examples(spark.createDataFrame(_rows(), SCHEMA))).collect()
    assert len(found) == len(expected)
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == expected


def test_each_reply_is_trained_on_after_all_turns_before_it(spark):
    rows = [(1, 2, "assistant", "A"), (1, 1, "user", "### hi"), (1, 3, "user", "B"), (1, 4, "assistant", "C"), (1, 5, "user", "D")]
    found = chat_examples(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).orderBy("example").collect()
    first = "### user: #\\## hi</turn>\n### assistant: A</turn>\n"
    second = first + "### user: B</turn>\n### assistant: C</turn>\n"
    assert [(r.example, r.last, r.text, r.text[r.loss_start:r.loss_end]) for r in found] == [
        (2, False, first, "A"), (4, False, second, "C"), (5, True, second + "### user: D</turn>\n", "")]


def test_no_conversations_give_no_examples(spark):
    assert chat_digests(chat_examples(spark.createDataFrame([], SCHEMA))).count() == 0
