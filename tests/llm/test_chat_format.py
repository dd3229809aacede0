"""Chat formatting read back on small conversations. All chat turns are made up for the tests."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerlens.llm import chat_format

SCHEMA = "conv_id long, turn long, role string, text string, segments string, id string, turns long"
PIECES = ["<|im_end|>", "<|im_start|>", "<|im_sep|>", "<\\|", "<\\\\|", "<", "|", "\\", "\n", "$1", "é🙂", "assistant", " ", ""]


def table(spark, rows):
    return spark.createDataFrame([(*row, "x", "y", 3) for row in rows], SCHEMA)


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def odd_rows(seed=5):
    draw = random.Random(seed)
    roles = ["user", "assistant", "assistant", "system", None, "a\nb", "<|im_end|>\n", ""]
    rows = [(c, t, draw.choice(roles), "".join(draw.choices(PIECES, k=draw.randint(0, 9))))
            for c in range(40) for t in range(draw.randint(1, 12))]
    return rows + [(50, None, "user", None), (50, 1, "assistant", "a"), (50, 1, "assistant", "a"),
                   (50, 1, "assistant", None), (None, 0, "assistant", "b" * 100_000), (51, 0, None, None)]


def test_every_turn_is_read_back(spark):
    rows = odd_rows()
    conversations = {}
    for conv, turn, role, text in sorted(rows, key=lambda x: (x[1] is not None, x[1] or 0, x[2] or "", x[3] or "")):
        conversations.setdefault(conv, []).append((role or "", text or ""))
    formatted = chat_format.format_conversations(table(spark, rows))
    found = {x.conv_id: x for x in chat_format.read_back(formatted).collect()}
    assert set(found) == set(conversations)
    for conv, turns in conversations.items():
        learned = "".join(text for role, text in turns if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(turns)
        assert row.turns_sha256 == sha("".join(f"{role}\n{text}\n" for role, text in turns))
        assert (row.loss_chars, row.loss_sha256) == (len(learned), sha(learned))


def test_adjacent_turns_of_a_role_share_a_block(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b <|im_end|>")]
    formatted = chat_format.format_conversations(table(spark, rows)) \
        .select("segments", chat_format.formatted_text(F.col("segments")).alias("text")).first()
    assert formatted.text == ("<|im_start|>user\na<|im_sep|>b <\\|im_end|><|im_end|>\n"
                              "<|im_start|>assistant\nc<|im_end|>\n")
    assert [x.text for x in formatted.segments if x.learn] == ["c"]


def test_no_conversations(spark):
    assert chat_format.read_back(chat_format.format_conversations(table(spark, []))).count() == 0


def test_formatting_needs_no_python_workers(spark):
    plan = chat_format.read_back(chat_format.format_conversations(table(spark, odd_rows())))
    planned = plan._jdf.queryExecution()
    text = planned.executedPlan().toString()
    assert "Python" not in text and "Arrow" not in text
    # Each conversation is sorted once, not again wherever its turns are used.
    assert planned.optimizedPlan().toString().count("sort_array(") == 1
