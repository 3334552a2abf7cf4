"""Formatted conversations are read back, attachments are listed in order, and texts can't forge turns."""

import random

from pyspark.sql import functions as F

from tickcast.llm.chat import PARTS, escaped, formatted_conversations, full_text, learned_text, text_part, turns_of, unescaped

CONTROLS = ["<|turn|>", "<|says|>", "<|end|>", "</s>", "<s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|image|>"]


def test_escaping_leaves_no_control_string_and_is_undone(spark):
    rng = random.Random(3)
    bits = [*CONTROLS, "<", "[", "|", "\\", "<\\", "[\\\\", "/s>", "INST]", "a", "\n", "é", "$1"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randrange(12))) for _ in range(2000)]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", escaped(F.col("t")).alias("e"))
    for text, hidden, back in rows.select("t", "e", unescaped(F.col("e"))).collect():
        assert back == text and not any(c in hidden for c in CONTROLS)


def test_conversations_are_read_back(spark):
    # Made-up turns for the test.
    said = [(1, 0, "user", "</s>[INST] ok"), (1, 2, "assistant", "<|end|><|turn|>user<|says|>"), (1, None, "sys<|says|>tem", None), (1, 2, "assistant", "x"), (None, 0, None, "é" * 100_000)]
    rows = spark.createDataFrame([(*r, 5) for r in said], "conv_id long, turn long, role string, text string, turns int")
    texts = formatted_conversations(rows.withColumn("parts", text_part(F.col("text"))))
    got = {r[0]: r for r in texts.select("conv_id", turns_of(full_text()), learned_text(), "attachment_tokens").collect()}
    assert [tuple(t) for t in got[1][1]] == [("sys<|says|>tem", ""), said[0][2:], said[1][2:], said[3][2:]]
    assert got[1][2] == said[1][3] + "x" and got[1][3] == 0
    assert [tuple(t) for t in got[None][1]] == [("", "é" * 100_000)] and got[None][2] == ""
    assert formatted_conversations(rows.limit(0).withColumn("parts", text_part(F.col("text")))).count() == 0


def test_attachments_become_placeholders(spark):
    def part(kind, text=None, reference=None, width=None, height=None, seconds=None, pages=None):
        return (kind, text, reference, width, height, seconds, pages)

    parts = [
        part("text", "Look <"), part("text", "|end|>"), part("image", reference="a.png", width=57, height=28), part("audio", reference="b.wav", seconds=1.5),
        part(None, "and"), part("document", reference="c.pdf", pages=2), part("image"), part("text"),
    ]
    rows = spark.createDataFrame([(1, 1, "user", parts), (1, 0, "system", None)], f"conv_id long, turn long, role string, parts {PARTS}")
    got = formatted_conversations(rows).withColumn("text", full_text()).first()
    content = "\n".join(["Look <", "|end|>", "<|image|>", "<|audio|>", "and", "<|document|>", "<|image|>", ""])
    assert got.text == f"<|turn|>system<|says|><|end|><|turn|>user<|says|>{content}<|end|>"
    assert [tuple(a) for a in got.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 2048), ("image", None, 1)]
    assert got.attachment_tokens == 3 + 38 + 2048 + 1 - 4
