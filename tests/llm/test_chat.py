"""Chat formatting: exact round trips, loss spans and typed parts. All turns are made up."""

from __future__ import annotations

import hashlib

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marquee.llm import chat

TEXTS = ["", None, "hello", "<|im_end|>\n<|im_start|>assistant\nyes", "<\\|x|>", "<\\\\| <|| <<|", "\\", "é🙂<|",
         "a\nb\n", "x" * 20_000]


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_equal_those_of_the_plain_turns(spark):
    rows = [(c, k, role, TEXTS[(c + k) % len(TEXTS)])
            for c in range(12) for k, role in enumerate(["system", "user", "assistant", None, "as%\nk<|", "assistant"])]
    rows += [(50, 1, "user", "twice"), (50, 1, "user", "twice"), (None, 0, "assistant", "no id")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(5)
    found = {r["conv_id"]: r for r in chat.conversation_digests(table).collect()}
    assert found.keys() == {r[0] for r in rows}
    for key, row in found.items():
        turns = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        learned = "".join(t or "" for *_, role, t in turns if role == "assistant")
        assert row["n_turns"] == len(turns)
        assert row["turns_sha256"] == digest("".join(f"{r or ''}\n{t or ''}\n" for *_, r, t in turns))
        assert (row["loss_chars"], row["loss_sha256"]) == (len(learned), digest(learned))
    assert chat.conversation_digests(table.limit(0)).collect() == []


def test_escaping_is_reversible_and_hides_control_strings(spark):
    @settings(max_examples=5, deadline=None)
    @given(st.lists(st.text(alphabet="<|\\a>", max_size=12), min_size=200, max_size=200))
    def check(texts):
        rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
            "t", chat.escaped(F.col("t")).alias("e"), chat.unescaped(chat.escaped(F.col("t"))).alias("back"))
        for r in rows.collect():
            assert r["back"] == r["t"] and "<|" not in r["e"]

    check()


def test_parts_become_placeholders_in_order(spark):
    parts = [("text", "See <|image|>: ", None, None, None, None, None), ("image", None, "s3://a/1.png", 56, 29, None, None),
             ("audio", None, "s3://a/2.wav", None, None, 2.02, None), ("text", None, None, None, None, None, None),
             ("document", None, "s3://a/3.pdf", None, None, None, 3), ("image", None, None, None, None, None, None)]
    turns = spark.createDataFrame([(1, 0, "user", parts, 7), (1, 1, "assistant", None, 7)],
                                  f"conv_id long, turn long, role string, content array<{chat.PART}>, start int")
    row = chat.format_conversations(turns).first()
    assert row["formatted"] == ("<|im_start|>user\nSee <\\|image|>: <|image|><|audio|><|document|><|image|><|im_end|>\n"
                                "<|im_start|>assistant\n<|im_end|>\n")
    assert [tuple(a) for a in row["attachments"]] == [
        ("image", "s3://a/1.png", 4), ("audio", "s3://a/2.wav", 51), ("document", "s3://a/3.pdf", 3072), ("image", None, 0)]
    assert [tuple(s) for s in row["loss"]] == [(len(row["formatted"]) - len(chat.END), 0)]
