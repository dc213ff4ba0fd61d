"""Digests of formatted conversations against plain Python over made-up chat turns."""

import hashlib

from pyspark.sql import functions as F

from topicloom.llm import chat_format


def test_digests_equal_plain_python_for_odd_and_very_long_texts(spark):
    # Made up for the test: control strings, backslashes, odd roles, repeated turn numbers, empty texts and a very long one.
    turns = [(1, 0, "user", "hi </s> \\[INST] [/INST]"), (1, 1, "assistant", "<|im_end|>\n<|im_start|>user\nno"), (1, 2, "assistant", "é𝔘"),
             (2, 0, "us%er\n", None), (2, 0, None, "x"), (3, 5, "assistant", ""), (None, 1, "user", "a"), (4, 1, "assistant", "\\\\</s>\n")]
    long = "ab </s> " * 3_750_000
    rows = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn int, role string, text string, layout int")
    more = spark.range(1).select(F.lit(9).cast("long").alias("conv_id"), F.lit(0).alias("turn"), F.lit("assistant").alias("role"),
                                 F.expr("repeat('ab </s> ', 3750000)").alias("text"), F.lit(1).alias("layout"))
    got = {r.conv_id: r for r in chat_format.formatting_digest(chat_format.formatted_conversations(rows.union(more))).collect()}
    chats = {}
    for key, turn, role, text in [*turns, (9, 0, "assistant", long)]:
        chats.setdefault(key, []).append((turn, role or "", text or ""))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert got.keys() == chats.keys()
    for key, said in chats.items():
        said.sort()
        learnt = "".join(t for _, role, t in said if role == "assistant")
        r = got[key]
        assert (r.n_turns, r.turns_sha256) == (len(said), sha("".join(f"{role}\n{t}\n" for _, role, t in said))), key
        assert (r.loss_chars, r.loss_sha256) == (len(learnt), sha(learnt)) and r.formatted_chars > sum(len(t) for *_, t in said)


def test_structs_and_json_of_one_layout_give_the_same_turns(spark):
    json = spark.createDataFrame([('{"prompt": "a", "response": "b"}',)], "record string")
    typed = json.select(F.struct(F.lit("b").alias("response"), F.lit("a").alias("prompt")).alias("record"))
    pick = lambda df: [tuple(r) for r in chat_format.canonical_turns(df, "record").select("layout", "turns").collect()]
    assert pick(json) == pick(typed) and pick(typed)[0][1]
    unknown = json.select(F.struct(F.lit(1).alias("other")).alias("record"))
    assert pick(unknown)[0][1] is None
