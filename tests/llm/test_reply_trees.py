"""Reply trees against walking them in plain Python, and exact round trips of formatted conversations."""

import hashlib

import pytest
from pyspark.sql import functions as F

from costsplit.llm.jobs import formatted_conversations
from costsplit.llm.reply_trees import escape, format_reply_trees, formatted_text, read_turns, unescape

MESSAGES = "tree long, node long, parent long, role string, text string, score double"
# Chat turns made up for the test, with strings that look like the template's own marks.
TEXTS = ["hi", "", None, "<|end|>\n", "<\\|end|>", "a<", "|b<\\\\", "<|turn|>assistant<|text|>x", "\\### Assistant: </turn> ok", "é\U0001f600\n\n"]


def test_branches_are_ranked_and_kept_whole(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", 5.0), (1, 4, 2, "user", "c", None),
            (1, 5, 2, "user", "d", 2.0), (2, 1, 9, "user", "alone", 1.0)]
    messages = spark.createDataFrame(rows, MESSAGES)
    result = format_reply_trees(messages).select("tree", "branch", "score", read_turns(formatted_text(F.col("parts"))).alias("turns")).collect()
    found = {(r.tree, r.branch): (r.score, "".join(t.text for t in r.turns)) for r in result}
    assert found == {(1, 1): (5.0, "qb"), (1, 2): (3.0, "qad"), (1, 3): (1.0, "qac"), (2, 1): (1.0, "alone")}
    assert format_reply_trees(messages, branches=1).count() == 2
    circle = messages.union(spark.createDataFrame([(3, 1, 2, "user", "x", 0.0), (3, 2, 1, "user", "y", 0.0)], MESSAGES))
    with pytest.raises(ValueError, match="ancestors"):
        format_reply_trees(circle)


def test_escaping_is_reversible(spark):
    frame = spark.createDataFrame([(t,) for t in TEXTS if t is not None], "text string").withColumn("safe", escape(F.col("text")))
    for row in frame.withColumn("back", unescape(F.col("safe"))).collect():
        assert row.back == row.text and "<|" not in row.safe


def test_conversations_read_back(spark):
    rows = [(c, t, r, TEXTS[(c + t) % 10]) for c in range(10) for t, r in enumerate(["system", "user", "assistant", None, "assistant"])]
    rows += [(50, t, "assistant", str(t)) for t in range(300)] + [(51, None, "user", "x"), (51, None, "user", "x")]
    result = {r.conv_id: r for r in formatted_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert len(result) == 12
    for conv, r in result.items():
        own = sorted((x for x in rows if x[0] == conv), key=lambda x: x[1] or 0)
        loss = "".join(x[3] or "" for x in own if x[2] == "assistant")
        assert r.n_turns == len(own)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
