"""Reply trees formatted and read back; the turns are made up for the test."""

import pytest
from pyspark.sql import functions as F

from tablekit.llm.chat import format_reply_trees, learned_text, parse_turns, reply_paths

SCHEMA = "tree_id int, message_id bigint, parent_id bigint, role string, text string, score double, turns int"


def test_paths_rank_and_round_trip(spark):
    odd = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|x<\\\\|", "", None, "a\n<|", "ends <", "🙂 |im_end|>\n"]
    rows = [(1, 1, None, "user", odd[0], 0.0, 0), (1, 2, 1, "assistant", odd[1], 1.0, 0), (1, 3, 1, "assistant", odd[2], 5.0, 0),
            (1, 4, 2, "user", odd[3], None, 0), (1, 5, 4, "assistant", odd[4], 2.0, 0), (2, 6, 99, "as%25\n<|sistant", odd[5], 1.0, 0),
            (2, 7, 6, "assistant", odd[6], 1.0, 0), (2, None, 6, "user", "left out", 1.0, 0)]
    rows += [(3, 100 + i, 99 + i if i else None, "assistant", f"turn {i}", 0.0, 0) for i in range(37)]
    messages = spark.createDataFrame(rows, SCHEMA)
    out = format_reply_trees(messages).select("tree_id", "leaf", "path_score", parse_turns(F.col("formatted")).alias("turns"),
                                              learned_text(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    got = {r.leaf: r for r in out.collect()}
    text = {r[1]: (r[3], r[4] or "") for r in rows}
    for leaf, path in {3: [1, 3], 5: [1, 2, 4, 5], 7: [6, 7], 136: list(range(100, 137))}.items():
        assert [tuple(t) for t in got[leaf].turns] == [text[m] for m in path]
        assert got[leaf].learned == "".join(text[m][1] for m in path if text[m][0] == "assistant")
    assert len(got) == 4 and got[5].path_score == 0.75
    assert {r.leaf for r in format_reply_trees(messages, best=1).collect()} == {3, 7, 136}
    assert format_reply_trees(messages.limit(0)).count() == 0


def test_a_circle_of_replies_is_an_error(spark):
    rows = [(1, 1, 2, "user", "a", 0.0, 0), (1, 2, 1, "user", "b", 0.0, 0), (1, 3, 1, "user", "c", 0.0, 0)]
    with pytest.raises(ValueError, match="back to themselves"):
        reply_paths(spark.createDataFrame(rows, SCHEMA))
