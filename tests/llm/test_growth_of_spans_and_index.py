"""Loss spans of long conversations, and the memory of a benchmark index and of hashed words.  All texts are made up for the tests."""

import tracemalloc

import numpy as np
import pyarrow as pa

from cinelake.llm import decontaminate, terms
from cinelake.llm.chat_trees import END, format_conversations, read_turns, unescape
from pyspark.sql import functions as F


def test_loss_spans_mark_each_learned_text_once_in_order(spark):
    odd = ["", None, "a\nb", "</s>[INST] ok [/INST]", "<|im_end|>\n", "\\<\\|", "𝒳 é", END]
    turns = [(1, k, "assistant" if k % 2 else "user", odd[k % len(odd)]) for k in range(5000)]
    # Turns with one number, repeated rows, and no role.
    turns += [(2, 0, "assistant", "b"), (2, 0, "assistant", "a"), (2, 0, "assistant", "a"), (2, None, None, "first"), (None, 1, "assistant", "x")]
    table = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    cut = F.transform("loss_spans", lambda s: unescape(F.substring(F.col("formatted"), s["start"].cast("int") + 1, s["length"].cast("int"))))
    rows = format_conversations(table, "conv_id").select("conv_id", read_turns(F.col("formatted")).alias("turns"), cut.alias("learned"))
    got = {r.conv_id: ([tuple(t) for t in r.turns], r.learned) for r in rows.collect()}
    whole = [(role, text or "") for _, _, role, text in turns[:5000]]
    assert got[1] == (whole, [text for role, text in whole if role == "assistant"])
    assert got[2] == ([("", "first"), ("assistant", "a"), ("assistant", "a"), ("assistant", "b")], ["a", "a", "b"])
    assert got[None] == ([("assistant", "x")], ["x"])


def test_an_index_grows_with_the_words_of_its_items():
    draw = np.random.default_rng(1)

    def size(n):
        items = [(i, None, " ".join(f"w{x}" for x in draw.integers(0, 1 << 40, 100))) for i in range(n)]
        index = decontaminate.build_index(items, decontaminate.add_statistics(None, items))
        texts = pa.array([None, f"before {items[n // 2][2]} after", "w1 w2 w3 w4 w5 w6 w7"])
        assert [leak[:2] for leak in decontaminate.search(texts, index)] == [(1, index.item_ids.index(n // 2))]
        arrays = [a for part in index for a in (part if isinstance(part, list) else [part]) if isinstance(a, np.ndarray)]
        return sum(a.nbytes for a in arrays) - index.maybe.nbytes

    assert size(800) < 5 * size(200)


def test_words_of_a_large_batch_take_little_memory():
    texts = pa.array([None if k % 10 == 0 else f"word{k} Other " * 300 for k in range(5000)])
    own = [run.hashes for text in texts[:30] for run in terms.words(pa.array([text], pa.string()))]
    before, most, found = pa.total_allocated_bytes(), 0, []
    tracemalloc.start()
    for run in terms.words(texts):
        most = max(most, pa.total_allocated_bytes() - before)
        found += [run.hashes[a:b] for a, b in zip(run.bounds[:-1], run.bounds[1:])] if run.first < 30 else []
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert all(map(np.array_equal, found, own)) and len(found) >= 30
    assert texts.nbytes > 15_000_000 and most < 4_000_000 and peak < 40_000_000
