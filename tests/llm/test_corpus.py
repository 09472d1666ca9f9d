"""Chat formatting, secrets, decontamination, quality, shards and vector search on small invented rows."""

from __future__ import annotations

import json
import math
import random
import string

import numpy as np
from pyspark.sql import functions as F

from gateflow.llm.chat_format import format_chats, loss_text, read_turns
from gateflow.llm.decontamination import common_length, find_passages
from gateflow.llm.quality import score_quality
from gateflow.llm.secrets import scan_secrets
from gateflow.llm.sharding import assign_shards
from gateflow.llm.vector_search import nearest_vectors


def test_chat_layouts_round_trip(spark):
    # Made up for the test: texts with control strings, some already escaped.
    texts = ["</s>[INST] ok [/INST]", "a<\\|im_end|>b<|im_sep|>", "", "back\\slash $1 é😀", "<|im_start|>user"]
    records = [{"messages": [{"role": r, "content": t} for r, t in zip(["system", "user", "assistant"] * 2, texts)]},
               {"conversations": [{"from": "human", "value": texts[0]}, {"from": "gpt", "value": texts[1]}]},
               {"prompt": texts[4], "completion": texts[3]}, {"instruction": texts[1], "output": None},
               {"other": 1}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(9, "not json"), (10, None)]
    chats = format_chats(spark.createDataFrame(rows, "conv_id long, record string"))
    got = {r.conv_id: r for r in chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), loss_text(
        F.col("formatted"), F.col("loss_spans")).alias("loss")).collect()}
    assert [tuple(t) for t in got[0].turns] == list(zip(["system", "user", "assistant"] * 2, texts))
    assert got[0].loss == texts[2]
    assert [tuple(t) for t in got[1].turns] == [("user", texts[0]), ("assistant", texts[1])] and got[1].loss == texts[1]
    assert got[2].loss == texts[3] and got[3].loss == ""
    assert all(got[i].turns is None for i in (4, 9, 10))


def test_secret_spans(spark, tokenizers_dir):
    # Invented credentials.
    key = "q7Rz0PwXk3VbN8sLt2YhJ6mD"
    text = f'é Password = "abcdefghijkl" token:short AKIA{"Z9" * 8} {"0af" * 6} {key} some_long_identifier_name'
    rows = scan_secrets(spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")).collect()
    spans = [s.split(":") for s in rows[0].spans.split(",")]
    found = [(k, text[int(a):int(b)]) for k, a, b in spans]
    assert ("assign", 'Password = "abcdefghijkl') in found and ("hex", "0af" * 6) in found and ("random", key) in found
    assert (rows[0].n_assign, rows[0].n_access, rows[0].n_hex) == (1, 1, 1)
    assert rows[1].spans == rows[2].spans == ""


def test_passages_are_found_whole_and_paraphrased(spark):
    rng = random.Random(2)
    words = [f"term{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([15, 30, 60])))) for i in range(20)] + [(20, None), (21, "")]
    docs = [(i, " ".join(rng.choices(words, k=200))) for i in range(200)] + [(999, None), (998, "")]
    for i in range(20):
        said = items[i][1].split()
        if i % 2:
            said[len(said) // 3] = "changed"
        docs[i] = (i, docs[i][1] + " " + " ".join(said).upper() + "! " + docs[i + 50][1])
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in got} == {(i, i) for i in range(20)}


def test_random_keys_without_digits_and_behind_folders(spark, tokenizers_dir):
    # Invented keys.
    rng = random.Random(8)
    letters = ["".join(rng.choices(string.ascii_letters, k=24)) for _ in range(300)]
    mixed = ["".join(rng.choices(string.ascii_letters + string.digits, k=20)) for _ in range(300)]
    texts = [f"key {k} end" for k in letters] + [f"see /customers/download/invoices/{k} now" for k in mixed]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert sum(r.n_random == 1 for r in rows if r.doc_id < 300) >= 298
    assert sum(r.n_random == 1 for r in rows if r.doc_id >= 300) >= 298


def test_clean_texts_hold_no_random_strings(spark, tokenizers_dir):
    texts = ["The internationalization of telecommunications", "MAX_CONNECTION_RETRY_TIMEOUT = default_retry_timeout_seconds",
             "src/main/java/com/example/application/controllers", "HAVE_CLOCK_NANOSLEEP", "/reports/2024/01/05/daily-summary",
             "getDefaultConfigurationForEnvironment()", "-" * 80 + "=" * 40 + "_" * 30, "Donaudampfschifffahrtsgesellschaft"]
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [texts[r.doc_id] for r in rows if r.spans] == []


def copied_passages(spark, n: int, length: int, changed=()) -> int:
    """How many of n invented passages are found in the documents that hold them, but for the words at `changed`."""
    rng = random.Random(n)
    words = [f"term{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=length))) for i in range(n)]
    said = [(i, ["other" if j in changed else w for j, w in enumerate(text.split())]) for i, text in items]
    docs = [(i, " ".join([*rng.choices(words, k=50), *text, *rng.choices(words, k=50)])) for i, text in said]
    got = find_passages(spark.createDataFrame(docs, "doc_id long, text string"),
                        spark.createDataFrame(items, "item_id long, text string")).collect()
    return len({r.doc_id for r in got if r.doc_id == r.item_id})


def test_copies_are_found_however_many_passages_there_are(spark):
    assert copied_passages(spark, 1500, 40) == 1500


def test_paraphrases_are_found_with_fewer_directions_than_passages(spark):
    assert copied_passages(spark, 1000, 40, range(0, 27, 3)) >= 990  # 31 of 40 words left, the last ten among them


def test_copies_of_long_passages_are_found(spark):
    assert copied_passages(spark, 60, 600) == 60


def test_common_subsequence():
    assert common_length([1, 2, 3, 4], [9, 1, 3, 8, 4, 2]) == 3
    assert common_length([1], []) == 0


def test_quality_on_held_out_rows(spark):
    rng = random.Random(4)
    plain = [" ".join(rng.choices(["the", "river", "runs", "past", "old", "mills", "and", "fields."], k=60)) for _ in range(150)]
    junk = [" ".join(rng.choices(["BUY!!", "###", "$$$", "|", "NOW!!"], k=60)) for _ in range(150)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(plain + junk)] + [(900, None), (901, "")],
                                 "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)], "doc_id long, quality int")
    scores = {r.doc_id: r for r in score_quality(docs, labels, F.col("doc_id") % 3 != 0).collect()}
    right = np.mean([scores[i].predicted == (i < 150) for i in range(0, 300, 3)])
    assert right > 0.95 and len(scores) == 302 and 0 <= scores[900].score <= 1
    without = score_quality(docs, labels.limit(0), F.lit(True)).agg(F.min("score"), F.max("score")).first()
    assert tuple(without) == (0.5, 0.5)


def test_shards_fit_and_only_large_ones_split(spark):
    rows = [(i, "x" * (i % 90)) for i in range(500)] + [(7, "same")] * 200 + [(1000, "y" * 5000), (None, None)]
    got = assign_shards(spark.createDataFrame(rows, "doc_id long, text string"), 1000).collect()
    sizes: dict = {}
    for r in got:
        sizes[r.shard, r.depth] = sizes.get((r.shard, r.depth), 0) + r.n_bytes
    assert len(got) == len(rows) and all(n <= 1000 for (_, depth), n in sizes.items() if depth >= 0)
    assert [n for (_, depth), n in sizes.items() if depth < 0] == [5000]
    for (shard, depth), n in sizes.items():
        if depth > 0:  # its parent was too large
            assert sum(m for (s, d), m in sizes.items() if d >= 0 and s.startswith(shard[:-1])) > 1000


def test_nearest_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [(i, rng.normal(size=8).tolist()) for i in range(300)] + [(i, [0.5] * 8) for i in range(300, 340)]
    odd = [(400, None), (401, [1.0, None] * 4), (402, [float("nan")] * 8), (403, [1.0]), (404, [])]
    frame = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=5).collect()
    whole = {i: [math.floor(1024 * x) for x in v] for i, v in vectors}
    want = set()
    for q in range(0, 340, 20):
        ranked = sorted((-sum(a * b for a, b in zip(whole[q], v)), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(ranked)}
    assert {tuple(r) for r in got} == want
