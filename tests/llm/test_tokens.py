"""Exact encoding, packing and the token store, against the tokenizers library on whole texts."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest

from gateflow.llm.packing import binary_lengths, pack_documents
from gateflow.llm.token_store import decode_rising, encode_rising, read_token_store, select_rising, write_token_store
from gateflow.llm.tokens import TextEncoder

ODD = ["", None, "a", " a", "a ", "a  ", "  a", "a   b", "a\n b", "a \n\n  b\n", "<|endoftext|> a", "b <|endoftext|>c <|startoftext|>", "<|ENDOFTEXT|>", "it's  don't",
       "é é b", "日本 語  x", "\t\t", "A\x85 b", "a　b  c", "CAPS Ünder", "x" * 50_000]


def whole_texts(folder: str, name: str, texts: list) -> list[list[int]]:
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    return [e.ids for e in tokenizer.encode_batch([t or "" for t in texts], add_special_tokens=False)]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_words_encode_like_whole_texts(tokenizers_dir, name):
    rng = random.Random(5)
    texts = ODD + ["".join(rng.choice([*" \n\t ab'sé1.#", "<|endoftext|>"]) for _ in range(rng.randrange(14))) for _ in range(5000)]
    ids, ends = TextEncoder(os.path.join(tokenizers_dir, name)).encode(pa.array(texts, pa.string()))
    assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == whole_texts(tokenizers_dir, name, texts)


def test_packing_covers_each_id_once(spark, tokenizers_dir):
    texts = ODD + ["word and more " * 3000]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = pack_documents(docs, longest=1024).collect()
    want = [ids + [2] for ids in whole_texts(tokenizers_dir, "word_bpe_49k.json", texts)]
    for i, ids in enumerate(want):
        mine = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start)
        assert np.concatenate([np.frombuffer(r.ids, "<u4") for r in mine]).tolist() == ids
        assert [r.length for r in mine] == binary_lengths(len(ids), 1024)
    ordered = sorted(rows, key=lambda r: r.sequence_id)
    assert [r.sequence_id for r in ordered] == list(range(len(rows)))
    assert [r.length for r in ordered] == sorted((r.length for r in rows), reverse=True)


def test_token_store_round_trip(spark, tokenizers_dir, scratch):
    ids = [None, -5, 0, 3, 3, *range(10, 10 + 2 * len(ODD), 2)]
    texts = ["first", "second", "third", "same id", "same id again", *ODD]
    write_token_store(spark.createDataFrame(list(zip(ids, texts)), "doc_id long, text string"), f"{scratch}/store",
                      segment_ids=100)
    rows = sorted(read_token_store(spark, f"{scratch}/store").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == ids
    want = sorted(i + [2] for i in whole_texts(tokenizers_dir, "byte_bpe_50k.json", texts))
    assert sorted(np.frombuffer(r.ids, "<u4").tolist() for r in rows) == want
    assert [r.start for r in rows] == np.cumsum([0] + [r.n_tokens for r in rows[:-1]]).tolist()


@pytest.mark.parametrize("top", [1, 1000, 1 << 60])
def test_rising_numbers_round_trip(top):
    values = np.sort(np.random.default_rng(top % 97).integers(0, top, 500).astype(np.uint64))
    code = encode_rising(values)
    assert (decode_rising(code) == values).all()
    assert [select_rising(code, i) for i in range(0, 500, 7)] == values[::7].tolist()
