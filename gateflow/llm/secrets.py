"""Secret scan: known credential shapes, and random strings found by token efficiency.

A tokenizer spends few tokens on language and identifiers and many on random
text, so a long string with few characters per token is probably a key.
Digests and identifiers are random too but harmless, and are left out.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gateflow.llm.cluster import ship_package
from gateflow.plans.warehouse import table

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
LONG = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Not secrets: numbers, UUIDs and hex digests of the usual lengths.
HARMLESS = re.compile(r"[0-9_/=+-]+|(?i:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})"
                      r"|(?i:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})")
# Names of constants: tokenizers know their words in lower case only.
CONSTANT = re.compile(r"[A-Z_/=+-]+|([A-Z]{3,}|[0-9]+)([_/-]([A-Z]{3,}|[0-9]+))+")
FOLDERS = re.compile(r"/?([a-z]+[0-9]*([_-][a-z]+[0-9]*)*/)+")
_SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@lru_cache(maxsize=1)
def _vocabulary(name: str, folder: str | None):
    import tiktoken
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})


def _is_random(word: str, vocabulary, ratio: float) -> bool:
    if len(word) < 20 or HARMLESS.fullmatch(word):
        return False
    return len(word) < ratio * len(vocabulary.encode_ordinary(word.lower() if CONSTANT.fullmatch(word) else word))


def random_parts(word: str, vocabulary, ratio: float) -> list[tuple[int, int]]:
    """(start, end) of what is random in a long string: all of it, what follows its folders, or single path segments."""
    if _is_random(word, vocabulary, ratio):
        return [(0, len(word))]
    if "/" not in word:
        return []
    folders = FOLDERS.match(word)
    if folders and _is_random(word[folders.end():], vocabulary, ratio):
        return [(folders.end(), len(word))]
    return [m.span() for m in re.finditer("[^/]+", word) if _is_random(m[0], vocabulary, ratio)]


def find_spans(text: str, vocabulary, ratio: float) -> list[tuple[int, int, int]]:
    """(start, kind, end) of every finding in a text, sorted; kinds count as in KINDS."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    for m in LONG.finditer(text):
        found += [(m.start() + a, 3, m.start() + b) for a, b in random_parts(m[0], vocabulary, ratio)]
    return sorted(found)


def scan_secrets(docs: DataFrame, ratio: float = 2.0, vocabulary: str = "byte_bpe_50k.tiktoken",
                 folder: str | None = None) -> DataFrame:
    """(doc_id, n_assign, n_access, n_hex, n_random, base_sha256, spans) for each row of `docs` (doc_id, text).

    Spans read kind:start:end in code points, by start and kind.  A string of
    20 characters or more counts as random below `ratio` characters a token;
    a key behind folders is found by itself.
    base_sha256 covers the spans of the first three kinds.  Null texts are empty.
    """
    ship_package(docs.sparkSession)

    def run(batches):
        words = _vocabulary(vocabulary, folder)
        for batch in batches:
            rows = [find_spans(t or "", words, ratio) for t in batch.column(1).to_pylist()]
            said = [[f"{KINDS[k]}:{a}:{b}" for a, k, b in r] for r in rows]
            base = [",".join(s for s, (_, k, _) in zip(x, r) if k < 3) for x, r in zip(said, rows)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array([sum(k == i for _, k, _ in r) for r in rows], pa.int64()) for i in range(4)),
                 pa.array([hashlib.sha256(b.encode()).hexdigest() for b in base], pa.string()),
                 pa.array([",".join(x) for x in said], pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id long, n_assign long, n_access long, n_hex long, n_random long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every whole document."""
    return scan_secrets(table(spark, root, "documents")).select(
        "doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random")
