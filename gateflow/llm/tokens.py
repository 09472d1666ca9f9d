"""Fast, exact encoding of whole texts with a public tokenizer, inside Spark tasks."""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from gateflow.llm.words import text_slices

# White space as the tokenizers' split patterns see it.
_SPACE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"


# The characters that stand for bytes 0 to 255 in byte-level vocabularies: printable ones for
# themselves, the others from code point 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = dict.fromkeys(range(256)) | {b: 256 + i for i, b in enumerate(sorted({*range(256)} - {*_PRINTABLE}))}
_BYTES |= {b: b for b in _PRINTABLE}


class TextEncoder:
    """Encodes texts word by word and remembers the words.

    The public BPE vocabularies never join characters across a single space,
    so a text's ids are those of its words, each with the space before it.
    Remembered words are told apart by 64-bit hashes.
    Texts with longer runs of white space, where this doesn't hold, are
    encoded in one piece.
    """

    def __init__(self, path: str, remembered: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.remembered = remembered
        # How the tokenizer hands " A" to its model: with or without the space, in upper or lower case.
        normal = self.tokenizer.normalizer.normalize_str(" A") if self.tokenizer.normalizer else " A"
        form = self.tokenizer.pre_tokenizer.pre_tokenize_str(normal)[0][0]
        self.space, self.lowers = form[:-1], form[-1] == "a"
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, np.uint64)  # sorted hashes of the words seen
        self.slots = np.zeros(0, np.int64)  # and where their ids are: slot i ends at ends[i + 1]
        self.ids = np.zeros(0, np.uint32)
        self.ends = np.zeros(1, np.int64)

    def _encode_pieces(self, pieces: list[str]) -> list[list[int]]:
        """Ids of each piece; plain Latin words go straight to the BPE model."""
        found: list = [None] * len(pieces)
        model, rest = self.tokenizer.model, []
        for i, piece in enumerate(pieces):
            word = piece[1:] if piece[:1] == " " else piece
            if word.isalpha() and (word.isascii() or max(word) < "\u0100"):
                word = word.lower() if self.lowers else word
                word = word if word.isascii() else word.encode().decode("latin-1").translate(_BYTES)
                found[i] = [t.id for t in model.tokenize(self.space + word if piece[0] == " " else word)]
            else:
                rest.append(i)
        for i, e in zip(rest, self.tokenizer.encode_batch_fast([pieces[i] for i in rest], add_special_tokens=False)):
            found[i] = e.ids
        return found

    def _slots_of(self, pieces: pa.Array, before: str) -> np.ndarray:
        """Slots of pieces that each have `before` in front of them."""
        words = pieces.to_numpy(zero_copy_only=False)
        hashes = pd.util.hash_array(words, categorize=False) + np.uint64(len(before))
        _, first = np.unique(hashes, return_index=True)
        at = np.searchsorted(self.known, hashes[first])
        old = at < len(self.known)
        old[old] = self.known[at[old]] == hashes[first][old]
        new = first[~old]
        if len(new):
            found = self._encode_pieces([before + w for w in words[new]])
            ends = self.ends[-1] + np.cumsum([len(x) for x in found])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            slots = np.arange(len(new)) + len(self.slots)
            self.ends = np.concatenate([self.ends, ends])
            self.slots = np.insert(self.slots, at[~old], slots)
            self.known = np.insert(self.known, at[~old], hashes[new])
        return self.slots[np.searchsorted(self.known, hashes)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(flat uint32 ids, offsets per text); null texts are empty."""
        if len(self.slots) > self.remembered:
            self._forget()
        texts = pc.fill_null(texts, "")
        whole = np.asarray(pc.match_substring_regex(texts, f"{_SPACE}{{3}}|{_SPACE}{{2}}$"))
        lists = pc.split_pattern(pc.if_else(pa.array(whole), "", texts), " ")
        offsets = np.asarray(lists.offsets, np.int64)
        offsets = offsets - offsets[0]
        coded = lists.flatten().dictionary_encode()
        slots = self._slots_of(coded.dictionary, " ")[coded.indices.to_numpy()]
        first = pc.if_else(pa.array(whole), "", pc.list_element(lists, 0)) if len(texts) else texts
        slots[offsets[:-1]] = self._slots_of(first, "")
        begins, lengths = self.ends[slots], self.ends[slots + 1] - self.ends[slots]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ids = self.ids[np.arange(before[-1]) + np.repeat(begins - before[:-1], lengths)]
        ends = before[offsets]
        if not whole.any():
            return ids, ends
        at = np.flatnonzero(whole)
        extra = dict(zip(at.tolist(), (np.array(e.ids, np.uint32) for e in self.tokenizer.encode_batch_fast(
            texts.take(pa.array(at)).to_pylist(), add_special_tokens=False))))
        rows = [extra[i] if i in extra else ids[ends[i]:ends[i + 1]] for i in range(len(texts))]
        return np.concatenate(rows), np.cumsum([0] + [len(r) for r in rows])


@lru_cache(maxsize=2)
def encoder(name: str, folder: str | None = None) -> TextEncoder:
    """The worker's encoder for a file of `folder`, by default the one TOKENIZER_DIR names."""
    return TextEncoder(os.path.join(folder or os.environ["TOKENIZER_DIR"], name))


def encoded_documents(batches, name: str, folder: str | None, end_id: int):
    """(first column's values, flat ids, offsets) for runs of rows of (key, text, ...), `end_id` after each text."""
    for batch in batches:
        for at, n in text_slices(batch.column(1), 4_000_000):
            part = batch.slice(at, n)
            ids, ends = encoder(name, folder).encode(part.column(1))
            yield part.column(0), np.insert(ids, ends[1:], end_id), ends + np.arange(len(ends))
