"""Token ids of many texts, with each distinct word tokenized once per worker."""

from __future__ import annotations

import os

import numpy as np
from tokenizers import Tokenizer

from pyrolake.llm import words

VOCABULARY_FILE = "word_bpe_49k.json"
# Words a worker remembers before it starts anew; bounds its memory.
REMEMBERED_WORDS = 3_000_000
# Stands between words handed to the tokenizer together.
_MARK = "\x01"
_BATCH = 2_000


def vocabulary(path: str | None = None) -> str:
    """The tokenizer's definition, from a file or by default from the folder in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), encoding="utf-8") as file:
        return file.read()


class WordTokenizer:
    """Ids of texts under a tokenizer that drops white space and joins nothing across it.

    With such a tokenizer a text's ids are those of its words one after the
    other, so repeated words are looked up by hash instead of being merged again.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        mark = self.tokenizer.encode(_MARK, add_special_tokens=False).ids
        if len(mark) != 1 or self.tokenizer.encode(" a \n", add_special_tokens=False).ids != \
                self.tokenizer.encode("a", add_special_tokens=False).ids:
            raise ValueError("this tokenizer keeps white space; its words can't be tokenized apart")
        self.mark = mark[0]
        self._forget()

    def _forget(self) -> None:
        self.known = np.zeros(0, dtype=np.uint64)
        self.starts = np.zeros(0, dtype=np.int64)
        self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.uint32)

    def _learn(self, hashes: np.ndarray, texts: list[str]) -> None:
        """Tokenize new words; ``hashes`` are sorted and not known yet."""
        found: list[np.ndarray] = []
        sizes = np.zeros(len(texts), dtype=np.int64)
        joined = [k for k, t in enumerate(texts) if _MARK not in t]
        apart = [k for k, t in enumerate(texts) if _MARK in t]
        for group in [*(joined[k:k + _BATCH] for k in range(0, len(joined), _BATCH)), *([k] for k in apart)]:
            text = f" {_MARK} ".join(texts[k] for k in group)
            ids = np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)
            if len(group) > 1:
                marks = np.flatnonzero(ids == self.mark)
                sizes[group] = np.diff(np.concatenate(([-1], marks, [len(ids)]))) - 1
                ids = ids[ids != self.mark]
            else:
                sizes[group] = len(ids)
            found.append(ids)
        order = np.array(joined + apart, dtype=np.int64)
        starts = np.zeros(len(texts), dtype=np.int64)
        starts[order] = len(self.ids) + np.cumsum(sizes[order]) - sizes[order]
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.starts = np.insert(self.starts, at, starts)
        self.sizes = np.insert(self.sizes, at, sizes)
        self.ids = np.concatenate([self.ids, *found])

    def encode(self, block: words.Block, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, each closed by ``end_id``, and where each text's ids begin, with the end added."""
        hashes = words.span_hashes(block.data, block.starts, block.ends)
        distinct, example, of_word = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        at = np.minimum(np.searchsorted(self.known, distinct), max(0, len(self.known) - 1))
        new = np.flatnonzero(self.known[at] != distinct) if len(self.known) else np.arange(len(distinct))
        if len(new):
            self._learn(distinct[new], [block.word(i).decode() for i in example[new].tolist()])
        row = np.searchsorted(self.known, distinct)[of_word]
        sizes = self.sizes[row]
        before = np.concatenate(([0], np.cumsum(sizes)))
        source = np.repeat(self.starts[row] - before[:-1], sizes) + np.arange(before[-1])
        n = block.last - block.first
        bounds = before[block.words] + np.arange(n + 1)
        out = np.full(bounds[-1], end_id, dtype=np.uint32)
        inside = np.ones(len(out), dtype=bool)
        inside[bounds[1:] - 1] = False
        out[inside] = self.ids[source]
        return out, bounds


_WORKER: dict[int, WordTokenizer] = {}


def worker_tokenizer(definition: str) -> WordTokenizer:
    """This worker process's tokenizer; what it has learnt serves later tasks too."""
    key = hash(definition)
    if key not in _WORKER:
        _WORKER.clear()
        _WORKER[key] = WordTokenizer(definition)
    return _WORKER[key]
