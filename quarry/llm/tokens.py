"""Token ids of whole texts, remembered word by word.

The vocabularies used here never build a token across a blank, so a text's
ids are the ids of its blank-separated words in a row.  Most words of a
corpus repeat; each task merges only words that it doesn't remember.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quarry.llm.rank_merge import RankMerger
from quarry.llm.words import byte_class, word_runs

#: Words that a task remembers before it starts afresh; about 30 bytes each.
MEMORY_WORDS = 1_000_000

DEFAULT_VOCABULARY = "word_bpe_49k.json"

#: Blanks and line breaks part words; other white space stays inside for the tokenizer to judge.
_BLANK_PARTED = byte_class((0x0A, 0x0A), (0x20, 0x20))


def vocabulary_path(path: str | None = None) -> str:
    """The given tokenizer file, or the default one in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


@dataclass
class _Known:
    """Words by hash, ascending, and where each one's ids lie."""

    hashes: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    ids: np.ndarray


class TokenIds:
    """Token ids of texts under a byte-pair vocabulary, for one task."""

    def __init__(self, path: str, memory_words: int = MEMORY_WORDS):
        self.merger, self.limit = RankMerger(path), memory_words
        self._forget()

    def _forget(self) -> None:
        none = np.empty(0, np.int64)
        self.known = _Known(none.astype(np.uint64), none, none, none.astype("<u4"))

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Merge new words, given with their ascending hashes."""
        ids, bounds = self.merger.encode(words)
        known = self.known
        place = np.searchsorted(known.hashes, hashes)
        self.known = _Known(
            np.insert(known.hashes, place, hashes),
            np.insert(known.starts, place, bounds[:-1] + len(known.ids)),
            np.insert(known.counts, place, np.diff(bounds)),
            np.concatenate([known.ids, ids.astype("<u4")]),
        )

    def _known_words(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For runs of texts, each word's place in the memory and the bounds of the texts' words."""
        for run in word_runs(texts, _BLANK_PARTED, ignore_case=False):
            distinct, first, place = np.unique(run.hashes, return_index=True, return_inverse=True)
            if len(self.known.hashes) > self.limit:
                self._forget()
            new = ~np.isin(distinct, self.known.hashes, assume_unique=True)
            if new.any():
                at = first[new]
                data = run.data.tobytes()
                spans = zip(run.starts[at].tolist(), run.ends[at].tolist(), strict=True)
                self._learn(distinct[new], [data[a:b].decode() for a, b in spans])
            yield np.searchsorted(self.known.hashes, distinct)[place], run.bounds

    def counts(self, texts: pa.Array) -> np.ndarray:
        """Number of ids of each text; null is an empty text."""
        found = [np.empty(0, np.int64)]
        for words, bounds in self._known_words(texts):
            ends = np.concatenate([[0], np.cumsum(self.known.counts[words])])
            found.append(np.diff(ends[bounds]))
        return np.concatenate(found)

    def encode(self, texts: pa.Array) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        for words, bounds in self._known_words(texts):
            counts = self.known.counts[words]
            ends = np.concatenate([[0], np.cumsum(counts)])
            places = np.repeat(self.known.starts[words] - ends[:-1], counts) + np.arange(ends[-1])
            ids, at = self.known.ids[places].tobytes(), (4 * ends[bounds]).tolist()
            yield from (ids[a:b] for a, b in zip(at[:-1], at[1:], strict=True))
