"""Byte-pair merging of many words at once on ragged arrays.

All words of a batch lie behind one another in one array of symbols.  Each
round finds the lowest-ranked neighbouring pair of every word and merges all
its occurrences; a word without a mergeable pair is finished.  Rounds are as
many as the longest merge sequence of one word, not as the words.
"""

from __future__ import annotations

import json
import os
import unicodedata

import numpy as np

_NO_RANK = np.int64(1 << 40)


_BLANK, _LETTER, _DIGIT, _SIGN, _OTHER_SCRIPT = range(5)


def _kinds() -> np.ndarray:
    """Kinds of the Latin characters; apostrophes and all that follows count as another script."""
    kinds = [{"L": _LETTER, "N": _DIGIT}.get(unicodedata.category(chr(c))[0], _SIGN) for c in range(0x250)]
    kinds[ord(" ")], kinds[ord("'")] = _BLANK, _OTHER_SCRIPT
    return np.array([*kinds, _OTHER_SCRIPT], np.int8)


_KINDS = _kinds()


def _byte_characters() -> list[str]:
    """The printable character by which byte-level vocabularies write each byte."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = (c for c in range(0x100, 0x200))
    return [chr(b) if b in plain else chr(next(others)) for b in range(256)]


def _utf8_width(points: np.ndarray) -> np.ndarray:
    return 1 + (points >= 0x80) + (points >= 0x800) + (points >= 0x10000)


class RankMerger:
    """Token ids of words under a byte-pair vocabulary with word-end symbols.

    Words are cut into runs of letters, single digits and runs of signs.  Words
    with apostrophes, special tokens, white space inside or characters beyond
    the Latin blocks are left to the tokenizer library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        model = stored["model"]
        self.special = [t["content"] for t in stored["added_tokens"]]
        vocabulary, suffix = model["vocab"], model["end_of_word_suffix"] or ""
        self.size = max(vocabulary.values()) + 1
        if not suffix:
            raise ValueError("the vocabulary has no word-end symbols, so its tokens may span blanks")
        characters = _byte_characters()
        self.inner = np.array([vocabulary[c] for c in characters], np.int64)
        self.final = np.array([vocabulary[c + suffix] for c in characters], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        order = np.argsort(keys, kind="stable")
        self.made = made
        self._build_table(keys[order], order)

    def _build_table(self, keys: np.ndarray, ranks: np.ndarray) -> None:
        """An open table from pairs to ranks; each pair lies at most ``probes`` slots on."""
        bits = 19
        self.shift = np.uint64(64 - bits)
        self.slot_key = np.full((1 << bits) + 64, -1, np.int64)
        self.slot_rank = np.full((1 << bits) + 64, _NO_RANK, np.int64)
        self.probes, todo = 0, np.arange(len(keys))
        home = self._slots(keys)
        while len(todo):
            slots = home[todo] + self.probes
            free = self.slot_key[slots] < 0
            placed, first = np.unique(slots[free], return_index=True)
            chosen = todo[free][first]
            self.slot_key[placed] = keys[chosen]
            self.slot_rank[placed] = ranks[chosen]
            todo = np.setdiff1d(todo, chosen, assume_unique=True)
            self.probes += 1

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return ((keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        home = self._slots(keys)
        ranks = np.where(self.slot_key[home] == keys, self.slot_rank[home], _NO_RANK)
        open_ = np.flatnonzero((ranks == _NO_RANK) & (self.slot_key[home] >= 0))
        for step in range(1, self.probes):
            if not len(open_):
                break
            slots = home[open_] + step
            found = self.slot_key[slots] == keys[open_]
            ranks[open_[found]] = self.slot_rank[slots[found]]
            open_ = open_[~found & (self.slot_key[slots] >= 0)]
        return ranks

    def merge(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the symbols of all pieces; ``owner`` holds each symbol's piece, ascending."""
        done_symbols, done_owner, done_place = [], [], []
        place = np.arange(len(symbols))
        while len(symbols):
            ranks = np.full(len(symbols), _NO_RANK, np.int64)
            ranks[:-1] = np.where(owner[:-1] == owner[1:], self._ranks(symbols[:-1], symbols[1:]), _NO_RANK)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            lengths = np.diff(np.r_[starts, len(symbols)])
            lowest = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            finished = lowest == _NO_RANK
            if finished.any():
                done_symbols.append(symbols[finished])
                done_owner.append(owner[finished])
                done_place.append(place[finished])
            hit = (ranks == lowest) & ~finished
            # In a run of overlapping occurrences every second one merges, from the left.
            where = np.flatnonzero(hit)
            if not len(where):
                break
            run = np.cumsum(np.r_[True, np.diff(where) != 1])
            first = where[np.r_[True, np.diff(where) != 1]]
            where = where[(where - first[run - 1]) % 2 == 0]
            symbols = symbols.copy()
            symbols[where] = self.made[ranks[where]]
            keep = ~finished
            keep[where + 1] = False
            symbols, owner, place = symbols[keep], owner[keep], place[keep]
        if not done_symbols:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        order = np.argsort(np.concatenate(done_place), kind="stable")
        return np.concatenate(done_symbols)[order], np.concatenate(done_owner)[order]

    def encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the words in a row, and the len(words) + 1 bounds of each word's ids."""
        joined = " ".join(words)
        odd = np.empty(0, np.int64)
        if joined.split() != words or any(s in joined for s in self.special):
            flags = [w.split() != [w] or any(s in w for s in self.special) for w in words]
            odd = np.flatnonzero(flags)
            joined = " ".join("a" if flag else w for w, flag in zip(words, flags, strict=True))
        text = self.tokenizer.normalizer.normalize_str(joined)
        points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        kind = _KINDS[np.minimum(points, len(_KINDS) - 1)]
        word = np.cumsum(kind == _BLANK)
        odd = np.union1d(odd, word[kind == _OTHER_SCRIPT])
        own = np.zeros(len(words), bool)
        own[odd] = True
        keep = (kind != _BLANK) & ~own[word]
        kind, word = kind[keep], word[keep]
        start = np.ones(len(kind), bool)
        start[1:] = (word[1:] != word[:-1]) | (kind[1:] != kind[:-1]) | (kind[1:] == _DIGIT)
        width = 1 + (points[keep] >= 0x80)
        data = np.frombuffer(text.encode("utf-8"), np.uint8)[np.repeat(keep, _utf8_width(points))]
        symbols = self.inner[data]
        last = np.cumsum(width)[np.r_[np.flatnonzero(start)[1:] - 1, len(start) - 1]] - 1 if len(start) else []
        symbols[last] = self.final[data[last]]
        ids, owner = self.merge(symbols, np.repeat(np.cumsum(start) - 1, width))
        counts = np.bincount(word[start][owner], minlength=len(words))
        bounds = np.concatenate([[0], np.cumsum(counts)])
        return self._with_odd(words, odd.tolist(), ids, bounds) if len(odd) else (ids, bounds)

    def _with_odd(self, words, odd: list[int], ids, bounds) -> tuple[np.ndarray, np.ndarray]:
        parts = np.split(ids, bounds[1:-1])
        found = self.tokenizer.encode_batch([words[i] for i in odd], add_special_tokens=False)
        for i, encoded in zip(odd, found, strict=True):
            parts[i] = np.array(encoded.ids, np.int64)
        return np.concatenate(parts), np.cumsum([0, *map(len, parts)])
