"""Byte-pair merging of many words at once, with the vocabulary files of the
tokenizers library; what that file's rules treat specially goes to the library."""

from __future__ import annotations

import json
from functools import lru_cache

import numpy as np
import regex

from bracketeer.llm.chunks import encode_all

NEVER = np.iinfo(np.int64).max
#: Special tokens begin with "<|": the library encodes such parts. Where a
#: vocabulary has texts normalised first, it also gets characters for which
#: letter case and composition have rules of their own.
SPECIAL = regex.compile(r"<\|")
SPECIAL_OR_FOREIGN = regex.compile(r"[^\x00-įı-ɏ]|<\|")
#: Words of more bytes are merged by the library.
LONGEST = 48
#: Words merged in one go.
BLOCK = 8192


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files: printable
    bytes stand for themselves, the others follow from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Merges:
    """Merge rules of a vocabulary file as sorted arrays."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            found = json.load(file)
        self.path = path
        self.special = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.names = {t: i for t, i in found["model"]["vocab"].items() if t not in self.special}
        self.size = max([*self.names.values(), *self.special.values()]) + 1
        self.end = found["model"]["end_of_word_suffix"] or ""
        self.lower = found["normalizer"] is not None
        self.by_rules = SPECIAL_OR_FOREIGN if self.lower else SPECIAL
        # How texts fall into words: the byte-level default keeps white space
        # and joins a blank to the word after it, the other drops it.
        self.words = regex.compile(
            r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+" if self.lower else
            r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
        self.letters = byte_letters()
        self.inner, self.last = np.zeros((2, 256), np.int64)
        for letter, byte in self.letters.items():
            self.inner[byte], self.last[byte] = self.names[letter], self.names[letter + self.end]
        merges = [m if isinstance(m, list) else m.split(" ") for m in found["model"]["merges"]]
        self.left, self.right, self.made = (
            np.array(x, np.int64) for x in
            zip(*((self.names[a], self.names[b], self.names[a + b]) for a, b in merges)))
        codes = self.left * self.size + self.right
        self.ranks = np.argsort(codes)
        self.codes = codes[self.ranks]

    def rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair; ``NEVER`` where there is none."""
        code = a * self.size + b
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        return np.where(self.codes[at] == code, self.ranks[at], NEVER)

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Ids of each word as little-endian 32-bit integers: again and again
        the leftmost pair of lowest rank becomes one token, in all words at
        once. Words hold 1 to ``LONGEST`` bytes."""
        out = [b""] * len(words)
        order = np.argsort(np.fromiter(map(len, words), np.int64, len(words)), kind="stable").tolist()
        for start in range(0, len(order), BLOCK):
            block = order[start:start + BLOCK]
            sizes = np.array([len(words[i]) for i in block])
            width = sizes[-1]
            flat = np.frombuffer(b"".join(words[i] for i in block), np.uint8)
            inside = np.arange(width) < sizes[:, None]
            tokens = np.full((len(block), width + 1), -1)
            tokens[:, :width][inside] = self.inner[flat]
            tokens[np.arange(len(block)), sizes - 1] = self.last[flat[np.cumsum(sizes) - 1]]
            ranks = np.full(tokens.shape, NEVER)
            pairs = tokens[:, 1:] >= 0
            ranks[:, :-1][pairs] = self.rank(tokens[:, :-1][pairs], tokens[:, 1:][pairs])
            live = np.arange(len(block))
            while len(live):
                at = ranks[live].argmin(1)
                lowest = ranks[live, at]
                more = lowest != NEVER
                live, at, lowest = live[more], at[more], lowest[more]
                if not len(live):
                    break
                shift = np.arange(width)
                shift = shift + (shift > at[:, None])
                tokens[live, :-1] = np.take_along_axis(tokens[live], shift, 1)
                ranks[live, :-1] = np.take_along_axis(ranks[live], shift, 1)
                tokens[live, -1] = -1
                tokens[live, at] = self.made[lowest]
                for left in (at - 1, at):
                    pair = left >= 0
                    row, left = live[pair], left[pair]
                    a, b = tokens[row, left], tokens[row, left + 1]
                    ranks[row, left] = np.where(b >= 0, self.rank(a, b), NEVER)
                sizes[live] -= 1
            raw, ends = tokens[tokens >= 0].astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
            for i, a, b in zip(block, [0, *ends], ends):
                out[i] = raw[a:b]
        return out

    def split(self, part: str) -> list[str]:
        """Words of a part that needs no special treatment."""
        if part[:1] == " " and part[1:].isalpha():  # most parts: one word after a blank
            return [part[1:].lower() if self.lower else part]
        return self.words.findall(part.lower() if self.lower else part)

    def exact(self, words: list[str]) -> list[bytes]:
        """Ids of words: long ones by the library, the others merged here."""
        raw = [w.encode() for w in words]
        long = [w for w, r in zip(words, raw) if len(r) > LONGEST]
        if not long:
            return self.merge(raw)
        merged = iter(self.merge([r for r in raw if len(r) <= LONGEST]))
        whole = iter(self.by_library(long))
        return [next(whole if len(r) > LONGEST else merged) for r in raw]

    def by_library(self, parts: list[str]) -> list[bytes]:
        return [np.array(ids, "<u4").tobytes() for ids in encode_all(self.path, parts)] if parts else []

    def encode(self, parts: list[str], words_to_ids=None) -> list[bytes]:
        """Ids of each part as the library gives them; ``words_to_ids``
        encodes distinct words, by default ``exact``."""
        special = [p for p in parts if self.by_rules.search(p)] if self.by_rules.search("\n".join(parts)) else []
        whole = dict(zip(special, self.by_library(special)))
        found = [None if p in whole else self.split(p) for p in parts]
        words = list({w for part in found if part for w in part})
        ids = dict(zip(words, (words_to_ids or self.exact)(words)))
        return [whole[p] if w is None else ids[w[0]] if len(w) == 1 else b"".join(map(ids.__getitem__, w))
                for p, w in zip(parts, found)]


@lru_cache(maxsize=4)
def merges(path: str) -> Merges:
    """The rules of a file, loaded once per Python worker."""
    return Merges(path)
