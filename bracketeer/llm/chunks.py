"""Cutting texts where no tokenizer of this kind can join two parts, so that
each part is encoded once per worker and looked up afterwards."""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache

#: White space before a word belongs to the word; a cut never follows white
#: space, so what stands left of a cut cannot change what stands right of it.
CHUNK = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")
#: Texts with other white space or with a special token's opening are encoded
#: whole: there a cut could change the result.
UNCUT = re.compile(r"[\x1c-\x1f\x85\xa0\u1680\u180e\u2000-\u200f\u2028\u2029\u202f\u205f\u3000\ufeff]|<\|")
#: Entries that a worker keeps before it starts afresh.
KEPT = 1_000_000
#: Characters of the longest chunk that is kept.
LONG = 64


def vocabulary_path(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file: in ``folder``, or in the one that the
    environment variable TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def tokenizer(path: str):
    """The tokenizer of a file, loaded once per Python worker, without
    truncation and padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    loaded = Tokenizer.from_file(path)
    loaded.no_truncation()
    loaded.no_padding()
    return loaded


def encode_all(path: str, texts: list[str]) -> list[list[int]]:
    """Ids of each text as the library gives them."""
    return [e.ids for e in tokenizer(path).encode_batch_fast(texts, add_special_tokens=False)]


def chunks(text: str) -> list[str]:
    """Parts of a text that are encoded independently of each other."""
    return [text] if UNCUT.search(text) else CHUNK.findall(text)


def look_up(texts: list[str], known: dict, encode: Callable[[list[str]], list], base: dict | None = None) -> list[list]:
    """For each text, what ``encode`` gives for its chunks, in order.

    ``known`` holds what the worker has met before; missing chunks are encoded
    together. Grown beyond ``KEPT`` entries, it starts again from ``base``;
    long chunks are not kept.
    """
    if not known or len(known) > KEPT + len(base or ()):
        known.clear()
        known.update(base or ())
    parts = [chunks(t) for t in texts]
    missing = list(set().union(*parts).difference(known))
    known.update(zip(missing, encode(missing) if missing else ()))
    found = [list(map(known.__getitem__, p)) for p in parts]
    for chunk in missing:
        if len(chunk) > LONG:
            del known[chunk]
    return found


@lru_cache(maxsize=8)
def worker_table(*key) -> dict:
    """A table that stays with the Python worker from task to task."""
    return {}
