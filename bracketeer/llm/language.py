"""Language of texts from unigram probabilities of word pieces, summed over
all ways to cut a word into pieces of a fixed public vocabulary."""

from __future__ import annotations

import base64
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bracketeer.llm.chunks import worker_table
from bracketeer.llm.texts import map_texts, slices

LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
#: Labelled documents of each language that a model is fitted on, about; the
#: choice goes by a hash of doc_id. With fewer, all are used.
FITTED = 5_000
#: Count that every piece has in every language before learning.
PRIOR = 0.1
#: Letters of words, filled up to the longest, that are scored in one go.
LETTERS_AT_ONCE = 250_000
#: Letters after which sums are brought back to a size near 1.
RESCALED = 16
#: Words that a worker keeps scores of.
KEPT = 500_000
UNKNOWN = "und"


class Pieces:
    """Pieces of a rank file that are lower-case letters, with or without a
    blank before them, as a tree of letters.

    A branch is a node and a letter packed into one integer; sorted, they let
    all places of many words step down the tree at once.
    """

    def __init__(self, path: str):
        with open(path, "rb") as file:
            found = {base64.b64decode(line.split()[0]).decode(errors="ignore") for line in file if line.strip()}
        found = sorted(p for p in found if LETTERS.fullmatch(p.removeprefix(" ")) and p == p.lower())
        letters = sorted(set().union(*found, " "))
        self.numbers = np.zeros(0x110000, np.int64)  # 0: a letter that the vocabulary lacks
        self.numbers[list(map(ord, letters))] = np.arange(1, len(letters) + 1)
        self.size = len(letters) + 1
        nodes = {"": 0}
        for piece in found:
            for n in range(1, len(piece) + 1):
                nodes.setdefault(piece[:n], len(nodes))
        branches = sorted((nodes[p[:-1]] * self.size + int(self.numbers[ord(p[-1])]), node) for p, node in nodes.items() if p)
        self.branches, self.below = np.array(branches, np.int64).T
        self.piece_at = np.full(len(nodes), -1)
        self.piece_at[[nodes[p] for p in found]] = np.arange(len(found))
        self.names, self.other = found, len(found)

    def lying_in(self, found: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For pieces of 1, 2, ... letters: word, first letter and number of
        each one that lies in a word. A letter that is no piece counts as
        ``other``, so every word can be cut."""
        sizes = np.fromiter(map(len, found), np.int64, len(found))
        letters = self.numbers[np.frombuffer("".join(found).encode("utf-32-le"), "<u4")]
        word = np.repeat(np.arange(len(found)), sizes)
        start, ends = np.arange(len(letters)), np.cumsum(sizes)
        at, node, n = start, np.zeros(len(letters), np.int64), 0
        while len(at):
            branch = node * self.size + letters[at + n]
            place = np.minimum(np.searchsorted(self.branches, branch), len(self.branches) - 1)
            node = np.where(self.branches[place] == branch, self.below[place], -1)
            piece = np.where(node >= 0, self.piece_at[node], -1)
            if n == 0:
                piece[piece < 0] = self.other
            here = piece >= 0
            yield word[at[here]], at[here] - (ends - sizes)[word[at[here]]], piece[here]
            n += 1
            more = (node >= 0) & (at + n < ends[word[at]])
            at, node = at[more], node[more]


@lru_cache(maxsize=2)
def pieces(path: str) -> Pieces:
    """The pieces of a file, loaded once per Python worker."""
    return Pieces(path)


def words(text: str) -> list[str]:
    """Words of a text in lower case, each with a blank before it."""
    return [" " + w for w in LETTERS.findall(text.lower())]


def blocks(found: Iterable[str]) -> Iterator[list[str]]:
    """Words by length, in blocks of about ``LETTERS_AT_ONCE`` letters."""
    block: list[str] = []
    for word in sorted(found, key=len):
        if block and (len(block) + 1) * len(word) > LETTERS_AT_ONCE:
            yield block
            block = []
        block.append(word)
    if block:
        yield block


def forward(found: list[str], chances: np.ndarray, path: str) -> np.ndarray:
    """Logarithm of each word's probability per language (one row per word):
    the sum, over all ways to cut the word, of its pieces' product."""
    ends = np.fromiter(map(len, found), np.int64, len(found))
    width = int(ends.max())
    # Pieces by their first letter, for each length.
    lying = []
    for word, start, piece in pieces(path).lying_in(found):
        order = np.argsort(start, kind="stable")
        lying.append((word[order], piece[order], np.searchsorted(start[order], np.arange(width + 1)).tolist()))
    sums = np.zeros((width + len(lying) + 1, len(found), chances.shape[1]))
    sums[0] = 1
    scale, out = np.zeros(sums.shape[1:]), np.zeros(sums.shape[1:])
    for start in range(width):
        if start % RESCALED == RESCALED - 1:
            ahead = sums[start:start + len(lying)]
            most = ahead.max(0)
            most[most == 0] = 1
            ahead /= most
            scale += np.log(most)
        for n, (word, piece, cuts) in enumerate(lying, 1):
            a, b = cuts[start], cuts[start + 1]
            if a < b:
                sums[start + n, word[a:b]] += sums[start, word[a:b]] * chances[piece[a:b]]
        done = ends == start + 1
        if done.any():
            out[done] = np.log(sums[start + 1, done]) + scale[done]
    return out


def piece_counts(labelled: DataFrame, vocabulary: str) -> DataFrame:
    """How often each piece lies in the words of each language: lang, piece,
    n. Tasks report one row per language and piece."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for rows in slices(batch.column("row")):
                seen: dict[str, Counter] = {}
                for text, lang in zip(rows.field("text").to_pylist(), rows.field("lang").to_pylist()):
                    seen.setdefault(lang, Counter()).update(words(text))
                for lang, counted in seen.items():
                    total = totals.setdefault(lang, np.zeros(pieces(vocabulary).other + 1, np.int64))
                    for found in blocks(counted):
                        n = np.array([counted[w] for w in found])
                        for word, _, piece in pieces(vocabulary).lying_in(found):
                            total += np.bincount(piece, n[word], len(total)).astype(np.int64)
        for lang, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(total[at])],
                                             names=["lang", "piece", "n"])

    reports = labelled.select(F.struct("text", "lang").alias("row")).mapInArrow(run, "lang string, piece long, n long")
    return reports.groupBy("lang", "piece").agg(F.sum("n").alias("n"))


def fit(labelled: DataFrame, vocabulary: str) -> tuple[list[str], np.ndarray]:
    """Languages in order and the probability of each piece in each of them,
    from about ``FITTED`` documents a language of ``labelled`` (doc_id, text,
    lang). Languages are few, so the table stays small for any input."""
    known = labelled.where("text is not null and lang is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.where("lang is not null").groupBy("lang").count().collect()}
    langs = sorted(sizes)
    if not langs:
        return [], np.empty((0, 0))
    share = F.create_map(*(F.lit(x) for lang in langs for x in (lang, min(1.0, FITTED / sizes[lang]))))
    drawn = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)
    counts = np.full((pieces(vocabulary).other + 1, len(langs)), PRIOR)
    for r in piece_counts(drawn, vocabulary).collect():
        counts[r["piece"], langs.index(r["lang"])] += r["n"]
    return langs, counts / counts.sum(0)


def predict(docs: DataFrame, langs: list[str], chances: np.ndarray, vocabulary: str) -> DataFrame:
    """One row per row of ``docs``: doc_id, lang_pred and score, the share of
    the predicted language in the probability per word of the whole text.
    Texts that are null or without letters are ``und`` with score 0."""
    model = docs.sparkSession.sparkContext.broadcast(chances)
    name = hash(chances.tobytes())

    def score(texts: list[str]) -> dict[str, list]:
        table = worker_table("languages", name)
        if len(table) > KEPT:
            table.clear()
        found = [words(t) for t in texts]
        for part in blocks(set().union(*found).difference(table)) if langs else ():
            table.update(zip(part, forward(part, model.value, vocabulary)))
        out = []
        for text_words in found:
            if not text_words or not langs:
                out.append((UNKNOWN, 0.0))
                continue
            total = np.zeros(len(langs))
            for word, n in Counter(text_words).items():
                total += n * table[word]
            odds = np.exp((total - total.max()) / len(text_words))
            out.append((langs[int(total.argmax())], float(odds.max() / odds.sum())))
        return {"lang_pred": [x for x, _ in out], "score": [x for _, x in out]}

    return map_texts(docs, "lang_pred string, score double", score)


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents that no model learns from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def languages(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Fit on the labelled rows of ``docs`` that are not held out and predict
    every row: doc_id, held_out, lang_pred, score. A prediction reads nothing
    but the text."""
    langs, chances = fit(docs.where(~held_out(F.col("doc_id"))).select("doc_id", "text", "lang"), vocabulary)
    found = predict(docs, langs, chances, vocabulary)
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
