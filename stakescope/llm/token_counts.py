"""Token counts of whole texts by byte-pair merging in numpy arrays.

The vocabulary file is one of the ``tokenizers`` library with lower-casing, a
pattern that picks the pre-tokens and a suffix that marks word ends.  The
distinct pre-tokens of a batch lie one after another in a flat symbol array.
In every step each pre-token finds its adjacent pair of lowest rank, all these
pairs are merged at once, and pre-tokens without a pair in the vocabulary are
done: their remaining symbols are their tokens.  Merging every copy of a pair
at once is the same as merging one by one, because a pair that contains a
merged symbol always ranks after the merge that made it.
"""

from __future__ import annotations

import functools
import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from stakescope.llm.hashing import Memory, flat_bytes, slices, word_bounds
from stakescope.llm.storage import table

#: Words whose counts a task remembers, and text that it splits at a time.
REMEMBERED = 2_000_000
ROWS_AT_A_TIME = 2000
BYTES_AT_A_TIME = 1_000_000


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves; the other bytes take
    the code points from 256 on, in order.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class MergeTable:
    """Ranks of symbol pairs and the first symbols of every byte."""

    def __init__(self, model: dict):
        vocab, end = model["vocab"], model.get("end_of_word_suffix") or ""
        self.inner = np.array([vocab[s] for s in byte_symbols()], np.int64)
        self.last = np.array([vocab[s + end] for s in byte_symbols()], np.int64)
        self.width = len(vocab)
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        keys = np.array([vocab[a] * self.width + vocab[b] for a, b in pairs], np.int64)
        made = np.array([vocab[a + b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks, self.made = keys[order], order, made

    def count(self, words: list[str]) -> np.ndarray:
        """Number of tokens of each pre-token; none of them may be empty."""
        raw = [w.encode("utf-8") for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        symbols = np.frombuffer(b"".join(raw), np.uint8)
        ends = np.cumsum(sizes)
        symbols = self.inner[symbols]
        symbols[ends - 1] = self.last[np.frombuffer(b"".join(raw), np.uint8)[ends - 1]]
        owner = np.repeat(np.arange(len(raw)), sizes)
        counts = np.ones(len(raw), np.int64)
        none = len(self.keys)
        while len(symbols) > 1:
            pair = symbols[:-1] * self.width + symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pair), none - 1)
            rank = np.where((self.keys[at] == pair) & (owner[:-1] == owner[1:]), self.ranks[at], none)
            rank = np.append(rank, none)
            starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lengths = np.diff(np.append(starts, len(owner)))
            best = np.minimum.reduceat(rank, starts)
            counts[owner[starts]] = lengths
            live = np.repeat(best < none, lengths)
            hit = (rank == np.repeat(best, lengths)) & live
            # Of neighbouring hits (a run of one symbol) every second one is merged.
            where = np.arange(len(hit))
            run = np.maximum.accumulate(np.where(hit & ~np.append(False, hit[:-1]), where, 0))
            hit &= (where - run) % 2 == 0
            symbols[hit] = self.made[rank[hit]]
            keep = live & ~np.append(False, hit[:-1])
            symbols, owner = symbols[keep], owner[keep]
        return counts


class TokenCounter:
    """Counts the tokens of texts as the library does for the same file.

    No pre-token holds a blank, so texts are cut at blanks first; only words
    that are new are split into pre-tokens and merged.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        self.merges = MergeTable(spec["model"])
        self.pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.special = regex.compile("|".join(regex.escape(t["content"]) for t in spec["added_tokens"]))
        self.memory = Memory(self._learn, self._forget, REMEMBERED)
        self._forget()

    def _forget(self) -> None:
        self.counts = np.empty(0, np.int64)

    def _pieces(self, word: str) -> tuple[list[str], int]:
        """Pre-tokens, and the number of special tokens, which end the text around them."""
        parts = self.special.split(word) if "<|" in word else [word]
        pieces: list[str] = []
        for part in parts:
            # The library lower-cases character by character, without the final form of sigma.
            pieces += self.pattern.findall(unicodedata.normalize("NFC", part).replace("Σ", "σ").lower())
        return pieces, len(parts) - 1

    def _learn(self, words: list[bytes]) -> None:
        split = [self._pieces(w.decode("utf-8")) for w in words]
        pieces = list(set().union(*(p for p, _ in split)))
        tokens = dict(zip(pieces, self.merges.count(pieces).tolist())) if pieces else {}
        found = [sum(map(tokens.__getitem__, p)) + special for p, special in split]
        self.counts = np.append(self.counts, np.array(found, np.int64))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Number of tokens of every text; a null has none."""
        data, offsets = flat_bytes(texts)
        starts, ends, first = word_bounds(data, offsets)
        number = self.memory.look_up(data, starts, ends)
        before = np.append(0, np.cumsum(self.counts[number]))
        return before[first[1:]] - before[first[:-1]]


@functools.cache
def shared_counter(path: str) -> TokenCounter:
    """One counter for all tasks that a worker process runs, so that they share its memory."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 2048) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than ``limit`` tokens) of every row.

    ``docs`` has doc_id and text; other columns are ignored.  A null text is an
    empty one and has no tokens.  Each row is counted for itself, so repeated
    rows repeat in the result.  ``tokenizer_path`` is readable on every executor.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = shared_counter(tokenizer_path)
        for batch in (part for whole in batches for part in slices(whole, "text", ROWS_AT_A_TIME, BYTES_AT_A_TIME)):
            n = counter.count(batch.column("text"))
            size = np.diff(flat_bytes(batch.column("text"))[1])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(size), pa.array(n), pa.array(n > limit)],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"],
            )

    key = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        count, f"doc_id {key}, n_bytes long, n_tokens long, over_limit boolean"
    )


def document_token_counts(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of all documents with the lower-case vocabulary of 49,000 tokens."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return count_tokens(table(spark, data_dir, "documents"), f"{folder}/word_bpe_49k.json")
