"""Byte-level BPE encoding by speculation: guess by longest match, check all pairs at once, merge only what fails.

A split of a word into tokens is the one that BPE merging gives exactly when
every two neighbouring tokens, merged on their own, come out as those same
two tokens.  So new words are split greedily by longest match, the pairs of
all of them are checked together against a table of known pairs, and only
words with a failing pair are merged step by step.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE.  It is read
once by the caller's process and sent to the tasks (a few megabytes, whatever
the size of the data).
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from array import array
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from shardmart.llm.arrow import map_rows, utf8

SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")  # no word reaches across these
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
NEVER = 1 << 40  # the rank of a pair that no merge joins
REMEMBERED = 250_000  # chunks, and pairs, that one Python worker keeps


def byte_letters() -> dict[str, int]:
    """The printable stand-in that vocabulary files use for each byte: itself if visible, else the next free letter from 256."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteBpe:
    """Encoder and decoder for one vocabulary; remembers what it has met, up to a limit."""

    def __init__(self, vocabulary: str):
        content = json.loads(vocabulary)
        letters = byte_letters()

        def raw(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        ids = {raw(token): i for token, i in content["model"]["vocab"].items()}
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        codes = np.array([ids[raw(a)] << 32 | ids[raw(b)] for a, b in merges])
        order = np.argsort(codes)
        self.merge_codes, self.merge_ranks = codes[order], order
        self.merge_results = np.array([ids[raw(a + b)] for a, b in merges])[order]
        self.special = {t["content"]: t["id"] for t in content["added_tokens"]}
        by_id = {i: token for token, i in ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.bytes_of = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
        self.lengths = np.array([len(b) for b in self.bytes_of])
        self.byte_ids = np.array([ids[bytes([b])] for b in range(256)])
        self.starts = {token[:end]: -1 for token in ids for end in range(1, len(token))} | ids
        self.stops = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.chunks: dict[str, bytes] = {}
        self.pairs: dict[int, bool] = {}

    def merged(self, words: list[bytes]) -> list[np.ndarray]:
        """Exact BPE of all words side by side: each round joins every word's pair of the lowest rank."""
        done: list[np.ndarray] = [np.zeros(0, np.int64)] * len(words)
        sizes = np.array([len(w) for w in words], np.int64)
        parts = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), sizes)
        while len(parts):
            codes = np.append(parts[:-1] << 32 | parts[1:], -1)
            at = np.minimum(np.searchsorted(self.merge_codes, codes), len(self.merge_codes) - 1)
            inside = np.append(owner[:-1] == owner[1:], False)
            rank = np.where(inside & (self.merge_codes[at] == codes), self.merge_ranks[at], NEVER)
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            sizes = np.diff(starts, append=len(parts))
            best = np.minimum.reduceat(rank, starts)
            for i in np.flatnonzero(best == NEVER).tolist():
                done[owner[starts[i]]] = parts[starts[i]:starts[i] + sizes[i]]
            least = np.repeat(best, sizes)
            join = (rank == least) & (rank < NEVER)
            places = np.flatnonzero(join)
            run = np.flatnonzero(np.diff(places, prepend=-2) > 1)  # in a row of equal tokens, every second pair
            nth = np.arange(len(places)) - np.repeat(run, np.diff(run, append=len(places)))
            places = places[nth % 2 == 0]
            parts[places] = self.merge_results[at[places]]
            keep = least < NEVER
            keep[places + 1] = False
            parts, owner = parts[keep], owner[keep]
        return done

    def guessed(self, word: bytes) -> list[int]:
        """The longest token at each place."""
        out, at, starts = [], 0, self.starts
        while at < len(word):
            end = at + 1
            while (token := starts.get(word[at:end])) is not None:
                if token >= 0:
                    longest, after = token, end
                if end == len(word):
                    break
                end += 1
            out.append(longest)
            at = after
        return out

    def learn(self, new: list[str]) -> None:
        """Add the ids of chunks that aren't known yet."""
        split = [WORDS.findall(chunk) for chunk in new]
        place_of = {word: i for i, word in enumerate(set(chain.from_iterable(split)))}
        words = [word.encode("utf-8", "replace") for word in place_of]
        guesses = [self.guessed(word) for word in words]
        sizes = np.array([len(g) for g in guesses])
        flat = np.fromiter(chain.from_iterable(guesses), np.int64, sizes.sum())
        codes = flat[:-1] << 32 | flat[1:]
        inside = np.ones(len(codes), bool)
        inside[np.cumsum(sizes)[:-1] - 1] = False  # from one word to the next
        distinct, place = np.unique(codes[inside], return_inverse=True)
        if len(self.pairs) > REMEMBERED:
            self.pairs.clear()
        unknown = [code for code in distinct.tolist() if code not in self.pairs]
        joined = self.merged([self.bytes_of[code >> 32] + self.bytes_of[code & 0xFFFFFFFF] for code in unknown])
        self.pairs.update((code, len(ids) == 2 and ids[0] == code >> 32) for code, ids in zip(unknown, joined, strict=True))
        fits = np.ones(len(flat), bool)
        fits[:-1][inside] = np.fromiter(map(self.pairs.__getitem__, distinct.tolist()), bool, len(distinct))[place]
        failing = np.flatnonzero(~np.logical_and.reduceat(fits, np.cumsum(sizes) - sizes)).tolist()
        for i, ids in zip(failing, self.merged([words[i] for i in failing]), strict=True):
            guesses[i] = ids.tolist()
        ids_of = {word: array("I", guesses[i]).tobytes() for word, i in place_of.items()}
        self.chunks.update((chunk, b"".join(map(ids_of.__getitem__, parts))) for chunk, parts in zip(new, split, strict=True))

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each whole text."""
        parts = [self.stops.split(t) if self.stops else [t] for t in texts]
        split = [[[p] if p in self.special else CHUNKS.findall(p) for p in text] for text in parts]
        if len(self.chunks) > REMEMBERED:
            self.chunks.clear()
        self.chunks.update((text, array("I", [i]).tobytes()) for text, i in self.special.items())
        if new := list(set().union(*chain.from_iterable(split)).difference(self.chunks)):
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.chunks.__getitem__, chain.from_iterable(text))), np.uint32) for text in split]

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.bytes_of.__getitem__, ids.tolist())).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> ByteBpe:
    """The encoder of this Python worker, with all that it has learnt in earlier tasks."""
    return ByteBpe(vocabulary)


def read_vocabulary(path: str | None = None) -> str:
    """The text of a vocabulary file; by default ``byte_bpe_50k.json`` in the folder named by ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_documents(docs: DataFrame, vocabulary: str, keep_ids: bool = False) -> DataFrame:
    """Encode every whole text and decode it again: token count and digests of ids and decoded text per row.

    ``keep_ids`` adds the token ids themselves as ``ids``.  A NULL text counts
    as empty and has no tokens.  Special tokens written out in a text get
    their own id.  A row comes back for each row, repeated or not.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batch: pa.RecordBatch) -> dict:
        bpe = encoder(shared.value)
        ids = bpe.encode([t.decode("utf-8", "replace") for t in batch.column("text").to_pylist()])
        out = {"doc_id": batch.column("doc_id"), "n_tokens": [len(i) for i in ids],
               "ids_sha256": [hashlib.sha256(i.tobytes()).hexdigest() for i in ids],
               "decoded_sha256": [hashlib.sha256(bpe.decode(i).encode()).hexdigest() for i in ids]}
        return out | ({"ids": [i.view(np.int32) for i in ids]} if keep_ids else {})

    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * keep_ids
    return map_rows(docs.select("doc_id", utf8("text").alias("text")), run, schema)
