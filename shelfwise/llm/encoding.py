"""Token ids of many texts at once, each distinct piece encoded a single time.

A byte-level BPE tokenizer never joins a visible character with white space that
follows it, so a text may be cut there and its pieces encoded apart. Pieces are
found and hashed with array operations; only those not seen before reach the
tokenizer.
"""

from __future__ import annotations

import json

import numpy as np
import tiktoken

from shelfwise.llm.words import WHITE_SPACE, TextSlice, hash_spans


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Where white space follows a visible character, as byte positions.

    Beyond ASCII a character may be a space of its own; after one of those that
    share their lead byte with such a space there is no cut.
    """
    space = WHITE_SPACE[data]
    at = np.flatnonzero(space[1:] & (data[:-1] > 0x20) & (data[:-1] != 0x7F)) + 1
    doubtful = np.flatnonzero(data[at - 1] >= 0x80)
    lead = data[np.maximum(at[doubtful] - 3, 0)]
    doubtful = doubtful[(data[at[doubtful] - 2] == 0xC2) | ((lead >= 0xE1) & (lead <= 0xE3))]
    return np.delete(at, doubtful)


PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
"""How a byte-level pre-tokenizer with its own pattern splits a text."""


def load_tokenizer(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """A byte-level BPE tokenizer from its JSON file, and the bytes in each token."""
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    vocabulary, merges = stored["model"]["vocab"], stored["model"]["merges"]
    made = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
    steps = stored["pre_tokenizer"]
    if made != sorted(made) or (steps["type"], steps.get("add_prefix_space"), stored["normalizer"]) != ("ByteLevel", False, None):
        raise ValueError(f"{path} is not a byte-level BPE tokenizer whose ids follow its merges")
    # The vocabulary writes printable bytes as themselves and the others, in order, as characters from 256 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    ranks = {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    sizes = np.zeros(max([*ranks.values(), *special.values()]) + 1, np.int64)
    for token, i in [*ranks.items(), *((t.encode(), i) for t, i in special.items())]:
        sizes[i] = len(token)
    return tiktoken.Encoding(path, pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens=special), sizes


class Encoder:
    """Encodes slices of texts; keeps the ids of up to ``capacity`` pieces."""

    def __init__(self, path: str, capacity: int):
        self.tokenizer, self.sizes = load_tokenizer(path)
        self.capacity = capacity
        self._forget()

    def _forget(self) -> None:
        self.known: dict[int, int] = {}
        self.ids = np.zeros(1 << 20, np.uint32)
        self.borders = np.zeros(self.capacity + 2, np.int64)

    def _learn(self, hashes: list[int], pieces: list[bytes]) -> None:
        # Pieces between white space and a visible character are encoded as one
        # text: its tokens end where the pieces end. Others go alone.
        joined = [i for i, p in enumerate(pieces) if WHITE_SPACE[p[0]] and 0x20 < p[-1] < 0x7F]
        alone = sorted({*range(len(pieces))}.difference(joined))
        order = joined + alone
        texts = [b"".join([pieces[i] for i in joined]).decode(), *(pieces[i].decode() for i in alone)]
        ids = np.concatenate([self.tokenizer.encode_to_numpy(t, allowed_special="all") for t in texts])
        first = len(self.known)
        if first + len(pieces) >= len(self.borders):
            self.borders = np.resize(self.borders, 2 * (first + len(pieces)))
        begin = self.borders[first]
        if begin + len(ids) > len(self.ids):
            self.ids = np.resize(self.ids, 2 * (begin + len(ids)))
        self.ids[begin:begin + len(ids)] = ids
        ends = np.cumsum([len(pieces[i]) for i in order])
        self.borders[first + 1:first + 1 + len(order)] = begin + np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 1
        self.known.update(zip([hashes[i] for i in order], range(first, first + len(order))))

    def pieces(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Borders of the pieces of a slice, and the piece with which each text begins."""
        size = len(texts.data)
        if not size:
            return np.zeros(1, np.int64), np.zeros(len(texts.offsets), np.int64)
        mark = np.zeros(size + 1, bool)
        mark[piece_starts(texts.data)] = True
        mark[texts.offsets] = True
        borders = np.flatnonzero(mark)
        return borders, np.searchsorted(borders, texts.offsets)

    def _indexes(self, texts: TextSlice, borders: np.ndarray) -> np.ndarray:
        hashes, first, inverse = np.unique(hash_spans(texts.data, borders[:-1], borders[1:]), return_index=True, return_inverse=True)
        if len(self.known) > self.capacity:
            self._forget()
        hashes = hashes.tolist()
        known = self.known
        new = [i for i, h in enumerate(hashes) if h not in known]
        if new:
            data = texts.data.tobytes()
            begins, ends = borders[first[new]].tolist(), borders[first[new] + 1].tolist()
            self._learn([hashes[i] for i in new], [data[a:b] for a, b in zip(begins, ends)])
        return np.fromiter(map(known.__getitem__, hashes), np.int64, len(hashes))[inverse]

    def count(self, texts: TextSlice, borders: np.ndarray) -> np.ndarray:
        """Number of tokens of each piece."""
        at = self._indexes(texts, borders)
        return self.borders[at + 1] - self.borders[at]

    def encode(self, texts: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of the texts end to end, and where each text's begin."""
        borders, first = self.pieces(texts)
        at = self._indexes(texts, borders)
        begin = self.borders[at]
        counts = self.borders[at + 1] - begin
        ends = np.concatenate([[0], np.cumsum(counts)])
        ids = self.ids[np.repeat(begin - ends[:-1], counts) + np.arange(ends[-1])]
        return ids, ends[first]


_encoders: dict[tuple[str, int], Encoder] = {}


def encoder(path: str, capacity: int = 400_000) -> Encoder:
    """The process's encoder for a tokenizer file; tasks that follow each other share it."""
    if (path, capacity) not in _encoders:
        _encoders[path, capacity] = Encoder(path, capacity)
    return _encoders[path, capacity]
