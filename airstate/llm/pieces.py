"""Unigram piece encoding and decoding: Viterbi search over a double-array trie."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import texts_of
from airstate.session import read_table

MARKER = "▁"
# A byte piece scores this much below the worst ordinary piece, so it is a last resort.
BYTE_PENALTY = 10.0
# Words whose encoding a task remembers; it starts afresh when they are full.
REMEMBERED = 300_000
# Characters of texts that are encoded together, and bytes that one search covers.
CHUNK_CHARS = 2_000_000
SEARCH_BYTES = 400_000
# Longer stretches without a blank are cut further before they are searched.
LONG_UNIT = 64


class Vocabulary(NamedTuple):
    """Pieces by id: their text with real blanks, their log scores, and the ids of the 256 bytes."""

    pieces: list[str | None]
    scores: list[float]
    byte_ids: list[int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read the pieces of a sentencepiece model.

    A merge model stores ranks, not log scores. Its pieces are given those of Zipf's law:
    minus the logarithm of the rank, normalised over all pieces.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = range(model.get_piece_size())
    plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    pieces: list[str | None] = [None] * len(ids)
    scores = [model.get_score(i) for i in ids]
    for i in plain:
        pieces[i] = model.id_to_piece(i).replace(MARKER, " ")
    if plain and sorted(scores[i] for i in plain) == [-float(r) for r in range(len(plain) - 1, -1, -1)]:
        total = math.log(sum(1 / (r + 1) for r in range(len(plain))))
        for i in plain:
            scores[i] = -math.log(1 - scores[i]) - total
    return Vocabulary(pieces, scores, [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])


class DoubleArrayTrie:
    """A trie over UTF-8 bytes in two arrays: a child of ``s`` by ``c`` is ``base[s] + c``, if ``check`` says ``s``."""

    def __init__(self, words: dict[bytes, int]):
        root: dict = {}
        for word, value in words.items():
            node = root
            for c in word:
                node = node.setdefault(c + 1, {})
            node[0] = value
        size = 1 << 16
        base, check = np.zeros(size, np.int32), np.full(size, -1, np.int32)
        check[0], first, queue = 0, 1, [(0, root)]
        for state, node in queue:
            codes = np.array(sorted(node), np.int64)
            while first < len(check) and check[first] >= 0:
                first += 1
            at = max(1, first - int(codes[0]))
            while True:
                while at + 2048 >= len(check):
                    base = np.concatenate([base, np.zeros(len(base), np.int32)])
                    check = np.concatenate([check, np.full(len(check), -1, np.int32)])
                free = (check[at + np.arange(1024)[:, None] + codes] < 0).all(1)
                if free.any():
                    at += int(free.argmax())
                    break
                at += 1024
            base[state] = at
            check[at + codes] = state
            for c in codes:
                child = at + int(c)
                if c:
                    queue.append((child, node[c]))
                else:
                    base[child] = node[0]
        self.base, self.check = base, check

    def step(self, states: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``states`` have a child by their byte of ``codes``, and those children."""
        children = self.base[states] + codes + 1
        found = self.check[children] == states
        return found, children[found]

    def values(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which of ``states`` end a stored word, and the values of those."""
        leaves = self.base[states]
        found = self.check[leaves] == states
        return found, self.base[leaves[found]]


class PieceCodec:
    """Encodes texts to piece ids and decodes them without loss."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.trie = DoubleArrayTrie({p.encode(): i for i, p in enumerate(vocabulary.pieces) if p})
        self.bytes = [None if p is None else p.encode() for p in vocabulary.pieces]
        for b, i in enumerate(vocabulary.byte_ids):
            self.bytes[i] = bytes([b])
        self.byte_score = min(s for s, p in zip(vocabulary.scores, vocabulary.pieces) if p) - BYTE_PENALTY
        # Texts are cut where a blank follows another character. That loses nothing as long
        # as no piece spans such a place.
        self.cuts = not any(p and " " in p.lstrip(" ") for p in vocabulary.pieces)
        self.known: dict[bytes, list[int]] = {}
        self.weights = np.array(vocabulary.scores)
        self.byte_ids = np.array(vocabulary.byte_ids, np.int32)

    def best(self, texts: list[bytes]) -> list[list[int]]:
        """For each text the ids of the pieces with the highest total score.

        One Viterbi search over all texts at once: at every start, the trie is walked for
        those texts that still match. Of equal totals the first found wins, that with the
        earlier start and then the ordinary piece.
        """
        size = np.fromiter(map(len, texts), np.int64, len(texts))
        longest = int(size.max(initial=0))
        # No UTF-8 text holds the byte 255, so padding never matches.
        codes = np.full((len(texts), longest + 1), 255, np.int64)
        codes[np.arange(longest + 1) < size[:, None]] = np.frombuffer(b"".join(texts), np.uint8)
        total = np.full((len(texts), longest + 1), -np.inf)
        total[:, 0] = 0
        came, piece = np.zeros(total.shape, np.int32), np.zeros(total.shape, np.int32)

        def offer(rows: np.ndarray, start: int, end: int, ids: np.ndarray, scores: np.ndarray | float) -> None:
            sums = total[rows, start] + scores
            better = sums > total[rows, end]
            rows = rows[better]
            total[rows, end], came[rows, end], piece[rows, end] = sums[better], start, ids[better]

        for start in range(longest):
            rows = here = np.flatnonzero(size > start)
            states = np.zeros(len(rows), np.int64)
            for end in range(start + 1, longest + 1):
                found, states = self.trie.step(states, codes[rows, end - 1])
                rows = rows[found]
                if not len(rows):
                    break
                whole, ids = self.trie.values(states)
                offer(rows[whole], start, end, ids, self.weights[ids])
            offer(here, start, start + 1, self.byte_ids[codes[here, start]], self.byte_score)

        ids: list[list[int]] = [[] for _ in texts]
        at, rows = size, np.flatnonzero(size)
        while len(rows):
            for row, i in zip(rows.tolist(), piece[rows, at[rows]].tolist()):
                ids[row].append(i)
            at[rows] = came[rows, at[rows]]
            rows = rows[at[rows] > 0]
        for got in ids:
            got.reverse()
        return ids

    def _units(self, text: str) -> list[bytes]:
        """Parts of ``text``, a blank put before it, that can be encoded one by one."""
        if not text:
            return []
        whole = b" " + text.encode("utf-8", "surrogatepass")
        if not self.cuts:
            return [whole]
        units, blanks = [], b" "
        for word in whole[1:].split(b" "):
            if word:
                units.append(blanks + word)
                blanks = b" "
            else:
                blanks += b" "
        if len(blanks) > 1:
            units.append(blanks[1:])
        return [part for u in units for part in (self._split(u) if len(u) > LONG_UNIT else (u,))]

    def _split(self, unit: bytes) -> list[bytes]:
        """Cut ``unit`` wherever no piece that it holds spans the place, which loses no way to encode it.

        The trie is walked from all places at once, as far as the longest piece.
        """
        codes = np.frombuffer(unit, np.uint8).astype(np.int64)
        ends = np.arange(1, len(codes) + 1)
        reach, at, states = ends.copy(), ends - 1, np.zeros(len(codes), np.int64)
        for depth in range(len(codes)):
            found, states = self.trie.step(states, codes[at + depth])
            at = at[found]
            whole, _ = self.trie.values(states)
            reach[at[whole]] = at[whole] + depth + 1
            inside = at + depth + 1 < len(codes)
            at, states = at[inside], states[inside]
            if not len(at):
                break
        cuts = ends[np.maximum.accumulate(reach) == ends].tolist()
        return [unit[a:b] for a, b in zip([0, *cuts], cuts)]

    def _learn(self, units: set[bytes]) -> None:
        """Encode unknown units, those of like length together, a bounded number of bytes at once."""
        if len(self.known) + len(units) > REMEMBERED:
            self.known.clear()
        new = sorted((u for u in units if u not in self.known), key=len)
        while new:
            n = max(1, min(len(new), SEARCH_BYTES // len(new[0])))
            while n > 1 and n * len(new[n - 1]) > SEARCH_BYTES:
                n //= 2
            self.known.update(zip(new[:n], self.best(new[:n])))
            del new[:n]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Piece ids of each text."""
        units = [self._units(t) for t in texts]
        self._learn(set().union(*units))
        out = []
        for parts in units:
            ids: list[int] = []
            for unit in parts:
                ids += self.known[unit]
            out.append(np.array(ids, np.int32))
        return out

    def decode(self, ids: Iterable[int]) -> str:
        """The text that ``ids`` came from; ids without a text of their own are skipped."""
        text = b"".join([self.bytes[i] or b"" for i in np.asarray(ids).tolist()])
        return text.removeprefix(b" ").decode("utf-8", "replace")


def encoded(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and the piece ids of every text, with a proof that they decode to it.

    Returns ``doc_id``, ``pieces`` (array of ids), ``n_pieces`` and ``restored``, which is
    true if the ids decode to the very text. Null and empty texts have no pieces. The
    character that marks blanks inside pieces is spelt in bytes where a text holds it, so
    it comes back unchanged. Every input row gives one row, repeated rows too.
    """
    vocabulary = load_vocabulary(model)
    shared = docs.sparkSession.sparkContext.broadcast(PieceCodec(vocabulary))

    @F.pandas_udf("pieces array<int>, restored boolean")
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        codec = shared.value
        for batch in batches:
            chunk, size = [], 0
            for at, text in enumerate(batch, 1):
                chunk.append(text)
                size += len(text)
                if size >= CHUNK_CHARS or at == len(batch):
                    ids = codec.encode(chunk)
                    restored = [codec.decode(i) == t for i, t in zip(ids, chunk)]
                    yield pd.DataFrame({"pieces": ids, "restored": restored})
                    chunk, size = [], 0

    rows = texts_of(docs).select("doc_id", pieces("text").alias("_got"))
    return rows.select("doc_id", "_got.pieces", F.size("_got.pieces").cast("long").alias("n_pieces"), "_got.restored")


def decoded(rows: DataFrame, model: str) -> DataFrame:
    """``doc_id`` and ``text`` from the ``pieces`` of ``rows``; null pieces give a null text."""
    shared = rows.sparkSession.sparkContext.broadcast(PieceCodec(load_vocabulary(model)))

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for ids in batches:
            yield pd.Series([None if i is None else shared.value.decode(i) for i in ids], dtype="object")

    return rows.select("doc_id", text("pieces").alias("text"))


def default_model() -> str:
    """The piece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of all documents."""
    return encoded(read_table(spark, data_dir, "documents"), default_model())
