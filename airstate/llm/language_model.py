"""Score texts with a small neural language model trained on the corpus itself.

The model is log-bilinear: the vectors of the words before a place, each weighted by its
distance, add up to a prediction, whose product with every output vector ranks what may
follow. Its outputs are groups: frequent words have one each, all others share one with the
words that end alike. A word's probability is that of its group after these words, times its
share of the group's count in the corpus. All probabilities at one place add up to 1.

Training needs no sum over all outputs: each word is told from words drawn at random
(noise-contrastive estimation). Every task trains on its own texts, and the average of all
tasks' weights starts the next round, so that each text is read once in training.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airstate.llm.common import stored, texts_of
from airstate.session import read_table

# At most so many frequent words, whose counts every task holds, and those with a group of their own.
LISTED, OWN = 1 << 17, 256
# Groups of all other words, by their last bytes.
ENDINGS, ENDING_BYTES = 256, 3
# Longer words are counted under their digest, which bounds what is moved and held for a word.
WORD_BYTES = 64
CONTEXT, SIZE = 2, 8
ROUNDS, BATCH, RATE = 2, 1024, 0.3
# Noise words drawn for each batch, and how many times likelier noise is than text.
NOISE, NOISE_RATIO = 32, 16
SMOOTHING = 0.1
# Distinct words that a task counts, and words it scores, before it passes them on.
COUNTED, SCORED = 300_000, 1 << 20
END = b""


def key_of(word: bytes) -> bytes:
    """What a word is counted under: itself, or its digest after a blank if it is very long."""
    return word if len(word) <= WORD_BYTES else b" " + hashlib.blake2b(word, digest_size=16).hexdigest().encode()


def words_in(text: str) -> list[bytes]:
    """The words of a text with A-Z in lower case, and the end."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    words.append(END)
    return words


def in_training() -> Column:
    """True for the nine in ten documents that the model learns from; false without a ``doc_id``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 10 != 0, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` of every distinct word, the end included."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(words_in(text))
                if len(found) > COUNTED:
                    yield pd.DataFrame({"word": list(map(key_of, found)), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(map(key_of, found)), "n": list(found.values())})

    rows = texts_of(docs).select("text").mapInPandas(count, "word binary, n bigint")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


class Codes(dict):
    """The place of each listed word; of any other word, that of its ending, after the listed ones."""

    def __missing__(self, word: bytes) -> int:
        return len(self) + zlib.crc32(key_of(word)[-ENDING_BYTES:]) % ENDINGS


class Vocabulary(NamedTuple):
    """The listed words by falling count, and the mass of every group: its counts, smoothed."""

    words: list[bytes]
    counts: np.ndarray
    masses: np.ndarray
    tokens: int
    distinct: int

    def codes(self) -> Codes:
        return Codes(zip(self.words, range(len(self.words))))

    def groups(self) -> np.ndarray:
        """The group of each code."""
        own = len(self.masses) - ENDINGS
        endings = [own + zlib.crc32(w[-ENDING_BYTES:]) % ENDINGS for w in self.words[own:]]
        return np.concatenate([np.arange(own), np.array(endings, np.int64), own + np.arange(ENDINGS)])

    def log_counts(self) -> np.ndarray:
        """The logarithm of each code's smoothed count; 0 for endings, whose words are looked up later."""
        return np.concatenate([np.log10(self.counts + SMOOTHING), np.zeros(ENDINGS)])


def _frequent(counts: DataFrame) -> list[tuple[bytes, int]]:
    """The most frequent words with their counts, as far down as ``LISTED`` words allow.

    Steps of a twelfth in frequency are taken or left whole, so that only these words are
    sent to the driver, whatever the number of tasks.
    """
    step = F.floor(F.log2("n") * 8)
    short = counts.where(~F.startswith("word", F.lit(b" ")))
    least, listed = None, 0
    for at, words in sorted(map(tuple, short.groupBy(step).count().collect()), reverse=True):
        listed += words
        if listed > LISTED:
            break
        least = at
    found = short.where(step >= least).collect() if least is not None else []
    return sorted(((bytes(r["word"]), r["n"]) for r in found), key=lambda r: (-r[1], r[0]))


def vocabulary_of(counts: DataFrame) -> Vocabulary:
    """What tasks need to know of the stored ``counts``; its size has a bound at any input."""
    tokens, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    listed = _frequent(counts)
    own = listed[:OWN]
    ending = F.crc32(F.substring("word", -ENDING_BYTES, ENDING_BYTES)) % ENDINGS
    masses = np.full(len(own) + ENDINGS, SMOOTHING)
    masses[: len(own)] += [n for _, n in own]
    others = counts.where(~F.col("word").isin([word for word, _ in own]))
    for group, mass in others.groupBy(ending).agg(F.sum(F.col("n") + SMOOTHING)).collect():
        masses[len(own) + group] += mass
    return Vocabulary([w for w, _ in listed], np.array([n for _, n in listed], np.float64), masses, tokens, distinct)


class Model:
    """Weights in one table: for each group its context vector, output vector and bias; then the
    weights of the context places."""

    def __init__(self, table: np.ndarray):
        self.table = table.astype(np.float32)
        words = self.table[:-CONTEXT]
        self.inputs, self.outputs, self.bias = words[:, :SIZE], words[:, SIZE:-1], words[:, -1]
        self.places = self.table[-CONTEXT:, :SIZE]

    @classmethod
    def untrained(cls, masses: np.ndarray) -> Model:
        """Small random vectors, and biases that give each group its share of the corpus."""
        table = np.random.default_rng(0).normal(0, 0.1, (len(masses) + CONTEXT, 2 * SIZE + 1))
        table[:-CONTEXT, -1] = np.log(masses / masses.sum())
        table[-CONTEXT:] = 1
        return cls(table)

    def predictions(self, before: np.ndarray) -> np.ndarray:
        """The predicted vector for each row of ``before``, the groups of the words before a place."""
        return (self.inputs[before] * self.places).sum(1)

    def log_probabilities(self, before: np.ndarray, groups: np.ndarray) -> np.ndarray:
        """The decimal logarithm of each group's probability after the words before it.

        Equal contexts are normalised once, in batched products over all outputs.
        """
        width = len(self.bias)
        _, first, context = np.unique(before @ width ** np.arange(CONTEXT), return_index=True, return_inverse=True)
        predicted = self.predictions(before[first])
        total = np.concatenate(
            [np.log(np.exp(predicted[a : a + 4096] @ self.outputs.T + self.bias).sum(1)) for a in range(0, len(first), 4096)]
        )
        scores = np.einsum("ij,ij->i", predicted[context], self.outputs[groups]) + self.bias[groups]
        return (scores - total[context]).astype(np.float64) / math.log(10)


class Trainer:
    """Gradient steps with rates that fall as a weight has moved (Adagrad)."""

    def __init__(self, model: Model, masses: np.ndarray, seed: int):
        self.model, self.moved = model, np.full(model.table.shape, 0.01, np.float32)
        self.rising = np.cumsum(masses / masses.sum())
        self.log_noise = np.log(NOISE_RATIO * masses / masses.sum()).astype(np.float32)
        self.random = np.random.default_rng(seed)

    def _added(self, at: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """The sum of ``rows`` for each group in ``at``."""
        return np.stack([np.bincount(at, column, len(self.log_noise)) for column in rows.T], 1)

    def step(self, before: np.ndarray, groups: np.ndarray) -> None:
        m = self.model
        noise = np.minimum(np.searchsorted(self.rising, self.random.random(NOISE)), len(self.rising) - 1)
        inputs, outputs = m.inputs[before], m.outputs[groups]
        predicted = (inputs * m.places).sum(1)
        text = (predicted * outputs).sum(1) + m.bias[groups] - self.log_noise[groups]
        drawn = predicted @ m.outputs[noise].T + m.bias[noise] - self.log_noise[noise]
        text = 1 / (1 + np.exp(np.clip(text, -60, 60)))
        drawn = -NOISE_RATIO / NOISE / (1 + np.exp(np.clip(-drawn, -60, 60)))
        back = text[:, None] * outputs + drawn @ m.outputs[noise]
        slope = np.zeros_like(m.table)
        words = slope[:-CONTEXT]
        for place in range(CONTEXT):
            words[:, :SIZE] += self._added(before[:, place], back * m.places[place])
            slope[place - CONTEXT, :SIZE] = (back * inputs[:, place]).sum(0)
        words[:, SIZE:] = self._added(groups, np.column_stack([text[:, None] * predicted, text]))
        np.add.at(words[:, SIZE:], noise, np.column_stack([drawn.T @ predicted, drawn.sum(0)]))
        slope /= len(groups)
        self.moved += slope**2
        m.table += RATE * slope / np.sqrt(self.moved)


def contexts(groups: np.ndarray, end: int) -> np.ndarray:
    """The groups before each place of one text, the nearest first; a text begins after an end."""
    padded = np.concatenate([np.full(CONTEXT, end), groups[:-1]])
    return np.stack([padded[CONTEXT - 1 - i : len(padded) - i] for i in range(CONTEXT)], 1)


def trained(docs: DataFrame, vocabulary: Vocabulary) -> Model:
    """The model after all rounds over ``docs``; it stays untrained without a text."""
    model = Model.untrained(vocabulary.masses)
    columns = [f"w{i}" for i in range(model.table.shape[1])]

    for turn in range(ROUNDS):
        table = model.table

        def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, codes, group_of = Model(table.copy()), vocabulary.codes(), vocabulary.groups()
            trainer = Trainer(own, vocabulary.masses, TaskContext.get().partitionId() * ROUNDS + turn)
            before, groups, waiting, seen = [], [], 0, 0
            for batch in batches:
                for text in batch["text"]:
                    words = words_in(text)
                    groups.append(group_of[np.fromiter(map(codes.__getitem__, words), np.int64, len(words))])
                    before.append(contexts(groups[-1], group_of[codes[END]]))
                    waiting += len(words)
                    if waiting >= 64 * BATCH:
                        seen += _steps(trainer, before, groups)
                        before, groups, waiting = [], [], 0
            seen += _steps(trainer, before, groups)
            if seen:
                rows = pd.DataFrame(own.table.astype(np.float64) * seen, columns=columns)
                yield rows.assign(row=np.arange(len(rows)), n=seen)

        schema = ", ".join(["row int", "n bigint", *(f"{c} double" for c in columns)])
        share = F.floor(F.crc32(F.col("doc_id").cast("string")) / 10) % ROUNDS == turn
        rows = texts_of(docs.where(share)).select("text").mapInPandas(learn, schema)
        rows = rows.groupBy("row").agg(*((F.sum(c) / F.sum("n")).alias(c) for c in columns)).orderBy("row")
        if found := rows.select(columns).collect():  # as many rows as there are weights' rows
            model = Model(np.array(found))
    return model


def _steps(trainer: Trainer, before: list[np.ndarray], groups: list[np.ndarray]) -> int:
    """Train on these texts in batches; returns the number of words."""
    if not groups:
        return 0
    x, y = np.concatenate(before), np.concatenate(groups)
    for at in range(0, len(y), BATCH):
        trainer.step(x[at : at + BATCH], y[at : at + BATCH])
    return len(y)


def _scored_parts(docs: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """What tasks can tell of each text, and a row for each unlisted word in it that is still to be counted."""
    schema = f"""row bigint, doc_id {docs.schema["doc_id"].dataType.simpleString()}, held_out boolean, n_tokens bigint,
                 n_known bigint, base double, model double, word binary, times bigint"""
    codes = vocabulary.codes()
    group_of, log_counts = vocabulary.groups(), vocabulary.log_counts()
    log_masses, end = np.log10(vocabulary.masses), group_of[codes[END]]

    def parts_of(row: int, texts: list[tuple], id_type: pa.DataType) -> pa.RecordBatch:
        ids, held_out, found, others = zip(*texts)
        code = np.concatenate(found)
        sizes = np.array([len(c) for c in found])
        chance = model.log_probabilities(np.concatenate([contexts(group_of[c], end) for c in found]), group_of[code])
        sums = [code < len(codes), log_counts[code], chance - log_masses[group_of[code]]]
        sums = [np.add.reduceat(x, np.cumsum(sizes) - sizes, dtype=t) for x, t in zip(sums, ("i8", "f8", "f8"))]
        rest = [(row + i, key_of(w), n) for i, words in enumerate(others) for w, n in words.items()]
        of_texts = [pa.array(ids, id_type), pa.array(held_out, pa.bool_()), *map(pa.array, [sizes, *sums])]
        rows = pa.array([*range(row, row + len(ids)), *(r for r, _, _ in rest)], pa.int64())
        of_words = [pa.array([w for _, w, _ in rest], pa.binary()), pa.array([n for _, _, n in rest], pa.int64())]
        return pa.RecordBatch.from_arrays(
            [
                rows,
                *(pa.concat_arrays([c, pa.nulls(len(rest), c.type)]) for c in of_texts),
                *(pa.concat_arrays([pa.nulls(len(ids), c.type), c]) for c in of_words),
            ],
            names=["row", "doc_id", "held_out", "n_tokens", "n_known", "base", "model", "word", "times"],
        )

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row, texts, waiting, id_type = TaskContext.get().partitionId() << 40, [], 0, pa.null()
        for batch in batches:
            id_type = batch["doc_id"].type
            for doc_id, held_out, text in zip(batch["doc_id"], batch["held_out"], batch["text"]):
                words = words_in(text.as_py())
                code = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
                others = Counter(words[i] for i in np.flatnonzero(code >= len(codes)).tolist())
                texts.append((doc_id.as_py(), held_out.as_py(), code, others))
                waiting += len(words)
                if waiting >= SCORED:
                    yield parts_of(row, texts, id_type)
                    row, texts, waiting = row + len(texts), [], 0
        if texts:
            yield parts_of(row, texts, id_type)

    return texts_of(docs, (~in_training()).alias("held_out")).mapInArrow(score, schema)


def scored(docs: DataFrame) -> DataFrame:
    """The probability of every text under the trained model, beside that by word counts alone.

    Returns ``doc_id``, ``held_out`` (the model did not learn from it), ``n_tokens``,
    ``n_known`` (tokens seen in training), ``train_tokens``, ``base_score`` and ``score``,
    both decimal logarithms. The end of a text counts as a token, so null and empty texts
    have one. Every input row gives one row, repeated rows too, and rows without a
    ``doc_id`` are held out. With no text to learn from, all words are unknown.
    """
    counts = stored(word_counts(docs.where(in_training())), "language-model")
    vocabulary = vocabulary_of(counts)
    model = trained(docs.where(in_training()), vocabulary)
    parts = stored(_scored_parts(docs, vocabulary, model), "language-model")
    log_count = F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)
    others = (
        parts.where("word is not null").select("row", "word", "times").join(counts, "word", "left")
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * log_count).alias("others"),
            F.sum(F.when(F.col("n").isNotNull(), F.col("times")).otherwise(0)).alias("known"),
        )
    )
    whole = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    counted = F.col("base") + F.coalesce("others", F.lit(0.0))
    return parts.where("word is null").join(others, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("n_known") + F.coalesce("known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (counted - F.col("n_tokens") * whole).alias("base_score"),
        (counted + F.col("model")).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score of every document by a model trained on nine in ten of them."""
    return scored(read_table(spark, data_dir, "documents"))
