"""Document scores from a masked language model.

A small network predicts a word from the words on both sides.  A document's
score is the sum over all its words of the log-probability of the word given its
neighbours.  Words are hashed to four digits of base 64, so that nearly every word
has a class of its own; the network predicts each digit given the ones before.

Training runs where the text is: each task trains its own copy on every
word of all its documents, masked in turn, and Spark averages the copies.  What
belongs to one word or class is averaged over the copies that met it.  Only the
averaged network, whose size is fixed, comes to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from segkit.llm.words import Words, text_chunks

DIGIT = 64
DIGITS = 4
WIDTH = 32
REACH = 3
BATCH = 2048
#: Bytes of text that a copy of the network learns from, or less where cores would be idle.  Copies are shuffled, so small shares cost disk.
SHARE = 1 << 26
#: Rows of one part of the network that travel together.
PIECE = 4096
#: Neighbours are told apart by their first two digits; one more class stands for the blanks around a text.
NEIGHBOURS = DIGIT ** 2
_SHAPES = {"left": (NEIGHBOURS + 1, WIDTH), "right": (NEIGHBOURS + 1, WIDTH)}
for _i in range(DIGITS):
    _SHAPES |= {f"given{_i}": (DIGIT ** _i, WIDTH), f"digit{_i}": (WIDTH, DIGIT), f"bias{_i}": (1, DIGIT)}
Model = dict[str, np.ndarray]


def new_model() -> Model:
    rng = np.random.default_rng(11)
    return {k: (np.zeros(s) if "bias" in k else rng.normal(0, 0.05, s)).astype(np.float32)
            for k, s in _SHAPES.items()}


def _codes(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Word classes with ``REACH`` blanks around each text, and the place of each word among them."""
    row = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    at = np.arange(len(words.hashes)) + (row + 1) * REACH
    codes = np.full(len(words.hashes) + len(words.first) * REACH, DIGIT ** DIGITS, np.int32)
    codes[at] = words.hashes >> np.uint64(64 - 6 * DIGITS)
    return codes, at


def _log_softmax(x: np.ndarray) -> np.ndarray:
    x -= x.max(1, keepdims=True)
    x -= np.log(np.exp(x).sum(1, keepdims=True))
    return x


def _neighbours(codes: np.ndarray, at: np.ndarray, side: int) -> np.ndarray:
    """Classes of the ``REACH`` neighbours on one side (-1 or 1) of each word."""
    return codes[at[:, None] + side * np.arange(1, REACH + 1)] // DIGIT ** (DIGITS - 2)


def _context(model: Model, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    total = np.zeros((len(left), WIDTH), np.float32)
    for j in range(REACH):
        total += model["left"][left[:, j]]
        total += model["right"][right[:, j]]
    return np.tanh(total, out=total)


def _digits(code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Number of each digit, the digits before it as one number, and the digit."""
    for i in range(DIGITS):
        rest = code // DIGIT ** (DIGITS - 1 - i)
        yield i, rest // DIGIT, rest % DIGIT


def log_probabilities(model: Model, codes: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Log-probability of the words at ``at`` given their neighbours on both sides."""
    out = np.zeros(len(at))
    for j in range(0, len(at), BATCH):
        here = at[j:j + BATCH]
        context, n = _context(model, _neighbours(codes, here, -1), _neighbours(codes, here, 1)), np.arange(len(here))
        for i, before, digit in _digits(codes[here]):
            hidden = context + model[f"given{i}"][before]
            out[j:j + BATCH] += _log_softmax(hidden @ model[f"digit{i}"] + model[f"bias{i}"])[n, digit]
    return out


def _by_row(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``rows`` and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    first = np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))
    return ordered[first], np.add.reduceat(values[order], first, axis=0)


def _learn(model: Model, seen: Model, uses: Model, codes: np.ndarray, at: np.ndarray, rate: float) -> None:
    """One step of adaptive gradient descent on the words at ``at``; ``uses`` counts the steps of each row."""
    left, right, n = _neighbours(codes, at, -1), _neighbours(codes, at, 1), np.arange(len(at))
    context = _context(model, left, right)
    d_context, steps = np.zeros_like(context), {}
    for i, before, digit in _digits(codes[at]):
        hidden = context + model[f"given{i}"][before]
        d_digit = np.exp(_log_softmax(hidden @ model[f"digit{i}"] + model[f"bias{i}"]))
        d_digit[n, digit] -= 1
        d_hidden = d_digit @ model[f"digit{i}"].T
        d_context += d_hidden
        steps[f"given{i}"] = _by_row(before, d_hidden)
        steps[f"digit{i}"] = slice(None), hidden.T @ d_digit
        steps[f"bias{i}"] = slice(None), d_digit.sum(0, keepdims=True)
    d_context *= 1 - context ** 2
    for side, rows in (("left", left), ("right", right)):
        steps[side] = _by_row(rows.ravel(), np.repeat(d_context, REACH, 0))
    for k, (rows, g) in steps.items():
        g /= len(at)
        seen[k][rows] += g * g
        uses[k][rows] += 1
        model[k][rows] -= rate * g / (np.sqrt(seen[k][rows]) + 1e-6)


def _trainer(model, rate: float):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = {k: v.copy() for k, v in model.value.items()}
        seen = {k: np.zeros_like(v) for k, v in own.items()}
        uses = {k: np.zeros(len(v), np.float32) for k, v in own.items()}
        for batch in batches:
            for words in text_chunks(batch.column(0)):
                codes, at = _codes(words)
                for i in range(0, len(at), BATCH):
                    _learn(own, seen, uses, codes, at[i:i + BATCH], rate)
        for k in own:
            for i in range(0, len(own[k]), PIECE):
                met = uses[k][i:i + PIECE]
                if met.any():  # rows that were not met differ by zeros, which compress well
                    change = own[k][i:i + PIECE] - model.value[k][i:i + PIECE]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([k]), pa.array([i], pa.int32()), pa.array([met.tobytes()], pa.binary()),
                         pa.array([change.tobytes()], pa.binary())], ["name", "start", "uses", "change"])
    return train


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Average what the copies changed in each row of the network, weighted by their steps on that row."""
    total: dict[tuple[str, int], np.ndarray] = {}
    count: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for i in range(len(batch)):
            name, start, uses, change = (c[i].as_py() for c in batch.columns)
            weight = np.frombuffer(uses, np.float32).astype(np.float64)[:, None]
            part = np.frombuffer(change, np.float32).reshape(len(weight), -1) * weight
            total[name, start] = total.get((name, start), 0) + part
            count[name, start] = count.get((name, start), 0) + weight
    for (name, start), part in total.items():
        mean = (part / np.maximum(count[name, start], 1)).astype(np.float32)
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([start], pa.int32()), pa.array([mean.tobytes()], pa.binary())],
                                         ["name", "start", "change"])


def fit(docs: DataFrame, turns: int = 2, rate: float = 0.1) -> Model:
    """Train a network on the texts of ``docs``; null and empty texts teach nothing."""
    spark, model = docs.sparkSession, new_model()
    texts = docs.select(F.col("text").cast("string").alias("text")).where("text is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    texts = texts.coalesce(max(spark.sparkContext.defaultParallelism, size // SHARE))
    for turn in range(turns):
        shared = spark.sparkContext.broadcast(model)
        copies = texts.mapInArrow(_trainer(shared, rate / (turn + 1)),
                                  "name string, start int, uses binary, change binary")
        merged = copies.repartition("name", "start").mapInArrow(_average, "name string, start int, change binary").collect()
        shared.destroy()  # every machine holds a copy on disk, and the next turn starts from another network
        model = {k: v.copy() for k, v in model.items()}
        for r in merged:
            change = np.frombuffer(r.change, np.float32).reshape(-1, _SHAPES[r.name][1])
            model[r.name][r.start:r.start + len(change)] += change
    return model


def score(docs: DataFrame, model: Model) -> DataFrame:
    """Masked pseudo-log-likelihood of every text.

    ``docs`` needs doc_id and text; other columns are not read.  Returns one row
    per input row: doc_id, n_words, log_likelihood (natural logarithm, summed over
    all words) and mean_log_likelihood.  Null texts and texts without words have
    0 words, a sum of 0 and a null mean.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in text_chunks(batch.column(1)):
                each = np.concatenate([[0.0], np.cumsum(log_probabilities(shared.value, *_codes(words)))])
                count = np.diff(words.first).astype(np.int64)
                total = np.diff(each[words.first])
                mean = pa.array(total / np.maximum(count, 1), mask=count == 0)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(words.rows.start, len(count)), pa.array(count),
                                                  pa.array(total), mean],
                                                 ["doc_id", "n_words", "log_likelihood", "mean_log_likelihood"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, n_words long, log_likelihood double, mean_log_likelihood double")
