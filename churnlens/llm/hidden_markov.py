"""Language-model scores of texts by a hidden Markov model over words.

Words are counted over all training texts. The most frequent ones, the text's end and one class for all
rare words are the symbols a state emits; within the rare class, a word's chance follows its count. So the
model gives every text a proper probability and, with a single state, equals the unigram model. Baum-Welch
rounds over all training texts add up expected counts of every task; the scaled forward recursion
then gives each whole text its exact likelihood.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.llm.common import bound_batches, stored, table
from churnlens.llm.words import text_slices

#: Hidden states; symbols of their own (16 bits each, with the end and the rare class).
STATES, FREQUENT = 4, 32_000
#: Words whose counts tasks hold in memory (16 bytes each); rarer ones are looked up by a join.
HELD = 1 << 20
#: Baum-Welch rounds over all training texts, after a start found on a sample of SAMPLE texts.
ROUNDS, SAMPLE, SAMPLE_ROUNDS = 2, 1500, 12
#: Training passes over passages of this many words, so that long texts run side by side.
PASSAGE = 256
#: Weight of the overall distribution in each state's, in words.
PRIOR = 100.0
_FLUSH, _PARTS = 3_000_000, 128


def word_counts(texts: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each word (its hash) in the column ``text``, added up in tasks first."""

    def count(batches):
        parts, held = [], 0

        def flush():
            words, n = np.unique(np.concatenate(parts), return_counts=True)
            for k in range(0, len(words), 100_000):
                yield pa.record_batch({"word": pa.array(words[k : k + 100_000].view(np.int64)), "n": pa.array(n[k : k + 100_000])})

        for batch in batches:
            for _, _, hashes, _ in text_slices(batch.column(0)):
                parts.append(hashes)
                held += len(hashes)
                if held > _FLUSH:
                    yield from flush()
                    parts, held = [], 0
        if held:
            yield from flush()

    return texts.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _side_by_side(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lay sequences side by side, longest first.

    Returns the place of each symbol when all first symbols come first, then all second ones and so on;
    the order of the sequences; and how many are still running at each step.
    """
    order = np.argsort(-lengths, kind="stable")
    rank = np.empty(len(lengths), np.int64)
    rank[order] = np.arange(len(lengths))
    running = np.searchsorted(-lengths[order], -np.arange(lengths.max()), "left")
    starts = np.concatenate([[0], np.cumsum(running)])[:-1]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return starts[step] + np.repeat(rank, lengths), order, running


class Model:
    """Start, transition and emission (symbol by state) probabilities."""

    def __init__(self, start: np.ndarray, moves: np.ndarray, emits: np.ndarray):
        self.start, self.moves, self.emits = start, moves, emits

    def log10_likelihood(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Exact log10 probability of each sequence; ``symbols`` holds them end to end, none empty."""
        place, order, running = _side_by_side(lengths)
        laid = np.empty_like(symbols)
        laid[place] = symbols
        total, at, state = np.zeros(len(lengths)), 0, None
        for n in running.tolist():
            ahead = np.broadcast_to(self.start, (n, len(self.start))) if state is None else state[:n] @ self.moves
            state = ahead * self.emits[laid[at : at + n]]
            scale = state.sum(axis=1)
            state /= scale[:, None]
            total[:n] += np.log10(scale)
            at += n
        out = np.empty(len(lengths))
        out[order] = total
        return out

    def expected(self, symbols: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of the sequences (forward-backward)."""
        place, _, running = _side_by_side(lengths)
        laid = np.empty_like(symbols)
        laid[place] = symbols
        emit = self.emits[laid]
        ends = np.cumsum(running)
        state = np.empty_like(emit)
        scale = np.empty(len(emit))
        for t, (n, end) in enumerate(zip(running.tolist(), ends.tolist(), strict=True)):
            now = slice(end - n, end)
            ahead = self.start if t == 0 else state[before][:n] @ self.moves
            state[now] = ahead * emit[now]
            scale[now] = state[now].sum(axis=1)
            state[now] /= scale[now, None]
            before = now
        moves = np.zeros_like(self.moves)
        back = np.ones((running[-1], len(self.start)))
        for t in range(len(running) - 1, 0, -1):
            n, end = int(running[t]), int(ends[t])
            now, before = slice(end - n, end), slice(end - n - int(running[t - 1]), end - n)
            weighed = back * emit[now] / scale[now, None]
            moves += (state[before][:n].T @ weighed) * self.moves
            state[now] *= back
            longer = np.ones((int(running[t - 1]), len(self.start)))
            longer[:n] = weighed @ self.moves.T
            back = longer
        state[: running[0]] *= back
        emits = np.stack([np.bincount(laid, state[:, k], len(self.emits)) for k in range(state.shape[1])], axis=1)
        return state[: running[0]].sum(axis=0), moves, emits

    @classmethod
    def fitted(cls, start: np.ndarray, moves: np.ndarray, emits: np.ndarray, overall: np.ndarray) -> "Model":
        """Probabilities from expected counts, with ``overall`` as prior of the emissions."""
        emits = emits + PRIOR * overall[:, None]
        start, moves = start + 1, moves + 1
        return cls(start / start.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=0))


def _passages(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Symbols of encoded texts end to end, and the lengths of their passages."""
    texts = [np.frombuffer(x.as_buffer(), np.uint16) for x in column]
    lengths = [min(PASSAGE, len(x) - k) for x in texts for k in range(0, len(x), PASSAGE)]
    return np.concatenate(texts), np.array(lengths, np.int64)


def _first_model(sample: pa.Array, overall: np.ndarray) -> Model:
    """Start from random states for whole texts, then train on the sample alone."""
    random = np.random.default_rng(0)
    emits = np.zeros((len(overall), STATES))
    for text in sample:
        emits += np.bincount(np.frombuffer(text.as_buffer(), np.uint16), minlength=len(overall))[:, None] * random.dirichlet(np.full(STATES, 0.2))
    model = Model.fitted(np.ones(STATES), np.eye(STATES) * 50 * STATES + 1, emits, overall)
    for _ in range(SAMPLE_ROUNDS if len(sample) else 0):
        model = Model.fitted(*model.expected(*_passages(sample)), overall)
    return model


def _round(encoded: DataFrame, model: Model, overall: np.ndarray) -> Model:
    """One Baum-Welch round: tasks add up expected counts, Spark adds up the tasks' sums."""
    shared = encoded.sparkSession.sparkContext.broadcast((model.start, model.moves, model.emits))
    shapes = [(STATES,), (STATES, STATES), (len(overall), STATES)]

    def expect(batches):
        total, current = np.zeros(sum(int(np.prod(s)) for s in shapes)), Model(*shared.value)
        for batch in batches:
            for k in range(0, batch.num_rows, 500):
                found = current.expected(*_passages(batch.column(0)[k : k + 500]))
                total += np.concatenate([x.ravel() for x in found])
        if total.any():
            parts = np.array_split(total, _PARTS)
            yield pa.record_batch({"part": pa.array(range(_PARTS), pa.int32()), "sums": pa.array([p.tobytes() for p in parts], pa.binary())})

    def add(frame: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(x) for x in frame["sums"])
        return pd.DataFrame({"part": frame["part"].iloc[:1], "sums": [total.tobytes()]})

    sums = encoded.select("symbols").mapInArrow(expect, "part int, sums binary").groupBy("part").applyInPandas(add, "part int, sums binary")
    parts = dict(sums.collect())  # one model's worth of numbers
    if not parts:
        return model
    flat = np.concatenate([np.frombuffer(parts[k]) for k in range(_PARTS)])
    return Model.fitted(*(x.reshape(s) for x, s in zip(np.split(flat, np.cumsum([np.prod(s) for s in shapes])[:-1]), shapes, strict=True)), overall)


def score_texts(docs: DataFrame) -> DataFrame:
    """Train on nine tenths of ``docs`` (``doc_id``, ``text``) and score every whole text.

    A document is held out if crc32 of its id, written as text, is divisible by ten. A null or blank text
    is its end alone. Returns ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (unigram log10 probability with 0.1
    added to each count) and ``score`` (the model's). Every row stands for itself; with nothing to train
    on, all tokens are unknown.
    """
    bound_batches(docs.sparkSession)
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 10 == 0
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = stored(word_counts(docs.where("NOT held_out")), "word_counts")
    ends = docs.where("NOT held_out").count()
    words, tokens = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    total, distinct = tokens + ends, words + (ends > 0)
    mass = total + 0.1 * (distinct + 1)

    # The most frequent words that fit, by a limit on the count: no sort of the vocabulary.
    by_count = sorted((tuple(r) for r in counts.groupBy("n").count().collect()), reverse=True)
    sizes = np.cumsum([k for _, k in by_count])
    fits = int(np.searchsorted(sizes, HELD, "right"))
    least = by_count[fits - 1][0] if fits else 1 << 62
    held = counts.where(F.col("n") >= least).toArrow()
    keys, number = held["word"].to_numpy().view(np.uint64), held["n"].to_numpy()
    order = np.argsort(keys)
    keys, number = keys[order], number[order]
    own = np.lexsort((keys, -number))[:FREQUENT]
    symbol = np.full(len(keys), len(own), np.uint16)
    symbol[own] = np.arange(len(own))
    rare, end = len(own), len(own) + 1
    overall = np.concatenate([number[own] + 0.1, [0, ends + 0.1 * (ends > 0)]]) / mass
    overall[rare] = 1 - overall.sum()
    shared = docs.sparkSession.sparkContext.broadcast((keys, number, symbol))

    def encode(batches):
        keys, number, symbol = shared.value
        logs = np.log10(number + 0.1)
        for batch in batches:
            for first, last, hashes, begins in text_slices(batch.column(1)):
                at = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                known = keys[at] == hashes if len(keys) else np.zeros(len(hashes), bool)
                code = np.where(known, symbol[at], rare).astype(np.uint16) if len(keys) else np.full(len(hashes), rare, np.uint16)
                log = np.where(known, logs[at], 0.0) if len(keys) else np.zeros(len(hashes))
                add = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[begins])
                spans = list(zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True))
                unknown = [hashes[i:j][~known[i:j]].view(np.int64) for i, j in spans]
                last_one = np.array([end], np.uint16)
                yield pa.record_batch(
                    {
                        "doc_id": batch.column(0)[first:last], "held_out": batch.column(2)[first:last],
                        "n_words": pa.array(np.diff(begins).astype(np.int64)), "n_held": pa.array(add(known).astype(np.int64)),
                        "n_rare": pa.array(add(code == rare).astype(np.int64)),
                        "log": pa.array(add(log)), "log_rare": pa.array(add(np.where(code == rare, log, 0.0))),
                        "symbols": pa.array([np.concatenate([code[i:j], last_one]).tobytes() for i, j in spans], pa.binary()),
                        "others": pa.array(unknown, pa.list_(pa.int64())),
                    }
                )

    schema = "doc_id long, held_out boolean, n_words long, n_held long, n_rare long, log double, log_rare double, symbols binary, others array<long>"
    encoded = stored(docs.select("doc_id", "text", "held_out").mapInArrow(encode, schema).withColumn("row", F.monotonically_increasing_id()), "encoded")

    training = encoded.where("NOT held_out")
    sample = training.orderBy(F.xxhash64("doc_id", "n_words"), "doc_id").limit(SAMPLE).select("symbols").toArrow()["symbols"].combine_chunks()
    model = _first_model(sample, overall)
    for _ in range(ROUNDS):
        model = _round(training, model, overall)
    fitted = docs.sparkSession.sparkContext.broadcast((model.start, model.moves, model.emits))

    @F.pandas_udf("double")
    def likelihood(symbols: pd.Series) -> pd.Series:
        texts = [np.frombuffer(x, np.uint16) for x in symbols]
        return pd.Series(Model(*fitted.value).log10_likelihood(np.concatenate(texts), np.array([len(x) for x in texts])) if texts else [], dtype=float)

    missing = encoded.select("row", F.explode("others").alias("word")).join(counts.where(F.col("n") < least), "word", "left")
    missing = missing.groupBy("row").agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.1)).alias("log_other"), F.count("n").alias("n_other"))
    other, scores = F.coalesce("log_other", F.lit(0.0)), encoded.drop("symbols", "others").join(missing, "row", "left")
    likely = encoded.select("row", likelihood("symbols").alias("likelihood"))
    base = F.col("log") + other + F.lit(float(np.log10(ends + 0.1))) - (F.col("n_words") + 1) * float(np.log10(mass))
    in_class = F.col("log_rare") + other - F.col("n_rare") * float(np.log10(overall[rare] * mass))
    return scores.join(likely, "row").select(
        "doc_id", "held_out", (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_held") + F.coalesce("n_other", F.lit(0)) + int(ends > 0)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), (F.col("likelihood") + in_class).alias("score"),
    )


def document_scores(spark, folder: str) -> DataFrame:
    """Unigram and hidden Markov scores of all documents."""
    return score_texts(table(spark, folder, "documents"))
