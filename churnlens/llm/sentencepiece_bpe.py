"""SentencePiece BPE encoding and decoding in vectorised merge rounds.

Every distinct word of a batch becomes a segment of one flat array of symbols. A round finds the
best-scored neighbouring pair of each segment, merges the leftmost such pair in all segments at once
and closes the gaps, until no pair is left. Results equal those of the sentencepiece library, which
only reads the vocabulary here.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from churnlens.llm.common import bound_batches, frugal_batches, table

_SPACE = "▁"
_WORDS = re.compile(f"{_SPACE}*[^{_SPACE}]+|{_SPACE}+")
_NONE = np.int32(2**31 - 1)
#: Segments longer than this merge through a heap, one pair at a time, instead of in rounds.
LONG_SEGMENT = 200
#: Words a task remembers at most; then it starts anew.
_REMEMBERED = 400_000
#: Characters of text that a task encodes at once.
_SLICE_CHARS = 1_000_000


class Vocabulary:
    """Pieces and merges of a BPE model with byte fallback, as arrays that can be sent to workers."""

    def __init__(self, path: str):
        import sentencepiece

        with open(path, "rb") as file:
            model = sentencepiece.SentencePieceProcessor(model_proto=file.read())
        size = model.get_piece_size()
        special = [model.is_control(i) or model.is_unknown(i) or model.is_unused(i) for i in range(size)]
        pieces = [model.id_to_piece(i) for i in range(size)]
        plain = {p: i for i, p in enumerate(pieces) if not special[i] and not model.is_byte(i)}
        if any(_SPACE in p.lstrip(_SPACE) for p in plain) or model.encode("") or model.encode("a  ")[-1:] == model.encode("a"):
            raise ValueError("only BPE models that keep white space and start words with it are supported")
        self.begin, self.end = model.bos_id(), model.eos_id()
        self.bytes_from = model.piece_to_id("<0x00>")
        self.characters = {p: i for p, i in plain.items() if len(p) == 1}
        self.surface = np.array(
            [b"" if special[i] else bytes([i - self.bytes_from]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)],
            object,
        )
        scores = sorted({-model.get_score(i) for i in plain.values()})
        rank = {s: k for k, s in enumerate(scores)}
        merges = {
            (plain[p[:k]] << 32) + plain[p[k:]]: (rank[-model.get_score(i)], i)
            for p, i in plain.items() for k in range(1, len(p)) if p[:k] in plain and p[k:] in plain
        }
        self.pairs = np.array(sorted(merges), np.int64)
        self.ranks, self.merged = np.array([merges[k] for k in self.pairs.tolist()], np.int32).reshape(-1, 2).T.copy()

    def look_up(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and merged piece of each pair; no merge has the highest rank. Unknown symbols are negative."""
        keys = (left.astype(np.int64) << 32) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = (self.pairs[at] == keys) & (left >= 0) & (right >= 0)
        return np.where(found, self.ranks[at], _NONE), self.merged[at]

    def _merge_long(self, symbols: np.ndarray) -> list[int]:
        """Merge one segment pair by pair, best first, in time n log n."""
        symbols, n = symbols.tolist(), len(symbols)
        before, after, alive = list(range(-1, n - 1)), [*range(1, n), -1], [True] * n
        table = self._table = getattr(self, "_table", None) or dict(
            zip(self.pairs.tolist(), zip(self.ranks.tolist(), self.merged.tolist(), strict=True), strict=True)
        )
        heap: list[tuple[int, int, int, int, int]] = []

        def offer(i: int) -> None:
            j = after[i]
            if i >= 0 and j >= 0 and symbols[i] >= 0 and symbols[j] >= 0 and (hit := table.get((symbols[i] << 32) + symbols[j])):
                heapq.heappush(heap, (hit[0], i, symbols[i], symbols[j], hit[1]))

        for i in range(n - 1):
            offer(i)
        while heap:
            _, i, left, right, piece = heapq.heappop(heap)
            j = after[i]
            if not alive[i] or j < 0 or symbols[i] != left or symbols[j] != right:
                continue
            symbols[i], alive[j], after[i] = piece, False, after[j]
            if after[j] >= 0:
                before[after[j]] = i
            offer(i)
            if before[i] >= 0:
                offer(before[i])
        return [s for s, here in zip(symbols, alive, strict=True) if here]

    def encode_words(self, words: list[str]) -> list[np.ndarray]:
        """Ids of each word (white space already marked), without begin and end."""
        get = self.characters.get
        unknown: dict[str, int] = {}
        lists = [[get(c) if c in self.characters else unknown.setdefault(c, -1 - len(unknown)) for c in w] for w in words]
        done: list[np.ndarray | None] = [np.array(self._merge_long(np.array(x)), np.int64) if len(x) > LONG_SEGMENT else None for x in lists]
        short = [k for k, x in enumerate(done) if x is None]
        symbols = np.array([s for k in short for s in lists[k]], np.int64)
        word = np.repeat(np.arange(len(short)), [len(lists[k]) for k in short])
        finished: list[tuple[np.ndarray, np.ndarray]] = []
        rank, piece = np.full(len(symbols), _NONE), np.zeros(len(symbols), np.int32)

        def refresh(at: np.ndarray) -> None:
            at = at[at >= 0]
            inner = at[(at + 1 < len(symbols))]
            inner = inner[word[inner] == word[inner + 1]]
            rank[at] = _NONE
            rank[inner], piece[inner] = self.look_up(symbols[inner], symbols[inner + 1])

        refresh(np.arange(len(symbols)))
        while len(symbols):
            starts = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
            sizes = np.diff(np.concatenate([starts, [len(word)]]))
            best = np.minimum.reduceat(rank, starts)
            over = np.repeat(best == _NONE, sizes)
            if over.any():  # words without a pair leave the array
                finished.append((word[over], symbols[over]))
                symbols, word, rank, piece = (x[~over] for x in (symbols, word, rank, piece))
                continue
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            hits = hits[np.concatenate([[True], word[hits[1:]] != word[hits[:-1]]])]
            symbols[hits] = piece[hits]
            keep = np.ones(len(symbols), bool)
            keep[hits + 1] = False
            symbols, word, rank, piece = (x[keep] for x in (symbols, word, rank, piece))
            hits = hits - np.arange(len(hits))
            refresh(np.concatenate([hits, hits - 1]))
        if finished:
            word, symbols = (np.concatenate(x) for x in zip(*finished, strict=True))
            order = np.argsort(word, kind="stable")
            cuts = np.searchsorted(word[order], np.arange(1, len(short)))
            for k, ids in zip(short, np.split(symbols[order], cuts), strict=True):
                done[k] = ids
        if unknown:  # a character outside the vocabulary becomes its bytes
            spelled = {code: [self.bytes_from + b for b in c.encode()] for c, code in unknown.items()}
            done = [np.array([i for s in x.tolist() for i in (spelled[s] if s < 0 else (s,))]) if (x < 0).any() else x for x in done]
        return done

    def encoder(self):
        """A function from texts to arrays of ids, with begin and end. It remembers words it has met."""
        known: dict[str, int] = {}
        flat, begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)

        def encode(texts: list[str]) -> list[np.ndarray]:
            nonlocal flat, begins
            if len(known) > _REMEMBERED:
                known.clear()
                flat, begins = np.zeros(0, np.uint32), np.zeros(1, np.int64)
            old, codes = len(known), []
            for text in texts:
                words = _WORDS.findall(_SPACE + text.replace(" ", _SPACE)) if text else []
                codes.append(np.array([known.setdefault(w, len(known)) for w in words], np.int64))
            if len(known) > old:
                new = self.encode_words(list(known)[old:])
                flat = np.concatenate([flat, *new]).astype(np.uint32)
                begins = np.concatenate([begins, begins[-1] + np.cumsum([len(x) for x in new])])
            out = []
            for words in codes:
                size = begins[words + 1] - begins[words]
                at = np.arange(size.sum()) + np.repeat(begins[words] - (np.cumsum(size) - size), size)
                out.append(np.concatenate([[self.begin], flat[at], [self.end]]).astype("<u4"))
            return out

        return encode

    def decode(self, ids: np.ndarray) -> str:
        """The text of ``ids``: special pieces are silent, and the space before the first word goes."""
        return b"".join(self.surface[ids].tolist()).removeprefix(b" ").decode("utf-8", "replace")


def encode_texts(docs: DataFrame, model_path: str, with_ids: bool = True) -> DataFrame:
    """Encode ``text`` of every row of ``docs`` and decode the ids again.

    ``model_path`` is read where this is called; workers get the vocabulary, not the file. A null text
    counts as empty, which gives the begin and end ids only. Repeated rows are encoded alike. Returns
    ``doc_id``, ``n_tokens``, ``ids_sha256`` (ids as little-endian 32-bit integers),
    ``decoded_sha256`` (UTF-8) and, ``with_ids``, the ids themselves.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(vars(Vocabulary(model_path)))  # plain values: workers need no copy of the class

    def run(batches):
        vocabulary = Vocabulary.__new__(Vocabulary)
        vars(vocabulary).update(shared.value)
        encode = vocabulary.encoder()
        for batch in batches:
            first, lengths = 0, np.cumsum(pa.compute.fill_null(pa.compute.utf8_length(batch.column(1)), 0).to_numpy())
            while first < batch.num_rows:
                done = lengths[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(lengths, done + _SLICE_CHARS, "right")))
                ids = encode([t or "" for t in batch.column(1)[first:last].to_pylist()])
                columns = {
                    "doc_id": batch.column(0)[first:last],
                    "n_tokens": pa.array([len(x) for x in ids], pa.int64()),
                    "ids_sha256": pa.array([hashlib.sha256(x.tobytes()).hexdigest() for x in ids], pa.string()),
                    "decoded_sha256": pa.array([hashlib.sha256(vocabulary.decode(x).encode()).hexdigest() for x in ids], pa.string()),
                }
                if with_ids:
                    columns["ids"] = pa.array([x.astype(np.int32) for x in ids], pa.list_(pa.int32()))
                yield pa.record_batch(columns)
                first = last

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(frugal_batches(run), schema)


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return encode_texts(table(spark, folder, "documents"), default_model(), with_ids=False)
