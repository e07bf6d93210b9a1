"""Quality rules: counts over whole texts, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field with two labels.  It is fitted on a bounded
sample of labelled documents and decodes each document's lines with the Viterbi algorithm.  The share
of a document's words that lie on content lines decides whether it is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.support import read_table
from riskloom.llm.words import BETWEEN_SPACES, TextBlock, cover, hash_spans, mix, starts_with_room, \
    text_blocks, window_hashes

TRAINING_DOCUMENTS = 2000
CONTENT_SHARE = 0.5
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

N_FEATURES = 9
LINE_SCHEMA = "doc_id long, quality int, features array<double>, words array<int>"
RESULT_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, base_failed boolean, kept boolean, content_share double")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True


def _sums(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


class BlockCounts:
    """Counts per text and features per line for one block of texts.

    Lines are cut at line feeds; those without a word are left out.
    """

    def __init__(self, block: TextBlock):
        data, offsets = block.data, block.offsets
        lows, highs = offsets[:-1], offsets[1:]
        inside = BETWEEN_SPACES[data]
        symbols = _SYMBOL[data]
        self.n_words = np.diff(block.first)
        self.word_chars = _sums(inside & ((data & 0xC0) != 0x80), lows, highs)
        self.n_symbols = _sums(symbols, lows, highs)

        hashes, rows = block.hashes(), block.word_rows()
        starts = starts_with_room(block.first, REPEAT_WINDOW)
        windows = self._within(window_hashes(hashes, REPEAT_WINDOW)[starts], rows[starts])
        _, group, sizes = np.unique(windows, return_inverse=True, return_counts=True)
        repeated = cover(len(rows), starts[sizes[group] > 1], REPEAT_WINDOW)
        self.n_repeat_words = _sums(repeated, block.first[:-1], block.first[1:])

        breaks = np.flatnonzero(data == 10)
        line_starts = np.sort(np.concatenate([lows, breaks + 1]))
        line_ends = np.sort(np.concatenate([breaks, highs]))
        low, high = np.searchsorted(block.starts, line_starts), np.searchsorted(block.starts, line_ends)
        full = high > low
        line_starts, line_ends, low, high = (x[full] for x in (line_starts, line_ends, low, high))
        line_rows = rows[low]
        lines = self._within(hash_spans(data, line_starts, line_ends), line_rows)
        again = np.ones(len(lines), dtype=bool)
        again[np.unique(lines, return_index=True)[1]] = False
        self.n_dup_lines = np.bincount(line_rows[again], minlength=len(block))

        self.line_words = high - low
        size = np.maximum(line_ends - line_starts, 1)
        per_word = lambda flags: np.minimum(_sums(flags, line_starts, line_ends) / self.line_words, 2)
        last = data[block.ends[high - 1] - 1]
        self.features = np.column_stack([
            np.ones(len(low)),
            per_word(symbols),
            per_word(data == ord("!")),
            _sums((data >= 0x41) & (data <= 0x5A), line_starts, line_ends) / size,
            _sums((data >= 0x30) & (data <= 0x39), line_starts, line_ends) / size,
            self.line_words < 4,
            again,
            _sums(repeated, low, high) / self.line_words,
            np.isin(last, [ord(c) for c in ".!?"]),
        ]).astype(np.float64)
        self.line_first = np.searchsorted(line_rows, np.arange(len(block) + 1))

    @staticmethod
    def _within(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Hashes that are alike only inside one text."""
        return mix(hashes + rows.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))


class LineLabeller:
    """Linear-chain conditional random field over a document's lines; label 1 is content."""

    def __init__(self, weights: np.ndarray | None = None, transitions: np.ndarray | None = None):
        self.weights = np.zeros(N_FEATURES) if weights is None else weights
        self.transitions = np.zeros((2, 2)) if transitions is None else transitions

    def fit(self, documents: list[np.ndarray], labels: list[np.ndarray], steps: int = 150,
            rate: float = 0.2, penalty: float = 1e-3) -> LineLabeller:
        """Maximise the penalised conditional likelihood by gradient steps over all documents."""
        if not documents:
            return self
        order = np.argsort([-len(d) for d in documents])
        documents, labels = [documents[i] for i in order], [labels[i] for i in order]
        lengths = np.array([len(d) for d in documents])
        # Lines are laid out by position; the documents still running at a position come first.
        running = [int(np.searchsorted(-lengths, -t, side="left")) for t in range(lengths[0])]
        flat = [np.stack([documents[i][t] for i in range(n)]) for t, n in enumerate(running)]
        truth = [np.array([labels[i][t] for i in range(n)]) for t, n in enumerate(running)]
        n_lines = lengths.sum()
        squares = [np.full_like(self.weights, 1e-8), np.full_like(self.transitions, 1e-8)]
        for _ in range(steps):
            emit = [x @ self.weights for x in flat]
            score = lambda t: np.stack([np.zeros(running[t]), emit[t]], axis=1)
            forward = [score(0)]
            for t in range(1, len(flat)):
                before = forward[t - 1][:running[t], :, None] + self.transitions
                forward.append(np.logaddexp(before[:, 0], before[:, 1]) + score(t))
            grad_w, grad_t = -penalty * n_lines * self.weights, -penalty * n_lines * self.transitions
            backward = np.zeros((running[-1], 2))
            for t in range(len(flat) - 1, -1, -1):
                if len(backward) < running[t]:
                    backward = np.vstack([backward, np.zeros((running[t] - len(backward), 2))])
                both = forward[t] + backward
                total = np.logaddexp(both[:, 0], both[:, 1])
                grad_w = grad_w + (truth[t] - np.exp(both[:, 1] - total)) @ flat[t]
                if t:
                    n = running[t]
                    after = (score(t) + backward)[:, None, :] + self.transitions
                    joint = np.exp(forward[t - 1][:n, :, None] + after - total[:, None, None])
                    seen = np.zeros((2, 2))
                    np.add.at(seen, (truth[t - 1][:n], truth[t]), 1)
                    grad_t = grad_t + seen - joint.sum(axis=0)
                    backward = np.logaddexp(after[:, :, 0], after[:, :, 1])
            for value, gradient, square in zip((self.weights, self.transitions), (grad_w, grad_t), squares):
                gradient = gradient / n_lines
                square += gradient ** 2
                value += rate * gradient / np.sqrt(square)
        return self

    def decode(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The most likely labels of the lines of several documents, as one array."""
        (stay0, up), (down, stay1) = self.transitions.tolist()
        emit = (features @ self.weights).tolist()
        labels = [0] * len(emit)
        for low, high in zip(first[:-1].tolist(), first[1:].tolist()):
            if low == high:
                continue
            lead = emit[low]  # by how much content leads over boilerplate
            back = []
            for at in range(low + 1, high):
                to0, to1 = lead + down > stay0, lead + stay1 > up
                back.append((to0, to1))
                lead = ((lead + stay1 if to1 else up) - (lead + down if to0 else stay0)) + emit[at]
            label = int(lead > 0)
            labels[high - 1] = label
            for at in range(high - 2, low - 1, -1):
                label = int(back[at - low][label])
                labels[at] = label
        return np.array(labels, dtype=np.int64)


def labelled_lines(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> pd.DataFrame:
    """Line features of at most ``limit`` documents with a quality label, picked by a hash of the id."""
    known = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg(F.min("quality").cast("int").alias("quality"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))
    rows = documents.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BETWEEN_SPACES):
                counts = BlockCounts(block)
                lines = [slice(*x) for x in zip(counts.line_first[:-1], counts.line_first[1:])]
                part = batch.slice(block.row, len(block))
                yield pa.RecordBatch.from_arrays([
                    part.column(0), part.column(2),
                    pa.array([counts.features[x].ravel() for x in lines], pa.list_(pa.float64())),
                    pa.array([counts.line_words[x] for x in lines], pa.list_(pa.int32()))],
                    ["doc_id", "quality", "features", "words"])

    return rows.select("doc_id", F.col("text").cast("string"), "quality").mapInArrow(run, LINE_SCHEMA).toPandas()


def fit_labeller(lines: pd.DataFrame) -> LineLabeller | None:
    """Fit on documents labelled as a whole.

    Lines first take their document's label.  As poor documents also hold sound lines, a second fit
    takes the first one's labels for the lines of poor documents.  Without examples of both labels
    there is nothing to learn, and the result is None.
    """
    lines = lines[lines["words"].map(len) > 0].sort_values("doc_id")
    if lines["quality"].nunique() < 2:
        return None
    features = [np.asarray(x, float).reshape(-1, N_FEATURES) for x in lines["features"]]
    good = (lines["quality"] > 0).to_numpy()
    labels = [np.full(len(x), int(g)) for x, g in zip(features, good)]
    model = LineLabeller().fit(features, labels)
    labels = [y if g else model.decode(x, np.array([0, len(x)])) for x, y, g in zip(features, labels, good)]
    return LineLabeller().fit(features, labels)


def _verdicts(block: TextBlock, model: LineLabeller | None, content_share: float) -> list[np.ndarray]:
    """Columns of the result for one block of texts, without the id."""
    counts = BlockCounts(block)
    n_words, repeated = counts.n_words, counts.n_repeat_words
    share = np.ones(len(block))
    if model is not None:
        content = model.decode(counts.features, counts.line_first) * counts.line_words
        share = _sums(content, counts.line_first[:-1], counts.line_first[1:]) / np.maximum(n_words, 1)
    failed = (n_words < MIN_WORDS) | (100 * repeated > MAX_REPEATED_PERCENT * n_words)
    return [n_words, counts.word_chars, counts.n_symbols, counts.n_dup_lines, repeated, failed,
            ~failed & (share >= content_share), share]


def judge_documents(documents: DataFrame, model: LineLabeller | None,
                    content_share: float = CONTENT_SHARE) -> DataFrame:
    """Counts and verdict for each row of ``documents`` (``doc_id``, ``text``; others are left out).

    ``kept`` is false if a text has under 10 words or over 20 percent of its words in repeated
    five-word windows, and else if less than ``content_share`` of its words lie on content lines.
    A null text counts as empty and is rejected.  Without a model only the counts decide.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(1), BETWEEN_SPACES):
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(block.row, len(block)),
                     *map(pa.array, _verdicts(block, model, content_share))],
                    ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                     "base_failed", "kept", "content_share"])

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, RESULT_SCHEMA)


def keep_sound_documents(documents: DataFrame, model: LineLabeller | None,
                         content_share: float = CONTENT_SHARE) -> DataFrame:
    """The rows of ``documents`` that :func:`judge_documents` keeps, with all their columns."""
    at = documents.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch.column(at), BETWEEN_SPACES):
                kept = _verdicts(block, model, content_share)[-2]
                yield batch.slice(block.row, len(block)).filter(pa.array(kept))

    return documents.mapInArrow(run, documents.schema)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document of a corpus folder with a labeller fitted on its labelled documents."""
    documents = read_table(spark, folder, "documents")
    return judge_documents(documents, fit_labeller(labelled_lines(documents, read_table(spark, folder, "labels"))))
