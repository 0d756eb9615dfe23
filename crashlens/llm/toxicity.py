"""Toxicity scores from a string-kernel support vector machine.

Insults are often bent to slip past word lists: letters are left out, put in
or parted by dots. The kernel here compares words by the subsequences of four
letters they share, gaps allowed and weighed down by their length, so a bent
word stays close to the plain one.

Training: labelled texts are split into sentences. A sentence is represented
by its most suspicious word, since one insult is enough. Sentences of clean
texts are clean; of a toxic text at least one sentence is toxic, and which one
is settled by alternating between fitting and picking. Landmark words span the
space that the machine works in (Nystrom's method), which keeps training small.

Scoring: the fitted machine is linear in the subsequences, so it folds into one
table of weights. A pass of array lookups scores every word of every text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.llm.arrays import PIECE_BYTES, SPACE, pieces, text_bytes
from crashlens.llm.columns import unused_name
from crashlens.sources import table_path

#: Labelled texts used for training, at most, of each label.
TRAINING_TEXTS = 1000

#: Longer texts, in bytes, are not trained on.
TRAINING_BYTES = 1 << 17

#: Rows of a matrix that training works on at a time.
TRAINED_ROWS = 1 << 12

LANDMARKS = 160

#: Letters a subsequence has, letters it may span, and what each letter of its span costs.
ORDER, SPAN, DECAY = 4, 7, 0.6

#: Rounds of fitting and picking the toxic sentences' words.
ROUNDS = 4

STEPS = [(0, *rest) for rest in combinations(range(1, SPAN), ORDER - 1)]

# Letters a-z whatever their case, digits, and four classes for the bytes of
# other letters. All else is left out, so that dots between letters part nothing.
_LETTERS = np.zeros(256, dtype=np.uint8)
_LETTERS[ord("a") : ord("z") + 1] = _LETTERS[ord("A") : ord("Z") + 1] = np.arange(1, 27)
_LETTERS[ord("0") : ord("9") + 1] = 27
_LETTERS[0x80:] = 28 + np.arange(128) % 4
_LETTERS[0xC3] = 0  # the first byte of most accented letters says nothing


def _spelled(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letters of all words in a row, where each word begins in them (with the
    end), and the text of each word. Words without letters are left out."""
    letters = _LETTERS[data]
    kept = np.flatnonzero(letters)
    if not len(kept):
        return letters[kept], np.zeros(1, np.int64), np.zeros(0, np.int64)
    breaks = SPACE[data].astype(np.int32)
    np.cumsum(breaks, out=breaks)
    text = np.searchsorted(offsets, kept, "right") - 1
    gaps = breaks[kept]
    first = np.flatnonzero(np.r_[True, (gaps[1:] != gaps[:-1]) | (text[1:] != text[:-1])])
    return letters[kept], np.append(first, len(kept)), text[first]


def _spelled_in_parts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same, some texts at a time: the work needs many times their bytes."""
    part = offsets[:-1] // PIECE_BYTES
    cuts = np.r_[0, np.flatnonzero(np.diff(part)) + 1, len(part)]
    found = []
    size = 0
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        letters, bounds, text = _spelled(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a])
        found.append((letters, bounds[:-1] + size, text + a))
        size += len(letters)
    letters, bounds, text = (np.concatenate(x) for x in zip(*found, strict=True))
    return letters, np.append(bounds, size), text


def _subsequences(letters: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each shape of gaps: where a subsequence begins, its number, its weight."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    codes = letters.astype(np.int32)
    left = ends - np.arange(len(letters))
    for step in STEPS:
        at = np.flatnonzero(left > step[-1])
        number = codes[at]
        for more in step[1:]:
            number = number << 5 | codes[at + more]
        yield at, number, DECAY ** (step[-1] + 1)


def _norms(lengths: np.ndarray) -> np.ndarray:
    """Length of a word's vector of subsequences, taken as all different."""
    squares = np.zeros(len(lengths))
    for step in STEPS:
        squares += np.maximum(lengths - step[-1], 0) * DECAY ** (2 * (step[-1] + 1))
    return np.sqrt(np.maximum(squares, 1e-12))


def word_scores(letters: np.ndarray, bounds: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of the weights of each word's subsequences, over the word's norm."""
    here = np.zeros(len(letters) + 1)
    for at, number, weight in _subsequences(letters, bounds):
        here[at] += weight * weights[number]
    sums = np.append(0, np.cumsum(here))
    return (sums[bounds[1:]] - sums[bounds[:-1]]) / _norms(np.diff(bounds))


@dataclass(frozen=True)
class Scorer:
    """Weights of subsequences, and how a text's two strongest words make its score."""

    weights: np.ndarray
    strongest: np.ndarray

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        texts = len(offsets) - 1
        letters, bounds, text = _spelled(data, offsets)
        words = word_scores(letters, bounds, self.weights) if len(text) else np.zeros(0)
        return _sigmoid(_two_strongest(words, text, texts) @ self.strongest[:2] + self.strongest[2])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _two_strongest(scores: np.ndarray, text: np.ndarray, texts: int) -> np.ndarray:
    """The highest and second highest word score of each text, -1 where missing."""
    out = np.full((texts, 2), -1.0)
    if len(text):
        first = np.flatnonzero(np.r_[True, text[1:] != text[:-1]])
        rows, sizes = text[first], np.diff(np.append(first, len(text)))
        top = np.maximum.reduceat(scores, first)
        is_top = np.flatnonzero(scores == np.repeat(top, sizes))
        one = is_top[np.r_[True, text[is_top[1:]] != text[is_top[:-1]]]]
        rest = scores.copy()
        rest[one] = -1.0
        out[rows, 0], out[rows, 1] = top, np.maximum.reduceat(rest, first)
    return np.clip(out, -1.0, 8.0)


def _fit_svm(features: np.ndarray, rows: np.ndarray, y: np.ndarray, cost: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Linear machine with squared hinge loss over ``features[rows]``, by Newton
    steps; last is the bias. The normal equations are summed block by block."""
    width = features.shape[1] + 1
    ridge = np.full(width, penalty)
    ridge[-1] = 1e-6
    w = np.zeros(width)
    for _ in range(20):
        square, pull = np.diag(ridge), np.zeros(width)
        for at in range(0, len(rows), TRAINED_ROWS):
            part = slice(at, at + TRAINED_ROWS)
            x = np.ones((len(rows[part]), width))
            x[:, :-1] = features[rows[part]]
            inside = y[part] * (x @ w) < 1
            weighed = x[inside] * cost[part][inside, None]
            square += weighed.T @ x[inside]
            pull += weighed.T @ y[part][inside]
        new = np.linalg.solve(square, pull)
        if np.allclose(new, w, atol=1e-7):
            break
        w = new
    return w


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = _sigmoid(x @ w)
        pull = x.T @ (y - p) - 0.05 * w
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(x.shape[1]), pull)
    return w


def _landmarks(words: np.ndarray, toxic_in: np.ndarray, clean_in: np.ndarray) -> np.ndarray:
    """Words of toxic texts that clean ones lack, the most frequent first, and common words."""
    telling = np.lexsort((words, -(toxic_in - 4.0 * clean_in)))[: LANDMARKS * 3 // 4]
    common = np.lexsort((words, -(toxic_in + clean_in)))[: LANDMARKS // 4]
    return np.union1d(telling, common)


def train(texts: list[str], toxic: np.ndarray) -> Scorer:
    """Fit the machine on labelled texts. Without both labels, nothing scores as toxic."""
    weights = np.zeros(1 << (5 * ORDER), dtype=np.float32)
    if len(set(toxic.tolist())) < 2:
        return Scorer(weights, np.array([0.0, 0.0, -30.0]))
    data, offsets = text_bytes(pa.array(texts, pa.large_string()))
    ends = np.flatnonzero(np.isin(data, np.frombuffer(b".!?\n", np.uint8))) + 1
    cuts = np.union1d(ends, offsets)
    letters, bounds, sentence = _spelled_in_parts(data, cuts)
    text = np.searchsorted(offsets, cuts[:-1], "right")[sentence] - 1

    # each different word once
    raw = letters.tobytes()
    numbers: dict[bytes, int] = {}
    word = np.array([numbers.setdefault(raw[a:b], len(numbers)) for a, b in zip(bounds[:-1], bounds[1:], strict=True)])
    known = np.array(list(numbers), dtype=object)
    pairs = np.unique(word.astype(np.int64) * len(texts) + text)
    toxic_in = np.bincount(pairs // len(texts), toxic[pairs % len(texts)] == 1, len(known))
    clean_in = np.bincount(pairs // len(texts), minlength=len(known)) - toxic_in
    letters = np.frombuffer(b"".join(known), np.uint8)
    bounds = np.cumsum([0, *map(len, known)])

    marks = _landmarks(np.arange(len(known)), toxic_in, clean_in)
    marks = marks[np.diff(bounds)[marks] >= ORDER]
    mark_letters = np.frombuffer(b"".join(known[marks]), np.uint8)
    mark_bounds = np.cumsum([0, *map(len, known[marks])])
    mark_norms = _norms(np.diff(mark_bounds))
    owner = np.repeat(np.arange(len(marks)), np.diff(mark_bounds))
    entries: Counter[tuple[int, int]] = Counter()
    for at, number, weight in _subsequences(mark_letters, mark_bounds):
        for n, m in zip(number.tolist(), owner[at].tolist(), strict=True):
            entries[n, m] += weight
    used = sorted({n for n, _ in entries})
    place = {n: i + 1 for i, n in enumerate(used)}
    table = np.zeros((len(used) + 1, len(marks)), dtype=np.float32)
    for (n, m), weight in entries.items():
        table[place[n], m] = weight / mark_norms[m]
    row = np.zeros(len(weights), dtype=np.int32)
    row[used] = np.arange(1, len(used) + 1)

    # kernel of every word with every landmark
    kernel = np.zeros((len(known), len(marks)), dtype=np.float32)
    of = np.repeat(np.arange(len(known)), np.diff(bounds))
    for at, number, weight in _subsequences(letters, bounds):
        hit = np.flatnonzero(row[number])
        for part in np.array_split(hit, len(hit) // TRAINED_ROWS + 1):
            if len(part):
                words = of[at[part]]
                first = np.flatnonzero(np.r_[True, words[1:] != words[:-1]])
                kernel[words[first]] += weight * np.add.reduceat(table[row[number[part]]], first)
    kernel /= _norms(np.diff(bounds))[:, None]
    values, vectors = np.linalg.eigh(kernel[marks].astype(float) + 1e-3 * np.eye(len(marks)))
    root = vectors / np.sqrt(np.maximum(values, 1e-3))  # Nystrom: kernel @ root has the kernel as inner products
    for at in range(0, len(kernel), TRAINED_ROWS):
        kernel[at : at + TRAINED_ROWS] = kernel[at : at + TRAINED_ROWS] @ root.astype(np.float32)
    features = kernel

    # the word that stands for each sentence, picked by the machine of the round before
    score = toxic_in / (toxic_in + 3 * clean_in + 2)
    label = toxic[text]
    for _ in range(ROUNDS):
        order = np.lexsort((-score[word], sentence))
        best = order[np.r_[True, sentence[order][1:] != sentence[order][:-1]]]
        clean = best[label[best] == 0]
        order = np.lexsort((-score[word], text))
        nth = np.arange(len(order)) - np.searchsorted(text[order], text[order])
        witness = order[(nth < 2) & (label[order] == 1)]
        rows = np.r_[clean, witness]
        y = np.r_[-np.ones(len(clean)), np.ones(len(witness))]
        cost = np.r_[np.full(len(clean), 1.0), np.full(len(witness), max(len(clean) / len(witness) / 4, 1.0))]
        fitted = _fit_svm(features, word[rows], y, cost)
        score = features @ fitted[:-1].astype(np.float32)

    beta = root @ fitted[:-1]
    weights[used] = table[1:] @ beta
    two = _two_strongest(score[word], text, len(texts))
    return Scorer(weights, _fit_logistic(two, toxic.astype(float)))


def fit_scorer(labelled: DataFrame, text_column: str = "text", label_column: str = "toxic", id_column: str = "doc_id") -> Scorer:
    """Train on at most ``TRAINING_TEXTS`` texts of each label, picked by a hash of their ids.

    Rows with a null text, one over ``TRAINING_BYTES``, or a label other than 0
    and 1 are left out.
    """
    rows = labelled.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(label_column).cast("int").alias("label"))
    few = [
        rows.where((F.octet_length("text") <= TRAINING_BYTES) & (F.col("label") == label)).orderBy(F.xxhash64("id"), "id").limit(TRAINING_TEXTS)
        for label in (0, 1)
    ]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = sorted((label, text) for batch in batches for text, label in zip(*(batch.column(c).to_pylist() for c in ("text", "label")), strict=True))
        scorer = train([text for _, text in known], np.array([label for label, _ in known], dtype=np.int64))
        yield pa.RecordBatch.from_pydict({"weights": [scorer.weights.tobytes()], "strongest": [scorer.strongest.tobytes()]})

    # one task, so that the driver only sees the fitted weights
    fitted = few[0].unionByName(few[1]).select("text", "label").coalesce(1).mapInArrow(fit, "weights binary, strongest binary").first()
    if fitted is None:  # no labelled texts
        return train([], np.zeros(0, np.int64))
    return Scorer(np.frombuffer(fitted["weights"], np.float32), np.frombuffer(fitted["strongest"], np.float64))


def score_toxicity(docs: DataFrame, scorer: Scorer, text_column: str = "text", score_column: str = "toxicity") -> DataFrame:
    """Add ``score_column`` (0 to 1) to each row, from the whole text and nothing else.

    Null and empty texts get the score of a text without words. Other columns
    stay; one already named like the score is replaced.
    """
    docs = docs.drop(score_column)
    shared = docs.sparkSession.sparkContext.broadcast(scorer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in pieces(batch, text_column):
                scores = pa.array(shared.value.scores(*text_bytes(part.column(text_column))))
                yield pa.RecordBatch.from_arrays([*part.columns, scores], [*part.schema.names, score_column])

    return docs.mapInArrow(run, T.StructType([*docs.schema, T.StructField(score_column, T.DoubleType())]))


def _training_rows(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Labelled documents outside the held-out fifth."""
    known = labels.where("toxic in (0, 1)").select(F.col("doc_id").alias("labelled"), F.col("toxic").cast("int"))
    known = known.where(~_held_out(F.col("labelled"))).dropDuplicates(["labelled"])
    order = F.xxhash64("labelled")
    few = [known.where(F.col("toxic") == label).orderBy(order, "labelled").limit(TRAINING_TEXTS) for label in (0, 1)]
    picked = few[0].unionByName(few[1])
    return docs.select("doc_id", "text").join(F.broadcast(picked), F.col("doc_id") == F.col("labelled"))


def _held_out(doc_id):
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels, by hash of the id, is never trained on."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    scorer = fit_scorer(_training_rows(docs, spark.read.parquet(table_path(tables_dir, "labels"))))
    return score_toxicity(docs, scorer).select(
        "doc_id",
        _held_out(F.col("doc_id")).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that do not score as toxic, all columns."""
    scorer = fit_scorer(_training_rows(docs, labels))
    score = unused_name(docs, "toxicity")
    return score_toxicity(docs, scorer, score_column=score).where(F.col(score) < 0.5).drop(score)
