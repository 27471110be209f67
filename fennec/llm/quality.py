"""Document quality by co-training: a text view and a metadata view that teach each other.

The text view measures the text itself (its characters, words and repetitions); the
metadata view knows only where a document comes from: its source, language and stated
length. Each view is a classifier of its own. In every round both score all documents
of the corpus, and each hands confident answers to the other as pseudo-labels. An
answer is confident if answers at least as sure are right on labelled rows that the view was
not trained on.

Afterwards both views are calibrated on those held-back rows, and every document is
scored with the sum of their calibrated log-odds, weighted by what each view adds.

Only what the views are fitted on is bounded: at most ``FIT_ROWS`` labelled documents, and
in each round ``TAUGHT`` times as many pseudo-labels for each view, both drawn at random
from all there are, by the hashes of their ids. Null texts count as empty and null metadata
as a value of its own. Without labelled rows of both classes, every document is kept with a
score of 0.5.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fennec.llm.words import SMALL_SLICE, free_name, list_column, mix, slices, split_words, text_bytes
from fennec.session import new_work_dir

FIT_ROWS = 20_000
ROUNDS = 4
#: Pseudo-labels that a view gives the other in one round, as a share of the labelled rows.
TAUGHT = 0.25
#: How often confident answers must be right on held-back rows for a view to teach them.
TRUSTED = 0.97
#: Log-likelihood ratio against guessing that the held-back rows must show: a chance of about 1 in 400.
SURPRISE = 6.0
BINS = 12

_CODES = np.arange(256)
_KINDS = np.select(
    [(_CODES >= 97) & (_CODES <= 122), (_CODES >= 65) & (_CODES <= 90), (_CODES >= 48) & (_CODES <= 57),
     _CODES >= 128, _CODES == 10, (_CODES == 32) | (_CODES == 9) | (_CODES == 13),
     np.isin(_CODES, [*b".,;:?'\"-()"])], range(7), 7)
TEXT_FEATURES = ("lower", "upper", "digits", "other_letters", "line_breaks", "spaces", "punctuation", "signs",
                 "words", "word_length", "distinct_words", "repeated_next", "distinct_lines", "words_a_line",
                 "letterless_words", "commonest_word")


def text_features(column: pa.Array) -> np.ndarray:
    """One row of ``TEXT_FEATURES`` for each text: shares of characters, words and lines."""
    data, offsets = text_bytes(column)
    n = len(offsets) - 1
    sizes = np.maximum(np.diff(offsets), 1)
    owner = np.repeat(np.arange(n) * 8, np.diff(offsets))
    kinds = np.bincount(owner + _KINDS[data], minlength=8 * n).reshape(n, 8) / sizes[:, None]
    words = split_words(column, lower=True)
    lines = split_words(column, _CODES != 10)
    counts, texts, hashes = words.counts(), words.texts(), words.hashes()
    some = np.maximum(counts, 1)
    lengths = words.ends - words.starts
    _, first, seen = np.unique(mix(hashes + texts.astype(np.uint64)), return_index=True, return_counts=True)
    first, commonest = texts[first], np.zeros(n)
    np.maximum.at(commonest, first, seen)
    same = (hashes[1:] == hashes[:-1]) & (texts[1:] == texts[:-1])
    letters = np.concatenate([[0], np.cumsum((_KINDS[data] < 2) | (_KINDS[data] == 3))])
    empty = letters[words.ends] == letters[words.starts]
    _, line_first = np.unique(mix(lines.hashes() + lines.texts().astype(np.uint64)), return_index=True)
    line_counts = np.maximum(lines.counts(), 1)
    per_text = lambda where, weights=None: np.bincount(where, weights, minlength=n)
    return np.column_stack([
        kinds, np.log1p(counts), per_text(texts, lengths) / some, per_text(first) / some,
        per_text(texts[1:][same]) / some, per_text(lines.texts()[line_first]) / line_counts,
        np.log1p(counts / line_counts), per_text(texts[empty]) / some, commonest / some])


def metadata_features(source: pa.Array, lang: pa.Array, n_chars: pa.Array) -> np.ndarray:
    """Source and language as 53-bit hashes, which a float holds exactly, and the log of the stated length (null: -1)."""
    def code(column: pa.Array) -> np.ndarray:
        words = split_words(pa.array([f"v{v}" if v is not None else "-" for v in column.to_pylist()], pa.string()),
                            _CODES >= 0)
        return (words.hashes() >> np.uint64(11)).astype(float)
    stated = np.array([-1.0 if v is None else max(0, v) for v in n_chars.to_pylist()], float)
    return np.column_stack([code(source), code(lang), np.where(stated < 0, -1, np.log1p(np.maximum(stated, 0)))])


class BinnedClassifier:
    """Logistic regression over features cut into bins, with the bins at quantiles of the training rows.

    Each value that a categorical feature has in ``rows`` or ``more`` gets a bin of its own;
    the first bin is for values not seen there.
    """

    def __init__(self, rows: np.ndarray, categorical: tuple[int, ...] = (), more: np.ndarray | None = None):
        self.categorical = categorical
        seen = rows if more is None else np.concatenate([rows, more])
        self.edges = [np.unique(seen[:, i]) if i in categorical else _edges(rows[:, i]) for i in range(rows.shape[1])]
        self.starts = np.cumsum([0, *(len(e) + 1 for e in self.edges)])
        self.weights = np.zeros(self.starts[-1] + 1)

    def _bins(self, rows: np.ndarray) -> np.ndarray:
        bins = []
        for i, (edges, start) in enumerate(zip(self.edges, self.starts)):
            place = np.searchsorted(edges, rows[:, i], "right")
            if i in self.categorical:
                place = np.where(edges[np.maximum(place - 1, 0)] == rows[:, i], place, 0)
            bins.append(place + start)
        return np.column_stack(bins)

    def fit(self, rows: np.ndarray, labels: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> None:
        """Minimise the log loss by Nesterov's accelerated gradient; a step suits one active bin per feature."""
        bins, size = self._bins(rows), len(self.weights)
        rate = 4 / (bins.shape[1] + 1)
        ahead, self.weights = np.zeros(size), np.zeros(size)
        for k in range(steps):
            error = _probability(ahead[bins].sum(1) + ahead[-1]) - labels
            slope = np.bincount(bins.ravel(), np.repeat(error, bins.shape[1]), size) / len(labels)
            slope[-1] = error.mean()
            new = ahead - rate * (slope + penalty * ahead)
            ahead, self.weights = new + k / (k + 3) * (new - self.weights), new

    def logit(self, rows: np.ndarray) -> np.ndarray:
        return self.weights[self._bins(rows)].sum(1) + self.weights[-1]


def _edges(values: np.ndarray) -> np.ndarray:
    """Quantiles, moved half-way to the next lower value, so that new values near a group fall in with it."""
    distinct = np.unique(values)
    if len(distinct) < 2:
        return distinct[:0]
    place = np.searchsorted(distinct, np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], method="lower"))
    place = np.unique(np.maximum(place, 1))
    return (distinct[place - 1] + distinct[place]) / 2


def _probability(logit: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logit, -30, 30)))


#: Confident answers from all documents: their views, labels and the view that gave each. Asked
#: with both classifiers, each one's least log-odds for either class, how many to give, and the round.
Ask = Callable[[list[BinnedClassifier], np.ndarray, np.ndarray, int], tuple[list[np.ndarray], np.ndarray, np.ndarray]]


class CoTrained:
    """Two views trained on labelled rows and on each other's confident answers for other documents."""

    def __init__(self, views: list[np.ndarray], labels: np.ndarray, ask: Ask,
                 categorical: tuple[tuple[int, ...], ...] = ((), (0, 1)), rounds: int = ROUNDS):
        held = np.random.default_rng(0).permutation(len(labels)) % 4 == 3  # no pattern in the rows matters
        learned = [[v[~held] for v in views] + [labels[~held]] for _ in views]
        quota = np.ceil(TAUGHT * np.array([labels.sum(), len(labels) - labels.sum()])).astype(int)
        self.taught = [0, 0]
        for step in range(rounds + 1):
            self.views = []
            for i, rows in enumerate(learned):
                self.views.append(BinnedClassifier(rows[i], categorical[i]))
                self.views[i].fit(rows[i], rows[-1])
            if step == rounds:
                break
            least = np.array([[_least(sign * view.logit(rows[held]), labels[held] == label) for label, sign in CLASSES]
                              for view, rows in zip(self.views, views)])
            if not np.isfinite(least).any():
                break
            found, answers, teacher = ask(self.views, least, quota, step)
            for i in range(2):
                own = teacher == 1 - i
                learned[i] = [np.concatenate([old, new[own]]) for old, new in zip(learned[i], [*found, answers])]
                self.taught[i] += int(own.sum())
        # Calibration: one weight for each view and an intercept, fitted on the held-back rows.
        logits = np.column_stack([v.logit(rows[held]) for v, rows in zip(self.views, views)] + [np.ones(held.sum())])
        self.blend = np.array([1.0, 0.0, 0.0])
        for _ in range(25):  # Newton's method with a slight pull to the start
            chance = _probability(logits @ self.blend)
            slope = logits.T @ (labels[held] - chance) - 0.1 * (self.blend - [1, 0, 0])
            bend = (logits * (chance * (1 - chance))[:, None]).T @ logits + 0.1 * np.eye(3)
            step = np.linalg.solve(bend, slope)
            self.blend = self.blend + step / max(1.0, np.abs(step).max())  # short steps cannot overshoot

    def score(self, views: list[np.ndarray]) -> np.ndarray:
        """Probability that each document is of good quality."""
        logits = [v.logit(rows) for v, rows in zip(self.views, views)]
        return _probability(np.column_stack([*logits, np.ones(len(logits[0]))]) @ self.blend)


#: Labels, and the sign of the log-odds that speak for them.
CLASSES = ((1.0, 1), (0.0, -1))


def _least(scores: np.ndarray, right: np.ndarray) -> float:
    """The lowest score from which on answers can be trusted; infinite if there is none.

    So many right answers must also be unlikely for a view that knows nothing but the
    share of the class.
    """
    order = np.argsort(-scores)
    number = np.arange(1, len(right) + 1)
    scores, share = scores[order], np.cumsum(right[order]) / number
    base = np.clip(right.mean() if len(right) else 0.5, 1e-9, 1 - 1e-9)
    wrong = np.maximum(1 - share, 1e-12)
    surprise = number * (share * np.log(np.maximum(share, 1e-12) / base) + wrong * np.log(wrong / (1 - base)))
    ends = np.append(scores[1:] != scores[:-1], True)[:len(scores)]  # equal scores are trusted together
    good = np.flatnonzero(ends & (share >= TRUSTED) & (share > base) & (surprise >= SURPRISE))
    return scores[good[-1]] if len(good) else np.inf


def _views(batch: pa.RecordBatch) -> list[np.ndarray]:
    return [text_features(batch.column("text")),
            metadata_features(*(batch.column(c) for c in ("source", "lang", "n_chars")))]


def _features(batches):
    """Both views of every document, side by side."""
    for batch in slices(batches, limit=SMALL_SLICE):
        table = np.column_stack(_views(batch))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), list_column(table.ravel(), np.full(len(table), table.shape[1]), pa.float64())],
            ["doc_id", "features"])


def _split(features: pa.Array) -> list[np.ndarray]:
    table = features.flatten().to_numpy(zero_copy_only=False).reshape(len(features), -1)
    return [table[:, :len(TEXT_FEATURES)], table[:, len(TEXT_FEATURES):]] if len(table) else [
        np.zeros((0, len(TEXT_FEATURES))), np.zeros((0, 3))]


def _confident(views: list[BinnedClassifier], least: np.ndarray, quota: np.ndarray):
    """A task's confident answers of each view for each class: those first in random order, as many as are needed."""
    def run(batches):
        for batch in batches:
            own = _split(batch.column("features"))
            for teacher, (view, rows) in enumerate(zip(views, own)):
                logit = view.logit(rows)
                for (label, sign), line, n in zip(CLASSES, least[teacher], quota):
                    chosen = np.flatnonzero(sign * logit >= line)
                    turn = batch.column("turn").to_numpy()[chosen]
                    chosen = pa.array(chosen[np.argsort(turn)[:n]])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(chosen), teacher)), pa.array(np.full(len(chosen), label)),
                         *(batch.column(c).take(chosen) for c in ("turn", "doc_id", "features"))],
                        ["teacher", "label", "turn", "doc_id", "features"])
    return run


def train(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS, rounds: int = ROUNDS) -> CoTrained | None:
    """Fit both views; null if the labelled documents do not show both classes."""
    spark = docs.sparkSession
    folder = new_work_dir(spark, "quality")
    schema = "doc_id long, features array<double>"
    docs.select("doc_id", "text", "source", "lang", "n_chars").mapInArrow(_features, schema).write.parquet(folder)
    features = spark.read.schema(schema).parquet(folder).where("doc_id IS NOT NULL")
    known = labels.where("quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").cast("double").alias("quality"))
    # Ids are sampled first, so that only the features of the sample move.
    chosen = features.select("doc_id").join(known, "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows)
    table = features.join(F.broadcast(chosen), "doc_id").toArrow()
    quality = table["quality"].to_numpy()
    if len(np.unique(quality)) < 2:
        return None
    seen = table["doc_id"].to_numpy()

    def ask(views, least, quota, step):
        nonlocal seen
        order = Window.partitionBy("teacher", "label").orderBy("turn", "doc_id")
        size = F.when(F.col("label") == 1, int(quota[0])).otherwise(int(quota[1]))
        found = (features.withColumn("turn", F.xxhash64(F.lit(step), "doc_id"))
                 .mapInArrow(_confident(views, least, quota), f"teacher long, label double, turn long, {schema}")
                 .withColumn("place", F.row_number().over(order)).where(F.col("place") <= int(quota.max()))
                 .where(F.col("place") <= size).toArrow())
        # Labelled documents and those of earlier rounds teach nothing new.
        found = found.filter(pa.array(~np.isin(found["doc_id"].to_numpy(), seen)))
        seen = np.concatenate([seen, found["doc_id"].to_numpy()])
        return _split(found["features"].combine_chunks()), found["label"].to_numpy(), found["teacher"].to_numpy()
    return CoTrained(_split(table["features"].combine_chunks()), quality, ask, rounds=rounds)


def score_documents(docs: DataFrame, labels: DataFrame, column: str = "quality_score", **options: int) -> DataFrame:
    """``docs`` with the probability, in ``column``, that each document is of good quality."""
    model = train(docs, labels, **options)
    view = ["text", "source", "lang", "n_chars"]
    out = docs.withColumn(column, F.lit(0.5))
    if model is None:
        return out

    def run(batches):
        for batch in slices(batches, limit=SMALL_SLICE):
            score = pa.array(model.score(_views(batch.select(view))), pa.float64())
            yield pa.RecordBatch.from_arrays(
                [score if name == column else batch.column(name) for name in batch.schema.names], batch.schema.names)
    return out.mapInArrow(run, out.schema)


def quality_scores(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """doc_id, quality_score and kept (a score of at least ``least``) of every document."""
    scored = score_documents(docs.select("doc_id", "text", "source", "lang", "n_chars"), labels)
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= least).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame, least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score below ``least``."""
    column = free_name(docs, "quality_score")
    return score_documents(docs, labels, column).where(F.col(column) >= least).select(*docs.columns)
