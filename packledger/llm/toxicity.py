"""Toxicity scores from a small convolutional text classifier, trained here in numpy.

Each word is the sum of hashed embeddings of itself, its beginnings and its ending. Filters over
one, two and three words slide over the text; each keeps its highest answer, and a logistic
layer weighs them. As texts of different languages reach different levels, the decision
threshold is calibrated for each language, which is identified from the text itself.

Training starts on a bounded share of the labelled texts. From there every partition goes on with
its own texts, and what they learned is averaged, so all labelled texts count.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from copy import deepcopy
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from packledger.llm.language_id import LanguageFilter
from packledger.llm.sharing import Shared
from packledger.llm.words import REMEMBERED_WORDS, bounded_batches
from packledger.session import shared_dir

#: Labelled texts of each class, about, that the training starts on before it goes through all of them.
START_PER_CLASS = 2500
#: Raw answers are counted in steps of this size to find the thresholds.
LEVEL = 1 / 256

SLOTS, DIMENSIONS, FILTERS, WIDTHS = 1 << 16, 16, 16, (1, 2, 3)
_WORD = re.compile(r"\w+")


def word_slots(word: str) -> tuple[int, ...]:
    """Embedding rows of the word, its first three to five letters and its last three."""
    parts = (word, "^" + word[:3], "^" + word[:4], "^" + word[:5], word[-3:] + "$")
    return tuple(crc32(part.encode()) % SLOTS for part in parts)


class _WordRows(dict):
    """Row number of each word in a growing table; ``slots`` has the embedding rows of the new words."""

    def __init__(self):
        self.slots: list[tuple[int, ...]] = []

    def __missing__(self, word: str) -> int:
        row = self[word] = len(self)
        self.slots.append(word_slots(word))
        return row

    def of(self, text: str | None) -> np.ndarray:
        words = _WORD.findall(text.lower()) if text else []
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))


@dataclass
class ToxicityModel:
    embeddings: np.ndarray
    filters: list[np.ndarray]  # for each width: width x dimensions x filters
    biases: list[np.ndarray]
    weights: np.ndarray
    bias: float
    thresholds: dict[str, float] = field(default_factory=dict)
    threshold: float = 0.0
    squares: dict | None = None  # Adagrad's sums, while the model learns

    @classmethod
    def start(cls, seed: int = 7) -> "ToxicityModel":
        random = np.random.default_rng(seed)
        draw = lambda *shape, scale: (random.standard_normal(shape) * scale).astype(np.float32)
        return cls(
            draw(SLOTS, DIMENSIONS, scale=0.01),  # words never seen in training stay near zero
            [draw(width, DIMENSIONS, FILTERS, scale=0.3) for width in WIDTHS],
            [np.zeros(FILTERS, np.float32) for _ in WIDTHS],
            draw(len(WIDTHS) * FILTERS, scale=0.1), 0.0,
        )

    def answers(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Each width's filter outputs at every position; behind the text stand zero vectors."""
        n, answers = len(vectors), []
        padded = np.concatenate([vectors, np.zeros((max(WIDTHS) - 1, DIMENSIONS), np.float32)])
        every = padded @ np.concatenate([part for parts in self.filters for part in parts], axis=1)
        columns = iter(np.split(every, sum(WIDTHS), axis=1))
        for width, bias in zip(WIDTHS, self.biases):
            answer = next(columns)[:n] + bias
            for k in range(1, width):
                answer += next(columns)[k : k + n]
            answers.append(answer)
        return answers

    def logit(self, vectors: np.ndarray, piece: int = 50_000) -> float:
        """The text's raw answer; long texts are worked through piece by piece, overlapping."""
        best = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        step = piece - max(WIDTHS) + 1
        for start in range(0, len(vectors), step):
            answers = self.answers(vectors[start : start + piece])
            best = np.maximum(best, np.concatenate([answer.max(axis=0) for answer in answers]))
        return float(best @ self.weights + self.bias)

    def train(self, texts: list[np.ndarray], slots: np.ndarray, labels: np.ndarray, steps: int = 700, batch: int = 32) -> None:
        """Steps on batches that hold both classes in equal parts."""
        random = np.random.default_rng(11)
        sides = [np.flatnonzero(labels == side) for side in (0, 1)]
        self.squares = {"embeddings": np.full(SLOTS, 1e-6, np.float32), "weights": np.full_like(self.weights, 1e-6), "bias": 1e-6,
                        "filters": [np.full_like(x, 1e-6) for x in self.filters], "biases": [np.full_like(x, 1e-6) for x in self.biases]}
        for _ in range(steps):
            self.step(texts, slots, labels, np.concatenate([random.choice(side, batch // 2) for side in sides]))

    def step(self, texts: list[np.ndarray], slots: np.ndarray, labels: np.ndarray, chosen: np.ndarray, importance: np.ndarray | None = None, rate: float = 0.05) -> None:
        """One Adagrad step on the ``chosen`` texts; ``importance`` weighs the two classes.

        Only the places where a filter answered highest carry a gradient.
        """
        squares = self.squares
        steps_by = []
        for at in chosen:
            rows = slots[texts[at]]
            vectors = self.embeddings[rows].sum(axis=1)
            answers = self.answers(vectors)
            places = [answer.argmax(axis=0) for answer in answers]
            pooled = [answer[place, np.arange(FILTERS)] for answer, place in zip(answers, places)]
            steps_by.append((rows, vectors, places, np.maximum(np.concatenate(pooled), 0)))
        pooled = np.stack([step[3] for step in steps_by])
        error = (1 / (1 + np.exp(-(pooled @ self.weights + self.bias))) - labels[chosen]).astype(np.float32) / len(chosen)
        if importance is not None:
            error *= importance[labels[chosen]]
        back = error[:, None] * self.weights * (pooled > 0)
        filter_steps = [np.zeros_like(x) for x in self.filters]
        touched, pulls = [], []
        for (rows, vectors, places, _), own in zip(steps_by, back):
            for kind, width in enumerate(WIDTHS):
                pull = own[kind * FILTERS : (kind + 1) * FILTERS]
                for k in range(width):
                    place = places[kind] + k
                    live = np.flatnonzero((place < len(vectors)) & (pull != 0))
                    filter_steps[kind][k][:, live] += vectors[place[live]].T * pull[live]
                    touched.append(rows[place[live]])
                    pulls.append(self.filters[kind][k][:, live].T * pull[live, None])
        touched, pulls = np.concatenate(touched), np.concatenate(pulls)
        slots_used, which = np.unique(touched, return_inverse=True)
        embedding_step = np.zeros((len(slots_used), DIMENSIONS), np.float32)
        np.add.at(embedding_step, which.reshape(touched.shape), pulls[:, None, :])
        squares["embeddings"][slots_used] += (embedding_step**2).mean(axis=1)
        self.embeddings[slots_used] -= rate * embedding_step / np.sqrt(squares["embeddings"][slots_used])[:, None]
        for kind in range(len(WIDTHS)):
            pull = back[:, kind * FILTERS : (kind + 1) * FILTERS].sum(axis=0)
            for own, step, square in ((self.filters[kind], filter_steps[kind], squares["filters"][kind]), (self.biases[kind], pull, squares["biases"][kind])):
                square += step**2
                own -= rate * step / np.sqrt(square)
        step = error @ pooled
        squares["weights"] += step**2
        self.weights -= rate * step / np.sqrt(squares["weights"])
        squares["bias"] += float(error.sum()) ** 2
        self.bias -= rate * float(error.sum()) / squares["bias"] ** 0.5

    def table(self) -> np.ndarray:
        """All parameters in rows of one embedding's length, the embeddings first."""
        dense = np.concatenate([*(x.ravel() for x in (*self.filters, *self.biases, self.weights)), [self.bias]])
        return np.concatenate([self.embeddings, np.resize(np.append(dense, np.zeros(-len(dense) % DIMENSIONS)), (-(-len(dense) // DIMENSIONS), DIMENSIONS))])

    def add(self, steps: np.ndarray) -> None:
        """Add to all parameters; ``steps`` is shaped like ``table()``."""
        self.embeddings += steps[:SLOTS].astype(np.float32)
        rest = steps[SLOTS:].ravel()
        for own in (*self.filters, *self.biases, self.weights):
            own += rest[: own.size].reshape(own.shape).astype(np.float32)
            rest = rest[own.size :]
        self.bias += float(rest[0])

    def calibrate(self, logits: np.ndarray, labels: np.ndarray, languages: list[str], counts: np.ndarray, trust: int = 100) -> None:
        """Set the common threshold and one for each language that has texts of both classes.

        ``counts`` tells how many texts have the answer, label and language.

        A language's own threshold counts in full only if its rarer class has many more than
        ``trust`` texts; with fewer it is drawn towards the common one.
        """
        names = np.array(languages)
        self.threshold = best_threshold(logits, labels, counts)
        for name in sorted(set(languages)):
            own = names == name
            rarer = min(counts[own & (labels == side)].sum() for side in (0, 1))
            if rarer:
                weight = rarer / (rarer + trust)
                self.thresholds[name] = float(weight * best_threshold(logits[own], labels[own], counts[own]) + (1 - weight) * self.threshold)


def best_threshold(logits: np.ndarray, labels: np.ndarray, counts: np.ndarray | None = None) -> float:
    """The middle of the widest-separating gap: most right answers, both classes weighing the same."""
    order = np.argsort(logits, kind="stable")
    logits, labels, counts = logits[order], labels[order], np.ones(len(logits)) if counts is None else counts[order]
    clean, toxic = (np.where(labels == side, counts, 0) for side in (0, 1))
    right = np.cumsum(clean) / max(1, clean.sum()) - np.cumsum(toxic) / max(1, toxic.sum())
    cuts = np.flatnonzero(np.diff(logits) > 0)  # equal answers cannot be told apart
    if not len(cuts):
        return 0.0
    top = cuts[right[cuts] >= right[cuts].max() - 1e-12]
    gaps = logits[top + 1] - logits[top]
    at = top[int(np.argmax(gaps))]
    return float(logits[at] + logits[at + 1]) / 2


def _learn_everywhere(examples: DataFrame, model: ToxicityModel, importance: np.ndarray) -> None:
    """Every partition goes on from ``model`` with all its texts; each parameter moves by the mean of those that changed it."""
    spark = examples.sparkSession
    shared = Shared(spark, model)
    names = [f"d{at}" for at in range(DIMENSIONS)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, random = deepcopy(shared.value), np.random.default_rng(11)
        for batch in batches:
            words = _WordRows()
            texts, labels = [words.of(text.as_py()) for text in batch["text"]], batch["label"].to_numpy()
            order = random.permutation([at for at, rows in enumerate(texts) if len(rows)]).astype(np.intp)
            slots = np.array(words.slots)
            for start in range(0, len(order), 32):
                net.step(texts, slots, labels, order[start : start + 32], importance)
        steps = net.table() - shared.value.table()
        moved = np.flatnonzero(steps.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(moved, pa.int64()), *(pa.array(column, pa.float32()) for column in steps[moved].astype(np.float32).T)], ["place", *names])

    steps = examples.select("label", "text").mapInArrow(learn, "place bigint, " + ", ".join(f"{name} float" for name in names))
    means = steps.groupBy("place").agg(*[F.avg(name).alias(name) for name in names]).toArrow()  # as many rows as the model has
    every = np.zeros(model.table().shape)
    every[means["place"].to_numpy()] = np.stack([means[name].to_numpy() for name in names], axis=1)
    model.add(every)


def _answers(examples: DataFrame, model: ToxicityModel, languages: LanguageFilter) -> DataFrame:
    """How many texts have each ``label``, ``language`` and ``level`` of the raw answer."""
    shared = Shared(examples.sparkSession, (model, languages))

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net, named = shared.value
        for batch in batches:
            found = []
            for label, text in zip(batch["label"].to_pylist(), batch["text"].to_pylist()):
                words = _WordRows()
                rows = words.of(text)
                if len(rows):
                    raw = net.logit(net.embeddings[np.array(words.slots)].sum(axis=1)[rows])
                    found.append((label, named.predict(text)[0], round(raw / LEVEL)))
            columns = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(columns, (pa.int32(), pa.string(), pa.int64()))], ["label", "language", "level"])

    found = examples.select("label", "text").mapInArrow(answer, "label int, language string, level bigint")
    return found.groupBy("label", "language", "level").agg(F.count(F.lit(1)).alias("n"))


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, languages: LanguageFilter, text: str = "text", label: str = "toxic", key: str = "doc_id",
    start_per_class: int = START_PER_CLASS,
) -> ToxicityModel:
    """Train on all labelled texts, and first on about ``start_per_class`` of each class, chosen by a hash of ``key``.

    Every fifth text is left for the thresholds. Null texts and labels teach nothing; without both
    classes the model calls every text harmless.
    """
    spark = documents.sparkSession
    shared_dir(spark)
    bounded_batches(spark)
    chance, parts = F.xxhash64(F.col(key).cast(labels.schema[key].dataType)), 1 << 30
    usable = labels.select(F.col(key).alias("id"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    drawn = documents.where(F.col(text).isNotNull()).select(
        F.col(key).alias("id"), F.col(text).alias("text"), F.pmod(chance, F.lit(parts)).alias("chance"), (F.pmod(F.shiftright(chance, 30), F.lit(5)) == 0).alias("spare")
    )
    # Labels are as many as texts, so they are no table to broadcast. A text moves to its label once, in the step that uses it.
    examples = drawn.join(usable.hint("merge"), "id")
    sizes = {(row["spare"], row["label"]): row["count"] for row in examples.groupBy("spare", "label").count().collect()}
    model = ToxicityModel.start()
    every = [sum(sizes.get((spare, side), 0) for spare in (False, True)) for side in (0, 1)]
    if not min(every):
        model.threshold = float("inf")
        return model
    taught = [sizes.get((False, side), 0) for side in (0, 1)]
    part = "NOT spare" if min(taught) else "true"
    lessons = examples.where(part)
    taught = np.array(taught if min(taught) else every)
    bound = [int(parts * min(1.0, start_per_class / size)) for size in taught]
    early = F.col("chance") < F.when(F.col("label") == 1, bound[1]).otherwise(bound[0])
    held = drawn.select("id", "chance", "spare").distinct()
    chosen = held.join(usable.hint("merge"), "id").where(part).where(early).select("id", "label")  # its size is bounded
    first = drawn.join(F.broadcast(chosen), "id").checkpoint()
    words, begun = _WordRows(), []
    for row in first.toLocalIterator():
        rows = words.of(row["text"])
        begun.append((row["chance"], row["label"], row["text"][:50], rows))
    begun = sorted((one for one in begun if len(one[3])), key=lambda one: one[:3])
    marks = np.array([one[1] for one in begun])
    if len(set(marks)) < 2:  # texts without words
        model.threshold = float("inf")
        return model
    model.train([one[3] for one in begun], np.array(words.slots), marks)
    _learn_everywhere(lessons, model, (taught.sum() / (2 * taught)).astype(np.float32))
    model.squares = None
    tested = examples.where("spare") if min(sizes.get((True, side), 0) for side in (0, 1)) >= 5 else examples
    found = _answers(tested, model, languages).toArrow().to_pydict()
    model.calibrate(np.array(found["level"]) * LEVEL, np.array(found["label"]), found["language"], np.array(found["n"]))
    return model


def score_toxicity(spark: SparkSession, text: Column, model: ToxicityModel, languages: LanguageFilter) -> Column:
    """A score from 0 to 1 for every whole text; 0.5 is the threshold of the text's own language.

    Null texts and texts without a word score 0. Both models have a fixed size and are broadcast.
    """
    bounded_batches(spark)
    shared = Shared(spark, (model, languages))

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        net, named = shared.value
        words, vectors = _WordRows(), np.empty((0, DIMENSIONS), np.float32)
        for batch in batches:
            if len(words) > REMEMBERED_WORDS:
                words, vectors = _WordRows(), vectors[:0]
            bodies = batch.to_pylist()
            texts = [words.of(body) for body in bodies]
            if words.slots:
                vectors = np.concatenate([vectors, net.embeddings[np.array(words.slots)].sum(axis=1)])
                words.slots.clear()
            found = np.zeros(len(texts))
            for at, (body, rows) in enumerate(zip(bodies, texts)):
                if len(rows):
                    raw = net.logit(vectors[rows]) - net.thresholds.get(named.predict(body)[0], net.threshold)
                    found[at] = 1 / (1 + np.exp(-np.clip(raw, -30, 30)))
            yield pa.array(found, pa.float64())

    return score(text)
