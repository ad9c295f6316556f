"""Toxicity scores from a convolutional text classifier that is trained and run in numpy.

Every word has an embedding, the sum of two hashed ones: of the word and of its first bytes, so
that new forms of a known root are recognised. Filters over one, two and three successive words
read the whole text, each keeps its largest value, and a logistic layer turns those into a score.
The embeddings start from how strongly a word tells both classes apart and are then trained
together with the filters.

The classifier is fitted on a bounded number of labelled documents by one task; all
documents are then scored by tasks that hold only the fitted tables. A score depends on the text
alone. Where a decision is needed, it uses thresholds that are calibrated for each language.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.columns import keep_columns
from carelake.llm.wordhash import hash_spans, hash_words, pieces

#: Labelled documents of each class that training reads at most.
TRAINING_ROWS = {1: 3000, 0: 7000}

BUCKETS = 1 << 15
ROOT_BYTES = 4
SIZE, FILTERS, WIDTHS = 12, 6, (1, 2, 3)
EPOCHS, BATCH, RATE = 6, 32, 0.05

#: Words are runs of ASCII letters and digits and of all other characters beyond ASCII.
_SEPARATORS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def word_buckets(texts: list[str | None]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of texts: two buckets for each word, and where each text's words begin and end."""
    for _, _, data, begins in pieces(texts):
        codes, starts, ends = hash_words(data, _SEPARATORS)
        roots = hash_spans(data, starts, np.minimum(ends, starts + ROOT_BYTES), cased=False)
        mask = np.uint64(BUCKETS - 1)
        both = np.stack(((codes & mask), (roots & mask) + np.uint64(BUCKETS)), 1).astype(np.int64)
        yield both, np.searchsorted(starts, begins)


def packed_words(texts: list[str | None]) -> Iterator[bytes]:
    """Each text's buckets in two bytes a number, the form in which training keeps them."""
    for words, bounds in word_buckets(texts):
        small = (words & (BUCKETS - 1)).astype("<u2")
        for start, end in zip(bounds, bounds[1:]):
            yield small[start:end].tobytes()


def _unpacked(packed: bytes | pa.Buffer) -> np.ndarray:
    return np.frombuffer(packed, "<u2").reshape(-1, 2) + np.array([0, BUCKETS])


def _padded(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Two empty words after each text, so that no filter reads into the next one."""
    sizes = np.diff(bounds)
    starts = bounds[:-1] + 2 * np.arange(len(sizes))
    padded = np.full((len(words) + 2 * len(sizes), 2), 2 * BUCKETS)
    padded[np.arange(len(words)) + 2 * np.repeat(np.arange(len(sizes)), sizes)] = words
    return padded, starts, starts + sizes


def _largest(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The largest value of each column between starts and ends; 0 for an empty range."""
    spans = np.stack((starts, ends), 1).ravel()
    found = np.maximum.reduceat(values, spans)[::2]
    found[starts == ends] = 0
    return found


@dataclass
class Classifier:
    """Embeddings, filters and the output layer, with a decision threshold for each language."""

    embeddings: np.ndarray
    filters: dict[int, np.ndarray]  # width: (width, SIZE, FILTERS)
    biases: dict[int, np.ndarray]
    output: np.ndarray
    intercept: float
    thresholds: dict[str, float] = field(default_factory=dict)

    def tables(self) -> dict[int, list[np.ndarray]]:
        """What each bucket adds to a filter at each of its places."""
        return {w: [(self.embeddings @ part).astype(np.float32) for part in self.filters[w]]
                for w in WIDTHS}

    def score(self, texts: list[str | None], tables: dict | None = None) -> np.ndarray:
        """Scores from 0 to 1; texts without words share one score."""
        tables = tables or self.tables()
        found = [self.score_words(words, bounds, tables) for words, bounds in word_buckets(texts)]
        return np.concatenate(found) if found else np.zeros(0)

    def score_words(self, words: np.ndarray, bounds: np.ndarray, tables: dict) -> np.ndarray:
        """Scores of texts given as the buckets of their words."""
        padded, starts, ends = _padded(words, bounds)
        pooled = []
        for width in WIDTHS:
            n = len(padded) - width + 1
            total = np.zeros((len(padded), FILTERS), np.float32)
            for place, table in enumerate(tables[width]):
                at = padded[place:place + n]
                total[:n] += table[at[:, 0]]
                total[:n] += table[at[:, 1]]
            best = _largest(total, starts, ends) + self.biases[width]
            pooled.append(np.maximum(best, 0) * (starts < ends)[:, None])
        logits = np.concatenate(pooled, 1) @ self.output + self.intercept
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _initial(words: list[bytes | pa.Buffer], labels: np.ndarray) -> np.ndarray:
    """Random embeddings whose first part says how well a bucket tells toxic texts."""
    rng = np.random.default_rng(1)
    embeddings = rng.normal(0, 0.02, (2 * BUCKETS + 1, SIZE))
    counts = np.zeros((2, 2 * BUCKETS + 1))
    for own, label in zip(words, labels):
        counts[label, np.unique(_unpacked(own))] += 1
    n = np.bincount(labels, minlength=2)
    shares = (counts[1] + counts[0]) / max(1, n.sum())
    spread = np.sqrt(shares * (1 - shares) * (1 / max(1, n[1]) + 1 / max(1, n[0]))) + 1e-9
    strength = (counts[1] / max(1, n[1]) - counts[0] / max(1, n[0])) / spread
    odds = np.log((counts[1] + 0.1) / (n[1] + 1)) - np.log((counts[0] + 0.1) / (n[0] + 1))
    embeddings[:, 0] = np.clip(odds, -3, 3) * np.clip(np.abs(strength) / 6, 0, 1)
    embeddings[-1] = 0
    return embeddings


def train(words: list[bytes | pa.Buffer], labels: list[int],
          langs: list[str | None]) -> Classifier:
    """Fit a classifier on packed words; a quarter of the texts only calibrates the thresholds."""
    labels = np.array(labels, np.int64)
    order = np.random.default_rng(2).permutation(len(words))
    fitted = order[len(order) // 4:] if len(order) >= 400 else order
    rng = np.random.default_rng(3)
    model = Classifier(
        _initial([words[i] for i in fitted], labels[fitted]),
        {w: rng.normal(0, 0.1, (w, SIZE, FILTERS)) for w in WIDTHS},
        {w: np.zeros(FILTERS) for w in WIDTHS}, np.full(FILTERS * len(WIDTHS), 0.3), -1.0)
    for width in WIDTHS:
        model.filters[width][:, 0] = 1 / width
        model.biases[width] -= 1.0
    squares: dict[str, np.ndarray] = {}
    for _ in range(EPOCHS if len(fitted) else 0):
        for batch in np.array_split(rng.permutation(fitted), max(1, len(fitted) // BATCH)):
            _step(model, [_unpacked(words[i]) for i in batch], labels[batch], squares)
    held = order[:len(order) // 4] if len(order) >= 400 else order
    tables = model.tables()
    scores = np.array([model.score_words(own, np.array([0, len(own)]), tables)[0]
                       for own in (_unpacked(words[i]) for i in held)])
    for lang in {x for x in langs if x}:
        own = np.array([langs[i] == lang for i in held], bool)
        model.thresholds[lang] = _threshold(scores[own], labels[held][own])
    return model


def _threshold(scores: np.ndarray, labels: np.ndarray) -> float:
    """The cut with the fewest errors, the nearest to 0.5 of equally good ones."""
    cuts = np.linspace(0.05, 0.95, 19)
    errors = [int(np.sum((scores >= cut) != labels)) for cut in cuts]
    return float(min(zip(errors, np.abs(cuts - 0.5), cuts))[2])


def _step(model: Classifier, words: list[np.ndarray], labels: np.ndarray,
          squares: dict[str, np.ndarray]) -> None:
    """One gradient step on a batch; only the places that a filter kept have a gradient."""
    bounds = np.cumsum([0, *map(len, words)])
    padded, starts, ends = _padded(np.concatenate(words), bounds)
    embedded = model.embeddings[padded].sum(1)
    pooled, places = [], []
    for width in WIDTHS:
        n = len(padded) - width + 1
        total = np.zeros((len(padded), FILTERS))
        for place, part in enumerate(model.filters[width]):
            total[:n] += embedded[place:place + n] @ part
        best = np.array([a + total[a:b].argmax(0) if b > a else np.full(FILTERS, a)
                         for a, b in zip(starts, ends)])
        value = np.take_along_axis(total, best, 0) + model.biases[width]
        pooled.append(np.maximum(value, 0) * (starts < ends)[:, None])
        places.append(best)
    features = np.concatenate(pooled, 1)
    chance = 1 / (1 + np.exp(-np.clip(features @ model.output + model.intercept, -30, 30)))
    slope = (chance - labels) / len(labels)
    back = np.outer(slope, model.output) * (features > 0)

    def move(name: str, values: np.ndarray, gradient: np.ndarray, at=...) -> None:
        total = squares.setdefault(name, np.full(values.shape, 1e-3))
        total[at] += gradient ** 2
        values[at] -= RATE * gradient / np.sqrt(total[at])

    change = np.zeros((len(padded), SIZE))
    for k, width in enumerate(WIDTHS):
        own, best = back[:, k * FILTERS:(k + 1) * FILTERS], places[k]
        slopes = np.zeros_like(model.filters[width])
        for place in range(width):
            part = model.filters[width][place]
            slopes[place] = np.einsum("df,dfs->sf", own, embedded[best + place])
            np.add.at(change, best + place, own[:, :, None] * part.T)
        move(f"filters {width}", model.filters[width], slopes)
        move(f"biases {width}", model.biases[width], own.sum(0))
    move("output", model.output, slope @ features)
    model.intercept -= RATE * slope.sum()
    used = np.flatnonzero(np.abs(change).sum(1))
    rows, back_to = np.unique(padded[used], return_inverse=True)
    gradient = np.zeros((len(rows), SIZE))
    np.add.at(gradient, back_to.reshape(-1, 2), change[used][:, None])
    move("embeddings", model.embeddings, gradient, rows)
    model.embeddings[-1] = 0


def is_held_out(doc_id: str = "doc_id"):
    """Documents whose labels are never learnt from: a fifth, by a check sum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> Classifier:
    """Train on up to TRAINING_ROWS labelled documents of each class, chosen by a hash of the id.

    Of documents that repeat an id one text counts. Tasks turn the texts into packed words, and one
    task fits the model to this bounded number of rows, so that only the model reaches the driver.
    """
    known = (labels.where(~is_held_out() & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
             .distinct())
    chosen = reduce(DataFrame.union, [
        known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
        for label, most in TRAINING_ROWS.items()])

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = pa.array(packed_words(batch.column("text").to_pylist()), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("toxic"), words, batch.column("lang")],
                ["doc_id", "toxic", "words", "lang"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select("doc_id", "text", "lang").where("text is not null").join(chosen, "doc_id")
            .select("doc_id", F.col("toxic").cast("int"), "text", "lang")
            .mapInArrow(pack, f"doc_id {kind}, toxic int, words binary, lang string")
            .groupBy("doc_id", "toxic").agg(F.min(F.struct("words", "lang")).alias("text"))
            .select("doc_id", "toxic", "text.words", "text.lang", F.lit(1).alias("model")))

    def fit(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([("doc_id", "ascending"), ("toxic", "ascending")])
        model = train([w.as_buffer() for w in rows["words"]], rows["toxic"].to_pylist(),
                      rows["lang"].to_pylist())
        return pa.table({"model": pa.array([pickle.dumps(model)], pa.binary())})

    fitted = rows.groupBy("model").applyInArrow(fit, "model binary").first()
    return pickle.loads(fitted["model"]) if fitted else train([], [], [])


def score_documents(docs: DataFrame, model: Classifier) -> DataFrame:
    """All rows and columns with the score of the whole text and `rejected`.

    A document is rejected from its language's threshold on, or from 0.5 where the language is
    unknown. NULL texts score like empty ones. Existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast((model, model.tables()))
    kept = docs.drop("score", "rejected")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fitted, tables = shared.value
        for batch in batches:
            scores = fitted.score(batch.column("text").to_pylist(), tables).astype(np.float64)
            cuts = [fitted.thresholds.get(x, 0.5) for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(scores), pa.array(scores >= np.array(cuts))],
                [*batch.schema.names, "score", "rejected"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema.fields)
    return kept.mapInArrow(score, f"{fields}, score double, rejected boolean")


def reject_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents below their language's threshold, with their columns unchanged."""
    model = fit_on_labels(docs, labels)
    return keep_columns(docs, ["score", "rejected"],
                        lambda own: score_documents(own, model).where("not rejected"))


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score, predicted (1 from 0.5 on) and rejected for every document."""
    scored = score_documents(docs.select("doc_id", "text", "lang"), fit_on_labels(docs, labels))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"), "rejected")
