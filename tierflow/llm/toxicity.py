"""A convolutional text classifier for toxic documents, trained in numpy and applied by Spark.

Each word is the sum of two hashed embeddings, one of the whole word and one of
its first letters, so that inflected forms share what is learnt. Filters over
one, two and three words are pooled by their maximum over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.common import slices, small_batches, stage, utf8, whole_text

BUCKETS = 1 << 15
PREFIX = 4
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
SAMPLE = 6_000
# Bars of a score histogram for each unit of log odds.
BARS = 64

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
# Letters and digits; bytes of other characters than ASCII count as letters.
_IN_WORD = np.array([value >= 128 or chr(value).isalnum() for value in range(256)])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two embedding rows for each word of each text, and where each text's words begin.

    Every text ends in as many padding rows as the widest filter needs.
    """
    data, offsets = utf8(pc.utf8_lower(texts))
    inside = np.append(_IN_WORD[data], False)
    begins = inside[:-1] & ~np.append(False, inside[:-2]) if len(data) else np.empty(0, bool)
    heads = offsets[:-1][np.diff(offsets) > 0]
    begins[heads] = inside[heads]
    starts = np.flatnonzero(begins)
    stops = np.flatnonzero(inside[:-1] & (~inside[1:] | np.append(begins[1:], True))) + 1 if len(data) else starts
    powers = np.cumprod(np.full(len(data), _FACTOR, np.uint64))
    sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * powers, dtype=np.uint64))
    back = np.cumprod(np.full(len(data) + 1, _INVERSE, np.uint64))[starts]
    rows = []
    for kind, ends in enumerate((stops, np.minimum(stops, starts + PREFIX))):
        mixed = (sums[ends] - sums[starts]) * back
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        rows.append((mixed >> np.uint64(64 - 15)).astype(np.int64) + kind * BUCKETS)
    text_of = np.searchsorted(offsets, starts, side="right") - 1
    pad = max(WIDTHS) - 1
    counts = np.bincount(text_of, minlength=len(texts)) + pad
    first = np.concatenate(([0], np.cumsum(counts)))
    padded = np.full((int(first[-1]), 2), 2 * BUCKETS)
    padded[np.arange(len(starts)) + pad * text_of] = np.stack(rows, 1)
    return padded, first


@dataclass
class TextClassifier:
    """Weights of the network; the last embedding row is padding and stays zero."""

    embeddings: np.ndarray
    filters: list[np.ndarray]
    output: np.ndarray
    bias: float = 0.0
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def new(cls, seed: int = 7) -> TextClassifier:
        draw = np.random.default_rng(seed)
        embeddings = draw.normal(0, 0.1, (2 * BUCKETS + 1, DIMENSIONS)).astype(np.float32)
        embeddings[-1] = 0
        filters = [draw.normal(0, 0.5, (width, DIMENSIONS, FILTERS)).astype(np.float32) for width in WIDTHS]
        return cls(embeddings, filters, np.full(FILTERS * len(WIDTHS), 0.3, np.float32))

    def projected(self) -> np.ndarray:
        """What each embedding row adds to each filter at each of its places."""
        return self.embeddings @ np.concatenate([place for kernel in self.filters for place in kernel], 1)

    def pool(self, table: np.ndarray, words: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Filter values at every word, and their maxima per text, zero at least."""
        parts = np.take(table, words[:, 0], 0)
        parts += np.take(table, words[:, 1], 0)
        values, column = np.zeros((len(words), len(self.output)), np.float32), 0
        for number, width in enumerate(WIDTHS):
            into = values[:, number * FILTERS:(number + 1) * FILTERS]
            for place in range(width):
                into[:len(words) - place] += parts[place:, column:column + FILTERS]
                column += FILTERS
        values[words[:, 0] == 2 * BUCKETS] = 0
        return values, np.maximum(np.maximum.reduceat(values, first[:-1], 0), 0)

    def logits(self, texts: pa.Array, table: np.ndarray | None = None) -> np.ndarray:
        table = self.projected() if table is None else table
        return self.pool(table, *hashed_words(texts))[1] @ self.output + self.bias

    def score(self, texts: pa.Array, table: np.ndarray | None = None) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.logits(texts, table) + self.shift, -30, 30).astype(np.float64)))

    def train(self, texts: pa.Array, labels: np.ndarray, epochs: int = 8, batch: int = 64, rate: float = 0.1) -> None:
        """Gradient steps (Adagrad) on weighted log loss; both labels weigh the same."""
        order = np.random.default_rng(11)
        parts = [hashed_words(texts[i:i + 1])[0] for i in range(len(texts))]
        weights = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6))
        memory = [np.full_like(x, 1e-3) for x in (self.embeddings, *self.filters, self.output)]
        bias_memory = 1e-3

        def step(weights: np.ndarray, seen: np.ndarray, slope: np.ndarray, at=...) -> None:
            seen[at] += slope ** 2
            weights[at] -= rate * slope / np.sqrt(seen[at])

        for _ in range(epochs):
            shuffled = order.permutation(len(parts))
            for some in np.array_split(shuffled, max(1, len(parts) // batch)):
                words = np.concatenate([parts[i] for i in some])
                first = np.cumsum([0, *(len(parts[i]) for i in some)])
                values, pooled = self.pool(self.projected(), words, first)
                chance = 1 / (1 + np.exp(-(pooled @ self.output + self.bias)))
                error = ((chance - labels[some]) * weights[some] / len(some)).astype(np.float32)
                back = error[:, None] * self.output * (pooled > 0)
                text_of = np.repeat(np.arange(len(some)), np.diff(first))
                row, column = np.nonzero((values == pooled[text_of]) & (values > 0))
                _, once = np.unique(text_of[row] * len(self.output) + column, return_index=True)
                row, column = row[once], column[once]
                slope = back[text_of[row], column][:, None]
                touched, changes = [], []
                for number, width in enumerate(WIDTHS):
                    mine = (column // FILTERS) == number
                    kernel, at, which, part = self.filters[number], row[mine], column[mine] % FILTERS, slope[mine]
                    change = np.zeros_like(kernel)
                    for place in range(width):
                        pair = words[at + place]
                        np.add.at(change[place].T, which, part * (self.embeddings[pair[:, 0]] + self.embeddings[pair[:, 1]]))
                        touched += [pair[:, 0], pair[:, 1]]
                        changes += [part * kernel[place].T[which]] * 2
                    step(kernel, memory[number + 1], change)
                step(self.output, memory[-1], error @ pooled)
                bias_memory += error.sum() ** 2
                self.bias -= float(rate * error.sum() / np.sqrt(bias_memory))
                rows, place = np.unique(np.concatenate(touched), return_inverse=True)
                total = np.zeros((len(rows), DIMENSIONS), np.float32)
                np.add.at(total, place, np.concatenate(changes))
                step(self.embeddings, memory[0], total, rows)
                self.embeddings[-1] = 0


def best_threshold(places: np.ndarray, rows: np.ndarray, toxic: np.ndarray) -> float:
    """The log odds with the best F1, half way between the histogram's bars on its two sides.

    ``places`` are the numbers of the bars, each ``1 / BARS`` wide, and the
    others count the rows and the toxic ones in each.
    """
    order = np.argsort(-places)
    places, rows, toxic = places[order], rows[order], toxic[order]
    last = int((2 * np.cumsum(toxic) / (np.cumsum(rows) + max(toxic.sum(), 1))).argmax())
    below = places[last + 1] + 1 if last + 1 < len(places) else places[last]
    return float((places[last] + below) / 2 / BARS)


def _chance(odds: float) -> float:
    return float(1 / (1 + np.exp(-odds)))


def _calibrate(model: TextClassifier, docs: DataFrame, labels: DataFrame, key: str) -> dict[str, float]:
    """Set the model's shift and return each language's threshold, from histograms of all labelled rows."""
    @F.arrow_udf("int")
    def bar(texts: pa.Array) -> pa.Array:
        table = model.projected()
        found = [model.logits(piece.column(0), table) for piece in slices(pa.record_batch([texts], ["text"]), limit=1 << 18)]
        return pa.array(np.floor(np.concatenate(found).clip(-30, 30) * BARS).astype(np.int32) if found else np.empty(0, np.int32))

    scored = (docs.join(labels, key).select(key, F.struct(bar("_text").alias("bar"), "_lang", "_label").alias("row"))
              .groupBy(key).agg(F.max("row").alias("row")).select("row.*"))
    bars = stage(scored.groupBy("_lang", "bar").agg(F.count("*").alias("n"), F.sum("_label").alias("toxic")), "score-bars")

    def arrays(some: pa.Table) -> list[np.ndarray]:
        return [some[name].to_numpy() for name in ("bar", "n", "toxic")]
    whole = bars.groupBy("bar").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).toArrow()
    if whole.num_rows and pc.sum(whole["toxic"]).as_py():
        model.shift = -best_threshold(*arrays(whole))
    enough = bars.groupBy("_lang").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where("n >= 50 and toxic >= 10")
    own = bars.join(enough.select("_lang"), "_lang", "left_semi").toArrow()
    return {name: _chance(best_threshold(*arrays(own.filter(pc.equal(own["_lang"], name)))) + model.shift)
            for name in sorted(pc.unique(own["_lang"]).to_pylist())}


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, text: str = "text", key: str = "doc_id",
        label: str = "toxic", language: str = "lang") -> tuple[TextClassifier, dict[str, float]]:
    """Train on at most ``sample`` labelled documents and calibrate thresholds by language on all others.

    The sample is taken by a hash of the key and leaves out at least a fifth
    of the labelled documents. All that are left out set the scores' scale, so
    that 0.5 is the best common threshold, and one threshold for each language
    with at least 50 documents of both kinds together and 10 toxic ones. Rows
    without key or label are not used.
    """
    small_batches()
    known = stage(labels.where(F.col(key).isNotNull() & F.col(label).isNotNull()).groupBy(key)
                  .agg(F.max(label).cast("int").alias("_label")), "labels")
    chosen = known.where(F.pmod(F.xxhash64(key, F.lit(1)), F.lit(5)) != 0).orderBy(F.xxhash64(key), key).limit(sample)
    chosen = stage(chosen, "training-labels")
    texts = docs.select(key, whole_text(text).alias("_text"), F.col(language).alias("_lang"))
    rows = (texts.join(F.broadcast(chosen), key).dropDuplicates([key])
            .select(F.xxhash64(key).alias("_order"), "_text", "_label").toArrow().sort_by("_order"))
    model = TextClassifier.new()
    wanted = rows["_label"].to_numpy().astype(np.int64)
    if not len(wanted) or wanted.min() == wanted.max():
        model.output[:] = 0
        model.bias = -3.0 if not wanted.any() else 3.0
        return model, {}
    model.train(rows["_text"].combine_chunks(), wanted)
    return model, _calibrate(model, texts, known.join(F.broadcast(chosen.select(key)), key, "left_anti"), key)


def score_column(model: TextClassifier, text: F.Column) -> F.Column:
    """Chance, from 0 to 1, that a text is toxic; it depends on the text alone."""
    small_batches()

    @F.arrow_udf("double")
    def scores(texts: pa.Array) -> pa.Array:
        table = model.projected()
        found = [model.score(piece.column(0), table) for piece in slices(pa.record_batch([texts], ["text"]), limit=1 << 18)]
        return pa.array(np.concatenate(found) if found else np.empty(0))
    return scores(text)


def _threshold(thresholds: dict[str, float], language: str) -> F.Column:
    limit = F.lit(0.5)
    for name, value in thresholds.items():
        limit = F.when(F.col(language) == name, value).otherwise(limit)
    return limit


def score_toxicity(docs: DataFrame, model: TextClassifier, thresholds: dict[str, float], text: str = "text",
                   language: str = "lang") -> DataFrame:
    """Add ``score``, ``predicted`` (1 from a score of 0.5) and ``rejected``, which uses the language's own threshold.

    Every row stays; a missing text counts as empty, and a language without a
    threshold of its own uses 0.5. Columns with the added names are replaced.
    """
    limit = _threshold(thresholds, language)
    return (docs.withColumn("score", score_column(model, whole_text(text)))
            .withColumns({"predicted": (F.col("score") >= 0.5).cast("int"), "rejected": F.col("score") >= limit}))


def remove_toxic(docs: DataFrame, model: TextClassifier, thresholds: dict[str, float], text: str = "text",
                 language: str = "lang") -> DataFrame:
    """The documents below their language's threshold, with their columns unchanged."""
    return docs.where(score_column(model, whole_text(text)) < _threshold(thresholds, language))


def toxicity_scores(spark, folder: str) -> DataFrame:
    """Every document's toxicity score, learnt from the labelled documents that are not held out."""
    docs, labels = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels"))
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model, thresholds = fit(docs, labels.where(~held_out))
    scored = score_toxicity(docs.select("doc_id", "text", "lang"), model, thresholds)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "rejected")
