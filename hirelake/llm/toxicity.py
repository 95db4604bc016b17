"""Toxicity scores from a small convolutional network over words.

A word is the sum of learned vectors for itself and for its beginnings, looked up by
hash, so that an insult is known with any ending.  Filters that span one, two and
three words slide over the whole text; the highest response of each filter enters a
logistic output.  All labelled texts are learned from: tasks improve copies of the
network on the texts of their partitions, the copies are averaged, and the next round
starts from the average.

A quarter of the texts is kept back to set one threshold for each language.  A score is
the logistic function of the distance to the threshold of the text's language, so 0.5
is the threshold in all of them.  The language is guessed from common words of the
text and from nothing else.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written
from hirelake.llm.words import ASCII_PUNCTUATION, WordHasher, mix

#: Filters span one, two and three words.
WIDTHS = (1, 2, 3)
FILTERS = 8
SIZE = 16
#: Beginnings of words that have vectors of their own, in bytes.
BEGINNINGS = (4, 5, 6)
#: A word or beginning needs to occur in so many labelled texts to get a vector.
LEAST_TEXTS = 5
BATCH, RATE = 32, 0.05
#: Rounds take turns with the parts of the texts, so each text is learned from ROUNDS / PARTS times.
ROUNDS, PARTS = 6, 3
#: Few texts are gone through more often, until this number of batches.
LEAST_BATCHES = 800
#: A copy of the network learns from about so many texts a round, or more.
COPY_TEXTS = 2_000
#: The share of words that are blanked out, anew each time a text is learned from.
BLANKED = 0.3
#: Languages with fewer held-back texts of a class share one threshold.
LEAST_HELD_BACK = 20
#: Frequent words that tell languages apart, for the choice of a threshold.
COMMON_WORDS = {
    "de": "der die das und ist nicht ein eine zu mit von den auf sich im",
    "en": "the and of to that is was for with on are this be at by",
    "es": "el los las y que una por con para del se lo su es al",
    "fr": "le les des et est une dans pour que qui sur pas au du avec",
    "it": "il gli di che non per sono con una della dei anche come nel si",
    "pt": "os as um uma não para com que do da em se mais por dos",
}
#: Words share 2**18 buckets, so the network stays small however many different words there are.
_BITS = 18
#: Numbers of the network are averaged as multiples of 2**-18, so that the order of the copies changes nothing.
_UNIT = 2.0 ** -18
_LAYERS = ("filters", "offsets", "output")
_BREAKS = re.compile(r"[\W_]+")
#: Characters of a text that are read at once.
_PART = 1 << 18


class PieceHasher(WordHasher):
    """For each word of a text, the buckets of itself and of its beginnings; 0 where it has none."""

    def __init__(self):
        super().__init__(ASCII_PUNCTUATION)

    def _block(self, data: np.ndarray) -> np.ndarray:
        if len(data) >= len(self.up):
            self._grow(len(data))
        inside = np.zeros(len(data) + 2, np.int8)
        inside[1:-1] = ~self.breaks[data]
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        total = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self.values[data] * self.up[:len(data)], out=total[1:])
        pieces = np.zeros((len(starts), 1 + len(BEGINNINGS)), np.int32)
        for i, length in enumerate((None, *BEGINNINGS)):
            ends_at = ends if length is None else np.minimum(starts + length, ends)
            hashes = mix((total[ends_at] - total[starts]) * self.down[starts] + np.uint64(i))
            pieces[:, i] = (hashes >> np.uint64(64 - _BITS)).astype(np.int32)
            if length is not None:
                pieces[ends - starts < length, i] = 0
        return pieces

    def parts(self, text: str | None) -> Iterator[np.ndarray]:
        """The buckets of consecutive parts of ``text``, which end between words."""
        text, start = text or "", 0
        while start < len(text):
            end = start + _PART
            if end < len(text):
                end = max(text.rfind(" ", start, end), text.rfind("\n", start, end)) + 1
                end = end if end > start else start + _PART
            pieces = self(_BREAKS.sub(" ", text[start:end].lower()))
            if len(pieces):
                yield pieces
            start = end


def language_table() -> np.ndarray:
    """For each bucket, 1 + the number of the language that its word is common in; 0 for all others."""
    hasher, table = PieceHasher(), np.zeros(1 << _BITS, np.int8)
    owners: dict[str, set[int]] = {}
    for number, words in enumerate(COMMON_WORDS.values(), 1):
        for word in words.split():
            owners.setdefault(word, set()).add(number)
    for word, numbers in owners.items():
        if len(numbers) == 1:
            table[hasher(word)[0, 0]] = numbers.pop()
    return table


class ToxicityModel:
    """Word vectors, filters, the output layer and one threshold for each language."""

    def __init__(self, seed: int = 0):
        random = np.random.default_rng(seed)
        # The filters of all widths side by side; a filter of width w has w slices, one for each of its words.
        self.filters = random.normal(0, 0.3, (SIZE, sum(WIDTHS) * FILTERS)).astype(np.float32)
        self.offsets = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.output = np.where(np.arange(len(self.offsets)) % 2, -0.5, 0.5).astype(np.float32)
        self.bias = np.float32(0)
        self.known = np.zeros(0, np.int32)
        self.vectors = np.zeros((1, SIZE), np.float32)
        self.thresholds = np.zeros(1 + len(COMMON_WORDS))

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k not in ("rows", "languages", "hasher")}

    def __setstate__(self, state):
        self.__dict__.update(state)
        self.prepare()

    def prepare(self) -> None:
        self.rows = np.zeros(1 << _BITS, np.int32)
        self.rows[self.known] = np.arange(1, len(self.known) + 1)
        self.languages, self.hasher = language_table(), PieceHasher()

    def respond(self, words: np.ndarray) -> np.ndarray:
        """Responses of all filters at every word; a filter reads on past the end as if nothing followed."""
        slices, out, at = words @ self.filters, np.empty((len(words), len(self.offsets)), np.float32), 0
        for i, width in enumerate(WIDTHS):
            total = slices[:, at:at + FILTERS].copy()
            for j in range(1, width):
                total[:-j] += slices[j:, at + j * FILTERS:at + (j + 1) * FILTERS]
            out[:, i * FILTERS:(i + 1) * FILTERS] = total
            at += width * FILTERS
        return out

    def read(self, parts: Iterable[np.ndarray]) -> tuple[float, int]:
        """The network's output for a text given in parts, and the number of its language, 0 if unknown."""
        highest, common = np.full(len(self.offsets), -np.inf, np.float32), np.zeros(1 + len(COMMON_WORDS), np.int64)
        reach = max(WIDTHS) - 1  # so many words at the end of a part are read again with those that follow
        last = np.zeros((0, SIZE), np.float32)
        for pieces in parts:
            common += np.bincount(self.languages[pieces[:, 0]], minlength=len(common))
            words = np.concatenate([last, self.vectors[self.rows[pieces]].sum(1)])
            if len(words) > reach:
                highest = np.maximum(highest, self.respond(words)[:-reach].max(0))
            last = words[-reach:]
        if len(last):
            highest = np.maximum(highest, self.respond(last).max(0))
        pooled = np.maximum(np.where(np.isfinite(highest), highest, 0) + self.offsets, 0)
        common[0] = 0
        return float(pooled @ self.output + self.bias), int(common.argmax())

    def score(self, text: str | None) -> float:
        output, language = self.read(self.hasher.parts(text))
        return float(1 / (1 + np.exp(np.clip(self.thresholds[language] - output, -500, 500))))


def learn(model: ToxicityModel, squares: dict[str, np.ndarray], texts: list[np.ndarray], toxic: np.ndarray,
          weights: np.ndarray, repeats: int, random: np.random.Generator) -> None:
    """Improves ``model`` on texts given as buckets of their words (``PieceHasher``), ``repeats`` times each.

    Only the place where a filter responds most enters its gradient.  Steps are scaled
    by the running ``squares`` of each number's gradients (Adagrad).  ``weights`` says how
    much a text of each class counts.
    """
    texts = [model.rows[t] for t in texts]
    # For each slice of a filter: which filter it belongs to, and which word of the window it reads.
    owner = np.concatenate([np.tile(np.arange(FILTERS), width) + i * FILTERS for i, width in enumerate(WIDTHS)])
    shift = np.concatenate([np.repeat(np.arange(width), FILTERS) for width in WIDTHS])

    def move(name: str, gradient: np.ndarray, rows=slice(None)) -> None:
        squares[name][rows] += gradient ** 2
        getattr(model, name)[rows] -= RATE * gradient / np.sqrt(squares[name][rows])

    for _ in range(repeats):
        order = random.permutation(len(texts))
        for start in range(0, len(order), BATCH):
            change = {name: np.zeros_like(getattr(model, name)) for name in ("filters", "offsets", "output")}
            touched, pulls, bias = [], [], 0.0
            for number in order[start:start + BATCH]:
                pieces = texts[number] * (random.random((len(texts[number]), 1)) >= BLANKED)
                words = model.vectors[pieces].sum(1)
                responses = model.respond(words) + model.offsets
                places = responses.argmax(0)
                pooled = np.maximum(responses[places, np.arange(len(places))], 0)
                slope = 1 / (1 + np.exp(-(pooled @ model.output + model.bias))) - toxic[number]
                slope *= weights[int(toxic[number])]
                change["output"] += slope * pooled
                bias += slope
                back = slope * model.output * (pooled > 0)
                change["offsets"] += back
                read = places[owner] + shift
                slices = np.flatnonzero((read < len(words)) & (back[owner] != 0))
                read, pull = read[slices], back[owner[slices], None]
                change["filters"][:, slices] += (words[read] * pull).T
                touched.append(pieces[read])
                pulls.append(model.filters.T[slices] * pull)
            for name, gradient in change.items():
                move(name, gradient / BATCH)
            model.bias -= np.float32(0.2 * RATE * bias / BATCH)
            touched = np.concatenate(touched)
            by_row = np.argsort(touched, axis=None, kind="stable")
            rows = touched.ravel()[by_row]
            firsts = np.flatnonzero(np.diff(rows, prepend=-1))
            if len(firsts):
                gradient = np.add.reduceat(np.concatenate(pulls)[by_row // touched.shape[1]], firsts) / BATCH
                known = rows[firsts] > 0
                move("vectors", gradient[known], rows[firsts][known])


def to_rows(model: ToxicityModel, squares: dict[str, np.ndarray]) -> np.ndarray:
    """The vectors and, after them, all other numbers of a network in rows of the same length."""
    layers = [np.ravel(numbers[name]) for numbers in (model.__dict__, squares) for name in _LAYERS]
    rest = np.concatenate([*layers, [model.bias]]).astype(np.float32)
    return np.concatenate([model.vectors, np.pad(rest, (0, -len(rest) % SIZE)).reshape(-1, SIZE)])


def from_rows(model: ToxicityModel, rows: np.ndarray) -> dict[str, np.ndarray]:
    """Gives ``model`` the numbers that ``to_rows`` put into ``rows``; returns the squares, anew for vectors."""
    vectors, rest, at = len(model.known) + 1, rows[len(model.known) + 1:].ravel(), 0
    model.vectors = rows[:vectors].copy()
    squares = {"vectors": np.full_like(model.vectors, 1e-3)}
    for numbers in (model.__dict__, squares):
        for name in _LAYERS:
            like = getattr(model, name)
            numbers[name] = rest[at:at + like.size].reshape(like.shape).copy()
            at += like.size
    model.bias = rest[at]
    return squares


def train(texts: DataFrame, counts: np.ndarray, seed: int = 0) -> ToxicityModel:
    """A network for ``texts`` (part, toxic, pieces), ``counts`` of each class, without thresholds."""
    spark, model, random = texts.sparkSession, ToxicityModel(seed), np.random.default_rng(seed)
    model.known = np.sort(texts.select(F.explode(F.array_distinct("pieces")).alias("bucket")).groupBy("bucket").count()
                          .filter((F.col("count") >= LEAST_TEXTS) & (F.col("bucket") > 0))
                          .select("bucket").toArrow()["bucket"].to_numpy())
    model.vectors = random.normal(0, 0.1, (len(model.known) + 1, SIZE)).astype(np.float32)
    model.vectors[0] = 0
    rows = to_rows(model, {name: np.full_like(getattr(model, name), 1e-3) for name in _LAYERS})
    weights = counts.sum() / 2 / counts  # both classes count the same
    repeats = max(1, round(LEAST_BATCHES * BATCH * PARTS / ROUNDS / counts.sum()))
    copies = max(1, int(counts.sum() / PARTS / COPY_TEXTS))
    columns = [f"n{i}" for i in range(SIZE)]
    for number in range(ROUNDS):
        shared = spark.sparkContext.broadcast((model.known, rows))

        def improved(batches: Iterator[pd.DataFrame], shared=shared, number=number) -> Iterator[pd.DataFrame]:
            """The rows that change when a copy of the network learns from all texts of a partition."""
            copy, random = ToxicityModel(), np.random.default_rng((seed, number))
            copy.known, before = shared.value
            squares = from_rows(copy, before)
            copy.prepare()
            for batch in batches:
                pieces = [np.asarray(p, np.int32).reshape(-1, 1 + len(BEGINNINGS)) for p in batch["pieces"]]
                learn(copy, squares, pieces, batch["toxic"].to_numpy(), weights, repeats, random)
            after = to_rows(copy, squares)
            places = np.flatnonzero((after != before).any(1))
            found = pd.DataFrame(np.rint(after[places] / _UNIT).astype(np.int64), columns=columns)
            found.insert(0, "place", places)
            yield found

        changes = (texts.filter(F.col("part") % PARTS == number % PARTS).select("toxic", "pieces").coalesce(copies)
                   .mapInPandas(improved, ", ".join(f"{c} long" for c in ("place", *columns))))
        means = (changes.groupBy("place").agg(F.count(F.lit(1)).alias("copies"), *(F.sum(c).alias(c) for c in columns))
                 .toArrow().to_pandas())
        rows[means["place"]] = means[columns].to_numpy() * _UNIT / means[["copies"]].to_numpy()
        shared.unpersist()
    from_rows(model, rows)
    model.prepare()
    return model


def best_threshold(outputs: np.ndarray, toxic: np.ndarray, texts: np.ndarray | int = 1) -> float:
    """The threshold with the least sum of both classes' error rates; the middle of the widest such gap.

    ``texts`` is the number of texts that each output stands for.
    """
    order = np.argsort(outputs)
    bad, good = (toxic * texts)[order], ((1 - toxic) * texts)[order]
    outputs = outputs[order]
    missed = np.concatenate([[0], np.cumsum(bad)]) / bad.sum()
    false = 1 - np.concatenate([[0], np.cumsum(good)]) / good.sum()
    edges = np.concatenate([[outputs[0] - 1], outputs, [outputs[-1] + 1]])
    gaps = np.diff(edges)
    errors = np.where(gaps > 0, missed + false, np.inf)
    at = max(np.flatnonzero(errors <= errors.min() + 1e-12), key=lambda i: gaps[i])
    return float(edges[at] + edges[at + 1]) / 2


def calibrate(model: ToxicityModel, texts: DataFrame) -> None:
    """Sets the thresholds of ``model`` from all ``texts`` (toxic, pieces); outputs are rounded to thousandths."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("output double, language int")
    def read(pieces: pd.Series) -> pd.DataFrame:
        found = [shared.value.read([np.asarray(p, np.int32).reshape(-1, 1 + len(BEGINNINGS))]) for p in pieces]
        return pd.DataFrame(found, columns=["output", "language"])

    found = (texts.select("toxic", read("pieces").alias("r"))
             .groupBy("toxic", "r.language", F.round("r.output", 3).alias("output")).agg(F.count(F.lit(1)).alias("texts"))
             .toArrow().to_pandas())
    outputs, toxic, counts = (found[c].to_numpy(float) for c in ("output", "toxic", "texts"))
    model.thresholds[:] = best_threshold(outputs, toxic, counts)
    for language in range(1, len(model.thresholds)):
        own = found["language"].to_numpy() == language
        if min((toxic * counts)[own].sum(), ((1 - toxic) * counts)[own].sum()) >= LEAST_HELD_BACK:
            model.thresholds[language] = best_threshold(outputs[own], toxic[own], counts[own])


def held_out(doc_id: Column) -> Column:
    """True for a fifth of the documents, whose labels are never learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(toxic, text, part) of every labelled document that is not held out; the last part is to be kept back.

    Labels grow with the documents, so they are not broadcast.
    """
    known = (labels.filter(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic")))
    turn = F.pmod(F.xxhash64("doc_id"), F.lit(4 * PARTS))
    part = F.when(turn < 3 * PARTS, turn % PARTS).otherwise(PARTS).cast("int")
    texts = docs.select("doc_id", "text").filter(~held_out(F.col("doc_id")))
    return texts.join(known.hint("shuffle_hash"), "doc_id").select("toxic", "text", part.alias("part"))


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel | float:
    """A calibrated model of all labelled texts, or the share of toxic labels if they lack one of the classes."""
    @F.pandas_udf("array<int>")
    def buckets(texts: pd.Series) -> pd.Series:
        hasher = PieceHasher()
        return pd.Series([np.concatenate([np.zeros(0, np.int32), *(p.ravel() for p in hasher.parts(t))]) for t in texts])

    texts = written(labelled_texts(docs, labels).select("part", "toxic", buckets("text").alias("pieces")), "toxicity")
    texts = texts.filter(F.size("pieces") > 0)
    counts = np.zeros((2, 2))  # of texts to learn from and of those kept back, by class
    for kept_back, toxic, count in texts.groupBy(F.col("part") == PARTS, "toxic").count().collect():
        counts[int(kept_back), toxic] = count
    if not counts.sum(0).all():
        return float(counts[:, 1].sum() / max(counts.sum(), 1))
    learned, kept_back = texts.filter(F.col("part") < PARTS), texts.filter(F.col("part") == PARTS)
    if not counts.all():  # too few to keep any back
        learned, kept_back, counts[0] = texts, texts, counts.sum(0)
    model = train(learned, counts[0])
    calibrate(model, kept_back)
    return model


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, held_out, score (0 to 1), predicted (0 or 1).

    ``labels`` (doc_id, toxic) says which documents are toxic; of repeated labels of one
    document the larger counts.  Only the text enters a score.

    * Null texts and texts without words get the score of a text in which no filter responds.
    * Without labels of both classes, every score is the share of toxic ones, 0 if there are none.
    * Rows repeated with the same doc_id each get their own result; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        model = shared.value
        return texts.map(lambda text: model if isinstance(model, float) else model.score(text)).astype(float)

    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))
