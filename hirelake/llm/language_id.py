"""Language identification by prediction by partial matching.

Each language has a tree of byte contexts of up to ``ORDER`` bytes, counted over
a sample of its labelled texts and then frozen; contexts that occur once are left
out.  A byte costs its code length in the longest context that the tree knows; a
byte new to that context costs an escape and is coded in the next shorter one,
where bytes that the longer context already offers are left out.  The language
that codes a text in the fewest bits is its language.

The frozen trees are compiled into two tables over all known contexts: the next
context and the cost in every language, by context and byte.  Whole texts are
then scored with a few table look-ups per byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 3
#: At most so many labelled rows of each language are learned from.
SAMPLE_ROWS = 400
UNKNOWN = "und"
#: Everything in ASCII but letters counts as a space.
_SPACES = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))
_BLOCK = 1 << 16


def held_out(doc_id: Column) -> Column:
    """True for a third of the documents, which are never learned from; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def plain_bytes(text: str) -> bytes:
    """Lower-cased UTF-8 with a space for each ASCII character that is no letter."""
    return text.lower().encode("utf-8", "surrogatepass").translate(_SPACES)


def training_sample(docs: DataFrame, rows: int = SAMPLE_ROWS) -> DataFrame:
    """(lang, text) of at most ``rows`` labelled documents per language, spread by a hash of the id.

    The smallest hash of each of ``rows`` slots is found without the texts; a
    join then fetches those texts only.
    """
    known = docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    known = known.withColumn("place", F.xxhash64("doc_id")).withColumn("slot", F.pmod("place", F.lit(rows)))
    chosen = known.groupBy("lang", "slot").agg(F.min("place").alias("place"))
    return (known.join(F.broadcast(chosen), ["lang", "slot", "place"])
            .groupBy("lang", "slot").agg(F.min("text").alias("text")).select("lang", "text"))


def count_contexts(sample: DataFrame, order: int = ORDER) -> DataFrame:
    """Rows (lang, size, gram, n): how often each run of size bytes occurs, size 1 to order + 1.

    ``gram`` holds the bytes as a number; its last byte follows the context before it.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                data = np.frombuffer(b" ".join(map(plain_bytes, texts)), np.uint8).astype(np.int64)
                gram = np.zeros(len(data), np.int64)
                for size in range(1, order + 2):
                    gram = (gram[:-1] << 8 if size > 1 else gram) + data[size - 1:]
                    grams, n = np.unique(gram, return_counts=True)
                    yield pd.DataFrame({"lang": lang, "size": size, "gram": grams, "n": n})

    return (sample.mapInPandas(count, "lang string, size int, gram long, n long")
            .groupBy("lang", "size", "gram").agg(F.sum("n").alias("n")))


class ContextModel:
    """Frozen context trees of all languages as look-up tables."""

    def __init__(self, counts: pd.DataFrame, order: int = ORDER):
        self.order = order
        self.langs = sorted(counts["lang"].unique())
        used = np.unique(counts["gram"][counts["size"] == 1].to_numpy())
        width = len(used) + 1  # the last class stands for all bytes never seen
        self.classes = np.full(256, width - 1, np.intp)
        self.classes[used] = np.arange(len(used))

        grams = counts["gram"].to_numpy()
        counts = counts.assign(context=grams >> 8, byte=self.classes[grams & 255],
                               lang=np.searchsorted(self.langs, counts["lang"]))
        totals = counts[counts["size"] > 1].groupby(["size", "context"])["n"].sum()
        # A context is at least as frequent as any that it begins or ends, so the kept ones form trees.
        kept = totals[totals >= 2].index.sort_values()
        numbers = {(0, 0): 0} | {(size - 1, context): i for i, (size, context) in enumerate(kept, 1)}

        uniform = np.full((len(self.langs), width), 1 / 256)
        chances = np.empty((len(numbers), len(self.langs), width), np.float32)
        self.next = np.zeros((len(numbers), width), np.int32)
        groups = counts.groupby(["size", "context"])[["lang", "byte", "n"]]
        seen = {key: part.to_numpy() for key, part in groups if (key[0] - 1, key[1]) in numbers}
        for (size, context), number in numbers.items():
            shorter = (size - 1, context & ((1 << 8 * (size - 1)) - 1)) if size else None
            below = chances[numbers[shorter]] if size else uniform
            rows = np.zeros((len(self.langs), width))
            found = seen[size + 1, context]
            rows[found[:, 0], found[:, 1]] = found[:, 2]
            kinds, total = (rows > 0).sum(1, keepdims=True), rows.sum(1, keepdims=True)
            new = np.where(rows > 0, 0, below)
            escape = kinds / np.maximum(total + kinds, 1) / np.maximum(new.sum(1, keepdims=True), 1e-12)
            chances[number] = np.where(total > 0, rows / np.maximum(total + kinds, 1) + escape * new, below)
            for byte, cls in zip(used.tolist(), range(len(used))):
                longer = (size + 1, (context << 8) + byte)
                if size == order or longer not in numbers:
                    self.next[number, cls] = self.next[numbers[shorter], cls] if size else 0
                else:
                    self.next[number, cls] = numbers[longer]
        self.cost = np.ascontiguousarray(-np.log2(np.maximum(chances, 1e-9)).transpose(0, 2, 1)
                                         ).reshape(-1, len(self.langs)).astype(np.float32)
        self.width = width

    def bits(self, text: str) -> tuple[np.ndarray, int]:
        """Exact code length of the whole text in every language, and its number of bytes."""
        data = self.classes[np.frombuffer(plain_bytes(text), np.uint8)]
        total = np.zeros(len(self.langs))
        steps = self.next.reshape(-1)
        for start in range(0, len(data), _BLOCK):
            # The context of a byte depends on the bytes before it, ``order`` at most.
            lead = min(start, self.order)
            part = data[start - lead:start + _BLOCK]
            state = np.zeros(len(part), np.intp)
            for _ in range(self.order):
                state[1:] = steps[state[:-1] * self.width + part[:-1]]
            total += self.cost[(state * self.width + part)[lead:]].sum(0, dtype=np.float64)
        return total, len(data)


def identify_languages(docs: DataFrame, order: int = ORDER, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with one more column ``language``: lang_pred, score, bits_per_byte.

    Only the text enters a prediction.  ``score`` is the probability of the
    language given the text, if all languages are equally likely beforehand.

    * Null texts and texts without a letter: ``und``, score 0, null bits.
    * Without any labelled document every text is ``und`` with null bits.
    * Equal code lengths: the first language in code-point order.
    """
    counts = count_contexts(training_sample(docs, sample_rows), order).toArrow().to_pandas()
    model = ContextModel(counts, order) if len(counts) else None
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double, bits_per_byte double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        model, rows = shared.value, []
        for text in texts:
            if model is None or text is None or not any(map(str.isalpha, text)):
                rows.append((UNKNOWN, 0.0, None))
                continue
            bits, size = model.bits(text)
            best = int(bits.argmin())
            rows.append((model.langs[best], float(1 / np.exp2(bits[best] - bits).sum()), bits[best] / size))
        return pd.DataFrame(rows, columns=["lang_pred", "score", "bits_per_byte"])

    return docs.withColumn("language", predict("text"))


def language_report(docs: DataFrame, **options) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, bits_per_byte."""
    return (identify_languages(docs.select("doc_id", "text", "lang"), **options)
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "language.*"))


def keep_known_languages(docs: DataFrame, **options) -> DataFrame:
    """``docs`` without rows that are text in no learned language, columns as they were.

    Rejected are null texts, texts without a letter, and texts that even the best
    language codes in 8 bits a byte or more, no better than no model at all.
    """
    rows = docs.select("doc_id", "text", "lang", F.struct("*").alias("row"))
    language = F.col("language")
    return (identify_languages(rows, **options)
            .filter(F.coalesce(language.bits_per_byte < 8, F.col("text").rlike(r"\p{L}")))
            .select("row.*"))
