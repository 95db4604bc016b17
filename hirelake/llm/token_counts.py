"""Token counts of whole texts under a unigram vocabulary.

A text's best segmentation is the one whose pieces have the highest total score.
Pieces never run from a word into the next space, so each pre-token (spaces and
the word after them) can be segmented alone.  The distinct pre-tokens of a
stretch of text are visited in sorted order, which is a depth-first walk of their
trie: forward scores along the current path are kept, and only the characters
behind the prefix shared with the last pre-token are scored.  The count at a
pre-token's end is stored and added up by document.

The scores are estimated from the texts themselves: a piece scores the logarithm of
its share of all pieces when every distinct pre-token is segmented at its best.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.tables import written

SPACE = "▁"
_PRE_TOKEN = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Characters handled at once, and pre-tokens remembered between stretches.
STRETCH = 1 << 20
REMEMBERED = 300_000


def ranked_scores(model_file: str) -> dict[str, float]:
    """Pieces of a SentencePiece file, which lists them by frequency, scored by Zipf's law.

    Control, unknown and byte pieces are left out.  These scores only start an estimate.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(len(model)) if not (
        model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    return {piece: -math.log(rank) for rank, piece in enumerate(pieces, 2)}


class TrieCounter:
    """Numbers of tokens of distinct pre-tokens.

    A character outside the vocabulary costs ten less than the lowest score and
    counts as its UTF-8 bytes.  Equal scores: the segmentation with fewer tokens.
    """

    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        self.ends = {piece[i:] for piece in scores for i in range(len(piece))}
        self.unknown = min(scores.values(), default=0.0) - 10

    def paths(self, pre_tokens: Iterable[str]) -> Iterator[tuple[str, list[tuple[float, int, int]]]]:
        """Each pre-token with the best way to each of its prefixes; valid until the next one.

        An entry is the score, minus the number of tokens and where the last piece starts.
        """
        scores, ends, unknown = self.scores, self.ends, self.unknown
        path, last = [(0.0, 0, 0)], ""
        for word in sorted(pre_tokens):
            shared = 0
            for a, b in zip(word, last):
                if a != b:
                    break
                shared += 1
            del path[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                start = end - 1
                score, tokens, _ = path[start]
                piece = word[start:end]
                best = None if piece in scores else (
                    score + unknown, tokens - len(piece.encode("utf-8", "surrogatepass")), start)
                while piece in ends:
                    if piece in scores:
                        score, tokens, _ = path[start]
                        found = (score + scores[piece], tokens - 1, start)
                        if best is None or found > best:
                            best = found
                    if not start:
                        break
                    start -= 1
                    piece = word[start:end]
                path.append(best)
            yield word, path
            last = word

    def count(self, pre_tokens: Iterable[str]) -> dict[str, int]:
        return {word: -path[-1][1] for word, path in self.paths(pre_tokens)}

    def pieces(self, frequencies: dict[str, int]) -> Counter[str]:
        """How often each piece of the vocabulary occurs in pre-tokens of these frequencies."""
        found: Counter[str] = Counter()
        for word, path in self.paths(frequencies):
            end = len(word)
            while end:
                start = path[end][2]
                found[word[start:end]] += frequencies[word]
                end = start
        return Counter({piece: n for piece, n in found.items() if piece in self.scores})


def stretches(text: str, size: int = STRETCH) -> Iterator[str]:
    """``text`` in parts of about ``size`` characters, cut where a space follows a word."""
    start = 0
    while len(text) - start > size:
        end = text.find(SPACE, start + size)
        while end > 0 and text[end - 1] == SPACE:
            end = text.find(SPACE, end + 1)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


def pre_token_frequencies(docs: DataFrame) -> DataFrame:
    """Distinct pre-tokens of all texts and how often each occurs."""
    # Texts are cut at each space behind another character; the space goes back in front of the distinct words.
    words = F.split(F.replace("text", F.lit(" "), F.lit(SPACE)), f"{SPACE}(?<=[^{SPACE}]{SPACE})")
    return (docs.filter("text != ''").select(F.explode(words).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
            .select(F.concat(F.lit(SPACE), "word").alias("word"), "n"))


def estimated_scores(docs: DataFrame, start: dict[str, float], steps: int = 2) -> dict[str, float]:
    """Scores of the pieces in ``start``, estimated from all texts.

    In each step all distinct pre-tokens are segmented under the last scores and the
    pieces counted.  One is added to every count, so unused pieces keep a score.  Only
    the totals of the vocabulary's pieces reach the driver.  Without texts, all score alike.
    """
    frequencies, scores = written(pre_token_frequencies(docs), "tokens"), start
    for _ in range(steps):
        shared = docs.sparkSession.sparkContext.broadcast(scores)

        def segmented(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            counter, found = TrieCounter(shared.value), Counter()
            for batch in batches:
                found.update(counter.pieces(dict(zip(batch["word"], batch["n"]))))
            yield pd.DataFrame(found.items(), columns=["piece", "n"]).astype({"n": "int64"})

        totals = frequencies.mapInPandas(segmented, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
        counts = {row.piece: row.n for row in totals.collect()}
        everything = math.log(sum(counts.values()) + len(start))
        scores = {piece: math.log(counts.get(piece, 0) + 1) - everything for piece in start}
    return scores


def token_counts(docs: DataFrame, scores: dict[str, float]) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_tokens, n_pre_tokens, n_chars.

    Spaces are kept, and one is put before the text.  Null and empty texts have no
    tokens.  ``scores`` maps the vocabulary's pieces to their scores.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scores)
    kept: list[TrieCounter] = []

    @F.pandas_udf("struct<n_tokens: long, n_pre_tokens: long>")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        if not kept:
            kept.append(TrieCounter(shared.value))
        known: dict[str, int] = {}

        def counted(parts: list[tuple[int, list[str]]], totals: list[list[int]]) -> None:
            if len(known) > REMEMBERED:
                known.clear()
            known.update(kept[0].count({w for _, words in parts for w in words} - known.keys()))
            for row, words in parts:
                totals[row][0] += sum(map(known.__getitem__, words))
                totals[row][1] += len(words)

        for texts in batches:
            totals, parts, size = [[0, 0] for _ in texts], [], 0
            for row, text in enumerate(texts):
                if not text:
                    continue
                for part in stretches(SPACE + text.replace(" ", SPACE)):
                    parts.append((row, _PRE_TOKEN.findall(part)))
                    size += len(part)
                    if size >= STRETCH:
                        counted(parts, totals)
                        parts, size = [], 0
            counted(parts, totals)
            yield pd.DataFrame(totals, columns=["n_tokens", "n_pre_tokens"], dtype="int64")

    return docs.select("doc_id", count("text").alias("counts"), F.coalesce(F.char_length("text"), F.lit(0))
                       .cast("long").alias("n_chars")).select("doc_id", "counts.*", "n_chars")


def default_vocabulary() -> str:
    """The SentencePiece file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
