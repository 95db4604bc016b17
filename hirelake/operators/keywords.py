"""Words that set the postings of one role category apart from all others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hirelake.functions.rules import POSITION_CATEGORIES, SKILL_KEYWORDS
from hirelake.functions.unicode import nfc

TOP = 30


def words(text: str) -> Column:
    """Distinct lower-cased runs of letters, digits, + and # that hold a letter."""
    runs = F.regexp_extract_all(F.lower(nfc(F.coalesce(text, F.lit("")))), F.lit(r"[\p{L}\p{Nd}+#]+"), 0)
    return F.array_distinct(F.filter(runs, lambda w: w.rlike(r"\p{L}")))


def _part(observed: Column, row: Column, column: Column, total: Column) -> Column:
    """One cell's share of G squared; an empty cell adds nothing."""
    return F.when(observed > 0, 2 * observed * F.log(observed * total / (row * column))).otherwise(0.0)


def role_keywords(postings: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` words of each role category among ``postings`` (position_category, position, main_text).

    Words are ranked by G squared over the numbers of postings inside and outside the
    category, with and without the word; only those commoner inside count.  A
    posting's own title is left out, since it decides the category.
    """
    rows = postings.filter(F.col("position_category").isin(POSITION_CATEGORIES))
    found = rows.select("position_category", F.explode(F.array_except(words("main_text"), words("position"))).alias("word"))
    inside = found.groupBy("position_category", "word").agg(F.count(F.lit(1)).alias("postings"))
    anywhere = inside.groupBy("word").agg(F.sum("postings").alias("with_word"))
    sizes = rows.groupBy("position_category").agg(F.count(F.lit(1)).alias("size"))
    counted = (inside.join(anywhere, "word").join(sizes, "position_category")
               .withColumn("total", sizes.agg(F.sum("size")).scalar()))
    n, w, size, total = (F.col(c).cast("double") for c in ("postings", "with_word", "size", "total"))
    score = (_part(n, size, w, total) + _part(size - n, size, total - w, total)
             + _part(w - n, total - size, w, total) + _part(total - size - w + n, total - size, total - w, total))
    terms = F.array(*[F.lit(t.lower()) for t in SKILL_KEYWORDS])
    rank = F.row_number().over(Window.partitionBy("position_category").orderBy(F.desc("score"), "word"))
    return (counted.filter(n * total > w * size).withColumn("score", score).withColumn("word_rank", rank.cast("int"))
            .filter(F.col("word_rank") <= top)
            .select("position_category", "word", "word_rank", "postings", "score",
                    F.exists(terms, lambda t: t.contains(F.col("word"))).alias("in_dictionary")))
