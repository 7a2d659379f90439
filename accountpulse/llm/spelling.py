"""Spelling variants: words that differ by one letter, and the common form each belongs to.

A word is a set of numbered letters (first a, second a, first b ...). One inserted, deleted or
replaced letter changes at most two members, so if the members are dealt over parts, all but
two parts stay equal. Two such words also agree in the letters at their beginning or at their
end. Every choice of parts together with one end is a signature; words that share one are
compared letter by letter.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import cache
from itertools import combinations

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from accountpulse.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Parts that the letters of a word are dealt over. More parts make more signatures, each shared by fewer words.
PARTS = 4


@cache
def _member(letter: str, number: int) -> int:
    return xxhash.xxh3_64_intdigest(f"{letter}{number}".encode())


def signatures(word: str, end: int, parts: int = PARTS) -> list[int]:
    """Numbers of which two words that differ by one letter, and have at least ``2 * end`` letters, share one."""
    sums, seen = [0] * parts, Counter()
    for letter in word:
        seen[letter] += 1
        member = _member(letter, seen[letter])
        sums[member % parts] += member
    return [xxhash.xxh3_64_intdigest(repr((kept, [sums[i] for i in kept], side, letters)).encode()) - (1 << 63)
            for kept in combinations(range(parts), parts - 2)
            for side, letters in enumerate((word[:end], word[-end:]))]


def word_counts(docs: DataFrame, text: str = "text", pattern: str = LETTERS) -> DataFrame:
    """(word, n): how often each run of letters occurs in the whole texts, with A-Z lower-cased."""
    words = F.regexp_extract_all(F.translate(text, UPPER, LOWER), F.lit(pattern), F.lit(0))
    return docs.select(F.explode(words).alias("word")).groupBy("word").agg(F.count("*").alias("n"))


def near_words(words: DataFrame, least_letters: int) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words that differ by one letter, in both directions."""

    @F.pandas_udf("array<long>")
    def signed_by(column: pd.Series) -> pd.Series:
        return column.map(lambda word: signatures(word, least_letters // 2))

    signed = words.select("word", "n", F.explode(signed_by("word")).alias("signature"))
    other = signed.select("signature", F.col("word").alias("near"), F.col("n").alias("near_n"))
    # Merge joins here and below: the file of some hundred thousand words is small enough to be broadcast,
    # but their signatures are not, and the words themselves grow with the texts.
    pairs = (signed.join(other.hint("merge"), "signature")
             .where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
             .select("word", "n", "near", "near_n").distinct())
    ways = F.array(F.struct("word", "n", "near", "near_n"),
                   F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))
    return pairs.select(F.inline(ways))


def roots(forms: DataFrame, longest: int) -> DataFrame:
    """(word, root) of (word, form) rows: the last form reached in at most ``longest`` steps."""
    links = stored(forms.select("word", F.col("form").alias("root")), "spelling-forms")
    for _ in range(math.ceil(math.log2(max(1, longest)))):
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("last")).hint("merge")
        links = stored(links.join(onward, "root", "left").select("word", F.coalesce("last", "root").alias("root")), "spelling-forms")
    return links


def spelling_variants(docs: DataFrame, text: str = "text", least_letters: int = 6, least_count: int = 5,
                      times: int = 5) -> DataFrame:
    """Words of at least ``least_letters`` letters and ``least_count`` occurrences, with their common form.

    Returns ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``. A word's form is the
    most frequent word that differs from it by one letter, if that is at least ``times`` as
    frequent; the first in code-point order of equally frequent ones. ``root`` follows forms to
    the last, and is the word itself if it has none. NULL texts have no words; other columns
    and repeated rows need no care.
    """
    if times < 2 or least_letters < 2:
        raise ValueError("a form must be at least twice as frequent, and words need two letters")
    counted = word_counts(docs, text).where((F.length("word") >= least_letters) & (F.col("n") >= least_count))
    words = stored(counted, "spelling-words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words, least_letters).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    has_form = -F.col("best.minus_n") >= times * F.col("n")
    formed = stored(near.select("word", "n_near", F.when(has_form, F.col("best.near")).alias("form"),
                                F.when(has_form, -F.col("best.minus_n")).alias("form_n")), "spelling-near")
    # Every step to a form multiplies the count, which bounds the number of steps.
    most = words.agg(F.max("n")).first()[0] or 1
    last = roots(formed.where("form IS NOT NULL"), 1 + int(math.log(most, times)))
    return words.join(formed.hint("merge"), "word", "left").join(last.hint("merge"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")


def document_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return spelling_variants(spark.read.parquet(f"{folder}/documents.parquet"))
