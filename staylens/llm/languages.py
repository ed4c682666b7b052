"""Language identification by known words, backing off to character groups.

A word seen often enough in training is scored by its log frequency in each
language.  Any other word is cut into the longest character groups that
training knows, from six characters down to one.  The language with the highest
sum wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.llm.text import read_documents

UNKNOWN = "und"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
TRAINING_DOCUMENTS = 500     # of each language to learn from; bounds the model and the driver's work
MERGE_WAYS = 512
MIN_COUNT = 3                # rarer words and groups are left to the shorter ones
LONGEST_GROUP = 6
KNOWN_WORDS = 300_000        # scored words a task remembers


@dataclass
class LanguageModel:
    """Log frequencies per language of words and character groups."""

    languages: list[str]
    words: dict[str, np.ndarray]
    groups: dict[str, np.ndarray]

    def score(self, word: str) -> np.ndarray:
        """One number per language, relative to their mean, so that unknown parts count for none."""
        known = self.words.get(word)
        if known is not None:
            return known
        marked, at = f" {word} ", 0
        total = np.zeros(len(self.languages))
        while at < len(marked):
            for size in range(min(LONGEST_GROUP, len(marked) - at), 0, -1):
                group = self.groups.get(marked[at:at + size])
                if group is not None:
                    total += group
                    break
            at += size
        return total


def groups_of(word: str) -> Iterator[str]:
    marked = f" {word} "
    for size in range(1, LONGEST_GROUP + 1):
        for at in range(len(marked) - size + 1):
            yield marked[at:at + size]


def _log_frequencies(counts: dict[str, Counter], languages: list[str]) -> dict[str, np.ndarray]:
    totals = np.array([sum(counts[name].values()) + 1 for name in languages], float)
    kept = {item for own in counts.values() for item, n in own.items() if n >= MIN_COUNT}
    table = {}
    for item in kept:
        logs = np.log((np.array([counts[name][item] for name in languages]) + 0.1) / totals)
        table[item] = logs - logs.mean()
    return table


def learn(labelled: Iterator[tuple[str, str]]) -> LanguageModel:
    """Count the words and character groups of (text, language) pairs."""
    words: dict[str, Counter] = {}
    for text, language in labelled:
        words.setdefault(language, Counter()).update(LETTERS.findall(text.lower()))
    groups = {language: Counter() for language in words}
    for language, own in words.items():
        for word, n in own.items():
            for group in groups_of(word):
                groups[language][group] += n
    languages = sorted(words)
    return LanguageModel(languages, _log_frequencies(words, languages), _log_frequencies(groups, languages))


def fit(docs: DataFrame, language: str = "lang", documents: int = TRAINING_DOCUMENTS) -> LanguageModel:
    """Learn from a random choice of at most ``documents`` labelled documents per language, the same for the same table.

    Only ids and labels are read to choose them.  Rows that share an id are chosen together.
    """
    labelled = docs.filter(F.col(language).isNotNull() & F.col("text").isNotNull()).select(
        F.xxhash64("doc_id").alias("order"), "text", F.col(language).alias("language"))
    first = labelled.select("language", "order", (F.spark_partition_id() % MERGE_WAYS).alias("task"))
    for group in (["language", "task"], ["language"]):  # in two steps, so the choices of many tasks don't meet in one
        place = F.row_number().over(Window.partitionBy(*group).orderBy("order"))
        first = first.withColumn("place", place).filter(F.col("place") <= documents)
    last = first.groupBy(F.col("language").alias("name")).agg(F.max("order").alias("last"))
    chosen = labelled.join(F.broadcast(last), (F.col("language") == F.col("name")) & (F.col("order") <= F.col("last")))
    return learn((r.text, r.language) for r in chosen.orderBy("order", "language", "text").collect())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, language, score) for every document, from its whole text.

    ``score`` is the winner's share of probability against the other
    languages.  A null text or one without a letter gets ``und`` and 0, as does every
    text when nothing was learned.  Ties go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # bounded by the training documents

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model, known = shared.value, {}
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                total, counts = np.zeros(len(model.languages)), Counter(LETTERS.findall(text.lower()) if text else ())
                if not counts or not model.languages:
                    rows.append((doc_id, UNKNOWN, 0.0))
                    continue
                if len(known) > KNOWN_WORDS:
                    known = {}
                scores = []
                for word in counts:
                    score = known.get(word)
                    if score is None:
                        score = known[word] = model.score(word)
                    scores.append(score)
                total = np.fromiter(counts.values(), float, len(counts)) @ np.array(scores)
                best = int(total.argmax())
                rows.append((doc_id, model.languages[best], 1 / sum(math.exp(max(x - total[best], -700)) for x in total)))
            yield pd.DataFrame(rows, columns=["doc_id", "language", "score"])

    return docs.select("doc_id", "text").mapInPandas(run, "doc_id long, language string, score double")


def run_language_identification(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out from training."""
    docs = read_documents(spark, sf_dir)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(docs, fit(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), F.col("language").alias("lang_pred"), "score")
