"""Line-first quality rules for text documents.

Each line of a document is judged: navigation menus and legal or cookie
boilerplate are lost, and so is text that no closing punctuation ends.  A sentence
may end on a later line, so hard-wrapped prose stays, and the finished sentences
before an unfinished one stay too.  A document that loses too large a share of its
characters this way is rejected, as is one that is too short or mostly repeats itself.

Everything is computed row by row inside the scan: no shuffle and no Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.text import let, read_documents, words_of

# Phrases that mark a line as boilerplate (matched anywhere in the line, in any case).
BOILERPLATE = (
    "accept all cookies", "all rights reserved", "click here", "cookie policy", "enable javascript",
    "javascript is disabled", "lorem ipsum", "privacy policy", "sign up for our newsletter",
    "subscribe to our newsletter", "terms of service", "terms of use", "we use cookies",
)
# Words of a navigation menu; a short line made mostly of them is a menu.
NAVIGATION = (
    "about", "back", "blog", "cart", "contact", "faq", "forum", "help", "home", "login", "logout", "menu",
    "next", "previous", "register", "search", "shop", "sitemap", "top",
)
CLOSERS = r"[\"'”’»)\]]*"  # quotes and brackets that may follow closing punctuation
LINE_END = rf"[.!?…:;。！？]{CLOSERS}[ \t-\r]*$"
SENTENCE_END = rf"(?:[.!?…]{CLOSERS}[ \t-\r]+|[。！？]{CLOSERS}[ \t-\r]*)"


@dataclass(frozen=True)
class QualityRules:
    """Limits of the document and line rules."""

    min_words: int = 50
    max_repeated_percent: int = 50     # words inside repeated three-word windows
    max_separators_percent: int = 20   # words of a line that are menu separators such as "|"
    max_menu_words: int = 12           # longest line that can be a list of menu words
    min_wrap_chars: int = 40           # shortest and longest line that can be
    max_wrap_chars: int = 120          # broken off before a capital letter
    min_kept_percent: int = 50         # characters that must survive line cleaning


def is_clutter(line: Column, words: Column, rules: QualityRules) -> Column:
    """True for a menu or boilerplate line.

    That is a line with over a fifth of separators among its words, a short list
    of menu words, or one that holds a boilerplate phrase.
    """
    n = F.size(words)
    separators = F.size(F.filter(words, lambda w: w.rlike(r"^[|>»•·/\\-]+$")))
    menu = F.size(F.filter(words, lambda w: w.rlike(rf"^(?i:{'|'.join(NAVIGATION)})[.,:;|]?$")))
    return (line.rlike(f"(?i){'|'.join(BOILERPLATE)}") | (separators * 100 > n * rules.max_separators_percent)
            | ((n <= rules.max_menu_words) & (menu * 2 > n)))


def continues(line: Column, following: Column, longest: Column, rules: QualityRules) -> Column:
    """True when ``following`` carries on the sentence that ``line`` leaves open.

    It starts with a letter that is no capital, or its first word did not fit on
    ``line``: the two would be longer than the ``longest`` line after them.
    """
    first_word = F.regexp_extract(following, r"^[ \t-\r]*([^ \t-\r]+)", 1)
    return following.rlike(r"^[ \t-\r]*[\"'“„«(\[]*[\p{L}&&[^\p{Lu}\p{Lt}]]") | (
        F.length(line).between(rules.min_wrap_chars, rules.max_wrap_chars) & (F.length(line) + 1 + F.length(first_word) > longest))


def over_lines(lines: Column, rules: QualityRules, start: Column,
               add: Callable[[Column, Column, Column], Column]) -> Column:
    """Fold ``add(so_far, line, lost)`` over the lines, last line first.

    ``lost`` counts the characters lost at the line's end: all of a menu or
    boilerplate line, none of a line whose last sentence ends there or on the lines
    that continue it, and otherwise what follows the line's last finished sentence.
    """
    def state(so_far: Column, following: Column, ends: Column, longest: Column) -> Column:
        return F.struct(so_far.alias("so_far"), following.alias("following"), ends.alias("ends"), longest.alias("longest"))

    nothing, no = F.lit(None).cast("string"), F.lit(False)

    def step(s: Column, line: Column) -> Column:
        # The next line ends the open sentence if a sentence ends inside it, or its own last one ends in time.
        ends = line.rlike(LINE_END) | (s["following"].isNotNull() & (s["ends"] | s["following"].rlike(SENTENCE_END))
                                       & continues(line, s["following"], s["longest"], rules))
        tail = F.length(F.regexp_replace(line, rf"^(?s:.*){SENTENCE_END}", ""))

        def prose(ends: Column) -> Column:
            return state(add(s["so_far"], line, F.when(ends, F.lit(0)).otherwise(tail)), line, ends,
                         F.greatest(s["longest"], F.length(line)))

        def judged(words: Column) -> Column:
            return (F.when(F.size(words) == 0, state(add(s["so_far"], line, F.lit(0)), nothing, no, F.lit(0)))
                    .when(is_clutter(line, words, rules), state(add(s["so_far"], line, F.length(line)), nothing, no, F.lit(0)))
                    .otherwise(let(ends, prose)))

        return let(words_of(line), judged)

    return F.aggregate(F.reverse(lines), state(start, nothing, no, F.lit(0)), step, lambda s: s["so_far"])


def repeated_window_words(words: Column) -> Column:
    """Number of words lying in a three-word window that occurs twice or more in the text.

    Windows are compared by 64-bit hash.  Sorting (hash, position) puts equal
    windows side by side; each repeated window then covers up to three words,
    less those the next repeated window covers too.
    """
    def windows(w: Column) -> Column:
        hashed = F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.struct(
            F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)).alias("h"), i.alias("i")))
        return let(F.sort_array(hashed), repeated)

    def repeated(s: Column) -> Column:
        twice = F.filter(s, lambda x, k: F.get(s, k - 1)["h"].eqNullSafe(x["h"])
                         | F.get(s, k + 1)["h"].eqNullSafe(x["h"]))
        return let(F.sort_array(F.transform(twice, lambda x: x["i"])), covered)

    def covered(at: Column) -> Column:
        return total(F.transform(at, lambda i, k: F.least(F.lit(3), F.coalesce(F.get(at, k + 1) - i, F.lit(3)))))

    return F.when(F.size(words) < 4, F.lit(0).cast("long")).otherwise(let(words, windows))


def total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda so_far, n: so_far + n)


def characters(parts: Column) -> Column:
    return total(F.transform(parts, F.length))


def quality_of(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """Measures and verdict of one text as a struct.

    Fields: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``line_chars`` and ``lost_chars`` (characters of all
    lines and those lost), ``base_failed`` and ``kept``.  A null, empty
    or blank text has no words and is rejected.
    """
    body = F.coalesce(text, F.lit(""))

    def measures(all_lines: Column, lines: Column, words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            characters(words).alias("word_chars"),
            F.length(F.regexp_replace(body, r"[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            repeated_window_words(words).alias("n_repeat_words"),
            characters(lines).alias("line_chars"),
            over_lines(all_lines, rules, F.lit(0).cast("long"), lambda so_far, line, lost: so_far + lost).alias("lost_chars"))

    def verdict(m: Column) -> Column:
        base_failed = (m["n_words"] < rules.min_words) | (
            m["n_repeat_words"] * 100 > m["n_words"] * rules.max_repeated_percent)
        enough = (m["line_chars"] - m["lost_chars"]) * 100 >= m["line_chars"] * rules.min_kept_percent
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "line_chars", "lost_chars")
        return F.struct(*[m[n].alias(n) for n in names], base_failed.alias("base_failed"),
                        (~base_failed & enough).alias("kept"))

    def with_words(lines: Column) -> Column:
        return F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]"))

    return let(let(words_of(body), lambda words: let(F.split(body, "\n", -1), lambda all_lines: let(
        with_words(all_lines), lambda lines: measures(all_lines, lines, words)))), verdict)


def clean_lines(text: Column, rules: QualityRules = QualityRules()) -> Column:
    """The text without the lines and unfinished sentences it loses."""
    def add(so_far: Column, line: Column, lost: Column) -> Column:
        left = F.when(lost == 0, line).otherwise(F.regexp_replace(F.substring(line, F.lit(1), F.length(line) - lost), r"[ \t-\r]+$", ""))
        return F.when((lost > 0) & (lost == F.length(line)), so_far).otherwise(F.concat(F.array(left), so_far))

    return F.array_join(over_lines(F.split(text, "\n", -1), rules, F.expr("cast(array() as array<string>)"), add), "\n")


def keep_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows whose ``text`` passes, unchanged.  Each row is judged by itself, so repeated rows stay repeated."""
    return docs.filter(quality_of(docs["text"], rules)["kept"])


def clean_good_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """The rows whose ``text`` passes, without the lines and unfinished sentences that failed."""
    return keep_good_documents(docs, rules).withColumn("text", clean_lines(F.col("text"), rules))


def judge_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """One row per document: ``doc_id`` and the fields of :func:`quality_of`."""
    return docs.select("doc_id", quality_of(docs["text"], rules).alias("q")).select("doc_id", "q.*")


def run_quality_rules(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    return judge_documents(read_documents(spark, sf_dir)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "line_chars", "lost_chars")
