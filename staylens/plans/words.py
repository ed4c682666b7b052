"""Word reports over review comments.

All counting is ``explode`` then ``groupBy(...).count()``: Spark aggregates
partially on the map side, so a listing holding a tenth of all reviews sends
at most one row per distinct word per task through the shuffle.  Top-k per
listing or city uses ``row_number``, planned as a partial ``WindowGroupLimit``
before the shuffle and a final one after it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.functions.words import (
    STOP_WORDS,
    TOKENIZER_STOP_WORDS,
    case_kept_pieces,
    normalized_pieces,
    raw_tokens,
    token_run_count,
    tokenize_case_kept,
)
from staylens.operators.relational import (
    concat_by_key,
    join_listings,
    listing_dim,
    order_by_count,
    top_k,
)
from staylens.plans import sql_fragments as q
from staylens.sources.tables import Tables


def listing_words(reviews: DataFrame) -> DataFrame:
    """``(listing_id, word)`` per normalized, non-stop word occurrence."""
    words = reviews.select("listing_id", F.explode(normalized_pieces("comments")).alias("word"))
    return words.where((F.col("word") != F.lit("")) & ~F.col("word").isin(list(STOP_WORDS)))


def listing_word_counts(reviews: DataFrame) -> DataFrame:
    """Every non-stop word's count per listing."""
    return listing_words(reviews).groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("n"))


def top_words_per_listing(reviews: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most frequent non-stop words per listing (ties by word)."""
    ranked = top_k(listing_word_counts(reviews), ["listing_id"], "n", "word", k)
    return ranked.select("listing_id", F.col("rank").cast("int"), "word", "n")


def clean_word_frequency(reviews: DataFrame) -> DataFrame:
    """Overall count of each normalized non-stop word and how many listings use it.

    Built on the per-listing counts, so the distinct-listing count needs no
    second shuffle of raw words.
    """
    per_listing = listing_word_counts(reviews)
    counts = per_listing.groupBy("word").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.count(F.lit(1)).cast("bigint").alias("listings"))
    return order_by_count(counts, "n", "word")


def top_words_per_city(reviews: DataFrame, listings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-stop words per city (NULL city left out).

    Words are counted per listing first; those counts, not the raw words,
    meet the listings dimension.
    """
    per_listing = listing_word_counts(reviews)
    dim = listing_dim(listings, "city").where(F.col("city").isNotNull())
    per_city = join_listings(per_listing, dim).groupBy("city", "word").agg(F.sum("n").cast("bigint").alias("n"))
    return top_k(per_city, ["city"], "n", "word", k).select("city", F.col("rank").cast("int"), "word", "n")


def raw_token_stream(reviews: DataFrame) -> DataFrame:
    """Single-space tokens of comments of reviews with a non-negative listing id."""
    return (reviews.where(F.col("listing_id") >= 0)
            .select(F.explode(raw_tokens("comments")).alias("word")))


def word_frequency(reviews: DataFrame) -> DataFrame:
    """Raw token counts, most frequent first; case, punctuation and stop words kept."""
    counts = raw_token_stream(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return order_by_count(counts, "n", "word")


def word_frequency_top20(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The shell session's preview: the ``k`` most frequent raw tokens."""
    counts = raw_token_stream(reviews).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [], "n", "word", k).select(F.col("rank").cast("int"), "word", "n")


def tokenized_comments(reviews: DataFrame) -> DataFrame:
    """Each non-null comment as its case-kept token list."""
    return (reviews.where(F.col("comments").isNotNull())
            .select("listing_id", "id", tokenize_case_kept("comments").alias("tokens")))


def top_words_wide(reviews: DataFrame, k: int = 5, fill: str = "NA") -> DataFrame:
    """Per reviewed listing, its ``k`` most common case-kept tokens as columns.

    Ranked tokens and the set of reviewed listings are unioned and spread in
    one aggregation, so listings whose comments give no token still get a
    row of ``fill`` values without a separate join.
    """
    tokens = reviews.select("listing_id", F.explode(case_kept_pieces("comments")).alias("token"))
    tokens = tokens.where((F.col("token") != F.lit("")) & ~F.col("token").isin(list(TOKENIZER_STOP_WORDS)))
    counts = tokens.groupBy("listing_id", "token").agg(F.count(F.lit(1)).alias("n"))
    ranked = top_k(counts, ["listing_id"], "n", "token", k).select("listing_id", "rank", "token")
    every = reviews.select("listing_id", F.lit(None).cast("int").alias("rank"), F.lit(None).cast("string").alias("token"))
    both = ranked.unionByName(every)
    cols = [F.coalesce(F.max(F.when(F.col("rank") == i, F.col("token"))), F.lit(fill)).alias(f"w{i}")
            for i in range(1, k + 1)]
    return both.groupBy("listing_id").agg(*cols)


def format_word_counts(reviews: DataFrame, k: int = 5) -> DataFrame:
    """Each listing's top words rendered as ``{ listing_id : 7 , [ a : 2, b : 1, ] }``."""
    ranked = top_words_per_listing(reviews, k)
    entry = F.concat(F.col("word"), F.lit(" : "), F.col("n").cast("string"), F.lit(","))
    entries = F.array_sort(F.collect_list(F.struct(F.col("rank"), entry.alias("e"))))
    return ranked.groupBy("listing_id").agg(
        F.concat(F.lit("{ listing_id : "), F.col("listing_id").cast("string"), F.lit(" , [ "),
                 F.array_join(F.transform(entries, lambda x: x["e"]), " "), F.lit(" ] }")).alias("line"))


def review_token_counts(reviews: DataFrame) -> DataFrame:
    """Words (runs of non-white-space) and characters of each non-null comment."""
    return (reviews.where(F.col("comments").isNotNull())
            .select("listing_id", "id", token_run_count("comments").alias("tokens"),
                    F.char_length("comments").cast("int").alias("chars")))


def comments_by_listing(reviews: DataFrame) -> DataFrame:
    """A listing's non-null comments joined with ``,`` in review-id order.

    One row per listing: the hottest listing's text is as large as all of its
    comments and is assembled by one task.  ``comments_by_listing_blocks``
    gives the same text in bounded pieces.
    """
    return concat_by_key(reviews, "listing_id", "comments", "id")


def comments_by_listing_blocks(reviews: DataFrame, block: int = 100_000) -> DataFrame:
    """A listing's comments in pieces: one row per listing and block of
    ``block`` consecutive review ids, in review-id order.

    Review ids are unique apart from repeated rows, so no group holds many
    more than ``block`` comments however hot the listing; concatenating the
    pieces in ``block_no`` order with ``,`` gives ``comments_by_listing``.
    """
    keyed = reviews.withColumn("block_no", F.expr(f"id div {int(block)}"))
    items = F.array_sort(F.collect_list(F.struct(F.col("id").alias("o"), F.col("comments").alias("v"))))
    return (keyed.where(F.col("comments").isNotNull())
            .groupBy("listing_id", "block_no")
            .agg(F.array_join(F.transform(items, lambda x: x["v"]), ",").alias("text"),
                 F.count(F.lit(1)).alias("reviews")))


def ml_word_counts(reviews: DataFrame) -> DataFrame:
    """Word counts per listing through Spark ML's ``Tokenizer`` (lower-case,
    split at white space) and ``StopWordsRemover`` with its full default
    English list.  Null comments are dropped first (the tokenizer rejects
    them) and the empty strings the tokenizer yields for repeated blanks are
    not words."""
    from pyspark.ml.feature import StopWordsRemover, Tokenizer

    texts = reviews.where(F.col("comments").isNotNull()).select("listing_id", "comments")
    tokens = Tokenizer(inputCol="comments", outputCol="raw").transform(texts)
    kept = StopWordsRemover(inputCol="raw", outputCol="words", locale="en").transform(tokens)
    words = kept.select("listing_id", F.explode("words").alias("word")).where(F.col("word") != "")
    return words.groupBy("listing_id", "word").agg(F.count(F.lit(1)).alias("n"))


def approx_word_frequency_top(reviews: DataFrame, top: int = 100, counters: int = 2000) -> DataFrame:
    """The ``top`` most frequent raw tokens with over-estimated counts.

    One pass with Spark's mergeable frequency sketch: an estimate exceeds the
    true count ``c`` of ``N`` tokens by less than ``N / counters``, and tokens
    above that share are found.  The sketch leaves out tokens that its error
    could have lifted into the result; tracking ten items per counter keeps
    that error far below the stated one.
    """
    found = raw_token_stream(reviews).agg(F.expr(f"approx_top_k(word, {top}, {10 * counters})").alias("found"))
    return found.select(F.inline("found").alias("word", "n"))


# --- wrappers that read the tables from a data folder -----------------------

def run_top_words_per_listing(spark: SparkSession, root: str) -> DataFrame:
    return top_words_per_listing(Tables(spark, root).reviews())


def run_listing_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return listing_word_counts(Tables(spark, root).reviews())


def run_clean_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return clean_word_frequency(Tables(spark, root).reviews())


def run_top_words_per_city(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return top_words_per_city(t.reviews(), t.listings())


def run_word_frequency(spark: SparkSession, root: str) -> DataFrame:
    return word_frequency(Tables(spark, root).reviews())


def run_word_frequency_top20(spark: SparkSession, root: str) -> DataFrame:
    return word_frequency_top20(Tables(spark, root).reviews())


def run_tokenized_comments(spark: SparkSession, root: str) -> DataFrame:
    return tokenized_comments(Tables(spark, root).reviews())


def run_top_words_wide(spark: SparkSession, root: str) -> DataFrame:
    """Build the wide report, write it as CSV with a header (one row per
    listing, written in parallel), and return the rows read back."""
    from staylens.session import job_dir
    from staylens.sources.csv import read_csv, write_csv

    path = job_dir(spark, "top_words_wide", root)
    write_csv(top_words_wide(Tables(spark, root).reviews()), path)
    schema = "listing_id bigint, w1 string, w2 string, w3 string, w4 string, w5 string"
    return read_csv(spark, path, schema)


def run_format_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return format_word_counts(Tables(spark, root).reviews())


def run_review_token_counts(spark: SparkSession, root: str) -> DataFrame:
    return review_token_counts(Tables(spark, root).reviews())


def run_comments_by_listing(spark: SparkSession, root: str) -> DataFrame:
    return comments_by_listing(Tables(spark, root).reviews())


def run_comments_by_listing_blocks(spark: SparkSession, root: str) -> DataFrame:
    return comments_by_listing_blocks(Tables(spark, root).reviews())


def run_ml_word_counts(spark: SparkSession, root: str) -> DataFrame:
    return ml_word_counts(Tables(spark, root).reviews())


def run_approx_word_frequency_top(spark: SparkSession, root: str) -> DataFrame:
    return approx_word_frequency_top(Tables(spark, root).reviews())


# --- the same results stated in SQL (DuckDB, over views named after the tables)

_WS = "[ \\t\\n\\r\\f\\v]"

_LISTING_WORDS = f"""
(SELECT listing_id, word FROM (
   SELECT listing_id, unnest(regexp_split_to_array(lower(replace(comments, '"', '')), '{_WS}')) AS word
   FROM reviews WHERE comments IS NOT NULL)
 WHERE word <> '' AND word NOT IN ({", ".join("'" + w + "'" for w in STOP_WORDS)}))
"""

LISTING_WORD_COUNTS_SQL = f"SELECT listing_id, word, count(*) AS n FROM {_LISTING_WORDS} GROUP BY 1, 2"

TOP_WORDS_PER_LISTING_SQL = f"""
SELECT listing_id, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY listing_id ORDER BY n DESC, word) AS rk
  FROM ({LISTING_WORD_COUNTS_SQL}))
WHERE rk <= 5
"""

CLEAN_WORD_FREQUENCY_SQL = f"""
SELECT word, count(*) AS n, count(DISTINCT listing_id) AS listings FROM {_LISTING_WORDS} GROUP BY 1
"""

TOP_WORDS_PER_CITY_SQL = f"""
WITH c AS (
  SELECT l.city, w.word, count(*) AS n
  FROM {_LISTING_WORDS} w JOIN {q.VALID_LISTINGS} l ON w.listing_id = l.listing_id
  WHERE l.city IS NOT NULL GROUP BY 1, 2)
SELECT city, CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT *, row_number() OVER (PARTITION BY city ORDER BY n DESC, word) AS rk FROM c)
WHERE rk <= 10
"""

_RAW_TOKENS = """
(SELECT unnest(string_split(comments, ' ')) AS word FROM reviews
 WHERE listing_id >= 0 AND comments IS NOT NULL)
"""

WORD_FREQUENCY_SQL = f"SELECT word, count(*) AS n FROM {_RAW_TOKENS} GROUP BY 1"

WORD_FREQUENCY_TOP20_SQL = f"""
SELECT CAST(rk AS INTEGER) AS rank, word, n FROM (
  SELECT word, n, row_number() OVER (ORDER BY n DESC, word) AS rk FROM ({WORD_FREQUENCY_SQL}))
WHERE rk <= 20
"""

_TOKENIZE = (
    "list_filter(regexp_split_to_array(regexp_replace(regexp_replace(regexp_replace(comments, "
    "'[?$.!,|;]', '', 'g'), '([:@#%&()\\[\\]{}<>\"])', ' \\1 ', 'g'), "
    "'(n''t|''s|''m|''d|''ll|''re|''ve)(" + _WS + "|$)', ' \\1\\2', 'g'), '" + _WS + "'), lambda x: x <> '')"
)

TOKENIZED_COMMENTS_SQL = f"""
SELECT listing_id, id, {_TOKENIZE} AS tokens FROM reviews WHERE comments IS NOT NULL
"""

TOP_WORDS_WIDE_SQL = f"""
WITH t AS (
  SELECT listing_id, unnest({_TOKENIZE}) AS token FROM reviews WHERE comments IS NOT NULL),
c AS (
  SELECT listing_id, token, count(*) AS n FROM t
  WHERE token NOT IN ({", ".join("'" + w.replace("'", "''") + "'" for w in TOKENIZER_STOP_WORDS)})
  GROUP BY 1, 2),
r AS (
  SELECT listing_id, token, row_number() OVER (PARTITION BY listing_id ORDER BY n DESC, token) AS rk FROM c),
ids AS (SELECT DISTINCT listing_id FROM reviews)
SELECT ids.listing_id,
       coalesce(max(CASE WHEN rk = 1 THEN token END), 'NA') AS w1,
       coalesce(max(CASE WHEN rk = 2 THEN token END), 'NA') AS w2,
       coalesce(max(CASE WHEN rk = 3 THEN token END), 'NA') AS w3,
       coalesce(max(CASE WHEN rk = 4 THEN token END), 'NA') AS w4,
       coalesce(max(CASE WHEN rk = 5 THEN token END), 'NA') AS w5
FROM ids LEFT JOIN r ON ids.listing_id = r.listing_id
GROUP BY 1
"""

FORMAT_WORD_COUNTS_SQL = f"""
SELECT listing_id,
       '{{ listing_id : ' || CAST(listing_id AS VARCHAR) || ' , [ '
       || string_agg(word || ' : ' || CAST(n AS VARCHAR) || ',', ' ' ORDER BY rank) || ' ] }}' AS line
FROM ({TOP_WORDS_PER_LISTING_SQL})
GROUP BY 1
"""

REVIEW_TOKEN_COUNTS_SQL = f"""
SELECT listing_id, id,
       CAST(len(list_filter(regexp_split_to_array(comments, '{_WS}'), lambda x: x <> '')) AS INTEGER) AS tokens,
       CAST(length(comments) AS INTEGER) AS chars
FROM reviews WHERE comments IS NOT NULL
"""

COMMENTS_BY_LISTING_SQL = """
SELECT listing_id, string_agg(comments, ',' ORDER BY id, comments) AS text, count(*) AS reviews
FROM reviews WHERE comments IS NOT NULL GROUP BY 1
"""

COMMENTS_BY_LISTING_BLOCKS_SQL = """
SELECT listing_id, CAST(trunc(id / 100000) AS BIGINT) AS block_no,
       string_agg(comments, ',' ORDER BY id, comments) AS text, count(*) AS reviews
FROM reviews WHERE comments IS NOT NULL GROUP BY 1, 2
"""
