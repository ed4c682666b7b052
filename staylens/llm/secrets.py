"""Secret scanning with corpus-wide ownership.

Patterns find credential-like strings; how widely each value is spread decides
what it is.  A value copied by many owners is a published example, while one
that a single owner holds looks like a live credential.  Values are hashed and
counted per owner and repository before anything is judged, so the shuffle
carries hashes, never text, and a value that a third of all documents hold is
reduced to a few rows before it leaves a task.

Everything is built from DataFrame functions.  Positions count code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from staylens.llm.text import let, read_documents

# Pattern, capture group holding the value, least length of the value.  The
# first three kinds are always reported; the others only for a single owner.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
KINDS = {
    "assign": (ASSIGN, 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "bearer": (r"\b[Bb]earer +([A-Za-z0-9+/_.=-]{20,})", 1, 20),
    "hosting": (r"\b(?:gh[pousr]|glpat|xox[abprs])[_-][A-Za-z0-9_-]{20,}", 0, 20),
    "url": (r"\b[a-z][a-z0-9+]*://[^\s/:@]+:([^\s/:@]{8,})@", 1, 8),
}
ALWAYS = ("assign", "access", "hex")
EXAMPLE_OWNERS = 5  # a value held by this many owners is a published example
SPAN = "array<struct<start:int,rank:int,kind:string,end:int,value:bigint>>"


def spans_of(text: Column, kind: str) -> Column:
    """Spans of one kind, leftmost first and not overlapping, with a hash of each value.

    Splitting by the pattern yields the text between matches, so adding up
    lengths gives every match's position.
    """
    pattern, group, least = KINDS[kind]
    rank = list(KINDS).index(kind)

    def located(matches: Column) -> Column:
        pieces = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), matches.alias("hit"),
                              F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"))
        start = F.struct(F.lit(0).alias("at"), F.expr(f"cast(array() as {SPAN})").alias("found"))

        def step(state: Column, piece: Column) -> Column:
            begin = state["at"] + F.length(piece["gap"])
            end = begin + F.coalesce(F.length(piece["hit"]), F.lit(0))
            span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                            end.alias("end"), F.xxhash64(piece["value"]).alias("value"))
            found = F.when(F.length(piece["value"]) >= least, F.concat(state["found"], F.array(span)))
            return F.struct(end.alias("at"), F.coalesce(found, state["found"]).alias("found"))

        return F.aggregate(pieces, start, step, lambda state: state["found"])

    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), let(hits, located)).otherwise(F.expr(f"cast(array() as {SPAN})"))


def all_spans(text: Column) -> Column:
    """Spans of every kind by start, then kind; a null text has none."""
    body = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[spans_of(body, kind) for kind in KINDS]))


def value_owners(candidates: DataFrame) -> DataFrame:
    """Distinct owners and repositories of every value hash.

    ``candidates`` holds (value, owner, repository).  Repeats are removed
    first, so a value in countless files of one repository counts once.
    """
    return (candidates.distinct().groupBy("value", "owner").agg(F.count("*").alias("repositories"))
            .groupBy("value").agg(F.count("*").alias("n_owners"), F.sum("repositories").alias("n_repositories")))


def judged_spans(docs: DataFrame, owner: str = "source", repository: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """``spans`` with their verdicts, one row per distinct ``secret_doc`` (a doc_id) and ``secret_text`` (a text's hash).

    Texts without a span have no row.
    """
    found = docs.select(docs["doc_id"].alias("secret_doc"), F.xxhash64(docs["text"]).alias("secret_text"),
                        F.coalesce(docs[owner].cast("string"), F.lit("")).alias("owner"),
                        F.coalesce(docs[repository].cast("string"), F.lit("")).alias("repository"),
                        all_spans(docs["text"]).alias("spans"))
    hits = found.filter(F.size("spans") > 0).select(
        "secret_doc", "secret_text", "owner", "repository", F.explode("spans").alias("span"))
    owners = value_owners(hits.select("span.value", "owner", "repository"))
    return (hits.select("secret_doc", "secret_text", "span.*").join(owners, "value")
            .withColumn("live", F.col("n_owners") < example_owners)
            .filter(F.col("live") | F.col("kind").isin(*ALWAYS))
            .groupBy("secret_doc", "secret_text").agg(F.sort_array(F.collect_set(F.struct(
                "start", "rank", "kind", "end", "live", "n_owners", "n_repositories"))).alias("spans")))


def scan_secrets(docs: DataFrame, owner: str = "source", repository: str = "source",
                 example_owners: int = EXAMPLE_OWNERS) -> DataFrame:
    """One row per document: ``doc_id`` and its ``spans``, each with the verdict ``live``.

    A span is live when fewer than ``example_owners`` owners hold its value.
    A null owner counts as one owner of its own.  Spans of the kinds beyond
    :data:`ALWAYS` are kept only when live.  Documents without a span have an
    empty array.  Rows with a null or shared ``doc_id`` and repeated rows each keep
    a row of their own.
    """
    judged = judged_spans(docs, owner, repository, example_owners)
    nothing = F.expr("filter(array(named_struct('start', 0, 'rank', 0, 'kind', '', 'end', 0, 'live', false, "
                     "'n_owners', 0L, 'n_repositories', 0L)), x -> false)")
    keys = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))  # hashed before the join, so no text is shuffled
    return keys.join(judged, F.col("doc_id").eqNullSafe(F.col("secret_doc")) & (F.col("text_hash") == F.col("secret_text")),
                     "left").select("doc_id", F.coalesce("spans", nothing).alias("spans"))


def spelled(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask(text: Column, spans: Column, label: str = "[secret]") -> Column:
    """The text with every span replaced by ``label``; overlapping spans become one label."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, span: Column) -> Column:
        gap = F.substring(text, state["at"] + 1, F.greatest(span["start"] - state["at"], F.lit(0)))
        fresh = (span["start"] >= state["at"]) & (span["end"] > span["start"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.concat(state["out"], gap, F.when(fresh, F.lit(label)).otherwise(F.lit(""))).alias("out"))

    return F.aggregate(spans, start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))


def mask_live_secrets(docs: DataFrame) -> DataFrame:
    """All documents with their live credentials masked; published examples stay readable."""
    live = judged_spans(docs).withColumn("live_spans", F.filter("spans", lambda s: s["live"])).filter(F.size("live_spans") > 0)
    joined = docs.join(live, docs["doc_id"].eqNullSafe(live["secret_doc"])
                       & (F.xxhash64(docs["text"]) == live["secret_text"]), "left")
    masked = F.when(live["live_spans"].isNull(), docs["text"]).otherwise(mask(docs["text"], live["live_spans"]))
    return joined.select(*[masked.alias(c) if c == "text" else docs[c] for c in docs.columns])


def run_secret_scans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts per kind and spans, as text and digest."""
    scanned = scan_secrets(read_documents(spark, sf_dir))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    return scanned.select(
        "doc_id", *[count(kind) for kind in ALWAYS], F.sha2(spelled(base), 256).alias("base_sha256"),
        spelled(F.col("spans")).alias("spans"),
        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))
