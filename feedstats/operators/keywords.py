"""Keyword tracking: which statuses mention which tracked terms.

A text and a term are both cut into tokens (maximal runs of Unicode letters,
digits and underscore, after lower-casing). A status mentions a term when the
term's tokens occur as a contiguous run of the text's tokens, so a plural or
a split word does not match, and a leading ``#`` or surrounding white space
in a term changes nothing. Accents are kept. A term without tokens matches
nothing, and inactive terms are ignored.

The terms reach the statuses as the one value of a subquery: phrases with their
term ids, in buckets by the phrase's hash. Each status is checked where it is
read, with no shuffle, in batch and in streams alike, and each run of its tokens
is compared with the phrases of one bucket only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedstats.functions.text import tokens

_TERMS = "_terms"
_TOKENS = "_tokens"
_FOUND = "_found"

BUCKETS = 1 << 14


def term_phrases(terms: DataFrame) -> DataFrame:
    """Active terms as ``term_id``, ``phrase`` (tokens joined by a space) and ``n``."""
    tok = tokens("term")
    return (
        terms.filter(F.col("active"))
        .select("term_id", tok.alias("_t"))
        .select("term_id", F.array_join("_t", " ").alias("phrase"), F.size("_t").alias("n"))
        .filter(F.col("n") > 0)
    )


def _bucket(phrase: Column) -> Column:
    return F.pmod(F.xxhash64(phrase), F.lit(BUCKETS)).cast("int")


def term_lookup(terms: DataFrame) -> DataFrame:
    """The active terms as one row with one struct: ``buckets`` (an array of
    arrays of ``phrase, ids``) and ``sizes`` (the phrases' numbers of tokens)."""
    phrases = term_phrases(terms).groupBy("phrase", "n").agg(F.collect_set("term_id").alias("ids"))
    filled = phrases.groupBy(_bucket(F.col("phrase")).alias("bucket")).agg(F.collect_list(F.struct("phrase", "ids")).alias("held"), F.collect_set("n").alias("sizes"))
    every = terms.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(filled, "bucket", "left")
    buckets = F.array_sort(F.collect_list(F.struct("bucket", "held")))["held"]
    return every.agg(F.struct(buckets.alias("buckets"), F.array_distinct(F.flatten(F.collect_list("sizes"))).alias("sizes")).alias("lookup"))


def ngrams(tok: Column, n: Column) -> Column:
    """The runs of ``n`` consecutive tokens, each joined by a space."""
    runs = F.transform(F.sequence(F.lit(1), F.size(tok) - n + 1), lambda i: F.array_join(F.slice(tok, i, n), " "))
    return F.when(F.size(tok) >= n, runs).otherwise(F.array().cast("array<string>"))


def _once(value: Column) -> Column:
    """``value`` as a generated column, which Spark computes once however often
    later filters and columns refer to it."""
    return F.explode(F.array(value))


def track_keywords(statuses: DataFrame, terms: DataFrame, text_col: str = "text") -> DataFrame:
    """The statuses mentioning an active term, each with its ascending ``term_ids``."""
    cut = statuses.select("*", term_lookup(terms).scalar().alias(_TERMS), _once(tokens(text_col)).alias(_TOKENS))
    grams = F.flatten(F.transform(F.col(_TERMS)["sizes"], lambda n: ngrams(F.col(_TOKENS), n)))

    def ids_of(gram: Column) -> Column:
        held = F.filter(F.get(F.col(_TERMS)["buckets"], _bucket(gram)), lambda entry: entry["phrase"] == gram)
        return F.coalesce(F.get(held, F.lit(0))["ids"], F.array().cast("array<bigint>"))

    found = cut.select("*", _once(F.array_distinct(F.flatten(F.transform(grams, ids_of)))).alias(_FOUND))
    return found.filter(F.size(_FOUND) > 0).select(*statuses.columns, F.array_sort(_FOUND).alias("term_ids"))
