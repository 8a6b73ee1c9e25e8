"""Keyword search over a post index, and lookup of full records by id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lower,
    struct,
    substring,
)

from postweir.functions.evaluation import evaluate_once
from postweir.functions.text import contains_term
from postweir.operators.pruning import covering_ranges
from postweir.operators.skew import top_per_group
from postweir.sources.scratch import BROADCAST_ROWS, materialize_with_metric

# Default search term and hit limit for the daily run.
DEFAULT_TERM = "Brasil"
DEFAULT_LIMIT = 100

# A watchlist of at most this many terms is sent to every task; a longer one is joined.
INLINE_TERMS = 500
_PREFIX_LENGTH = 4


def filter_matching_posts(index: DataFrame, term: str) -> DataFrame:
    """Return the rows whose ``text`` contains the term as a case-insensitive substring."""
    return index.filter(contains_term("text", term))


def get_latest_hits(index: DataFrame, term: str, limit: int) -> DataFrame:
    """Return the latest matches, ordered by descending ``posted_at`` (nulls last) and ``id``."""
    hits = (
        filter_matching_posts(index, term)
        .selectExpr("id", "created_at AS posted_at")
        .distinct()
    )
    return hits.orderBy(desc_nulls_last("posted_at"), desc("id")).limit(limit)


def fetch_records(hits: DataFrame, statuses: DataFrame) -> DataFrame:
    """Join each hit to its full record and add an ``outcome`` of ``fetched`` or ``missing``.

    Range filters covering the hit ids are pushed down to the scan. If there are few hits, their
    ids are also broadcast for a semi join; otherwise only a shuffle join is used.
    """
    metrics = expr("struct(count(*), min(id), max(id))")
    hits, (hit_count, min_id, max_id) = materialize_with_metric(hits, metrics)
    ranges = covering_ranges(hits, "id", min_id, max_id)
    range_predicate = " OR ".join(
        f"id BETWEEN {low} AND {high}" for low, high in ranges
    )
    statuses = statuses.filter(range_predicate or "false")
    if hit_count <= BROADCAST_ROWS:
        statuses = statuses.join(broadcast(hits.select("id")), "id", "left_semi")
    outcome = expr("if(id_str IS NULL, 'missing', 'fetched')")
    return hits.join(statuses, "id", "left").withColumn("outcome", outcome)


def drop_empty_terms(terms: DataFrame) -> DataFrame:
    """Drop null and empty watchlist terms, which match nothing."""
    return terms.filter("term != ''")


def match_watchlist(
    posts: DataFrame, terms: DataFrame, inline_terms: int = INLINE_TERMS
) -> DataFrame:
    """Return one row per post and matching term, with ``term_id`` in place of ``text``.

    Matching is literal and case-insensitive. A short watchlist is evaluated during the scan.
    """
    other_columns = [name for name in posts.columns if name != "text"]
    lowercase_posts = posts.withColumn("text", evaluate_once(lower("text")))
    lowercase_terms = drop_empty_terms(terms).selectExpr(
        "term_id", "lower(term) AS needle"
    )
    if lowercase_terms.count() > inline_terms:
        return _join_on_prefixes(lowercase_posts, lowercase_terms).select(
            "term_id", *other_columns
        )

    watchlist = lowercase_terms.agg(collect_list(struct("term_id", "needle"))).scalar()
    matched_terms = F.filter(
        "watchlist", lambda term: col("text").contains(term["needle"])
    )
    return lowercase_posts.withColumn("watchlist", watchlist).select(
        explode(matched_terms["term_id"]).alias("term_id"), *other_columns
    )


def _join_on_prefixes(posts: DataFrame, terms: DataFrame) -> DataFrame:
    """Join each text's character n-grams to term prefixes, then check for the full term."""
    ngrams = expr(f"""explode(array_distinct(flatten(transform(
            regexp_extract_all(text, '(?s)(?=(.{{1,{_PREFIX_LENGTH}}})).', 1),
            piece -> transform(sequence(1, length(piece)), size -> left(piece, size))
        ))))""")
    term_prefixes = terms.withColumn("anchor", substring("needle", 1, _PREFIX_LENGTH))
    candidates = posts.withColumn("anchor", ngrams).join(term_prefixes, "anchor")
    return candidates.filter("contains(text, needle)")


def get_latest_hits_per_day(
    index: DataFrame, terms: DataFrame, limit: int
) -> DataFrame:
    """Return the latest matches per term and day: ``term_id``, ``day``, ``hit_rank`` and ``id``."""
    matches = match_watchlist(index.filter("created_at IS NOT NULL"), terms).distinct()
    daily_matches = matches.withColumn("day", col("created_at").cast("date"))
    order = [desc("created_at"), desc("id")]
    hits = top_per_group(daily_matches, ["term_id", "day"], order, limit, "hit_rank")
    return hits.select("term_id", "day", "hit_rank", "id")
