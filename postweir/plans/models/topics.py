"""Topic modeling for captured original posts.

Posts are multilingual and too short to mix topics, so each post is assigned a single topic. Each
token is drawn either from that topic or from the background distribution of the post's language
(following Zhao et al., ECIR 2011). This removes the need for a stop word list and prevents
languages from being learned as topics. The model is fitted by expectation maximization (EM) over
all posts. It is stored with one row per word, so it scales to any number of words and languages.

Each iteration scores a post in the task that reads it and shuffles per-word partial aggregates. To
allow this, every task receives the model rows for a bounded number of common words, which account
for most tokens. Rows for the remaining, rare words are joined to the posts that contain them.
Common and rare words are scored identically.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    expr,
    lit,
    posexplode,
)

from postweir.catalog import job
from postweir.functions.records import effective, language_or_unknown
from postweir.functions.text import content_words
from postweir.operators.skew import join_lookup, top_per_group, with_group_totals
from postweir.operators.views import latest_posts
from postweir.sources.scratch import (
    BROADCAST_ROWS,
    IterationCheckpoints,
    materialize,
    materialize_with_metric,
)
from postweir.sources.tables import read_table

# A word that appears in only one post says nothing about similarity between posts.
MIN_POSTS_PER_WORD = 2
TOPIC_WORD_SHARE = 0.3
NUM_TOP_WORDS = 10
_TOPIC_MERGE_SIMILARITY = 0.4

# Smoothing: the weight, in tokens, of the corpus-wide prior on each language's background
# distribution, and the pseudocount added to each topic count.
_BORROWED_WORDS = 500
_PRIOR_COUNT = 0.01


@dataclass(frozen=True)
class _TopicModel:
    """Expected per-topic token ``counts`` for each ``word``, plus totals for each topic."""

    table: DataFrame
    size: int
    words: np.ndarray
    posts: np.ndarray
    # Mean per-token log likelihood under the previous iteration's model.
    likelihood: float

    @property
    def themes(self) -> range:
        """The topic indices shared by all per-topic arrays."""
        return range(len(self.words))

    def probability(self, topic_idx: int) -> str:
        """Return a SQL expression for the smoothed P(word | topic) of a row in ``table``."""
        return f"((counts[{topic_idx}] + {_PRIOR_COUNT}) / {self.words[topic_idx]}D)"


def find_topics(posts: DataFrame, topics: int, tolerance: float = 0.002) -> DataFrame:
    """Assign each of the ``posts`` (``post_id``, ``lang``, ``text``) its most likely ``topic``.

    Finds at most ``topics`` topics, numbered from 1 in descending order of size. Each row also has
    the topic's ``probability`` for that post, its top ``topic_words``, and the token count
    ``words_used``. Posts with no usable tokens get the largest topic. Fitting stops when the
    per-iteration gain in per-token log likelihood is decreasing and below ``tolerance``.
    """
    posts = materialize(
        posts.select("post_id", "lang", content_words("text").alias("words"))
    )
    corpus = materialize(
        _group_tokens_by_post(_extract_tokens(posts, BROADCAST_ROWS // topics))
    )
    # Random assignment alone makes the initial topics more similar as the corpus grows. A random
    # per-word perturbation breaks this symmetry at any corpus size.
    init_sql = _sql_array(
        f"double(pmod(xxhash64(post_id), {topics}) = {n}) * (1 + xxhash64(word, {n}) / 1e19)"
        for n in range(topics)
    )
    initial_counts = corpus.selectExpr("post_id", "inline(uses)").selectExpr(
        "word",
        "is_common",
        f"{init_sql} AS credits",
        f"{init_sql} AS votes",
        "0D AS fit",
        "1L AS uses",
    )
    model = _fit_until_converged(
        corpus, _estimate_model(initial_counts, topics), tolerance
    )
    if len((merged := _merge_similar_topics(model)).themes) < topics:
        model = _fit_until_converged(corpus, merged, tolerance)

    # Fitting uses uniform priors so small topics do not collapse early; inference uses estimated ones.
    priors = model.posts / model.posts.sum()
    topic_order = np.argsort(-priors, kind="stable")
    weights_sql = f"coalesce(weights, {_sql_array(f'{prior}D' for prior in priors)})"
    ranked_sql = _sql_array(f"{weights_sql}[{topic_idx}]" for topic_idx in topic_order)
    top_words = _get_top_words(model, priors)
    topic_words = lit([top_words[topic_idx] for topic_idx in topic_order]).cast(
        "array<array<string>>"
    )
    topic = expr(f"int(array_position({ranked_sql}, array_max({ranked_sql})))")
    # Force a sort-merge join: the weights are far larger than Spark's file-based size estimate,
    # so it could otherwise choose to broadcast them.
    return posts.join(
        _infer_topic_weights(corpus, model, priors).hint("merge"), "post_id", "left"
    ).select(
        "post_id",
        topic.alias("topic"),
        expr(f"array_max({weights_sql}) AS probability"),
        element_at(topic_words, topic).alias("topic_words"),
        coalesce("words_used", lit(0)).alias("words_used"),
    )


def _sql_array(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def _extract_tokens(posts: DataFrame, common_words: int) -> DataFrame:
    """Return one row per token with its background probability (``everyday``) in the post's language.

    ``is_common`` flags the most frequent words, up to a limit of ``common_words``.
    """
    tokens = posts.select("post_id", "lang", explode("words").alias("word"))
    word_counts = with_group_totals(
        tokens.groupBy("lang", "word").count(),
        ["word"],
        F.sum("count").alias("overall"),
    )
    word_counts, (num_rows, num_tokens) = materialize_with_metric(
        word_counts.filter(col("overall") >= MIN_POSTS_PER_WORD),
        expr("struct(count(*), sum(count))"),
    )
    vocab = word_counts.select("word", "overall").distinct()
    first_rare = (
        vocab.select("overall").orderBy(desc("overall")).offset(common_words).first()
    )
    pseudocount_sql = f"{_BORROWED_WORDS} * overall / {num_tokens or 1}"
    background = with_group_totals(
        word_counts, ["lang"], F.sum("count").alias("spoken"), groups=num_rows
    )
    background = background.selectExpr(
        "lang",
        "word",
        f"(count + {pseudocount_sql}) / (spoken + {_BORROWED_WORDS}) AS everyday",
        f"overall > {first_rare.overall if first_rare else 0} AS is_common",
    )
    return join_lookup(tokens, background, ["lang", "word"], lookup_rows=num_rows).drop(
        "lang"
    )


def _group_tokens_by_post(uses: DataFrame) -> DataFrame:
    """Collect each post's tokens into ``uses``; ``has_rare`` flags posts containing rare words."""
    return uses.groupBy("post_id").agg(
        expr("collect_list(struct(word, everyday, is_common)) AS uses"),
        expr("any(NOT is_common) AS has_rare"),
    )


def _fit_until_converged(
    corpus: DataFrame, model: _TopicModel, tolerance: float
) -> _TopicModel:
    """Run EM iterations until the log likelihood converges.

    Topics start out similar, so early gains are small but increasing. A positive gain below
    ``tolerance`` therefore only counts as convergence once it has stopped increasing.
    """
    log_likelihood, gain = -inf, inf
    checkpoints = IterationCheckpoints(corpus.sparkSession)
    while model.size:
        uniform_priors = np.full(len(model.themes), 1 / len(model.themes))
        with checkpoints.step():
            model = _estimate_model(
                _compute_expected_counts(corpus, model, uniform_priors),
                len(model.themes),
            )
        prev_gain = gain
        gain = model.likelihood - log_likelihood
        log_likelihood = model.likelihood
        if gain <= 0 or gain <= min(tolerance, prev_gain) and prev_gain < inf:
            break
    return model


def _compute_expected_counts(
    corpus: DataFrame, model: _TopicModel, priors: np.ndarray
) -> DataFrame:
    """Compute each word's expected topic counts, pre-aggregated per batch of posts (E-step)."""
    score_batch = _make_batch_scorer(model, priors)

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, log_likelihood, post_lengths, token_topic_probs = score_batch(
                batch
            )
            words, _, is_common = batch["uses"].flatten().flatten()
            word_ids = words.dictionary_encode().indices.to_numpy()
            _, first_indices, word_counts = np.unique(
                word_ids, return_index=True, return_counts=True
            )
            columns = {
                "word": words.take(first_indices),
                "is_common": is_common.take(first_indices),
            }
            for name, by_topic in (
                ("credits", weights.repeat(post_lengths, axis=1) * token_topic_probs),
                ("votes", (weights / post_lengths).repeat(post_lengths, axis=1)),
            ):
                by_word = np.column_stack(
                    [np.bincount(word_ids, values) for values in by_topic]
                )
                offsets = np.arange(0, by_word.size + 1, len(by_topic), dtype=np.int32)
                columns[name] = pa.ListArray.from_arrays(offsets, by_word.ravel())
            word_log_likelihood = np.bincount(
                word_ids, (log_likelihood / post_lengths).repeat(post_lengths)
            )
            yield pa.record_batch(
                {**columns, "fit": word_log_likelihood, "uses": word_counts}
            )

    return _join_rare_words(corpus, model).mapInArrow(
        aggregate_batches,
        "word string, is_common boolean, credits array<double>, votes array<double>,"
        " fit double, uses long",
    )


def _infer_topic_weights(
    corpus: DataFrame, model: _TopicModel, priors: np.ndarray
) -> DataFrame:
    """Return each post's posterior topic ``weights`` and token count (``words_used``)."""
    score_batch = _make_batch_scorer(model, priors)

    def infer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            weights, _, post_lengths, _ = score_batch(batch)
            columns = [batch["post_id"], pa.array(weights.T.tolist()), post_lengths]
            yield pa.record_batch(columns, ["post_id", "weights", "words_used"])

    schema = f"post_id {dict(corpus.dtypes)['post_id']}, weights array<double>, words_used long"
    return _join_rare_words(corpus, model).mapInArrow(infer_batches, schema)


def _join_rare_words(corpus: DataFrame, model: _TopicModel) -> DataFrame:
    """Attach the model rows for each post's ``rare`` words. Posts without any skip the shuffle."""
    common_only, with_rare = (
        corpus.filter(predicate).drop("has_rare")
        for predicate in ("NOT has_rare", "has_rare")
    )
    rare_tokens = with_rare.selectExpr("post_id", "inline(uses)").filter(
        "NOT is_common"
    )
    rare_counts = join_lookup(
        rare_tokens, model.table.filter("NOT is_common"), ["word"]
    )
    enriched = (
        rare_counts.selectExpr("post_id", "struct(word, counts) AS rare")
        .unionByName(with_rare, allowMissingColumns=True)
        .groupBy("post_id")
        .agg(expr("any_value(uses, true) AS uses"), collect_list("rare").alias("rare"))
    )
    return enriched.unionByName(common_only, allowMissingColumns=True)


def _make_batch_scorer(
    model: _TopicModel, priors: np.ndarray
) -> Callable[[pa.RecordBatch], tuple[np.ndarray, ...]]:
    """Build a batch scoring function that executors can run without this package installed.

    The function returns each post's topic weights, log likelihood and token count, plus the
    probability that each token came from a given topic rather than the background. Matrices have
    one row per topic.
    """
    common_table = model.table.filter("is_common").select("word", "counts").toArrow()
    common_words = common_table["word"].combine_chunks()
    common_counts = common_table["counts"].combine_chunks().flatten().to_numpy()
    topic_totals = model.words

    def score_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        words, background_probs, _ = batch["uses"].flatten().flatten()
        rare_words, rare_counts = batch["rare"].flatten().flatten()
        word_ids = pc.index_in(
            words, pa.concat_arrays([common_words, rare_words])
        ).to_numpy()
        counts = np.concatenate([common_counts, rare_counts.flatten()]).reshape(
            -1, len(topic_totals)
        )
        topic_probs = (
            TOPIC_WORD_SHARE * ((counts + _PRIOR_COUNT) / topic_totals)
        ).T.take(word_ids, axis=1)
        mixture_probs = (
            topic_probs + (1 - TOPIC_WORD_SHARE) * background_probs.to_numpy()
        )
        post_lengths = batch["uses"].value_lengths().to_numpy().astype(np.int64)
        offsets = post_lengths.cumsum() - post_lengths
        scores = (
            np.add.reduceat(np.log(mixture_probs), offsets, axis=1)
            + np.log(priors)[:, None]
        )
        max_scores = scores.max(axis=0)
        log_likelihood = max_scores + np.log(np.exp(scores - max_scores).sum(axis=0))
        return (
            np.exp(scores - log_likelihood),
            log_likelihood,
            post_lengths,
            topic_probs / mixture_probs,
        )

    return score_batch


def _estimate_model(expected_counts: DataFrame, num_topics: int) -> _TopicModel:
    """Aggregate expected token (``credits``) and post (``votes``) counts into a model (M-step)."""

    def sum_by_topic(column: str) -> str:
        return _sql_array(f"coalesce(sum({column}[{n}]), 0)" for n in range(num_topics))

    word_stats = expected_counts.groupBy("word", "is_common").agg(
        expr(f"{sum_by_topic('credits')} AS counts"),
        expr(f"{sum_by_topic('votes')} AS votes"),
        F.sum("fit").alias("fit"),
        F.sum("uses").alias("uses"),
    )
    totals_sql = f"struct(count(*), {sum_by_topic('counts')}, {sum_by_topic('votes')}, sum(fit) / sum(uses))"
    table, (vocab_size, token_totals, post_totals, log_likelihood) = (
        materialize_with_metric(word_stats, expr(totals_sql))
    )
    token_totals = np.add(token_totals, _PRIOR_COUNT * max(vocab_size, 1))
    post_totals = np.add(post_totals, _PRIOR_COUNT)
    return _TopicModel(
        table.select("word", "is_common", "counts"),
        vocab_size,
        token_totals,
        post_totals,
        log_likelihood,
    )


def _merge_similar_topics(model: _TopicModel) -> _TopicModel:
    """Merge near-duplicate topics by the cosine similarity of their word counts.

    These arise when more topics are requested than the corpus contains.
    """
    if not model.size:
        return model
    by_topic = model.table.select("counts", posexplode("counts")).groupBy("pos")
    rows = by_topic.agg(
        *(expr(f"sum(col * counts[{n}])") for n in model.themes)
    ).collect()
    dot_products = np.array(sorted(rows))[:, 1:] + _PRIOR_COUNT**2
    norms = np.sqrt(dot_products.diagonal())
    merge_targets = (
        dot_products >= _TOPIC_MERGE_SIMILARITY * np.outer(norms, norms)
    ).argmax(axis=0)
    group_masks = np.unique(merge_targets)[:, None] == merge_targets
    counts_sql = _sql_array(
        " + ".join(f"counts[{n}]" for n in np.flatnonzero(mask)) for mask in group_masks
    )
    table = model.table.withColumn("counts", expr(counts_sql))
    return _TopicModel(
        table,
        model.size,
        group_masks @ model.words,
        group_masks @ model.posts,
        model.likelihood,
    )


def _get_top_words(model: _TopicModel, priors: np.ndarray) -> list[list[str]]:
    """Return each topic's most salient words: frequent in that topic and rare in the others."""
    word_probs = [model.probability(topic_idx) for topic_idx in model.themes]
    marginal_sql = " + ".join(
        f"{prob} * {prior}D" for prob, prior in zip(word_probs, priors)
    )
    salience_sql = _sql_array(f"{prob} * ln({prob} / overall)" for prob in word_probs)
    salient_words = (
        model.table.withColumn("overall", expr(marginal_sql))
        .selectExpr("word", f"posexplode({salience_sql}) AS (theme, salience)")
        .filter("salience > 0")
    )
    top_words = top_per_group(
        salient_words, ["theme"], [desc("salience"), "word"], NUM_TOP_WORDS, "place"
    )
    rows = sorted(top_words.select("place", "theme", "word").collect())
    return [
        [row.word for row in rows if row.theme == topic_idx]
        for topic_idx in model.themes
    ]


@job
def post_topics(spark: SparkSession, data_dir: str, *, topics: int = 12) -> DataFrame:
    """Fit a topic model and assign a topic to each captured post.

    Returns each original post with its most likely ``topic``, that topic's probability, and the
    topic's most distinctive words.
    """
    posts = latest_posts(
        read_table(spark, data_dir, "captures"),
        lang=language_or_unknown(effective("lang")),
        text=coalesce(effective("full_text"), lit("")),
    )
    return find_topics(posts, topics)
