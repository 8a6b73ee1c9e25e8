"""Mix sources to target weights in fixed-length word blocks, using only Spark SQL.

Planning uses only word counts and indexes. Text is shuffled only when the output needs it.
Within this module, ``pool`` is a non-null encoding of the source name, used as the join key.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil, sqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from postweir.llm.frames import bind_once, hash_range_bucket, text_hash, with_offsets
from postweir.llm.words import word_count
from postweir.operators.skew import SLICES_PER_TASK, join_lookup, get_shuffle_partitions
from postweir.sources.scratch import materialize, materialize_with_metric

_SHUFFLE_ROUNDS = 16


@dataclass(frozen=True)
class MixSettings:
    """Size and layout settings for a mixture."""

    # Target word count of the mixture, as a multiple of the total across all sources.
    total_share: float = 1.0
    # Maximum number of passes over each source.
    max_epochs: int = 3
    block_words: int = 128
    shard_blocks: int = 4096
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A mixture plan that can be read as packed blocks, document excerpts or a usage report."""

    docs: DataFrame
    recipe: MixSettings
    # One row per input row: ``pool``, ``key`` and ``size`` in words.
    sizes: DataFrame
    # One row per ``pool``: ``source``, ``source_size``, ``target`` in words, ``quota`` in blocks.
    sources: DataFrame
    source_count: int
    # One row per ``shard`` and ``slot``: the assigned ``pool``, ``block`` and ``epoch``. The
    # optimizer underestimates this table because it uses the size before the explode, so every
    # join with it hints a sort-merge join to prevent a broadcast.
    slots: DataFrame

    def blocks(self) -> DataFrame:
        """Return the blocks: ``shard``, ``slot``, ``source``, ``epoch``, ``block``, ``tokens``."""
        segments = self._with_texts(self._pieces(), "block")
        ordered_texts = sort_array(collect_list(struct("offset", "text")))["text"]
        tokens = regexp_extract_all(array_join(ordered_texts, " "), lit(r"\S+"), 0)
        packed = segments.groupBy("pool", "block").agg(tokens.alias("tokens"))
        filled_slots = self._with_source(
            self.slots.join(packed.hint("merge"), ["pool", "block"])
        )
        return filled_slots.select(
            "shard", "slot", "source", "epoch", "block", "tokens"
        )

    def excerpts(self) -> DataFrame:
        """Return the sampled text in the input schema, one row per contiguous span and epoch.

        A document sampled in full within an epoch keeps its original text unchanged.
        """
        doc_epoch_cols = ["pool", "key", "size", "offset", "epoch"]
        span_id = col("block") - row_number().over(
            Window.partitionBy(*doc_epoch_cols).orderBy("block")
        )
        spans = (
            self._pieces()
            .join(self.slots.hint("merge"), ["pool", "block"])
            .withColumn("stretch", span_id)
            .groupBy(*doc_epoch_cols, "stretch")
            .agg(F.min("first").alias("first"), F.sum("words").alias("words"))
        )
        excerpt = col("row").withField("text", col("text"))
        return self._with_texts(spans).select(excerpt.alias("row")).select("row.*")

    def usage(self) -> DataFrame:
        """Return each input row's ``size``, sampled word count (``taken``) and source totals."""
        block_usage = self.slots.groupBy("pool", "block").agg(count("*").alias("uses"))
        doc_usage = (
            self._pieces()
            .join(block_usage.hint("merge"), ["pool", "block"], "left")
            .groupBy("pool", "key", "size", "offset")
            .agg(expr("sum(words * coalesce(uses, 0)) AS taken"))
            .drop("offset")
            .unionByName(self.sizes.filter("size = 0").withColumn("taken", col("size")))
        )
        columns = ("key.doc_id", "source", "size", "source_size", "target", "taken")
        return self._with_source(doc_usage).select(*columns)

    def _with_source(self, df: DataFrame) -> DataFrame:
        return join_lookup(df, self.sources, ["pool"], lookup_rows=self.source_count)

    def _pieces(self) -> DataFrame:
        """Assign documents cumulative offsets per source and split them at block boundaries."""
        block_size = self.recipe.block_words
        sort_key = xxhash64(lit(self.recipe.seed), "key")
        non_empty = self.sizes.filter("size > 0")
        doc_offsets = with_offsets(
            non_empty,
            col("size"),
            ["pool"],
            hash_range_bucket(non_empty, sort_key),
            [sort_key, "key"],
        )
        block_expr = f"explode(sequence(offset DIV {block_size}, (offset + size - 1) DIV {block_size}))"
        return (
            doc_offsets.withColumn("block", expr(block_expr))
            .withColumn("first", expr(f"greatest(block * {block_size} - offset, 0)"))
            .withColumn(
                "words",
                expr(f"least((block + 1) * {block_size} - offset, size) - first"),
            )
        )

    def _with_texts(self, segments: DataFrame, *extra_cols: str) -> DataFrame:
        """Add each segment's ``text`` and its document's ``row``, tokenizing each text once."""
        keyed_docs = self.docs.select(
            _source_sort_key(), _document_key(), struct("*").alias("row")
        )
        segments_by_doc = segments.groupBy("pool", "key", "size", "offset").agg(
            collect_list(struct("first", "words", *extra_cols)).alias("pieces")
        )
        needs_split = array_min("pieces.words") < col("size")
        spaced_words = when(
            needs_split, regexp_extract_all("row.text", lit(r"\S+\s*"), 0)
        )
        slice_expr = "array_join(slice(spaced_words, first + 1, words), '')"
        return (
            segments_by_doc.join(
                keyed_docs.dropDuplicates(["pool", "key"]), ["pool", "key"]
            )
            .withColumn("spaced_words", spaced_words)
            .select("pool", "size", "offset", "row", "spaced_words", inline("pieces"))
            .withColumn("text", expr(f"IF(words = size, row.text, {slice_expr})"))
        )


def mix_sources(
    docs: DataFrame, weights: DataFrame, recipe: MixSettings = MixSettings()
) -> Mixture:
    """Plan a mixture of ``docs`` that samples each ``source`` in proportion to its ``weight``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed
    to the other sources by weight. Its words are packed into blocks; only the last may be partial.
    Each shard samples a slot count per source, and each source's blocks are permuted again in
    every epoch. The sampled word count of a source differs from its target by less than one block.

    Null is treated as a regular source. Sources without a positive weight and texts without words
    contribute nothing. Duplicate rows are retained. The result is deterministic for the same rows
    and recipe, regardless of row order or partitioning. Empty input produces an empty mixture.
    """
    sizes = materialize(
        docs.select(
            _source_sort_key(), _document_key(), word_count("text").alias("size")
        )
    )
    sources, source_count = _allocate_quotas(sizes, weights, recipe)
    return Mixture(
        docs,
        recipe,
        sizes,
        sources,
        source_count,
        _fill_slots(sources, source_count, recipe),
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` to the sources round-robin, in code point order with nulls last."""
    sources = docs.select("source").distinct().select("source", _source_sort_key())
    partitioned = materialize(
        sources.repartitionByRange("pool").withColumn("part", spark_partition_id())
    )
    ranked = with_offsets(partitioned, lit(1), [], col("part"), ["pool"])
    weight = lit(list(weights))[(col("offset") % len(weights)).cast("int")]
    return ranked.select("source", weight.alias("weight"))


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Apply a pseudorandom permutation of ``[0, size)`` without a lookup table or a sort.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round pairs up the indexes,
    and a hash that is the same for both members of a pair decides whether they are swapped.
    """

    def swap_or_not(position: Column, round_num: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_num), size) - position, size)
        swap_hash = xxhash64(key, round_num, greatest(position, partner))
        return when(swap_hash < 0, partner).otherwise(position)

    return aggregate(sequence(lit(1), lit(_SHUFFLE_ROUNDS)), index, swap_or_not)


def _source_sort_key() -> Column:
    """Return a non-null key that preserves the sort order of ``source``, with nulls last."""
    return expr("coalesce('+' || string(source), '-') AS pool")


def _document_key() -> Column:
    return struct("doc_id", text_hash().alias("text")).alias("key")


def _allocate_quotas(
    sizes: DataFrame, weights: DataFrame, recipe: MixSettings
) -> tuple[DataFrame, int]:
    source_weights = weights.groupBy(_source_sort_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources, (source_count, total_words) = materialize_with_metric(
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left")
        .withColumn("weight", greatest("weight", lit(0.0)))
        .withColumn("source", expr("IF(pool = '-', NULL, substring(pool, 2))")),
        expr("struct(count(*), coalesce(sum(source_size), 0))"),
    )
    max_words = col("source_size") * recipe.max_epochs
    scale = _words_per_weight(sources, max_words, total_words * recipe.total_share)
    block_size = recipe.block_words
    remainder_expr = (
        f"least(bigint(round((target - epochs * source_size) / {block_size})), blocks)"
    )
    quotas = (
        sources.withColumn("target", least(col("weight") * scale, max_words))
        .withColumn(
            "blocks", expr(f"(source_size + {block_size - 1}) DIV {block_size}")
        )
        .withColumn("epochs", expr("floor(target / greatest(source_size, 1))"))
        .withColumn("quota", expr(f"epochs * blocks + {remainder_expr}"))
    )
    return quotas, source_count


def _words_per_weight(
    sources: DataFrame, max_words: Column, target_words: float
) -> float:
    """Find the words per unit weight by water-filling, so uncapped sources absorb the excess."""
    scale, prev_capped_count = 0.0, None
    while True:
        is_capped = col("weight") * scale > max_words
        capped_count, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, max_words).otherwise(0)),
            # Sum as decimals so the total does not depend on row order.
            F.sum(when(~is_capped, col("weight").cast("decimal(38, 18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return scale
        scale = max(scale, (target_words - capped_words) / float(uncapped_weight))
        prev_capped_count = capped_count


def _fill_slots(
    sources: DataFrame, source_count: int, recipe: MixSettings
) -> DataFrame:
    """Assign blocks to the sampled slots in shard order until each source's quota is exhausted.

    Unconstrained sampling would miss each quota by about its square root and violate the epoch cap.
    Draws beyond a quota are therefore discarded, and any unused quota goes to overflow shards.
    """
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = ceil(total_blocks / recipe.shard_blocks)
    num_overflow_shards = max(
        1, round(sqrt(total_blocks * source_count) / 2 / recipe.shard_blocks)
    )
    draws = _multinomial_counts(
        sources, source_count, total_blocks, recipe
    ).unionByName(
        sources.selectExpr("pool", f"{num_shards}L AS shard", "quota AS count")
    )
    num_partitions = get_shuffle_partitions(sources)
    shard_bucket = expr(
        f"shard DIV {num_shards // (SLICES_PER_TASK * num_partitions) + 1}"
    )
    draw_offsets = with_offsets(
        materialize(draws), col("count"), ["pool"], shard_bucket, ["shard"]
    )
    assignments = (
        join_lookup(draw_offsets, sources, ["pool"], lookup_rows=source_count)
        .filter("offset < quota")
        .repartition(num_partitions, "pool", "shard")
        .withColumn(
            "turn", expr("explode(sequence(offset, least(offset + count, quota) - 1))")
        )
        .withColumns({"epoch": expr("turn DIV blocks"), "place": expr("turn % blocks")})
    )

    # Keep a trailing partial block last, so that a partial epoch contains only full blocks.
    position = col("place")
    num_full_blocks = expr(f"source_size DIV {recipe.block_words}")
    permuted = bind_once(
        xxhash64(lit(recipe.seed), "pool", "epoch"),
        lambda key: permute_index(position, num_full_blocks, key),
    )
    draw_hash = xxhash64(lit(recipe.seed), "turn", "pool")
    overflow_offset = when(
        col("shard") == num_shards, pmod(draw_hash, lit(num_overflow_shards))
    ).otherwise(0)
    slot = (
        row_number().over(
            Window.partitionBy("shard").orderBy(draw_hash, "pool", "turn")
        )
        - 1
    )
    return assignments.withColumn("shard", col("shard") + overflow_offset).select(
        *("shard", slot.alias("slot"), "pool", "epoch"),
        when(position < num_full_blocks, permuted).otherwise(position).alias("block"),
    )


def _multinomial_counts(
    sources: DataFrame, source_count: int, total_blocks: int, recipe: MixSettings
) -> DataFrame:
    """Sample a source for each slot, weighted by quota, and count by ``shard`` and ``pool``.

    Each slot independently draws an integer ``ticket`` below ``total_blocks``, and each source
    covers a range of these values. The ranges are binned, with about one bin (``cell``) per source,
    so that the range join can run as an equi-join.
    """
    bin_size = total_blocks // max(source_count, 1) + 1
    sort_key = xxhash64("pool")
    source_ranges = with_offsets(
        sources.filter("quota > 0"),
        col("quota"),
        [],
        hash_range_bucket(sources, sort_key),
        [sort_key, "pool"],
    ).selectExpr(
        *("pool", "offset", "quota"),
        f"explode(sequence(offset DIV {bin_size}, (offset + quota - 1) DIV {bin_size})) AS cell",
    )
    draws = sources.sparkSession.range(total_blocks).selectExpr(
        f"id DIV {recipe.shard_blocks} AS shard",
        f"pmod(xxhash64({recipe.seed}, id), {max(total_blocks, 1)}) AS ticket",
        f"ticket DIV {bin_size} AS cell",
    )
    return (
        join_lookup(draws, source_ranges, ["cell"], lookup_rows=2 * source_count)
        .filter("ticket >= offset AND ticket < offset + quota")
        .groupBy("pool", "shard")
        .count()
    )
