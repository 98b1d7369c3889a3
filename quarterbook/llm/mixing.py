"""Temperature-based data mixing: compute per-source token budgets, then sample and order the documents.

A source with a fraction p of all tokens gets a weight proportional to p ** exponent. An exponent of 1
keeps the natural distribution, and 0 weights all sources equally at the cost of upsampling small ones.
Only built-in Spark functions are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    explode,
    expr,
    least,
    lit,
    pmod,
    regexp_count,
    sequence,
    sqrt,
    transform,
    xxhash64,
)

from quarterbook.functions.sql import aliased_columns
from quarterbook.operators.joins import Lookup, join_lookup, build_sized_lookup
from quarterbook.sources.workspace import ScratchFolder

# Each pass over the sources evaluates every midpoint that this many bisection steps could need.
_BISECTIONS_PER_PASS = 7
_SEARCH_PASSES = 3

# Floating-point tolerance, so a target that is met exactly passes regardless of summation order.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class MixtureConfig:
    """Entropy target, repetition limit and token budget for a data mixture.

    `entropy` is the minimum entropy of the weights, relative to a uniform distribution. `max_epochs` caps
    the number of passes over any source and takes precedence if the two conflict, so `entropy=1` gives
    the most uniform mixture within the repetition limit. `budget_tokens` is the size of the mixture and
    defaults to the size of the corpus.
    """

    entropy: float = 0.95
    max_epochs: float = 4.0
    budget_tokens: int | None = None


def compute_source_weights(
    token_counts: DataFrame, target: MixtureConfig = MixtureConfig()
) -> DataFrame:
    """Compute the exponent, weight and budget of each non-empty source in a materialised (source, tokens) table.

    Uses the largest exponent in [0, 1] that meets the entropy target or, if that exceeds `max_epochs`, the
    smallest that does not. Entropy and repetition both decrease with the exponent, so it is found by
    bisection. Sources are never collected to the driver. Raises ValueError if even the natural
    distribution cannot fill the budget within `max_epochs`.
    """
    sources = token_counts.filter("tokens > 0").select("source", "tokens")
    (total_tokens,) = sources.agg(F.sum("tokens")).first()
    if total_tokens is None:
        return sources.select(
            "*", *aliased_columns(exponent="1D", weight="0D", budget="0L")
        )
    budget = total_tokens if target.budget_tokens is None else target.budget_tokens
    if budget > target.max_epochs * total_tokens:
        raise ValueError(
            f"{budget} tokens cannot be drawn from {total_tokens} in {target.max_epochs} epochs"
        )

    def exceeds_max_epochs(point: Row) -> bool:
        return budget * point.top_rate > target.max_epochs + _TOLERANCE

    def should_increase_exponent(point: Row) -> bool:
        return (
            point.entropy + _TOLERANCE >= target.entropy * point.greatest_entropy
            or exceeds_max_epochs(point)
        )

    low, high = 0.0, 1.0
    for _ in range(_SEARCH_PASSES):
        points = _evaluate_exponents(sources, low, high)
        while len(points) > 2:
            middle = len(points) // 2
            points = (
                points[middle:]
                if should_increase_exponent(points[middle])
                else points[: middle + 1]
            )
        low, high = (point.exponent for point in points)
    best_point = (
        points[1]
        if should_increase_exponent(points[1]) or exceeds_max_epochs(points[0])
        else points[0]
    )
    weight = F.pow("tokens", best_point.exponent) / best_point.mass
    source_budget = least(
        F.round(weight * budget), col("tokens") * target.max_epochs
    ).cast("long")
    return sources.withColumns(
        {
            "exponent": lit(best_point.exponent),
            "weight": weight,
            "budget": source_budget,
        }
    )


def _evaluate_exponents(sources: DataFrame, low: float, high: float) -> list[Row]:
    """Compute the normalising constant, entropy and maximum weight per token at evenly spaced exponents."""
    num_intervals = 2**_BISECTIONS_PER_PASS
    exponents = transform(
        sequence(lit(0), lit(num_intervals)),
        lambda i: low + i * ((high - low) / num_intervals),
    )
    powers = sources.withColumn("exponent", explode(exponents)).withColumn(
        "power", F.pow("tokens", "exponent")
    )
    metrics = aliased_columns(
        mass="sum(power)",
        entropy="ln(sum(power)) - sum(power * ln(power)) / sum(power)",
        greatest_entropy="ln(count(*))",
        top_rate="max(power / tokens) / sum(power)",
    )
    return sorted(powers.groupBy("exponent").agg(*metrics).collect())


def mix_sources(
    docs: DataFrame, target: MixtureConfig = MixtureConfig(), seed: int = 42
) -> DataFrame:
    """Return each row of `docs` once per time it is sampled, with the following columns added or replaced.

    - n_tokens: word count, splitting on ASCII whitespace
    - exponent, source_weight, source_budget: from `compute_source_weights`
    - epoch, block: the zero-based pass over the source, and the block that contains the document
    - token_offset: cumulative tokens sampled from the source before this row
    - progress: token_offset / source_budget; sorting by it interleaves the sources according to their weights

    A source's n documents are hashed into about sqrt(n) blocks, which keeps both block size and block
    count small, even for a skewed source with a third of the corpus. Each epoch uses a new permutation
    of the blocks, and documents are sampled whole as long as they start within the budget.
    The rows are shuffled once, by block.

    A null source is treated as a separate source. Null and empty texts have no tokens and are never sampled.
    Duplicate rows and rows with a null ID are treated as ordinary documents. The result depends on the seed,
    but not on the order or partitioning of the input.
    """
    scratch = ScratchFolder(docs.sparkSession)
    docs_with_blocks = _assign_blocks(docs, seed, scratch)
    blocks = docs_with_blocks.groupBy("source", "block").agg(
        F.sum("n_tokens").alias("block_tokens")
    )
    blocks = scratch.keep(blocks.filter("block_tokens > 0"))
    source_totals = build_sized_lookup(
        scratch.keep(
            blocks.groupBy("source").agg(F.sum("block_tokens").alias("tokens"))
        )
    )
    weights = Lookup(
        compute_source_weights(source_totals.rows, target), source_totals.is_small
    )
    block_schedule = _schedule_block_epochs(
        join_lookup(blocks, weights, ["source"]), seed
    )

    block_window = Window.partitionBy("source", "block").orderBy("place", "n_tokens")
    cumulative_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    docs_with_offsets = docs_with_blocks.withColumn(
        "within_block", F.sum("n_tokens").over(cumulative_window) - col("n_tokens")
    )
    # Join on the window's partition keys so the window and the join share one shuffle.
    candidates = docs_with_offsets.join(block_schedule, ["source", "block"]).withColumn(
        "token_offset", expr("block_offset + within_block")
    )
    added_columns = {
        **{
            name: name
            for name in ("n_tokens", "exponent", "epoch", "block", "token_offset")
        },
        "source_weight": "weight",
        "source_budget": "budget",
        "progress": "token_offset / budget",
    }
    passthrough_columns = [
        col(alias).alias(name)
        for alias, name in _build_column_aliases(docs).items()
        if name.lower() not in added_columns
    ]
    return candidates.filter("n_tokens > 0 AND token_offset < budget").select(
        *passthrough_columns, *aliased_columns(added_columns)
    )


def _build_column_aliases(docs: DataFrame) -> dict[str, str]:
    """Map positional aliases to column names, avoiding collisions while still allowing pruning before the shuffle."""
    return {f"column_{index}": name for index, name in enumerate(docs.columns)}


def _assign_blocks(docs: DataFrame, seed: int, scratch: ScratchFolder) -> DataFrame:
    """Add a non-null source key, n_tokens, block and a pseudorandom sort key (`place`) to each row."""
    source_key = coalesce(
        concat(lit("="), col("source").cast("string")), lit("")
    ).alias("source")
    source_counts = build_sized_lookup(scratch.keep(docs.groupBy(source_key).count()))
    token_count = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("long")
    keyed_docs = docs.select(
        "*", source_key, token_count, xxhash64(lit(seed), "doc_id", "text")
    )
    keyed_docs = keyed_docs.toDF(
        *_build_column_aliases(docs), "source", "n_tokens", "place"
    )
    docs_with_counts = join_lookup(
        keyed_docs, source_counts, ["source"], counts=source_counts.rows
    )
    return docs_with_counts.withColumn(
        "block", pmod("place", ceil(sqrt("count")))
    ).drop("count")


def _schedule_block_epochs(weighted_blocks: DataFrame, seed: int) -> DataFrame:
    """Return every (block, epoch) that starts within its source's budget, with its starting token offset."""
    block_epochs = weighted_blocks.selectExpr(
        "*", "explode(sequence(0, CAST(budget DIV tokens AS int))) AS epoch"
    )
    sort_key = xxhash64(lit(seed), "source", "epoch", "block")
    epoch_window = Window.partitionBy("source", "epoch").orderBy(sort_key, "block")
    offset = (
        col("epoch") * col("tokens")
        + F.sum("block_tokens").over(epoch_window)
        - col("block_tokens")
    )
    return block_epochs.withColumn("block_offset", offset).filter(
        "block_offset < budget"
    )
