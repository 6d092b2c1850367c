"""Mix data sources according to target weights, with exact word counts.

Each document gets a pseudorandom hash key. A source contributes as many full epochs as its budget allows,
then documents in key order until the budget is met. Only keys and sizes are sorted. This produces one
cutoff per source, which each document is compared against without sorting the text.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from wayledger.llm.rows import (
    WORD_PATTERN,
    pack_rows,
    unpack_rows,
    text_or_empty,
    word_count,
)
from wayledger.llm.storage import materialize_and_clean_shuffles

# Approximate maximum rows per key range. Keys are uniformly distributed, so equal-width ranges are balanced.
RANGE_ROWS = 250_000
MIN_RANGES = 256


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    total_words: int | None = None,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `size` in words, its `source_size`, its source's `target`, and the word count `taken` from it.

    `total_words` (default: the corpus size) is allocated across sources by the (source, weight) rows in `weights`.
    Each target is capped at `max_epochs` times the source size, and the excess is redistributed by weight. Within
    a source, `taken` includes repeats and sums to the target rounded to an integer.

    A null source is treated like any other. Sources without a positive weight contribute nothing, and duplicate
    entries in `weights` are summed. Null text has zero words. Duplicate rows share a key; if it is the cutoff key,
    the remaining words are split evenly and the source falls short by less than one word per duplicate. Empty
    input gives empty output. Other columns are preserved unless they share a name with an output column.
    """
    key = shiftrightunsigned(xxhash64(lit(seed), "doc_id", text_or_empty()), 1)
    # Wrap the source in a struct to make the join key null-safe.
    keyed = pack_rows(
        docs, origin=struct(col("source").alias("name")), key=key, size=word_count()
    )
    sizes = materialize_and_clean_shuffles(keyed.drop("row"), "mix-sizes")
    budgets = _compute_budgets(sizes, weights, total_words, max_epochs)
    cutoffs = materialize_and_clean_shuffles(
        budgets.join(_find_cutoffs(sizes, budgets), "origin", "left"), "mix-cuts"
    )

    key, size = col("key"), col("size")
    words_at_cutoff = when(
        key == col("cut_key"), least(size, col("cut_words"))
    ).otherwise(0)
    words_taken = col("epochs") * size + when(key < col("cut_key"), size).otherwise(
        words_at_cutoff
    )
    plan = keyed.join(cutoffs, "origin")
    return unpack_rows(
        plan,
        size=size,
        source_size=col("source_size"),
        target=col("target"),
        taken=words_taken,
    )


def apply_mix(plan: DataFrame) -> DataFrame:
    """Expand a mix plan into one row per document for each zero-based `epoch` in which it contributes words.

    The text at a source's cutoff is truncated after the last word taken. Documents contributing no words are dropped.
    """
    epochs = explode(sequence(lit(0), expr("(taken - 1) div size").cast("int")))
    exploded = pack_rows(plan.filter(col("taken") > 0), epoch=epochs)
    remaining_words = col("row.taken") - col("epoch") * col("row.size")
    text = col("row.text")
    words_with_whitespace = regexp_extract_all(
        text, lit(rf"\G[\x20\x09-\x0D]*{WORD_PATTERN}"), 0
    )
    truncated = array_join(
        F.slice(words_with_whitespace, 1, remaining_words.cast("int")), ""
    )
    text = when(remaining_words < col("row.size"), truncated).otherwise(text)
    return unpack_rows(
        exploded.withColumn("row", col("row").withField("text", text)),
        epoch=col("epoch"),
    )


def _compute_budgets(
    sizes: DataFrame, weights: DataFrame, total_words: int | None, max_epochs: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full `epochs` and leftover words (`remain`)."""
    weights_by_source = weights.groupBy(
        struct(col("source").alias("name")).alias("origin")
    )
    positive_weights = weights_by_source.agg(
        F.sum("weight").cast("double").alias("weight")
    ).filter("weight > 0 AND NOT isnan(weight)")
    sources = (
        sizes.groupBy("origin")
        .agg(F.sum("size").alias("source_size"))
        .join(positive_weights, "origin", "left")
    )
    sources = materialize_and_clean_shuffles(
        sources.fillna({"weight": 0}).withColumn(
            "most", max_epochs * col("source_size")
        ),
        "mix-sources",
    )

    if total_words is None:
        total_words = sources.agg(F.sum("source_size")).first()[0] or 0
    target = least(
        col("weight") * _solve_words_per_weight(sources, total_words),
        col("most").cast("double"),
    )
    budgets = sources.withColumns(
        {"target": target, "budget": F.round(target).cast("long")}
    )
    return budgets.selectExpr(
        "origin",
        "source_size",
        "target",
        "budget div greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS remain",
    )


def _solve_words_per_weight(sources: DataFrame, total_words: int) -> float:
    """Find the words per unit weight, raising the rate until uncapped sources cover the shortfall of capped ones."""
    rate = 0.0
    while True:
        is_capped = col("most") < rate * col("weight")
        capped_words, uncapped_weight = sources.agg(
            F.sum(when(is_capped, col("most")).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (next_rate := (total_words - capped_words) / uncapped_weight) <= rate
        ):
            return rate
        rate = next_rate


def _find_cutoffs(sizes: DataFrame, budgets: DataFrame) -> DataFrame:
    """For each source with a partial epoch, find the cutoff key and the words to take from each row with that key."""
    key_totals = sizes.groupBy("origin", "key").agg(
        F.sum("size").alias("size"), count("*").alias("copies")
    )
    key_range = expr(
        f"key div {2**63 // max(MIN_RANGES, sizes.count() // RANGE_ROWS)}"
    ).alias("key_range")

    range_sizes = sizes.groupBy("origin", key_range).agg(F.sum("size").alias("size"))
    words_before_range = F.sum("size").over(
        Window.partitionBy("origin").orderBy("key_range")
    ) - col("size")
    ranges = range_sizes.withColumn("before", words_before_range).join(
        budgets, "origin"
    )
    ranges = ranges.select(
        "origin", "key_range", (col("remain") - col("before")).alias("remain")
    )

    words_before_key = F.sum("size").over(
        Window.partitionBy("origin", "key_range").orderBy("key")
    ) - col("size")
    running_totals = (
        key_totals.select("*", key_range)
        .withColumn("before", words_before_key)
        .join(ranges, ["origin", "key_range"])
    )
    cutoffs = running_totals.filter("before < remain AND remain <= before + size")
    return cutoffs.selectExpr(
        "origin", "key AS cut_key", "(remain - before) div copies AS cut_words"
    )
