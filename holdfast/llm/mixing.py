"""Mix sources to target weights by capped water-filling, using only DataFrame functions.

Each source's target word count is its weight times a shared scale factor, capped at a maximum
number of epochs. The factor increases until the other sources cover the shortfall of the capped
ones. A source then contributes every document once per full epoch, plus a seeded sample for the
partial epoch.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    least,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    octet_length,
    sequence,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
)

from holdfast.functions.draws import seeded_hash
from holdfast.llm.columns import document_key
from holdfast.llm.words import word_count
from holdfast.operators.reshaping import get_unused_column_name
from holdfast.operators.skew import salt, salted_join, salt_bitmask
from holdfast.settings import SEED
from holdfast.sources.scratch import materialise

# Broadcast threshold for the plan, estimated per source as its name length plus `_PLAN_ROW_BYTES`.
BROADCAST_BYTES = 32 << 20
_PLAN_ROW_BYTES = 128
# Sampling thresholds are found one hash digit at a time, so no window partition exceeds 256 rows.
_DRAW_BITS = 32
_DIGIT_BITS = 8

type Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = SEED,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Add each row's `size` in words, its `source_size`, the source's `target`, and its `copies`.

    `weights` is either a mapping from source to weight (unlisted sources get 0) or a sequence that
    is cycled over the sources in code point order, nulls last. `budget` is the output size as a
    multiple of the total input size. If it exceeds the caps, every weighted source is at its cap.

    Documents are never split, so a source can miss its target by up to half the size of the
    documents sharing one sampling hash: usually half a document. The hash depends only on the seed
    and id. Null is treated as a source, null texts have no words, and a source with no words
    contributes nothing. Duplicate rows are all counted and get the same number of copies. Empty
    input returns no rows, and output columns overwrite existing ones of the same name. Counting the
    words of a long text needs about ten times its size in memory.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or not all(
        0 <= number < math.inf for number in (*values, budget, max_epochs)
    ):
        raise ValueError(
            "weights, budget and epochs must be given, finite and not negative"
        )
    key_hash = seeded_hash("mix", document_key(id_column, text_column), seed=seed)
    sample_hash = shiftrightunsigned(key_hash, 64 - _DRAW_BITS)
    # Wrap the source in a struct to make the join key null-safe.
    source = struct(col(source_column).cast("string").alias("name"))
    size = word_count(text_column)
    doc_sizes = materialise(
        docs.select(
            source.alias("source"), sample_hash.alias("draw"), size.alias("size")
        )
    )

    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), salt_bitmask(salt("draw"))
    )
    sources = materialise(_with_source_weights(sources, weights))
    row_bytes = coalesce(octet_length("source.name"), lit(0)) + _PLAN_ROW_BYTES
    total_words, plan_bytes = sources.agg(
        F.sum("source_size"), F.sum(row_bytes)
    ).first()
    cap = col("source_size") * float(max_epochs)
    target = least(
        col("weight")
        * _solve_words_per_weight(sources, cap, budget * (total_words or 0)),
        cap,
    )
    epochs = coalesce(floor(try_divide(target, "source_size")), lit(0))
    sources = sources.withColumns({"target": target, "epochs": epochs})

    join_key = get_unused_column_name(docs, "source")
    plan_column = get_unused_column_name(docs, "plan")
    plan = sources.join(
        _sampling_thresholds(doc_sizes, sources), "source", "left"
    ).select(
        col("source").alias(join_key),
        struct("source_size", "target", "epochs", "cut").alias(plan_column),
        "salts",
    )
    if (plan_bytes or 0) <= BROADCAST_BYTES:
        planned = docs.join(
            broadcast(materialise(plan.drop("salts"))), source == col(join_key)
        )
    else:
        planned = salted_join(docs, salt(sample_hash), plan, [source == col(join_key)])
    source_plan = col(plan_column)
    output_columns = {
        "size": size,
        "source_size": source_plan["source_size"],
        "target": source_plan["target"],
        "copies": source_plan["epochs"]
        + when(sample_hash < source_plan["cut"], 1).otherwise(0),
    }
    return planned.withColumns(output_columns).drop(join_key, plan_column)


def repeat_copies(planned: DataFrame) -> DataFrame:
    """Explode the output of `plan_mix` into one row per copy, with a zero-based `epoch`."""
    epochs = sequence(lit(0), col("copies") - 1)
    return planned.withColumn("epoch", explode(when(col("copies") > 0, epochs)))


def _with_source_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    """Add each source's `weight`."""
    name = col("source.name")
    if isinstance(weights, Mapping):
        by_name = {
            key: float(weight) for key, weight in weights.items() if key is not None
        }
        lookup = map_from_arrays(lit(list(by_name)), lit(list(by_name.values())))
        mapped_weight = try_element_at(lookup.cast("map<string,double>"), name)
        default_weight = when(name.isNull(), float(weights.get(None, 0))).otherwise(0.0)
        return sources.withColumn("weight", coalesce(mapped_weight, default_weight))

    # There may be millions of sources, so number them per sorted partition, not in a global window.
    position = {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    ordered = materialise(sources.orderBy(name.asc_nulls_last()).withColumns(position))
    partitions = ordered.groupBy("slice").agg(
        F.max("place").alias("last"), count("*").alias("rows")
    )
    offset = F.sum("rows").over(Window.orderBy("slice")) - col("last") - 1
    numbered = ordered.join(partitions.select("slice", offset.alias("shift")), "slice")
    weight_idx = ((col("place") + col("shift")) % len(weights)).cast("int")
    weight = get(lit([float(weight) for weight in weights]), weight_idx)
    return numbered.select(*sources.columns, weight.alias("weight"))


def _solve_words_per_weight(sources: DataFrame, cap: Column, budget: float) -> float:
    """Return words per unit weight, redistributing the budget until no more sources are capped."""
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight > cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return words_per_weight
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _sampling_thresholds(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the exclusive hash threshold (`cut`) that best fills each source's partial epoch."""
    remaining_words = col("target") - col("epochs") * col("source_size")
    boundary = sources.select("source", remaining_words.alias("missing")).where(
        "missing > 0"
    )
    for shift in reversed(range(0, _DRAW_BITS, _DIGIT_BITS)):
        doc_sizes = doc_sizes.withColumn("bin", shiftright("draw", shift))
        bins = doc_sizes.groupBy("source", "bin").agg(F.sum("size").alias("words"))
        boundary = materialise(
            _first_overflow_bins(
                bins.join(boundary.select("source", "missing"), "source")
            )
        )
        if shift:
            doc_sizes = materialise(
                doc_sizes.join(boundary, ["source", "bin"], "left_semi")
            )
    round_up = (2 * col("missing") >= col("words")).cast("long")
    return boundary.select("source", (col("bin") + round_up).alias("cut"))


def _first_overflow_bins(bins: DataFrame) -> DataFrame:
    """Return each source's first `bin` where the running total of `words` exceeds `missing`."""
    preceding_words = F.sum("words").over(
        Window.partitionBy("source").orderBy("bin")
    ) - col("words")
    remaining = bins.withColumn("missing", col("missing") - preceding_words)
    return remaining.where("missing >= 0 AND missing < words")
