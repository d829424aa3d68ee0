"""Learning machine types from flowcell ids, to suggest a type for an unknown instrument.

Each kind of machine takes its own kind of flowcell, whose ids share a layout and their outer
characters. The model is a back-off classifier: it counts the types seen with each of four ever
coarser patterns of an id and answers with the commonest type of the finest pattern that has enough
examples. Training is one aggregation, the model is a table, and neither depends on row order.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    get,
    left,
    lit,
    md5,
    min_by,
    posexplode,
    regexp_replace,
    right,
    struct,
    when,
)

from seqlake.operators.machine_types import MachineTypes
from seqlake.operators.provenance import get_flowcell_headers
from seqlake.operators.skew import skew_safe_lookup

# Minimum number of training examples per pattern, from the most to the least specific level.
_MIN_EXAMPLES = (5, 1, 1, 1)


def build_flowcell_examples(heads: DataFrame, machine_types: MachineTypes) -> DataFrame:
    """Return distinct (instrument, flowcell) pairs with `known_type` and `held_out`.

    The holdout set contains all pairs with an unknown instrument and 3/16 of the rest, selected
    by a hash of the flowcell id.
    """
    pairs = get_flowcell_headers(heads).select("instrument", "flowcell_id").distinct()
    is_held_out = col("known_type").isNull() | (md5("flowcell_id") < "3")
    labelled_pairs = machine_types.with_type(pairs, col("instrument"), "known_type")
    return labelled_pairs.withColumn("held_out", is_held_out)


def train(examples: DataFrame) -> DataFrame:
    """Fit one `predicted_type` per pattern with enough examples, excluding the holdout set."""
    most_frequent_first = struct(-col("count"), "known_type")
    return (
        examples.filter(~col("held_out"))
        .select("known_type", _explode_patterns(col("flowcell_id")))
        .groupBy("level", "pattern", "known_type")
        .count()
        .groupBy("level", "pattern")
        .agg(
            min_by("known_type", most_frequent_first).alias("predicted_type"),
            F.sum("count").alias("n_examples"),
        )
        .filter(col("n_examples") >= get(lit(list(_MIN_EXAMPLES)), "level"))
    )


def predict(model: DataFrame, flowcells: DataFrame) -> DataFrame:
    """Add `predicted_type` to `flowcells`, whose rows must be distinct and have a `flowcell_id`."""
    candidates = flowcells.select("*", _explode_patterns(col("flowcell_id")))
    matched_level = when(col("predicted_type").isNotNull(), col("level"))
    return (
        skew_safe_lookup(candidates, model, ["level", "pattern"])
        .groupBy(*flowcells.columns)
        .agg(min_by("predicted_type", matched_level).alias("predicted_type"))
    )


def accuracy(predictions: DataFrame) -> DataFrame:
    """Compute accuracy per `known_type`, plus an overall row where `known_type` is null."""
    is_correct = col("known_type").eqNullSafe(col("predicted_type")).cast("int")
    return (
        predictions.filter(col("known_type").isNotNull())
        .withColumn("is_right", is_correct)
        .rollup("known_type")
        .agg(count("*").alias("n_examples"), avg("is_right").alias("accuracy"))
    )


def _explode_patterns(flowcell_id: Column) -> Column:
    """Explode a flowcell id into one row per back-off `level`, with its `pattern` at that level."""
    format_mask = regexp_replace(flowcell_id, "[0-9A-Za-z]", "x")
    prefix = left(flowcell_id, lit(1))
    patterns = array(
        concat(prefix, format_mask, right(flowcell_id, lit(3))),
        concat(prefix, right(flowcell_id, lit(1))),
        concat(prefix, format_mask),
        lit(""),
    )
    return posexplode(patterns).alias("level", "pattern")
