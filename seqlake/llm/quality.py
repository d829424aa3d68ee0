"""Quality filters with cutoffs calibrated on labelled holdouts, using only DataFrame functions.

`compute_quality_metrics` adds the metrics, `calibrate_cutoffs` selects cutoffs per stratum, and
`apply_cutoffs` applies them. Calibration follows Learn then Test (Angelopoulos et al., 2021).
"""

import math
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_max,
    bool_or,
    ceil,
    col,
    collect_list,
    concat_ws,
    element_at,
    exp,
    factorial,
    flatten,
    floor,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ln,
    octet_length,
    posexplode,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from seqlake.llm.texts import WORD_PATTERN, text_or_empty, extract_words
from seqlake.operators.frames import let, unique_column_name, with_columns_once
from seqlake.operators.skew import skew_safe_lookup, broadcast_lookup_if_small
from seqlake.workspace import materialize

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Maps a rule name to (signal SQL expression, default cutoff). A higher signal means lower quality.
Rules = Mapping[str, tuple[str, float]]
RULES: Rules = {
    "symbols_per_word": ("try_divide(n_symbols, n_words)", 0.1),
    "repeated_lines_per_word": ("try_divide(n_dup_lines, n_words)", 0.02),
    "repeated_word_share": ("try_divide(n_repeat_words, n_words)", 0.3),
    "characters_per_word": ("try_divide(word_chars, n_words)", 10.0),
    "words_per_character": ("try_divide(n_words, word_chars)", 1 / 3),
}
# Candidate multipliers for the default cutoffs during calibration, from 1/4 to 64.
SCALES = tuple(2 ** (step / 4) for step in range(-8, 25))

# A text is smaller than 2 GB, so any word position fits in this many bits.
_POSITION_BITS = 30


def compute_quality_metrics(documents: DataFrame) -> DataFrame:
    """Add the `MEASURES` columns and the `base_failed` flag, without a shuffle.

    `word_chars` counts code points in words, and `n_symbols` counts the characters `#*$%&|<>`.
    `n_dup_lines` counts lines that contain a word and duplicate an earlier line. `n_repeat_words`
    counts words covered by a repeated word trigram. `base_failed` flags text that is too short or
    too repetitive, regardless of the labels. Null or empty text gets zero counts and fails.
    """
    text = text_or_empty()
    words_col = unique_column_name("_words", documents)
    trigrams_col = unique_column_name("_windows", documents)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    metric_exprs = (
        size(words_col),
        length(array_join(words_col, "")),
        octet_length(text) - octet_length(regexp_replace(text, "[#*$%&|<>]+", "")),
        let(sort_array(lines), _count_repeats),
        _count_repeat_words(col(words_col), col(trigrams_col)),
    )
    metric_columns = {
        name: expr.cast("bigint") for name, expr in zip(MEASURES, metric_exprs)
    }
    # Sort outside a lambda so that the sort uses codegen and operates on primitive values.
    tokenized = documents.drop(*MEASURES).withColumn(words_col, extract_words(text))
    tokenized = tokenized.withColumn(
        trigrams_col, sort_array(_hashed_windows(col(words_col)))
    )
    metrics = with_columns_once(tokenized, **metric_columns).drop(
        words_col, trigrams_col
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return metrics.withColumn("base_failed", (n_words < MIN_WORDS) | is_repetitive)


def calibrate_cutoffs(
    metrics: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
    rules: Rules = RULES,
) -> DataFrame:
    """Return the `scale` and `cutoffs` for each `stratum`, with the supporting test statistics.

    With probability `confidence`, simultaneously across all strata, the combined rules reject at
    most a fraction `max_false_rejection` of the good documents that pass the base checks.

    Each scale in `SCALES` gets an exact binomial test on the number of good holdouts it rejects.
    A stricter scale never has a smaller p-value, so a stratum's tests form a fixed sequence and
    share one significance level, which is Bonferroni-corrected across strata. Any scale that passes
    satisfies the guarantee. Among those that misclassify the fewest holdouts, the median is
    selected, or the most lenient if the median rejects no bad documents.

    `labels` has `doc_id` and `quality`: 1 for good, 0 for bad. Null labels and ids are ignored, and
    a document with both labels counts as good. Null is treated as a separate stratum. Strata with
    too few good holdouts for any scale to pass are omitted.
    """
    holdout_counts = materialize(_count_holdouts(metrics, labels, stratum, rules))
    alpha = (1 - confidence) / max(
        1, holdout_counts.select("stratum").distinct().count()
    )
    p_value = binomial_tail(col("good_rejected"), col("n_good"), max_false_rejection)
    gain = col("bad_rejected") - col("good_rejected")
    test_stats = struct("scale", "n_good", "good_rejected", "bad_rejected", "p_value")
    best_scales = (
        holdout_counts.withColumn("p_value", p_value)
        .filter(col("p_value") <= alpha)
        .withColumn("is_best", gain == F.max(gain).over(Window.partitionBy("stratum")))
        .filter("is_best")
        .groupBy("stratum")
        .agg(sort_array(collect_list(test_stats)).alias("tied"))
    )
    median = get("tied", (size("tied") / 2).cast("int"))
    selected = when(median["bad_rejected"] > 0, median).otherwise(
        element_at("tied", -1)
    )
    cutoffs = struct(
        *((col("scale") * cutoff).alias(name) for name, (_, cutoff) in rules.items())
    )
    result = best_scales.select("stratum", inline(array(selected))).withColumn(
        "cutoffs", cutoffs
    )
    return materialize(result)


def apply_cutoffs(
    metrics: DataFrame,
    calibration: DataFrame,
    stratum: str = "lang",
    rules: Rules = RULES,
) -> DataFrame:
    """Add the `kept` flag and `worst_rule`, the most severely violated rule (null if none).

    A value equal to the cutoff passes. Only the base checks apply to strata without cutoffs.
    """
    join_key = unique_column_name("stratum", metrics)
    scale_col = unique_column_name("scale", metrics)
    # Wrap the join key in an array to make the join null-safe.
    scales = calibration.select(
        array("stratum").alias(join_key), col("scale").alias(scale_col)
    )
    worst_rule = _worst_rule(rules)
    violated_rule = when(worst_rule["severity"] > col(scale_col), worst_rule["rule"])
    return (
        broadcast_lookup_if_small(
            metrics.withColumn(join_key, array(stratum)), scales, [join_key]
        )
        .withColumns(
            {
                "kept": ~col("base_failed") & violated_rule.isNull(),
                "worst_rule": violated_rule,
            }
        )
        .drop(join_key, scale_col)
    )


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """Return the probability of at most `k` successes in `n` trials by summing exact terms.

    Terms more than ten standard deviations plus 50 positions from the largest term are negligible
    at double precision. Skipping them keeps time and memory per row at O(sqrt(n)).
    """

    def add_term(acc: Column, i: Column) -> Column:
        log_binom_coeff = _log_factorial(n) - _log_factorial(n - i) - _log_factorial(i)
        return acc + exp(log_binom_coeff + i * math.log(p) + (n - i) * math.log1p(-p))

    peak = least(k, floor((n + 1) * p))
    radius = ceil(10 * sqrt(n * p * (1 - p))) + 50
    successes = sequence(greatest(peak - radius, lit(0)), least(peak + radius, k))
    return least(aggregate(successes, lit(0.0), add_term), lit(1.0))


def _log_factorial(n: Column) -> Column:
    """Return ln(n!). Above 20, where factorial overflows, Stirling's series gives double precision."""
    x = n.cast("double")
    correction = (1 / 12 - (1 / 360 - (1 / 1260 - 1 / 1680 / x**2) / x**2) / x**2) / x
    series = (x + 0.5) * ln(x) - x + math.log(2 * math.pi) / 2 + correction
    return when(n > 20, series).otherwise(ln(factorial(n.cast("int"))))


def _count_holdouts(
    metrics: DataFrame, labels: DataFrame, stratum: str, rules: Rules
) -> DataFrame:
    """Count all good holdouts and the rejected good and bad holdouts, per stratum and scale."""
    is_good = bool_or(col("quality") > 0).alias("is_good")
    ground_truth = (
        labels.filter(col("quality").isNotNull()).groupBy("doc_id").agg(is_good)
    )
    severity = _worst_rule(rules)["severity"]
    n_scales_exceeded = let(
        severity, lambda s: size(F.filter(lit(list(SCALES)), lambda scale: s > scale))
    )
    candidates = metrics.filter("not base_failed").select(
        "doc_id", col(stratum).alias("stratum"), n_scales_exceeded.alias("n_broken")
    )
    # Deduplicate so that repeated rows do not count as independent samples.
    holdouts = skew_safe_lookup(
        candidates.distinct(), ground_truth, ["doc_id"], "inner"
    )
    has_good_label = col("is_good")
    is_rejected = col("rung") < col("n_broken")

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        holdouts.groupBy("stratum", "is_good", "n_broken")
        .count()
        .select("*", posexplode(lit(list(SCALES))).alias("rung", "scale"))
        .groupBy("stratum", "scale")
        .agg(
            count_where(has_good_label).alias("n_good"),
            count_where(has_good_label & is_rejected).alias("good_rejected"),
            count_where(~has_good_label & is_rejected).alias("bad_rejected"),
        )
    )


def _worst_rule(rules: Rules) -> Column:
    """Return a struct of the highest `severity` (signal / default cutoff) and its `rule` name."""
    ratios = (
        struct((F.expr(signal) / cutoff).alias("severity"), lit(name).alias("rule"))
        for name, (signal, cutoff) in rules.items()
    )
    return array_max(array(*ratios))


def _count_repeats(ordered: Column) -> Column:
    return size(F.filter(ordered, lambda value, i: value == get(ordered, i - 1)))


def _hashed_windows(words: Column) -> Column:
    """Encode each word trigram as a long: hash in the high bits, position in the low bits."""

    def encode_trigram(word: Column, pos: Column) -> Column:
        digest = xxhash64(word, words[pos + 1], words[pos + 2])
        return shiftleft(digest, _POSITION_BITS).bitwiseOR(pos)

    return transform(
        F.slice(words, 1, greatest(size(words) - 2, lit(0))), encode_trigram
    )


def _count_repeat_words(words: Column, trigrams: Column) -> Column:
    """Count the words covered by repeated trigrams.

    `trigrams` must be sorted so equal hashes are adjacent. Words are compared only on hash matches.
    """

    def filter_adjacent_matches(
        ordered: Column, is_match: Callable[[Column, Column], Column]
    ) -> Column:
        return F.filter(
            ordered,
            lambda x, i: is_match(x, get(ordered, i - 1))
            | is_match(x, get(ordered, i + 1)),
        )

    def decode_trigram(trigram: Column) -> Column:
        pos = trigram.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        text = concat_ws(" ", words[pos], words[pos + 1], words[pos + 2])
        return struct(text.alias("words"), pos.alias("at"))

    def find_duplicates(ordered: Column) -> Column:
        return filter_adjacent_matches(ordered, lambda a, b: a["words"] == b["words"])

    hash_matches = filter_adjacent_matches(
        trigrams, lambda a, b: shiftright(a.bitwiseXOR(b), _POSITION_BITS) == 0
    )
    starts = let(sort_array(transform(hash_matches, decode_trigram)), find_duplicates)[
        "at"
    ]
    covered_positions = flatten(
        transform(starts, lambda pos: array(pos, pos + 1, pos + 2))
    )
    return size(array_distinct(covered_positions))
