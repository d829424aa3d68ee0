"""Allow or block URLs by rule, falling back to boosted trees when no rule matches.

The model uses only lexical URL features and label statistics for the host's suffixes. Feature
extraction, training and inference all use Spark SQL expressions, so no Python runs on executors.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from string import digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    count_if,
    crc32,
    element_at,
    get,
    greatest,
    lit,
    log2,
    posexplode,
    regexp_count,
    regexp_extract,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from seqlake.llm.boosting import BoostingParams, Ensemble, train
from seqlake.llm.url_rules import ALLOW, BLOCK, Rule, lower_host, match_rules
from seqlake.operators.frames import let, unique_column_name, with_columns_once
from seqlake.operators.skew import skew_safe_lookup, broadcast_lookup_if_small
from seqlake.workspace import Scratch, materialize, write_table

# Host suffix lengths, in DNS labels, for which statistics are collected.
SUFFIX_LENGTHS = (1, 2, 3)
LEXICAL_FEATURES = (
    "url_length",
    "host_length",
    "host_depth",
    "host_hyphens",
    "path_depth",
    "digit_ratio",
    "entropy",
    "n_parameters",
    "query_length",
)
SUFFIX_FEATURES = tuple(
    f"suffix{n}_{kind}" for n in SUFFIX_LENGTHS for kind in ("urls", "badness")
)
FEATURES = LEXICAL_FEATURES + SUFFIX_FEATURES

_N_FOLDS = 4
_RISK_STEPS = 1000
_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_QUERY = r"^[^?#]*+\?([^#]*+)"


@dataclass(frozen=True)
class UrlModel:
    """A tree ensemble (`trees`) and a materialized table of label counts by suffix (`suffixes`)."""

    trees: Ensemble
    suffixes: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new directory so later jobs can reuse it without retraining."""
        write_table(self.suffixes, f"{path}/suffixes")
        trees = lit(self.trees.to_json()).alias("trees")
        write_table(self.suffixes.sparkSession.range(1).select(trees), f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "UrlModel":
        trees = Ensemble.from_json(spark.read.parquet(f"{path}/trees").first().trees)
        return cls(trees, spark.read.parquet(f"{path}/suffixes"))


def split_urls(pages: DataFrame) -> DataFrame:
    """Add the ASCII-lowercased `host` and the `path` of each `url`.

    The host follows the first '://' and includes any user info and port. Both columns are empty if
    the URL has no '://'.
    """
    host, path = (regexp_extract(_url(), _HOST_AND_PATH, group) for group in (1, 2))
    return pages.withColumns({"host": lower_host(host), "path": path})


def train_model(
    labelled: DataFrame, params: BoostingParams = BoostingParams()
) -> UrlModel:
    """Train a model on all rows with non-null `url` and `is_bad`, including duplicates."""
    with Scratch(labelled.sparkSession) as scratch:
        train_urls = scratch.keep(split_urls(labelled.select("url", "is_bad").dropna()))
        suffixes = materialize(_count_suffixes(train_urls))
        examples = scratch.keep(
            with_features(train_urls, suffixes).select(*FEATURES, "is_bad")
        )
        return UrlModel(train(examples, FEATURES, "is_bad", params), suffixes)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] | DataFrame = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add `host`, `path`, the `FEATURES`, the predicted `risk`, `rule` and `verdict`.

    The longest matching rule in the list or table sets the verdict (see `match_rules`). If no rule
    matches, a URL is blocked when its risk exceeds `threshold`. The default threshold can only be
    exceeded if the training data contained both good and bad URLs.

    A null URL is treated as empty, and a URL without '://' matches no rule. Rows are classified
    independently, so duplicates get the same verdict.
    """
    featurized = with_features(split_urls(pages), model.suffixes)
    matched = match_rules(
        featurized.withColumn("risk", model.trees.probability()), rules
    )
    model_verdict = when(col("risk") > threshold, BLOCK).otherwise(ALLOW)
    return matched.withColumn("verdict", coalesce("verdict", model_verdict))


def choose_threshold(
    held_out: DataFrame, model: UrlModel, max_false_share: float
) -> float:
    """Return the lowest threshold whose false positive rate is at most `max_false_share`.

    Thresholds are multiples of 0.001. `held_out` holds `url` and `is_bad` rows not used in training.
    The rate is computed over all its good URLs, including duplicates. If there are none, the
    threshold is 1, which blocks nothing.
    """
    good_urls = classify_urls(held_out.filter("not is_bad").select("url"), model)
    counts = dict(good_urls.groupBy(ceil(col("risk") * _RISK_STEPS)).count().collect())
    false_positive_budget = max_false_share * sum(counts.values())
    for bucket in sorted(counts, reverse=True):
        if (false_positive_budget := false_positive_budget - counts[bucket]) < 0:
            return bucket / _RISK_STEPS
    return 0.0 if counts else 1.0


def with_features(urls: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Add the `FEATURES` columns to the output of `split_urls`.

    For each suffix, `urls` is the number of labelled URLs and `badness` is the smoothed fraction
    labelled bad. Both are computed out-of-fold, excluding whichever of the four folds the URL
    hashes to. This prevents target leakage: the model would otherwise learn to recover a training
    example's own label from these features, which is not possible for unseen URLs.
    """
    site = unique_column_name("_site", urls)
    counts = unique_column_name("_counts", urls)
    keyed = urls.drop(*FEATURES).withColumn(
        site, _suffix(col("host"), max(SUFFIX_LENGTHS))
    )
    site_counts = materialize(
        _counts_by_site(keyed.select(col(site).alias("host")), suffixes)
    )
    enriched = broadcast_lookup_if_small(keyed, site_counts.toDF(site, counts), [site])

    def sum_out_of_fold(fold_counts: Column) -> Column:
        total = sum(fold_counts[fold] for fold in range(_N_FOLDS))
        return coalesce(total - get(fold_counts, _fold()), lit(0))

    features = _lexical_features()
    for index, length in enumerate(SUFFIX_LENGTHS):
        n_urls, n_bad = (
            sum_out_of_fold(col(counts)[index][n]) for n in ("n_urls", "n_bad")
        )
        features[f"suffix{length}_urls"] = n_urls
        features[f"suffix{length}_badness"] = (n_bad + 1) / (n_urls + 2)
    return with_columns_once(enriched, **features).drop(site, counts)


def _lexical_features() -> dict[str, Column]:
    url, host = _url(), col("host")
    query = regexp_extract(url, _QUERY, 1)

    def count_chars(chars: str, text: Column) -> Column:
        return F.length(text) - F.length(translate(text, chars, ""))

    return {
        "url_length": F.length(url),
        "host_length": F.length(host),
        "host_depth": regexp_count(host, lit("[^.]++")),
        "host_hyphens": count_chars("-", host),
        "path_depth": regexp_count("path", lit("[^/]++")),
        "digit_ratio": count_chars(digits, url) / greatest(F.length(url), lit(1)),
        "entropy": _entropy(url),
        "n_parameters": regexp_count(query, lit("[^&]++")),
        "query_length": F.length(query),
    }


def _entropy(text: Column) -> Column:
    """Compute Shannon entropy in bits per character from run lengths of the sorted characters."""

    def compute_entropy(boundaries: Column) -> Column:
        def compute_term(start: Column, index: Column) -> Column:
            probability = (get(boundaries, index + 1) - start) / element_at(
                boundaries, -1
            )
            return coalesce(-probability * log2(probability), lit(0.0))

        return aggregate(
            transform(boundaries, compute_term), lit(0.0), lambda acc, x: acc + x
        )

    def find_run_boundaries(chars: Column) -> Column:
        def is_boundary(index: Column) -> Column:
            return ~get(chars, index).eqNullSafe(get(chars, index - 1))

        return F.filter(sequence(lit(0), size(chars)), is_boundary)

    return let(let(sort_array(split(text, "")), find_run_boundaries), compute_entropy)


def _count_suffixes(labelled: DataFrame) -> DataFrame:
    """Count total and bad URLs per fold, by `place` (index into `SUFFIX_LENGTHS`) and `suffix`."""

    def count_by_fold(condition: Column) -> Column:
        return array(
            *(count_if(condition & (col("fold") == n)) for n in range(_N_FOLDS))
        )

    counts = struct(
        count_by_fold(lit(True)).alias("n_urls"),
        count_by_fold(col("is_bad")).alias("n_bad"),
    )
    return (
        labelled.select("is_bad", _fold().alias("fold"), _explode_suffixes())
        .groupBy("place", "suffix")
        .agg(counts.alias("counts"))
    )


def _counts_by_site(sites: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Collect the suffix counts of each distinct `host` in one row, so pages need only one join."""
    lookup_keys = sites.distinct().select("host", _explode_suffixes())
    counts = (
        when(col("place") == n, col("counts")) for n in range(len(SUFFIX_LENGTHS))
    )
    matched = skew_safe_lookup(lookup_keys, suffixes, ["place", "suffix"], "inner")
    return matched.groupBy("host").agg(array(*map(F.max, counts)).alias("counts"))


def _explode_suffixes() -> Column:
    suffixes = array(*(_suffix(col("host"), length) for length in SUFFIX_LENGTHS))
    return posexplode(suffixes).alias("place", "suffix")


def _suffix(host: Column, n_labels: int) -> Column:
    return substring_index(host, ".", -n_labels)


def _fold() -> Column:
    return (crc32(_url()) % _N_FOLDS).cast("int")


def _url() -> Column:
    return coalesce("url", lit(""))
