"""Find the longest matching rule for each URL, from a short list or a table of any size.

A list is inlined into the query plan. A table, such as a published blocklist with millions of
entries, is matched using only equi-joins: first on each host suffix, then on each path prefix whose
length occurs among that suffix's rules. A URL is never cross-joined with all rules for its host.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    explode,
    least,
    left,
    lit,
    regexp_count,
    sequence,
    struct,
    transform,
    translate,
    when,
)

from seqlake.operators.frames import unique_column_name
from seqlake.operators.skew import skew_safe_lookup, broadcast_lookup_if_small
from seqlake.workspace import Scratch, materialize

ALLOW, BLOCK = "allow", "block"


class Rule(NamedTuple):
    """Matches URLs on a lowercase `host` or its subdomains whose path starts with `path`."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def match_rules(urls: DataFrame, rules: Sequence[Rule] | DataFrame) -> DataFrame:
    """Add the matching `rule` and `verdict` for each `host` and `path`, or nulls if none matches.

    The longest rule takes precedence. Ties go to the longer host, then to a block rule.

    A rule table has the fields of `Rule` as columns. Its null paths default to '/', hosts are
    lowercased, and duplicates and rows with a null host are dropped. Any verdict other than `ALLOW`
    or `BLOCK` raises an error, so a typo cannot silently allow every URL.
    """
    if isinstance(rules, DataFrame):
        return _match_rule_table(urls, rules)
    _check_verdicts(all(rule.verdict in (ALLOW, BLOCK) for rule in rules))
    ranked = sorted(
        rules, key=lambda rule: (len(rule.name), len(rule.host), rule.verdict)
    )[::-1]
    dotted_host = concat(lit("."), "host")
    matches = [
        dotted_host.endswith(f".{r.host}") & col("path").startswith(r.path)
        for r in ranked
    ]

    def get_first_match(field: str) -> Column:
        values = (
            when(is_match, getattr(rule, field))
            for is_match, rule in zip(matches, ranked)
        )
        return coalesce(*values, lit(None).cast("string"))

    return urls.withColumns(
        {"rule": get_first_match("name"), "verdict": get_first_match("verdict")}
    )


def lower_host(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _match_rule_table(urls: DataFrame, rules: DataFrame) -> DataFrame:
    normalized = rules.filter("host is not null").select(
        "verdict",
        lower_host(col("host")).alias("suffix"),
        coalesce("path", lit("/")).alias("prefix"),
    )
    with Scratch(urls.sparkSession) as scratch:
        deduped = scratch.keep(normalized.distinct())
        is_valid = coalesce(col("verdict").isin(ALLOW, BLOCK), lit(False))
        n_invalid, depth = deduped.agg(
            count_if(~is_valid), F.max(_n_labels("suffix"))
        ).first()
        _check_verdicts(not n_invalid)
        matches = materialize(
            _find_longest_matches(urls.select("host", "path"), deduped, depth or 1)
        )
    match_col = unique_column_name("_fit", urls)
    joined = broadcast_lookup_if_small(
        urls, matches.withColumnRenamed("fit", match_col), ["host", "path"]
    )
    output_columns = {name: col(match_col)[name] for name in ("rule", "verdict")}
    return joined.withColumns(output_columns).drop(match_col)


def _find_longest_matches(urls: DataFrame, rules: DataFrame, depth: int) -> DataFrame:
    """Return the best match, as `fit`, for each distinct URL that matches a rule.

    `depth` is the maximum number of DNS labels in any rule's host.
    """
    label_counts = sequence(lit(1), least(_n_labels("host"), lit(depth)))
    suffixes = transform(label_counts, lambda n: _last_labels("host", n))
    lengths = rules.groupBy("suffix").agg(
        collect_set(F.length("prefix")).alias("lengths")
    )
    valid_lengths = F.filter("lengths", lambda length: length <= F.length("path"))
    prefixes = transform(valid_lengths, lambda length: left("path", length))
    candidates = skew_safe_lookup(
        urls.withColumn("suffix", explode(suffixes)), lengths, ["suffix"], "inner"
    )
    candidates = candidates.withColumn("prefix", explode(prefixes)).drop("lengths")

    strictest_rules = rules.groupBy("suffix", "prefix").agg(
        F.max("verdict").alias("verdict")
    )
    rule_name = concat("suffix", "prefix")
    match_struct = struct(
        F.length(rule_name).alias("length"),
        F.length("suffix").alias("host_length"),
        "verdict",
        rule_name.alias("rule"),
    )
    matches = skew_safe_lookup(
        candidates, strictest_rules, ["suffix", "prefix"], "inner"
    )
    return matches.groupBy("host", "path").agg(F.max(match_struct).alias("fit"))


def _n_labels(host: str) -> Column:
    return regexp_count(host, lit(r"\.")) + 1


def _last_labels(host: str, n: Column) -> Column:
    return call_function("substring_index", col(host), lit("."), -n)


def _check_verdicts(all_valid: bool) -> None:
    if not all_valid:
        raise ValueError(f"A rule's verdict must be '{ALLOW}' or '{BLOCK}'.")
