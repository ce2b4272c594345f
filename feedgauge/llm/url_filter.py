"""Filter pages using URL allow and block rules.

A rule such as ``example.com/en/`` matches its host and all subdomains when the URL path starts with
the rule's path. Each URL is expanded into candidate host-suffix and path-prefix expressions. These
are equi-joined to the rules on a SHA-256 hash prefix, and matches are confirmed against the full
digest. The cost per URL is therefore independent of the number of rules.

The longest matching rule wins. Ties are broken by the longer host, then in favor of ``block``.

* The host spans from the first ``://`` to ``/``, ``?``, ``#`` or the end, with A to Z lowercased.
  The path continues to ``?``, ``#`` or the end. Both are empty if the URL is null or lacks ``://``.
* A URL with no matching rule gets the ``default`` verdict. Long URLs are never truncated.
* Rules with a null or empty host or a null verdict are ignored. A null path defaults to ``/``.
* Duplicate pages are preserved and duplicate rules are dropped. Either table may be empty.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    left,
    length,
    lit,
    raise_error,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    unhex,
    when,
)

from feedgauge.functions.numbers import array_literal
from feedgauge.operators.joins import join_dimension

ALLOW, BLOCK = "allow", "block"
PREFIX_BYTES = 4

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def evaluate_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Return the ``page_id``, ``host``, ``path``, best matching ``rule`` and ``verdict`` of each page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``, which is ``allow`` or ``block``.
    """
    urls = pages.select(_page_key().alias("page"))
    evaluated = urls.join(
        _find_best_matching_rules(urls, rules, prefix_bytes), "page", "left"
    )
    return evaluated.select(
        "page.*", "rule", coalesce("verdict", lit(default)).alias("verdict")
    )


def drop_blocked(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    prefix_bytes: int = PREFIX_BYTES,
) -> DataFrame:
    """Keep the pages whose verdict is ``allow``."""
    keyed_pages = pages.select(_page_key().alias("page"), struct("*").alias("row"))
    best_matches = _find_best_matching_rules(
        keyed_pages.select("page"), rules, prefix_bytes
    )
    overrides = best_matches.filter(col("verdict") != default)
    return keyed_pages.join(
        overrides, "page", "anti" if default == ALLOW else "semi"
    ).select("row.*")


def _page_key() -> Column:
    """Build a page's join key. It includes ``page_id`` to avoid skew when many pages share a URL."""
    url = coalesce("url", lit(""))
    host, path = (
        regexp_extract(url, _HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return struct("page_id", _lower_ascii(host).alias("host"), path.alias("path"))


def _find_best_matching_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` for each ``page`` with a match."""
    rules = _normalize_rules(rules)
    rule = concat("host", "path")
    hashed_rules = rules.select(
        rule.alias("rule"),
        "verdict",
        "host",
        _hash_host_path("host", "path").alias("rule_digest"),
    ).withColumn("prefix", substring("rule_digest", 1, prefix_bytes))
    hashed_expressions = (
        _expand_url_expressions(urls, rules)
        .select("page", _hash_host_path("suffix", "stem").alias("digest"))
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
    )
    matches = join_dimension(
        hashed_expressions, hashed_rules, ["prefix"], spread_by=["page"], how="inner"
    )
    precedence = struct(length("rule"), length("host"), "verdict", "rule")
    return (
        matches.filter(col("digest") == col("rule_digest"))
        .groupBy("page")
        .agg(F.max(precedence).alias("winner"))
        .select("page", "winner.rule", "winner.verdict")
    )


def _normalize_rules(rules: DataFrame) -> DataFrame:
    verdict = when(col("verdict").isin(ALLOW, BLOCK), col("verdict")).otherwise(
        raise_error(concat(lit("a verdict must be allow or block, not "), "verdict"))
    )
    complete_rules = rules.filter((col("host") != "") & col("verdict").isNotNull())
    return complete_rules.select(
        _lower_ascii(col("host")).alias("host"),
        coalesce("path", lit("/")).alias("path"),
        verdict.alias("verdict"),
    ).distinct()


def _expand_url_expressions(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Explode each page into its candidate host suffixes (``suffix``) and path prefixes (``stem``).

    Only the host label counts and path lengths that occur in the rules are generated. These are few
    even for a large rule set, which bounds the fan-out of URLs with thousands of dots or slashes.
    """
    path_length = length("path")
    rule_stats = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(path_length),
        collect_set(when(~col("path").endswith("/"), path_length)),
    ).first()
    label_counts, path_lengths, non_dir_lengths = (
        array_literal(sorted(sizes), "int") for sizes in rule_stats
    )

    host = col("page.host")
    path = col("page.path")
    host_suffixes = transform(
        label_counts, lambda n: call_function("substring_index", host, lit("."), -n)
    )
    path_prefixes = F.filter(
        transform(path_lengths, lambda n: left(path, n)),
        lambda prefix: prefix.endswith("/")
        | array_contains(non_dir_lengths, length(prefix)),
    )
    with_suffixes = urls.withColumn("suffix", explode(array_distinct(host_suffixes)))
    return with_suffixes.withColumn("stem", explode(array_distinct(path_prefixes)))


def _hash_host_path(host_col: str, path_col: str) -> Column:
    # Hosts never contain "?", so it is an unambiguous separator between host and path.
    return unhex(sha2(concat_ws("?", host_col, path_col), 256))


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
