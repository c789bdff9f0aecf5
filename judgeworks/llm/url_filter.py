"""URL filter: look up hashed host-suffix and path-prefix expressions in a list of rules.

``a.example.org/x/y`` expands to ``org/``, ``org/x/``, ``example.org/`` and so on. The expressions
are equi-joined to the rules on 32 bits of their SHA-256 digests, and each match is verified against
the full digest. The work per URL is independent of the number of rules. Everything runs in the JVM.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    flatten,
    left,
    lit,
    regexp_count,
    regexp_extract,
    sequence,
    sha2,
    struct,
    substring,
    transform,
    translate,
    when,
    xxhash64,
)

from judgeworks.llm.sparse_join import join_sparse
from judgeworks.operators.joins import materialize_if_large

RULE_SCHEMA = "host string, path string, verdict string"
ALLOW, BLOCK = "allow", "block"

_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Salt the key with the page id hash to avoid skew when many pages share a URL.
_URL_KEY = ["id_hash", "host", "path"]


def url_host(url: Column) -> Column:
    """Extract the host, from the first ``://`` up to ``/``, ``?`` or ``#``, ASCII-lowercased."""
    return _ascii_lower(regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``."""
    return regexp_extract(coalesce(url, lit("")), _HOST_PATH_PATTERN, 2)


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Classify ``(page_id, url)`` rows against ``(host, path, verdict)`` rules.

    A rule matches its host and all subdomains if the URL's path starts with the rule's path. The
    longest rule wins; ties go to the longer host, and then to ``block``. Rules without a host or a
    known verdict are ignored, and an empty or null path matches every path.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. If no rule matches, ``rule``
    is null and ``verdict`` is ``default``. A URL that is null or lacks ``://`` has an empty host
    and path. Every input row produces one output row, even if its id is null or duplicated.
    """
    classified = _with_url_verdicts(
        pages.select("page_id", "url"), rules, default, prefix_bytes
    )
    return classified.select("row.page_id", "host", "path", "rule", "verdict")


def keep_allowed_pages(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Return the rows that ``filter_urls`` allows, with all their original columns."""
    classified = _with_url_verdicts(pages, rules, default, prefix_bytes)
    return classified.filter(col("verdict") == ALLOW).select("row.*")


def _with_url_verdicts(
    pages: DataFrame, rules: DataFrame, default: str, prefix_bytes: int
) -> DataFrame:
    """Return each page as a ``row`` struct with its ``host``, ``path``, ``rule`` and ``verdict``."""
    if default not in (ALLOW, BLOCK):
        raise ValueError(f"The default verdict must be {ALLOW} or {BLOCK}.")
    if not 1 <= prefix_bytes <= 7:
        raise ValueError("The hash prefix must have 1 to 7 bytes.")
    url = col("url")
    rows = pages.select(struct("*"), xxhash64("page_id"), url_host(url), url_path(url))
    rows = rows.toDF("row", *_URL_KEY)
    best_rules = materialize_if_large(
        _find_best_rules(rows.select(_URL_KEY), rules, prefix_bytes)
    )
    return rows.join(best_rules, _URL_KEY, "left").fillna(default, "verdict")


def _find_best_rules(urls: DataFrame, rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Return the highest-precedence ``rule`` and its ``verdict`` per URL with a hash prefix match.

    Both are null if all of a URL's matches are false positives.
    """
    rules = rules.filter(
        (col("host") != "") & col("verdict").isin(ALLOW, BLOCK)
    ).select(
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
        "verdict",
    )
    rule_text = concat("host", "path")
    precedence = struct(
        F.length(rule_text), F.length("host"), "verdict", rule_text.alias("rule")
    )
    hashed_rules = rules.select(
        _hash_prefix(sha2(rule_text, 256), prefix_bytes),
        sha2(rule_text, 256).alias("rule_digest"),
        precedence.alias("precedence"),
    )
    probes = (
        urls.withColumn("expression", explode(_lookup_expressions(rules)))
        .select(*_URL_KEY, sha2("expression", 256).alias("digest"))
        .select("*", _hash_prefix(col("digest"), prefix_bytes))
    )
    verified_match = when(col("digest") == col("rule_digest"), col("precedence"))
    return (
        join_sparse(
            probes, materialize_if_large(hashed_rules), "prefix", struct(*_URL_KEY)
        )
        .groupBy(_URL_KEY)
        .agg(F.max(verified_match).alias("best"))
        .select(*_URL_KEY, "best.rule", "best.verdict")
    )


def _lookup_expressions(rules: DataFrame) -> Column:
    """Build every combination of host suffix and path prefix, up to the maximum rule depth.

    Paths are truncated after each slash, and at the length of each rule path that has no trailing
    slash.
    """
    host, path = col("host"), col("path")
    max_labels, max_slashes, other_lengths = rules.agg(
        F.max(regexp_count(host, lit(r"\.")) + 1),
        F.max(regexp_count(path, lit("/"))),
        collect_set(when(~path.endswith("/"), F.length(path))),
    ).first()

    def substring_index(text: Column, delimiter: str, count: Column) -> Column:
        return call_function("substring_index", text, lit(delimiter), count)

    def sequence_to(stop: int | None) -> Column:
        return sequence(lit(1), lit(stop or 1))

    suffixes = array_distinct(
        transform(sequence_to(max_labels), lambda n: substring_index(host, ".", -n))
    )
    lengths = concat(
        transform(
            sequence_to(max_slashes),
            lambda n: F.length(substring_index(path, "/", n)) + 1,
        ),
        lit(sorted(other_lengths)).cast("array<int>"),
    )
    prefixes = array_distinct(transform(lengths, lambda length: left(path, length)))
    return flatten(
        transform(
            prefixes, lambda prefix: transform(suffixes, lambda s: concat(s, prefix))
        )
    )


def _hash_prefix(digest: Column, n_bytes: int) -> Column:
    """Return the first ``n_bytes`` of a hex digest as a ``bigint`` join key.

    The key is non-nullable; otherwise the join would recompute every digest for its null check.
    """
    prefix = conv(substring(digest, 1, 2 * n_bytes), 16, 10).cast("bigint")
    return coalesce(prefix, lit(0)).alias("prefix")


def _ascii_lower(host: Column) -> Column:
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)
