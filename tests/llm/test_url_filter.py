"""Tests for the URL filter against its reference SQL and brute-force rule matching."""

import random
from collections import Counter
from itertools import product

import duckdb
import pytest
from pyspark.sql.functions import lit

from judgeworks.llm import queries
from judgeworks.llm.url_filter import RULE_SCHEMA, filter_urls, keep_allowed_pages
from tests.llm.corpora import make_df

PAGE_SCHEMA = "page_id bigint, url string"
EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://",
    "http://example.net",
    "http://example.net?/en/",
    "HTTP://WWW.Example.NET/en/a#b",
    "http://example.net/EN/",
    "http://example.net/en",
    "http://badexample.net/en/",
    "http://example.net:80/en/",
    "http://net/",
    "http://É.org/fr/?next=http://x.net/",
    "x://.net//\n",
    "http://" + "a." * 5000 + "example.com/de" + "/b" * 5000,
]


def test_query_matches_reference_sql(spark, sample, tmp_path):
    pages = spark.read.parquet(f"{sample.dir}/pages.parquet").select("page_id", "url")
    edge_cases = make_df(spark, enumerate(EDGE_CASE_URLS, -100), PAGE_SCHEMA)
    pages.union(edge_cases).union(edge_cases).write.parquet(f"{tmp_path}/pages.parquet")
    with duckdb.connect() as conn:
        conn.execute(f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'")
        expected = conn.sql(queries.url_verdicts_sql()).fetchall()
    actual = queries.url_verdicts(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, actual)) == sorted(expected)


def test_rule_precedence_with_colliding_prefixes(spark, no_broadcast):
    rng = random.Random(0)
    hosts = [".".join(labels) for n in (1, 2, 3) for labels in product("abc", repeat=n)]
    paths = [
        "",
        *("/" + "".join(parts) for n in range(4) for parts in product("x/", repeat=n)),
    ]
    rules = [
        tuple(map(rng.choice, (hosts, paths, ["allow", "block"]))) for _ in range(300)
    ]
    urls = list(product([*hosts, "z.a.b.c", "z"], paths))

    def reference_verdict(host, path):
        matching_rules = [
            (len(h + p), len(h), verdict, h + p)
            for h, p, verdict in rules
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        return max(matching_rules, default=(0, 0, "block", None))[2:]

    rows = [(i, f"https://{host}{path}") for i, (host, path) in enumerate(urls)]
    rules_df = make_df(
        spark, [*rules, (None, "/", "block"), ("a", "/", None)], RULE_SCHEMA
    )
    actual = filter_urls(
        make_df(spark, rows * 2, PAGE_SCHEMA), rules_df, default="block", prefix_bytes=1
    )
    expected = [reference_verdict(*url) for url in urls for _ in range(2)]
    assert [(row.verdict, row.rule) for row in sorted(actual.collect())] == expected


def test_keep_allowed_pages_preserves_schema_and_duplicates(spark):
    allowed = [
        (1, "http://a.org/"),
        (1, "http://a.org/"),
        (None, "http://b.org/"),
        (2, None),
    ]
    blocked = [(1, "http://a.net/"), (None, "http://b.net/x")]
    colliding_columns = ["host", "path", "rule", "verdict", "row", "id_hash", "a.b"]
    pages = make_df(spark, allowed + blocked, PAGE_SCHEMA).withColumns(
        {c: lit(c) for c in colliding_columns}
    )
    rules = make_df(spark, [("net", "/", "block")], RULE_SCHEMA)
    allowed_df = keep_allowed_pages(pages, rules)
    assert allowed_df.dtypes == pages.dtypes
    assert Counter(map(tuple, allowed_df.collect())) == Counter(
        (*row, *colliding_columns) for row in allowed
    )
    assert keep_allowed_pages(pages, rules.limit(0), default="block").isEmpty()
    with pytest.raises(ValueError, match="default verdict"):
        keep_allowed_pages(pages, rules, default="deny")
