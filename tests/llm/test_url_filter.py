import random

import duckdb
import pyarrow as pa
import pytest

from starhouse.definitions import get_sql_definition
from starhouse.llm.jobs import url_verdicts
from starhouse.llm.url_filter import RuleTrie, apply_url_rules
from tests.support.compare import assert_same_rows

RULES = [
    ("net", "/", "block"),
    ("Example.NET", "/en/", "allow"),
    ("example.com", "/de", "block"),
    ("tied.org", None, "allow"),
    ("tied.org", None, "block"),
    ("example.org", "/", None),
]

URLS = {
    "https://WWW.Example.net/en/a?b=/c#d": (
        "www.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    "https://example.net/en": ("example.net", "/en", "net/", "block"),
    "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "https://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
    "http://example.com/default": (
        "example.com",
        "/default",
        "example.com/de",
        "block",
    ),
    "http://a.tied.org?x": ("a.tied.org", "", "tied.org", "block"),
    "http://É.example.org/x://a.net/": ("É.example.org", "/x://a.net/", None, "allow"),
    "http://a.net": ("a.net", "", None, "block"),
    "http://me@a.net.:8080/": ("me@a.net.:8080", "/", None, "block"),
    "a.net/": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_trie_lookup_matches_linear_scan():
    rng = random.Random(0)

    def random_host_and_path():
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(0, 3)))
        return host, "".join(rng.choices(["/", "/", "a", "b"], k=rng.randint(0, 4)))

    rules = [
        (*random_host_and_path(), rng.choice(["allow", "block"])) for _ in range(60)
    ]
    trie = RuleTrie(rules)
    for host, path in (random_host_and_path() for _ in range(3000)):
        matches = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if (not domain or f".{host}".endswith(f".{domain}"))
            and path.startswith(prefix)
        ]
        assert trie.longest_match(host, path) == max(matches, default=None)


@pytest.mark.parametrize("block_characters", [10**6, 50])
def test_verdicts_are_independent_of_rule_block_size(spark, block_characters):
    pages = spark.createDataFrame([(url,) for url in URLS], "url string").coalesce(1)
    rules = spark.createDataFrame(
        RULES, "host string, path string, verdict string"
    ).coalesce(1)
    assert {
        row.url: row[1:]
        for row in apply_url_rules(
            pages, rules, block_characters=block_characters
        ).collect()
    } == URLS


def test_job_matches_sql_definition(spark, corpus_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS SELECT * FROM '{corpus_dir}/pages.parquet'"
        )
        expected = pa.table(connection.sql(get_sql_definition(url_verdicts)))
    assert_same_rows(url_verdicts(spark, corpus_dir).toArrow(), expected)


def test_uses_default_verdict_when_rules_are_empty(spark):
    pages = spark.sql("SELECT 'http://a.net/' AS url")
    rules = spark.sql("SELECT '' AS host, '' AS path, '' AS verdict LIMIT 0")
    assert apply_url_rules(pages, rules, default="block").first()[3:] == (None, "block")


def test_rejects_unknown_verdict():
    with pytest.raises(ValueError, match="allow or block"):
        RuleTrie([("net", "/", "maybe")])
