import random

import pytest
from pyspark.errors import PySparkException

from tests.llm.texts import preserves_clashing_columns, with_clashing_columns
from wayledger.llm.jobs import URL_RULES
from wayledger.llm.url_filter import MAX_TRIE_CHARS, classify_urls

RULES_SCHEMA = "verdict string, host string, path string"
PAGES_SCHEMA = "page_id long, url string"
parametrize_match_strategy = pytest.mark.parametrize(
    "max_trie_chars", [MAX_TRIE_CHARS, -1], ids=["trie", "join"]
)


@parametrize_match_strategy
def test_classifies_hand_labelled_urls(spark, max_trie_chars):
    expected = [
        (
            "https://WWW.Example.NET/en/A?x=/de/#y",
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        ("https://example.net/en", "example.net", "/en", "net/", "block"),
        ("https://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("https://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("https://example.net?a=/", "example.net", "", None, "allow"),
        ("https://internet/", "internet", "/", None, "allow"),
        ("https://example.com:80/de/", "example.com:80", "/de/", None, "allow"),
        (
            "a://É.org/fr/\nb://example.com/de/",
            "É.org",
            "/fr/\nb://example.com/de/",
            "org/fr/",
            "allow",
        ),
        (
            "x://" + "a." * 300 + "net" + "/b" * 300,
            "a." * 300 + "net",
            "/b" * 300,
            "net/",
            "block",
        ),
        ("example.com/de/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_clashing_columns(
        spark.createDataFrame(enumerate(row[0] for row in expected), PAGES_SCHEMA)
    )
    rules = spark.createDataFrame(
        [*URL_RULES, (None, "com", "/"), ("block", None, "")], RULES_SCHEMA
    )
    rows = sorted(classify_urls(pages, rules, max_trie_chars=max_trie_chars).collect())
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in rows
    ] == expected
    assert preserves_clashing_columns(rows)


@parametrize_match_strategy
def test_random_rules_match_brute_force(spark, max_trie_chars):
    rng = random.Random(2)

    def generate_host_and_path() -> tuple[str, str]:
        path = "/" + "".join(rng.choices("ab/", k=rng.randint(0, 5)))
        return ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, 3))), rng.choice(
            [path, path, ""]
        )

    rules = [
        (rng.choice(["allow", "block"]), *generate_host_and_path()) for _ in range(80)
    ]
    urls = [generate_host_and_path() for _ in range(400)]
    pages = spark.createDataFrame(
        [(i, f"http://{host}{path}") for i, (host, path) in enumerate(urls)],
        PAGES_SCHEMA,
    )
    rows = sorted(
        classify_urls(
            pages, spark.createDataFrame(rules, RULES_SCHEMA), "block", max_trie_chars
        ).collect()
    )
    for row, (host, path) in zip(rows, urls, strict=True):
        host_rules = [rule for rule in rules if f".{host}".endswith(f".{rule[1]}")]
        matches = [
            (len(h + p), len(h), verdict, h + p)
            for verdict, h, p in host_rules
            if path.startswith(p)
        ]
        assert (row.verdict, row.rule) == max(matches, default=(0, 0, "block", None))[
            2:
        ]


def test_handles_empty_input_and_rejects_unknown_verdicts(spark):
    page = spark.createDataFrame([(None, "a://b.net/")], PAGES_SCHEMA)
    rules = spark.createDataFrame(list(URL_RULES), RULES_SCHEMA)
    assert classify_urls(page.limit(0), rules).count() == 0
    assert classify_urls(page, rules.limit(0)).first()[-2:] == (None, "allow")
    with pytest.raises(PySparkException, match="must allow or block"):
        classify_urls(page, spark.createDataFrame([("deny", "net", "/")], RULES_SCHEMA))
