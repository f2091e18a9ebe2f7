from pyspark.sql.functions import col, expr

from shelfline.llm.jobs import URL_RULES
from shelfline.llm.url_filter import BloomCascade, classify_urls
from tests.llm.corpus import to_sorted_tuples, table

PAGES_SCHEMA = "page_id BIGINT, url STRING"
RULES_SCHEMA = "host STRING, path STRING, verdict STRING"

# The URLs are synthetic test data.
CASES = [
    ("https://Shop.COM/a?b#c", "shop.com", "/a", "com/", "allow"),
    ("http://m.example.com/en/1", "m.example.com", "/en/1", "example.com/en/", "block"),
    (
        "http://a.www.example.com/en/",
        "a.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://example.com?x=/en/", "example.com", "", None, "allow"),
    ("ftp://net/es/x://a.com/", "net", "/es/x://a.com/", "net/es/", "block"),
    ("http://É.net:80/fr/", "É.net:80", "/fr/", None, "allow"),
    ("http://a.spam.org/x", "a.spam.org", "/x", None, "block"),
    ("http://nospam.org/x", "nospam.org", "/x", None, "allow"),
    ("http://spam.com/x", "spam.com", "/x", "com/", "allow"),
    ("http://both.org/", "both.org", "/", "both.org/", "block"),
    ("http://a.io/bc", "a.io", "/bc", "a.io/", "allow"),
    (
        "http://a.net/fr/" + "x" * 100_000,
        "a.net",
        "/fr/" + "x" * 100_000,
        "net/fr/",
        "block",
    ),
    *[(url, "", "", None, "allow") for url in (None, "", "example.com/en/")],
]


def test_applies_longest_matching_rule_and_falls_back_to_blocklist(spark):
    extra_rules = [
        ("both.org", "/", "allow"),
        ("BOTH.org", "/", "block"),
        (None, "/", "block"),
    ]
    extra_rules += [("a.io", "/", "allow"), ("io", "/bc", "block")]
    cases = [*enumerate(CASES), (None, CASES[1]), (0, CASES[0])]
    classified_df = classify_urls(
        table(spark, [(page_id, case[0]) for page_id, case in cases], PAGES_SCHEMA),
        spark.createDataFrame([*URL_RULES, *extra_rules], RULES_SCHEMA),
        spark.createDataFrame(
            [("Spam.org",), ("spam.com",), (None,), ("",)], "domain STRING"
        ),
    )
    assert to_sorted_tuples(classified_df) == to_sorted_tuples(
        (page_id, *case[1:]) for page_id, case in cases
    )
    plan = classified_df._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and "Exchange" not in plan


def test_bloom_cascade_is_exact_despite_per_level_false_positives(spark):
    universe = spark.range(20_000).selectExpr("id", "string(id) AS key")
    cascade = BloomCascade.build(
        universe.where("id % 20 = 0"), universe, 1000, bits_per_key=6
    )
    assert len(cascade.levels) >= 3
    assert universe.where(cascade.holds(col("key")) != expr("id % 20 = 0")).isEmpty()


def test_handles_empty_tables(spark):
    rules_and_blocklist = spark.createDataFrame(
        [], RULES_SCHEMA
    ), spark.createDataFrame([], "domain STRING")
    assert classify_urls(table(spark, [], PAGES_SCHEMA), *rules_and_blocklist).isEmpty()
    classified_df = classify_urls(
        table(spark, [(1, "http://a.com/")], PAGES_SCHEMA), *rules_and_blocklist
    )
    assert to_sorted_tuples(classified_df) == [(1, "a.com", "/", None, "allow")]
