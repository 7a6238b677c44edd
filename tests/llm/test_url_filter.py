"""Tests for URL filtering, checked against brute-force matching of every rule to every URL. The URLs are synthetic."""

import re
from random import Random

import duckdb
from pyspark.sql import functions as F

from brinelab.llm import corpus, queries
from brinelab.llm.url_filter import apply_url_rules, build_rule_index, create_rule_table
from tests.llm.support import lower, with_conflicting_columns
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows


def expected_url_decision(url, rules):
    host, path = (
        url_match.groups()
        if (url_match := re.search("://([^/?#]*)([^?#]*)", url or ""))
        else ("", "")
    )
    matching_rules = []
    for verdict, rule in rules:
        domain, slash, prefix = rule.partition("/")
        domain, prefix = (
            ".*".join(map(re.escape, part.split("*")))
            for part in (lower(domain), slash + prefix)
        )
        if re.fullmatch(rf"(.*\.)?{domain}", lower(host), re.DOTALL) and re.match(
            prefix, path, re.DOTALL
        ):
            matching_rules.append((len(rule), verdict == "block", rule, verdict))
    return url, lower(host), path, *max(matching_rules, default=(None, "allow"))[-2:]


def pages(spark, urls):
    return make_df(spark, [(url,) for url in urls], "url string")


def test_query_matches_reference_sql(spark, corpus_dir, capsys):
    connection = duckdb.connect()
    connection.read_parquet(f"{corpus_dir}/pages.parquet").create_view("pages")
    result_df = queries.url_verdicts(spark, corpus_dir)
    assert_same_rows(result_df, connection.sql(queries.URL_VERDICTS_SQL).fetchall())
    result_df.explain()
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|html", capsys.readouterr().out
    )


def test_url_parsing_and_rule_precedence(spark):
    expected = [
        (
            "HTTP://A.Example.NET/en/x?q#f",
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://example.net?/en/", "example.net", "", None, "allow"),
        ("http://example.com/de", "example.com", "/de", None, "allow"),
        ("http://a.org/x://b.net/", "a.org", "/x://b.net/", None, "allow"),
        ("://net/", "net", "/", "net/", "block"),
        ("http://É.net:80/", "É.net:80", "/", None, "allow"),
        ("example.net/", "", "", None, "allow"),
        *[(None, "", "", None, "allow")] * 2,
        (
            f"x://org/fr/{'a/' * 200_000}",
            "org",
            f"/fr/{'a/' * 200_000}",
            "org/fr/",
            "allow",
        ),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row[0] for row in expected])
    ).withColumns({"Host": F.lit(1), "token": F.lit(2)})
    result_df = apply_url_rules(pages_df, create_rule_table(spark, corpus.URL_RULES))
    assert_same_rows(
        result_df.select("url", "host", "path", "rule", "verdict"), expected
    )


def test_indexed_rule_lookup_matches_brute_force(spark):
    rng = Random(0)

    def generate_address(wildcards=()):
        tokens = ["a", "b", "ab", "B", "c+", "(", "\\", "$", "\n", *wildcards]
        host_labels = [
            "".join(rng.choices(tokens, k=rng.randint(1, 2)))
            for _ in range(rng.randint(1, 3))
        ]
        path_parts = rng.choices(
            [f"/{token}" for token in tokens] + tokens, k=rng.randint(0, 3)
        )
        return ".".join(host_labels) + "".join(path_parts)

    rules = [
        (rng.choice(["allow", "block"]), generate_address(wildcards="**"))
        for _ in range(150)
    ]
    urls = [f"http://{generate_address()}" for _ in range(1500)]
    expected = [expected_url_decision(url, rules) for url in urls]
    assert len({row[3] for row in expected}) > 20
    rules_df = make_df(
        spark,
        [*rules, *rules[:9], (None, "a"), ("block", None)],
        "verdict string, rule string",
    )
    assert_same_rows(apply_url_rules(pages(spark, urls), rules_df), expected)


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = make_df(
        spark,
        [(token,) for token in ["com"] * 9 + ["example"] * 5 + ["shop"] * 2],
        "token string",
    )
    expected = {
        "example.com/shop/": "shop",
        "example.com/shop": "example",
        "*ample.com": "com",
        "*/x": "*",
    }
    rules_df = create_rule_table(spark, [("block", rule) for rule in expected])
    assert_same_rows(
        build_rule_index(rules_df, tokens_df).select("rule", "token"), expected.items()
    )


def test_handles_empty_tables(spark):
    assert apply_url_rules(
        pages(spark, []), create_rule_table(spark, corpus.URL_RULES)
    ).isEmpty()
    unmatched_df = apply_url_rules(
        pages(spark, ["a://b/c"]), create_rule_table(spark, []), default="block"
    )
    assert collect_rows(unmatched_df) == [("a://b/c", "b", "/c", None, "block")]
