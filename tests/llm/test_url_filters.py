"""Test the range join against brute-force matching of every rule to every URL. All URLs are synthetic."""

import random

import duckdb
import pyarrow as pa

from feedfold.llm import queries
from feedfold.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rules_df
from tests.llm.corpora import assert_colliding_columns_unchanged, with_colliding_columns
from tests.support.recording import recorded
from tests.support.results import assert_same_rows, make_df

PAGE_SCHEMA = "page_id bigint, url string"


def test_nested_rules_match_brute_force_across_many_ranges(spark, as_if_large):
    rng = random.Random(4)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "ab", "a-b", "é", "📦"], k=rng.randint(1, 3)))
        return host, "".join(
            rng.choices(["/", "/x", "/x!", "/\uffff"], k=rng.randrange(4))
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), *generate_host_and_path()) for _ in range(150)
    ]
    url_parts = [generate_host_and_path() for _ in range(800)] + [("a.a", "/x/")] * 400

    def match_rule(host, path):
        matches = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        best_match = max(
            matches,
            key=lambda rule: (len(rule[1] + rule[2]), len(rule[1]), rule[0]),
            default=None,
        )
        return (
            (best_match[1] + best_match[2], best_match[0])
            if best_match
            else (None, BLOCK)
        )

    pages_df = make_df(
        spark,
        PAGE_SCHEMA,
        [(i, f"http://{host}{path}?x") for i, (host, path) in enumerate(url_parts)],
    )
    with recorded(spark) as recording:
        actual_df = apply_url_rules(
            pages_df,
            make_df(spark, "verdict string, host string, path string", rules),
            default=BLOCK,
        )
        assert_same_rows(
            actual_df.drop("url"),
            [(i, *parts, *match_rule(*parts)) for i, parts in enumerate(url_parts)],
        )
    recording.assert_sound(python_allowed=True)


def test_handles_edge_case_urls_and_rules(spark):
    cases = [
        (None, "", "", None, ALLOW),
        ("example.com/en/", "", "", None, ALLOW),
        (
            "HTTP://WWW.Example.COM/en/A#b?c",
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            ALLOW,
        ),
        (
            "x://É.example.com/en/\n?u=y://net/es/",
            "É.example.com",
            "/en/\n",
            "example.com/en/",
            BLOCK,
        ),
        ("x://notexample.com/en/", "notexample.com", "/en/", "com/", ALLOW),
        ("x://example.com?/en/", "example.com", "", None, ALLOW),
        ("x://net/ES/", "net", "/ES/", None, ALLOW),
        (
            f"x://{'a.' * 50_000}net/fr/",
            f"{'a.' * 50_000}net",
            "/fr/",
            "net/fr/",
            BLOCK,
        ),
        ("x://org", "org", "", "org", BLOCK),
        ("x://org", "org", "", "org", BLOCK),
    ]
    rules = [
        *queries.URL_RULES,
        (BLOCK, None, "/"),
        (None, "net", "/"),
        (BLOCK, "ORG", None),
        (BLOCK, "", ""),
    ]
    pages_df = with_colliding_columns(
        make_df(spark, PAGE_SCHEMA, [(None, case[0]) for case in cases]), "host"
    )
    actual = apply_url_rules(pages_df, create_rules_df(spark, rules)).collect()
    assert_same_rows(
        [(row.url, row.host, row.path, row.rule, row.verdict) for row in actual], cases
    )
    assert_colliding_columns_unchanged(actual, "page_id")


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            make_df(spark, PAGE_SCHEMA, []), create_rules_df(spark, queries.URL_RULES)
        ).collect()
        == []
    )
    assert (
        apply_url_rules(
            make_df(spark, PAGE_SCHEMA, [(1, "x://a/")]), create_rules_df(spark, [])
        )
        .first()
        .verdict
        == ALLOW
    )


def test_query_matches_reference_sql(spark, test_data):
    with duckdb.connect() as connection:
        connection.read_parquet(str(test_data / "sf0.01/pages.parquet")).create_view(
            "pages"
        )
        expected = pa.table(connection.sql(queries.URL_VERDICTS_SQL))
    assert_same_rows(queries.url_verdicts(spark, str(test_data / "sf0.01")), expected)
