"""Test the rule trie against a linear scan, and filtering of example URLs (all synthetic)."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from broadsheet.llm.jobs import URL_RULES
from broadsheet.llm.url_filter import VERDICTS, UrlRule, RuleTrie, apply_url_rules
from tests.llm.corpora import counted, with_conflicting_columns

HOSTS = st.lists(st.sampled_from(["a", "b", "ab"]), min_size=1, max_size=3).map(
    ".".join
)
PATHS = st.just("") | st.text("ab/", max_size=5).map("/{}".format)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.builds(UrlRule, st.sampled_from(VERDICTS), HOSTS, PATHS), max_size=30),
    HOSTS,
    PATHS,
)
def test_trie_returns_longest_matching_rule(rules, host, path):
    trie = RuleTrie()
    for rule in rules:
        trie.add(rule)
    matches = [
        r
        for r in rules
        if f".{host}".endswith(f".{r.host}") and path.startswith(r.path)
    ]
    ranked = sorted(
        matches, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    assert trie.match(host, path) == (ranked[-1] if ranked else None)


def test_handles_edge_case_urls(spark):
    long_path = "/en/" + "x/" * 500_000
    cases = {
        "https://WWW.Example.NET/en/1?a=/de/": (
            "www.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://example.net/en": ("example.net", "/en", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "://É.example.com/de/\n#x://org/fr/": (
            "É.example.com",
            "/de/\n",
            "example.com/de/",
            "block",
        ),
        "ftp://org/fr/": ("org", "/fr/", "org/fr/", "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        f"http://example.net{long_path}": (
            "example.net",
            long_path,
            "example.net/en/",
            "allow",
        ),
        **dict.fromkeys(["example.net/x", "", None], ("", "", None, "allow")),
    }
    pages_df = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in cases] * 2, "url string")
    )
    result_df = apply_url_rules(pages_df, URL_RULES)
    assert set(result_df.columns) == {*pages_df.columns, "host", "rule", "verdict"}
    actual = counted(result_df, "url", "host", "path", "rule", "verdict")
    assert actual == {(url, *expected): 2 for url, expected in cases.items()}
    assert counted(apply_url_rules(pages_df, [], "block"), "verdict") == {
        ("block",): 2 * len(cases)
    }
    assert apply_url_rules(pages_df.limit(0), URL_RULES).collect() == []


@pytest.mark.parametrize(
    "parts", [("deny", "a", "/"), ("block", "", "/"), ("block", "a", "b")]
)
def test_rejects_malformed_rule(parts):
    with pytest.raises(ValueError):
        UrlRule(*parts)
