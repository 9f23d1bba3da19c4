"""Test indexed rule matching against a brute-force check of every rule on every URL. The URLs are synthetic."""

import random
import re
from fnmatch import fnmatchcase

import pytest

from rostrum.llm.url_filter import index_rules, apply_url_rules
from rostrum.operators.reports import create_small_dataframe
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents

PAGES = "page_id long, url string"
RULES = "verdict string, host string, path string"


def brute_force_filter_url(page_id, url, rules):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = (
        (re.sub("[A-Z]", lambda match: match[0].lower(), url_match[1]), url_match[2])
        if url_match
        else ("", "")
    )
    matching_rules = [
        (len(domain + path_prefix), verdict, domain + path_prefix)
        for verdict, domain, path_prefix in rules
        if (fnmatchcase(host, domain) or fnmatchcase(host, f"*.{domain}"))
        and fnmatchcase(path, f"{path_prefix}*")
    ]
    _, verdict, rule = max(matching_rules, default=(0, "allow", None))
    return page_id, host, path, rule, verdict


@pytest.mark.parametrize("large", [False, True])
def test_verdicts_match_brute_force(spark, request, large):
    if large:
        request.getfixturevalue("as_if_large")
    rng = random.Random(20)
    hosts = [
        "com",
        "example.com",
        "www.example.com",
        "myexample.com",
        "examplexcom",
        "example.com.net",
        "é.org",
    ]
    paths = [
        "",
        "/",
        "/en",
        "/en/",
        "/english",
        "/EN/",
        "/a/en/b",
        "/a.b(c)+",
        "/aXb(c)+",
        "/a\\E",
        "/line\nfeed/b",
    ]
    patterns = [
        (host, path)
        for host in [*hosts, "ex*.com", "*"]
        for path in [*paths[2:], "/*/b", "/*n*i"]
    ]
    rules = [
        (rng.choice(["allow", "block"]), *pattern)
        for pattern in rng.choices(patterns, k=45)
    ]
    rules += [
        ("allow", "com", "/"),
        ("block", "com", "/"),
        ("block", "é.org", ""),
        ("block", "*", "/*sh"),
    ]
    urls = [
        f"https://{subdomain}{host}{path}?next=http://é.org/#x"
        for host in hosts
        for path in paths
        for subdomain in ("", "M.")
    ]
    urls += [
        None,
        "",
        "example.com/en/",
        "://",
        "http://É.org",
        "http://com#/",
        "http://com/" + "en/" * 50_000,
    ]
    pages = [*enumerate(urls + ["http://example.com/en/"] * 300), (5, urls[5])]

    actual = rows(
        apply_url_rules(
            documents(spark, [*pages, (None, urls[5])], PAGES),
            documents(spark, rules, RULES),
        )
    )
    assert_same_rows(actual, [brute_force_filter_url(*page, rules) for page in pages])


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "ads.example.com", "/en/"),
        ("block", "com", "/rare"),
        ("block", "rare*.com", None),
    ]
    rules += [("block", None, None), (None, "ignored.com", "/")]
    tokens_df = create_small_dataframe(
        spark,
        [(token,) for token in "com com com example example en en ads".split()],
        "token string",
    )
    assert dict(
        rows(
            index_rules(create_small_dataframe(spark, rules, RULES), tokens_df).select(
                "rule", "token"
            )
        )
    ) == {
        "ads.example.com/en/": "ads",
        "com/rare": "com",
        "rare*.com": "com",
        "*": "",
    }


def test_handles_empty_rules_or_pages(spark):
    pages_df = documents(spark, [(1, "http://a/b")], PAGES)
    rules_df = documents(spark, [("allow", "a", "/")], RULES)
    assert rows(apply_url_rules(pages_df, rules_df.limit(0), default="block")) == [
        (1, "a", "/b", None, "block")
    ]
    assert rows(apply_url_rules(pages_df.limit(0), rules_df)) == []
