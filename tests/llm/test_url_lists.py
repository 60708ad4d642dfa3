import random
import re

import numpy as np
import pytest

from tillroll.llm.url_lists import ALLOW, BLOCK, DEFAULT_RULES, build_cascade, judge_urls
from tillroll.llm.workspace import Workspace

RULES = "rule string, verdict string"


def verdict(url: str | None, rules: list) -> tuple:
    """Host, path, rule and verdict by comparing the address with every rule."""
    rest = url.split("://", 1)[1] if url and "://" in url else ""
    host, path = re.fullmatch(r"([^/?#]*)([^?#]*).*", rest, re.S).groups()
    host = re.sub("[A-Z]+", lambda m: m[0].lower(), host)
    best = []
    for rule, kind in rules:
        if rule and not rule.startswith("/"):
            rule_host, slash, rule_path = rule.partition("/")
            if (host == rule_host or host.endswith("." + rule_host)) and path.startswith(slash + rule_path):
                best.append((len(rule), len(rule_host), kind == BLOCK, rule, kind))
    return (host, path, *(max(best)[3:] if best else (None, ALLOW)))


def addresses(rng: random.Random, count: int) -> list:
    hosts = ["example.net", "shop.example.net", "example.com", "xexample.com", "a.b.org", "org", "NET", "net:80", "", ".net", "é.net"]
    paths = ["", "/", "/en/1", "/en", "/de/", "/de/x?y=/en/", "/fr/#a", "/fr/a//b", "?q=://net/", "#x", "/en/\nx"]
    odd = [None, "", "net/", "//net/", "://net/", "a://b://net/"]
    return odd + [rng.choice(["http://", "https://", "x://"]) + rng.choice(hosts) + rng.choice(paths) for _ in range(count)]


def test_urls_equal_a_comparison_with_every_rule(spark):
    rng = random.Random(2)
    urls = [(i, u, "old") for i, u in enumerate(addresses(rng, 400))]
    pages = spark.createDataFrame(urls, "page_id long, url string, verdict string")
    rare = [("b.org/fr/", BLOCK), ("b.org/fr/", ALLOW), ("com", ALLOW), ("net/e", ALLOW), (None, BLOCK), ("/x", BLOCK), ("", BLOCK)]
    for rules in (DEFAULT_RULES, DEFAULT_RULES + rare, []):
        found = judge_urls(pages, spark.createDataFrame(rules, RULES), Workspace(spark, "test"))
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found.collect()}
        assert got == {i: verdict(u, rules) for i, u, _ in urls}
        assert found.columns == ["page_id", "url", "verdict", "host", "path", "rule"]
    assert judge_urls(pages.limit(0), spark.createDataFrame(DEFAULT_RULES, RULES), Workspace(spark, "test")).count() == 0


@pytest.mark.parametrize("bits_per_key", [4, 12])
def test_cascade_is_exact_for_all_keys(spark, bits_per_key):
    keys = spark.range(20_000).selectExpr("id", "xxhash64(id) as h1", "xxhash64(id, 1) as h2")
    cascade = build_cascade(keys.where("id % 7 = 0"), keys.unionAll(keys.limit(50)), Workspace(spark, "test"), "keys", bits_per_key)
    table = keys.toArrow()
    h1, h2, ids = (table[c].to_numpy() for c in ("h1", "h2", "id"))
    assert np.array_equal(cascade.listed(h1, h2), ids % 7 == 0)
    assert len(cascade.levels) > (2 if bits_per_key < 12 else 0)
