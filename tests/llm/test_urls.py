"""URL rules against a plain search through the list, on invented urls."""

from __future__ import annotations

import random
import re

import pytest

from roadwatch.llm.url_rules import filter_urls

RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"),
         ("org", "block"), ("a.org/f", "block"), ("both.org/", "allow"), ("both.org/", "block"), ("/x/", "block"), (None, "block")]
ODD = [None, "", "no host", "://", "http://", "http://net", "http://net/", "HTTP://A.NET/En/?x", "http://x.net?q=/en/",
       "http://x.net#/", "http://u@a.example.net:80/en/", "http://notexample.net/en/", "http://.net/", "http://net./",
       "a://b.net/http://c.org/fr/", "http://ü.example.com/de/ü", "http://" + "a." * 3000 + "net/" + "x" * 30000]


def plain(url: str | None) -> tuple:
    found = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda m: m[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule, verdict in RULES:
        if rule and rule[0] != "/":
            own, slash, rest = rule.partition("/")
            if (host == own or host.endswith("." + own)) and path.startswith(slash + rest):
                fits.append((len(rule), len(own), verdict, rule))
    _, _, verdict, rule = max(fits, default=(0, 0, "allow", None))
    return host, path, rule, verdict


@pytest.fixture(scope="module")
def pages(spark):
    pick = random.Random(1)
    hosts = ["a", "b", "example", "net", "com", "org", "both"]
    urls = ODD + [f"http://{'.'.join(pick.choices(hosts, k=pick.randint(1, 4)))}/{pick.choice(['', 'en/', 'de/', 'fr/', 'f'])}"
                  f"{pick.randint(0, 9)}{pick.choice(['', '?a', '#b'])}" for _ in range(1500)]
    rows = [(k // 2, url, "clash") for k, url in enumerate(urls)] + [(0, urls[-1], "clash")] * 2
    return rows, spark.createDataFrame(rows, "page_id long, url string, rule string")


@pytest.mark.parametrize("rate", [None, 0.5])
def test_verdicts_equal_a_plain_search(spark, pages, rate):
    rows, table = pages
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    got = sorted(map(tuple, filter_urls(table, rules, rate=rate).collect()), key=str)
    assert got == sorted([(page_id, *plain(url)) for page_id, url, _ in rows], key=str)


def test_empty_tables(spark, pages):
    rules = spark.createDataFrame(RULES, "rule string, verdict string")
    assert filter_urls(pages[1].limit(0), rules).count() == 0
    assert {r.verdict for r in filter_urls(pages[1], rules.limit(0), "block").collect()} == {"block"}
