"""URL parts and rules by hand, the classifier by held-out urls."""

from __future__ import annotations

import random

from bidlab.llm.labelled_urls import labelled_urls
from bidlab.llm.url_filter import judge_urls, train_url_classifier, urls_labelled_by_rules

RULES = {"org/": "allow", "example.org/es/": "block", "net/x": "block"}


def test_parts_and_rules(spark):
    cases = {
        "http://WWW.Example.ORG/es/A?q=1#t": ("www.example.org", "/es/A", "example.org/es/", "block"),
        "https://example.org/esp": ("example.org", "/esp", "org/", "allow"),
        "x://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://a.net/xy://b": ("a.net", "/xy://b", "net/x", "block"),
        "http://ÀB.org/": ("Àb.org", "/", "org/", "allow"),
        "http://a.org": ("a.org", "", None, None),
        "a.org?u=http://b.org/": ("b.org", "/", "org/", "allow"),
        "http://a.org#/": ("a.org", "", None, None),
        "a.org/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
        "http://" + "a" * 50000 + ".org/" + "b" * 50000: ("a" * 50000 + ".org", "/" + "b" * 50000, "org/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(cases)], "page_id long, url string, host string")
    got = judge_urls(pages, RULES, urls_labelled_by_rules(pages, RULES)).orderBy("page_id").collect()
    assert len(got) == len(cases)
    for row, want in zip(got, cases.values()):
        assert (row.host, row.path, row.rule) == want[:3]
        assert row.verdict == want[3] or want[3] is None and row.verdict in ("allow", "block")


def test_no_labels_and_no_pages(spark):
    pages = spark.createDataFrame([(1, "http://a.com/"), (1, "http://a.com/"), (None, None)], "page_id long, url string")
    none = spark.createDataFrame([(None, "allow"), ("http://a.com/", None)], "url string, verdict string")
    assert train_url_classifier(none) is None
    assert [r.verdict for r in judge_urls(pages, {}, none).collect()] == ["allow"] * 3
    assert judge_urls(pages.limit(0), RULES, none).count() == 0


def test_classifier_on_unseen_hosts(spark):
    rng = random.Random(3)
    name = lambda: "".join(rng.choices("abcdefgh", k=7))
    urls = [(f"http://{name()}.com/{w}/{name()}", v) for _ in range(150) for w, v in (("casino-bonus", "block"), ("science/notes", "allow"))]
    labelled = spark.createDataFrame(urls[:200], "url string, verdict string")
    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(urls[200:])], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, {}, labelled).collect()}
    assert sum(got[i] == v for i, (_, v) in enumerate(urls[200:])) >= 0.95 * len(got)


def test_labelled_urls_judge_other_sites(spark):
    """Made-up sites that the labelled table does not name."""
    block = ["casino-bets.example.com", "www.cheap-pills.example.net", "blog.free-porn.example.org", "spam-ads.example.com", "poker-bonus.example.net"]
    allow = ["city-museum.example.com", "www.ororhe.example.net", "blog.thandet.example.org", "history-forum.example.com", "qwzkv.example.net"]
    pages = spark.createDataFrame([(i, f"https://{h}/en/{i}") for i, h in enumerate(block + allow)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in judge_urls(pages, {}, labelled_urls(spark)).collect()}
    assert [got[i] for i in range(10)] == ["block"] * 5 + ["allow"] * 5
