import re

import pytest

from tests.llm import brute_force
from tests.llm.corpora import collect_by_id, read_values_by_id
from tillhouse.llm.queries import URL_RULES, url_verdicts
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls


def match_url_rules(url):
    url_without_scheme = url.partition("://")[2]
    host, slash, path = re.split("[?#]", url_without_scheme)[0].partition("/")
    host, path = brute_force.ascii_lower(host), slash + path
    matching_rules = [
        rule
        for rule in URL_RULES
        if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
    ]
    return (
        host,
        path,
        max(matching_rules, key=lambda rule: len(rule.host + rule.path), default=None),
    )


def test_longest_matching_rule_takes_precedence(spark, any_corpus, executed_plans):
    actual = collect_by_id(
        url_verdicts(spark, any_corpus), "host", "path", "rule", "verdict"
    )
    urls = read_values_by_id(any_corpus, "pages")
    assert actual.keys() == urls.keys()
    for page_id, url in urls.items():
        host, path, rule = match_url_rules(url)
        assert actual[page_id][:3] == (host, path, rule and rule.host + rule.path)
        assert actual[page_id][3] in ([rule.verdict] if rule else [ALLOW, BLOCK])
    assert executed_plans and not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(executed_plans)
    )


def test_tree_propagates_labels_to_unlabelled_pages_with_same_template(spark):
    # The sites are fictional.
    labels_by_url = {
        **{
            f"http://a.test/{section}/{i}": True
            for section in ("tag", "search")
            for i in range(12)
        },
        **{f"http://a.test/news/{i}.html": i == 0 for i in range(30)},
        **{f"http://a.test/user/{name}/likes": True for name in "abcdefghijkl"},
        **{
            f"http://b.test/{section}/{i}": True
            for section in ("x", "y", "z", "w")
            for i in range(3)
        },
        "http://c.test/tag/1": True,
    }
    expected = {
        "http://a.test/tag/999": ("/tag/{n}", BLOCK),
        "http://a.test/search/77": ("/search/{n}", ALLOW),
        "http://a.test/news/999.html": ("/news/{n}.html", ALLOW),
        "http://a.test/user/somebody/likes": ("/user/*/likes", BLOCK),
        "http://a.test/user/nobody": ("/user/*", ALLOW),
        "http://b.test/x/999": ("/{any}/{n}", BLOCK),
        **{f"http://b.test/about/{i}": ("/about/{n}", ALLOW) for i in range(3)},
        **{f"http://c.test/tag/{i}": ("/tag/{n}", ALLOW) for i in (2, 3)},
        **{
            f"http://d.test/{digit}0a1b2c3d4e5f6a7b.png": ("/{id}.png", ALLOW)
            for digit in "abc"
        },
    }
    urls = [*expected, *labels_by_url]
    pages_df = spark.createDataFrame(
        list(enumerate(urls)), "page_id bigint, url string"
    )
    labels_df = spark.createDataFrame(
        list(enumerate(map(labels_by_url.get, urls))), "page_id bigint, blocked boolean"
    )
    actual = collect_by_id(
        filter_urls(pages_df, [Rule(ALLOW, "a.test", "/search/77")], labels_df),
        "template",
        "verdict",
        "purity",
    )
    assert {
        url: actual[page_id][:2] for page_id, url in enumerate(expected)
    } == expected
    assert actual[urls.index("http://b.test/x/999")][2] == pytest.approx(
        (12 + 2 * 0.1) / (12 + 2)
    )


def test_rejects_rule_with_invalid_verdict(spark):
    with pytest.raises(ValueError):
        filter_urls(
            spark.range(1).selectExpr("id AS page_id", "'' AS url"),
            [Rule("maybe", "org")],
        )
