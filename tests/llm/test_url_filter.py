"""Test URL filter rules and learned templates on synthetic sites."""

import re

from pyspark.sql.functions import col

from pricewright.llm import queries
from pricewright.llm.url_filter import ALLOW, UrlRule, classify_urls, mentions_spam
from pricewright.operators.frames import create_local_dataframe
from pricewright.sources.tables import read_table
from tests.llm.corpora import collect_by_id


def run_url_filter(spark, labelled_urls, rules=()):
    rows = [
        (page_id, url, is_bad, "x", "x")
        for page_id, (url, is_bad) in enumerate(labelled_urls)
    ]
    schema = "page_id BIGINT, url STRING, bad BOOLEAN, host STRING, purity STRING"
    result_df = classify_urls(
        create_local_dataframe(spark, rows, schema), col("bad"), rules
    )
    return sorted(result_df.collect())


def plain_rule(url):
    url_match = re.search("://([^/?#]*)([^?#]*)", url or "")
    host, path = url_match.groups() if url_match else ("", "")
    host = re.sub("[A-Z]", lambda match: match[0].lower(), host)
    matching_rules = [
        (len(rule.name), rule.name, rule.verdict)
        for rule in queries.URL_RULES
        if (host == rule.host or host.endswith(f".{rule.host}"))
        and path.startswith(rule.path)
    ]
    return host, path, *max(matching_rules, default=(0, None, "allow"))[1:]


def test_longest_matching_rule_takes_precedence(spark):
    urls = [
        None,
        "",
        "example.net/en/",
        "://",
        "http://Example.NET/en/1",
        "http://É.org/fr/",
    ]
    urls += ["http://a.example.net/EN/", "http://x.net", "http://x.net?a=/b"]
    urls += ["http://net/", "http://subnet/"]
    urls += [
        "http://badexample.com/de/",
        "a://b.org/fr/?c://d.net/",
        "http://x.net:80/a\nb#c",
    ]
    urls += ["http://x.com/" + "deep/" * 20_000, None]
    actual = run_url_filter(spark, [(url, None) for url in urls], queries.URL_RULES)
    assert [row[1:5] for row in actual] == list(map(plain_rule, urls))


def test_templates_generalise_merge_and_classify_unlabelled_pages(spark):
    def make_labelled_urls(url_template, n_bad):
        return [(f"http://{url_template.format(n)}", n < n_bad) for n in range(20)]

    labelled_urls = [
        *make_labelled_urls("a.com/news/{}.html", 0),
        *make_labelled_urls("a.com/blog/{}.html", 1),
    ]
    labelled_urls += [
        *make_labelled_urls("a.com/ads/{}", 20),
        *make_labelled_urls("a.com/promo/{}", 19),
    ]
    labelled_urls += [
        *make_labelled_urls("b.com/ads/{}", 0),
        *make_labelled_urls("c.com/mixed/{}", 10),
        ("http://d.com/x", True),
    ]
    labelled_urls += [
        (f"http://e.com/user/{name}/{page}", page == "links")
        for name in "abcdefghijkl"
        for page in ("links", "posts")
    ]
    expected = {
        "http://a.com/ads/77777": ("block", "a.com/{ads..promo}/{n}"),
        "http://a.com/promo/5?x=1": ("allow", "a.com/{ads..promo}/{n}"),
        "http://a.com/news/999.html": ("allow", "a.com/{blog..news}/{n}.html"),
        "http://b.com/ads/77777": ("allow", "b.com/ads/{n}"),
        "http://c.com/mixed/77": ("allow", "c.com/mixed/{n}"),
        "http://d.com/y": ("allow", "d.com/*"),
        "http://e.com/user/zoe/links": ("block", "e.com/user/*/links"),
        "http://e.com/user/zoe/posts": ("allow", "e.com/user/*/posts"),
        "http://new.com": ("allow", "new.com"),
    }
    rules = [UrlRule(ALLOW, "a.com", "/promo/")]
    actual = run_url_filter(
        spark, [*((url, None) for url in expected), *labelled_urls], rules
    )
    assert (
        dict(zip(expected, ((row.verdict, row.template) for row in actual))) == expected
    )


def test_distinguishes_paths_that_differ_only_beyond_max_depth(spark):
    urls = [
        (f"http://a.com/a/b//c/d/e/f/g/{section}/{i}/", section == "ads")
        for section in ("ads", "news")
        for i in range(20)
    ]
    assert {(row.template, row.verdict) for row in run_url_filter(spark, urls)} == {
        ("a.com/a/b/c/d/e/f/g/ads/{n}", "block"),
        ("a.com/a/b/c/d/e/f/g/news/{n}", "allow"),
    }


def test_spam_keywords_match_whole_words_only(spark):
    pages_df = create_local_dataframe(
        spark, [("<b>CASINO</b>",), ("alphabets spills",), (None,)], "html STRING"
    )
    assert pages_df.select(mentions_spam(col("html"))).collect() == [
        (True,),
        (False,),
        (None,),
    ]


def test_empty_input(spark):
    assert run_url_filter(spark, []) == []


def test_url_query(spark, typical_dir):
    actual = collect_by_id(queries.url_verdicts(spark, typical_dir), "page_id")
    pages = read_table(spark, typical_dir, "pages").collect()
    assert len(actual) == len(pages)
    for page in pages:
        row, (host, path, rule, verdict) = actual[page.page_id], plain_rule(page.url)
        assert (row.host, row.path, row.rule) == (host, path, rule)
        assert row.verdict == (
            verdict if rule else "block" if row.purity >= 0.7 else "allow"
        )
