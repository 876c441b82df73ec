import pytest
from pyspark.sql.functions import col

from factvintage.llm.queries import URL_RULES
from factvintage.llm.urls import RULE_SCHEMA, filter_urls, contains_any_word
from tests.llm.corpus import table

SCHEMA = "url string, bad boolean"

# All URLs are synthetic.
EXPECTED_BY_URL = {
    "HTTP://WWW.Example.ORG/es/A?x=/y": (
        "www.example.org",
        "/es/A",
        "example.org/es/",
        "block",
    ),
    "http://example.org/en/12#top": (
        "example.org",
        "/en/12",
        "example.org/en/1",
        "block",
    ),
    "http://example.org/en/21": ("example.org", "/en/21", "org/", "allow"),
    "http://badexample.org/es/": ("badexample.org", "/es/", "org/", "allow"),
    "http://example.org?to=http://a.com/de/": ("example.org", "", None, "allow"),
    "http://Ä.com/de/x\ny": ("Ä.com", "/de/x\ny", "com/de/", "block"),
    "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
    "http://tie.test/": ("tie.test", "/", "tie.test/", "block"),
    "http://deep.test" + "/x" * 3000: ("deep.test", "/x" * 3000, None, "allow"),
    "example.org/es/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


@pytest.fixture(scope="module")
def judged(spark):
    rows = [(url, None) for url in EXPECTED_BY_URL] + [
        ("http://once.test/a", True)
    ] * 300
    for index in range(30):
        slug = "".join(chr(ord("g") + int(digit)) for digit in str(index))
        is_labelled = index < 20
        rows += [
            (f"http://shop.test/tag/{slug}/page{index}", True if is_labelled else None),
            (f"http://shop.test/news/{index}", False if is_labelled else None),
            (f"http://other.test/tag/{slug}/page{index}", None),
            (
                f"http://even.test/{'abc'[index % 3]}/{index}",
                True if index < 6 else None,
            ),
        ]
    rules = [*URL_RULES, ("allow", "tie.test", "/"), ("block", "tie.test", "/")]
    rules.append(("block", None, ""))
    result_df = filter_urls(
        table(spark, rows, SCHEMA), table(spark, rules, RULE_SCHEMA), col("bad")
    )
    result_rows = result_df.collect()
    assert len(result_rows) == len(rows) and {row.node for row in result_rows} == {
        "extra"
    }
    return {row.url: row for row in result_rows}


def test_longest_matching_rule_takes_precedence(judged):
    fields = ("host", "path", "rule", "verdict")
    assert {
        url: tuple(judged[url][name] for name in fields) for url in EXPECTED_BY_URL
    } == EXPECTED_BY_URL


def test_high_purity_template_blocks_unlabelled_pages_on_same_host_only(judged):
    spam = judged["http://shop.test/tag/il/page25"]
    news = judged["http://shop.test/news/25"]
    assert (spam.template, spam.verdict) == ("/tag/*/page*", "block")
    assert spam.purity == pytest.approx((20 + 2 * (1 / 22)) / 22)
    assert (news.template, news.verdict) == ("/news/*", "allow")
    assert judged["http://other.test/tag/il/page25"].verdict == "allow"


def test_merges_similar_branches_and_aggregates_labels(judged):
    page = judged["http://even.test/c/29"]
    assert (page.template, page.purity, page.verdict) == ("/*/*", 7 / 8, "block")


def test_duplicates_of_single_labelled_url_do_not_block_template(judged):
    page = judged["http://once.test/a"]
    assert (page.purity, page.verdict) == (2 / 3, "allow")


def test_weak_labels_match_whole_words_only(spark):
    urls_df = table(
        spark, [("http://Spam-x.test",), ("http://spams.test",), (None,)], "url string"
    )
    assert urls_df.select(contains_any_word("url", ["spam"])).collect() == [
        (True,),
        (False,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        filter_urls(table(spark, [], SCHEMA), table(spark, [], RULE_SCHEMA)).collect()
        == []
    )
