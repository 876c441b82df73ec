import random
from collections import Counter

import pytest

from factvintage.llm import dom
from factvintage.llm.wrappers import extract_main_text
from tests.llm.corpus import table, words

SCHEMA = "page_id long, url string, html string"


# All sites, ads and reader comments below are synthetic.
def declared_page(rng, title, paragraphs):
    """Render a page with semantic HTML that separates content from boilerplate."""
    noise = " ".join(words(rng, 200))
    return f"""<html><head><title>{noise}</title><script>var end = "</p>";</script></head>
        <body class="has-sidebar"><header><h1>Site</h1><nav><a href="/">{noise}</a></nav></header>
        <div class="cookie-notice">{noise}</div><main><article><header><h1>{title}</h1></header>
        <p>{"<div class='ad'>Buy</div><p>".join(paragraphs)}<footer>{noise}</footer></article>
        <section id="comments"><article><p>{noise}</p></article></section></main>
        <aside>{noise}</aside><form>Search<button>Go</button></form><footer>Imprint</footer>"""


def bare_page(rng, title, paragraphs):
    """Render a page whose boilerplate is detectable only by comparing pages on the same host."""
    banner = "<div>We are moving house</div>" * rng.randrange(2)
    links = "".join(
        f'<li><a href="/{word}">{word}</a>' for word in words(rng, rng.randint(3, 30))
    )
    return f"""<body>{banner}<div><div>Daily Words</div><ul>{links}</ul></div>
        <div><h1>{title}</h1><div>By our staff</div>
        <div><p>{"<p>".join(paragraphs)}<p>Please tell your friends</div></div>
        <div>Made in {rng.random()} seconds</div><div>All rights reserved</div>"""


def section_page(rng, title, paragraphs):
    """Render a page that shares no template slots with the other layouts."""
    links = "".join(f'<dd><a href="/{word}">{word}</a></dd>' for word in words(rng, 2))
    return f"""<body><center><h3>Garden corner</h3><dl>{links}</dl><h1>{title}</h1>
        <blockquote><p>{"<p>".join(paragraphs)}<p>Happy digging</blockquote>
        <address>Write to the gardener</address></center>"""


def generate_site(rng, render_page, num_pages):
    for index in range(num_pages):
        title, *paragraphs = (
            " ".join(words(rng, 30)) for _ in range(rng.randint(2, 12))
        )
        paragraphs += ["a line that some articles share"] * (index % 3 == 0)
        yield render_page(rng, title, paragraphs), " ".join([title, *paragraphs])


@pytest.fixture(scope="module")
def sites():
    rng = random.Random(12)
    article = words(rng, 40)
    long_text = words(rng, 60_000)
    edits = [[*article, f"edit{n}"] for n in range(8)]
    return {
        "single": list(generate_site(rng, declared_page, 1)),
        "declared": list(generate_site(rng, declared_page, 12)),
        "bare": list(generate_site(rng, bare_page, 250)),
        "copied": list(generate_site(rng, bare_page, 1)) * 40
        + list(generate_site(rng, bare_page, 7)),
        "edited": [
            (f"<article><h1>T</h1><p>{'<p>'.join(s)}", " ".join(["T", *s]))
            for s in edits
        ],
        "long": [("<div>" + "</div><div>".join(long_text), " ".join(long_text))],
        "deep": [("<div>" * 5000 + "bottom", "bottom")],
        "blank": [(None, ""), ("", ""), ("<p> </p><style>p {}</style>", "")],
        None: [
            (
                "a&amp;b &#233;t<b>&eacute;</b>\n <![odd]></i><!-- no -->x<br>y",
                "a&b été x y",
            )
        ],
    }


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_extracts_only_article_text(request, session, sites):
    pages = [
        (host and f"http://{host}.test/", *page)
        for host in sites
        for page in sites[host]
    ]
    rows = [
        (index % 300 or None, url, html) for index, (url, html, _) in enumerate(pages)
    ]
    actual = extract_main_text(
        table(request.getfixturevalue(session), rows, SCHEMA)
    ).collect()
    expected = Counter((*row[:2], page[2]) for row, page in zip(rows, pages))
    assert len(actual) == len(rows)
    mismatches = Counter(map(tuple, actual)) - expected
    assert [(url, text[:60], text[-90:]) for _, url, text in mismatches] == []


def find_mismatched_texts(spark, pages):
    rows = [
        (page_id, "http://large.test/", html) for page_id, (html, _) in enumerate(pages)
    ]
    actual = extract_main_text(table(spark, rows, SCHEMA)).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(pages)))
    return [row.text for row in actual if row.text != pages[row.page_id][1]]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_removes_boilerplate_from_small_section_of_large_host(request, session):
    rng = random.Random(3)
    pages = [*generate_site(rng, bare_page, 1500), *generate_site(rng, section_page, 6)]
    assert find_mismatched_texts(request.getfixturevalue(session), pages) == []


def test_outlier_pages_on_large_host_keep_text_without_affecting_other_pages(spark):
    rng = random.Random(4)
    pages = [
        (html.replace("h1>", "h2>"), text)
        for html, text in generate_site(rng, bare_page, 900)
    ]
    html, text = next(generate_site(rng, bare_page, 1))
    pages.append((html.replace("h1>", "h4>"), text))
    article = " ".join(words(rng, 80))
    pages += [
        (f"<article><h1>Take {n}</h1><p>{article}", f"Take {n} {article}")
        for n in range(6)
    ]
    assert find_mismatched_texts(spark, pages) == []


def test_tree_matching_skips_optional_sibling():
    page, _ = dom.parse_html(
        "<div>Sale</div><div>Menu</div><div><p>one<p>two</div><div>End</div>"
    )
    seed, _ = dom.parse_html("<div>Menu</div><div><p>other</div><div class=x>End</div>")
    assert dom.match_trees(page, seed)[1] == {1: (0, {}), 2: (1, {0: (0, {})})}


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(table(spark, [], SCHEMA)).collect() == []
