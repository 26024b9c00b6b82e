import itertools

import numpy as np
import pytest

from storeledger.llm.html_text import block_tree, classify, extract_main_text, main_text
from storeledger.llm.url_rules import HOST_RULES, judge_urls

PAGE = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><a href="/">Home</a></nav>
<article><h1>A &amp; B</h1><div class="ad">buy this</div><p>First<br>line <b>bold</b>text.<p>Yes.</article>
<div class="comments"><p>I liked the article very much</p></div><footer>&copy; us</footer>"""


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", PAGE), (2, None, None), (3, "u", ""), (3, "u", ""), (4, "u", "<nav>menu</nav>"), (5, "u", "<article>cut &am")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    texts = sorted((r.page_id, r.text, r.n_chars) for r in found)
    assert texts[0] == (1, "A & B\nFirst line boldtext.\nYes.", 31)
    assert [t[1] for t in texts[1:]] == ["", "", "", "", "cut &am"]


def test_marked_regions_decide_whatever_the_size():
    sizes = [(0, 0.0), (1, 1.0), (30, 0.2), (400, 0.0)]
    rest = [[*a, *b, *c] for a, b, c in itertools.product(sizes[1:], sizes, sizes)]
    for region in (-1, 1):
        table = np.array([[region, *r] for r in rest])
        assert (classify(block_tree(), table) == (region == 1)).all()


@pytest.mark.parametrize("wrapper", ['form action="/"', 'div class="content-sidebar-wrap"', 'div class="menu-open"'])
def test_article_in_a_page_wide_wrapper_is_kept(wrapper):
    comment = "<article><p>I liked the article very much</p></article>"
    inner = f"<nav>Home</nav><main><p>Short text.</p></main><div class='comments'>{comment}</div><aside>{comment}</aside>"
    assert main_text(f"<body><{wrapper}>{inner}</{wrapper.split()[0]}></body>", block_tree()) == "Short text."


@pytest.mark.parametrize(
    "other", ["form><p>Sign up for our letters today</p></form", "div class='alert'>New terms apply</div", "div class='adsbygoogle'>Buy</div"]
)
def test_forms_notices_and_adverts_inside_an_article_go(other):
    assert main_text(f"<article><p>One.</p><{other}><p>Two.</p></article>", block_tree()) == "One.\nTwo."
    held = f"<main><form><{other}><article><p>One.</p></article></form></main>"
    assert main_text(held, block_tree()) == "One."


@pytest.mark.parametrize("wrapper", ["form", 'div class="content-sidebar-wrap"'])
def test_text_in_a_page_wide_wrapper_is_judged_by_its_size(wrapper):
    long = "word " * 80
    page = f"<{wrapper}><p>{long}</p><p>{long}</p><p><a>More</a></p></{wrapper.split()[0]}>"
    assert main_text(page, block_tree()) == "\n".join([long.strip()] * 2)


def test_url_rules_and_odd_urls(spark):
    urls = [
        "http://A.Example.NET/en/1?q",
        "http://net",
        "http://x.net.org/a#b",
        "https://www.example.com/de/2",
        "http://fr.org/fr/",
        "no scheme",
        None,
        None,
    ]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = [(r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, HOST_RULES).orderBy("page_id").collect()]
    assert rows[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[1] == ("net", "", "net/", "block")
    assert rows[2][:3] == ("x.net.org", "/a", None)
    assert rows[3] == ("www.example.com", "/de/2", "example.com/de/", "block")
    assert rows[4] == ("fr.org", "/fr/", "org/fr/", "allow")
    assert [r[:3] for r in rows[5:]] == [("", "", None)] * 3


def test_host_rules_say_nothing_about_other_urls(spark):
    # The host list blocks all of these German pages; that must not spread to clean pages elsewhere.
    urls = [f"https://w{i}.example.com/de/{i}" for i in range(60)]
    clean = [f"https://w{i}.example.{d}/{p}/{i}" for i in range(5) for d, p in [("com", "fr"), ("com", "es"), ("com", "en"), ("org", "de")]]
    bad = ["https://grand-casino.example.com/fr/1", "http://m.pills.example.org/en/7.html"]
    pages = spark.createDataFrame(list(enumerate(urls + clean + bad)), "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages, HOST_RULES).orderBy("page_id").collect()]
    assert verdicts == ["block"] * 60 + ["allow"] * len(clean) + ["block"] * 2


def test_words_that_tell_only_together(spark):
    hosts = ["online-pharmacy", "pharmacy", "online-school", "quick-loan", "quick-soup", "my-loan"]
    pages = spark.createDataFrame([(i, f"https://{h}.example.org/en/{i}") for i, h in enumerate(hosts)], "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages, HOST_RULES).orderBy("page_id").collect()]
    assert verdicts == ["block", "allow", "allow", "block", "allow", "allow"]


def test_rules_come_from_the_given_labels(spark):
    # Made-up labels: only "red" and "fish" together are blocked.
    names = [("block", "red-fish"), ("allow", "red-bird"), ("allow", "blue-fish"), ("allow", "blue-bird")]
    labels = spark.createDataFrame([(v, f"http://{n}.example.org/{i}") for v, n in names for i in range(5)], "verdict string, url string")
    urls = ["http://red-fish.example.org/9", "http://red.example.org/9", "http://fish.example.org/", "http://casino.example.org/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    verdicts = [r.verdict for r in judge_urls(pages, HOST_RULES, labels).orderBy("page_id").collect()]
    assert verdicts == ["block", "allow", "allow", "allow"]
