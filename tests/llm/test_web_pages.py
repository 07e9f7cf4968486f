"""Test URL filtering and main text extraction. All sites and pages are synthetic."""

import html
import math
import re
from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod

from martwright.llm import queries, starter_labels
from martwright.llm.html_blocks import (
    FEATURES,
    MARKUP_FEATURES,
    POSITION_FEATURES,
    extract_page_blocks,
)
from martwright.llm.main_text import extract_main_text, train_block_tree
from martwright.llm.starter_pages import generate_labelled_pages
from martwright.llm.url_filters import (
    Segmenter,
    UrlRule,
    estimate_word_frequencies,
    classify_urls,
    train_url_classifier,
)
from tests.compare import collect_rows
from tests.llm.corpus import get_physical_plan, prose, create_df

MENU = (
    "<ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About us</a></ul>"
)
FIRST, SECOND = prose(1, 60), prose(2, 45)


@pytest.fixture(scope="module")
def classifier(spark, codec):
    return train_url_classifier(
        starter_labels.generate_labelled_urls(spark), estimate_word_frequencies(codec)
    )


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_labelled_pages(spark))


def test_viterbi_finds_minimum_cost_segmentation():
    segmenter = Segmenter.from_counts(
        {"a": 5, "b": 3, "ab": 4, "ba": 7, "aab": 2, "bab": 11}
    )

    def compute_min_cost(text):
        words = [word for word in segmenter.costs if text.startswith(word)]
        return (
            min(
                segmenter.costs[word] + compute_min_cost(text[len(word) :])
                for word in words
            )
            if text
            else 0
        )

    for text in map("".join, product("ab", repeat=8)):
        segments = segmenter.split(text)
        assert "".join(segments) == text and sum(
            map(segmenter.costs.get, segments)
        ) == pytest.approx(compute_min_cost(text))


def test_urls_are_classified_by_words_not_substrings(spark, classifier):
    expected_verdicts = {
        "bestcasinobonus": "block",
        "buycheappillsnow": "block",
        "qzxvk.test/freepokerslots": "block",
        "essexcountylibrary": "allow",
        "alphabetsoup": "allow",
        "windowdownloads": "allow",
        "qzxvk": "allow",
    }
    pages = create_df(
        spark,
        "name string, url string",
        [(name, f"http://{name}.test/") for name in expected_verdicts],
    )
    rows_by_name = {row.name: row for row in classify_urls(pages, classifier).collect()}
    assert {
        name: row.verdict for name, row in rows_by_name.items()
    } == expected_verdicts
    assert rows_by_name["bestcasinobonus"].words == ["best", "casino", "bonus", "test"]


def test_classifies_held_out_urls_accurately_without_shuffle(spark, classifier):
    classified_df = classify_urls(
        starter_labels.generate_labelled_urls(spark, rows=1000, seed=1), classifier
    )
    assert (
        classified_df.filter(col("blocked") != (col("verdict") == "block")).count() < 20
    )
    assert "Exchange" not in get_physical_plan(classified_df)


def test_precision_and_recall_on_handwritten_hosts(spark, classifier):
    benign_hosts = """nobelprize studentloans trackandfield adulteducationcentre cheapflightsadvice moneymuseum hotspringspark
        fastfoodhistory creditunion girlscouts packagetracker easybaking richmondtheatre luckydogrescue winterolympics
        sexualhealthclinic phishingawareness hackerspace bonusfamilies carbondating clickandcollect alphabetbooks
        pokerfacelyrics sleepingpillsresearch riverbankcafe mountainbiketrails oddsandends
        pharmacologyjournal""".split()
    spam_hosts = """megajackpotcity royalrouletteroom pokerstarsclub betnowwinbig luckyspinsbonus instantcashloans
        paydayexpress buyviagraonline cheapmedsdirect hotgirlslive freeporntube sexycamsnow warezdownloads
        crackedgameskeygen cheapreplicawatches easymoneyfast winfreeprizecash buybacklinks bingobonanza vegasbetting
        discountsteroids adultdatinghookup texasholdemtables fakediplomas essaymill miracleweightloss""".split()
    pages = create_df(
        spark,
        "name string, url string",
        [(name, f"http://{name}.test/") for name in benign_hosts + spam_hosts],
    )
    blocked = {
        name
        for (name,) in collect_rows(
            classify_urls(pages, classifier).filter("verdict = 'block'"), "name"
        )
    }
    true_positives = blocked & set(spam_hosts)
    assert len(true_positives) >= 0.85 * len(blocked) and len(
        true_positives
    ) >= 0.75 * len(spam_hosts), blocked ^ set(spam_hosts)
    assert blocked.isdisjoint(benign_hosts[:3])


def test_log_odds_match_reference_naive_bayes(spark, medium_dir, classifier):
    split = classifier.segmenter.splitting()
    word_counts = {True: Counter(), False: Counter()}
    class_counts = Counter()
    for url, _, blocked in set(
        collect_rows(starter_labels.generate_labelled_urls(spark))
    ):
        word_counts[blocked].update(split(url.partition("://")[2]))
        class_counts[blocked] += 1
    assert all(
        word_counts[True][word] and word_counts[False][word]
        for word in starter_labels.AMBIGUOUS_WORDS
    )
    vocabulary = word_counts[True] | word_counts[False]

    def log_joint(words, label):
        smoothed_total = word_counts[label].total() + len(vocabulary) / 2
        likelihoods = [
            (word_counts[label][word] + 0.5) / smoothed_total
            for word in words
            if word in vocabulary
        ]
        return math.log(class_counts[label] + 1) + sum(map(math.log, likelihoods))

    classified_df = classify_urls(
        queries.read_corpus_table(spark, medium_dir, "pages"), classifier
    )
    for words, log_odds in collect_rows(classified_df, "words", "log_odds"):
        assert log_odds == pytest.approx(
            log_joint(words, True) - log_joint(words, False)
        )


def test_segmenter_finds_long_vocabulary_words():
    assert Segmenter.from_counts({"x" * 40: 1, "y": 1}).split("x" * 80 + "y") == [
        "x" * 40,
        "x" * 40,
        "y",
    ]


def test_longest_matching_rule_applies_and_malformed_urls_have_empty_components(
    spark, classifier
):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "HTTP://A.Example.NET/en/X?q=/y#z": (
            "a.example.net",
            "/en/X",
            "example.net/en/",
            "allow",
        ),
        "http://casino.example.net/en/": (
            "casino.example.net",
            "/en/",
            "example.net/en/",
            "allow",
        ),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://net/": ("net", "/", "net/", "block"),
        "http://example.net?next=http://a.net/": ("example.net", "", None, "allow"),
        "http://É.net:80/\n": ("É.net:80", "/\n", None, "allow"),
        "x://example.com/de/"
        + "news"
        * 10_000: ("example.com", "/de/" + "news" * 10_000, "example.com/de/", "block"),
    }
    pages = create_df(
        spark,
        "url string, host int, verdict int",
        [(url, 1, 2) for url in [*expected, *expected]],
    )
    rows = collect_rows(
        classify_urls(pages, classifier, queries.URL_RULES),
        "url",
        "host",
        "path",
        "rule",
        "verdict",
    )
    assert {row[0]: row[1:] for row in rows} == expected and len(rows) == 2 * len(
        expected
    )
    tied_rules = [UrlRule("net", "/", "allow"), UrlRule("net", "/", "block")]
    assert (
        classify_urls(pages.filter("url = 'http://net/'"), classifier, tied_rules)
        .first()
        .verdict
        == "block"
    )
    assert classify_urls(pages.limit(0), classifier).count() == 0


def test_blocks_exactly_the_spam_hosts_in_crawl(spark, medium_dir):
    rows = collect_rows(
        queries.url_verdicts(spark, medium_dir).filter("rule IS NULL"),
        "host",
        "verdict",
    )
    assert len(rows) > 100 and all(
        (verdict == "block") == ("-" in host) for host, verdict in rows
    )


def test_blocks_include_features_of_adjacent_blocks():
    first, second = extract_page_blocks(
        "<p>one <a href=x>two</a></p><p>three four five"
    )
    assert first[:7] == ("one two", 2, 0.5, 0, 0, 3, 0) and second[:7] == (
        "three four five",
        3,
        0,
        2,
        0.5,
        0,
        0,
    )


def test_extracts_main_text_from_varied_pages(spark, tree):
    article = f"<h1>A title</h1><p>{FIRST}<p>Short.<p>{SECOND}"
    article_text = f"A title\n\n{FIRST}\n\nShort.\n\n{SECOND}"
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}</nav><script>var p = '<p>{FIRST}</p>'</script>": "",
        f"<header>Site</header><main><article>{article}<form>Sign up</form><div class='ad-slot'>{prose(3, 40)}</div>"
        f"<section id=comments><article><p>{prose(4, 200)}</article></section></article></main>": article_text,
        f"<body class=has-sidebar><div class=cookieNotice>We use cookies</div><div class=entry-content>{article}</div>"
        f"<div>{prose(5, 12)}</div><div id=sidebar><p>{prose(6, 80)}</div>": article_text,
        f"<div>{MENU}</div><div>{article}</div><div>{MENU}</div><div>All rights reserved</div>": article_text,
        "<article><header><h1>Head</h1>By someone</header><p> a&amp;b\n<b>c</b>d<br>&#233;&lt;p&gt; <!-- no -->"
        "<p hidden>no<p>e<button>no</button>f": "Head\n\na&b cd é<p>\n\nef",
        f"<article>{'<div>' * 5000}deep{'</span>' * 5000}&#{'9' * 5000};&#{'0' * 5000}65;<![x]>": "deep\ufffdA",
        f"<article>{f'<p>{FIRST}' * 3000}": "\n\n".join([FIRST] * 3000),
    }
    pages = create_df(
        spark, "html string, text int", [(page, 1) for page in [*expected, None]]
    )
    extracted = extract_main_text(pages, tree)
    assert [row.text for row in extracted.collect()] == [
        *expected.values(),
        "",
    ] and "Exchange" not in get_physical_plan(extracted)
    assert extract_main_text(pages.limit(0), tree).count() == 0


def test_extracts_article_despite_misleading_markup(spark, tree):
    body = f"<p>{FIRST}</p><p>{SECOND}</p>"
    text = f"{FIRST}\n\n{SECOND}"
    extra_text = prose(3, 50)
    comments_html = "".join(f"<p>{prose(seed, 70)}</p>" for seed in range(4, 10))
    layouts = {
        '<div class="layout sidebar-right"><article>{}</article></div><div>All rights reserved</div>': text,
        '<main><article class="post comments-open">{}</article></main>': text,
        "<form><div id=content>{}</div></form>": text,
        f'<article>{{}}<section id="related-work"><p>{extra_text}</p></section></article>': f"{text}\n\n{extra_text}",
        f"<article>{{}}</article><div class=discussion>{comments_html}</div>": text,
        f"<article>{{}}</article><div class=feedback>{comments_html}</div>": text,
        f"<article>{{}}<div><h2>Next</h2><p>{extra_text}</p></div></article>": f"{text}\n\nNext\n\n{extra_text}",
        "<main><div>{}</div><div><p>One</p><p>Two more</p></div></main>": f"{text}\n\nOne\n\nTwo more",
        "<form><div>{}</div></form><footer>All rights reserved</footer>": text,
        f"<table><tr><td>{MENU}</td><td>{{}}</td></tr></table><p>All rights reserved": text,
        **{
            f"<main>{{}}<article><p>{prose(10, size)}</p></article></main>": text
            for size in (40, 41)
        },
    }
    headers = ["", f"<nav>{MENU}</nav>", f"<header><h1>A site</h1>{MENU}</header>"]
    titles = {
        "": "",
        "<h1>A title</h1>": "A title\n\n",
        "<h1><a href=/>A title</a></h1>": "A title\n\n",
    }
    expected = {
        header + layout.format(title + body): titles[title] + layouts[layout]
        for header, layout, title in product(headers, layouts, titles)
    }
    assert (
        dict(
            collect_rows(
                extract_main_text(
                    create_df(spark, "html string", list(zip(expected))), tree
                )
            )
        )
        == expected
    )


def block_jaccard_similarity(pages, tree) -> float:
    """Return the Jaccard similarity of extracted and ground-truth blocks, micro-averaged over pages."""
    rows = collect_rows(extract_main_text(pages, tree), "text", "main_text")
    blocks = [
        (set(text.split("\n\n")), set(ground_truth.split("\n\n")))
        for text, ground_truth in rows
    ]
    return sum(len(actual & expected) for actual, expected in blocks) / sum(
        len(actual | expected) for actual, expected in blocks
    )


def test_extracts_held_out_pages_without_semantic_markup(spark, tree):
    assert (
        block_jaccard_similarity(
            generate_labelled_pages(spark, seed=1).filter(
                ~col("html").rlike("<article|class=")
            ),
            tree,
        )
        > 0.93
    )


def test_held_out_layouts_require_word_count_and_link_density_features(spark):
    is_held_out = pmod(F.hash("layout"), lit(4)) == 0
    train_df = generate_labelled_pages(spark).filter(~is_held_out)
    test_df = generate_labelled_pages(spark, seed=1).filter(is_held_out)
    full_tree, ablated_tree = (
        train_block_tree(train_df, features=names)
        for names in (FEATURES, POSITION_FEATURES + MARKUP_FEATURES)
    )
    assert (
        block_jaccard_similarity(test_df, full_tree)
        > 0.95
        > block_jaccard_similarity(test_df, ablated_tree)
    )


def test_tree_trained_on_empty_pages_keeps_all_blocks(spark):
    assert (
        train_block_tree(
            create_df(spark, "html string, main_text string", [(None, "a"), ("", "")])
        )
        is True
    )


def test_page_texts_extracts_articles_from_crawl(spark, medium_dir):
    def extract_article(page):
        parts = re.split(
            "</?p>|</?h1>", page[page.index("<article>") : page.index("</article>")]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", part)).split())
                    for part in parts
                ),
            )
        )

    pages = collect_rows(queries.read_corpus_table(spark, medium_dir, "pages"))
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert collect_rows(queries.page_texts(spark, medium_dir)) == expected
