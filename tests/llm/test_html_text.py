import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ledgertide.llm.html_blocks import extract_text_blocks
from ledgertide.llm.html_examples import generate_example_pages
from ledgertide.llm.html_text import Split, extract_main_text, train_block_tree
from ledgertide.llm.queries import page_main_text
from ledgertide.llm.tables import SCHEMAS, read_table
from tests.llm.support import get_executed_plan, generate_prose, with_clashing_columns

# All pages in this module are synthetic test data.
TITLE, FIRST, SHORT, LAST, OTHER = (
    " ".join(generate_prose(seed, size).split())
    for seed, size in enumerate((6, 70, 3, 110, 30))
)
ARTICLE_HTML = f"<h1>{TITLE}</h1><p>{FIRST}</p><p>{SHORT}</p><p>{LAST}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/>Home<li><a href=/a>About us<li><a href=/b>All the latest news</a></ul>"
LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{NAV_LINKS_HTML}</nav><main><article>{ARTICLE_HTML}</article><p>{OTHER}</main><footer>c",
    "long comments": f"<article>{ARTICLE_HTML}<section id=comments><article><p>{OTHER * 20}</article></section></article>",
    "teasers": f"<aside><article><h2>Teaser</h2><p>{OTHER}</article></aside><main>{ARTICLE_HTML}</main>",
    "own header": f"<article><header><h1>{TITLE}</h1></header><p>{FIRST}<p>{SHORT}<p>{LAST}<footer>Tags</footer>",
    "inner furniture": f"<article>{ARTICLE_HTML}<div class=adSlot>{OTHER}</div><form><label>Mail</label></form>{NAV_LINKS_HTML}",
    "misnamed": f"<article class='post has-comments tag-social'>{ARTICLE_HTML}</article><div class=header>Site</div>",
    "false claims": f"<div class=post-date>1 May</div>{NAV_LINKS_HTML}<div>{ARTICLE_HTML}</div>{NAV_LINKS_HTML}<article>A teaser</article>",
    "class names": f"<div id=cookie-bar>{OTHER}</div><div class=post-body>{ARTICLE_HTML}</div><div id=sidebar>{OTHER}</div>",
    "wrapped": f"<form><div class='page with-sidebar'><div id=content>{ARTICLE_HTML}</div><div class=sidebar>{OTHER}",
    "no hints": f"<div>{NAV_LINKS_HTML}</div><div><p>{OTHER}</div><div>{ARTICLE_HTML}</div><div><div>Ann</div><p>{OTHER}</div>",
    "sections": f"{NAV_LINKS_HTML}<div><h1>{TITLE}</h1><div><p>{FIRST}</div><div><p>{SHORT}</div><div><p>{LAST}</div></div>c",
    "title apart": f"{NAV_LINKS_HTML}<div><h1>{TITLE}</h1><div class=articleBody><p>{FIRST}<p>{SHORT}<p>{LAST}</div></div>c",
    "inner body": f"<article><h2>{TITLE}</h2>{NAV_LINKS_HTML}<div><p>{FIRST}<p>{SHORT}<p>{LAST}</div></article><p>{OTHER * 9}",
    "flat": f"{NAV_LINKS_HTML}{ARTICLE_HTML}{NAV_LINKS_HTML}<aside><p>{OTHER}</aside><hr>Copyright 2020 <a href=/>Imprint</a>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>{OTHER}</table><div>Copyright 2020</div>",
    "invisible": f"<title>T</title><article>{ARTICLE_HTML}<script>'</p>x'</script><p hidden>x<p style='display: none'>y",
}


@pytest.fixture(scope="module")
def tree(spark):
    return train_block_tree(generate_example_pages(spark))


def run_extraction(spark, tree, rows):
    pages_df = with_clashing_columns(
        spark.createDataFrame(rows, SCHEMAS["pages"]).coalesce(2)
    )
    return extract_main_text(pages_df, tree).collect()


def test_extracts_sample_articles_without_shuffle(spark, sample_dir):
    expected = {}
    for page in read_table(spark, sample_dir, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            html.unescape(re.sub("<b>|<br>", " ", part)).split()
            for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n\n".join(" ".join(words) for words in blocks if words)
        expected[page.page_id] = (page.url, text, len(text))
    result_df = page_main_text(spark, sample_dir)
    assert {row.page_id: row[1:] for row in result_df.collect()} == expected
    assert "Exchange" not in get_executed_plan(result_df)


def test_extracts_main_text_from_unseen_layouts(spark, tree):
    results = run_extraction(
        spark, tree, [(0, name, page) for name, page in LAYOUTS.items()]
    )
    assert {row.url: row.text for row in results} == dict.fromkeys(
        LAYOUTS, "\n\n".join((TITLE, FIRST, SHORT, LAST))
    )


def test_extraction_meets_jaccard_threshold_on_held_out_pages(spark, tree):
    pages = generate_example_pages(spark, seed=1).collect()
    results = run_extraction(
        spark, tree, [(page_id, None, page.html) for page_id, page in enumerate(pages)]
    )
    actual = {
        (row.page_id, block) for row in results for block in row.text.split("\n\n")
    }
    expected = {
        (page_id, block)
        for page_id, page in enumerate(pages)
        for block in page.main_text.split("\n\n")
    }
    assert len(actual & expected) >= 0.98 * len(actual | expected)


def test_tree_learns_from_adjacent_block_features(spark):
    page = "<p>caption</p><p>four words of text</p><p>label</p><p><a href=/>four words of link</a></p>"
    training_df = spark.createDataFrame(
        [(page, "caption\n\nfour words of text")] * 5, "html string, main_text string"
    )
    tree = train_block_tree(training_df)
    assert isinstance(tree, Split) and re.search("previous_|next_", str(tree))
    assert (
        run_extraction(spark, tree, [(1, None, page)])[0].text
        == "caption\n\nfour words of text"
    )


def test_handles_edge_case_pages(spark, tree):
    paragraphs = [" ".join(generate_prose(seed, 40).split()) for seed in range(5000)]
    cases = {
        None: "",
        "": "",
        "<nav>only a menu</nav>": "",
        "<article><p> a&amp;lt;\n\t&#x1F600;<br>w<b>or</b>d&nbsp;1 < 2<![odd]><!-- <p>x --></i>": "a&lt; 😀 word 1 < 2",
        "<article>" + "<p><b>".join(["", *paragraphs]): "\n\n".join(paragraphs),
        "<article>" + "<div>" * 20_000 + FIRST: FIRST,
        **{
            f"<article>{FIRST}{unterminated * 50_000}": FIRST
            for unterminated in ("<a ", "<!--")
        },
        "<article>ends in R&D &amp": "ends in R&D &",
    }
    rows = [(None, None, page) for page in cases] * 2
    assert Counter(map(tuple, run_extraction(spark, tree, rows))) == Counter(
        (None, None, cases[page]) for *_, page in rows
    )
    assert run_extraction(spark, tree, []) == []


def test_parser_recovers_from_malformed_markup(spark, tree):
    # These fragments are intentionally malformed.
    terminated = [
        "<!-->",
        "<!--->",
        "<!-- ad --!>",
        "<script>x</script y>",
        "<style>x</STYLE/>",
    ]
    unterminated = [
        "<!-- ad >",
        "<img alt='x>",
        '<img alt="x>',
        "<script src='x>y</script>",
        "<nav id='x>Menu</nav>",
    ]
    fragments = [
        *terminated,
        *unterminated,
        '<img alt=\'x><img alt="a > b">',
        "<img alt='x><img alt=\"x><!-- ad >",
    ]
    cases = [(fragment, "") for fragment in fragments] + [
        (fragment, "<!-- end --><script></script>") for fragment in terminated
    ]
    pages = [
        f"<article><p>{FIRST}</p>{fragment}<p>{OTHER}</p><p>{LAST}</p></article>{suffix}"
        for fragment, suffix in cases
    ]
    pages += [
        f"{fragment}<article><p>{FIRST}</p><p>{OTHER}</p><p>{LAST}</p></article>{suffix}"
        for fragment, suffix in cases
    ]
    pages += [f"<article><p>{FIRST}<p class='lead>{OTHER}<p>{LAST}"]
    results = run_extraction(
        spark, tree, [(page_id, None, page) for page_id, page in enumerate(pages)]
    )
    assert len(results) == len(pages)
    assert [
        row.page_id for row in results if row.text != "\n\n".join((FIRST, OTHER, LAST))
    ] == []


@pytest.mark.parametrize("unfinished", ["<!-- x>", "<img alt='>' "])
def test_repeated_unterminated_markup_is_fully_parsed_within_time_limit(unfinished):
    start_time = time.process_time()
    blocks = extract_text_blocks(f"<p>first {unfinished * 50_000} last")
    assert time.process_time() - start_time < 20
    assert re.findall(r"\w+", " ".join(block["text"] for block in blocks)) == [
        "first",
        "last",
    ]


@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <? <![ ]]> -- & &# ; = ' p li a td div form svg script 9".split()
            + [" "]
        )
    )
)
def test_parser_handles_arbitrary_markup(fragments):
    assert all(block["words"] > 0 for block in extract_text_blocks("".join(fragments)))
