"""Test min-cut against brute force, and text extraction on synthetic pages of various layouts."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketloom.llm.html_extraction import Weights, extract_main_text, extract_page_text
from basketloom.llm.min_cut import min_cut_source_side
from tests.brute_force import frame
from tests.llm.samples import sort_rows_null_safe, add_conflicting_columns

PARAGRAPHS = [("The story goes on here. " * count).strip() for count in (12, 1, 7)]
PARTS = {
    "story": "".join(f"<p>{text}</p>" for text in PARAGRAPHS),
    "divs": "".join(f"<div>{text}</div>" for text in PARAGRAPHS),
    "lines": "<br><br>".join(PARAGRAPHS),
    "first": f"<p>{PARAGRAPHS[0]}",
    "rest": f"<p>{PARAGRAPHS[1]}<p>{PARAGRAPHS[2]}",
    "links": "<ul>" + '<li><a href="/">Another page</a>' * 5 + "</ul>",
    "blurb": "<p>Some other words of a sentence.</p>",
    "chatter": "<p>" + "What a reader thinks of it. " * 60 + "</p>",
}
LAYOUTS = {
    "semantic": "<header><h1>Site</h1>{blurb}</header><nav>{links}</nav><main><article>{story}"
    "<footer>{blurb}</footer></article><aside>{chatter}</aside></main><footer>{blurb}</footer>",
    "class names": '<div id="topMenu">{links}</div><div class="cookie-bar">{blurb}</div>'
    '<div class="page has-sidebar"><div class="post-body">{divs}</div>'
    '<div class="sidebar">{chatter}</div></div>',
    "long comments": '<article>{story}</article><section id="comments"><article>'
    '<div class="content">{chatter}</div></article><article>{chatter}</article></section>',
    "no names": "<div>{links}</div><div><div>{story}</div><div>{links}{blurb}{links}</div></div>"
    "<div>© Example. All rights reserved.</div>",
    "unnamed comments": "<div>{story}<div><h3>2 comments</h3><div>{chatter}</div></div></div>",
    "teaser in main": "<main><article>{story}</article><div><article>{blurb}</article></div>",
    "table": "<table><tr><td>{links}<td>{lines}<td>{links}<tr><td>Contact us</table>",
    "interrupted": '<article>{first}<div class="ad">{blurb}</div><form>{blurb}<textarea>a<p>b'
    "</textarea><button>Send</button></form>{rest}{links}</article>",
    "sections": "<div>{links}</div><div><section>{first}</section><section>{rest}</section></div>",
    "form around all": '<form id="page"><div class="nav">{links}</div><main>{story}</main></form>',
    "unseen": '<title>Title</title><style>p{{}}</style><script>x="</p><p>no"</script><article>'
    '{story}<!-- <p>no</p> --><p hidden>no<p style="display: none">no</p>'
    "<svg><text>no</text></svg>",
    "state in a name": '<nav>{links}</nav><article class="post comments-open">{story}</article>',
    "frame of columns": '<div class="content-sidebar-wrap"><div class="content">{story}</div>'
    '<div class="sidebar">{blurb}</div></div>',
    "content in a sidebar": '<article>{story}</article><div class="sidebar"><div class="content">'
    "{chatter}</div></div>",
    "glued names": '<div id="mainnav">{chatter}</div><div>{story}<div class="sharebuttons">{blurb}'
    '</div><div class="cookienotice">{blurb}</div></div><div id="pagefooter">{chatter}</div>',
    "comments as siblings": "<div>{story}<h3>Comments</h3>{chatter}<h4>Ann</h4>{chatter}</div>",
    "stray lines": '{first}<p>Advertisement{rest}<p>Read more: <a href="/">Another long story</a>'
    "<p>© 2020 Example. All rights reserved.",
}
LAYOUTS_WITH_HEADINGS = {
    "lesser heading": '<article><header class="entry-header"><h2>Binary search</h2>{blurb}</header>'
    "{story}</article>",
    "named heading": '<article><h2 class="section-header">Binary search</h2>{story}</article>',
    "anchor": '<main><section id="binary-search"><h2>Binary search</h2>{story}</section>'
    '<section id="cookie-notice"><h2>Cookie notice</h2>{blurb}</section></main>',
    "above the body": '<div>{links}</div><div><h1>Binary search</h1><div class="entry">{story}',
    "above the body, titled": "<title>Binary search - Site</title><div>{links}</div>"
    "<h1>Binary search</h1><div>{story}</div>",
    "under the site's name": "<title>Binary search - Site</title><div><h1>Site</h1>"
    "<article><h2>Binary search</h2>{story}</article></div>",
    "nested articles": "<article><h1>Binary search</h1>{story}<section><article>{chatter}</article>"
    "<article>{chatter}</article></section></article>",
}


@settings(deadline=None, database=None, max_examples=300)
@given(
    gains=st.lists(st.integers(-9, 9), min_size=7, max_size=7),
    edges=st.lists(
        st.tuples(st.integers(0, 6), st.integers(0, 6), st.integers(0, 6)), max_size=14
    ),
)
def test_min_cut_returns_smallest_optimal_source_side(gains, edges):
    def score_labels(labels):
        cut_cost = sum(weight for a, b, weight in edges if labels[a] != labels[b])
        return sum(gain * label for gain, label in zip(gains, labels)) - cut_cost, -sum(
            labels
        )

    assert tuple(min_cut_source_side(gains, edges)) == max(
        product([False, True], repeat=7), key=score_labels
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_main_content(layout):
    page = f"<!DOCTYPE html><html><head></head><body>{LAYOUTS[layout].format(**PARTS)}"
    assert extract_page_text(page) == " ".join(PARAGRAPHS)


@pytest.mark.parametrize("layout", LAYOUTS_WITH_HEADINGS)
def test_preserves_article_heading(layout):
    page = LAYOUTS_WITH_HEADINGS[layout].format(**PARTS)
    assert extract_page_text(page) == " ".join(["Binary search", *PARAGRAPHS])


@settings(deadline=None, database=None, max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            "<article>|</article>|<section id='a-menu'>|<div class='sidebar'>|</div>|<header>|<h1>"
            "|</h1>|<h3>|</h3>|<p>|</p>|<a href>|</a>| Comments | A menu | Words. ".split(
                "|"
            )
        ),
        max_size=20,
    )
)
def test_arbitrary_markup_yields_subsequence_of_page_words(fragments):
    page_words = iter(
        " ".join(fragment for fragment in fragments if "<" not in fragment).split()
    )
    assert all(
        word in page_words for word in extract_page_text("".join(fragments)).split()
    )


def test_title_match_selects_short_article_over_longer_boilerplate():
    page = "<title>Big news - Site</title><div>{links}</div><div><h1>Big news</h1>{first}</div>"
    page += "<div><div>{links}</div><div>" + "{blurb}" * 12
    assert extract_page_text(page.format(**PARTS)) == f"Big news {PARAGRAPHS[0]}"


def test_pairwise_weights_retain_paragraph_rejected_by_classifier():
    page = '<article>{first}<p><a href="/">A source</a>{rest}'.format(**PARTS)
    assert "A source" in extract_page_text(page)
    assert "A source" not in extract_page_text(
        page, Weights(adjacency=0, tree_proximity=0)
    )


def test_handles_html_entities_whitespace_and_malformed_markup():
    page = (
        "<ARTICLE><header><h1>Head&shy;line</h1><p>By someone</p></header>"
        "<p title='a>b'><b>B&auml;r &amp;lt; &#x1D4B3;&nbsp; x<i>y</i>z\n\t1 < 2<br>"
        f'<p>in</b>side <span class="ad">Buy <span>it</span> now</span>&#{"0" * 5000}65;<p <'
    )
    assert extract_page_text(page) == "Head\xadline Bär &lt; 𝒳 xyz 1 < 2 inside A"


def test_handles_long_pages_deep_nesting_and_unclosed_tags():
    assert extract_page_text("<p>Short one." * 30_000) == " ".join(
        ["Short one."] * 30_000
    )
    assert extract_page_text("<div>" * 30_000 + PARTS["story"]) == " ".join(PARAGRAPHS)
    assert (
        extract_page_text("<a b='" * 100_000)
        == extract_page_text("<!--" * 100_000)
        == ""
    )


def test_extracts_text_for_every_row_and_preserves_other_columns(spark):
    text_by_html = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Words.</footer>": "",
        "plain": "plain",
    }
    input_df = add_conflicting_columns(
        frame(
            spark, [(None, html) for html in text_by_html] * 2, "text INT, html STRING"
        )
    )
    extracted_df = extract_main_text(input_df)
    assert extracted_df.columns == [*input_df.columns[2:], "text"]
    assert sort_rows_null_safe(extracted_df.collect()) == sort_rows_null_safe(
        (*row[2:], text_by_html[row.html]) for row in input_df.collect()
    )
    assert extract_main_text(input_df.limit(0)).collect() == []
