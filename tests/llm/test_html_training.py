"""Train the block classifier on synthetic pages and evaluate it on held-out pages."""

import pytest

from basketloom.llm.html_extraction import Weights, extract_page_text
from basketloom.llm.html_training import fit_block_weights
from tests.brute_force import frame
from tests.llm.samples import EDGE_CASE_TEXTS, generate_words, add_conflicting_columns


def reading_list(seed):
    """Return (HTML, text) for a link-heavy article the default weights misclassify as a menu."""
    intro, *titles = (
        " ".join(generate_words(10 * seed + n, 12 + seed % 7)) + "." for n in range(6)
    )
    list_items = "".join(f'<li><a href="/book">{title}</a></li>' for title in titles)
    page = (
        '<nav><a href="/">Home</a></nav><div>Open daily from nine</div>'
        f"<article><p>{intro}</p><ul>{list_items}</ul></article><footer>Example Library</footer>"
    )
    return page, " ".join([intro, *titles])


def make_examples_df(spark, rows):
    return add_conflicting_columns(frame(spark, rows, "html STRING, text STRING"))


def test_fitted_weights_generalize_to_held_out_pages(spark):
    weights = fit_block_weights(make_examples_df(spark, map(reading_list, range(40))))
    for page, expected_text in map(reading_list, range(40, 60)):
        assert extract_page_text(page) != expected_text
        assert extract_page_text(page, weights) == expected_text


def test_fit_handles_edge_case_duplicate_and_long_examples(spark):
    article = " ".join(generate_words(1, 200_000))
    rows = [(html, "") for html in EDGE_CASE_TEXTS] + [
        (f"<main>{article}</main>", article)
    ]
    page, expected_text = reading_list(1)
    weights = fit_block_weights(
        make_examples_df(spark, rows + [(page, expected_text)] * 20)
    )
    assert extract_page_text(page, weights) == expected_text


def test_fit_returns_prior_without_labelled_examples(spark):
    prior = Weights(bias=-1.0)
    assert fit_block_weights(make_examples_df(spark, []), prior) == prior
    assert (
        fit_block_weights(make_examples_df(spark, [("<p>Unknown</p>", None)]), prior)
        == prior
    )
    with pytest.raises(ValueError, match="above 0"):
        fit_block_weights(make_examples_df(spark, []), prior_strength=0)
