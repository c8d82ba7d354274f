"""Content extraction tests on synthetic HTML pages, some of them deliberately malformed."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from lintel.llm.arrays import RaggedArray
from lintel.llm.dom import parse_html
from lintel.llm.extraction import (
    CLUTTER,
    CONTENT,
    WRAPPER,
    fit_extractor,
    infer_node_states,
)
from lintel.llm.tree_model import TreeBatch
from tests.llm.corpus import numbered, generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples, values

LABELLED_PAGE_SCHEMA = "html string, main_text string"
PAGE_SCHEMA = "id int, html string"


def make_labelled_page(seed):
    """Return the HTML and main text of a synthetic page.

    Article and comment paragraphs are similar; only their parent nodes distinguish them.
    """
    rng = random.Random(seed)

    def generate_paragraphs():
        return [
            generate_text(rng.random(), rng.randint(1, 60))
            for _ in range(rng.randint(1, 5))
        ]

    article = [generate_text(seed, 4), *generate_paragraphs()]
    sections = [
        "<ul>"
        + "".join(f"<li><a href=/>{word}</a>" for word in article[0].split())
        + "</ul>",
        f"<div><h1>{article[0]}</h1><div class=ad>{generate_text(1, 9)}</div><p>{'<p>'.join(article[1:])}</div>",
        f"<div><h3>Replies</h3><p>{'<p>'.join(generate_paragraphs())}</div>",
    ]
    rng.shuffle(sections)
    return f"<body>{''.join(sections)}", " ".join(article)


def blocks(page):
    return [node.text for node in parse_html(page) if node.text]


@pytest.fixture(scope="module")
def extractor(frame):
    edge_cases = [
        (None, None),
        ("<p>a", "not on the page"),
        ("<nav><a href=/>x</a></nav>", None),
    ]
    return fit_extractor(
        frame(LABELLED_PAGE_SCHEMA, [*map(make_labelled_page, range(150)), *edge_cases])
    )


@pytest.mark.parametrize(
    ("page", "expected"),
    [
        (
            "<p>a<b>b</b> c<br>d\n\te<p> &lt;f&amp;amp;&#x41;&eacute; ",
            ["ab c d e", "<f&amp;Aé"],
        ),
        (
            '<title>t</title><script>x="</p>"</SCRIPT ><style>p{}</style><!-- <p>c -->a',
            ["a"],
        ),
        (
            "<P title='a>b'>1 < 2<svg/> <img alt=\">\">ok</i></P></div>end<p",
            ["1 < 2 ok", "end"],
        ),
        ("<p>&#" + "9" * 5000 + ";<script>never closed", ["�"]),
    ],
    ids=["inline", "unshown", "sloppy", "overlong"],
)
def test_html_parsing_matches_browser_behaviour(page, expected):
    assert blocks(page) == expected


@given(
    st.lists(
        st.sampled_from(
            ["<", ">", "</", "p", "div", "li", "a ", "'", "=", "<!--", "&#"]
        )
    )
)
def test_arbitrary_input_parses_to_valid_tree(fragments):
    nodes = parse_html("".join(fragments))
    assert all(nodes[node.parent].depth == node.depth - 1 for node in nodes[1:])


def test_node_states_are_inferred_from_main_text_blocks():
    nodes = parse_html("<body><nav>A</nav><div><p>A b</p><aside>b</aside><p>c</div>")
    states = (
        [WRAPPER] * 2 + [CLUTTER] * 2 + [CONTENT] * 3 + [CLUTTER] * 2 + [CONTENT] * 2
    )
    assert (
        infer_node_states(nodes, "A b c") == states
        and infer_node_states(nodes, "c A") is None
    )
    assert (
        infer_node_states(parse_html("<p>a" * 20_000), "a " * 20_000).count(CONTENT)
        == 40_001
    )


def test_marginals_and_gradient_match_brute_force():
    parents = np.array([-1, 0, 0, 2, 2, -1])
    depths = np.array([1, 2, 2, 3, 3, 1])
    trees = TreeBatch(
        parents, depths, np.arange(6), RaggedArray(np.arange(6), np.arange(7))
    )
    weights = np.random.default_rng(0).normal(size=(6, 3, 3)) * 2

    def get_edge_indices(states):
        return np.arange(6), np.append(states, 0)[parents], np.array(states)

    expected = np.zeros_like(weights)
    for states in product(range(3), repeat=6):
        expected[get_edge_indices(states)] += np.exp(
            weights[get_edge_indices(states)].sum()
        )
    expected /= expected[0].sum()
    np.testing.assert_allclose(trees.edge_marginals(weights), expected, atol=1e-12)
    observed = np.array([0, 2, 1, 1, 2, 2])
    expected[get_edge_indices(observed)] -= 1
    np.testing.assert_allclose(trees.gradient(weights, observed), expected, atol=1e-12)


def test_extracts_main_text_from_held_out_pages(frame, extractor):
    pages, texts = zip(*map(make_labelled_page, range(1000, 1100)))
    assert values(
        extractor.extract(frame(PAGE_SCHEMA, numbered(pages))), "text"
    ) == list(texts)


def test_marginals_of_identical_blocks_depend_on_parent_nodes(frame, extractor):
    page = f"<body><div><h1>Title</h1><p>{generate_text(1)}</div><div><h3>Replies</h3><p>{generate_text(1)}</div>"
    _, article_block, _, reply_block = (
        extractor.marginals(frame(PAGE_SCHEMA, [(1, page)])).first().blocks
    )
    assert article_block.text == reply_block.text
    assert article_block.content > 0.9 and reply_block.content < 0.1


def test_extracts_edge_case_pages_without_truncation(frame, extractor):
    long_page = "<body><div><h1>🙂</h1>" + "<p>ka lo mi" * 20_000
    pages_df = frame(
        PAGE_SCHEMA,
        [*numbered([None, "", "<div>" * 50_000, long_page]), (None, long_page)],
    )
    extracted_df = extractor.extract(
        with_conflicting_columns(pages_df, "text", "computed")
    )
    assert collect_sorted_tuples(extracted_df, "id", "n_chars") == [
        (None, 180_001),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 180_001),
    ]
    assert extractor.extract(frame(PAGE_SCHEMA, [])).count() == 0


def test_extractor_fitted_on_empty_input_keeps_every_block(frame):
    extracted_df = fit_extractor(frame(LABELLED_PAGE_SCHEMA, [])).extract(
        frame(PAGE_SCHEMA, [(1, "<p>text")])
    )
    assert values(extracted_df, "text") == ["text"]
