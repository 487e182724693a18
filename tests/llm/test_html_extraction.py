import html
import re
from random import Random

import numpy as np
import pyarrow.parquet as pq
import pytest

from rowmint.llm import queries
from rowmint.llm.decision_tree import fit_tree
from rowmint.llm.html_blocks import FEATURES, text_blocks
from rowmint.llm.html_examples import generate_labelled_page, generate_training_pages
from rowmint.llm.html_extraction import extract_main_text, train_block_classifier
from tests.llm.corpora import sort_rows, generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, OTHER = (generate_prose(Random(seed), 45) for seed in range(3))
MENU_HTML = '<a href="/">Home</a> <a href="/news">All news</a>'


@pytest.fixture(scope="module")
def classifier(spark):
    return train_block_classifier(generate_training_pages(spark))


@pytest.mark.parametrize(
    "page, expected",
    [
        ("<P>a <B>b</B>c\n\t d<BR/>e</P>", ["a bc d", "e"]),
        (
            "<p>&lt;p&gt; &amp;amp; &#233;&#xE9;&nbsp; 1 < 2 &am",
            ["<p> &amp; éé 1 < 2 &am"],
        ),
        (
            '<script>x = "</p><p>no"</SCRIPT ><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<div hidden><p>no</div><p style='display: none'>no<p>yes</b></span><svg><text>no</text></svg>",
            ["yes"],
        ),
        ("<title>no</title>yes<script>never closed", ["yes"]),
        ('yes <a href="cut off', ["yes"]),
        ("&#" + "9" * 5000 + ";", ["\N{REPLACEMENT CHARACTER}"]),
        pytest.param(
            "<div><b>" * 30_000 + "deep" + "</i>" * 30_000 + "<!--" * 30_000,
            ["deep"],
            id="deep",
        ),
    ],
)
def test_text_blocks_handles_edge_case_markup(page, expected):
    assert text_blocks(page)[0] == expected


def test_features_describe_block_and_neighbours():
    features = dict(
        zip(
            FEATURES,
            text_blocks(f"<div>{MENU_HTML}</div><p>a b c <a href=x>d</a><p>e f")[1][1],
        )
    )
    assert [features[name] for name in FEATURES[-6:]] == [4, 0.25, 3, 1, 2, 0]


def test_decision_tree_learns_xor():
    features = np.array([(a, b, 7) for a in (0, 1) for b in (0, 1)] * 5)
    labels = features[:, 0] != features[:, 1]
    assert (
        fit_tree(features, labels, max_depth=2, min_leaf=1).predict(features) == labels
    ).all()


@pytest.mark.parametrize(
    "style, accuracy", [("semantic", 0.995), ("classed", 0.995), ("bare", 0.98)]
)
def test_classifier_accuracy_on_held_out_blocks(classifier, style, accuracy):
    rng, is_correct = Random(99), []
    for page, text in (generate_labelled_page(style, rng) for _ in range(150)):
        blocks, features = text_blocks(page)
        is_correct += [
            pred == (block in text.split("\n"))
            for block, pred in zip(blocks, classifier.predict(features))
        ]
    assert np.mean(is_correct) >= accuracy


def test_extracts_main_text_from_handwritten_and_edge_case_pages(spark, classifier):
    article = f"<h1>A title</h1><p>{FIRST}</p><h2>More</h2><p>{SECOND}"
    expected = f"A title\n{FIRST}\nMore\n{SECOND}"
    pages = [
        f"<header><h1>Site</h1>{MENU_HTML}</header><main><article>{article}</article><aside>{OTHER}</aside></main>",
        f'<div class="cookie-bar">{OTHER}</div><div id=content>{article}<div class="comment"><p>{OTHER}</div></div>',
        f"<form><div class='with-sidebar'>{article}<div class=sidebar>{MENU_HTML}</div></div></form>",
        f"<table><tr><td>{MENU_HTML}<td>{article}<tr><td>&copy; A site</table>",
        f"<nav>{MENU_HTML}</nav><div>{article}</div><div class=comments><p>{OTHER}</div><footer><p>{OTHER}",
        f"<DIV CLASS=TopNav>{OTHER}</DIV>{article.replace('</h1>', '</h1><main>')}</main><p id=siteFooter>{OTHER}",
    ]
    rows = [
        (page_id, "http://example.org", page, expected)
        for page_id, page in enumerate(pages)
    ]
    rows += [
        rows[0],
        (None, None, None, ""),
        (8, "", "", ""),
        (9, "", f"<nav>{MENU_HTML}</nav>", ""),
    ]
    rows += [(10, "", "<article>" + f"<p>{FIRST}" * 9000, "\n".join([FIRST] * 9000))]
    pages_df = spark.createDataFrame(rows, f"{PAGE_SCHEMA}, text string")
    assert sort_rows(extract_main_text(pages_df, classifier).collect()) == sort_rows(
        pages_df.drop("html").collect()
    )


def test_untrained_classifier_keeps_all_blocks(spark):
    untrained = train_block_classifier(
        spark.createDataFrame([(None, None)], "html string, text string")
    )
    assert (
        extract_main_text(
            spark.createDataFrame([(1, "", "<nav>a</nav>b")], PAGE_SCHEMA), untrained
        )
        .first()
        .text
        == "a\nb"
    )


def test_extracts_articles_from_stored_pages(spark, data_dir):
    actual_by_id = {
        row.page_id: row for row in queries.main_texts(spark, data_dir).collect()
    }
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        article = "".join(re.findall("(?s)<article>(.*)</article>", page["html"] or ""))
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<.*?>", article)
                ),
            )
        )
        assert tuple(actual_by_id[page["page_id"]]) == (
            page["page_id"],
            page["url"],
            text,
            len(text),
        )
