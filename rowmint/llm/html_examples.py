"""Synthetic labelled pages for training a block classifier when no hand-labelled data is available.

The pages combine common sections in three markup styles: semantic elements, `div`s with descriptive classes, and
bare `div`s or table cells, where only word counts and link densities distinguish the sections.
"""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

_STYLES = ("semantic", "classed", "bare")

# Section name -> (element for the semantic style, CSS class for the classed style, content templates).
# In a template, {3-8} expands to 3 to 8 boilerplate words, and text between [ and ] is repeated 2 to 6 times.
_SECTION_TEMPLATES = {
    "header": (
        "header",
        "site-header",
        ('<h1><a href="/">{1-3}</a></h1><div>{2-7}</div>', "<div>{1-4}</div>"),
    ),
    "menu": (
        "nav",
        "menu",
        ('<ul>[<li><a href="/">{1-2}</a></li>]</ul>', '[<a href="/">{1-2}</a> | ]'),
    ),
    "notice": ('div role="alert"', "cookie-notice", ('{6-14} <a href="/">{2-4}</a>',)),
    "advert": ('div class="ad"', "sponsored", ("{3-14}", '<a href="/">{3-12}</a>')),
    "sidebar": (
        "aside",
        "sidebar",
        ('<h3>{1-3}</h3><ul>[<li><a href="/">{2-9}</a></li>]</ul>',),
    ),
    "form": (
        "form",
        "newsletter",
        ('<label>{1-6}</label><input name="q"><button>{1-2}</button>',),
    ),
    "footer": (
        "footer",
        "footer",
        ("&copy; {3-16}", '[<a href="/">{1-2}</a> ]<div>{3-10}</div>'),
    ),
}
# Boilerplate that resembles article text, so it can only be identified by its markup.
_MARKED_SECTION_TEMPLATES = {
    "header": ("header", "header", ("<h1>{1-4}</h1><p>{3-20}</p>",)),
    "sidebar": ("aside", "widget", ("<h2>{1-4}</h2>[<p>{5-90}</p>]",)),
    "comments": (
        'section id="comments"',
        "comments",
        ("<h2>{1-2}</h2>[<article>{1-4}<p>{1-120}</p></article>]",),
    ),
}
_ARTICLE_ELEMENTS = {
    "semantic": ("article", "main"),
    "classed": ('div class="post"',),
    "bare": ("div", "td"),
}


def generate_training_pages(
    spark: SparkSession, n_pages: int = 900, seed: int = 0
) -> DataFrame:
    """Generate a DataFrame of page `html` and its main `text` for `train_block_classifier`."""
    rng = Random(seed)
    html, text = zip(
        *(
            generate_labelled_page(_STYLES[i % len(_STYLES)], rng)
            for i in range(n_pages)
        )
    )
    return spark.createDataFrame(pa.table({"html": html, "text": text}))


def generate_labelled_page(style: str, rng: Random) -> tuple[str, str]:
    """Generate a page in the `semantic`, `classed` or `bare` style and return its HTML and main text."""

    def sample_boilerplate(*names: str, probability: float = 0.6) -> str:
        tables = (
            [_SECTION_TEMPLATES]
            if style == "bare"
            else [_SECTION_TEMPLATES, _MARKED_SECTION_TEMPLATES]
        )
        sections = (
            [table[name] for table in tables if name in table]
            for name in names
            if rng.random() < probability
        )
        return "".join(
            _furniture(*rng.choice(variants), style, rng)
            for variants in sections
            if variants
        )

    # Some sites mark up their boilerplate but not their article.
    is_marked = style != "bare" and rng.random() < 0.7
    lines = [_words("story", 2, 14, rng)]
    outer_headline, body = "", f"<h1>{lines[0]}</h1>"
    if style != "bare" and rng.random() < 0.3:
        body = f"<header>{body}<p>{_words('site', 2, 8, rng)}</p></header>"
    elif rng.random() < 0.2:
        outer_headline, body = body, ""
    for _ in range(rng.randint(1, 9)):
        tag = rng.choice(
            ["p"] * 8 + ["h2", "blockquote"] + ["li", "div", "td"] * is_marked
        )
        lines.append(
            _words(
                "story",
                *((1, 12) if tag == "h2" or rng.random() < 0.25 else (13, 140)),
                rng,
            )
        )
        if not is_marked and len(lines[-1].split()) > 20 and rng.random() < 0.3:
            tag = "div"
        n_link_words = rng.randint(
            0, len(lines[-1].split()) // (2 if is_marked else 4)
        ) * (rng.random() < 0.3)
        body += f"<{tag}>{lines[-1].replace('story', '<a href=x>story</a>', n_link_words)}</{tag}>"
        body += (
            sample_boilerplate("advert", "form", probability=0.05)
            if style != "bare"
            else ""
        )
    if rng.random() < 0.2:
        body += _furniture(*_SECTION_TEMPLATES["menu"], "bare", rng)

    element = rng.choice(_ARTICLE_ELEMENTS[style if is_marked else "bare"])
    article = _render_element(
        element, body + sample_boilerplate("comments", probability=0.2)
    )
    unmarked_block = _render_element(
        rng.choice(["p", "div"]), _words("site", 3, 60, rng)
    )
    unmarked_block *= is_marked and rng.random() < 0.4
    before = sample_boilerplate("notice", "header", "menu", "advert")
    after = sample_boilerplate("comments", "sidebar", "form", "footer")
    return (
        f"<html><body>{before}{outer_headline}{article}{unmarked_block}{after}</body></html>",
        "\n".join(lines),
    )


def _furniture(
    element: str, css_class: str, templates: tuple[str, ...], style: str, rng: Random
) -> str:
    content = re.sub(
        r"\[(.*?)]", lambda match: match[1] * rng.randint(2, 6), rng.choice(templates)
    )
    content = re.sub(
        r"\{(\d+)-(\d+)}",
        lambda match: _words("site", int(match[1]), int(match[2]), rng),
        content,
    )
    return _render_element(
        {"semantic": element, "classed": f'div class="{css_class}"', "bare": "div"}[
            style
        ],
        content,
    )


def _render_element(start_tag: str, content: str) -> str:
    return f"<{start_tag}>{content}</{start_tag.split()[0]}>"


def _words(word: str, min_count: int, max_count: int, rng: Random) -> str:
    return " ".join([word] * rng.randint(min_count, max_count))
