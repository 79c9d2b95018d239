"""Synthetic training data for main-text extraction: generated articles rendered in common page layouts.

Pages mark their sections with semantic HTML tags, with class names, or not at all. Add labelled pages from your own
crawl to adapt the model to its sites.
"""

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from recfunnel.llm import filler
from recfunnel.llm.extraction import BLOCK_SEPARATOR

# Maps each page section to its HTML tag and typical class names.
BOILERPLATE_PARTS = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "header": ("header", ["site-header", "masthead", "topbar"]),
    "footer": ("footer", ["footer", "pageFooter", "legal"]),
    "sidebar": ("aside", ["sidebar", "related-posts", "widget"]),
    "form": ("form", ["newsletter", "search-box", "login"]),
    "notice": ("div", ["cookie-banner", "consent", "notice"]),
    "advert": ("div", ["ad", "advert", "sponsored-content", "promo"]),
    "comments": ("section", ["comments", "comment-list", "replies"]),
    "article": ("article", ["content", "post", "entry-content", "story"]),
}

# Section wrappers for pages that use neither semantic tags nor class names.
UNMARKED_TEMPLATES = {
    "bare": "<div>{}</div>",
    "cells": "<table><tr><td>{}</td></tr></table>",
}


def generate_page_examples(
    spark: SparkSession, num_pages: int = 1000, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` synthetic pages, each with its ``html`` and expected main ``text``."""
    rng = Random(seed)
    pages = [_PageGenerator(rng).build() for _ in range(num_pages)]
    return spark.createDataFrame(pa.table(list(zip(*pages)), ["html", "text"]))


class _PageGenerator:
    def __init__(self, rng: Random):
        self.random, self.kept = rng, []
        self.style = rng.choice(["tags", "tags", "classes", "classes", "bare", "cells"])
        self.marks_only_article = (
            self.style not in UNMARKED_TEMPLATES and rng.random() < 0.2
        )
        self.in_article = False

    def build(self) -> tuple[str, str]:
        """Return the page's HTML and its main text."""
        top = self._some(0.7, self._notice, self._header, self._menu, self._advert)
        main_content = self._article() if self.random.random() < 0.95 else ""
        main_content += self._some(0.4, self._comments)
        if self.style == "tags" and self.random.random() < 0.4:
            main_content = f"<main>{main_content}</main>"
        middle = "".join(
            self.random.sample([main_content, self._some(0.6, self._sidebar)], 2)
        )
        body = (
            top + middle + self._some(0.3, self._form) + self._some(0.9, self._footer)
        )
        if self.style == "cells":
            body = body.replace("</table><table>", "")
        if self.random.random() < 0.3:
            body = f'<div class="{self.random.choice(["wrap", "page", "site-content"])}">{body}</div>'
        return (
            f"<html><head><title>{self._words(2, 6)}</title></head><body>{body}</body></html>",
            self._text(),
        )

    def _text(self) -> str:
        return BLOCK_SEPARATOR.join(self.kept)

    def _some(self, probability: float, *builders) -> str:
        return "".join(
            builder() for builder in builders if self.random.random() < probability
        )

    def _several(self, min_count: int, max_count: int, builder) -> str:
        return "".join(
            builder() for _ in range(self.random.randint(min_count, max_count))
        )

    def _words(self, min_words: int, max_words: int) -> str:
        return filler.words(self.random, min_words, max_words)

    def _prose(self, max_sentences: int) -> str:
        return filler.random_sentences(self.random, 1, max_sentences)

    def _link(self, max_words: int) -> str:
        return f'<a href="/{filler.random_word(self.random)}">{self._words(1, max_words)}</a>'

    def _part(self, name: str, inner_html: str) -> str:
        tag, classes = BOILERPLATE_PARTS[name]
        if self.style in UNMARKED_TEMPLATES and name not in ("advert", "comments"):
            return UNMARKED_TEMPLATES[self.style].format(inner_html)
        if self.marks_only_article and name != "article" and not self.in_article:
            return UNMARKED_TEMPLATES["bare"].format(inner_html)
        if self.style == "tags" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{self.random.choice(classes)}">{inner_html}</div>'

    def _keep(self, tag: str, text: str, inner_html: str | None = None) -> str:
        self.kept.append(text)
        return f"<{tag}>{inner_html or text}</{tag}>"

    def _article(self) -> str:
        self.in_article = True
        headline = self._some(
            0.9,
            lambda: self._keep(
                "h1", self._words(1, 10) + self.random.choice(["", "."])
            ),
        )
        if self.style == "tags" and self.random.random() < 0.2:
            headline = f"<header>{headline}</header>"
        tag = self.random.choice(["p", "p", "p", "div"])
        body = self._several(
            1, self.random.choice([2, 6, 14]), lambda: self._article_block(tag)
        )
        if self.random.random() < 0.3:
            body = f"<div>{body}</div>"
        boilerplate = self._some(
            0 if self.style in UNMARKED_TEMPLATES else 0.15,
            self._footer,
            self._sidebar,
            self._comments,
        )
        self.in_article = False
        if (
            self.random.random() < 0.2
            and "<header>" not in headline
            and self.style != "cells"
        ):
            return headline + self._part("article", body + boilerplate)
        return self._part("article", headline + body + boilerplate)

    def _article_block(self, tag: str) -> str:
        text = self._prose(self.random.choice([1, 3, 8]))
        anchor = self._words(1, 4)
        variants = [
            lambda: self._keep(self.random.choice(["h2", "h3"]), self._words(1, 6))
            + self._keep(tag, text),
            lambda: f"<ul>{self._several(2, 5, lambda: self._keep('li', self._words(1, 14)))}</ul>",
            lambda: f"<table><tr>{self._several(2, 4, lambda: self._keep('td', self._words(1, 4)))}</tr></table>",
            lambda: f"<blockquote>{self._keep('p', text)}</blockquote>",
            lambda: f"<section>{self._keep('h2', anchor)}{self._keep(tag, text)}</section>",
            lambda: self._keep(self.random.choice(["pre", "blockquote"]), text),
            lambda: self._keep(
                tag, f"{anchor} {text}", f'<a href="/">{anchor}</a> {text}'
            ),
            lambda: self._keep(tag, self._words(1, self.random.choice([2, 80]))),
            lambda: self._keep(tag, f"{anchor}. All rights reserved."),
            lambda: self._advert() + self._keep(tag, text),
        ]
        return (
            self.random.choice(variants)()
            if self.random.random() < 0.45
            else self._keep(tag, text)
        )

    def _links(self, max_words: int) -> str:
        if self.random.random() < 0.3:
            return self._several(3, 7, lambda: self._link(max_words) + " | ")
        return f"<ul>{self._several(3, 7, lambda: f'<li>{self._link(max_words)}</li>')}</ul>"

    def _menu(self) -> str:
        return self._part("menu", self._links(2))

    def _header(self) -> str:
        tag = self.random.choice(["h1", "div", "div"])
        subheader = self._some(
            0.5,
            lambda: self.random.choice(["{}", "<p>{}</p>"]).format(self._prose(1)),
            self._menu,
        )
        return self._part(
            "header",
            f"<{tag}>{self.random.choice([self._link(2), self._words(1, 2)])}</{tag}>{subheader}",
        )

    def _footer(self) -> str:
        copyright_line = f"&copy; {self._words(1, 3)} {self.random.choice(['All rights reserved.', self._prose(2)])}"
        links = self._some(0.5, lambda: self._links(2))
        return self._part(
            "footer",
            links + self.random.choice([copyright_line, f"<p>{copyright_line}</p>"]),
        )

    def _sidebar(self) -> str:
        about = self._some(0.5, lambda: f"<p>{self._prose(3)}</p>")
        return self._part(
            "sidebar", f"<h3>{self._words(1, 3)}</h3>{about}{self._links(8)}"
        )

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 2)}</label><input name=q><button>{self._words(1, 2)}</button>"
        return self._part("form", f"<p>Subscribe: {self._prose(1)}</p>{fields}")

    def _notice(self) -> str:
        return self._part(
            "notice",
            f"<p>We use cookies. {self._prose(2)}</p><button>{self._words(1, 1)}</button>",
        )

    def _advert(self) -> str:
        return self._part(
            "advert",
            self.random.choice(
                [self._prose(3), f"<p>{self._prose(3)}</p>", self._link(8)]
            ),
        )

    def _comments(self) -> str:
        tag = self.random.choice(["div", "article", "li"])
        entries = self._several(
            1,
            4,
            lambda: f"<{tag}><b>{self._words(1, 2)}</b><p>{self._prose(5)}</p></{tag}>",
        )
        return self._part("comments", f"<h3>{self._words(1, 2)}</h3>{entries}")
