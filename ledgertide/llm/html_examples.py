"""Generate a small synthetic training set for users who have no labelled pages of their own.

The classifier only uses word counts and markup, so the pages are filler text in typical site sections.
The markup styles distinguish those sections with decreasing clarity: semantic elements, class names, plain
containers with or without a wrapper, and finally only word counts and links.
"""

import random

from pyspark.sql import DataFrame, SparkSession

# Semantic HTML tag for each page section that has one. Other sections are identified only by class.
_SEMANTIC_TAGS = {
    "masthead": "header",
    "menu": "nav",
    "story": "article",
    "sidebar": "aside",
    "footer": "footer",
}
_WRAPPERS = {"wrapper": ["<main>", '<div id="content">'], "flat": [""]}
_MARKUP_STYLES = ("elements", "classes", "wrapper", "containers", "flat")


def generate_example_pages(
    spark: SparkSession, n_pages: int = 300, seed: int = 0
) -> DataFrame:
    """Return synthetic pages with their `html` and expected `main_text`."""
    pages = [
        _ExamplePage(
            random.Random(f"{seed} {n}"), _MARKUP_STYLES[n % len(_MARKUP_STYLES)]
        ).page()
        for n in range(n_pages)
    ]
    return spark.createDataFrame(pages, "html string, main_text string")


class _ExamplePage:
    def __init__(self, rng: random.Random, markup_style: str):
        self._chance, self._markup = rng, markup_style
        self._main_text: list[str] = []
        self._texts = 0
        self._is_marked = markup_style in ("elements", "classes")

    def page(self) -> tuple[str, str]:
        comments = (
            f"<div><div>{self._text(1, 4)}</div><p>{self._text(3, 45)}</p></div>"
            for _ in self._times(1, 4)
        )
        # When the article is explicitly marked up, unmarked text outside it is boilerplate regardless of length.
        unmarked = (
            f"<div><p>{self._text(5, 300)}</p></div>"
            if self._markup == "elements"
            else ""
        )
        before = [
            self._part("masthead", f"<div>{self._text(1, 6)}</div>"),
            self._part("menu", self._links(1, 2)),
            self._part("notice", f"<p>{self._text(8, 35)} {self._link(1, 2)}</p>"),
            self._part("ad", self._text(3, 25)),
        ]
        story = self._part("story", self._story())
        after = [
            unmarked,
            self._part("comments", f"<h3>{self._text(1, 2)}</h3>{''.join(comments)}"),
            self._part(
                "sidebar",
                f"<h3>{self._text(1, 3)}</h3><p>{self._text(5, 30)}</p>{self._links(2, 9)}",
            ),
            self._part(
                "footer",
                f"{self._text(3, 20)} {self._link(1, 2) * self._chance.randint(0, 1)}",
            ),
        ]
        after = after[-1:] if self._markup == "flat" else after
        before, after = (
            "".join(part for part in parts if self._chance.random() < 0.7)
            for parts in (before, after)
        )
        wrapper = self._chance.choice(_WRAPPERS.get(self._markup, ["", "<div>"]))
        return (
            f"<html><body>{wrapper}{before}{story}{after}</body></html>",
            "\n\n".join(self._main_text),
        )

    def _story(self) -> str:
        """Build the article. Without markup hints only length identifies it; with them it can be any length."""
        title = self._main(1, 14)
        paragraph_tag = "div" if self._may_nest(0.25) else "p"
        heading = (
            f'<h1><a href="/">{title}</a></h1>'
            if self._chance.random() < 0.2
            else f"<h1>{title}</h1>"
        )
        sizes = [
            self._chance.choice([(1, 3), (3, 15), (15, 60), (40, 250)])
            for _ in self._times(0, 7)
        ]
        sizes += [] if self._is_marked else [(30, 90), (50, 200)]
        passages = [
            self._passage(size, paragraph_tag)
            for size in self._chance.sample(sizes, len(sizes))
        ]
        if self._may_nest(0.4):
            passages = [f"<section>{passage}</section>" for passage in passages]
        top_links, bottom_links = (
            self._links(1, 9) if self._chance.random() < 0.4 else "" for _ in range(2)
        )
        return "".join(
            [
                heading,
                top_links * (self._markup in ("elements", "flat")),
                *passages,
                bottom_links,
            ]
        )

    def _passage(self, size: tuple[int, int], tag: str) -> str:
        kind = self._chance.choice(
            ["plain"] * 6 + ["linked", "linked", "headed", "list", "advert"]
        )
        heading = f"<h2>{self._main(1, 8)}</h2>" if kind == "headed" else ""
        words = self._main(*size).split()
        n_linked = (
            int(len(words) * self._chance.uniform(0.05, 0.7)) if kind == "linked" else 0
        )
        passage = f'{heading}<{tag}><a href="/">{" ".join(words[:n_linked])}</a> {" ".join(words[n_linked:])}</{tag}>'
        if kind == "list":
            return (
                f"{passage}<ul>"
                + "".join(f"<li>{self._main(1, 12)}</li>" for _ in self._times(2, 4))
                + "</ul>"
            )
        return (
            passage + self._part("ad", self._text(1, 80))
            if kind == "advert" and self._is_marked
            else passage
        )

    def _may_nest(self, probability: float) -> bool:
        return self._markup != "flat" and self._chance.random() < probability

    def _part(self, name: str, content: str) -> str:
        if self._markup == "flat":
            return f"<hr>{content}<hr>"
        if self._markup == "elements" and name in _SEMANTIC_TAGS:
            return f"<{_SEMANTIC_TAGS[name]}>{content}</{_SEMANTIC_TAGS[name]}>"
        return (
            f'<div class="{name}">{content}</div>'
            if self._is_marked
            else f"<div>{content}</div>"
        )

    def _links(self, min_words: int, max_words: int) -> str:
        return (
            "<ul>"
            + "".join(
                f"<li>{self._link(min_words, max_words)}</li>"
                for _ in self._times(2, 5)
            )
            + "</ul>"
        )

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._text(min_words, max_words)}</a>'

    def _main(self, min_words: int, max_words: int) -> str:
        self._main_text.append(self._text(min_words, max_words))
        return self._main_text[-1]

    def _text(self, min_words: int, max_words: int) -> str:
        self._texts += 1
        return " ".join(f"w{self._texts}" for _ in self._times(min_words, max_words))

    def _times(self, min_count: int, max_count: int) -> range:
        return range(self._chance.randint(min_count, max_count))
