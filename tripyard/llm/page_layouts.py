"""Synthetic labelled pages for teams without training data: filler articles in common site layouts.

Each page section is identified by a semantic tag, by a class name or not at all, so a model trained
on these pages cannot overfit to a single feature.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

# The semantic tag and common class names for each page section.
_PARTS = {
    "menu": ("nav", ["menu", "navbar", "main-nav", "breadcrumbs"]),
    "header": ("header", ["header", "site-header", "masthead"]),
    "footer": ("footer", ["footer", "copyright", "legal"]),
    "sidebar": ("aside", ["sidebar", "widget", "related-posts"]),
    "notice": ("dialog", ["cookie-consent", "notice", "alert"]),
    "advert": ("aside", ["ad", "sponsored", "promo"]),
    "form": ("form", ["newsletter", "search", "login"]),
    "comments": ("aside", ["comments", "discussion", "post-replies"]),
    "article": ("article", ["content", "post", "story", "entry-content"]),
    "main": ("main", ["main", "page-content"]),
}
# Elements that commonly wrap a whole page, as (tag, class name).
_WRAPPERS = [("div", "wrapper"), ("div", "has-sidebar"), ("div", "main"), ("form", "")]


def generate_training_pages(spark: SparkSession, count: int = 3_000) -> DataFrame:
    """Generate ``count`` deterministic pages, each with its ``html`` and main ``text``."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_LayoutGenerator(n).page() for n in batch["id"].to_pylist()]
            )

    return spark.range(count).mapInArrow(generate_batches, "html string, text string")


class _LayoutGenerator:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        # This site's sampling weights for section markup: semantic tag, class name, or neither.
        self._habits = self._random.choice(
            [(3, 1, 0), (1, 1, 0), (0, 1, 0), (1, 1, 1), (0, 0, 1)]
        )
        self._box = self._random.choice(["div"] * 7 + ["td"])
        self._paragraph = self._random.choice(["p"] * 6 + ["div", "br"])
        self._blocks: list[str] = []

    def page(self) -> dict[str, str]:
        after = self._some(
            self._advert, self._sidebar, self._comments, self._form, chance=0.25
        )
        before = self._some(self._menu, self._advert, chance=0.2)
        main_html = before + self._some(self._article, chance=0.95) + after
        if self._chance(0.4):
            main_html = self._part("main", main_html)
        body = (
            self._some(
                self._notice, self._header, self._menu, self._advert, self._sidebar
            )
            + main_html
            + self._some(
                self._comments, self._sidebar, self._form, self._footer, self._notice
            )
        )
        for tag, css_class in _WRAPPERS:
            if self._chance(0.12):
                body = f'<{tag} class="{css_class}">{body}</{tag}>'
        return {
            "html": f"<html><body>{body}</body></html>",
            "text": "\n".join(self._blocks),
        }

    def _article(self) -> str:
        title = self._block(self._random.choice(["h1"] * 5 + ["h2"]), 9)
        if self._chance(0.15):
            title = f"<header>{title}</header>"
        body = "".join(
            self._passage() for _ in range(self._random.choice([1, 2, 3, 5, 8, 12]))
        )
        if self._chance(0.25):
            body = f'<div class="{self._random.choice(["article-body", "column"])}">{body}</div>'
        elif self._chance(0.12):
            rest = f'<div class="row">{self._passage()}{self._passage()}</div>'
            title, body = (
                "",
                f'<div class="row">{title}{body}</div>{self._advert(True)}{rest}',
            )
        builders = (self._sidebar, self._form, self._comments, self._footer)
        boilerplate = "".join(
            build(marked=True) for build in builders if self._chance(0.15)
        )
        article = title + body + boilerplate + self._some(self._menu, chance=0.1)
        # If every other section has identifying markup, the article needs no wrapper element.
        omit_wrapper = not self._habits[2] and self._chance(0.06)
        return article if omit_wrapper else self._part("article", article)

    def _passage(self) -> str:
        match self._random.randrange(20):
            case 0:
                return self._block(self._random.choice(["h2", "h3", "h4"]), 6)
            case 1:
                tag = self._random.choice(["ul", "ol"])
                return f"<{tag}>{self._block('li', 3)}{self._block('li', 20)}</{tag}>"
            case 2:
                rows = (
                    f"<tr>{self._block(c, 2)}{self._block(c, 5)}</tr>"
                    for c in ("th", "td")
                )
                return f"<table>{''.join(rows)}</table>"
            case 3:
                return self._block(
                    self._random.choice(["blockquote", "pre", "div"]), 40
                )
            case 4:
                tag = self._random.choice(["section", "div", "blockquote", "figure"])
                return f"<{tag}>{self._passage()}{self._block('p', 60)}</{tag}>"
            case 5:
                build_boilerplate = self._random.choice(
                    [self._advert, self._notice, self._sidebar]
                )
                return self._block("p", 60) + build_boilerplate(marked=True)
            case _:
                return self._block(self._paragraph, self._random.choice([4, 30, 90]))

    def _block(self, tag: str, max_words: int) -> str:
        """Render an article element, sometimes with a link, and record its text for the label."""
        self._blocks.append(self._words(max_words))
        words = self._blocks[-1].split()
        n_link_words = (
            self._random.randint(1, 4) if tag != "h1" and self._chance(0.2) else 0
        )
        text = f'<a href="/">{" ".join(words[:n_link_words])}</a> {" ".join(words[n_link_words:])}'
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _menu(self) -> str:
        links = [
            f'<a href="/">{self._words(5)}</a>'
            for _ in range(self._random.randint(2, 4))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._part("menu", list_html if self._chance(0.6) else " | ".join(links))

    def _header(self) -> str:
        tag = self._random.choice(["h1", "h1", "div", "p"])
        name = (
            f'<a href="/">{self._words(2)}</a>' if self._chance(0.5) else self._words(2)
        )
        return self._part(
            "header", f"<{tag}>{name}</{tag}>" + self._some(self._note, self._menu)
        )

    def _footer(self, marked: bool = False) -> str:
        return self._part("footer", self._some(self._menu) + self._note(), marked)

    def _sidebar(self, marked: bool = False) -> str:
        teaser = f'<article><h3><a href="/">{self._words(6)}</a></h3>{self._note()}</article>'
        content = self._random.choice(
            [self._menu(), teaser, self._note(60) + self._menu()]
        )
        return self._part("sidebar", f"<h3>{self._words(2)}</h3>{content}", marked)

    def _notice(self, marked: bool = False) -> str:
        return self._part("notice", self._note(40), marked)

    def _advert(self, marked: bool = False) -> str:
        return self._part("advert", self._note(), marked)

    def _form(self, marked: bool = True) -> str:
        return self._part(
            "form", f"{self._note()}<label>{self._words(2)}<input></label>", marked
        )

    def _comments(self, marked: bool = False) -> str:
        tag = self._random.choice(["div", "li", "article"])
        posts = (
            f'<{tag}><a href="/">{self._words(2)}</a>{self._note(90)}</{tag}>'
            for _ in range(self._random.randint(1, 4))
        )
        return self._part(
            "comments", f"<h2>{self._words(2)}</h2>{''.join(posts)}", marked
        )

    def _note(self, max_words: int = 20) -> str:
        return (
            f"<p>{self._words(max_words)}</p>"
            if self._chance(0.6)
            else self._words(max_words)
        )

    def _part(self, kind: str, content: str, marked: bool = False) -> str:
        tag, css_classes = _PARTS[kind]
        container = (
            self._box if self._chance(0.75) else "section" if "<" in content else "p"
        )
        noise = self._random.choices(["", self._words(1), "content"], (10, 10, 1))[0]
        variants = [
            (tag, ""),
            (container, self._random.choice(css_classes)),
            (self._box, noise),
        ]
        ((tag, css_class),) = self._random.choices(
            variants, (1, 2, 0) if marked else self._habits
        )
        element = f'<{tag} class="{css_class}">{content}</{tag}>'
        return f"<table><tr>{element}</tr></table>" if tag == "td" else element

    def _some(self, *builders, chance: float = 0.4) -> str:
        return "".join(build() for build in builders if self._chance(chance))

    def _words(self, max_words: int) -> str:
        return self._random.randbytes(3 * self._random.randint(1, max_words)).hex(
            " ", 3
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
