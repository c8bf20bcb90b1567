"""Synthetic HTML pages with known main content, used as training data when no hand-labelled pages are available.

The text is placeholder, since the model only sees markup and lengths. Each page gets a random markup style (semantic
tags, descriptive class names or generic containers) and a random selection of boilerplate around the article.
"""

import random
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lintel.llm.extraction.dom import CUE_KEYWORDS, LABEL_ATTRIBUTE

# Semantic HTML tag for each boilerplate category that has one.
SEMANTIC_TAGS = {
    "navigation": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}
NEUTRAL_NAMES = (
    "wrap",
    "row",
    "col",
    "box",
    "inner",
    "x1",
    "c-4f",
    "container",
    "page",
)
# Class names that suggest boilerplate but appear on wrappers around the article.
MISLEADING_NAMES = (
    "has-sidebar",
    "with-ads",
    "comments-open",
    "menu-closed",
    "under-header",
    "content-sidebar-wrap",
)


def labelled_layouts(
    spark: SparkSession, num_pages: int = 2000, seed: int = 0
) -> DataFrame:
    """Generate ``num_pages`` synthetic pages in an ``html`` column, labelled as ``fit_extractor`` expects."""

    def generate_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "html": [
                        Layout(f"{seed}:{page_id}").page()
                        for page_id in batch["id"].to_pylist()
                    ]
                }
            )

    return spark.range(num_pages, numPartitions=num_pages // 250 + 1).mapInArrow(
        generate_pages, "html string"
    )


class Layout(random.Random):
    """Seeded random generator for a single synthetic page."""

    def __init__(self, seed: str):
        super().__init__(seed)
        self._semantic = self.choice([0, 0, 0.5, 1, 1])
        self._named = self.choice([0, 0.5, 0.9, 1, 1])
        self._wordiness = self.choice([4, 12, 25, 25, 60])

    def page(self) -> str:
        """Generate the full HTML document."""
        article = self._story() + self._some(
            0.35, self._related, self._comments, self._form, self._advert
        )
        article = self._some(0.15, self._menu, self._advert, self._notice) + article
        columns = [
            self._wrapper(article),
            *(self._sidebar() for _ in range(self.choice([0, 0, 1, 1, 2]))),
        ]
        self.shuffle(columns)
        top = self._some(0.6, self._header, self._menu) + self._some(
            0.35, self._notice, self._advert
        )
        bottom = self._some(0.9, self._footer) + self._some(0.2, self._notice)
        if not self._semantic and self._chance(0.25):
            if self._chance(0.5):
                top, bottom = self._links(1, 2), self._blurb()
            rows = (
                "".join(f"<td>{cell}</td>" for cell in cells)
                for cells in ([top], columns, [bottom])
            )
            body = "<table><tr>" + "</tr><tr>".join(rows) + "</tr></table>"
        else:
            body = top + self._wrapper("".join(columns)) + bottom
        return f"<html><body>{self._wrapper(body, self._chance(0.05) * 'form')}</body></html>"

    def _story(self) -> str:
        builders = [
            self._paragraph,
            self._subheading,
            self._list,
            self._quote,
            self._table,
            self._figure,
            self._inset,
        ]
        weights = (
            [20, 0, 0, 0, 0, 0, 0]
            if self._chance(0.3)
            else [20, 3, 1.5, 1.5, 0.7, 0.7, 2.5]
        )
        count = self.choice(
            [0, 0, 1, 2, 3, 5, 8, 12, 20, 40 if self._chance(0.9) else 200]
        )
        blocks = [
            self._paragraph(),
            *(builder() for builder in self.choices(builders, weights, k=count)),
        ]
        if self._chance(0.2):
            size, tag = self.randint(1, 5), self.choice(["section", "div"])
            blocks = [
                f"<{tag}>{''.join(blocks[i : i + size])}</{tag}>"
                for i in range(0, len(blocks), size)
            ]
        body = "".join(blocks)
        if self._chance(0.15):
            open_tag, close_tag = self.choice([("<div>", "</div>"), ("", "<br><br>")])
            body = body.replace("<p>", open_tag).replace("</p>", close_tag)
        body = self._box("content", body) if self._chance(0.4) else body
        level = self.choice([1, 1, 1, 1, 2])
        headline = (
            f'<h{level} {LABEL_ATTRIBUTE}="1">{self._line(1, 12)}</h{level}>'
            * self._chance(0.9)
        )
        header = headline + self._some(0.2, self._byline)
        header = (
            self._box("header", header) if headline and self._chance(0.2) else header
        )
        outer_header, inner_header = (
            (header, "") if self._chance(0.15) else ("", header)
        )
        footer = self._some(0.15, self._related, self._comments, self._footer)
        tag = self.choice(
            ["article", "article", "article", "main", "section"]
        ) * self._chance(self._semantic)
        return outer_header + self._box(
            "content", inner_header + body + footer, tag, f' {LABEL_ATTRIBUTE}="1"'
        )

    def _paragraph(self) -> str:
        sentences = [self._prose(self._wordiness)]
        if self._chance(0.25):
            inline_tag = self.choice(["a", "a", "b", "em", "span", "code"])
            sentences += [
                f"<{inline_tag}>{self._words(1, 6)}</{inline_tag}>",
                self._prose(self._wordiness // 2),
            ]
        return f"<p>{' '.join(sentences)}</p>"

    def _subheading(self) -> str:
        return "<h{0}>{1}</h{0}>".format(self.randint(2, 4), self._line(1, 8))

    def _list(self) -> str:
        return f"<ul>{self._several(2, 6, lambda: f'<li>{self._line(1, self._wordiness)}</li>')}</ul>"

    def _quote(self) -> str:
        template = self.choice(
            [
                "<blockquote><p>{}</p></blockquote>",
                "<blockquote>{}</blockquote>",
                "<pre>{}</pre>",
            ]
        )
        return template.format(self._prose(self._wordiness))

    def _table(self) -> str:
        row = self._several(1, 3, lambda: f"<td>{self._line(1, 6)}</td>")
        return f"<table>{f'<tr>{row}</tr>' * self.randint(1, 3)}</table>"

    def _figure(self) -> str:
        return f"<figure><img><figcaption>{self._line(2, 14)}</figcaption></figure>"

    def _inset(self) -> str:
        """Generate in-article boilerplate with descriptive markup, without which it would look like content."""
        original_named, self._named = self._named, 1
        inset = self.choice(
            [
                self._advert,
                self._remark,
                self._related,
                self._form,
                self._notice,
                self._sidebar,
            ]
        )()
        self._named = original_named
        return inset

    def _menu(self) -> str:
        return self._furniture("navigation", self._links(1, 3))

    def _header(self) -> str:
        title = self.choice(
            [
                "<h1><a>{}</a></h1>",
                "<div>{}</div>",
                "<a>{}</a>",
                "<h1>{}</h1>",
                "<p>{}</p>",
            ]
        )
        extras = self._some(0.4, self._blurb, self._menu) + self._some(0.15, self._form)
        return self._furniture("header", title.format(self._words(1, 3)) + extras)

    def _footer(self) -> str:
        return self._furniture(
            "footer",
            self._links(1, 2) * self._chance(0.4) + self._several(1, 2, self._blurb),
        )

    def _sidebar(self) -> str:
        def build_widget() -> str:
            builder = self.choice([self._teasers, self._blurb, self._paragraph])
            inner = self._subheading() * self._chance(0.6) + builder()
            return f"<div>{inner}</div>" if self._chance(0.5) else inner

        return self._furniture("sidebar", self._several(1, 3, build_widget))

    def _notice(self) -> str:
        return self._furniture(
            "notice",
            self._blurb() + self.choice(["", "<button>ok</button>", "<a>more</a>"]),
        )

    def _advert(self) -> str:
        return self._furniture(
            "advert", self.choice(["{}", "{}", "<a>{}</a>"]).format(self._blurb())
        )

    def _remark(self) -> str:
        category = self.choice(["advert", "notice", "related", "form", "comment"])
        return self._box(
            category, self._prose(self._wordiness), "p", f' {LABEL_ATTRIBUTE}="0"'
        )

    def _related(self) -> str:
        return self._furniture(
            "related", self._subheading() * self._chance(0.6) + self._teasers()
        )

    def _form(self) -> str:
        fields = (
            self._several(0, 2, lambda: f"<label>{self._words(1, 3)}</label><input>")
            + "<button>go</button>"
        )
        return self._furniture(
            "form",
            self._some(0.5, self._subheading, self._blurb) + f"<form>{fields}</form>",
        )

    def _byline(self) -> str:
        return self._furniture("related", self._signature())

    def _comments(self) -> str:
        tag = self.choice(["div", "div", "li", "article" if self._semantic else "div"])
        has_cue = self._chance(self._named)
        has_author = not has_cue or self._chance(0.7)
        class_attr = (
            self.choice([' class="comment"', ' class="comment-body"', ""]) * has_cue
        )

        def build_comment() -> str:
            author = f"<div>{self._signature()}</div>" * has_author
            return f"<{tag}{class_attr}>{author}{self._several(1, 2, self._paragraph)}</{tag}>"

        thread = self._subheading() * self._chance(0.7) + self._several(
            1, self.choice([2, 4, 10]), build_comment
        )
        wrapper_tag = self.choice(["div", "section"])
        id_attr = f' id="{self.choice(CUE_KEYWORDS["comment"].split())}"' * (
            has_cue and (not class_attr or self._chance(0.8))
        )
        return f'<{wrapper_tag}{id_attr} {LABEL_ATTRIBUTE}="0">{thread}{self._some(0.3, self._form)}</{wrapper_tag}>'

    def _signature(self) -> str:
        template = self.choice(
            [
                "<a>{}</a> <time>{}</time>",
                "<b>{}</b> {}",
                "{} <a>{}</a>",
                "<small>{} {}</small>",
            ]
        )
        return template.format(self._words(1, 2), self._words(1, 3))

    def _teasers(self) -> str:
        if self._chance(0.65):
            return self._links(1, 9)
        return self._several(
            1,
            4,
            lambda: f"<div><h3><a>{self._words(3, 9)}</a></h3><p>{self._prose(15)}</p></div>",
        )

    def _links(self, min_words: int, max_words: int) -> str:
        template, wrapper = self.choice(
            [("<li><a>{}</a></li>", "<ul>{}</ul>")] * 2 + [("<a>{}</a> | ", "{}")]
        )
        return wrapper.format(
            self._several(
                1, 7, lambda: template.format(self._line(min_words, max_words))
            )
        )

    def _blurb(self) -> str:
        return self.choice(["{}", "<p>{}</p>"]).format(
            self._prose(self.choice([8, 8, 30]))
        )

    def _wrapper(self, inner: str, tag: str = "") -> str:
        for _ in range(self.choice([0, 0, 1, 1, 2])):
            class_names = self.choice(
                [
                    NEUTRAL_NAMES,
                    *[MISLEADING_NAMES, ("content", "main")] * bool(self._named),
                ]
            )
            wrapper_tag = (
                "main"
                if self._chance(0.3 * self._semantic) and "<main" not in inner
                else "div"
            )
            inner = f'<{wrapper_tag} class="{self.choice(class_names)}">{inner}</{wrapper_tag}>'
        return f"<{tag}>{inner}</{tag}>" if tag else inner

    def _furniture(self, category: str, inner: str) -> str:
        if "<" not in inner and self._chance(0.4):
            return self._box(category, inner, "p", f' {LABEL_ATTRIBUTE}="0"')
        if self._chance(0.2):
            inner = f'<div class="{self.choice([*NEUTRAL_NAMES, "content" if self._named else "x"])}">{inner}</div>'
        return self._box(category, inner, label=f' {LABEL_ATTRIBUTE}="0"')

    def _box(self, category: str, inner: str, tag: str = "", label: str = "") -> str:
        tag = tag or SEMANTIC_TAGS.get(category, "") * self._chance(self._semantic)
        has_cue = self._chance(self._named * (1 if tag in ("", "p") else 0.4))
        class_name = self.choice(
            CUE_KEYWORDS[category].split() if has_cue else NEUTRAL_NAMES
        )
        return f'<{tag or "div"} class="{class_name}"{label}>{inner}</{tag or "div"}>'

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            builder()
            for builder in self.sample(builders, len(builders))
            if self._chance(probability)
        )

    def _several(
        self, min_count: int, max_count: int, builder: Callable[[], str]
    ) -> str:
        return "".join(builder() for _ in range(self.randint(min_count, max_count)))

    def _prose(self, typical_words: int) -> str:
        words = self._words(1, 2 * typical_words + 1).split()
        punctuation = self.choices(["", ",", "."], [10, 1, 1], k=len(words))
        return " ".join(word + mark for word, mark in zip(words, punctuation))

    def _line(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + "." * self._chance(0.3)

    def _words(self, min_words: int, max_words: int) -> str:
        return " ".join(
            "x" * length
            for length in self.choices(
                range(1, 11), k=self.randint(min_words, max_words)
            )
        )

    def _chance(self, probability: float) -> bool:
        return self.random() < probability
