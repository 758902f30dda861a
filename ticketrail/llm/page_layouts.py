"""Training data augmentation: render a page's words in synthetic layouts with labelled article blocks.

Crawled pages that annotate their own content come from only a few templates. These layouts add the missing cases:
regions marked by a semantic tag, by a class name or not at all, table layouts, wrappers with misleading names,
boilerplate inside the article, and very short articles.
"""

from collections.abc import Sequence
from html import escape
from itertools import cycle, islice
from random import Random

from ticketrail.llm.html_blocks import REGION_WORDS

_REGION_TAGS = {
    "menu": "nav",
    "header": "header",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
    "content": "main",
    "article": "article",
}
# Private-use sentinel character that distinguishes article blocks from identical text elsewhere after parsing.
ARTICLE_MARK = chr(0xE000)


class Layout:
    """Generator for a random HTML page in which every article block ends with ``ARTICLE_MARK``."""

    def __init__(self, words: Sequence[str], rng: Random):
        self._random = rng
        self._words = (
            escape(word.replace(ARTICLE_MARK, "").rstrip(".!?")) or "word"
            for word in cycle(words)
        )
        self._tagged, self._named = rng.choice(
            [(1, 1), (1, 1), (0.6, 0.9), (0, 1), (0, 0.8), (0, 0), (1, 0)]
        )
        self._clutter = rng.choice([1, 1, 1, 1, 0.6, 0.3, 0])
        self._terseness = rng.choice([0, 0, 0.1, 0.3, 1])

    def html(self) -> str:
        headline = self._phrase(2, 12)
        before_content = self._some(
            notice=0.3, header=0.7, menu=0.9, advert=0.4, form=0.15
        )
        after_article = self._some(
            trimming=0.2, advert=0.3, sidebar=0.25, comments=0.5, form=0.25
        )
        columns = [
            self._maybe_in("content", self._article(headline) + after_article, 0.4),
            self._some(sidebar=0.6),
        ]
        self._random.shuffle(columns)
        if self._chance(0.1):
            content = (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        else:
            content = self._maybe_wrapped("".join(columns))
        body = self._maybe_wrapped(
            before_content + content + self._some(menu=0.2, footer=0.9, notice=0.2)
        )
        title = self._random.choice(
            [headline, f"{headline} | {self._phrase(1, 2)}", self._phrase(1, 6)]
        )
        return f"<html><head><title>{title}</title></head><body>{body}</body></html>"

    def _article(self, headline: str) -> str:
        template = self._random.choice(
            ["<p>{}</p>"] * 7 + ["<div>{}</div>", "{}<br><br>"]
        )
        blocks = [template.format(self._paragraph() + ARTICLE_MARK)]
        for _ in range(self._random.choice([0, 0, 1, 2, 3, 5, 8, 12])):
            blocks.append(
                self._insert()
                if self._chance(0.25)
                else template.format(self._paragraph() + ARTICLE_MARK)
            )
        if self._chance(0.15):
            blocks = [
                f"<section>{''.join(blocks[start : start + 3])}</section>"
                for start in range(0, len(blocks), 3)
            ]
        tag = self._random.choice(["h1"] * 7 + ["h2"])
        header = f"<{tag}>{headline}{ARTICLE_MARK}</{tag}>" * self._chance(
            0.75
        ) + self._some(trimming=0.25)
        header = self._maybe_in("header", header, 0.2)
        body = self._maybe_in("content", "".join(blocks), 0.35)
        body += self._some(trimming=0.2, footer=0.1, comments=0.15)
        kind = self._random.choice(["article", "article", "content"])
        return (
            header + self._region(kind, body)
            if self._chance(0.1)
            else self._region(kind, header + body)
        )

    def _insert(self) -> str:
        """Generate an element to insert between paragraphs: either boilerplate or non-paragraph article content."""
        if self._named and self._chance(0.4):
            kind = self._random.choice(
                ["advert", "advert", "sidebar", "form", "trimming", "notice", "menu"]
            )
            return self._some(**{kind: 1})
        wrapper, item_template, max_items = self._random.choice(
            [
                ("{}", "<h2>{}</h2>", 1),
                ("{}", "<h3>{}</h3>", 1),
                ("{}", "<h4>{}</h4>", 1),
                ("{}", "<pre>{}</pre>", 1),
                ("{}", "<blockquote>{}</blockquote>", 1),
                ("<blockquote>{}</blockquote>", "<p>{}</p>", 2),
                ("<ul>{}</ul>", "<li>{}</li>", 5),
                ("<ol>{}</ol>", "<li>{}</li>", 5),
                ("<figure>{}</figure>", "<figcaption>{}</figcaption>", 1),
                ("<table><tr>{}</tr></table>", "<td>{}</td>", 4),
            ]
        )
        make_text = self._random.choice([lambda: self._phrase(1, 8), self._paragraph])
        return wrapper.format(
            self._several(
                1, max_items, lambda: item_template.format(make_text() + ARTICLE_MARK)
            )
        )

    def _some(self, **probabilities: float) -> str:
        kinds = [
            kind
            for kind, probability in probabilities.items()
            if self._chance(probability * self._clutter)
        ]
        return "".join(self._region(kind, self._filling(kind)) for kind in kinds)

    def _filling(self, kind: str) -> str:
        level = self._random.randint(2, 4)
        heading = f"<h{level}>{self._phrase(1, 3)}</h{level}>" * self._chance(0.6)
        format_line = self._random.choice(["{}", "<p>{}</p>"]).format
        match kind:
            case "menu":
                return self._links(1, 2)
            case "header":
                site_name = self._random.choice([self._link(1, 2), self._phrase(1, 2)])
                site_name = f"<h1>{site_name}</h1>" if self._chance(0.3) else site_name
                return (
                    site_name + format_line(self._phrase(0, 8)) + self._some(menu=0.4)
                )
            case "footer":
                return format_line(
                    "© " * self._chance(0.5) + self._sentence()
                ) + self._links(1, 2) * self._chance(0.5)
            case "sidebar":
                teaser = self._maybe_in(
                    "article", format_line(self._paragraph()), 0.3
                ) * self._chance(0.5)
                return heading + teaser + self._links(2, 9) * self._chance(0.8)
            case "notice":
                return format_line(
                    f"{'Cookies: ' * self._chance(0.5)}{self._sentence()} {self._link(0, 2)}"
                )
            case "advert":
                return format_line(
                    self._random.choice(
                        [self._sentence(), self._paragraph(), self._link(2, 9)]
                    )
                )
            case "form":
                return (
                    heading
                    + format_line(self._sentence()) * self._chance(0.5)
                    + f"<label>{self._phrase(1, 3)}</label>"
                )
            case "comments":
                return heading + self._several(1, 5, self._comment)
        return format_line(f"{self._phrase(0, 4)} {self._link(0, 3)}")

    def _comment(self) -> str:
        author = self._random.choice(
            [f"<div>{self._link(1, 2)}</div>", f"<b>{self._phrase(1, 3)}</b>", ""]
        )
        text = self._maybe_in(
            "content", f"<p>{self._paragraph()}</p>", 0.2 * (not self._tagged)
        )
        wrappers = [
            "<div>{}</div>",
            "<ol><li>{}</li></ol>",
            *["<article>{}</article>", "{}"] * (self._named == 1),
        ]
        return self._random.choice(wrappers).format(author + text)

    def _region(self, kind: str, inner_html: str) -> str:
        if kind in _REGION_TAGS and self._chance(self._tagged):
            return f"<{_REGION_TAGS[kind]}>{inner_html}</{_REGION_TAGS[kind]}>"
        class_name = (
            self._random.choice(REGION_WORDS[kind].split())
            if self._chance(self._named)
            else "box"
        )
        tag = self._random.choice(["div", "div", "div", "section"])
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _maybe_in(self, kind: str, inner_html: str, probability: float) -> str:
        return (
            self._region(kind, inner_html) if self._chance(probability) else inner_html
        )

    def _maybe_wrapped(self, inner_html: str) -> str:
        wrappers = ["<div>{}</div>"] * 4 + [
            '<div class="with-sidebar">{}</div>',
            "<form>{}</form>",
        ]
        return (
            self._random.choice(wrappers).format(inner_html)
            if self._chance(0.25)
            else inner_html
        )

    def _links(self, min_words: int, max_words: int) -> str:
        wrapper, item_template = self._random.choice(
            [("<ul>{}</ul>", "<li>{}</li>")] * 2 + [("{}", "{} | "), ("{}", "{}<br>")]
        )
        return wrapper.format(
            self._several(
                2, 6, lambda: item_template.format(self._link(min_words, max_words))
            )
        )

    def _paragraph(self) -> str:
        if self._chance(self._terseness):
            return self._phrase(1, 5) + "." * self._chance(0.3)
        if self._chance(0.1):
            return self._phrase(1, 30)
        prefix = f"{self._link(1, 4)} " * self._chance(
            0.15
        ) + "Cookies " * self._chance(0.01)
        return prefix + " ".join(
            self._sentence() for _ in range(self._random.choice([1, 1, 2, 3, 5]))
        )

    def _sentence(self) -> str:
        return self._phrase(1, 22) + "."

    def _link(self, min_words: int, max_words: int) -> str:
        return f'<a href="/">{self._phrase(min_words, max_words)}</a>'

    def _phrase(self, min_words: int, max_words: int) -> str:
        return " ".join(islice(self._words, self._random.randint(min_words, max_words)))

    def _several(self, min_items: int, max_items: int, make_item) -> str:
        return "".join(
            make_item() for _ in range(self._random.randint(min_items, max_items))
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
