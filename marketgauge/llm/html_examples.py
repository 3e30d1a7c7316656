"""Synthetic pages with known main text, for training when no labelled pages are available.

Pages vary in layout and markup style: semantic tags, descriptive class names, or plain ``div``
elements. This teaches the classifier to use markup hints when present without depending on them.
"""

import random
from collections.abc import Callable, Iterator

from marketgauge.llm.filler import generate_filler_text

# The semantic tag and a typical class name for each page section.
PAGE_SECTIONS = {
    "header": ("header", "masthead"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "cookie-notice"),
    "advert": ("aside", "ad"),
    "main": ("main", "main"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "form": ("form", "newsletter"),
    "comments": ("section", "comments"),
    "footer": ("footer", "footer"),
}
# Templates for article paragraphs and for the non-prose content between them.
PARAGRAPH_TEMPLATES = [
    *["<p>{}</p>"] * 4,
    "<div>{}</div>",
    "<section><p>{}</p></section>",
    "{}<br>",
]
NON_PROSE_TEMPLATES = [
    "<h2>{}</h2>",
    "<pre>{}</pre>",
    "<ul><li>{}</ul>",
    "<table><tr><td>{}</table>",
]


def generate_example_pages(
    count: int = 1000, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(markup, main_text)`` pairs."""
    rng = random.Random(seed)
    for _ in range(count):
        yield _PageGenerator(rng).write()


class _PageGenerator:
    def __init__(self, rng: random.Random) -> None:
        self._draw = rng
        self._style = rng.choice(["tags", "classes", "mixed", "bare"])
        self._title = generate_filler_text(rng, 2, 10).capitalize()
        self._main_text: list[str] = []

    def write(self) -> tuple[str, str]:
        top_html = self._some(self._header, self._menu, self._notice, self._advert)
        side_html = self._some(self._comments, self._sidebar, self._advert, self._form)
        main_html = self._article()
        random_value = self._draw.random()
        if random_value < 0.4:
            main_html = self._part(
                "main", self._some(self._notice) + main_html + side_html
            )
        elif random_value < 0.5:
            main_html = f"<table><tr><td>{main_html}<td>{side_html}<td>{self._sentence(30)}</table>"
        else:
            main_html += side_html
        bottom_html = self._some(self._sidebar, self._footer, self._notice)
        title = self._draw.choice(
            [self._title, f"{self._title} | Site", self._title, "Site"]
        )
        markup = (
            f"<title>{title}</title><body>{top_html}{main_html}{bottom_html}</body>"
        )
        return markup, "\n".join(self._main_text)

    def _some(self, *builders: Callable[[], str]) -> str:
        return "".join(build() for build in builders if self._draw.random() < 0.6)

    def _part(self, name: str, inner_html: str) -> str:
        tag, css_class = PAGE_SECTIONS[name]
        style = self._style
        if style == "mixed":
            style = self._draw.choice(["tags", "classes", "bare"])
        if style == "tags" and name != "comments":
            return f"<{tag}>{inner_html}</{tag}>"
        return (
            f"<div>{inner_html}</div>"
            if style == "bare"
            else f'<div class="{css_class}">{inner_html}</div>'
        )

    def _sentence(self, max_words: int) -> str:
        return generate_filler_text(
            self._draw, 1, max_words
        ).capitalize() + self._draw.choice([".", ".", ".", ""])

    def _prose(self, max_words: int) -> str:
        tag = self._draw.choice(["p", "div"])
        return f"<{tag}>{self._with_links(self._sentence(max_words))}</{tag}>"

    def _links(self) -> str:
        tag = self._draw.choice(["li", "li", "span", "p"])
        link_texts = (
            generate_filler_text(self._draw, 1, 5)
            for _ in range(self._draw.randint(2, 6))
        )
        return "".join(f'<{tag}><a href="/">{text}</a> </{tag}>' for text in link_texts)

    def _content(self, template: str, text: str) -> str:
        self._main_text.append(text)
        return template.format(self._with_links(text))

    def _with_links(self, text: str) -> str:
        link_probability = (
            self._draw.choice([0, 0, 0, 0.1, 0.3]) if len(text) > 40 else 0
        )
        return " ".join(
            (
                f'<a href="/">{word}</a>'
                if self._draw.random() < link_probability
                else word
            )
            for word in text.split()
        )

    def _article(self) -> str:
        heading = self._draw.choice(
            ["<h1>{}</h1>"] * 5 + ["<h2>{}</h2>", "<div>{}</div>", ""]
        )
        heading = heading and self._content(heading, self._title)
        if self._draw.random() < 0.2:
            heading = self._part("header", heading)
        paragraph_template = self._draw.choice(PARAGRAPH_TEMPLATES)
        body = ""
        for _ in range(self._draw.randint(1, 9)):
            body += self._content(
                paragraph_template, self._sentence(self._draw.choice([6, 30, 60, 150]))
            )
            random_value = self._draw.random()
            if random_value < 0.25:
                body += self._content(
                    self._draw.choice(NON_PROSE_TEMPLATES), self._sentence(12)
                )
            elif random_value < 0.3:
                body += f"<ul>{self._links()}</ul>"
            elif random_value < 0.45 and self._style in ("tags", "classes"):
                body += self._draw.choice([self._advert, self._sidebar, self._form])()
            elif random_value > 0.95:
                body += self._subsections()
        if self._style in ("tags", "classes") and self._draw.random() < 0.3:
            body += self._some(self._menu, self._comments, self._footer)
        elif self._draw.random() < 0.1:
            body += f"<div>&copy; {self._sentence(9)}</div>"
        return self._part(
            "article", heading + self._draw.choice([body, f"<div>{body}</div>"])
        )

    def _subsections(self) -> str:
        heading_template = self._draw.choice(["<h2>{}</h2>", "<h3>{}</h3>"])
        sections = (
            self._content(heading_template, generate_filler_text(self._draw, 1, 5))
            + self._content("<p>{}</p>", self._sentence(100))
            for _ in range(self._draw.randint(1, 3))
        )
        return "".join(f"<section>{section}</section>" for section in sections)

    def _header(self) -> str:
        tag = self._draw.choice(["h1", "div", "p"])
        site_name = f"<{tag}>{generate_filler_text(self._draw, 1, 4)}</{tag}>"
        return self._part(
            "header", site_name + self._some(lambda: self._prose(12), self._menu)
        )

    def _menu(self) -> str:
        return self._part("menu", f"<ul>{self._links()}</ul>")

    def _notice(self) -> str:
        return self._part("notice", self._prose(45))

    def _advert(self) -> str:
        return self._part(
            "advert", self._draw.choice([self._prose, self._sentence])(40)
        )

    def _sidebar(self) -> str:
        heading = f"<h3>{generate_filler_text(self._draw, 1, 3)}</h3>"
        return self._part(
            "sidebar", heading + self._some(self._links, lambda: self._prose(70))
        )

    def _form(self) -> str:
        return self._part("form", self._prose(20) + "<label>Mail <input></label>")

    def _comments(self) -> str:
        tag = "div" if self._style == "bare" else self._draw.choice(["div", "article"])
        entries = (
            f"<{tag}><div>{generate_filler_text(self._draw, 1, 3)}</div>{self._prose(80)}</{tag}>"
            for _ in range(self._draw.randint(1, 4))
        )
        return self._part(
            "comments",
            f"<h3>{generate_filler_text(self._draw, 1, 2)}</h3>{''.join(entries)}",
        )

    def _footer(self) -> str:
        copyright_notice = (
            f"<p>{self._draw.choice(['&copy; ', ''])}{self._sentence(25)}</p>"
        )
        return self._part("footer", self._some(self._links) + copyright_notice)
