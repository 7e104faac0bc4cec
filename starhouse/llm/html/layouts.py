"""Made-up pages with a known main text, to train on where no annotated pages are at hand.

They combine the usual parts of a page at random, in three kinds of markup: semantic elements, named
``div`` elements, and elements whose names say nothing. The text is filler, since only its length is
a feature. That of the article and that of the rest have no word in common.
"""

from collections.abc import Iterator
from random import Random

from starhouse.llm.html.cues import CUE_WORDS

_ARTICLE_WORDS = "lorem ipsum dolor sit amet consectetur adipiscing elit sed do".split()
_OTHER_WORDS = "ut enim minim veniam quis nostrud exercitation ullamco ex ea".split()
_SEMANTIC_TAGS = {
    "content": ["article", "article", "main"],
    "header": ["header"],
    "menu": ["nav"],
    "footer": ["footer"],
    "sidebar": ["aside"],
}


def generate_example_pages(num_pages: int, seed: int = 0) -> Iterator[tuple[str, str]]:
    """Yield synthetic (HTML, main text) pairs."""
    rng = Random(seed)
    for _ in range(num_pages):
        generator = _LayoutGenerator(rng)
        yield generator.page(), "\n".join(generator.main_blocks)


class _LayoutGenerator:
    def __init__(self, rng: Random):
        self.random = rng
        self.main_blocks: list[str] = []
        self.semantic = rng.choice([0, 0, 0.5, 1, 1])
        self.named = rng.choice([0, 0.7, 1, 1])
        self.clutter = rng.choice([0.2, 0.6, 1, 1, 1.2])
        self.paragraph_words = rng.choice([3, 8, 20, 30, 40, 60, 100])
        self.paragraph_tag = rng.choice(["p"] * 6 + ["div", "br"])

    def page(self) -> str:
        top = self._some((self._notice, 0.3), (self._header, 0.6), (self._menu, 0.7))
        top += self._some((self._advert, 0.4), (self._form, 0.1))
        middle = self._some((self._menu, 0.15), (self._advert, 0.1)) + self._article()
        middle += self._some(*self._after_article(0.3))
        left = self._some((self._sidebar, 0.15))
        right = self._some((self._sidebar, 0.4))
        columns = [left, self._wrapped(middle, 0.4), right]
        bottom = self._some(
            (self._advert, 0.15), (self._comments, 0.1), (self._teasers, 0.1)
        )
        bottom += self._some((self._footer, 0.85)) + self._some((self._notice, 0.15))
        if not self.semantic and self._chance(0.2):
            rows = (
                "<td>".join(["<tr>", *filter(None, row)])
                for row in ([top], columns, [bottom])
            )
            return f"<table>{''.join(rows)}</table>"
        middle = self._wrapped("".join(columns), 0.4)
        return self._wrapped(self._wrapped(top + middle + bottom, 0.3), 0.1)

    def _chance(self, probability: float) -> bool:
        return self.random.random() < probability

    def _some(self, *parts: tuple) -> str:
        """Render each part with its probability scaled by ``clutter``, then shuffle and join."""
        fragments = [
            render()
            for render, probability in parts
            if self._chance(probability * self.clutter)
        ]
        return "".join(self.random.sample(fragments, len(fragments)))

    def _several(self, render, min_count: int, max_count: int) -> str:
        return "".join(
            render() for _ in range(self.random.randint(min_count, max_count))
        )

    def _words(self, avg_words: int, vocabulary: list[str] = _OTHER_WORDS) -> str:
        num_words = 1 + int(self.random.gammavariate(1.5, avg_words / 1.5))
        return " ".join(self.random.choices(vocabulary, k=num_words))

    def _text(self, avg_words: int, *tags: str) -> str:
        tag = self.random.choice(tags or ("p", "p", "div", "span", "span"))
        return f"<{tag}>{self._words(avg_words)}</{tag}>"

    def _link(self, avg_words: int = 1) -> str:
        return f"<a>{self._words(avg_words)}</a> "

    def _links(self, avg_words: int) -> str:
        if self._chance(0.3):
            return self._several(lambda: self._link(avg_words), 2, 8)
        list_tag, item_tag = self.random.choice(
            [("ul", "li")] * 4 + [("div", "div"), ("div", "p")]
        )
        items = self._several(
            lambda: f"<{item_tag}>{self._link(avg_words)}</{item_tag}>", 1, 7
        )
        return f"<{list_tag}>{items}</{list_tag}>"

    def _part(self, role: str, content: str, force_cue: bool = False) -> str:
        """Render a page section. With ``force_cue``, its tag or class always indicates its role."""
        class_name = self.random.choice(CUE_WORDS[role].split())
        if role in _SEMANTIC_TAGS and self._chance(self.semantic):
            tag = self.random.choice(_SEMANTIC_TAGS[role])
            has_class = self._chance(self.named / 3)
        else:
            tag = "div"
            has_class = force_cue or self._chance(self.named)
        prefix = "post-" if self._chance(0.1) else ""
        class_attr = f' class="{prefix}{class_name}"' if has_class else ""
        return f"<{tag}{class_attr}>{content}</{tag}>"

    def _wrapped(self, content: str, probability: float) -> str:
        if not self._chance(probability):
            return content
        if self._chance(0.1):
            tag = self.random.choice(
                ["form", 'div class="has-sidebar"', 'div class="no-ads"']
            )
            return f"<{tag}>{content}</{tag.split()[0]}>"
        if self._chance(0.5):
            return f"<div>{content}</div>"
        if self._chance(self.semantic):
            return f"<main>{content}</main>"
        if self._chance(self.named):
            return f'<div id="content">{content}</div>'
        return f"<table><tr><td>{content}</td></tr></table>"

    def _menu(self) -> str:
        return self._part("menu", self._links(1))

    def _header(self) -> str:
        tag = self.random.choice(["h1", "div", "div", "p"])
        site_name = (
            f"<{tag}>{self._link(2) if self._chance(0.6) else self._words(2)}</{tag}>"
        )
        extras = self._some(
            (lambda: self._text(8), 0.4), (self._menu, 0.5), (self._form, 0.1)
        )
        return self._part("header", site_name + extras)

    def _notice(self) -> str:
        return self._part("notice", self._text(25) + self._some((self._link, 0.5)))

    def _advert(self, force_cue: bool = False) -> str:
        content = (
            self._link(8)
            if self._chance(0.3)
            else self._text(self.random.choice([8, 30]))
        )
        return self._part("advert", content, force_cue)

    def _form(self) -> str:
        fields = self._some(
            (lambda: self._text(20), 0.6), (lambda: self._text(2, "label"), 0.7)
        )
        return (
            f"<form>{fields}</form>"
            if self._chance(0.8)
            else self._part("form", fields, True)
        )

    def _teasers(self) -> str:
        def render_card() -> str:
            tag = "article" if self._chance(self.semantic / 2) else "div"
            return f"<{tag}><h3>{self._link(6)}</h3>{self._text(18)}</{tag}>"

        heading = self._some((lambda: self._text(2, "h2", "h3"), 0.6))
        items = (
            self._several(render_card, 2, 4) if self._chance(0.25) else self._links(5)
        )
        return self._part("teaser", heading + items)

    def _sidebar(self, force_cue: bool = False) -> str:
        def render_widget() -> str:
            content = self._text(2, "h3") * self._chance(0.6) + self._text(35)
            return f"<div>{content}</div>" if self._chance(0.5) else content

        widgets = self._some(
            (self._teasers, 0.8),
            (render_widget, 0.5),
            (render_widget, 0.2),
            (self._advert, 0.3),
        )
        return self._part("sidebar", widgets, force_cue)

    def _comments(self, force_cue: bool = False) -> str:
        tag = self.random.choice(
            ["div", "div", "li", "p", "article" if self.semantic else "div"]
        )
        class_attr = ' class="comment"' if self._chance(self.named / 2) else ""
        has_author = self._chance(0.6)
        has_heading = self._chance(0.6)
        body_template = self.random.choice(["{}", "{}", '<div class="text">{}</div>'])

        def render_comment() -> str:
            if tag == "p":
                return f"<p{class_attr}>{self._words(30)}</p>"
            text = body_template.format(
                self._several(lambda: self._text(30, "p"), 1, 2)
            )
            author = f"<div>{self._link()}{self._words(2)}</div>"
            return f"<{tag}{class_attr}>{author * has_author}{text}</{tag}>"

        thread = self._text(2, "h2", "h3") * has_heading + self._several(
            render_comment, 1, 7
        )
        return self._part("comment", thread, force_cue)

    def _footer(self, force_cue: bool = False) -> str:
        content = self._several(lambda: self._text(12), 1, 2) + self._links(
            1
        ) * self._chance(0.5)
        return self._part("footer", content, force_cue)

    def _credit(self) -> str:
        return self._part("credit", self._text(self.random.choice([4, 25])), True)

    def _after_article(
        self, probability: float, force_cue: bool = False
    ) -> list[tuple]:
        renderers = (
            self._teasers,
            lambda: self._comments(force_cue),
            lambda: self._advert(force_cue),
        )
        return [(render, probability) for render in renderers] + [
            (self._form, 0.1),
            (self._credit, 0.1),
        ]

    def _main(self, tag: str, avg_words: int) -> str:
        """Record and render a block of main text, occasionally containing a link."""
        text = self._words(avg_words, _ARTICLE_WORDS)
        self.main_blocks.append(text)
        if self._chance(0.2):
            words = text.split()
            start = self.random.randrange(len(words))
            end = min(start + self.random.randrange(5), len(words) - 1)
            words[start] = f"<a>{words[start]}"
            words[end] += "</a>"
            text = " ".join(words)
        text = f"<b>{text}</b>" if self._chance(0.15) else text
        return f"{text}<br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _paragraph(self) -> str:
        return self._main(self.paragraph_tag, self.paragraph_words)

    def _article_block(self) -> str:
        def render_row() -> str:
            return f"<tr>{self._several(lambda: self._main('td', 3), 1, 3)}</tr>"

        def render_item() -> str:
            return self._main("li", self.paragraph_words // 2)

        renderer_weights = {
            self._paragraph: 70,
            lambda: self._main("h2", 5): 8,
            lambda: f"<ul>{self._several(render_item, 1, 5)}</ul>": 4,
            lambda: f"<blockquote>{self._paragraph()}</blockquote>": 2,
            lambda: self._main(self.random.choice(["pre", "blockquote", "div"]), 25): 3,
            lambda: f"<figure><img>{self._main('figcaption', 8)}</figure>": 1,
            lambda: f"<table>{self._several(render_row, 1, 3)}</table>": 1,
            lambda: f"<section>{self._several(self._article_block, 1, 5)}</section>": 3,
            lambda: self._advert(True): 3,
            lambda: self._part("notice", self._text(20), True): 1,
            lambda: self._sidebar(True): 1,
            self._teasers: 1,
            self._form: 1,
        }
        return self.random.choices(
            list(renderer_weights), list(renderer_weights.values())
        )[0]()

    def _article(self) -> str:
        title = (
            self._main("h1" if self._chance(0.9) else "h2", 8)
            if self._chance(0.9)
            else ""
        )
        title += self._main("p", 20) if self._chance(0.1) else ""
        title += self._some((self._credit, 0.15))
        if self._chance(0.2):
            title = self._part("header", title)

        def render_section() -> str:
            max_blocks = self.random.choice([0, 3, 8, 16])
            return self._paragraph() + self._several(self._article_block, 0, max_blocks)

        if self._chance(0.12):
            inline_advert = (lambda: self._advert(True), 0.3)
            body = self._several(
                lambda: f"<div>{render_section()}</div>{self._some(inline_advert)}",
                2,
                3,
            )
        elif self._chance(0.3):
            class_attr = ' class="body"' if self._chance(self.named) else ""
            body = f"<div{class_attr}>{render_section()}</div>"
        else:
            body = render_section()
        trailing_parts = self._some(
            *self._after_article(0.1, True), (lambda: self._footer(True), 0.1)
        )
        article = title + body + trailing_parts
        return article if self._chance(0.1) else self._part("content", article)
