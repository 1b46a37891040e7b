"""Labelled pages to train main-text extraction on.

Each page is put together from a layout, an article and the parts that sites
put around and into articles. Words are drawn from random letters, so a model
learns from structure and shape, not from a language. All content is made up.
"""

from __future__ import annotations

import numpy as np

#: Put before the text of article blocks, and taken out again after parsing.
MARK = "\ue000"

_ARTICLES = (
    "<article>{}</article>", '<article class="post">{}</article>', '<main><div class="content">{}</div></main>', '<div id="content">{}</div>',
    '<div class="article-body">{}</div>', '<div class="post entry">{}</div>', '<section class="story">{}</section>', "<main>{}</main>",
    '<table><tr><td class="text">{}</td></tr></table>', '<div class="main"><div class="page">{}</div></div>', "<div>{}</div>",
)
_BEFORE = (
    "<nav>{links}</nav>", '<div class="nav menu">{links}</div>', '<ul class="menu">{items}</ul>', "<header><h1>{short}</h1><p>{short}</p></header>",
    '<div id="header">{short}</div>', '<div class="cookie notice"><p>{medium}</p></div>', '<div class="ad">{medium}</div>', '<div class="banner">{medium}</div>',
    '<form class="search"><p>{short}</p><label>{short}</label><input name="q"></form>', '<div class="breadcrumb">{links}</div>', '<div class="alert">{medium}</div>',
    '<div role="navigation">{links}</div>', '<div class="advert">{long}</div>', '<nav><ul>{items}</ul></nav>', '<nav><ul>{items}</ul></nav><div class="ad">{medium}</div>',
)
_AFTER = (
    "<footer>{short}</footer>", "<footer><p>{medium}</p>{links}</footer>", '<div class="footer">{short}</div>', '<div id="footer"><p>{medium}</p></div>',
    "<aside><h3>{short}</h3><ul>{items}</ul></aside>", '<div class="sidebar"><h3>{short}</h3><p>{medium}</p></div>', '<div class="related"><h2>{short}</h2>{links}</div>',
    '<div id="comments"><h3>{short}</h3><p>{long}</p><p>{medium}</p></div>', '<section class="comments"><div class="comment"><p>{long}</p></div><div class="comment"><p>{medium}</p></div></section>',
    '<ol class="comment-list"><li><p>{medium}</p></li><li><p>{long}</p></li></ol>', '<form class="newsletter subscribe"><p>{medium}</p></form>',
    '<div class="sponsored promo">{medium}</div>', "<aside><p>{long}</p></aside>", "<footer>{medium}</footer>", '<div class="copyright">{short}</div>',
)
_WITHIN = ('<div class="ad">{medium}</div>', "<aside><p>{medium}</p></aside>", '<div class="share social">{links}</div>', '<form><p>{short}</p></form>', '<div class="comments"><p>{long}</p></div>')


class _Writer:
    def __init__(self, rng: np.random.Generator) -> None:
        self.rng = rng

    def words(self, least: int, most: int) -> str:
        letters = "".join(self.rng.choice(list("etaoinshrdlucmfwypvbgk"), size=8 * most))
        cuts = self.rng.integers(2, 9, size=int(self.rng.integers(least, most + 1)))
        text = " ".join(letters[end - n : end] for n, end in zip(cuts, np.cumsum(cuts), strict=True)).capitalize()
        return text + str(self.rng.choice([".", ".", ".", "", "?", ":"]))

    def part(self, template: str) -> str:
        links = lambda a, b: "".join(a + f'<a href="/x">{self.words(1, 3)}</a>' + b for _ in range(int(self.rng.integers(2, 8))))
        return template.format(links=links("", " "), items=links("<li>", "</li>"), short=self.words(1, 8), medium=self.words(4, 40), long=self.words(20, 150))

    def article_block(self) -> str:
        text = MARK + self.words(1, int(self.rng.choice([6, 30, 120])))
        kinds = ("<p>{}</p>",) * 9 + ("<p>{}", "<p><b>{}<br>", "<h2>{}</h2>", "<ul><li>{}</li></ul>", "<blockquote>{}</blockquote>", "<pre>{}</pre>", '<p>{} <a href="/y">' + self.words(1, 4) + "</a></p>")
        return str(self.rng.choice(kinds)).format(text)

    def page(self) -> str:
        pick = lambda parts, most: "".join(self.part(str(p)) for p in self.rng.choice(parts, size=int(self.rng.integers(0, most + 1)), replace=False))
        title = f"<h1>{MARK}{self.words(2, 12)}</h1>" if self.rng.random() < 0.8 else ""
        blocks = [title, *[self.article_block() for _ in range(int(self.rng.integers(1, 12)))]]
        if self.rng.random() < 0.3:
            blocks.insert(int(self.rng.integers(1, len(blocks) + 1)), pick(_WITHIN, 1))
        article = str(self.rng.choice(_ARTICLES)).replace("{}", "".join(blocks))
        return f"<html><head><title>{self.words(1, 8)}</title></head><body>{pick(_BEFORE, 4)}{article}{pick(_AFTER, 4)}</body></html>"


def labelled_pages(count: int, seed: int = 0) -> list[str]:
    """Pages whose article blocks start with MARK; equal seeds give equal pages."""
    writer = _Writer(np.random.default_rng(seed))
    return [writer.page() for _ in range(count)]
