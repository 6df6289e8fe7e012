"""Web pages whose main text is known, to learn extraction from.

Pages are put together from parts as sites commonly have them: an article in one of several
kinds of markup, and around or inside it menus, headers, footers, sidebars, notices, adverts,
forms and reader comments. Each part's text comes with its label. The words are made up, so
that a model can only learn from markup and the shape of text.
"""

from __future__ import annotations

import random

SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "sol", "ve", "da", "nor", "pi", "es", "an")

#: Opening and closing markup around an article's blocks.
ARTICLES = (
    ("<article>", "</article>"),
    ("<main><article class='post'>", "</article></main>"),
    ("<main>", "</main>"),
    ("<div id='content'>", "</div>"),
    ("<div class='content'><section>", "</section></div>"),
    ("<div class='article-body'>", "</div>"),
    ("<section class='story text'>", "</section>"),
    ("<div class='post entry'>", "</div>"),
    ("<table><tr><td class='content'>", "</td></tr></table>"),
    ("<div>", "</div>"),
)

#: Markup around parts that are not main text: links, short texts, or texts as long as an article's.
LINKS = (
    ("<nav><ul>", "</ul></nav>"), ("<nav>", "</nav>"), ("<header><ul>", "</ul></header>"), ("<ul class='menu'>", "</ul>"), ("<div class='breadcrumb nav'>", "</div>"),
    ("<div id='navigation'>", "</div>"), ("<aside><ul>", "</ul></aside>"), ("<div class='related links'>", "</div>"), ("<div class='share social'>", "</div>"),
    ("<div class='tags'>", "</div>"), ("<footer><ul>", "</ul></footer>"),
)
SHORT = (
    ("<header>", "</header>"), ("<footer>", "</footer>"), ("<div class='ad'>", "</div>"), ("<div class='ads advert'>", "</div>"), ("<div class='cookie notice'>", "</div>"),
    ("<div id='cookie-banner'>", "</div>"), ("<div class='footer copyright'>", "</div>"), ("<form><label>", "</label><input type='text'><button>ok</button></form>"),
    ("<div class='newsletter subscribe'><form>", "</form></div>"), ("<div class='sponsored promo'>", "</div>"), ("<div role='alert' class='notice popup'>", "</div>"),
    ("<div class='byline meta'>", "</div>"), ("<div id='header'>", "</div>"), ("<div id='footer'>", "</div>"), ("<div class='banner'>", "</div>"),
)
LONG = (
    ("<aside>", "</aside>"), ("<div class='sidebar'>", "</div>"), ("<section id='comments'>", "</section>"), ("<div class='comments'>", "</div>"),
    ("<ol class='comment-list'><li class='comment'>", "</li></ol>"), ("<div class='comment reply'>", "</div>"), ("<section class='comments'><article class='comment'>", "</article></section>"),
    ("<footer>", "</footer>"), ("<div class='ad'>", "</div>"), ("<div class='disclaimer notice'>", "</div>"), ("<div id='sidebar' class='widget'>", "</div>"),
)


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    return " ".join(words).capitalize()


def _prose(rng: random.Random) -> str:
    return " ".join(_words(rng, 2, 14) + "." for _ in range(rng.randint(1, 6)))


def _article(rng: random.Random) -> tuple[str, list[str]]:
    blocks, markup = [], []
    if rng.random() < 0.8:
        blocks.append(_words(rng, 1, 10))
        markup.append(f"<h1>{blocks[-1]}</h1>")
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        blocks.append(_words(rng, 1, 6) if kind < 0.12 else _prose(rng))
        before, after = (
            ("<h2>", "</h2>") if kind < 0.08 else ("<ul><li>", "</li></ul>") if kind < 0.16 else ("<blockquote>", "</blockquote>") if kind < 0.2
            else ("<p><b>", "<br>") if kind < 0.35 else ("<p>", "</p>")
        )
        markup.append(f"{before}{blocks[-1]}{after}")
    return "".join(markup), blocks


def _other(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.4:
        before, after = rng.choice(LINKS)
        item = "<li><a href='/{0}'>{0}</a></li>" if "ul" in before else "<a href='/{0}'>{0}</a> "
        return before + "".join(item.format(_words(rng, 1, 3)) for _ in range(rng.randint(2, 8))) + after
    if kind < 0.7:
        before, after = rng.choice(SHORT)
        return before + rng.choice(("&copy; ", "", "")) + _words(rng, 1, 12) + rng.choice((".", "")) + after
    before, after = rng.choice(LONG)
    return before + "".join(f"<p>{_prose(rng)}</p>" if rng.random() < 0.6 else _prose(rng) for _ in range(rng.randint(1, 4))) + after


def labelled_pages(count: int, seed: int = 7) -> list[tuple[str, set[str]]]:
    """`count` pages, each with the set of its main text's blocks; the same for the same seed."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        before, after = rng.choice(ARTICLES)
        article, blocks = _article(rng)
        within = _other(rng) if rng.random() < 0.25 else ""
        around = ["".join(_other(rng) for _ in range(rng.randint(0, 4))) for _ in range(2)]
        pages.append((f"<html><head><title>{blocks[0]}</title></head><body>{around[0]}{before}{article}{within}{after}{around[1]}</body></html>", set(blocks)))
    return pages
