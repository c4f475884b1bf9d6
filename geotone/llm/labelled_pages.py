"""Labelled web pages to train main-text extraction on.

Pages are put together at random from common kinds of markup: one article inside
a container, around and within it the menus, notices, adverts, forms and comments that
sites surround articles with. Every text starts with a mark that says whether it
belongs to the article. All wording is made up.
"""

from __future__ import annotations

import random
import re

MAIN, OTHER = "\ue000", "\ue001"

ARTICLES = ["article", "main", "div class='content'", "div id='main-content'", "div class='post-body entry'",
            "section class='article-body'", "div class='entry-content'", "div class='story text'", "div id='article'",
            "div itemprop='articleBody'", "div role='main'", "div class='page'", "div"]
MENUS = ["nav", "div class='menu'", "ul class='navbar nav'", "div id='navigation'", "div role='navigation'", "div class='breadcrumbs'",
         "div class='pagination pager'", "div class='toc links'", "div class='tags categories'"]
BARS = ["aside", "aside", "aside class='side'", "div class='sidebar'", "div id='side-bar'", "div class='widget'", "div class='related recommended'",
        "section class='trending popular'", "div class='author-bio'", "div role='complementary'", "div class='promo teaser'"]
ADVERTS = ["div class='ad'", "div class='ads advert'", "div id='banner-ad'", "div class='sponsored'", "div class='advertisement'",
           "section class='sponsor promo'"]
NOTICES = ["div class='cookie-notice'", "div id='cookie-banner consent'", "div class='alert notice'", "div role='alert'",
           "div class='gdpr privacy'", "div class='popup modal overlay'", "div class='subscribe newsletter'", "dialog",
           "section class='notice'", "div class='paywall'"]
COMMENTS = ["section id='comments'", "div class='comments'", "ol class='comment-list'", "div class='comment'", "div id='discussion'",
            "div class='replies responses'", "section class='reader-comments'", "div id='disqus_thread'", "article class='comment'"]
HEADS = ["header", "header", "header class='header'", "div id='header'", "div class='site-header masthead'", "div class='topbar logo'", "div role='banner'"]
FEET = ["footer", "footer", "footer class='footer'", "div id='footer'", "div class='site-footer copyright'", "div class='legal'", "div role='contentinfo'"]
SYLLABLES = "an be ti re on der la que ou en st mo ka lu vi so ner ing tion es".split()


def _words(rng: random.Random, low: int, high: int) -> str:
    words = ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(rng.randint(low, high))]
    ends = [w + rng.choice(["", "", "", "", "", ",", "."]) for w in words]
    text = " ".join(ends)
    return text[:1].upper() + text[1:] + rng.choice([".", ".", ".", "", "!", "?"])


def _wrap(opening: str, inside: str) -> str:
    return f"<{opening}>{inside}</{opening.split()[0]}>"


def _article(rng: random.Random, extras: list[str]) -> str:
    size = lambda: rng.choice([(1, 3), (5, 20), (20, 60), (60, 200)])
    text = lambda: MAIN + _words(rng, *size())
    blocks = [_wrap(rng.choice(["h1", "h1", "h2"]), MAIN + _words(rng, 2, 12))]
    for _ in range(rng.randint(1, 12)):
        kind = rng.random()
        if kind < 0.75:
            blocks.append(_wrap(rng.choice(["p", "p", "p", "div", "p class='lead'"]),
                                _wrap("a href='/x'", text()) if rng.random() < 0.08 else text()))
        elif kind < 0.83:
            item = (lambda t: _wrap("a href='/x'", t)) if rng.random() < 0.4 else (lambda t: t)
            blocks.append(_wrap(rng.choice(["ul", "ol"]), "".join(_wrap("li", item(MAIN + _words(rng, 2, 20))) for _ in range(rng.randint(2, 6)))))
        elif kind < 0.88:
            blocks.append(_wrap(rng.choice(["h2", "h3"]), MAIN + _words(rng, 1, 8)))
        elif kind < 0.93:
            blocks.append(_wrap("blockquote", _wrap("p", text())))
        elif kind < 0.97:
            blocks.append(_wrap("table", "".join(_wrap("tr", _wrap("td", MAIN + _words(rng, 1, 5)) * 2) for _ in range(3))))
        else:
            blocks.append(_wrap("pre", text()))
    for extra in extras:
        blocks.insert(rng.randint(1, len(blocks)), extra)
    return "".join(blocks)


def _other(rng: random.Random, openings: list[str]) -> str:
    opening = rng.choice(openings)
    if openings is MENUS or rng.random() < 0.25:
        items = "".join(_wrap("li", _wrap("a href='/x'", OTHER + _words(rng, 1, 4))) for _ in range(rng.randint(2, 8)))
        return _wrap(opening, items if opening.startswith(("ul", "ol")) else _wrap("ul", items))
    sign = rng.choice(["© 2020 ", "© ", "Copyright © ", ""]) if openings is FEET else ""
    parts = [OTHER + sign + _words(rng, *rng.choice([(1, 6), (5, 25), (20, 60)])) for _ in range(rng.choice([1, 1, 2, 4]))]
    inner = rng.choice(["p", "div", "li", "h3"])
    return _wrap(opening, parts[0] if len(parts) == 1 and rng.random() < 0.6 else "".join(_wrap(inner, p) for p in parts))


def _form(rng: random.Random) -> str:
    return _wrap(rng.choice(["form", "form class='search'", "form id='signup'"]),
                 _wrap("label", OTHER + _words(rng, 1, 6)) + _wrap("p", OTHER + _words(rng, 2, 15)) + _wrap("button", OTHER + _words(rng, 1, 2)))


def labelled_pages(count: int = 800, seed: int = 1) -> list[str]:
    """``count`` pages whose texts start with ``MAIN`` or ``OTHER``."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        make = lambda kinds, chance: [_other(rng, k) for k in kinds if rng.random() < chance]
        inside = make([ADVERTS, NOTICES, BARS, COMMENTS, MENUS], 0.15) + ([_form(rng)] if rng.random() < 0.1 else [])
        before = make([HEADS, MENUS, NOTICES, ADVERTS, BARS], 0.45)
        after = make([COMMENTS, BARS, ADVERTS, NOTICES, FEET], 0.45) + ([_form(rng)] if rng.random() < 0.3 else [])
        if rng.random() < 0.5:
            rng.shuffle(before)
        body = "".join(before) + _wrap(rng.choice(ARTICLES), _article(rng, inside)) + "".join(after)
        if rng.random() < 0.4:
            body = _wrap(rng.choice(["div id='wrapper'", "div class='container'", "div class='page row'"]), body)
        if rng.random() < 0.2:
            # Names made by a program say nothing.
            body = re.sub("(class|id)='[^']*'", lambda _: f"class='x{rng.randrange(16 ** 6):06x}'", body)
        pages.append(f"<html><head><title>x</title></head><body>{body}</body></html>")
    return pages
