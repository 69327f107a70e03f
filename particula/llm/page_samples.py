"""Labelled pages for training the content model.

Layouts are made up. `data-main="1"` marks an element whose text is main text, `data-main="0"`
one whose text is not; elements inside inherit the mark. Fillers are replaced by made-up words:
`{t}` a title, `{s}` a short text, `{p}` a paragraph, `{w}` one word.
"""

from __future__ import annotations

import random

_MENU = '<nav data-main="0"><ul><li><a href="/">{w}</a></li><li><a href="/b">{w}</a></li><li><a href="/c">{w}</a></li></ul></nav>'
_FOOT = '<footer data-main="0"><p>&copy; {w} {w}</p><p><a href="/terms">{w}</a> <a href="/privacy">{w}</a></p></footer>'
_COMMENTS = '<section class="comments" id="comments" data-main="0"><h3>{s}</h3><div class="comment"><p>{p}</p></div><div class="comment"><p>{s}</p></div></section>'

LAYOUTS = (
    _MENU + '<div class="ad" data-main="0">{s}</div><article data-main="1"><h1>{t}</h1><p>{p}</p><p>{w}</p><p>{s}</p><p>{p}</p></article>' + _FOOT,
    '<header data-main="0"><h1>{w}</h1>' + _MENU + '</header><main data-main="1"><h1>{t}</h1><p>{p}</p><h2>{s}</h2><ul><li>{s}</li><li>{w}</li></ul><p>{p}</p></main>'
    '<aside class="sidebar" data-main="0"><h3>{w}</h3><ul><li><a href="/1">{s}</a></li><li><a href="/2">{s}</a></li></ul></aside>' + _FOOT,
    '<div id="header" data-main="0"><div class="logo">{w}</div><ul class="menu"><li><a href="/">{w}</a></li><li><a href="/x">{w}</a></li></ul></div>'
    '<div id="content" class="post" data-main="1"><h2>{t}</h2><p>{p}</p><blockquote><p>{s}</p></blockquote><p>{p} <a href="/z">{s}</a></p><pre>{s}</pre></div>'
    '<div id="sidebar" data-main="0"><p>{s}</p><p>{p}</p></div><div id="footer" data-main="0"><p>{s}</p></div>',
    '<div class="cookie-notice" data-main="0"><p>{p}</p><button>{w}</button></div>' + _MENU + '<article class="entry-content" data-main="1"><header><h1>{t}</h1></header>'
    '<p>{p}</p><p>{w}</p><table><tr><td>{w}</td><td>{s}</td></tr></table><div><p>{p}</p></div><aside class="related" data-main="0"><ul><li><a href="/r">{s}</a></li></ul></aside><p>{s}</p></article>' + _COMMENTS + _FOOT,
    '<div class="banner promo" data-main="0">{s}</div><div class="article-body" data-main="1"><h1>{t}</h1><div>{p}</div><div>{s}</div><p>{p}</p></div>'
    '<form class="newsletter" data-main="0"><label>{s}</label><p>{p}</p></form>' + _COMMENTS,
    '<div class="advert" data-main="0"><p>{p}</p></div><article data-main="1"><p>{w}</p></article><div class="share social" data-main="0"><a href="/s">{w}</a></div>' + _FOOT,
    '<div class="breadcrumb" data-main="0"><a href="/">{w}</a></div><section class="main" data-main="1"><h1>{t}</h1><p>{s}</p><p>{p}</p><dl><dt>{w}</dt><dd>{s}</dd></dl></section>'
    '<div class="notice alert" data-main="0">{s}</div><section class="sponsored" data-main="0"><p>{p}</p></section>' + _FOOT,
    '<div data-main="1"><h1>{t}</h1><p>{p}</p><p>{p}</p><p>{s}</p></div><div class="popup modal" data-main="0"><p>{s}</p></div>',
)

#: Parts that are no main text, wherever they stand.
FOREIGN = (
    '<div class="ad" data-main="0">{s}</div>',
    '<form class="newsletter" data-main="0"><label>{s}</label><p>{s}</p><button>{w}</button></form>',
    '<section class="comments" data-main="0"><h3>{s}</h3><div class="comment"><p>{p}</p></div></section>',
    '<aside class="sidebar" data-main="0"><h3>{w}</h3><p>{p}</p></aside>',
    '<footer data-main="0"><p>{s}</p></footer>',
    '<div class="advert" data-main="0"><p>{p}</p><p>{s}</p></div>',
    '<form data-main="0"><p>{s}</p><label>{w}</label><button>{w}</button></form>',
    '<div class="share" data-main="0"><a href="/s">{w}</a> <a href="/t">{w}</a></div>',
    '<div class="sidebar" data-main="0"><h3>{w}</h3><ul><li>{s}</li><li>{s}</li></ul></div>',
    '<aside data-main="0"><p>{p}</p></aside>',
    '<div id="comments" data-main="0"><div class="reply"><p>{p}</p></div><div class="reply">{s}</div></div>',
    '<div class="cookie-notice" data-main="0"><p>{s}</p><button>{w}</button></div>',
    '<ul class="related" data-main="0"><li><a href="/1">{s}</a></li><li><a href="/2">{s}</a></li></ul>',
    '<nav class="menu" data-main="0"><a href="/n">{w}</a><a href="/m">{w}</a></nav>',
    '<div class="newsletter" data-main="0"><p>{s}</p></div>',
    '<section class="comments" data-main="0"><h3>{w}</h3><p>{p}</p><p>{s}</p></section>',
    '<div class="signup-form" data-main="0"><h3>{s}</h3><p>{p}</p></div>',
    '<section id="discussion" data-main="0"><p>{s}</p><p>{p}</p></section>',
)
#: Parts of main text.
TEXT = ("<p>{p}</p>", "<h2>{s}</h2><p>{p}</p>", "<ul><li>{s}</li><li>{s}</li></ul>", "<p>{w}</p><p>{p}</p>", "<blockquote><p>{s}</p></blockquote>", "<div><p>{p}</p><p>{s}</p></div>", "<section><h3>{s}</h3><p>{p}</p></section>")
AROUND = ("article", 'div class="content"', "main", 'div id="article-body"', "section", "div", 'div class="post"')

# Each kind of foreign part also stands inside the main element, between parts of the text.
LAYOUTS += tuple(
    f'{FOREIGN[(k + 5) % len(FOREIGN)]}<{around} data-main="1"><h1>{{t}}</h1>{TEXT[k % len(TEXT)]}{FOREIGN[k]}{TEXT[(k + 3) % len(TEXT)]}'
    f"{FOREIGN[(k + 9) % len(FOREIGN)]}{TEXT[(k + 5) % len(TEXT)]}</{around.split()[0]}>" + _FOOT * (k % 2)
    for k, around in enumerate(AROUND[k % len(AROUND)] for k in range(len(FOREIGN)))
)


def labelled_pages(copies: int = 6) -> list[str]:
    """Every layout `copies` times, with different fillers each time."""
    rng, pages = random.Random(11), []
    lengths = {"{t}": (2, 9), "{s}": (2, 12), "{p}": (12, 90), "{w}": (1, 2)}
    for _ in range(copies):
        for page in LAYOUTS:
            for mark, (least, most) in lengths.items():
                while mark in page:
                    words = ("".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most)))
                    page = page.replace(mark, " ".join(words).capitalize(), 1)
            pages.append(f"<html><body>{page}</body></html>")
    return pages
