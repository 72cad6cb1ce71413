"""Labelled pages to learn from: given texts set in many page layouts, where it is known what is content."""

from __future__ import annotations

from html import escape
from random import Random

#: Class or id names that sites give to the main text and to what surrounds it.
MAIN = "article-body content entry-content main-content post post-body story-text page-text article__text".split()
WRAPPERS = "container wrapper layout page inner row site".split()
AROUND = {
    "nav": ["menu", "main-nav", "navbar", "navigation breadcrumb", "pagination"], "header": ["header", "site-header", "top banner"],
    "footer": ["footer", "site-footer", "legal footer"], "aside": ["sidebar", "widget related", "recommended", "newsletter signup"],
    "ad": ["ad", "ads", "advert", "sponsored promo", "ad-banner"], "notice": ["cookie-notice", "consent banner", "gdpr popup", "notice"],
    "comments": ["comments", "comment-list", "replies", "disqus comment"], "form": ["search", "login", "subscribe form"]}


def _piece(kind: str, texts: list[str], random: Random) -> str:
    """Something that surrounds an article, as an element of its own meaning or a plain ``div``."""
    text = lambda: escape(" ".join(random.choice(texts).split()[:random.choice((3, 8, 25))]))
    words = lambda: escape(random.choice(random.choice(texts).split() or ["x"]))
    name = random.choice(AROUND[kind])
    tag = kind if kind in ("nav", "header", "footer", "aside", "form") and random.random() < 0.6 else random.choice(("div", "div", "section"))
    named = f' {random.choice(("class", "class", "id"))}="{name}"' if tag != kind or random.random() < 0.5 else ""
    if kind in ("nav", "header"):
        inner = "<ul>" + "".join(f'<li><a href="/x">{words()}</a></li>' for _ in range(random.randint(2, 9))) + "</ul>"
    elif kind == "comments":
        inner = "".join(f"<div><b>{words()}</b><p>{text()}</p></div>" for _ in range(random.randint(1, 6)))
    elif kind == "form":
        inner = f"<label>{words()}</label><input name='q'><p>{text()}</p>"
    elif kind == "aside":
        inner = f"<h3>{words()}</h3>" + "".join(f'<p><a href="/y">{text()}</a></p>' for _ in range(random.randint(1, 5)))
    else:
        inner = random.choice((text(), f"<p>{text()}</p>"))
    return f"<{tag}{named} data-main='0'>{inner}</{tag}>"


def labelled_page(texts: list[str], random: Random) -> str:
    """A page whose elements carry ``data-main``: 1 for the article, 0 for what surrounds it; others inherit it."""
    # Articles mix long paragraphs with very short ones.
    body = [" ".join(random.choice(texts).split()[:random.choice((1, 2, 6, 20, 60, None, None))]) for _ in range(random.choice((1, 2, 4, 8, 15, 30)))]
    body[0] = " ".join(random.choice(texts).split()[:random.choice((4, 10, None, None, None, None))])
    heading = f"<h1>{escape(' '.join(body[0].split()[:8]))}</h1>" * (random.random() < 0.8)
    parts = [f"<p>{escape(t)}" + "</p>" * (random.random() < 0.9) for t in body]
    if random.random() < 0.3:
        parts.insert(random.randrange(len(parts) + 1), "<ul>" + "".join(f"<li>{escape(' '.join(random.choice(texts).split()[:9]))}</li>" for _ in range(3)) + "</ul>")
    if random.random() < 0.3:
        parts.insert(random.randrange(len(parts) + 1), _piece(random.choice(("ad", "aside", "form")), texts, random))
    tag = random.choice(("article", "article", "main", "div", "div", "section"))
    named = "" if tag in ("article", "main") and random.random() < 0.6 else f' class="{random.choice(MAIN)}"'
    page = f"<{tag}{named} data-main='1'>{heading}{''.join(parts)}</{tag}>"
    before = [_piece(k, texts, random) for k in ("notice", "header", "nav", "ad", "form") if random.random() < 0.5]
    after = [_piece(k, texts, random) for k in ("aside", "ad", "comments", "aside", "footer") if random.random() < 0.5]
    page = "".join(before) + page + "".join(after)
    for _ in range(random.choice((0, 0, 1, 2))):
        page = f'<div class="{random.choice(WRAPPERS)}">{page}</div>'
    return f"<html><body>{page}</body></html>"
