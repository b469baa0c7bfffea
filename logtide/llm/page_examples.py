"""Labelled pages to learn main-text extraction from.

No collection of web pages comes with its main text marked, but layouts are
easy to build: an article among menus, notices, adverts, comments and forms, in
the many ways that sites arrange and name them.  The elements that hold the
article carry the attribute ``data-main``.  The words are random letters, as no
feature looks at them.
"""

from __future__ import annotations

from random import Random

from logtide.llm.page_tree import TOKEN_GROUPS

_TAGS = ["nav", "header", "footer", "aside", "div", "div", "div", "form", "div"]


def _words(rng: Random, least: int, most: int) -> str:
    words = ["".join(rng.choices("aeinorst", k=rng.randint(2, 9))) for _ in range(rng.randint(least, most))]
    for k in range(len(words)):
        if rng.random() < 0.12:
            words[k] += rng.choice(".,.,!?")
    return " ".join(words).capitalize()


def _named(rng: Random, group: int, tag: str, inside: str, main: bool = False) -> str:
    name = rng.choice(TOKEN_GROUPS[group].split())
    tag = tag if rng.random() < 0.5 else "div"
    if tag == "div" or rng.random() < 0.5:
        name = name if rng.random() < 0.7 else f"{name}-{rng.choice(['box', 'area', 'wrap', 'list', 'inner'])}"
        return f'<{tag} {rng.choice(["class", "id"])}="{name}"{" data-main" * main}>{inside}</{tag}>'
    return f"<{tag}{' data-main' * main}>{inside}</{tag}>"


def _links(rng: Random) -> str:
    items = [f'<a href="/{k}">{_words(rng, 1, 3)}</a>' for k in range(rng.randint(2, 12))]
    return "<ul>" + "".join(f"<li>{i}</li>" for i in items) + "</ul>" if rng.random() < 0.7 else " | ".join(items)


def _beside(rng: Random, group: int) -> str:
    """An element that is not part of the article."""
    if group == 6:
        inside = "".join(f'<div class="comment"><p>{_words(rng, 3, 60)}</p></div>' for _ in range(rng.randint(1, 6)))
    elif group == 7:
        inside = f"<label>{_words(rng, 1, 4)}</label><input name='q'><p>{_words(rng, 2, 12)}</p>"
    elif group in (0, 3):
        inside = (f"<h3>{_words(rng, 1, 3)}</h3>" if rng.random() < 0.4 else "") + _links(rng)
    else:
        text = _words(rng, 2, 40)
        inside = f"<p>{text}</p>" if rng.random() < 0.4 else text
    return _named(rng, group, _TAGS[group], inside)


def _figures(rng: Random) -> str:
    """A table, a picture with its caption, or a list of definitions, all part of the article."""
    kind = rng.random()
    if kind < 0.4:
        cell = rng.choice([2, 8])
        rows = ["".join(f"<{tag} data-main>{_words(rng, 1, cell)}</{tag}>" for _ in range(rng.randint(2, 5)))
                for tag in ["th"] + ["td"] * rng.randint(1, 6)]
        caption = f"<caption data-main>{_words(rng, 2, 12)}</caption>" if rng.random() < 0.4 else ""
        return f"<table data-main>{caption}{''.join(f'<tr data-main>{row}</tr>' for row in rows)}</table>"
    if kind < 0.7:
        return f"<figure data-main><img src='x'><figcaption data-main>{_words(rng, 2, 25)}</figcaption></figure>"
    terms = "".join(f"<dt data-main>{_words(rng, 1, 3)}</dt><dd data-main>{_words(rng, 2, 25)}</dd>"
                    for _ in range(rng.randint(1, 5)))
    return f"<dl data-main>{terms}</dl>"


def _article(rng: Random) -> str:
    parts = [f"<h1 data-main>{_words(rng, 1, 12)}</h1>"] if rng.random() < 0.85 else []
    for _ in range(rng.choice([1, 1, 2, 3, 5, 8, 14])):
        kind = rng.random()
        if kind < 0.75:
            parts.append(f"<p data-main>{_words(rng, 1, rng.choice([4, 30, 120]))}</p>")
        elif kind < 0.85:
            parts.append(_figures(rng))
        elif kind < 0.9:
            parts.append(f"<h2 data-main>{_words(rng, 1, 6)}</h2>")
        elif kind < 0.95:
            items = "".join(f"<li data-main>{_words(rng, 2, 20)}</li>" for _ in range(rng.randint(2, 6)))
            parts.append(f"<ul data-main>{items}</ul>")
        else:
            parts.append(f"<blockquote data-main>{_words(rng, 5, 40)}</blockquote>")
        if rng.random() < 0.06:
            parts.append(_beside(rng, rng.choice([3, 4, 4, 5, 7])))
    if rng.random() < 0.15:
        parts.append(_beside(rng, rng.choice([6, 7, 3])))
    inside = "".join(parts)
    how = rng.random()
    if how < 0.4:
        return f"<article data-main>{inside}</article>"
    return _named(rng, 8, rng.choice(["main", "article", "section"]), inside, True) if how < 0.85 else inside


def example_page(seed: int) -> str:
    """A page of its own for each seed."""
    rng = Random(seed)
    before = [_beside(rng, g) for g in (0, 1, 5, 4, 3, 7) if rng.random() < 0.4]
    after = [_beside(rng, g) for g in (6, 3, 4, 7, 2, 5) if rng.random() < 0.4]
    rng.shuffle(before)
    page = "".join([*before, _article(rng), *after])
    for _ in range(rng.choice([0, 0, 1, 2])):
        page = f'<div class="{rng.choice(["wrapper", "container", "row", "page", "site", "x1"])}">{page}</div>'
    return f"<html><head><title>{_words(rng, 1, 5)}</title></head><body>{page}</body></html>"
