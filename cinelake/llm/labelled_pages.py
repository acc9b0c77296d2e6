"""Labelled pages to train the extraction of main text on.

Pages are put together from common layouts: semantic elements, plain ``div`` pages with
telling names, and old pages built on tables.  Texts are invented words, as the model looks
at their shape only.  Elements with the label attribute hold the main text.
"""

from __future__ import annotations

import random

from cinelake.llm.html_blocks import LABEL

#: What stands around the text; {w} is a word or two, {s} a sentence, {l} a list of links.
_ABOVE = [
    "<nav><ul>{l}</ul></nav>", '<div class="menu">{l}</div>', "<header><h1>{w}</h1><p>{s}</p></header>",
    '<div id="header"><a href="/">{w}</a><span>{s}</span></div>', '<div class="ad">{s}</div>',
    '<div class="cookie-notice"><p>{s} {s}</p><button>{w}</button></div>', '<div class="banner promo"><p>{s}</p></div>',
    '<div class="breadcrumbs">{l}</div>', '<form class="search"><label>{w}</label><button>{w}</button></form>',
    '<div role="navigation">{l}</div>', '<table><tr><td><a href="/">{w}</a></td><td><a href="/">{w}</a></td></tr></table>',
    '<div role="alert"><p>{s}</p></div>',
]
_BELOW = [
    "<footer>&copy; {w} &middot; {s}</footer>", '<div class="footer"><p>{s}</p>{l}</div>',
    "<aside><h3>{w}</h3><p>{s} {s}</p></aside>", '<div class="sidebar"><h3>{w}</h3><ul>{l}</ul><p>{s}</p></div>',
    '<section class="comments"><h2>{w}</h2><div class="comment"><b>{w}</b><p>{s} {s}</p></div><div class="comment"><p>{s}</p></div></section>',
    '<div id="comments"><ol><li><p>{s} {s} {s}</p></li><li><p>{s}</p></li></ol></div>',
    '<div class="related"><h3>{w}</h3><ul>{l}</ul></div>', '<div class="ads"><p>{s}</p></div>',
    '<form><p>{s}</p><label>{w}</label><button>{w}</button></form>', '<div class="share-buttons">{l}</div>',
    '<div class="newsletter"><h3>{w}</h3><p>{s}</p></div>', '<p class="copyright">{s}</p>', "<footer><p>{s}</p><ul>{l}</ul></footer>",
]
_INSIDE = [
    '<div class="advert"><p>{s}</p></div>', '<aside><p>{s}</p></aside>', '<div class="share">{l}</div>',
    '<div class="newsletter-signup"><p>{s}</p></div>', "<nav>{l}</nav>", '<form><p>{s}</p><button>{w}</button></form>',
]
_FRAMES = [
    "<article>{t}</article>", "<main>{t}</main>", "<main><article>{t}</article></main>", '<div class="content">{t}</div>',
    '<div id="main"><div class="post-body">{t}</div></div>', "<div>{t}</div>", '<div class="entry">{t}</div>',
    "<table><tr><td>{t}</td></tr></table>", '<section class="story">{t}</section>', "{t}",
    '<article class="post category-social-media tag-advertising">{t}</article>', '<div id="page" class="site">{t}</div>',
]


def labelled_pages(number: int = 400, seed: int = 5) -> list[str]:
    """So many pages, the same for the same seed."""
    draw = random.Random(seed)

    def word() -> str:
        return "".join(draw.choice(["ba", "de", "ki", "lo", "mu", "ran", "sel", "ti", "vor"]) for _ in range(draw.randint(1, 4)))

    def sentence(longest: int = 14) -> str:
        said = " ".join(word() for _ in range(draw.randint(1, longest))).capitalize()
        return said.replace(" ", ", ", draw.randint(0, 1)) + draw.choice("....!?")

    def filled(piece: str) -> str:
        links = "".join(f'<li><a href="/{word()}">{word()}</a></li>' for _ in range(draw.randint(2, 6)))
        for mark, make in (("{l}", lambda: links), ("{w}", word), ("{s}", sentence)):
            while mark in piece:
                piece = piece.replace(mark, make(), 1)
        return piece

    def paragraph() -> str:
        said = " ".join(sentence(25) for _ in range(draw.choice([1, 1, 2, 4, 8])))
        kind = draw.random()
        if kind < 0.08:
            return f"<h2 {LABEL}>{word()} {word()}</h2>"
        if kind < 0.14:
            return f"<ul {LABEL}>" + "".join(f"<li>{sentence()}</li>" for _ in range(3)) + "</ul>"
        if kind < 0.18:
            return f"<blockquote {LABEL}><p>{said}</p></blockquote>"
        if kind < 0.22:
            return f"<p {LABEL}><b>{sentence()}<br></b></p>"
        if kind < 0.3:
            return f'<p {LABEL}>{said} <a href="/{word()}">{word()} {word()}</a> {sentence()}</p>'
        return f"<p {LABEL}>{said}</p>"

    def page() -> str:
        text = [f"<h1 {LABEL}>{sentence(8).rstrip(draw.choice(['.', '']))}</h1>"] if draw.random() < 0.8 else []
        for _ in range(draw.randint(1, 12)):
            text.append(paragraph())
            if draw.random() < 0.06:
                text.append(filled(draw.choice(_INSIDE)))
        above = "".join(map(filled, draw.sample(_ABOVE, draw.randint(0, 4))))
        below = "".join(map(filled, draw.sample(_BELOW, draw.randint(0, 4))))
        return f"<html><body>{above}{draw.choice(_FRAMES).replace('{t}', ''.join(text))}{below}</body></html>"

    return [page() for _ in range(number)]
