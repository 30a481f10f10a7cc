"""Labelled web pages to train the main-text extractor on.

Pages are put together from common ways to mark up an article and what
surrounds it. Words are drawn at random, so the extractor learns from markup
and from the shape of texts, not from a vocabulary.
"""

from __future__ import annotations

import random

# What stands in the place of @: text that belongs to the article, or not.
ARTICLES = [
    "<article><h1>@</h1>*</article>",
    "<main><h1>@</h1>*</main>",
    "<main><article><header><h1>@</h1></header>*</article></main>",
    '<div class="content"><h1>@</h1>*</div>',
    '<div id="content"><h2>@</h2>*</div>',
    '<div class="post"><h1 class="title">@</h1><div class="post-body">*</div></div>',
    '<div class="entry-content"><h1>@</h1>*</div>',
    '<div id="article-body"><h1>@</h1>*</div>',
    '<article class="story"><h1>@</h1><section>*</section></article>',
]
PARAGRAPHS = [
    "<p>@</p>", "<p>@</p>", "<p>@</p>", "<p>@", "<p><b>@<br><p>@</p>", "<h2>@</h2><p>@</p>", "<blockquote>@</blockquote>",
    "<ul><li>@</li><li>@</li></ul>", "<p>@ <a href='/x'>@</a> @</p>", "<pre>@</pre>", "<table><tr><td>@</td><td>@</td></tr></table>",
]
BEFORE = [
    "<nav><ul>%</ul></nav>", "<nav>%</nav>", "<header><div>@</div><nav>%</nav></header>", '<div class="menu"><ul>%</ul></div>',
    '<div id="header"><p>@</p></div>', '<div class="navbar">%</div>', '<div class="ad">@</div>', '<div class="advert"><p>@</p></div>',
    '<div class="cookie-notice"><p>@</p><button>@</button></div>', '<div class="notice">@</div>', '<div class="banner">@</div>',
    '<ul class="breadcrumb">%</ul>', '<form><label>@</label><input><button>@</button></form>', '<div id="cookie-banner">@</div>',
]
AFTER = [
    "<footer>&copy; @</footer>", "<footer><p>@</p></footer>", '<div id="footer">&copy; @</div>', "<aside><h3>@</h3><p>@</p></aside>",
    '<div class="sidebar"><h3>@</h3><ul>%</ul></div>', '<section class="comments"><h3>@</h3><p>@</p><p>@</p></section>',
    '<div id="comments"><div class="comment"><p>@</p></div><div class="comment"><p>@</p></div></div>',
    '<div class="related"><ul>%</ul></div>', '<form class="newsletter"><p>@</p><input><button>@</button></form>',
    '<div class="ads">@</div>', '<div class="share">%</div>', '<div class="sponsored"><p>@</p></div>', "<footer><ul>%</ul></footer>",
]
INSIDE = [
    '<div class="ad">@</div>', "<aside>@</aside>", '<div class="share">%</div>', '<div class="notice"><p>@</p></div>',
    "<form><input><button>@</button></form>", '<section class="comments"><p>@</p></section>', "<footer>@</footer>", "<nav>%</nav>",
    '<div class="related"><h3>@</h3><ul>%</ul></div>',
]
LINK = "<li><a href='/y'>@</a></li>"
# Letters that mark a word as the article's; both kinds are equally long.
MAIN, OTHER = "m", "o"


def _fill(markup: str, letter: str, rng: random.Random) -> str:
    out = markup.replace("%", LINK * rng.randint(2, 7)).split("@")
    words = [" ".join(letter * rng.randint(2, 9) for _ in range(rng.choice([1, 2, 4, 8, 16, 40, 90]))) for _ in out[1:]]
    ends = [rng.choice([".", ".", ".", "", "!"]) for _ in words]
    return out[0] + "".join(w.capitalize() + e + rest for w, e, rest in zip(words, ends, out[1:]))


def labelled_pages(count: int, seed: int = 1) -> list[str]:
    """Pages whose article consists of words of the letter ``MAIN`` only, and
    whose other texts consist of the letter ``OTHER``."""
    rng = random.Random(seed)
    pages = []
    for _ in range(count):
        parts = [_fill(x, OTHER, rng) for x in rng.sample(BEFORE, rng.randint(0, 3))]
        body = [_fill(rng.choice(PARAGRAPHS), MAIN, rng) for _ in range(rng.randint(1, 9))]
        if rng.random() < 0.5:
            body.insert(rng.randint(0, len(body)), _fill(rng.choice(INSIDE), OTHER, rng))
        parts.append(_fill(rng.choice(ARTICLES), MAIN, rng).replace("*", "".join(body)))
        parts += [_fill(x, OTHER, rng) for x in rng.sample(AFTER, rng.randint(0, 3))]
        if rng.random() < 0.3:
            parts = [f'<div class="{rng.choice(["page", "wrapper", "container"])}">', *parts, "</div>"]
        pages.append(f"<html><head><title>{_fill('@', OTHER, rng)}</title></head><body>{''.join(parts)}</body></html>")
    return pages
