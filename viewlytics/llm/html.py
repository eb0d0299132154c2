"""Main text of web pages: the highest-scoring contiguous stretch of a page's words and tags.

Words count for and tags count against a stretch, with weights learned from
pages whose own ``<article>`` element shows where the article is.  One linear
scan finds the best stretch; parts inside it that are no article text
(adverts, forms, reader comments and the like) are then left out.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Pages that the weights are learned from, at most.
TRAINING_PAGES = 500

PART = re.compile(r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)(?:>|\Z)", re.DOTALL)
NAMED = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)

#: Elements that mark the article.
ARTICLE = frozenset({"article", "main"})
#: Elements whose content is text for machines, not markup.
RAW = frozenset("script style textarea title noscript template iframe xmp".split())
#: Elements that never hold article text.
APART = RAW | frozenset("nav footer aside button select option dialog menu svg head".split())
#: The same said by a class, id or role; compared with each of its words.
APART_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent contentinfo cookie "
    "cookies disqus footer header menu modal nav navbar navigation newsletter notice notices popup promo promoted "
    "related reply replies responses search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget".split()
)
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())


def page_parts(page: str) -> list[tuple[str, str, bool, bool]]:
    """(kind, text, apart, article) of each part in order; kind is ``word``, ``inline`` or ``tag``.

    ``apart`` tells whether the part is in an element that holds no article
    text, and ``article`` whether it is in an article element.
    """
    position, size = 0, len(page)
    parts: list[tuple[str, str, bool]] = []
    spans: list[list] = []  # first and last part of each element that stands apart, and whether only its name says so
    open_elements, opened, article, articles = [], Counter(), 0, []
    while position < size:
        m = PART.search(page, position)
        if text := page[position : m.start() if m else size]:
            parts.append(("word", text, article > 0))
        if not m:
            break
        position = m.end()
        name = (m[2] or "").lower()
        if not name:
            continue
        kind = "inline" if name in INLINE else "tag"
        if m[1]:
            while opened[name]:
                closed, span = open_elements.pop()
                opened[closed] -= 1
                article -= closed in ARTICLE
                if span:
                    span[1] = len(parts)
                if closed == name:
                    break
            parts.append((kind, name, article > 0))
            continue
        by_tag = name in APART or name == "header" and not article
        by_name = name == "form" or not by_tag and name not in ("html", "body", "article", "main") and named_apart(m[3], article > 0)
        span = [len(parts), size, by_name] if by_tag or by_name else None
        if span:
            spans.append(span)
        parts.append((kind, name, article > 0))
        if name in RAW:
            end = re.compile(rf"</{re.escape(name)}\b[^>]*>?", re.IGNORECASE).search(page, position)
            position = end.end() if end else size
            span[1] = len(parts)
        elif name in EMPTY or m[3].endswith("/"):
            if span:
                span[1] = len(parts)
        else:
            if name in ARTICLE:
                articles.append(len(parts) - 1)
            open_elements.append((name, span))
            opened[name] += 1
            article += name in ARTICLE
    apart = stands_apart(parts, spans, articles)
    return [(kind, text, out, inside) for (kind, text, inside), out in zip(parts, apart, strict=True)]


def named_apart(attributes: str, in_article: bool) -> bool:
    """Whether a class, id or role says that an element holds no article text; a header within an article holds its title."""
    if not attributes:
        return False
    words = re.split(r"[\s_-]+", " ".join(a or b or c for a, b, c in NAMED.findall(attributes)).lower())
    return not (APART_NAMES - {"header"} if in_article else APART_NAMES).isdisjoint(words)


def stands_apart(parts: list[tuple[str, str, bool]], spans: list[list], articles: list[int]) -> list[bool]:
    """For each part, whether it is in one of ``spans``.

    Names also tell how a page is laid out (``with-sidebar``), and some pages
    are one large form.  So an element that stands apart only by its name, or
    as a form, counts as open if it holds an article and no article is
    outside such elements; or, in pages without one, over half of the words.
    """

    def covered(some: list[list]) -> list[int]:
        change = [0] * (len(parts) + 1)
        for start, end, _ in some:
            change[start] += 1
            change[min(end, len(parts))] -= 1
        return list(accumulate(change))

    firm = covered([s for s in spans if not s[2]])
    soft = covered([s for s in spans if s[2]])
    articles = [a for a in articles if not firm[a]]
    if articles:
        weight = [0] * len(parts)
        for a in articles:
            weight[a] = 1
        least = 1 if all(soft[a] for a in articles) else len(articles) + 1
    else:
        weight = [len(text.split()) if kind == "word" and not firm[k] else 0 for k, (kind, text, _) in enumerate(parts)]
        least = sum(weight) // 2 + 1
    held = [0, *accumulate(weight)]
    kept = [s for s in spans if not s[2] or held[min(s[1], len(parts))] - held[s[0]] < least]
    return [n > 0 for n in covered(kept)[: len(parts)]]


def learn_weights(pages: list[str]) -> dict[str, float]:
    """Weight of a word by whether it stands apart, and of a tag by name: log odds of being in the article.

    Words in the open never count against a stretch, and tags never for it.
    What stands apart weighs little, as it is left out of the text anyway.
    """
    inside, outside = Counter(), Counter()
    for page in pages:
        parts = page_parts(page)
        if any(article for *_, article in parts):
            for kind, text, apart, article in parts:
                name = ("apart" if apart else "word") if kind == "word" else text
                (inside if article else outside)[name] += len(text.split()) if kind == "word" else 1
    total = [sum(x.values()) + 1 for x in (inside, outside)]
    weights = {"apart": -0.1, "word": 1.0}
    for name in {*inside, *outside}:
        odds = math.log((inside[name] + 0.5) / total[0]) - math.log((outside[name] + 0.5) / total[1])
        if name == "word":
            weights[name] = max(0.5, min(2.0, odds))
        else:
            low, high = (-0.2, -0.05) if name == "apart" else (-4.0, 0.0)
            weights[name] = max(low, min(high, odds))
    return weights


def extract_text(page: str | None, weights: dict[str, float]) -> str:
    """Blocks of the best stretch, white space made single, joined by newlines; empty if there is no text.

    Where article elements hold text, only they count, and the stretch reaches
    from the first to the last of them.
    """
    parts = page_parts(page or "")
    marked = any(article and not apart and kind == "word" and text.strip() for kind, text, apart, article in parts)
    best, best_span, total, start = 0.0, (0, 0), 0.0, 0
    for k, (kind, text, apart, article) in enumerate(parts):
        if marked:
            score = float(len(text.split())) if kind == "word" and article and not apart else 0.0
        elif kind == "word":
            score = len(text.split()) * weights["apart" if apart else "word"]
        else:
            score = 0.0 if apart else weights.get(text, 0.0 if kind == "inline" else -0.5)
        if total <= 0:
            total, start = 0.0, k
        total += score
        if total > best:
            best, best_span = total, (start, k + 1)
    blocks, block = [], []
    for kind, text, apart, article in parts[slice(*best_span)]:
        if kind == "tag":
            blocks.append("".join(block))
            block = []
        elif not apart and (article or not marked):
            block.append(text if kind == "word" else " " if text == "br" else "")
    blocks.append("".join(block))
    return "\n".join(x for x in (" ".join(unescape(b).split()) for b in blocks) if x)


def train_weights(pages: DataFrame, most: int = TRAINING_PAGES) -> dict[str, float]:
    """Weights from at most ``most`` pages that mark their article, chosen by a hash of the page id."""
    chosen = pages.where("html like '%<article%'").select("page_id", "html")
    keys = chosen.select("page_id").distinct().orderBy(F.xxhash64("page_id"), "page_id").limit(most)
    rows = chosen.join(F.broadcast(keys), "page_id").orderBy(F.xxhash64("page_id"), "page_id", "html").limit(most)
    return learn_weights([r.html for r in rows.select("html").collect()])


def main_text(html: Column, weights: dict[str, float]) -> Column:
    """The article's text of a page; null and empty pages give an empty text."""

    @F.pandas_udf("string")
    def extract(pages: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in pages:
            yield pd.Series([extract_text(x, weights) for x in batch], dtype=object)

    return extract(html)
