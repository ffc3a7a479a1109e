"""Main text of web pages: boosted trees over DOM-node features with hierarchical decoding.

Every element gets a score from features of its subtree, attributes, depth and
siblings. Decoding goes from the leaves to the root: an element stays if it and
what stays below it are worth more than nothing, and whatever lies in a dropped
element is dropped with it. So no text is kept inside a menu, and no article is
lost to a weak score of one paragraph.

There are no marked pages to learn from. The trees learn from pages of the table
whose article is marked up as one, rearranged into other common layouts with
menus, side columns, notices, forms and comments around and inside the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pvforecast.llm.boosted_nodes import BoostedTrees, fit_boosted_trees
from pvforecast.llm.common import read_corpus

SAMPLE_PAGES = 200
SAMPLE_PAGE_BYTES = 65_536
PRACTICE_LAYOUTS = 4

# Elements without readable text of their own.
SILENT = frozenset("head script style noscript template svg select option button textarea iframe object canvas".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike "
                   "strong sub sup time tt u var wbr math mfrac mi mn mo mrow msqrt msub msup".split())
CLOSED_BY_SIBLING = {"p": {"p"}, "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"},
                     "td": {"td", "th"}, "th": {"td", "th"}}
ASIDE_TAGS = frozenset("nav header footer aside form dialog menu".split())
ARTICLE_TAGS = frozenset("article main".split())
# Words in class, id and role attributes that mark what surrounds an article, and the article itself.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies copyright disqus footer form gdpr header login masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo promoted recommended related replies reply search share "
    "sharing sidebar signup social sponsor sponsored subscribe toc toolbar widget".split())
ARTICLE_WORDS = frozenset("article body content entry main post story text".split())

_WORD = re.compile(r"[a-z]+")


class Page(HTMLParser):
    """A page's elements in order, each with its parent, and its text pieces with the element they stand in."""

    def __init__(self, html: str) -> None:
        super().__init__(convert_charrefs=True)
        self.tags, self.words, self.parents, self.pieces = ["#page"], [frozenset()], [-1], []
        self.open = [0]
        self.silent = 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "body":
            self._close_until("head")
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        if tag in VOID:
            return
        if self.tags[self.open[-1]] in CLOSED_BY_SIBLING.get(tag, ()):
            self._pop()
        elif tag not in INLINE and self.tags[self.open[-1]] in INLINE and len(self.open) > 1:
            outer = next((k for k in reversed(self.open) if self.tags[k] not in INLINE), 0)
            if self.tags[outer] in CLOSED_BY_SIBLING.get(tag, ()):
                while self.open[-1] >= outer > 0:
                    self._pop()
        self.parents.append(self.open[-1])
        self.open.append(len(self.tags))
        self.tags.append(tag)
        named = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        self.words.append(frozenset(_WORD.findall(named.lower())))
        self.silent += tag in SILENT

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.pieces.append((self.open[-1], " "))
        self._close_until(tag)

    def handle_data(self, data: str) -> None:
        if not self.silent:
            self.pieces.append((self.open[-1], data))

    def _pop(self) -> None:
        self.silent -= self.tags[self.open.pop()] in SILENT

    def _close_until(self, tag: str) -> None:
        if any(self.tags[k] == tag for k in self.open):
            while self.tags[self.open[-1]] != tag:
                self._pop()
            self._pop()


def node_features(page: Page) -> np.ndarray:
    """One row for each element, in page order."""
    n = len(page.tags)
    parents = np.array(page.parents)
    chars, linked, stops, elements, blocks = (np.zeros(n) for _ in range(5))
    for node, text in page.pieces:
        chars[node] += len(text) - text.count(" ")
        stops[node] += text.count(".") + text.count(",")
    own = np.zeros((n, 7))
    depth, children, place = np.zeros(n), np.zeros(n), np.zeros(n)
    above_aside, above_article = np.zeros(n), np.zeros(n)
    for k, (tag, words, parent) in enumerate(zip(page.tags, page.words, page.parents, strict=True)):
        own[k] = (tag in ASIDE_TAGS, tag in ARTICLE_TAGS, len(words & ASIDE_WORDS), len(words & ARTICLE_WORDS),
                  tag == "p" or tag[:1] == "h" and tag[1:].isdigit(), tag in ("ul", "ol", "li"), tag in INLINE)
        if parent >= 0:
            depth[k], place[k] = depth[parent] + 1, children[parent]
            children[parent] += 1
            # Only tags count for all that lies below. A class can name anything: a page "has-sidebar", an article on sharing.
            above_aside[k] = above_aside[parent] or own[parent, 0] and tag not in ARTICLE_TAGS
            above_article[k] = above_article[parent] or own[parent, 1]
        if tag == "a":
            linked[k] = chars[k]
    elements += 1
    blocks += own[:, 4]
    for k in range(n - 1, 0, -1):
        for total in (chars, linked, stops, elements, blocks):
            total[parents[k]] += total[k]
    around = np.maximum(parents, 0)
    return np.column_stack([
        own, above_aside > 0, above_article > 0, np.minimum(depth, 50), children, place, np.log1p(chars),
        chars / max(chars[0], 1), chars / np.maximum(chars[around], 1), linked / np.maximum(chars, 1),
        chars / elements, stops / np.maximum(chars, 1), np.log1p(blocks), children[around]])


def decode(page: Page, scores: np.ndarray) -> str:
    """Text of the elements worth keeping, blocks joined by one space."""
    n = len(page.tags)
    parents, size, below = page.parents, np.ones(n), np.zeros(n)
    stays = np.ones(n, bool)
    for k in range(n - 1, 0, -1):
        worth = scores[k] * size[k] + below[k]
        stays[k] = worth > 0
        below[parents[k]] += max(worth, 0.0)
        size[parents[k]] += size[k]
    for k in range(1, n):
        around = page.tags[parents[k]]
        if around in ("#page", "html", "body"):
            continue
        # Markup within a text goes with that text.
        stays[k] = stays[parents[k]] and (stays[k] or page.tags[k] in INLINE)
    return " ".join("".join(text if stays[node] else " " for node, text in page.pieces).split())


def practice_pages(html: str, number: int) -> Iterator[str]:
    """Rearrange a page with an <article> or <main> into common layouts; what is not article is marked by data-out.

    Class names are no key to the answer: half of what surrounds the article has
    neutral ones, and the article or the whole page may have misleading ones.
    """
    found = re.search(r"<(article|main)\b[^>]*>(.*?)(</\1>|$)", html, re.S)
    if not found:
        return
    article = found[2]
    words = re.sub(r"<[^>]*>", " ", article).split() or ["text"]
    for layout in range(PRACTICE_LAYOUTS):
        rng = np.random.default_rng([number, layout])

        def some(least: int, most: int, rng: np.random.Generator = rng) -> str:
            start, size = rng.integers(0, len(words)), rng.integers(least, most)
            return " ".join((words[start:] + words)[:size])

        def named(*telling: str, rng: np.random.Generator = rng) -> str:
            neutral = ["", f' class="c{rng.integers(99)}"', ' class="row inner"', f' id="block-{rng.integers(9)}"', ' class="wrap"']
            return str(rng.choice([f' class="{t}"' for t in telling])) if telling and rng.random() < 0.5 else str(rng.choice(neutral))

        def links(rng: np.random.Generator = rng) -> str:
            return "<ul>" + "".join(f'<li><a href="/{k}">{some(1, 6)}</a></li>' for k in range(rng.integers(3, 12))) + "</ul>"

        around = [f"<nav>{links()}</nav>", f"<header><h2>{some(2, 9)}</h2></header>", f"<div{named('menu', 'navbar')}>{links()}</div>",
                  f"<div{named('cookie-notice', 'consent')}><p>{some(5, 40)}</p></div>", f"<div{named('ad', 'sponsored')}>{some(3, 25)}</div>",
                  f"<aside><h3>{some(2, 6)}</h3><p>{some(5, 40)}</p></aside>", f"<div{named('sidebar')}><p>{some(4, 20)}</p>{links()}</div>",
                  f"<form><label>{some(1, 5)}</label><p>{some(5, 20)}</p></form>",
                  f'<section class="comments"><h3>{some(1, 4)}</h3>' + "".join(f"<p>{some(4, 40)}</p>" for _ in range(rng.integers(1, 6))) + "</section>",
                  f"<div{named('related', 'recommended')}>{links()}</div>", f"<footer><p>{some(3, 30)}</p></footer>"]
        around = [re.sub(r"^<(\w+)", r"<\1 data-out", a) for a in rng.permutation(around)]
        misleading = [f"{w}-{some(1, 2).lower()}-post" for w in rng.choice(sorted(ASIDE_WORDS), 2)]
        opening, closing = [("<article{}>", "</article>"), ("<div{}>", "</div>"), ("<main{}><div>", "</div></main>"), ("<div><div{}>", "</div></div>")][layout % 4]
        title = f"<header><h1>{some(3, 12)}</h1></header>" if rng.random() < 0.5 else ""
        text = article if rng.random() < 0.85 else f"<h1>{some(1, 5)}</h1><p><b>{some(1, 5)}<br>"  # some articles are very short
        body = named("has-sidebar single-post", "home with-comments", "no-ads")
        cut = rng.integers(1, 5)
        yield (f"<html><body{body}>{''.join(around[:cut])}{opening.format(named('post-content', 'entry', *misleading))}{title}{text}"
               f"{around[8] if rng.random() < 0.5 else ''}{closing}{''.join(around[cut:7])}</body></html>")


class _MarkedPage(Page):
    """A practice page with a label for each element."""

    def __init__(self, html: str) -> None:
        self.out = [False]
        super().__init__(html)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        super().handle_starttag(tag, attrs)
        if len(self.out) < len(self.tags):
            self.out.append(self.out[self.parents[-1]] or any(k == "data-out" for k, _ in attrs))


def fit_extractor(pages: DataFrame, sample_pages: int = SAMPLE_PAGES,
                  sample_page_bytes: int = SAMPLE_PAGE_BYTES) -> BoostedTrees | None:
    """Fit on at most `sample_pages` pages with an <article> or <main>, each of at most `sample_page_bytes`."""
    sample = pages.where(F.col("html").rlike(r"<(article|main)[\s>]") & (F.octet_length("html") <= sample_page_bytes)).select(
        "html").orderBy(F.xxhash64("html"), "html").limit(sample_pages).toArrow()["html"].to_pylist()
    features, kept = [], []
    for number, html in enumerate(sample):
        for page in map(_MarkedPage, practice_pages(html, number)):
            features.append(node_features(page))
            kept.append(1.0 - np.array(page.out, float))
    return fit_boosted_trees(np.concatenate(features), np.concatenate(kept), trees=80, depth=5) if features else None


def extract_text(pages: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """Per page: page_id, url, the article's text and its number of characters.

    Character references are decoded, white space becomes one space, and nothing
    else is changed or cut. A null or empty page has an empty text. Without a
    model, everything outside elements named as menus, forms and the like is kept.
    """
    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            html = batch.column("html").to_pylist()
            for start in range(0, len(html), 64):
                parsed = [Page(h or "") for h in html[start:start + 64]]
                features = [node_features(p) for p in parsed]
                x = np.concatenate(features)
                scores = model.log_odds(x) if model else 1.0 - 2.0 * ((x[:, 0] + x[:, 2] + x[:, 7]) > 0)
                for page, part in zip(parsed, np.split(scores, np.cumsum([len(f) for f in features])[:-1]), strict=True):
                    texts.append(decode(page, part))
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("bigint"), "url", "html").mapInArrow(
        extract, "page_id bigint, url string, text string, n_chars bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_corpus(spark, data_dir, "pages")
    return extract_text(pages, fit_extractor(pages))
