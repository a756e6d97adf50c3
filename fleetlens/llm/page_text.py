"""Main text of web pages: a conditional random field over the text blocks of the page tree.

A page is cut into its leaf blocks, the stretches of text between block-level tags. Each block
is main text or not; the evidence is the tags and names of its ancestors, its own tag and its
text, and the chain favours runs. The likeliest labelling of the whole page decides (Viterbi).

Labels come from pages that mark their article, and from small layouts listed here that show
where comments, notices, forms and the like stand.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.crf import Chain, fit, viterbi

SAMPLE_PAGES = 1000
SAMPLE_CHARS = 100_000  # a longer page does not serve for training

#: A quote opens a value only right after the equals sign; elsewhere it is a letter like others.
_TAG = re.compile(r"<!--.*?(?:-->|\Z)|<[!?][^>]*(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*(?:\"[^\"]*\"|'[^']*')|[^>])*+)(?:>|\Z)"
                  r"|</[^>]*(?:>|\Z)|<\Z", re.S)
_NAMES = re.compile(r"(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_RAW = {"script", "style", "noscript", "template", "textarea", "iframe"}
#: Elements whose text is never main text, with the pattern of their tags.
_CONTROLS = {name: re.compile(rf"<(/?){name}(?=[\s/>])", re.I) for name in ("button", "select", "svg")}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "em", "font", "i", "img", "ins", "kbd",
           "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_LEAF = {"p", "li", "td", "th", "dt", "dd", "h1", "h2", "h3", "h4", "h5", "h6", "tr", "option", "pre", "blockquote"}
#: Tags that stand in no button, list of choices or drawing, so one that was left open ends there.
_ENDS_CONTROL = set("address article aside blockquote body button center dd details dialog div dl dt fieldset figure footer "
                    "form h1 h2 h3 h4 h5 h6 header html input li main nav ol p pre section select table tbody td textarea th "
                    "thead tr ul".split())
#: Kinds of containers, by words in their tag, class, id and role.
CUES = {
    "main": "article main content post entry story body-text",
    "menu": "nav menu breadcrumb breadcrumbs navigation navbar pagination toolbar tabs",
    "header": "header masthead banner topbar branding",
    "footer": "footer copyright colophon legal contentinfo",
    "side": "aside sidebar related widget recommended more-stories complementary tags share social",
    "advert": "ad ads advert advertisement sponsor sponsored promo promotion adsbox banner-ad",
    "notice": "cookie cookies consent notice alert popup modal overlay gdpr dialog",
    "form": "form newsletter subscribe signup login search searchbox label fieldset",
    "comment": "comment comments reply replies discussion disqus respond",
    "head": "head title",
}
_CUE = {word: i for i, words in enumerate(CUES.values()) for word in words.split()}
#: An article in one of these is a comment or a teaser, by tag or by whole name.
_APART = {"article", "aside", "nav", "footer"}, {"comment", "comments"}
_TEXT_FEATURES = 8
MARK = "\ue000"  # opens main text in the layouts


@dataclass
class Block:
    text: str
    cues: frozenset[int]
    tag: str
    linked: int  # characters inside links


def _after_raw(page: str, at: int, name: str) -> int:
    """Where a raw-text element that opened before ``at`` ends."""
    close = re.compile(f"</{re.escape(name)}[^>]*>", re.I).search(page, at)
    return close.end() if close else len(page)


def _parts(found: re.Match) -> tuple[str, str, str]:
    """Slash of an end tag, name in small letters, and the rest of a tag; no name for comments and the like."""
    return found[1] or "", (found[2] or "").lower(), found[3] or ""


def _after_control(page: str, at: int, control: str, around: Counter[str]) -> int:
    """Where a button, list of choices or drawing that opened before ``at`` ends.

    That is its end tag or the end tag of an element ``around`` it. If it was left open, the
    next tag that can't stand in it ends it too, so that the text after it is read.
    """
    following = _CONTROLS[control].search(page, at)
    left_open = not (following and following[1])
    inside: Counter[str] = Counter()
    while found := _TAG.search(page, at):
        at = found.end()
        end, name, rest = _parts(found)
        if end and inside[name]:
            inside[name] -= 1
        elif end and name == control:
            return at
        elif end and (left_open or around[name]) or left_open and name in _ENDS_CONTROL:
            return found.start()
        elif name and not end and not rest.endswith("/"):
            if name in _RAW:
                at = _after_raw(page, at, name)
            else:
                inside[name] += 1
    return len(page)


def _cues(tag: str, rest: str, around: frozenset[int], apart: bool) -> tuple[frozenset[int], bool]:
    """Kinds of containers that a container stands for, with those ``around`` it, and whether articles in it are ``apart``.

    Names of html, body and main describe the layout of the page ("has-sidebar"), as do those of
    what stands around the main element or an article that is not part of something else.
    """
    if tag in ("html", "body"):
        return frozenset(), False
    if tag == "main":
        return frozenset({_CUE[tag]}), False
    names = {word for found in _NAMES.findall(rest) for word in "".join(found).lower().split()}
    words = {tag, *names, *(part for name in names for part in re.split(r"[-_]", name))}
    cues = frozenset(_CUE[w] for w in words if w in _CUE)
    if tag != "article" or apart:
        cues |= around
    return cues, apart or tag in _APART[0] or not names.isdisjoint(_APART[1])


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order; broken markup and cut pages are read as far as they go."""
    stack: list[tuple[str, frozenset[int], bool]] = []
    opened: Counter[str] = Counter()  # elements on the stack
    parts: list[str] = []
    tag, linked, in_link, at = "", 0, False, 0

    def closed() -> Iterator[Block]:
        text = "".join(parts)
        text = " ".join((html.unescape(text) if "&" in text else text).split())
        parts.clear()
        if text:
            yield Block(text, stack[-1][1] if stack else frozenset(), tag, linked)

    while at < len(page):
        found = _TAG.search(page, at)
        text = page[at:found.start()] if found else page[at:]
        if text:
            parts.append(text)
            linked += len(text) * in_link
        if not found:
            break
        at = found.end()
        end, name, rest = _parts(found)
        if not name:
            continue
        if name in _RAW and not end:
            at = _after_raw(page, at, name)
            parts.append(" ")
        elif name in _CONTROLS:
            if not end and not rest.endswith("/"):
                at = _after_control(page, at, name, opened)
            parts.append(" ")
        elif name in _INLINE:
            in_link = not end if name == "a" else in_link
            if name == "br":
                parts.append(" ")
        else:
            yield from closed()
            linked, in_link = 0, False
            tag = "" if end else name
            if name in _LEAF or name in _VOID:
                continue
            if end:
                while opened[name]:
                    last = stack.pop()[0]
                    opened[last] -= 1
                    if last == name:
                        break
            else:
                opened[name] += 1
                _, around, apart = stack[-1] if stack else ("", frozenset(), False)
                stack.append((name, *_cues(name, rest, around, apart)))
    yield from closed()


def block_features(found: list[Block]) -> np.ndarray:
    """A row for each block: ancestors' kinds, own tag, text, and the text of the blocks around it."""
    own = np.zeros((len(found), len(CUES) + 3))
    text = np.zeros((len(found) + 2, _TEXT_FEATURES))
    for i, block in enumerate(found):
        own[i, list(block.cues)] = 1
        own[i, len(CUES):] = block.tag == "li", block.tag[:1] == "h" and block.tag[1:].isdigit(), block.tag in ("p", "")
        size = len(block.text)
        words = block.text.count(" ") + 1
        text[i + 1] = (min(size, 2000) / 500, size < 25, words < 4, min(1.0, block.linked / size), block.text[-1] in ".!?:\"",
                       "©" in block.text, sum(map(block.text[:200].count, "|>»·")) > 1, 1)
    return np.hstack([own, text[1:-1], text[:-2], text[2:]])


#: Made-up layouts with main text marked by the attribute data-main, for kinds of blocks that
#: pages with a marked article may not show.
LAYOUTS = (
    "<header class=masthead><a href=/>Site name</a></header>",
    "<div class=cookie-notice><p>We use cookies to improve this site. Read our policy.</p><button>Accept</button></div>",
    "<nav class=menu><ul><li><a href=/a>Home</a><li><a href=/b>News</a><li><a href=/c>About</a></ul></nav>",
    "<article><h1 data-main>A headline of some words</h1><p data-main>{long}</p><p data-main>{long}</p>"
    "<div class=advert><p>{short}</p></div><p data-main>{long}</p><ul><li data-main>{short}</li><li data-main>{short}</li></ul>"
    "<aside class=related><a href=/x>{short}</a></aside><p data-main>{short}</p>"
    "<form class=newsletter><label>Your mail address</label><p>{short}</p></form>"
    "<section class=comments><h3>Comments</h3><div class=comment><p>{long}</p></div><div class=comment><p>{short}</p></div>"
    "</section></article>",
    "<div id=content><h2 data-main>{short}</h2><p data-main>{long}</p><p data-main>{long}</p></div>"
    "<div id=comments><p>{long}</p><p>{short}</p></div>",
    "<div class=sidebar><h3>More</h3><p>{short}</p><p>{long}</p></div>",
    "<div class=ad>{long}</div><div class=promo><p>{short}</p></div>",
    "<footer><p>© {short}</p><p>{long}</p></footer>",
)


def _training_pages(texts: list[str]) -> Iterator[tuple[list[Block], list[bool]]]:
    """Pages made of the layouts, with texts of real blocks; the labels follow data-main."""
    texts = texts or ["Some words that stand for a text."]
    for i in range(max(60, min(300, len(texts)))):
        page, turn = [], i
        for layout in LAYOUTS[i % 3:] + LAYOUTS[3:3 + i % 5]:
            while "{" in layout:
                turn += 1
                text = html.escape(texts[turn * 7 % len(texts)])
                spot = "{long}" if layout.find("{long}") == layout.find("{") else "{short}"
                layout = layout.replace(spot, text if spot == "{long}" else text[:40], 1).replace("{{", "(")
            page.append(layout)
        marked = re.sub(r"<(\w+) data-main>", r"<\1>\\ue000", "".join(page))
        found = list(blocks(marked.replace("\\ue000", "")))
        labels = [b.text.startswith(MARK) for b in found]
        for block in found:
            block.text = block.text.replace(MARK, "").strip() or "-"
        yield found, labels


def train_extractor(pages: DataFrame, sample: int = SAMPLE_PAGES) -> Chain:
    """A chain fitted to at most ``sample`` pages (page_id, html) with a marked article, and to the layouts.

    In those pages a block is main text if it stands in the article and in none of the other
    kinds of containers. Pages are chosen by a hash of page_id. Every second one is also shown without
    the marks of its article, so that the chain learns to do without them.
    """
    fit_for_use = f"length(html) <= {SAMPLE_CHARS} and (html like '%<article%' or html like '%<main%')"
    chosen = (pages.where(fit_for_use).select("page_id").distinct()
              .orderBy(F.xxhash64("page_id"), "page_id").limit(sample))  # ids first, so that tasks send no pages
    rows = (pages.where(fit_for_use).join(F.broadcast(chosen), "page_id").groupBy("page_id")
            .agg(F.min("html").alias("html")).orderBy("page_id").collect())
    main = _CUE["main"]
    labelled = [(found, [b.cues == {main} for b in found]) for r in rows if (found := list(blocks(r["html"])))]
    labelled += [([replace(b, cues=b.cues - {main}) for b in found], labels) for found, labels in labelled[::2]]
    texts = sorted({b.text[:600].replace("{", "(") for found, labels in labelled for b, y in zip(found, labels) if y})
    labelled += _training_pages(texts)
    features = np.vstack([block_features(found) for found, _ in labelled])
    first = np.concatenate([[0], np.cumsum([len(found) for found, _ in labelled])])
    truth = np.concatenate([labels for _, labels in labelled]).astype(float)
    return fit(features, first, truth, np.ones(len(truth)), rate=0.1)


def extract_text(pages: DataFrame, chain: Chain) -> DataFrame:
    """(page_id, url, text, n_chars): main blocks joined by line breaks, white space in them by one space.

    A null or empty page, or one without main text, has an empty text. Rows stay as they are
    repeated; other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column(2):
                found = list(blocks(page.as_py() or ""))
                keep = viterbi(chain.scores(block_features(found)), chain.stay) if found else []
                texts.append("\n".join(b.text for b, y in zip(found, keep) if y))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                                              pa.array([len(t) for t in texts], pa.int64())],
                                             ["page_id", "url", "text", "n_chars"])

    kinds = dict(pages.dtypes)
    return pages.select("page_id", "url", "html").mapInArrow(
        run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")
