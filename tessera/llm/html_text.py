"""Main text of web pages: the best-scoring stretch of words and tags.

A page is read as a sequence of words and tags.  Words score above zero and tags
below, by how often pages with a marked article have them inside and outside of it.
One scan finds the stretch with the highest sum: much text, little markup.  Elements
that rarely belong to an article, such as menus and forms, are left out, unless they
turn out to wrap the page's article or most of its words.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Pages with a marked article to learn from; a hash of the id picks them.
SAMPLE_PAGES = 2000
#: Most frequent tags that get a weight of their own.
KNOWN_TAGS = 500

# No part of a page is searched twice: repeats are possessive, and open ends reach to the page's end.
_PIECES = r"<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)|<(/?)([a-zA-Z][^\s/>]*+)({}*+)>|[^<]++|<"
_TOKEN = re.compile(_PIECES.format(r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])"""), re.S)
#: For pages with a quotation mark that is never closed.
_UNQUOTED = re.compile(_PIECES.format("[^>]"), re.S)
_UNFINISHED = re.compile(r"</?[a-zA-Z]")
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*+)))?""")
_NOT_SHOWN = re.compile(r"display:\s*none", re.I)

# Elements whose content is not markup.
_RAW = {"script", "style", "textarea", "noscript", "template", "iframe", "svg", "math", "head"}
_LEFT_OUT = {"nav", "footer", "aside", "form", "button", "select", "menu", "dialog", "object"}
# Words in a class or role that mark parts around or between an article's text.
_SIDE = (r"ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|gdpr|notices?|alert|comments?|"
         r"replies|respond|disqus|sidebar|side|menu|nav|navbar|navigation|breadcrumbs?|footer|share|sharing|social|"
         r"related|recommended|newsletter|subscribe|subscription|signup|login|popup|modal|overlay|widget|pagination|"
         r"pager|toolbar|search|complementary|contentinfo")
_AROUND = re.compile(
    rf"(?:^|\s)(?!(?:has|with|without|no|category|tag|topic)[_-])(?:[^\s_-]*+[_-])*?(?:{_SIDE})(?=$|[\s_-])", re.I)
# Ids are often made of a heading's words, so all of an id's words must be of this kind.
_PLACES = (r"site|main|page|post|top|bottom|left|right|box|bar|area|list|links?|section|wrapper|container|block|slot|"
           r"form|primary|secondary|[0-9]+")
_AROUND_ID = re.compile(rf"(?:(?:{_PLACES})[_-])*(?:{_SIDE})(?:[_-](?:{_PLACES}|{_SIDE}))*", re.I)
# Readers' comments can be most of a page; a wrapper may only say that it has some.
_REPLIES = re.compile(r"(?<!\bhas)(?<!\bwith)(?<!\bno)(?:^|[\s_-])(?:comments?|replies|respond|disqus)(?:$|[\s_-])", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
_INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font",
           "i", "img", "ins", "kbd", "mark", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup",
           "time", "tt", "u", "var", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_ARTICLE = {"article", "main"}


def _marks(name: str, attributes: str) -> tuple[str, bool]:
    """Class, id and role of an element, and whether they or its style set it apart from an article."""
    if not attributes or attributes.isspace():
        return "", False
    found = {key.lower(): a or b or c for key, a, b, c in _ATTRIBUTE.findall(attributes)}
    kind, own_id = f"{found.get('class', '')} {found.get('role', '')}", found.get("id", "")
    aside = "hidden" in found or bool(_NOT_SHOWN.search(found.get("style", "")))
    if name not in _HEADINGS and name not in _INLINE:
        aside = aside or bool(_AROUND.search(kind) or name != "li" and _AROUND_ID.fullmatch(own_id))
    return f"{kind} {own_id}", aside


def page_tokens(page: str, kept: frozenset[int] = frozenset(), parts: list[tuple[str, int, int]] | None = None):
    """Read a page as (tag name or None, text, ``article`` or ``main`` it is in or empty, left out).

    Elements that start at a position in ``kept`` are not left out, whatever they are in.
    ``parts`` gets the elements that could be kept: ``article``, ``main`` or ``wrapper``,
    the number of words and the start, which is -1 for articles that are not left out.
    """
    open_tags: list[tuple[str, str, bool, str, int, int]] = []
    n_open: Counter[str] = Counter()
    endless: set[str] = set()
    article, left_out, at, words, token = "", False, 0, 0, _TOKEN

    def close(depth: int) -> None:
        if parts is not None:
            parts.extend((part, words - before, start) for *_, part, before, start in open_tags[depth:] if part)
        n_open.subtract(name for name, *_ in open_tags[depth:])
        del open_tags[depth:]

    while match := token.match(page, at):
        name = match[2]
        if match[0] == "<" and _UNFINISHED.match(page, at):
            if token is _UNQUOTED:
                break  # the page ends inside a tag
            token = _UNQUOTED
            continue
        at = match.end()
        if name is None:
            if not match[0].startswith(("<!", "<?")):
                text = html.unescape(match[0])
                words += len(text.split()) if parts is not None else 0
                yield None, text, article, left_out
            continue
        name = name.lower()
        if open_tags and not match[1] and (
                open_tags[-1][0] == "p" and name not in _INLINE or open_tags[-1][0] == name == "li"):
            _, article, left_out, *_ = open_tags[-1]  # these end without a tag of their own
            close(len(open_tags) - 1)
        outer = article, left_out
        if match[1]:
            yield name, "", article, left_out
            for depth in range(len(open_tags) - 1 if n_open[name] else -1, -1, -1):
                if open_tags[depth][0] == name:
                    _, article, left_out, *_ = open_tags[depth]
                    close(depth)
                    break
        elif name in _RAW:
            yield name, "", article, left_out
            end = None if name in endless else re.compile(
                rf"</{name}\s*+>" if name != "head" else r"</head\s*+>|(?=<body)", re.I).search(page, at)
            at = end.end() if end else len(page) if name != "head" else at
            if not end:
                endless.add(name)
        elif name in _VOID or match[3].endswith("/"):
            yield name, "", article, left_out
        else:
            marks, marked = _marks(name, match[3])
            marked = marked and name not in _ARTICLE and name != "body"
            part, start = "", match.start()
            if name in _ARTICLE and not _REPLIES.search(marks):
                part, start = name, start if left_out else -1
            elif name == "form" or marked and name not in _LEFT_OUT and not _REPLIES.search(marks):
                part = "wrapper"
            left_out = match.start() not in kept and (
                left_out or name in _LEFT_OUT or name == "header" and not article or marked)
            if name in _ARTICLE and article != "article" and not _REPLIES.search(marks):
                article = name
            n_open[name] += 1
            open_tags.append((name, *outer, part, words, start))
            yield name, "", article, left_out
    close(0)
    if parts is not None:
        parts.append(("page", words, -1))


def _wrongly_left_out(parts: list[tuple[str, int, int]]) -> frozenset[int]:
    """Where the longest article and the wrappers with most of the page's words start."""
    page = parts[-1][1]
    kept = {start for part, words, start in parts if part == "wrapper" and 2 * words > page}
    for name in _ARTICLE:
        _, start = max(((words, start) for part, words, start in parts if part == name), default=(0, -1))
        kept.add(start)
    return frozenset(kept - {-1})


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """Text of the best stretch, one line for each block.

    ``weights`` has a score for ``""``, any word, and for tags; others count as ``"?"``.
    Tags in a marked article cost nothing, so that lists and tables do not end it.
    """
    blocks: list[list[str]] = [[]]
    scores, cost = [0.0], 0.0
    parts: list[tuple[str, int, int]] = []
    tokens = list(page_tokens(page or "", parts=parts))
    if kept := _wrongly_left_out(parts):
        tokens = page_tokens(page, kept)
    longest = {kind: max((words for part, words, _ in parts if part == kind), default=0) for kind in _ARTICLE}
    free = {"article"} if 2 * longest["article"] >= longest["main"] else _ARTICLE
    for name, text, article, left_out in tokens:
        if name is not None:
            cost += 0 if left_out or article in free else weights.get(name, weights["?"])
            if name not in _INLINE and blocks[-1]:
                blocks.append([])
                scores.append(0.0)
            elif name == "br":
                blocks[-1].append(" ")
        elif not left_out:
            words = len(text.split())
            blocks[-1].append(text)
            scores[-1] += cost * bool(words) + words * weights[""]
            cost *= not words
    best, first, last, total, start = 0.0, 0, 0, 0.0, 0
    for i, score in enumerate(scores):
        # What precedes a block's words is paid for only by a stretch that goes on.
        if total <= 0:
            total, start = 0.0, i
            score = max(score, len("".join(blocks[i]).split()) * weights[""])
        total += score
        if total > best:
            best, first, last = total, start, i + 1
    lines = (" ".join("".join(b).split()) for b in blocks[first:last])
    return "\n".join(line for line in lines if line)


def fit_weights(pages: DataFrame, *, id_col: str = "page_id", html_col: str = "html",
                sample_pages: int = SAMPLE_PAGES) -> dict[str, float]:
    """Log-odds of words and tags to be inside a marked article.

    Learns from at most ``sample_pages`` pages that mark one; without any, all tags cost
    the same.
    """
    marked = pages.where(F.col(html_col).rlike("(?i)<(article|main)[ >]"))
    # Only ids are sorted; the sample's pages stay where they are read.
    chosen = marked.select(F.col(id_col).alias("chosen")).orderBy(F.xxhash64("chosen"), "chosen").limit(sample_pages)
    sample = marked.join(F.broadcast(chosen), F.col(id_col).eqNullSafe(F.col("chosen")), "left_semi").select(
        F.col(html_col).alias("html"))
    counts = (sample.mapInArrow(_count, "token string, inside long, outside long").groupBy("token")
              .agg(F.sum("inside").alias("inside"), F.sum("outside").alias("outside"))
              .orderBy(F.desc(F.col("inside") + F.col("outside")), "token").limit(KNOWN_TAGS).collect())
    odds = {r["token"]: math.log((r["inside"] + 1) / (r["outside"] + 1)) for r in counts}
    weights = {tag: min(-0.02, max(-6.0, value)) for tag, value in odds.items()}
    return weights | {"": min(3.0, max(0.5, odds.get("", 1.0))), "?": -1.0}


def extract_text(pages: DataFrame, weights: dict[str, float], *, id_col: str = "page_id",
                 html_col: str = "html") -> DataFrame:
    """The id and the main ``text`` of every row; null and empty pages have an empty one."""
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(html_col).alias("html"))

    def run(batches):
        for batch in batches:
            texts = [main_text(page.as_py(), weights) for page in batch["html"]]
            yield pa.RecordBatch.from_arrays([batch["page_id"], pa.array(texts, pa.string())], ["page_id", "text"])

    kind = rows.schema["page_id"].dataType.simpleString()
    return rows.mapInArrow(run, f"page_id {kind}, text string").withColumnRenamed("page_id", id_col)


def _count(batches):
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for page in batch["html"].to_pylist():
            for name, text, article, _ in page_tokens(page):
                counts[bool(article)][name or ""] += 1 if name else len(text.split())
        names = sorted(counts[True] | counts[False])
        yield pa.RecordBatch.from_arrays(
            [pa.array(names, pa.string())] + [pa.array([counts[side][n] for n in names], pa.int64())
                                              for side in (True, False)], ["token", "inside", "outside"])
