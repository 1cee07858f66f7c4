"""Main text of web pages: paragraphs score the elements around them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that never hold main text.
_APART = frozenset("script style noscript template head title nav footer aside button select textarea iframe object svg math canvas audio video menu dialog input".split())
_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar toolbar form".split())
#: What a head can hold; anything else ends it.
_IN_HEAD = frozenset("title meta link base style script noscript template".split())
#: Words in the class or id of parts around the main text.
_AROUND = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|adsense|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|sidebar|side|footer|masthead|header|cookies?|consent|gdpr|notices?|alert|popup|modal|overlay"
    r"|newsletter|subscri\w*|signup|login|share|sharing|social|related|recommend\w*|comments?|commentlist|replies|reply|respond|discussion|disqus|pagination|pager|toolbar|(?<!elementor-)widget|skip)(?=$|[\s_-]|\d)",
    re.I,
)
#: Those of them that readers wrote.
_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|commentlist|replies|reply|respond|discussion|disqus)(?=$|[\s_-]|\d)", re.I)
#: Which open elements a start tag ends.
_ENDS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}


class _Node:
    __slots__ = ("tag", "up", "parts", "apart", "hint", "score", "chars", "linked", "prose")

    def __init__(self, tag: str, up: _Node | None, apart: bool = False, hint: str = ""):
        self.tag, self.up, self.parts, self.apart, self.hint = tag, up, [], apart, hint
        self.score = self.chars = self.linked = self.prose = 0


class _Tree(HTMLParser):
    """Elements of a page, however badly it is closed."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.top = self.at = _Node("html", None)
        self.feed(html)
        self.close()

    def _leave(self, tags: tuple[str, ...], walls: tuple[str, ...]) -> None:
        node = self.at
        while node.up and node.tag not in walls:
            if node.tag in tags:
                self.at = node.up
                return
            node = node.up

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or (self.at.tag == "head" and tag not in _IN_HEAD):
            self._leave(("head",), ())
        if tag in ("html", "body"):
            return
        if tag not in _INLINE and tag not in _VOID:
            self._leave(("p",), ("table", "td", "th", "button", "object"))
        if tag in _ENDS:
            self._leave(_ENDS[tag], ("table",) if tag in ("tr", "td", "th") else ("ul", "ol", "dl", "select"))
        a = {k: v or "" for k, v in attrs}
        hint = f"{a.get('class', '')} {a.get('id', '')}"
        hidden = "hidden" in a or a.get("aria-hidden") == "true" or "display:none" in a.get("style", "").replace(" ", "")
        node = _Node(tag, self.at, tag in _APART or hidden or a.get("role") in _ROLES, hint)
        self.at.parts.append(node)
        if tag not in _VOID:
            self.at = node

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if self.at.tag == tag and tag not in _VOID and tag in ("svg", "script", "iframe"):
            self.at = self.at.up

    def handle_endtag(self, tag: str) -> None:
        self._leave((tag,), () if tag not in _INLINE else ("td", "th", "article", "div", "section"))

    def handle_data(self, data: str) -> None:
        if self.at.tag == "head" and data.strip():
            self.at = self.at.up
        self.at.parts.append(data)


def _weigh(top: _Node) -> None:
    """Let each element know how much unlinked paragraph text it holds, without parts set apart so far."""
    order, waiting = [], [top]
    while waiting:
        at = waiting.pop()
        order.append(at)
        waiting += [p for p in at.parts if not isinstance(p, str) and not p.apart]
    loose: dict[_Node, int] = {}
    for at in reversed(order):
        own = at.prose = 0
        for p in at.parts:
            if isinstance(p, str):
                own += len(p.strip())
            elif not p.apart:
                at.prose += p.prose
                own += loose.get(p, 0)
        if at.tag in _INLINE:
            loose[at] = 0 if at.tag == "a" else own
        elif at.tag in ("p", "pre", "blockquote") or own > 80:
            at.prose += own


def _holds_main_text(node: _Node, top: _Node) -> bool:
    """Whether an element has most of the page's paragraph text; reader comments may have that too, but not the title."""
    if 2 * node.prose <= top.prose:
        return False
    if not _READERS.search(node.hint):
        return True
    waiting = [node]
    while waiting:
        at = waiting.pop()
        if at.tag == "h1":
            return True
        waiting += [p for p in at.parts if not isinstance(p, str) and not p.apart]
    return False


def _around(node: _Node, top: _Node) -> bool:
    """Whether an element stands around the main text and not in it."""
    if node.apart:
        return True
    if node.tag == "header":
        up = node.up
        while up and up.tag not in ("article", "main"):
            up = up.up
        return up is None
    return node.tag not in ("article", "main", "html") and (node.tag == "form" or bool(_AROUND.search(node.hint))) and not _holds_main_text(node, top)


def _measure(node: _Node, in_link: bool = False) -> None:
    """Sum text lengths, and let each element with text of its own pass points to its ancestors."""
    waiting = [(node, in_link, False)]
    while waiting:
        at, link, done = waiting.pop()
        if done:
            own = [p for p in at.parts if isinstance(p, str) or (p.tag in _INLINE and not p.apart)]
            for p in at.parts:
                if isinstance(p, str):
                    n = len(" ".join(p.split()))
                    at.chars, at.linked = at.chars + n, at.linked + n * link
                elif not p.apart:
                    at.chars, at.linked = at.chars + p.chars, at.linked + p.linked
            if at.tag not in _INLINE and own:
                text = "".join(p if isinstance(p, str) else "".join(_text(p)) for p in own)
                if n := len(" ".join(text.split())):
                    points, share, up = 1 + text.count(",") + min(n / 100, 3), 1.0, at if at.tag not in ("p", "pre", "td", "blockquote", "li") else at.up
                    points *= 1 - at.linked / max(at.chars, 1)
                    while up and share > 0.1:
                        up.score += points * share
                        up, share = up.up, share / 2
            continue
        at.apart = at.apart or _around(at, node)
        if at.apart:
            continue
        waiting.append((at, link or at.tag == "a", True))
        waiting += [(p, link or at.tag == "a", False) for p in at.parts if not isinstance(p, str)]


def _text(node: _Node) -> list[str]:
    """Text below an element in page order, with a line end at the bounds of blocks."""
    out, waiting = [], [node]
    while waiting:
        at = waiting.pop()
        if isinstance(at, str):
            out.append(at)
        elif not at.apart:
            bound = "" if at.tag in _INLINE else "\n"
            out.append(bound)
            waiting += [bound, *reversed(at.parts)]
    return out


def _is_menu(node: _Node) -> bool:
    """Whether a block is a list of links and has next to no other text."""
    if node.apart or node.prose or not node.chars or node.linked < 0.9 * node.chars or node.tag in _INLINE or re.fullmatch("p|h[1-6]", node.tag):
        return False
    links, waiting = 0, [node]
    while waiting:
        at = waiting.pop()
        links += at.tag == "a"
        waiting += [p for p in at.parts if not isinstance(p, str) and not p.apart]
    return links > 2


def main_text(html: str | None) -> str:
    """The main text of a page: blocks in page order, joined by a space, white space reduced to one space.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are left out. A form, or an element that only
    its class or id marks as one of these, stays if it holds most of the page's paragraph text, as it is a wrapper then. In the rest every block
    of text passes points for its length and commas to the elements around it, less for linked text. If the element
    with the most points stands in an article, the whole article is kept. Else everything is kept in the lowest element around it that
    holds nearly all paragraph text, but for lists of links beside it. Null, empty or text-free pages give an empty text.
    """
    if not html:
        return ""
    top = _Tree(html).top
    _weigh(top)
    _measure(top)
    best, waiting = top, [top]
    while waiting:
        at = waiting.pop()
        if at.score * (1 - at.linked / max(at.chars, 1)) > best.score * (1 - best.linked / max(best.chars, 1)):
            best = at
        waiting += [p for p in at.parts if not isinstance(p, str) and not p.apart and p.tag not in _INLINE]
    up = best
    while up and up.tag not in ("article", "main"):
        up = up.up
    if not up:
        _weigh(top)
        up = best
        while up.up and (up is best or up.prose < 0.9 * top.prose):
            for p in up.up.parts:
                if not isinstance(p, str) and p is not up and _is_menu(p):
                    p.apart = True
            up = up.up
    return " ".join("".join(_text(up)).split())


def extract_pages(pages: DataFrame, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns keep of every page row, text (see main_text()) and n_chars, its code points. Other columns are dropped."""

    def extract(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            part["text"] = [main_text(h) for h in part.pop("_html")]
            part["n_chars"] = part["text"].str.len().astype("int64")
            yield part

    source = pages.select(*keep, F.col(html_col).alias("_html"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in source.schema.fields[:-1])
    return source.mapInPandas(extract, f"{kinds}, text string, n_chars long")
