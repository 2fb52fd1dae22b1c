"""Cut a web page into its text blocks and the branches that hold them."""

from __future__ import annotations

import re
from html import unescape
from typing import NamedTuple

import xxhash

_TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|([^<]+)|<""", re.S)
_NAMES = re.compile(r"""(?:^|\s)(class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|$)|display\s*:\s*none|aria-hidden\s*=\s*["']?true""", re.I)

RAW = {"script", "style", "textarea", "title", "xmp", "iframe", "noembed", "noframes"}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
             "strong sub sup time tt u var wbr br".split())
ENDS_PARAGRAPH = set("address article aside blockquote center details dialog div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header "
                     "hr main menu nav ol p pre section table ul".split())
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
HOLDS = {"li": {"ul", "ol", "menu"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}, "option": {"select"}}

# Elements and names that mark what surrounds an article. Forms, headers and names do so only where the article is elsewhere.
ASIDE = set("nav footer aside noscript template button select dialog menu head svg object".split())
# A name counts at its end or before words for a box or list: "cookie-notice" and "share-buttons" do, "notice-period" and "share-price" don't.
ASIDE_NAMES = re.compile(r"""(?:^|[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|sidebar|menu|nav|navbar|navigation|footer|contentinfo|complementary
    |cookies?|consent|gdpr|notice|notices|alert|popup|modal|dialog|newsletter|subscribe|signup|login|search|comments?|commentlist|disqus|replies|respond
    |share|sharing|social|related|recommend\w*|breadcrumbs?|pagination|pager|toolbar|widget|copyright)
    (?:[_-]+(?:\d+|areas?|articles?|banner|bars?|blocks?|box(?:es)?|btns?|buttons?|container|content|feed|forms?|icons?|inner|items?|left|links?|lists?|main
    |overlay|panel|posts?|primary|right|row|secondary|sections?|slots?|stories|text|threads?|top|bottom|units?|widgets?|wrap(?:per)?))*(?:$|\s)""", re.X | re.I)
HEADER_NAMES = re.compile(r"(?:^|[\s_-])(?:header|banner|masthead)(?:$|[\s_-])", re.I)


class Branch(NamedTuple):
    key: int  # of the style: tags and class names from the root down
    parent: int
    aside: bool
    article: bool
    whole: bool  # holds the whole page
    children: list  # styles of the children, runs of equal ones as one


class Page(NamedTuple):
    branches: list[Branch]
    blocks: list[tuple[int, str]]  # branch and text, in page order


def _asides(branches: list[Branch], named: set[int], runs: list[list[tuple[int, str]]]) -> list[bool]:
    """Which branches stand beside the article: those marked so far, and of ``named`` those that hold neither it nor most of the text."""
    own = [0] * len(branches)
    for branch, text in (piece for run in runs for piece in run):
        own[branch] += len(text.strip())
    below = list(own)
    for i in range(len(branches) - 1, 0, -1):
        below[branches[i].parent] += below[i]

    def inherited(named: set[int]) -> list[bool]:
        out = [False] * len(branches)
        for i, branch in enumerate(branches[1:], 1):
            out[i] = branch.aside or i in named or out[branch.parent]
        return out

    aside = inherited(named)
    articles = [i for i, b in enumerate(branches) if b.article and not b.aside and below[i]]
    if articles and all(aside[i] for i in articles):
        at = article = max(articles, key=below.__getitem__)  # of equal ones the outermost
        holders = {at}
        while at > 0:
            at = branches[at].parent
            holders.add(at)
        others = sum(size for size, out in zip(own, inherited(named - holders | {article})) if not out)
        if below[article] > others:  # else it is a teaser beside the text
            named = named - holders
    return inherited({i for i in named if 2 * below[i] <= below[0]})


def parse_page(html: str) -> Page:
    """Build the tree as browsers do for unclosed and misnested tags; markup in scripts, styles and comments is no text."""
    branches, named = [Branch(0, -1, False, False, True, [])], set()
    stack, runs, at = [("", 0)], [[]], 0  # each run has the pieces of one block
    while match := _TOKEN.match(html, at):
        at = match.end()
        ending, tag, attributes, text = match.groups()
        if text is not None or tag is None and match[0] == "<":
            if not branches[stack[-1][1]].aside:
                runs[-1].append((stack[-1][1], unescape(match[0]) if "&" in match[0] else match[0]))
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag not in INLINE:
            if runs[-1]:
                runs.append([])
        elif tag == "br":
            runs[-1].append((stack[-1][1], "\n"))
        if ending:
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] == tag:
                    del stack[depth:]
                    break
                if tag in INLINE and stack[depth][0] not in INLINE:
                    break
            continue
        if tag in ENDS_PARAGRAPH or tag in CLOSES:
            closes, holds = CLOSES.get(tag, {"p"}), HOLDS.get(tag, {"table", "td", "th", "button"})
            for depth in range(len(stack) - 1, 0, -1):
                if stack[depth][0] in holds:
                    break
                if stack[depth][0] in closes:
                    del stack[depth:]
                    if tag != "tr":
                        break
        if tag in RAW:
            end = re.compile(rf"</{tag}\b[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
            continue
        if tag in VOID:
            continue
        parent = stack[-1][1]
        above = branches[parent]
        names = " ".join(a or b or c for _, a, b, c in _NAMES.findall(attributes)) if attributes else ""
        article = above.article or tag in ("article", "main") or names == "main"
        whole = tag in ("html", "body")
        aside = above.aside or not whole and (tag in ASIDE or bool(attributes and _HIDDEN.search(attributes)))
        if not whole and (tag == "form" or names and ASIDE_NAMES.search(names)
                          or not article and (tag == "header" or names and HEADER_NAMES.search(names))):
            named.add(len(branches))
        style = hash_text(f"{tag} {names}")
        if above.children[-1:] != [style]:
            above.children.append(style)
        branches.append(Branch(hash_text(f"{above.key} {style}"), parent, aside, article, whole, []))
        stack.append((tag, len(branches) - 1))
    aside, blocks = _asides(branches, named, runs), []
    for run in runs:
        pieces = [piece for piece in run if not aside[piece[0]]]
        text = " ".join("".join(text for _, text in pieces).split())
        if text:
            blocks.append((pieces[0][0], text))
    return Page([b if b.aside == out else b._replace(aside=out) for b, out in zip(branches, aside)], blocks)


def hash_text(text: str) -> int:
    """A 63-bit hash that is the same in every process."""
    return xxhash.xxh3_64_intdigest(text.encode("utf-8", "replace")) >> 1
