"""Tokenize HTML pages into tags and text runs, with the features used to score each token."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from operator import attrgetter
from typing import NamedTuple

# Page zones. With article markup, tokens are inside (ARTICLE) or outside (AROUND) the article. Otherwise, the
# element with the most paragraph text and its matching siblings are DENSE, and the rest is PLAIN. FURNITURE is
# boilerplate identified by its markup, such as menus and ads.
ARTICLE = "article"
AROUND = "around"
DENSE = "dense"
PLAIN = "plain"
FURNITURE = "furniture"
_INSET = "inset"

PARAGRAPH_TAGS = frozenset("p h1 h2 h3 h4 h5 h6 pre blockquote".split())
INLINE_TAGS = frozenset(
    "abbr b br cite code em i mark q s small span strong sub sup u".split()
)
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    """address article aside body caption center dd details dialog div dl dt fieldset figcaption figure footer form
    header hgroup hr html li main menu nav ol section summary table tbody td tfoot th thead tr ul""".split()
)
_KNOWN_TAGS = BLOCK_TAGS | INLINE_TAGS | {"a", "img"}
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SIBLING_CLOSING_TAGS = frozenset("li dd dt td th tr option".split())
_BOILERPLATE_TAGS = frozenset(
    """aside audio button canvas dialog footer form head iframe label menu nav noscript object select svg template
    video""".split()
)
# Keywords in class names, ids and roles that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    """ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer gdpr masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo related replies reply search
    share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
_STATE_PREFIXES = frozenset("has no with without tag category".split())

# Score multiplier for containers of the text following the page title, used when selecting the dense element.
_TITLE_BONUS = 4

_MARKUP = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
      | (script|style|title|textarea)(?=[\s/>]).*?(?:</\1[^>]*>?|\Z)
      | (/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | [!?/][^>]*>?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z0-9]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_DECIMAL_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its markup classification and word counts."""

    name: str
    parent: Element | None
    block: Element | None = None
    attributes: str = ""
    declared: str = ""
    linked: bool = False
    in_article: bool = False
    in_main: bool = False
    furniture: bool = False
    words: int = 0
    prose: int = 0
    zone: str = PLAIN


class Token(NamedTuple):
    """Either a ``tag`` such as ``p`` or ``/p``, or a ``text`` run with its word count in ``words``."""

    element: Element
    tag: str
    text: str = ""
    words: int = 0

    def feature(self) -> tuple[str, str, str]:
        """Return the token's zone, kind and tag. Text tokens use the tag of their enclosing block."""
        element = self.element
        if self.tag:
            return (
                element.zone,
                "tag",
                self.tag if element.name in _KNOWN_TAGS else "other",
            )
        return element.zone, "link" if element.linked else "word", element.block.name

    def breaks_line(self) -> bool:
        """Return whether this token is a block boundary or line break."""
        return bool(self.tag) and (
            self.element.name in BLOCK_TAGS or self.element.name == "br"
        )


def _classify_start_tag(name: str, attributes: str, in_content: bool) -> str:
    """Classify a start tag as ``article``, ``furniture`` (boilerplate), ``hinted`` (likely boilerplate) or ``""``."""
    if name in _BOILERPLATE_TAGS or name == "header" and not in_content:
        return "hinted" if name == "form" else FURNITURE
    values = (
        {key.lower(): "".join(value) for key, *value in _ATTRIBUTE.findall(attributes)}
        if attributes
        else {}
    )
    if values and name not in ("html", "body", "main"):
        if "hidden" in values or _HIDDEN_STYLE.search(values.get("style", "")):
            return FURNITURE
        for label in " ".join(
            values.get(key, "") for key in ("class", "id", "role")
        ).split():
            parts = [
                part.lower().rstrip("0123456789") for part in _NAME_PART.findall(label)
            ]
            has_hint = (
                not _BOILERPLATE_NAMES.isdisjoint(parts)
                or parts[-1:] == ["header"]
                and not in_content
            )
            if has_hint and parts[0] not in _STATE_PREFIXES:
                return "hinted"
    return (
        ARTICLE
        if ARTICLE in (name, values.get("role"))
        or values.get("itemprop") == "articleBody"
        else ""
    )


class Page:
    """A page parsed into elements and tokens. Strips comments, scripts and styles, and tolerates missing end tags."""

    def __init__(self, html: str):
        root = Element("html", None)
        root.block = root
        self.elements, self._tokens = [root], []
        self._current, self._open = root, Counter()
        parts = _MARKUP.split(html)
        self._text(parts[0])
        for closing, name, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._close(name.lower())
            elif name:
                self._start(name.lower(), attributes)
            self._text(text)
        self._find_furniture()
        articles = [
            element
            for element in self.elements
            if element.declared == ARTICLE and not element.furniture
        ]
        self.article = max(articles, key=lambda element: element.prose, default=None)
        # An article with only a small fraction of the page's text is a teaser, so treat the page as unmarked.
        if self.article and 10 * self.article.prose < root.prose - 200:
            self.article = None

    def _text(self, text: str) -> None:
        if text:
            if "&" in text:
                text = unescape(_DECIMAL_CHAR_REFERENCE.sub(r"&#\1", text))
            self._tokens.append(Token(self._current, "", text, len(text.split())))

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS:
            self._close("p")
            self._close("head")
        if name in _SIBLING_CLOSING_TAGS and name in (
            self._current.name,
            self._current.block.name,
        ):
            self._close(name)
        parent = self._current
        element = Element(name, parent, parent.block, attributes)
        element.declared = _classify_start_tag(
            name, attributes, parent.in_article or parent.in_main
        )
        element.linked = parent.linked or name == "a"
        element.in_article = parent.in_article or element.declared == ARTICLE
        element.in_main = parent.in_main or name == "main"
        if name in BLOCK_TAGS:
            element.block = element
        self.elements.append(element)
        self._tokens.append(Token(element, name))
        if name not in _VOID_TAGS and not (
            attributes.endswith("/") and name not in _KNOWN_TAGS
        ):
            self._current = element
            self._open[name] += 1

    def _close(self, name: str) -> None:
        target_depth = self._open.get(name, 0) - 1
        while 0 <= target_depth < self._open[name]:
            element, self._current = self._current, self._current.parent
            self._open[element.name] -= 1
            self._tokens.append(Token(element, f"/{element.name}"))

    def totals(self, tokens: list[Token]) -> Counter:
        """Sum the word counts of the given tokens for each element, including its descendants."""
        word_counts = Counter()
        for token in tokens:
            if token.words:
                word_counts[token.element] += token.words
        for element in reversed(self.elements):
            if element in word_counts:
                word_counts[element.parent] += word_counts[element]
        return word_counts

    def _find_furniture(self) -> None:
        """Flag boilerplate elements and count the remaining words, ignoring boilerplate hints on content wrappers.

        A wrapper contains ``<main>``, or has most of the page's words and either the title or every paragraph.
        """
        all_words = self.totals(self._tokens)
        title_words = self.totals(
            [token for token in self._tokens if token.element.block.name == "h1"]
        )
        main_words = self.totals(
            [token for token in self._tokens if token.element.in_main]
        )
        paragraph_words = self.totals(
            [
                token
                for token in self._tokens
                if token.element.block.name in PARAGRAPH_TAGS
            ]
        )
        for element in self.elements[1:]:
            element.furniture = (
                element.parent.furniture or element.declared == FURNITURE
            )
            if element.declared == "hinted":
                wraps_main = element in main_words and not element.in_main
                wraps_text = (
                    element in title_words
                    or 0 < paragraph_words[element] == paragraph_words[None]
                )
                element.furniture |= not (
                    wraps_main
                    or wraps_text
                    and 2 * all_words[element] > all_words[None]
                )
        content_words = self.totals(
            [token for token in self._tokens if not token.element.furniture]
        )
        for element in self.elements:
            element.prose = content_words.get(element, 0)

    def _dense(self) -> set[Element]:
        scores = Counter()
        boosted = set()
        after_title = False
        blocks_with_br = {
            token.element.block for token in self._tokens if token.tag == "br"
        }
        for element, _, _, n_words in self._tokens:
            if n_words and not element.furniture and not element.linked:
                block = element.block
                container = (block.parent or block).block
                if block.name not in PARAGRAPH_TAGS and (
                    block in blocks_with_br or container.name in ("html", "body")
                ):
                    container = block
                scores[container] += n_words
                if after_title:
                    boosted.add(container)
                after_title = block.name == "h1" or after_title and block.name != "p"
        best = max(
            scores,
            key=lambda node: scores[node] * (_TITLE_BONUS if node in boosted else 1),
            default=None,
        )
        sibling_key = attrgetter("parent", "name", "attributes")
        if best is None or not (best.attributes or best.name == "section"):
            return {best}
        return {
            container
            for container in scores
            if sibling_key(container) == sibling_key(best)
        }

    def tokens(self, use_markup: bool = True) -> list[Token]:
        """Assign a zone to each element and return the tokens, excluding boilerplate nested in the content.

        If ``use_markup`` is false, article and ``<main>`` markup is ignored when assigning zones.
        """
        has_article = use_markup and self.article is not None
        content_roots, content_zone = (
            ({self.article}, ARTICLE) if has_article else (self._dense(), DENSE)
        )
        has_main = use_markup and any(
            element.name == "main" and element.prose for element in self.elements
        )
        for element in self.elements:
            in_content = (
                element in content_roots
                or element.parent is not None
                and element.parent.zone in (content_zone, _INSET)
            )
            if element.furniture:
                element.zone = _INSET if in_content else FURNITURE
            elif in_content and (has_article or element.in_main or not has_main):
                element.zone = content_zone
            else:
                element.zone = (
                    AROUND if has_article or has_main and not element.in_main else PLAIN
                )
        tokens = []
        for token in self._tokens:
            if token.element.zone != _INSET:
                tokens.append(token)
            elif token.breaks_line() and tokens and not tokens[-1].breaks_line():
                tokens.append(
                    Token(Element("br", token.element.parent, zone=content_zone), "br")
                )
        return tokens
