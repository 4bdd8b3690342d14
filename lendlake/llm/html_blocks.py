"""Segment a web page into text blocks annotated with features from the markup."""

import re
from collections import Counter
from collections.abc import Collection, Iterator
from enum import IntEnum
from html.parser import HTMLParser
from itertools import count, takewhile
from typing import NamedTuple


class Zone(IntEnum):
    """How strongly the enclosing markup indicates that a block is main content."""

    BOILERPLATE = 0
    UNMARKED = 1
    MAIN = 2
    ARTICLE = 3


class Block(NamedTuple):
    """Text between two block-level tags.

    `link_density` is the fraction of the text inside links. `heading` is the heading level: 1 for a
    title, or 0 for a non-heading. Siblings share a `parent`, which is 0 directly under the body.
    `article` identifies the enclosing article, if any, and `in_header` is true inside the content's
    own header. `names_page` is true for an <h1> whose text is a prefix of the page's <title>.
    """

    text: str
    link_density: float
    zone: Zone
    heading: int
    parent: int
    article: int = 0
    in_header: bool = False
    names_page: bool = False


_HEADINGS = {f"h{level}": level for level in range(1, 7)}
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BLOCK_TAGS = _BOILERPLATE_TAGS.union(
    _HEADINGS,
    """address article blockquote body caption center dd details div dl dt fieldset figcaption
    figure form hr legend li main ol p pre section summary table td th tr ul""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noscript script select style svg template textarea title
    video""".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())
# Words in a class, id or role that indicate boilerplate. Strong words count alongside any others.
# Weak words also occur in ordinary language, as in "market-share", so count only with layout words.
_STRONG_BOILERPLATE_WORDS = (
    """ads advert advertisement adverts breadcrumb breadcrumbs comment comments
    contentinfo cookie footer login masthead nav navbar newsletter pagination popup sidebar signup
    toolbar topbar""".split()
)
_WEAK_BOILERPLATE_WORDS = (
    """ad advertising banner complementary consent cookies copyright disclaimer foot
    header menu modal navigation notice promo recommended related replies reply share social sponsor
    sponsored subscribe widget""".split()
)
_LAYOUT_WORDS = (
    """area article articles bar block body bottom box btn button buttons col column
    container content entry form global icon icons inner item items left link links list main media
    outer page panel post posts primary right secondary section site slot stories text top unit wrap
    wrapper""".split()
)
_BOILERPLATE_WORD = (
    f"(?:{'|'.join(_STRONG_BOILERPLATE_WORDS + _WEAK_BOILERPLATE_WORDS)})"
)
_LAYOUT_WORD = f"(?:{'|'.join(_LAYOUT_WORDS)})"
# Matches names made only of boilerplate and layout words, even concatenated as in "commentlist".
_BOILERPLATE_NAME = re.compile(
    f"(?:{_LAYOUT_WORD} ?)*({_BOILERPLATE_WORD})(?: ?(?:{_LAYOUT_WORD}|{_BOILERPLATE_WORD}))*"
)
# Exact classes, ids and roles that usually mark a page's main content.
_CONTENT_NAMES = frozenset(
    """article article-body article-content content entry entry-content main main-content post
    post-body post-content story story-body""".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe the content rather than a page region.
_DESCRIPTIVE_NAME = re.compile(r"(?:category|has|no|tag|with)[-_]")
_NAME_WORD = re.compile(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*")
_DISPLAY_NONE = re.compile(r"display\s*:\s*none", re.IGNORECASE)
# Python rejects integer strings with thousands of digits. Truncating is safe because eight
# significant digits already exceed the maximum code point.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    block: str = ""
    zone: Zone = Zone.UNMARKED
    link: bool = False
    unseen: bool = False
    in_header: bool = False
    in_form: bool = False
    number: int = 0
    parent: int = 0
    article: int = 0


def iter_page_parses(html: str) -> Iterator[list[Block]]:
    """Yield up to two parses of a page, each a list of its visible blocks in document order.

    Character references are decoded and whitespace is collapsed. The first parse trusts every class
    name. The second is a lazy fallback that treats the ancestors of an <h1> as layout wrappers,
    since classes such as "sidebar-right" can wrap a whole page.
    """
    html = _LONG_CHAR_REFERENCE.sub(r"&#\1", html)
    # Browsers treat "<![" as the start of a comment, but some versions of HTMLParser raise on it.
    html = html.replace("<![", "<! [")
    parser = _BlockParser()
    yield parser.read(html)
    if parser.around_titles:
        yield _BlockParser(wrappers=parser.around_titles).read(html)


class _BlockParser(HTMLParser):
    """Extracts blocks using a stack of open elements, tolerating missing or unmatched end tags."""

    def __init__(self, wrappers: Collection[int] = ()):
        super().__init__(convert_charrefs=True)
        self.around_titles: set[int] = set()
        self._wrappers = wrappers
        self._blocks: list[Block] = []
        self._open = [_Element()]
        self._open_tags: Counter[str] = Counter()
        self._numbers = count(1)
        self._texts: list[str] = []
        self._link_chars = 0
        self._page_title = ""

    def read(self, html: str) -> list[Block]:
        self.feed(html)
        self.close()
        self.end_block()
        return self._blocks

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._close("p")
            if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].block == tag:
                self._close(tag)
        elif tag == "a":
            self._close("a")
        elif tag == "br":
            self._texts.append(" ")
        if tag not in _VOID_TAGS:
            node_id = next(self._numbers)
            is_wrapper = node_id in self._wrappers
            self._open.append(
                _make_child_element(
                    self._open[-1], tag, dict(attrs), node_id, is_wrapper
                )
            )
            self._open_tags[tag] += 1
        if tag == "h1":
            self._note_title()

    def handle_endtag(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._close(tag)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if element.tag == "title":
            self._page_title = self._page_title or " ".join(data.split())
        elif not element.unseen:
            self._texts.append(data)
            if element.link:
                self._link_chars += len(" ".join(data.split()))

    def end_block(self) -> None:
        if self._texts and (text := " ".join("".join(self._texts).split())):
            element = self._open[-1]
            heading = _HEADINGS.get(element.block, 0)
            zone = Zone.BOILERPLATE if element.in_form else element.zone
            link_density = self._link_chars / len(text)
            context = element.parent, element.article, element.in_header
            matches_page_title = heading == 1 and self._page_title.startswith(text)
            self._blocks.append(
                Block(text, link_density, zone, heading, *context, matches_page_title)
            )
        self._texts, self._link_chars = [], 0

    def _note_title(self) -> None:
        """Add open elements to `around_titles`, innermost first, stopping at one already added."""
        node_ids = (element.number for element in reversed(self._open))
        self.around_titles |= set(
            takewhile(lambda n: n not in self.around_titles, node_ids)
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag`, if any, along with its unclosed descendants."""
        while self._open_tags[tag]:
            if self._open[-1].tag in _BLOCK_TAGS:
                self.end_block()
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1
            if closed_tag == tag:
                break


def _make_child_element(
    parent: _Element,
    tag: str,
    attrs: dict[str, str | None],
    node_id: int,
    is_wrapper: bool,
) -> _Element:
    if tag in ("html", "body"):
        return parent._replace(tag=tag)
    names = []
    boilerplate_words = {tag} & _BOILERPLATE_TAGS
    in_link = parent.link
    is_hidden = parent.unseen
    if attrs:
        names = " ".join(
            attrs.get(name) or "" for name in ("class", "id", "role")
        ).split()
        if not is_wrapper:
            # The id of a section or heading is often a slug of its title.
            slug = attrs.get("id") if tag == "section" or tag in _HEADINGS else None
            for name in names:
                boilerplate_words.update(
                    _find_boilerplate_words(
                        name, loosely=tag in _BLOCK_TAGS and name != slug
                    )
                )
        is_hidden = (
            is_hidden
            or "hidden" in attrs
            or bool(_DISPLAY_NONE.search(attrs.get("style") or ""))
        )
        in_link = in_link or (tag == "a" and "href" in attrs)
    if tag not in _BLOCK_TAGS:
        # Inside preformatted text, classes such as "comment" are only syntax highlighting.
        is_hidden = (
            is_hidden
            or tag in _HIDDEN_TAGS
            or (bool(boilerplate_words) and parent.block != "pre")
        )
        return parent._replace(tag=tag, link=in_link, unseen=is_hidden)

    zone = parent.zone
    in_header = parent.in_header
    article_id = parent.article
    is_content = tag in ("article", "main") or not _CONTENT_NAMES.isdisjoint(names)
    # Treat a nested article as a comment on the enclosing article.
    is_comment = tag == "article" and article_id and not is_wrapper
    if tag == "main":
        zone = max(zone, Zone.MAIN)
    elif boilerplate_words == {"header"} and zone > Zone.UNMARKED:
        in_header = True
    elif boilerplate_words or is_comment or zone == Zone.BOILERPLATE:
        zone = Zone.BOILERPLATE
    elif tag == "article":
        zone, article_id = Zone.ARTICLE, node_id
    elif is_content:
        zone = max(zone, Zone.MAIN)
    # Some sites wrap the whole page in a form, so explicitly marked content inside one is kept.
    in_form = tag == "form" or (parent.in_form and not is_content)
    return _Element(
        tag,
        tag,
        zone,
        in_link,
        is_hidden,
        in_header,
        in_form,
        node_id,
        parent.number,
        article_id,
    )


def _find_boilerplate_words(name: str, loosely: bool) -> list[str]:
    """Return the words, if any, that mark a class, id or role as boilerplate."""
    if _DESCRIPTIVE_NAME.match(name):
        return []
    words = [word.lower() for word in _NAME_WORD.findall(name)]
    if match := _BOILERPLATE_NAME.fullmatch(" ".join(words)):
        return [match[1]]
    return [word for word in words if loosely and word in _STRONG_BOILERPLATE_WORDS]
