"""Parse HTML into text blocks, each associated with its path of block-level ancestor tags."""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

# HTML elements, grouped by how they affect text flow.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p"}
BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = "script style title textarea noscript noframes iframe template".split()

# Maps a start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS["tr"] = {"tr", "td", "th"}

# Tags and class, id or role keywords that indicate boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header label menu nav object select svg video".split()
)
HEADER_WORDS = frozenset("banner header masthead topbar".split())
LAYOUT_WORDS = frozenset(
    "footer form header masthead menu nav navbar navigation sidebar toolbar topbar".split()
)
ADVERT_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts promo sponsor sponsored".split()
)
CALL_TO_ACTION_WORDS = frozenset(
    "consent cookie cookies gdpr newsletter share sharing signup social subscribe".split()
)
WIDGET_WORDS = (
    ADVERT_WORDS
    | CALL_TO_ACTION_WORDS
    | frozenset(
        "alert banner breadcrumb breadcrumbs comment comments complementary contentinfo copyright dialog disclaimer "
        "discussion login modal notice pager pagination popup recommended related replies reply respond search "
        "widget".split()
    )
)
ARTICLE_WORDS = frozenset("article entry post story".split())

# Patterns for comment section headings and for the byline (name or date) that starts a post.
_COMMENTS_HEADING = re.compile(
    r"(?:\d+ |no )?(?:readers?'? |user )?comments(?: ?\(\d+\))?:?|\d+ (?:comment|reply|replies|responses?):?"
    r"|(?:leave|add|post) a (?:comment|reply):?",
    re.IGNORECASE,
)
_BYLINE = re.compile(r".{0,59}[^.!?。]")

_ATTRIBUTES = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*"""
_MARKUP = re.compile(
    rf"<(?:!--(?:-?>|.*?(?:-->|\Z))|(?P<raw>{'|'.join(RAW_TEXT_TAGS)})(?=[\s/>]).*?(?:</(?P=raw)\s*>|\Z)"
    rf"|(?P<end>/?)(?P<tag>[a-z][^\s/>]*)(?P<attributes>{_ATTRIBUTES})>?|[!?/][^>]*>?)",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_STATE_CLASS = re.compile(r"\b(?:has|with|without|no|category|tag)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class TagPath:
    """A tag path from the root, shared by elements with the same parent path, tag and class."""

    def __init__(self, parent: "TagPath | None", tag: str, words: frozenset[str]):
        self.parent = parent
        self.tag = tag
        self.words = words
        self.is_named_box = tag == "div" and bool(words)
        self.is_article = tag == "article" or bool(
            words & {"articlebody", "role=article"}
        )
        self.is_main = self.is_article or tag == "main" or "role=main" in words
        self.in_article = parent is not None and (
            parent.in_article or parent.is_article
        )

        # Number of elements on this path that look like user comments: a byline followed by sentences.
        self.signed_elements = 0
        self.in_layout = self.in_insert = self.is_article_text = self.heads_article = (
            False
        )
        if parent is not None:
            self.classify()

    def classify(self, is_wrapper: bool = False) -> None:
        """Set the boilerplate flags from the parent, tag and attribute keywords. A wrapper's keywords are ignored."""
        parent = self.parent
        tag = self.tag
        words = frozenset() if is_wrapper else self.words
        is_layout = tag == "form" and not is_wrapper or bool(words & LAYOUT_WORDS)
        is_widget = (
            tag in BOILERPLATE_TAGS
            and tag != "form"
            or bool(words & WIDGET_WORDS)
            or "hidden" in self.words
        )

        # Layout keywords also appear on page-level wrappers, so a nested main element resets the flag.
        self.in_layout = not self.is_main and (is_layout or parent.in_layout)
        self.in_insert = tag != "main" and (is_widget or parent.in_insert)
        continues_article = self.is_article or (
            self.in_article and parent.is_article_text
        )
        self.is_article_text = continues_article and not (is_layout or is_widget)

        # An article header is boilerplate, except for its headline.
        in_article_context = (
            self.in_article
            or parent.is_main
            or bool((words | parent.words) & ARTICLE_WORDS)
        )
        self.heads_article = self.is_header and in_article_context
        if tag == "h1" and parent.heads_article:
            self.in_layout, self.in_insert = (
                parent.parent.in_layout,
                parent.parent.in_insert,
            )

    @property
    def is_header(self) -> bool:
        """Whether the path ends in a page or section header."""
        return self.tag == "header" or bool(self.words & HEADER_WORDS)

    @property
    def is_furniture(self) -> bool:
        """Whether the markup identifies everything under this path as boilerplate."""
        return self.in_layout or self.in_insert


class Block(NamedTuple):
    """The text between block-level tags, with its tag path and number of link characters."""

    path: TagPath
    text: str
    link_chars: int


class PageParser:
    """Single-pass HTML parser that tolerates missing and unmatched end tags. ``paths`` lists parents before children.

    Comment section subheadings are excluded from ``blocks``. The rest of the enclosing element is also excluded,
    unless the subheading directly follows the headline.
    """

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.paths = [TagPath(None, "body", frozenset())]
        self._known: dict[tuple, TagPath] = {}
        self._current = self.paths[0]
        self._open: Counter[str] = Counter()
        self._first_blocks: list[int] = []
        self._thread_depth: int | None = None
        self._story_has_begun = False
        self._pieces: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muted = 0

        position = 0
        for markup in _MARKUP.finditer(html):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            if markup["end"]:
                self._end_tag(markup["tag"].lower())
            elif markup["tag"]:
                self._start_tag(markup["tag"].lower(), markup["attributes"], position)
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._muted:
            self._pieces.append(_decode_entities(text))
            self._link_chars += len(self._pieces[-1].strip()) if self._in_link else 0

    def _end_block(self) -> None:
        if self._thread_depth is None and (
            text := " ".join("".join(self._pieces).split())
        ):
            self._add_block(
                Block(self._current, text, min(self._link_chars, len(text)))
            )
        self._pieces, self._link_chars = [], 0

    def _add_block(self, block: Block) -> None:
        is_headline = block.path.tag == "h1"
        if (
            is_headline
            or block.path.tag not in HEADING_TAGS
            or not _COMMENTS_HEADING.fullmatch(block.text)
        ):
            self.blocks.append(block)
            self._story_has_begun = not is_headline and (
                self._story_has_begun or not _BYLINE.fullmatch(block.text)
            )
        elif self._story_has_begun:
            self._thread_depth = len(self._first_blocks) - 1

    def _start_tag(self, tag: str, attributes: str, position: int) -> None:
        words = _extract_attribute_tokens(attributes) if attributes else frozenset()
        if tag in BLOCK_TAGS:
            while self._muted:
                self._close()
            self._end_block()
            while (
                self._current.tag in PARAGRAPH_TAGS
                or self._current.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._close()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "a":
            self._in_link = "href" in attributes.lower()

        if tag in VOID_TAGS or tag in ("html", "body"):
            return
        if tag not in BLOCK_TAGS:
            is_boilerplate = (
                tag in BOILERPLATE_TAGS
                or "hidden" in words
                or words & ADVERT_WORDS
                or words & CALL_TO_ACTION_WORDS
            )
            if attributes.endswith("/") or not is_boilerplate:
                return
            self._muted += 1

        # Key by position for articles, which are self-contained, and unnamed containers, which have no other identifier.
        needs_unique_path = tag == "article" or tag in ("div", "td") and not words
        path_key = (self._current, tag, words, position if needs_unique_path else None)
        if path_key not in self._known:
            self._known[path_key] = TagPath(self._current, tag, words)
            self.paths.append(self._known[path_key])
        self._current = self._known[path_key]
        self._open[tag] += 1
        self._first_blocks.append(len(self.blocks))

    def _end_tag(self, tag: str) -> None:
        if tag == "a" or tag in BLOCK_TAGS:
            self._in_link = False
        if self._open[tag]:
            while self._close() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._pieces.append(" ")

    def _close(self) -> str:
        tag = self._current.tag
        if tag in BLOCK_TAGS:
            self._end_block()
        else:
            self._muted -= 1
        self._current.signed_elements += self._is_signed(self._first_blocks.pop())
        if (
            self._thread_depth is not None
            and len(self._first_blocks) < self._thread_depth
        ):
            self._thread_depth = None
        self._current = self._current.parent
        self._open[tag] -= 1
        return tag

    def _is_signed(self, start_index: int) -> bool:
        leading_blocks = self.blocks[start_index : start_index + 3]
        if (
            len(leading_blocks) < 2
            or leading_blocks[0].path.tag in ("h1", "h2", "h3")
            or not _BYLINE.fullmatch(leading_blocks[0].text)
        ):
            return False
        return not all(_BYLINE.fullmatch(block.text) for block in leading_blocks)


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating overlong numeric references to eight digits to avoid Python's int parsing limit."""
    return unescape(
        _OVERLONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def _extract_attribute_tokens(attributes: str) -> frozenset[str]:
    """Return an element's class names and the words in its class, id and role, plus ``hidden`` if it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _STATE_CLASS.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    full_names = (
        f"{values.get('class', '')} {values.get('itemprop', '')}".lower().split()
    )
    tokens = {word.lower() for word in _NAME_WORD.findall(names)}.union(full_names)
    if "role" in values:
        tokens.add(f"role={values['role'].lower()}")
    if (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    ):
        tokens.add("hidden")
    return frozenset(tokens)
