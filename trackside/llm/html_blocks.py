"""Parse an HTML page into text blocks annotated with markup metadata.

The parser is lenient and single-pass. It does not validate: unclosed and stray tags never raise.
"""

import html
import re
from collections import Counter
from typing import NamedTuple

# Page regions inferred from markup, from boilerplate (FURNITURE) to the most specific content.
FURNITURE, UNMARKED, MAIN, ARTICLE = range(4)

# Elements whose content is never rendered as text.
_NON_RENDERED_TAGS = frozenset(
    "script style title noscript template textarea select iframe svg".split()
)
# Elements without an end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Elements that start and end a block.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Elements implicitly closed by the next sibling with the same tag.
_ITEM_TAGS = frozenset("dd dt li td th tr".split())
# Tag names and class, id and role keywords that identify each page region.
_BOILERPLATE_TAGS = frozenset("aside button dialog footer form header menu nav".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog foot footer header masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup promo related replies reply "
    "search share side sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
_MAIN_CONTENT_KEYWORDS = frozenset("content main".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)|[!?][^>]*>?
        |(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" and "tag-social" do not indicate an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class Block(NamedTuple):
    """A block of text and its markup context.

    ``markup`` lists the tags since the previous block, and ``shared_depth`` is the number of
    ancestor elements the two blocks have in common.
    """

    tag: str
    part: int
    words: list[str]
    is_links: bool
    markup: list[str]
    shared_depth: int


class _OpenElement(NamedTuple):
    """An open element and its nearest block-level ancestor, which may be the element itself."""

    tag: str
    part: int
    in_link: bool
    block_tag: str
    block_part: int


def parse_blocks(page: str) -> list[Block]:
    """Return the non-empty text blocks in document order, with character references decoded."""
    parser, position = _BlockParser(), 0
    while tag_match := _MARKUP_PATTERN.search(page, position):
        if tag_match.start() > position:
            parser.add_text(page[position : tag_match.start()])
        position = tag_match.end()
        closing_slash, tag, attributes = tag_match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag not in _NON_RENDERED_TAGS:
            parser.open(tag, attributes)
        elif not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_match.start() if end_match else len(page)
    parser.add_text(page[position:])
    parser.end_block()
    return parser.blocks


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("", UNMARKED, False, "", UNMARKED)]
        self._depths: Counter[str] = Counter()
        self._texts: list[str] = []
        self._has_plain_word = False
        self._markup: list[str] = []
        self._shared_depth = 0

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.part == FURNITURE != element.block_part:
            return
        if "&" in text:
            text = html.unescape(_OVERSIZED_CHARREF_PATTERN.sub("�", text))
        self._texts.append(text)
        if not (element.in_link or self._has_plain_word):
            self._has_plain_word = any(map(str.isalnum, text))

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
            self._leave("p")
            if tag in _ITEM_TAGS and self._stack[-1].block_tag == tag:
                self._leave(tag)
        elif tag == "br":
            self._texts.append(" ")
        self._markup.append(f"<{tag}>")
        if tag in _VOID_TAGS:
            return
        parent = self._stack[-1]
        region = _classify_page_region(tag, attributes, parent.part)
        block_context = (
            (tag, region)
            if tag in _BLOCK_TAGS
            else (parent.block_tag, parent.block_part)
        )
        self._stack.append(
            _OpenElement(tag, region, parent.in_link or tag == "a", *block_context)
        )
        self._depths[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        self._leave(tag)
        self._markup.append(f"</{tag}>")

    def end_block(self) -> None:
        if self._texts:
            if words := "".join(self._texts).split():
                element = self._stack[-1]
                is_link_only = not self._has_plain_word and any(
                    map(str.isalnum, "".join(words))
                )
                block_fields = (
                    element.block_tag,
                    element.block_part,
                    words,
                    is_link_only,
                )
                self.blocks.append(
                    Block(*block_fields, self._markup, self._shared_depth)
                )
                self._markup, self._shared_depth = [], len(self._stack)
            self._texts, self._has_plain_word = [], False

    def _leave(self, tag: str) -> None:
        """Close the innermost open ``tag``, if any, along with its unclosed descendants."""
        closed_tag = None if self._depths[tag] else tag
        while closed_tag != tag:
            closed_tag = self._stack[-1].tag
            if closed_tag in _BLOCK_TAGS:
                self.end_block()
            self._depths[self._stack.pop().tag] -= 1
            self._shared_depth = min(self._shared_depth, len(self._stack))


def _classify_page_region(tag: str, attributes: str, parent_region: int) -> int:
    """Return an element's page region based on its tag, attributes and parent's region."""
    keywords: set[str] = set()
    if attributes and tag not in ("html", "body"):
        for key, value in _ATTRIBUTE_PATTERN.findall(attributes):
            key = key.lower()
            if key in ("class", "id", "role", "itemprop"):
                keywords.update(
                    map(
                        str.lower,
                        _IDENTIFIER_WORD_PATTERN.findall(
                            _MODIFIER_CLASS_PATTERN.sub("", value)
                        ),
                    )
                )
            elif key == "hidden" or (
                key == "style" and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                return FURNITURE
    if tag == "main":
        return max(parent_region, MAIN)
    boilerplate_hints = keywords & _BOILERPLATE_KEYWORDS | {tag} & _BOILERPLATE_TAGS
    # A header inside an article contains the title, so it is not boilerplate.
    if (
        parent_region == FURNITURE
        or boilerplate_hints - {"header"}
        or (boilerplate_hints and parent_region != ARTICLE)
    ):
        return FURNITURE
    if tag == "article" or keywords & _ARTICLE_KEYWORDS:
        return ARTICLE
    return (
        max(parent_region, MAIN) if keywords & _MAIN_CONTENT_KEYWORDS else parent_region
    )
