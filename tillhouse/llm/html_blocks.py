"""Parse a web page into blocks of visible text, each with its tag path."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import pairwise, takewhile
from typing import NamedTuple

# Elements grouped by their role in the HTML standard.
_INLINE_TAGS = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span"
    " strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = set("area base col embed hr input link meta param source track".split())
_NON_CONTENT_TAGS = "script style title textarea noscript iframe noframes xmp".split()
_OPTIONAL_WRAPPER_TAGS = {"html", "head", "body", "tbody"}
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLIED_END_TAGS |= {"tr": {"td", "th", "tr"}, "option": {"option"}}

# Tags and class, id or role keywords that identify boilerplate around an article.
_BOILERPLATE_TAGS = set(
    "nav aside footer form menu dialog button select label svg template".split()
)
_AD_KEYWORDS = set(
    "ad ads advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | set(
    "banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie cookies"
    " copyright foot footer gdpr masthead menu menubar modal nav navbar navigation newsletter notice pager"
    " pagination popup related replies reply share sharing sidebar signup social subscribe toolbar topbar"
    " widget".split()
)
# Tokens after a qualifier, as in "has-sidebar" or "tag-cookies", do not describe the element itself.
_QUALIFIERS = set("and category has no tag with without".split())
_ARTICLE_TAGS = {"article", "main"}

_MARKUP_PATTERN = re.compile(
    rf"""<!--.*?(?:-->|\Z)
      | <(?P<opaque>{"|".join(_NON_CONTENT_TAGS)})(?=[\s/>]).*?(?:</(?P=opaque)[^>]*+>?|\Z)
      | <(?P<closing>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
      | <[!?/][^>]*+>?
      | (?P<text>.[^<]*+)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_PAGE_END_TOKEN = _MARKUP_PATTERN.findall("</html>")[0]
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Split on camel case, but keep generated ids such as "1ad3f" as one token so they don't match "ad".
_NAME_TOKEN_PATTERN = re.compile(
    "(?<![A-Za-z0-9])[A-Za-z]*+[0-9]++[A-Za-z0-9]++|[A-Z]?[a-z]+|[A-Z]+(?![a-z])"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")


class _ElementAttributes(NamedTuple):
    """The name tokens, role and visibility parsed from an element's attributes."""

    names: tuple[str, ...]
    role: str
    is_hidden: bool


@dataclass(eq=False, repr=False)
class TagPath:
    """A path of block elements from the root, shared by elements with the same tags and classes at every level.

    ``furniture`` is the nearest boilerplate element on the path (menu, ad, comment, etc.), and ``furniture_depth``
    is the number of such elements. A nested article is treated as a comment. ``in_article`` covers both article
    and main elements, while ``in_story`` covers only articles. ``elements`` counts elements with this exact path.
    """

    tag: str = ""
    parent: "TagPath | None" = None
    depth: int = 0
    furniture: "TagPath | None" = None
    furniture_depth: int = 0
    in_article: bool = False
    in_story: bool = False
    elements: int = 0
    _children: dict[tuple, "TagPath"] = field(default_factory=dict)

    def child(self, tag: str, attributes: str) -> "TagPath":
        """Get or create the path for a child element and increment its element count."""
        if (key := (tag, _parse_attributes(attributes))) not in self._children:
            self._children[key] = self._extended(*key)
        self._children[key].elements += 1
        return self._children[key]

    def ancestors(self) -> Iterator["TagPath"]:
        """Yield ancestor paths from the parent up to the root."""
        path = self
        while path := path.parent:
            yield path

    def _extended(self, tag: str, parsed_attrs: _ElementAttributes) -> "TagPath":
        in_article = (
            self.in_article
            or tag in _ARTICLE_TAGS
            or parsed_attrs.role in _ARTICLE_TAGS
        )
        in_story = self.in_story or tag == "article"
        child = TagPath(
            tag,
            self,
            self.depth + 1,
            self.furniture,
            self.furniture_depth,
            in_article,
            in_story,
        )
        is_boilerplate = (
            tag in _BOILERPLATE_TAGS
            or not _BOILERPLATE_KEYWORDS.isdisjoint(parsed_attrs.names)
        )
        is_page_header = (
            tag == "header" or "header" in parsed_attrs.names
        ) and not in_article
        if (
            is_boilerplate
            or is_page_header
            or parsed_attrs.is_hidden
            or (tag == "article" and self.in_story)
        ):
            child.furniture, child.furniture_depth = child, self.furniture_depth + 1
        return child


class Block(NamedTuple):
    """A text block with character references decoded and whitespace collapsed.

    ``linked`` counts characters inside links. ``opens`` counts the enclosing elements whose first text is this block.
    """

    path: TagPath
    text: str
    linked: int
    opens: int


def parse_blocks(page: str) -> Iterator[Block]:
    """Yield non-empty blocks in document order, tolerating missing or unmatched end tags and truncated pages."""
    path = TagPath()
    open_tags = Counter()
    emitted_depth = 0
    parts, link_chars, in_link = [], 0, False
    for closing, tag, attributes, text in _iter_visible_markup(page):
        if text or tag == "br":
            parts.append(html.unescape(text or " "))
            link_chars += in_link * len(parts[-1].strip())
        elif tag == "a":
            in_link = not closing and "href" in attributes.lower()
        elif tag and tag not in _INLINE_TAGS:
            if block_text := " ".join("".join(parts).split()):
                yield Block(
                    path,
                    block_text,
                    min(link_chars, len(block_text)),
                    path.depth - emitted_depth,
                )
                emitted_depth = path.depth
            parts = []
            link_chars = 0
            in_link = in_link and not closing
            path = (
                _close_tag(path, tag, open_tags)
                if closing
                else _close_implied_tags(path, tag, open_tags)
            )
            emitted_depth = min(emitted_depth, path.depth)
            if not (
                closing
                or tag in _VOID_TAGS
                or tag in _OPTIONAL_WRAPPER_TAGS
                or attributes.endswith("/")
            ):
                open_tags[tag] += 1
                path = path.child(tag, attributes)


def _iter_visible_markup(page: str) -> Iterator[tuple[str, str, str, str]]:
    """Yield tags and text, skipping hidden or ad inline elements up to their end tag or the next block boundary."""
    skipped_tag, skip_depth = "", 0
    for _, closing, tag, attributes, text in [
        *_MARKUP_PATTERN.findall(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", page)),
        _PAGE_END_TOKEN,
    ]:
        tag = tag.lower()
        if skip_depth and (tag in _INLINE_TAGS or tag in ("", "br")):
            skip_depth += (tag == skipped_tag) * (-1 if closing else 1)
        elif (
            attributes
            and not closing
            and tag in _INLINE_TAGS
            and tag not in ("img", "wbr")
            and _is_hidden_or_ad(attributes)
        ):
            skipped_tag, skip_depth = tag, 1
        else:
            skip_depth = 0
            yield closing, tag, attributes, text


def _is_hidden_or_ad(attributes: str) -> bool:
    parsed_attrs = _parse_attributes(attributes)
    return not attributes.endswith("/") and (
        parsed_attrs.is_hidden or not _AD_KEYWORDS.isdisjoint(parsed_attrs.names)
    )


def _parse_attributes(attributes: str) -> _ElementAttributes:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    tokens = []
    for name in " ".join(
        values.get(attribute, "") for attribute in ("class", "id", "role")
    ).split():
        tokens += takewhile(
            lambda token: token not in _QUALIFIERS,
            map(str.lower, _NAME_TOKEN_PATTERN.findall(name)),
        )
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    compound_keywords = _BOILERPLATE_KEYWORDS.intersection(
        map("".join, pairwise(tokens))
    )
    return _ElementAttributes(
        (*tokens, *sorted(compound_keywords)), values.get("role", "").lower(), is_hidden
    )


def _close_implied_tags(path: TagPath, tag: str, open_tags: Counter) -> TagPath:
    while path.tag == "p" or path.tag in _IMPLIED_END_TAGS.get(tag, ()):
        path = _close_tag(path, path.tag, open_tags)
    return path


def _close_tag(path: TagPath, tag: str, open_tags: Counter) -> TagPath:
    remaining = max(open_tags[tag] - 1, 0)
    while open_tags[tag] > remaining:
        open_tags[path.tag] -= 1
        path = path.parent
    return path
