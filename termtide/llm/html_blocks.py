"""Parse HTML into visible text blocks and regions classified by their markup."""

import re
from collections import Counter
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# Tags, ARIA roles and common class/id keywords, grouped by how they affect the enclosed text.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies footer masthead
    menu modal nav navbar navigation newsletter notice pagination popup promo related share sidebar social sponsor
    sponsored subscribe widget""".split()
)
# A boilerplate keyword is still conclusive when combined with these words. With any other word, it may describe
# a topic or state, as in "social-policy".
NEUTRAL_WORDS = frozenset(
    """area articles bar block body bottom box button buttons container content form global item items link links list
    main media page post posts primary reader secondary section site slot stories text thread top unit user wrap
    wrapper""".split()
)
# Classes with these prefixes describe the layout or topic, as in "has-sidebar" or "tag-cookies".
MODIFIER_CLASS_PREFIXES = ("has-", "no-", "with-", "tag-", "category-")
# Maps elements with optional end tags to the start tags that implicitly close them.
IMPLICITLY_CLOSED_BY = {
    "p": BLOCK_TAGS - {"br"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}
NAME_PART_PATTERN = re.compile(r"[a-z]+")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
ROOT_REGION = 0


class RegionType(IntEnum):
    NONE = 0
    FURNITURE = 1
    SUSPECT = 2
    MAIN = 3
    ARTICLE = 4


class PageOutline(NamedTuple):
    """The parent and type of each region (``ROOT_REGION`` first), and the region and link word count of each block."""

    parents: list[int]
    marks: list[RegionType]
    regions: list[int]
    link_words: list[int]

    def in_furniture(self) -> list[bool]:
        """Return whether each block is inside a definite boilerplate region."""
        in_boilerplate = [False]
        for parent, region_type in zip(self.parents[1:], self.marks[1:]):
            in_boilerplate.append(
                in_boilerplate[parent] or region_type == RegionType.FURNITURE
            )
        return [in_boilerplate[region] for region in self.regions]


class _OpenElement(NamedTuple):
    """Parser state for an open element: its tag, nearest block element (possibly itself) and text context."""

    tag: str = ""
    block: str = ""
    region: int = ROOT_REGION
    text_region: int | None = ROOT_REGION
    in_content: bool = False
    visible: bool = True


def parse_page(html: str) -> tuple[list[str], PageOutline]:
    """Return the visible blocks in order, with entities decoded and whitespace collapsed, and the page outline."""
    parser = _BlockParser()
    # Browsers treat marked sections as comments, whereas HTMLParser raises on unknown ones.
    parser.feed(html.replace("<![", "<!-["))
    parser.close()
    parser.end_block()
    return parser.blocks, parser.outline


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.blocks: list[str] = []
        self.outline = PageOutline([ROOT_REGION], [RegionType.NONE], [], [])
        self._stack = [_OpenElement()]
        self._open = Counter()
        self._pieces: list[str] = []
        self._region, self._link_words = ROOT_REGION, 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
            while tag in IMPLICITLY_CLOSED_BY.get(
                enclosing := self._stack[-1].block, ()
            ):
                self.handle_endtag(enclosing)
        if tag not in VOID_TAGS:
            self._stack.append(self._enter(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_block()
        closed_tag = None
        while self._open[tag] and closed_tag != tag:
            closed_tag = self._stack.pop().tag
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if element.visible and element.text_region is not None:
            self._pieces.append(data)
            self._region = element.text_region
            self._link_words += len(data.split()) if self._open["a"] else 0

    def end_block(self) -> None:
        if words := "".join(self._pieces).split():
            self.blocks.append(" ".join(words))
            self.outline.regions.append(self._region)
            self.outline.link_words.append(self._link_words)
        self._pieces.clear()
        self._link_words = 0

    def _enter(self, tag: str, attributes: dict[str, str | None]) -> _OpenElement:
        _, block, region, text_region, in_content, visible = self._stack[-1]
        visible = visible and not _is_hidden(tag, attributes)
        for region_type in (
            _classify_element(tag, attributes, in_content) if visible else ()
        ):
            # Ancestors of a main element are only layout wrappers, so attach it to the root.
            self.outline.parents.append(
                ROOT_REGION
                if region_type == RegionType.MAIN and not in_content
                else region
            )
            self.outline.marks.append(region_type)
            region = len(self.outline.marks) - 1
            in_content = in_content or region_type >= RegionType.MAIN
            if region_type != RegionType.SUSPECT:
                # Drop inline boilerplate without splitting the surrounding text block.
                text_region = None if region_type == RegionType.FURNITURE else region
        if tag in BLOCK_TAGS:
            block, text_region = tag, region
        return _OpenElement(tag, block, region, text_region, in_content, visible)


def _is_hidden(tag: str, attributes: dict[str, str | None]) -> bool:
    if not attributes or tag in ("html", "body"):
        return tag in INVISIBLE_TAGS
    return (
        tag in INVISIBLE_TAGS
        or "hidden" in attributes
        or bool(HIDDEN_STYLE_PATTERN.search(attributes.get("style") or ""))
    )


def _classify_element(
    tag: str, attributes: dict[str, str | None], in_content: bool
) -> list[RegionType]:
    """Return the region types an element opens, outermost first. An article may also have a boilerplate class or id."""
    role = attributes.get("role")
    if tag == "main" or role == "main":
        return [RegionType.MAIN]
    # A header inside the content holds the headline, and a form outside the content may wrap the whole page.
    if (
        tag in BOILERPLATE_TAGS
        or role in BOILERPLATE_ROLES
        or tag == ("form" if in_content else "header")
    ):
        region_types = [RegionType.FURNITURE]
    else:
        types_from_names = (
            _classify_by_name(attributes, in_content)
            if attributes and tag not in ("html", "body")
            else []
        )
        region_types = sorted(
            types_from_names + [RegionType.SUSPECT] * (tag == "form")
        )[:1]
    return (
        [*region_types, RegionType.ARTICLE]
        if tag == "article" or role == "article"
        else region_types
    )


def _classify_by_name(
    attributes: dict[str, str | None], in_content: bool
) -> list[RegionType]:
    keywords = BOILERPLATE_WORDS if in_content else BOILERPLATE_WORDS | {"header"}
    names = (
        f"{attributes.get('class') or ''} {attributes.get('id') or ''}".lower().split()
    )
    word_sets = [
        set(NAME_PART_PATTERN.findall(name))
        for name in names
        if not name.startswith(MODIFIER_CLASS_PREFIXES)
    ]
    return [
        (
            RegionType.FURNITURE
            if words - keywords <= NEUTRAL_WORDS
            else RegionType.SUSPECT
        )
        for words in word_sets
        if words & keywords
    ]
