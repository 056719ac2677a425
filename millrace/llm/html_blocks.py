"""Parse an HTML page into text blocks, each with its tag path.

Inline elements do not extend a path, except that the path of a block of mostly link text ends in
`a`. A title's ancestors get their own paths, separate from siblings with the same tag and classes.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, replace

# HTML tags grouped by role.
_RAW_TEXT_TAGS = "script style title textarea noscript iframe xmp".split()
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = set(
    """a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s
    samp small span strike strong sub sup time tt u var""".split()
)
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header menu nav object select svg template
    video""".split()
)
_ROOT_CONTAINER_TAGS = {"html", "body", "main"}
_HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
PROSE_TAGS = set(
    """blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre table tbody td
    tfoot th thead tr ul""".split()
)
# Open elements that each start tag implicitly closes, in addition to `p`.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in a class, id or role that indicate boilerplate, and those that only describe layout.
_BOILERPLATE_KEYWORDS = set(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog foot footer gdpr header login masthead
    menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended
    related replies reply respond search share sharing side sidebar signup social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
_LAYOUT_KEYWORDS = {
    "has",
    "with",
    "without",
    "no",
    "and",
    "tag",
    "category",
    "open",
    "enabled",
}
# Headings that start a comment section or a list of related articles.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"[\d\W]*(?:(?:readers?'? )?comments?|replies|responses|leave a (?:comment|reply)|kommentare"
    r"|commentaires|comentarios|related(?: \w+)?|most read|you may also like)[\d\W]*",
    re.IGNORECASE,
)

# Unclosed comments, tags and raw text elements match to the end of input to avoid rescanning.
# A self-closing raw text element, as in XHTML, is treated as an ordinary tag.
_SELF_CLOSING_PATTERN = r"""(?:[^<>]*["'\s])?/>"""
_MARKUP_PATTERN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    rf"|<({'|'.join(_RAW_TEXT_TAGS)})(?![^\s/>]|{_SELF_CLOSING_PATTERN}).*?(?:</\1\s*>|\Z)"
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?"""
    r"|<[!?/][^>]*>?",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Decimal character references this long are invalid and can exceed Python's int conversion limit.
_OVERSIZED_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class TagPath:
    """Elements sharing a path of tags and classes from the root, with stats on their direct text."""

    parent: TagPath | None
    tag: str
    looks_like_furniture: bool = False
    # Tag of the innermost enclosing `article` or `main` element.
    region: str | None = None
    holds_title: bool = False
    elements: int = 0
    characters: int = 0
    link_characters: int = 0
    punctuation: int = 0


def _parse_attributes(text: str) -> dict[str, str]:
    return {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(text.lower())
    }


def _extract_element_hints(tag: str, attrs: dict[str, str]) -> tuple[str, bool]:
    """Return an element's class, id and role without serial numbers, and a boilerplate flag.

    Heading ids are ignored because they are usually slugs of the text and do not indicate a role.
    """
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attrs.get(name, "") for name in hint_attrs).split()
    word_sets = (set(re.findall("[a-z]+", name)) for name in names)
    is_hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or "display:none" in attrs.get("style", "").replace(" ", "")
    )
    has_boilerplate_name = any(
        words & _BOILERPLATE_KEYWORDS and not words & _LAYOUT_KEYWORDS
        for words in word_sets
    )
    return re.sub(r"\d\d+", "", " ".join(names)), is_hidden or has_boilerplate_name


def _is_bookmark_anchor(attrs: dict[str, str], parent_tag: str) -> bool:
    """Return whether an `a` element is a link target or a heading permalink."""
    if "href" in attrs:
        return (
            parent_tag in _HEADING_TAGS
            and attrs["href"].startswith("#")
            and attrs["href"] != "#"
        )
    return "name" in attrs or "id" in attrs


class ParsedPage:
    """A page parsed into tag `paths` (parents first) and (path, text) `blocks` in document order."""

    def __init__(self, markup: str) -> None:
        self.paths = [TagPath(None, "", holds_title=True, elements=1)]
        self.blocks: list[tuple[TagPath, str]] = []
        self._known: dict[tuple, TagPath] = {}
        self._open = [("", self.paths[0], False)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_characters = 0

        parts = _MARKUP_PATTERN.split(_OVERSIZED_CHAR_REF_PATTERN.sub("�", markup))
        self._add_text(parts[0])
        for slash, tag, raw_attrs, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            self._add_text(text)
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1][2]:
            self._pieces.append(html.unescape(text))
            if self._open_counts["a"]:
                self._link_characters += len(" ".join(self._pieces[-1].split()))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            path = self._open[-1][1]
            is_title = path.tag == "h1" and path.region
            if 2 * self._link_characters > len(text) and not is_title:
                path = self._path_to("a", "", False)
                path.link_characters += self._link_characters
            if path.tag in ("h2", "h3", "h4") and _APPENDIX_HEADING_PATTERN.fullmatch(
                text
            ):
                path = self._open_appendix(path)
            self.blocks.append((path, text))
        self._pieces, self._link_characters = [], 0

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _VOID_TAGS or (raw_attrs.endswith("/") and tag != "a"):
            self._add_text(" " if tag in ("br", "hr", "p", "div") else "")
            return
        attrs = _parse_attributes(raw_attrs)
        classes, has_boilerplate_hint = (
            _extract_element_hints(tag, attrs) if attrs else ("", False)
        )
        if (
            tag == "a"
            and not has_boilerplate_hint
            and _is_bookmark_anchor(attrs, self._open[-1][1].tag)
        ):
            return
        if tag in _INLINE_TAGS:
            _, path, skip_text = self._open[-1]
            self._open.append(
                (
                    tag,
                    path,
                    skip_text or has_boilerplate_hint and not self._open_counts["pre"],
                )
            )
        else:
            self._end_block()
            while (innermost_tag := self._open[-1][1].tag) in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end(innermost_tag)
            if tag == "h1":
                self._set_apart_for_title()
            self._open.append(
                (tag, self._path_to(tag, classes, has_boilerplate_hint), False)
            )
        self._open_counts[tag] += 1

    def _end(self, tag: str) -> None:
        if tag not in _INLINE_TAGS:
            self._end_block()
        if not self._open_counts[tag]:
            return
        while tag not in _INLINE_TAGS or self._open[-1][0] in _INLINE_TAGS:
            closed_tag = self._open.pop()[0]
            self._open_counts[closed_tag] -= 1
            if closed_tag == tag:
                return

    def _path_to(self, tag: str, classes: str, has_boilerplate_hint: bool) -> TagPath:
        parent = self._open[-1][1]
        key = (parent, tag, classes, has_boilerplate_hint)
        if key not in self._known or self._known[key].holds_title:
            looks_like_boilerplate = (
                has_boilerplate_hint or tag in _BOILERPLATE_TAGS
            ) and tag not in _ROOT_CONTAINER_TAGS
            region = tag if tag in ("article", "main") else parent.region
            self._known[key] = TagPath(parent, tag, looks_like_boilerplate, region)
            self.paths.append(self._known[key])
        self._known[key].elements += 1
        return self._known[key]

    def _set_apart(self, depth: int, **flags: bool) -> None:
        """Move open elements at `depth` or deeper to new paths not shared with earlier elements."""
        new_paths: dict[TagPath, TagPath] = {}
        for i, (tag, path, skip_text) in enumerate(self._open[depth:], depth):
            if path not in new_paths:
                parent = new_paths.get(path.parent, path.parent)
                new_paths[path] = replace(
                    path, parent=parent, elements=1, link_characters=0, **flags
                )
                self.paths.append(new_paths[path])
                path.elements -= 1
            self._open[i] = (tag, new_paths[path], skip_text)

    def _set_apart_for_title(self) -> None:
        depth = len(self._open)
        while not self._open[depth - 1][1].holds_title:
            depth -= 1
        while depth < len(self._open) and self._open[depth][1].elements == 1:
            self._open[depth][1].holds_title = True
            depth += 1
        self._set_apart(depth, holds_title=True)

    def _open_appendix(self, heading: TagPath) -> TagPath:
        """Mark the rest of the current heading's container as boilerplate."""
        depth = len(self._open)
        while depth > 1 and self._open[depth - 1][1] in (heading, heading.parent):
            depth -= 1
        if heading.parent.tag not in ("body", "html"):
            self._set_apart(depth, looks_like_furniture=True)
        return self._open[-1][1]
