"""CSS selectors over a page's markup, answered in one pass that builds no tree.

A ``PageQuery`` holds all selectors that a page is asked. It reads the tags in
order and keeps only the names of the open elements and, for each selector, how
many of its parts the open elements have matched. That is enough to tell whether
the next element is a match; only matches, and the texts inside those whose text
is wanted, are kept. The time is linear in the page's length, for malformed pages
too.

Markup is read the way browsers do for the cases shop pages need:

* void elements (``input``, ``img`` ...) never hold children;
* an end tag closes every element opened after its match; an end tag with no
  open match is ignored, so unclosed elements end with their parent;
* ``li``, ``option``, ``dt``/``dd`` close an open sibling of their kind, and a
  block element closes an open ``p``;
* a quote belongs to an attribute value only right after ``=``;
* a page cut off inside a tag or comment ends there; a page cut off inside a
  script keeps the script text that arrived;
* what is inside ``script``, ``style`` and ``template`` is not markup, and is no
  element's text;
* entities in text and attribute values are decoded.

Selectors support the forms the shops need: ``tag``, ``.class``, ``#id``,
``[attr]``, ``[attr=value]``, compounds of these and the descendant combinator.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import chain

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose start closes an open <p> (the HTML parsing spec's list, abridged).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
#: Start tag -> the open elements that it closes, and those that protect them (None: any other).
IMPLIED_END = {
    **{tag: (("p",), ("button", "div", "section", "article", "main", "body", "td", "th", "li")) for tag in CLOSES_P},
    "li": (("li",), ("ul", "ol")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), None),
    "optgroup": (("option", "optgroup"), None),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+"""
#: One piece of markup: (1-3) a raw element's name, attributes and content, (4, 5)
#: a start tag's name and attributes, (6) an end tag's name; comments,
#: declarations and whatever the page's end cuts off have no group.
TAG = re.compile(
    rf"""<(?:((?i:script|style|template))(?=[\s/>])({_ATTRIBUTES})>((?:[^<]++|<(?!/(?i:\1)[\s/>]))*+)(?:</[^>]*+>)?+"""
    rf"""|([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>"""
    r"""|/([a-zA-Z][^\s/>]*+)[^>]*+>"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|[!?/][^>]*+>"""
    r"""|[a-zA-Z!?/].*+)""", re.DOTALL)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*+)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|([^\s>]*+)))?+""")


def read_attributes(text: str) -> dict[str, str]:
    """Attributes of a start tag by lower-case name; of repeated names the first counts."""
    found: dict[str, str] = {}
    for name, double, single, bare in _ATTRIBUTE.findall(text):
        value = double or single or bare
        found.setdefault(name.lower(), unescape(value) if "&" in value else value)
    return found


class Element:
    """A match: its attributes, its place in the page and, if wanted, its text."""

    __slots__ = ("start", "end", "attrs", "read", "_texts", "_first", "_last")

    def __init__(self, start: int, attrs: dict[str, str], texts: list[str], read: bool):
        self.start, self.end, self.attrs, self.read = start, start, attrs, read
        self._texts, self._first, self._last = texts, len(texts), len(texts)

    def close(self, end: int) -> None:
        self.end, self._last = end, len(self._texts)

    def hold(self, text: str, end: int) -> None:
        self.end, self._texts, self._first, self._last = end, [text], 0, 1

    def get(self, name: str) -> str | None:
        return self.attrs.get(name)

    def text(self) -> str:
        """Every text node stripped at both ends, joined with nothing; a script's text as it is."""
        return "".join(self._texts[self._first: self._last])

    def first_inside(self, matches: list[Element]) -> Element | None:
        """The first of some selector's matches that lies inside this element."""
        at = bisect_right(matches, self.start, key=lambda match: match.start)
        return matches[at] if at < len(matches) and matches[at].start < self.end else None


_PART = re.compile(
    r"""(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)|\.(?P<cls>[\w-]+)|\#(?P<id>[\w-]+)"""
    r"""|\[(?P<attr>[\w-]+)(?:=(?P<q>["']?)(?P<val>.*?)(?P=q))?\]"""
)


class Compound:
    """One part of a selector: what a single element must have."""

    __slots__ = ("tag", "classes", "attrs", "key")

    def __init__(self, text: str):
        self.tag: str | None = None
        self.classes: set[str] = set()
        self.attrs: list[tuple[str, str | None]] = []
        pos = 0
        while pos < len(text):
            part = _PART.match(text, pos)
            if not part:
                raise ValueError(f"unsupported selector: {text!r}")
            if part["tag"]:
                self.tag = part["tag"].lower()
            elif part["cls"]:
                self.classes.add(part["cls"])
            elif part["id"]:
                self.attrs.append(("id", part["id"]))
            else:
                self.attrs.append((part["attr"].lower(), part["val"]))
            pos = part.end()
        # An attribute that every match has; none for a bare tag.
        self.key = "class" if self.classes else self.attrs[0][0] if self.attrs else None

    def matches(self, tag: str, attrs: dict[str, str]) -> bool:
        if self.tag is not None and tag != self.tag:
            return False
        if self.classes and not self.classes.issubset(attrs.get("class", "").split()):
            return False
        return all(name in attrs and value in (None, attrs[name]) for name, value in self.attrs)


#: Start and end tags, and their effects in each state, that a query remembers.
KNOWN_TAGS = 20_000
#: Characters of a page that are cut at its tags at a time.
CHARACTERS_AT_ONCE = 1 << 16


def _cut_at_tags(page: str) -> Iterator[str]:
    """What follows each ``<`` of a page, up to the next one; few pieces of a long page are held at a time."""

    def pieces() -> Iterator[list[str]]:
        at = page.find("<")
        while at >= 0:
            following = page.find("<", at + CHARACTERS_AT_ONCE)
            yield page[at + 1: following if following >= 0 else len(page)].split("<")
            at = following

    return chain.from_iterable(pieces())


class PageQuery:
    """Selectors by name, to be answered together.

    ``elements`` are asked for their attributes only, ``texts`` for their text as well.

    The state is the number of parts of each selector that open elements match.
    What a start tag does in a state depends on its characters alone, and shops
    repeat the same tags, so the query remembers what it has met.
    """

    def __init__(self, elements: dict[str, str] | None = None, texts: dict[str, str] | None = None):
        wanted = {**(elements or {}), **(texts or {})}
        self.names, self.with_text = list(wanted), len(elements or {})
        self.selectors = [[Compound(part) for part in text.split()] for text in wanted.values()]
        self.tags: dict[str, tuple] = {}
        self.steps: dict[tuple[int, ...], dict[str, tuple]] = {}
        #: What can change a state: elements with these names, or with these attributes.
        self.waiting: dict[tuple[int, ...], tuple[set[str], set[str]]] = {}

    def _steps(self, state: tuple[int, ...]) -> dict[str, tuple]:
        if state not in self.steps:
            parts = [selector[done] for selector, done in zip(self.selectors, state)]
            self.waiting[state] = {part.tag for part in parts if part.key is None}, {part.key for part in parts if part.key}
            self.steps[state] = {}
        return self.steps[state]

    def _step(self, state: tuple[int, ...], name: str, attributes: str) -> tuple[list[int], dict[str, str], tuple[int, ...]]:
        """The numbers of the selectors that a start tag matches, its attributes, and the state inside it."""
        tags, keys = self.waiting[state]
        if name not in tags:
            lower = attributes.lower()
            if not any([key in lower for key in keys]):
                return [], {}, state
        attrs, matched, inside = read_attributes(attributes), [], list(state)
        for n, (selector, done) in enumerate(zip(self.selectors, state)):
            if selector[done].matches(name, attrs):
                if done == len(selector) - 1:
                    matched.append(n)
                else:
                    inside[n] += 1
        return matched, attrs, tuple(inside)

    def _forget(self) -> None:
        for known in (self.tags, *self.steps.values()):
            known.clear()

    def find(self, page: str | None) -> dict[str, list[Element]]:
        """The matches of each selector, in the order of the page."""
        [found] = self.find_in_parts(page, None)
        return found

    def find_in_parts(self, page: str | None, most: int | None) -> Iterator[dict[str, list[Element]]]:
        """What ``find`` returns, a part of the page at a time, so that a long page's matches aren't held together.

        A part ends after ``most`` matches of the first selector, as soon as no open
        element has to do with any selector: what lies inside a match is in its part."""
        page = page or ""
        if len(self.tags) + sum(map(len, self.steps.values())) > KNOWN_TAGS:
            self._forget()
        found: list[list[Element]] = [[] for _ in self.names]
        texts: list[str] = []
        # Names of the open elements, and where in that list each name stands.
        names: list[str] = []
        places: defaultdict[str, list[int]] = defaultdict(list)
        # Open elements that changed the state or matched: their place, the state before, their matches.
        changed: list[tuple[int, tuple[int, ...], list[Element]]] = []
        # Readers are the open matches whose text is wanted.
        state, readers = (0,) * len(self.names), 0
        tags, steps = self.tags, self._steps(state)

        def close(depth: int, at: int) -> None:
            nonlocal state, readers, steps
            while len(names) > depth:
                places[names.pop()].pop()
            while changed and changed[-1][0] >= depth:
                _, state, matches = changed.pop()
                for match in matches:
                    match.close(at)
                    readers -= match.read
                steps = self.steps[state]

        def end_implied(ended: tuple[str, ...], guards: tuple[str, ...] | None, at: int) -> None:
            if guards is None:
                while names and names[-1] in ended:
                    close(len(names) - 1, at)
                return
            guard = max([places[name][-1] for name in guards if places[name]], default=-1)
            open_at = [places[name][-1] for name in ended if places[name] and places[name][-1] > guard]
            if open_at:
                close(min(open_at), at)

        def read(text: str) -> None:
            text = (unescape(text) if "&" in text else text).strip()
            if text:
                texts.append(text)

        following, end = page.find("<"), 0
        for chunk in _cut_at_tags(page):
            start, following = following, following + len(chunk) + 1
            if start < end:
                continue  # inside a script, a comment or an attribute value
            tag, closed, _ = chunk.partition(">")
            tag_end, content, whole = start + len(tag) + 2, None, True
            named = tags.get(tag) if closed else None
            if named is None:
                piece = TAG.match(page, start)
                if piece is None:
                    continue  # a character of the text
                kind, whole, tag_end = piece.lastindex, piece.end() == tag_end, piece.end()
                if kind == 3:
                    named, content, whole = (piece[1].lower(), piece[2], None, False), piece[3], False
                elif kind == 5:
                    name = piece[4].lower()
                    named = name, piece[5], IMPLIED_END.get(name), name not in VOID_TAGS
                elif kind == 6:
                    named = piece[6].lower(), None, None, False
                if named and whole:
                    if len(tags) >= KNOWN_TAGS:
                        self._forget()
                    tags[tag] = named
            if readers and end < start:
                read(page[end:start])
            end = tag_end
            if named is None:
                continue
            name, attributes, implied, holds = named
            if attributes is None:
                at = places[name]
                if at:
                    if at[-1] == len(names) - 1 and (not changed or changed[-1][0] < at[-1]):
                        names.pop()
                        at.pop()
                    else:
                        close(at[-1], start)
                        if most is not None and not changed and len(found[0]) >= most:
                            yield dict(zip(self.names, found))
                            found, texts = [[] for _ in self.names], []
                continue
            if implied:
                for other in implied[0]:
                    if places[other]:
                        end_implied(*implied, start)
                        break
            step = steps.get(tag) if whole else None
            if step is None:
                step = self._step(state, name, attributes)
                if whole:
                    steps[tag] = step
            matched, attrs, inside = step
            if matched or inside != state:
                matches = []
                for n in matched:
                    match = Element(start, attrs, texts, n >= self.with_text)
                    found[n].append(match)
                    matches.append(match)
                    if content is not None:
                        match.hold(content, end)
                if holds:
                    changed.append((len(names), state, matches))
                    readers += sum([match.read for match in matches])
                    state, steps = inside, self._steps(inside)
            if holds:
                places[name].append(len(names))
                names.append(name)
        if readers and end < len(page):
            read(page[end:])
        close(0, len(page) + 1)
        yield dict(zip(self.names, found))
