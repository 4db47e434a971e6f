"""An HTML tree with CSS selectors: the plain way to answer what a page query answers in one pass."""

from __future__ import annotations

import re
from html.parser import HTMLParser

VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose start closes an open <p> (the HTML parsing spec's list, abridged).
CLOSES_P = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hgroup hr main menu nav ol p pre section table ul".split()
)
# Text inside these never counts as element text.
NON_TEXT_TAGS = frozenset(("script", "style", "template"))


class Node:
    __slots__ = ("tag", "attrs", "children", "parent", "classes")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent
        cls = attrs.get("class")
        self.classes = frozenset(cls.split()) if cls else frozenset()

    def get(self, name: str):
        return self.attrs.get(name)

    def iter_elements(self):
        """Descendant elements in document order (self excluded)."""
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Node):
                    yield child
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()

    def text(self) -> str:
        """Every text node stripped at both ends, joined with nothing."""
        out: list[str] = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, Node):
                    if child.tag not in NON_TEXT_TAGS:
                        stack.append(iter(child.children))
                        break
                else:
                    s = child.strip()
                    if s:
                        out.append(s)
            else:
                stack.pop()
        return "".join(out)

    def raw_text(self) -> str:
        """Concatenated direct text children, unstripped (script bodies)."""
        return "".join(c for c in self.children if isinstance(c, str))

    def select(self, selector: "str | Selector") -> list["Node"]:
        sel = compile_selector(selector) if isinstance(selector, str) else selector
        return [el for el in self.iter_elements() if sel.matches(el)]

    def select_one(self, selector: "str | Selector") -> "Node | None":
        sel = compile_selector(selector) if isinstance(selector, str) else selector
        for el in self.iter_elements():
            if sel.matches(el):
                return el
        return None


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack = [self.root]

    def _open(self, tag: str, attrs: list) -> Node:
        current = self.stack[-1]
        if tag in ("li", "option", "dt", "dd", "optgroup"):
            self._close_implied(tag)
        elif tag in CLOSES_P:
            self._close_open_p()
        current = self.stack[-1]
        attr_map: dict = {}
        for k, v in attrs:
            if k not in attr_map:
                attr_map[k] = "" if v is None else v
        node = Node(tag, attr_map, current)
        current.children.append(node)
        return node

    def _close_implied(self, tag: str) -> None:
        top = self.stack[-1]
        if tag == "li":
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t == "li":
                    del self.stack[i:]
                    return
                if t in ("ul", "ol"):
                    return
        elif tag in ("option", "optgroup"):
            if top.tag == "option":
                self.stack.pop()
            if tag == "optgroup" and self.stack[-1].tag == "optgroup":
                self.stack.pop()
        elif tag in ("dt", "dd"):
            for i in range(len(self.stack) - 1, 0, -1):
                t = self.stack[i].tag
                if t in ("dt", "dd"):
                    del self.stack[i:]
                    return
                if t == "dl":
                    return

    def _close_open_p(self) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == "p":
                del self.stack[i:]
                return
            if t in ("button", "div", "section", "article", "main", "body", "td", "th", "li"):
                return

    def handle_starttag(self, tag, attrs):
        node = self._open(tag, attrs)
        if tag not in VOID_TAGS:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        # Browsers ignore the self-closing slash on non-void elements.
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse_html(text: str | None) -> Node:
    """Parse markup into a tree; never raises on malformed input."""
    builder = _TreeBuilder()
    if not text:
        return builder.root
    try:
        builder.feed(text)
    except Exception:  # html.parser may assert on pathological declarations
        return builder.root
    leftover = builder.rawdata
    # Cut off inside a script: the text that arrived is still script text.
    if leftover and builder.cdata_elem is not None:
        builder.stack[-1].children.append(leftover)
    elif leftover and not leftover.startswith("<"):
        builder.stack[-1].children.append(leftover)
    # A leftover starting with '<' is a start tag or comment cut off: absent.
    return builder.root


_TOKEN = re.compile(
    r"""(?P<tag>[a-zA-Z][a-zA-Z0-9-]*)|\.(?P<cls>[\w-]+)|\#(?P<id>[\w-]+)"""
    r"""|\[(?P<attr>[\w-]+)(?:=(?P<q>["']?)(?P<val>.*?)(?P=q))?\]"""
)


class Compound:
    __slots__ = ("tag", "classes", "id", "attrs")

    def __init__(self, text: str):
        self.tag = None
        self.classes: list[str] = []
        self.id = None
        self.attrs: list[tuple[str, str | None]] = []
        pos = 0
        while pos < len(text):
            m = _TOKEN.match(text, pos)
            if not m:
                raise ValueError(f"unsupported selector: {text!r}")
            if m.group("tag"):
                self.tag = m.group("tag").lower()
            elif m.group("cls"):
                self.classes.append(m.group("cls"))
            elif m.group("id"):
                self.id = m.group("id")
            else:
                self.attrs.append((m.group("attr").lower(), m.group("val")))
            pos = m.end()

    def matches(self, el: Node) -> bool:
        if self.tag is not None and el.tag != self.tag:
            return False
        for c in self.classes:
            if c not in el.classes:
                return False
        if self.id is not None and el.attrs.get("id") != self.id:
            return False
        for name, val in self.attrs:
            have = el.attrs.get(name)
            if have is None or (val is not None and have != val):
                return False
        return True


class Selector:
    """Compounds joined by the descendant combinator."""

    __slots__ = ("parts",)

    def __init__(self, text: str):
        self.parts = [Compound(p) for p in text.split()]

    def matches(self, el: Node) -> bool:
        parts = self.parts
        if not parts[-1].matches(el):
            return False
        i = len(parts) - 2
        node = el.parent
        while i >= 0 and node is not None:
            if parts[i].matches(node):
                i -= 1
            node = node.parent
        return i < 0


_CACHE: dict[str, Selector] = {}


def compile_selector(text: str) -> Selector:
    sel = _CACHE.get(text)
    if sel is None:
        sel = _CACHE[text] = Selector(text)
    return sel
