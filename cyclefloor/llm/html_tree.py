"""Lenient HTML parser that builds a tree of block elements and text nodes."""

import re
from html import unescape

# Elements that do not break the flow of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark "
    "nobr picture q rp rt ruby s samp small source span strike strong sub sup time tt u var "
    "wbr".split()
)
# Void elements never have content. Implied elements exist even when their tags are omitted.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IMPLIED_TAGS = frozenset({"html", "head", "body"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})

# Open elements that each start tag implicitly closes. Any block also closes an open paragraph.
AUTO_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "option": {"option"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
} | dict.fromkeys(HEADING_TAGS, HEADING_TAGS)

# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies share sidebar social "
    "sponsor sponsored subscribe".split()
)

# A class such as "has-sidebar" describes an element's context, not the element itself.
STATE_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
HOME_LINK_PATTERN = re.compile(r"""\bhref\s*=\s*["']?/(?:["'\s]|$)""", re.IGNORECASE)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
MARKUP_PATTERN = re.compile(
    r"""<(?:
        (script|style|title|textarea|noscript|template|iframe|svg)(?=[\s>])[^>]*+(?<!/)>
            .*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
      | !--.*?(?:-->|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)

# Elements nested deeper than this become siblings, as in browsers. Their text is kept.
MAX_DEPTH = 64
TEXT_NODE_TAG = "#text"


class Node:
    """An element with ``children``, or a leaf node holding ``text``.

    ``label`` is the tag plus its first class or id, with numeric IDs stripped. ``prose`` counts a
    leaf's non-whitespace characters outside links. Link text in a heading also counts, unless it
    points to the home page, as a site name typically does.
    """

    __slots__ = ("children", "is_furniture", "label", "prose", "tag", "text")

    def __init__(self, tag: str, label: str, is_boilerplate: bool = False) -> None:
        self.tag = tag
        self.label = label
        self.is_furniture = is_boilerplate
        self.children: list[Node] = []
        self.text, self.prose = "", 0

    def walk(self) -> list["Node"]:
        """Return this node and all its descendants in document order."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(node := stack.pop())
            stack += node.children[::-1]
        return nodes


def parse_html(html: str) -> Node:
    """Parse HTML, however malformed, into a tree without scripts, styles, comments or markup."""
    builder = _TreeBuilder()
    parts = MARKUP_PATTERN.split(html)
    builder.add_text(parts[0])
    for slash, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.add_text(text)
    builder.end_run()
    return builder.open[0]


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("", "")]
        self._run: list[str] = []
        self._linked = 0
        self._in_link = False
        self._links_home = False
        # Stack of open inline tags nested inside an inline element that has its own node.
        self._nested: list[str] = []

    def add_text(self, text: str) -> None:
        self._run.append(text := _decode_references(text) if "&" in text else text)
        if self._in_link:
            self._linked += len("".join(text.split()))

    def end_run(self) -> None:
        if not self._run:
            return
        if text := " ".join("".join(self._run).split()):
            leaf = Node(TEXT_NODE_TAG, TEXT_NODE_TAG)
            link_chars = (
                0
                if self.open[-1].tag in HEADING_TAGS and not self._links_home
                else self._linked
            )
            leaf.text, leaf.prose = text, max(
                len(text) - text.count(" ") - link_chars, 0
            )
            self.open[-1].children.append(leaf)
        self._run, self._linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in VOID_TAGS or tag in IMPLIED_TAGS:
            if tag not in INLINE_TAGS:
                self._run.append(" ")
            return
        name, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        if tag in INLINE_TAGS and not is_boilerplate:
            if tag == "a":
                self._in_link, self._links_home = True, bool(
                    HOME_LINK_PATTERN.search(attributes)
                )
            if tag == self.open[-1].tag:
                self._nested.append(tag)
            return
        self.end_run()
        if tag not in INLINE_TAGS:
            while self.open[-1].tag == "p" or self.open[-1].tag in AUTO_CLOSE_RULES.get(
                tag, ()
            ):
                self.open.pop()
        del self.open[MAX_DEPTH:]
        node = Node(tag, f"{tag}.{name}", is_boilerplate or tag in BOILERPLATE_TAGS)
        self.open[-1].children.append(node)
        if not attributes.endswith(('"/', "'/", " /")) and attributes != "/":
            self.open.append(node)

    def end(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._nested and self._nested[-1] == tag:
            self._nested.pop()
        elif tag not in INLINE_TAGS or tag == self.open[-1].tag:
            self.end_run()
            self._nested, self._in_link = [], False
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag == tag:
                    del self.open[depth:]
                    break


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return the name used in an element's label, and whether it is boilerplate or hidden."""
    values = {
        name: "".join(value)
        for name, *value in ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    is_hidden = "hidden" in values or bool(
        HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    names = " ".join(values[key] for key in ("class", "id", "role") if key in values)
    if not names.strip():
        return "", is_hidden
    words = re.findall("[a-z]+", STATE_CLASS_PATTERN.sub("", names))
    name = re.sub(r"\d{3,}", "", names.split()[0])
    return name, is_hidden or not BOILERPLATE_KEYWORDS.isdisjoint(words)


def _decode_references(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # References that exceed Python's int conversion digit limit are invalid code points anyway.
        return unescape(re.sub(r"&#\d{20,};?", "�", text))
