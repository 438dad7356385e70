"""Reading html pages, and inferring the template that pages of a host share.

A template ("wrapper") is a regular expression over the tokens of a page that
has no unions: elements in order, each once, optional or repeated, with fixed
texts and text slots.  It grows by aligning one more page at a time.  Where
the order of elements agrees, those missing on one side become optional;
where an element comes back or the order differs, the stretch between becomes
a repeated group of optional elements.  A text that differs becomes a slot.
So every page read so far fits, and each kind of element stands in one place
of its parent only, which keeps templates small.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape

# A quote opens a value only after "=", and markup that never ends runs to the end of the page.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"'=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|["'=])*+)>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*+)([^>]*+)(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

INLINE = set("""a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp
    small span strike strong sub sup time tt u var wbr""".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
RAW = {tag: re.compile(f"</{tag}(?![a-z0-9-])", re.I) for tag in "script style title textarea xmp iframe noembed noframes".split()}
WITHOUT_TEXT = set("""head script style title template noscript svg math iframe noembed noframes select button textarea object canvas
    audio video datalist map""".split())
IN_HEAD = set("title meta link script style base noscript template head".split())
#: An element that ends an open one of these kinds, unless one of the second kinds was opened since.
ENDS = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
        "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"})}
#: Elements, and words in the class, id or role of others, that mark what surrounds an article.
AROUND_TAGS = set("nav footer aside form menu dialog".split())
AROUND_WORDS = set("""ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar navigation
    breadcrumb breadcrumbs sidebar aside footer masthead cookie cookies consent notice notices alert newsletter subscribe popup modal
    comment comments disqus respond reply replies share sharing social related recommended widget widgets login signup search
    pagination pager toolbar""".split())
_DEEPEST = 60
_LONGEST_FIXED = 200
_MOST_KINDS = 60


def kind_of(tag: str, attributes: str) -> str:
    """What tells an element from others: its tag, first name, and a mark: ``!`` if it surrounds articles, ``^`` for a header."""
    words = [w.lower() for value in _NAMES.findall(attributes) for w in _WORD.findall(value)] if attributes else []
    mark = ("!" if tag in AROUND_TAGS or not AROUND_WORDS.isdisjoint(words) else "^" if tag == "header" or "header" in words else "")
    return f"{tag}.{words[0]}{mark}" if words else tag + mark


class Node:
    """An element of a template: its texts, and its children as groups in order."""

    __slots__ = ("times", "seen", "repeated", "text", "chars", "linked", "groups", "kids", "row")

    def __init__(self):
        self.times = self.seen = self.chars = self.linked = 0
        self.repeated, self.text = False, ""  # a text of None is a slot
        self.groups: list[list[str]] = []
        self.kids: dict[str, Node] = {}
        self.row: list[str] = []

    def open(self, kind: str) -> tuple[str, Node]:
        if kind not in self.kids and len(self.kids) >= _MOST_KINDS:
            kind = re.match(r"[^.!^]*", kind)[0] + re.search(r"[!^]?$", kind)[0]
        self.row.append(kind)
        return kind, self.kids.setdefault(kind, Node())

    def close(self) -> None:
        """The end of one such element: its children take their places."""
        self.times += 1
        for kind, n in Counter(self.row).items():
            self.kids[kind].seen += 1
            self.kids[kind].repeated |= n > 1
        self.groups = aligned(self.groups, aligned([], [[kind] for kind in self.row]))
        self.row = []

    def add_text(self, text: str, linked: int) -> None:
        self.chars, self.linked = self.chars + len(text), self.linked + linked
        self.text = text if self.text in ("", text) and len(text) <= _LONGEST_FIXED else None

    def merge(self, other: Node) -> None:
        """Align another template of the same element with this one."""
        self.times, self.seen, self.repeated = self.times + other.times, self.seen + other.seen, self.repeated or other.repeated
        self.chars, self.linked = self.chars + other.chars, self.linked + other.linked
        self.text = self.text if other.text in ("", self.text) else other.text if self.text == "" else None
        self.groups = aligned(self.groups, other.groups)
        for kind, kid in other.kids.items():
            if kind in self.kids:
                self.kids[kind].merge(kid)
            else:
                self.kids[kind] = kid

    def to_list(self) -> list:
        return [self.times, self.seen, self.repeated, self.text, self.chars, self.linked, self.groups,
                {kind: kid.to_list() for kind, kid in self.kids.items()}]

    @classmethod
    def from_list(cls, values: list) -> Node:
        node = cls()
        node.times, node.seen, node.repeated, node.text, node.chars, node.linked, node.groups, kids = values
        node.kids = {kind: cls.from_list(kid) for kind, kid in kids.items()}
        return node

    def pattern(self) -> str:
        """The template as text: ``#`` is a text slot, ``?`` optional, ``+`` repeated."""
        out = "#" if self.text is None else self.text
        for group in self.groups:
            parts = []
            for kind in group:
                kid = self.kids[kind]
                mark = "?" if len(group) > 1 or kid.seen < self.times else ""
                parts.append(f"<{kind}>{kid.pattern()}</>" if not mark and not kid.repeated
                             else f"(<{kind}>{kid.pattern()}</>){'+' if kid.repeated and len(group) == 1 else ''}{mark}")
            out += parts[0] if len(parts) == 1 else f"({''.join(parts)})+"
        return out


def aligned(left: list[list[str]], right: list[list[str]]) -> list[list[str]]:
    """Two rows of groups as one that both fit; each kind stands in one group."""
    out, at = [list(group) for group in left], 0
    for group in right:
        places = [i for i, known in enumerate(out) if not set(known).isdisjoint(group)]
        if not places:
            out.insert(at, list(group))
            at += 1
            continue
        first, last = min(places), max(places)
        if first < at:  # it came before: the stretch since then repeats
            last = max(last, at - 1)
        merged = list(dict.fromkeys(kind for known in out[first:last + 1] for kind in known))
        out[first:last + 1] = [merged + [kind for kind in group if kind not in merged]]
        at = first + 1
    return out


def read_page(html: str) -> tuple[Node, list[tuple[str, str]]]:
    """The template of a single page, and its blocks of text in order, each with the path of its element."""
    root = Node()
    stack, opened = [("", root, "", True)], Counter()  # tag, node, path, whether it has a node of its own
    blocks, parts, hidden, linked, in_link = [], [], 0, 0, False

    def end_block() -> None:
        nonlocal linked
        if parts:
            text = " ".join("".join(parts).split())
            if text:
                stack[-1][1].add_text(text, min(linked, len(text)))
                blocks.append((stack[-1][2], text))
            parts.clear()
        linked = 0

    def pop() -> None:
        nonlocal hidden
        end_block()
        tag, node, _, own = stack.pop()
        opened[tag] -= 1
        hidden -= tag in WITHOUT_TEXT
        if own:
            node.close()

    def pop_through(tags: set[str], but: set[str] = frozenset()) -> None:
        if any(opened[tag] for tag in tags):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] in but:
                    return
                if stack[k][0] in tags:
                    while len(stack) > k:
                        pop()
                    return

    at = 0
    while True:
        found = _MARKUP.search(html, at)
        text = html[at:found.start() if found else len(html)]
        if text and not hidden:
            text = unescape(text) if "&" in text else text
            parts.append(text)
            linked += len(text) * in_link
        if not found:
            break
        at = found.end()
        end, tag, attributes = found.group(1, 2, 3) if found[2] else found.group(4, 5, 6)
        if not tag:
            continue
        tag = tag.lower()
        if tag in INLINE:
            if tag == "br":
                parts.append(" ")
            elif tag == "a":
                in_link = not end
            continue
        if end:
            end_block()
            pop_through({tag})
            in_link = False
            continue
        if opened["head"] and tag not in IN_HEAD:
            pop_through({"head"})
        if not hidden or tag in IN_HEAD:
            pop_through({"p"})
            if tag in ENDS:
                pop_through(*ENDS[tag])
        end_block()
        if tag in VOID:
            continue
        if tag in RAW:
            closing = RAW[tag].search(html, at)
            at = closing.start() if closing else len(html)
            continue
        _, node, path, _ = stack[-1]
        own = len(stack) <= _DEEPEST and not hidden
        if own:
            kind, node = node.open(kind_of(tag, attributes))
            path = f"{path}>{kind}"
        stack.append((tag, node, path, own))
        opened[tag] += 1
        hidden += tag in WITHOUT_TEXT
    end_block()
    while len(stack) > 1:
        pop()
    root.close()
    return root, blocks


def _within(node: Node, path: str = "") -> Iterator[tuple[str, str, Node]]:
    for kind, kid in node.kids.items():
        yield f"{path}>{kind}", kind, kid
        yield from _within(kid, f"{path}>{kind}")


def _chars(node: Node) -> tuple[int, int]:
    sums = [(kid.chars, kid.linked) for _, _, kid in _within(node)] + [(node.chars, node.linked)]
    return sum(x[0] for x in sums), sum(x[1] for x in sums)


def _always_around(kind: str) -> bool:
    """Whether an element surrounds articles whatever it holds; a form or a named part may hold the whole page."""
    return re.split(r"[.!^]", kind)[0] in AROUND_TAGS - {"form"}


def _is_main(kind: str) -> bool:
    return re.match(r"(article|main)(?![a-z])|[a-z]+\.(article|main)(?![a-z])", kind) is not None


def text_rules(template: Node) -> dict[str, list[str]]:
    """Where a host's pages keep their text: ``main``, paths of the elements that hold it, and ``out``, paths to leave out.

    An element that is marked as surrounding stays if it holds the article
    after all, or most of the text of pages without one.  Such pages also
    lose lists of links, and short texts that are the same on at least three
    pages while most of the text differs.
    """
    nodes = list(_within(template))
    total = _chars(template)[0]
    main = []
    for wanted in ("article", "main", ""):
        main = [path for path, kind, node in nodes if not kind.endswith("!") and _chars(node)[0]
                and (kind.split(".")[0] == wanted if wanted else _is_main(kind))]
        main = [path for path in main if not any(path.startswith(f"{other}>") for other in main)
                and not any(map(_always_around, path.split(">")))]
        if main:
            break
    out = []
    for path, kind, node in nodes:
        holds_main = any(m.startswith(f"{path}>") for m in main)
        inside = any(path.startswith(f"{m}>") for m in main)
        if kind.endswith("!") and not holds_main and (main or _always_around(kind) or 2 * _chars(node)[0] < total):
            out.append(path)
        elif kind.endswith("^") and not inside and not holds_main:
            out.append(path)
        elif not main:
            chars, linked = _chars(node)
            fixed = node.text and node.times >= 3 and not node.repeated and not node.kids and 10 * chars < total
            if 2 * linked > chars or fixed:
                out.append(path)
    return {"main": main, "out": out}


def main_text(html: str, rules: dict[str, list[str]]) -> str:
    """The text of a page's article: blocks in order, joined by an empty line."""
    _, blocks = read_page(html)
    out, main = set(rules["out"]), set(rules["main"])
    places: dict[str, tuple[bool, bool]] = {}
    for path in {path for path, _ in blocks}:
        steps = path.split(">")
        above = {">".join(steps[:k]) for k in range(1, len(steps) + 1)}
        places[path] = (out.isdisjoint(above), not main.isdisjoint(above))
    inside = [text for path, text in blocks if all(places[path])]
    return "\n\n".join(inside or [text for path, text in blocks if places[path][0]])
