"""A small, forgiving HTML tree builder over the standard library's ``html.parser``,
and the extractors the page jobs need (title, link targets, headings, classed tables,
table grids).

It is the per-page helper behind the web jobs, called on executors through vectorised
UDFs that parse each page once.  Text and attribute values come back with character
references decoded.  Unclosed cells and rows end at the next cell, row or table end,
as browsers do; void elements never take children.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CELL = ("td", "th")


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict, parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []
        self.parent = parent

    def iter(self, tag: str | None = None, stop_at: tuple[str, ...] = ()):
        """Descendant elements in document order; does not enter ``stop_at`` elements
        (they are yielded themselves when they match ``tag``)."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            node = stack.pop()
            if tag is None or node.tag == tag:
                yield node
            if node.tag in stop_at:
                continue
            stack.extend(reversed([c for c in node.children if isinstance(c, Node)]))


def _text_of(node) -> str:
    if isinstance(node, str):
        return node
    parts: list[str] = []
    stack = [node]
    while stack:
        cur = stack.pop()
        if isinstance(cur, str):
            parts.append(cur)
        else:
            stack.extend(reversed(cur.children))
    return "".join(parts)


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {}, None)
        self.cur = self.root

    def _close_to(self, tags: tuple[str, ...], barrier: tuple[str, ...]) -> None:
        """Close open elements up to and including the nearest of ``tags``, unless a
        ``barrier`` element is met first."""
        node = self.cur
        while node is not self.root:
            if node.tag in tags:
                self.cur = node.parent
                return
            if node.tag in barrier:
                return
            node = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in CELL:
            self._close_to(CELL, ("tr", "table"))
        elif tag == "tr":
            self._close_to(("tr",), ("table",))
        elif tag in ("thead", "tbody", "tfoot"):
            self._close_to(("thead", "tbody", "tfoot"), ("table",))
        elif tag == "li":
            self._close_to(("li",), ("ul", "ol"))
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v if v is not None else "") for k, v in attrs}, self.cur)
        self.cur.children.append(node)

    def handle_endtag(self, tag):
        node = self.cur
        while node is not self.root:
            if node.tag == tag:
                self.cur = node.parent
                return
            if tag in ("tr", "td", "th", "thead", "tbody", "tfoot") and node.tag == "table":
                return
            node = node.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse(html: str | None) -> Node | None:
    if html is None:
        return None
    b = _Builder()
    b.feed(html)
    b.close()
    return b.root


def title(root: Node | None) -> str | None:
    if root is None:
        return None
    for node in root.iter("title"):
        return _text_of(node)
    return None


def hrefs(root: Node | None) -> list[str]:
    """Link targets of every anchor that has an ``href`` attribute, in page order."""
    if root is None:
        return []
    return [a.attrs["href"] for a in root.iter("a") if "href" in a.attrs]


def headings(root: Node | None, tag: str = "h2", child: str = "span") -> list[str]:
    """Text of the first ``child`` inside each ``tag`` that has one, in page order."""
    if root is None:
        return []
    out = []
    for h in root.iter(tag):
        for s in h.iter(child):
            out.append(_text_of(s))
            break
    return out


def _classed_table(root: Node, css_class: str) -> Node | None:
    for t in root.iter("table"):
        if t.attrs.get("class") == css_class:
            return t
    return None


def _rows(table: Node) -> list[Node]:
    """The table's own rows (rows of nested tables excluded)."""
    return [r for r in table.iter("tr", stop_at=("table",)) if _owner(r) is table]


def _owner(node: Node) -> Node | None:
    p = node.parent
    while p is not None and p.tag != "table":
        p = p.parent
    return p


def _cells(row: Node) -> list[Node]:
    return [c for c in row.iter(None, stop_at=("table",) + CELL) if c.tag in CELL and _row_of(c) is row]


def _row_of(cell: Node) -> Node | None:
    p = cell.parent
    while p is not None and p.tag not in ("tr", "table"):
        p = p.parent
    return p if p is not None and p.tag == "tr" else None


def infobox_field(root: Node | None, css_class: str = "infobox vcard", row: int = 1, tag: str = "i") -> str | None:
    """Text of the first ``tag`` element in row ``row`` (0-based) of the first table
    whose class attribute is exactly ``css_class``."""
    if root is None:
        return None
    t = _classed_table(root, css_class)
    if t is None:
        return None
    rows = list(t.iter("tr"))
    if len(rows) <= row:
        return None
    for el in rows[row].iter(tag):
        return _text_of(el)
    return None


def key_values(root: Node | None, css_class: str = "toccolours") -> list[tuple[str, str]]:
    """``(key, value)`` from the first two cells of each row after the first of the
    first table with class ``css_class``; the value is right-stripped and a later
    row wins for a repeated key."""
    if root is None:
        return []
    t = _classed_table(root, css_class)
    if t is None:
        return []
    out: dict[str, str] = {}
    for r in _rows(t)[1:]:
        cells = _cells(r)
        if len(cells) >= 2:
            out[_text_of(cells[0])] = _text_of(cells[1]).rstrip()
    return list(out.items())


def _span(node: Node, name: str) -> int:
    try:
        return max(1, int(str(node.attrs.get(name, "1")).strip() or "1"))
    except ValueError:
        return 1


def table_cells(root: Node | None) -> list[tuple[int, int, int, bool, str]]:
    """Every table of the page as grid cells ``(table_no, row_no, col_no, is_header,
    text)`` with row and column spans expanded; a spanning cell fills every position
    it covers.  Text is trimmed."""
    if root is None:
        return []
    out = []
    for table_no, t in enumerate(root.iter("table")):
        taken: set[tuple[int, int]] = set()
        for r_no, r in enumerate(_rows(t)):
            col = 0
            for cell in _cells(r):
                while (r_no, col) in taken:
                    col += 1
                rs, cs = _span(cell, "rowspan"), _span(cell, "colspan")
                text = _text_of(cell).strip()
                for dr in range(rs):
                    for dc in range(cs):
                        pos = (r_no + dr, col + dc)
                        if pos not in taken:
                            taken.add(pos)
                            out.append((table_no, pos[0], pos[1], cell.tag == "th", text))
                col += cs
    return out
