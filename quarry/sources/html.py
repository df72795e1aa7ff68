"""Records from scraped HTML pages, parsed on the executors.

Pages are parsed with the standard library's ``html.parser`` inside ``mapInPandas``: each
task parses its own pages in Arrow batches and emits one row per repeated block. A small
tree builder makes the markup found in scraped pages usable: character references are
decoded, script content is opaque (a ``</p>`` inside a script is text), void elements
close themselves, an unclosed ``li`` ends at the next ``li`` or at the end of its list,
and stray end tags are ignored.

A block is described by a ``RecordSpec``: the container element and, for each field,
the element inside it whose text (or attribute) is taken.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pandas as pd

VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
BLOCKS_CLOSING_P = {"address", "article", "aside", "div", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6",
                    "header", "hr", "li", "nav", "ol", "p", "section", "table", "ul"}
_SPACES = re.compile(r"\s+")


@dataclass
class Node:
    tag: str
    attrs: dict
    parent: "Node | None" = None
    children: list = field(default_factory=list)

    def classes(self) -> set[str]:
        return set((self.attrs.get("class") or "").split())

    def text(self) -> str:
        out = []
        for c in self.children:
            out.append(c if isinstance(c, str) else c.text())
        return "".join(out)

    def find_all(self, tag: str, cls: str | None = None) -> Iterator["Node"]:
        for c in self.children:
            if isinstance(c, Node):
                if c.tag == tag and (cls is None or cls in c.classes()):
                    yield c
                yield from c.find_all(tag, cls)

    def find(self, path: list[tuple[str, str | None]]) -> "Node | None":
        """First element reached by a path of (tag, class) steps, each searched below the last."""
        node = self
        for tag, cls in path:
            node = next(node.find_all(tag, cls), None)
            if node is None:
                return None
        return node


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", {})
        self.cur = self.root

    def _close_until(self, tags: set[str], stop: set[str]) -> None:
        n = self.cur
        while n is not self.root and n.tag not in stop:
            if n.tag in tags:
                self.cur = n.parent
                return
            n = n.parent

    def handle_starttag(self, tag, attrs):
        if tag == "li":
            self._close_until({"li"}, {"ul", "ol"})
        if tag in BLOCKS_CLOSING_P:
            self._close_until({"p"}, {"div", "li", "td", "body"})
        node = Node(tag, dict(attrs), self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, dict(attrs), self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not self.root and n.tag != tag:
            n = n.parent
        if n is not self.root:
            self.cur = n.parent

    def handle_data(self, data):
        self.cur.children.append(data)


def parse_html(html: str) -> Node:
    b = _TreeBuilder()
    b.feed(html or "")
    b.close()
    return b.root


def clean_text(s: str | None) -> str | None:
    """Outer white space trimmed and inner runs collapsed to one space."""
    return None if s is None else _SPACES.sub(" ", s).strip()


@dataclass
class FieldSpec:
    name: str
    path: list[tuple[str, str | None]]
    attr: str | None = None


@dataclass
class RecordSpec:
    container: tuple[str, str | None]
    fields: list[FieldSpec]


def extract_records(html: str, spec: RecordSpec) -> list[dict]:
    """One dict per container element in document order; an absent field is None."""
    root = parse_html(html)
    out = []
    for block in root.find_all(*spec.container):
        rec = {}
        for f in spec.fields:
            node = block.find(f.path)
            if node is None:
                rec[f.name] = None
            elif f.attr:
                rec[f.name] = node.attrs.get(f.attr)
            else:
                rec[f.name] = clean_text(node.text())
        out.append(rec)
    return out


def map_records(spec_by_source: dict[str, RecordSpec], columns: list[str], extra: dict | None = None):
    """A ``mapInPandas`` function from pages ``(page_id, source, html)`` to records with
    ``columns`` (page_id, source, pos and the fields); ``extra`` derives fields per source."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            rows = []
            for page_id, source, html in zip(pdf["page_id"], pdf["source"], pdf["html"]):
                spec = spec_by_source.get(source)
                if spec is None:
                    continue
                for pos, rec in enumerate(extract_records(html, spec), start=1):
                    rec = dict(rec, page_id=int(page_id), source=source, pos=pos)
                    if extra and source in extra:
                        rec.update(extra[source](rec))
                    rows.append(rec)
            yield pd.DataFrame(rows, columns=columns)

    return run
