"""Element text extraction from stored HTML pages.

Parsing runs in Python workers through ``mapInArrow`` (Arrow batches of pages),
using the standard library's tolerant ``html.parser``: unclosed tags are closed
by their parent's end tag or the end of the page, comments, scripts and styles
create no elements, and the content of titles and text areas is text. A slash at the end of a start tag
closes it only within SVG and MathML, as browsers read it. Everything around the parse (dedup, pairing, windows,
joins) is left to Spark.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from html.parser import HTMLParser

import pyarrow as pa
from pyspark import cloudpickle

# Ship this module's code to Python workers with the tasks that use it, so the
# parse runs even where the package is not installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Elements that never have content or an end tag in HTML.
VOID_ELEMENTS = frozenset(["area", "base", "br", "col", "embed", "hr", "img", "input", "link",
                           "meta", "param", "source", "track", "wbr"])
# Elements that hold text only, tags included.
TEXT_ELEMENTS = frozenset(["textarea", "title"])
# Elements with a syntax of their own, in which a slash closes a tag.
FOREIGN_ELEMENTS = frozenset(["math", "svg"])
# Pages parsed at a time.
SLICE_PAGES = 64


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag name (any case), one class token (exact) and exact
    attribute values."""
    tag: str = "span"
    css_class: str | None = None
    attrs: Mapping[str, str] = field(default_factory=dict)

    def matches(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        if tag != self.tag.lower():
            return False
        values = {}
        for k, v in attrs:
            values.setdefault(k, v)
        if self.css_class is not None:
            if self.css_class not in (values.get("class") or "").split():
                return False
        return all(values.get(k) == v for k, v in self.attrs.items())


class _Collector(HTMLParser):
    def __init__(self, selectors: Sequence[Selector]):
        super().__init__(convert_charrefs=True)
        self.selectors = selectors
        self.found: list[list[list[str]]] = [[] for _ in selectors]
        self.stack: list[tuple[str, list[list[str]]]] = []  # (tag, open text buffers)
        self.open: list[list[str]] = []
        self.foreign = 0  # open SVG and MathML elements

    def _in_text(self) -> bool:
        return not self.foreign and bool(self.stack) and self.stack[-1][0] in TEXT_ELEMENTS

    def _start(self, tag: str, attrs, void: bool) -> None:
        if self._in_text():
            self.handle_data(self.get_starttag_text())
            return
        buffers = []
        for i, sel in enumerate(self.selectors):
            if sel.matches(tag, attrs):
                buf: list[str] = []
                self.found[i].append(buf)
                buffers.append(buf)
        if void:
            return
        self.stack.append((tag, buffers))
        self.foreign += tag in FOREIGN_ELEMENTS
        self.open.extend(buffers)

    def set_cdata_mode(self, *args, **options):
        if not self._in_text():  # a script tag in a title opens no script
            super().set_cdata_mode(*args, **options)

    def handle_starttag(self, tag, attrs):
        self._start(tag, attrs, tag in VOID_ELEMENTS)

    def handle_startendtag(self, tag, attrs):
        self._start(tag, attrs, tag in VOID_ELEMENTS or tag in FOREIGN_ELEMENTS or self.foreign > 0)

    def handle_endtag(self, tag):
        if self._in_text() and tag != self.stack[-1][0]:
            self.handle_data(f"</{tag}>")
            return
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                # The buffers opened last belong to the elements opened last.
                closed = sum(len(buffers) for _, buffers in self.stack[depth:])
                del self.open[len(self.open) - closed:]
                self.foreign -= sum(name in FOREIGN_ELEMENTS for name, _ in self.stack[depth:])
                del self.stack[depth:]
                return

    def handle_comment(self, data):
        if self._in_text():
            self.handle_data(f"<!--{data}-->")

    def handle_data(self, data):
        for buf in self.open:
            buf.append(data)


def element_texts(html: str | None, selectors: Sequence[Selector]) -> list[list[str]]:
    """For each selector, the stripped text of its matching elements in start-tag
    order (nested matches each count; character entities decoded)."""
    if html is None:
        return [[] for _ in selectors]
    p = _Collector(selectors)
    p.feed(html)
    p.close()
    return [["".join(buf).strip() for buf in per_sel] for per_sel in p.found]


def texts_in_batches(batches: Iterable[pa.RecordBatch], selectors: Sequence[Selector],
                     out_cols: Sequence[str], keep: Sequence[str]) -> Iterator[pa.RecordBatch]:
    """``mapInArrow`` body: for each page row, one list column per selector.

    Only the pages of one slice are held as Python text, however many a batch has."""
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_PAGES):
            piece = batch.slice(start, SLICE_PAGES)
            parsed = [element_texts(h.as_py(), selectors) for h in piece.column("html")]
            texts = [pa.array([p[i] for p in parsed], pa.list_(pa.string())) for i in range(len(out_cols))]
            yield pa.RecordBatch.from_arrays([*map(piece.column, keep), *texts], names=[*keep, *out_cols])
