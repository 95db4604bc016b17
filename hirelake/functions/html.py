"""Text and anchors of stored HTML pages, for use inside Spark tasks.

Regular expressions cannot balance nested tags, so pages are parsed with the
standard library's ``html.parser`` and a stack of open elements:

* an end tag closes the most recent open element of that name, and every
  element opened after it; an end tag with no open element is ignored, so an
  unclosed ``<b>`` ends where its parent ends;
* void elements (``img``, ``br``...) never open;
* text inside ``script`` and ``style`` is raw text (``</p>`` there closes
  nothing) and, like comments, is left out of the page text;
* entities are decoded; adjacent pieces of text form one text node.

The Spark wrappers at the bottom are plain Python UDFs, which get a hundred pages at
a time.  Arrow batches would hold 10,000, so that a worker's memory grew with the
pages of its task.  The rest of each job stays in the JVM.
"""

from __future__ import annotations

import re
import sys
from html.parser import HTMLParser

from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Ship this module by value so executors need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Class names that mark a posting's main content element.
CONTENT_CLASS_PATTERN = r"entry-content|post-content|fusion-post-content"

# Elements that never have content or an end tag.
VOID_ELEMENTS = frozenset([
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem",
    "meta", "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame",
    "image", "isindex", "nextid", "spacer",
])
RAW_TEXT_ELEMENTS = frozenset(["script", "style"])


class _PageParser(HTMLParser):
    """Collects text nodes of the whole page, of the content element and of anchors."""

    def __init__(self, class_pattern: str | None):
        super().__init__(convert_charrefs=True)
        self.class_re = re.compile(class_pattern) if class_pattern else None
        self.stack: list[list] = []          # [tag, is_content, anchor_index or None]
        self.pending: list[str] = []
        self.page_nodes: list[str] = []
        self.content_nodes: list[str] | None = None
        self.content_open = False
        self.anchors: list[dict] = []
        self.open_anchors: list[int] = []

    # -- text nodes
    def handle_data(self, data):
        self.pending.append(data)

    def _flush(self):
        if not self.pending:
            return
        text = "".join(self.pending)
        self.pending = []
        if self.stack and self.stack[-1][0] in RAW_TEXT_ELEMENTS:
            return
        self.page_nodes.append(text)
        if self.content_open:
            self.content_nodes.append(text)
        for i in self.open_anchors:
            self.anchors[i]["parts"].append(text)

    # -- structure
    def handle_starttag(self, tag, attrs):
        self._flush()
        is_content = False
        if self.class_re is not None and self.content_nodes is None:
            cls = next((v for k, v in attrs if k == "class" and v), None)
            if cls is not None and self.class_re.search(cls):
                is_content = True
                self.content_nodes = []
                self.content_open = tag not in VOID_ELEMENTS
        if tag in VOID_ELEMENTS:
            return
        anchor = None
        if tag == "a":
            href = None
            for k, v in attrs:
                if k == "href":
                    href = v
            if href is not None:
                anchor = len(self.anchors)
                self.anchors.append({"href": href, "parts": []})
                self.open_anchors.append(anchor)
        self.stack.append([tag, is_content, anchor])

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.handle_endtag(tag)

    def handle_endtag(self, tag):
        self._flush()
        for depth in range(len(self.stack) - 1, -1, -1):
            if self.stack[depth][0] == tag:
                for _, is_content, anchor in self.stack[depth:]:
                    if is_content:
                        self.content_open = False
                    if anchor is not None:
                        self.open_anchors.remove(anchor)
                del self.stack[depth:]
                return

    def handle_comment(self, data):
        self._flush()

    def handle_decl(self, decl):
        self._flush()

    def handle_pi(self, data):
        self._flush()

    def unknown_decl(self, data):
        self._flush()

    def finish(self):
        self.close()
        self._flush()
        return self


def parse_page(html: str, class_pattern: str | None = CONTENT_CLASS_PATTERN) -> _PageParser:
    p = _PageParser(class_pattern)
    p.feed(html)
    return p.finish()


def main_text(html: str | None, class_pattern: str = CONTENT_CLASS_PATTERN) -> str | None:
    """Text nodes of the first content element (else of the page), joined by newlines."""
    if html is None:
        return None
    p = parse_page(html, class_pattern)
    nodes = p.content_nodes if p.content_nodes is not None else p.page_nodes
    return "\n".join(nodes)


def anchors(html: str | None) -> list[tuple[int, str, str]]:
    """(position, href, title) of every ``<a href>``, title = stripped text nodes concatenated."""
    if html is None:
        return []
    p = parse_page(html, None)
    out = []
    for i, a in enumerate(p.anchors):
        title = "".join(s.strip() for s in a["parts"] if s.strip())
        out.append((i, a["href"], title))
    return out


def main_text_udf(class_pattern: str = CONTENT_CLASS_PATTERN):
    """A UDF giving the main text of an HTML column."""
    return F.udf(lambda html: main_text(html, class_pattern), T.StringType(), useArrow=False)


ANCHOR_FIELDS = [T.StructField("anchor_pos", T.IntegerType()),
                 T.StructField("href", T.StringType()),
                 T.StructField("title", T.StringType())]


def explode_anchors(pages, keep: list[str], html_col: str = "html"):
    """One row per ``<a href>`` of each page, with the ``keep`` columns carried along.

    The HTML column is dropped from the output, so it is never shuffled.
    """
    found = F.udf(anchors, T.ArrayType(T.StructType(ANCHOR_FIELDS)), useArrow=False)
    return pages.select(*keep, F.inline(found(html_col)))
