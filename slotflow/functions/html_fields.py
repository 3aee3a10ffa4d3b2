"""Field extraction from stored HTML pages with the standard library's tolerant parser.

Runs inside executors (``mapInPandas``), one Arrow batch of pages at a time.
Unclosed tags, entities, markup inside scripts and a missing ``</body>`` are
all tolerated; a page that cannot be read yields null fields, never an error.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

_BODY_RE = re.compile(r"<body\b[^>]*>(.*?)(?:</body\s*>|\Z)", re.IGNORECASE | re.DOTALL)
_WS_RE = re.compile(r"\s+")
_SKIP = {"script", "style", "noscript", "template"}
# Tags inside a line of text; every other tag ends a word.
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "em", "font", "i", "kbd", "mark", "q", "s", "small", "span",
           "strong", "sub", "sup", "u", "var", "wbr"}


class _PageParser(HTMLParser):
    def __init__(self, nav_class: str, has_body: bool):
        super().__init__(convert_charrefs=True)
        self.nav_class = nav_class
        self.title_parts: list[str] = []
        self.body_parts: list[str] = []
        self.links: list[str] = []
        self._in_title = False
        self._titles = 0
        self._in_body = not has_body  # a page without the tag is all body
        self._skip_depth = 0
        self._nav_depth = 0
        self._ul_stack: list[bool] = []
        self._link: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag not in _INLINE:
            self.body_parts.append(" ")
        if tag == "title":
            self._in_title = True
            self._titles += 1
        elif tag == "body":
            self._in_body = True
        elif tag in _SKIP:
            self._skip_depth += 1
        elif tag == "ul":
            classes = (dict(attrs).get("class") or "").split()
            is_nav = self.nav_class in classes
            self._ul_stack.append(is_nav)
            self._nav_depth += int(is_nav)
        elif tag == "a" and self._nav_depth > 0:
            self._link = []

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self.body_parts.append(" ")
        if tag == "title":
            self._in_title = False
        elif tag == "body":
            self._in_body = False
        elif tag in _SKIP:
            self._skip_depth = max(0, self._skip_depth - 1)
        elif tag == "ul" and self._ul_stack:
            self._nav_depth -= int(self._ul_stack.pop())
        elif tag == "a" and self._link is not None:
            self.links.append(_WS_RE.sub(" ", "".join(self._link)).strip())
            self._link = None

    def handle_data(self, data):
        if self._in_title:
            if self._titles == 1:  # later ones belong to images
                self.title_parts.append(data)
            return
        if self._skip_depth:
            return
        if self._in_body:
            self.body_parts.append(data)
        if self._link is not None:
            self._link.append(data)


def page_fields(html: str | None, nav_class: str = "nav-list") -> tuple:
    """(title, body_text, body_html, nav_links) of one page."""
    if html is None:
        return None, None, None, []
    parser = _PageParser(nav_class, re.search(r"<body\b", html, re.IGNORECASE) is not None)
    try:
        parser.feed(html)
        parser.close()
    except Exception:
        return None, None, None, []
    if parser._link is not None:
        parser.links.append(_WS_RE.sub(" ", "".join(parser._link)).strip())
    title = _WS_RE.sub(" ", "".join(parser.title_parts)).strip() or None
    body_text = _WS_RE.sub(" ", "".join(parser.body_parts)).strip()
    match = _BODY_RE.search(html)
    body_html = match.group(1) if match else None
    return title, (body_text if match or body_text else None), body_html, parser.links
