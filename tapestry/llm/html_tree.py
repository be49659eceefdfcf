"""A page's block elements and the text between their edges."""

from __future__ import annotations

from html.parser import HTMLParser

BLOCKS = {
    *"address article aside blockquote body button center dd details dialog div dl dt fieldset figcaption figure footer".split(),
    *"form h1 h2 h3 h4 h5 h6 header hr html label legend li main menu nav ol option p pre section select summary".split(),
    *"table tbody td textarea tfoot th thead tr ul".split(),
}
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is never page text.
SILENT = set("applet canvas head iframe math noscript object script style svg template title video audio".split())
#: Any other element, or text, ends a head whose end tag is left out.
IN_HEAD = set("base head html link meta noscript script style template title".split())
#: Blocks end these, but for blocks inside an embedded element such as foreignObject.
DRAWN = {"svg", "math"}
EMBEDDED = {"foreignobject", "desc", "annotation-xml"}
#: A start tag closes an open element of its own group, up to the group's container.
GROUPS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
CONTAINERS = {"ul", "ol", "menu", "dl", "select", "table"}


class Page(HTMLParser):
    """Block elements in page order, as lists: tag, parent, depth, attribute text, link characters.

    `texts` holds (element, text) for every run of text between two block edges, with
    character references decoded and white space reduced to single blanks.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.tags, self.parents, self.depths, self.attributes, self.links = ["page"], [-1], [0], [""], [0]
        self.texts: list[tuple[int, str]] = []
        self._open, self._run = [("page", 0)], []
        #: The silent element and the elements still open within it.
        self._silent: list[str] = []
        self._link = 0
        self.feed(html)
        self.close()
        self._end_run()

    def _end_run(self) -> None:
        if self._run:
            text = " ".join("".join(self._run).split())
            self._run = []
            if text:
                self.texts.append((self._open[-1][1], text))

    def _close(self, depth: int) -> None:
        self._end_run()
        del self._open[depth:]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self._silent:
            inside = self._silent[-1]
            if not (inside == "head" and tag not in IN_HEAD or inside in DRAWN and tag in BLOCKS):
                if tag in SILENT | BLOCKS | EMBEDDED and tag not in VOID | {"head", "html"}:
                    self._silent.append(tag)
                return
            self._silent = []
        if tag in SILENT:
            self._silent = [tag]
        elif tag == "br":
            self._run.append(" ")
        elif tag == "a":
            self._link = 1
        elif tag in BLOCKS:
            self._end_run()
            closed = GROUPS.get(tag, {"p"})
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] in closed | {"p"}:
                    self._close(depth)
                    if closed == {"p"}:
                        break
                elif closed == {"p"} or self._open[depth][0] in CONTAINERS:
                    break
            if tag in VOID:
                return
            parent = self._open[-1][1]
            self._open.append((tag, len(self.tags)))
            self.tags.append(tag)
            self.parents.append(parent)
            self.depths.append(self.depths[parent] + 1)
            self.attributes.append(" ".join(f"{k}={v}" if k in ("hidden", "style", "aria-hidden") else v or "" for k, v in attrs if k in ("class", "id", "role", "itemprop", "hidden", "style", "aria-hidden", "aria-label")))
            self.links.append(0)

    def handle_endtag(self, tag: str) -> None:
        if tag in self._silent:
            while self._silent.pop() != tag:
                pass
            return
        if self._silent:
            if tag not in BLOCKS or all(tag != name for name, _ in self._open):
                return
            self._silent = []
        if tag == "a":
            self._link = 0
        elif tag in BLOCKS:
            for depth in range(len(self._open) - 1, 0, -1):
                if self._open[depth][0] == tag:
                    self._close(depth)
                    break
            else:
                self._end_run()

    def handle_data(self, data: str) -> None:
        if self._silent == ["head"] and data.strip():
            self._silent = []
        if not self._silent:
            self._run.append(data)
            if self._link:
                self.links[self._open[-1][1]] += len(data)
