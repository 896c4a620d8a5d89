"""One-pass reading of saved match and results pages.

A page is parsed once, inside an Arrow-batched Python task, into a struct of
raw facts (texts of the selected elements, scorer and card lists). Everything
downstream -- team ids, scores, counters, validation -- is a native Spark
expression over that struct, so the Python pass stays small and the rest of
the plan keeps whole-stage codegen.

Elements are selected on their *whole* ``class`` attribute, anywhere in the
document. Element text is the concatenated text of its descendants with
entities decoded, runs of white space (no-break space included) collapsed to
one space, and trimmed. The tree builder tolerates malformed HTML: void tags
never open an element, an open ``p`` is closed by a following block element,
stray end tags are ignored and truncated pages close everything at the end.

This module imports only the standard library and pyarrow so that Spark can
ship its functions to Python workers by value.
"""

from __future__ import annotations

import re
import sys
from html import unescape
from html.parser import HTMLParser

import pyarrow as pa

try:  # ship this module's code with the task instead of requiring it on workers
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(sys.modules[__name__])
except Exception:  # pyspark absent or module not registrable
    pass

# Whole class values of the elements a match page is read from.
MATCH_SELECTORS = {
    "panel": "sc-bcXHqe sc-dmctIk gmwvWu jMJMOc",
    "team": "sc-dkrFOg sc-hbqYmb gappF ePpVLH",
    "manager": "sc-dkrFOg dciwac",
    "score": "sc-dkrFOg sc-jTjUTQ dfVVDa ibfwxi",
    "scorer_block": "sc-bcXHqe drrRfn",
    "h_goals": "sc-bcXHqe fNHVxg",
    "h_scorer": "sc-bcXHqe gnMozL",
    "v_goals": "sc-bcXHqe gFNZhX",
    "v_scorer": "sc-bcXHqe bIJtk",
    "h_card": "sc-bcXHqe fhMvyb",
    "v_card": "sc-bcXHqe jSNkIw",
}
# Whole class values on a division results page.
RESULTS_SELECTORS = {
    "matchweek": "sc-dkrFOg iKscri",
    "match_link": "sc-bcXHqe sc-gswNZR kondVZ cjNVfZ",
}

_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr param keygen basefont "
    "bgsound frame".split())
# Start tags that close an open <p> (HTML tree construction rules).
_CLOSES_P = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer header hgroup main menu nav ol p search section summary ul h1 h2 h3 h4 h5 "
    "h6 pre listing form plaintext table hr xmp li dd dt".split())
_SCOPE = frozenset("button table td th html template object caption marquee applet".split())
_RAW_TEXT = frozenset(("script", "style"))


def element_text(parts) -> str:
    """Rendered-text approximation: white-space runs to one space, trimmed."""
    return " ".join("".join(parts).split())


def _drop(items, obj):
    """Remove ``obj`` by identity (equal empty buffers must not be confused)."""
    for i in range(len(items) - 1, -1, -1):
        if items[i] is obj:
            del items[i]
            return


class _Frame:
    __slots__ = ("tag", "block_child_seen", "in_block", "in_h_goals", "in_v_goals", "captures",
                 "scorer", "card", "link")

    def __init__(self, tag):
        self.tag = tag
        self.block_child_seen = False
        self.in_block = False
        self.in_h_goals = False
        self.in_v_goals = False
        self.captures = None
        self.scorer = None
        self.card = None
        self.link = None


# Tags as nearly all pages write them: quoted attributes with one space before each.
_START = re.compile(r'<([a-zA-Z][a-zA-Z0-9]*)((?: [a-zA-Z-]+="[^"]*")*)>')
_ATTRIBUTE = re.compile(r' ([a-zA-Z-]+)="([^"]*)"')
_END = re.compile(r"</([a-zA-Z][a-zA-Z0-9]*)>")
# Elements whose content the parser doesn't read as tags, or not in every Python version.
_OWN_CONTENT = frozenset(
    "script style textarea title iframe noembed noframes noscript xmp plaintext".split())
_SEEN: dict = {}  # start tag -> its name and attributes


class _QuickParser(HTMLParser):
    """``HTMLParser`` that takes plain tags in one step and remembers the short ones."""

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def updatepos(self, i, j):  # nobody asks for line numbers
        return j

    def parse_starttag(self, i):
        match = _START.match(self.rawdata, i)
        if match is None:
            return super().parse_starttag(i)
        text = match.group()
        known = _SEEN.get(text)
        if known is None:
            tag = match.group(1).lower()
            if tag in _OWN_CONTENT:
                return super().parse_starttag(i)
            known = tag, [(k.lower(), unescape(v)) for k, v in _ATTRIBUTE.findall(match.group(2))]
            if len(_SEEN) < 5000 and len(text) < 200:
                _SEEN[text] = known
        self.lasttag = known[0]
        self.handle_starttag(*known)
        return match.end()

    def parse_endtag(self, i):
        match = None if self.cdata_elem else _END.match(self.rawdata, i)
        if match is None:
            return super().parse_endtag(i)
        self.handle_endtag(match.group(1).lower())
        return match.end()


class _PageReader(_QuickParser):
    """Streams a page once and keeps only the facts the jobs need."""

    def __init__(self, selectors):
        super().__init__()
        self.by_class = {v: k for k, v in selectors.items()}
        self.root = _Frame("#root")
        self.stack = [self.root]
        self.active = []  # text buffers of open elements whose text is wanted
        self.open_scorers = []
        self.open_cards = []
        self.open_links = []
        self.has_panel = False
        self.teams = []
        self.managers = []
        self.score = None
        self.scorers = []
        self.cards = []
        self.positions = {"h": 0, "v": 0, "hc": 0, "vc": 0}
        self.label = None
        self.links = []

    # -- tree maintenance -------------------------------------------------
    def _pop(self):
        frame = self.stack.pop()
        if frame.captures is not None:
            for buf in frame.captures:
                _drop(self.active, buf)
        if frame.scorer is not None:
            _drop(self.open_scorers, frame.scorer)
        if frame.card is not None:
            _drop(self.open_cards, frame.card)
        if frame.link is not None:
            _drop(self.open_links, frame.link)

    def _close_open_p(self):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag == "p":
                while len(self.stack) > i:
                    self._pop()
                return
            if tag in _SCOPE:
                return

    def _capture(self, frame, buf):
        if frame.captures is None:
            frame.captures = []
        frame.captures.append(buf)
        self.active.append(buf)

    def handle_starttag(self, tag, attrs):
        if tag in _CLOSES_P:
            self._close_open_p()
        if tag == "br":
            for buf in self.active:
                buf.append(" ")
        cls = None
        href = None
        fill = None
        for k, v in attrs:
            if k == "class" and cls is None:
                cls = v
            elif k == "href" and href is None:
                href = v
            elif k == "fill" and fill is None:
                fill = v
        role = self.by_class.get(cls) if cls is not None else None
        # facts that depend only on open ancestors (also for void elements)
        if tag == "svg":
            for rec in self.open_scorers:
                rec["fills"].append(fill)
        if tag == "a":
            for rec in self.open_links:
                if not rec["has_a"]:
                    rec["has_a"] = True
                    rec["href"] = None if href is None else href.strip()
        if tag in _VOID:
            return
        parent = self.stack[-1]
        frame = _Frame(tag)
        frame.in_block = parent.in_block
        frame.in_h_goals = parent.in_h_goals
        frame.in_v_goals = parent.in_v_goals
        if tag == "p":
            for rec in self.open_scorers:
                rec["n_p"] += 1
                if rec["n_p"] == 2:
                    buf = []
                    rec["name"] = buf
                    self._capture(frame, buf)
            for rec in self.open_cards:
                if rec["label"] is None:
                    buf = []
                    rec["label"] = buf
                    self._capture(frame, buf)
        if role is not None:
            self._open_role(role, frame, parent)
        self.stack.append(frame)

    def _open_role(self, role, frame, parent):
        if role == "panel":
            self.has_panel = True
        elif role == "team" or role == "manager":
            buf = []
            (self.teams if role == "team" else self.managers).append(buf)
            self._capture(frame, buf)
        elif role == "score":
            if self.score is None:
                self.score = []
                self._capture(frame, self.score)
        elif role == "scorer_block":
            if not parent.block_child_seen:
                parent.block_child_seen = True
                frame.in_block = True
        elif role == "h_goals":
            frame.in_h_goals = frame.in_h_goals or parent.in_block
        elif role == "v_goals":
            frame.in_v_goals = frame.in_v_goals or parent.in_block
        elif role in ("h_scorer", "v_scorer"):
            side = role[0]
            if (parent.in_h_goals if side == "h" else parent.in_v_goals):
                self.positions[side] += 1
                rec = {"side": side, "position": self.positions[side], "n_p": 0, "name": None,
                       "fills": []}
                self.scorers.append(rec)
                self.open_scorers.append(rec)
                frame.scorer = rec
        elif role in ("h_card", "v_card"):
            side = role[0]
            self.positions[side + "c"] += 1
            rec = {"side": side, "position": self.positions[side + "c"], "label": None}
            self.cards.append(rec)
            self.open_cards.append(rec)
            frame.card = rec
        elif role == "matchweek":
            if self.label is None:
                self.label = []
                self._capture(frame, self.label)
        elif role == "match_link":
            rec = {"has_a": False, "href": None}
            self.links.append(rec)
            self.open_links.append(rec)
            frame.link = rec

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                while len(self.stack) > i:
                    self._pop()
                return

    def handle_data(self, data):
        if self.active and self.stack[-1].tag not in _RAW_TEXT:
            for buf in self.active:
                buf.append(data)

    def finish(self):
        try:
            self.close()
        except Exception:  # malformed tail: keep what was read
            pass
        while len(self.stack) > 1:
            self._pop()


def _feed(reader, html):
    try:
        reader.feed(html)
    except Exception:  # a broken page yields what could be read before the break
        pass
    reader.finish()
    return reader


class _ElementLister(_QuickParser):
    def __init__(self):
        super().__init__()
        self.tags = []
        self.classes = []

    def handle_starttag(self, tag, attrs):
        self.tags.append("block" if tag in _CLOSES_P and tag != "p" else tag)
        self.classes.append(next((v for k, v in attrs if k == "class"), None))

    def finish(self):
        self.close()


def list_elements(batches):
    """mapInArrow body: (build, url, tags, classes) with every start tag of a page, in order.

    Block elements count as one tag: a page served again may have a nav where a div was.
    """
    for batch in slices(batches):
        pages = [_feed(_ElementLister(), html) for html in batch.column("html").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("build"), batch.column("url"),
             pa.array([p.tags for p in pages], pa.list_(pa.string())),
             pa.array([p.classes for p in pages], pa.list_(pa.string()))],
            names=["build", "url", "tags", "classes"])


def read_match_page(html, selectors=MATCH_SELECTORS):
    """Raw facts of one match page, as a dict matching ``MATCH_PAGE_TYPE``."""
    if html is None:
        return {"has_panel": False, "teams": [], "managers": [], "score_text": None,
                "scorers": [], "cards": []}
    r = _feed(_PageReader(selectors), html)
    cards = sorted(r.cards, key=lambda c: (c["side"] != "h", c["position"]))
    return {
        "has_panel": r.has_panel,
        "teams": [element_text(b) for b in r.teams],
        "managers": [element_text(b) for b in r.managers],
        "score_text": None if r.score is None else element_text(r.score),
        "scorers": [{"side": s["side"], "position": s["position"],
                     "name": None if s["name"] is None else element_text(s["name"]),
                     "n_p": s["n_p"], "real_goals": len(s["fills"]), "fills": s["fills"]}
                    for s in r.scorers],
        "cards": [{"side": c["side"], "position": c["position"],
                   "label": None if c["label"] is None else element_text(c["label"])}
                  for c in cards],
    }


def read_results_page(html):
    """Matchweek label and match links of one results page."""
    if html is None:
        return {"label": None, "links": []}
    r = _feed(_PageReader(RESULTS_SELECTORS), html)
    return {"label": None if r.label is None else element_text(r.label),
            "links": [rec["href"] for rec in r.links]}


_SCORER = pa.struct([("side", pa.string()), ("position", pa.int32()), ("name", pa.string()),
                     ("n_p", pa.int32()), ("real_goals", pa.int64()),
                     ("fills", pa.list_(pa.string()))])
_CARD = pa.struct([("side", pa.string()), ("position", pa.int32()), ("label", pa.string())])
MATCH_PAGE_ARROW = pa.struct([
    ("has_panel", pa.bool_()), ("teams", pa.list_(pa.string())),
    ("managers", pa.list_(pa.string())), ("score_text", pa.string()),
    ("scorers", pa.list_(_SCORER)), ("cards", pa.list_(_CARD))])
RESULTS_PAGE_ARROW = pa.struct([("label", pa.string()), ("links", pa.list_(pa.string()))])

MATCH_PAGE_DDL = (
    "struct<has_panel:boolean,teams:array<string>,managers:array<string>,score_text:string,"
    "scorers:array<struct<side:string,position:int,name:string,n_p:int,real_goals:bigint,"
    "fills:array<string>>>,cards:array<struct<side:string,position:int,label:string>>>")
RESULTS_PAGE_DDL = "struct<label:string,links:array<string>>"

# Pages that a task holds as Python objects at once.
PAGES_AT_ONCE = 200


def slices(batches):
    """The batches cut into pieces of at most ``PAGES_AT_ONCE`` rows, without a copy."""
    for batch in batches:
        for start in range(0, batch.num_rows, PAGES_AT_ONCE):
            yield batch.slice(start, PAGES_AT_ONCE)


def parse_batches(batches, html_col, out_col, kind, selectors_col=None):
    """mapInArrow body: drop the html column, append the parsed struct.

    ``selectors_col`` names a map column with the selectors of each match page.
    """
    reader, arrow_type = ((read_match_page, MATCH_PAGE_ARROW) if kind == "match"
                          else (read_results_page, RESULTS_PAGE_ARROW))
    for batch in slices(batches):
        names = batch.schema.names
        idx = names.index(html_col)
        pages = batch.column(idx).to_pylist()
        if selectors_col is None:
            parsed = [reader(h) for h in pages]
        else:
            selectors = batch.column(names.index(selectors_col)).to_pylist()
            parsed = [reader(h, dict(s)) for h, s in zip(pages, selectors, strict=True)]
        cols = [batch.column(i) for i in range(len(names)) if i != idx]
        out_names = [n for i, n in enumerate(names) if i != idx] + [out_col]
        cols.append(pa.array(parsed, type=arrow_type))
        yield pa.RecordBatch.from_arrays(cols, names=out_names)
