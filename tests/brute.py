"""Plain-Python restatements of the page jobs, page by page, used to check the Spark plans.

Each function takes one parsed page (the node columns of ``parse_html``)
and walks it directly, the slow and obvious way: no joins, no windows.
"""

from __future__ import annotations

import re
from urllib.parse import urljoin

from gleaner.operators.dom import TEXT, parse_html


class Page:
    def __init__(self, url: str, body: str):
        self.url = url
        t = parse_html(body)
        self.tags, self.attrs, self.texts = t.tags, [dict(a) if a else {} for a in t.attrs], t.texts
        self.parents, self.ends, self.ancestors = t.parents, t.ends, t.ancestors
        self.n = len(self.tags)

    def cls(self, i) -> str:
        return self.attrs[i].get("class", "")

    def tokens(self, i):
        return self.cls(i).split()

    def text(self, i) -> str:
        return "".join(self.texts[j] for j in range(i, self.ends[i] + 1) if self.tags[j] == TEXT)

    def first_href(self, i):
        for j in range(i + 1, self.ends[i] + 1):
            if self.tags[j] == "a":
                return self.attrs[j].get("href")
        return None

    def nearest(self, i, tags):
        for a in reversed(self.ancestors[i]):
            if self.tags[a] in tags:
                return a
        return None


def collapse(s: str) -> str:
    return " ".join(s.split())


def cells(page: Page):
    """table_cells rows of one page: dicts with positions, tag, section, row_class, text, raw, href."""
    tables = [i for i in range(page.n) if page.tags[i] == "table"]
    tpos = {t: k for k, t in enumerate(tables)}
    rows_of = {}
    for i in range(page.n):
        if page.tags[i] == "tr":
            t = page.nearest(i, {"table"})
            if t is not None:
                rows_of.setdefault(t, []).append(i)
    rpos = {r: k for t, rs in rows_of.items() for k, r in enumerate(rs)}
    out, per_row = [], {}
    for i in range(page.n):
        if page.tags[i] not in ("td", "th"):
            continue
        t = page.nearest(i, {"table"})
        r = page.nearest(i, {"tr"})
        if t is None or r is None or page.ancestors[i].index(r) < page.ancestors[i].index(t):
            continue
        col = per_row.get(r, 0)
        per_row[r] = col + 1
        sec = page.nearest(i, {"thead", "tbody", "tfoot"})
        raw = page.text(i)
        out.append(dict(
            table_id=t, table_pos=tpos[t], row_id=r, row_pos=rpos[r], col_pos=col, tag=page.tags[i],
            section=page.tags[sec] if sec is not None else "", row_class=page.attrs[r].get("class", ""),
            raw=raw, text=collapse(raw), href=page.first_href(i),
        ))
    return out


def row_positions(page: Page):
    """For each table of a page in document order, how many rows it has; rows and tables may have no cells."""
    tables = [i for i in range(page.n) if page.tags[i] == "table"]
    return [sum(page.tags[i] == "tr" and page.nearest(i, {"table"}) == t for i in range(page.n)) for t in tables]


def layout(page: Page) -> str:
    els = range(page.n)
    if any("_viewType_table" in page.attrs[i].get("id", "") for i in els if page.tags[i] != TEXT):
        return "toggle"
    if sum(1 for i in els if "sidearm-table" in page.tokens(i)) == 1:
        return "category"
    if any(page.tags[i] == "section" and page.cls(i) == "staff-directory" for i in els):
        return "sections"
    if sum(1 for i in els if page.tags[i] == "table" and page.cls(i) == "roster") == 1:
        return "roster"
    return "unknown"


LEAD_EMAIL = re.compile(r"^([\w.\-]+@[\w.\-]+\.\w+)")
LEAD_PHONE = re.compile(r"^([\d()\- ]{10,})")


def value(raw: str) -> str:
    c = collapse(raw)
    m = LEAD_EMAIL.match(c)
    if m:
        return m.group(1)
    m = LEAD_PHONE.match(c)
    if m:
        return m.group(1).strip()
    return c


def field(header: str):
    h = header.lower()
    if "name" in h:
        return "name"
    if "title" in h or "position" in h or "postion" in h:
        return "title"
    if "mail" in h or "address" in h:
        return "email"
    if "phone" in h or "tel" in h:
        return "phone"
    return None


def record(url, dept, headers, row_cells, name_href_cells=None):
    """Pair headers and cells by position (cut to the shorter); None when no pair."""
    n = min(len(headers), len(row_cells))
    if n == 0:
        return None
    rec = {"department": dept, "name": "", "title": "", "email": "", "phone": "", "profile_link": None}
    seen = set()
    for k in range(n):
        f = field(headers[k])
        if f is None or f in seen:
            continue
        seen.add(f)
        rec[f] = value(row_cells[k]["raw"])
        if f == "name":
            href = row_cells[k]["href"]
            rec["profile_link"] = urljoin(url, href) if href is not None else None
    return rec


def _rows(cs):
    by_row = {}
    for c in cs:
        by_row.setdefault((c["table_pos"], c["row_pos"]), []).append(c)
    return {k: sorted(v, key=lambda c: c["col_pos"]) for k, v in sorted(by_row.items())}


def extract_toggle(page: Page):
    cs = cells(page)
    out = []
    for tp in sorted({c["table_pos"] for c in cs}):
        rows = {k: v for k, v in _rows(cs).items() if k[0] == tp}
        dept, headers = "", []
        for v in rows.values():
            if "s-table-header__row--heading" in v[0]["row_class"].split() and dept == "":
                dept = v[0]["text"]
        for v in rows.values():
            if "s-table-header__row--subheading" in v[0]["row_class"].split() and not headers:
                headers = [c["text"] for c in v if c["tag"] == "th"]
        for v in rows.values():
            body = [c for c in v if c["section"] == "tbody"]
            if not body:
                continue
            r = record(page.url, dept, headers, body)
            if r and any(r[f] != "" for f in ("name", "title", "email", "phone")):
                out.append(r)
    return out


def extract_category(page: Page):
    cs = cells(page)
    tables = [i for i in range(page.n) if page.tags[i] == "table" and "sidearm-table" in page.tokens(i)]
    if not tables:
        return []
    mine = [c for c in cs if c["table_id"] == tables[0]]
    rows = _rows(mine)
    headers = []
    for v in rows.values():
        th = [c["text"] for c in v if c["tag"] == "th"]
        if th:
            headers = th
            break
    out, dept = [], ""
    for v in rows.values():
        toks = v[0]["row_class"].split()
        if "sidearm-staff-category" in toks:
            dept = collapse(" ".join(c["raw"] for c in v))
        elif "sidearm-staff-member" in toks:
            r = record(page.url, dept, headers, v)
            if r:
                out.append(r)
    return out


def extract_sections(page: Page):
    cs = cells(page)
    out = []
    secs = [i for i in range(page.n) if page.tags[i] == "section" and page.cls(i) == "staff-directory"]
    for s in secs:
        heads = [j for j in range(s + 1, page.ends[s] + 1) if page.tags[j] in ("h1", "h2", "h3", "h4", "h5", "h6")]
        dept = collapse(page.text(heads[0])) if heads else ""
        mine = [c for c in cs if page.nearest(c["table_id"], {"section"}) is not None
                and _innermost_sd(page, c["table_id"]) == s]
        for tp in sorted({c["table_pos"] for c in mine}):
            tcs = [c for c in mine if c["table_pos"] == tp]
            headers = [c["text"] for c in tcs if c["section"] == "thead" and c["tag"] == "th"]
            if not any(h != "" for h in headers):
                headers = ["name", "title", "email", "phone"]
            for v in _rows([c for c in tcs if c["section"] == "tbody"]).values():
                r = record(page.url, dept, headers, v)
                if r:
                    out.append(r)
    return out


def _innermost_sd(page: Page, i):
    for a in reversed(page.ancestors[i]):
        if page.tags[a] == "section" and page.cls(a) == "staff-directory":
            return a
    return None


def extract_roster(page: Page):
    cs = cells(page)
    rows = _rows(cs)
    headers, n_first = None, 1
    for v in rows.values():
        if "roster-header" in v[0]["row_class"].split():
            tds = [c for c in v if c["tag"] == "td"]
            if tds:
                headers = [h.strip().lower() for h in tds[0]["text"].split("&")] + [c["text"].lower() for c in tds[1:]]
                n_first = len(tds[0]["text"].split("&"))
                break
    if headers is None:
        headers = []
    out = []
    for v in rows.values():
        if not v[0]["row_class"].startswith("roster-row"):
            continue
        tds = [c for c in v if c["tag"] == "td"]
        if not tds:
            continue
        pieces = [dict(raw=p.strip(), href=tds[0]["href"]) for p in tds[0]["raw"].split("\n")[:n_first]]
        pieces += [dict(raw="", href=None)] * (n_first - len(pieces))
        r = record(page.url, "", headers, pieces + tds[1:])
        if r:
            out.append(r)
    return out


EXTRACTORS = {"toggle": extract_toggle, "category": extract_category, "sections": extract_sections,
              "roster": extract_roster}
