"""Cell-level and row-level jobs against plain-Python restatements over the same pages."""

from __future__ import annotations

import os
import re
from urllib.parse import urljoin, urlsplit

import pytest

from gleaner.plans import cells as jobs
from gleaner.plans import links, profiles
from gleaner.sources.snapshots import usable_snapshots
from gleaner.sources.tables import read_table
from tests import brute


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def corpus(request, spark, data_root):
    data_dir = os.path.join(data_root, request.param)
    rows = usable_snapshots(read_table(spark, data_dir, "snapshots")).select("url", "final_url", "body").collect()
    pages = {r.url: brute.Page(r.url, r.body) for r in rows}
    finals = {r.url: r.final_url for r in rows}
    return data_dir, pages, finals


def _key(t):
    return tuple((x is None, "" if x is None else str(x)) for x in t)


def _sorted(rows):
    return sorted((tuple(r) for r in rows), key=_key)


def _cells(pages):
    for u, p in pages.items():
        for c in brute.cells(p):
            yield u, c


EMAIL = re.compile(r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+")


def tokens(raw):
    return [t.strip() for t in re.split(r"[\n|]", raw) if t.strip()]


def find_email(raw):
    toks = tokens(raw)
    for i, t in enumerate(toks):
        if t.lower() in ("email:", "e") and i + 1 < len(toks):
            return toks[i + 1]
    for t in toks:
        found = EMAIL.findall(t)
        if found:
            return " ".join(found)
    return ""


def find_phone(raw):
    toks = tokens(raw)
    for i, t in enumerate(toks):
        if t.lower() in ("phone:", "phone number:", "p") and i + 1 < len(toks):
            return toks[i + 1]
    for t in toks:
        if sum(ch.isdigit() for ch in t) >= 5:
            return t
    return ""


def tidy(raw):
    s = re.sub(r"[\r\t\n]", "", raw)
    s = re.sub(r"(?i)phone:|email:|e-mail:|tel:|mailto:", "", s)
    return s.strip()


def clean(raw):
    c = " ".join(raw.split())
    m = re.match(r"^([\w.\-]+@[\w.\-]+\.\w+)", c)
    if m:
        return m.group(1)
    m = re.match(r"^([\d()\- ]{10,})", c)
    if m:
        return m.group(1).strip()
    m = re.search(r"(https?://[\w.\-]+)", c)
    if m:
        return m.group(1)
    markers = ["var ", "function", "{", ";"]
    if any(k in c for k in markers):
        for line in raw.strip().split("\n"):
            line = line.strip()
            if line and not any(k in line for k in markers):
                return line
    return c


def test_cell_cleaners(spark, corpus):
    data_dir, pages, _ = corpus
    key = ["url", "table_pos", "row_pos", "col_pos"]
    cases = [
        (jobs.tidy_text_job, ["value"], lambda c: (tidy(c["raw"]),)),
        (jobs.clean_cells_job, ["value"], lambda c: (clean(c["raw"]),)),
        (jobs.find_emails_job, ["email", "has_email"], lambda c: (find_email(c["raw"]), bool(EMAIL.search(c["raw"])))),
        (jobs.find_phones_job, ["phone"], lambda c: (find_phone(c["raw"]),)),
    ]
    for job, cols, fn in cases:
        got = _sorted(job(spark, data_dir).select(*key, *cols).collect())
        want = _sorted((u, c["table_pos"], c["row_pos"], c["col_pos"], *fn(c)) for u, c in _cells(pages))
        assert got == want, job.__name__


def test_labelled_values(spark, corpus):
    data_dir, pages, _ = corpus
    got = _sorted(jobs.labelled_values_job(spark, data_dir).collect())
    want = []
    for u, c in _cells(pages):
        t = c["raw"]
        if ":" in t:
            label, value = t.split(":", 1)
            if label.strip():
                want.append((u, c["table_pos"], c["row_pos"], c["col_pos"], label.strip().lower(), value.strip()))
    assert got == _sorted(want)


def test_row_kinds_and_carry_down(spark, corpus):
    data_dir, pages, _ = corpus
    words = {"Name", "Title", "Position", "Email", "Phone", "Department", "Twitter"}
    kinds, filled, yields = [], [], {}
    for u, p in pages.items():
        counts = brute.row_positions(p)
        yields |= {(u, tp): 0 for tp in range(len(counts))}
        rows = {(tp, rp): [] for tp, n in enumerate(counts) for rp in range(n)}
        for c in brute.cells(p):
            rows[c["table_pos"], c["row_pos"]].append(c)
        current = {}
        for (tp, rp), cs in sorted(rows.items()):
            texts = [c["text"] for c in sorted(cs, key=lambda c: c["col_pos"])]
            non_empty = [t for t in texts if t != ""]
            if not non_empty:
                kind, dept = "empty", ""
            elif sum(t in words for t in texts) >= 3:
                kind, dept = "header", ""
            elif len(non_empty) == 1:
                kind, dept = "department", non_empty[0].split("|")[0].strip()
            else:
                kind, dept = "data", ""
            kinds.append((u, tp, rp, kind, dept))
            if kind == "department":
                current[tp] = dept
            if kind == "data":
                filled.append((u, tp, rp, current.get(tp, "")))
                yields[(u, tp)] += 1
    assert _sorted(jobs.classify_rows_job(spark, data_dir).collect()) == _sorted(kinds)
    assert _sorted(jobs.fill_down_departments_job(spark, data_dir).collect()) == _sorted(filled)
    kept = []
    for u in pages:
        before = 0
        for (uu, tp) in sorted(k for k in yields if k[0] == u):
            if before <= 1:
                kept.append((u, tp, yields[(u, tp)]))
            before += yields[(u, tp)]
    assert _sorted(jobs.first_productive_tables_job(spark, data_dir).collect()) == _sorted(kept)


def test_header_rows_and_columns(spark, corpus):
    data_dir, pages, _ = corpus
    words = ["name", "title", "position", "mail", "phone", "twitter", "social", "department"]
    located, mapped = [], []
    for u, p in pages.items():
        rows = {}
        for c in brute.cells(p):
            rows.setdefault(c["table_pos"], {}).setdefault(c["row_pos"], []).append(c)
        for tp, rs in rows.items():
            hdr = None
            for rp in sorted(rs):
                if any(c["section"] == "thead" and c["tag"] == "th" for c in rs[rp]):
                    hdr = (rp, "thead")
                    break
            if hdr is None:
                for rp in sorted(rs):
                    text = " ".join(c["text"] for c in sorted(rs[rp], key=lambda c: c["col_pos"])).lower()
                    if sum(w in text for w in words) >= 3:
                        hdr = (rp, "words")
                        break
            if hdr is None:
                continue
            located.append((u, tp, hdr[0], hdr[1]))
            roles = {"name": ["name"], "title": ["title", "position"], "mail": ["mail"], "phone": ["phone"],
                     "twitter": ["twitter", "social"]}
            cols = []
            for role, ws in roles.items():
                hits = [c["col_pos"] for c in rs[hdr[0]] if any(w in c["text"].lower() for w in ws)]
                cols.append(max(hits) if hits else -1)
            mapped.append((u, tp, *cols))
    assert _sorted(jobs.locate_header_row_job(spark, data_dir).collect()) == _sorted(located)
    assert _sorted(jobs.map_columns_job(spark, data_dir).collect()) == _sorted(mapped)


def test_nearest_heading(spark, corpus):
    data_dir, pages, _ = corpus
    want = []
    for u, p in pages.items():
        last, pos = "", 0
        for i in range(p.n):
            if p.tags[i] in ("h1", "h2", "h3", "h4", "h5", "h6", "center"):
                t = " ".join(p.text(i).split())
                if t:
                    last = t
            if p.tags[i] == "table":
                want.append((u, pos, last))
                pos += 1
    assert _sorted(jobs.nearest_heading_job(spark, data_dir).collect()) == _sorted(want)


def test_links(spark, corpus):
    data_dir, pages, finals = corpus
    hrefs = set()
    for u, p in pages.items():
        for i in range(p.n):
            if p.tags[i] == "a" and p.attrs[i].get("href") is not None:
                hrefs.add((u, p.attrs[i]["href"]))

    def internal(href, page):
        if href == "":
            return False
        if not href.startswith("http"):
            return True
        a, b = urlsplit(href), urlsplit(page)
        port = lambda s: s.port or {"http": 80, "https": 443}.get(s.scheme)
        return (a.hostname or "") == (b.hostname or "") and port(a) == port(b)

    got = _sorted(jobs.flag_internal_links_job(spark, data_dir).collect())
    assert got == _sorted((u, h, internal(h, u)) for u, h in hrefs)

    def valid(v):
        if v.find("https://") > 1:
            v = re.sub(r"^http://", "", v)
        return v if re.match(r"^https?://[^ ]+$", v) and "null" not in v else ""

    got = _sorted(jobs.validate_urls_job(spark, data_dir).collect())
    assert got == _sorted((h, valid(h)) for h in {h for _, h in hrefs})

    cell_links = {(u, c["href"]) for u, c in _cells(pages) if c["href"] is not None}
    got = _sorted(jobs.resolve_links_job(spark, data_dir).collect())
    assert got == _sorted((u, h, urljoin(u, h)) for u, h in cell_links)

    skip = lambda h: h == "" or h.startswith("#") or h.lower().startswith(("mailto:", "tel:"))
    found = {(u, urljoin(finals[u] or u, h)) for u, h in cell_links if not skip(h)}
    answered = {r.url for r in read_table(spark, data_dir, "snapshots").where("status = 200").select("url").collect()}
    got = {(r.url, r.profile_link, r.fetched) for r in links.discover_profile_links_job(spark, data_dir).collect()}
    assert got == {(u, link, link in answered) for u, link in found}


def test_profiles(spark, corpus):
    data_dir, pages, _ = corpus
    profile_urls = {r.url for r in profiles.profile_images_job(spark, data_dir).select("url").collect()}
    images, blocks = [], []
    for u in profile_urls:
        p = pages[u]
        img = None
        for i in range(p.n):
            if p.tags[i] == "img" and any(
                p.tags[a] == "div" and set(p.tokens(a)) & {"sidearm-staff-member-bio-image", "sidearm-common-bio-image"}
                for a in p.ancestors[i]
            ):
                src = p.attrs[i].get("src")
                img = urljoin(u, src) if src else None
                break
        if img is None:
            for i in range(p.n):
                if p.tags[i] == "meta" and p.attrs[i].get("property") == "og:image":
                    img = p.attrs[i].get("content") or None
                    break
        images.append((u, img))
        bio = ""
        for i in range(p.n):
            if p.tags[i] == "div" and "sidearm-common-bio-full" in p.tokens(i):
                parts = []
                for j in range(i + 1, p.ends[i] + 1):
                    if p.tags[j] == brute.TEXT:
                        parts.append(p.texts[j])
                    elif p.tags[j] == "br":
                        parts.append("\n")
                bio = re.sub(r"\s+\n", "\n", "".join(parts)).strip()
                break
        blocks.append((u, bio))
    assert _sorted(profiles.profile_images_job(spark, data_dir).collect()) == _sorted(images)
    longest = []
    for u in profile_urls:
        p = pages[u]
        ps = [i for i in range(p.n) if p.tags[i] == "p"]
        bio_like = [i for i in ps if any(any(f in p.cls(a) for f in ("bio", "info", "profile", "about"))
                                         for a in p.ancestors[i])]
        cands = bio_like if bio_like else ps[:20]
        texts = [" ".join(p.text(i).split()) for i in cands]
        texts = [t for t in texts if len(t) > 20]
        longest.append((u, max(texts, key=len) if texts else ""))
    assert _sorted(profiles.profile_bio_longest_job(spark, data_dir).collect()) == _sorted(longest)
    assert _sorted(profiles.profile_bio_block_job(spark, data_dir).collect()) == _sorted(blocks)


def test_disambiguate_headers(spark, corpus):
    data_dir, pages, _ = corpus
    want = []
    for u, p in pages.items():
        by_table = {}
        for c in brute.cells(p):
            by_table.setdefault(c["table_pos"], {}).setdefault(c["row_pos"], []).append(c)
        for tp, rows in by_table.items():
            th_rows = [rp for rp in sorted(rows) if any(c["tag"] == "th" for c in rows[rp])]
            if not th_rows:
                continue
            seen = {}
            for c in sorted((c for c in rows[th_rows[0]] if c["tag"] == "th"), key=lambda c: c["col_pos"]):
                name = "_".join(c["text"].lower().split()) if c["text"] else "empty_column"
                k = seen.get(name, 0)
                seen[name] = k + 1
                want.append((u, tp, c["col_pos"], name if k == 0 else f"{name}_{k}"))
    assert _sorted(jobs.disambiguate_headers_job(spark, data_dir).collect()) == _sorted(want)


def test_page_text(spark, corpus):
    data_dir, pages, _ = corpus
    want = [(u, "".join(t for tag, t in zip(p.tags, p.texts) if tag == brute.TEXT)) for u, p in pages.items()]
    got = _sorted(jobs.page_text_job(spark, data_dir).select("url", "text").collect())
    assert got == _sorted(want)
