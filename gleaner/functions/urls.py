"""URL expressions that run inside the JVM.

Link resolution is needed for every link of every page, so it is written as
Spark column expressions rather than a Python UDF. ``resolve_url`` follows
the standard relative-reference algorithm as Python's ``urljoin`` applies it
(removal of dot segments, empty inner segments dropped when merging, the base
query kept for an empty reference).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Generic URI split (scheme, authority, path, query, fragment); groups 2, 4, 5, 7, 9.
_URI = r"^(([A-Za-z][A-Za-z0-9+.\-]*):)?(//([^/?#]*))?([^?#]*)(\?([^#]*))?(#(.*))?$"


def _clean(c: Column) -> Column:
    """Leading control characters and spaces go; tab, CR and LF are removed anywhere."""
    return F.regexp_replace(F.regexp_replace(c, r"^[\x00-\x20]+", ""), r"[\t\r\n]", "")


def _part(c: Column, group: int) -> Column:
    return F.regexp_extract(c, _URI, group)


def _has(c: Column, pattern: str) -> Column:
    return F.regexp_like(c, F.lit(pattern))


def scheme_of(url: Column) -> Column:
    return F.lower(_part(url, 2))


def authority_of(url: Column) -> Column:
    return _part(url, 4)


def host_of(url: Column) -> Column:
    """Host of an absolute URL, lower-cased, without user info or port."""
    auth = F.regexp_replace(authority_of(url), r"^.*@", "")
    host = F.when(auth.startswith("["), F.regexp_extract(auth, r"^(\[[^\]]*\])", 1)).otherwise(
        F.regexp_replace(auth, r":[^:]*$", "")
    )
    return F.lower(host)


def port_of(url: Column) -> Column:
    """Port of an absolute URL, with the scheme's default (80, 443) when none is written."""
    auth = F.regexp_replace(authority_of(url), r"^.*@", "")
    written = F.regexp_extract(auth, r":([0-9]+)$", 1)
    default = F.when(scheme_of(url) == "https", F.lit("443")).when(scheme_of(url) == "http", F.lit("80"))
    return F.when(written != "", F.regexp_replace(written, "^0+(?=[0-9])", "")).otherwise(default)


def root_of(url: Column) -> Column:
    """``scheme://authority`` of a URL."""
    return F.concat(scheme_of(url), F.lit("://"), authority_of(url))


def strip_fragment(url: Column) -> Column:
    return F.regexp_replace(url, r"#.*$", "")


def _remove_dots(segments: Column) -> Column:
    def step(acc, seg):
        popped = F.when(F.size(acc) > 0, F.slice(acc, 1, F.size(acc) - 1)).otherwise(acc)
        return F.when(seg == "..", popped).when(seg == ".", acc).otherwise(F.concat(acc, F.array(seg)))

    resolved = F.aggregate(segments, F.array().cast("array<string>"), step)
    tail = F.try_element_at(segments, F.lit(-1))
    return F.when(tail.isin(".", ".."), F.concat(resolved, F.array(F.lit("")))).otherwise(resolved)


def _let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` (a one-element ``transform``).

    Resolution reuses each URL part several times; binding the parts keeps
    the expression tree linear in size instead of repeating whole subtrees.
    """
    return F.try_element_at(F.transform(F.array(value), body), F.lit(1))


def _resolve_parts(p: Column) -> Column:
    """Resolved URL from the bound parts of a base and a relative reference."""
    base_parts = F.split(p["bp"], "/")
    base_dir = F.when(F.try_element_at(base_parts, F.lit(-1)) != "", F.slice(base_parts, 1, F.size(base_parts) - 1)).otherwise(
        base_parts
    )

    def merge(m):
        n = F.size(m)
        return F.filter(m, lambda x, i: (i == 0) | (i == n - 1) | (x != ""))

    merged = _let(F.concat(base_dir, F.split(p["hp"], "/")), merge)
    segments = F.when(p["hp"].startswith("/"), F.split(p["hp"], "/")).otherwise(merged)

    def rebuild(joined):
        path = F.when(joined == "", F.lit("/")).otherwise(joined)
        path = F.when((p["ba"] != "") & ~path.startswith("/"), F.concat(F.lit("/"), path)).otherwise(path)
        path = F.when(p["hp"] == "", p["bp"]).otherwise(path)
        query = F.when(p["hp"] == "", F.when(p["hq"] != "", p["hq"]).otherwise(p["bq"])).otherwise(p["hq"])
        prefix = F.when(p["ba"] != "", F.concat(p["bs"], F.lit("://"), p["ba"])).otherwise(
            F.concat(p["bs"], F.lit(":"))
        )
        return F.concat(
            prefix,
            path,
            F.when(query != "", F.concat(F.lit("?"), query)).otherwise(F.lit("")),
            F.when(p["hf"] != "", F.concat(F.lit("#"), p["hf"])).otherwise(F.lit("")),
        )

    return _let(F.array_join(_remove_dots(segments), "/"), rebuild)


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` like ``urllib.parse.urljoin``.

    A reference with a scheme is returned as written; ``//host`` takes the
    base scheme; an empty path keeps the base path (and the base query when
    the reference has none); other paths are merged and dot segments removed.
    Null ``href`` gives null.
    """

    def with_clean(c):
        b, h = c["b"], c["h"]
        parts = F.struct(
            scheme_of(b).alias("bs"), authority_of(b).alias("ba"), _part(b, 5).alias("bp"), _part(b, 7).alias("bq"),
            _part(h, 5).alias("hp"), _part(h, 7).alias("hq"), _part(h, 9).alias("hf"),
        )
        return (
            F.when(c["raw_h"].isNull(), F.lit(None).cast("string"))
            .when(c["raw_b"].isNull() | (b == ""), c["raw_h"])
            .when(h == "", c["raw_b"])
            .when(_has(h, r"^[A-Za-z][A-Za-z0-9+.\-]*:"), h)
            .when(h.startswith("//"), F.concat(scheme_of(b), F.lit(":"), h))
            .otherwise(_let(parts, _resolve_parts))
        )

    cleaned = F.struct(base.alias("raw_b"), href.alias("raw_h"), _clean(base).alias("b"), _clean(href).alias("h"))
    return _let(cleaned, with_clean)


def concat_url(base: Column, href: Column) -> Column:
    """Links not starting with 'http' are appended to the base as written."""
    return F.when(href.startswith("http"), href).otherwise(F.concat(base, href))


def root_url(base: Column, href: Column) -> Column:
    """Links without 'http' anywhere get the base's ``scheme://host`` in front."""
    return F.when(href.contains("http"), href).otherwise(F.concat(root_of(base), href))


def validate_url(value: Column) -> Column:
    """Drop a doubled leading 'http://' and keep only well-formed http(s) URLs without 'null', else ''."""
    repaired = F.when(F.locate("https://", value) > 2, F.regexp_replace(value, r"^http://", "")).otherwise(value)
    ok = _has(repaired, r"^https?://[^ ]+$") & ~repaired.contains("null")
    return F.when(ok, repaired).otherwise(F.lit(""))


def is_internal(href: Column, page_url: Column) -> Column:
    """Empty → false; not starting with 'http' → true; else same host and port as the page."""
    same = (host_of(href) == host_of(page_url)) & F.coalesce(port_of(href) == port_of(page_url), F.lit(False))
    return F.when(F.coalesce(href, F.lit("")) == "", F.lit(False)).when(~href.startswith("http"), F.lit(True)).otherwise(
        same
    )


# Id patterns read from link paths and queries (group 1 is the id).
URL_KEY_PATTERNS = {
    "team_id": r"player-stats/([^/?#]+)/",          # hockey skater statistics: /player-stats/<team>/<season>
    "season_id": r"player-stats/[^/?#]+/([^/?#]+)",
    "player_id": r"/player/([^/?#]+)",               # hockey player profile: /player/<id>/...
    "conf_id": r"[?&]id=([^&#]*)",                   # conference and member pages: ?id=<id>
    "listing_id": r"listing/([^?#]+)",               # member listing: /listing/<id>/
    "team_slug": r"teams/([^?#]+)",                  # member team page: /teams/<slug>/
    "profile_id": r"/staff-directory/[^/?#]+/([0-9]+)",  # staff profile: /staff-directory/<slug>/<id>
}


def url_keys(url: Column) -> list[Column]:
    """Ids found in a URL's path and query, one column per kind ('' when absent); slashes removed
    from listing and team ids."""
    out = []
    for name, pattern in URL_KEY_PATTERNS.items():
        value = F.regexp_extract(url, pattern, 1)
        if name in ("listing_id", "team_slug"):
            value = F.regexp_replace(value, "/", "")
        out.append(value.alias(name))
    return out


# Social sites recognised in links: output column and the host pattern of its links.
SOCIAL_SITES = [
    ("facebook_group", r"facebook\.com/groups/"),
    ("facebook", r"facebook\.com/"),
    ("x", r"(twitter\.com|//x\.com|\.x\.com)/"),
    ("instagram", r"instagram\.com/"),
    ("youtube", r"(youtube\.com|youtu\.be)/"),
]


def social_kind(href: Column, label: Column) -> Column:
    """Which social column a link fills: by its href, or 'website' when its label says so."""
    h = F.lower(F.coalesce(href, F.lit("")))
    kind = None
    for name, pattern in SOCIAL_SITES:
        kind = (F.when(F.regexp_like(h, F.lit(pattern)), F.lit(name)) if kind is None
                else kind.when(F.regexp_like(h, F.lit(pattern)), F.lit(name)))
    return kind.when(F.lower(F.coalesce(label, F.lit(""))).contains("website"), F.lit("website"))
