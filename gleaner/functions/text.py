"""Text-cleaning expressions for cell values, headers and labels.

Everything here is a ``Column → Column`` function built from Spark's string
and regular-expression functions, so it runs inside whole-stage code
generation over any column of any table. Patterns use Java regular
expressions with ``(?U)`` where Python's Unicode-aware classes are meant.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A leading email address: word characters, dots and dashes, '@', a dotted domain.
LEADING_EMAIL = r"(?U)^([\w.\-]+@[\w.\-]+\.\w+)"
# A leading run of ten or more digits, dashes, brackets and spaces (a phone number).
LEADING_PHONE = r"(?U)^([\d()\- ]{10,})"
# The scheme and host of the first http(s) URL in a text.
URL_ROOT = r"(?U)(https?://[\w.\-]+)"
# An email address anywhere: local part, '@', labels with at least one dot.
EMAIL_ANYWHERE = r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)+"
# Words that mark script text inside a cell.
SCRIPT_MARKERS = ["var ", "function", "{", ";"]


def collapse(col: Column) -> Column:
    """White-space runs to a single space, trimmed."""
    return F.trim(F.regexp_replace(col, r"(?U)\s+", " "))


def strip(col: Column) -> Column:
    """Trim white space at both ends (Unicode-aware)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def lead_email_or_phone(collapsed: Column) -> Column:
    """A collapsed cell value reduced to its leading email, else its leading phone run, else unchanged."""
    email = F.regexp_extract(collapsed, LEADING_EMAIL, 1)
    phone = strip(F.regexp_extract(collapsed, LEADING_PHONE, 1))
    return F.when(email != "", email).when(phone != "", phone).otherwise(collapsed)


def staff_value(raw: Column) -> Column:
    """Cell value of a staff table: collapsed, then a leading email or phone alone."""
    return lead_email_or_phone(collapse(raw))


def clean_cell(raw: Column) -> Column:
    """Full cell cleaning: leading email or phone; else a URL's scheme and host; else the first
    script-free raw line when script words occur; else the collapsed text."""
    c = collapse(F.coalesce(raw, F.lit("")))
    email = F.regexp_extract(c, LEADING_EMAIL, 1)
    phone = strip(F.regexp_extract(c, LEADING_PHONE, 1))
    url = F.regexp_extract(c, URL_ROOT, 1)
    has_script = None
    for m in SCRIPT_MARKERS:
        t = c.contains(m)
        has_script = t if has_script is None else (has_script | t)
    lines = F.transform(F.split(strip(F.coalesce(raw, F.lit(""))), "\n"), lambda x: strip(x))

    def clean_line(x):
        ok = x != ""
        for m in SCRIPT_MARKERS:
            ok = ok & ~x.contains(m)
        return ok

    first_clean = F.try_element_at(F.filter(lines, clean_line), F.lit(1))
    return (
        F.when(email != "", email)
        .when(phone != "", phone)
        .when(url != "", url)
        .when(has_script & first_clean.isNotNull(), first_clean)
        .otherwise(c)
    )


def header_field(header: Column) -> Column:
    """Staff field named by a header text: name, title, email, phone, or null when none."""
    h = F.lower(header)
    return (
        F.when(h.contains("name"), F.lit("name"))
        .when(h.contains("title") | h.contains("position") | h.contains("postion"), F.lit("title"))
        .when(h.contains("mail") | h.contains("address"), F.lit("email"))
        .when(h.contains("phone") | h.contains("tel"), F.lit("phone"))
    )


# Contact labels removed by ``tidy`` (matched case-blind).
CONTACT_LABELS = ["Phone:", "Email:", "E-mail:", "Tel:", "mailto:"]


def tidy(raw: Column) -> Column:
    """Delete CR, tab and LF without a space, remove contact labels case-blind, trim."""
    no_breaks = F.regexp_replace(raw, r"[\r\t\n]", "")
    pattern = "(?i)" + "|".join(lab.replace("-", r"\-") for lab in CONTACT_LABELS)
    return strip(F.regexp_replace(no_breaks, pattern, ""))


def tokens(raw: Column) -> Column:
    """Ordered non-blank tokens of a text split on newlines and '|', each trimmed."""
    parts = F.transform(F.split(F.coalesce(raw, F.lit("")), r"[\n|]"), lambda x: strip(x))
    return F.filter(parts, lambda x: x != "")


def _after_label(toks: Column, labels) -> Column:
    """The token following the first token equal (case-blind) to one of ``labels``, or null."""
    low = [lab.lower() for lab in labels]
    idx = F.array_position(F.transform(toks, lambda t: F.lower(t).isin(low)), F.lit(True))
    return F.when(idx > 0, F.get(toks, idx.cast("int")))


def find_emails(raw: Column) -> Column:
    """Email of a cell: the token after an 'email:' or 'e' label, else every address of the first
    token that has any, space-joined; '' when none."""
    toks = tokens(raw)
    labelled = _after_label(toks, ["email:", "e"])
    first_with = F.try_element_at(F.filter(toks, lambda t: F.regexp_like(t, F.lit(EMAIL_ANYWHERE))), F.lit(1))
    found = F.array_join(F.regexp_extract_all(first_with, F.lit(EMAIL_ANYWHERE), 0), " ")
    return F.coalesce(labelled, F.when(first_with.isNotNull(), found), F.lit(""))


def has_email(raw: Column) -> Column:
    return F.coalesce(F.regexp_like(raw, F.lit(EMAIL_ANYWHERE)), F.lit(False))


def find_phones(raw: Column) -> Column:
    """Phone of a cell: the token after a 'phone:', 'phone number:' or 'p' label, else the first
    token with five or more digits, whole; '' when none."""
    toks = tokens(raw)
    labelled = _after_label(toks, ["phone:", "phone number:", "p"])
    digits = F.try_element_at(F.filter(toks, lambda t: F.regexp_count(t, F.lit(r"\d")) >= 5), F.lit(1))
    return F.coalesce(labelled, digits, F.lit(""))


# Words for jobs in a college's athletics department, and the sports that such jobs are named after.
JOB_WORDS = """
    coach coaches director coordinator manager trainer assistant associate administrator president provost dean
    chancellor officer secretary treasurer specialist analyst counselor advisor adviser physician nurse nutritionist
    psychologist therapist dietitian intern fellow chaplain professor lecturer instructor supervisor representative
    recruiter liaison webmaster broadcaster announcer photographer videographer editor designer accountant receptionist
    technician custodian groundskeeper equipment compliance marketing communications operations ticketing eligibility
    athletics athletic volunteer captain chair chairperson interim emeritus strength conditioning staff
""".split()
SPORT_WORDS = """
    archery badminton baseball basketball bowling boxing cheer cheerleading cricket crew curling cycling dance diving
    equestrian esports fencing football golf gymnastics handball hockey judo karate lacrosse polo racquetball rifle
    rodeo rowing rugby running sailing skating skiing snowboarding soccer softball squash surfing swimming tennis
    track triathlon volleyball wrestling
""".split()
TITLE_WORD = r"(?i)\b(" + "|".join(JOB_WORDS + SPORT_WORDS) + r")\b"


def flag_title(text: Column) -> Column:
    """The text holds a job or sport word, in any case."""
    return F.coalesce(F.regexp_like(text, F.lit(TITLE_WORD)), F.lit(False))


def flag_phone(text: Column) -> Column:
    """More than four digits anywhere."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\d")) > 4, F.lit(False))


def flag_email(text: Column) -> Column:
    """The whole text is one email address."""
    return F.coalesce(F.regexp_like(text, F.lit(f"^(?:{EMAIL_ANYWHERE})$")), F.lit(False))


def flag_name(text: Column) -> Column:
    """Two or more words and not an email, a title or a phone number."""
    words = F.size(F.filter(F.split(strip(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: w != ""))
    nonempty = F.coalesce(text, F.lit("")) != ""
    return nonempty & (words >= 2) & ~flag_email(text) & ~flag_title(text) & ~flag_phone(text)


def split_pair(text: Column, sep: str, swap: bool = False):
    """Split at the first ``sep`` into (name, title), both trimmed; swapped when the title comes first."""
    pos = F.locate(sep, text)
    before = strip(F.when(pos > 0, F.substring(text, F.lit(1), pos - 1)))
    after = strip(F.when(pos > 0, F.substr(text, pos + len(sep))))
    return (after, before) if swap else (before, after)


# "City, ST 12345" or "City ST 12345-6789" at the end of an address block.
CITY_STATE_ZIP = r"(?U)^(.*?),?\s+([A-Z]{2})\s+(\d{5}(?:-\d{4})?)\s*$"
# "... located in City, ST" or "... is in City, ST" in prose.
LOCATED_IN = r"(?U)(?:located in|is in)\s+([^,.]+),\s*([A-Z][A-Za-z. ]+?)(?:[.,]|$)"
# A hometown "City, ST" (or "City, State").
HOMETOWN = r"(?U)^\s*([^,]+),\s*(.+?)\s*$"


def parse_location(lines: Column, style: str = "block") -> list[Column]:
    """Street, city, state and ZIP from an address given as an array of lines.

    ``block``: the last line is "City, ST ZIP" and the lines before it are the
    street; ``prose``: "located in City, ST" inside a sentence; ``hometown``:
    "City, ST" with no street or ZIP. Missing parts are ''. States are trimmed.
    """
    text = F.array_join(lines, " ")
    if style == "prose":
        city, state = F.regexp_extract(text, LOCATED_IN, 1), F.regexp_extract(text, LOCATED_IN, 2)
        street, zip_code = F.lit(""), F.lit("")
    elif style == "hometown":
        city, state = F.regexp_extract(text, HOMETOWN, 1), F.regexp_extract(text, HOMETOWN, 2)
        street, zip_code = F.lit(""), F.lit("")
    else:
        last = F.coalesce(F.try_element_at(lines, F.lit(-1)), F.lit(""))
        city = F.regexp_extract(last, CITY_STATE_ZIP, 1)
        state = F.regexp_extract(last, CITY_STATE_ZIP, 2)
        zip_code = F.regexp_extract(last, CITY_STATE_ZIP, 3)
        street = F.array_join(F.slice(lines, 1, F.greatest(F.size(lines) - 1, F.lit(0))), ", ")
    return [strip(street).alias("street"), strip(city).alias("city"), strip(state).alias("state"),
            strip(zip_code).alias("zip")]
