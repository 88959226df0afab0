"""Which staff field a table header names.

A header is cut into words. A word speaks for a field if it is one of the field's words, or a misspelling of a
long one: the same first letter and one wrong letter in four. Compound headers go to the field that is listed
first, so that "Email address" and "Name / e-mail" are email columns, "Name & Title" is a name column and "Job
title" a title column. "Staff" alone heads names. Other headers become slugs.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

FIELD_WORDS = {
    "email": ["email", "mail", "emails"],
    "phone": ["phone", "phones", "tel", "telephone", "telephones", "mobile", "cell", "extension"],
    "name": ["name", "names", "surname"],
    "title": ["title", "titles", "position", "role", "job", "responsibility"],
}
DEFAULT_FIELDS = ["name", "title", "email", "phone"]  # of tables whose headers are all blank
LONG_WORD = 5  # letters; shorter words must be spelled right


def header_words(header: Column) -> Column:
    return F.filter(F.split(F.lower(F.coalesce(header, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _any_speaks_for(words: Column, known: list[str]) -> Column:
    def close(word: Column) -> Column:
        misspelled = [
            (F.left(word, F.lit(1)) == k[0]) & (F.length(word) >= LONG_WORD) & (F.levenshtein(word, F.lit(k)) <= len(k) // 4)
            for k in known if len(k) >= LONG_WORD
        ]
        return F.greatest(word.isin(known), *misspelled, F.lit(False))

    return F.exists(words, close)


def normalized_header(header: Column, position: Column) -> Column:
    """The field that a header names, else its words joined by '_'; ``column_<position>`` if it has none."""
    words = header_words(header)
    field = F.coalesce(*[F.when(_any_speaks_for(words, known), field) for field, known in FIELD_WORDS.items()])
    field = F.coalesce(field, F.when(F.array_join(words, " ") == "staff", F.lit("name")))
    slug = F.when(F.size(words) > 0, F.array_join(words, "_"))
    return F.coalesce(field, slug, F.concat(F.lit("column_"), position.cast("string")))
