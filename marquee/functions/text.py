"""Column expressions for cleaning dump fields, chart lines and scraped values.

All of these are native Spark expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalog dumps' missing-value marker: the two characters backslash and N.
MISSING_MARKER = "\\N"

# Leading / trailing white space as Python's str.strip() sees it: Unicode
# White_Space plus the four ASCII separator controls.
_WS = "[\\s\\x{1c}-\\x{1f}]"
_SPACES = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Trailing "... READ MORE" of the store's truncated synopses.
_READ_MORE = "(?U)" + _WS + "*\\.\\.\\. READ MORE$"


def col_(c: str | Column) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def unmark(c: str | Column) -> Column:
    """Null when the field is the dump's missing marker (a null stays null)."""
    c = col_(c)
    return F.when(c != F.lit(MISSING_MARKER), c)


def strip_ws(c: str | Column) -> Column:
    """Trim white space at both ends, keeping case and inner text."""
    return F.btrim(col_(c), F.lit(_SPACES))


def digits_int(c: str | Column, cast: str = "int") -> Column:
    """The text as an integer when it is one or more ASCII digits, else null."""
    c = col_(c)
    return F.when(c.rlike("\\A[0-9]+\\z"), c.try_cast(cast))


def year4(c: str | Column) -> Column:
    """Trimmed text as int when it is exactly four ASCII digits, else null."""
    t = strip_ws(c)
    return F.when(t.rlike("\\A[0-9]{4}\\z"), t.try_cast("int"))


def split_list(c: str | Column, keep_empty_items: bool = True) -> Column:
    """Comma-joined text to an array, in order; null when the field is empty."""
    c = col_(c)
    parts = F.split(c, ",", -1)
    if not keep_empty_items:
        parts = F.filter(parts, lambda x: x != F.lit(""))
    return F.when(c != F.lit(""), parts)


# A JSON array whose items are all JSON strings (escapes allowed).  Every repeat
# is possessive: nothing is ever tried twice, so lists of any length fit the stack.
_JSON_STRING = '"(?:[^"\\\\\\x00-\\x1f]++|\\\\(?:["\\\\/bfnrt]|u[0-9a-fA-F]{4}))*+"'
_JSON_STRING_ARRAY = (
    "\\A\\s*+\\[\\s*+(?:" + _JSON_STRING + "\\s*+(?:,\\s*+" + _JSON_STRING + "\\s*+)*+)?+\\]\\s*+\\z")


def json_string_array(c: str | Column) -> Column:
    """Parse a JSON array of strings; null unless the text is exactly that."""
    c = col_(c)
    return F.when(c.rlike(_JSON_STRING_ARRAY), F.from_json(c, "array<string>"))


def clean_synopsis(c: str | Column) -> Column:
    """Drop a trailing '... READ MORE' (and the white space before it), trim; empty is null."""
    c = col_(c)
    t = strip_ws(F.when(c.contains("... READ MORE"), F.regexp_replace(c, _READ_MORE, "")).otherwise(c))
    return F.when(t != F.lit(""), t)


def nonempty(c: str | Column) -> Column:
    """Null for an empty text."""
    c = col_(c)
    return F.when(c != F.lit(""), c)


def lower_query(c: str | Column) -> Column:
    """The lower-cased search query for a title (full Unicode case mapping)."""
    return F.lower(col_(c))


def search_url(c: str | Column, site: str) -> Column:
    """Review-site search URL: spaces become %20 and nothing else is escaped."""
    return F.concat(F.lit(site.rstrip("/") + "/search?search="),
                    F.replace(col_(c), F.lit(" "), F.lit("%20")))


TOP_CRITICS_SUFFIX = "/reviews?type=top_critics"


def top_critics_url(movie_url: str | Column) -> Column:
    """The top-critics review page URL of a movie URL."""
    return F.concat(col_(movie_url), F.lit(TOP_CRITICS_SUFFIX))


def all_reviews_url(top_url: str | Column) -> Column:
    """The top-critics URL without its query string."""
    return F.substring_index(col_(top_url), "?", 1)


def movie_slug(url: str | Column) -> Column:
    """Path segment after '/m/' up to the next '/' or '?'; null without '/m/'."""
    u = col_(url)
    return F.when(u.contains("/m/"), F.regexp_extract(u, "/m/([^/?]*)", 1))


def slug_title(slug: str | Column) -> Column:
    """Slug to a readable title: underscores to spaces, each word capitalised."""
    return F.initcap(F.replace(col_(slug), F.lit("_"), F.lit(" ")))


def box_office_amount(c: str | Column) -> Column:
    """Drop '$' and ',' and read a whole number; null unless only digits remain."""
    return digits_int(F.translate(col_(c), "$,", ""), "bigint")


def content_rating(c: str | Column) -> Column:
    """Remove each parenthesised note and the one white-space character before it."""
    return F.regexp_replace(col_(c), "(?U)\\s?\\([^)]*\\)", "")


def genre_list(c: str | Column) -> Column:
    """Remove spaces and newlines, split on commas; ['None'] when the label is absent."""
    c = col_(c)
    return F.coalesce(F.split(F.translate(c, " \n", ""), ",", -1), F.array(F.lit("None")))


def url_param(url: str | Column, name: str) -> Column:
    """Value of a query-string parameter, null when absent."""
    v = F.regexp_extract(col_(url), f"[?&]{name}=([^&#]*)", 1)
    return F.when(col_(url).rlike(f"[?&]{name}="), v)


def last_path_id(url: str | Column) -> Column:
    """Last path segment (before any query string) as bigint, null unless digits."""
    path = F.substring_index(F.substring_index(col_(url), "?", 1), "#", 1)
    return digits_int(F.substring_index(path, "/", -1), "bigint")
