"""Location, title and token expressions.

Patterns use Java regex syntax.  Punctuation classes stay ASCII (no ``(?U)``),
so ``·`` and typographic quotes survive; white space, word characters and word
boundaries are Unicode-aware.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII punctuation except the comma, removed from locations.
LOCATION_PUNCT = r"[\p{Punct}&&[^,]]"
# ASCII punctuation except the backslash, removed from titles.
TITLE_PUNCT = r"[\p{Punct}&&[^\\]]"
# A run of Unicode white space, no-break space included.
SPACES = r"(?U)\s+"
# The word virtual or online, in any case, not joined to word characters.
ONLINE_WORD = r"(?iU)\b(virtual|online)\b"
# A word token: one word character, then word characters or apostrophes.
TOKEN = r"(?U)\w[\w']*"
# A token made only of digits.
DIGITS_ONLY = r"(?U)^\d+$"
# The mis-decoded middle dot separator (U+00C2 U+00B7).
MISDECODED_SEPARATOR = "Â·"

ONLINE = "Online"
IN_PERSON = "In-Person"

# Topic rules in priority order: the first rule with a keyword that occurs
# anywhere in the lower-cased title wins.
TOPIC_RULES = [
    ("Technology", ["tech", "ai", "data", "python", "coding", "programming", "power bi", "excel"]),
    ("Business & Networking", ["business", "entrepreneur", "startup", "marketing", "finance"]),
    ("Health & Wellness", ["health", "wellness", "yoga", "mental", "meditation"]),
    ("Social", ["meetup", "hangout", "social", "party", "friend", "fun"]),
    ("Career & Jobs", ["career", "job", "resume", "interview", "hiring", "networking"]),
    ("Music & Entertainment", ["music", "concert", "dj", "band"]),
    ("Sports & Outdoors", ["fitness", "hiking", "cycling", "outdoor"]),
    ("Education & Learning", ["education", "seminar", "workshop", "learning"]),
]
OTHER_TOPIC = "Other"

# Map marker colour of each published category; anything else is gray.
CATEGORY_COLORS = {"Business": "blue", "Entertainment": "red", "Other": "orange"}
DEFAULT_COLOR = "gray"

PUBLISHED_CATEGORIES = ["Business", "Entertainment", "Other"]


def strip_location_punct(c: Column) -> Column:
    """Delete ASCII punctuation other than the comma, leaving nothing behind."""
    return F.regexp_replace(c, LOCATION_PUNCT, "")


def repair_location(c: Column) -> Column:
    """Turn the mis-decoded separator into a comma, collapse white space, trim."""
    fixed = F.replace(c, F.lit(MISDECODED_SEPARATOR), F.lit(","))
    return F.trim(F.regexp_replace(fixed, SPACES, " "))


def canonicalize_online(c: Column) -> Column:
    """Replace the whole value with ``Online`` if it has the word virtual or online."""
    return F.when(c.rlike(ONLINE_WORD), F.lit(ONLINE)).otherwise(c)


def clean_location(c: Column) -> Column:
    """The three location cleaning steps, in order; null stays null."""
    return canonicalize_online(repair_location(strip_location_punct(c)))


def mode_contains(location: Column) -> Column:
    """Online if the lower-cased location contains ``online``; null is In-Person."""
    return F.when(F.lower(location).contains("online"), ONLINE).otherwise(IN_PERSON)


def mode_equals(location: Column) -> Column:
    """Online if the location equals ``online`` ignoring case; null is In-Person."""
    return F.when(F.lower(location) == "online", ONLINE).otherwise(IN_PERSON)


def mode_exact_case(location: Column) -> Column:
    """Online if the location contains ``Online`` in that exact case; null is In-Person."""
    return F.when(location.contains(ONLINE), ONLINE).otherwise(IN_PERSON)


MODE_RULES = {"contains": mode_contains, "equals": mode_equals, "exact_case": mode_exact_case}


def attendance_mode(location: Column, rule: str = "contains") -> Column:
    """Online or In-Person under one of the three rules the reports use."""
    try:
        return MODE_RULES[rule](location)
    except KeyError:
        raise ValueError(f"unknown mode rule {rule!r}; expected one of {sorted(MODE_RULES)}") from None


def classify_topic(title: Column, rules=None) -> Column:
    """Topic of a title by ordered substring rules; no match or null is Other."""
    lowered = F.lower(title)
    expr = None
    for topic, keywords in rules or TOPIC_RULES:
        cond = None
        for k in keywords:
            hit = lowered.contains(k)
            cond = hit if cond is None else (cond | hit)
        expr = F.when(cond, topic) if expr is None else expr.when(cond, topic)
    return expr.otherwise(OTHER_TOPIC) if expr is not None else F.lit(OTHER_TOPIC)


def strip_title_punct(c: Column) -> Column:
    """Delete ASCII punctuation other than the backslash."""
    return F.regexp_replace(c, TITLE_PUNCT, "")


def marker_color(category: Column) -> Column:
    """Map colour of a category; gray for anything unpublished or null."""
    expr = None
    for cat, color in CATEGORY_COLORS.items():
        expr = F.when(category == cat, color) if expr is None else expr.when(category == cat, color)
    return expr.otherwise(DEFAULT_COLOR)


def marker_tooltip(name: Column, category: Column) -> Column:
    """``name (category)``; null if either part is null."""
    return F.concat(name, F.lit(" ("), category, F.lit(")"))


def title_tokens(title: Column) -> Column:
    """Word tokens of a title, a final apostrophe-s removed, all-digit tokens dropped."""
    raw = F.regexp_extract_all(title, F.lit(TOKEN), 0)
    trimmed = F.transform(raw, lambda t: F.when(F.lower(t).endswith("'s"), F.left(t, F.length(t) - 2)).otherwise(t))
    return F.filter(trimmed, lambda t: ~t.rlike(DIGITS_ONLY))
