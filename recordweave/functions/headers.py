"""Header detection and option parsing.

These run on the Spark driver over column names and user options only; no rows pass through them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

# Header keywords per standard field, in the order fields are resolved.
FIELD_KEYWORDS: dict[str, tuple[str, ...]] = {
    "phone": ("phone", "telephone", "mobile", "ph", "num", "contact"),
    "email": ("email", "mail", "emailaddress"),
    "website": ("website", "web", "url", "site", "link"),
    "company": ("company", "companyname", "firm", "org", "organization"),
    "first_name": ("firstname", "first", "fname"),
    "last_name": ("lastname", "last", "lname"),
    "name": ("name", "fullname"),
}

# Fields that can link rows into duplicate clusters.
MATCH_FIELDS = ("email", "phone", "website", "company", "name", "domain")
DEFAULT_MATCH_FIELDS = ("email", "phone")

MODES = ("internal", "cross")


def _header_pattern(keywords: Sequence[str]) -> re.Pattern[str]:
    """Headers that are one of the keywords, or begin with one of more than three characters."""
    return re.compile("|".join(f"{k}.*" if len(k) > 3 else k for k in keywords), re.DOTALL)


HEADER_PATTERNS = {field: _header_pattern(keywords) for field, keywords in FIELD_KEYWORDS.items()}


def map_columns(columns: Sequence[str], chosen: Mapping[str, str] | None = None) -> dict[str, str]:
    """Which column holds each standard field: the leftmost whose header names the field.

    Case, spaces and underscores in headers do not count, and one column may hold several fields.
    ``chosen`` fixes the column of some fields, whatever its header. A table with full names only
    uses them as first names.
    """
    found = {field: next((c for c in columns if pattern.fullmatch(re.sub("[ _]", "", c.lower()))), None)
             for field, pattern in HEADER_PATTERNS.items()}
    found |= chosen or {}
    found["first_name"] = found["first_name"] or found["name"]
    return {field: column for field, column in found.items() if column}
