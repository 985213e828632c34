"""Column expressions that turn raw contact values into match tokens and validity flags.

Every function maps Columns to a Column, so the whole cleansing step is one projection that
Catalyst fuses into a single whole-stage-codegen span next to the scan. Null inputs become ''
and every derived value is non-null.

The regular expressions spell out Unicode white space as an explicit character class instead of
relying on ``\\s``: Java's ``\\s`` is ASCII-only unless the Unicode flag is set, and an explicit
class reads the same in every regex dialect.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property (tab..CR, space, NEL, no-break space,
# ogham mark, en quad..hair space, line/paragraph separators, narrow no-break space,
# medium mathematical space, ideographic space).
WHITE_SPACE = r"\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

# Formatting characters removed from phone numbers, besides white space.
PHONE_PUNCTUATION = r"+\-().\[\]"

# Punctuation removed from company names before legal suffixes are dropped.
COMPANY_PUNCTUATION = r".,\-_&()\[\]\"'"

# Legal-form words dropped from company names.
LEGAL_SUFFIXES = ("llc", "inc", "corp", "co", "ltd", "limited", "corporation", "incorporated")

# Characters that make up a word when legal suffixes are matched as whole words.
WORD_CHAR = r"[\p{L}\p{Nd}_]"

# The same characters as a plain string.
SPACES = "\t\n\x0b\f\r \x85\xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
_SUFFIX_WORDS = rf"(?<!{WORD_CHAR})(?:{'|'.join(LEGAL_SUFFIXES)})(?!{WORD_CHAR})"


def text(c: Column | str) -> Column:
    """A raw value as text, with null as ''."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(c.cast("string"), F.lit(""))


def strip_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.btrim(c, F.lit(SPACES))


def clean_phone(raw: Column | str) -> Column:
    """Drop formatting characters and white space; an 11-character value starting with '1' loses the '1'.

    Letters and extension text stay: '415 555 0199 x1' becomes '4155550199x1'.
    """
    digits = F.regexp_replace(text(raw), f"[{PHONE_PUNCTUATION}{WHITE_SPACE}]", "")
    return F.when((F.length(digits) == 11) & digits.startswith("1"), F.substring(digits, 2, 10)).otherwise(digits)


def clean_email(raw: Column | str) -> Column:
    """Lower case, outer white space removed, and the first '+tag' before an '@' dropped."""
    folded = strip_space(F.lower(text(raw)))
    # The first '+' is the only one that can start a tag: a later '+' has no '@' after it
    # that the first one lacks. Anchoring at the start therefore removes exactly one tag.
    return F.regexp_replace(folded, r"\A([^+]*)\+[^@]*@", "$1@")


def clean_website(raw: Column | str, strip_query: bool = False) -> Column:
    """Host form of a website: no scheme, no leading 'www.', nothing from the first '/' on.

    A query or fragment without a '/' before it stays ('x.com?q=1') unless ``strip_query`` is set.
    """
    folded = strip_space(F.lower(text(raw)))
    no_scheme = F.regexp_replace(folded, r"\Ahttps?://", "")
    no_www = F.regexp_replace(no_scheme, r"\Awww\.", "")
    host = F.regexp_replace(no_www, r"(?s)/.*\z", "")
    return F.regexp_replace(host, r"(?s)[?#].*\z", "") if strip_query else host


def clean_company(raw: Column | str, collapse_spaces: bool = False) -> Column:
    """Lower case company name without punctuation and legal-form words.

    Inner runs of white space left by removed words are kept ('acme  holdings') unless
    ``collapse_spaces`` is set, which turns each run into one space.
    """
    folded = strip_space(F.lower(text(raw)))
    no_punct = F.regexp_replace(folded, f"[{COMPANY_PUNCTUATION}]", "")
    out = strip_space(F.regexp_replace(no_punct, _SUFFIX_WORDS, ""))
    return F.regexp_replace(out, f"[{WHITE_SPACE}]+", " ") if collapse_spaces else out


def clean_name(*parts: Column | str) -> Column:
    """Concatenate the name parts, lower case, and remove every white-space character."""
    if not parts:
        return F.lit("")
    joined = F.concat(*[text(p) for p in parts])
    return F.regexp_replace(F.lower(joined), f"[{WHITE_SPACE}]+", "")


def email_domain(clean_email_col: Column | str) -> Column:
    """Everything after the first '@'; a value without '@' is returned whole."""
    c = F.col(clean_email_col) if isinstance(clean_email_col, str) else clean_email_col
    return F.regexp_replace(c, r"\A[^@]*@", "")


def raw_digits(raw: Column | str) -> Column:
    """All decimal digits (any script) of the raw value, in order; '' for null."""
    return F.regexp_replace(text(raw), r"[^\p{Nd}]", "")


def is_valid_phone_length(clean_phone_col: Column | str) -> Column:
    c = F.col(clean_phone_col) if isinstance(clean_phone_col, str) else clean_phone_col
    return F.length(c) == 10


def is_valid_area_code(clean_phone_col: Column | str, codes: Iterable[str]) -> Column:
    """First three characters of the cleansed phone are a listed area code."""
    c = F.col(clean_phone_col) if isinstance(clean_phone_col, str) else clean_phone_col
    code_list = sorted(set(codes))
    if not code_list:
        return F.lit(False)
    return F.substring(c, 1, 3).isin(code_list)


def is_valid_email(clean_email_col: Column | str) -> Column:
    """One '@' with text before it and a dot in the text after it (not first, not last)."""
    c = F.col(clean_email_col) if isinstance(clean_email_col, str) else clean_email_col
    return F.coalesce(c.rlike(r"\A[^@]+@[^@]+\.[^@]+\z"), F.lit(False))


def domain_token(clean_website_col: Column | str, email_domain_col: Column | str) -> Column:
    """The website host when there is one, else the e-mail domain."""
    w = F.col(clean_website_col) if isinstance(clean_website_col, str) else clean_website_col
    d = F.col(email_domain_col) if isinstance(email_domain_col, str) else email_domain_col
    return F.when(w != "", w).otherwise(d)
