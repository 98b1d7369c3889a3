"""Expressions that format company names for headings, table columns and file names."""

from __future__ import annotations

from collections.abc import Iterable

from quarterbook.functions.sql import quoted, quoted_list

# Legal entity suffixes, omitted from a company's short name.
LEGAL_SUFFIXES = (
    "INC",
    "INC.",
    "CORP",
    "CORP.",
    "LLC",
    "LTD",
    "LTD.",
    "CO.",
    "CO",
    "PLC",
    "GROUP",
    "HOLDINGS",
    "HOLDING",
)

_CASED_CHARS = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
_WORD_PATTERN = r"r'\P{IsWhite_Space}+'"


def title_case(name: str) -> str:
    """Capitalise every run of cased letters, so "D'ÉCO-3X L.P." gives "D'Éco-3X L.P."."""
    runs = f"regexp_extract_all({name}, r'[{_CASED_CHARS}]+|[^{_CASED_CHARS}]+', 0)"
    return f"array_join(transform({runs}, run -> initcap(run)), '')"


def short_name(name: str) -> str:
    """Return the first three words in title case, skipping legal suffixes unless no other words remain."""
    words = f"regexp_extract_all({name}, {_WORD_PATTERN}, 0)"
    non_suffix_words = (
        f"filter({words}, word -> upper(word) NOT IN ({quoted_list(LEGAL_SUFFIXES)}))"
    )
    return title_case(
        f"array_join(slice(IF(size({non_suffix_words}) > 0, {non_suffix_words}, {words}), 1, 3), ' ')"
    )


def first_word(name: str) -> str:
    """Return the first word in lowercase, or null for a blank name."""
    return f"nullif(lower(regexp_extract({name}, {_WORD_PATTERN}, 0)), '')"


def export_file_name(name: str) -> str:
    """Build the CSV file name for the company's exported report."""
    return f"concat(replace(lower({name}), ' ', '_'), '_financial_report.csv')"


def website(name: str) -> str:
    """Guess the company's website URL from the first word of its name."""
    return f"concat('https://www.', {first_word(name)}, '.com')"


def registry_link(company_id: str) -> str:
    """Build the URL of the company's SEC EDGAR page."""
    return f"concat('https://www.sec.gov/cgi-bin/browse-edgar?action=getcompany&CIK=', {company_id})"


def contains_any(text: str, substrings: Iterable[str]) -> str:
    """Check whether the uppercased text contains any of the substrings, which must already be uppercase."""
    return (
        "("
        + " OR ".join(
            f"contains(upper({text}), {quoted(substring)})" for substring in substrings
        )
        + ")"
    )
