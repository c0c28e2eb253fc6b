"""SQL expressions for years, quarters, area codes and postal codes."""

from __future__ import annotations

# All years in this library are Minguo years: the Gregorian year minus this offset.
MINGUO_OFFSET = 1911
TOWN_CODE_WIDTH = 8
VILLAGE_CODE_WIDTH = 11


def parse_year(label: str, suffix: str) -> str:
    """Parse the year from a label such as ``108Y`` or ``108年``; return null for other text."""
    return f"try_cast(replace({label}, '{suffix}') AS int)"


def parse_year_prefix(text: str) -> str:
    """Parse the first three characters as a year; return null unless they are digits."""
    return f"IF({text} RLIKE '^[0-9]{{3}}', int(substr({text}, 1, 3)), NULL)"


def split_period(label: str) -> dict[str, str]:
    """Split a label such as ``099Q4`` into ``year`` and ``season`` (quarter) expressions."""
    return {
        name: f"try_cast(get(split({label}, 'Q'), {index}) AS int)"
        for index, name in enumerate(("year", "season"))
    }


def to_minguo_year(gregorian_year: str) -> str:
    """Convert a Gregorian year to a Minguo year."""
    return f"({gregorian_year} - {MINGUO_OFFSET})"


def calendar_age(year: str, birth_date: str) -> str:
    """Return the age reached during ``year``, ignoring month and day."""
    return f"({year} + {MINGUO_OFFSET} - year({birth_date}))"


def pad_town_code(code: str) -> str:
    """Restore the leading zero of a town code that was stored as a number."""
    return f"IF(length({code}) = {TOWN_CODE_WIDTH - 1}, concat('0', {code}), {code})"


def pad_resident_village_code(code: str) -> str:
    """Prepend one zero to a resident's village code unless it is full width. Never truncates or pads further."""
    return f"IF(length({code}) = {VILLAGE_CODE_WIDTH}, {code}, concat('0', {code}))"


def normalize_village_code(hyphenated_code: str) -> str:
    """Remove hyphens from a village table id to match the format used in person records."""
    return f"replace({hyphenated_code}, '-')"


def extract_bracketed_code(address: str) -> str:
    """Extract the first sequence of digits directly enclosed in square brackets, as a bigint."""
    return rf"try_cast(regexp_substr({address}, r'(?<=\[)[0-9]+(?=\])') AS bigint)"
