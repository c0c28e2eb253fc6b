"""SQL expressions for cleaning labels and names."""

from __future__ import annotations

from collections.abc import Mapping

from hearthstat.functions.syntax import literal

# Without (?U), Java's \s misses the ideographic and no-break spaces that pad report labels.
_WHITESPACE_PATTERN = literal(r"(?U)\s+")


def strip_whitespace(text: str) -> str:
    """Remove all Unicode whitespace, including internal whitespace."""
    return f"regexp_replace({text}, {_WHITESPACE_PATTERN}, '')"


def get_token(text: str, index: int = 1) -> str:
    """Split untrimmed text on whitespace and return the token at ``index``, or null if out of range.

    Leading whitespace makes token 0 empty, so token 1 of an indented bilingual label is its first word.
    """
    return f"get(split({text}, {_WHITESPACE_PATTERN}), {index})"


def recode(value: str, mapping: Mapping) -> str:
    """Look up a value in a small mapping; return null for unmapped values."""
    return f"map({', '.join(literal(item) for pair in mapping.items() for item in pair)})[{value}]"


def correct_misspelled_name(name: str, corrections: Mapping[str, str]) -> str:
    """Correct names that exactly match a known misspelling, leaving all others unchanged."""
    return f"coalesce({recode(name, corrections)}, {name})"


def normalize_variant_characters(name: str, replacements: Mapping[str, str]) -> str:
    """Replace variant characters wherever they occur in a name."""
    return f"translate({name}, {literal(''.join(replacements))}, {literal(''.join(replacements.values()))})"


def display_label(feature: str, labels: Mapping[str, str]) -> str:
    """Look up a feature's display label. The query fails if the label is missing."""
    return f"coalesce({recode(feature, labels)}, raise_error(concat('no display label for feature ', {feature})))"
