"""String expressions. Only U+0020 counts as a space; tabs and other whitespace are preserved."""

from collections.abc import Mapping
from enum import Enum
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "n/a"


class Matching(Enum):
    """String comparison mode: exact, or ignoring case and trailing spaces."""

    EXACT = "exact"
    IGNORE_CASE = "ignore-case"

    def key(self, text: Column) -> Column:
        """Normalize ``text`` to its comparison key for this mode."""
        return text if self is Matching.EXACT else F.lower(F.rtrim(text))

    def key_sql(self, sql_expr: str) -> str:
        """Return the SQL equivalent of ``key`` for an expression."""
        return sql_expr if self is Matching.EXACT else f"lower(rtrim({sql_expr}))"


def lookup_value(
    lookup_key: Column, mapping: Mapping[str, str], matching: Matching = Matching.EXACT
) -> Column:
    """Return the value in ``mapping`` for ``lookup_key``, or null if no key matches."""
    pairs = ((matching.key(F.lit(key)), F.lit(value)) for key, value in mapping.items())
    lookup_map = F.create_map(*(column for pair in pairs for column in pair))
    return F.try_element_at(lookup_map, matching.key(lookup_key))


def map_code_to_label(code: Column, labels: Mapping[str, str]) -> Column:
    """Map a trimmed, uppercased code to its label, defaulting to ``UNKNOWN``."""
    # Codes are ASCII, so avoid upper(): it takes seconds to load Unicode case tables in a new JVM.
    normalized_code = F.translate(F.trim(code), ascii_lowercase, ascii_uppercase)
    return F.coalesce(lookup_value(normalized_code, labels), F.lit(UNKNOWN))


def strip_prefix(
    text: Column, prefix: str, matching: Matching = Matching.EXACT
) -> Column:
    """Remove one leading ``prefix`` from ``text``, if present."""
    has_prefix = matching.key(F.substring(text, 1, len(prefix))) == matching.key(
        F.lit(prefix)
    )
    return F.when(has_prefix, F.substr(text, F.lit(len(prefix) + 1))).otherwise(text)


def has_outer_spaces(text: Column) -> Column:
    """Return whether ``text`` has leading or trailing spaces."""
    return text.startswith(" ") | text.endswith(" ")


def is_blank(text: Column) -> Column:
    """Return whether ``text`` is empty or contains only spaces."""
    return F.trim(text) == ""
