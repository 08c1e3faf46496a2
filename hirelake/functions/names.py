"""Normalize company, location and skill names and derive surrogate keys from them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "unknown"
# Subtotal marker. It can't collide with canonical names, which are lowercase.
ALL = "ALL"
LOCATION_COLUMNS = ("city", "state", "country")

_ALPHANUMERIC = r"\p{L}\p{N}"


def canonical(name: Column | str) -> Column:
    """Trim and lowercase the name."""
    return F.lower(F.trim(name))


def company_name(company: Column | str) -> Column:
    """Return the canonical company name, or null if it is null or blank."""
    return F.when(F.trim(company) != "", canonical(company))


def place_name(name: Column | str) -> Column:
    """Normalize a city, state or country. Null becomes 'unknown'; empty strings are preserved."""
    return F.coalesce(canonical(name), F.lit(UNKNOWN))


def normalize_skill_names(tags: Column | str) -> Column:
    """Normalize and deduplicate skill tags in order of first occurrence. Never returns null."""
    names = F.array_except(
        F.transform(tags, canonical), F.array(F.lit(""), F.lit(None))
    )
    return F.coalesce(names, F.array())


def surrogate_key(*names: Column | str) -> Column:
    """Hash canonical names into a deterministic key that is stable across rebuilds."""
    return F.md5(names[0] if len(names) == 1 else F.concat_ws("|", *names))


def display_name(name: Column | str) -> Column:
    """Capitalize each alphanumeric sequence, including those after hyphens and apostrophes."""
    prefix = F.regexp_extract(name, f"^[^{_ALPHANUMERIC}]*", 0)
    words = F.regexp_extract_all(
        name, F.lit(f"[{_ALPHANUMERIC}]+[^{_ALPHANUMERIC}]*"), 0
    )
    capitalized = F.transform(
        words,
        lambda word: F.concat(
            F.upper(F.left(word, F.lit(1))), F.substr(word, F.lit(2))
        ),
    )
    return F.concat(prefix, F.array_join(capitalized, ""))


def contains_text(search: str, *columns: Column | str) -> Column:
    """Check whether any column contains the trimmed search term (case-insensitive, no wildcards)."""
    search_term = F.lower(F.lit(search.strip()))
    return F.array_contains(
        F.array(*[F.lower(c).contains(search_term) for c in columns]), True
    )
