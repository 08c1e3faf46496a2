"""Convert HTML in job titles and descriptions to plain text."""

import html
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.literals import collection_literal

# Unicode whitespace and the four ASCII separator control characters.
_WHITESPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"

# Entities that HTML5 also decodes without a semicolon, sorted to prefer the longest match.
_LEGACY_ENTITIES = {
    f"&{n}": html5[n]
    for n in sorted(html5, key=len, reverse=True)
    if not n.endswith(";")
}

# Spark map lookups are linear scans, so common Latin-1 and punctuation entities come first.
_NAMED_ENTITIES = {
    f"&{n}": html5[n] for n in sorted(html5, key=html5.get) if n.endswith(";")
}

# Numeric entities that don't decode to their own code point: controls, Windows-1252, noncharacters.
_NONCHARACTERS = [*range(0xFDD0, 0xFDF0), *range(0xFFFE, 0x110000, 0x10000)]
_NUMERIC_ENTITY_OVERRIDES = {
    str(code_point): html.unescape(f"&#{code_point};")
    for code_point in [*range(0xA0), *_NONCHARACTERS, *range(0xFFFF, 0x110000, 0x10000)]
    if html.unescape(f"&#{code_point};") != chr(code_point)
}

_ENTITY_OR_TEXT = r"[^&]+|&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+;?)?"


def is_blank(text: Column) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~F.coalesce(text.rlike(f"[^{_WHITESPACE_CHARS}]"), F.lit(False))


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including Unicode whitespace."""
    return F.regexp_extract(
        text, f"(?s)[^{_WHITESPACE_CHARS}](?:.*[^{_WHITESPACE_CHARS}])?", 0
    )


def clean_html(text: Column) -> Column:
    """Strip tags, decode entities and collapse whitespace; null becomes ''.

    Tags are stripped first, so escaped markup such as ``&lt;b&gt;`` is preserved as text.
    """
    without_tags = F.regexp_replace(F.coalesce(text, F.lit("")), "<[^>]++>", " ")
    decoded = F.when(
        without_tags.contains("&"), decode_entities(without_tags)
    ).otherwise(without_tags)
    return F.trim(F.regexp_replace(decoded, f"[{_WHITESPACE_CHARS}]+", " "))


def decode_entities(text: Column) -> Column:
    """Decode HTML5 entities in a single pass, leaving unknown entities unchanged."""
    tokens = F.regexp_extract_all(text, F.lit(_ENTITY_OR_TEXT), 0)
    return F.array_join(F.transform(tokens, _decode_token), "")


def _decode_token(piece: Column) -> Column:
    return (
        F.when(piece.startswith("&#"), _decode_numeric_entity(piece))
        .when(piece.startswith("&") & (piece != "&"), _decode_named_entity(piece))
        .otherwise(piece)
    )


def _decode_named_entity(entity: Column) -> Column:
    exact_match = F.when(entity.endswith(";"), _map_lookup(_NAMED_ENTITIES, entity))
    legacy_prefix = F.regexp_extract(entity, rf"\A(?:{'|'.join(_LEGACY_ENTITIES)})", 0)
    suffix = F.substr(entity, F.length(legacy_prefix) + 1)
    return F.coalesce(
        exact_match,
        F.concat(_map_lookup(_LEGACY_ENTITIES, legacy_prefix), suffix),
        entity,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = F.regexp_extract(entity, r"\A&#[xX]0*([0-9a-fA-F]{1,6});?\z", 1)
    code_point = F.coalesce(
        decimal.try_cast("int"), F.conv(hexadecimal, 16, 10).try_cast("int")
    )
    is_valid = (code_point <= 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = F.decode(F.unhex(F.format_string("0000FEFF%08X", code_point)), "UTF-32")
    override = _map_lookup(_NUMERIC_ENTITY_OVERRIDES, code_point.cast("string"))
    return F.coalesce(override, F.when(is_valid, character), F.lit("\ufffd"))


def _map_lookup(mapping: dict[str, str], key: Column) -> Column:
    return F.try_element_at(collection_literal(mapping, "map<string,string>"), key)
