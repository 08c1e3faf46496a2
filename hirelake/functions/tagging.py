"""Tag free text with skills from a taxonomy."""

import operator
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirelake.functions.arrays import distinct_non_null
from hirelake.functions.literals import collection_literal

try:
    from re import _parser as regex_syntax
except ImportError:
    # re._parser is private. Without it there is no keyword prefilter: all patterns run on all rows.
    regex_syntax = None

# Up to this many skills, per-skill keyword searches are faster than one combined scan.
MAX_SEPARATE_SEARCHES = 100

# The combined scan matches keyword prefixes and looks up their skills in a hash table.
_KEYWORD_PREFIX_LENGTH = 12
_SLOTS_PER_KEYWORD = 8

# The JVM defines word characters differently; skill patterns use letters, digits and underscore.
_WORD_CHAR = r"[\p{L}\p{N}_]"
# JVM lookbehind counts UTF-16 code units, and a letter takes one or two of them.
_WORD_LOOKBEHIND = _WORD_CHAR + "{1,2}"
_ESCAPES = {
    r"\w": _WORD_CHAR,
    r"\W": r"[^\p{L}\p{N}_]",
    r"\s": r"[\s\x1c-\x1f]",
    r"\S": r"[^\s\x1c-\x1f]",
    r"\b": f"(?:(?={_WORD_CHAR})(?<!{_WORD_LOOKBEHIND})|(?!{_WORD_CHAR})(?<={_WORD_LOOKBEHIND}))",
    r"\B": f"(?:(?={_WORD_CHAR})(?<={_WORD_LOOKBEHIND})|(?!{_WORD_CHAR})(?<!{_WORD_LOOKBEHIND}))",
}

# Lowercase forms of the non-ASCII letters that match an ASCII letter case-insensitively.
_ASCII_EQUIVALENTS = {"i\u0307": "i", "\u0131": "i", "\u017f": "s"}


class Skill(NamedTuple):
    name: str
    category: str
    pattern: str


def get_skill_category(name: Column, skills: Sequence[Skill]) -> Column:
    """Look up a skill's category by name; return null if the skill is unknown."""
    return collection_literal(
        {s.name: s.category for s in skills}, "map<string,string>"
    )[name]


def normalize_for_matching(text: Column) -> Column:
    """Case-fold the text for the keyword prefilter in `match_skills`."""
    normalized = F.lower(text)
    for variant, ascii_letter in _ASCII_EQUIVALENTS.items():
        normalized = F.replace(normalized, F.lit(variant), F.lit(ascii_letter))
    return normalized


def match_skills(text: Column, normalized: Column, skills: Sequence[Skill]) -> Column:
    """Return the names of skills whose pattern matches anywhere in the text, in ``skills`` order.

    Regex matching dominates the cost of tagging, and a posting mentions only a few skills. A
    pattern therefore runs only if ``normalized`` contains one of its `keywords`.
    """
    if len(skills) <= MAX_SEPARATE_SEARCHES:
        return distinct_non_null(
            *[
                F.when(_matches_pattern(text, normalized, s.pattern), s.name)
                for s in skills
            ]
        )
    names = collection_literal([skill.name for skill in skills], "array<string>")
    patterns = collection_literal(
        [_to_java_regex(skill.pattern) for skill in skills], "array<string>"
    )
    candidates = _find_candidate_skills(normalized, skills)

    def match_candidates(text: Column) -> Column:
        matched_indices = F.filter(
            candidates, lambda index: F.regexp_like(text, patterns[index])
        )
        return F.transform(matched_indices, lambda index: names[index])

    # Wrap the text in an array so it is evaluated once rather than once per candidate.
    return F.array_distinct(F.transform(F.array(text), match_candidates)[0])


def _find_candidate_skills(normalized: Column, skills: Sequence[Skill]) -> Column:
    """Return sorted indices of all candidate skills in one scan; may include false positives."""
    skills_by_prefix = defaultdict(set)
    always_candidates = []
    for index, skill in enumerate(skills):
        for keyword in (skill_keywords := keywords(skill.pattern)):
            skills_by_prefix[keyword[:_KEYWORD_PREFIX_LENGTH]].add(index)
        if not skill_keywords:
            always_candidates.append(index)
    slots = [[] for _ in range(_SLOTS_PER_KEYWORD * len(skills_by_prefix) + 1)]
    for prefix in skills_by_prefix:
        # The scan reports only the longest keyword at each position, so include its prefixes too.
        for end in range(1, len(prefix) + 1):
            slots[zlib.crc32(prefix.encode()) % len(slots)] += skills_by_prefix.get(
                prefix[:end], ()
            )
    hash_table = collection_literal(slots, "array<array<int>>")
    prefix_regex = F.lit(f"(?=({_build_trie_regex(skills_by_prefix)}))")
    matched_prefixes = F.array_distinct(
        F.regexp_extract_all(F.coalesce(normalized, F.lit("")), prefix_regex, 1)
    )
    indices = F.transform(
        matched_prefixes, lambda p: hash_table[(F.crc32(p) % len(slots)).cast("int")]
    )
    return F.sort_array(
        F.array_union(
            F.flatten(indices), collection_literal(always_candidates, "array<int>")
        )
    )


def _build_trie_regex(words: Iterable[str]) -> str:
    """Build a trie regex matching any of the words; alphabet size bounds the cost per character."""
    suffixes = defaultdict(list)
    for word in words:
        suffixes[word[:1]].append(word[1:])
    branches = [
        re.escape(first) + _build_trie_regex(rest)
        for first, rest in suffixes.items()
        if first
    ]
    branches += [""] * ("" in suffixes)
    return branches[0] if len(branches) == 1 else f"(?:{'|'.join(branches) or '(?!)'})"


def _matches_pattern(text: Column, normalized: Column, pattern: str) -> Column:
    regex_match = text.rlike(_to_java_regex(pattern))
    keyword_matches = [normalized.contains(keyword) for keyword in keywords(pattern)]
    return (
        reduce(operator.or_, keyword_matches) & regex_match
        if keyword_matches
        else regex_match
    )


def _to_java_regex(pattern: str) -> str:
    parsed = _parse_regex(pattern)
    if (
        parsed
        and parsed[0][1] is regex_syntax.AT_BOUNDARY
        and pattern.startswith(r"\b")
    ):
        # Test the leading word boundary only where the rest matches, not at every character.
        pattern = rf"(?={pattern[2:]})\b"
    return "(?diU)" + re.sub(
        r"\\.", lambda escape: _ESCAPES.get(escape[0], escape[0]), pattern
    )


def _parse_regex(pattern: str) -> list:
    try:
        return list(regex_syntax.parse(pattern)) if regex_syntax else []
    except re.error:
        return []


def keywords(pattern: str) -> list[str]:
    """Return lowercase ASCII keywords, at least one of which occurs in any matching text.

    Returns an empty list if no required keywords can be derived from the pattern.
    """
    return _extract_keywords(_parse_regex(pattern))


def _extract_keywords(nodes) -> list[str]:
    candidates, literal = [], ""
    for opcode, value in nodes:
        if opcode is regex_syntax.LITERAL and value < 128:
            literal += chr(value).lower()
            candidates.append([literal])
            continue
        literal = ""
        if opcode in (regex_syntax.SUBPATTERN, regex_syntax.ASSERT):
            candidates.append(_extract_keywords(value[-1]))
        elif opcode is regex_syntax.BRANCH:
            branches = [_extract_keywords(branch) for branch in value[1]]
            candidates.append(sum(branches, []) if all(branches) else [])
    return max(
        filter(None, candidates), key=lambda words: min(map(len, words)), default=[]
    )
