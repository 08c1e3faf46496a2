import html
import random
import re
from html.entities import html5

import pytest
from pyspark.sql import functions as F

from hirelake.functions import names, tagging, text
from hirelake.functions.tagging import Skill
from hirelake.sources import taxonomy
from tests import brute_force
from tests.support import evaluate_column_function


def extract_skill_tags(spark, texts, skills=taxonomy.STARTER_SKILLS):
    return evaluate_column_function(
        spark,
        lambda col: tagging.match_skills(
            col, tagging.normalize_for_matching(col), skills
        ),
        texts,
    )


def test_html_tags_are_stripped_before_entities_are_decoded(spark):
    cases = {
        "Analyst &amp; Modeller <br> wanted &lt;now&gt;": "Analyst & Modeller wanted <now>",
        "&amp;amp;": "&amp;",
        "a<p\nclass='x'>b <> c < d": "a b <> c < d",
        "\u00a0one&nbsp;\x1c two\u3000three\u200bfour ": "one two three\u200bfour",
        None: "",
    }
    assert evaluate_column_function(spark, text.clean_html, cases) == list(
        cases.values()
    )


def test_named_and_numeric_entity_decoding_matches_html_unescape(spark):
    code_points = [
        *range(0x200),
        *range(0xD7FE, 0xE002),
        *range(0xFDC0, 0x10002),
        0x10FFFF,
        0x110000,
    ]
    texts = [f"x&{name}y" for name in html5] + [f"&#{n};&#x{n:X}g" for n in code_points]
    assert evaluate_column_function(spark, text.decode_entities, texts) == [
        html.unescape(t) for t in texts
    ]


def test_decodes_arbitrarily_long_numeric_entities(spark):
    texts = [f"&#{'9' * 5000};", f"&#{'0' * 5000}65;", f"&#x{'f' * 40}"]
    assert evaluate_column_function(spark, text.decode_entities, texts) == [
        "\ufffd",
        "A",
        "\ufffd",
    ]


def test_clean_html_matches_brute_force_on_malformed_markup(spark):
    # Synthetic markup, deliberately malformed for this test.
    fragments = [
        *"&&&#;;<>x1 \n\u00a0é𠮷$\\",
        "amp",
        "not",
        "in",
        "lt",
        "128",
        "&#",
        "notin;",
        "Tab;",
    ]
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    assert evaluate_column_function(spark, text.clean_html, texts) == [
        brute_force.clean_text(t) for t in texts
    ]


def test_display_name_capitalises_each_alphanumeric_token(spark):
    cases = {
        "d'or-él 24x7 (uk)": "D'Or-Él 24x7 (Uk)",
        ".net_c++": ".Net_C++",
        "𠮷a": "𠮷a",
        "": "",
    }
    assert evaluate_column_function(spark, names.display_name, cases) == list(
        cases.values()
    )


def test_skill_tags_are_deduplicated_and_in_taxonomy_order(spark):
    cases = {
        "AWS, dbt, Airflow, SQL, Python and more python": "python sql airflow dbt aws".split(),
        "PYTHON, PostgreSQL, APACHE AIRFLOW": ["python", "postgresql", "airflow"],
        "java script, JavaScript, RStudio, aws_x": [],
        "Java, R programming, power\u00a0bi": ["java", "r", "power bi"],
        "": [],
    }
    assert extract_skill_tags(spark, cases) == list(cases.values())


@pytest.mark.parametrize("separate_searches", [100, 0])
def test_tagging_matches_python_regular_expressions(
    spark, monkeypatch, separate_searches
):
    monkeypatch.setattr(tagging, "MAX_SEPARATE_SEARCHES", separate_searches)
    patterns = [
        r"\bsql\b",
        r"\bkit\b",
        r"\bc\+\+(?!\w)",
        r"\bm[eé]tro\b",
        r"\bgo|rust\b",
        r"\bab\b|\bad\b",
        r"\b(?:big\s*)?query\b",
        r"(a)b\1",
        r"x*\Bql\W",
        r"\bбаза\b",
        r"(?<!no )go(?=\s*(?:sql|kit|))",
        r"\\b",
    ]
    fragments = (
        "sql ſql KİT \u212aıt c++ MÉTRO go rust ab ad a big query БАЗА no \\b".split()
    )
    fragments += [*"  \u00a0\x1c_-½²é\u0301𠮷🚀‿"]
    rng = random.Random(2)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(7))) for _ in range(20_000)]
    expected = [[p for p in patterns if re.search(p, t, re.IGNORECASE)] for t in texts]
    assert (
        extract_skill_tags(spark, texts, [Skill(p, "tool", p) for p in patterns])
        == expected
    )


@pytest.mark.parametrize(
    ("pattern", "keywords"),
    [
        (r"\b(?:apache\s*)?Spark\b", ["spark"]),
        (r"\b(?:bash|shell)\b", ["bash", "shell"]),
        (r"\bjava\b(?!\s*scripting)", ["java"]),
        (r"\br\b(?=\s*(?:package|studio))", ["package", "studio"]),
        (r"\d+|none", []),
        (r"\p{Lu}only the JVM reads this", []),
    ],
)
def test_extracts_required_keywords_from_pattern(pattern, keywords):
    assert tagging.keywords(pattern) == keywords


def test_skills_are_loaded_in_taxonomy_order(spark):
    taxonomy_df = taxonomy.starter_taxonomy(spark).orderBy(F.desc("skill"))
    assert taxonomy.load_skills(taxonomy_df) == list(taxonomy.STARTER_SKILLS)


def test_tagging_supports_thousands_of_skills(spark):
    taxonomy_df = spark.range(6000).selectExpr(
        "'tool' || id AS skill",
        "id AS taxonomy_order",
        "'tool' AS category",
        r"'\\btool' || id || '\\b' AS pattern",
    )
    texts = ["TOOL5999, tool5 and tool59x", "tool6000", None]
    assert extract_skill_tags(spark, texts, taxonomy.load_skills(taxonomy_df)) == [
        ["tool5", "tool5999"],
        [],
        [],
    ]


@pytest.mark.parametrize("separate_searches", [100, 0])
def test_tagging_works_without_regex_parser(spark, monkeypatch, separate_searches):
    monkeypatch.setattr(tagging, "MAX_SEPARATE_SEARCHES", separate_searches)
    monkeypatch.setattr(tagging, "regex_syntax", None)
    assert extract_skill_tags(spark, ["SQL, k8s and JavaScript"]) == [
        ["sql", "kubernetes"]
    ]


def test_empty_taxonomy_produces_no_tags(spark):
    assert extract_skill_tags(spark, ["Python"], skills=[]) == [[]]
