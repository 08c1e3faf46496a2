"""The curated skill taxonomy used to tag job postings."""

from pyspark.sql import DataFrame, SparkSession

from hirelake.functions.literals import literal_dataframe
from hirelake.functions.tagging import Skill

# The starter taxonomy for data engineering postings: skill, category and regex pattern.
STARTER_SKILLS = (
    Skill("python", "language", r"\bpython\b"),
    Skill("sql", "language", r"\bsql\b"),
    Skill("scala", "language", r"\bscala\b"),
    Skill("java", "language", r"\bjava\b(?!\s*script)"),
    Skill("r", "language", r"\br\b(?=\s*(?:programming|script|package|studio))"),
    Skill("bash", "language", r"\b(?:bash|shell)\b"),
    Skill("postgresql", "database", r"\bpostgres(?:ql)?\b"),
    Skill("mysql", "database", r"\bmysql\b"),
    Skill("snowflake", "warehouse", r"\bsnowflake\b"),
    Skill("bigquery", "warehouse", r"\bbigquery\b"),
    Skill("redshift", "warehouse", r"\bredshift\b"),
    Skill("mongodb", "database", r"\bmongodb\b"),
    Skill("clickhouse", "database", r"\bclickhouse\b"),
    Skill("airflow", "orchestration", r"\b(?:apache\s*)?airflow\b"),
    Skill("dbt", "transformation", r"\bdbt\b"),
    Skill("spark", "processing", r"\b(?:apache\s*)?spark\b"),
    Skill("kafka", "streaming", r"\b(?:apache\s*)?kafka\b"),
    Skill("flink", "streaming", r"\b(?:apache\s*)?flink\b"),
    Skill("prefect", "orchestration", r"\bprefect\b"),
    Skill("dagster", "orchestration", r"\bdagster\b"),
    Skill("aws", "cloud", r"\b(?:aws|amazon web services)\b"),
    Skill("gcp", "cloud", r"\b(?:gcp|google cloud(?: platform)?)\b"),
    Skill("azure", "cloud", r"\b(?:azure|microsoft azure)\b"),
    Skill("databricks", "platform", r"\bdatabricks\b"),
    Skill("docker", "platform", r"\bdocker\b"),
    Skill("kubernetes", "platform", r"\b(?:kubernetes|k8s)\b"),
    Skill("terraform", "iac", r"\bterraform\b"),
    Skill("git", "tool", r"\bgit\b"),
    Skill("tableau", "bi", r"\btableau\b"),
    Skill("power bi", "bi", r"\bpower\s*bi\b"),
)


def starter_taxonomy(spark: SparkSession) -> DataFrame:
    """Return `STARTER_SKILLS` as a DataFrame with the skill_taxonomy schema."""
    rows = [
        {
            "skill": name,
            "taxonomy_order": order,
            "category": category,
            "pattern": pattern,
        }
        for order, (name, category, pattern) in enumerate(STARTER_SKILLS, start=1)
    ]
    schema = "skill:string, taxonomy_order:int, category:string, pattern:string"
    return literal_dataframe(spark, rows, schema)


def load_skills(taxonomy: DataFrame) -> list[Skill]:
    """Collect the skills in taxonomy order so their patterns can be compiled into a query plan.

    Collecting is safe: the taxonomy is hand-maintained config and doesn't grow with the postings.
    """
    rows = taxonomy.orderBy("taxonomy_order", "skill").collect()
    return [Skill(row.skill, row.category, row.pattern) for row in rows]
