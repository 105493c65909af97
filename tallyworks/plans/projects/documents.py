"""Flatten the arrays in project documents, fill in missing theme names, and rank countries and themes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lit,
    max_by,
    nullif,
    posexplode,
    struct,
    when,
)

from tallyworks.operators.frames import union_with_tag
from tallyworks.operators.joins import prepare_lookup
from tallyworks.operators.ordering import top_k
from tallyworks.plans import command
from tallyworks.sources.files import read_json_documents
from tallyworks.sources.schemas import SCHEMAS
from tallyworks.sources.tables import load_table
from tallyworks.storage import JobOutputs


def read_projects_json(spark: SparkSession, path: str) -> DataFrame:
    return read_json_documents(spark, path, SCHEMAS["aid_projects"])


def theme_entries(projects: DataFrame) -> DataFrame:
    """Explode each theme array into one row per entry; ``given_name`` is null where the name is empty."""
    entries = projects.select(
        "doc_no", posexplode("mjtheme_namecode").alias("position", "theme")
    )
    return entries.select(
        "doc_no",
        "position",
        "theme.code",
        nullif("theme.name", lit("")).alias("given_name"),
    )


def theme_codes(entries: DataFrame) -> DataFrame:
    """Return the last non-null ``name`` and the number of ``mentions`` for each theme ``code``."""
    sort_key = when(col("given_name").isNotNull(), struct("doc_no", "position"))
    return (
        entries.filter(col("code").isNotNull())
        .groupBy("code")
        .agg(max_by("given_name", sort_key).alias("name"), count("*").alias("mentions"))
    )


@command
def project_rankings(
    spark: SparkSession,
    data_dir: str,
    places: int = 10,
    projects_json: str | None = None,
) -> DataFrame:
    """Rank the top countries by project count and the top themes by mentions, from the table or from JSON."""
    projects = (
        read_projects_json(spark, projects_json)
        if projects_json
        else load_table(spark, data_dir, "aid_projects")
    )
    candidates = {
        "country": projects.select(
            col("countryshortname").alias("name"), lit(1).alias("mentions")
        ),
        "theme": theme_codes(theme_entries(projects)).drop("code"),
    }
    valid_candidates = union_with_tag(candidates, "ranking").filter(
        col("name").isNotNull()
    )
    totals = valid_candidates.groupBy("ranking", "name").agg(
        F.sum("mentions").alias("mentions")
    )
    ranked = top_k(totals, places, [desc("mentions"), "name"], by=["ranking"])
    return ranked.select("ranking", "rank", "name", "mentions")


@command
def project_theme_names(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per theme entry, looking up each name by its code to fill in missing names."""
    entries = theme_entries(load_table(spark, data_dir, "aid_projects"))
    enriched = entries.join(
        prepare_lookup(theme_codes(entries).select("code", "name")), "code", "left"
    )
    is_filled = col("given_name").isNull() & col("name").isNotNull()
    themes = enriched.select(
        "doc_no", "position", "code", "name", is_filled.alias("filled")
    )
    return JobOutputs(spark, output, "project_theme_names").save("themes", themes)


@command
def project_sector_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per sector share, with top-level and nested fields from its project."""
    projects = load_table(spark, data_dir, "aid_projects")
    return projects.select(
        "*", posexplode("majorsector_percent").alias("position", "share")
    ).select(
        "doc_no",
        "position",
        col("share.name").alias("sector"),
        "share.percent",
        "project_name",
        "countryshortname",
        "lendprojectcost",
        col("project_abstract.cdata").alias("abstract"),
    )
