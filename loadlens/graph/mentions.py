"""Reconciliation of exported dependencies with the object references in procedure source code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.text import strip_brackets
from loadlens.operators.candidates import split_name_lines
from loadlens.operators.catalog import get_procedures
from loadlens.schemas import PROCEDURE_KEY

_IDENTIFIER_PATTERN = r"(?:[\p{L}0-9_@#$]++|\[[^\]]*+\])"
_COMMENT_OR_STRING_PATTERN = r"--[^\r\n]*+|/\*.*?(?:\*/|\z)|'[^']*+'?"
# Matches each comment, string literal and multipart identifier in turn, but captures only two-part names.
_TOKEN_PATTERN = rf"(?s){_COMMENT_OR_STRING_PATTERN}|({_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN})(?!\.{_IDENTIFIER_PATTERN})|{_IDENTIFIER_PATTERN}(?:\.{_IDENTIFIER_PATTERN})*+"


def count_source_references(sources: DataFrame) -> DataFrame:
    """Count references such as ``dbo.[Orders]`` per procedure, ``mentioned_schema`` and ``mentioned_name``."""
    qualified_names = F.array_remove(
        F.regexp_extract_all("body", F.lit(_TOKEN_PATTERN)), ""
    )
    name_parts = (
        strip_brackets(
            F.regexp_extract(
                "chain", rf"({_IDENTIFIER_PATTERN})\.({_IDENTIFIER_PATTERN})", group
            )
        )
        for group in (1, 2)
    )
    return (
        split_name_lines(sources.withColumn("line_text", F.col("base_name")))
        .select(*PROCEDURE_KEY, F.explode(qualified_names).alias("chain"))
        .groupBy(*PROCEDURE_KEY, *name_parts)
        .count()
        .toDF(*PROCEDURE_KEY, "mentioned_schema", "mentioned_name", "mentions")
    )


def reconcile_dependencies(
    sources: DataFrame, objects: DataFrame, dependencies: DataFrame
) -> DataFrame:
    """Classify each procedure dependency as ``confirmed``, ``source_only`` or ``export_only``.

    Self-references and procedures without a source file are excluded.
    """
    source_keys = split_name_lines(
        sources.select(F.col("base_name").alias("line_text"))
    )
    procedures = get_procedures(objects).join(source_keys, PROCEDURE_KEY, "left_semi")
    object_names = objects.select("object_id", "schema_name", "object_name")
    object_names = object_names.toDF(
        "referenced_id", "mentioned_schema", "mentioned_name"
    )
    edge_key = ["object_id", "referenced_id"]
    mentioned = (
        count_source_references(sources)
        .join(procedures, PROCEDURE_KEY)
        .join(object_names, object_names.columns[1:])
    )
    exported = dependencies.join(procedures, "object_id", "left_semi").join(
        object_names, "referenced_id", "left_semi"
    )
    status = (
        F.when(~F.col("exported"), "source_only")
        .when(F.col("mentions") > 0, "confirmed")
        .otherwise("export_only")
    )
    return (
        mentioned.select(*edge_key, "mentions", F.lit(False).alias("exported"))
        .union(exported.select(*edge_key, F.lit(0), F.lit(True)))
        .filter(F.col("object_id") != F.col("referenced_id"))
        .groupBy(F.col("object_id").alias("procedure_id"), "referenced_id")
        .agg(
            F.sum("mentions").alias("mentions"), F.bool_or("exported").alias("exported")
        )
        .select("procedure_id", "referenced_id", "mentions", status.alias("status"))
    )
