"""Parse candidate lists, which contain one ``schema.name`` or unqualified name per line."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadlens.functions.text import is_not_blank
from loadlens.operators.screening import has_excluded_name, writes_data
from loadlens.schemas import INT, PROCEDURE_KEY, SCORE

# Schema assumed for unqualified procedure names.
DEFAULT_SCHEMA = "dbo"


def split_name_lines(
    lines: DataFrame, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Parse each non-blank ``line_text`` into new ``schema_name`` and ``procedure_name`` columns.

    Names are not trimmed or unquoted, and anything after a second dot is ignored.
    """
    line = F.col("line_text")
    parts = F.split(line, r"\.", 3)
    return lines.filter(is_not_blank(line)).withColumns(
        {
            "schema_name": F.when(line.contains("."), parts[0]).otherwise(
                default_schema
            ),
            "procedure_name": F.coalesce(F.get(parts, 1), line),
        }
    )


def parse_candidates(
    lines: DataFrame, stage: int | None = None, default_schema: str = DEFAULT_SCHEMA
) -> DataFrame:
    """Return distinct, unscored candidates. If given, ``stage`` overrides each line's ``stage`` column."""
    stage_col = F.col("stage") if stage is None else F.lit(stage).alias("stage")
    null_weight = F.lit(None).cast(INT).alias("objective_weight")
    null_score = F.lit(None).cast(SCORE).alias("objective_value")
    return (
        split_name_lines(lines, default_schema)
        .select(*PROCEDURE_KEY, null_weight, stage_col, null_score)
        .distinct()
    )


def parse_stage_candidates(lines: DataFrame, stage: int) -> DataFrame:
    """Parse the candidates listed for the given stage."""
    return parse_candidates(lines.filter(F.col("stage") == stage))


def get_unqualified_names(procedures: DataFrame) -> DataFrame:
    """Return distinct non-empty ``procedure_name`` values. Traces and request logs are searched by unqualified name."""
    return (
        procedures.select("procedure_name")
        .filter(F.col("procedure_name") != "")
        .distinct()
    )


def summarize_screening_results(sources: DataFrame) -> DataFrame:
    """Group source files by procedure name, flagging whether any ``writes`` data and any ``survives`` screening."""
    files = sources.withColumns(
        {"line_text": F.col("base_name"), "writes": writes_data(F.col("body"))}
    )
    passes_screening = ~F.col("writes") & ~has_excluded_name(F.col("file_name"))
    return (
        split_name_lines(files)
        .groupBy(*PROCEDURE_KEY)
        .agg(
            F.bool_or("writes").alias("writes"),
            F.bool_or(passes_screening).alias("survives"),
        )
    )
