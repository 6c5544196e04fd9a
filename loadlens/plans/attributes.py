"""Extract all attributes of the leaf operators in saved execution plans."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.parsers import expat

from pyspark.sql import DataFrame

from loadlens.functions import markup
from loadlens.functions.rows import flat_map_rows
from loadlens.plans.trees import OPERATOR_ELEMENT, PLAN_ELEMENT
from loadlens.schemas import INT, STRING, build_schema

_ATTRIBUTE_SCHEMA = build_schema(
    file_name=STRING,
    operator_no=INT,
    element_no=INT,
    element_path=STRING,
    attribute_name=STRING,
    attribute_value=STRING,
)


def _parse_leaf_attributes(chunks: Iterable[str]) -> list[tuple]:
    """Parse plan XML into one tuple per leaf operator attribute.

    Elements are buffered for the most recently opened operator and emitted only if it closes before another one opens.
    """
    parser, rows, operator_no = markup.create_parser(), [], 0
    operator_element, path, elements = None, [], []

    def handle_root(element: str, _attributes: dict) -> None:
        nonlocal operator_element
        qualifier, name = markup.split_name(element)
        operator_element = qualifier + OPERATOR_ELEMENT
        parser.StartElementHandler, parser.EndElementHandler = (
            (handle_start, handle_end) if name == PLAN_ELEMENT else (None, None)
        )

    def handle_start(element: str, attributes: dict) -> None:
        nonlocal operator_no, path, elements
        if element == operator_element:
            operator_no, path, elements = operator_no + 1, [], []
        elif not path:
            return
        path.append(markup.split_name(element)[1])
        elements.append(("/".join(path) if attributes else "", attributes))

    def handle_end(_element: str) -> None:
        if path and path.pop() and not path:
            for element_no, (element_path, attributes) in enumerate(elements, 1):
                location = operator_no, element_no, element_path
                rows.extend(
                    (*location, markup.to_clark_notation(name), value)
                    for name, value in attributes.items()
                )

    parser.StartElementHandler = handle_root
    for chunk in chunks:
        parser.Parse(chunk, False)
    parser.Parse("", True)
    return rows


def extract_leaf_attributes(documents: DataFrame) -> DataFrame:
    """Return one row per attribute of a leaf operator or its descendants, with the raw value. Requires no shuffle.

    ``element_no`` and ``element_path`` are relative to the leaf's own element. Malformed plans are logged and skipped.
    """

    def parse_plan(plan: dict) -> Iterator[dict]:
        try:
            rows = _parse_leaf_attributes(markup.iter_chunks(plan))
        except expat.ExpatError as error:
            markup.log_parse_error(plan["file_name"], error)
            rows = []
        return (
            dict(zip(_ATTRIBUTE_SCHEMA.names, (plan["file_name"], *row)))
            for row in rows
        )

    return flat_map_rows(
        markup.select_content_columns(documents), parse_plan, _ATTRIBUTE_SCHEMA
    )
