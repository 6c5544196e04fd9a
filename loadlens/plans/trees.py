"""Parse saved execution plans into operator trees."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from loadlens.functions.markup import create_parser, parse_documents, split_name
from loadlens.functions.numbers import parse_double, parse_int
from loadlens.schemas import BOOLEAN, INT, STRING, build_schema

# Plan XML element names, and mappings from their attributes to output fields.
PLAN_ELEMENT, OPERATOR_ELEMENT, TABLE_ELEMENT = "ShowPlanXML", "RelOp", "Object"
OPERATOR_ATTRIBUTES = {
    "NodeId": "node_id",
    "PhysicalOp": "physical_op",
    "EstimateRows": "estimate_rows",
    "EstimatedTotalSubtreeCost": "subtree_cost",
}
TABLE_ATTRIBUTES = {"Schema": "schema_name", "Table": "table_name"}

_OPERATOR_SCHEMA = build_schema(
    operator_no=INT,
    parent_no=INT,
    tree_depth=INT,
    is_leaf=BOOLEAN,
    **dict.fromkeys(
        [*OPERATOR_ATTRIBUTES.values(), *TABLE_ATTRIBUTES.values()], STRING
    ),
)


def _read_operators(text: str) -> list[dict] | None:
    """Return operators in document order, or None if the XML is not a plan. Only the root's namespace is matched."""
    parser, operators, stack = create_parser(), [], []
    root_name = operator_element = table_element = None

    def handle_root(element: str, _attributes: dict) -> None:
        nonlocal root_name, operator_element, table_element
        qualifier, root_name = split_name(element)
        operator_element, table_element = (
            qualifier + OPERATOR_ELEMENT,
            qualifier + TABLE_ELEMENT,
        )
        parser.StartElementHandler = None
        if root_name == PLAN_ELEMENT:
            parser.StartElementHandler, parser.EndElementHandler = (
                handle_start,
                handle_end,
            )

    def handle_start(element: str, attributes: dict) -> None:
        if element == operator_element:
            operator = {
                field: attributes.get(name)
                for name, field in OPERATOR_ATTRIBUTES.items()
            }
            operator.update(
                operator_no=len(operators) + 1, tree_depth=len(stack) + 1, is_leaf=True
            )
            if stack:
                operator["parent_no"], stack[-1]["is_leaf"] = (
                    stack[-1]["operator_no"],
                    False,
                )
            operators.append(operator)
            stack.append(operator)
        elif element == table_element and stack and "table_name" not in stack[-1]:
            stack[-1].update(
                {
                    field: attributes.get(name)
                    for name, field in TABLE_ATTRIBUTES.items()
                }
            )

    def handle_end(element: str) -> None:
        if element == operator_element:
            stack.pop()

    parser.StartElementHandler = handle_root
    parser.Parse(text, True)
    return operators if root_name == PLAN_ELEMENT else None


def _parse_numeric_fields(operator: Column) -> Column:
    return (
        operator.withField("node_id", parse_int(operator["node_id"]))
        .withField("estimate_rows", parse_double(operator["estimate_rows"]))
        .withField("subtree_cost", parse_double(operator["subtree_cost"]))
    )


def parse_plans(documents: DataFrame) -> DataFrame:
    """Replace ``xml_text`` with a parsed ``operators`` array, dropping documents that are not well-formed plans."""
    return (
        parse_documents(documents, _read_operators, ArrayType(_OPERATOR_SCHEMA))
        .filter(F.isnotnull("parsed"))
        .withColumn("operators", F.transform("parsed", _parse_numeric_fields))
        .drop("parsed", "xml_error")
    )
