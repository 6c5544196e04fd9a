"""Unoptimized reference parsers for request logs and saved plans, using full XML document trees."""

from __future__ import annotations

from xml.etree import ElementTree

import pyarrow.parquet as pq


def parse_xml(text: str) -> ElementTree.Element | None:
    builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
    try:
        return ElementTree.fromstring(text, ElementTree.XMLParser(target=builder))
    except ElementTree.ParseError:
        return None


def _get_text_nodes(element: ElementTree.Element, deep: bool) -> list[str]:
    nodes = [element.text] if isinstance(element.tag, str) else []
    for child in element:
        nodes += [*(_get_text_nodes(child, deep) if deep else []), child.tail]
    return [node for node in nodes if node and node.strip(" \t\r\n")]


def parse_requests(export_dir: str) -> list[tuple]:
    """Return the file name, sequence number, command and full text of each request."""
    rows = []
    for file in pq.read_table(f"{export_dir}/request_files.parquet").to_pylist():
        root = parse_xml(file["xml_text"])
        if root is not None and file["file_name"].lower().endswith((".rml", ".bece")):
            parents = {child: parent for parent in root.iter() for child in parent}
            for request_number, command in enumerate(root.iter("CMD"), 1):
                full_text = "".join(
                    _get_text_nodes(parents.get(command, command), deep=True)
                )
                rows.append(
                    (
                        file["file_name"],
                        request_number,
                        next(iter(_get_text_nodes(command, deep=False)), None),
                        full_text,
                    )
                )
    return rows


def _collect_operators(
    element: ElementTree.Element,
    namespace: str,
    parent: dict | None,
    operators: list[dict],
) -> None:
    for child in element:
        operator = parent
        if child.tag == f"{namespace}RelOp":
            attribute_values = [
                child.get(name)
                for name in ("NodeId", "EstimateRows", "EstimatedTotalSubtreeCost")
            ]
            node_id, rows, cost = (
                None if value is None else float(value) for value in attribute_values
            )
            operator = {
                "no": len(operators) + 1,
                "node_id": node_id,
                "rows": rows,
                "cost": cost,
                "children": [],
            }
            operator |= {
                "op": child.get("PhysicalOp"),
                "object": child.find(f".//{namespace}Object"),
            }
            operator |= {
                "parent": parent and parent["no"],
                "depth": parent["depth"] + 1 if parent else 1,
            }
            operators.append(operator)
            if parent:
                parent["children"].append(operator)
        _collect_operators(child, namespace, operator, operators)


def parse_plans(export_dir: str) -> list[dict]:
    """Return the plan file rows that parse as ShowPlanXML, each with an added ``operators`` list."""
    plans = []
    for file in pq.read_table(f"{export_dir}/plan_files.parquet").to_pylist():
        root = parse_xml(file["xml_text"])
        if root is not None and root.tag.rpartition("}")[2] == "ShowPlanXML":
            plans.append(file | {"operators": []})
            _collect_operators(
                root, root.tag.removesuffix("ShowPlanXML"), None, plans[-1]["operators"]
            )
    return plans
