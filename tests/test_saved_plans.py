from collections import defaultdict

import pytest

from loadlens.plans.attributes import extract_leaf_attributes
from loadlens.plans.costs import (
    aggregate_cost_by_table,
    extract_leaf_operators,
    detect_shape_changes,
)
from loadlens.queries import documents, usage_sql
from tests.support import (
    assert_rows_equal,
    make_timestamp,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tests.xml_models import parse_plans


@pytest.fixture(scope="module")
def plans(each_export):
    return parse_plans(each_export)


def plan_files(spark, *bodies):
    rows = [
        (
            f"p{n}",
            1,
            make_timestamp(n // 2),
            f"<ShowPlanXML xmlns='u'>{body}</ShowPlanXML>",
        )
        for n, body in enumerate(bodies)
    ]
    return make_df(spark, "plan_files", rows)


def sum_operator_costs(operators):
    return sum(operator["cost"] or 0.0 for operator in operators)


def get_leaf_operators(plan):
    return [operator for operator in plan["operators"] if not operator["children"]]


def test_leaf_operators_are_ranked_by_numeric_cost_and_invalid_numbers_are_null(spark):
    costs = ["10", "9", "1.2E-06", "NaN", "1d", "-1", "9.0"]
    leaves_xml = "".join(
        f"<RelOp NodeId='{cost}' EstimatedTotalSubtreeCost='{cost}'/>" for cost in costs
    )
    result_df = extract_leaf_operators(
        plan_files(spark, f"<RelOp><Wrapper>{leaves_xml}</Wrapper></RelOp>")
    )
    expected = [
        (1, 7, -1, -1),
        (2, 5, None, None),
        (3, 6, None, None),
        (4, 4, None, 1.2e-06),
    ]
    expected += [(5, 3, 9, 9), (6, 8, 9, 9), (7, 2, 10, 10)]
    assert (
        collect_sorted_rows(
            result_df, "cost_rank", "operator_no", "node_id", "subtree_cost"
        )
        == expected
    )


def test_extracts_only_operators_in_plan_root_namespace(spark):
    # The truncated plan is synthetic test data.
    xml_by_file = {
        "prefixed": "<s:ShowPlanXML xmlns:s='u'><s:RelOp NodeId='1'><RelOp NodeId='2'/></s:RelOp></s:ShowPlanXML>",
        "plain": "<ShowPlanXML><RelOp xmlns='u'/><RelOp NodeId='3'/></ShowPlanXML>",
        "other root": "<Plan><RelOp/></Plan>",
        "cut off": "<ShowPlanXML><RelOp/>",
    }
    result_df = extract_leaf_operators(
        make_df(spark, "file_name string, xml_text string", xml_by_file.items())
    )
    assert collect_sorted_rows(result_df, "file_name", "operator_no", "node_id") == [
        ("plain", 1, 3),
        ("prefixed", 1, 1),
    ]


def test_leaf_operator_is_attributed_to_first_object_only(spark):
    objects = [
        "<Object Schema='[s]' Table='[[t]]'/><Object Schema='s' Table='u'/>",
        "<Object/><Object Schema='s' Table='v'/>",
    ]
    files_df = plan_files(
        spark,
        "".join(
            f"<RelOp PhysicalOp='Scan'><W>{inner_xml}</W></RelOp>"
            for inner_xml in objects
        ),
    )
    table_sizes_df = make_df(
        spark,
        "schema_name string, table_name string, total_rows long",
        [("s", "[t]", 7)],
    )
    assert_rows_equal(
        aggregate_cost_by_table(files_df, table_sizes_df),
        [("s", "[t]", "Scan", 1, 1, 0.0, 7)],
    )


def test_plan_shapes_differ_by_depth_and_missing_physical_op(spark):
    flat = "<RelOp/><RelOp/>"
    nested = "<RelOp><RelOp/></RelOp>"
    files_df = plan_files(
        spark, flat, flat, nested, "", "<RelOp PhysicalOp=''/><RelOp/>", flat
    )
    expected = [
        ("p2", "p1", False),
        ("p3", "p2", False),
        ("p4", "p3", False),
        ("p5", "p4", True),
    ]
    assert (
        collect_sorted_rows(
            detect_shape_changes(files_df), "file_name", "previous_file", "seen_before"
        )
        == expected
    )


def test_export_leaf_operators_match_reference(spark, each_export, plans):
    expected = [
        (
            plan["file_name"],
            leaf["no"],
            leaf["node_id"],
            leaf["op"],
            leaf["rows"],
            leaf["cost"],
            rank,
        )
        for plan in plans
        for rank, leaf in enumerate(
            sorted(get_leaf_operators(plan), key=lambda leaf: leaf["cost"] or 0), 1
        )
    ]
    assert_rows_equal(documents.plan_leaf_operators(spark, each_export), expected)


def test_export_operator_own_costs_match_reference(spark, each_export, plans):
    expected = [
        (
            plan["file_name"],
            op["no"],
            op["parent"],
            op["depth"],
            op["op"],
            op["cost"],
            own_cost,
        )
        for plan in plans
        for op in plan["operators"]
        for own_cost in [
            (
                None
                if op["cost"] is None
                else op["cost"] - sum_operator_costs(op["children"])
            )
        ]
    ]
    assert_rows_equal(documents.plan_operator_own_costs(spark, each_export), expected)


def test_export_table_costs_match_reference(spark, each_export, plans):
    table_sizes = {
        (schema, table): row_count
        for schema, table, row_count in collect_sorted_rows(
            run_sql(each_export, usage_sql.TABLE_SIZES)
        )
    }
    groups = defaultdict(list)
    for plan in plans:
        for leaf in get_leaf_operators(plan):
            table = (
                [None]
                if leaf["object"] is None
                else [leaf["object"].get(name) for name in ("Schema", "Table")]
            )
            if None not in (*table, leaf["op"]):
                groups[(*(name[1:-1] for name in table), leaf["op"])].append(
                    leaf | {"file": plan["file_name"]}
                )
    expected = [
        (
            *key,
            len(leaves),
            len({leaf["file"] for leaf in leaves}),
            sum_operator_costs(leaves),
            table_sizes.get(key[:2]),
        )
        for key, leaves in groups.items()
    ]
    assert_rows_equal(documents.plan_cost_by_table(spark, each_export), expected)


def test_export_shape_changes_match_reference(spark, each_export, plans):
    history_by_object = defaultdict(list)
    expected = []
    for plan in sorted(plans, key=lambda plan: (plan["saved_ts"], plan["file_name"])):
        shape = [(op["depth"], op["op"]) for op in plan["operators"]]
        cost, history = (
            sum_operator_costs(op for op in plan["operators"] if op["depth"] == 1),
            history_by_object[plan["object_id"]],
        )
        if plan["object_id"] is not None and history and history[-1][0] != shape:
            seen_before = any(
                shape == previous_shape for previous_shape, _, _ in history
            )
            _, previous_file, previous_cost = history[-1]
            expected.append(
                (
                    plan["file_name"],
                    plan["object_id"],
                    plan["saved_ts"],
                    previous_file,
                    cost,
                    previous_cost,
                    seen_before,
                )
            )
        history.append((shape, plan["file_name"], cost))
    assert_rows_equal(documents.plan_shape_changes(spark, each_export), expected)


def test_extracts_all_attributes_of_leaf_and_its_descendants(spark):
    leaf_xml = "<RelOp Cost='1.2E-06' xmlns:x='v'><Scan><x:RelOp x:Note=' a&amp;b '/></Scan><Out Col='c'/></RelOp>"
    # The second plan is deliberately truncated.
    tree_xml = f"<RelOp Id='0'><Early A='1'/><Loop>{leaf_xml}<RelOp/></Loop><Late A='2'/></RelOp>"
    files_df = plan_files(spark, tree_xml, leaf_xml + "<")
    expected = [
        (1, "RelOp", "Cost", "1.2E-06"),
        (3, "RelOp/Scan/RelOp", "{v}Note", " a&b "),
    ]
    expected += [(4, "RelOp/Out", "Col", "c")]
    assert_rows_equal(
        extract_leaf_attributes(files_df), [("p0", 2, *row) for row in expected]
    )


def test_export_leaf_attributes_match_reference(spark, each_export, plans):
    leaves = [
        (plan["file_name"], op)
        for plan in plans
        for op in plan["operators"]
        if not op["children"] and op["op"]
    ]
    physical_ops_df = documents.plan_leaf_attributes(spark, each_export).filter(
        "element_no = 1 AND attribute_name = 'PhysicalOp'"
    )
    expected = [(file_name, leaf["no"], leaf["op"]) for file_name, leaf in leaves]
    assert_rows_equal(
        physical_ops_df.select("file_name", "operator_no", "attribute_value"), expected
    )
