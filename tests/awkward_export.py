"""Generate a small, randomized, fully synthetic export with many edge cases.

Values are sampled from small pools, so ties, duplicates, nulls, counter resets and name collisions are common, and the
data is skewed toward one object, session and server. Timestamps fall exactly on hour and interval boundaries, and on
02:30 of 9 March 2025, which is in a daylight saving time gap in the tests' time zone.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from loadlens.schemas import INDEX_COUNTERS, PLAN_COUNTERS
from tests.support import (
    event,
    make_index_snapshot,
    make_page_life_snapshot,
    make_procedure_snapshot,
    write_export,
)

START = datetime(2025, 3, 8)
PROCEDURES = range(1, 41)
VIEWS = range(41, 51)
TABLES = range(51, 61)
UNKNOWN_ID = 999

PROCEDURE_BODIES = [
    "",
    "SELECT 1",
    "UPDATE #t",
    "UPDATE\r\nt",
    "x\r\rdelete\xa0[t]\n",
    "select 1\n-- Merge\t it; update t",
]
CALL_TEXTS = [
    "exec p 1",
    "EXEC P 1",
    "exec p 2.5",
    "exec p N'it''s'",
    "exec p 'open",
    " é9 rev12\t_3 𝐀7 ",
    "",
    None,
]


def _seconds(count: float) -> timedelta:
    return timedelta(seconds=count)


def _generate_poll_times(rng: random.Random, step_s: float) -> list[datetime]:
    base_times = [
        START + timedelta(hours=hour) for hour in (7, 12, 19, 24, 26.5, 31, 35, 48, 58)
    ]
    return [
        base_ts + _seconds(step_s * n)
        for base_ts in base_times
        for n in range(-2, rng.randint(1, 5))
    ]


def _add_duplicates(rng: random.Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 10)
    rng.shuffle(rows)
    return rows


def _maybe_null(rng: random.Random, value: object) -> object:
    return None if rng.random() < 0.08 else value


def _generate_objects() -> list[tuple]:
    """Generate catalog objects. Every tenth one reuses the previous object's name in a different schema."""
    object_types = {
        **dict.fromkeys(PROCEDURES, "P"),
        **dict.fromkeys(VIEWS, "V"),
        **dict.fromkeys(TABLES, "U"),
    }
    object_types |= {45: "FN", 46: "TF"}
    objects = [
        (n, "dbo" if n % 10 else "Ops", f"{kind}é{n if n % 10 else n - 1}", kind)
        for n, kind in object_types.items()
    ]
    return [*objects, (61, "Ops", "Ué52", "V")]


def _generate_dependencies(rng: random.Random) -> list[tuple]:
    edges = [
        (referencing_id, table_id)
        for referencing_id in (*PROCEDURES, *VIEWS)
        for table_id in rng.choices([51] * 4 + [*TABLES], k=3)
    ]
    edges += [(rng.randint(1, 50), rng.randint(1, 50)) for _ in range(45)]
    edges += [
        (1, None),
        (2, 2),
        (41, 42),
        (42, 41),
        (UNKNOWN_ID, 51),
        (3, UNKNOWN_ID),
        (51, 52),
    ]
    return _add_duplicates(rng, edges)


def _generate_procedure_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for poll_ts in _generate_poll_times(rng, 30):
        landed_ts = poll_ts + _seconds(rng.choice([1, 1, 1, 40_000]))
        for object_id in {1, *rng.sample([*PROCEDURES, UNKNOWN_ID], 12)}:
            for plan in rng.sample(
                range(4), 3 if object_id == 1 else rng.randint(1, 2)
            ):
                row = make_procedure_snapshot(
                    object_id,
                    object_id * 10 + plan,
                    poll_ts,
                    START + timedelta(hours=7 * (plan // 2)),
                    0,
                )
                row |= {
                    name: _maybe_null(rng, rng.choice([0, 1, 10, 499, 2_000, 10**10]))
                    for name in PLAN_COUNTERS
                }
                row["execution_count"] = _maybe_null(
                    rng, rng.choice([1, 1, 10, 200, 4_000])
                )
                row["last_execution_time"] = poll_ts + _seconds(
                    rng.choice([-3_600, -1, 0, 1])
                )
                row["database_name"] = rng.choice(["app"] * 12 + ["App", None])
                rows.append(
                    row
                    | {
                        "landed_ts": landed_ts,
                        "object_type": rng.choice(["P"] * 20 + ["PC"]),
                    }
                )
    return _add_duplicates(rng, rows)


def _generate_index_snapshots(rng: random.Random) -> list[dict]:
    rows = []
    for poll_number, poll_ts in enumerate(_generate_poll_times(rng, 5)):
        landed_ts = poll_ts + _seconds(rng.choice([1, 1, 6, 11, 40_000]))
        for object_id in {51, *rng.sample([*TABLES, 61, UNKNOWN_ID], 6)}:
            for index_id in rng.sample(range(4), 3):
                row = make_index_snapshot(
                    object_id,
                    poll_ts,
                    0,
                    index_id=index_id,
                    landed_ts=landed_ts - _seconds(rng.randint(0, 1)),
                )
                row |= {
                    name: _maybe_null(rng, rng.randint(-1, poll_number % 25 * 2))
                    for name in INDEX_COUNTERS
                }
                row["last_user_seek"] = _maybe_null(
                    rng, poll_ts - _seconds(rng.choice([-1, 0, 5, 5.000001]))
                )
                update_times = [
                    poll_ts,
                    poll_ts - _seconds(5),
                    poll_ts + _seconds(7),
                    poll_ts.replace(minute=0, second=0),
                    START,
                ]
                row["last_user_update"] = _maybe_null(
                    rng, rng.choice(update_times + update_times[-2:] * 2)
                )
                rows.append(
                    row | {"database_name": rng.choice(["app"] * 10 + ["other"])}
                )
    return _add_duplicates(rng, rows)


def _generate_counter_snapshots(rng: random.Random) -> list[dict]:
    counters = [
        {"object_name": "X:Buffer Manager  ", "counter_name": "Page life expectancy  "},
        {"object_name": "X:MEMORY MANAGER", "counter_name": "PAGE LIFE EXPECTANCY"},
        {"object_name": "X:Buffer Node"},
        {"counter_name": " Page life expectancy"},
    ]
    values = [None, -4, 0, 149, 150, 299, 300, 300, 600, 600, 601, 5_000, 5_000]
    rows = [
        make_page_life_snapshot(
            poll_ts, rng.choice(values), server_name=server, **counter
        )
        for server in ("srv-app", "srv-2")
        for poll_ts in _generate_poll_times(rng, 30)
        for counter in rng.sample(counters, 3)
    ]
    return _add_duplicates(rng, rows)


def _generate_trace_events(rng: random.Random, names: list[str]) -> list[dict]:
    event_classes = [10] * 14 + [11] * 6 + [12, 14, 181, 182, 186, 188, 189, 192, 196]
    session_starts = {
        session_id: START + timedelta(hours=rng.choice([6.5, 7, 18, 23.5, 26, 50]))
        for session_id in range(60)
    }
    rows = []
    for event_number in range(1_500):
        session_id = 0 if rng.random() < 0.3 else rng.randrange(60)
        event_ts = session_starts[session_id] + timedelta(
            minutes=rng.choice([0, 5, 30, 60, 60, 400 if session_id < 3 else 1])
        )
        row = event(
            event_number * 700,
            event_ts,
            session_id=session_id,
            event_class=rng.choice(event_classes),
        )
        row["landed_ts"] = event_ts + timedelta(hours=rng.choice([0, 0, 30]))
        row["database_name"] = rng.choice(["app"] * 15 + ["other", None])
        row["object_id"] = _maybe_null(
            rng, rng.choice([1, 1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 51, UNKNOWN_ID])
        )
        row["object_name"] = _maybe_null(
            rng, rng.choice([names[0], names[0].upper(), f"old_{names[11]}", names[25]])
        )
        row["text_data"] = rng.choice(
            [*CALL_TEXTS, "exec SP_Trace_create", "exec spxtrace"]
        )
        row["transaction_id"] = rng.choice([None, 1, 2])
        row["duration_us"] = _maybe_null(
            rng, rng.choice([10, 11, 12, 13, 14, 15, 33, 5_000])
        )
        rows.append(
            row
            | {
                name: _maybe_null(rng, rng.randrange(9))
                for name in ("cpu_ms", "logical_reads", "row_count")
            }
        )
    return _add_duplicates(rng, rows)


def _generate_request_xml(rng: random.Random, texts: list[str], depth: int) -> str:
    if depth == 0 or rng.random() < 0.4:
        return rng.choice(texts)
    tag, attributes = rng.choice(
        [("CMD", "")] * 4 + [("R", " a='1'")] * 3 + [("cmd", ""), ("CMD", " xmlns='u'")]
    )
    content = "".join(
        _generate_request_xml(rng, texts, depth - 1)
        for _ in range(rng.choice([0, 1, 1, 1, 3]))
    )
    return f"<{tag}{attributes}>{content}</{tag}>"


def _generate_request_files(rng: random.Random, names: list[str]) -> list[tuple]:
    texts = [
        f"{names[0]} x",
        f"{names[0]} X",
        names[0].upper(),
        f"<![CDATA[{names[11]}<]]>",
        "&amp;",
        "\n ",
        "\xa0",
    ]
    texts += ["<!--c-->", "<?p?>"]
    logs = [
        "".join(f"<R>{_generate_request_xml(rng, texts, 3)}</R>" for _ in range(25))
        for _ in range(30)
    ]
    extensions = [".rml", ".BECE", ".rml", ".rml.tmp"]
    return [
        (f"{n}{rng.choice(extensions)}", f"<L>{log}{'</L>' if n else ''}")
        for n, log in enumerate(logs)
    ]


def _generate_plan_xml(rng: random.Random, depth: int) -> str:
    attribute_values = {
        "NodeId": ["0", "1"],
        "PhysicalOp": ["Seek", "Scan"],
        "EstimateRows": ["1", "2E+03"],
        "EstimatedTotalSubtreeCost": ["0", "0.5", "5E-01", "9", "10"],
    }
    attributes = " ".join(
        f"{name}='{rng.choice(values)}'"
        for name, values in attribute_values.items()
        if rng.random() < 0.9
    )
    tables = [
        "<Object Schema='[dbo]' Table='[Ué51]'/>",
        "<Object Schema='[x]' Table='[y]'/>",
        "<Object Table='[y]'/>",
    ]
    content = rng.choices([*tables, "<RelOp xmlns='other'/>"], k=rng.randint(0, 2))
    content += [
        _generate_plan_xml(rng, depth - 1)
        for _ in range(rng.choice([0, 0, 0, 1, 3]) if depth else 0)
    ]
    return f"<RelOp {attributes}><W>{''.join(content)}</W></RelOp>"


def _generate_plan_files(rng: random.Random) -> list[tuple]:
    plans = [
        "".join(_generate_plan_xml(rng, 3) for _ in range(rng.choice([0, 1, 1, 2])))
        for _ in range(60)
    ]
    texts = [f"<ShowPlanXML xmlns='u'>{plan}</ShowPlanXML>" for plan in plans] + [
        "",
        "<ShowPlanXML>",
        "<Other/>",
    ]
    saved_times = [START + timedelta(hours=rng.randrange(9)) for _ in texts]
    return [
        (f"plan {n}", rng.choice([1, 1, 2, None]), saved_times[n], text)
        for n, text in enumerate(texts)
    ]


def write_edge_case_export(folder: Path, seed: int) -> str:
    rng = random.Random(seed)
    objects = _generate_objects()
    names = [name for _, _, name, _ in objects]
    candidates = [
        name if schema == "dbo" and n % 2 else f"{schema}.{name}"
        for n, schema, name, _ in objects[:40]
    ]
    lines = [(1, line) for line in candidates[:36]] + [
        (2, line) for line in candidates[:12]
    ]
    lines += [(3, candidates[0]), (3, f"{candidates[11]}.extra"), (3, "dbo.")]
    lines += [
        (stage, line)
        for stage in (1, 2)
        for line in (None, "", " \t", "\xa0", ".", f" {candidates[39]}", "[a].[b]")
    ]
    files = {f"{line}.sql": rng.choice(PROCEDURE_BODIES) for line in candidates[:37]}
    files |= {f"{line}.bak": rng.choice(PROCEDURE_BODIES) for line in candidates[:8]}
    files |= {"old/Pé39.sql": "", "dbo.USP_RPT_x.sql": "", "dotless": "", ".sql": ""}
    indexes = [
        (table_id, index_id)
        for table_id in (*TABLES[:-1], 61, UNKNOWN_ID)
        for index_id in rng.choices(range(5), k=5)
    ]
    return write_export(
        folder,
        catalog_objects=objects,
        catalog_partitions=[
            (n, *index, 1, rng.choice([None, 0, 7, 2**40]))
            for n, index in enumerate(indexes)
        ],
        catalog_dependencies=_generate_dependencies(rng),
        tracked_tables=[
            (name,)
            for name in (
                *names[50:54],
                *names[57:60],
                names[50],
                "ué55",
                "Ué56 ",
                "Vé41",
                None,
            )
        ],
        candidate_lines=_add_duplicates(rng, lines),
        procedure_files=files.items(),
        procedure_snapshots=_generate_procedure_snapshots(rng),
        index_snapshots=_generate_index_snapshots(rng),
        counter_snapshots=_generate_counter_snapshots(rng),
        trace_events=_generate_trace_events(rng, names),
        request_files=_generate_request_files(rng, names),
        plan_files=_generate_plan_files(rng),
    )
