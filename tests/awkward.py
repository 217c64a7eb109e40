"""Generators for a small edge-case dataset. All data, including the corrupt files, is synthetic."""

import random
from datetime import datetime, timedelta
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from loadcrest.layouts import (
    ELEMENT_FIELDS,
    ENVELOPE_FIELDS,
    METRIC_HEADERS,
    METRICS,
    PROPERTY_FIELDS,
)
from tests.support import make_database, write_rows

NAN = float("nan")
MAX_INT64 = 2**63 - 1
# The last two sort one way by code point and the other way in UTF-16.
DATABASES = [
    "a.db",
    "B.db",
    "a b.db",
    "b_draft.db",
    "c_DRAFT.db",
    "ветер.db",
    "_x.db",
    "ｚ.db",
    "\U0001d7d8.db",
]
FOLDERS = ["", "site", "site/older", "корпус Б", "a=b%20[1]", "quiet", "tense"]
NUMBER_TEXTS = [
    "7",
    "07",
    "7.0",
    " 7 ",
    "7.",
    "0.7e1",
    "+7",
    "8",
    "9",
    "-3",
    "0",
    "-0",
    "2.5",
    "2.50",
    ".5",
    "1,5",
    "1e",
    "1e3",
    "-",
    ".",
    "",
    " ",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "n/a",
    "٧",
    "7\r",
    "\t8\v",
    "8 ",
    "1e-30",
    "1e30",
    "-0.4",
    str(MAX_INT64),
    str(MAX_INT64 + 1),
    f"{MAX_INT64 - 1}.0",
    str(-MAX_INT64 - 1),
    '"7"',
    "12 cm",
]


def _random_timestamp(dice: random.Random) -> datetime:
    boundary = datetime(2024, 3, 1)
    return dice.choice(
        [
            boundary,
            boundary - timedelta(microseconds=1),
            boundary + timedelta(hours=dice.randint(-1400, 700)),
        ]
    )


def _add_duplicates(dice: random.Random, rows: list[dict]) -> list[dict]:
    rows = rows + dice.choices(rows, k=len(rows) // 8) + [rows[0]] * 30
    dice.shuffle(rows)
    return rows


def result_rows(dice: random.Random) -> list[dict]:
    pools = [
        [None],
        [None, NAN],
        [-1.0, -2.0],
        [None, -1.0],
        [0.0, -0.0, None],
        [1.5],
        [0.1, 0.2, 0.3, None, NAN],
    ]
    load_sets = [
        None,
        1,
        2,
        3,
        4,
        0,
        -1,
        31,
        32,
        63,
        64,
        -33,
        5000,
        MAX_INT64,
        -MAX_INT64 - 1,
    ]
    rows = []
    for source_db in [*DATABASES, ""]:
        for table_ord, source_table in enumerate(
            ["Beams", "beams", "Плиты", "Beams"], 1
        ):
            for row_ord in range(1, dice.randint(2, 60)):
                elem_id = dice.choice(
                    [None, 7, 7, 7, -5, MAX_INT64, *dice.choices(range(90), k=8)]
                )
                pool = pools[min((elem_id or 0) % 12, 6)] + (
                    [dice.random() * 9] * 4 if (elem_id or 0) % 12 > 6 else []
                )
                rows.append(
                    {name: dice.choice(pool) for name in METRICS[:-1]}
                    | {
                        "elem_id": elem_id,
                        "set_n": dice.choice(load_sets),
                        "elem_type": dice.choice([None, 1, 2, 2, 3]),
                    }
                    | {
                        "source_db": source_db,
                        "source_table": source_table,
                        "table_ord": table_ord,
                    }
                    | {"row_ord": row_ord, "written_at": _random_timestamp(dice)}
                )
    rows.append(rows[0] | {"source_db": "keyless.db", "elem_id": None})
    rows.append(
        rows[0]
        | {
            "source_db": "only_draft.db",
            "elem_id": 500,
            "set_n": 1,
            "written_at": datetime(2024, 3, 9),
        }
    )
    rows.append(
        rows[0]
        | {"source_db": "setless.db", "elem_id": 501, "set_n": None, "as1ti": 4.0}
    )
    return _add_duplicates(dice, rows)


def element_rows(dice: random.Random) -> list[dict]:
    base_pools = {
        "INT": [[1], [2], [2], [None], [5]],
        "REAL": [[300.0], [None, NAN], [0.0, -0.0]],
        "TEXT": [["C30"], [None, ""], ["null"]],
    }
    conflicting_values = {
        "INT": [None, 1, 2],
        "REAL": [None, 300.00000000000006],
        "TEXT": ["c30", "C30 ", "С30", None],
    }
    rows = []
    for elem_id in [None, MAX_INT64, *range(5, 100)]:
        pools = {
            field.name: dice.choice(base_pools[field.type]) for field in PROPERTY_FIELDS
        }
        for _ in range(dice.randint(1, 5) if elem_id else 9):
            row = {name: dice.choice(pool) for name, pool in pools.items()}
            if dice.random() < 0.15:
                field = dice.choice(
                    [
                        PROPERTY_FIELDS[0],
                        PROPERTY_FIELDS[1],
                        dice.choice(PROPERTY_FIELDS),
                    ]
                )
                row[field.name] = dice.choice(conflicting_values[field.type])
            lineage = {
                "source_db": dice.choice(DATABASES),
                "row_ord": len(rows) + 1,
                "written_at": _random_timestamp(dice),
            }
            rows.append(row | lineage | {"elem_id": elem_id})
    return _add_duplicates(dice, rows)


def beam_links(dice: random.Random, chain: int = 60) -> list[dict]:
    """Generate edges over sparse node IDs: paths, cycles, a cycle with a tail, duplicates, a star and a random graph."""
    nodes = iter(
        [0, MAX_INT64, -MAX_INT64 - 1, *dice.sample(range(1, 10**6), 4 * chain + 200)]
    )

    def take_nodes(count: int) -> list[int]:
        return [next(nodes) for _ in range(count)]

    cycle, triangle, pair, tailed_cycle, random_nodes, (hub,) = (
        take_nodes(chain),
        take_nodes(3),
        take_nodes(2),
        take_nodes(6),
        take_nodes(25),
        take_nodes(1),
    )
    walks = [
        take_nodes(chain),
        take_nodes(2),
        take_nodes(3),
        cycle + cycle[:1],
        triangle + triangle[:1],
        pair + pair[:1],
        tailed_cycle + tailed_cycle[1:2],
    ]
    walks += [[hub, *take_nodes(dice.randint(1, 3))] for _ in range(chain // 2)] + [
        take_nodes(2)
    ] * 3
    walks += [dice.choices(random_nodes, k=2) for _ in range(30)] + [
        [None, hub],
        [cycle[3], None],
        [cycle[5], cycle[5]],
    ]
    edges = [dice.sample(edge, 2) for walk in walks for edge in pairwise(walk)]
    dice.shuffle(edges)
    return _add_duplicates(
        dice,
        [
            {"elem_id": n - 5, "node_i": i, "node_j": j}
            for n, (i, j) in enumerate(edges)
        ],
    )


def _random_elements_table(dice: random.Random, folder: str) -> list:
    header = [
        field.header
        for field in ELEMENT_FIELDS
        if (field.header, folder) not in [("a3", "site"), ("CGrade", "")]
    ]
    header += (
        ["Storey", "As1Ti"]
        if folder == "site/older" or folder == "tense" and dice.random() < 0.3
        else []
    )
    dice.shuffle(header)
    rows = []
    for elem_id in dice.choices(
        [None, "4", 5.0, MAX_INT64, *range(14)], k=dice.randint(0, 14)
    ):
        element_rng = random.Random(f"{folder} {elem_id}")
        cells = {
            name: element_rng.choice(
                [300, 300.0, 0.1 + 0.2, 1e20, "32,5", " 7 ", "C30", None]
            )
            for name in sorted(header)
        }
        cells |= {
            "elemId": elem_id,
            "elemType": element_rng.choice(
                [1, 2, 2, "2", 2.0, "2 shell", " 2", None, 2.5, "x"]
            ),
        }
        if folder == "tense" and dice.random() < 0.2:
            cells["b1"] = dice.choice([300, 300.0, "300"])
        rows.append(
            [
                dice.choice([None, ""]) if cells[name] is None else cells[name]
                for name in header
            ]
        )
    return [header, *rows]


def _random_result_table(dice: random.Random, folder: str) -> list:
    optional = [
        name
        for name in METRIC_HEADERS[:14]
        if (name, folder) not in [("Asw1i", "site"), ("Asw2j", "")]
    ]
    header = dice.sample(
        [*optional, "elemType", "Assumed", "__scratch", "Usage, pct", 'a "b"; c'],
        dice.randint(1, 8),
    )
    header = [
        name.lower() if name == "As1Bj" and dice.random() < 0.3 else name
        for name in header
    ]
    header += dice.choice(
        [["elemId", "setN"]] * 6 + [["elemId"], ["ElemID", "setN"], []]
    )
    dice.shuffle(header)
    cells = [
        None,
        None,
        -1,
        -2.5,
        0,
        3,
        3.0,
        4.25,
        1e-5,
        1e15,
        1e16,
        1e23,
        1 / 3,
        2**53 + 1,
        b"\0\1",
        "",
        "48,5",
        " 7e1x",
    ]
    cells += dice.choice(
        [[], [], ["a;b", 'say "no"', "two\nlines", "cr\r", "нет"], ["Ø12 ✓"]]
    )
    keys = {
        "elemId": [None, "3", 3.0, MAX_INT64, *range(18)],
        "setN": [None, "2", 2.0, 1, 2, 3],
    }
    return [
        header,
        *(
            [dice.choice(keys.get(name, cells)) for name in header]
            for _ in range(dice.choice([0, 1, 4, 9]))
        ),
    ]


def database_files(dice: random.Random) -> list[dict]:
    table_names = [
        "Beams",
        "Core Walls",
        "Core_Walls",
        "Walls",
        "Ramp 1/2",
        'Piles: "n"',
        "Плиты",
        "",
        "x_Elements",
    ]
    extra_sql = "CREATE TABLE Log (id INTEGER PRIMARY KEY AUTOINCREMENT); INSERT INTO Log VALUES (NULL);"
    extra_sql += "CREATE VIEW Doubled AS SELECT 1 AS elemId, 1 AS setN, 99.0 AS As1Ti"
    large_db = make_database(
        {
            "Beams": [["elemId", "setN", "As1Ti"], [1, 1, 2.5]],
            "Slabs": [["elemId"], *[[1]] * 900],
        }
    )
    edge_case_files = {
        "lost.db": None,
        "empty.db": b"",
        "bare.db": make_database({}),
        "noise.db": b"not a database" * 90,
        "cut.db": large_db[:2048],
        "damaged.db": large_db[:-1024] + b"\xff" * 1024,
        "tiny.db": b"SQL",
    }
    rows = []
    for folder in FOLDERS:
        contents = dict(dice.sample(sorted(edge_case_files.items()), 4))
        edge_case_names = [
            "a_Core.db",
            "UPPER.DB",
            "a.db.bak",
            ".db",
            "Envelope.db",
            "__temp_envelope.db",
        ]
        for name in (
            ["a.db", *dice.sample(DATABASES[1:], 4), *edge_case_names]
            if folder != "quiet"
            else []
        ):
            tables = {
                table: _random_result_table(dice, folder)
                for table in dice.sample(table_names, 4)
            }
            tables[dice.choice(["Elements"] * 5 + ["elements"])] = (
                _random_elements_table(dice, folder)
            )
            contents[name] = make_database(
                dict(dice.sample(list(tables.items()), 5)), dice.choice(["", extra_sql])
            )
        rows += [
            {"folder": folder, "file_name": name, "content": content}
            for name, content in contents.items()
        ]
    rows.append(
        {"folder": "notes only", "file_name": "read me.txt", "content": b"nothing here"}
    )
    return [row | {"modified_at": _random_timestamp(dice)} for row in rows]


def _random_csv_text(dice: random.Random, header: list[str]) -> str | None:
    header = dice.choice(
        [header] * 9
        + [header[:1], header[:2], [*header, "Note", "As9"], header[::-1]]
        + [[*header, header[0].upper()], [*header, ""], []]
        + [[f" {name.upper()}\t" for name in header], [*header, "Я", "я"]]
    )
    lines = [dice.choice([""] * 7 + ["\ufeff"]) + ";".join(header)]
    for _ in range(dice.choice([0, 1, 14, 25])):
        field_count = max(0, len(header) + dice.choice([0] * 9 + [-1, 1]))
        fields = dice.choices(
            dice.choice([NUMBER_TEXTS, NUMBER_TEXTS[:12]]), k=field_count
        )
        lines.append(
            dice.choice(
                [";".join(fields)] * 12
                + ["", "\r", ";", lines[0], ";".join(fields[1:]) + ";"]
            )
        )
    newline = dice.choice(["\n", "\n", "\r\n", "\r\r\n"])
    return dice.choice(
        [newline.join(lines) + dice.choice([newline, newline, "", newline * 2])] * 20
        + [None, "", "\n"]
    )


def csv_files(dice: random.Random) -> list[dict]:
    result_header = ["setN", "elemId", "As1Ti", "Assumed", "asw1i", "ls2j"]
    layouts = {
        "Elements": [field.header for field in ELEMENT_FIELDS],
        "Enveloped Reinforcement": [field.header for field in ENVELOPE_FIELDS],
        "Beams": result_header,
        "beams": result_header,
        "Core_Walls": result_header[1:],
        "": ["x"],
        "elements": result_header[:3],
    }
    file_layouts = {
        f"{db}_{table}.csv": layout
        for db in ("a", "", "a_b", "Ж")
        for table, layout in layouts.items()
    }
    file_layouts |= {
        "a_Beams.CSV": result_header,
        "plain.csv": result_header,
        "Elements.csv": result_header,
        "Beam.csv": result_header[:3],
    }
    rows = []
    for folder in FOLDERS:
        for name, layout in [
            ("beam.csv", ["Elem", "node_i", "node_j"]),
            *dice.sample(sorted(file_layouts.items()), 24),
        ]:
            rows.append(
                {
                    "folder": folder,
                    "file_name": name,
                    "content": _random_csv_text(dice, layout),
                    "modified_at": _random_timestamp(dice),
                }
            )
    return rows


def text_files(dice: random.Random) -> list[dict]:
    marker = "### INSERT_AFTER_THIS_LINE ###"
    fragments = [
        marker,
        marker,
        marker.lower(),
        marker[3:],
        "! проверено",
        "BAR 1",
        "узел №4",
        "\f",
        "\0",
        "\r",
        "\r\n",
    ]
    multibyte_chars = ["\ufeff", "\u2028", "\U0001d7d8"]
    invalid_utf8 = [
        b"\x98",
        b"\xed\xa0\x80",
        b"\xc0\xaf",
        b"\xf4\x90\x80\x80",
        b"\xd0",
        bytes(range(0x99, 0x100)),
    ]
    rows = []
    for file_index in range(260):
        text = "".join(dice.choices(fragments + ["\n"] * 5, k=dice.randint(0, 12)))
        encoded_texts = [
            text.encode(),
            (
                dice.choice(multibyte_chars) + text + dice.choice(multibyte_chars)
            ).encode(),
            text.encode("cp1251"),
        ] * 3
        content = dice.choice(
            [
                *encoded_texts,
                text.encode("utf-16"),
                text.encode() + dice.choice(invalid_utf8),
                None,
            ]
        )
        name = (
            dice.choice(["run", "_run", ".run", "схема ", "a:b*"])
            + str(file_index)
            + dice.choice(["", ".mac", ".gz"])
        )
        rows.append(
            {
                "folder": dice.choice(FOLDERS),
                "file_name": name,
                "content": content,
                "modified_at": _random_timestamp(dice),
            }
        )
    return rows


def write_dataset(folder: Path, seed: int) -> str:
    dice = random.Random(seed)
    generators = {
        "result_rows": result_rows,
        "element_rows": element_rows,
        "beam_links": beam_links,
        "db_files": database_files,
        "csv_files": csv_files,
        "text_files": text_files,
    }
    for name, generate_rows in generators.items():
        write_rows(folder / f"{name}.parquet", name, generate_rows(dice))
    measures = ("l_quantity", "l_extendedprice", "l_discount", "l_tax")
    order_lines = {
        name: dice.choices([None, NAN, -1.0, 0.0, 2.0], k=200) for name in measures
    } | {
        "l_orderkey": dice.choices(range(5), k=200),
        "l_partkey": dice.choices([None, *range(40)], k=200),
        "l_linenumber": pa.array(dice.choices([None, 1, 2, 3], k=200), pa.int32()),
    }
    pq.write_table(pa.table(order_lines), folder / "lineitem.parquet")
    write_rows(folder / "issue_files.parquet", "issue_files", database_files(dice))
    return str(folder)
