"""Builders for test input tables. All names, titles and change events are synthetic."""

import json
import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from colophon.sources.schemas import SCHEMAS

START = datetime(2025, 1, 6, tzinfo=timezone.utc)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def write_table(path: Path, table: str, rows: list) -> None:
    """Write rows (dicts, or tuples in column order) to a Parquet file. Missing values are null."""
    schema = to_arrow_schema(SCHEMAS[table])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_tables(folder: Path, **tables: list) -> str:
    """Write a complete dataset, using empty tables for any that are not provided."""
    for table in SCHEMAS:
        write_table(folder / f"{table}.parquet", table, tables.get(table, []))
    return str(folder)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def write_team_tables(folder: Path, teams: list[list[str]]) -> str:
    """Write a dataset with one paper per team. The first paper is at a Database conference."""
    papers = [
        (f"p{n}", "2001", team, "VLDB" if n == 0 else "X")
        for n, team in enumerate(teams)
    ]
    return write_tables(folder, inproceedings=papers)


_EDGE_CASE_YEARS = [
    *[
        None,
        "",
        " ",
        "n/a",
        "1999.5",
        "2003/04",
        "2e3",
        "٢٠٠١",
        "2001\n",
        "\t2001",
        "+ 2001",
    ],
    *[" 2000 ", "+2005", "-2005", "000002010", "0000002010", "0", "999999999", "20041"],
    *["1949", "1950", "1959", "1960", "2014", "2015", "2019", "2020"],
]
_EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "a|b",
    "Zoë Ek",
    "Zoë Ek",
    "EK, ZOE",
    "ｚ",
    "😀",
    "ﬁn Ek",
    "Fin Ek",
]
_VENUES = [
    *[
        "VLDB",
        "VLDB",
        "SIGMOD Conference",
        "PODS",
        "STOC",
        "SODA",
        "ISCA",
        "PLDI",
        "ICML",
        "AAAI",
    ],
    *[
        "vldb",
        "VLDB ",
        " (icde) Workshops",
        "SIGMOD",
        "ICDEW",
        "Forum",
        "Forum",
        "Café",
        "",
        None,
    ],
]
_TITLES = [
    *[
        None,
        "",
        "...",
        "Preface.",
        "PREFACE",
        "On Trees.",
        "on  trees!",
        "Ón Trees",
        "Graphs 2",
    ],
    'A "quoted"\ttitle\\ with\r\nbreaks and 😀',
]
_AREAS = [
    "Database",
    "Theory",
    "Systems",
    "ML-AI",
    "Unknown",
    "Graphics",
    "database",
    "",
    None,
]
_TIME_OFFSETS_SECONDS = [
    0,
    0,
    0.000001,
    1,
    1799,
    1800,
    1800.000001,
    3600,
    3600.000001,
    86400,
    86400.000001,
]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate small tables with nulls, ties, duplicates, boundary values and skewed keys.

    Each hot key accounts for about a third of the rows.
    """
    rng = random.Random(seed)

    def skewed_choice(hot_value, other_value):
        return hot_value if rng.random() < 1 / 3 else other_value

    def random_name():
        return (
            rng.choice(_EDGE_CASE_NAMES)
            if rng.random() < 0.15
            else f"N{rng.randrange(160)}"
        )

    def make_record():
        year = skewed_choice(
            rng.choice(_EDGE_CASE_YEARS), str(rng.randrange(1995, 2020))
        )
        names = [random_name() for _ in range(rng.choice([0, 1, 1, 1, 2, 2, 3]))]
        authors = (
            None
            if rng.random() < 0.05
            else names + skewed_choice(["Hub", *names[:1]], [])
        )
        return (
            year,
            authors,
            rng.choice(_VENUES),
            rng.choice(_TITLES),
            skewed_choice(None, "1-9"),
        )

    def make_collection(size):
        duplicate = ("2012", ["Hub", None, "N1"], "VLDB", "Preface.", None)
        return [
            (f"p{n}", *(duplicate if rng.random() < 0.1 else make_record()))
            for n in range(size)
        ]

    def random_timestamps():
        changed_at = at(
            rng.choice([0, 0, 900, 85500, 200000]) + rng.choice(_TIME_OFFSETS_SECONDS)
        )
        return changed_at, changed_at + timedelta(
            seconds=rng.choice(_TIME_OFFSETS_SECONDS)
        )

    def random_paper_id():
        return skewed_choice("p1", f"p{rng.randrange(230)}")

    def random_kind():
        return rng.choice(["inproceedings"] * 5 + ["article"] * 3 + ["Article", ""])

    def make_feed_event(event_id):
        op = rng.choice(["insert", "insert", "replace", "delete", "DELETE"])
        doc = None if rng.random() < 0.1 else make_record()
        return event_id, op, random_kind(), random_paper_id(), *random_timestamps(), doc

    def make_area_change(change_id):
        paper_id = None if rng.random() < 0.05 else random_paper_id()
        curator_id = skewed_choice(7, rng.choice([None, *range(20)]))
        return change_id, paper_id, rng.choice(_AREAS), curator_id, *random_timestamps()

    def make_export_line(line_id):
        paper_id = random_paper_id()
        fields = dict(
            zip(["year", "authors", "booktitle", "title", "page_range"], make_record())
        )
        text = json.dumps(
            {"_id": skewed_choice({"$oid": paper_id}, paper_id), **fields}
        )
        return line_id, random_kind(), text[:-3] if rng.random() < 0.1 else text

    def simulate_redelivery(rows):
        rows = rows + rng.sample(rows, len(rows) // 10) + rows[:1] * 30
        rng.shuffle(rows)
        return rows

    large_team_paper = (
        "big",
        "2011",
        [f"N{n}" for n in range(130, 280)],
        "STOC",
        "Graphs 2",
        None,
    )
    dates = [None, date(2024, 1, 1), date(2024, 1, 2)]
    return {
        "article": make_collection(120),
        "inproceedings": [*make_collection(200), large_team_paper],
        "paper_feed": simulate_redelivery([make_feed_event(n - 5) for n in range(200)]),
        "area_changes": simulate_redelivery(
            [make_area_change(n - 5) for n in range(200)]
        ),
        "paper_export": [make_export_line(3 * n) for n in range(150)],
        "author_aliases": [
            (
                n,
                skewed_choice("N3", random_name()),
                skewed_choice("Ghost", random_name()),
            )
            for n in range(40)
        ],
        "venue_areas": [
            (rng.choice(_VENUES[:-1]), rng.choice(_AREAS), rng.choice(dates))
            for _ in range(40)
        ],
    }
