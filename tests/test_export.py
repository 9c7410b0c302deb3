"""Test JSON Lines ingestion against Python's `json` parser. The malformed lines are synthetic."""

import json
from collections import Counter

import pytest

from colophon.plans import export
from colophon.sources.catalog import Catalog
from colophon.sources.schemas import SCHEMAS, VENUE_FIELD
from colophon.sources.versioned import VersionedTable
from tests.compare import assert_same_rows
from tests.samples import read_rows, write_tables

EDGE_CASE_LINES = [
    *[
        "",
        " \t\r\n",
        "\f",
        "null",
        "7",
        '"text"',
        "[]",
        '[{"_id": "a"}]',
        "{}",
        "3 records",
    ],
    *[
        '{"_id": "a"} x',
        '{"_id": "a"}]',
        '{"_id": "a"},{"_id": "b"}',
        '{"_id": "a"}{"_id": "b"}',
    ],
    *[
        '{"_id": "a",}',
        "{'_id': 'a'}",
        '{_id: "a"}',
        '{"_id": "a"} // note',
        '{"_id": "a\tb"}',
    ],
    *[
        '{"_id": "a", "_id": "a"}',
        '{"_id": "a", "\\u005fid": "b"}',
        '{"_id": "a", "x": NaN}',
    ],
    *['{"_id": "a", "year": 02}', '{"_id": "a", "title": "\\x"}', '﻿{"_id": "a"}'],
    *[
        '{"_id": 7}',
        '{"_id": null}',
        '{"_ID": "a"}',
        '{"_id": {"$oid": 7}}',
        '{"_id": ["a"]}',
    ],
    *['{"_id": "b", "authors": "Ann"}', '{"_id": "b", "authors": ["Ann", 1]}'],
    *['{"_id": "b", "authors": [["Ann"]]}', '{"_id": "b", "authors": {}}'],
    *[
        '{"_id": "c", "year": 1999}',
        '{"_id": {"$oid": "c", "x": 1}, "title": 5, "year": " 20 "}',
    ],
    *[
        '{"_id": "c", "authors": false}',
        '{"_id": "C", "authors": [null], "Title": "T"}',
    ],
    *[
        '{"_id": "", "authors": [], "year": 2003.0}',
        '{"_id": "d", "authors": null, "year": 1e3}',
    ],
    '{"_id": "e", "year": -0, "title": true, "journal": ["J"], "page_range": {"from": 1}}',
    '{"_id": "f", "year": 12345678901234567890123, "title": 1' + "0" * 45 + "}",
    ' {"\\u005fid" : "g", "": 1, "a.b": 2, "authors": ["Zo\\u00eb", null, "\\ud83d\\ude00"]}\r\n',
    '{"_id": "h", "journal": "J", "booktitle": "B", "title": "", "page_range": null}',
]
JSON_TYPES = {
    str: "string",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def _raise_value_error(reason):
    raise ValueError(reason)


def _parse_json_object(line: str) -> dict | None:
    def reject_duplicate_keys(pairs):
        return (
            dict(pairs)
            if len(dict(pairs)) == len(pairs)
            else _raise_value_error("repeated name")
        )

    try:
        value = json.loads(
            line,
            object_pairs_hook=reject_duplicate_keys,
            parse_constant=_raise_value_error,
        )
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _extract_id(document: dict):
    raw_id = document.get("_id")
    return raw_id.get("$oid") if isinstance(raw_id, dict) else raw_id


def _get_rejection_reason(kind: str, line: str) -> str | None:
    if kind not in VENUE_FIELD:
        return "unknown_kind"
    if not line.strip(" \t\r\n"):
        return "blank"
    if (document := _parse_json_object(line)) is None:
        return "malformed"
    if not isinstance(_extract_id(document), str):
        return "no_id"
    authors = document.get("authors")
    is_valid_list = isinstance(authors, list) and all(
        isinstance(name, str | None) for name in authors
    )
    return None if authors is None or is_valid_list else "bad_authors"


def _expected_load_result(folder: str) -> tuple[list[tuple], list[tuple]]:
    records, rejected = {}, []
    for row in sorted(
        read_rows(folder, "paper_export"), key=lambda row: -row["line_id"]
    ):
        line_id, kind, line = row.values()
        reason, document = _get_rejection_reason(kind, line), _parse_json_object(line)
        if reason or (kind, _extract_id(document)) in records:
            rejected.append((line_id, kind, reason or "superseded", line))
            continue
        values = [
            document.get(name)
            for name in ("year", VENUE_FIELD[kind], "title", "page_range")
        ]
        year, *other_fields = [
            str(value) if type(value) in (str, int) else None for value in values
        ]
        authors = document.get("authors")
        joined_authors = (
            None
            if authors is None
            else "|".join(name for name in authors if name is not None)
        )
        records[kind, _extract_id(document)] = (year, joined_authors, *other_fields)
    return [key + values for key, values in records.items()], rejected


@pytest.fixture(params=["small", "awkward", "tricky", "empty"])
def folder(request, data, tmp_path) -> str:
    if request.param == "awkward":
        request.getfixturevalue("as_if_large")
    lines = [
        (kind, line) for kind in (*VENUE_FIELD, "book") for line in EDGE_CASE_LINES
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(lines)]
    return data.get(request.param) or write_tables(tmp_path / "in", paper_export=rows)


def test_load_writes_valid_records_and_quarantines_rejects(spark, folder, tmp_path):
    records, rejected = _expected_load_result(folder)
    assert_same_rows(
        export.run_load_paper_export(spark, folder, tmp_path / "out"), records
    )
    assert_same_rows(
        VersionedTable(spark, f"{tmp_path}/out/quarantine").read(), rejected
    )
    for kind in VENUE_FIELD:
        assert (
            VersionedTable(spark, f"{tmp_path}/out/{kind}").read().schema
            == SCHEMAS[kind]
        )


def test_text_files_are_read_in_filename_and_line_order(spark, tmp_path, settings):
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    partition_dir = tmp_path / "paper_export.text" / "kind=article"
    partition_dir.mkdir(parents=True)
    for name, years in (("a.json", range(1900, 1950)), ("b.json", range(1950, 2020))):
        (partition_dir / name).write_text(
            "".join(f'{{"_id": "x", "year": {year}}}\n' for year in years)
        )
    loaded = export.run_load_paper_export(spark, Catalog(str(tmp_path), "text"))
    assert_same_rows(loaded.select("kind", "_id", "year"), [("article", "x", "2019")])


def test_quarantine(spark, folder):
    assert_same_rows(
        export.run_quarantine_export_lines(spark, folder),
        _expected_load_result(folder)[1],
    )


def test_field_profile(spark, folder):
    line_counts, field_counts = Counter(), Counter()
    for row in read_rows(folder, "paper_export"):
        if (document := _parse_json_object(row["raw_line"])) is not None:
            line_counts[row["kind"]] += 1
            for name, value in document.items():
                field_counts[
                    row["kind"], name, JSON_TYPES.get(type(value), "number")
                ] += 1
    expected = [(*key, n, n / line_counts[key[0]]) for key, n in field_counts.items()]
    assert_same_rows(export.run_export_field_profile(spark, folder), expected)
