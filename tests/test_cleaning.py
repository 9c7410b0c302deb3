"""Test that cleaning applies exactly the results of duplicate detection and alias resolution."""

import pytest

from colophon.plans.aliases import run_resolve_author_aliases
from colophon.plans.cleaning import run_clean_collections
from colophon.plans.quality import run_double_entered_papers
from colophon.sources.schemas import KINDS
from colophon.sources.versioned import VersionedTable
from tests.compare import assert_same_rows, run_definition
from tests.samples import read_rows


@pytest.mark.parametrize("data_set", ["tiny", "awkward", "empty"])
def test_removes_duplicates_and_resolves_aliases(
    spark, data, tmp_path, as_if_large, data_set
):
    folder = data[data_set]
    duplicates = run_definition(run_double_entered_papers, folder).fetchall()
    dropped_keys = {
        (kind, key) for kind, key, kept_id, _ in duplicates if key != kept_id
    }
    canonical_names = dict(
        row[:2] for row in run_definition(run_resolve_author_aliases, folder).fetchall()
    )

    result = run_clean_collections(spark, folder, tmp_path)
    for kind in KINDS:
        expected = [
            row
            for row in read_rows(folder, kind)
            if (kind, row["_id"]) not in dropped_keys
        ]
        for row in expected:
            row["authors"] = row["authors"] and [
                canonical_names.get(name) for name in row["authors"]
            ]
        actual = VersionedTable(spark, f"{tmp_path}/{kind}").read()
        assert_same_rows(actual, [tuple(row.values()) for row in expected])
        assert result.filter(result.kind == kind).count() == len(expected)
