"""Tests for recurring teams: intersections of author lists shared by a minimum number of papers."""

import random
from collections import defaultdict

import pytest

from colophon.plans.papers import read_papers
from colophon.plans.teams import run_recurring_teams
from tests.compare import assert_same_rows
from tests.samples import write_team_tables


def _brute_force_teams(spark, folder: str) -> list[tuple]:
    papers, paper_ids_by_author = [], defaultdict(set)
    for paper_id, row in enumerate(read_papers(spark, folder).collect()):
        papers.append(
            (frozenset(row.authors or ()) - {None}, row.yr if row.decade else None)
        )
        for author in papers[-1][0]:
            paper_ids_by_author[author].add(paper_id)
    candidates = list({authors for authors, _ in papers if len(authors) >= 3})
    seen, teams = set(candidates), []
    for authors in candidates:
        paper_id_sets = [paper_ids_by_author[author] for author in authors]
        intersections = {
            authors & papers[paper_id][0] for paper_id in set.union(*paper_id_sets)
        }
        candidates += [subset for subset in intersections - seen if len(subset) >= 3]
        seen |= intersections
        if len(shared_paper_ids := set.intersection(*paper_id_sets)) >= 3:
            years = {papers[paper_id][1] for paper_id in shared_paper_ids} - {None}
            year_range = min(years, default=None), max(years, default=None)
            teams.append(
                (
                    "|".join(sorted(authors)),
                    len(authors),
                    len(shared_paper_ids),
                    *year_range,
                )
            )
    return teams


@pytest.mark.parametrize("data_set", ["tiny", "empty"])
def test_teams_match_brute_force(spark, data, data_set):
    teams_df = run_recurring_teams(spark, data[data_set])
    assert [dtype for _, dtype in teams_df.dtypes] == [
        "string",
        "int",
        "bigint",
        "int",
        "int",
    ]
    assert_same_rows(teams_df, _brute_force_teams(spark, data[data_set]))


def test_overlapping_teams_with_one_author_on_every_paper(spark, tmp_path, as_if_large):
    rng = random.Random(0)
    names = [None, "", "ｚ", "😀", *"abcd"]
    author_lists = [["Hub", *rng.choices(names, k=rng.randrange(6))] for _ in range(60)]
    folder = write_team_tables(tmp_path, author_lists)
    assert_same_rows(
        run_recurring_teams(spark, folder), _brute_force_teams(spark, folder)
    )


def test_large_team_produces_single_row(spark, tmp_path):
    authors = [f"N{n:05}" for n in range(30_000)]
    folder = write_team_tables(
        tmp_path, [[*authors, extra_author] for extra_author in "abc"] + [authors[:3]]
    )
    expected = [
        ("|".join(authors), 30_000, 3, 2001, 2001),
        ("|".join(authors[:3]), 3, 4, 2001, 2001),
    ]
    assert_same_rows(run_recurring_teams(spark, folder), expected)
