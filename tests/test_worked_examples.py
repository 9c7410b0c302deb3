"""Tests for listing and count jobs against hand-computed results for 17 synthetic papers."""

import pytest

from colophon.jobs import discover_jobs
from tests.compare import collect_rows
from tests.samples import at, write_tables
from tests.test_reports import ARTICLES, CONFERENCE_PAPERS

FEED = [
    (
        event_id,
        "replace",
        "inproceedings",
        key,
        at(0),
        at(0),
        ("1", [], "X", "New", None),
    )
    for event_id, key in enumerate(["i01", "unknown"])
]
JOURNAL_IDS = "a01, a02, a03, a04, a05"
CONFERENCE_IDS = "i01, i02, i03, i04, i05, i06, i07, i08, i09, i10, i11, i12"
EXPECTED_PER_FIVE_YEARS = {
    "article": [0, 0, 1, 0, 0, 0, 0, 0, 0, 0, 2, 0, 1, 0],
    "inproceedings": [1, 1, 0, 0, 0, 0, 0, 0, 0, 2, 2, 2, 0, 1],
}
EXPECTED_AREAS = """
    i01 Database, i02 Database, i03 Theory, i04 ML-AI, i05 Systems, i06 Unknown, i07 Database,
    i08 Unknown, i09 Database, i10 Database, i11 Systems, i12 Database
"""

# Maps each job name to "<columns to compare>: <comma-separated expected rows>".
EXPECTED_RESULTS = {
    "articles": "_id author_list: a01 Ann|Cy, a02 Ann|Lee|Max, a03 Eve, a04 Eve|Dee, a05",
    "conference_papers": f"_id: {CONFERENCE_IDS}",
    "backfill_field": "_id area: a01 Unknown, a02 Unknown, a03 Unknown, a04 Unknown, a05 Unknown",
    "patch_fields": "title: New" + ", None" * 11,
    "report_fields": f"_id area: {EXPECTED_AREAS}",
    "label_preview": f"_id area: {EXPECTED_AREAS}",
    "papers_of_area": "_id: i01, i02, i07, i09, i10, i12",
    "classified_papers": "_id: i01, i02, i03, i04, i05, i07, i09, i10, i11, i12",
    "papers_at_venues": "_id: i03",
    "papers_with_year": """_id:
        a01, a02, a04, a05, i01, i02, i03, i04, i05, i06, i08, i09, i10, i11, i12""",
    "papers_since": "_id: a01, a02, a05, i02, i03, i04, i05, i06, i12",
    "papers_between": "_id: i08, i11",
    "cowritten_papers": "_id: a01, a02, a04, i01, i02, i04, i06, i09, i11, i12",
    "multi_area_authors": "author n_areas: Ann 2, Bob 3",
    "journal_heavy_names": "author n_journal n_conf: Eve 2 1, Lee 1 0, Max 1 0",
    "connected_members": """author decade area n_collab:
        Ann 1990s Database 1, Bob 1990s Database 1, Ann 2000s Database 3, Cy 2000s Database 3,
        Kim 2000s Database 1, Ann 2000s Theory 3, Bob 2010s ML-AI 1, Dee 2010s ML-AI 1""",
    "area_sizes": """decade area n_papers n_members:
        1950s Systems 1 1, 1990s Database 2 3, 2000s Database 2 3, 2000s Theory 1 1,
        2010s ML-AI 1 2""",
    "journal_and_area_credits": """author n_journal n_in_area:
        Ann 2 3, Bob 0 1, Cy 1 2, Dee 1 0, Eve 2 0, Fay 0 1, Gus 0 1, Hal 0 1, Ivy 0 1, Kim 0 1,
        Lee 1 0, Max 1 0""",
    "cohort_journal_output": """author n_journal:
        Ann 2, Bob 0, Cy 1, Fay 0, Gus 0, Hal 0, Ivy 0, Kim 0""",
    "article_count": "n_papers: 5",
    "credits_per_author": """author n_papers:
        Ann 6, Bob 3, Cy 4, Dee 2, Eve 3, Fay 1, Gus 1, Hal 1, Ivy 1, Jo 2, Kim 1, Lee 1, Max 1""",
    "collaborators_per_area": """decade area total_collaborators:
        1990s Database 2, 2000s Database 7, 2000s Theory 3, 2010s ML-AI 2""",
    "yearly_kind_totals": """yr n_journal n_conf:
        1950 0 1, 1959 0 1, 1960 1 0, 1995 0 1, 1999 0 1, 2000 0 1, 2001 1 1, 2002 1 0, 2005 0 1,
        2009 0 1, 2010 1 0, 2019 0 1""",
    "memberships": """author decade area:
        Jo 1950s Systems, Ann 1990s Database, Bob 1990s Database, Ivy 1990s Database,
        Ann 2000s Database, Cy 2000s Database, Kim 2000s Database, Ann 2000s Theory,
        Bob 2010s ML-AI, Dee 2010s ML-AI""",
    "areas_per_author": """author n_areas:
        Ann 2, Bob 3, Cy 1, Dee 1, Fay 1, Gus 1, Hal 1, Ivy 1, Jo 1, Kim 1""",
    "collaborators_per_decade": """decade avg_collaborators:
        1960s 1.0, 1990s 1.0, 2000s 2.0, 2010s 1.0""",
    "rule_venue_counts": """booktitle n_papers:
        SIGMOD Conference 1, VLDB 2, ICDE 2, PODS 1, STOC 1, FOCS 0, SODA 0, ICALP 0,
        SIGCOMM 0, ISCA 1, HPCA 0, PLDI 1, ICML 1, NIPS 0, AAAI 0, IJCAI 0""",
    "year_histogram": "kind bin_start n_papers: "
    + ", ".join(
        f"{kind} {1950 + 5 * bin_index} {n}"
        for kind, counts in EXPECTED_PER_FIVE_YEARS.items()
        for bin_index, n in enumerate(counts)
    ),
    "most_productive_authors": "author n_papers: Ann 5, Cy 4, Bob 2, Dee 1, Eve 1",
    "area_decade_counts": """decade area n_papers:
        1950s Systems 1, 1950s Unknown 1, 1990s Database 2, 2000s Database 2, 2000s Theory 1,
        2000s Unknown 1, 2010s ML-AI 1""",
    "all_papers": f"_id: {JOURNAL_IDS}, {CONFERENCE_IDS}",
    "decade_links": """author_a author_b decade:
        Dee Eve 1960s, Ann Bob 1990s, Ann Cy 2000s, Ann Lee 2000s, Ann Max 2000s, Lee Max 2000s,
        Cy Eve 2000s, Cy Kim 2000s, Bob Dee 2010s""",
    "venue_labels": """booktitle n_papers area:
        VLDB 2 Database, SIGMOD Conference 1 Database, PODS 1 Database, ICDE 2 Database,
        STOC 1 Theory, ICML 1 ML-AI, PLDI 1 Systems, ISCA 1 Systems, vldb 1 Unknown,
        None 1 Unknown""",
    "year_readings": """yr n_papers:
        None 2, 1949 1, 1950 1, 1959 1, 1960 1, 1995 1, 1999 1, 2000 1, 2001 2, 2002 1, 2005 1,
        2009 1, 2010 1, 2019 1, 2020 1""",
    "paper_decades": """_id decade:
        a01 2000s, a02 2000s, a03 None, a04 1960s, a05 2010s, i01 1990s, i02 2000s, i03 2000s,
        i04 2010s, i05 None, i06 2000s, i07 None, i08 1950s, i09 None, i10 1990s, i11 1950s,
        i12 2000s""",
    "journal_share": """author journal_share:
        Ann 0.333333, Bob 0.0, Cy 0.25, Dee 0.5, Eve 0.666667, Fay 0.0, Gus 0.0, Hal 0.0, Ivy 0.0,
        Jo 0.0, Kim 0.0, Lee 1.0, Max 1.0""",
    "conference_credits": """_id author:
        i01 Ann, i01 Bob, i02 Ann, i02 Ann, i02 Cy, i03 Ann, i04 Bob, i04 Dee, i05 Bob, i06 Cy,
        i06 Eve, i07 Fay, i09 Gus, i09 Hal, i10 Ivy, i11 Jo, i11 Jo, i12 Cy, i12 Kim""",
    "area_credits": """author area decade:
        Ann Database 1990s, Bob Database 1990s, Ann Database 2000s, Ann Database 2000s,
        Cy Database 2000s, Ann Theory 2000s, Bob ML-AI 2010s, Dee ML-AI 2010s, Ivy Database 1990s,
        Jo Systems 1950s, Jo Systems 1950s, Cy Database 2000s, Kim Database 2000s""",
    "paper_coauthors": """_id author coauthor:
        i01 Ann Bob, i01 Bob Ann, i02 Ann Cy, i02 Cy Ann, i04 Bob Dee, i04 Dee Bob, i06 Cy Eve,
        i06 Eve Cy, i12 Cy Kim, i12 Kim Cy, a01 Ann Cy, a01 Cy Ann, a02 Ann Lee, a02 Lee Ann,
        a02 Ann Max, a02 Max Ann, a02 Lee Max, a02 Max Lee, a04 Dee Eve, a04 Eve Dee""",
}


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    tables = {
        "article": ARTICLES,
        "inproceedings": CONFERENCE_PAPERS,
        "paper_feed": FEED,
    }
    return write_tables(tmp_path_factory.mktemp("worked"), **tables)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_expected_results(spark, folder, name):
    columns, _, expected = EXPECTED_RESULTS[name].partition(":")
    rows = collect_rows(discover_jobs()[name](spark, folder).select(columns.split()))
    actual = [
        " ".join(str(round(v, 6) if type(v) is float else v) for v in row)
        for row in rows
    ]
    assert sorted(map(str.strip, actual)) == sorted(map(str.strip, expected.split(",")))
