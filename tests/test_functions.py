"""Test column expressions on boundary values and edge cases."""

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, explode, lit

from colophon.functions.areas import area_of
from colophon.functions.text import lead_word, name_key, title_key
from colophon.functions.years import decade_label, decade_labels, parse_year
from colophon.plans.quality import run_author_name_variants
from tests import models
from tests.compare import assert_same_rows


@pytest.fixture
def check(spark):
    def check_cases(column_fn, cases: dict):
        df = spark.range(1).select(explode(lit(list(cases))).alias("value"))
        assert dict(df.select("value", column_fn(col("value"))).collect()) == cases

    return check_cases


def test_parse_year(check):
    valid = {"1999": 1999, " 2000 ": 2000, "+7": 7, "-1": -1, "999999999": 999999999}
    invalid = [
        None,
        "",
        "n/a",
        "1999.5",
        "2000\n",
        "\t2000",
        "1e3",
        "１９９９",
        "1234567890",
    ]
    check(parse_year, valid | dict.fromkeys(invalid))
    check(parse_year, {1999: 1999})


def test_strict_parse_year_rejects_invalid_text_but_allows_null(check):
    check(lambda year: parse_year(year, strict=True), {" 2000": 2000, None: None})
    with pytest.raises(PySparkException, match="year is not an integer: 'n/a'"):
        check(lambda year: parse_year(year, strict=True), {"n/a": None})


def test_decade_labels(check):
    out_of_range = dict.fromkeys([1949, 1941, 2020, -1955, 999999999, None])
    check(
        decade_label,
        {1950: "1950s", 1959: "1950s", 1960: "1960s", 2019: "2010s"} | out_of_range,
    )
    check(lambda yr: decade_label(yr, 1930, 2029), {1936: "1930s", 2024: "2020s"})
    with pytest.raises(ValueError):
        decade_labels(1950, 2015)


def test_area_lookup_requires_exact_venue_match(check):
    unmatched = dict.fromkeys(["vldb", "VLDB ", "SIGMOD", "", None], "Unknown")
    check(
        area_of, {"VLDB": "Database", "ICALP": "Theory", "HPCA": "Systems"} | unmatched
    )
    check(
        lambda venue: area_of(venue, {"Art": ["Salon"]}),
        {"Salon": "Art", "VLDB": "Unknown"},
    )


def test_text_keys(check):
    check(lead_word, {" (vldb) 2": "VLDB", "ICDEW": "ICDEW", "é": "", None: None})
    check(title_key, {"On  Trees: II.": "ontreesii", "Ón 2²": "ón2", "...": ""})
    check(name_key, {"Ek, ZOË": "ek zoe", "Zoë Ek": "ek zoe", "ﬁn J. J.": "fin j j"})


def _reference_name_key(name: str) -> str:
    decomposed = unicodedata.normalize("NFKD", name)
    normalized = "".join(
        c for c in decomposed if not unicodedata.category(c).startswith("M")
    ).lower()
    runs = groupby(normalized, lambda c: c.isalpha() or c.isdecimal())
    return " ".join(sorted("".join(run) for is_word, run in runs if is_word))


@pytest.mark.parametrize("data_set", ["medium", "awkward", "empty"])
def test_name_variants(spark, data, data_set):
    name_counts = Counter(
        name for p in models.load_papers(data[data_set]) for name in p["credits"]
    )
    variants_by_key = defaultdict(list)
    for name in name_counts:
        variants_by_key[_reference_name_key(name)].append(name)
    expected = [
        (name, key, name_counts[name], len(names))
        for key, names in variants_by_key.items()
        for name in names
        if key and len(names) > 1
    ]
    assert_same_rows(run_author_name_variants(spark, data[data_set]), expected)
