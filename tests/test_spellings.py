"""Tests for city misspelling detection. The misspellings in this module are synthetic."""

import pytest

from orderlens.plans.cities import with_clean_city, with_zip_from_lookup
from orderlens.plans.cleaning import clean_values
from orderlens.plans.spellings import propose_rules, generate_typo_rules
from orderlens.queries import cities
from orderlens.sources.datasets import read_table
from orderlens.sources.lookups import (
    EUROPEAN_CITY_ZIPS,
    create_city_zip_table,
    read_lookups,
)
from tests import brute_force
from tests.support import assert_same_rows, run_sql, make_staged_df, collect_tuples


def get_spelling_counts(data_dir):
    return dict(collect_tuples(run_sql(data_dir, "city_spelling_counts")))


def test_suggestions_match_brute_force_search(spark, data_dir):
    city_rows = collect_tuples(run_sql(data_dir, "listed_cities"), "city_key")
    known_cities = {city.strip(" ") for (city,) in city_rows} - {""}
    expected = [
        (spelling, row_count, *brute_force.find_nearest(spelling, known_cities, 2))
        for spelling, row_count in get_spelling_counts(data_dir).items()
        if spelling not in known_cities
    ]
    assert_same_rows(cities.suggest_city_fixes(spark, data_dir), expected)


def test_clusters_match_brute_force_pairwise_comparison(spark, data_dir):
    counts = get_spelling_counts(data_dir)
    expected = [
        (
            spelling,
            counts[spelling],
            min(cluster, key=lambda s: (-counts[s], s)),
            len(cluster),
        )
        for cluster in brute_force.find_typo_clusters(counts)
        for spelling in cluster
    ]
    assert_same_rows(cities.cluster_city_spellings(spark, data_dir), expected)


def test_proposed_rules_match_brute_force_rule_evaluation(spark, data_dir):
    typo_rules = generate_typo_rules(
        read_table(spark, data_dir, "city_zip_mapping")
    ).orderBy("rule_id")
    rules = collect_tuples(typo_rules, "pattern", "range_from", "range_to", "city")
    unknown_cities = run_sql(data_dir, "stream_unknown_cities")
    counts_by_rule = {rule: {} for rule in rules}
    for spelling, row_count in collect_tuples(unknown_cities, "city", "row_count"):
        candidates = (rule for rule in rules if rule[0].strip("%") in spelling)
        matching_rules = [
            r for r in candidates if brute_force.rule_applies(spelling, *r[:3])
        ]
        if matching_rules:
            counts_by_rule[matching_rules[0]][spelling] = row_count
    expected = [
        (*rule, len(counts), sum(counts.values()), min(counts))
        for rule, counts in counts_by_rule.items()
        if counts
    ]
    assert_same_rows(cities.propose_city_rules(spark, data_dir), expected)


@pytest.mark.parametrize(
    ("batch", "span"),
    [("b", ("b", "f")), ("o", ("o", None)), ("no such batch", ("", ""))],
)
def test_batch_preview_matches_full_preview_filtered_to_its_range(
    spark, awkward_dir, batch, span
):
    full_preview = collect_tuples(run_sql(awkward_dir, "preview_city_rules"))
    expected = [
        row
        for row in full_preview
        if brute_force.rule_applies(row[0].lower(), "%", *span)
    ]
    assert_same_rows(cities.preview_city_rules(spark, awkward_dir, batch), expected)


def test_generated_rules_fix_typos_and_leave_other_cities_unchanged(spark):
    expected = {city.upper(): city for city in EUROPEAN_CITY_ZIPS}
    expected |= {
        "Anwterp": "Antwerp",
        "aPris": "Paris",
        " Paris": "Paris",
        "BERLIN (DE)": "Berlin",
        "eBrlin": "Berlin",
        "Bimringham": "Birmingham",
        "Copnehagen": "Copenhagen",
        "Madrid, ES": "Madrid",
        "Mnchester": "Manchester",
        "oLndon": "London",
        "West London": "London",
        "aPris (FR)": "Paris",
        "Prais, FR": "Paris",
        "Olso-": "Oslo",
        "iMlan (IT)": "Milan",
        "Roem.": "Rome",
        "Porot (PT)": "Porto",
        "eLeds, UK": "Leeds",
        "yLon (FR)": "Lyon",
    }
    expected |= {town: town for town in ("Olsova", "Port Talbot", "Roermond")}
    expected |= {
        town: town for town in ("Bonn", "Istanbul", "Krakow", "Ravenna", "Toulon")
    }
    city_zips = create_city_zip_table(spark)
    staged = make_staged_df(
        spark, *[{"order_id": spelling, "city": spelling} for spelling in expected]
    )
    cleaned = with_zip_from_lookup(
        with_clean_city(staged, generate_typo_rules(city_zips)), city_zips
    )
    assert_same_rows(
        cleaned.select("order_id", "city", "zip_code"),
        [
            (spelling, city, EUROPEAN_CITY_ZIPS.get(city))
            for spelling, city in expected.items()
        ],
    )


def test_manually_maintained_lookups_are_read_from_csv(spark, tmp_path):
    rules_csv = "rule_id,batch,range_from,range_to,pattern,city\n1,all,,,%roem%,Rome\n2,all,a,,,Oslo"
    (tmp_path / "city_rules.csv").write_text(rules_csv)
    (tmp_path / "city_zip_mapping.csv").write_text("city,zip_code\nRome,00100")
    cleaned = clean_values(
        make_staged_df(spark, {"city": "Roem"}), *read_lookups(spark, tmp_path)
    )
    assert collect_tuples(cleaned, "city", "zip_code") == [("Rome", "00100")]


def test_no_rule_is_proposed_for_already_fixed_or_ambiguous_spellings(spark, lookups):
    city_zips = create_city_zip_table(spark, {"Paris": "1", "Bern": "2", "Born": "3"})
    spellings = ["aPris", "Prais", "PRAIS", "Brn", "Krakow"]
    staged = make_staged_df(spark, *[{"city": spelling} for spelling in spellings])
    proposed = propose_rules(staged, lookups[0], city_zips)
    assert collect_tuples(proposed) == [
        ("prais%", "prais", "praisa", "Paris", 1, 2, "prais")
    ]
