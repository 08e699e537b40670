"""Tests for data quality logic with no reference SQL: fuzzy matching and the quarantine."""

import pytest

from tests import plain
from tests.support import assert_rows, raw_rows, run_sql, collect_tuples
from tickerloom.plans.cleaning.cleaned_sql import COMPANIES_CTE, REVIEWS_CTE
from tickerloom.plans.quality import matching, values
from tickerloom.sources.published import TableSet


def test_fuzzy_match_equals_brute_force_comparison(spark, data_dir):
    def fetch_name_keys(query):
        return [
            row
            for row in collect_tuples(run_sql(data_dir, query))
            if len(row[1] or "") >= 6
        ]

    companies = fetch_name_keys(
        f"WITH {COMPANIES_CTE} SELECT company_id, name_key FROM listings"
    )
    expected = []
    for row_id, name in fetch_name_keys(
        f"WITH {REVIEWS_CTE} SELECT row_id, name_key FROM review_pages"
    ):
        distances = sorted(
            (plain.edit_distance(name, key), n, key) for n, key in companies
        )
        min_distance, company_id, key = distances[0]
        if min_distance in (1, 2):
            candidate_count = sum(row[0] == min_distance for row in distances)
            expected.append(
                (row_id, name, company_id, key, min_distance, candidate_count)
            )
    assert_rows(matching.review_fuzzy_name_match(spark, data_dir), expected)


@pytest.mark.usefixtures("as_if_large")
def test_quarantine_stores_rejected_rows_unchanged(spark, awkward_dir, root):
    reasons = {
        row[:2]: row[2]
        for row in collect_tuples(values.rejected_rows(spark, awkward_dir, root))
    }
    quarantine = TableSet(spark, f"{root}/quarantine")
    assert len(quarantine.table_names) == 4
    for table in quarantine.table_names:
        expected = [
            (*row.values(), reasons[table, row["row_id"]])
            for row in raw_rows(awkward_dir, table)
            if (table, row["row_id"]) in reasons
        ]
        assert expected
        assert_rows(quarantine.read(table), expected)
