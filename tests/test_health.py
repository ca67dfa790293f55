"""Cancer cohort and UV-outcome joins against expected-result SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import Row

from helioguard.operators import outcomes as O
from helioguard.plans import health as H
from tests.compare import assert_matches_sql, assert_same

CASES = [
    (H.cancer_typed, H.CANCER_TYPED_SQL),
    (H.cohort, H.COHORT_SQL),
    (H.incidence, H.INCIDENCE_SQL),
    (H.mortality, H.MORTALITY_SQL),
    (H.count_rejects, H.COUNT_REJECTS_SQL),
    (H.uv_vs_incidence, H.UV_VS_INCIDENCE_SQL),
    (H.uv_vs_mortality, H.UV_VS_MORTALITY_SQL),
    (H.uv_avg_vs_incidence, H.UV_AVG_VS_INCIDENCE_SQL),
    (H.uv_avg_vs_mortality, H.UV_AVG_VS_MORTALITY_SQL),
    (H.top_mortality_each_year, H.TOP_MORTALITY_EACH_YEAR_SQL),
    (H.uv_melanoma_correlation, H.UV_MELANOMA_CORRELATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_expected_sql(spark, request, which, job, sql):
    base = request.getfixturevalue(which)
    assert_matches_sql(job(spark, base), base, sql, digits=7)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_top5_is_ordered(spark, request, which):
    base = request.getfixturevalue(which)
    assert_matches_sql(H.top5_mortality(spark, base), base, H.TOP5_MORTALITY_SQL, ordered=True)


def test_counts_sorted_nulls_last(spark, sf001):
    rows = H.mortality(spark, sf001).collect()
    counts = [r.case_count for r in rows]
    present = [c for c in counts if c is not None]
    assert present == sorted(present, reverse=True)
    assert all(c is None for c in counts[len(present):])


def test_small_cohort_join_and_top_k(spark):
    # Hand-made rows covering suppressed counts, a national total, other
    # sexes and years, and a territory-year missing on the UV side.
    cancer = spark.createDataFrame(
        [
            ("Incidence", "Melanoma of the skin", "2014", "Persons", "New South Wales", "400", "50.1", "C43"),
            ("Incidence", "Melanoma of the skin", "2015", "Persons", "Northern Territory", "20", "30.2", "C43"),
            ("Mortality", "Melanoma of the skin", "2014", "Persons", "New South Wales", "50", "6.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2014", "Persons", "Queensland", "50", "7.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2014", "Persons", "Victoria", "n.p.", None, "C43"),
            ("Mortality", "Melanoma of the skin", "2015", "Persons", "Tasmania", "5", "5.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2014", "Persons", "Australia", "150", "6.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2014", "Males", "Queensland", "30", "9.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2013", "Persons", "Queensland", "45", "7.0", "C43"),
            ("Mortality", "Melanoma of the skin", "2014.0", "Persons", "Queensland", "45", "7.0", "C43"),
            ("Mortality", "Melanoma of the skin", " 2014", "Persons ", "Queensland", "45", "7.0", "C43"),
            ("Mortality", "Lung cancer", "2014", "Persons", "Queensland", "900", "30.0", "C33, C34"),
        ],
        "data_type string, cancer_group string, year string, sex string, territory string, "
        "case_count string, age_standardised_rate string, icd10_codes string",
    )
    uv = spark.createDataFrame(
        [
            ("New South Wales", 2014, 12.5, 10.0),
            ("Queensland", 2014, 12.5, 9.0),
            ("Victoria", 2014, 2.5, 2.5),
            ("Northern Territory", 2015, 14.0, 11.5),
        ],
        "territory string, year int, max_uv float, avg_uv double",
    )
    cohort = O.select_cohort(O.type_cancer_stats(cancer))
    assert cohort.count() == 7
    mort = O.uv_vs_outcome(uv, O.outcome_rows(cohort, "Mortality"))
    assert mort.count() == 3
    top = O.top_k(mort, 2014, 5).collect()
    assert [(r.territory, r.case_count) for r in top] == [
        ("New South Wales", 50.0),
        ("Queensland", 50.0),
        ("Victoria", None),
    ]
    rejects = O.count_rejects(cancer).collect()
    assert_same(rejects, [Row(territory="Victoria", year=2014, data_type="Mortality", case_count_text="n.p.")])
