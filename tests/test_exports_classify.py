"""Export, feature and classification jobs agree with their SQL statements in DuckDB."""

from __future__ import annotations

import pytest

from support import assert_same_rows, data_dir
from hirelake.plans import classify, exports

CASES = [
    (exports.read_posting_csv, exports.READ_POSTING_CSV_SQL),
    (exports.export_rejections, exports.EXPORT_REJECTIONS_SQL),
    (exports.latest_posting_values, exports.LATEST_POSTING_VALUES_SQL),
    (exports.company_dimension, exports.COMPANY_DIMENSION_SQL),
    (exports.skill_bridge, exports.SKILL_BRIDGE_SQL),
    (exports.top_values, exports.TOP_VALUES_SQL),
    (exports.top_skill_tokens, exports.TOP_SKILL_TOKENS_SQL),
    (exports.collection_summary, exports.COLLECTION_SUMMARY_SQL),
    (exports.reclassify_export, exports.RECLASSIFY_EXPORT_SQL),
    (exports.column_profile, exports.COLUMN_PROFILE_SQL),
    (exports.binary_target, exports.BINARY_TARGET_SQL),
    (exports.skill_flags, exports.SKILL_FLAGS_SQL),
    (exports.size_ordinal, exports.SIZE_ORDINAL_SQL),
    (exports.label_codes, exports.LABEL_CODES_SQL),
    (exports.feature_matrix, exports.FEATURE_MATRIX_SQL),
    (exports.class_balance, exports.CLASS_BALANCE_SQL),
    (exports.confusion_matrix, exports.CONFUSION_MATRIX_SQL),
    (exports.classification_report, exports.CLASSIFICATION_REPORT_SQL),
    (exports.cv_score, exports.CV_SCORE_SQL),
    (classify.classify_employment, classify.CLASSIFY_EMPLOYMENT_SQL),
    (classify.classify_city, classify.CLASSIFY_CITY_SQL),
    (classify.classify_company_size, classify.CLASSIFY_COMPANY_SIZE_SQL),
    (classify.classify_position_category, classify.CLASSIFY_POSITION_CATEGORY_SQL),
    (classify.fetch_health_by_run, classify.FETCH_HEALTH_SQL),
    (classify.fetch_retry_outcomes, classify.FETCH_RETRY_OUTCOMES_SQL),
]


# sf0.01 holds no export row whose stored classes disagree with the rules, and no table
# holds an export row failing validation; test_validation_sets_rows_aside covers that.
LEGITIMATELY_EMPTY = {("reclassify_export", "sf0.01"), ("export_rejections", "sf0.01"),
                      ("export_rejections", "odd")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, duck, scale, job, sql):
    df = job(spark, data_dir(scale))
    cols, rows = duck(scale, sql)
    if (job.__name__, scale) not in LEGITIMATELY_EMPTY:
        assert len(rows) > 0
    assert_same_rows(df, cols, rows)


def test_validation_sets_rows_aside(spark):
    from hirelake.operators import exports as ops
    from hirelake.sources.tables import POSTING_EXPORT
    import datetime as dt
    at = dt.datetime(2026, 1, 1)
    # Made-up export rows: padded and decomposed names, blanks, and each kind of invalid value.
    rows = [
        (1, at, " 가나\u1105\u1162\u11b8\t", "분석가", "\u3000인턴 ", "", "서울", None, "", "SQL,  Python, ", 2,
         "스타트업", "데이터분석가", "https://x/archives/1"),
        (1, at, "다온", "PM", "알바", None, None, None, None, None, 0, None, None, "https://x/archives/2"),
        (1, at, "다온", "PM", None, None, "뉴욕", None, None, None, 0, None, None, "https://x/archives/3"),
        (1, at, "다온", "PM", None, None, None, None, None, None, 0, "중소기업", None, "https://x/archives/4"),
        (1, at, "다온", "PM", None, None, None, None, None, None, 0, None, "Data Analyst", "https://x/archives/5"),
        (1, at, "다온", "PM", None, None, None, None, None, None, 0, None, None, "ftp://x/6"),
        (1, at, "다온", "PM", None, None, None, None, None, None, 0, None, None, "ftp://x/6"),
    ]
    df = spark.createDataFrame(rows, POSTING_EXPORT)
    valid, rejected = ops.validate_exports(ops.clean_exports(df))
    v = valid.collect()
    assert len(v) == 1
    assert (v[0].company, v[0].employment_type, v[0].location, v[0].skills) == (
        "가나랩", "인턴", None, ["SQL", "Python,"])
    got = sorted((r.url, r.failed_rule) for r in rejected.collect())
    assert got == [("ftp://x/6", "url_not_http"),
                   ("https://x/archives/2", "employment_type_domain"),
                   ("https://x/archives/3", "city_domain"),
                   ("https://x/archives/4", "company_size_domain"),
                   ("https://x/archives/5", "position_category_domain")]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_company_name_matching_matches_python(spark, scale):
    import unicodedata

    from hirelake.sources.tables import Tables

    t = Tables(spark, data_dir(scale))
    got = {r.raw_name: (r.match_kind, r.company_id, r.candidates)
           for r in exports.company_name_matching(spark, data_dir(scale)).collect()}
    master = [(r.id, r.company_name) for r in t.company.collect()]

    def key(s):
        return unicodedata.normalize("NFC", s.strip()).casefold()

    expected = {}
    for raw in {r.company for r in t.posting_export.select("company").collect()}:
        exact = [i for i, n in master if n == raw]
        same = [i for i, n in master if key(n) == key(raw)]
        if exact:
            expected[raw] = ("exact", min(exact), len(same))
        elif same:
            expected[raw] = ("normalized", min(same), len(same))
        else:
            expected[raw] = ("none", None, 0)
    assert got == expected
    assert any(kind == "normalized" for kind, _, _ in got.values())
