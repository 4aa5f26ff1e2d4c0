"""Jobs whose result SQL can state, compared with that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from fitloom.plans import jobs as J
from fitloom.plans import statements as S
from comparing import assert_matches_sql

CASES = [
    (J.select_by_position, S.KERNEL_SETTINGS_SQL),
    (J.drop_by_name, S.MASS_TEST_UNLABELLED_SQL),
    (J.select_by_name, S.READING_LABELS_SQL),
    (J.drop_by_position, S.KERNEL_SETTINGS_WITH_AVERAGE_SQL),
    (J.row_mean_job, S.KERNEL_RUN_MEAN_SQL),
    (J.decimal_comma_job, S.READING_DECIMAL_POINTS_SQL),
    (J.cast_double, S.READING_NUMBERS_SQL),
    (J.drop_missing, S.READING_USABLE_Z4_SQL),
    (J.wearable_repair, S.REPAIRED_READINGS_SQL),
    (J.drop_constant_columns, S.TERRAIN_INFORMATIVE_COLUMNS_SQL),
    (J.index_label, S.CLASS_FREQUENCY_INDEX_SQL),
    (J.index_categories, S.CATEGORY_FREQUENCY_INDEX_SQL),
    (J.one_hot, S.GENDER_INDICATORS_SQL),
    (J.assemble_features, S.KERNEL_SETTING_VECTORS_SQL),
    (J.feature_width, S.READING_FEATURE_WIDTH_SQL),
    (J.split_fraction, S.READING_FRACTION_SPLIT_SQL),
    (J.split_exact, S.SONG_EXACT_SPLIT_SQL),
    (J.split_predefined, S.MASS_SUPPLIED_SPLIT_SQL),
    (J.row_count, S.TABLE_ROW_COUNTS_SQL),
    (J.register_table, S.KERNEL_RUNS_SQL),
    (J.prepare, S.ENCODED_READINGS_SPLIT_SQL),
    (J.formula_features, S.FORMULA_ENCODED_READINGS_SQL),
    (J.wearable_class_balance, S.WEARABLE_CLASS_BALANCE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, medium, job, sql):
    assert_matches_sql(job(spark, medium), sql, medium)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql_on_odd_rows(spark, odd, job, sql):
    assert_matches_sql(job(spark, odd), sql, odd)


def test_column_stddev_matches_sql_within_rounding(spark, medium):
    from comparing import duck
    got = {r.column: r.stddev for r in J.column_stddev(spark, medium).collect()}
    cols = [c for c in got]
    sql = " UNION ALL ".join(f"SELECT '{c}', stddev_samp({c}) FROM terrain_cells" for c in cols)
    want = dict(duck(medium).sql(sql).fetchall())
    for c in cols:
        if want[c] is None:
            assert got[c] is None
        else:
            assert got[c] == pytest.approx(want[c], rel=1e-9, abs=1e-12)
