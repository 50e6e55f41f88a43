import pytest

from furrow.plans import housing
from tests.oracle import assert_same_rows, duckdb_frame

CASES = [
    (housing.chart_aggregate, housing.MEAN_MEDIAN_PRICE_BY_NEIGHBORHOOD_SQL),
    (housing.chart_crosstab, housing.BUILDING_BY_CONDITION_COUNTS_SQL),
    (housing.chart_density, housing.LIVING_AREA_PRICE_HISTOGRAM_SQL),
    (housing.box_plot_grouped, housing.PRICE_BOX_PLOT_BY_QUALITY_SQL),
    (housing.correlation_matrix, housing.HOUSE_NUMBER_CORRELATIONS_SQL),
    (housing.remove_outliers_iqr, housing.HOUSES_INSIDE_IQR_FENCES_SQL),
    (housing.remove_outliers_range, housing.HOUSES_INSIDE_FIXED_BOUNDS_SQL),
    (housing.scale_min_max, housing.MIN_MAX_SCALED_HOUSES_SQL),
    (housing.scale_standard, housing.STANDARDIZED_HOUSES_SQL),
    (housing.scale_robust, housing.ROBUST_SCALED_HOUSES_SQL),
    (housing.normalize_rows, housing.L2_NORMALIZED_AREAS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


MORE = [
    (housing.one_hot, housing.ONE_HOT_BUILDING_TYPE_SQL),
    (housing.select_correlation, housing.SALE_PRICE_CORRELATION_RANKS_SQL),
    (housing.sample_stratified_exact, housing.STRATUM_SAMPLE_SIZES_SQL),
]


@pytest.mark.parametrize("job,sql", MORE, ids=[c[0].__name__ for c in MORE])
def test_more_matches_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, tables), duckdb_frame(tables, sql))


def test_sale_table_round_trip(spark, sf_small):
    assert_same_rows(housing.sale_table_preparation(spark, sf_small), duckdb_frame(sf_small, housing.PREPARED_SALE_TABLE_SQL))
