"""Jobs over the house-sales table: screening, profiles, chart data and scaling.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  The ``*_SQL`` constants restate a job's result in plain SQL over
the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from furrow.functions.columns import col
from furrow.functions.joins import join_null_safe
from furrow.functions.quantiles import quantile_dict
from furrow.operators.rank_correlation import rank_correlations
from furrow.operators import charts, encoding, explain, models, profile, quality, sampling, scaling, selection
from furrow.plans.price_model import PRICE_NUMERIC, fit_price_model, price_features
from furrow.plans.requests import house_request_rows
from furrow.session import scratch_path
from furrow.sources.delimited_files import read_csv, write_csv
from furrow.sources.tables import read_table, table_path


def _homes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "homes")


# ---------------------------------------------------------------- chart data

def chart_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and exact median sale price per neighborhood, for a bar chart."""
    out = charts.chart_aggregate(_homes(spark, data_dir), "neighborhood", "sale_price", ("mean", "median"))
    return out.select("neighborhood", F.col("mean").alias("mean_price"), F.col("median").alias("median_price"), "n")


MEAN_MEDIAN_PRICE_BY_NEIGHBORHOOD_SQL = """
SELECT neighborhood,
       round(avg(sale_price), 2) AS mean_price,
       round(quantile_cont(sale_price, 0.5), 2) AS median_price,
       count(*) AS n
FROM homes WHERE neighborhood IS NOT NULL AND sale_price IS NOT NULL
GROUP BY neighborhood ORDER BY neighborhood
"""


def chart_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-filled counts of building type by sale condition."""
    return charts.chart_crosstab(_homes(spark, data_dir), "bldg_type", "sale_condition")


BUILDING_BY_CONDITION_COUNTS_SQL = """
WITH xs AS (SELECT DISTINCT bldg_type FROM homes), ys AS (SELECT DISTINCT sale_condition FROM homes)
SELECT xs.bldg_type, ys.sale_condition,
       (SELECT count(*) FROM homes h WHERE h.bldg_type IS NOT DISTINCT FROM xs.bldg_type
          AND h.sale_condition IS NOT DISTINCT FROM ys.sale_condition) AS count
FROM xs, ys
"""


def chart_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """20 x 20 histogram of living area against sale price."""
    return charts.chart_density(_homes(spark, data_dir), "gr_liv_area", "sale_price", bins=20)


LIVING_AREA_PRICE_HISTOGRAM_SQL = """
WITH r AS (SELECT gr_liv_area::DOUBLE AS x, sale_price::DOUBLE AS y FROM homes
           WHERE gr_liv_area IS NOT NULL AND sale_price IS NOT NULL),
     l AS (SELECT min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM r)
SELECT CASE WHEN x1 = x0 THEN 1 ELSE least(floor((x - x0) * 20 / (x1 - x0)) + 1, 20) END::INT AS x_bin,
       CASE WHEN y1 = y0 THEN 1 ELSE least(floor((y - y0) * 20 / (y1 - y0)) + 1, 20) END::INT AS y_bin,
       count(*) AS count
FROM r, l GROUP BY 1, 2
"""


def box_plot_grouped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of sale price per overall quality."""
    return charts.box_plot(_homes(spark, data_dir), "overall_qual", "sale_price")


PRICE_BOX_PLOT_BY_QUALITY_SQL = """
WITH q AS (
  SELECT overall_qual, quantile_cont(sale_price, 0.25) q1, quantile_cont(sale_price, 0.5) med,
         quantile_cont(sale_price, 0.75) q3
  FROM homes WHERE sale_price IS NOT NULL GROUP BY overall_qual)
SELECT overall_qual, round(q1 - 1.5 * (q3 - q1), 2) AS lower, round(q1, 2) AS q1, round(med, 2) AS median,
       round(q3, 2) AS q3, round(q3 + 1.5 * (q3 - q1), 2) AS upper
FROM q
"""


# ---------------------------------------------------------------- profiles

CORRELATED_COLUMNS = ["lot_area", "overall_qual", "year_built", "gr_liv_area", "sale_price"]


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations between five house numbers over complete rows."""
    return profile.correlation_matrix(_homes(spark, data_dir), CORRELATED_COLUMNS)


def _correlation_matrix_sql() -> str:
    cols = CORRELATED_COLUMNS
    complete = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    parts = [
        f"SELECT '{a}' AS col_a, '{b}' AS col_b, "
        f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL ELSE corr({a}, {b}) END AS r FROM c"
        for a in cols for b in cols
    ]
    return f"WITH c AS (SELECT * FROM homes WHERE {complete})\n" + "\nUNION ALL\n".join(parts)


HOUSE_NUMBER_CORRELATIONS_SQL = _correlation_matrix_sql()


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top ten values with counts of every text column of the house table."""
    return profile.profile_categorical(_homes(spark, data_dir), top=10)


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, moments, extremes and quartiles of every numeric house column."""
    return profile.profile_numeric(_homes(spark, data_dir))


def dataset_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Column names and types of the house table, with duplicate-row and null-cell figures."""
    return profile.dataset_info(_homes(spark, data_dir))


# ---------------------------------------------------------------- screening

def na_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of missing cells per house column, flagged at 50 percent."""
    return quality.na_columns(_homes(spark, data_dir), p=50.0)


def constant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """House columns whose most common value covers 95 percent of rows."""
    return quality.constant_columns(_homes(spark, data_dir), n=1, p=95.0)


def saturated_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric house columns whose minimum or maximum alone covers 90 percent of rows."""
    return quality.saturated_columns(_homes(spark, data_dir), p=90.0)


def near_zero_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-zero-variance screen of the numeric house columns."""
    return quality.near_zero_variance(_homes(spark, data_dir), freq_cut=95 / 5, unique_cut=0.1)


def screened_sale_table(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """The house table without columns that carry little information, text nulls as ``None``.

    Writes the cleaned table to ``table`` and the dropped columns with the
    screens they failed to ``dropped_columns`` below ``path``, by default a
    fresh folder below the checkpoint folder.  Returns the written rows as a
    map from column name to text.
    """
    homes = _homes(spark, data_dir)
    root = path or scratch_path(spark, "screened-sales")
    quality.screen_columns(homes, always_keep=["id"]).write.parquet(f"{root}/dropped_columns")
    dropped = {r["column_name"] for r in spark.read.parquet(f"{root}/dropped_columns").collect()}
    kept = homes.select(*[col(c) for c in homes.columns if c not in dropped])
    kept.fillna("None").write.parquet(f"{root}/table")
    cells = [x for c in kept.columns if c != "id" for x in (F.lit(c), col(c).cast("string"))]
    return spark.read.parquet(f"{root}/table").select("id", F.create_map(*cells).alias("cells"))


def na_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """House rows with under 10 percent missing cells."""
    return quality.na_rows(_homes(spark, data_dir), p=10.0, keep=["id"])


def remove_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    """House rows whose lot area and price lie inside the 1.5 IQR fences."""
    kept = quality.remove_outliers_iqr(_homes(spark, data_dir), ["lot_area", "sale_price"], k=1.5, kind="lower")
    return kept.select("id", "lot_area", "sale_price")


HOUSES_INSIDE_IQR_FENCES_SQL = """
WITH q AS (SELECT quantile_disc(lot_area, 0.25) la1, quantile_disc(lot_area, 0.75) la3,
                  quantile_disc(sale_price, 0.25) sp1, quantile_disc(sale_price, 0.75) sp3 FROM homes)
SELECT id, lot_area, sale_price FROM homes, q
WHERE (lot_area IS NULL OR lot_area BETWEEN la1 - 1.5 * (la3 - la1) AND la3 + 1.5 * (la3 - la1))
  AND (sale_price IS NULL OR sale_price BETWEEN sp1 - 1.5 * (sp3 - sp1) AND sp3 + 1.5 * (sp3 - sp1))
"""

RANGE_BOUNDS = {"lot_area": (1300, 60000), "year_built": (1900, 2024), "first_flr_sf": (400, 4000)}


def remove_outliers_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """House rows whose lot area, build year and first-floor area lie in fixed bounds."""
    kept = quality.remove_outliers_range(_homes(spark, data_dir), RANGE_BOUNDS)
    return kept.select("id", *RANGE_BOUNDS)


HOUSES_INSIDE_FIXED_BOUNDS_SQL = """
SELECT id, lot_area, year_built, first_flr_sf FROM homes
WHERE (lot_area IS NULL OR lot_area BETWEEN 1300 AND 60000)
  AND (year_built IS NULL OR year_built BETWEEN 1900 AND 2024)
  AND (first_flr_sf IS NULL OR first_flr_sf BETWEEN 400 AND 4000)
"""


def missing_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric house columns holding a null, named ``homes.<column>``."""
    return quality.missing_numeric_columns(_homes(spark, data_dir), "homes")


# ---------------------------------------------------------------- scaling

def scale_min_max(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four house numbers mapped onto [0, 1]."""
    cols = ["lot_area", "overall_qual", "year_built", "first_flr_sf"]
    homes = _homes(spark, data_dir)
    return scaling.fit_min_max(homes, cols, 0.0, 1.0, digits=3).transform(homes).select("id", *cols)


MIN_MAX_SCALED_HOUSES_SQL = """
WITH s AS (SELECT min(lot_area) a0, max(lot_area) a1, min(overall_qual) b0, max(overall_qual) b1,
                  min(year_built) c0, max(year_built) c1, min(first_flr_sf) d0, max(first_flr_sf) d1 FROM homes)
SELECT id,
  round(CASE WHEN a1 = a0 THEN CASE WHEN lot_area IS NOT NULL THEN 0.5 END ELSE (lot_area - a0)::DOUBLE / (a1 - a0) END, 3) lot_area,
  round(CASE WHEN b1 = b0 THEN CASE WHEN overall_qual IS NOT NULL THEN 0.5 END ELSE (overall_qual - b0)::DOUBLE / (b1 - b0) END, 3) overall_qual,
  round(CASE WHEN c1 = c0 THEN CASE WHEN year_built IS NOT NULL THEN 0.5 END ELSE (year_built - c0)::DOUBLE / (c1 - c0) END, 3) year_built,
  round(CASE WHEN d1 = d0 THEN CASE WHEN first_flr_sf IS NOT NULL THEN 0.5 END ELSE (first_flr_sf - d0)::DOUBLE / (d1 - d0) END, 3) first_flr_sf
FROM homes, s
"""


def scale_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three house numbers as z-scores with the sample deviation."""
    cols = ["lot_area", "gr_liv_area", "sale_price"]
    homes = _homes(spark, data_dir)
    return scaling.fit_standard(homes, cols, digits=3).transform(homes).select("id", *cols)


STANDARDIZED_HOUSES_SQL = """
WITH s AS (SELECT avg(lot_area) am, stddev_samp(lot_area) asd, avg(gr_liv_area) bm, stddev_samp(gr_liv_area) bsd,
                  avg(sale_price) cm, stddev_samp(sale_price) csd FROM homes)
SELECT id,
  round(CASE WHEN asd = 0 THEN CASE WHEN lot_area IS NOT NULL THEN 0 END ELSE (lot_area - am) / asd END, 3)::DOUBLE lot_area,
  round(CASE WHEN bsd = 0 THEN CASE WHEN gr_liv_area IS NOT NULL THEN 0 END ELSE (gr_liv_area - bm) / bsd END, 3)::DOUBLE gr_liv_area,
  round(CASE WHEN csd = 0 THEN CASE WHEN sale_price IS NOT NULL THEN 0 END ELSE (sale_price - cm) / csd END, 3)::DOUBLE sale_price
FROM homes, s
"""


def scale_robust(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lot area and price centred on the median and divided by the IQR."""
    cols = ["lot_area", "sale_price"]
    homes = _homes(spark, data_dir)
    return scaling.fit_robust(homes, cols).transform(homes).select("id", *cols)


ROBUST_SCALED_HOUSES_SQL = """
WITH s AS (SELECT quantile_cont(lot_area, 0.25) a1, quantile_cont(lot_area, 0.5) am, quantile_cont(lot_area, 0.75) a3,
                  quantile_cont(sale_price, 0.25) b1, quantile_cont(sale_price, 0.5) bm, quantile_cont(sale_price, 0.75) b3
           FROM homes)
SELECT id,
  CASE WHEN a3 = a1 THEN NULL ELSE (lot_area - am) / (a3 - a1) END AS lot_area,
  CASE WHEN b3 = b1 THEN NULL ELSE (sale_price - bm) / (b3 - b1) END AS sale_price
FROM homes, s
"""


def normalize_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each house's four area numbers divided by their L2 norm."""
    cols = ["lot_area", "total_bsmt_sf", "first_flr_sf", "second_flr_sf"]
    homes = _homes(spark, data_dir)
    return scaling.normalize_rows(homes, cols, norm="l2", digits=3).select("id", *cols)


L2_NORMALIZED_AREAS_SQL = """
WITH n AS (SELECT id, lot_area::DOUBLE a, total_bsmt_sf::DOUBLE b, first_flr_sf::DOUBLE c, second_flr_sf::DOUBLE d,
                  sqrt(lot_area::DOUBLE ^ 2 + total_bsmt_sf::DOUBLE ^ 2 + first_flr_sf::DOUBLE ^ 2 + second_flr_sf::DOUBLE ^ 2) AS z
           FROM homes)
SELECT id,
  CASE WHEN z <> 0 THEN round(a / z, 3) END lot_area, CASE WHEN z <> 0 THEN round(b / z, 3) END total_bsmt_sf,
  CASE WHEN z <> 0 THEN round(c / z, 3) END first_flr_sf, CASE WHEN z <> 0 THEN round(d / z, 3) END second_flr_sf
FROM n
"""


# ---------------------------------------------------------------- encoding, selection, sampling

def index_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alphabetical neighborhood ids fitted on the house table, applied to request rows."""
    index = encoding.fit_label_index(_homes(spark, data_dir), "neighborhood")
    rows, _ = house_request_rows(read_table(spark, data_dir, "score_requests"))
    seen = rows.select("neighborhood").distinct()
    return encoding.apply_label_index(seen, "neighborhood", index, "label_id")




def one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Building type as an alphabetical one-hot vector with a slot for unseen values, last slot dropped."""
    homes = _homes(spark, data_dir)
    return encoding.one_hot(homes, "bldg_type", "bldg_type_vec", handle_invalid="keep", drop_last=True) \
        .select("id", "bldg_type_vec")


ONE_HOT_BUILDING_TYPE_SQL = """
WITH v AS (SELECT bldg_type, row_number() OVER (ORDER BY bldg_type) - 1 AS idx
           FROM (SELECT DISTINCT bldg_type FROM homes WHERE bldg_type IS NOT NULL)),
     k AS (SELECT count(*) AS k FROM v)
SELECT h.id, list_transform(range(k.k), lambda j: CASE WHEN j = coalesce(v.idx, k.k) THEN 1.0 ELSE 0.0 END::DOUBLE) AS bldg_type_vec
FROM homes h CROSS JOIN k LEFT JOIN v ON h.bldg_type = v.bldg_type
"""


def select_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer house features ranked by absolute Pearson r with sale price; the top 5 are kept."""
    homes = _homes(spark, data_dir)
    candidates = [f.name for f in homes.schema.fields
                  if f.dataType.simpleString() == "int" and f.name not in ("id", "sale_price")]
    return selection.select_correlation(homes, candidates, "sale_price", 5)


def _select_correlation_sql() -> str:
    cols = ["ms_sub_class", "lot_area", "overall_qual", "overall_cond", "year_built", "year_remod_add",
            "total_bsmt_sf", "first_flr_sf", "second_flr_sf", "low_qual_fin_sf", "gr_liv_area", "full_bath",
            "bedroom_abv_gr", "garage_cars", "three_ssn_porch", "mo_sold", "yr_sold"]
    parts = [f"SELECT '{c}' AS column_name, {i} AS pos, "
             f"CASE WHEN var_pop({c}) FILTER (WHERE sale_price IS NOT NULL) = 0 "
             f"OR var_pop(sale_price) FILTER (WHERE {c} IS NOT NULL) = 0 THEN NULL "
             f"ELSE corr({c}, sale_price) END AS r FROM homes" for i, c in enumerate(cols)]
    return ("WITH c AS (" + " UNION ALL ".join(parts) + ")\n"
            "SELECT column_name, r, rank::INT AS rank, rank <= 5 AS selected FROM ("
            "SELECT *, row_number() OVER (ORDER BY r IS NULL, abs(r) DESC, pos) AS rank FROM c)")


SALE_PRICE_CORRELATION_RANKS_SQL = _select_correlation_sql()


def sample_stratified_exact(spark: SparkSession, data_dir: str, seed: int = 0, sample_path: str | None = None) -> DataFrame:
    """50 houses (or all, if fewer) drawn per neighborhood and written to ``sample_path``, by default a fresh
    folder below the checkpoint folder; reports stratum and sample sizes."""
    homes = _homes(spark, data_dir)
    path = sample_path or scratch_path(spark, "stratified-sample")
    sampling.sample_stratified_exact(homes, "neighborhood", 50, seed).write.parquet(path)
    sampled = spark.read.schema(homes.schema).parquet(path)
    sizes = homes.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n_rows"))
    drawn = sampled.groupBy("neighborhood").agg(F.count(F.lit(1)).alias("n_sampled"))
    return join_null_safe(sizes, drawn, ["neighborhood"], "left").select(
        "neighborhood", "n_rows", F.coalesce("n_sampled", F.lit(0)).cast("bigint").alias("n_sampled"))


STRATUM_SAMPLE_SIZES_SQL = """
SELECT neighborhood, count(*) AS n_rows, least(count(*), 50) AS n_sampled FROM homes GROUP BY neighborhood
"""


# ---------------------------------------------------------------- the generated preparation job

HOMES_SCHEMA = (
    "id BIGINT, ms_sub_class INT, ms_zoning STRING, lot_frontage STRING, lot_area INT, street STRING, "
    "alley STRING, utilities STRING, neighborhood STRING, bldg_type STRING, overall_qual INT, overall_cond INT, "
    "year_built INT, year_remod_add INT, mas_vnr_area STRING, total_bsmt_sf INT, first_flr_sf INT, "
    "second_flr_sf INT, low_qual_fin_sf INT, gr_liv_area INT, full_bath INT, bedroom_abv_gr INT, "
    "kitchen_qual STRING, garage_yr_blt STRING, garage_cars INT, three_ssn_porch INT, pool_qc STRING, "
    "misc_feature STRING, mo_sold INT, yr_sold INT, sale_condition STRING, sale_price INT"
)
DROP_LIST = ["id", "kitchen_qual", "gr_liv_area", "pool_qc"]
SCREENED_OUT = ["alley", "misc_feature", "street", "utilities", "three_ssn_porch", "low_qual_fin_sf"]


def prepare_sale_table(homes: DataFrame) -> DataFrame:
    """Drop the fixed lists, fill text nulls with ``None`` and make the price a double."""
    kept = homes.drop(*DROP_LIST, *SCREENED_OUT)
    return kept.na.fill("None").withColumn("sale_price", F.col("sale_price").cast("double"))


def sale_table_preparation(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Read the house table with a declared schema, prepare it, write it as CSV and return it read back."""
    homes = spark.read.schema(StructType.fromDDL(HOMES_SCHEMA)).parquet(table_path(data_dir, "homes"))
    prepared = prepare_sale_table(homes)
    path = out_path or scratch_path(spark, "sale-table-csv")
    write_csv(prepared, path, header=True)
    return read_csv(spark, path, prepared.schema)


PREPARED_SALE_TABLE_SQL = """
SELECT ms_sub_class, coalesce(ms_zoning, 'None') ms_zoning, coalesce(lot_frontage, 'None') lot_frontage, lot_area,
       coalesce(neighborhood, 'None') neighborhood, coalesce(bldg_type, 'None') bldg_type, overall_qual, overall_cond,
       year_built, year_remod_add, coalesce(mas_vnr_area, 'None') mas_vnr_area, total_bsmt_sf, first_flr_sf,
       second_flr_sf, full_bath, bedroom_abv_gr, coalesce(garage_yr_blt, 'None') garage_yr_blt, garage_cars,
       mo_sold, yr_sold, coalesce(sale_condition, 'None') sale_condition, sale_price::DOUBLE sale_price
FROM homes
"""


# ---------------------------------------------------------------- models

def price_model_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price predictions for unsold listings and for logged house-price request rows."""
    homes = _homes(spark, data_dir)
    model = fit_price_model(homes)
    listings = price_features(homes.where(F.col("sale_price").isNull()))
    scored_listings = model.transform(models.numeric_double(listings, PRICE_NUMERIC)).select(
        F.lit("listing").alias("source"), F.col("id").cast("string").alias("key"), F.lit(0).alias("row_no"), "prediction")
    rows, _ = house_request_rows(read_table(spark, data_dir, "score_requests"))
    scored_requests = model.transform(models.numeric_double(price_features(rows), PRICE_NUMERIC)).select(
        F.lit("request").alias("source"), F.col("request_id").alias("key"), "row_no", "prediction")
    return scored_listings.unionByName(scored_requests)


EXPLAINED_FEATURES = ["overall_qual", "gr_liv_area", "year_built", "lot_area", "garage_cars"]


def explain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules over quartile bins that keep each house's predicted above/below-median price class."""
    homes = _homes(spark, data_dir).distinct()
    median = quantile_dict(homes, ["sale_price"], [0.5])[("sale_price", 0.5)]
    labelled = homes.withColumn("label", (F.col("sale_price") > F.lit(median)).cast("double"))
    data = models.numeric_double(labelled, EXPLAINED_FEATURES)
    stages = models.tabular_preparation(EXPLAINED_FEATURES, []) + [LogisticRegression(featuresCol="features", labelCol="label")]
    model = Pipeline(stages=stages).fit(data.where(F.col("label").isNotNull()))
    scored = model.transform(data).select("id", *EXPLAINED_FEATURES, F.col("prediction").cast("int").alias("prediction"))
    return explain.explain_rules(scored, "prediction", EXPLAINED_FEATURES, precision_target=0.95) \
        .select("id", "prediction", "rule", "precision", "coverage")


def analyze_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """A preparation chain (category indices, median imputation, standard scaling) fitted on sold houses,
    saved, loaded back and applied to all houses."""
    numeric = ["lot_area", "overall_qual", "year_built", "gr_liv_area"]
    homes = models.numeric_double(_homes(spark, data_dir), numeric)
    stages = models.tabular_preparation(numeric, ["neighborhood", "bldg_type"]) + [
        StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True)]
    fitted = Pipeline(stages=stages).fit(homes.where(F.col("sale_price").isNotNull()))
    path = scratch_path(spark, "house-preparation")
    fitted.write().overwrite().save(path)
    return PipelineModel.load(path).transform(homes).select("id", vector_to_array("scaled").alias("features"))


def rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman and Kendall correlations between house numbers (each pair uses its own complete rows)."""
    return rank_correlations(_homes(spark, data_dir), ["lot_area", "overall_qual", "year_built", "gr_liv_area", "sale_price"])


def correlation_pairwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete Pearson correlations between house numbers (each pair uses its own complete rows)."""
    return profile.correlation_pairwise(_homes(spark, data_dir), CORRELATED_COLUMNS + ["garage_cars", "total_bsmt_sf"])


def _pairwise_sql() -> str:
    cols = CORRELATED_COLUMNS + ["garage_cars", "total_bsmt_sf"]
    parts = [f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN var_pop({a}) FILTER (WHERE {b} IS NOT NULL) = 0 "
             f"OR var_pop({b}) FILTER (WHERE {a} IS NOT NULL) = 0 THEN NULL ELSE corr({a}, {b}) END AS r FROM homes"
             for a in cols for b in cols]
    return "\nUNION ALL\n".join(parts)


PAIRWISE_HOUSE_CORRELATIONS_SQL = _pairwise_sql()
