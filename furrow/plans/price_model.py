"""The house-price regressor shared by the listing and request scoring jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from furrow.operators import models
from furrow.sources.requests import typed_cell

PRICE_NUMERIC = ["lot_area", "overall_qual", "year_built", "first_flr_sf", "second_flr_sf", "garage_cars", "lot_frontage_num"]
PRICE_CATEGORICAL = ["ms_zoning", "neighborhood"]


def price_features(df: DataFrame) -> DataFrame:
    """The request fields of a house, with the text frontage read as a number (NA, '' or junk → null)."""
    return df.withColumn("lot_frontage_num", typed_cell(F.col("lot_frontage"), "double"))


def fit_price_model(homes: DataFrame):
    """Gradient-boosted price regressor on sold houses (sale price known)."""
    sold = price_features(homes.where(F.col("sale_price").isNotNull())).withColumn("label", F.col("sale_price").cast("double"))
    return models.fit_regressor(sold, PRICE_NUMERIC, PRICE_CATEGORICAL, "label", max_iter=30, max_depth=4)
