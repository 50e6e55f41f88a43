"""Jobs over the movie catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from furrow.operators import encoding
from furrow.sources.tables import read_table

# The fixed genre list of the catalogue, in vector order.
GENRES = ["Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
          "Film-Noir", "Horror", "Musical", "Mystery", "Romance", "Sci-Fi", "Thriller", "War", "Western", "IMAX"]


def multi_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each movie's pipe-separated genres as a 0/1 vector over the fixed genre list."""
    movies = read_table(spark, data_dir, "movies")
    return encoding.multi_hot(movies, "genres", GENRES, "genre_vec", sep="|").select("movie_id", "genre_vec")


GENRE_VECTORS_SQL = """
SELECT movie_id,
  list_transform(['Action', 'Adventure', 'Animation', 'Children', 'Comedy', 'Crime', 'Documentary', 'Drama',
                  'Fantasy', 'Film-Noir', 'Horror', 'Musical', 'Mystery', 'Romance', 'Sci-Fi', 'Thriller', 'War',
                  'Western', 'IMAX'],
                 lambda g: CASE WHEN list_contains(string_split(genres, '|'), g) THEN 1 ELSE 0 END::INT) AS genre_vec
FROM movies
"""
