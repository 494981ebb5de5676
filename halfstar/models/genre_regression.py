"""Ridge regression of ratings on genres, which can predict ratings for cold-start movies.

All ratings of a genre combination have the same features, so the fit needs only one row per
combination. The intercept has a closed form and is eliminated, which centres the features, and the
remaining equations, one per genre, are solved by conjugate gradients.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.functions.genres import genre_list
from halfstar.functions.metrics import sum_or_zero
from halfstar.models.effects import DEFAULT_REG_PARAM, number, aggregate_rating_sums
from halfstar.models.solver import conjugate_gradient
from halfstar.operators.prepare import with_genres
from halfstar.plans.joins import union_with_label
from halfstar.plans.scratch import save_scratch


def _explode_distinct_genres() -> Column:
    return F.explode(F.array_distinct(genre_list())).alias("genre")


@dataclass(frozen=True)
class GenreModel:
    """A fitted genre regression.

    ``coefficients`` has one row per term, with ``kind``, ``genre``, ``n_rows`` and ``coefficient``.
    """

    coefficients: DataFrame

    def predict(self, movies: DataFrame) -> DataFrame:
        """Return ``movie_id`` and ``pred`` for each movie. Genres unseen in training contribute 0."""
        intercept = (
            self.coefficients.filter("kind = 'intercept'")
            .select("coefficient")
            .scalar()
        )
        return (
            movies.select("movie_id", _explode_distinct_genres())
            .join(self.coefficients.filter("kind = 'genre'"), "genre", "left")
            .groupBy("movie_id")
            .agg(sum_or_zero("coefficient").alias("shift"))
            .select("movie_id", (intercept + F.col("shift")).alias("pred"))
        )


def fit_genre_regression(
    ratings: DataFrame,
    movies: DataFrame,
    lam: float = DEFAULT_REG_PARAM,
    tolerance: float = 2e-8,
) -> GenreModel:
    """Minimize the squared error plus ``lam`` times the squared genre coefficients."""
    if lam <= 0:
        raise ValueError("without a positive penalty the coefficients are not unique")
    per_combination = with_genres(aggregate_rating_sums(ratings), movies).groupBy(
        "genres"
    )
    combinations = save_scratch(
        per_combination.agg(F.sum("n_i").alias("n"), F.sum("stars").alias("stars")),
        n=sum_or_zero("n"),
        mu=F.sum("stars") / F.sum("n"),
    )
    n = combinations.measures["n"]
    mu = number(combinations.measures["mu"])
    design_matrix = combinations.rows.select("*", _explode_distinct_genres())
    n_rows = F.sum("n")
    equations = design_matrix.groupBy("genre").agg(
        n_rows.alias("n_rows"),
        (F.sum("stars") - n_rows * mu).alias("target"),
        (n_rows * (1 - n_rows / n) + lam).alias("diagonal"),
    )

    def matvec(genres: DataFrame) -> DataFrame:
        mean = genres.select(F.expr("sum(n_rows * p)") / n).scalar()
        products = (
            design_matrix.join(genres.select("genre", "p"), "genre", "left")
            .groupBy("genres")
            .agg(F.expr("sum(n * p) AS product"))
            .select(_explode_distinct_genres(), "product")
        )
        # Subtract the mean to centre each product, and the diagonal term because the solver adds it.
        correction = F.col("n_rows") * mean + (F.col("diagonal") - lam) * F.col("p")
        per_genre = products.union(genres.select("genre", -correction)).groupBy("genre")
        return per_genre.agg(F.sum("product").alias("q"))

    solution = conjugate_gradient(equations, "genre", matvec, tolerance).rows
    intercept = solution.groupBy(F.lit("").alias("genre")).agg(
        F.lit(n).cast("long").alias("n_rows"),
        (mu - F.expr("sum(n_rows * x)") / n).alias("x"),
    )
    terms = union_with_label(
        "kind", intercept=intercept, genre=solution.select(*intercept.columns)
    )
    return GenreModel(terms.withColumnRenamed("x", "coefficient"))
