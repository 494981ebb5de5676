"""Aggregate expressions for evaluating predictions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of the non-null values, or null if there are none."""
    return F.try_divide(F.sum(value * weight), F.sum(F.when(value.isNotNull(), weight)))


def rmse_ignore_nulls(error: Column, weight: Column) -> Column:
    """Return the root mean squared error over the rows that have a prediction."""
    return F.sqrt(weighted_mean(error * error, weight))


def rmse(error: Column, weight: Column) -> Column:
    """Return the root mean squared error, or null if any row lacks a prediction.

    Spark's averages skip nulls, which would let a model score well by omitting predictions.
    """
    return F.when(F.count(error) == F.count("*"), rmse_ignore_nulls(error, weight))


def log_loss(probability: Column, label: Column) -> Column:
    """Return the mean negative log-likelihood of a boolean label."""
    return -F.avg(F.log(F.when(label, probability).otherwise(1 - probability)))


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum, or 0 instead of null if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))
