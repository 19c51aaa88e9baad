"""Symbol normalisation."""

from pyspark.sql import Column, functions as F


def unicode_upper(text: Column) -> Column:
    """Unicode upper case, with no trimming or width folding."""
    return F.upper(text)
