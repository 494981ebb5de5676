"""Column expressions for pipe-delimited genre lists such as ``Caper|Saga``."""

from pyspark.sql import Column
from pyspark.sql import functions as F

NO_GENRES = "(no genres listed)"


def genre_list(genres: Column | str = "genres") -> Column:
    """Split a genre list, keeping empty and duplicate labels. Null becomes ``NO_GENRES``."""
    return F.split(F.coalesce(genres, F.lit(NO_GENRES)), r"\|")


def each_genre(genres: Column | str = "genres") -> Column:
    """Explode a genre list into one ``genre`` row per label. Input rows are never dropped."""
    return F.explode(genre_list(genres)).alias("genre")


def genre_weight(genres: Column | str = "genres") -> Column:
    """Return the number of rows ``each_genre`` would produce. Weighting by it avoids the explode."""
    return F.size(genre_list(genres)).cast("long")
