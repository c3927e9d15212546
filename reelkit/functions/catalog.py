"""Column expressions over the catalog: release year, clean names and genres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The literal the catalog uses for a film without genres.
NO_GENRES = "(no genres listed)"

# Genre indicator order used for model features.
GENRE_ORDER = [
    "Action", "Adventure", "Animation", "Children", "Comedy", "Crime", "Documentary",
    "Drama", "Fantasy", "Film-Noir", "Horror", "IMAX", "Musical", "Mystery", "Romance",
    "Sci-Fi", "Thriller", "War", "Western",
]

_YEAR_AT_END = r"\((\d{4})\)$"


def trimmed(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def release_year(title: Column | str) -> Column:
    """Year of a final "(YYYY)" in the title after trimming, else NULL."""
    t = trimmed(F.col(title) if isinstance(title, str) else title)
    return F.when(t.rlike(_YEAR_AT_END), F.regexp_extract(t, _YEAR_AT_END, 1).cast("int"))


def clean_name(title: Column | str) -> Column:
    """Title without its final year, with a trailing ", The/A/An" moved to the front."""
    t = trimmed(F.col(title) if isinstance(title, str) else title)
    name = F.when(t.rlike(_YEAR_AT_END), trimmed(F.regexp_replace(t, _YEAR_AT_END, ""))).otherwise(t)
    article = F.regexp_extract(name, r", (The|A|An)$", 1)
    return F.when(
        article != "",
        F.concat(article, F.lit(" "), F.regexp_replace(name, r", (The|A|An)$", "")),
    ).otherwise(name)


def genre_list(genres: Column | str) -> Column:
    """Genres split at "|"; the no-genres literal gives an empty array."""
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.when(g == NO_GENRES, F.array().cast("array<string>")).otherwise(F.split(g, r"\|", -1))


def genre_vector(genres: Column | str) -> Column:
    """19 doubles, 1.0 where the film carries the genre of ``GENRE_ORDER``."""
    lst = genre_list(genres)
    return F.array(*[F.array_contains(lst, g).cast("double") for g in GENRE_ORDER])
