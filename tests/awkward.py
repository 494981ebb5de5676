"""A small synthetic dataset covering the edge cases the input schemas allow."""

import math
import random
from datetime import UTC, datetime, timedelta

from tests.support import build_zip

LARGEST, SMALLEST = 2**63 - 1, -(2**63)
USER_IDS = [*range(1, 300), 0, -7, 2**40, 2**53 + 1, LARGEST, SMALLEST]
MOVIE_IDS = [*range(1, 170), -750, -250, 0, 250, 251, 750, 2**53 + 1, LARGEST]
VALID_RATINGS = [step / 2 for step in range(1, 11)]
EDGE_CASE_RATINGS = [None, math.nan, math.inf, -1.0, 0.0, 0.49, 3.7, 5.5]
EDGE_CASE_TIMESTAMPS = [
    *(None, 0, -1, 946684799, 946684800, 1_700_000_000_000, LARGEST, SMALLEST),
    *(-62135596800, -62135596801, 253402300799, 253402300800),
]
EDGE_CASE_TITLES = [
    *(
        None,
        "",
        "No year",
        "Tight(1990)",
        " (1999)",
        "Twice (1984) (1956)",
        "Cut (1990) short",
    ),
    *(
        "Wide\N{IDEOGRAPHIC SPACE}(2001)",
        "\xa0Padded \xa0(2002)\t",
        "Two\nlines (2003)",
    ),
    *(
        "Unit\x1f(2004)",
        "Huge (123456789012)",
        "Zeros (000000000001999)",
        '"Quoted (1991)',
    ),
    *(
        "Remake (1950)",
        "Remake (2010)",
        "REMAKE (2010)",
        "Digit (\N{ARABIC-INDIC DIGIT NINE})",
    ),
    *(
        "Caf\xe9 (2000)",
        "Cafe\N{COMBINING ACUTE ACCENT} (2000)",
        "Long " * 2000 + "(1999)",
    ),
    *("\N{FILM FRAMES} Reel (2020)", "\N{FULLWIDTH TILDE} Wave (2020)"),
]
GENRES = ["Caper", "Saga", "Farce", "Fable", "Chiller"]
EDGE_CASE_GENRES = [
    *(None, "", "|", "Saga|", "Saga|Saga", " Saga|saga"),
    *("(no genres listed)", "\xdc|\N{FILM FRAMES}"),
]
EDGE_CASE_RATING_LINES = [
    *(
        "",
        " \t ",
        "::",
        "user::movie::rating::seconds",
        "1::2::3",
        "1::2::3::4::5",
        "1,2,3,4",
    ),
    *("1:::2::3::4", "-1::2::3::4", "1::\u0662::3::4"),
    *(f"{'9' * 19}::2::3::4", f"{'9' * 18}::2::3::4"),
    *(
        "1::2::NaN::4",
        "1::2::.5::4",
        "1::2::4.::4",
        "1::2::5.01::4",
        "1::2::1e0::4",
        "1::2::3d::4",
    ),
    *(
        "1::2::3::na",
        "1::2::3::-4",
        "7::9::4.00::NA",
        " 7 :: 9::4::NA",
        "007\t9::::0.5 12",
    ),
]
EDGE_CASE_CATALOG_LINES = [
    *(
        "",
        "::",
        "movie::title::genres",
        " 1::Padded (2000)::Saga",
        "2",
        "3::a::b::c",
        "4::only",
    ),
    *(
        "5:::x::y",
        '6::"Open (1999)::Saga',
        "7::Old (1990)::",
        "007::Zeros (1990)::Saga",
    ),
    *("9::B (1990)::Saga", "9::A (1990)::Farce", "9000::New (2024)::Caper"),
]


def _generate_ratings(
    rng: random.Random, count: int, users: list[int], movies: list[int]
) -> list[tuple]:
    popularity = [1 / (rank + 1) for rank in range(len(movies))]
    rows = []
    for movie in rng.choices(movies, popularity, k=count):
        user = rng.choice(users)
        rating = VALID_RATINGS[movie % 3 + user % 4 + rng.randrange(5)]
        rating = rng.choice(EDGE_CASE_RATINGS) if rng.random() < 0.05 else rating
        rated_at = rng.randrange(1_500_000_000, 1_700_000_000)
        rows.append(
            (
                user,
                movie,
                rating,
                rng.choice(EDGE_CASE_TIMESTAMPS) if rng.random() < 0.05 else rated_at,
            )
        )
    return rows


def _generate_rating_lines(rng: random.Random, count: int) -> list[str]:
    return [
        "::".join(map(str, row))
        for row in _generate_ratings(rng, count, USER_IDS[:30], MOVIE_IDS[:20])
    ]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(1)
    ratings = _generate_ratings(rng, 8000, USER_IDS, MOVIE_IDS)
    ratings += [(1, movie, 3.0, 1_600_000_000) for movie in MOVIE_IDS]
    ratings += [(2, movie, 3.5, None) for movie in MOVIE_IDS[4:]]
    ratings += [(3, movie, 2.5, 1_400_000_000) for movie in rng.sample(MOVIE_IDS, 160)]
    ratings += [
        row
        for movie in MOVIE_IDS[:40]
        for row in _generate_ratings(rng, 50, USER_IDS[:40], [movie])
    ]
    ratings += [(4, 2, 4.0, 1_650_000_000)] * 1500
    ratings += [(9001, 9001, 5.0, 1), (9002, 9001, 1.0, 2), (9003, 9003, None, None)]
    holdout = _generate_ratings(
        rng, 900, [*USER_IDS, 7001, 7002], [*MOVIE_IDS[:5], 7001, 9003, *MOVIE_IDS[5:]]
    )
    holdout += [
        *rng.sample(ratings, 60),
        (2, 5, 3.5, None),
        (2, 5, 3.5, None),
        ratings[-1],
    ]

    movies = [
        (
            movie,
            (
                EDGE_CASE_TITLES[index]
                if index < len(EDGE_CASE_TITLES)
                else f"Film {index % 90} ({1950 + index})"
            ),
            (
                rng.choice(EDGE_CASE_GENRES)
                if index % 3 == 0
                else "|".join(rng.sample(GENRES, index % 3))
            ),
        )
        for index, movie in enumerate([*MOVIE_IDS[1:-4], LARGEST, 8001, 9003])
    ]

    messages = _generate_ratings(
        rng, 600, [*USER_IDS[:40], 7001], [7001, *MOVIE_IDS]
    ) + rng.sample(ratings, 50)
    messages += rng.choices(messages, k=100)
    start = datetime(2024, 12, 30, tzinfo=UTC)
    feed = [
        (delivery_id, *message, start + timedelta(minutes=rng.randrange(6000)))
        for delivery_id, message in zip(
            [SMALLEST, *rng.sample(range(2000), 749)], messages
        )
    ]

    rating_lines = _generate_rating_lines(rng, 200) + EDGE_CASE_RATING_LINES * 2
    catalog = "\n".join(EDGE_CASE_CATALOG_LINES)
    release_zip = build_zip(
        ("a/ratings.dat", "\r\n".join(rating_lines)), ("a/movies.dat", catalog)
    )
    ratings_only_zip = build_zip(
        ("ratings.dat", "\n".join(_generate_rating_lines(rng, 99)))
    )
    archives = [release_zip, release_zip, release_zip[:-30], b"", ratings_only_zip]
    return {
        "ratings": ratings,
        "holdout_ratings": holdout,
        "movies": movies,
        "rating_feed": feed,
        "rating_lines": [
            (n, f"_{n % 3}: 5%.dat", line) for n, line in enumerate(rating_lines)
        ],
        "catalog_lines": [
            (n, "movies.dat", line) for n, line in enumerate(EDGE_CASE_CATALOG_LINES)
        ],
        "release_archives": [
            (n, "release.zip", content) for n, content in enumerate(archives)
        ],
    }
