"""Small synthetic input tables that cover the edge cases their schemas allow."""

import random
from datetime import datetime, timedelta

from tests.support import make_feed_page, post_markup, make_profile_page, write_tables

THEMES = [
    "IA",
    "DataScience",
    "Innovation",
    "finance",
    "finance ",
    'é,"x"|y',
    "",
    "hackathonsport",
]
LINKS = ["ada", "Ada", "ada?x=1", "bo b", "cy", "", " ", "N/A", None]
TEXT_FRAGMENTS = [
    *(
        "bon",
        "Bon",
        "mal",
        "été",
        "neutre",
        "a_b",
        "霧",
        "🙂",
        "",
        "N/A",
        "\n",
        "\r\n",
        "\t",
    ),
    *(
        '"',
        "\\",
        ",",
        ";",
        "\N{NO-BREAK SPACE}",
        "#",
        "##ai",
        "#AI",
        "#ia",
        "#Été",
        "#été",
    ),
    *(
        "#a#b",
        "#x²",
        "#l’eau",
        "u/#frag",
        "#e\N{COMBINING ACUTE ACCENT}",
        "#finance",
        "#𝐀",
        "#ｚ",
    ),
]
NUMBERS = [
    *(
        "0",
        "1",
        "2",
        "7",
        "4098",
        "9152",
        " 7 ",
        "+8",
        "-3",
        "1.9",
        "-1.9",
        "1e3",
        ".5",
        "5.",
    ),
    *("1,234", "1.2K", "5d", "NaN", "Infinity", "1e30", "", "N/A", None),
]
DATES = [
    *("2026-03-29 02:30:00", "2026-03-01 12:00:00.25"),
    *("2025-12-31 23:59:59", "2026-03-02 06:00:00"),
    *(
        "2026-02-30 10:00:00",
        "2026-03-01 24:00:00",
        "2026-03-01",
        " 2026-03-01 12:00:00",
    ),
    *("2026-03-01 12:00:00.1234567", "2026", "3 j ", " N/A ", "", None),
]
AGES = ["5 min", "3 h", "2 d", "1 w", "2 mois", "3h", "N/A"]
LEXICON = [
    *(
        ("bon", 0.1),
        ("Bon", 0.2),
        ("bon", 0.1),
        ("mal", -0.4),
        ("été", 0.3),
        ("ai", -0.3),
    ),
    *(("neutre", None), ("bon mal", 1.0), ("a_b", 0.0)),
]


def write_edge_case_tables(folder):
    """Write the edge-case tables and return their directory."""
    rng = random.Random(7)
    start = datetime(2026, 2, 20, 2, 30)

    def skewed_choice(hot_value, values):
        return hot_value if rng.random() < 1 / 3 else rng.choice(values)

    def random_timestamp():
        return start + timedelta(
            days=rng.randrange(45), hours=skewed_choice(0, range(24))
        )

    def random_count():
        return skewed_choice(0, [None, -3, 1, 2, 2, 5, 9, 10, 1000, 4097, 4098, 10**12])

    texts = [
        " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.choice([0, 1, 4, 9, 70])))
        for _ in range(90)
    ]
    posts = [
        {
            "id": post_id,
            "author": rng.choice(["Ada", "N/A", "", None]),
            "author_link": skewed_choice("ada", LINKS),
            "text": skewed_choice("Bon, mal #ai #ia", [*texts, "bon MAL! #été", "N/A"]),
            "date": rng.choice([None, *(random_timestamp() for _ in range(8))]),
            "theme": skewed_choice("IA", [*THEMES, None]),
            **{
                name: random_count()
                for name in ("likes", "comments", "shares", "followers")
            },
        }
        for post_id in rng.sample([*range(-50, 900), *range(2**40, 2**40 + 200)], 600)
    ]
    raw_posts = [
        {
            "batch": skewed_choice(
                "001", ["1", "a/b=c%20 é*~", "", "__HIVE_DEFAULT_PARTITION__"]
            ),
            "row_pos": position,
            "captured_at": random_timestamp(),
            "author": rng.choice(["Ada", " Ada ", "#1", "N/A", "", None]),
            "author_link": skewed_choice("ada", LINKS),
            "text": skewed_choice("Bon, mal #ai #ia", [*texts, " ", None]),
            "date": rng.choice(DATES),
            "theme": skewed_choice("IA", [*THEMES, None]),
            **{
                name: skewed_choice("3", NUMBERS)
                for name in ("likes", "comments", "shares", "followers")
            },
        }
        for position in range(240)
    ]
    raw_posts += [raw_posts[0]] * 100 + raw_posts[:20]

    def random_post_html():
        labels = [f"{rng.randrange(9)} commentaires", f"{rng.randrange(9)} shares"]
        link = skewed_choice("ada", LINKS[:-1])
        return post_markup(
            rng.choice(texts),
            rng.choice(AGES),
            rng.choice(NUMBERS[:-1]),
            labels,
            link=link,
        )

    pages = [
        make_feed_page(
            page_id,
            "".join(random_post_html() for _ in range(rng.choice([0, 2, 30]))) or None,
            batch=skewed_choice("b1", ["b2", "b 3"]),
            theme=skewed_choice("IA", THEMES),
            captured_at=random_timestamp(),
        )
        for page_id in rng.sample(range(100), 18)
    ]
    captions = ["10 followers", "1,200 followers", "0 abonné", "10K followers", None]
    profiles = [
        make_profile_page(
            skewed_choice("ada", LINKS[:-1]),
            random_timestamp(),
            skewed_choice("10 followers", captions),
        )
        for _ in range(200)
    ]
    return write_tables(
        folder,
        posts=posts,
        raw_posts=raw_posts,
        feed_pages=pages + pages[:4],
        profile_pages=profiles + profiles[:20],
        search_themes=[
            (theme, order) for order, theme in enumerate([*THEMES[:4], "sport"], 1)
        ],
        lexicon=LEXICON,
    )
