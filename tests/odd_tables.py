"""Small handwritten tables covering edge cases. All data, including the malformed text, is synthetic."""

import json
from datetime import datetime, timedelta

# This local time does not exist in Central Europe because of the daylight saving transition.
DST_GAP_TIMESTAMP = datetime(2024, 3, 31, 2, 30)
SPECIAL_CHARS_TEXT = ' "a,b"\r\n\\ |\t{x}\n} 🙂 '

ARTICLES = [
    (
        1,
        "Koronavirus, KORONAVIRUS",
        "a b c\n",
        ["A", "B", "A"],
        2,
        "x",
        datetime(2022, 1, 1),
        101,
    ),
    (
        4,
        "VAKCÍNA",
        "COVID-19 covid-19x slovíčko slovíčko",
        ["A"],
        None,
        None,
        datetime(2021, 12, 31, 23, 59),
        100,
    ),
    (5, "", "", [], 0, "", DST_GAP_TIMESTAMP, 0),
    (7, "", None, None, 9, None, DST_GAP_TIMESTAMP - timedelta(microseconds=1), 101),
    (8, None, "𝒜 é a\u200bb 3÷4 ÷ _x\x1cy", [None, "B"], 1, None, None, None),
    (
        9,
        SPECIAL_CHARS_TEXT,
        SPECIAL_CHARS_TEXT,
        ["A", "B", "A"],
        1,
        SPECIAL_CHARS_TEXT,
        datetime(2022, 12, 31, 23, 59, 59, 999999),
        5,
    ),
    (
        2**40,
        SPECIAL_CHARS_TEXT,
        "slovíčko Slovíčko",
        None,
        1,
        None,
        datetime(2022, 6, 5),
        7,
    ),
]

TEXT_LINES = [
    (
        line_id,
        f"{line_id % 2}.txt",
        DST_GAP_TIMESTAMP + timedelta(seconds=seconds),
        line,
    )
    for line_id, (seconds, line) in enumerate(
        [
            (0, "Kůň, OK "),
            (14.999, ""),
            (15, " \t"),
            (15, "it's a-b 3÷÷4 ÷x÷ _y é 𝒜 ²"),
            (29, 'Mlo mlo mlo, "q" \\ (a,1)'),
            (45, "a b\u3000c\u200bd"),
            (60, "a b a"),
        ]
    )
]


def make_message(offset_minutes: float | None, **fields: object) -> str:
    created_at = (
        None
        if offset_minutes is None
        else (DST_GAP_TIMESTAMP + timedelta(minutes=offset_minutes)).isoformat()
    )
    return json.dumps(
        {"title": f"t{offset_minutes}", "formatted_created_date": created_at, **fields}
    )


_PAYLOADS = [
    make_message(
        10, content="válka válka", discussion_count=101, title=SPECIAL_CHARS_TEXT
    ),
    make_message(5, content="Válka", discussion_count=100),
    '{"title": "cut',
    make_message(7, title=None, content="válka", discussion_count=200),
    make_message(7, title="", discussion_count=300),
    make_message(None),
    make_message(3.01),
    None,
    make_message(1, discussion_count="many"),
    make_message(5, content=None, discussion_count=150, category=["a", None]),
    "[1,2]",
    make_message(40, desk={"title": "válka", "discussion_count": 999}),
    make_message(2, title=SPECIAL_CHARS_TEXT),
]
ARTICLE_FEED = [
    (
        partition,
        start_offset + 2 * index,
        DST_GAP_TIMESTAMP + timedelta(hours=index // 3),
        payload,
    )
    for partition, start_offset in ((0, 2**33), (3, 0))
    for index, payload in enumerate(_PAYLOADS[partition:])
]

WEATHER_READINGS = [
    ("a", "20210101", "TMAX", -15),
    ("a", "20210101", " TMAX", -12),
    ("a", "20210102", "TMIN_EST", -80),
    ("a", "20210230", "TMAX", 400),
    ("a", "2021011", "TMAX", 300),
    ("a", "20220101", "tmax", 900),
    ("", "20220101", "TMIN", 5),
    (SPECIAL_CHARS_TEXT, None, "TMAX", 1),
    (None, "20220101", "TMAX", 5),
    ("b", "20220101", "TMAX", None),
    (None, None, None, None),
]

RATINGS = [(3 * line, 1, 10 + line % 3, 1 + line % 5, line) for line in range(23)] + [
    (100, None, 10, 5, None),
    (101, None, None, None, None),
    (102, 2, 99, 5, 1),
    (103, 2, 10, 10, 1),
    (104, 3, 11, 5, 1),
    (105, 3, 11, 5, 1),
    (106, 4, 6, 5, 1),
    (107, 77, 10, 0, 1),
    (2**50, 5, 11, None, 1),
]

FLIGHTS = [
    (1, 2006, 1, 1, 7, 0, 2400, "AA", "60", "X", "Y", 100, 0, "+5"),
    (2, 2006, 1, 1, 7, 0, 2400, "AA", "60", "X", "Y", 100, 0, "0"),
    (3, 2007, 2, 2, 1, 900, 1000, "AA", "NA", "", "Y", 100, 0, "-3"),
    (4, 2007, 2, 2, 1, 900, 1000, None, "60", "🙂", "X", 100, 0, "007"),
    (5, 2008, 2, 2, 1, 900, 1000, "AA", "60", "Ａ", "X", 0, 0, "1"),
    (6, 2008, 2, 2, 1, 900, 1000, "BB", "60", "X", "Y", 100, 1, "9"),
    (7, 2008, 2, 2, 1, 900, 1000, "BB", "60", "X", "Y", 100, 0, "5\n"),
    (8, 2008, 2, 2, 1, 900, 1000, "BB", "60", "X", None, 100, None, "5"),
    (9, None, 2, 2, 1, 900, 1000, "AA", " 60", "", "Y", None, 0, "2"),
    (10, 2008, 2, 2, 1, 900, 1000, "AA", "60", "", "X", 100, 0, "1234567890"),
    (11, 2008, 2, 2, 1, 900, 1000, "AA", "60", "", "X", 100, 0, "4"),
]

_HERO_GRAPH_LINES = [
    "1 2 3",
    " 1 2 ",
    "2  1",
    "3",
    "",
    "x1 4",
    "4 4 x",
    "5 6",
    "007 6 -1",
    "8 9",
    "3 9",
    f"{10**18} 1",
]
_HERO_NAME_LINES = [
    '1 "HUB, THE"',
    "1 SECOND",
    "5 TWO WORDS",
    "5",
    '7 ""',
    "x NOBODY",
    "8  LATE",
]
HERO_LINES = [
    (10 * index, file_name, line)
    for index, (file_name, line) in enumerate(
        [("graph", line) for line in _HERO_GRAPH_LINES]
        + [("names", n) for n in _HERO_NAME_LINES]
    )
]

GRAPH_NODES = [
    (1, ["Person"], "Orvik Talmesku", 1960, "m", 0),
    (2, ["Critic", "Person"], "Orvik Talmesku", 1960, None, None),
    (3, ["Person", "Rich"], "Sella-Mir Vorquen", -5, "f", 3),
    (4, ["Person"], "Dornel Halvesku", 1956, "m", 4),
    (5, ["Person", None], None, 1999, None, None),
    (6, ["Person", "Movie"], SPECIAL_CHARS_TEXT, None, "", 7, "The Velmorax", None),
    (7, ["person"], "Orvik Talmesku", 1970),
    (8, []),
    {"node_id": 10, "labels": ["Movie"], "title": "The Velmorax", "released": 1999},
    {
        "node_id": 11,
        "labels": ["Movie", "Short"],
        "title": SPECIAL_CHARS_TEXT,
        "released": 1990,
    },
    {"node_id": 12, "labels": ["Movie"]},
]

GRAPH_EDGES = [
    (100 + 2 * index, *edge)
    for index, edge in enumerate(
        [
            (1, 10, "ACTED_IN", 30_000_000),
            (1, 10, "ACTED_IN", 20_000_000),
            (10, 3, "ACTED_IN", 90_000_000),
            (3, 10, "ACTED_IN", 50_000_001),
            (2, 11, "ACTED_IN", 10_000_000),
            (3, 11, "ACTED_IN", None),
            (3, 12, "ACTED_IN", 1),
            (5, 12, "ACTED_IN", 60_000_000),
            (5, 6, "ACTED_IN", 1),
            (6, 6, "ACTED_IN", 2),
            (7, 10, "ACTED_IN", 70_000_000),
            (1, 99, "ACTED_IN", 70_000_000),
            (4, 99, "ACTED_IN", 3),
            (4, 10, "DIRECTED", 80_000_000),
            *(
                (src, dst, "HAS_CONTACT")
                for src, dst in [(1, 4), (1, 4), (2, 4), (5, 4), (4, 3), (4, 4), (7, 4)]
            ),
            (1, 10, "Viewed", None, None, 2),
            (1, 10, "Viewed", None, None, None),
            (2, 10, "Viewed", None, None, None),
            (10, 3, "Viewed", None, None, 8),
            (3, 11, "VIEWED", None, None, 8),
        ]
    )
]

_REQUESTS = [
    ("view", 1, 20),
    ("create", 1, 20, None, None, "New", 2024, "tag", 5, ["a", None]),
    ("create", 2, 20, None, None, "Taken"),
    ("create", 2, 8, None, None, "Exists"),
    ("create", 2, None, None, None, "No id"),
    ("create", 7, 99),
    *(
        ("view", *pair)
        for pair in [
            (1, 20),
            (1, 10),
            (1, 10),
            (2, 10),
            (3, 10),
            (3, 11),
            (7, 10),
            (1, 8),
            (None, 10),
        ]
    ),
    ("set", 1, None, "sex", "x"),
    ("set", 1, None, "sex", None),
    ("set", 2, None, "nickname", ""),
    ("set", 3, None, "Sex", "x"),
    ("set", 7, None, "sex", "x"),
    ("view", 1, 20),
    ("view", 4, 99),
]
GRAPH_REQUESTS = [
    (3 * n, DST_GAP_TIMESTAMP - timedelta(days=n), *request)
    for n, request in enumerate(_REQUESTS)
]
GRAPH_REQUESTS += GRAPH_REQUESTS[:8]

TABLES = {
    "articles": ARTICLES,
    "text_lines": TEXT_LINES,
    "article_feed": ARTICLE_FEED,
    "weather_readings": WEATHER_READINGS,
    "ratings": RATINGS,
    "flights": FLIGHTS,
    "hero_lines": HERO_LINES,
    "graph_nodes": GRAPH_NODES,
    "graph_edges": GRAPH_EDGES,
    "graph_requests": GRAPH_REQUESTS,
}
