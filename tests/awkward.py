"""Small raw tables covering edge cases. All names, hosts and malformed values are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from grainhouse.sources.raw import BOX_SCORE_STATS

MAX_INT = 2**31 - 1
MAX_LONG = 2**63 - 1

_random = random.Random(11)


def _generate_rows(count, **choices):
    """Sample rows from a few values per column to force key collisions, then append some exact duplicates."""
    rows = [
        {name: _random.choice(values) for name, values in choices.items()}
        for _ in range(count)
    ]
    return rows + rows[::7]


def _nullable_decimals(*values):
    return [None, *map(Decimal, values)]


# The last two values sort in opposite orders by code point and by UTF-16 code unit.
_NAMES = [None, "", " ", "Ada", "ada", 'Bo "B" \\ O\'Neil', "null", "￮", "\U0001f3ac"]

_ACTOR_FILMS = _generate_rows(
    130,
    actorid=[
        "",
        "a",
        "A",
        "a ",
        "a|1",
        "NULL",
        "9",
        "10",
        "￮",
        "\U0001f3ac",
        *(f"b{n}" for n in range(12)),
    ],
    actor=_NAMES,
    film=_NAMES,
    year=[None, 1950, 2017, 2018, 2019, 2020, 2021, 2022, 2023, 2024, 9999],
    votes=[None, -1, 0, 5, MAX_INT],
    rating=_nullable_decimals("-1.0", "6.0", "7.0", "7.9", "8.0", "8.1", "99.9"),
    filmid=[None, None, -3, MAX_LONG, *range(70)],
) + [
    {"actorid": "nothing known"},
    {"actorid": "never rated", "year": 2020},
    {"actorid": "debut", "year": 2022, "rating": Decimal("7.0"), "filmid": 500},
]

_TEAM_IDS = [9, 10, 100, -4]

_TEAMS = _generate_rows(
    9,
    team_id=[9, 10, 77],
    abbreviation=[None, "AAA", "BBB"],
    nickname=[None, "Owls"],
    city=_NAMES,
    arena=_NAMES,
    yearfounded=[None, 1950],
)

_GAME_DAYS = [
    None,
    date(2018, 12, 31),
    date(2019, 1, 1),
    date(2019, 1, 2),
    date(2021, 3, 1),
    date(2023, 3, 1),
]

_GAMES = [
    {**game, "game_id": game_id}
    for game_id, game in enumerate(
        _generate_rows(
            22,
            game_date_est=_GAME_DAYS,
            season=[None, 2018, 2019, 2021, 2022, 2022, 2023],
            home_team_id=[None, *_TEAM_IDS],
            visitor_team_id=[None, *_TEAM_IDS],
            pts_home=[None, 0, 7, MAX_INT],
            pts_away=[None, 7, -MAX_INT],
            home_team_wins=[None, 0, 0, 1, 1, 2],
        )
    )
]

_MINUTES_PLAYED = [
    None,
    "",
    "7",
    "9:",
    "9: ",
    ":30",
    "-3",
    "+2:-30",
    " 14:20 ",
    "31.000000:12",
    "1:2:3",
    "1::3",
    "n/a",
    "5:xx",
    "1e3",
    "NaN",
    ".5",
    "5.",
    "7\n",
    "\t7",
    "٧",
]

_GAME_DETAILS = _generate_rows(
    190,
    game_id=[*range(22), 404],
    team_id=[None, *_TEAM_IDS],
    team_abbreviation=[None, "", "AAA", "aaa", "BBB"],
    player_id=[None, -1, 0, 9, 10, 100, MAX_LONG, *range(20, 30)],
    player_name=_NAMES,
    start_position=[None, None, None, "F", "g", ""],
    comment=[None, "", "DNP - rest", "dnp", " DND / NWT ", "x" * 3000 + "NWT"],
    min=_MINUTES_PLAYED,
    **dict.fromkeys(BOX_SCORE_STATS, [None, 0, 7, MAX_INT]),
) + [
    {"game_id": 3},
    {"game_id": 405, "player_id": 50},
    {"game_id": 406, "player_id": 51, "team_id": 5, "team_abbreviation": "ISL"},
    {"game_id": 406, "player_id": 52, "team_id": 5, "team_abbreviation": "ISL"},
    {"game_id": 1, "team_id": 9, "player_id": 53, "pts": 3, "min": "9", "reb": 1},
    {"game_id": 1, "team_id": 9, "player_id": 53, "pts": 3, "min": "10", "reb": 2},
]

_DAYS = [
    date(2020, 2, 29),
    date(2022, 10, 31),
    date(2022, 11, 1),
    date(2022, 11, 30),
    date(2022, 12, 1),
    date(2022, 12, 31),
    *(date(2023, 1, day) for day in (1, 2, 3, 4, 17, 23, 24, 25, 29, 30, 31)),
    date(2023, 2, 1),
    date(2023, 2, 7),
    date(2023, 2, 8),
    date(2023, 2, 27),
    date(2023, 2, 28),
    date(2023, 3, 1),
]
_TIMES = [None] * 3 + [
    datetime.combine(day, boundary.time())
    for day in _DAYS
    for boundary in (datetime.min, datetime.max)
]
_USERS = [None, -5, 0, 9, 10, MAX_LONG, *[42] * 8, *range(100, 112)]

_WEB_EVENTS = _generate_rows(
    220,
    user_id=_USERS,
    event_time=_TIMES,
    host=[None, "", "a.example", "A.example"],
    url=[None, "/"],
    referrer=[None, None, "", "https://b.example/"],
    device_type=[None, "bot", "Bot", "phone", ""],
    loaded_on=_DAYS,
) + [
    {"loaded_on": date(2023, 1, 1)},
    {
        "user_id": 6,
        "event_time": datetime.min,
        "host": "",
        "loaded_on": date(2023, 1, 1),
    },
    {
        "user_id": 6,
        "event_time": datetime.max,
        "host": "",
        "loaded_on": date(2023, 1, 1),
    },
    {"user_id": 7, "host": "untimed.example", "loaded_on": date(2023, 1, 1)},
    {
        "user_id": 7,
        "event_time": datetime(2019, 1, 1),
        "host": "closed.example",
        "loaded_on": date(2023, 1, 1),
    },
    *(
        {
            "user_id": 8,
            "event_time": datetime(2023, 1, 10),
            "host": "",
            "device_type": "bot",
            "loaded_on": day,
        }
        for day in (date(2023, 1, 10), date(2023, 1, 10) + timedelta(weeks=5))
    ),
]

_USER_PROFILES = [
    {**record, "record_id": record_id}
    for record_id, record in enumerate(
        _generate_rows(
            140,
            user_id=_USERS[:-3],
            changed_at=_TIMES,
            birth_date=[None, None, None, date(1500, 1, 1), date(1990, 5, 5)],
            weight_kg=_nullable_decimals("70.0"),
            notification_channel=[None, "SMS", "sms"],
            loaded_on=[date(2023, 1, 1), date(2023, 1, 31), date(2023, 2, 1)],
        )
    )
] + [
    {
        "record_id": 900,
        "user_id": 1,
        "changed_at": datetime(2023, 1, 5),
        "loaded_on": date(2023, 1, 5),
    },
    {
        "record_id": 898,
        "user_id": 6,
        "changed_at": datetime.min,
        "loaded_on": date(2023, 2, 1),
    },
    {
        "record_id": 899,
        "user_id": 7,
        "changed_at": datetime.max,
        "loaded_on": date(2023, 2, 1),
    },
    # Future-dated record: loaded before its effective date, with no later records for this user.
    (901, 1, datetime(2023, 2, 9), None, Decimal("1.0"), None, date(2023, 1, 5)),
]

TABLES = {
    "actor_films": _ACTOR_FILMS,
    "teams": _TEAMS,
    "games": _GAMES,
    "game_details": _GAME_DETAILS,
    "web_events": _WEB_EVENTS,
    "user_profiles": _USER_PROFILES + _USER_PROFILES[::5],
}

_LOAD_DATES = [
    date(2018, 12, 31),
    date(2021, 1, 1),
    date(2023, 1, 31),
    date(2023, 2, 1),
    date(2023, 6, 30),
]
TABLES |= {
    f"{name}_feed": [
        {**row, "loaded_on": _random.choice(_LOAD_DATES)} for row in TABLES[name]
    ]
    for name in ("actor_films", "teams", "games", "game_details")
}

# A correction reassigns a player's only game with non-null points to another team, removing team 6's only row.
TABLES["game_details_feed"] += [
    dict(
        zip(
            (
                "game_id",
                "player_id",
                "team_id",
                "team_abbreviation",
                "pts",
                "loaded_on",
            ),
            row,
        )
    )
    for row in [
        (500, 61, 6, "OLD", 0, date(2023, 1, 1)),
        (500, 60, 7, "OLD", None, date(2023, 1, 1)),
        (501, 61, 7, "OLD", None, date(2023, 1, 1)),
        (501, 60, 7, "OLD", 0, date(2023, 1, 1)),
        (500, 61, 8, "NEW", 2, date(2023, 2, 1)),
    ]
]
