"""Small test tables covering edge cases. All names and malformed lines are synthetic.

Each large table is skewed: one hot key has about a third of the rows, and one row has many
duplicates.
"""

import math
import random

_rng = random.Random(7)
_choice = _rng.choice

_PUMPS = ["HOT"] * 5 + [
    "A",
    "a",
    "A ",
    " A",
    "",
    None,
    'Ø, "north"',
    "#1",
    "line\nbreak",
    "back\\",
]
_DATES = ["12/31/23", "1/1/24", "01/01/24", "1/2/24", "1/3/24"] * 4 + [
    "1/1/00",
    "2/29/24",
]
_BAD_DATES = ["2/30/24", "2/29/23", "13/1/24", "1/1/2024"]
_BAD_DATES += [" 1/1/24", "1/1/24\n", "١/١/٢٤", "", None]
_BAD_TIMES = ["24:00", "7:5", "7:60", "007:05", "7:05 ", "--:--", "", None]
_NUMBER_TEXTS = ["", " ", " 4 ", "+3", "-0.5", "1.", ".5", "2e0"]
_NUMBER_TEXTS += ["1e", "NaN", "1d", "0x1", '"3"', "٣"]


def _choose_with_outliers(default, *outliers):
    return _choice(outliers) if _rng.random() < 0.1 else default


def _random_time():
    minute = _choice([0, 360, 750, 1440]) + _rng.randint(-40, 40)
    return _choice(["{}:{:02}", "{:02}:{:02}"]).format(*divmod(minute % 1440, 60))


def _random_reading():
    psi = _choice(
        [round(_rng.gauss(50, 1), 1)] * 8
        + [_choice([4.9, 5.0, 0.0, -1.0, 170.0, None])]
    )
    measures = [
        _choose_with_outliers(_rng.randint(1, 9999) / 1000, None) for _ in range(4)
    ]
    date = _choose_with_outliers(_choice(_DATES), *_BAD_DATES)
    time = _choose_with_outliers(_random_time(), *_BAD_TIMES)
    return (_choice(_PUMPS), date, time, *measures, psi, None)


def _make_reading(pump, date, time, psi):
    return (pump, date, time, 1.0, 1.0, 1.0, 1.0, psi, 1.0)


_READINGS = [_random_reading() for _ in range(900)] + [
    # An episode spans a 10-minute gap across midnight; an 11-minute gap or a normal minute ends it.
    _make_reading("EDGE", "12/31/23", "23:50", 1.0),
    _make_reading("EDGE", "1/1/24", "0:00", 2.0),
    _make_reading("EDGE", "1/1/24", "0:11", 3.0),
    _make_reading("EDGE", "1/1/24", "23:57", 1.0),
    _make_reading("EDGE", "1/1/24", "23:59", 50.0),
    _make_reading("EDGE", "1/2/24", "0:01", 1.0),
    _make_reading("EDGE", "1/2/24", "0:01", 50.0),
    # A single low-pressure episode and pump run spanning two full days.
    *(
        _make_reading("LONG", f"1/{day}/24", f"{hour}:{minute}0", 2.0)
        for day in (1, 2)
        for hour in range(24)
        for minute in range(6)
    ),
    # A stuck gauge gives anomaly detection a zero-variance baseline.
    *(_make_reading("STUCK", "1/1/24", f"3:{minute:02}", 47.3) for minute in range(20)),
    _make_reading("STUCK", "1/1/24", "3:20", 90.0),
]
_READINGS += (
    _rng.sample(_READINGS, 40) + [_make_reading("HOT", "1/2/24", "6:00", 3.0)] * 60
)


def _random_sensor_line():
    pump = _choice(
        ["HOT", "HOT", "A", "A ", '"A"', '"B, west"', '"B ""2"""', "", '""', "#1", "Ø"]
    )
    numbers = [
        _choose_with_outliers(_choice(["2.5", "47", "60.25"]), *_NUMBER_TEXTS)
        for _ in range(6)
    ]
    fields = [
        pump,
        _choose_with_outliers(_choice(_DATES), "2/30/24", ""),
        _choose_with_outliers(_random_time(), "7:5"),
        *numbers,
    ]
    return ",".join(
        _choose_with_outliers(
            fields, fields[:8], fields[:2], [*fields, "OK"], [*fields, ""]
        )
    )


_SENSOR_LINES = [_random_sensor_line() for _ in range(400)] + [
    "",
    "   ",
    ",,,,,,,,",
    "," * 30_000,
]
_SENSOR_LINES += ["pump,day,clock,hz,disp,flow,sed,psi,chl", *_SENSOR_LINES[:20]]


def _random_vendor(pump):
    dates = [_choice(["3/15/11", "03/05/19", "unknown", None]) for _ in range(2)]
    coordinates = _choice(
        [(90.0, -180.0), (-20.5, 137.8), (137.8, -20.5), (None, 1.0), (1.0, 180.1)]
    )
    return (
        pump,
        _choice(["BOOSTER", "JET", None]),
        *dates,
        _choice(["Zem", "zem", None]),
        *coordinates,
    )


def _random_visit():
    technician = _choice(["Ö", "Z", "a", "", None])
    description = _choice(['Seal, "big"', "Check", None])
    pump = _choice(["HOT", "HOT", "A", "A ", "", None, "IDLE"])
    return (pump, _choice(_DATES + _BAD_DATES), technician, description)


_AIRPORTS = [(1, "HUB")] * 5 + [(2, "B"), (2, "b"), (3, "Ä"), (4, ""), (5, "B")]
_AIRPORTS += [(2**40, "𝒵"), (7, "ｚ")]


def _random_flight():
    delay = _choice([0.0, 0.0, 5.0, 40.0, 40.5, 120.0])
    day = _choose_with_outliers(
        str(_rng.randint(1, 3)), "?", " 2 ", "02", "+3", "1.0", "9999999999"
    )
    fields = [day, _choice("1234567"), _choice(["Q1", "Q1", "q1", "Z", ""])]
    fields += [_choice(["T1", "T2", "T3"]), 7]
    fields += [*_choice(_AIRPORTS), *_choice([*_AIRPORTS, (9, "END")])]
    fields += [
        _choice([5.0, 59.9, 600.0, 1405.5, 2359.0, -0.5]),
        1.0,
        delay,
        1710.9,
        2.0,
    ]
    fields += [
        _choice([-5.0, 40.0, 41.0]),
        _choice([60.0, 75.5]),
        _choice([0, 999, 1000, 1001, 2500]),
    ]
    return tuple(None if _rng.random() < 0.02 else field for field in fields)


_FLIGHTS = [_random_flight() for _ in range(110)]
_FLIGHTS += _FLIGHTS[:1] * 50


def _random_flight_line():
    fields = ["" if field is None else str(field) for field in _random_flight()]
    if _rng.random() < 0.2:
        fields[_choice([2, 4, 9, 11])] = _choice(
            [*_NUMBER_TEXTS, '"Q1, regional"', "3000000000"]
        )
    return ",".join(
        _choose_with_outliers(fields, fields[:16], [*fields, "amended"], [""])
    )


_FLIGHT_LINES = [_random_flight_line() for _ in range(300)]
_FLIGHT_LINES += _FLIGHT_LINES[:10]

_ROUTES = [(1, spoke, _choice([5, 1000, 1001, None])) for spoke in range(2, 26)]
_ROUTES += [
    (_rng.randint(1, 30), _rng.randint(1, 30), _choice([0, 5, 10, 15, -3, None]))
    for _ in range(45)
]
_ROUTES += [
    (40, 41, 1),
    (41, 42, 1),
    (42, 40, 1),
    (42, 43, 1),
    (43, 44, 1),
    (44, 43, 1),
]
_ROUTES += [
    (50, 50, 0),
    (-(2**63), 2**63 - 1, 2**31 - 1),
    (1, -(2**63), 2**31 - 1),
    *_ROUTES[:5],
]


def _random_rating():
    user = _choice([4169] * 5 + [1, 2, 3, 4, 5, 6, -7, 2**32 + 1, 2**40])
    movie = _choice([1] * 5 + list(range(2, 14)))
    return (
        user,
        movie,
        _choice([0.0, 0.5, 1.0, 3.5, 4.0, 5.0]),
        _choice([None, 1, 2, 3]),
    )


_RATINGS = [_random_rating() for _ in range(150)] + [(4169, 2, 4.0, 9)] * 40
_RATINGS += [
    (1, 20, 0.0, 1),
    (2, 20, 0.0, 1),
    (99, 2**35, 3.0, None),
    (99, 2**35, 2.0, None),
]
_RATINGS += [(3, movie, 2.0, 5) for movie in range(30, 37)]

_SCORES = [None, math.nan, math.inf, -math.inf, -2.0, 0.0, 0.5, 2.0, 2.0, 3.5, 9.0]
_GENRES = [None, "", "Drama", "drama|Drama", "Drama|Drama||Heist", " Heist|"]

EXPORT_FILES = {
    "ratings.dat": [
        f"{user}::{movie}::{rating}::{time or 0}"
        for user, movie, rating, time in _RATINGS
    ]
    + [
        "",
        "::",
        "1::2::3",
        "1::2::3::",
        "1::2::3::4::",
        "1::2::3::4::::",
        "1::2::3::4::5",
    ]
    + [
        "1::2::3:::",
        "1::2::3::4:::",
        "1::::3::4",
        " 1 ::+2:: 3e0 ::x",
        "1.0::2::3::4",
        "1,2,3,4",
    ]
    + [
        "1::2::liked::4",
        "1::2::NaN::4",
        "9223372036854775808::2::3::4",
        "1::2::3::::4",
    ],
    "movies.dat": [
        '1::One: A, "B" 霧::Drama',
        "2::::Drama",
        "2:: Two ::x",
        "3::A::B::C",
        "4::D::",
    ]
    + ["m5::E::Drama", "6:::F::Drama"],
    "users.dat": [
        "1::F::34::1::00123",
        "2::::0::-1:: 9 ",
        "3::M::2147483648::1::1",
        "4::M::1::1::",
    ]
    + ["5::M::n/a::1::1", "6::M::1::1::1::extra"],
    "Ratings.dat": ["1::2::3::4", ""],
}

EDGE_CASE_TABLES = {
    "sensor_readings": [(*reading, _choice([-1, 0, 2, 3])) for reading in _READINGS],
    "sensor_lines": [(i, line) for i, line in enumerate(_SENSOR_LINES)],
    "pump_vendors": [
        _random_vendor(p) for p in ["HOT", "HOT", "A", "a", "", None, None, "SILENT"]
    ]
    + [_random_vendor("EDGE")] * 2,
    "pump_maintenance": [_random_visit() for _ in range(50)],
    "flights": _FLIGHTS,
    "flight_lines": [(i, line) for i, line in enumerate(_FLIGHT_LINES)],
    "airfields": [
        (i, _choice(["Strip", "Åir", None]))
        for i in [1, 1, 2, 2, *range(3, 20), 50, 70, 70]
    ],
    "air_routes": _ROUTES,
    "ratings": _RATINGS,
    "movies": [
        (i, _choice(["Same", " 霧"]), _choice(_GENRES))
        for i in [*range(1, 12), 20, 30, 31, 77]
    ],
    "viewers": [
        (user, _choice(["F", "f", ""]), _choice([-1, 0, 19, 20, 999]), 1, "01")
        for user in [4169, 1, 2, 3, 4, -7, 2**40, 55]
    ],
    "export_lines": [
        (i, *entry)
        for i, entry in enumerate(
            (name, line) for name in EXPORT_FILES for line in EXPORT_FILES[name]
        )
    ],
    "predictions": [(*_random_rating()[:2], _choice(_SCORES)) for _ in range(120)]
    + [(4169, 2, 1.0)] * 9
    + [(8, 1, math.nan), (9, 1, 2.0)],
}
