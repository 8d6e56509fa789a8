"""Synthetic edge-case rows for the tests. Many are intentionally malformed."""

from datetime import UTC, date, datetime

from tests.support import HEADER, csv_line, make_raw_record, result
from ultralake import schemas

_RAW_ROWS = [
    *[make_raw_record()] * 3,
    *[make_raw_record(**{column: None}) for column in schemas.SOURCE.names],
    *[
        make_raw_record(**{f.name: ""})
        for f in schemas.SOURCE
        if f.dataType == schemas.TEXT
    ],
    make_raw_record(**dict.fromkeys(schemas.SOURCE.names)),
    *[
        make_raw_record(born=birth_year)
        for birth_year in (float("nan"), float("inf"), -1980.0, 1899.9, 2010.9, 1e12)
    ],
    *[
        make_raw_record(dates=dates)
        for dates in (
            "29.02.2020",
            "29.02.2019",
            "01.01.0000",
            "06.01.1798",
            "10.10.1582",
            "05.-06.-07.01.2018",
            "31.12.-01.01.2020",
            "29.02.-01.03.2019",
            "30.06.-99.99.2019",
            "31.12.2022-03.01.2023",
            "٠٦.٠١.٢٠١٨",
        )
    ],
    *[
        make_raw_record(label=f"{km}km")
        for km in ("50.", "50\t", "050", "0", "9" * 30, "5e1")
    ],
    *[
        make_raw_record(performance=text)
        for text in ("4:52:39h", "4:99:99  h", "9" * 30 + ":00:00 h")
    ],
    make_raw_record(label="24h", performance="192.06 km"),
    make_raw_record(label="0h", performance="0 km"),
    *[make_raw_record(name=name) for name in ('" Lake" (\tSWE ) ', "(a)(b", "((SWE))")],
    *[make_raw_record(name=name) for name in ("x" * 5000, "😀", "ｚ")],
    *[
        make_raw_record(country=country)
        for country in ("ñor", "ÑOR", "\u00a0SWE", "xXx", " XXX")
    ],
    make_raw_record(gender="M", category=None),
    make_raw_record(gender=None, category="M"),
    make_raw_record(
        landed_at=datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=UTC), delivery_id=-1
    ),
]

_STORED_ROWS = [
    *[result()] * 3,
    *[
        result(**{name: None})
        for name in schemas.CLEANED.names
        if name not in schemas.ID_COLUMNS
    ],
    result(
        **{
            name: None
            for name in schemas.CLEANED.names
            if name not in schemas.ID_COLUMNS
        }
    ),
    result(name="", country="", gender="", category="", label="", type=""),
    result(type="Distance"),
    result(type="time", label="24h", km=None, performance="0 km", speed=0.0),
    result(
        type="time", label="24h", km=None, performance="0.0km", speed=0.0, country="NOR"
    ),
    result(performance="04:52:39 h"),
    result(performance="3:112:39 h"),
    result(performance="4:51:99 h", gender="F"),
    *[result(speed=speed) for speed in (-7.35, -0.04, 7.35, 7.349, 1e6)],
    result(name="LAKELOOP (swe)"),
    result(year=2**31 - 1, born=-(2**31), finishers=2**31 - 1),
    result(finishers=-(2**31), label="51km"),
    result(result_id="", event_id="", athlete_id=""),
]

_CSV_LINES = [
    csv_line(),
    csv_line(club='Hill, "Dale" and Co', name="  spaced  "),
    csv_line(club="a," * 3000),
    csv_line(club='"'),
    csv_line(club="lone\rreturn"),
    "\f",
    csv_line(club="back\\slash, too"),
    csv_line(club="#1", year="+2018", finishers="-0", born="1.98e3"),
    *[csv_line(year=year) for year in (" 2018", "2018.0", "2147483648", "#2018")],
    *[csv_line(born=birth_year) for birth_year in ("1980d", "NaN", "1980 ", "0x7bcp0")],
    csv_line(finishers="9" * 30),
    csv_line().replace("2018,", '"2018",', 1).replace("Club A", '""'),
    csv_line() + ",",
    ",,,,,,,,,,,",
    ",",
    "one field",
    HEADER,
]
_LANDING_FILES = {
    "empty.csv": "",
    "blank.csv": "\n \t\r\n\n",
    "header only.csv": HEADER,
    "../outside.csv": "\n \r\n"
    + "\r\n".join([HEADER, *_CSV_LINES[:2], "\t", csv_line()]),
    "_hidden.csv": "\n".join([HEADER, *_CSV_LINES, ""]),
    "odd header.csv": 'Straße,STRASSE,"a / b, \\"c\\"",,\u00a0Event  Name\t,\n'
    + csv_line(),
}

ROWS_BY_TABLE = {
    "raw_results": _RAW_ROWS,
    "stored_results": _STORED_ROWS,
    "result_facts": [*_STORED_ROWS, result(event_id="unknown", athlete_id="unknown")],
    "event_dim": [
        *_STORED_ROWS[2:8],
        result(name="Old Loop", date=date(1989, 12, 31)),
        _STORED_ROWS[-1],
    ],
    "athlete_dim": [
        *_STORED_ROWS[:2],
        result(athlete_id=result()["athlete_id"], gender=None),
    ],
    "landing_files": [
        dict(
            file_id=-n,
            file_name=name,
            landed_at=datetime(2023, 5, n, tzinfo=UTC),
            csv_text=text,
        )
        for n, (name, text) in enumerate(
            [*_LANDING_FILES.items(), *_LANDING_FILES.items()], start=1
        )
    ],
}
