"""Generators for small staged tables with a high rate of edge-case values.

All data, including the malformed lines and corrupt archives, is synthetic.
"""

import csv
import io
import math
import random
from datetime import date, datetime

from tests.support import places

STATES = ["CA", "IN", "NY", "WY"]
AREAS = {"CA01": "CA", "CA02": "CA", "NYUR": "NY", "WY'1": "WY", "IN09": "IN"}

INVALID_NUMBERS = [
    "",
    " ",
    "1e999",
    "NaN",
    "Infinity",
    "1d",
    "0x10",
    "--1",
    "1.2.3",
    "\t1",
    "1_0",
    "٣",
]
INVALID_NUMBERS += [" 2 ", "+3", "-.5", "4.", "1E-2", "-0"]
EDGE_CASE_DATES = [
    "",
    "Jan-85",
    "June-2014",
    "Foo-2014",
    "2014-02-30",
    "2014-2-3",
    "Jan-0000",
    "Mar-2014\n",
]
EDGE_CASE_DATES += [
    " FEB-2014 ",
    "2014-03-15",
    " 2014-03-01",
    "dec-2006",
    "Jul-2016",
    "Jan-9999",
    None,
]
EDGE_CASE_DOUBLES = [None, math.nan, math.inf, -math.inf, 0.0, -1.0]
EDGE_CASE_TITLES = [
    "",
    " car ",
    "é😀",
    "é",
    'a "b", c',
    "two\nlines",
    '"\n\n"',
    "back\\",
    "N/A",
    None,
]
LOCATION_CODES = [
    "US/USCA",
    "US/USNY",
    "US/USIN",
    "US/USDC",
    "US/US",
    "US/",
    "US/Y",
    "CA/CA",
    "us/usny",
]
BOUNDARY_DATES = [
    date(2013, 3, 31),
    date(2013, 4, 1),
    date(2016, 5, 8),
    date(2016, 5, 9),
]
BOUNDARY_DATES += [date(2014, month, day) for month in range(1, 13) for day in (1, 20)]
MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.04
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _generate_series(rng: random.Random, regions: list[str]) -> list[dict]:
    rows = [
        {
            "series_id": template.format(region),
            "obs_date": date(
                2002 + month // 12, month % 12 + 1, _maybe_edge_case(rng, 1, [15])
            ),
            "obs_value": _maybe_edge_case(
                rng,
                base_value + rng.randrange(400) * base_value / 1024,
                EDGE_CASE_DOUBLES,
            ),
        }
        for region in regions
        for template, step, base_value in [
            ("{}UR", 1, 5),
            ("{}STHPI", 3, 300),
            ("MEHOINUS{}A672N", 12, 50_000),
            ("{}URN", 12, 1),
        ]
        for month in range(12 * rng.randrange(7), 176, step)
        if rng.random() > 0.04
    ]
    return rng.sample(rows, len(rows))


def _generate_revisions(rng: random.Random, series: list[dict]) -> list[dict]:
    new_rows = [
        {"series_id": f"{area}UR", "obs_date": date(2017, 1, 1)}
        for area in ("CA01", "IN09")
    ]
    revised_rows = [
        row for row in rng.sample(series, 40) if "CA02" not in row["series_id"]
    ]
    rows = [
        observation
        | {
            "obs_value": _maybe_edge_case(
                rng, rng.randrange(99) / 4, EDGE_CASE_DOUBLES, 0.3
            ),
            "fetched_at": datetime(2017, 11, day),
        }
        for observation in revised_rows + new_rows
        for day in rng.sample(range(1, 29), rng.randint(1, 3))
    ]
    return rows + rows[:9]


def _generate_locations(rng: random.Random) -> str:
    locations = places(*rng.choices(LOCATION_CODES, k=rng.randrange(6)))
    return _maybe_edge_case(
        rng,
        locations,
        [locations.replace("Town", "To#wn", 1), locations[:12], ";;" + locations],
        0.15,
    )


def _generate_tone(rng: random.Random) -> str:
    return _maybe_edge_case(
        rng, str(rng.randint(-40, 40) / 8), INVALID_NUMBERS, 0.2
    ) + rng.choice(["", ",1,2"])


def _generate_news_records(rng: random.Random) -> list[dict]:
    rows = [
        {
            "record_id": record_id,
            "file_date": day,
            "arrived_at": datetime.fromordinal(
                day.toordinal() + rng.choice([1, 14, 90])
            ),
            "numarts": _maybe_edge_case(
                rng, rng.randint(1, 9), [None, 0, -2, 2**31 - 1], 0.3
            ),
            "locations": _maybe_edge_case(rng, _generate_locations(rng), [None]),
            "tone": _maybe_edge_case(rng, _generate_tone(rng), [None, "1\n"]),
        }
        for record_id, day in enumerate(rng.choices(BOUNDARY_DATES, k=700))
    ]
    return rows + rows[:30]


def _generate_loan(rng: random.Random, loan_id: int) -> dict:
    sub_grade = rng.choice(["A1", "B2", "C3", "c3", "G5", ""])
    status = (
        "Charged Off" if rng.random() < 0.2 + 0.3 * (sub_grade > "C") else "Fully Paid"
    )
    max_values = {
        "loan_amnt": 30_000,
        "installment": 900,
        "annual_inc": 90_000,
        "revol_bal": 20_000,
    }
    max_values |= {"dti": 40, "inq_last_6mths": 5, "open_acc": 20, "total_acc": 50}
    return {
        "loan_id": loan_id,
        "cohort": _maybe_edge_case(rng, rng.choice("abcd"), ["D", "", "a/b"]),
        "loan_status": _maybe_edge_case(
            rng, status, ["Current"] * 5 + ["fully paid", None], 0.2
        ),
        "term": _maybe_edge_case(
            rng, rng.choice([" 36 months", " 60 months", "it's ${x}\\"]), [None]
        ),
        "grade": _maybe_edge_case(rng, sub_grade[:1], [None]),
        "sub_grade": _maybe_edge_case(rng, sub_grade, [None]),
        "title": _maybe_edge_case(rng, "x" * rng.randrange(30), EDGE_CASE_TITLES, 0.3),
        "addr_state": _maybe_edge_case(
            rng, rng.choice(["CA", *STATES[:3]]), ["WY", "DC", "ca", None]
        ),
        "int_rate": _maybe_edge_case(
            rng, f" {rng.randrange(99) / 4}", INVALID_NUMBERS, 0.2
        )
        + "%",
        "revol_util": _maybe_edge_case(
            rng, f"{rng.randrange(400) / 4}%", [*INVALID_NUMBERS, None, "5%%"]
        ),
        "issue_d": _maybe_edge_case(
            rng,
            f"{rng.choice(MONTHS)}-{_maybe_edge_case(rng, 2014, [2012])}",
            EDGE_CASE_DATES,
            0.1,
        ),
        "earliest_cr_line": _maybe_edge_case(
            rng, f"May-{rng.randrange(1980, 2016)}", EDGE_CASE_DATES[:-2]
        ),
        "last_pymnt_d": rng.choice(EDGE_CASE_DATES),
        "next_pymnt_d": rng.choice(EDGE_CASE_DATES),
        **{
            name: _maybe_edge_case(
                rng, float(rng.randint(1, max_value)), EDGE_CASE_DOUBLES, 0.02
            )
            for name, max_value in max_values.items()
        },
    }


def _generate_loan_file(rng: random.Random) -> str:
    loans = [
        _generate_loan(
            rng, _maybe_edge_case(rng, rng.randrange(99), ["", 2**63, " 7 "])
        )
        for _ in range(40)
    ]
    columns = [
        name
        for name in loans[0]
        if name not in ("cohort", rng.choice(["dti", "grade"]))
    ]
    rng.shuffle(columns)
    records = [[loan[name] for name in columns] for loan in loans]
    records += [records[0], records[1][:9], [*records[2], "surplus"], [], ["A note"]]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
    csv.writer(buffer, quoting=quoting, lineterminator="\n").writerows(
        [columns, *records]
    )
    return f'"A banner, with one quote\n{buffer.getvalue()}\nRecords: 43'


def _generate_loan_lines(rng: random.Random) -> list[dict]:
    rows = [
        {"file_name": f"cohort_{extract}.csv", "line_no": 2 * i, "line_text": line}
        for extract in ("a_1", "b_1", "d_1", "d_22", "e_1", "d_")
        for i, line in enumerate(_generate_loan_file(rng).split("\n"))
    ]
    return rng.sample(rows, len(rows))
