"""Generate a random data folder from low-cardinality values, so that ties, nulls and edge cases are frequent.

All names and amounts are synthetic, and the malformed strings are intentional.
"""

from __future__ import annotations

import random
from pathlib import Path

from quarterbook.catalog import KPIS
from quarterbook.standard_tags import STANDARD_RULES, STANDARD_TAGS
from tests.builders import (
    make_tag_definition,
    write_input_tables,
    make_fact,
    filing,
    make_kpi_row,
    make_statement_line,
)

NAMES = [
    "ACME INC",
    "Acme Inc",
    " ACME INC",
    "",
    " ",
    "INC. CO",
    "D'ÉCO-3X L.P.",
    "AEROSPACE BANK",
    "GOLD TRUST",
    'THE "QUOTED", CO',
    "#1 SAVINGS",
    "TWO\nLINES",
    "BACK\\SLASH",
    "null",
    "100% (NEW)",
    "HALDRIMOVE CORP",
    "ÅNGSTRÖM\xa0HOLDINGS, LTD",
    "\U0001d538 FUND",
    "Ａ PLC",
    *(f"FIRM {number}" for number in range(25)),
    None,
]
QUARTERS = ["2024q1"] * 4 + ["2024Q2"] * 3 + ["2024q1_old", "2024q3\n", "a=b/c"]
FORMS = ["10-K", "10-K", "10-k", " 10-K/A", "10-Q", "20-F", "6-K", "8-K", "S-1", None]
DAYS = (
    ["20240331"] * 8
    + ["20240229"] * 3
    + [" 20240331\xa0", "20230229", "2024-03-31", "00000101", "", None]
)
VALUES = [
    "1",
    "1.0",
    "2",
    "-3",
    "0",
    "12E+3",
    " 7 ",
    "16777217",
    "1e39",
    "1e999",
    "1,250",
    "NaN",
    "5d",
    "",
    None,
]
CUSTOM_TAGS = [
    "OwnSales",
    "ProceedsFromSales",
    "OwnWear",
    "OwnPlant",
    "assets",
    "OwnMystery",
    "OwnAccountsPayable",
]
LABELS = [
    "Depreciation",
    "Total revenues",
    "Cost of SALES",
    "Property, plant and equipment",
    "Other",
    "NA",
    None,
]
AMOUNTS = [
    None,
    None,
    0.0,
    1.0,
    -1.0,
    0.125,
    2.0,
    1000.0,
    -2500.5,
    250_000.0,
    999_999.5,
    4.5e6,
    -1.005e9,
    1e12,
]
PERIODS = [
    "2019-06-30",
    "2021-03-31",
    "2021-06-30",
    "2021-09-30",
    "2021-12-31",
    "2022-01-31",
    "2022-03-31",
    "2022-09-30",
    None,
]


def write_edge_case_data(folder: Path, seed: int = 1) -> str:
    rng = random.Random(seed)
    choice = rng.choice
    filing_ids = [f"f{number}" for number in range(30)]
    tags = [
        tag for kpi_tags in STANDARD_TAGS.values() for tag in kpi_tags[:2]
    ] + CUSTOM_TAGS

    filings = [
        filing(
            choice(filing_ids) + choice(["", "", " "]),
            cik=rng.randrange(40),
            name=choice(NAMES[:6] + [None]),
            form=choice(FORMS),
            period=choice(DAYS),
            filed=choice(DAYS),
            fy=choice(["2024", "+02024", "2024.0", "99999999999", None]),
            accepted=choice(
                [
                    "2024-05-01 10:00:00",
                    "2024-05-01 11:00:00 ",
                    "2024-02-30 10:00:00",
                    "20240501",
                    None,
                ]
            ),
            countryba=choice(["US", "NA", " NA", "", None]),
            sic=choice([None, 7, 40000]),
            quarter=choice(QUARTERS),
        )
        for _ in range(120)
    ]
    facts = [
        make_fact(
            choice([*tags, " Revenues", None]),
            choice(VALUES),
            choice([*filing_ids, "unknown", None]),
            ddate=choice(DAYS),
            qtrs=choice([0, 0, 1, 1, 2, 4, -1, None]),
            uom=choice(["USD", "USD", " USD", "usd", "EUR", None]),
            version=choice(["a", "a", "b", None]),
            segments=choice([None, None, None, "", " ", "East"]),
            coreg=choice([None] * 6 + ["", "Unit"]),
            footnote=choice([None, None, "", "n/a"]),
            quarter=choice(QUARTERS),
        )
        for _ in range(5000)
    ]
    facts += [
        {
            **choice(facts),
            "value": choice(VALUES),
            "segments": choice([None, "", "West"]),
        }
        for _ in range(1500)
    ]
    statement_lines = [
        make_statement_line(
            choice(tags),
            choice(LABELS),
            choice(["IS", "CF", "is", " CF", "BS", None]),
            adsh=choice([*filing_ids, None]),
            rfile=choice(["H", "1", " 2e3", None]),
            quarter=choice(QUARTERS[:4] + ["2025q1"]),
        )
        for _ in range(200)
    ]
    definitions = [
        make_tag_definition(
            choice(tags), choice(LABELS), quarter=choice([*QUARTERS, "2025q2"])
        )
        for _ in range(80)
    ]

    history = []
    for name in NAMES:
        reported_kpis = rng.sample(KPIS, choice([0, 3, 4, 12, 18, 18, 18, 18]))
        for period in rng.sample(PERIODS, choice([1, 2, 8, 9, 9])):
            amounts = {kpi: choice(AMOUNTS) for kpi in reported_kpis}
            amounts = {
                kpi: amount and amount * choice([1, rng.uniform(0.5, 2)])
                for kpi, amount in amounts.items()
            }
            metadata = {
                "company_id": rng.randrange(900),
                "form_type": choice(FORMS),
                "fiscal_year": choice([2021, None]),
            }
            history.append(make_kpi_row(name, period, None, **amounts, **metadata))
    history += [
        make_kpi_row(name, "2024-03-31", choice([None, 1.0]))
        for name in NAMES[:4] + [None]
    ]

    search_terms = [
        "acme",
        " éco ",
        "",
        " ",
        None,
        "%",
        "(",
        "m",
        "rm",
        "firm 1",
        "\\",
        "no such",
        "acme",
        "\U0001d538 f",
    ]
    return write_input_tables(
        folder,
        raw_sub=filings,
        raw_num=facts + facts[:200],
        raw_pre=statement_lines,
        raw_tag=definitions,
        kpi_history=history,
        kpi_tags=[
            {"financial_tag": tag, "kpi": kpi, "priority": priority}
            for kpi, kpi_tags in STANDARD_TAGS.items()
            for priority, tag in enumerate(kpi_tags)
        ],
        kpi_rules=[rule._asdict() for rule in STANDARD_RULES],
        peer_requests=[
            {
                "request_id": request_id,
                "focus_name": choice(NAMES),
                "peer_name": choice(NAMES + [None] * 20),
            }
            for request_id in range(150)
        ],
        name_searches=[
            {"search_id": search_id, "search_text": text}
            for search_id, text in enumerate(search_terms)
        ],
    )
