"""Datasets with far more data quality issues than the samples. All rows and corrupt text are synthetic."""

import math
import random
from datetime import UTC, date, datetime, timedelta

from fundspark.sources.schemas import INPUTS
from tests.support import make_nav_rows, read_raw, make_transaction, write_raw

_ID_COLUMNS = {"src_seq", "fetch_id", "file_id"}
_NON_NULLABLE_COLUMNS = _ID_COLUMNS | {
    "fetched_at",
    "delivery_id",
    "file_name",
    "landed_at",
}
_EDGE_CASE_DATES = [
    "2023-02-30",
    "2023-1-05",
    "2023-01-05T00",
    "0000-01-01",
    "20230105",
    " 2023-01-07  ",
]
_EDGE_CASE_NUMBERS = [
    "12d",
    "0x1p3",
    "Infinity",
    "1e999",
    "1e",
    ".",
    "-0",
    "+.5e2",
    "7.",
    " 11 ",
    "１２",
]
_LANDED_AT = datetime(2026, 1, 20, tzinfo=UTC)

_EDGE_CASE_PAYLOADS = [
    '{"data": [null, 5, "x", {}, {"date": "30-02-2026", "nav": "-1"}, {"nav": 12.5}]}',
    '{"data": [{"date": " 02-02-2026 ", "nav": "2e1"}, {"date": "02-02-2026", "nav": "21"}]}',
    '{"data": [{"date": "02-01-2024", "nav": "10"}, {"date": "03-01-2024", "nav": "10.5"}]}',
    '{"data": [{"date": "03-02-2026", "nav": "1"}]} trailing',
    '{"data": [{"date": "04-02-2026", "nav": "1"}]}}',
    '[{"data": [{"date": "05-02-2026", "nav": "1"}]}]',
    "{'data': []}",
    '{"data": {"date": "06-02-2026", "nav": "1"}}',
    '{"data": "[]"}',
    '{"data": null}',
    '{"data": [{"date": "07-02-2026", "nav": "3", "x": 1, "x": 2}, "{}", 5]}',
    '{"data": {"x": 1, "x": 2}}',
    '{"data": [{"date": "08-02-2026", "nav": "1"}]}],"x":[1',
    '{}],"body":[{},{"data": []}',
    '{"data": []},{"data": []}',
    '{"data": [1,,2]}',
    '{"seal": "own", "malformed": 1, "data": []}',
    " {} ",
    "null",
    "",
]

_LEDGER_HEADER = "amfi_code,transaction_date,amount_inr,transaction_type,city"
_EDGE_CASE_FILES = [
    f'{_LEDGER_HEADER}\r\n\r\n7.9,2024-01-01,5,sip,"a,""b""\r\nc"\r\n-7.9,2024-01-02,5\r\n',
    f"{_LEDGER_HEADER}\n1e3,2024-01-01,5,NA,NULL\n1e19,2024-01-01,5,sip,x\n,,,,\n,\n",
    f'{_LEDGER_HEADER},city\n9223372036854775807.5,2024-01-01,5,"SIP","",second\n',
    f'\n\n{_LEDGER_HEADER}\n1,2024-01-01,5,sip,5" pipe\n1,2024-01-01,"5",sip,"5"" pipe"',
    f"{_LEDGER_HEADER}\n1,2024-01-01,5,sip,x,\n",
    f'{_LEDGER_HEADER}\n1,2024-01-01,5,sip,"open\n',
    f"{_LEDGER_HEADER}\n   \n",
    _LEDGER_HEADER,
    '"Update, Date",width,DT\n 2024-02-29 ,3,\nN/A,4,2024-02-30\n',
    "\r\n\n",
    "",
]


def _build_edge_case_rows(known_code):
    base_house = {
        "fund_house": "Odd House",
        "category": "Equity",
        "sub_category": "Index",
    }
    base_fund = {**base_house, "benchmark_name": "NIFTY100", "expense_ratio_pct": 1.0}
    base_holding = {
        "portfolio_date": date(2025, 6, 30),
        "security_id": 1,
        "weight": 5.0,
    }
    return {
        "fund_master": [
            *({**base_fund, "amfi_code": code} for code in (-5, 2, 10, 11, 12, 2**62)),
            {**base_fund, "amfi_code": 10, "exit_load_pct": math.nan},
            {**base_fund, "amfi_code": 11, "fund_manager": ""},
            {**base_fund, "amfi_code": 11},
            {
                "amfi_code": 13,
                "expense_ratio_pct": math.inf,
                "scheme_name": "\U0001f4b0 fund",
            },
        ],
        "nav_history": [
            *make_nav_rows(-5, [10]),
            *make_nav_rows(2, [10] * 300),
            *make_nav_rows(10, [10, 11]),
            *make_nav_rows(11, [1, 2, 4, 8, 16, 160, 64]),
            *make_nav_rows(12, [5, None, None, 6], first_day=57),
            *make_nav_rows(12, [4], first_day=-307),
            *make_nav_rows(2**62, [3, 2, 3, 1, 5]),
            *make_nav_rows(77, [1.00005, 1.0001]),
            *(
                {"amfi_code": 13, "nav_date": text, "nav": "9"}
                for text in _EDGE_CASE_DATES
            ),
            *make_nav_rows(13, _EDGE_CASE_NUMBERS),
        ],
        "investor_transactions": [
            *(make_transaction(on=text, code=known_code) for text in _EDGE_CASE_DATES),
            *(
                make_transaction(amount=text, code=known_code, investor="")
                for text in _EDGE_CASE_NUMBERS
            ),
            make_transaction(
                code=2, state="", city=' a,"b"\r\n\\c\r ', annual_income_lakh=math.nan
            ),
            make_transaction(code=2, on="2017-03-01", state="Ａ", gender=""),
            make_transaction("Redemption", 250, code=2, state="\U0001f4b0"),
            make_transaction("Lumpsum", "10.005", code=10, on="2026-03-01", gender="x"),
        ],
        "scheme_performance": [
            {
                "amfi_code": 2,
                "expense_ratio_pct": text,
                "return_3yr_pct": text,
                "aum_crore": math.nan,
            }
            for text in _EDGE_CASE_NUMBERS
        ],
        "aum_by_fund_house": [
            {
                **base_house,
                "aum_date": date(2015, 1, 1),
                "aum_crore": math.inf,
                "num_schemes": 1,
            }
        ],
        "portfolio_holdings": [
            {**base_holding, "amfi_code": 2, "sector": "Z"},
            {**base_holding, "amfi_code": 2},
            {**base_holding, "amfi_code": 10, "weight": 2.0, "sector": ""},
            {**base_holding, "amfi_code": 10, "weight": math.nan, "sector": "Void"},
            {
                **base_holding,
                "amfi_code": 10,
                "weight": 0.0,
                "portfolio_date": date(2026, 1, 1),
            },
        ],
        "benchmark_indices": [
            {
                "index_name": "CLOSED",
                "index_date": date(2010, 1, 1),
                "close_value": 1.0,
            },
            {
                "index_name": "VOID",
                "index_date": date(2024, 1, 2),
                "close_value": math.nan,
            },
        ],
        "monthly_sip_inflows": [
            {"inflow_month": " 2019-01 ", "sip_inflow": math.inf},
            {"inflow_month": "2019-1", "sip_inflow": 1e9},
        ],
        "category_inflows": [
            {"category": "", "inflow_month": "2010-01 ", "net_inflow": math.nan}
        ],
        "industry_folio_count": [
            {"report_date": date(2021, 6, 1), "folio_count": math.nan}
        ],
        "nav_payloads": [
            {
                "amfi_code": code,
                "fetched_at": _LANDED_AT,
                "http_status": 200,
                "payload": payload,
            }
            for i, payload in enumerate(_EDGE_CASE_PAYLOADS)
            for code in (2, 100 + i)
        ],
        "landed_files": [
            {
                "delivery_id": delivery_id,
                "file_name": "08_investor_transactions.csv",
                "landed_at": _LANDED_AT,
                "file_text": text,
            }
            for i, text in enumerate(_EDGE_CASE_FILES)
            for delivery_id in (99, 100 + i)
        ],
        "star_dim_fund": [
            {"fund_id": fund_id, "amfi_code": ""}
            for fund_id in (-1, -65, 2**63 - 1, -1)
        ],
        "star_dim_date": [{}],
        "star_facts": [
            {"fact_name": name, "row_id": -64, "fund_id": -65, "date_id": -3}
            for name in ("fact_nav", "fact_aum", "FACT_NAV", "fact_other")
        ],
    }


def write_edge_case_tables(source_dir, output_dir):
    """Copy the inputs with edge-case rows, random nulls, duplicates, sparse IDs and random row order."""
    rng = random.Random(5)
    edge_case_rows = _build_edge_case_rows(
        read_raw(source_dir, "nav_history")[0]["amfi_code"]
    )
    tables = {}
    for name, dataset in INPUTS.items():
        required_columns = _NON_NULLABLE_COLUMNS | (
            {"amfi_code"} if name == "nav_payloads" else set()
        )
        rows = [
            {
                column: value
                for column, value in row.items()
                if column in required_columns or rng.random() > 0.03
            }
            for row in read_raw(source_dir, name)
        ]
        rows += edge_case_rows[name] + rng.choices(rows, k=len(rows) // 10 + 1)
        first_column = next(iter(dataset.types))
        if first_column in _ID_COLUMNS:
            rows = [
                {**row, first_column: (i - 3) ** 3 * 7919} for i, row in enumerate(rows)
            ]
        rng.shuffle(rows)
        tables[name] = rows
    return write_raw(output_dir, **tables)


def write_short_histories(output_dir):
    """Write short NAV histories with gaps and frequent ties, and indices that start late and end early."""
    rng = random.Random(8)
    dates = [date(2024, 2, 29) - timedelta(100 * step) for step in range(20)]
    nav_rows = [
        {
            "amfi_code": code,
            "nav_date": str(nav_date),
            "nav": rng.choice(["10", "10", "12.5", "8"]),
        }
        for code in range(30)
        for nav_date in rng.sample(dates, rng.choice([1, 2, 3, 10, 20]))
    ]
    index_rows = [
        {
            "index_name": name,
            "index_date": base_date - timedelta(rng.choice([0, 0, 1])),
            "close_value": rng.choice([100.0, 101.0, 97.0, 0.0]),
        }
        for name in ("NIFTY50", "NIFTY100")
        for base_date in dates[2:-3]
    ]
    base_fund = {"fund_house": "A", "sub_category": "Index", "expense_ratio_pct": 1.0}
    fund_rows = [
        {
            **base_fund,
            "amfi_code": code,
            "benchmark_name": rng.choice(["NIFTY50", "NIFTY100", "?"]),
        }
        for code in range(28)
    ]
    expense_rows = [
        {"amfi_code": code, "expense_ratio_pct": rng.choice("12x")}
        for code in range(30)
    ]
    tables = {
        "nav_history": nav_rows,
        "benchmark_indices": index_rows,
        "scheme_performance": expense_rows,
    }
    return write_raw(output_dir, fund_master=fund_rows, **tables)
