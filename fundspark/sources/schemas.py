"""Raw input schemas. Columns with dirty values are read as strings and cast during cleaning."""

from collections.abc import Mapping
from dataclasses import dataclass, field

SEQUENCE_COLUMN = "src_seq"

# Strings treated as null in source CSV files.
NULL_STRINGS = ("", "NA", "N/A", "NaN", "null", "NULL")


def column_types(schema: str) -> dict[str, str]:
    """Parse a flat schema such as `"code bigint, name string"` into an ordered name-to-type map."""
    return dict(column.split() for column in schema.split(","))


@dataclass(frozen=True)
class Dataset:
    """A raw input's schema, CSV file name and column header aliases."""

    schema: str
    file_name: str | None = None
    aliases: Mapping[str, str] = field(default_factory=dict)

    @property
    def types(self) -> dict[str, str]:
        """Column types by name, in schema order."""
        return column_types(self.schema)


DATASETS = {
    "fund_master": Dataset(
        """src_seq bigint, amfi_code bigint, scheme_name string, fund_house string,
        category string, sub_category string, plan_type string, launch_date string,
        benchmark_name string, expense_ratio_pct double, exit_load_pct double,
        min_sip_amount double, min_lumpsum_amount double, fund_manager string,
        risk_category string, sebi_category_code string""",
        "01_fund_master.csv",
        {"plan": "plan_type", "benchmark": "benchmark_name"},
    ),
    "nav_history": Dataset(
        "src_seq bigint, amfi_code bigint, nav_date string, nav string",
        "02_nav_history.csv",
        {"date": "nav_date", "scheme_id": "amfi_code"},
    ),
    "aum_by_fund_house": Dataset(
        "src_seq bigint, aum_date date, fund_house string, aum_crore double, num_schemes int",
        "03_aum_by_fund_house.csv",
        {"date": "aum_date"},
    ),
    "monthly_sip_inflows": Dataset(
        "inflow_month string, sip_inflow double",
        "04_monthly_sip_inflows.csv",
        {"month": "inflow_month"},
    ),
    "category_inflows": Dataset(
        "category string, inflow_month string, net_inflow double",
        "05_category_inflows.csv",
        {"month": "inflow_month"},
    ),
    "industry_folio_count": Dataset(
        "report_date date, folio_count double",
        "06_industry_folio_count.csv",
        {"date": "report_date"},
    ),
    "scheme_performance": Dataset(
        """src_seq bigint, amfi_code bigint, scheme_name string, fund_house string,
        category string, plan_type string, return_1yr_pct string, return_3yr_pct string,
        return_5yr_pct string, benchmark_3yr_pct string, alpha string, beta string,
        sharpe_ratio string, sortino_ratio string, std_dev_ann_pct string,
        max_drawdown_pct string, aum_crore double, expense_ratio_pct string,
        morningstar_rating int, risk_grade string""",
        "07_scheme_performance.csv",
        {"plan": "plan_type"},
    ),
    "investor_transactions": Dataset(
        """src_seq bigint, investor_id string, transaction_date string, amfi_code bigint,
        transaction_type string, amount_inr string, state string, city string,
        city_tier string, age_group string, gender string, annual_income_lakh double,
        payment_mode string, kyc_status string""",
        "08_investor_transactions.csv",
    ),
    "portfolio_holdings": Dataset(
        """amfi_code bigint, portfolio_date date, security_id bigint, security_name string,
        sector string, weight double""",
        "09_portfolio_holdings.csv",
    ),
    "benchmark_indices": Dataset(
        "src_seq bigint, index_date date, index_name string, close_value double",
        "10_benchmark_indices.csv",
        {"date": "index_date", "index": "index_name", "close": "close_value"},
    ),
}

LANDING_AREAS = {
    "nav_payloads": Dataset(
        "fetch_id bigint, amfi_code bigint, fetched_at timestamp, http_status int, payload string"
    ),
    "landed_files": Dataset(
        """file_id bigint, delivery_id bigint, file_name string, landed_at timestamp,
        file_text string"""
    ),
}

# An external star schema reduced to its keys, with its four fact tables combined into one.
STAR_EXPORT = {
    "star_dim_fund": Dataset("fund_id bigint, amfi_code string, fund_house string"),
    "star_dim_date": Dataset("date_id bigint, calendar_date date"),
    "star_facts": Dataset(
        """row_id bigint, fact_name string, fund_id bigint, date_id bigint, fund_house string,
        fact_value double"""
    ),
}

INPUTS = DATASETS | LANDING_AREAS | STAR_EXPORT
