"""Data preparation for the industry and NAV charts. Rendering is left to a plotting tool."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    date_format,
    desc,
    explode,
    flatten,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    trunc,
    when,
    year,
    zeroifnull,
)

from fundspark.functions.exact import exact_sum
from fundspark.functions.parsing import to_month
from fundspark.operators.joins import join_group_aggregates
from fundspark.operators.parts import repartition_by_key
from fundspark.operators.rows import alias_columns, union_all

FUND_STYLES = (
    "Large Cap",
    "Mid Cap",
    "Small Cap",
    "Flexi Cap",
    "Index",
    "Thematic",
    "Balanced",
    "Gilt",
    "Credit",
    "Short Duration",
    "Liquid",
    "Fixed Term",
)


def filter_valid_months(inflows: DataFrame) -> DataFrame:
    """Parse `inflow_month` to the first day of the month and drop rows without a valid month."""
    parsed = inflows.withColumn("inflow_month", to_month("inflow_month"))
    return parsed.filter(col("inflow_month").isNotNull())


def _first_matching_label(conditions: Mapping[str, Column]) -> Column:
    labels = (when(condition, label) for label, condition in conditions.items())
    return coalesce(*labels, lit(None).cast("string"))


def build_inflow_grid(category_inflows: DataFrame) -> DataFrame:
    """Sum net inflow for every combination of observed category and month, filling gaps with 0."""
    valid_inflows = filter_valid_months(category_inflows).filter(
        col("category").isNotNull()
    )
    months = valid_inflows.agg(collect_set("inflow_month")).scalar()
    categories = (
        valid_inflows.select("category").distinct().withColumn("months", months)
    )
    month_spine = categories.select("category", explode("months").alias("inflow_month"))
    return (
        union_all(valid_inflows, month_spine)
        .groupBy("category", "inflow_month")
        .agg(zeroifnull(exact_sum("net_inflow")).alias("net_inflow"))
    )


def pivot_inflow_grid(grid: DataFrame) -> DataFrame:
    """Pivot `build_inflow_grid` output to one row per category with chronological month columns."""
    labelled = grid.withColumn("month", date_format("inflow_month", "yyyy-MM"))
    return (
        labelled.groupBy("category")
        .pivot("month")
        .sum("net_inflow")
        .orderBy("category")
    )


def pivot_inflows_by_category(
    category_inflows: DataFrame, categories: Sequence[str] = FUND_STYLES
) -> DataFrame:
    """Pivot inflows to one row per month and one column per category.

    Missing cells stay null. Cells with multiple source rows are also null and are counted in
    `refused_cells`.
    """
    cells = (
        filter_valid_months(category_inflows)
        .filter(col("category").isin(*categories))
        .groupBy("inflow_month", "category")
        .agg(F.max("net_inflow").alias("inflow"), (count("*") > 1).alias("refused"))
    )
    valid_inflow = when(~col("refused"), col("inflow"))
    pivot_columns = {
        f"{name.lower().replace(' ', '_')}_inflow": when(
            col("category") == name, valid_inflow
        )
        for name in categories
    }
    return cells.groupBy("inflow_month").agg(
        *alias_columns({name: F.max(cell) for name, cell in pivot_columns.items()}),
        count_if("refused").cast("int").alias("refused_cells"),
    )


def flag_sip_peak(monthly_sip_inflows: DataFrame) -> DataFrame:
    """Return monthly industry SIP inflows with `is_peak` set on every row at the all-time high."""
    inflows = filter_valid_months(monthly_sip_inflows).select(
        "inflow_month", "sip_inflow"
    )
    is_peak = col("sip_inflow") == inflows.agg(F.max("sip_inflow")).scalar()
    return inflows.withColumn("is_peak", coalesce(is_peak, lit(False)))


def label_milestones(
    folio_counts: DataFrame, milestones: Mapping[str, str]
) -> DataFrame:
    """Label folio counts by month, dropping null dates. `milestones` maps labels to yyyy-MM."""
    month = trunc("report_date", "month")
    label = _first_matching_label(
        {name: month == to_month(lit(period)) for name, period in milestones.items()}
    )
    valid_counts = folio_counts.filter(col("report_date").isNotNull())
    return valid_counts.select("report_date", "folio_count", label.alias("milestone"))


def label_market_regimes(
    observations: DataFrame, regimes: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Label each NAV with its market regime. `regimes` maps names to inclusive date ranges."""
    nav_date = col("nav_date")
    regime = _first_matching_label(
        {name: nav_date.between(*period) for name, period in regimes.items()}
    )
    return observations.select("amfi_code", "nav_date", "nav", regime.alias("regime"))


def aum_by_house_year(
    aum_reports: DataFrame, highlight: str | None = None
) -> DataFrame:
    """Compute average AUM per fund house and year, flagging one house as `highlighted`.

    `highlight` defaults to the house with the largest single reported AUM.
    """
    reports = aum_reports.dropna(subset=["fund_house", "aum_date", "aum_crore"])
    largest_house = (
        reports.orderBy(desc("aum_crore"), "fund_house").limit(1).select("fund_house")
    )
    highlighted_house = largest_house.scalar() if highlight is None else lit(highlight)
    return (
        reports.groupBy("fund_house", year("aum_date").alias("year"))
        .agg(avg("aum_crore").alias("avg_aum_crore"))
        .withColumn("highlighted", col("fund_house") == highlighted_house)
    )


def nav_panel(observations: DataFrame, codes: Sequence[int]) -> DataFrame:
    """Pivot NAVs to one row per date and one column per fund in `codes`, without forward fill."""
    selected_navs = observations.filter(col("amfi_code").isin(*codes))
    panel = (
        selected_navs.groupBy("nav_date")
        .pivot("amfi_code", sorted(set(codes)))
        .max("nav")
    )
    return panel.orderBy("nav_date")


def build_house_nav_panels(observations: DataFrame, funds: DataFrame) -> DataFrame:
    """Build an ascending `amfi_codes` array and an aligned `navs` array per fund house and date."""
    house_funds = funds.select("amfi_code", "fund_house").dropna()
    house_funds = house_funds.join(
        observations.select("amfi_code").distinct(), "amfi_code"
    )
    houses = house_funds.groupBy("fund_house").agg(
        sort_array(collect_list("amfi_code")).alias("amfi_codes")
    )
    slots = houses.select(
        "fund_house", posexplode("amfi_codes").alias("slot", "amfi_code")
    )
    indexed_navs = repartition_by_key(observations, "amfi_code").join(
        slots, "amfi_code"
    )
    daily_quotes = (
        repartition_by_key(
            indexed_navs, "fund_house", "nav_date", sized_like=observations
        )
        .groupBy("fund_house", "nav_date")
        .agg(sort_array(collect_list(struct("slot", "nav"))).alias("quotes"))
    )

    def build_null_padding(slot: Column, index: Column) -> Column:
        previous_slot = coalesce(get("quotes", index - 1)["slot"], lit(-1))
        return array_repeat(lit(None).cast("double"), slot - previous_slot - 1)

    # Null-padding the sorted quotes takes linear time; a lookup per slot would be quadratic.
    padded = transform(
        "quotes",
        lambda quote, index: concat(
            build_null_padding(quote["slot"], index), array(quote["nav"])
        ),
    )
    navs = concat(
        flatten(padded), build_null_padding(size("amfi_codes"), size("quotes"))
    )
    return join_group_aggregates(daily_quotes, houses, ["fund_house"]).select(
        "fund_house", "nav_date", "amfi_codes", navs.alias("navs")
    )
