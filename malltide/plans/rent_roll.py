"""Daily rent roll: leased, vacant and never-occupied units per mall.

The report is built as one lazy plan over every allow-listed mall:

* ``leased``  - units occupied in the reporting month M by a paying contract,
  with average monthly sales and per-account billing averages over the
  twelve-month window ending with M (status ``LOCADO``);
* ``vacant``  - units whose latest occupancy is before M, with their last
  tenant and the rate-card rents of their area band (``LOJA-VAGA``);
* ``shell``   - active units that never had an occupancy row
  (``LOJA-VAGA-SHELL``).

Facts are aggregated before they are joined (sales and billing per unit and
month), so the joins see at most units x months rows whatever the fact size,
and partial aggregation runs map-side before each shuffle. The small fixed
rate card is joined by broadcast behind a row-count check.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malltide.functions.periods import ReportingPeriod, reporting_period
from malltide.operators.joins import band_join

# Mall codes the rent roll may be run for.
ALLOWED_MALLS = ("PVT", "LGB", "SRN", "CMT", "VDA", "AUR")
DEFAULT_AS_OF = date(2025, 6, 15)

# Ledger accounts of each billing bucket. Buckets overlap on purpose: variable
# rent accounts also count as percentage rent.
AMM_ACCOUNTS = ("200102", "200105", "300106", "200117", "200139")
VARIABLE_RENT_ACCOUNTS = ("300104", "300105")
SERVICE_CHARGE_ACCOUNTS = ("200001", "200015")
PROMOTION_FUND_ACCOUNTS = ("300001", "300006")
PERCENTAGE_RENT_ACCOUNTS = ("3001001", "300102", "300104", "300105")
# The 81 ledger accounts that make up a tenant's total bill.
TOTAL_BILL_ACCOUNTS = (
    "200001", "200002", "200003", "200004", "200005", "200006", "200007", "200008", "200009",
    "200011", "200012", "200013", "200014", "200015", "200016", "200018", "200019", "200020",
    "200021", "200022", "200023", "200024", "200025", "200027", "200028", "200029", "200030",
    "200031", "200032", "200033", "200034", "200035", "200037", "200040", "200041", "200050",
    "200052", "200102", "200104", "200105", "200108", "200109", "200110", "200113", "200114",
    "200115", "200116", "200117", "200119", "200120", "200121", "200122", "200123", "200124",
    "200125", "200139", "200140", "200158", "200159", "200160", "200162", "300001", "300002",
    "300003", "300005", "300006", "300007", "300011", "300020", "300021", "300101", "300102",
    "300104", "300105", "300106", "300107", "400001", "400010", "600001", "600002", "600010",
)

UNIT_KEY = ["id_shopping", "id_contrato", "id_luc"]

REPORT_COLUMNS = [
    ("shopping", "string"), ("luc", "string"), ("abl", "double"), ("vitrine", "double"),
    ("lojista", "string"), ("segmento", "string"), ("atividade", "string"),
    ("contrato", "string"), ("vencimento", "string"), ("competencia", "string"),
    ("media_venda", "double"), ("venda_m2", "double"), ("amm", "double"), ("amm_m2", "double"),
    ("aluguel_variavel", "double"), ("condominio", "double"), ("condominio_m2", "double"),
    ("fundo_promocao", "double"), ("fundo_promocao_m2", "double"),
    ("faturamento_total", "double"), ("co_percentual", "double"), ("tipo_contrato", "string"),
    ("cdu_m2", "double"), ("status", "string"),
]


@dataclass(frozen=True)
class RentRollParams:
    """Run parameters: the run date and the malls to report on."""

    as_of: date = DEFAULT_AS_OF
    malls: tuple[str, ...] = field(default=ALLOWED_MALLS)

    def __post_init__(self):
        bad = [m for m in self.malls if m not in ALLOWED_MALLS]
        if bad:
            raise ValueError(f"mall codes outside the allow-list: {bad}")

    @property
    def period(self) -> ReportingPeriod:
        return reporting_period(self.as_of)


def display_unit(planta: Column, unit: Column) -> Column:
    """Unit label shown in reports: floor-plan id when present, else unit id, trimmed."""
    return F.trim(F.coalesce(planta, unit))


def month_label(yyyymm: Column) -> Column:
    """'YYYYMM' -> 'MM/YYYY'."""
    return F.concat_ws("/", F.substring(yyyymm, 5, 2), F.substring(yyyymm, 1, 4))


def per_area(amount: Column, area: Column) -> Column:
    """Amount per square metre rounded half-up to 2 places; 0 on zero area.

    Operands are narrowed first (keeping the amount's 13 fractional digits) so
    the decimal quotient keeps 19 fractional digits and the final rounding is
    exact.
    """
    ratio = F.try_divide(amount.cast("decimal(30,13)"), area.cast("decimal(14,2)"))
    return (
        F.when(area == 0, F.lit(0).cast("decimal(38,2)"))
        .otherwise(F.round(ratio, 2).cast("decimal(38,2)"))
    )


# ---------------------------------------------------------------- dimensions


def active_units(units: DataFrame, malls=ALLOWED_MALLS) -> DataFrame:
    """Units that count for the rent roll: active, not kiosks, not deactivated."""
    return units.where(
        (F.col("id_status") == "A")
        & F.col("ds_tipo_luc").isNotNull()
        & (F.col("ds_tipo_luc") != "QUIOSQUE")
        & F.col("dt_desativacao").isNull()
        & F.col("id_shopping").isin(list(malls))
    ).select(
        "id_shopping",
        "id_luc",
        display_unit(F.col("id_luc_planta"), F.col("id_luc")).alias("luc"),
        "ds_subtipo_luc",
        "ds_nivel",
        "qt_metragem",
        "vitrine",
    )


def contract_area(occupancy: DataFrame) -> DataFrame:
    """Leased area per (mall, contract, month) over every occupancy row."""
    return occupancy.groupBy("id_shopping", "id_contrato", "dt_competencia").agg(
        F.sum("qt_metragem").cast("decimal(22,2)").alias("area"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def occupancy_snapshot(units, contracts, occupancy, params: RentRollParams = RentRollParams()):
    """Paying occupancy of month M by active units and known contracts.

    One scan of month M: the contract's total area (every occupancy row of the
    contract in M, whatever its type) comes from a window over that month's
    rows before the paying rows are kept.
    """
    return occupied_units(units, contracts, occupancy, F.col("dt_competencia") == params.period.month, params.malls)


def occupied_units(units, contracts, occupancy, months: Column, malls) -> DataFrame:
    """``occupancy_snapshot`` of every month that the condition ``months`` holds for."""
    from pyspark.sql import Window

    month = occupancy.where(months & F.col("id_shopping").isin(list(malls))).select(
        "id_shopping", "id_contrato", "id_luc", "dt_competencia", "id_tipo", "ds_subtipo_luc", "qt_metragem")
    contract = Window.partitionBy("id_shopping", "id_contrato", "dt_competencia")
    occ = month.withColumn("abl", F.sum("qt_metragem").over(contract).cast("decimal(22,2)")) \
        .where(F.col("id_tipo") == "P")
    act = active_units(units, malls).select("id_shopping", "id_luc", "vitrine")
    con = (
        contracts.where(F.col("id_shopping").isin(list(malls)))
        .select("id_shopping", "id_contrato", "dt_fim_formal")
        .distinct()
    )
    return (
        occ.join(act, ["id_shopping", "id_luc"])
        .join(con, ["id_shopping", "id_contrato"])
        .select(
            "id_shopping",
            "id_contrato",
            "id_luc",
            "dt_competencia",
            "ds_subtipo_luc",
            "vitrine",
            F.date_format("dt_fim_formal", "dd/MM/yyyy").alias("vencimento"),
            "abl",
        )
        .distinct()
    )


# ---------------------------------------------------------------- sales


def monthly_sales(sales: DataFrame, params: RentRollParams = RentRollParams()) -> DataFrame:
    """Sales per unit and accounting month for sales dated in the window."""
    p = params.period
    return (
        sales.where(
            F.col("dt_venda").between(F.lit(p.start), F.lit(p.end))
            & F.col("id_shopping").isin(list(params.malls))
        )
        .groupBy(*UNIT_KEY, "dt_competencia")
        .agg(F.sum("vl_informado_lojista").cast("decimal(25,2)").alias("venda_total"))
    )


def avg_monthly_sales(sales: DataFrame, params: RentRollParams = RentRollParams()) -> DataFrame:
    """Average monthly sales per unit over the months that had sales."""
    return average_per_month(monthly_sales(sales, params))


def average_per_month(monthly: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Average of ``monthly_sales`` rows per unit, and per value of the columns ``by``."""
    total = F.sum("venda_total").cast("decimal(27,2)")
    months = F.count("dt_competencia")
    return monthly.groupBy(*by, *UNIT_KEY).agg(
        months.alias("qtd_competencias"),
        F.round(F.try_divide(total, months.cast("decimal(10,0)")), 2)
        .cast("decimal(38,2)")
        .alias("media_venda"),
    )


def sales_per_area(units, contracts, occupancy, sales, params: RentRollParams = RentRollParams()):
    """Average monthly sales per square metre of every unit leased in M."""
    snap = occupancy_snapshot(units, contracts, occupancy, params)
    avg = avg_monthly_sales(sales, params).select(*UNIT_KEY, "media_venda")
    return snap.join(avg, UNIT_KEY, "left").select(
        *UNIT_KEY,
        "abl",
        "media_venda",
        per_area(F.col("media_venda"), F.col("abl")).alias("venda_m2"),
    )


# ---------------------------------------------------------------- billing


def billing_by_account(billing: DataFrame, params: RentRollParams = RentRollParams()) -> DataFrame:
    """Billed amount per unit, accounting month and ledger account in the window."""
    p = params.period
    return (
        billing.where(
            F.col("dt_referencia").between(F.lit(p.start), F.lit(p.end))
            & F.col("id_shopping").isin(list(params.malls))
        )
        .groupBy(*UNIT_KEY, "dt_competencia", "id_conta")
        .agg(F.sum("vl_faturado").cast("decimal(25,2)").alias("faturamento"))
    )


def billed_months(by_account: DataFrame) -> DataFrame:
    """Distinct billed accounting months per unit, from ``billing_by_account``."""
    return by_account.groupBy(*UNIT_KEY).agg(
        F.countDistinct("dt_competencia").alias("qtd_competencias")
    )


def _bucket_sum(accounts, monthly: Column) -> Column:
    return F.sum(F.when(F.col("id_conta").isin(list(accounts)), monthly))


def _monthly_share() -> Column:
    # Narrow operands: decimal(25,2) / decimal(10,0) keeps 13 fractional digits.
    return F.col("faturamento") / F.col("qtd_competencias").cast("decimal(10,0)")


def _round2(c: Column) -> Column:
    return F.round(c, 2).cast("decimal(38,2)")


def _floor_zero(c: Column) -> Column:
    return F.coalesce(F.greatest(c, F.lit(0).cast("decimal(38,2)")), F.lit(0).cast("decimal(38,2)"))


def _billing_with_months(billing, params):
    return with_billed_months(billing_by_account(billing, params))


def with_billed_months(by_account: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``billing_by_account`` rows with their unit's billed-month count (per value of ``by``).

    The count is a window over the aggregated rows (a unit has a handful of
    months), so billing is scanned once and the later joins on the unit key
    reuse the window's partitioning.
    """
    from pyspark.sql import Window

    unit = Window.partitionBy(*by, *UNIT_KEY)
    return by_account.withColumn(
        "qtd_competencias", F.size(F.collect_set("dt_competencia").over(unit)).cast("bigint"))


def account_buckets(billing: DataFrame, params: RentRollParams = RentRollParams()) -> DataFrame:
    """Average monthly billing per unit in five overlapping account buckets."""
    share = _monthly_share()
    return _billing_with_months(billing, params).groupBy(*UNIT_KEY).agg(
        _round2(_bucket_sum(AMM_ACCOUNTS, share)).alias("amm"),
        _round2(_bucket_sum(VARIABLE_RENT_ACCOUNTS, share)).alias("aluguel_variavel"),
        _round2(_bucket_sum(SERVICE_CHARGE_ACCOUNTS, share)).alias("condominio"),
        _round2(_bucket_sum(PROMOTION_FUND_ACCOUNTS, share)).alias("fundo_promocao"),
        _floor_zero(_round2(_bucket_sum(PERCENTAGE_RENT_ACCOUNTS, share))).alias("co_percentual"),
    )


def total_billing(billing: DataFrame, params: RentRollParams = RentRollParams()) -> DataFrame:
    """Average monthly total bill per unit over the fixed total account set."""
    share = _monthly_share()
    return _billing_with_months(billing, params).groupBy(*UNIT_KEY).agg(
        _round2(_bucket_sum(TOTAL_BILL_ACCOUNTS, share)).alias("faturamento_total")
    )


# ---------------------------------------------------------------- report parts


def rent_roll_leased(units, contracts, occupancy, sales, billing,
                     params: RentRollParams = RentRollParams()) -> DataFrame:
    """Leased units of month M with sales and billing averages (status LOCADO)."""
    return leased_report(
        occupancy_snapshot(units, contracts, occupancy, params), units, contracts,
        avg_monthly_sales(sales, params), _billing_with_months(billing, params), params.malls)


def leased_report(snap, units, contracts, avg, billed, malls, by: tuple[str, ...] = ()) -> DataFrame:
    """The leased part of the rent roll from its aggregated inputs.

    ``snap``, ``avg`` and ``billed`` may hold several reports, told apart by the columns ``by``.
    """
    con = contracts.where(F.col("id_shopping").isin(list(malls))).select(
        "id_shopping", "id_contrato", "ds_nome_fantasia", "ds_atividade", "ds_tipo_contrato"
    )
    plan_ids = units.where(F.col("id_shopping").isin(list(malls))).select(
        "id_shopping", "id_luc", display_unit(F.col("id_luc_planta"), F.col("id_luc")).alias("luc")
    )
    share = _monthly_share()
    # Bills shrink to one row per unit before they are joined; the groups below may hold several units.
    totals = billed.groupBy(*by, *UNIT_KEY).agg(
        _bucket_sum(AMM_ACCOUNTS, share).alias("amm"),
        _bucket_sum(VARIABLE_RENT_ACCOUNTS, share).alias("aluguel_variavel"),
        _bucket_sum(SERVICE_CHARGE_ACCOUNTS, share).alias("condominio"),
        _bucket_sum(PROMOTION_FUND_ACCOUNTS, share).alias("fundo_promocao"),
        _bucket_sum(TOTAL_BILL_ACCOUNTS, share).alias("faturamento_total"),
        _bucket_sum(PERCENTAGE_RENT_ACCOUNTS, share).alias("co_percentual"),
    )
    joined = (
        snap.join(con, ["id_shopping", "id_contrato"])
        .join(totals, [*by, *UNIT_KEY])
        .join(avg.select(*by, *UNIT_KEY, "media_venda"), [*by, *UNIT_KEY], "left")
        .join(plan_ids, ["id_shopping", "id_luc"])
    )
    amm, cond, fpp = F.sum("amm"), F.sum("condominio"), F.sum("fundo_promocao")
    grouped = joined.groupBy(
        *by,
        F.col("id_shopping").alias("shopping"),
        "luc",
        "abl",
        "vitrine",
        F.col("ds_nome_fantasia").alias("lojista"),
        F.col("ds_subtipo_luc").alias("segmento"),
        F.col("ds_atividade").alias("atividade"),
        F.col("id_contrato").alias("contrato"),
        "vencimento",
        month_label(F.col("dt_competencia")).alias("competencia"),
        "media_venda",
        F.col("ds_tipo_contrato").alias("tipo_contrato"),
    ).agg(
        _round2(amm).alias("amm"),
        per_area(amm, F.col("abl")).alias("amm_m2"),
        _round2(F.sum("aluguel_variavel")).alias("aluguel_variavel"),
        _round2(cond).alias("condominio"),
        per_area(cond, F.col("abl")).alias("condominio_m2"),
        _round2(fpp).alias("fundo_promocao"),
        per_area(fpp, F.col("abl")).alias("fundo_promocao_m2"),
        _round2(F.sum("faturamento_total")).alias("faturamento_total"),
        _floor_zero(_round2(F.sum("co_percentual"))).alias("co_percentual"),
    )
    return grouped.select(
        *by,
        "shopping",
        "luc",
        F.col("abl").cast("decimal(22,2)").alias("abl"),
        "vitrine",
        "lojista",
        "segmento",
        "atividade",
        "contrato",
        "vencimento",
        "competencia",
        "media_venda",
        per_area(F.col("media_venda"), F.col("abl")).alias("venda_m2"),
        "amm",
        "amm_m2",
        "aluguel_variavel",
        "condominio",
        "condominio_m2",
        "fundo_promocao",
        "fundo_promocao_m2",
        "faturamento_total",
        "co_percentual",
        "tipo_contrato",
        F.lit(None).cast("decimal(38,2)").alias("cdu_m2"),
        F.lit("LOCADO").alias("status"),
    )


def counts_as_occupied() -> Column:
    """Whether an occupancy row makes its month one in which the unit had a tenant."""
    return (
        F.col("ds_tipo_luc").isNotNull() & (F.col("ds_tipo_luc") != "QUIOSQUE")
        & F.col("ds_subtipo_luc").isNotNull() & (F.col("ds_subtipo_luc") != "MALL")
    )


def last_occupancy(units, contracts, occupancy, params: RentRollParams = RentRollParams()):
    """Active units whose latest (non-kiosk, non-common-area) occupancy is before M.

    One scan: the latest eligible month per unit is a window maximum over the
    unit's occupancy rows, and the rows of that month (any type) are kept.
    """
    from pyspark.sql import Window

    m = params.period.month
    eligible = counts_as_occupied()
    unit = Window.partitionBy("id_shopping", "id_luc")
    occ = occupancy.where(F.col("id_shopping").isin(list(params.malls))).select(
        "id_shopping", "id_luc", "id_contrato", "dt_competencia",
        F.max(F.when(eligible, F.col("dt_competencia"))).over(unit).alias("_last"))
    last_rows = occ.where((F.col("dt_competencia") == F.col("_last")) & (F.col("_last") < m)) \
        .select("id_shopping", "id_luc", "dt_competencia", "id_contrato").distinct()
    return last_tenants(last_rows, units, contracts, params.malls)


def last_tenants(last_rows, units, contracts, malls, by: tuple[str, ...] = ()) -> DataFrame:
    """Unit and tenant details of last occupancies (mall, unit, month, contract, and ``by``)."""
    act = active_units(units, malls)
    con = contracts.select("id_shopping", "id_contrato", "ds_nome_fantasia").distinct()
    return (
        last_rows.join(act, ["id_shopping", "id_luc"])
        .join(con, ["id_shopping", "id_contrato"])
        .select(
            *by,
            F.col("id_shopping").alias("shopping"),
            "luc",
            F.col("qt_metragem").alias("abl"),
            "vitrine",
            F.col("ds_nome_fantasia").alias("lojista"),
            F.col("ds_subtipo_luc").alias("segmento"),
            F.col("ds_nivel").alias("piso"),
            F.col("id_contrato").alias("contrato"),
            month_label(F.col("dt_competencia")).alias("competencia"),
        )
        .distinct()
    )


def never_occupied(units, occupancy, malls=ALLOWED_MALLS) -> DataFrame:
    """Active units with no occupancy row at all, in any month or type."""
    # Distinct occupied keys shrink map-side before the anti join's shuffle.
    occupied = (
        occupancy.where(F.col("id_shopping").isin(list(malls)))
        .select("id_shopping", "id_luc")
        .distinct()
    )
    return active_units(units, malls).join(occupied, ["id_shopping", "id_luc"], "left_anti").select(
        F.col("id_shopping").alias("shopping"),
        "id_luc",
        "luc",
        F.col("qt_metragem").alias("abl"),
        "vitrine",
        F.col("ds_subtipo_luc").alias("segmento"),
        F.col("ds_nivel").alias("piso"),
    )


def vacant_unit_rates(units, rates, malls=ALLOWED_MALLS) -> DataFrame:
    """Rate-card rents for every active unit by mall, segment, floor and area band."""
    joined = band_join(
        active_units(units, malls),
        rates,
        [("id_shopping", "shopping"), ("ds_subtipo_luc", "categoria"), ("ds_nivel", "piso")],
        "qt_metragem",
        "abl_inicial",
        "abl_final",
    )
    return joined.select(
        "_left.id_shopping", "_left.id_luc", "_left.qt_metragem",
        "_band.abl_inicial", "_band.abl_final", "_band.amm_m2", "_band.cdu_m2",
    )


def _rated(df: DataFrame, rates: DataFrame, segment: str, floor: str, area: str) -> DataFrame:
    joined = band_join(
        df, rates, [("shopping", "shopping"), (segment, "categoria"), (floor, "piso")],
        area, "abl_inicial", "abl_final",
    )
    return joined.select("_left.*", "_band.amm_m2", "_band.cdu_m2")


def rent_roll_vacant(units, contracts, occupancy, rates, params: RentRollParams = RentRollParams()):
    """Vacant, once-occupied units with last tenant and band rents (LOJA-VAGA)."""
    return vacant_report(last_occupancy(units, contracts, occupancy, params), rates)


def vacant_report(last: DataFrame, rates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The vacant part of the rent roll from ``last_occupancy`` rows."""
    return (
        _rated(last, rates, "segmento", "piso", "abl")
        .groupBy(*by, "shopping", "luc", "lojista", "segmento", "contrato", "competencia",
                 "amm_m2", "cdu_m2")
        .agg(
            F.sum("abl").cast("decimal(22,2)").alias("abl"),
            F.sum("vitrine").cast("decimal(22,2)").alias("vitrine"),
        )
        .select(*by, "shopping", "luc", "abl", "vitrine", "lojista", "segmento", "contrato",
                "competencia", "amm_m2", "cdu_m2", F.lit("LOJA-VAGA").alias("status"))
    )


def rent_roll_shell(units, occupancy, rates, params: RentRollParams = RentRollParams()):
    """Never-occupied units with band rents (LOJA-VAGA-SHELL)."""
    return shell_report(never_occupied(units, occupancy, params.malls), rates)


def shell_report(shells: DataFrame, rates: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """The never-occupied part of the rent roll from ``never_occupied`` rows."""
    return (
        _rated(shells, rates, "segmento", "piso", "abl")
        .groupBy(*by, "shopping", "luc", "segmento", "amm_m2", "cdu_m2")
        .agg(
            F.sum("abl").cast("decimal(22,2)").alias("abl"),
            F.sum("vitrine").cast("decimal(22,2)").alias("vitrine"),
        )
        .select(*by, "shopping", "luc", "abl", "vitrine", "segmento", "amm_m2", "cdu_m2",
                F.lit("LOJA-VAGA-SHELL").alias("status"))
    )


def to_report(df: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """``df`` with the report's 24 columns after those in ``by``; columns it lacks are null."""
    present = set(df.columns)
    return df.select(*by, *[
        (F.col(name) if name in present else F.lit(None)).cast(kind).alias(name)
        for name, kind in REPORT_COLUMNS
    ])


def rent_roll(units, contracts, occupancy, sales, billing, rates,
              params: RentRollParams = RentRollParams()) -> DataFrame:
    """The 24-column rent roll: bag union of the leased, vacant and shell parts."""
    return (
        to_report(rent_roll_leased(units, contracts, occupancy, sales, billing, params))
        .unionByName(to_report(rent_roll_vacant(units, contracts, occupancy, rates, params)))
        .unionByName(to_report(rent_roll_shell(units, occupancy, rates, params)))
    )


# ---------------------------------------------------------------- diagnostics


def leased_units_unbilled(units, contracts, occupancy, sales, billing,
                          params: RentRollParams = RentRollParams()) -> DataFrame:
    """Units leased in M with no bill in the window: they drop out of the report."""
    snap = occupancy_snapshot(units, contracts, occupancy, params).select(*UNIT_KEY).distinct()
    billed = billed_months(billing_by_account(billing, params)).select(*UNIT_KEY)
    months = avg_monthly_sales(sales, params).select(*UNIT_KEY, "qtd_competencias")
    return (
        snap.join(billed, UNIT_KEY, "left_anti")
        .join(months, UNIT_KEY, "left")
        .select(*UNIT_KEY, F.coalesce("qtd_competencias", F.lit(0)).cast("bigint")
                .alias("n_sales_months"))
    )


def mall_vacancy_by_month(units, occupancy, malls=ALLOWED_MALLS) -> DataFrame:
    """Active area against area of units with a paying occupancy row, per mall and month."""
    act = active_units(units, malls)
    active_area = act.groupBy("id_shopping").agg(
        F.sum("qt_metragem").cast("decimal(22,2)").alias("active_area")
    )
    # One row per allow-listed mall and month: each distinct month is fanned out
    # to the handful of mall codes given as the parameter.
    mall_months = (
        occupancy.where(F.col("dt_competencia").isNotNull())
        .select("dt_competencia")
        .distinct()
        .select(F.explode(F.array(*[F.lit(m) for m in malls])).alias("id_shopping"),
                "dt_competencia")
    )
    paying = (
        occupancy.where((F.col("id_tipo") == "P") & F.col("id_shopping").isin(list(malls)))
        .select("id_shopping", "id_luc", "dt_competencia")
        .distinct()
    )
    occupied = (
        paying.join(act.select("id_shopping", "id_luc", "qt_metragem"), ["id_shopping", "id_luc"])
        .groupBy("id_shopping", "dt_competencia")
        .agg(F.sum("qt_metragem").alias("occupied_area"))
    )
    return (
        mall_months.join(active_area, "id_shopping", "left")
        .join(occupied, ["id_shopping", "dt_competencia"], "left")
        .select(
            "id_shopping",
            "dt_competencia",
            "active_area",
            F.coalesce("occupied_area", F.lit(0)).cast("decimal(22,2)").alias("occupied_area"),
            F.when(
                F.col("active_area").isNull() | (F.col("active_area") == 0), F.lit(None)
            ).otherwise(
                1 - F.coalesce("occupied_area", F.lit(0)).cast("double")
                / F.col("active_area").cast("double")
            ).alias("vacancy_share"),
        )
    )


def sales_billing_monthly(sales: DataFrame, billing: DataFrame) -> DataFrame:
    """Total sales and total billing per unit and accounting month, all history."""
    keys = [*UNIT_KEY, "dt_competencia"]
    s = sales.groupBy(*keys).agg(F.sum("vl_informado_lojista").cast("decimal(25,2)").alias("venda_total"))
    b = billing.groupBy(*keys).agg(F.sum("vl_faturado").cast("decimal(25,2)").alias("faturado_total"))
    # Null keys match each other here, so join with null-safe equality.
    joined = s.alias("s").join(
        b.alias("b"), [F.col(f"s.{k}").eqNullSafe(F.col(f"b.{k}")) for k in keys], "full"
    )
    return joined.select(
        *[F.coalesce(F.col(f"s.{k}"), F.col(f"b.{k}")).alias(k) for k in keys],
        "venda_total",
        "faturado_total",
    )


def occupancy_cost_ratio(sales: DataFrame, billing: DataFrame,
                         params: RentRollParams = RentRollParams()) -> DataFrame:
    """Billing over reported sales per tenant unit and accounting month of the window.

    The occupancy-cost ratio shows how much of a tenant's sales goes to the
    mall; rows are the accounting months M-11..M of allow-listed malls, and
    the ratio is null when the month has no positive sales.
    """
    p = params.period
    first = f"{p.start.year:04d}{p.start.month:02d}"
    keep = F.col("id_shopping").isin(list(params.malls)) & \
        F.col("dt_competencia").between(first, p.month)
    monthly = sales_billing_monthly(sales.where(keep), billing.where(keep))
    return monthly.select(
        "id_shopping", "id_contrato", "id_luc", "dt_competencia", "venda_total", "faturado_total",
        F.when(F.col("venda_total") > 0,
               F.col("faturado_total").cast("double") / F.col("venda_total").cast("double"))
        .alias("occupancy_cost_ratio"),
    )


def occupancy_cost_ratio_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return occupancy_cost_ratio(t.tenant_sales, t.billing_lines, params)


# ---------------------------------------------------------------- jobs over a data folder


def _tables(spark, root):
    from malltide.sources.tables import Tables

    return Tables(spark, root)


def active_units_at(spark, root, params: RentRollParams = RentRollParams()):
    return active_units(_tables(spark, root).mall_units, params.malls)


def contract_area_at(spark, root):
    return contract_area(_tables(spark, root).unit_occupancy)


def occupancy_snapshot_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return occupancy_snapshot(t.mall_units, t.lease_contracts, t.unit_occupancy, params)


def monthly_sales_at(spark, root, params: RentRollParams = RentRollParams()):
    return monthly_sales(_tables(spark, root).tenant_sales, params)


def avg_monthly_sales_at(spark, root, params: RentRollParams = RentRollParams()):
    return avg_monthly_sales(_tables(spark, root).tenant_sales, params)


def sales_per_area_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return sales_per_area(t.mall_units, t.lease_contracts, t.unit_occupancy, t.tenant_sales, params)


def billing_by_account_at(spark, root, params: RentRollParams = RentRollParams()):
    return billing_by_account(_tables(spark, root).billing_lines, params)


def billed_months_at(spark, root, params: RentRollParams = RentRollParams()):
    return billed_months(billing_by_account(_tables(spark, root).billing_lines, params))


def account_buckets_at(spark, root, params: RentRollParams = RentRollParams()):
    return account_buckets(_tables(spark, root).billing_lines, params)


def total_billing_at(spark, root, params: RentRollParams = RentRollParams()):
    return total_billing(_tables(spark, root).billing_lines, params)


def rent_roll_leased_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return rent_roll_leased(t.mall_units, t.lease_contracts, t.unit_occupancy, t.tenant_sales,
                            t.billing_lines, params)


def last_occupancy_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return last_occupancy(t.mall_units, t.lease_contracts, t.unit_occupancy, params)


def never_occupied_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return never_occupied(t.mall_units, t.unit_occupancy, params.malls)


def vacant_unit_rates_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return vacant_unit_rates(t.mall_units, t.rate_card, params.malls)


def rent_roll_vacant_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return rent_roll_vacant(t.mall_units, t.lease_contracts, t.unit_occupancy, t.rate_card, params)


def rent_roll_shell_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return rent_roll_shell(t.mall_units, t.unit_occupancy, t.rate_card, params)


def rent_roll_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return rent_roll(t.mall_units, t.lease_contracts, t.unit_occupancy, t.tenant_sales,
                     t.billing_lines, t.rate_card, params)


def leased_units_unbilled_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return leased_units_unbilled(t.mall_units, t.lease_contracts, t.unit_occupancy,
                                 t.tenant_sales, t.billing_lines, params)


def mall_vacancy_by_month_at(spark, root, params: RentRollParams = RentRollParams()):
    t = _tables(spark, root)
    return mall_vacancy_by_month(t.mall_units, t.unit_occupancy, params.malls)


def sales_billing_monthly_at(spark, root):
    t = _tables(spark, root)
    return sales_billing_monthly(t.tenant_sales, t.billing_lines)
