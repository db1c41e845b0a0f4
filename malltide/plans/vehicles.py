"""Vehicle consolidation, catalogue matching, pricing and the vehicle fact.

Successful plate lookups give (make, model, build year, model year). Distinct
normalised vehicles form a pricing queue; each is matched to the price
catalogue by make alias, model-label tokens and model year, priced from the
catalogue's price entries, and finally joined back to every plate.

The catalogue is a fixed reference table (a few thousand rows), so it is
broadcast behind a row-count check and matching is a hash join on the brand
with the token test as the join condition: only candidate pairs leave the
join. Every per-vehicle choice (best tier, primary model, first year) is an
aggregation, so no vehicle's candidates are gathered in one place.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malltide.functions.periods import wall_time

from malltide.session import checkpointed

from malltide.functions.plates import compact_plate, valid_plate
from malltide.functions.values import parse_brl, parse_reference_month, title_case
from malltide.plans.plates import vehicle_detail_rows

DEFAULT_CONSOLIDATION_AT = datetime(2025, 6, 15, 11, 0, 0)
VEHICLE_KEY = ["ds_marca", "ds_modelo", "nr_ano_fabricacao", "nr_ano_modelo"]
PRICE_KEY = ["ds_marca", "ds_modelo", "nr_ano_modelo"]
PRICE_COLUMNS = [
    *PRICE_KEY, "ds_modelo_api", "nr_ano_modelo_api", "fl_busca_alternativa", "ds_modelo_original",
    "cd_fipe", "vl_fipe", "vl_fipe_numerico", "nr_mes_referencia", "nr_ano_referencia",
    "ds_combustivel", "ds_sigla_combustivel", "nr_tipo_veiculo",
]
VEHICLE_QUEUE_SCHEMA = ("ds_marca string, ds_modelo string, nr_ano_fabricacao int, "
                        "nr_ano_modelo int, ds_status string, ds_motivo_erro string, "
                        "dt_insercao timestamp_ntz")


def _norm(c: Column) -> Column:
    return F.upper(F.trim(c))


# ---------------------------------------------------------------- consolidation


def distinct_vehicles(details: DataFrame) -> DataFrame:
    """Distinct normalised (make, model, build year, model year); blanks and nulls dropped."""
    return (
        details.where(
            (F.trim("ds_marca") != "") & (F.trim("ds_modelo") != "")
            & F.col("nr_ano_fabricacao").isNotNull() & F.col("nr_ano_modelo").isNotNull()
        )
        .select(_norm(F.col("ds_marca")).alias("ds_marca"),
                _norm(F.col("ds_modelo")).alias("ds_modelo"),
                "nr_ano_fabricacao", "nr_ano_modelo")
        .distinct()
    )


def vehicle_consolidation(details: DataFrame, existing: DataFrame | None = None,
                          as_of: datetime = DEFAULT_CONSOLIDATION_AT) -> DataFrame:
    """New pricing-queue rows: vehicles whose key is not in ``existing`` yet."""
    vehicles = distinct_vehicles(details)
    if existing is not None:
        vehicles = vehicles.join(existing.select(*VEHICLE_KEY), VEHICLE_KEY, "left_anti")
    return vehicles.select(
        *VEHICLE_KEY,
        F.lit("N").alias("ds_status"),
        F.lit(None).cast("string").alias("ds_motivo_erro"),
        wall_time(as_of).alias("dt_insercao"),
    )


def consolidation_summary(details: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Vehicles read, unique, inserted and percent new for one consolidation run."""
    valid = (
        (F.trim("ds_marca") != "") & (F.trim("ds_modelo") != "")
        & F.col("nr_ano_fabricacao").isNotNull() & F.col("nr_ano_modelo").isNotNull()
    )
    keyed = details.select(
        _norm(F.col("ds_marca")).alias("ds_marca"), _norm(F.col("ds_modelo")).alias("ds_modelo"),
        "nr_ano_fabricacao", "nr_ano_modelo", F.coalesce(valid, F.lit(False)).alias("_valid"))
    if existing is not None:
        keyed = keyed.join(existing.select(*VEHICLE_KEY).distinct().withColumn("_known", F.lit(True)),
                           VEHICLE_KEY, "left")
    else:
        keyed = keyed.withColumn("_known", F.lit(None).cast("boolean"))
    per_key = keyed.groupBy(*VEHICLE_KEY, "_valid").agg(
        F.count(F.lit(1)).alias("_n"), F.max("_known").alias("_known"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).alias("n_read"),
        F.count(F.when(F.col("_valid"), 1)).alias("n_unique"),
        F.count(F.when(F.col("_valid") & F.col("_known").isNull(), 1)).alias("n_inserted"),
    ).select("*", F.when(F.col("n_unique") > 0, 100.0 * F.col("n_inserted") / F.col("n_unique"))
             .alias("pct_new"))


# ---------------------------------------------------------------- catalogue


def year_value(year_code: Column, year_label: Column) -> Column:
    """Model year of a catalogue year entry: code before '-', else the label's first word."""
    return F.when(year_code.contains("-"), F.split_part(year_code, F.lit("-"), F.lit(1))) \
        .otherwise(F.split_part(year_label, F.lit(" "), F.lit(1)))


def catalog_price_parse(catalog: DataFrame) -> DataFrame:
    """Every priced catalogue entry normalised: year, fuel code, price, reference month."""
    has_dash = F.col("year_code").contains("-")
    ano = year_value(F.col("year_code"), F.col("year_label")).try_cast("int")
    # The fuel code is everything after the first '-'.
    fuel = F.when(has_dash, F.regexp_extract(F.col("year_code"), r"^[^-]*-(.*)$", 1)) \
        .otherwise(F.lit("1"))
    mes, ano_ref = parse_reference_month(F.col("reference_month"))
    price = F.when(F.col("price_text").isNull(), F.lit(0).cast("decimal(15,2)")) \
        .otherwise(parse_brl(F.col("price_text")))
    return catalog.where(F.col("year_code").isNotNull()).select(
        "brand_code", "model_code", "year_code", ano.alias("ano"), fuel.alias("fuel_code"),
        price.alias("price"), mes.alias("mes"), ano_ref.alias("ano_ref"),
    )


def catalogue_match(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Match each (make, model, model year) to a catalogue model and year entry.

    Status S with the matched codes, I for an unknown make or model, E when no
    candidate model has the model year (or the make has no models).

    Plan: the distinct vehicle keys are checkpointed (cutting them off from the
    lookup pipeline that produced them); the catalogue's aliases, models and
    year entries are joined as their sizes suggest; the best candidate tier and the
    primary model come from windows over each vehicle's candidates, and one
    aggregate per vehicle picks the year entry.
    """
    from pyspark.sql import Window

    v = checkpointed(vehicles.select(*PRICE_KEY).distinct().withColumn(
        "_tokens", F.filter(F.split(F.col("ds_modelo"), " "), lambda t: t != "")))
    aliases = (
        catalog.select(F.explode("brand_aliases").alias("ds_marca"), "brand_code")
        .groupBy("ds_marca").agg(F.min("brand_code").alias("brand_code")))
    with_brand = v.join(aliases, "ds_marca", "left")
    models = (
        catalog.select("brand_code", "model_pos", "model_code", "model_label").distinct()
        .withColumn("_label", F.upper("model_label")))
    first_token = F.get(F.col("v._tokens"), 0)
    cands = with_brand.alias("v").join(
        models.alias("m"),
        (F.col("v.brand_code") == F.col("m.brand_code"))
        & F.coalesce(F.col("m._label").contains(first_token), F.lit(True)),
    ).select(
        *[F.col(f"v.{c}") for c in PRICE_KEY], F.col("v.brand_code"),
        "m.model_pos", "m.model_code", "m.model_label",
        F.forall(F.col("v._tokens"), lambda t: F.col("m._label").contains(t)).alias("_all"),
    )
    w = Window.partitionBy(*PRICE_KEY)
    tiered = cands.withColumn("_has_all", F.max("_all").over(w)) \
        .where(F.col("_all") | ~F.col("_has_all")) \
        .withColumn("_primary_pos", F.max("model_pos").over(w))
    years = (
        catalog.where(F.col("year_pos").isNotNull()).select(
            "brand_code", "model_code", "year_pos", "year_code", "year_label", "price_text",
            year_value(F.col("year_code"), F.col("year_label")).alias("_year")))
    y = years.alias("y")
    t = tiered.alias("t")
    with_years = t.join(
        y, (F.col("t.brand_code") == F.col("y.brand_code"))
        & (F.col("t.model_code") == F.col("y.model_code"))
        & (F.col("y._year") == F.col("t.nr_ano_modelo").cast("string")), "left"
    ).select("t.*", "y.year_pos", "y.year_code", parse_brl(F.col("y.price_text")).alias("_price"))
    is_primary = F.col("model_pos") == F.col("_primary_pos")
    per_vehicle = with_years.groupBy(*PRICE_KEY).agg(
        F.max(F.when(is_primary, F.struct("model_code", "model_label"))).alias("_primary"),
        # Primary first; otherwise the lowest catalogue position; then the first year entry.
        F.min(F.when(F.col("year_pos").isNotNull(), F.struct(
            (~is_primary).alias("alt"), "model_pos", "year_pos", "model_code", "model_label",
            "year_code"))).alias("_m"),
        # All entries of the model year, the used one among them: how sure is the match?
        F.size(F.collect_set(F.when(F.col("year_pos").isNotNull(), F.col("model_code")))).alias("_models"),
        F.min("_price").alias("_lowest"), F.max("_price").alias("_highest"),
    )
    first_years = (
        years.groupBy("brand_code", "model_code").agg(
            F.array_join(F.slice(F.array_sort(F.collect_list(F.struct("year_pos", "year_label"))),
                                 1, 10).getField("year_label"), ", ").alias("_years")))
    brand_models = (models.select("brand_code").distinct().withColumn("_has_models", F.lit(True)))
    out = (
        with_brand.join(brand_models, "brand_code", "left")
        .join(per_vehicle, PRICE_KEY, "left")
        .join(first_years.select(F.col("brand_code").alias("_pb"), F.col("model_code").alias("_pm"),
                                 "_years"),
              (F.col("brand_code") == F.col("_pb")) & (F.col("_primary.model_code") == F.col("_pm")),
              "left")
    )
    has_cand = F.col("_primary").isNotNull()
    matched = F.col("_m").isNotNull()
    alt = F.col("_m.alt")
    status = (
        F.when(F.col("brand_code").isNull(), F.lit("I"))
        .when(F.col("_has_models").isNull(), F.lit("E"))
        .when(~has_cand, F.lit("I"))
        .when(matched, F.lit("S"))
        .otherwise(F.lit("E"))
    )
    return out.select(
        *PRICE_KEY,
        status.alias("ds_status"),
        F.when(matched, F.col("brand_code")).alias("cd_marca_fipe"),
        F.when(matched, F.col("_m.model_code")).alias("cd_modelo_fipe"),
        F.when(matched, F.col("_m.model_label")).alias("ds_modelo_api"),
        F.when(matched, F.col("_m.year_code")).alias("cd_ano_combustivel"),
        F.when(matched, alt).alias("fl_busca_alternativa"),
        # Set whenever the primary model lacks the year, found elsewhere or not;
        # a primary model without year entries lists none: an empty text.
        F.when(has_cand & (~matched | alt), F.col("_primary.model_label")).alias("ds_modelo_original"),
        F.when(has_cand & (~matched | alt), F.coalesce(F.col("_years"), F.lit("")))
        .alias("ds_anos_disponiveis"),
        F.when(matched, F.col("_m.year_pos")).alias("_year_pos"),
        "_models", "_lowest", "_highest",
        F.when(F.col("brand_code").isNull(), F.lit("unmapped brand"))
        .when(F.col("_has_models").isNull(), F.lit("empty catalogue"))
        .when(~has_cand, F.lit("unmapped model"))
        .when(~matched, F.lit("no model year")).alias("_reason"),
    )


def vehicle_pricing(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Audited price rows for every matched vehicle whose catalogue entry has a price."""
    return priced_matches(catalogue_match(vehicles, catalog), catalog).select(*PRICE_COLUMNS)


def priced_matches(matches: DataFrame, catalog: DataFrame) -> DataFrame:
    """``vehicle_pricing`` from the result of ``catalogue_match``, with the codes and years of the match."""
    m = matches.where(F.col("ds_status") == "S")
    entries = (
        catalog.where(F.col("year_pos").isNotNull() & F.col("price_text").isNotNull()).select(
            F.col("brand_code").alias("cd_marca_fipe"), F.col("model_code").alias("cd_modelo_fipe"),
            F.col("year_pos").alias("_year_pos"), "year_label", "fipe_code", "price_text", "fuel",
            "reference_month"))
    priced = m.join(entries, ["cd_marca_fipe", "cd_modelo_fipe", "_year_pos"])
    mes, ano_ref = parse_reference_month(F.col("reference_month"))
    return priced.select(
        *PRICE_KEY,
        title_case(F.col("ds_modelo_api")).alias("ds_modelo_api"),
        F.split_part(F.col("cd_ano_combustivel"), F.lit("-"), F.lit(1)).try_cast("int")
        .alias("nr_ano_modelo_api"),
        "fl_busca_alternativa",
        title_case(F.col("ds_modelo_original")).alias("ds_modelo_original"),
        F.col("fipe_code").alias("cd_fipe"),
        F.col("price_text").alias("vl_fipe"),
        parse_brl(F.col("price_text")).alias("vl_fipe_numerico"),
        mes.alias("nr_mes_referencia"),
        ano_ref.alias("nr_ano_referencia"),
        F.col("fuel").alias("ds_combustivel"),
        F.substring("fuel", 1, 1).alias("ds_sigla_combustivel"),
        F.lit(1).alias("nr_tipo_veiculo"),
        "cd_marca_fipe", "cd_modelo_fipe", "cd_ano_combustivel", "ds_anos_disponiveis",
    )


def price_match_audit(matches: DataFrame, prices: DataFrame, details: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every price with the catalogue codes behind it and the range of prices it was chosen from.

    A wide range, or many models, marks a price that rests on a vague model name;
    n_placas says how many plates it concerns.
    """
    plates = details.groupBy(_norm(F.col("ds_marca")).alias("ds_marca"), _norm(F.col("ds_modelo")).alias("ds_modelo"),
                             "nr_ano_modelo").agg(F.count(F.lit(1)).alias("n_placas"))
    entries = catalog.select(F.col("brand_code").alias("cd_marca_fipe"), F.col("model_code").alias("cd_modelo_fipe"),
                             F.col("year_pos").alias("_year_pos"), F.col("auth_code").alias("cd_autenticacao"))
    priced = matches.join(prices.select(*PRICE_KEY, "vl_fipe_numerico"), PRICE_KEY)
    return priced.join(entries, ["cd_marca_fipe", "cd_modelo_fipe", "_year_pos"]).join(plates, PRICE_KEY, "left").select(
        *PRICE_KEY, "cd_marca_fipe", "cd_modelo_fipe", "cd_ano_combustivel", "fl_busca_alternativa", "ds_modelo_original",
        "ds_anos_disponiveis", "cd_autenticacao", "vl_fipe_numerico", F.col("_models").cast("bigint").alias("n_candidatos"),
        F.col("_lowest").alias("vl_minimo"), F.col("_highest").alias("vl_maximo"), F.coalesce("n_placas", F.lit(0)).alias("n_placas"))


def price_match_audit_at(spark, root) -> DataFrame:
    """Consolidate, match and price the vehicles of a folder's tables; returns the audit."""
    from malltide.sources.tables import Tables

    t = Tables(spark, root)
    details = checkpointed(vehicle_detail_rows(t.api_responses))
    matches = checkpointed(catalogue_match(vehicle_consolidation(details), t.vehicle_catalog))
    return price_match_audit(matches, priced_matches(matches, t.vehicle_catalog), details, t.vehicle_catalog)


def pricing_outcomes(vehicles: DataFrame, catalog: DataFrame) -> DataFrame:
    """Queue outcome per priced key: S priced, I unmapped make or model, E otherwise."""
    matches = checkpointed(catalogue_match(vehicles, catalog))
    return outcomes_of(matches, priced_matches(matches, catalog))


def outcomes_of(matches: DataFrame, prices: DataFrame) -> DataFrame:
    """``pricing_outcomes`` from matches and the price rows found for them."""
    priced = prices.select(*PRICE_KEY).withColumn("_priced", F.lit(True))
    j = matches.join(priced, PRICE_KEY, "left")
    status = F.when(F.col("_priced"), F.lit("S")).when(F.col("ds_status") == "I", F.lit("I")) \
        .otherwise(F.lit("E"))
    reason = F.when(F.col("_priced"), F.lit(None)) \
        .when(F.col("ds_status") == "S", F.lit("no price")).otherwise(F.col("_reason"))
    return j.select(*PRICE_KEY, status.alias("ds_status"), reason.cast("string").alias("ds_motivo_erro"))


def settle_vehicle_queue(queue: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Apply pricing outcomes to every queue row of the same (make, model, model year)."""
    o = outcomes.select(*PRICE_KEY, F.col("ds_status").alias("_s"),
                        F.col("ds_motivo_erro").alias("_r"))
    j = queue.join(o, PRICE_KEY, "left")
    return j.select(
        *VEHICLE_KEY,
        F.coalesce("_s", "ds_status").alias("ds_status"),
        F.when(F.col("_s").isNotNull(), F.col("_r")).otherwise(F.col("ds_motivo_erro"))
        .alias("ds_motivo_erro"),
        "dt_insercao",
    )


def vehicle_priority_batch(queue: DataFrame, n: int = 50) -> DataFrame:
    """Next ``n`` vehicles to price: in progress first, then retries, then new;
    newest insert first, key as the tie-break (a top-k, never a full sort)."""
    rank = F.when(F.col("ds_status") == "P", 0).when(F.col("ds_status") == "E", 1) \
        .when(F.col("ds_status") == "N", 2)
    return (
        queue.where(F.col("ds_status").isin("P", "E", "N"))
        .orderBy(rank, F.col("dt_insercao").desc_nulls_last(), *[F.col(k).asc() for k in VEHICLE_KEY])
        .limit(n)
    )


def claim_vehicles(queue: DataFrame, n: int = 50) -> DataFrame:
    """The whole vehicle queue with its priority batch marked in progress (P)."""
    # The batch holds at most n keys: broadcasting it is bounded by the parameter.
    batch = F.broadcast(vehicle_priority_batch(queue, n).select(*VEHICLE_KEY)
                        .withColumn("_claimed", F.lit(True)))
    j = queue.join(batch, VEHICLE_KEY, "left")
    return j.select(
        *VEHICLE_KEY,
        F.when(F.col("_claimed"), F.lit("P")).otherwise(F.col("ds_status")).alias("ds_status"),
        "ds_motivo_erro", "dt_insercao",
    )


# ---------------------------------------------------------------- fact


def vehicle_fact(details: DataFrame, prices: DataFrame) -> DataFrame:
    """Every enriched plate joined to every price row of its make, model and model year."""
    d = details.select(
        "ds_placa", "nr_ano_fabricacao", "ds_cor", "dt_coleta_api",
        _norm(F.col("ds_marca")).alias("_mk"), _norm(F.col("ds_modelo")).alias("_md"),
        F.col("nr_ano_modelo").alias("_yr"))
    p = prices.select(
        "ds_marca", "ds_modelo", "nr_ano_modelo", "ds_modelo_api", "cd_fipe",
        "vl_fipe_numerico", "nr_mes_referencia", "nr_ano_referencia", "fl_busca_alternativa",
        _norm(F.col("ds_marca")).alias("_mk"), _norm(F.col("ds_modelo")).alias("_md"),
        F.col("nr_ano_modelo").alias("_yr"))
    return d.join(p, ["_mk", "_md", "_yr"]).select(
        "ds_placa", "ds_marca", "ds_modelo", "nr_ano_modelo", "nr_ano_fabricacao", "ds_cor",
        "dt_coleta_api", "ds_modelo_api", "cd_fipe",
        F.col("vl_fipe_numerico").cast("decimal(10,2)").alias("vl_fipe_numerico"),
        "nr_mes_referencia", "nr_ano_referencia", "fl_busca_alternativa",
    )


def fact_stats(fact: DataFrame) -> DataFrame:
    """Rows and exact distinct plates, makes and models of the vehicle fact."""
    return fact.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("ds_placa").alias("n_plates"),
        F.countDistinct("ds_marca").alias("n_makes"),
        F.countDistinct("ds_modelo").alias("n_models"),
    )


def mall_visitor_vehicle_value(reads: DataFrame, fact: DataFrame) -> DataFrame:
    """Distinct visiting plates per mall and day and the mean catalogue value of the priced ones."""
    values = fact.groupBy(compact_plate(F.col("ds_placa")).alias("p")).agg(
        F.avg("vl_fipe_numerico").alias("value"))
    visits = (
        reads.select("id_shopping", F.to_date("dt_leitura").alias("dia"),
                     valid_plate(F.col("placa")).alias("p"))
        .where(F.col("p").isNotNull())
        .distinct()
    )
    return visits.join(values, "p", "left").groupBy("id_shopping", "dia").agg(
        F.count(F.lit(1)).alias("n_plates"),
        F.count("value").alias("n_priced"),
        F.avg(F.col("value").cast("double")).alias("avg_value"),
    )


# ---------------------------------------------------------------- jobs over a data folder


def _tables(spark, root):
    from malltide.sources.tables import Tables

    return Tables(spark, root)


def _queue_at(spark, root):
    return vehicle_consolidation(vehicle_detail_rows(_tables(spark, root).api_responses))


def vehicle_consolidation_rows_at(spark, root):
    return _queue_at(spark, root)


def catalogue_match_at(spark, root):
    t = _tables(spark, root)  # the matcher checkpoints its input keys
    return catalogue_match(_queue_at(spark, root), t.vehicle_catalog).drop("_year_pos", "_reason")


def catalog_price_parse_at(spark, root):
    return catalog_price_parse(_tables(spark, root).vehicle_catalog)


def vehicle_pricing_rows_at(spark, root):
    t = _tables(spark, root)
    return vehicle_pricing(_queue_at(spark, root), t.vehicle_catalog)


def vehicle_fact_rows_at(spark, root):
    t = _tables(spark, root)
    # Used twice (queue and fact join): cut its lineage once.
    details = checkpointed(vehicle_detail_rows(t.api_responses))
    return vehicle_fact(details, vehicle_pricing(vehicle_consolidation(details), t.vehicle_catalog))


def vehicle_fact_stats_at(spark, root):
    return fact_stats(vehicle_fact_rows_at(spark, root))


def mall_visitor_vehicle_value_at(spark, root):
    return mall_visitor_vehicle_value(_tables(spark, root).plate_reads,
                                      vehicle_fact_rows_at(spark, root))


# Reference SQL (DuckDB) for the catalogue price parse, compared with
# ``catalog_price_parse`` by the tests.
CATALOG_PRICE_PARSE_SQL = """
WITH c AS (
  SELECT *, string_split(lower(reference_month), ' de ') AS parts FROM vehicle_catalog
  WHERE year_code IS NOT NULL
)
SELECT brand_code, model_code, year_code,
  TRY_CAST(CASE WHEN contains(year_code, '-') THEN split_part(year_code, '-', 1)
                ELSE split_part(year_label, ' ', 1) END AS INTEGER) AS ano,
  CASE WHEN contains(year_code, '-') THEN substr(year_code, strpos(year_code, '-') + 1)
       ELSE '1' END AS fuel_code,
  CASE WHEN price_text IS NULL THEN CAST(0 AS DECIMAL(15,2))
       ELSE TRY_CAST(replace(replace(trim(replace(price_text, 'R$', '')), '.', ''), ',', '.')
                     AS DECIMAL(15,2)) END AS price,
  CASE WHEN len(parts) = 2 AND list_position(['janeiro', 'fevereiro', 'março', 'abril', 'maio',
         'junho', 'julho', 'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'],
         trim(parts[1])) > 0
       THEN list_position(['janeiro', 'fevereiro', 'março', 'abril', 'maio', 'junho', 'julho',
         'agosto', 'setembro', 'outubro', 'novembro', 'dezembro'], trim(parts[1])) END AS mes,
  CASE WHEN len(parts) = 2 THEN TRY_CAST(trim(parts[2]) AS INTEGER) END AS ano_ref
FROM c
"""
