"""Weather forecasts from landed weather-service documents.

Every document is validated as a whole (so one bad field never loads a
document partially); valid documents feed a current-conditions history (the
first forecast element of each fetch) and a 15-day forecast table refreshed
from the newest valid document per city. Validation reads the JSON as VARIANT
and checks each field's JSON type, with numeric text accepted where a number
is expected.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from malltide.functions.values import is_json_number, json_type
from malltide.operators.responses import answers_of
from malltide.sinks.tablestore import TableStore

# Fields each forecast element must carry, by kind.
ELEMENT_TEXT = ("date", "full_date", "weekday", "wind_speedy", "sunrise", "sunset", "moon_phase",
                "description", "condition")
ELEMENT_INT = ("max", "min", "humidity", "rain_probability")
ELEMENT_NUMBER = ("cloudiness", "rain")

WEATHER_COLUMNS = [
    "id_cidade", "nr_latitude", "nr_longitude", "nr_temperatura_atual", "nr_umidade_atual",
    "dt_previsao", "ds_data_formatada", "ds_data_completa", "ds_dia_semana", "nr_temp_maxima",
    "nr_temp_minima", "nr_umidade", "nr_nebulosidade", "nr_chuva_mm", "nr_prob_chuva",
    "ds_vento_velocidade", "ds_horario_nascer_sol", "ds_horario_por_sol", "ds_fase_lua",
    "ds_descricao_tempo", "ds_condicao_tempo", "dt_coleta_api",
]


def _is_text(doc: Column, path: str) -> Column:
    return json_type(doc, path) == "STRING"


def _is_number(doc: Column, path: str) -> Column:
    t = json_type(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    return is_json_number(t) | ((t == "STRING") & as_text.try_cast("double").isNotNull()
                                & as_text.rlike(r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"))


def _is_integer(doc: Column, path: str) -> Column:
    """Integer JSON value, digit text, or a number with a zero fraction."""
    t = json_type(doc, path)
    as_text = F.try_variant_get(doc, path, "string")
    as_double = F.try_variant_get(doc, path, "double")
    return (
        t.isin("BIGINT", "INT", "SMALLINT", "TINYINT")
        | ((t == "STRING") & as_text.rlike(r"^[+-]?[0-9]+$"))
        | (is_json_number(t) & (as_double == F.floor(as_double)))
    )


def _element_ok(e: Column) -> Column:
    checks = [_is_text(e, f"$.{f}") for f in ELEMENT_TEXT]
    checks += [_is_integer(e, f"$.{f}") for f in ELEMENT_INT]
    checks += [_is_number(e, f"$.{f}") for f in ELEMENT_NUMBER]
    ok = checks[0]
    for c in checks[1:]:
        ok = ok & c
    return F.coalesce(ok, F.lit(False))


def weather_documents(api: DataFrame) -> DataFrame:
    """Weather responses with a rejection reason, null when valid."""
    rows = answers_of(api, "weather")
    doc = F.try_parse_json("body")
    valid_key = F.coalesce(
        (json_type(doc, "$.valid_key") == "BOOLEAN") & F.try_variant_get(doc, "$.valid_key", "boolean"),
        F.lit(False))
    forecast = F.try_variant_get(doc, "$.results.forecast", "array<variant>")
    schema_ok = (
        F.coalesce(_is_text(doc, "$.results.city"), F.lit(False))
        & F.coalesce(_is_number(doc, "$.results.temp"), F.lit(False))
        & F.coalesce(_is_integer(doc, "$.results.humidity"), F.lit(False))
        & F.coalesce(json_type(doc, "$.results.forecast").startswith("ARRAY"), F.lit(False))
        & F.coalesce(F.forall(forecast, _element_ok), F.lit(False))
    )
    reason = (
        F.when(F.coalesce(F.col("http_status") != 200, F.lit(True)), F.lit("http"))
        .when(~F.coalesce(json_type(doc, "$").startswith("OBJECT"), F.lit(False)) | ~valid_key,
              F.lit("invalid_key"))
        .when(~schema_ok, F.lit("schema"))
    )
    return rows.select("response", "request_key", "requested_at", "body", reason.alias("reason"))


def rejects_of(docs: DataFrame) -> DataFrame:
    return docs.where(F.col("reason").isNotNull()) \
        .select("request_key", "requested_at", "reason").dropDuplicates(["request_key", "requested_at"])


def weather_rejects(api: DataFrame) -> DataFrame:
    return rejects_of(weather_documents(api))


def _coordinate(doc: Column, primary: str, fallback: str) -> Column:
    return F.coalesce(F.try_variant_get(doc, f"$.results.{primary}", "string"),
                      F.try_variant_get(doc, f"$.results.{fallback}", "string"))


def forecast_rows(docs: DataFrame, first_only: bool = False) -> DataFrame:
    """Flatten valid documents into one row per forecast element (or the first only); a document landed twice counts once."""
    doc = F.try_parse_json("body")
    base = docs.select(
        "response", "request_key", "requested_at", doc.alias("doc"),
        F.posexplode(F.try_variant_get(doc, "$.results.forecast", "array<variant>")).alias("pos", "e"))
    if first_only:
        base = base.where(F.col("pos") == 0)
    e = F.col("e")
    d = F.col("doc")

    def int_of(v, path):
        return F.try_variant_get(v, path, "double").try_cast("int")

    rows = base.select(
        "response", "pos", F.col("request_key").try_cast("int").alias("id_cidade"),
        _coordinate(d, "latitude", "lat").alias("nr_latitude"),
        _coordinate(d, "longitude", "lon").alias("nr_longitude"),
        F.try_variant_get(d, "$.results.temp", "double").alias("nr_temperatura_atual"),
        int_of(d, "$.results.humidity").alias("nr_umidade_atual"),
        F.try_to_date(F.try_variant_get(e, "$.full_date", "string"), "d/M/yyyy").alias("dt_previsao"),
        F.try_variant_get(e, "$.date", "string").alias("ds_data_formatada"),
        F.try_variant_get(e, "$.full_date", "string").alias("ds_data_completa"),
        F.try_variant_get(e, "$.weekday", "string").alias("ds_dia_semana"),
        int_of(e, "$.max").alias("nr_temp_maxima"),
        int_of(e, "$.min").alias("nr_temp_minima"),
        int_of(e, "$.humidity").alias("nr_umidade"),
        int_of(e, "$.cloudiness").alias("nr_nebulosidade"),
        F.try_variant_get(e, "$.rain", "double").alias("nr_chuva_mm"),
        int_of(e, "$.rain_probability").alias("nr_prob_chuva"),
        F.try_variant_get(e, "$.wind_speedy", "string").alias("ds_vento_velocidade"),
        F.try_variant_get(e, "$.sunrise", "string").alias("ds_horario_nascer_sol"),
        F.try_variant_get(e, "$.sunset", "string").alias("ds_horario_por_sol"),
        F.try_variant_get(e, "$.moon_phase", "string").alias("ds_fase_lua"),
        F.try_variant_get(e, "$.description", "string").alias("ds_descricao_tempo"),
        F.try_variant_get(e, "$.condition", "string").alias("ds_condicao_tempo"),
        F.col("requested_at").alias("dt_coleta_api"),
    )
    # An element whose full date is not a real date is dropped on its own.
    return rows.where(F.col("dt_previsao").isNotNull()).dropDuplicates(["response", "pos"]).drop("response", "pos")


def valid_documents(api: DataFrame) -> DataFrame:
    return weather_documents(api).where(F.col("reason").isNull())


def weather_history(api: DataFrame) -> DataFrame:
    """Current conditions: the first forecast element of every valid document."""
    return forecast_rows(valid_documents(api), first_only=True)


def forecast_of(valid: DataFrame) -> DataFrame:
    """Forecast rows of the newest valid document of each city."""
    newest = valid.groupBy("request_key").agg(F.max("requested_at").alias("requested_at"))
    return forecast_rows(valid.join(newest, ["request_key", "requested_at"], "left_semi"))


def weather_forecast(api: DataFrame) -> DataFrame:
    """The 15-day forecast from the newest valid document of each city."""
    return forecast_of(valid_documents(api))


# ---------------------------------------------------------------- job

HISTORY = "weather_history"
FORECAST = "weather_forecast"
REJECTS = "weather_rejects"


class AllDocumentsFailed(RuntimeError):
    pass


@dataclass
class WeatherResult:
    forecast: DataFrame
    history: DataFrame
    rejects: DataFrame


def run_weather_load(store: TableStore, api: DataFrame, as_of: datetime) -> WeatherResult:
    """Append history and rejects not stored yet, replace the forecast (kept when no new rows), land rejects.

    The run fails only when every document was rejected.
    """
    from malltide.session import checkpointed

    batch = as_of.strftime("%Y%m%d%H%M%S")
    # Validate every document once; rejects, history and forecast all read it.
    docs = checkpointed(weather_documents(api))
    store.append_new(REJECTS, rejects_of(docs), batch)
    counts = docs.agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("reason").isNull(), 1)).alias("n_valid")).collect()[0]
    if counts["n"] > 0 and counts["n_valid"] == 0:
        raise AllDocumentsFailed("every weather document was rejected")
    valid = docs.where(F.col("reason").isNull())
    store.append_new(HISTORY, forecast_rows(valid, first_only=True), batch, ["id_cidade", "dt_coleta_api"])
    # The forecast is replaced only when the run produced rows.
    store.replace_unless_empty(FORECAST, forecast_of(valid))
    forecast = store.read(FORECAST) if store.exists(FORECAST) else forecast_of(valid)
    return WeatherResult(forecast=forecast, history=store.read_appended(HISTORY),
                         rejects=store.read_appended(REJECTS))


# ---------------------------------------------------------------- jobs over a data folder

DEFAULT_WEATHER_AT = datetime(2025, 6, 15, 0, 0, 0)


def _api(spark, root):
    from malltide.sources.tables import Tables

    return Tables(spark, root).api_responses


def weather_load_at(spark, root):
    """Run the weather load in a fresh work folder; returns the committed forecast."""
    from malltide.session import work_dir

    store = TableStore(spark, work_dir(spark, "weather"))
    return run_weather_load(store, _api(spark, root), DEFAULT_WEATHER_AT).forecast \
        .select(*WEATHER_COLUMNS)


def weather_history_at(spark, root):
    return weather_history(_api(spark, root))


def weather_rejects_at(spark, root):
    return weather_rejects(_api(spark, root))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# What the weather queries return, as plain SQL over the landed responses
# (DuckDB JSON functions); tests compare each with the matching function above.


def _sql_text(j: str, path: str) -> str:
    return f"coalesce(json_type({j}, '{path}') = 'VARCHAR', false)"


def _sql_int(j: str, path: str) -> str:
    t, s = f"json_type({j}, '{path}')", f"json_extract_string({j}, '{path}')"
    return (f"coalesce({t} IN ('UBIGINT', 'BIGINT') OR ({t} = 'VARCHAR' AND "
            f"regexp_matches({s}, '^[+-]?[0-9]+$')) OR ({t} = 'DOUBLE' AND "
            f"TRY_CAST({s} AS DOUBLE) = floor(TRY_CAST({s} AS DOUBLE))), false)")


def _sql_number(j: str, path: str) -> str:
    t, s = f"json_type({j}, '{path}')", f"json_extract_string({j}, '{path}')"
    return (f"coalesce({t} IN ('UBIGINT', 'BIGINT', 'DOUBLE') OR ({t} = 'VARCHAR' AND "
            f"regexp_matches({s}, '^\\s*[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?\\s*$') "
            f"AND TRY_CAST({s} AS DOUBLE) IS NOT NULL), false)")


_ELEMENT_OK = " AND ".join(
    [_sql_text("e", f"$.{f}") for f in ELEMENT_TEXT]
    + [_sql_int("e", f"$.{f}") for f in ELEMENT_INT]
    + [_sql_number("e", f"$.{f}") for f in ELEMENT_NUMBER])

_CHECKED = f"""
docs AS (
  SELECT DISTINCT service, endpoint, request_key, attempt, page_offset, http_status, body,
                  request_params, requested_at
  FROM api_responses WHERE service = 'weather'
),
checked AS (
  SELECT request_key, requested_at, body,
    CASE
      WHEN http_status IS NULL OR http_status <> 200 THEN 'http'
      WHEN NOT coalesce(json_valid(body), false) OR coalesce(json_type(body), '') <> 'OBJECT'
           OR coalesce(json_type(body, '$.valid_key'), '') <> 'BOOLEAN'
           OR json_extract_string(body, '$.valid_key') <> 'true' THEN 'invalid_key'
      WHEN NOT ({_sql_text("body", "$.results.city")} AND {_sql_number("body", "$.results.temp")}
                AND {_sql_int("body", "$.results.humidity")}
                AND coalesce(json_type(body, '$.results.forecast') = 'ARRAY', false)
                AND coalesce(list_bool_and(list_transform(
                      json_extract(body, '$.results.forecast[*]'), lambda e: {_ELEMENT_OK})), true))
        THEN 'schema'
    END AS reason
  FROM docs
)
"""


def _sql_int_value(j: str, path: str) -> str:
    return f"CAST(trunc(TRY_CAST(json_extract_string({j}, '{path}') AS DOUBLE)) AS INTEGER)"


_ROW = f"""
  TRY_CAST(request_key AS INTEGER) AS id_cidade,
  coalesce(json_extract_string(body, '$.results.latitude'),
           json_extract_string(body, '$.results.lat')) AS nr_latitude,
  coalesce(json_extract_string(body, '$.results.longitude'),
           json_extract_string(body, '$.results.lon')) AS nr_longitude,
  TRY_CAST(json_extract_string(body, '$.results.temp') AS DOUBLE) AS nr_temperatura_atual,
  {_sql_int_value("body", "$.results.humidity")} AS nr_umidade_atual,
  CAST(try_strptime(json_extract_string(e, '$.full_date'), '%d/%m/%Y') AS DATE) AS dt_previsao,
  json_extract_string(e, '$.date') AS ds_data_formatada,
  json_extract_string(e, '$.full_date') AS ds_data_completa,
  json_extract_string(e, '$.weekday') AS ds_dia_semana,
  {_sql_int_value("e", "$.max")} AS nr_temp_maxima,
  {_sql_int_value("e", "$.min")} AS nr_temp_minima,
  {_sql_int_value("e", "$.humidity")} AS nr_umidade,
  {_sql_int_value("e", "$.cloudiness")} AS nr_nebulosidade,
  TRY_CAST(json_extract_string(e, '$.rain') AS DOUBLE) AS nr_chuva_mm,
  {_sql_int_value("e", "$.rain_probability")} AS nr_prob_chuva,
  json_extract_string(e, '$.wind_speedy') AS ds_vento_velocidade,
  json_extract_string(e, '$.sunrise') AS ds_horario_nascer_sol,
  json_extract_string(e, '$.sunset') AS ds_horario_por_sol,
  json_extract_string(e, '$.moon_phase') AS ds_fase_lua,
  json_extract_string(e, '$.description') AS ds_descricao_tempo,
  json_extract_string(e, '$.condition') AS ds_condicao_tempo,
  requested_at AS dt_coleta_api
"""

WEATHER_REJECTS_SQL = f"""
WITH {_CHECKED}
SELECT DISTINCT request_key, requested_at, reason FROM checked WHERE reason IS NOT NULL
"""

WEATHER_HISTORY_SQL = f"""
WITH {_CHECKED},
firsts AS (
  SELECT request_key, requested_at, body, json_extract(body, '$.results.forecast[0]') AS e
  FROM checked WHERE reason IS NULL
)
SELECT * FROM (SELECT {_ROW} FROM firsts) WHERE dt_previsao IS NOT NULL
"""

WEATHER_FORECAST_SQL = f"""
WITH {_CHECKED},
newest AS (
  SELECT * FROM checked WHERE reason IS NULL
  QUALIFY requested_at = max(requested_at) OVER (PARTITION BY request_key)
),
elements AS (
  SELECT request_key, requested_at, body, unnest(json_extract(body, '$.results.forecast[*]')) AS e
  FROM newest
)
SELECT * FROM (SELECT {_ROW} FROM elements) WHERE dt_previsao IS NOT NULL
"""
