"""Incident star schema: a count fact table with date, location, service and type dimensions.

Location codes form a prefix hierarchy: a six-digit parish code starts with its four-digit canton
code, which starts with its two-digit province code.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monthloom.functions.dates import date_key
from monthloom.functions.keys import md5_key
from monthloom.functions.text import concat_sorted, normalize_name
from monthloom.operators.calendar import DaySpan, calendar
from monthloom.operators.ranking import mode_per_group
from monthloom.plans.incidents.cleaning import CountBy, counts_from_totals
from monthloom.plans.incidents.coverage import CoverageLimits
from monthloom.plans.population.sheets import POPULATION_YEARS
from monthloom.sources.scratch import materialize

CALENDAR = DaySpan(date(2023, 1, 1), date(2026, 12, 31))
MAX_SERVICES = 1_000

# Province code for territories outside any canton, and the name marker for a canton seat.
UNDELIMITED_PROVINCE = "90"
CANTON_SEAT = "CABECERA CANTONAL"

PROVINCE_COLUMNS = ("provincia_codigo", "provincia_nombre")
CANTON_COLUMNS = ("canton_codigo", "canton_nombre")
PARISH_COLUMNS = ("parroquia_codigo", "parroquia_nombre")
POPULATION_PREFIX = "poblacion_"
FACT_COLUMNS = (
    "emergencia_key",
    "fecha_key",
    "parroquia_codigo",
    "canton_codigo",
    "servicio_id",
    "tipo_emergencia_key",
    "fecha",
    "dataset_id",
    "source_period",
    "source_row_number",
    "cantidad",
)


@dataclass(frozen=True)
class StarSettings:
    """Scope of the star schema and panel. Changing these settings does not reprocess incidents."""

    calendar: DaySpan = CALENDAR
    population_years: range = POPULATION_YEARS
    coverage: CoverageLimits = CoverageLimits()
    # Each service becomes a panel column. A larger catalogue is rejected rather than truncated.
    max_services: int = MAX_SERVICES


def incident_fact(silver: DataFrame, *extra_columns: str) -> DataFrame:
    """Build the fact table from silver incidents, retaining ``extra_columns``.

    Keys are computed rather than looked up, so no dimension join can drop or duplicate an incident.
    """
    derived_columns = {
        "fecha_key": date_key("fecha"),
        "tipo_emergencia_key": _type_key(),
        "cantidad": F.lit(1),
    }
    return silver.withColumns(derived_columns).selectExpr(*FACT_COLUMNS, *extra_columns)


def dim_servicio(services: DataFrame) -> DataFrame:
    """Build the service dimension, with one row per responding service."""
    return services.select("servicio_id", "servicio_nombre", "servicio_slug")


def dim_tipo_emergencia(count_by: CountBy, services: DataFrame) -> DataFrame:
    """Build the type dimension: observed subtypes per known service, keyed as in the fact table."""
    types = count_by("servicio_id", "subtipo").join(services, "servicio_id")
    return types.select(
        _type_key().alias("tipo_emergencia_key"),
        "servicio_id",
        "servicio_nombre",
        "subtipo",
    )


def _type_key() -> Column:
    return md5_key("servicio_id", "subtipo")


def holiday_flags(holidays: DataFrame) -> DataFrame:
    """Flag each holiday and the days before and after it, and list the holiday names per date."""
    offset_days = holidays.selectExpr("*", "explode(array(-1, 0, 1)) AS days_after")
    holiday_name = F.expr("IF(days_after = 0, nombre_feriado, NULL)")
    return offset_days.groupBy(F.expr("date_add(fecha, days_after) AS fecha")).agg(
        F.expr("bool_or(days_after = 0) AS es_feriado"),
        concat_sorted(holiday_name, " / ").alias("nombre_feriado"),
        F.expr("bool_or(days_after = -1) AS es_vispera_feriado"),
        F.expr("bool_or(days_after = 1) AS es_post_feriado"),
    )


def dim_fecha(
    holidays: DataFrame, coverage: DataFrame, date_range: DaySpan = CALENDAR
) -> DataFrame:
    """Build the daily date dimension with holiday, adjacent-day and monthly coverage flags.

    Holidays outside ``date_range`` are ignored, even if adjacent to its first or last day.
    """
    days = calendar(holidays.sparkSession, date_range).selectExpr(
        "date_key AS fecha_key",
        "full_date AS fecha",
        "year AS anio",
        "quarter AS trimestre",
        "month AS mes",
        "month_name AS nombre_mes",
        "month_start AS inicio_mes",
        "day_of_month AS dia_mes",
        "day_of_week AS dia_semana",
        "day_name AS nombre_dia",
        "week_of_year AS semana_iso",
        "is_weekend AS es_fin_de_semana",
    )
    flags = holiday_flags(holidays.filter(date_range.covers("fecha")))
    monthly_coverage = coverage.selectExpr(
        "source_period AS inicio_mes",
        "cobertura_sospechosa AS mes_cobertura_sospechosa",
    )
    return (
        days.join(flags, "fecha", "left")
        .join(monthly_coverage, "inicio_mes", "left")
        .selectExpr(
            *days.columns, *flags.drop("fecha").columns, "mes_cobertura_sospechosa"
        )
        .fillna(False)
    )


def count_by_location(count_by: CountBy, *extra_columns: str) -> CountBy:
    """Materialize incident counts grouped by the ``dim_canton`` inputs and ``extra_columns``."""
    return counts_from_totals(
        materialize(
            count_by(
                *dict.fromkeys([*CANTON_COLUMNS, *PROVINCE_COLUMNS, *extra_columns])
            )
        )
    )


def dim_canton(
    count_by: CountBy, population: DataFrame, years: range = POPULATION_YEARS
) -> DataFrame:
    """Build names, flags and yearly population for each canton with incidents or official figures.

    Codes are reliable but names are not, so each code gets its most frequent spelling.
    """
    cantons = mode_per_group(
        count_by(*CANTON_COLUMNS), *CANTON_COLUMNS, "n_emergencias"
    )
    provinces = mode_per_group(
        count_by(*PROVINCE_COLUMNS), *PROVINCE_COLUMNS, "n_emergencias"
    )
    columns_by_year = {year: f"{POPULATION_PREFIX}{year}" for year in years}
    pivoted_population = population.groupBy("canton_codigo").agg(
        F.expr("max(canton_nombre_oficial) AS canton_nombre_oficial"),
        *(
            F.expr(f"max(poblacion) FILTER (WHERE anio = {year}) AS {column}")
            for year, column in columns_by_year.items()
        ),
    )
    return (
        cantons.withColumn("observed", F.lit(True))
        .join(pivoted_population, "canton_codigo", "full")
        .withColumns(
            {
                "provincia_codigo": F.expr("left(canton_codigo, 2)"),
                "canton_nombre": F.coalesce(
                    "canton_nombre", normalize_name("canton_nombre_oficial")
                ),
            }
        )
        .join(provinces, "provincia_codigo", "left")
        .selectExpr(
            "canton_codigo",
            "canton_nombre",
            "canton_nombre_oficial",
            "provincia_codigo",
            "provincia_nombre",
            f"provincia_codigo = '{UNDELIMITED_PROVINCE}' AS es_zona_no_delimitada",
            "observed IS NOT NULL AS tiene_emergencias",
            *columns_by_year.values(),
        )
    )


def population_columns(locations: DataFrame) -> list[str]:
    """Return the names of the yearly population columns."""
    return [
        column for column in locations.columns if column.startswith(POPULATION_PREFIX)
    ]


def population_for_year(year: str, locations: DataFrame) -> Column:
    """Select the population column for the SQL expression ``year``, or null if there is none."""
    columns = population_columns(locations)
    cases = " ".join(
        f"WHEN {name.removeprefix(POPULATION_PREFIX)} THEN {name}" for name in columns
    )
    return F.expr(f"CASE {year} {cases} END")


def dim_parroquia(count_by: CountBy, cantons: DataFrame) -> DataFrame:
    """Build one row per parish with incidents, with its most frequent name and canton details."""
    return (
        mode_per_group(count_by(*PARISH_COLUMNS), *PARISH_COLUMNS, "n_emergencias")
        .withColumn("canton_codigo", F.expr("left(parroquia_codigo, 4)"))
        .join(cantons, "canton_codigo", "left")
        .selectExpr(
            "parroquia_codigo",
            "parroquia_nombre",
            "canton_codigo",
            "canton_nombre",
            "left(parroquia_codigo, 2) AS provincia_codigo",
            "provincia_nombre",
            f"contains(parroquia_nombre, '{CANTON_SEAT}') AS es_cabecera_cantonal",
        )
    )
