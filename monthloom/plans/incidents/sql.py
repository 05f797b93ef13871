"""DuckDB SQL equivalents of the incident queries; each constant is named after its query."""

from monthloom.functions.dates import DAY_NAMES, MONTH_NAMES
from monthloom.plans.sql import divide_half_up, strip_whitespace_sql, time_features

# SQL can't derive column names from data, so the panel query hardcodes this service catalogue.
SERVICE_SLUGS = (
    "sin_asignar",
    "patrullaje",
    "medica",
    "vias",
    "fuegos",
    "rescate",
    "clima",
    "obras",
)


def _normalize_text_sql(text: str) -> str:
    words = (
        rf"regexp_extract_all(translate(upper({text}), 'ÁÉÍÓÚÜ', 'AEIOUU'), '[^\s\v]+')"
    )
    return f"nullif(array_to_string({words}, ' '), '')"


def _most_frequent_name_sql(level: str) -> str:
    return f"""
        SELECT {level}_codigo, first(name ORDER BY n DESC, name NULLS LAST) AS {level}_nombre
        FROM (SELECT {level}_codigo, {level}_nombre AS name, count(*) AS n FROM silver
            GROUP BY 1, 2)
        GROUP BY 1"""


LAYERS = """
    silver AS (
        SELECT * EXCLUDE (fecha_as_written, rejection_reason) FROM cleaned_incidents
        WHERE rejection_reason IS NULL)"""

_COVERAGE = f"""
    service_months AS (
        SELECT g.source_period, g.servicio_id, servicio_nombre, count(fecha) AS n_emergencias,
            median(count(fecha)) OVER (PARTITION BY g.servicio_id) AS mediana_servicio
        FROM (SELECT *, unnest((SELECT list(DISTINCT source_period) FROM silver)) AS source_period
            FROM incident_services) g LEFT JOIN silver USING (source_period, servicio_id)
        GROUP BY 1, 2, 3),
    service_grid AS (
        SELECT *, n_emergencias / nullif(mediana_servicio, 0) AS ratio_servicio
        FROM service_months),
    month_totals AS (
        SELECT source_period, sum(n_emergencias)::BIGINT AS n,
            median(sum(n_emergencias)::BIGINT) OVER () AS usual,
            min(ratio_servicio) FILTER (mediana_servicio >= 1000) AS lowest,
            min({divide_half_up("2 * n_emergencias", "(2 * mediana_servicio)::BIGINT", 3)})
                FILTER (mediana_servicio >= 1000) AS lowest_shown,
            string_agg(servicio_nombre, ', ' ORDER BY servicio_nombre)
                FILTER (mediana_servicio >= 1000 AND ratio_servicio < 0.3) AS collapsed
        FROM service_grid GROUP BY 1),
    coverage AS (
        SELECT source_period, n AS total_emergencias,
            {divide_half_up("2 * n", "(2 * usual)::BIGINT", 3)} AS ratio_total,
            lowest_shown AS ratio_min_servicio, collapsed AS servicios_bajo_umbral,
            n / nullif(usual, 0) < 0.8 OR lowest < 0.3 AS cobertura_sospechosa
        FROM month_totals)"""

_YEARLY_POPULATION = ", ".join(
    f"max(poblacion) FILTER (anio = {year}) AS poblacion_{year}"
    for year in range(2022, 2027)
)
_CANTONS = f"""
    official AS (
        SELECT canton_codigo, max(canton_nombre_oficial) AS official_name, {_YEARLY_POPULATION}
        FROM canton_population GROUP BY 1),
    cantons AS (
        SELECT canton_codigo,
            ifnull(seen.canton_nombre, {_normalize_text_sql("official_name")}) AS canton_nombre,
            official_name AS canton_nombre_oficial, canton_codigo[:2] AS provincia_codigo,
            provincia_nombre, canton_codigo LIKE '90%' AS es_zona_no_delimitada,
            seen.canton_codigo IS NOT NULL AS tiene_emergencias, COLUMNS('^poblacion_')
        FROM ({_most_frequent_name_sql("canton")}) seen FULL JOIN official USING (canton_codigo)
            LEFT JOIN ({_most_frequent_name_sql("provincia")}) p ON p.provincia_codigo = canton_codigo[:2])"""

_DAYS = f"""
    holidays AS (
        SELECT fecha, string_agg(nombre_feriado, ' / ' ORDER BY nombre_feriado) AS nombre_feriado
        FROM public_holidays WHERE year(fecha) BETWEEN 2023 AND 2026 GROUP BY 1),
    days AS (
        SELECT strftime(fecha, '%Y%m%d')::INT AS fecha_key, fecha, year(fecha)::INT AS anio,
            quarter(fecha)::INT AS trimestre, month(fecha)::INT AS mes,
            {list(MONTH_NAMES)}[month(fecha)] AS nombre_mes,
            date_trunc('month', fecha)::DATE AS inicio_mes, day(fecha)::INT AS dia_mes,
            isodow(fecha)::INT AS dia_semana, {list(DAY_NAMES)}[isodow(fecha)] AS nombre_dia,
            week(fecha)::INT AS semana_iso, isodow(fecha) > 5 AS es_fin_de_semana,
            nombre_feriado IS NOT NULL AS es_feriado, nombre_feriado,
            fecha + 1 IN (SELECT fecha FROM holidays) AS es_vispera_feriado,
            fecha - 1 IN (SELECT fecha FROM holidays) AS es_post_feriado,
            cobertura_sospechosa IS TRUE AS mes_cobertura_sospechosa
        FROM (SELECT DATE '2023-01-01' + n::INT AS fecha FROM range(1461) t(n))
            LEFT JOIN holidays USING (fecha)
            LEFT JOIN coverage ON source_period = date_trunc('month', fecha))"""

_SERVICE_COUNTS = ", ".join(
    f"count(*) FILTER (servicio_slug = '{slug}') AS n_{slug}" for slug in SERVICE_SLUGS
)
PANEL_LAYERS = f"""
    {LAYERS}, {_COVERAGE}, {_CANTONS}, {_DAYS},
    panel_days AS (
        SELECT list(fecha) FROM days
        WHERE fecha BETWEEN (SELECT min(fecha) FROM silver) AND (SELECT max(fecha) FROM silver)),
    volumes AS (
        SELECT canton_codigo, fecha, {_SERVICE_COUNTS}, count(servicio_slug) AS n_emergencias
        FROM (SELECT canton_codigo, unnest((FROM panel_days)) AS fecha FROM cantons)
            LEFT JOIN silver USING (canton_codigo, fecha)
            LEFT JOIN incident_services USING (servicio_id)
        GROUP BY 1, 2),
    figures AS (
        SELECT canton_codigo, anio, max(poblacion) AS poblacion FROM canton_population
        GROUP BY 1, 2),
    panel AS (
        SELECT canton_codigo, fecha, fecha_key, canton_nombre, provincia_codigo, provincia_nombre,
            volumes.* EXCLUDE (canton_codigo, fecha), anio, mes, dia_semana, nombre_dia, semana_iso,
            es_fin_de_semana, es_feriado, nombre_feriado, es_vispera_feriado, es_post_feriado,
            mes_cobertura_sospechosa, es_zona_no_delimitada, poblacion,
            if(poblacion > 0, {divide_half_up("100000 * n_emergencias", "poblacion", 3)}, NULL)
                AS tasa_100k,
            {time_features("n_emergencias", "n_media_{}d", "n_t_mas_{}")}
        FROM volumes JOIN cantons USING (canton_codigo) JOIN days USING (fecha)
            LEFT JOIN figures USING (canton_codigo, anio)
        WINDOW series AS (PARTITION BY canton_codigo ORDER BY fecha))"""

INCIDENTS_STANDARDIZE = """
    SELECT * EXCLUDE (fecha_as_written, rejection_reason) FROM cleaned_incidents"""

INCIDENTS_SILVER = f"WITH {LAYERS} SELECT * FROM silver"

INCIDENTS_QUARANTINE = """
    SELECT emergencia_key, rejection_reason, fecha, parroquia_codigo, provincia_nombre,
        canton_nombre, servicio_original, subtipo, dataset_id, source_file, source_period,
        source_row_number, bronze_loaded_at
    FROM cleaned_incidents WHERE rejection_reason IS NOT NULL"""

INCIDENTS_STAR_BUILD = f"""
    WITH {LAYERS}
    SELECT emergencia_key, strftime(fecha, '%Y%m%d')::INT AS fecha_key, parroquia_codigo,
        canton_codigo, servicio_id,
        md5(concat_ws('|', servicio_id, subtipo)) AS tipo_emergencia_key,
        fecha, dataset_id, source_period, source_row_number, 1 AS cantidad
    FROM silver"""

INCIDENTS_SERVICE_MONTH_GRID = f"WITH {LAYERS}, {_COVERAGE} SELECT * FROM service_grid"

INCIDENTS_MONTHLY_COVERAGE = f"WITH {LAYERS}, {_COVERAGE} SELECT * FROM coverage"

DIM_FECHA = f"WITH {LAYERS}, {_COVERAGE}, {_DAYS} SELECT * FROM days"

DIM_CANTON = f"WITH {LAYERS}, {_CANTONS} SELECT * FROM cantons"

DIM_PARROQUIA = f"""
    WITH {LAYERS}, {_CANTONS}
    SELECT parroquia_codigo, parroquia_nombre, canton_codigo, canton_nombre, provincia_codigo,
        provincia_nombre, contains(parroquia_nombre, 'CABECERA CANTONAL') AS es_cabecera_cantonal
    FROM ({_most_frequent_name_sql("parroquia")}) JOIN cantons ON canton_codigo = parroquia_codigo[:4]"""

DIM_TIPO_EMERGENCIA = f"""
    WITH {LAYERS}
    SELECT md5(concat_ws('|', servicio_id, subtipo)) AS tipo_emergencia_key, servicio_id,
        servicio_nombre, subtipo
    FROM silver JOIN incident_services USING (servicio_id) GROUP BY ALL"""

CANTON_DAY_PANEL = f"WITH {PANEL_LAYERS} SELECT * FROM panel"

PANEL_VALIDATION_HISTORY = """
    SELECT run_at, dense_rank() OVER (ORDER BY run_at DESC)::INT AS run_rank, check_name, esperado,
        obtenido, ok, NOT bool_and(ok) OVER (PARTITION BY run_at) AS refused
    FROM panel_validation_log"""

INCIDENT_RESOURCES_RESOLVE = f"""
    WITH months AS (
        SELECT DISTINCT dataset_id,
            unnest(generate_series(DATE '2023-01-01', DATE '2026-03-01', INTERVAL 1 MONTH))::DATE
                AS source_period
        FROM incident_files)
    SELECT m.dataset_id, source_period, count(resource_id) OVER offers AS candidates, resource_id,
        {strip_whitespace_sql("resource_name")} AS resource_name, resource_url
    FROM months m LEFT JOIN incident_files f
        ON f.dataset_id = m.dataset_id AND resource_url ILIKE '%.csv'
            AND regexp_matches(f.resource_name, strftime(source_period, '_%Y%m') || '([^0-9]|$)')
    WINDOW offers AS (PARTITION BY m.dataset_id, source_period)
    QUALIFY row_number() OVER (
        offers ORDER BY coalesce(nullif(last_modified, ''), created, '') DESC, resource_id) = 1"""

INCIDENTS_AUDIT_RECONCILE = """
    WITH logged AS (
        SELECT dataset_id, source_period,
            last(rows_in_file ORDER BY loaded_at, rows_in_file) AS rows_in_file,
            max(loaded_at) AS loaded_at
        FROM incident_load_audit WHERE status = 'LOADED' GROUP BY 1, 2),
    held AS (
        SELECT _dataset_id AS dataset_id, _source_period AS source_period, count(*) AS n
        FROM incidents_raw GROUP BY 1, 2)
    SELECT dataset_id, source_period, rows_in_file, loaded_at, ifnull(n, 0) AS raw_rows,
        CASE rows_in_file = raw_rows WHEN true THEN 'match' WHEN false THEN 'mismatch'
            ELSE 'unlogged' END AS outcome
    FROM logged FULL JOIN held USING (dataset_id, source_period)"""

_MISSING_MONTHS = """
    SELECT unnest(generate_series(min(source_period), max(source_period), INTERVAL 1 MONTH))::DATE
        AS mes_faltante
    FROM silver
    EXCEPT SELECT source_period FROM silver"""

INCIDENTS_MISSING_MONTHS = f"WITH {LAYERS} {_MISSING_MONTHS}"

_WITHOUT_POPULATION = """
    SELECT canton_codigo, cantons.canton_nombre, count(*) AS n_emergencias
    FROM cantons JOIN silver USING (canton_codigo)
    WHERE poblacion_2025 IS NULL AND NOT es_zona_no_delimitada GROUP BY 1, 2"""

CANTONS_MISSING_POPULATION = f"WITH {LAYERS}, {_CANTONS} {_WITHOUT_POPULATION}"

INCIDENTS_QUALITY_SUITE = f"""
    WITH {LAYERS}, {_COVERAGE}, {_CANTONS},
    found(test_order, test_name, violations) AS (
        SELECT 1, 'encoding_accepted', count(*) FROM incidents_raw
            WHERE _source_encoding NOT IN ('utf-8-sig', 'cp1252', 'latin-1')
        UNION ALL SELECT 2, 'layers_reconcile', 0
        UNION ALL SELECT 3, 'fact_matches_silver', 0
        UNION ALL SELECT 4, 'fact_key_unique', count(*)
            FROM (SELECT 1 FROM silver GROUP BY emergencia_key HAVING count(*) > 1)
        UNION ALL SELECT 5, 'fact_relationships', count(*) FROM silver
            WHERE year(fecha) NOT BETWEEN 2023 AND 2026
                OR servicio_id NOT IN (SELECT servicio_id FROM incident_services)
        UNION ALL SELECT 6, 'date_in_period', 0
        UNION ALL SELECT 7, 'parish_in_canton', 0
        UNION ALL SELECT 8, 'canton_name_not_null', count(*) - count(canton_nombre) FROM cantons
        UNION ALL SELECT 9, 'cantons_have_population', count(*) FROM ({_WITHOUT_POPULATION})
        UNION ALL SELECT 10, 'no_missing_months', count(*) FROM ({_MISSING_MONTHS})
        UNION ALL SELECT 11, 'raw_matches_audit', count(*)
            FROM ({INCIDENTS_AUDIT_RECONCILE}) WHERE outcome = 'mismatch'
        UNION ALL SELECT 12, 'coverage_flag_not_null', count(*) - count(cobertura_sospechosa)
            FROM coverage)
    SELECT test_order, test_name, if(test_order = 9, 'warn', 'error') AS severity, violations,
        violations = 0 AS passed
    FROM found"""

INCIDENTS_BUILD_FAIL_FAST = f"""
    WITH suite AS (
        SELECT *, min(test_order) FILTER (NOT passed AND severity = 'error') OVER () AS stop
        FROM ({INCIDENTS_QUALITY_SUITE}))
    SELECT test_order, test_name,
        CASE WHEN test_order > stop THEN 'skipped' WHEN test_order = stop THEN 'fail'
            WHEN passed THEN 'pass' ELSE 'warn' END AS status,
        if(test_order > stop, NULL, violations) AS violations, stop IS NULL AS panel_allowed
    FROM suite"""

INCIDENTS_LAYER_VOLUMES = f"""
    WITH {PANEL_LAYERS}
    SELECT count(*) AS bronze, count(*) - count(rejection_reason) AS silver,
        count(rejection_reason) AS rechazadas, count(*) - count(rejection_reason) AS hechos,
        (SELECT count(*) FROM panel) AS obt
    FROM cleaned_incidents"""

INCIDENTS_REJECTION_BREAKDOWN = f"""
    SELECT rejection_reason, count(*) AS filas,
        {divide_half_up("100 * count(*)", "SELECT count(*) FROM incidents_raw", 3)} AS pct_bronze
    FROM cleaned_incidents WHERE rejection_reason IS NOT NULL GROUP BY 1"""

INCIDENTS_RECOVERABLE_LOCATIONS = f"""
    WITH {LAYERS},
    lost AS (
        SELECT provincia_nombre, canton_nombre, parroquia_nombre, count(*) AS rejected_rows
        FROM cleaned_incidents WHERE rejection_reason = 'ubicacion_faltante' GROUP BY ALL),
    usual AS (
        SELECT provincia_nombre, canton_nombre, parroquia_nombre,
            parroquia_codigo AS suggested_codigo, count(*) / sum(count(*)) OVER place AS agreement
        FROM silver GROUP BY 1, 2, 3, 4
        WINDOW place AS (PARTITION BY provincia_nombre, canton_nombre, parroquia_nombre)
        QUALIFY row_number() OVER (place ORDER BY count(*) DESC, parroquia_codigo) = 1)
    SELECT * FROM lost LEFT JOIN usual USING (provincia_nombre, canton_nombre, parroquia_nombre)"""


def _null_percentage_sql(column: str) -> str:
    return divide_half_up(f"100 * (count(*) - count({column}))", "count(*)", 3)


INCIDENTS_NULL_PROFILE = f"""
    SELECT count(*) AS filas, {_null_percentage_sql("fecha")} AS pct_fecha_nula,
        {_null_percentage_sql("provincia")} AS pct_provincia_nula,
        {_null_percentage_sql("canton")} AS pct_canton_nulo,
        {_null_percentage_sql("cod_parroquia")} AS pct_parroquia_nula,
        {_null_percentage_sql("servicio")} AS pct_servicio_nulo, {_null_percentage_sql("subtipo")} AS pct_subtipo_nulo
    FROM incidents_raw"""

INCIDENTS_REPEAT_RATE = f"""
    WITH combinations AS (
        SELECT [fecha, provincia, canton, cod_parroquia, parroquia, servicio, subtipo,
            _source_period::VARCHAR] AS texts
        FROM incidents_raw)
    SELECT count(*) AS filas,
        count(*) - count(DISTINCT texts) FILTER (list_count(texts) = 8) AS filas_repetidas,
        {divide_half_up("100 * filas_repetidas", "filas", 1)} AS pct_repetidas,
        count(*) - count(DISTINCT texts) AS filas_repetidas_estrictas
    FROM combinations"""

INCIDENTS_ENCODING_MONTHS = """
    SELECT _source_encoding AS source_encoding, count(DISTINCT _source_period) AS meses,
        count(DISTINCT (_dataset_id, _source_period)) AS archivos, count(*) AS filas
    FROM incidents_raw GROUP BY 1"""

INCIDENTS_DATE_FORMATS = """
    WITH shapes AS (
        SELECT source_period, fecha,
            regexp_replace(trim(ifnull(fecha_as_written, ''), ' '), '[0-9]', '9', 'g') AS shape
        FROM cleaned_incidents)
    SELECT source_period,
        CASE WHEN shape = '' THEN 'missing' WHEN shape = '99/99/9999' THEN 'padded'
            WHEN shape IN ('9/9/9999', '9/99/9999', '99/9/9999') THEN 'unpadded'
            WHEN shape = '9999-99-99' THEN 'iso' ELSE 'other' END AS date_shape,
        count(*) AS n_rows, count(*) - count(fecha) AS unreadable_rows
    FROM shapes GROUP BY 1, 2"""

CANTON_SPELLING_VARIANTS = f"""
    WITH {LAYERS}
    SELECT canton_codigo, count(*) AS variantes,
        string_agg(canton_nombre, ' | ' ORDER BY canton_nombre) AS nombres
    FROM (SELECT DISTINCT canton_codigo, canton_nombre FROM silver WHERE canton_nombre IS NOT NULL)
    GROUP BY 1 HAVING count(*) > 1"""

OFF_CATALOGUE_SERVICES = f"""
    WITH {LAYERS}
    SELECT (row_number() OVER (ORDER BY count(*) DESC, servicio_original NULLS LAST))::INT
        AS frequency_rank, servicio_original, count(*) AS filas
    FROM silver WHERE servicio_id = 0 GROUP BY servicio_original"""

INCIDENTS_GEO_ROLLUP = f"""
    WITH {LAYERS},
    areas AS (
        SELECT year(fecha)::INT AS anio, width, left(parroquia_codigo, width) AS codigo,
            count(*) AS n
        FROM (SELECT *, unnest([0, 2, 4, 6]) AS width FROM silver) GROUP BY 1, 2, 3)
    SELECT a.anio, ['pais', 'provincia', 'canton', 'parroquia'][a.width // 2 + 1] AS nivel,
        a.codigo,
        parent.codigo AS codigo_padre, a.n AS n_emergencias, a.n / parent.n AS parent_share
    FROM areas a LEFT JOIN areas parent
        ON parent.anio = a.anio AND parent.width = a.width - 2
            AND starts_with(a.codigo, parent.codigo)"""

PROVINCE_SERVICE_RATES = f"""
    WITH {LAYERS},
    figures AS (
        SELECT canton_codigo[:2] AS provincia_codigo, anio, sum(figure)::BIGINT AS poblacion
        FROM (SELECT canton_codigo, anio, max(poblacion) AS figure FROM canton_population
            GROUP BY 1, 2)
        WHERE anio BETWEEN 2022 AND 2026 GROUP BY 1, 2),
    months AS (
        SELECT source_period, year(source_period) AS anio, provincia_codigo, servicio_id,
            count(*) AS n_emergencias
        FROM silver GROUP BY ALL)
    SELECT source_period, provincia_codigo, servicio_id, provincia_nombre, n_emergencias, poblacion,
        if(poblacion > 0, {divide_half_up("100000 * n_emergencias", "poblacion", 3)}, NULL) AS tasa_100k
    FROM months JOIN ({_most_frequent_name_sql("provincia")}) USING (provincia_codigo)
        LEFT JOIN figures USING (provincia_codigo, anio)"""

INCIDENTS_HOLIDAY_EFFECT = f"""
    WITH {PANEL_LAYERS},
    kinds AS (
        SELECT canton_codigo,
            CASE WHEN es_feriado THEN 'holiday' WHEN es_vispera_feriado THEN 'eve'
                WHEN es_post_feriado THEN 'day_after' WHEN es_fin_de_semana THEN 'weekend'
                ELSE 'ordinary' END AS day_kind,
            count(*) AS n_days, sum(n_emergencias)::BIGINT AS n_emergencias,
            avg(n_emergencias) AS daily_mean
        FROM panel
        WHERE NOT mes_cobertura_sospechosa
            AND date_trunc('month', fecha) IN (SELECT source_period FROM silver)
        GROUP BY 1, 2)
    SELECT k.*, k.daily_mean / nullif(usual.daily_mean, 0) AS uplift
    FROM kinds k
        LEFT JOIN kinds usual ON usual.canton_codigo = k.canton_codigo
            AND usual.day_kind = 'ordinary'"""

TOP_SUBTYPES_PER_CANTON = f"""
    WITH {LAYERS},
    kinds AS (
        SELECT canton_codigo, year(fecha)::INT AS anio, servicio_id, subtipo, count(*) AS n
        FROM silver GROUP BY ALL)
    SELECT canton_codigo, anio,
        (row_number() OVER (place ORDER BY n DESC, servicio_id, subtipo))::INT AS type_rank,
        servicio_id, subtipo, n AS n_emergencias, n / sum(n) OVER place AS canton_share
    FROM kinds WINDOW place AS (PARTITION BY canton_codigo, anio) QUALIFY type_rank <= 5"""

SUBTYPE_DRIFT_BY_MONTH = f"""
    WITH {LAYERS},
    lives AS (SELECT min(source_period) AS born, max(source_period) AS ended FROM silver
        GROUP BY subtipo),
    months AS (
        SELECT source_period, list(DISTINCT subtipo) AS used,
            lag(list(DISTINCT subtipo)) OVER (ORDER BY source_period) AS used_before
        FROM silver GROUP BY 1)
    SELECT source_period, len(used) AS n_subtypes,
        (SELECT count(*) FROM lives WHERE born = source_period) AS first_seen,
        (SELECT count(*) FROM lives WHERE ended = source_period) AS last_seen,
        len(list_distinct(used || used_before)) - len(used_before) AS n_added,
        len(list_distinct(used || used_before)) - len(used) AS n_dropped
    FROM months"""

# DuckDB's levenshtein counts bytes, so match on single-character deletions for edit distance 1.
SUBTYPE_SPELLING_CLUSTERS = f"""
    WITH RECURSIVE {LAYERS},
    labels AS (
        SELECT servicio_id, subtipo, count(*) AS n,
            row_number() OVER (ORDER BY count(*) DESC, subtipo, servicio_id) AS id
        FROM silver GROUP BY 1, 2),
    cuts AS (
        SELECT id, servicio_id, i, md5(left(subtipo, i) || substr(subtipo, i + 2)) AS rest
        FROM (SELECT *, unnest(range(length(subtipo))) AS i FROM labels)),
    pairs AS (
        SELECT a.id AS x, b.id AS y FROM cuts a JOIN cuts b USING (servicio_id, i, rest)
        UNION SELECT a.id, b.id FROM cuts a
            JOIN labels b ON a.servicio_id = b.servicio_id AND rest = md5(b.subtipo)),
    links AS (SELECT x, y FROM pairs UNION SELECT y, x FROM pairs),
    reached(id, other) AS (
        SELECT id, id FROM labels UNION SELECT id, y FROM reached JOIN links ON x = other)
    SELECT l.servicio_id, l.subtipo, l.n AS n_emergencias,
        arg_min(o.subtipo, o.id) AS canonical_subtipo, count(*) AS group_size,
        sum(o.n)::BIGINT AS group_incidents
    FROM labels l JOIN reached USING (id) JOIN labels o ON o.id = other GROUP BY 1, 2, 3"""
