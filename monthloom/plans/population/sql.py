"""DuckDB SQL for the population table. Sheet mismatches are omitted because DuckDB lacks NFKD."""

from monthloom.plans.sql import strip_whitespace_sql

POPULATION_TABLE_BUILD = f"""
    SELECT repeat('0', 4 - length(code)) || code AS canton_codigo, name AS canton_nombre_oficial,
        anio, sum(habitantes)::BIGINT AS poblacion
    FROM (
        SELECT {strip_whitespace_sql("canton_codigo")} AS code, {strip_whitespace_sql("canton_nombre_oficial")} AS name,
            anio, habitantes
        FROM population_sheets)
    WHERE anio BETWEEN 2022 AND 2026 GROUP BY 1, 2, 3"""
