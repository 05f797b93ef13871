"""Thresholds, labels and the baseline as DuckDB SQL; each constant is named after its query."""

from monthloom.plans.incidents.sql import PANEL_LAYERS

_LAYERS = f"""
    {PANEL_LAYERS},
    thresholds AS (
        SELECT canton_codigo, dia_semana, count(*) AS n_days,
            quantile_cont(n_emergencias, 0.9)::DECIMAL(20,1) AS p90
        FROM panel WHERE fecha <= '2025-06-30' GROUP BY 1, 2),
    labelled AS (
        SELECT today.canton_codigo, today.fecha, horizon, target.fecha AS target_date,
            target.n_emergencias AS n_target, p90, (n_target > p90)::INT AS label,
            CASE WHEN target_date <= '2025-06-30' THEN 'train'
                WHEN today.fecha > '2025-06-30' THEN 'test' ELSE 'gap' END AS split
        FROM (SELECT canton_codigo, fecha, unnest([3, 7]) AS horizon FROM panel) today
            JOIN panel target
                ON target.canton_codigo = today.canton_codigo
                    AND target.fecha = today.fecha + horizon
            JOIN thresholds t
                ON t.canton_codigo = today.canton_codigo AND t.dia_semana = target.dia_semana)"""

HIGH_DEMAND_THRESHOLDS = f"WITH {_LAYERS} SELECT * FROM thresholds"

HIGH_DEMAND_LABELS = f"WITH {_LAYERS} SELECT * FROM labelled"

HIGH_DEMAND_BASELINE_BACKTEST = f"""
    WITH {_LAYERS},
    predictions AS (
        SELECT canton_codigo, fecha, ifnull(n_emergencias > p90, false)::INT AS predicted
        FROM panel LEFT JOIN thresholds USING (canton_codigo, dia_semana))
    SELECT canton_codigo, horizon,
        count(*) FILTER (predicted + label = 2) AS true_positives,
        count(*) FILTER (predicted > label) AS false_positives,
        count(*) FILTER (predicted < label) AS false_negatives,
        count(*) FILTER (predicted + label = 0) AS true_negatives,
        true_positives / nullif(sum(predicted), 0) AS "precision",
        true_positives / nullif(sum(label), 0) AS recall
    FROM labelled JOIN predictions USING (canton_codigo, fecha) WHERE split = 'test'
    GROUP BY 1, 2"""
