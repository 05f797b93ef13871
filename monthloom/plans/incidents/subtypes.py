"""Keep subtype time series comparable across misspelled, renamed and retired labels."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from monthloom.operators.components import with_connected_components
from monthloom.operators.ranking import first_per_group, with_ordered_ids
from monthloom.operators.spelling import find_one_edit_pairs
from monthloom.plans.incidents.cleaning import CountBy
from monthloom.sources.scratch import checkpoint

LABEL_COLUMNS = ["servicio_id", "subtipo"]

# A text change counts as a systematic rename if at least this fraction of the label pairs with
# that change are used sequentially rather than concurrently.
MIN_RENAMING_CONSISTENCY = 0.8
# Labels with no shared text are matched only if their monthly volumes are within this factor.
MAX_VOLUME_FACTOR = 2


def drift_by_month(count_by: CountBy) -> DataFrame:
    """Count the distinct, first-seen, last-seen, added and dropped subtypes per month."""
    subtype_window = "OVER (PARTITION BY subtipo ORDER BY source_period)"
    occurrences = count_by("source_period", "subtipo").selectExpr(
        "source_period",
        f"lag(source_period) {subtype_window} AS seen_before",
        f"lead(source_period) {subtype_window} IS NULL AS is_last",
    )
    # This leaves at most one row per pair of months, regardless of subtype cardinality.
    month_pairs = occurrences.groupBy("source_period", "seen_before").agg(
        F.expr("count(*) AS n"), F.expr("count_if(is_last) AS n_last")
    )
    monthly_stats = month_pairs.groupBy("source_period").agg(
        F.expr("sum(n) AS n_subtypes"),
        F.expr("sum(IF(seen_before IS NULL, n, 0)) AS first_seen"),
        F.expr("sum(n_last) AS last_seen"),
        F.expr("max((seen_before, n)) AS latest"),
    )
    period_window = "OVER (ORDER BY source_period)"
    retained_count = (
        f"IF(latest.seen_before = lag(source_period) {period_window}, latest.n, 0)"
    )
    return monthly_stats.selectExpr(
        "source_period",
        "n_subtypes",
        "first_seen",
        "last_seen",
        f"IF(row_number() {period_window} > 1, n_subtypes - {retained_count}, NULL) AS n_added",
        f"lag(n_subtypes) {period_window} - {retained_count} AS n_dropped",
    )


def spelling_clusters(counts: DataFrame) -> DataFrame:
    """Cluster each service's subtypes transitively by an edit distance of one.

    The most frequent spelling in a cluster is canonical. ``counts`` has one row per service and
    subtype, with ``n_emergencias``.
    """
    # This ordering gives the canonical spelling the smallest id in its cluster.
    labels = with_ordered_ids(counts, [F.desc("n_emergencias"), "subtipo"], "id")
    clustered_labels = with_connected_components(
        labels, find_one_edit_pairs(labels, "servicio_id", "subtipo")
    )
    clusters = clustered_labels.groupBy("component").agg(
        F.expr("min_by(subtipo, id) AS canonical_subtipo"),
        F.expr("count(*) AS group_size"),
        F.expr("sum(n_emergencias) AS group_incidents"),
    )
    return clustered_labels.join(clusters, "component").drop("component", "id")


def recategorization_map(count_by: CountBy, min_confidence: float = 0.999) -> DataFrame:
    """Map each retired subtype to its direct successor and its current label.

    A *transition* is a pair of labels within a service where the first is last used before the
    second first appears. It counts as a recategorization under one of two criteria (``basis``):

    - ``wording``: one label is the other with words prepended or appended. Evidence is pooled
      across all labels with the same text change, so that rare labels can be matched too.
    - ``timing``: they are the service's only unmatched exit and entry between two consecutive
      months, and have similar volumes.

    ``confidence`` is 1 minus an upper bound on the probability that concurrently used labels would
    occur in this order. Misspellings are merged first, so labels use their canonical spelling.
    """
    return _resolve_successors(_canonical_monthly_counts(count_by), min_confidence)


def comparable_series(count_by: CountBy, min_confidence: float = 0.999) -> DataFrame:
    """Count monthly incidents by current subtype label, including how many were relabelled."""
    monthly_counts = _canonical_monthly_counts(count_by)
    rename_map = _resolve_successors(monthly_counts, min_confidence).selectExpr(
        "servicio_id", "retired_subtipo AS subtipo", "current_subtipo"
    )
    relabelled = monthly_counts.join(rename_map, LABEL_COLUMNS, "left").withColumn(
        "subtipo", F.coalesce("current_subtipo", "subtipo")
    )
    return relabelled.groupBy("source_period", *LABEL_COLUMNS).agg(
        F.expr("sum(n_emergencias) AS n_emergencias"),
        F.expr("sum(IF(as_written = subtipo, 0, n_emergencias)) AS n_relabelled"),
    )


def _canonical_monthly_counts(count_by: CountBy) -> DataFrame:
    """Return monthly counts with canonical ``subtipo`` and the original label in ``as_written``."""
    monthly_counts = checkpoint(count_by(*LABEL_COLUMNS, "source_period"))
    totals = monthly_counts.groupBy(*LABEL_COLUMNS).agg(
        F.expr("sum(n_emergencias) AS n_emergencias")
    )
    spellings = spelling_clusters(totals).select(*LABEL_COLUMNS, "canonical_subtipo")
    canonical_counts = monthly_counts.join(spellings, LABEL_COLUMNS).selectExpr(
        "servicio_id",
        "canonical_subtipo AS subtipo",
        "subtipo AS as_written",
        "source_period",
        "n_emergencias",
    )
    return checkpoint(canonical_counts)


def _resolve_successors(monthly_counts: DataFrame, min_confidence: float) -> DataFrame:
    label_stats = monthly_counts.groupBy(*LABEL_COLUMNS).agg(
        F.expr("min(source_period) AS since"),
        F.expr("max(source_period) AS until"),
        F.expr("sum(n_emergencias) AS n"),
    )
    # This ordering gives the latest label the smallest id in its chain of renames.
    labels = with_ordered_ids(label_stats, [F.desc("since"), *LABEL_COLUMNS], "id")
    label_structs = labels.selectExpr(
        *LABEL_COLUMNS, "struct(id, since, until, n) AS label"
    )
    min_evidence = -math.log(1 - min_confidence)

    text_matches = _match_renames_by_text(label_structs).filter(
        f"evidence >= {min_evidence}"
    )
    match_order = [F.desc("evidence"), "new.since", F.desc("new.n"), "new.id"]
    text_matches = checkpoint(first_per_group(text_matches, ["old.id"], match_order))
    timing_matches = _match_renames_by_timing(
        label_structs, text_matches, monthly_counts, min_evidence
    )
    transitions = checkpoint(text_matches.unionByName(timing_matches))

    edges = transitions.selectExpr("old.id AS old_id", "new.id AS new_id")
    resolved = with_connected_components(
        transitions.withColumn("id", F.expr("old.id")), edges
    )
    for role, join_key in {
        "retired": "old.id",
        "successor": "new.id",
        "current": "component",
    }.items():
        label_names = labels.selectExpr("id", f"subtipo AS {role}_subtipo")
        resolved = resolved.withColumn("id", F.expr(join_key)).join(label_names, "id")
    return resolved.selectExpr(
        "servicio_id",
        "retired_subtipo",
        "successor_subtipo",
        "current_subtipo",
        "old.until AS retired_last_period",
        "new.since AS successor_first_period",
        "old.n AS retired_incidents",
        "new.n AS successor_incidents",
        "basis",
        "1 - exp(-evidence) AS confidence",
    )


def _separation_score_sql(left: str, right: str) -> str:
    """Return SQL for the negative log of a bound on the probability that labels don't interleave.

    For m and n occurrences in random order, with m <= n, the probability is 1 / C(m + n, m), which
    is at most (m / (m + n)) ** m.
    """
    min_count = f"least({left}.n, {right}.n)"
    return f"{min_count} * ln(({left}.n + {right}.n) / {min_count})"


def _match_renames_by_text(labels: DataFrame) -> DataFrame:
    """Find rename candidates by joining each label's word prefixes and suffixes to full labels.

    Each prefix or suffix matches at most one label, so the number of pairs is linear in the word
    count. Only ids and hashes are shuffled, regardless of label length.
    """
    affixes = (
        labels.selectExpr(
            *LABEL_COLUMNS, "label AS longer", "size(split(subtipo, ' ')) AS words"
        )
        .filter("words > 1")
        .selectExpr("*", "explode(sequence(1, words - 1)) AS cut")
        .selectExpr(
            "servicio_id",
            "longer",
            "md5(substring_index(subtipo, ' ', cut)) AS front",
            "md5(substring_index(subtipo, ' ', cut - words)) AS back",
        )
        .selectExpr(
            "*", "stack(2, front, '+' || back, back, front || '+') AS (kept, change)"
        )
    )
    full_labels = labels.selectExpr(
        "servicio_id", "label AS shorter", "md5(subtipo) AS kept"
    )
    pairs = affixes.join(full_labels, ["servicio_id", "kept"]).selectExpr(
        "servicio_id",
        f"{_separation_score_sql('shorter', 'longer')} AS evidence",
        "stack(2, shorter, longer, change, longer, shorter, '-' || change) AS (old, new, change)",
    )
    is_sequential = "old.until < new.since"
    change_stats = pairs.groupBy("change").agg(
        F.expr(
            f"avg(int({is_sequential})) >= {MIN_RENAMING_CONSISTENCY} AS is_renaming"
        ),
        F.expr(f"sum(evidence) FILTER (WHERE {is_sequential}) AS pooled"),
    )
    return (
        pairs.filter(is_sequential)
        .join(change_stats, "change")
        .selectExpr(
            "servicio_id",
            "old",
            "new",
            "'wording' AS basis",
            "IF(is_renaming, pooled, evidence) AS evidence",
        )
    )


def _match_renames_by_timing(
    labels: DataFrame,
    text_matches: DataFrame,
    monthly_counts: DataFrame,
    min_evidence: float,
) -> DataFrame:
    """Match a service's only label ending in a month to the only one starting in the next.

    Low-volume labels, and exits and entries already in ``text_matches``, are ignored.
    """
    unpivot_template = """
        stack(2, {0}, 'exit', {0}.until, {1}, 'entry', {1}.since) AS (label, move, source_period)"""
    matched_events = text_matches.selectExpr(
        unpivot_template.format("old", "new")
    ).select("label", "move")
    month_index = (
        monthly_counts.select("source_period")
        .distinct()
        .selectExpr(
            "source_period", "row_number() OVER (ORDER BY source_period) AS month"
        )
    )
    unmatched_events = (
        labels.filter(f"{_separation_score_sql('label', 'label')} >= {min_evidence}")
        .selectExpr("servicio_id", unpivot_template.format("label", "label"))
        .join(matched_events, ["label", "move"], "left_anti")
        .join(month_index, "source_period")
    )
    candidates = unmatched_events.groupBy(
        "servicio_id", F.expr("month + int(move = 'exit')")
    ).agg(
        F.expr("count(*) AS n_moves"),
        F.expr("max(label) FILTER (WHERE move = 'exit') AS old"),
        F.expr("max(label) FILTER (WHERE move = 'entry') AS new"),
    )
    volume_template = "({0}.n / (months_between({0}.until, {0}.since) + 1))"
    volume_ratio = f"exp(abs(ln({volume_template.format('old')} / {volume_template.format('new')})))"
    transitions = candidates.filter(
        f"n_moves = 2 AND {volume_ratio} <= {MAX_VOLUME_FACTOR}"
    ).selectExpr(
        "servicio_id",
        "old",
        "new",
        "'timing' AS basis",
        f"{_separation_score_sql('old', 'new')} AS evidence",
    )
    return transitions.filter(f"evidence >= {min_evidence}")
