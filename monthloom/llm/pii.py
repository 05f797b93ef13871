"""PII pseudonymization with consistent surrogates, using built-in Spark functions.

Detects email addresses, phone, card, account and social security numbers, IP addresses, secrets,
and names that follow a title or start with a known given name. Once a person's name is detected in
a document, standalone occurrences of its parts in that document are also replaced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm import entities
from monthloom.llm.frames import join_groups, unpack_rows, pack_row
from monthloom.llm.surrogates import (
    assign_surrogates,
    normalize_entity,
    lookup,
    apply_original_format,
)
from monthloom.llm.texts import text_or_empty
from monthloom.sources.scratch import materialize

SPANS_SCHEMA = "array<struct<start: long, length: int, kind: string>>"


def pseudonymize(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace PII entities in ``text`` and add a ``surrogates`` column of spans in the new text.

    Each entity maps to the same surrogate across the corpus regardless of formatting, and distinct
    entities map to distinct surrogates. Spans use zero-based code point offsets. Anyone with
    ``secret_key`` can test guesses of the original values. Query plans contain an equivalent of the
    key and the scratch directory contains original values, so protect both like the input data.

    Only documents with entities are materialized and shuffled. All others, including null and empty
    texts, pass through unchanged. Every row is returned, including duplicates and rows with a null
    id. Texts may have any length, an existing ``surrogates`` column is overwritten, and empty input
    produces empty output.
    """
    if not secret_key:
        raise ValueError("surrogates need a secret key")
    packed = docs.select(pack_row(), F.col("text").cast("string").alias("text"))
    has_entities = text_or_empty().rlike(entities.HAS_ENTITY_PATTERN)
    unchanged = packed.filter(~has_entities).withColumn(
        "surrogates", F.array().cast(SPANS_SCHEMA)
    )
    split_docs = materialize(_split_at_candidates(packed.filter(has_entities)))
    text_parts = F.zip_with(
        "gaps", "written", lambda gap, mention: F.concat_ws("", gap, mention)
    )
    replaced = split_docs.join(
        _build_replacements(materialize(_extract_mentions(split_docs)), secret_key),
        "number",
    )
    combined = unchanged.union(
        replaced.select("row", F.array_join(text_parts, ""), "surrogates")
    )
    return unpack_rows(combined, text=F.col("text"), surrogates=F.col("surrogates"))


def _split_at_candidates(docs: DataFrame) -> DataFrame:
    """Assign row ids and split each text into entity ``candidates`` and surrounding ``gaps``."""
    docs = docs.withColumn(
        "people", F.regexp_extract_all("text", F.lit(entities.PERSON_PATTERN), 0)
    )
    no_names = F.size("people") == 0
    strict = entities.STRUCTURED_ENTITY_PATTERN
    broad = entities.ENTITY_CANDIDATE_PATTERN
    return docs.select(
        F.monotonically_increasing_id().alias("number"),
        F.col("row").withField("text", F.lit("")).alias("row"),
        F.array_distinct("people").alias("people"),
        F.when(no_names, F.split("text", strict))
        .otherwise(F.split("text", broad))
        .alias("gaps"),
        F.when(no_names, F.regexp_extract_all("text", F.lit(strict), 0))
        .otherwise(F.regexp_extract_all("text", F.lit(broad), 0))
        .alias("candidates"),
    )


def _extract_mentions(split_docs: DataFrame) -> DataFrame:
    """Return one row per candidate mention.

    ``kind`` is null for a capitalised word that is not part of a name detected in its document.
    """
    gap_lengths = F.transform("gaps", lambda gap: F.length(gap)).alias("gap_length")
    zipped = F.arrays_zip(F.col("candidates").alias("candidate"), gap_lengths)
    exploded = split_docs.select("number", F.posexplode(zipped).alias("at", "pair"))
    exploded = exploded.select("number", "at", "pair.*").filter("candidate IS NOT NULL")
    candidate, match_exprs = F.col("candidate"), []
    for pattern in entities.ENTITY_PATTERNS:
        anchored_regex = rf"\A({pattern.lead}){pattern.value}\z"
        prefix = F.regexp_extract(candidate, anchored_regex, 1).alias("lead")
        parsed = F.struct(F.lit(pattern.kind).alias("kind"), prefix)
        match_exprs.append(F.when(candidate.rlike(anchored_regex), parsed))
    tagged = exploded.withColumns(
        {"shape": F.coalesce(*match_exprs), "word": F.lower(candidate)}
    )
    prefix = F.coalesce("shape.lead", F.lit(""))
    mentions = tagged.join(
        _extract_name_parts(split_docs), ["number", "word"], "left"
    ).select(
        "number",
        "at",
        "gap_length",
        F.coalesce("shape.kind", "name_kind").alias("kind"),
        prefix.alias("lead"),
        F.substr(candidate, F.length(prefix) + 1).alias("value"),
    )
    return mentions.withColumn(
        "identity", normalize_entity(F.col("kind"), F.col("value"))
    )


def _extract_name_parts(split_docs: DataFrame) -> DataFrame:
    """Return the lowercase name parts in each document, with the name kind of each."""
    by_name = {
        n.lower(): kind
        for (_, kind), names in entities.GIVEN_NAMES.items()
        for n in names
    }
    by_title = {
        title: kind for kind, titles in entities.TITLES.items() for title in titles
    }
    people = split_docs.select(
        "number", F.explode("people").alias("person")
    ).withColumns(
        {
            "title": F.regexp_extract("person", r"^\p{L}+", 0),
            "words": F.split(
                F.lower(
                    F.regexp_replace("person", entities.LEADING_TITLES_PATTERN, "")
                ),
                " ",
            ),
        }
    )
    parts = people.select("*", F.posexplode("words").alias("at", "word"))
    kind_from_title = F.when(
        F.col("at") < F.size("words") - 1, lookup(by_title, F.col("title"))
    )
    kind = F.coalesce(lookup(by_name, F.col("word")), kind_from_title, F.lit("surname"))
    return parts.groupBy("number", "word").agg(F.min(kind).alias("name_kind"))


def _build_replacements(mentions: DataFrame, secret_key: str) -> DataFrame:
    """Return each document's output text per candidate (``written``) and its surrogate spans."""
    detected = mentions.filter("kind IS NOT NULL")
    join_keys = ["kind", "identity"]
    counts = materialize(
        detected.groupBy(*join_keys).agg(F.count("*").alias("group_size"))
    )
    replaced = join_groups(
        detected, assign_surrogates(counts, secret_key), join_keys
    ).withColumn(
        "value",
        apply_original_format(F.col("kind"), F.col("value"), F.col("surrogate")),
    )
    combined = mentions.filter("kind IS NULL").union(replaced.select(*mentions.columns))
    length = F.length("value")
    doc_window = Window.partitionBy("number").orderBy("at")
    start = (
        F.sum(F.col("gap_length") + F.length("lead") + length).over(doc_window) - length
    )
    span = F.when(
        F.col("kind").isNotNull(), F.struct("start", length.alias("length"), "kind")
    )
    mention = F.struct("at", F.concat("lead", "value").alias("mention"))
    return (
        combined.withColumn("start", start)
        .groupBy("number")
        .agg(
            F.sort_array(F.collect_list(mention))["mention"].alias("written"),
            F.sort_array(F.collect_list(span)).alias("surrogates"),
        )
    )
