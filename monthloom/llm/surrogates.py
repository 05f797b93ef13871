"""Keyed surrogates for PII that preserve entity kind, gender, script and format.

Only built-in Spark functions are used. An entity consists of a ``kind`` and an ``identity``, which
is its value normalized for separators and letter case.
"""

from __future__ import annotations

import hashlib
import hmac
import itertools
import string
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from monthloom.llm.entities import GIVEN_NAMES, SCRIPTS, Script
from monthloom.llm.frames import union_all
from monthloom.sources.scratch import materialize

# Attempts in the exact format. Each further retry adds a character, so candidates never run out.
FORMAT_PRESERVING_ATTEMPTS = 8

_KINDS_WITH_SEPARATORS = ("card", "iban", "phone", "ssn")
_NAME_KINDS = ("female_name", "male_name", "surname")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6", *_NAME_KINDS)


def normalize_entity(kind: Column, value: Column) -> Column:
    """Return the canonical form shared by all spellings of an entity."""
    return (
        F.when(
            kind.isin(*_KINDS_WITH_SEPARATORS),
            F.regexp_replace(value, r"\P{Alnum}", ""),
        )
        .when(kind.isin(*_CASE_INSENSITIVE_KINDS), F.lower(value))
        .otherwise(value)
    )


def apply_original_format(kind: Column, value: Column, surrogate: Column) -> Column:
    """Apply the separators or letter case of ``value`` to the surrogate."""
    chars = F.split(surrogate, "")
    with_separators = F.zip_with(
        F.split(value, r"\p{Alnum}"), chars, lambda a, b: F.concat_ws("", a, b)
    )
    with_case = F.zip_with(
        F.split(value, ""),
        chars,
        lambda old, new: F.when(old.rlike(r"\p{Lu}"), F.upper(new)).otherwise(new),
    )
    return (
        F.when(kind.isin(*_KINDS_WITH_SEPARATORS), F.array_join(with_separators, ""))
        .when(~kind.isin(*_CASE_INSENSITIVE_KINDS) | ~value.rlike(r"\p{Lu}"), surrogate)
        .when(value.rlike(r"\p{Ll}"), F.array_join(with_case, ""))
        .otherwise(F.upper(surrogate))
    )


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """Add a unique ``surrogate`` to each entity.

    ``entities`` must be materialized and distinct on ``kind`` and ``identity``. A candidate that
    collides with a real value in the corpus, a known given name or another entity's surrogate is
    rejected and regenerated. Known given names are instead permuted within their script and gender,
    so that they remain real names.
    """
    name_mapping = _build_given_name_mapping(key)
    is_known = F.col("kind").isin(*_NAME_KINDS) & F.col("identity").isin(*name_mapping)
    assigned = [
        entities.filter(is_known).withColumn(
            "surrogate", lookup(name_mapping, F.col("identity"))
        )
    ]
    pending = entities.filter(~is_known)
    real_values = entities.select(F.col("identity").alias("surrogate"))
    collision_window = Window.partitionBy("surrogate").orderBy("kind", "identity")
    for attempt in itertools.count():
        used_values = union_all(
            [real_values, *(df.select("surrogate") for df in assigned[1:])]
        ).distinct()
        seed = _hmac(key, F.concat_ws("|", F.lit(attempt), "kind", "identity"))
        candidates = pending.withColumn(
            "surrogate", _evaluate_once(seed, _make_surrogate_generator(key, attempt))
        )
        is_unused = F.col("taken").isNull() & ~F.col("surrogate").isin(*name_mapping)
        checked = candidates.join(
            used_values.withColumn("taken", F.lit(True)), "surrogate", "left"
        )
        checked = materialize(
            checked.withColumn(
                "wins", is_unused & (F.row_number().over(collision_window) == 1)
            )
        )
        assigned.append(checked.filter("wins").drop("taken", "wins"))
        pending = checked.filter("NOT wins").select(*entities.columns)
        if not pending.count():
            return union_all(assigned)


def lookup(mapping: Mapping[str, str], word: Column) -> Column:
    """Look up ``word`` in a small mapping of plain words, returning null if it is missing."""
    serialized = ",".join(f"{key}:{value}" for key, value in mapping.items())
    return F.try_element_at(F.str_to_map(F.lit(serialized)), word)


def _make_surrogate_generator(key: str, attempt: int) -> Callable[[Column], Column]:
    """Return a function that generates a surrogate for the row's entity from a secret seed."""
    kind, identity = F.col("kind"), F.col("identity")
    extra_length = max(attempt - FORMAT_PRESERVING_ATTEMPTS + 1, 0)
    digit_padded, letter_padded = (
        F.concat(identity, F.lit(pad * extra_length)) for pad in "0a"
    )

    def generate(seed: Column) -> Column:
        return (
            F.when(
                kind.isin(*_NAME_KINDS),
                _generate_name(kind, identity, seed, extra_length),
            )
            .when(kind == "email", _generate_email(identity, seed, key, extra_length))
            .when(kind == "card", _generate_card_number(digit_padded, identity, seed))
            .when(kind == "iban", _generate_iban(digit_padded, seed))
            .when(kind == "ipv4", _generate_ipv4(identity, seed, extra_length))
            .when(kind.isin("phone", "ssn"), _generate_phone_or_ssn(digit_padded, seed))
            .otherwise(_randomize_characters(letter_padded, seed))
        )

    return generate


def _randomize_characters(value: Column, seed: Column) -> Column:
    """Randomize digits and letters within their character class. Hexadecimal stays hexadecimal."""

    def randomize(alphabet: Column) -> Column:
        return _map_characters(
            value,
            lambda char, index: F.when(
                char.rlike(r"\d"), _pick_character(string.digits, seed, index)
            )
            .when(
                char.rlike(r"\p{Lu}"), F.upper(_pick_character(alphabet, seed, index))
            )
            .when(char.rlike(r"\p{L}"), _pick_character(alphabet, seed, index))
            .otherwise(char),
        )

    letters = F.when(value.rlike("(?i)[g-z]"), string.ascii_lowercase).otherwise(
        "abcdef"
    )
    return _evaluate_once(letters, randomize)


def _randomize_pronounceable(value: Column, seed: Column) -> Column:
    """Randomize digits, and replace letters with alternating same-script consonants and vowels."""

    def replace(char: Column, index: Column) -> Column:
        letters = _select_by_script(
            char, lambda s: F.when(index % 2 == 0, s.consonants).otherwise(s.vowels)
        )
        alphabet = F.when(char.rlike(r"\d"), string.digits).when(
            char.rlike(r"\p{L}"), letters
        )
        return _pick_character(alphabet.otherwise(char), seed, index)

    return _map_characters(value, replace)


def _generate_name(
    kind: Column, name: Column, seed: Column, extra_length: int
) -> Column:
    """Generate a synthetic name of similar length, with a suffix that marks the same gender."""
    suffix = _select_by_script(
        name,
        lambda script: F.when(kind == "female_name", script.female_ending)
        .when(kind == "male_name", script.male_ending)
        .when(name.rlike(script.female_surname), script.female_surname_ending)
        .otherwise(script.male_surname_ending),
    )
    # Force an odd length so that the stem ends in a consonant.
    stem_length = (F.greatest(F.length(name) - 2, F.lit(5)) + extra_length).bitwiseOR(
        F.lit(1)
    )
    return F.concat(
        _randomize_pronounceable(F.repeat(F.substring(name, 1, 1), stem_length), seed),
        suffix,
    )


def _generate_email(
    address: Column, seed: Column, key: str, extra_length: int
) -> Column:
    """Generate an email address, mapping each domain consistently and preserving its TLD."""
    local_part = F.concat(F.substring_index(address, "@", 1), F.lit("0" * extra_length))
    host = F.regexp_extract(address, r"@(.*)\.", 1)
    new_host = _evaluate_once(
        _hmac(key, host), lambda host_seed: _randomize_pronounceable(host, host_seed)
    )
    tld = F.substring_index(address, ".", -1)
    return F.format_string(
        "%s@%s.%s", _randomize_pronounceable(local_part, seed), new_host, tld
    )


def _generate_phone_or_ssn(number: Column, seed: Column) -> Column:
    """Generate a number whose first digit is valid for both an area code and an SSN."""
    return F.overlay(
        _randomize_characters(number, seed),
        _pick_character("234578", seed, F.lit(0)),
        1,
    )


def _generate_card_number(template: Column, number: Column, seed: Column) -> Column:
    """Generate a card number with the same first digit and Luhn check result as ``number``."""
    payload = F.overlay(
        _randomize_characters(template, seed), F.substring(number, 1, 1), 1, 2
    )

    def append_check_digit(payload: Column) -> Column:
        check_digit = F.pmod(
            _luhn_sum(number) - _luhn_sum(F.concat(payload, F.lit("0"))), F.lit(10)
        )
        return F.concat(payload, check_digit.cast("string"))

    return _evaluate_once(payload, append_check_digit)


def _luhn_sum(number: Column) -> Column:
    reversed_digits = F.split(F.reverse(number), "").cast("array<int>")
    doubled = F.transform(reversed_digits, lambda digit, index: digit * (index % 2 + 1))
    return F.aggregate(
        doubled, F.lit(0), lambda acc, x: acc + x % 10 + (x > 9).cast("int")
    )


def _generate_iban(iban: Column, seed: Column) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""
    country = F.substring(iban, 1, 2)

    def build_iban(account: Column) -> Column:
        characters = F.split(F.concat(account, country, F.lit("00")), "")
        values = F.transform(
            characters, lambda character: F.conv(character, 36, 10).cast("int")
        )
        remainder = F.aggregate(
            values,
            F.lit(0),
            lambda acc, x: (acc * F.when(x > 9, 100).otherwise(10) + x) % 97,
        )
        return F.format_string("%s%02d%s", country, 98 - remainder, account)

    return _evaluate_once(
        _randomize_characters(F.substr(iban, F.lit(5)), seed), build_iban
    )


def _generate_ipv4(address: Column, seed: Column, extra_attempts: int) -> Column:
    """Generate an IPv4 address with the same number of digits in each octet.

    Extra attempts fall back to any octet value, and eventually to values above 255.
    """

    def randomize_octet(octet: Column, index: Column) -> Column:
        low = F.get(F.lit([0, 10, 100]), F.length(octet) - 1)
        span = F.get(F.lit([10, 90, 156]), F.length(octet) - 1)
        if extra_attempts:
            low = F.lit(0)
            span = F.lit(256 << extra_attempts // (4 * FORMAT_PRESERVING_ATTEMPTS))
        return (low + F.pmod(F.xxhash64(seed, index), span)).cast("string")

    return F.array_join(F.transform(F.split(address, r"\."), randomize_octet), ".")


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Map each known given name to the next of the same script and gender, in keyed HMAC order."""
    mapping = {}
    for names in GIVEN_NAMES.values():
        shuffled = sorted(
            names, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        mapping |= {
            old.lower(): new.lower()
            for old, new in zip(shuffled, shuffled[1:] + shuffled[:1])
        }
    return mapping


def _hmac(key: str, message: Column) -> Column:
    """Compute the HMAC-SHA256 of ``message``, keyed with the SHA-256 digest of ``key``."""
    block = hashlib.sha256(key.encode()).digest().ljust(64, b"\0")
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        digest = F.unhex(
            F.sha2(F.concat(F.lit(bytes(byte ^ pad for byte in block)), digest), 256)
        )
    return digest


def _select_by_script(text: Column, selector: Callable[[Script], Column]) -> Column:
    """Apply ``selector`` to the script of the first character of ``text``, defaulting to Latin."""
    result = selector(SCRIPTS["Latin"])
    for name in SCRIPTS.keys() - {"Latin"}:
        result = F.when(
            text.rlike(rf"^\p{{Is{name}}}"), selector(SCRIPTS[name])
        ).otherwise(result)
    return result


def _pick_character(alphabet: Column | str, seed: Column, index: Column) -> Column:
    alphabet = F.lit(alphabet)
    return F.substring(
        alphabet, F.pmod(F.xxhash64(seed, index), F.length(alphabet)) + 1, F.lit(1)
    )


def _map_characters(
    value: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    return F.array_join(F.transform(F.split(value, ""), replace), "")


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once rather than for every character."""
    return F.transform(F.array(value), func)[0]
