"""Regex patterns and name lists for detecting personally identifiable information (PII)."""

from __future__ import annotations

from typing import NamedTuple


class EntityPattern(NamedTuple):
    """One format of an entity ``kind``: a ``lead`` prefix to keep and a ``value`` to replace."""

    kind: str
    lead: str
    value: str


class Script(NamedTuple):
    """A writing system's consonants, vowels and name endings, used to generate surrogates."""

    consonants: str
    vowels: str
    female_ending: str
    male_ending: str
    female_surname_ending: str
    male_surname_ending: str
    female_surname: str


SCRIPTS = {
    "Latin": Script("bcdfghklmnprstvz", "aeiou", "a", "o", "er", "er", "$"),
    "Cyrillic": Script("бвгдзклмнпрстфхш", "аеиоу", "а", "ий", "ова", "ов", "[ая]$"),
    "Greek": Script("βγδζθκλμνπρτφχ", "αειου", "α", "ος", "ου", "ης", "[^ς]$"),
}

# Common given names by script and gender, excluding those that are also everyday words.
GIVEN_NAMES = {
    (
        "Latin",
        "female_name",
    ): """
        Alice Ana Anna Barbara Camille Carmen Chloé Claire Claudia Elena Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret
        Maria María Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan
    """.split(),
    (
        "Latin",
        "male_name",
    ): """
        Ahmed Andreas Andrew Antonio Bob Carlos Charles Daniel David Diego François George Hans
        Jacques James Javier John José Joseph Juan Jürgen Klaus Louis Luis Manuel Matthew Michael
        Michel Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert Stefan Thomas William
        Wolfgang
    """.split(),
    (
        "Cyrillic",
        "female_name",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия
    """.split(),
    (
        "Cyrillic",
        "male_name",
    ): """
        Александр Алексей Андрей Владимир Дмитрий Иван Игорь Максим Михаил Николай Павел Сергей
    """.split(),
    (
        "Greek",
        "female_name",
    ): "Αγγελική Άννα Βασιλική Δήμητρα Ελένη Κατερίνα Μαρία Σοφία".split(),
    (
        "Greek",
        "male_name",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Πέτρος Χρήστος".split(),
}

# Honorifics, keyed by the kind of name they imply for the word that follows.
TITLES = {
    "female_name": "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Госпожа Κυρία".split(),
    "male_name": "Herr Monsieur Mr Señor Sr Господин Κύριος".split(),
    "surname": "Dr Mx Prof".split(),
}

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = r"\p{XDigit}{1,4}"
_SECRET_NAME = r"(?i:(?:api|access|private|secret)[_-]?key|secret|token|passw(?:or)?d)"
_SECRET_ASSIGNMENT = rf"""{_SECRET_NAME}["']?[ \t]{{0,4}}[:=][ \t]{{0,4}}"""

# All quantifiers are bounded or possessive, so matching time is linear in the text length.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        "",
        r"[\p{LC}\d_][\p{LC}\d._%+-]{0,63}+@(?:[\p{LC}\d-]{1,63}+\.){1,8}\p{LC}{2,24}",
    ),
    EntityPattern("secret", "A[KS]IA", r"[A-Z\d]{16}"),
    EntityPattern(
        "secret",
        "(?:gh[oprsu]_|xox[abprs]-|sk-|[rs]k_live_|AIza|Bearer )",
        r"[\w-]{20,}+",
    ),
    EntityPattern(
        "secret",
        rf"""{_SECRET_ASSIGNMENT}["']""",
        r"""(?=[^\s"']{0,63}\p{Alnum})[^\s"']{6,}+""",
    ),
    EntityPattern("secret", _SECRET_ASSIGNMENT, r"(?=[\w+/-]{0,63}\d)[\w+/-]{8,}+"),
    EntityPattern("iban", "", r"[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){3,7}(?: ?\d{1,3})?"),
    EntityPattern("ipv4", "", rf"(?=\d)(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        "",
        rf"(?:{_HEXTET}:){{2}}(?:(?:{_HEXTET}:){{5}}{_HEXTET}"
        rf"|(?:{_HEXTET}:){{0,4}}(?::{_HEXTET}){{1,5}})",
    ),
    EntityPattern(
        "card",
        "",
        r"(?=\d)(?<!\d[.,])\d{4}(?:(?:[ -]\d{4}){3}|[ -]\d{6}[ -]\d{5}|\d{10,15})",
    ),
    EntityPattern("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityPattern(
        "phone", r"(?:\+?1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityPattern(
        "phone",
        r"\+(?:[17]|\d{3}(?=[ .(-])|\d\d)",
        r"(?:[ .()-]{0,2}\d){7,12}(?![.-]\d)",
    ),
)

_START = r"(?<![\p{LC}\d])"
_END = r"(?![\p{LC}\d])"
_STRUCTURED_ENTITY = "|".join(
    pattern.lead + pattern.value for pattern in ENTITY_PATTERNS
)
# No entity starts with a lowercase word followed by another word, so most words skip the patterns.
_PLAIN_WORD = r"\p{Ll}++[,.]?[ \n](?=\p{L})"
_CAPITALISED = r"\p{Lu}(?:['’]\p{Lu})?\p{LC}{1,40}+(?:-\p{Lu}\p{LC}{1,40}+)?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(title for titles in TITLES.values() for title in titles)
# The lookahead skips the name and title lists for most words, and rejects a repeated word.
_PERSON = (
    r"(?=(?<first>\p{Lu}\p{Ll}++)\.? (?!\k<first>(?!\p{L}))\p{Lu})"
    rf"(?:(?:(?:{_TITLE})\.? ){{1,3}}(?:{_CAPITALISED} )?|(?:(?:{_GIVEN_NAME}) ){{1,2}}){_CAPITALISED}"
)

PERSON_PATTERN = f"{_START}{_PERSON}{_END}"
LEADING_TITLES_PATTERN = rf"^(?:(?:{_TITLE})\.? )+"
STRUCTURED_ENTITY_PATTERN = f"{_START}(?!{_PLAIN_WORD})(?:{_STRUCTURED_ENTITY}){_END}"
ENTITY_CANDIDATE_PATTERN = (
    f"{_START}(?!{_PLAIN_WORD})(?:{_STRUCTURED_ENTITY}|{_CAPITALISED}){_END}"
)
# Consumes the text word by word; the final "." can match only if the scan stopped at an entity.
HAS_ENTITY_PATTERN = rf"(?s)\A(?:{_PLAIN_WORD}|(?!(?:{_STRUCTURED_ENTITY}|{_PERSON}){_END})[\p{{LC}}\d]*+.?)*+."
