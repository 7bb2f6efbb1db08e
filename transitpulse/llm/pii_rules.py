"""PII candidate patterns and the labeling functions that vote on them: 1 for PII, -1 for non-PII, 0 to abstain."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given and family names, words in non-person names, street types, email domains, API key prefixes.
_GIVEN_NAMES = """Ahmed Alice Andrew Anna Barbara Bob Carlos Carmen Charles Claire Daniel David Elizabeth Emily Emma
    Fatima Francisco Hans James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia Klaus Laura Linda Lucía
    Luis Maria Marie Mary María Michael Michel Mohammed Nathalie Olivia Patricia Paul Peter Pierre Priya Richard Robert
    Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang""".split()
_FAMILY_NAMES = """Anderson Becker Bernard Brown Davis Doe Dubois Dupont Durand Fernández Fischer Garcia García González
    Jackson Johnson Jones Khan Kim Kumar López Martin Martínez Meyer Miller Moreau Müller Nguyen Patel Pérez Rodríguez
    Schmidt Schneider Singh Smith Sánchez Taylor Wagner Wang Weber Williams Wilson Zhang""".split()
_NON_PERSON_WORDS = """Airport Association Avenue Bank College Commons Company Corporation Foundation Hospital Inc
    Institute Licence License Ltd Museum Policy Public Road School Station Street Terms University""".split()
_STREET_TYPES = "Ave Avenue Blvd Boulevard Calle Court Drive Lane Place Rd Road Rue St Straße Street Way".split()
_EMAIL_DOMAIN_PARTS = (
    "com de edu es fr gmail gmx hotmail net org outlook proton uk yahoo".split()
)
_KEY_PREFIXES = "AKIA AIza ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()

# Context keywords that indicate PII or non-PII when they appear just before a span.
_NAME_CONTEXT_PATTERN = "attn|contact|dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|name is|name|prof|regards|señora?|signed"
_PII_CONTEXT_PATTERN = """account|address|born|call|card|e-?mail|fax|iban|key|lives? at|mobile|passport|password|phone|secret|ssn
    |tel|telefon|telephone|teléfono|téléphone|token"""
_NON_PII_CONTEXT_PATTERN = """build|checksum|commit|doi|invoice|isbn|md5|order|page|ref|release|serial|sha[0-9]*|sku|tracking
    |version"""

# Common formats for local phone numbers, social security numbers, and account or card numbers.
_PII_NUMBER_PATTERN = r"""(?x)^(?: \(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4} | 0[0-9](?:[\x20.][0-9]{2}){4}
    | [0-9]{3}-[0-9]{2}-[0-9]{4} | [0-9]{15,19} | [0-9]{4}(?:[\x20-][0-9]{4}){3} )$"""
# Common formats for dates, year ranges, decimals, numbers with thousands separators, and versions.
_NON_PII_NUMBER_PATTERN = r"""(?x)^(?: [0-9]{4}-[0-9]{2}-[0-9]{2}(?:\x20.*)? | [0-9]{4}-[0-9]{4} | [0-9]+\.[0-9]+
    | [0-9]{1,3}(?:[\x20.][0-9]{3})+ | [0-9]{1,2}(?:\.[0-9]+){2,3} )$"""


class EntityType(NamedTuple):
    """A PII entity type. If it has a validator (`proof`), only matches that pass are PII; otherwise labelers vote."""

    name: str
    pattern: str
    # Cheap prefilter regex: texts that do not match it are not searched for `pattern`.
    trigger: str
    proof: Callable[[Column], Column] | None = None


class Labeler(NamedTuple):
    """A labeling function (`votes`) that returns one vote per supported entity type, and its prior reliability."""

    votes: Callable[[Column], dict[str, Column]]
    assumed_reliability: float


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _passes_luhn(text: Column) -> Column:
    def to_luhn_value(digit: Column, i: Column) -> Column:
        return (
            F.when(i % 2 == 0, digit)
            .otherwise(F.translate(digit, "0123456789", "0246813579"))
            .try_cast("int")
        )

    values = F.transform(F.split(F.reverse(_extract_digits(text)), ""), to_luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, value: acc + value) % 10 == 0


def _is_ip(text: Column) -> Column:
    return F.forall(
        F.split(text, r"\."),
        lambda octet: octet.rlike("^0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})$"),
    )


def _is_card(text: Column) -> Column:
    return F.length(_extract_digits(text)).between(16, 19) & _passes_luhn(text)


def _is_phone(text: Column) -> Column:
    return F.length(_extract_digits(text)).between(8, 15)


# Possessive quantifiers and lookbehinds do not change the matches. They prevent quadratic backtracking and stack
# overflows on long character runs.
ENTITY_TYPES = (
    EntityType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        F.isnotnull,
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_ip),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", "[0-9]", _is_card),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "[0-9]", _is_phone),
    EntityType(
        "masked_email",
        r"(?<![\w.])[\w.]++ ?[\[(]at[\])] ?[\w-]++(?:(?: ?[\[(]dot[\])] ?|\.)[\w-]++)++",
        r"[\[(]at",
    ),
    EntityType(
        "number", r"(?<![\w+.-])\(?[0-9](?:(?:\) ?|[ .-])?[0-9]){6,}+(?![\w@])", "[0-9]"
    ),
    EntityType(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b", "[0-9]"
    ),
    EntityType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        "[0-9]",
    ),
    EntityType("address", r"(?<![\w.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}", "[0-9]"),
    EntityType(
        "name",
        rf"(?=\p{{Lu}})(?<!\p{{L}})(?!(?iu:{_NAME_CONTEXT_PATTERN}) )\p{{Lu}}\p{{Ll}}++(?: \p{{Lu}}\p{{Ll}}++){{1,3}}",
        " ",
    ),
)


def _vote(in_favour: Column | bool = False, against: Column | bool = False) -> Column:
    return F.when(F.lit(in_favour), 1).when(F.lit(against), -1).otherwise(0)


def _lists(span: Column, gazetteer: list[str]) -> Column:
    return span["text"].rlike(rf"(?<!\p{{L}})(?:{'|'.join(gazetteer)})(?!\p{{L}})")


def _is_preceded_by(
    span: Column, context_pattern: str, max_words_between: int
) -> Column:
    keywords = "|".join(part.strip() for part in context_pattern.split("|"))
    return span["before"].rlike(
        rf"(?iu)(?<!\p{{L}})(?:{keywords})(?:\P{{L}}+\p{{L}}+){{0,{max_words_between}}}\P{{L}}*$"
    )


def _label_by_format(span: Column) -> dict[str, Column]:
    text = span["text"]
    return {
        "number": _vote(
            text.rlike(_PII_NUMBER_PATTERN), text.rlike(_NON_PII_NUMBER_PATTERN)
        ),
        "iban": _vote(F.length(_extract_digits(text)) >= 14),
        "secret": _vote(
            F.regexp_count(text, F.lit("[0-9][A-Za-z]")) >= 4,
            text.rlike("[a-z]{3}[_-][a-z]{3}"),
        ),
        "masked_email": _vote(text.rlike(r"dot[\])]")),
    }


def _label_by_checksum(span: Column) -> dict[str, Column]:
    return {
        "number": _vote(
            F.length(_extract_digits(span["text"])).between(14, 19)
            & _passes_luhn(span["text"])
        )
    }


def _label_by_prefix(span: Column) -> dict[str, Column]:
    return {
        "name": _vote(_lists(span, _GIVEN_NAMES)),
        "secret": _vote(span["text"].rlike(f"^(?:{'|'.join(_KEY_PREFIXES)})")),
        "number": _vote(
            _extract_digits(span["text"]).rlike("^(?:3[47]|4[0-9]|5[1-5])[0-9]{13,14}$")
        ),
    }


def _label_by_dictionary(span: Column) -> dict[str, Column]:
    return {
        "name": _vote(
            _lists(span, _FAMILY_NAMES) & ~_lists(span, _NON_PERSON_WORDS),
            _lists(span, _NON_PERSON_WORDS),
        ),
        "address": _vote(_lists(span, _STREET_TYPES)),
        "masked_email": _vote(_lists(span, _EMAIL_DOMAIN_PARTS)),
    }


def _label_by_pii_context(span: Column) -> dict[str, Column]:
    context_vote = _vote(_is_preceded_by(span, _PII_CONTEXT_PATTERN, 2))
    votes = dict.fromkeys(
        ("masked_email", "number", "iban", "secret", "address"), context_vote
    )
    return {**votes, "name": _vote(_is_preceded_by(span, _NAME_CONTEXT_PATTERN, 0))}


def _label_by_non_pii_context(span: Column) -> dict[str, Column]:
    return dict.fromkeys(
        ("number", "iban", "secret"),
        _vote(against=_is_preceded_by(span, _NON_PII_CONTEXT_PATTERN, 1)),
    )


LABELERS = (
    Labeler(_label_by_format, 0.8),
    Labeler(_label_by_checksum, 0.9),
    Labeler(_label_by_prefix, 0.85),
    Labeler(_label_by_dictionary, 0.85),
    Labeler(_label_by_pii_context, 0.9),
    Labeler(_label_by_non_pii_context, 0.95),
)


def extract_span_features(kind: str, span: Column) -> Column:
    """Return a struct of all labelers' `votes` on a span and its `traits`, a small fixed set of format features."""
    votes = (labeler.votes(span).get(kind, F.lit(0)) for labeler in LABELERS)
    traits = {
        "size": F.least(F.floor(F.length(span["text"]) / 8), F.lit(5)),
        "spaced": span["text"].contains(" "),
        "assigned": span["before"].rlike("""[:=]\\s*["']?$"""),
    }
    trait_keys = (
        F.concat(F.lit(f"{kind} {name} "), value.cast("string"))
        for name, value in traits.items()
    )
    return F.struct(
        F.array(*votes).alias("votes"), F.array(*trait_keys).alias("traits")
    )
