r"""PII detection rules: base rules that are always reported, looser candidate patterns, and the labelers that vote.

No pattern here reads a character more than a bounded number of times or recurses on a repetition, so texts of any
length are safe. ``\G`` lets a match begin where the last one ended, as it could without the look-behind.
"""

import re
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from kickcast.llm.text_spans import bind
from kickcast.llm.weak_labels import ABSTAIN, AGAINST, FOR

Test = Callable[[Column], Column]

# Gazetteers.
GIVEN_NAMES = """ahmed alejandro alice amanda andrea andrew angela anthony barbara brian camille carlos carmen charles
    chloé christopher claire claudia daniel david diego dmitri elizabeth emily emma fatima felix françois george giulia
    hans hiroshi isabel jacques james javier jean jennifer jessica john josé joseph juan julia jürgen karen kevin klaus
    laura linda lisa louis lucia lukas manuel margaret maria marie mark martin mary matthew michael miguel mohammed
    monika nancy nicolas olga olivia pablo patricia paul pedro peter philippe pierre priya rahul richard robert sabine
    sandra sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki"""
NAME_STOPWORDS = """the a an of and for in on at to is by with from this that new north south east west united saint street
    avenue road city county river university college school hospital company bank license public der die das und le la
    les el los del"""
EMAIL_TLDS = (
    "com org net edu gov info io eu uk de fr es it nl ch at ca au br in jp cn ru"
)
FILE_EXTENSIONS = "png jpg jpeg gif svg webp css js"
CARD_ISSUER_PREFIXES = "4 51 52 53 54 55 22 23 24 25 26 27 34 37 35 36 38 6011 62 65"
IBAN_COUNTRY_CODES = (
    "AT BE BG CH CZ DE DK ES FI FR GB GR HR HU IE IT LU NL NO PL PT RO SE SI SK TR"
)
KEY_PREFIXES = "AKIA ASIA AIza ghp_ gho_ ghs_ github_pat_ glpat- sk- sk_live_ rk_live_ xoxb- xoxp- hf_ npm_ pypi-"
STREET_SUFFIXES = "Street St Avenue Ave Road Rd Boulevard Blvd Lane Ln Drive Court Place Square Way Terrace"
RESERVED_IP_PREFIXES = "0.0.0.0 127. 255. fe80: ff02:"
# Context words indicating that the following number or name does not refer to a person.
NEGATIVE_CUES = """version release build order invoice serial isbn sku item model part ticket tracking commit checksum
    sha sha1 sha256 md5 hash digest section chapter page published updated released"""

_OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]{1,2})"
_HEXTET = r"[0-9A-Fa-f]{1,4}"
_NAME = r"\p{Lu}\p{Ll}{1,24}+"
_SPELT_AT = r"(?: ?[\[(]at[\])] ?| @ )"
_SPELT_DOT = r"(?:\.| ?[\[(]dot[\])] ?| dot )"
_DAY = r"(?:0?[1-9]|[12][0-9]|3[01])"
_MONTH = r"(?:0?[1-9]|1[0-2])"
_YEAR = r"(?:19|20)[0-9]{2}"
# Dummy values: a repeated character, sequential digits, a repeated word, or an explicit placeholder keyword.
_PLACEHOLDER_PATTERN = r"(?i)(\w)(?:\W?\1){7}|1\W?2\W?3\W?4\W?5\W?6\W?7\W?8\W?9|^(\p{L}+) \2$|placeholder|changeme|your_"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _has_digit_count(min_digits: int, max_digits: int) -> Test:
    return lambda value: F.length(_extract_digits(value)).between(
        min_digits, max_digits
    )


def _passes_luhn(min_digits: int, max_digits: int) -> Test:
    def has_valid_checksum(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.substr(digits, -position, F.lit(1)).cast("int")
            return acc + F.when(position % 2 == 1, digit).when(
                digit < 5, 2 * digit
            ).otherwise(2 * digit - 9)

        checksum = F.aggregate(
            F.sequence(F.lit(1), F.length(digits)), F.lit(0), add_digit
        )
        return F.when(
            F.length(digits).between(min_digits, max_digits), checksum % 10 == 0
        ).otherwise(False)

    return lambda value: bind(_extract_digits(value), has_valid_checksum)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    chars = F.regexp_extract_all(
        F.regexp_replace(value, "^(....)(.*)", "$2$1"), F.lit("[0-9A-Z]"), 0
    )
    return F.aggregate(chars, F.lit(0), update_remainder) == 1


def _full_match(pattern: str) -> Test:
    return lambda value: value.rlike(rf"\A(?:{pattern})\z")


def _build_alternation(entries: str, template: str) -> str:
    return template.replace(
        "{}", "(?:" + "|".join(map(re.escape, entries.split())) + ")"
    )


class BaseRule(NamedTuple):
    """A pattern whose matches are always treated as PII if they pass ``is_valid``."""

    pattern: str
    is_valid: Test = lambda value: F.lit(True)


BASE_RULES = {
    "email": BaseRule(
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
    ),
    "ip": BaseRule(
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _full_match(rf"(?>{_OCTET}\.){{3}}{_OCTET}"),
    ),
    "card": BaseRule(r"[0-9](?:[ -]?[0-9])++", _passes_luhn(14, 19)),
    "phone": BaseRule(r"\+[0-9][ ().0-9-]+[0-9]", _has_digit_count(10, 15)),
}


class EntityType(NamedTuple):
    """The candidate pattern and labeler rules for one entity type. A labeler abstains if its rule is not set."""

    proposal: str
    cues: str
    usual_form: str | None = None
    check: Test | None = None
    known: str | None = None
    excluded: str | None = None


ENTITY_TYPES = {
    "email": EntityType(
        rf"[A-Za-z0-9._%+-]{{1,64}}+{_SPELT_AT}[A-Za-z0-9-]{{1,63}}+(?:{_SPELT_DOT}[A-Za-z0-9-]{{1,63}}+){{1,5}}+",
        "email mail mailto contact write reach courriel correo kontakt",
        usual_form=r"\S+@\S+|.+[\[(]at[\])].+",
        known=_build_alternation(EMAIL_TLDS, r"(?i)\b{}$"),
        excluded=_build_alternation(FILE_EXTENSIONS, r"(?i)\b{}$"),
    ),
    "ip": EntityType(
        rf"[0-9]{{1,3}}(?:(?:\.|\[\.\])[0-9]{{1,3}}){{3}}|{_HEXTET}(?:::?{_HEXTET}){{3,7}}",
        "ip ipv4 ipv6 address host client server login adresse dirección",
        check=_full_match(
            rf"(?>{_OCTET}\[?\.\]?){{3}}{_OCTET}|(?:{_HEXTET}:){{7}}{_HEXTET}|(?:\w+:){{1,6}}(?::\w+){{1,6}}"
        ),
        excluded=_build_alternation(RESERVED_IP_PREFIXES, "(?i)^{}"),
    ),
    "card": EntityType(
        r"[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4}[ .-][0-9]{6}[ .-][0-9]{4,5}|[0-9]{13,19}",
        "card visa mastercard amex credit debit karte kreditkarte carte tarjeta",
        check=_passes_luhn(13, 19),
        known=_build_alternation(CARD_ISSUER_PREFIXES, "^{}"),
    ),
    "phone": EntityType(
        r"(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{3,4}[ .-][0-9]{3,4}|0[0-9](?:[ .][0-9]{2}){4}",
        "phone telephone tel call mobile cell fax dial whatsapp telefon handy téléphone teléfono móvil",
        usual_form=r"\+.+|\([0-9]+\).+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9](?:[ .][0-9]{2}){4}",
    ),
    "national_id": EntityType(
        r"[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}",
        "ssn social security taxpayer tin",
        usual_form=r"[0-9]{3}-[0-9]{2}-[0-9]{4}",
        excluded=r"^(?:000|666|9)|^....00|0000$",
    ),
    "iban": EntityType(
        r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9]{1,3})?",
        "iban account bank transfer konto compte virement cuenta",
        check=_passes_mod_97,
        known=_build_alternation(IBAN_COUNTRY_CODES, "^{}"),
    ),
    "birth_date": EntityType(
        rf"{_DAY}[./]{_DAY}[./]{_YEAR}|{_YEAR}-{_MONTH}-{_DAY}",
        "born birth birthday dob geboren naissance nacido",
    ),
    "secret": EntityType(
        r"(?<![+/_-])(?=[A-Za-z+/_-]*+[0-9]|[A-Z]{20})[A-Za-z0-9+/_-]{20,}+={0,2}",
        "token key apikey secret password passwd pwd bearer credential credentials auth",
        usual_form=r"(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+]+=*",
        known=_build_alternation(KEY_PREFIXES, "^{}"),
    ),
    "address": EntityType(
        rf"[0-9]{{1,5}}(?: {_NAME}){{2,4}}",
        "address lives live living resides resident moved ship deliver wohnt habite vive",
        known=_build_alternation(STREET_SUFFIXES, " {}$"),
    ),
    "name": EntityType(
        rf"{_NAME}(?: \p{{Lu}}\.)? {_NAME}(?:-{_NAME})?+(?! {_NAME})",
        "mr mrs ms miss dr prof dear name named signed regards sincerely herr frau monsieur madame señor señora",
        known=_build_alternation(GIVEN_NAMES, "(?iu)^{} "),
        excluded=_build_alternation(NAME_STOPWORDS, "(?i)(?:^| ){}(?: |$)"),
    ),
}
# A single regex matches the candidates of all entity types, so candidates never overlap each other.
CANDIDATE_PATTERN = (
    r"(?<![\p{L}\p{N}])(?:"
    + "|".join(entity.proposal for entity in ENTITY_TYPES.values())
    + r")(?![\p{L}\p{N}])"
)
# Only a line with a digit, an at sign, a bracket, two capitalised words or a long run of capitals is searched.
PREFILTER_PATTERN = r"[0-9@(\[\p{Lu}](?:(?<!\p{Lu})|\p{Ll}++ \p{Lu}|[A-Z]{19})"


def get_entity_type_index(value: Column) -> Column:
    """Return the index of the first entity type whose candidate pattern fully matches ``value``."""
    return F.coalesce(
        *(
            F.when(_full_match(entity.proposal)(value), i)
            for i, entity in enumerate(ENTITY_TYPES.values())
        )
    )


def _vote_on_match(text: Column, pattern: str | None, vote: int) -> Column | None:
    return None if pattern is None else F.when(text.rlike(pattern), vote)


def _trailing_cue_pattern(cues: str) -> str:
    """Build a regex matching any of ``cues`` at most two words before the end of the text."""
    return _build_alternation(
        cues,
        r"(?iu)(?<![\p{L}\p{N}]){}(?:[^\p{L}\p{N}]++\p{L}++){0,2}[^\p{L}\p{N}]*+\z",
    )


def _vote_on_format(kind: EntityType, span: Column) -> Column | None:
    return kind.usual_form and F.when(_full_match(kind.usual_form)(span["value"]), FOR)


def _vote_on_checksum(kind: EntityType, span: Column) -> Column | None:
    return kind.check and F.when(kind.check(span["value"]), FOR).otherwise(AGAINST)


# Three labelers use regexes or checksums on the span, two use gazetteers and two use the preceding words.
LABELERS = {
    "usual_form": _vote_on_format,
    "check_digits": _vote_on_checksum,
    "filler": lambda kind, span: _vote_on_match(
        span["value"], _PLACEHOLDER_PATTERN, AGAINST
    ),
    "known_entry": lambda kind, span: _vote_on_match(span["value"], kind.known, FOR),
    "excluded_entry": lambda kind, span: _vote_on_match(
        span["value"], kind.excluded, AGAINST
    ),
    "cue": lambda kind, span: _vote_on_match(
        span["before"], _trailing_cue_pattern(kind.cues), FOR
    ),
    "counter_cue": lambda kind, span: _vote_on_match(
        span["before"], _trailing_cue_pattern(NEGATIVE_CUES), AGAINST
    ),
}


def apply_labelers(type_index: Column, span: Column) -> Column:
    """Return one vote per labeler in ``LABELERS`` for a span with a ``value`` and the text ``before`` it."""

    def build_votes(entity: EntityType) -> Column:
        votes = (labeler(entity, span) for labeler in LABELERS.values())
        return F.array(
            *(
                F.lit(ABSTAIN) if vote is None else F.coalesce(vote, F.lit(ABSTAIN))
                for vote in votes
            )
        )

    return F.coalesce(
        *(
            F.when(type_index == i, build_votes(entity))
            for i, entity in enumerate(ENTITY_TYPES.values())
        )
    )
