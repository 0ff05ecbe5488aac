"""PII type definitions: candidate patterns and the inputs to their labeling functions.

Patterns use Java regex syntax. They use possessive quantifiers and only start matching at the
boundary of a character run, so they take linear time and do not overflow the stack on long texts.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers: common given names, organisation and place keywords, and street types.
GIVEN_NAMES = (
    "Ahmed Alice Ana Andrea Andreas Andrew Anna Anne Antonio Barbara Bob Camille Carlos Carmen "
    "Catherine Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Fatima Francisco "
    "François George Hans Helen Isabel Isabelle Ivan Jacques James Jane Javier Jean Jennifer "
    "Jessica John José Joseph Juan Julia Jürgen Karen Klaus Laura Linda Lisa Lucía Luis Manuel "
    "Margaret Maria María Marie Mary Matthew Michael Michel Miguel Mohammed Monika Nancy Nathalie "
    "Nicolas Olga Olivia Pablo Patricia Paul Pedro Peter Petra Philippe Pierre Priya Richard "
    "Robert Sabine Sandra Sarah Sofia Sophie Stefan Steven Susan Thomas Ursula Wei William Wolfgang"
)
IMPERSONAL_WORDS = (
    "Airport Avenue Bank Bridge City College Commons Company Corporation Foundation Hospital Hotel "
    "Inc Institute Library License Ltd Museum Park Public Road School Square States Street "
    "University Version"
)
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Terrace Way"
)
MAIL_PROVIDERS = "aol gmail gmx hotmail icloud mail orange outlook proton web yahoo"
IBAN_COUNTRIES = "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE SK"
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 62 65"
KEY_PREFIXES = "AIza AKIA ASIA ghp_ gho_ glpat- hf_ sk- sk_live_ xoxb- xoxp-"
# Context words that precede a name but are not part of it.
NAME_CUES = "Contact Dear Dr Frau Hello Herr Hi Madame Mme Monsieur Mr Mrs Ms Name Prof Señor Señora"
# Context words indicating that the following number or code is not PII.
IMPERSONAL_CUES = (
    "article build chapter checksum commit digest hash invoice isbn item md5 model order part "
    "release section serial sha1 sha256 sku tracking version"
)
_PHONE_CUES = (
    "call cell contact fax mobile phone tel telefon teléfono telephone téléphone"
)
_MAIL_CUES = "contact correo courriel e-mail email mail reach write"
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_HEX = "[0-9A-Fa-f]"
_IPV6_GROUP = f"{_HEX}{{1,4}}+"
_KEY_LABEL = "[A-Z ]{0,12}PRIVATE KEY-----"


class PiiKind(NamedTuple):
    """Detection rules for one PII type.

    `pattern` extracts candidates from texts that pass the prefilter named by `needs` (see
    `build_prefilters`). `well_formed` returns the regex labeler's vote, or null to abstain.
    `gazetteer` is a pattern of known substrings, and `cues` lists context words for the type.
    If `is_base` is set, a candidate is PII if and only if it is well formed.
    """

    name: str
    pattern: str
    needs: str
    cues: str
    gazetteer: str | None = None
    well_formed: Callable[[Column], Column] = lambda value: F.lit(None)
    is_base: bool = False


def build_alternation(words: str) -> str:
    """Build a regex that matches any of the space-separated words."""
    return f"(?:{'|'.join(words.split())})"


def build_prefilters(text: Column) -> dict[str, Column]:
    """Build cheap predicates used to skip patterns that cannot match a text."""
    return {
        "text": text.isNotNull(),
        "digit": text.rlike("[0-9]"),
        "at_sign": text.contains("@"),
        "colon": text.contains(":"),
        "password": text.rlike("(?i)passw"),
        "private_key": text.contains("PRIVATE KEY"),
        "spelled_at": text.contains("[at]") | text.contains("(at)"),
    }


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_card_number(value: Column) -> Column:
    def luhn_term(digit: Column, index: Column) -> Column:
        term = digit.cast("int") * (1 + index % 2)
        return F.when(term > 9, term - 9).otherwise(term)

    terms = F.transform(
        F.regexp_extract_all(F.reverse(value), F.lit("[0-9]"), 0), luhn_term
    )
    checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
    return F.when(
        F.length(_extract_digits(value)).between(12, 19), checksum % 10 == 0
    ).otherwise(False)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.concat(F.substr(value, F.lit(5)), F.left(value, F.lit(4)))
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


PII_KINDS = (
    PiiKind(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="at_sign",
        cues=_MAIL_CUES,
        gazetteer=f"@{build_alternation(MAIL_PROVIDERS)}",
        well_formed=lambda value: F.lit(True),
        is_base=True,
    ),
    PiiKind(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        needs="digit",
        cues="address client host ip login server",
        well_formed=lambda value: value.rlike(rf"^(?>{_OCTET}\.){{3}}{_OCTET}$"),
        is_base=True,
    ),
    PiiKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        needs="digit",
        cues="amex card carte credit karte mastercard tarjeta visa",
        gazetteer=f"^{build_alternation(CARD_PREFIXES)}[0-9 -]{{11}}",
        well_formed=_is_card_number,
        is_base=True,
    ),
    PiiKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="digit",
        cues=_PHONE_CUES,
        well_formed=lambda value: F.length(_extract_digits(value)).between(9, 15),
        is_base=True,
    ),
    PiiKind(
        "local_phone",
        r"(?=[(0-9])(?<![0-9+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
        needs="digit",
        cues=_PHONE_CUES,
        well_formed=lambda value: F.when(value.rlike(r"^\(?[2-9].*[.-]"), True),
    ),
    PiiKind(
        "national_id",
        r"[0-9](?<![0-9-][0-9])[0-9]{2}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        needs="digit",
        cues="security social ssn taxpayer",
        well_formed=lambda value: ~value.rlike("^(?:000|666|9)|-00-|0000$"),
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?",
        needs="digit",
        cues="account compte cuenta iban konto",
        gazetteer=f"^{build_alternation(IBAN_COUNTRIES)}",
        well_formed=_is_iban,
    ),
    PiiKind(
        "secret",
        r"(?<![\w-])(?=[\w-]{12})[A-Za-z_-]*+[0-9][\w-]*+",
        needs="digit",
        cues="api_key apikey bearer key passwd password passwort pwd secret token",
        gazetteer=f"^{build_alternation(KEY_PREFIXES)}",
        well_formed=lambda value: F.when(~value.rlike("[A-Za-z]"), False),
    ),
    PiiKind(
        "birth_date",
        r"(?=[0-9])(?<![0-9])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4})",
        needs="digit",
        cues="birth birthday born dob geboren nacida nacido naissance",
    ),
    PiiKind(
        "address",
        r"[0-9](?<![0-9.]{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}++){2,4}",
        needs="digit",
        cues="address lives living resides",
        gazetteer=f" {build_alternation(STREET_TYPES)}$",
    ),
    PiiKind(
        "spelled_email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        needs="spelled_at",
        cues=_MAIL_CUES,
        well_formed=lambda value: F.lit(True),
    ),
    PiiKind(
        "ipv6",
        rf"(?<![\w:])(?:(?:{_IPV6_GROUP}:){{7}}{_IPV6_GROUP}"
        rf"|{_HEX}{{4}}(?::{_IPV6_GROUP}){{0,5}}:(?::{_IPV6_GROUP}){{1,6}})(?!:?\w)",
        needs="colon",
        cues="address client host ip ipv6 login server",
        well_formed=lambda value: value.rlike("[0-9]"),
    ),
    PiiKind(
        "mac_address",
        rf"(?<![\w:])(?:{_HEX}{{2}}:){{5}}{_HEX}{{2}}(?!:?\w)",
        needs="colon",
        cues="address device ether mac",
        well_formed=lambda value: F.when(value.rlike("[A-Fa-f]"), True),
    ),
    PiiKind(
        "password",
        r"""(?<=(?i:passw(?:or)?[dt]) ?[=:] ?["']?)(?=\p{L}*+[^\p{L}\s"'.,])[^\s"']{6,}+""",
        needs="password",
        cues="passwd password passwort",
        well_formed=lambda value: ~value.rlike(r"^[$<{*]"),
    ),
    PiiKind(
        "private_key",
        rf"-----BEGIN {_KEY_LABEL}[\w\s+/=]++-----END {_KEY_LABEL}",
        needs="private_key",
        cues="key",
        gazetteer="^-----BEGIN (?:DSA|EC|ENCRYPTED|OPENSSH|PRIVATE|RSA) ",
        well_formed=lambda value: F.lit(True),
    ),
    PiiKind(
        "name",
        rf"\p{{Lu}}\p{{Ll}}++(?= \p{{Lu}})(?<!{build_alternation(NAME_CUES)})(?: \p{{Lu}}\p{{Ll}}++){{1,2}}",
        needs="text",
        cues=NAME_CUES.lower(),
        gazetteer=f"(?:^| ){build_alternation(GIVEN_NAMES)} ",
    ),
)
