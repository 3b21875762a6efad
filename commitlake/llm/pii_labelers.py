"""Pattern recognizers that find candidate PII spans, and labeling functions that vote on them.

A labeler returns 1 for PII, -1 for non-PII and 0 to abstain. Individual labelers can be noisy:
their reliabilities are learned from how often they agree.
"""

import ipaddress
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import regex

CONTEXT_CHARS = 40

# Gazetteers. Common given names and surnames in English, German, French and Spanish:
GIVEN_NAMES = frozenset(
    """alice ana andreas anna antonio barbara bob carlos carmen catherine charles daniel david elizabeth emily emma
    francisco hans isabel jacques james jane javier jean jennifer jessica john jose josé joseph juan julia karen klaus
    laura linda lisa luis manuel maria marie mary maría michael michel monika nathalie olivia patricia paul peter
    philippe pierre richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang""".split()
)
SURNAMES = frozenset(
    """anderson becker bernard brown chen clark davis doe dubois dupont durand fernandez fernández fischer garcia
    garcía gonzalez gonzález harris hernandez hoffmann jackson johnson jones kim kumar lee leroy lewis lopez lópez
    martin martinez martínez meyer miller moore moreau müller nguyen patel perez petit pérez rodriguez rodríguez
    sanchez schmidt schneider schulz singh smith sánchez taylor thompson wagner walker wang weber williams
    wilson""".split()
)
# Words that indicate a capitalised phrase is a location or an organisation:
NON_PERSON_WORDS = frozenset(
    """airport avenue bank church city college company corporation county foundation general hospital hotel inc
    institute lake licence license ltd museum park public river road saint school software square street
    university""".split()
)
STREET_TYPES = "Avenue Ave Boulevard Blvd Court Drive Lane Place Road Rd Square Street St Terrace Way".split()
TOP_LEVEL_DOMAINS = frozenset(
    "at au be br ca ch cn com de edu es eu fr gov in info io it jp net nl org uk us".split()
)
IBAN_COUNTRIES = frozenset(
    "AT BE CH CZ DE DK ES FI FR GB GR IE IT LU NL NO PL PT SE".split()
)
# Card number prefixes of the major networks, and access key prefixes of well-known services:
CARD_PREFIXES = (
    "22",
    "23",
    "24",
    "25",
    "26",
    "27",
    "30",
    "34",
    "35",
    "36",
    "37",
    "4",
    "5",
    "60",
    "62",
    "64",
    "65",
)
KEY_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# Placeholder values used for secrets in documentation:
PLACEHOLDERS = frozenset(
    "changeme example false none null password redacted required secret string true your".split()
)

# Keywords just before a candidate that indicate its PII kind, and keywords that indicate it is not PII.
CONTEXT_KEYWORDS = {
    "email": "contact correo courriel email mail reach write",
    "ip": "address client host ip server",
    "card": "amex card carte credit karte mastercard tarjeta visa",
    "phone": "call cell fax handy mobile móvil phone tel telefon telephone teléfono tél téléphone",
    "address": "address adresse dirección home live lives resides ship wohnt",
    "birth_date": "birth birthday born dob geboren nacida nacido né née",
    "iban": "account bank compte cuenta iban konto",
    "name": "author contact dear dr frau herr madame mme monsieur mr mrs ms name patient prof señor señora signed sr",
    "secret": "apikey auth bearer credential key passwd password passwort pwd secret token",
    "ssn": "security social ssn taxpayer",
}
NON_PII_KEYWORDS = frozenset(
    "build checksum commit doi hash invoice isbn md order serial sha sku tracking version".split()
)

KINDS = tuple(CONTEXT_KEYWORDS)


class Candidate(NamedTuple):
    """A candidate PII span with its code point offsets, text and context. `certain` means it passed a strict rule."""

    kind: str
    start: int
    end: int
    certain: bool
    value: str
    before: str
    after: str


def extract_words(text: str) -> list[str]:
    return _LETTERS.findall(text.lower())


def _extract_digits(value: str) -> str:
    return _NON_DIGITS.sub("", value)


def _passes_luhn(value: str) -> bool:
    digits = [int(digit) for digit in reversed(_extract_digits(value))]
    return (
        sum(digits[0::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


def _has_valid_octets(value: str) -> bool:
    return all(
        len(octet := raw.lstrip("0")) <= 3 and int(octet or 0) <= 255
        for raw in value.split(".")
    )


@dataclass(frozen=True)
class PatternRecognizer:
    """Regex recognizer for one PII kind. Extracts the named group `span` if present, otherwise the whole match.

    It runs only on texts that match `trigger`, a much cheaper RE2 prefilter. If a validation `rule`
    is set, matches that pass it are marked `certain` and the rest are dropped.
    """

    kind: str
    trigger: str
    pattern: str
    rule: Callable[[str], bool] | None = None

    def find(self, text: str) -> Iterator[Candidate]:
        for match in regex.finditer(self.pattern, text):
            start, end = match.span("span" if "span" in match.re.groupindex else 0)
            if self.rule is None or self.rule(text[start:end]):
                context = (
                    text[max(0, start - CONTEXT_CHARS) : start],
                    text[end : end + CONTEXT_CHARS],
                )
                yield Candidate(
                    self.kind,
                    start,
                    end,
                    self.rule is not None,
                    text[start:end],
                    *context,
                )


_LETTERS = regex.compile(r"\p{L}+")
_NON_DIGITS = regex.compile("[^0-9]+")
_SECRET_NAME = r"(?i:pass(?:wor[dt]|wd)|pwd|secret|token|key)[\"']? ?[:=] ?[\"']?"
_AT = r" ?[\[({](?i:at)[\])}] ?"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?)"
_STREET = rf"[0-9]{{1,5}}(?: \p{{Lu}}\p{{Ll}}+){{1,3}} (?:{'|'.join(STREET_TYPES)})\b"
_DATE = r"[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}"

# The lookbehinds in the first two patterns don't affect results; they avoid retrying at every character of a long run.
RECOGNIZERS = (
    PatternRecognizer(
        "email",
        "@",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        bool,
    ),
    PatternRecognizer(
        "ip",
        r"\d\.\d+\.\d+\.\d",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _has_valid_octets,
    ),
    PatternRecognizer(
        "card",
        r"(\d[ -]?){15}\d",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda value: 16 <= len(_extract_digits(value)) <= 19 and _passes_luhn(value),
    ),
    PatternRecognizer(
        "phone",
        r"\+\d",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(_extract_digits(value)) <= 15,
    ),
    PatternRecognizer(
        "email",
        _AT,
        rf"(?<![\w.+-])[\w.+-]{{1,64}}{_AT}[\w-]{{1,63}}(?:{_DOT}[\w-]{{1,63}}){{1,5}}",
    ),
    PatternRecognizer(
        "ip",
        r"(?i)[\da-f]:[\da-f]{0,4}:",
        r"(?i)(?<![\w:])[0-9a-f]{1,4}(?::[0-9a-f]{0,4}){2,7}(?![\w:])",
    ),
    PatternRecognizer(
        "card",
        r"(\d[ -]?){12}\d",
        r"\b(?:[0-9]{13,19}|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{4} [0-9]{6} [0-9]{5})\b",
    ),
    PatternRecognizer(
        "phone",
        r"\d{3}[ .-]\d{4}|0\d+[ ./-]\d\d",
        r"(?<![\w+.-])(?:(?:\+[0-9]{1,3} )?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}"
        r"|0[0-9](?:[ .][0-9]{2}){4}|0[0-9]{2,4}[ /-][0-9]{3,4} ?[0-9]{3,4})\b",
    ),
    PatternRecognizer(
        "address",
        _STREET,
        rf"\b{_STREET}(?:, \p{{Lu}}[\p{{L}} ]{{1,30}},? (?:[A-Z]{{2}} )?[0-9]{{5}}\b)?",
    ),
    PatternRecognizer("birth_date", _DATE, rf"\b(?:{_DATE})\b"),
    PatternRecognizer(
        "iban",
        r"[A-Z]{2}\d\d ?[A-Z\d]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
    ),
    PatternRecognizer(
        "name",
        r"\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}",
        r"\b(?=(?P<span>(?P<first>\p{Lu}\p{Ll}{1,20}+) (?!(?P=first)\b)\p{Lu}\p{Ll}{1,20}+\b))",
    ),
    PatternRecognizer(
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME}(?P<span>[^\s\"',;]{{5}}(?:\.*+[^\s\"',;.]++)++)",
    ),
    PatternRecognizer(
        "secret",
        rf"[\w-]{{20}}\d|\d[\w-]{{20}}|{'|'.join(KEY_PREFIXES)}",
        rf"(?a)(?<![\w-])(?:(?:{'|'.join(KEY_PREFIXES)})[\w-]{{16,}}+"
        r"|(?=[A-Za-z_-]*+[0-9])[\w-]{40,}+)",
    ),
    PatternRecognizer("ssn", r"\d{3}-\d\d-\d{4}", r"\b[0-9]{3}-[0-9]{2}-[0-9]{4}\b"),
)

# The standard format of each PII kind.
_STANDARD_FORMATS = {
    "email": rf"[\w.+-]+(?:@|{_AT}).+",
    "ip": r"[0-9.]+|(?i:[23f][0-9a-f]{3}:.+)",
    "card": r"[0-9]{15,16}|[0-9]{4}([ .-])[0-9]{4,6}(?:\1[0-9]{4,5}){1,2}",
    "phone": r"[+(].+|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}|0[0-9].+",
    "address": r".+ [0-9]{5}",
    "birth_date": r".*\b(?:19[0-9]{2}|20[012][0-9])\b.*",
    "secret": r"(?=.*[0-9])(?=.*\p{L}).+|[A-Z0-9]{20}",
    "ssn": r"(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}",
}


def usual_form(candidate: Candidate) -> int:
    return int(
        candidate.kind in _STANDARD_FORMATS
        and bool(regex.fullmatch(_STANDARD_FORMATS[candidate.kind], candidate.value))
    )


def validity(candidate: Candidate) -> int:
    """Vote based on checksum or numbering plan validation, for the kinds that support it."""
    match candidate.kind:
        case "card":
            is_valid = _passes_luhn(candidate.value)
        case "iban":
            compact = candidate.value.replace(" ", "")
            is_valid = (
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case "ip":
            is_valid = candidate.certain or _is_ip_address(candidate.value)
        case "phone":
            return int(
                bool(
                    regex.fullmatch("1?[2-9][0-9]{9}", _extract_digits(candidate.value))
                )
            )
        case _:
            return 0
    return 1 if is_valid else -1


def _is_ip_address(value: str) -> bool:
    try:
        ipaddress.ip_address(value)
    except ValueError:
        return False
    return True


def monotony(candidate: Candidate) -> int:
    """Vote against dummy values with at most two distinct alphanumerics, such as 000-000-0000 or xxxxxxxx."""
    return -int(len(set(filter(str.isalnum, candidate.value))) <= 2)


def known_beginning(candidate: Candidate) -> int:
    match candidate.kind:
        case "card":
            return (
                int(_passes_luhn(candidate.value))
                if candidate.value.startswith(CARD_PREFIXES)
                else -1
            )
        case "iban":
            return int(candidate.value[:2] in IBAN_COUNTRIES)
        case "secret":
            return int(candidate.value.startswith(KEY_PREFIXES))
        case "name":
            return int(extract_words(candidate.value)[0] in GIVEN_NAMES)
    return 0


def known_ending(candidate: Candidate) -> int:
    """Vote for values ending in a known surname or TLD, and for all addresses, as their pattern requires a street type."""
    suffixes = {"email": TOP_LEVEL_DOMAINS, "name": SURNAMES}.get(
        candidate.kind, frozenset()
    )
    return int(
        candidate.kind == "address"
        or not suffixes.isdisjoint(extract_words(candidate.value)[-1:])
    )


def known_harmless(candidate: Candidate) -> int:
    non_pii_words = {"name": NON_PERSON_WORDS, "secret": PLACEHOLDERS}.get(
        candidate.kind, frozenset()
    )
    return -int(not non_pii_words.isdisjoint(extract_words(candidate.value)))


def announced(candidate: Candidate) -> int:
    return int(
        not set(CONTEXT_KEYWORDS[candidate.kind].split()).isdisjoint(
            extract_words(candidate.before)[-3:]
        )
    )


def announced_as_harmless(candidate: Candidate) -> int:
    return -int(not NON_PII_KEYWORDS.isdisjoint(extract_words(candidate.before)[-2:]))


def embedded(candidate: Candidate) -> int:
    """Vote against candidates that are part of a path, an identifier or a longer number."""
    return -int(
        bool(
            regex.search(r"\w[/_-]\Z", candidate.before)
            or regex.match(r"[/_-]\w|\(", candidate.after)
        )
    )


REGEX_LABELERS = (usual_form, validity, monotony)
GAZETTEER_LABELERS = (known_beginning, known_ending, known_harmless)
CONTEXT_LABELERS = (announced, announced_as_harmless, embedded)
LABELERS = REGEX_LABELERS + GAZETTEER_LABELERS + CONTEXT_LABELERS
