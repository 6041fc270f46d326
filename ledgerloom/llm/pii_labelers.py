"""PII detection rules: deterministic patterns, ambiguous candidates and labeling functions.

Four PII types are detected deterministically by a regex and a validator. The other types use
high-recall candidate patterns, and each labeling function votes positive (1), negative (-1) or
abstains (0) on each candidate. All patterns run in time linear in the text length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import regex

# Number of characters before a candidate to search for context cues.
CONTEXT_CHARS = 32

# Gazetteers: common given names and surnames in English, German, French and Spanish, stopwords that
# start or end non-person names, street types, top-level domains, and API key prefixes.
GIVEN_NAMES = """alice ana andreas anna antonio barbara carlos carmen claire daniel david elizabeth
emily emma françois hans isabel james jane javier jean jennifer john jorge josé joseph juan julia
jürgen karen klaus laura linda lucía luis maria marie maría mary michael michel monika nathalie
nicolas patricia paul pedro peter petra pierre richard robert sabine sarah sophie stefan susan
thomas ursula william wolfgang"""
SURNAMES = """anderson becker bernard brown davis doe dubois dupont durand fernández fischer garcia
garcía gonzález hoffmann jackson johnson jones laurent lefebvre lópez martin martínez meyer miller
moore moreau müller petit pérez rodríguez schmidt schneider schulz smith sánchez taylor thompson
wagner weber williams wilson"""
NAME_STOPWORDS = """avenue bank company das dear der die el general inc la le les license los new north
public road saint san south street the united university"""
STREET_TYPES = (
    "ave avenue blvd boulevard court drive lane place rd road square street terrace way"
)
TOP_LEVEL_DOMAINS = "com de edu es eu fr gov info io net org uk"
KEY_PREFIXES = (
    "AKIA",
    "AIza",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
)
CARD_ISSUER_PREFIXES = ("34", "37", "4", "51", "52", "53", "54", "55", "6011")

_TOP_LEVEL_DOMAIN_SET = frozenset(TOP_LEVEL_DOMAINS.split())
_DIGIT_PATTERN = regex.compile("[0-9]")
_LETTERS_PATTERN = regex.compile(r"\p{L}+")
_NON_PII_CUE_PATTERN = regex.compile(
    r"(?ir)\b(version|build|commit|checksum|sha\d*|md5|isbn|order|invoice|serial|sku|released)\b"
    r"(?: (?:no|number|id|on|is))?\W{0,4}"
)


class Span(NamedTuple):
    """A code point range [start, end); ``certain`` is True if a deterministic rule matched it."""

    kind: str
    start: int
    end: int
    certain: bool


def _extract_digits(found: str) -> list[int]:
    return [int(digit) for digit in _DIGIT_PATTERN.findall(found)]


def _passes_luhn(digits: list[int]) -> bool:
    doubled = (sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    return (sum(digits[::-2]) + sum(doubled)) % 10 == 0


def _is_card(found: str) -> bool:
    return 13 <= len(digits := _extract_digits(found)) <= 19 and _passes_luhn(digits)


def _is_ip(found: str) -> bool:
    octets = (octet.lstrip("0") for octet in found.split("."))
    return all((len(octet), octet) <= (3, "255") for octet in octets)


def _is_iban(found: str) -> bool:
    iban = found.replace(" ", "")
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1


def _extract_words(found: str) -> list[str]:
    return _LETTERS_PATTERN.findall(found.lower())


# Maps each deterministic PII type to its (pattern, validator). The patterns never restart inside a
# run of characters that just failed to match, which avoids quadratic time on long runs.
DETERMINISTIC_RULES = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
        ),
        bool,
    ),
    "ip": (regex.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"), _is_ip),
    "card": (regex.compile(r"[0-9](?:[\x20-]?[0-9]++)++"), _is_card),
    "phone": (
        regex.compile(r"\+[0-9][\x20().0-9-]+[0-9]"),
        lambda found: 9 <= len(_extract_digits(found)) <= 15,
    ),
}


def _abstain(_: str) -> None:
    return None


@dataclass(frozen=True)
class AmbiguousKind:
    """An ambiguous PII type. Its labeling functions return True, False, or None to abstain."""

    name: str
    # Prior probability that a candidate is PII.
    prior: float
    candidates: regex.Pattern
    cue: regex.Pattern
    shape: Callable = _abstain
    check: Callable = _abstain
    opening: Callable = _abstain
    closing: Callable = _abstain
    needs_digit: bool = True


def _compile_cue_pattern(keywords: str) -> regex.Pattern:
    """Compile a reverse regex for a keyword, filler words and punctuation before a candidate."""
    fillers = "(?: (?:number|no|is|me|us|at|on))*"
    return regex.compile(rf"(?ir)(?<!\p{{L}})(?:{keywords}){fillers}\W{{1,5}}")


def _shape(pattern: str) -> Callable:
    compiled = regex.compile(pattern)
    return lambda found: True if compiled.fullmatch(found) else None


_NAME_KIND = AmbiguousKind(
    "name",
    0.1,
    regex.compile(r"(?=(\p{Lu}(?<!\w.)\p{Ll}{1,20}+ \p{Lu}\p{Ll}{1,20}+\b))\p{Lu}"),
    _compile_cue_pattern(
        "mr|mrs|ms|dr|prof|herr|frau|madame|monsieur|señor|señora|dear|name|signed"
    ),
    needs_digit=False,
)

_BASE_KINDS = [
    _NAME_KIND,
    AmbiguousKind(
        "mailbox",
        0.4,
        regex.compile(
            r"[\[(]at[\])](?<=([\w.+-]{1,64}) ?....) ?[\w-]{1,63}+"
            r"(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]{1,63}+){1,6}"
        ),
        _compile_cue_pattern("e-?mail|mail|contact|write to"),
        shape=_shape(r".*[\[(]dot[\])].*"),
        closing=lambda found: _extract_words(found)[-1] in _TOP_LEVEL_DOMAIN_SET
        or None,
        needs_digit=False,
    ),
    AmbiguousKind(
        "telephone",
        0.3,
        regex.compile(
            r"[0-9](?<![0-9]{2})(?<=(\(?.))[0-9]{1,4}\)?[ ./-]?[0-9]{3,4}[ .-]?[0-9]{4}(?![0-9])"
        ),
        _compile_cue_pattern(
            "phone|tel|telephone|telefon|téléphone|teléfono|mobile|cell|fax|call"
        ),
        shape=_shape(
            r"\([0-9]{2,5}\) ?[0-9]{3,4}[ -][0-9]{4}|[0-9]{3}([.-])[0-9]{3}\1[0-9]{4}"
        ),
        check=lambda found: None if len(set(_extract_digits(found))) > 1 else False,
    ),
    AmbiguousKind(
        "account",
        0.35,
        regex.compile(r"([0-9](?<![0-9]{2})[0-9]{3}(?:[ .-]?[0-9]{4}){3})(?![0-9])"),
        _compile_cue_pattern("card|visa|mastercard|amex|account|karte|carte|tarjeta"),
        shape=_shape(r"[0-9]{4}([ .-])[0-9]{4}\1[0-9]{4}\1[0-9]{4}"),
        check=_is_card,
        opening=lambda found: found.startswith(CARD_ISSUER_PREFIXES) or None,
    ),
    AmbiguousKind(
        "iban",
        0.35,
        regex.compile(r"([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?)\b"),
        _compile_cue_pattern("iban|account|konto|compte|cuenta"),
        shape=_shape(r"\w{4}(?: \w{1,4})+"),
        check=_is_iban,
    ),
    AmbiguousKind(
        "national_id",
        0.25,
        regex.compile(
            r"([0-9](?<![0-9]{2})[0-9]{2}([ -]?)[0-9]{2}\2[0-9]{4})(?![0-9])"
        ),
        _compile_cue_pattern("ssn|social security|taxpayer|passport"),
        shape=_shape("[0-9]{3}-[0-9]{2}-[0-9]{4}"),
        check=lambda found: False if found.startswith(("000", "666")) else None,
    ),
    AmbiguousKind(
        "birth_date",
        0.1,
        regex.compile(
            r"([0-9](?<![0-9]{2})[0-9]{0,3}([./-])[0-9]{1,2}\2[0-9]{2,4})(?![0-9])"
        ),
        _compile_cue_pattern("born|birth|birthday|dob|geboren|née? le|nacimiento"),
    ),
    AmbiguousKind(
        "street_address",
        0.3,
        regex.compile(r"([0-9](?<![0-9]{2})[0-9]{0,4}(?: \p{Lu}\p{Ll}{1,20}+){2,4})\b"),
        _compile_cue_pattern("address|lives|living|resides|ship to"),
    ),
    AmbiguousKind(
        "secret",
        0.1,
        regex.compile(
            r"[0-9](?<=([A-Za-z0-9_-]*+))[A-Za-z0-9_-]*+(*SKIP)(?<=[A-Za-z0-9_-]{20})"
        ),
        _compile_cue_pattern("token|key|secret|password|passwd|bearer"),
        check=lambda found: len(set(found)) >= 12,
        opening=lambda found: found.startswith(KEY_PREFIXES) or None,
    ),
]


@dataclass(frozen=True)
class Gazetteers:
    """Lowercase lookup sets of given names, surnames, name stopwords and street types."""

    given_names: frozenset[str] = frozenset(GIVEN_NAMES.split())
    surnames: frozenset[str] = frozenset(SURNAMES.split())
    not_names: frozenset[str] = frozenset(NAME_STOPWORDS.split())
    streets: frozenset[str] = frozenset(STREET_TYPES.split())

    def extended(self, **extra_words: Iterable[str]) -> Gazetteers:
        """Return a copy with the given words lowercased and added to the named gazetteers."""
        merged = {
            name: getattr(self, name).union(map(str.lower, extra_words[name]))
            for name in extra_words
        }
        return replace(self, **merged)

    def kinds(self) -> tuple[AmbiguousKind, ...]:
        """Return the ambiguous PII types with labeling functions backed by these gazetteers."""
        labelers_by_kind = {
            "name": {
                "check": lambda found: (
                    None if self.not_names.isdisjoint(_extract_words(found)) else False
                ),
                "opening": lambda found: _extract_words(found)[0] in self.given_names
                or None,
                "closing": lambda found: _extract_words(found)[-1] in self.surnames
                or None,
            },
            "street_address": {
                "closing": lambda found: _extract_words(found)[-1] in self.streets
            },
        }
        return tuple(
            replace(kind, **labelers_by_kind.get(kind.name, {})) for kind in _BASE_KINDS
        )


AMBIGUOUS_KINDS = Gazetteers().kinds()

# Prior accuracy of each labeling function. The order must match the votes in the evidence vector.
LABELERS = {
    "shape": 0.85,
    "check": 0.85,
    "opening_gazetteer": 0.8,
    "closing_gazetteer": 0.8,
    "cue": 0.95,
    "impersonal_cue": 0.95,
    "inside_longer_code": 0.9,
}
FEATURES = [
    "opens_sentence",
    "after_label",
    "quoted",
    "before_stop",
    "has_separators",
    "long",
]


def find_deterministic_spans(text: str) -> list[Span]:
    """Return each deterministic rule's leftmost non-overlapping matches that pass validation."""
    has_digit = _DIGIT_PATTERN.search(text)
    return [
        Span(kind, *match.span(), True)
        for kind, (pattern, validator) in DETERMINISTIC_RULES.items()
        if ("@" in text if kind == "email" else has_digit)
        for match in pattern.finditer(text)
        if validator(match[0])
    ]


def find_name_pairs(text: str) -> Iterator[tuple[str, str, bool]]:
    """Yield (first word, last word, follows a cue) for each name candidate with no cue word."""
    for match in _NAME_KIND.candidates.finditer(text):
        first, *_, last = _extract_words(match[1])
        if not (_NAME_KIND.cue.match(f"{first} ") or _NAME_KIND.cue.match(f"{last} ")):
            left_context = text[max(match.start() - CONTEXT_CHARS, 0) : match.start()]
            yield first, last, bool(_NAME_KIND.cue.match(left_context))


def candidates(
    text: str, kinds: Sequence[AmbiguousKind] = AMBIGUOUS_KINDS
) -> Iterator[tuple[Span, tuple[int, ...]]]:
    """Yield each ambiguous span with its evidence vector: labeler votes, then binary features."""
    has_digit = _DIGIT_PATTERN.search(text)
    for kind in kinds:
        if has_digit or not kind.needs_digit:
            # Patterns anchor on a rare character; group 1 may extend past either end of the match.
            for match in kind.candidates.finditer(text):
                start = match.start(1)
                end = max(match.end(), match.end(1))
                left_context = text[max(start - CONTEXT_CHARS, 0) : start]
                right_context = text[end : end + 2]
                evidence = _extract_evidence(
                    kind, left_context, text[start:end], right_context
                )
                yield Span(kind.name, start, end, False), evidence


def _extract_evidence(
    kind: AmbiguousKind, left_context: str, found: str, right_context: str
) -> tuple[int, ...]:
    def continues_token(context: str) -> bool:
        return context[:1].isalnum() or (
            context[:1] in "-./" and context[1:2].isdigit()
        )

    labels = [
        labeler(found)
        for labeler in (kind.shape, kind.check, kind.opening, kind.closing)
    ]
    votes = [0 if label is None else 2 * label - 1 for label in labels]
    votes.append(1 if kind.cue.match(left_context) else 0)
    votes.append(-1 if _NON_PII_CUE_PATTERN.match(left_context) else 0)
    votes.append(
        -1
        if continues_token(left_context[::-1]) or continues_token(right_context)
        else 0
    )
    prev_char = left_context.rstrip(" \"'")[-1:]
    features = [
        prev_char in ("", ".", "!", "?", "\n"),
        prev_char in (":", "="),
        left_context.endswith(('"', "'")),
        right_context[:1] in ("", ".", ",", "\n"),
        not found.isalnum(),
        len(found) >= 16,
    ]
    return (*votes, *map(int, features))
