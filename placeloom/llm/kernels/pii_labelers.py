"""Find candidate PII spans in a text and label them with the regex, gazetteer and context labelers.

All searches run in linear time, even on long runs of letters or digits.
"""

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

from placeloom.llm.label_model import ABSTAIN, NO, YES

CONTEXT_CHARS, CONTEXT_WORDS = 48, 3

# Gazetteers: common given names, mail providers, street words, and words that do not occur in personal names.
GIVEN_NAMES = """
    james john robert michael william david richard thomas daniel paul peter george mary patricia jennifer linda
    elizabeth susan sarah karen emma olivia jane alice hans jürgen stefan andreas klaus wolfgang ursula sabine petra
    anna jean pierre michel philippe jacques françois marie nathalie isabelle sophie josé antonio manuel francisco
    juan carlos miguel maría maria carmen lucía laura mohammed ahmed ali fatima ivan olga wei yuki priya
"""
MAIL_PROVIDERS = "gmail googlemail yahoo hotmail outlook icloud proton gmx mail"
STREET_WORDS = (
    "street road avenue lane drive boulevard straße strasse rue calle avenida"
)
NON_PII_WORDS = """
    the this that and of to as is in der die das und le les et el los new united general public national
    license licence version university company inc ltd gmbh foundation institute example sample placeholder null none
    january february july september october november december monday tuesday wednesday thursday friday
"""
# Preceding words that indicate a span is not PII.
NEGATIVE_CUES = "version isbn issn doi commit checksum sha md5 order invoice sku model serial page published released"

_DIGIT = re.compile("[0-9]")
_LETTERS = re.compile(r"[^\W\d_]+")
_LOCAL_PART = re.compile("[A-Za-z0-9._%+-]+")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"[0-9](?<![0-9][0-9])[0-9]*+(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_UPPER = "[A-ZÀ-ÖØ-Þ]"
_LOWER = "[a-zß-öø-ÿ]"
_CAPITALISED = f"{_UPPER}{_LOWER}++"
_AFTER_TITLE = r"\.(?:(?<=Mr\.|Ms\.|Dr\.)|(?<=Mrs\.)|(?<=Prof\.))"
_LEADING_WORD = re.compile(r"([^\W\d_]++)(?:\.? |\Z)")
_ASSIGNMENT = re.compile(r"""[=:] ?["']\Z""")


class Span(NamedTuple):
    kind: str
    start: int
    end: int


def _extract_digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def _is_card(text: str) -> bool:
    digits = _extract_digits(text)
    if not 13 <= len(digits) <= 19:
        return False
    return (
        sum(
            sum(divmod(int(digit) << (i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def _is_ip(text: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in text.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_iban(text: str) -> bool:
    compact = text.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
        == 1
    )


def _find_emails(text: str) -> Iterator[Span]:
    """Find emails by matching the domain, then the local part in reverse, to avoid retrying at every character."""
    reversed_text, prev_end = text[::-1], 0
    for domain in _DOMAIN.finditer(text):
        if local_part := _LOCAL_PART.match(
            reversed_text, len(text) - domain.start(), len(text) - prev_end
        ):
            yield Span("email", len(text) - local_part.end(), domain.end())
            prev_end = domain.end()


_NUMERIC_MATCHERS = {
    "ip": (_IP, _is_ip),
    "card": (_CARD, _is_card),
    "phone": (_PHONE, lambda text: 9 <= len(_extract_digits(text)) <= 15),
}
DETERMINISTIC_KINDS = ("email", *_NUMERIC_MATCHERS)


def find_deterministic_spans(text: str) -> list[Span]:
    """Find well-formed emails, IP addresses, card numbers and international phone numbers.

    Spans are ordered by kind, then start offset. Matches are leftmost and do not overlap within a
    kind. A match that fails validation is not retried.
    """
    spans = list(_find_emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        for kind, (pattern, is_valid) in _NUMERIC_MATCHERS.items():
            spans += [
                Span(kind, *match.span())
                for match in pattern.finditer(text)
                if is_valid(match[0])
            ]
    return spans


class PiiKind(NamedTuple):
    """A high-recall `pattern` for candidate spans, plus the settings each labeler needs to vote on them.

    `form` is the regex labeling function. `hint` is a prefilter: the pattern only runs on texts that match it.
    """

    hint: re.Pattern
    pattern: re.Pattern
    form: Callable[[str], int]
    gazetteer: frozenset[str]
    cues: frozenset[str]


def _make_kind(
    hint: str,
    pattern: str,
    form: Callable[[str], int],
    gazetteer: str = "",
    cues: str = "",
) -> PiiKind:
    return PiiKind(
        re.compile(hint),
        re.compile(pattern),
        form,
        frozenset(gazetteer.split()),
        frozenset(cues.split()),
    )


def _make_regex_labeler(yes: str = "(?!)", no: str = "(?!)") -> Callable[[str], int]:
    """Build a labeler that matches the patterns against the full span. `no` takes precedence over `yes`."""
    is_yes = re.compile(yes).fullmatch
    is_no = re.compile(no).fullmatch
    return lambda text: NO if is_no(text) else YES if is_yes(text) else ABSTAIN


PROBABILISTIC_KINDS = {
    "name": _make_kind(
        "",
        rf"{_UPPER}(?<!\w.){_LOWER}++(?: {_UPPER}\.|{_AFTER_TITLE})?(?:[ -]{_CAPITALISED})++",
        _make_regex_labeler(
            yes=rf"\w+ {_UPPER}\. \w+", no=r"(\w++) \1\b.*|(?:\S++ ){4}.*"
        ),
        GIVEN_NAMES,
        "mr mrs ms dr prof dear name named signed regards sincerely herr frau mme monsieur madame señor señora",
    ),
    "address": _make_kind(
        "[0-9]",
        rf"\b(?:[0-9]{{1,5}},? (?:(?:rue|avenue) (?:d[eu]s? )?(?:la )?)?{_CAPITALISED}(?: {_CAPITALISED}){{0,3}}"
        rf"|(?:Calle|Avenida) {_CAPITALISED},? [0-9]{{1,4}}|{_CAPITALISED}(?<=straße) [0-9]{{1,4}}[a-z]?)\b",
        _make_regex_labeler(yes=r"\w+straße .*", no=r"[0-9]+,? \w+"),
        STREET_WORDS,
        "address lives resides live ship deliver adresse wohnt habite dirección vive",
    ),
    "masked_email": _make_kind(
        r"[\[(]at[\])]",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        _make_regex_labeler(yes=r".*[.\]) ][a-z]{2,6}"),
        MAIL_PROVIDERS,
        "email mail contact write reach kontakt courriel correo",
    ),
    "local_phone": _make_kind(
        "[0-9]",
        r"(?<![\w.+-])(?:\([0-9]{2,5}\) ?|[0-9]{2,5}[ ./-])[0-9]{2,8}(?:[ .-][0-9]{2,8}){0,3}(?![\w-])",
        _make_regex_labeler(
            yes=r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}",
            no=r"(?:\D*\d){1,6}|(?:\D*\d){13,}",
        ),
        cues="phone tel telephone call mobile cell fax telefon handy téléphone portable teléfono móvil",
    ),
    "national_id": _make_kind(
        "[0-9]",
        r"(?<![\w-])[0-9]{3}-?[0-9]{2}-?[0-9]{4}(?![\w-])",
        _make_regex_labeler(
            yes="[0-8][0-9]{2}-[0-9]{2}-[0-9]{4}", no="(?:000|666).*|.*0000"
        ),
        cues="ssn social security passport tax identity ausweis passeport dni",
    ),
    "account": _make_kind(
        "[0-9]",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        lambda text: YES if _is_iban(text) else NO,
        cues="iban account bank transfer konto compte cuenta",
    ),
    "birth_date": _make_kind(
        "[0-9]",
        r"(?<![\w./-])(?:[0-9]{1,2}[./][0-9]{1,2}[./][0-9]{4}|[0-9]{4}-[0-9]{2}-[0-9]{2})(?![\w-])",
        _make_regex_labeler(no="(?!.*(?:19|20)[0-9]{2}).*"),
        cues="born birth birthday dob geboren geburtsdatum né née naissance nacido nacida nacimiento",
    ),
    "secret": _make_kind(
        "[0-9]",
        r"(?<![\w/+-])(?=[A-Za-z_/+-]*+[0-9])(?=[0-9_/+-]*+[A-Za-z])[A-Za-z0-9_/+-]{20,}+(?![\w@])",
        _make_regex_labeler(
            yes="AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk[-_]|xox[abp]-).*",
            no="(?:[^0-9]*+[0-9]){1,2}[^0-9]*",
        ),
        cues="token key secret password passwd bearer apikey credential passwort contraseña",
    ),
}
_IMPERSONAL = frozenset(NON_PII_WORDS.split())
_COUNTER_CUES = frozenset(NEGATIVE_CUES.split())

# (kind, lowercase word) pairs, where the word is evidence for that kind of PII.
Gazetteer = frozenset[tuple[str, str]]
GAZETTEER = frozenset(
    (name, word)
    for name, kind in PROBABILISTIC_KINDS.items()
    for word in kind.gazetteer
)
LABELERS = ("regex", "gazetteer", "context")


class Candidate(NamedTuple):
    """A candidate span with its text, lowercase words, preceding words, and whether it is assigned in quotes."""

    span: Span
    text: str
    words: list[str]
    before: list[str]
    is_assigned: bool


def candidates(text: str, deterministic_spans: list[Span]) -> Iterator[Candidate]:
    """Yield candidates that do not overlap `deterministic_spans`. A name's title or greeting counts only as context."""
    covered = bytearray(len(text) if deterministic_spans else 0)
    for _, start, end in deterministic_spans:
        covered[start:end] = b"\1" * (end - start)
    hint_matches = {
        hint: hint.search(text)
        for hint in {kind.hint for kind in PROBABILISTIC_KINDS.values()}
    }
    for name, kind in PROBABILISTIC_KINDS.items():
        for match in kind.pattern.finditer(text) if hint_matches[kind.hint] else ():
            start, end = match.span()
            while (
                name == "name"
                and (word := _LEADING_WORD.match(text, start, end))
                and word[1].lower() in kind.cues
            ):
                start = word.end()
            if start < end and covered.find(1, start, end) < 0:
                context = text[max(start - CONTEXT_CHARS, 0) : start]
                span_text = text[start:end]
                words = _LETTERS.findall(span_text.lower())
                before = _LETTERS.findall(context.lower())[-CONTEXT_WORDS:]
                yield Candidate(
                    Span(name, start, end),
                    span_text,
                    words,
                    before,
                    bool(_ASSIGNMENT.search(context[-3:])),
                )


def _regex_vote(candidate: Candidate) -> int:
    """Vote on the span's format. For a secret assigned as a quoted value, vote YES instead of abstaining."""
    vote = PROBABILISTIC_KINDS[candidate.span.kind].form(candidate.text)
    return (
        YES
        if vote == ABSTAIN and candidate.span.kind == "secret" and candidate.is_assigned
        else vote
    )


def _gazetteer_vote(candidate: Candidate, gazetteer: Gazetteer) -> int:
    if any((candidate.span.kind, word) in gazetteer for word in candidate.words):
        return YES
    return ABSTAIN if _IMPERSONAL.isdisjoint(candidate.words) else NO


def _context_vote(candidate: Candidate) -> int:
    """Vote based on the nearest cue word preceding the span."""
    cues = PROBABILISTIC_KINDS[candidate.span.kind].cues
    votes = (
        YES if word in cues else NO
        for word in candidate.before[::-1]
        if word in cues or word in _COUNTER_CUES
    )
    return next(votes, ABSTAIN)


def apply_labelers(candidate: Candidate, gazetteer: Gazetteer) -> list[int]:
    """Return each labeler's vote, in `LABELERS` order."""
    return [
        _regex_vote(candidate),
        _gazetteer_vote(candidate, gazetteer),
        _context_vote(candidate),
    ]
