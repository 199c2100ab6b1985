"""Detection of structured PII and other potential identifiers in a single text.

Every search runs in time linear in the text length, even on long runs of letters or digits.
"""

import re
import string
from collections.abc import Iterable, Iterator, Set
from typing import NamedTuple

BASE_KINDS = ("email", "ip", "card", "phone")
LEARNED_KIND = "identifier"
KINDS = (*BASE_KINDS, LEARNED_KIND)

# Patterns for email local parts and domains, IPv4 addresses, card numbers and phone numbers.
EMAIL_NAME_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
EMAIL_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

# A token containing a digit or an at sign. Single spaces may separate groups of digits.
CANDIDATE = re.compile(
    r"(?<![\w.+/@-])(?=[A-Za-z_.+/-]*+[0-9@])[@+]?\w++(?:[.+/@-]\w++|(?<=[0-9]) [0-9]++\b)*+",
    re.ASCII,
)
# Shorter tokens, such as "2nd", are too common to flag at every occurrence.
MIN_CANDIDATE_LENGTH = 6

# A token that can fill a context pattern's slot, the words in it, and delimiters preceding a value.
SLOT_TOKEN = re.compile(r"""[^\s"'`,;:=()\[\]{}<>]++""")
SLOT_WORD = re.compile(r"[^\W_]++")
VALUE_MARK = re.compile(r"""[:=]|\s["'`]""")

# Matches up to two following words, or the empty string when starting mid-word.
NEXT_WORDS = re.compile(r"(?<=[^\W_])(?=[^\W_])|(?:[\W_]*+[^\W_]++){0,2}")

DIGIT_OR_AT = re.compile(r"[0-9@]")
NOT_DIGITS = re.compile(r"[^0-9]+")


class Span(NamedTuple):
    """The code point range ``[start, end)``. Spans sort by start, then in ``KINDS`` order."""

    start: int
    kind: int
    end: int


def find_base_spans(text: str) -> list[Span]:
    """Return the sorted spans of email addresses, IP addresses, card numbers and phone numbers.

    Each kind is matched left to right without overlaps, but different kinds may overlap. A match
    that fails validation is dropped, and its substrings are not retried.
    """
    if not DIGIT_OR_AT.search(text):
        return []
    by_kind = [
        _find_emails(text),
        (match.span() for match in IP.finditer(text) if _is_ipv4_address(match[0])),
        (
            match.span()
            for match in CARD.finditer(text)
            if _is_card_number(_extract_digits(match[0]))
        ),
        (
            match.span()
            for match in PHONE.finditer(text)
            if 9 <= len(_extract_digits(match[0])) <= 15
        ),
    ]
    return sorted(
        Span(start, kind, end)
        for kind, spans in enumerate(by_kind)
        for start, end in spans
    )


def find_candidate_spans(text: str, known_spans: Iterable[Span]) -> Iterator[Span]:
    """Yield spans resembling codes, numbers or handles that ``known_spans`` do not fully cover."""
    if not DIGIT_OR_AT.search(text):
        return
    covered = _build_coverage_mask(text, known_spans)
    for match in CANDIDATE.finditer(text):
        start, end = match.span()
        if end - start >= MIN_CANDIDATE_LENGTH and 0 in covered[start:end]:
            yield Span(start, KINDS.index(LEARNED_KIND), end)


def find_slot_spans(
    text: str, patterns: Set[tuple[str, str]]
) -> Iterator[tuple[Span, bool]]:
    """Yield ``(span, is_value)`` for any token whose context matches a (side, phrase) pattern.

    Tokens covered by base or candidate spans are skipped. ``is_value`` is true if the token is
    preceded by a colon, an equals sign or a quote.
    """
    tokens, words = [], []
    for match in SLOT_TOKEN.finditer(text):
        if token_words := SLOT_WORD.findall(match[0].lower()):
            end = match.start() + len(match[0].rstrip("."))
            tokens.append(
                (match.start(), end, len(words), len(words) + len(token_words))
            )
            words += token_words

    base_spans = find_base_spans(text)
    previous_end = 0
    covered = _build_coverage_mask(
        text, [*base_spans, *find_candidate_spans(text, base_spans)]
    )
    for start, end, word_start, word_end in tokens:
        contexts = [
            ("before", " ".join(words[max(word_start - n, 0) : word_start]))
            for n in (1, 2)
        ]
        contexts.append(("after", " ".join(words[word_end : word_end + 2])))
        is_uncovered = (text[i].isalnum() and not covered[i] for i in range(start, end))
        if not patterns.isdisjoint(contexts) and any(is_uncovered):
            is_value = bool(VALUE_MARK.search(text, previous_end, start))
            yield Span(start, KINDS.index(LEARNED_KIND), end), is_value
        previous_end = end


def extract_contexts(text: str, spans: Iterable[Span]) -> Iterator[tuple[str, str]]:
    """Yield the text before and after each span, up to two whole words on either side.

    A span that starts or ends mid-word has no context on that side.
    """
    reversed_text = text[::-1]
    for start, _, end in spans:
        left_context = NEXT_WORDS.match(reversed_text, len(text) - start)[0][::-1]
        yield left_context, NEXT_WORDS.match(text, end)[0]


def _build_coverage_mask(text: str, spans: Iterable[Span]) -> bytearray:
    covered = bytearray(len(text))
    for start, _, end in spans:
        covered[start:end] = b"\1" * (end - start)
    return covered


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Match each domain, then scan left for its local part, up to the previous address or at sign."""
    left_bound = 0
    for domain in EMAIL_DOMAIN.finditer(text):
        at_index = domain.start()
        start = left_bound + len(
            text[left_bound:at_index].rstrip(EMAIL_NAME_CHARACTERS)
        )
        left_bound = at_index + 1
        if start < at_index:
            left_bound = domain.end()
            yield start, left_bound


def _extract_digits(text: str) -> str:
    return NOT_DIGITS.sub("", text)


def _is_ipv4_address(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(digits: str) -> bool:
    """Return whether the number has 12 to 19 digits and a valid Luhn checksum."""
    if not 12 <= len(digits) <= 19:
        return False
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0
