"""Generate candidate PII spans and extract their features for a classifier.

Generators optimize for recall only, so their spans overlap and most numeric formats are matched.
Patterns start only at the beginning of a run of matching characters and have limited backtracking,
so each runs in linear time on any text.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    flatten,
    forall,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stopwise.llm.columns import let
from stopwise.llm.spans import (
    slice_indexed_text,
    iban_remainder,
    encode_utf32,
    luhn_remainder,
    match_starts,
)

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "iban", "national_id", "birth_date")


class CandidateGenerator(NamedTuple):
    """A Java regex ``pattern`` whose leftmost non-overlapping matches are candidate spans.

    Matches from a ``base`` generator bypass the classifier and only need to pass validation.
    """

    kind: str
    pattern: str
    base: bool = False


_MAILBOX = "[A-Za-z0-9._%+-]"
_ANY_MAILBOX = r"[\p{L}\p{N}._%+-]"
_LABEL = r"[\p{L}\p{N}-]++"
_AT = r"(?: ?@ ?| ?[\[({](?i:at)[\])}] ?| (?:at|AT) )"
_DOT = r"(?:\.| ?[\[({](?i:dot)[\])}] ?| (?:dot|DOT) )"

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_MAILBOX})){_MAILBOX}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", True),
    CandidateGenerator(
        "email",
        rf"(?<!{_ANY_MAILBOX}){_ANY_MAILBOX}++{_AT}{_LABEL}(?:{_DOT}{_LABEL})++",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9A-Za-z:])[0-9A-Fa-f]{1,4}+(?:::?[0-9A-Fa-f]{1,4}+){2,7}+"
    ),
    CandidateGenerator(
        "card", r"(?<![0-9])[0-9]{4}([ .-]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator("card", r"(?<![0-9])[0-9](?:[ -]?[0-9]){11,18}(?![0-9])"),
    CandidateGenerator(
        "phone", r"(?<![0-9])[+(]?[0-9](?:[ ()./-]{0,2}[0-9]){6,14}(?![0-9])"
    ),
    CandidateGenerator(
        "phone", r"(?<![0-9])\(?[0-9]{3}[ ).-]{1,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "iban", r"(?<![A-Z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?"
    ),
    CandidateGenerator(
        "national_id", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"
    ),
    CandidateGenerator(
        "birth_date", r"(?<![0-9])[0-9]{1,4}([./-])[0-9]{1,2}\1[0-9]{2,4}(?![0-9])"
    ),
)

# Context keywords that precede each kind of PII, and keywords that precede non-PII numbers.
CUES = {
    "email": ("e-mail", "email", "mail", "contact", "write to", "correo", "courriel"),
    "ip": ("ip", "ipv6", "address", "host", "client", "logged in from"),
    "card": ("card", "visa", "mastercard", "amex", "karte", "carte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "cell",
        "fax",
        "telefon",
        "tél",
        "teléfono",
    ),
    "iban": ("iban", "account", "transfer", "konto", "compte", "cuenta"),
    "national_id": ("ssn", "social security", "tax id", "passport", "id number"),
    "birth_date": ("born", "birth", "birthday", "dob", "geboren", "né le", "nacido"),
}
NEGATIVE_CUES = (
    "order",
    "invoice",
    "tracking",
    "serial",
    "isbn",
    "sku",
    "part",
    "item",
    "ticket",
    "ref",
    "version",
    "build",
    "total",
    "price",
    "timestamp",
    "pages",
)

_CONTEXT_CHARS = 32

# Each pattern is a binary feature: whether it matches the value, left context or right context.
_VALUE_PATTERNS = (
    r"^\+",
    r"\(",
    r"^0",
    r"\.",
    "-",
    "/",
    " ",
    "@",
    r"[\[({]",
    r"(?i)\bdot\b",
    "::",
    r"^(19|20)[0-9]{2}\b",
    r"\b(19|20)[0-9]{2}$",
    r"\b(png|jpe?g|gif|svg|css|js)$",
)
_LEFT_CONTEXT_PATTERNS = (r"[\p{L}\p{N}]\z", r"[0-9][ .,:/()-]{1,2}\z", r"[$€£#+] ?\z")
_RIGHT_CONTEXT_PATTERNS = (
    r"^[\p{L}\p{N}]",
    r"^[.,:/-][0-9]",
    r"^ [0-9]",
    r"^ ?(€|USD|EUR|km|kg)",
)


def find_candidate_spans(text: Column) -> Column:
    """Return all generators' spans as ``kind``, ``start``, ``end``, ``base`` and ``value``.

    ``kind`` is an index into :data:`KINDS`. Base matches that fail validation are dropped.
    """

    def run_generators(has_digit: Column) -> Column:
        def extract_matches(generator: CandidateGenerator) -> Column:
            matches = regexp_extract_all(text, lit(generator.pattern), 0)
            return struct(
                lit(KINDS.index(generator.kind)).alias("kind"),
                lit(generator.base).alias("base"),
                lit(generator.pattern).alias("pattern"),
                when(has_digit | lit(generator.kind == "email"), matches).alias(
                    "matches"
                ),
            )

        return F.filter(
            array(*map(extract_matches, GENERATORS)), lambda x: size(x["matches"]) > 0
        )

    def locate_matches(result: Column) -> Column:
        def build_span(start: Column, value: Column) -> Column:
            fields = {
                "kind": result["kind"],
                "start": start,
                "end": start + length(value),
            }
            fields |= {"base": result["base"], "value": value}
            return struct(*(column.alias(name) for name, column in fields.items()))

        starts = match_starts(text, result["pattern"], result["matches"])
        return zip_with(starts, result["matches"], build_span)

    spans = flatten(transform(let(text.rlike("[0-9]"), run_generators), locate_matches))
    return F.filter(
        spans,
        lambda span: ~span["base"] | _passes_validation(span["kind"], span["value"]),
    )


def with_features(candidates: Column, text: Column) -> Column:
    """Add format and context ``features`` to each candidate that isn't ``base``."""

    def featurize_candidates(utf32_text: Column) -> Column:
        def featurize_span(span: Column) -> Column:
            left = slice_indexed_text(
                utf32_text, span["start"] - _CONTEXT_CHARS, span["start"]
            )
            context = array(
                left,
                slice_indexed_text(
                    utf32_text, span["end"], span["end"] + _CONTEXT_CHARS
                ),
            )
            features = let(
                context,
                lambda ctx: _build_features(
                    span["kind"], span["value"], ctx[0], ctx[1]
                ),
            )
            return span.withField("features", when(~span["base"], features))

        return transform(candidates, featurize_span)

    return let(when(size(candidates) > 0, encode_utf32(text)), featurize_candidates)


def _passes_validation(kind: Column, value: Column) -> Column:
    digits = _extract_digits(value)
    octets = split(value, r"\.")
    rules = {
        "ip": forall(
            octets, lambda octet: (octet.try_cast("long") <= 255).eqNullSafe(True)
        ),
        "card": length(digits).between(12, 19) & (luhn_remainder(digits) == 0),
        "phone": length(digits).between(9, 15),
    }
    return coalesce(_select_by_kind(kind, rules), lit(True))


def _build_features(
    kind: Column, value: Column, left_context: Column, right_context: Column
) -> Column:
    def has_preceding_cue(cues: tuple[str, ...]) -> Column:
        return left_context.rlike(
            rf"(?iu)(?<!\p{{L}})({'|'.join(cues)})(?!\p{{L}})[^0-9]*\z"
        )

    group_lengths = transform(
        regexp_extract_all(value, lit("[0-9]+"), 0), lambda x: length(x)
    )
    checks = {
        "card": luhn_remainder(_extract_digits(value)) == 0,
        "iban": iban_remainder(value) == 1,
    }
    features = [
        *(kind == index for index in range(len(KINDS))),
        length(value),
        length(_extract_digits(value)),
        regexp_count(value, lit(r"[^\p{L}\p{N}]+")),
        array_max(group_lengths),
        get(group_lengths, 0),
        length(regexp_extract(reverse(value), "^[0-9]*", 0)),
        _select_by_kind(kind, checks),
        _select_by_kind(
            kind, {name: has_preceding_cue(cues) for name, cues in CUES.items()}
        ),
        has_preceding_cue(NEGATIVE_CUES),
        *map(value.rlike, _VALUE_PATTERNS),
        *map(left_context.rlike, _LEFT_CONTEXT_PATTERNS),
        *map(right_context.rlike, _RIGHT_CONTEXT_PATTERNS),
    ]
    return array(*(coalesce(feature.cast("double"), lit(0.0)) for feature in features))


def _select_by_kind(kind: Column, values: dict[str, Column]) -> Column:
    return coalesce(
        *(when(kind == KINDS.index(name), value) for name, value in values.items())
    )


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")
