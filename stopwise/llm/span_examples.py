"""Generate synthetic PII training examples for an unannotated corpus.

Random values in PII formats and similar non-PII formats are inserted into excerpts of the corpus,
so the classifier is trained on them in the context of the corpus's own words and symbols.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    create_map,
    explode,
    greatest,
    left,
    length,
    lit,
    lpad,
    pmod,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from stopwise.llm.samples import sample_doc_ids, with_texts
from stopwise.llm.span_candidates import CUES, NEGATIVE_CUES
from stopwise.llm.spans import iban_remainder, luhn_remainder
from stopwise.session import materialize, materialize_and_measure

# Characters for each format placeholder. A trailing "$" is a Luhn digit, "^^" the IBAN check digits.
_ALPHABETS = {
    "#": "0123456789",
    "%": "123456789",
    "&": "0123456789abcdef",
    "?": "abcdefghijklmnopqrstuvwxyz",
    "!": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
}

# Formats that are PII unless the context indicates otherwise.
_UNAMBIGUOUS_FORMATS = {
    "email": (
        "?????.??????@?????.com",
        "???.##@????#.???????.org",
        "é???ñ?@?????.fr",
        "?????? [at] ????? [dot] com",
        "????(at)??????.de",
        "?????.?? at ?????? dot org",
        "?????# @ ?????.net",
    ),
    "ip": (
        "2&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&:&&&&",
        "2&&&:&&&::&&&&:%",
        "fe80::&&&:&&&&:&&",
    ),
    "card": (
        "4### #### #### ###$",
        "5###-####-####-###$",
        "###############$",
        "3### ###### ####$",
        "4###.####.####.###$",
        "################",
        "#### #### #### ####",
        "####-####-####-####",
    ),
    "phone": (
        "(%##) ###-####",
        "%##-###-####",
        "%##.###.####",
        "1-8##-###-####",
        "+% (###) ###-####",
        "+%# ## #### ####",
        "+%##########",
        "0%# #### ####",
        "0% ## ## ## ##",
        "0%##/#######",
        "0%### ######",
        "00%# ### #######",
    ),
    "iban": (
        "DE^^ #### #### #### #### ##",
        "GB^^!!!!##############",
        "NL^^ !!!! #### #### ##",
    ),
    "national_id": ("###-##-####",),
}

# Formats that are PII only when preceded by a cue.
_AMBIGUOUS_FORMATS = {
    "phone": ("%#########", "0##########", "%##-####", "%## ### ###"),
    "national_id": ("%########",),
    "birth_date": ("19##-0%-1#", "1#/0%/19##", "0%.0%.20##", "%/2%/##", "20##-1%-0%"),
}

# Formats that are never PII: versions, amounts, ISBNs, years, times, hashes, filenames and codes.
_NON_PII_FORMATS = (
    "%.%#.####",
    "%#.#.%####",
    "%.###.###",
    "% ### ### ###",
    "%####.##",
    "#.##############",
    "978-%-###-#####-#",
    "978##########",
    "19##-20##",
    "20## 20## 20##",
    "17###########",
    "%# %# %# %# %# %#",
    "% % % % % % % %",
    "1#:3#:4#",
    "20##-0%-1# 1#:3#:4#",
    "&" * 40,
    "???########???",
    "%#######",
    "????? at ??????.com",
    "?????@2x.png",
    "??????@%.##.#",
    "!!## #### #### ####",
    "!!##!!!!########",
    "#" * 22,
)

_CUE_SEPARATORS = (" ", ": ", " is ", ". ", " no. ", " me on ")
_ENDINGS = (" ", " ", " ", ". ", ", ", "\n", ") ", "!! ", "*** ")

_EXCERPT, _SIDE = 400, 40
_EXAMPLES_PER_TEXT = 8


class _ExampleTemplate(NamedTuple):
    kind: str
    format: str
    cues: tuple[str, ...]


def generate_annotated_examples(docs: DataFrame, count: int = 12_000) -> DataFrame:
    """Generate about ``count`` short texts, each annotated with the ``spans`` of any inserted PII.

    Excerpts come from a deterministic sample of the documents. Existing digits and at signs are
    removed because they could be unlabelled PII. Returns no rows if no document has an id.
    """
    ids = sample_doc_ids(
        docs.select("doc_id").dropna().distinct(), count // _EXAMPLES_PER_TEXT + 1
    )
    excerpt_pos = (
        pmod(xxhash64("doc_id"), greatest(length("text") - _EXCERPT, lit(1))) + 1
    )
    cleaned = translate(
        substring("text", excerpt_pos.cast("int"), _EXCERPT), "0123456789@", ""
    )
    excerpts = with_texts(ids, docs).select("doc_id", cleaned.alias("host"))
    excerpts, metrics = materialize_and_measure(excerpts, "hosts", texts=F.count("*"))
    example_numbers = sequence(lit(1), lit(math.ceil(count / max(metrics["texts"], 1))))

    templates = [
        "\t".join([kind, fmt, *cues]) for kind, fmt, cues in _build_example_templates()
    ]
    exploded = excerpts.withColumn("number", explode(example_numbers))
    exploded = exploded.withColumn(
        "specimen", split(_random_choice(_string_array(templates), "specimen"), "\t")
    )
    kind = col("specimen")[0]
    template = col("specimen")
    cue = _random_choice(F.slice(template, 3, size(template)), "cue")
    prefix = when(cue == "", "").otherwise(
        concat(cue, _random_choice(_string_array(_CUE_SEPARATORS), "link"))
    )
    insert_pos = _random_int(length("host") + 1, "cut")
    left_context = right(left("host", insert_pos), lit(_SIDE))
    segments = exploded.select(
        kind.alias("kind"),
        concat(left_context, lit(" "), prefix).alias("before"),
        _fill_placeholders(template[1]).alias("value"),
        concat(
            _random_choice(_string_array(_ENDINGS), "ending"),
            substring("host", insert_pos + 1, _SIDE),
        ).alias("after"),
    )
    start = length("before")
    value = _with_check_digits(col("value"))
    span = struct("kind", start.alias("start"), (start + length("value")).alias("end"))
    spans = F.filter(array(span), lambda x: x["kind"] != "").alias("spans")
    examples = segments.select(concat("before", value, "after").alias("text"), spans)
    return materialize(examples.hint("rebalance"), "examples")


def _build_example_templates() -> list[_ExampleTemplate]:
    """Build templates for every format, with and without a cue. Negatives have an empty kind."""
    templates = [
        _ExampleTemplate("", fmt, cues)
        for fmt in _NON_PII_FORMATS
        for cues in (("",), NEGATIVE_CUES)
    ]
    for kind, formats in _UNAMBIGUOUS_FORMATS.items():
        templates += [
            _ExampleTemplate(kind, fmt, cues)
            for fmt in formats
            for cues in (("",), CUES[kind])
        ]
    templates += [
        _ExampleTemplate("", fmt, NEGATIVE_CUES)
        for fmt in _UNAMBIGUOUS_FORMATS["card"]
        if "$" not in fmt
    ]
    for kind, formats in _AMBIGUOUS_FORMATS.items():
        variants = (kind, CUES[kind]), ("", ("",)), ("", NEGATIVE_CUES)
        templates += [
            _ExampleTemplate(label, fmt, cues)
            for fmt in formats
            for label, cues in variants
        ]
    return templates


def _fill_placeholders(fmt: Column) -> Column:
    alphabets = create_map(*(lit(item) for pair in _ALPHABETS.items() for item in pair))

    def sample_character(placeholder: Column, index: Column) -> Column:
        alphabet = coalesce(try_element_at(alphabets, placeholder), placeholder)
        return substring(alphabet, _random_int(length(alphabet), index) + 1, 1)

    return array_join(transform(split(fmt, ""), sample_character), "")


def _with_check_digits(value: Column) -> Column:
    def substitute(placeholder: str, digits: Column) -> Column:
        padded = lpad(digits.cast("string"), len(placeholder), "0")
        return replace(value, lit(placeholder), padded)

    luhn = luhn_remainder(regexp_replace(substitute("$", lit(0)), "[^0-9]", ""))
    return (
        when(value.endswith("$"), substitute("$", (10 - luhn) % 10))
        .when(
            value.contains("^^"),
            substitute("^^", 98 - iban_remainder(substitute("^^", lit(0)))),
        )
        .otherwise(value)
    )


def _string_array(values: list[str] | tuple[str, ...]) -> Column:
    return split(lit("|".join(values)), r"\|")


def _random_choice(options: Column, salt: str) -> Column:
    return options[_random_int(size(options), salt)]


def _random_int(upper_bound: Column, salt: Column | str) -> Column:
    return pmod(xxhash64("doc_id", "number", lit(salt)), upper_bound).cast("int")
