"""Drop boilerplate lines by their templates, with built-in functions only.

Lines are parsed as in He et al., "Drain: an online log parsing approach with fixed depth tree"
(2017). The tree's levels are a line's number of tokens and its leading tokens, so a leaf is just a
grouping key. Where that parser updates a leaf's templates line by line, this one lets the leaf's
lines vote on each field, which doesn't depend on their order and needs no leaf in one task.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    bool_or,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    expr,
    flatten,
    greatest,
    isnotnull,
    lit,
    octet_length,
    posexplode,
    posexplode_outer,
    regexp_count,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    try_element_at,
    when,
    xxhash64,
    zeroifnull,
)

from stopwise.llm.columns import let, whole_text
from stopwise.operators.joins import join_lookup, bloom_prefilter
from stopwise.session import keeping_only_result, materialize

# A token with a digit, an at sign or a slash is a number, date, address or path.
_VARIABLE_TOKEN_CHARS = "0-9@/"
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_WILDCARD = "<*>"

_DOCUMENT_KEY = ["doc_id", "text_hash", "text_bytes"]


@dataclass(frozen=True)
class _TemplateConfig:
    min_documents: int
    keep_first: bool
    depth: int
    similarity: float
    min_tokens: int
    short_documents: int
    long_tokens: float
    only_long: bool

    def needed(self, width: Column, constants: Column) -> Column:
        """In how many documents a template with so many constant fields must occur."""
        return (
            when(
                constants < self.min_tokens,
                max(self.short_documents, self.min_documents),
            )
            .when(width > self.long_tokens, min(self.min_documents, 2))
            .otherwise(self.min_documents)
        )

    def quorum(self, width: Column) -> Column:
        """How many of a line's fields are constant at least."""
        but_one = greatest(width - 1, lit(self.depth))
        return F.least(ceil(width * self.similarity), but_one).cast("int")


def drop_template_lines(
    docs: DataFrame,
    min_documents: int = 5,
    keep_first: bool = False,
    depth: int = 2,
    similarity: float = 0.7,
    min_tokens: int = 3,
    short_documents: int = 20,
    long_tokens: float = 50,
    only_long: bool = False,
) -> DataFrame:
    """Remove from ``text`` the lines that, or whose templates, occur in ``min_documents`` or more.

    Lines end at newlines, and tokens are the runs between ASCII white space. A line's template is
    found in three steps:

    1. Numbers, addresses and paths become wildcards, unless the line has nothing else.
    2. The line goes to the leaf for its number of tokens and its first ``depth`` tokens. Each token
       is a field, however long the line or its text.
    3. A field's support is how often its value stands at that place in the leaf. The line's level
       is the support that ``similarity`` of its fields reach, or all but one after the leading ones
       if that is fewer. A field with at most half of the level is variable. So prose that merely
       begins alike has no variable fields.

    Templates of under ``min_tokens`` constant fields also recur by chance, so they must be in at
    least ``short_documents`` documents too. Blank lines have no template, and stay. Lines of over
    ``long_tokens`` tokens never recur by chance, so two documents are enough. With ``only_long``,
    no others are parsed.

    The document with the least id keeps a long line that goes by that rule alone. With
    ``keep_first`` it keeps any line, so that the corpus doesn't lose a much-copied text altogether.
    ``n_lines`` and ``n_dropped`` count the lines before and those removed. ``mostly_copied`` says
    that the removed lines which one other document keeps are over half the bytes of both.

    A text that loses nothing is unchanged, one that loses everything is empty, and a null text
    stays null with no lines. Rows with the same id and text count as one document, and all get the
    same result. Null ids sort first. An empty table gives no rows. Other columns are kept, unless a
    new one has their name.
    """
    rules = _TemplateConfig(
        *(min_documents, keep_first, depth, similarity),
        *(min_tokens, short_documents, long_tokens, only_long),
    )
    dropped = _recurring(_parse_lines(docs, rules), rules)
    return _remove_lines(docs.drop("n_lines", "n_dropped", "mostly_copied"), dropped)


def _parse_lines(docs: DataFrame, rules: _TemplateConfig) -> DataFrame:
    """Each line's ``form``, which is its masked tokens, with their ``width``, ``leaf`` and hash."""
    fewest = math.floor(rules.long_tokens) + 1 if rules.only_long else 1
    lines = docs.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        octet_length("text").alias("text_bytes"),
        split(whole_text(), "\n").alias("lines"),
    ).select(*_DOCUMENT_KEY, posexplode_outer("lines").alias("line", "content"))

    content, form = col("content"), col("form")
    is_plain = ~content.rlike(
        rf"[{_VARIABLE_TOKEN_CHARS}\x09-\x0D]"
    ) & ~content.contains("  ")
    has_constant = content.rlike(
        f"(?<![^{_WHITESPACE_CHARS}])[^{_WHITESPACE_CHARS}{_VARIABLE_TOKEN_CHARS}]++(?![^{_WHITESPACE_CHARS}])"
    )
    spaced = regexp_replace(content, f"[{_WHITESPACE_CHARS}]+", " ")
    masked = regexp_replace(
        spaced,
        f"(?<![^ ])[^ {_VARIABLE_TOKEN_CHARS}]*+[{_VARIABLE_TOKEN_CHARS}][^ ]*+",
        _WILDCARD,
    )
    tokens = trim(when(is_plain, content).when(has_constant, masked).otherwise(spaced))
    width = octet_length(form) - octet_length(replace(form, lit(" "))) + 1
    leaf = xxhash64("width", substring_index(form, " ", rules.depth))
    # Behind generators, form and width aren't computed again for each filter on them.
    return (
        lines.withColumn("line_bytes", octet_length(content))
        .where(col("line_bytes") >= 2 * fewest - 1)
        .select(
            *_DOCUMENT_KEY,
            "line",
            "line_bytes",
            explode_outer(array(tokens)).alias("form"),
        )
        .withColumn("width", explode_outer(array(width)))
        .where((form != "") & (col("width") >= fewest))
        .withColumns({"leaf": leaf, "shape": xxhash64(form)})
    )


@keeping_only_result
def _recurring(parsed: DataFrame, rules: _TemplateConfig) -> DataFrame:
    """The numbers of the lines to be ``dropped``, for each document that has any."""
    width = col("width")
    document = struct(*_DOCUMENT_KEY)
    lines = materialize(parsed.drop("form"), "lines")
    leaves = lines.groupBy("leaf", "width").count()
    busy = leaves.where(col("count") >= rules.needed(width, width))
    busy = materialize(busy.select("leaf"), "leaves")
    lines = bloom_prefilter(lines, busy, "leaf")
    documents = count_distinct(xxhash64("doc_id", "text_hash")).alias("documents")
    shapes = (
        bloom_prefilter(parsed, busy, "leaf")
        .select("shape", "leaf", "width", "form")
        .distinct()
    )
    shapes = materialize(
        shapes.join(lines.groupBy("shape").agg(documents), "shape"), "shapes"
    )

    # A line counts both as it stands and under its template.
    templates = materialize(_infer_templates(shapes, rules), "templates")
    both = "stack(2, shape, width, template, constants) AS (pattern, fixed)"
    places = join_lookup(lines, templates, ["shape"]).select("*", expr(both))
    places = places.where("pattern IS NOT NULL")
    spread = places.groupBy(
        "pattern", rules.needed(width, col("fixed")).alias("needed")
    )
    spread = spread.agg(documents).where("documents >= needed").drop("needed")
    places = join_lookup(places, spread, ["pattern"], "inner")
    places = places.select(*_DOCUMENT_KEY, "line", "line_bytes", "pattern", "documents")
    places = materialize(places, "places")

    is_kept_once = lit(rules.keep_first) | (col("documents") < rules.min_documents)
    keepers = (
        places.where(is_kept_once)
        .groupBy("pattern")
        .agg(F.min(document).alias("keeper"))
    )
    is_most = 2 * F.sum("line_bytes") > greatest("text_bytes", "keeper.text_bytes")
    return (
        join_lookup(places, keepers, ["pattern"])
        .where(~document.eqNullSafe(col("keeper")))
        .repartition("doc_id", "text_hash")
        .groupBy(*_DOCUMENT_KEY, "line", "line_bytes")
        .agg(F.min("keeper").alias("keeper"))
        .groupBy(*_DOCUMENT_KEY, "keeper")
        .agg(
            collect_list("line").alias("lines"),
            (isnotnull("keeper") & is_most).alias("most"),
        )
        .groupBy("doc_id", "text_hash")
        .agg(
            flatten(collect_list("lines")).alias("dropped"),
            bool_or("most").alias("most"),
        )
    )


def _infer_templates(shapes: DataFrame, rules: _TemplateConfig) -> DataFrame:
    """The ``template`` of each ``shape`` that may share one: a hash of its ``constants``.

    A field with a support of 1 needn't vote. If the level is higher it is variable, and otherwise
    no field is.
    """

    def fields_of(rows: DataFrame) -> DataFrame:
        tokens = rows.select("*", posexplode(split("form", " ")).alias("at", "value"))
        field = xxhash64("leaf", "at", "value").alias("field")
        return tokens.select("shape", "width", "documents", field)

    fields = fields_of(
        materialize(_filter_candidate_shapes(shapes, rules), "partnered")
    )
    support = bloom_prefilter(fields_of(shapes), fields, "field").groupBy("field")
    support = support.agg(F.sum("documents").alias("support")).where("support > 1")
    votes = sort_array(collect_list(struct("support", "field")), asc=False).alias(
        "votes"
    )
    voted = (
        join_lookup(fields, support, ["field"], "inner")
        .groupBy("shape", "width")
        .agg(votes)
    )
    level = try_element_at("votes", rules.quorum(col("width")))["support"]
    constant = F.filter("votes", lambda vote: 2 * vote["support"] > level)["field"]
    varying = voted.where(level.isNotNull() & (F.size(constant) < col("width")))
    template = xxhash64(sort_array(constant)).alias("template")
    return varying.select("shape", template, F.size(constant).alias("constants"))


def _filter_candidate_shapes(shapes: DataFrame, rules: _TemplateConfig) -> DataFrame:
    """Leave out shapes that agree with no other in a quorum of fields, which is most of all prose.

    Each variable field spoils at most one run of tokens. So two shapes with one template have all
    but that many of their runs in common, and runs are far fewer than tokens and seldom shared.
    """
    size = max(math.ceil(1 / max(1 - rules.similarity, 0.01)) - 1, 1)
    cut = posexplode(regexp_extract_all("form", lit(f"(?:[^ ]++ ?){{1,{size}}}+"), 0))
    runs = shapes.select("shape", "leaf", cut)
    runs = runs.select("shape", xxhash64("leaf", "pos", "col").alias("run"))
    shared = runs.groupBy("run").count().where("count > 1")
    counts = bloom_prefilter(runs, shared, "run").groupBy("shape").count()
    width = col("width")
    least = ceil(width / size) - (width - rules.quorum(width))
    enough = shapes.join(counts, "shape", "left").where(zeroifnull("count") >= least)
    return bloom_prefilter(shapes, enough, "shape")


def _remove_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    keyed = docs.select(
        "doc_id", xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    text = col("row.text")
    numbers = col("dropped")

    def rest(lines: Column) -> Column:
        kept = array_except(sequence(lit(0), F.size(lines) - 1), numbers)
        return array_join(transform(kept, lambda number: lines[number]), "\n")

    cleaned = when(numbers.isNull(), text).otherwise(let(split(text, "\n"), rest))
    result = join_lookup(keyed, dropped, ["doc_id", "text_hash"]).select(
        col("row").withField("text", cleaned).alias("row"),
        coalesce(regexp_count(text, lit("\n")) + 1, lit(0))
        .cast("long")
        .alias("n_lines"),
        coalesce(array_size(numbers), lit(0)).cast("long").alias("n_dropped"),
        coalesce("most", lit(False)).alias("mostly_copied"),
    )
    return result.select("row.*", "n_lines", "n_dropped", "mostly_copied")
