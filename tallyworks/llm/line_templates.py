"""Drop boilerplate lines by mining their templates with a fixed-depth tree, in DataFrame operations alone.

As in the log parser Drain (He et al., 2017), tokens with a digit are variable from the start, and a line descends by
its number of tokens and then by its leading tokens to a leaf. Drain then compares lines one at a time; here a leaf's
lines vote instead, which needs only sums and gives the same templates in any order of the rows.
"""

from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_distinct,
    exists,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    repeat,
    rtrim,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tallyworks.llm.texts import text_key, temp_column_name, join_results
from tallyworks.operators.joins import prepare_lookup, broadcast_if_small
from tallyworks.storage import materialize, ensure_parallelism

WILDCARD = "<*>"

_PAIR_KEYS = ["key", "first_key"]


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Lines share a leaf if they agree in length and in `leading_tokens` tokens.

    At least the share `similarity` of a line's tokens stay as they are in its template. A template recurs if it is
    found in `min_documents` different texts; exact copies of a document count once. A line of `long_tokens` tokens or
    more, unless that is None, recurs as soon as two different texts have it word for word.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 10
    long_tokens: int | None = 6


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Two texts are near copies if their sets of runs of `shingle_words` words reach this Jaccard `similarity`."""

    similarity: float = 0.8
    shingle_words: int = 5


def _mask_numeric_tokens(tokens: Column) -> Column:
    return transform(
        tokens, lambda token: when(token.rlike("[0-9]"), WILDCARD).otherwise(token)
    )


def _parse_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    texts = docs.select("doc_id", text_key().alias("key"), "text")
    lines = texts.select(
        "doc_id", "key", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    lines = lines.filter(col("line").rlike(r"\S")).withColumn(
        "tokens", regexp_extract_all("line", lit(r"\S+"), 0)
    )
    leaf = xxhash64(
        size("tokens"), _mask_numeric_tokens(F.slice("tokens", 1, tree.leading_tokens))
    )
    return lines.select("doc_id", "key", "line_no", "tokens", leaf.alias("leaf"))


def _find_candidate_lines(docs: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """The lines in leaves that enough texts reach. A line's ``shape`` is the fingerprint of its masked tokens."""
    lines = _parse_lines(docs, tree)
    reached = lines.groupBy("leaf").agg(count_distinct(xxhash64("key")).alias("texts"))
    busy = prepare_lookup(
        reached.filter(col("texts") >= tree.min_documents).select("leaf")
    )
    candidates = lines.join(busy, "leaf", "left_semi").withColumn(
        "masked", _mask_numeric_tokens(col("tokens"))
    )
    # A row of figures has no wording that would make it boilerplate, so only its exact repeats share a shape.
    has_wording = exists("masked", lambda token: token.rlike(r"\p{L}"))
    candidates = candidates.withColumn(
        "tokens", when(has_wording, col("masked")).otherwise(col("tokens"))
    )
    return materialize(
        candidates.drop("masked").withColumn("shape", xxhash64("tokens"))
    )


def _mine_templates(candidates: DataFrame, tree: TemplateTreeConfig) -> DataFrame:
    """Rows (shape, template) for the shapes whose fixed part is common enough to recur.

    A token's support is the number of lines in its leaf that have it in the same place. A line's level is the support
    that the share `similarity` of its tokens reach, and tokens with less than half that support are variable fields.
    """
    shapes = candidates.groupBy("shape", "leaf", "tokens").agg(
        count_distinct("key").alias("lines")
    )
    cells = materialize(shapes).select(
        "shape",
        "leaf",
        "lines",
        size("tokens").alias("width"),
        posexplode("tokens").alias("place", "token"),
    )
    cells = cells.withColumn("cell", xxhash64("leaf", "place", "token"))
    support = cells.groupBy("cell").agg(F.sum("lines").alias("support"))
    common = prepare_lookup(support.filter(col("support") >= tree.min_documents))
    votes = cells.join(common, "cell").groupBy("shape", "width")
    votes = votes.agg(
        sort_array(collect_list(struct("place", "token", "support"))).alias("votes")
    )
    needed = ceil(F.round(col("width") * tree.similarity, 6)).cast("int")
    level = try_element_at(sort_array("votes.support", asc=False), needed)
    # Generating the level as a column keeps it from being computed anew for every token.
    levelled = votes.filter(size("votes") >= needed).select(
        "*", explode(array(level)).alias("level")
    )
    fixed = levelled.withColumn(
        "fixed", F.filter("votes", lambda vote: 2 * vote["support"] > col("level"))
    )

    def wildcards_before(place: Column, index: Column) -> Column:
        previous = coalesce(get("fixed", index - 1)["place"], lit(-1))
        return repeat(lit(f"{WILDCARD} "), place - previous - 1)

    parts = transform(
        "fixed",
        lambda vote, index: concat(
            wildcards_before(vote["place"], index), vote["token"]
        ),
    )
    template = rtrim(
        concat_ws(" ", parts, wildcards_before(col("width"), size("fixed")))
    )
    return fixed.select("shape", template.alias("template"))


def _count_template_documents(lines: DataFrame) -> DataFrame:
    """Rows (template_id, n_documents, first_key): how many different texts have a template, and the first of them."""
    texts = lines.groupBy("template_id", "key").agg(F.min("doc_id").alias("doc_id"))
    first = F.min(struct(col("doc_id").isNull(), "doc_id", "key"))["key"]
    return texts.groupBy("template_id").agg(
        F.count("*").alias("n_documents"), first.alias("first_key")
    )


def _find_recurring_lines(
    docs: DataFrame, tree: TemplateTreeConfig
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The lines that have a template, the templates that recur, and the wording of all templates."""
    candidates = _find_candidate_lines(docs, tree)
    wording = materialize(
        _mine_templates(candidates, tree).withColumn(
            "template_id", xxhash64("template")
        )
    )
    lines = candidates.drop("tokens", "leaf").join(wording.drop("template"), "shape")
    lines = materialize(lines.drop("shape"))
    recurring = _count_template_documents(lines).filter(
        col("n_documents") >= tree.min_documents
    )
    wording = wording.drop("shape")
    if tree.long_tokens is None:
        return lines, recurring, wording
    long = _parse_lines(docs, tree).filter(size("tokens") >= tree.long_tokens)
    long = long.withColumns(
        {
            "template": concat_ws(" ", "tokens"),
            "template_id": xxhash64("leaf", "tokens"),
        }
    )
    taken = lines.join(prepare_lookup(recurring), "template_id", "left_semi")
    rest = materialize(
        long.select(*lines.columns).join(taken, ["key", "line_no"], "left_anti")
    )
    repeated = _count_template_documents(rest).filter(col("n_documents") > 1)
    return (
        lines.unionByName(rest),
        recurring.union(repeated),
        wording.union(long.select(*wording.columns)),
    )


def find_recurring_templates(
    docs: DataFrame, tree: TemplateTreeConfig = TemplateTreeConfig()
) -> DataFrame:
    """Rows (template, n_documents): what `drop_recurring_lines` removes, with ``<*>`` for each variable field."""
    _, recurring, wording = _find_recurring_lines(docs, tree)
    return (
        wording.join(prepare_lookup(recurring), "template_id")
        .select("template", "n_documents")
        .distinct()
    )


def _remove_lines(docs: DataFrame, doomed: DataFrame, count_as: str) -> DataFrame:
    """`docs` without the lines (key, line_no) of `doomed`, and with their number as the column `count_as`."""
    by_text = doomed.groupBy("key").agg(collect_set("line_no").alias("line_nos"))
    joined, found = join_results(docs, by_text, text_key())
    own = temp_column_name()
    dropped = col(found)["line_nos"]
    kept = array_except(sequence(lit(0), size(own) - 1), dropped)
    rewritten = array_join(transform(kept, lambda line_no: get(own, line_no)), "\n")
    changes = {
        "text": when(dropped.isNull(), col("text")).otherwise(rewritten),
        count_as: coalesce(array_size(dropped), lit(0)).cast("bigint"),
    }
    split_if_needed = when(dropped.isNotNull(), split("text", "\n"))
    return joined.withColumn(own, split_if_needed).withColumns(changes).drop(own, found)


def _build_shingle_sets(texts: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` by ``shingles``, the fingerprints of its different runs of `width` words, without ASCII case."""
    is_ascii = octet_length("text") == length("text")
    lowered = when(is_ascii, lower("text")).otherwise(
        translate("text", ascii_uppercase, ascii_lowercase)
    )
    words = texts.withColumn("words", regexp_extract_all(lowered, lit(r"\S+"), 0))
    count = greatest(size("words") - width + 1, lit(1))
    runs = arrays_zip(*(F.slice("words", first + 1, count) for first in range(width)))
    shingles = array_distinct(transform(runs, lambda run: xxhash64(run)))
    # Generating the set as a column keeps it from being computed anew for every comparison.
    return words.select(
        *texts.drop("text").columns, explode(array(shingles)).alias("shingles")
    )


def _filter_similar_pairs(
    texts: DataFrame, pairs: DataFrame, copies: NearDuplicateConfig
) -> DataFrame:
    """Those `pairs` (key, first_key) whose `texts` (key, text) are near copies of each other."""
    firsts = texts.join(
        prepare_lookup(pairs.select(col("first_key").alias("key")).distinct()),
        "key",
        "left_semi",
    )
    firsts = _build_shingle_sets(
        firsts.dropDuplicates(["key"]), copies.shingle_words
    ).toDF("first_key", "first_shingles")
    later = texts.join(
        prepare_lookup(
            pairs.groupBy("key").agg(collect_set("first_key").alias("first_key"))
        ),
        "key",
    )
    later = _build_shingle_sets(later, copies.shingle_words).withColumn(
        "first_key", explode("first_key")
    )
    own = size("shingles")
    other = size("first_shingles")
    comparable = least(own, other) / greatest(own, other) >= copies.similarity
    shared = size(array_intersect("shingles", "first_shingles"))
    similar = when(comparable, shared / (own + other - shared) >= copies.similarity)
    return materialize(
        later.join(prepare_lookup(firsts), "first_key")
        .filter(similar)
        .select(*_PAIR_KEYS)
        .distinct()
    )


def _exclude_near_duplicates(
    docs: DataFrame, doomed: DataFrame, copies: NearDuplicateConfig
) -> DataFrame:
    """Leave out the `doomed` lines whose text is a near copy of the first text with their template.

    Losing their other lines can set two texts apart, so the pairs are compared again until all that are left hold.
    """
    doomed = materialize(doomed.select(*_PAIR_KEYS, "line_no"))
    texts = docs.select(text_key().alias("key"), "text")
    pairs = _filter_similar_pairs(texts, doomed, copies)
    involved = prepare_lookup(
        pairs.select(explode(array(*_PAIR_KEYS)).alias("key")).distinct()
    )
    texts = materialize(
        texts.join(involved, "key", "left_semi").dropDuplicates(["key"])
    )
    while count := pairs.count():
        left = doomed.join(broadcast_if_small(pairs), _PAIR_KEYS, "left_anti")
        shortened = _remove_lines(
            ensure_parallelism(texts),
            left.join(involved, "key", "left_semi"),
            "dropped",
        )
        pairs = _filter_similar_pairs(shortened.drop("dropped"), pairs, copies)
        if pairs.count() == count:
            return left
    return doomed


def drop_recurring_lines(
    docs: DataFrame,
    tree: TemplateTreeConfig = TemplateTreeConfig(),
    keep_first: bool = False,
    spare: NearDuplicateConfig | None = None,
    count_as: str = "n_dropped_lines",
) -> DataFrame:
    """Remove the lines with a recurring template from ``text``, and add their number as the column `count_as`.

    With `keep_first`, a template's lines stay in the text of the lowest ``doc_id`` that has it (null ids come last,
    ties go by the text's digest), so that no wording vanishes from the corpus. With `spare`, they stay in that text and
    in those that are its near copies both before and after the other lines go: these are better left for a
    deduplication of documents than cut down to their differences. All other texts still lose them.

    Every row stays, even if it loses all its lines, and equal texts are treated alike. Blank lines, lines that repeat
    only within one text, and null or empty texts are left as they are. Other columns may hold anything and pass
    through, except that one named like the new one is replaced.
    """
    lines, recurring, _ = _find_recurring_lines(docs, tree)
    doomed = lines.join(prepare_lookup(recurring), "template_id")
    if keep_first or spare:
        doomed = doomed.filter(col("key") != col("first_key"))
    if spare:
        doomed = _exclude_near_duplicates(docs, doomed, spare)
    return _remove_lines(docs, doomed, count_as)
