"""Dropping lines whose template recurs across unrelated documents.

Lines are parsed by a tree of fixed depth: token count first, then the
leading tokens, with digits generalised. In a leaf, lines that mostly agree
with the most frequent one share its template; the places where they differ
are its variable fields. The lines left over get further templates alike.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from visitflow.llm.components import connected_components
from visitflow.llm.frames import free_name, settled

#: Leading tokens that lead to a leaf, after the token count.
LEADING_TOKENS = 3

#: Share of equal tokens from which two lines of a leaf have one template.
ALIKE = 0.7

#: Unrelated documents from which a template counts as recurring.
MIN_DOCUMENTS = 10

#: Lines of a leaf among which the first pass looks for models.
FIRST_MODELS = 16

#: Words in a run; texts are compared by the runs they share.
RUN_WORDS = 5

#: Smallest run hashes that stand for a text.
SKETCH_RUNS = 64

#: Marks of a text, and the samples of its runs that each mark joins.
MARKS, MARK_SAMPLES = 4, 3


def _general(line: Column) -> Column:
    """A line with its numbers generalised and no outer white space."""
    return F.trim(F.regexp_replace(line, "[0-9]+", "0"), F.lit(" \t\r"))


def _text_lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _document_lines(docs: DataFrame, *columns: Column) -> DataFrame:
    """columns, and each distinct general line of a document: line, line_key, leaf."""
    lines = F.array_distinct(F.filter(F.transform(_text_lines(F.col("text")), _general),
                                      lambda x: x != ""))
    tokens = F.split("line", " ")
    # What stands beside explode() would be worked out for every line, and
    # explode() itself, unlike explode_outer(), would ask for the lines twice.
    return (docs.select(*columns, lines.alias("lines")).withColumn("line", F.explode_outer("lines"))
            .drop("lines").where("line is not null")
            .withColumn("leaf", F.xxhash64(F.size(tokens), F.slice(tokens, 1, LEADING_TOKENS)))
            .withColumn("line_key", F.xxhash64("line")))


def _models(lines: DataFrame, most: int, same: Callable[[Column, Column], Column]) -> DataFrame:
    """of_leaf, models: of each leaf's most frequent lines those unlike all before them."""
    order = Window.partitionBy("leaf").orderBy(F.desc("n"), "line_key")
    first = (lines.withColumn("turn", F.row_number().over(order)).where(F.col("turn") <= most)
             .groupBy(F.col("leaf").alias("of_leaf"))
             .agg(F.array_sort(F.collect_list(F.struct("turn", "line_key", "tokens"))).alias("first")))
    chosen = F.aggregate("first", F.slice("first", 1, 1), lambda models, line: F.when(
        F.exists(models, lambda m: same(m["tokens"], line["tokens"])), models)
        .otherwise(F.concat(models, F.array(line))))
    return first.select("of_leaf", chosen.alias("models"))


def _shared_templates(docs: DataFrame, leaves: DataFrame, alike: float,
                      min_documents: int) -> DataFrame:
    """known_key, template: the lines of the leaves, each with the key of its template's model.

    A leaf's most frequent line is a model, and so is the most frequent one of
    those unlike all models before it, until fewer than min_documents lines
    are left. Each pass looks for more models than the one before, so that
    there are few passes.
    """

    def same(a: Column, b: Column) -> Column:
        equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda x: x))
        return (F.size(a) == F.size(b)) & (equal >= alike * F.size(a))

    wanted = leaves.select(F.col("leaf").alias("of_leaf"))
    rest = settled(
        _document_lines(docs).join(wanted, F.col("leaf") == F.col("of_leaf"), "left_semi")
        .groupBy("leaf", "line_key")
        .agg(F.count("leaf").alias("n"), F.split(F.any_value("line"), " ").alias("tokens")))
    found, most = rest.limit(0).select(F.col("line_key").alias("known_key"),
                                       F.col("line_key").alias("template")), FIRST_MODELS
    while not rest.isEmpty():
        model = F.try_element_at(F.filter("models", lambda m: same(m["tokens"], F.col("tokens"))),
                                 F.lit(1))
        told = settled(rest.join(_models(rest, most, same), F.col("leaf") == F.col("of_leaf"))
                       .select("leaf", "line_key", "n", "tokens", model["line_key"].alias("template")))
        found = found.union(told.where("template is not null").select("line_key", "template"))
        left = told.where("template is null").drop("template")
        enough = (left.groupBy(F.col("leaf").alias("of_leaf")).agg(F.sum("n").alias("lines"))
                  .where(F.col("lines") >= min_documents))
        rest = settled(left.join(enough, F.col("leaf") == F.col("of_leaf"), "left_semi"))
        most *= 4
    return found


def _with_marks(docs: DataFrame) -> DataFrame:
    """docs with marks: numbers of which two texts share one if most of their runs are equal.

    A mark joins samples that all have to agree, so that texts with only some
    lines in common seldom share one.
    """

    def run_hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - RUN_WORDS, F.lit(0)))
        every = F.transform(starts, lambda i: F.xxhash64(  # slice() would copy all words each time
            *[F.get(words, i + n) for n in range(RUN_WORDS)]))
        return F.slice(F.sort_array(F.array_distinct(every)), 1, SKETCH_RUNS)

    def marks(runs: Column) -> Column:
        sample = lambda n: F.array_min(F.transform(runs, lambda run: F.xxhash64(run, F.lit(n))))
        return F.array(*[F.xxhash64(*[sample(m * MARK_SAMPLES + n) for n in range(MARK_SAMPLES)])
                         for m in range(MARKS)])

    # As a lambda's argument a value is worked out once, however often it is used.
    once = lambda value, then: F.transform(F.array(value), then)[0]
    words = F.split(F.coalesce("text", F.lit("")), " ")
    return docs.withColumn("marks", once(once(words, run_hashes), marks))


def _families(marks: DataFrame) -> DataFrame:
    """node, component: texts, by the hash of their marks, that chain up by shared marks.

    marks has one column, marks. Texts that share no mark are left out.
    """
    held = settled(marks.distinct().select(F.xxhash64("marks").alias("text_key"),
                                           F.explode("marks").alias("mark")))
    shared = (held.groupBy(F.col("mark").alias("of_mark"))
              .agg(F.min("text_key").alias("least"), F.count("text_key").alias("n")).where("n > 1"))
    return connected_components(held.join(shared, F.col("mark") == F.col("of_mark"))
                                .select("text_key", "least"))


def recurring_lines(docs: DataFrame, alike: float = ALIKE,
                    min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """doc_id and line_key of each line whose template recurs.

    A template recurs if min_documents unrelated documents hold it. Copies of
    a document, edited or not, count as one, as they share most runs of words:
    a document that was copied often keeps its text.
    """
    found = settled(_document_lines(_with_marks(docs), F.col("doc_id"), F.col("marks")).drop("line"))
    leaves = settled(
        found.groupBy("leaf", "line_key").agg(F.count("leaf").alias("n"))
        .groupBy("leaf").agg(F.sum("n").alias("n"), F.count("n").alias("kinds"))
        .where(F.col("n") >= min_documents))
    templates = _shared_templates(docs, leaves.where("kinds > 1"), alike, min_documents)
    frequent = leaves.select(F.col("leaf").alias("of_leaf"))
    held = settled(found.join(frequent, F.col("leaf") == F.col("of_leaf"), "left_semi")
                   .select("line_key", "marks").distinct())
    kinds = settled(
        held.withColumn("text_key", F.xxhash64("marks"))
        .join(_families(held.select("marks")), F.col("text_key") == F.col("node"), "left")
        .select("line_key", F.coalesce("component", "text_key").alias("family")).distinct()
        .join(templates, F.col("line_key") == F.col("known_key"), "left")
        .select("line_key", "family", F.coalesce("template", "line_key").alias("template")))
    recurring = (
        kinds.select("template", "family").distinct()
        .groupBy("template").agg(F.count("family").alias("families"))
        .where(F.col("families") >= min_documents)
        .select(F.col("template").alias("recurring")))
    dropped = (kinds.join(recurring, F.col("template") == F.col("recurring"), "left_semi")
               .select(F.col("line_key").alias("dropped_key")).distinct())
    return found.join(dropped, F.col("line_key") == F.col("dropped_key"), "left_semi").select(
        "doc_id", "line_key")


def drop_recurring_lines(docs: DataFrame, alike: float = ALIKE,
                         min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """docs without the lines whose template recurs across unrelated documents.

    docs has doc_id and text; all its columns and rows stay, with text changed
    and n_chars, if there is one, brought up to date. Empty lines stay. A text
    that loses all its lines is empty; a null text stays null. Rows that share
    a doc_id, or have none, lose the same lines.
    """
    of, keys = free_name(docs, "lines_of"), free_name(docs, "line_keys")
    dropped = (recurring_lines(docs.select("doc_id", "text"), alike, min_documents)
               .groupBy(F.col("doc_id").alias(of)).agg(F.collect_set("line_key").alias(keys)))
    kept = F.array_join(F.filter(_text_lines(F.col("text")), lambda line: ~F.array_contains(
        F.col(keys), F.xxhash64(_general(line)))), "\n")
    text = F.when(F.col(keys).isNull(), F.col("text")).otherwise(kept)
    out = (docs.join(dropped, docs["doc_id"].eqNullSafe(dropped[of]), "left")
           .withColumn("text", text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)
