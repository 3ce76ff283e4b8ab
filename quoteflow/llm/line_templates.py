"""Dropping lines that follow a template recurring across documents.

Lines are sorted into a tree of fixed depth: by their number of tokens, then by their
leading tokens. Tokens that hold digits are variable fields from the start, if at least half
of the line are words without digits; rows of numbers are data and stand for themselves. Within a leaf
that lines of many documents reach, a position keeps its token if most lines agree on it
and becomes a variable field otherwise. That gives the leaf's template; lines that differ from
it too much stand for themselves. A template found in enough documents is
boilerplate: it stays in the first document that has it and is dropped from all others.

Copies of a document repeat all of its lines, which doesn't make them boilerplate. So each
group of copies counts as one document. What tells documents apart is the text that they
share with the fewest others: a block that many documents end with never decides it, however
long it is, and a few edited lines don't make a copy another document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteflow.llm.tables import saved, with_text

#: Levels of leading tokens below the number of tokens.
TREE_DEPTH = 3
#: Documents that a template has to occur in.
LEAST_DOCUMENTS = 10
#: Share of the tokens after the leading ones in which a line has to agree with its leaf's template.
LEAST_AGREEMENT = 0.6
#: Share of its text that a document has to have for itself, or it is a copy.
OWN_TEXT = 0.1
FIELD = "<*>"
#: Characters from which on a repeated line is no accident.
LONG_LINE = 60
#: The beginning of a token up to its first letter.
WORD = r"(?<!\S)[^\s\p{L}]*\p{L}"


def _origins(split: DataFrame, held: DataFrame) -> DataFrame:
    """(doc_id, origin): the same origin for copies of a document, edited ones included.

    ``held`` has the lines whose template occurs in several documents, and in how many.
    Beginning with the rarest text, a document is followed until ``OWN_TEXT`` of it is
    covered. If lines of its own suffice, they are its origin. Otherwise it is one of about
    ``level`` copies, and the most common line that so many share stands for all of them.
    """
    lines = F.filter("lines", lambda x: F.trim(x) != "")
    texts = split.select("doc_id", F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes"), F.length(F.array_join(lines, "")).alias("total"))
    shared = held.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("documents", "template", "size"))).alias("shared"), F.sum("size").alias("size"), F.collect_list("line").alias("lines")
    )
    start = F.struct((F.col("total") - F.col("size")).alias("size"), F.lit(0).cast("bigint").alias("level"))
    level = F.aggregate(
        "shared",
        start,
        lambda s, x: F.when(s["size"] >= OWN_TEXT * F.col("total"), s).otherwise(F.struct((s["size"] + x["size"]).alias("size"), x["documents"].alias("level"))),
    )["level"]
    alike = F.filter("shared", lambda x: (2 * x["documents"] >= F.col("level")) & (x["documents"] <= 2 * F.col("level")))
    origin = F.when(F.col("level") == 0, F.array_min(F.array_except("hashes", "lines"))).otherwise(F.array_max(alike)["template"])
    return shared.join(texts, "doc_id").withColumn("level", level).select("doc_id", origin.alias("origin"))


def recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """(doc_id, line): hashes of the lines that each document has to lose."""
    split = documents.filter("doc_id is not null and text is not null").select("doc_id", F.array_distinct(F.split("text", "\n")).alias("lines"))
    lines = split.select("doc_id", F.explode("lines").alias("text"))
    masked = F.when(F.col("text").rlike("[0-9]"), F.trim(F.regexp_replace("text", r"\S*[0-9]\S*", FIELD)))
    lines = lines.filter(F.trim("text") != "").withColumn("masked", masked)
    lines = lines.withColumn("words", F.when(F.col("masked").isNotNull(), F.regexp_count("masked", F.lit(WORD))))

    def spaces(text: str):
        return F.length(text) - F.length(F.replace(text, F.lit(" ")))

    text = F.when(2 * F.col("words") > spaces("masked"), F.col("masked")).otherwise(F.trim("text"))
    numbers = F.coalesce((F.col("words") == 0) & (F.length("text") < LONG_LINE), F.lit(False))
    parsed = lines.select("doc_id", F.xxhash64("text").alias("line"), F.length("text").alias("size"), numbers.alias("numbers"), text.alias("text"))
    leaves = parsed.withColumn("leaf", F.xxhash64(spaces("text"), F.substring_index("text", " ", TREE_DEPTH)))
    # Documents per leaf: one row for each document and leaf, then a count.
    busy = leaves.select("leaf", "doc_id").distinct().groupBy("leaf").agg(F.count("*").alias("documents")).filter(F.col("documents") >= least)
    members = saved(leaves.join(busy.select("leaf"), "leaf").withColumn("tokens", F.split("text", " ")).drop("text"))

    sizes = members.groupBy("leaf").agg(F.count("*").alias("lines"))
    seen = members.select("leaf", F.posexplode("tokens").alias("at", "token")).groupBy("leaf", "at", "token").agg(F.count("*").alias("n"))
    agreed = seen.join(sizes, "leaf").filter(2 * F.col("n") > F.col("lines"))
    template = agreed.groupBy("leaf").agg(F.map_from_entries(F.collect_list(F.struct("at", "token"))).alias("template"), F.count_if(F.col("token").rlike(r"\p{L}")).alias("words"))
    same = F.size(F.filter("tokens", lambda t, i: (i >= TREE_DEPTH) & (t == F.element_at("template", i))))
    matches = F.coalesce((same >= LEAST_AGREEMENT * (F.size("tokens") - TREE_DEPTH)) & (2 * F.col("words") >= F.size("tokens")), F.lit(False))
    own = F.when(matches, F.col("leaf")).otherwise(F.xxhash64("tokens"))
    templated = saved(members.join(template, "leaf", "left").select("doc_id", "line", "size", "numbers", own.alias("template")))

    common = templated.groupBy("template").agg(F.count_distinct("doc_id").alias("documents")).filter(F.col("documents") >= least)
    held = saved(templated.join(common, "template"))
    groups = held.filter("not numbers").join(_origins(split, held), "doc_id").groupBy("template", "origin").agg(F.min("doc_id").alias("first"))
    recurring = groups.groupBy("template").agg(F.min("first").alias("first"), F.count("*").alias("different")).filter(F.col("different") >= least)
    return held.join(recurring, "template").filter("doc_id > first").select("doc_id", "line")


def drop_recurring_lines(documents: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """``documents`` without recurring lines, with all columns, and ``n_dropped`` lines.

    ``doc_id`` should be unique. Blank lines stay. Null texts and rows without ``doc_id``
    stay as they are.
    """
    dropped = recurring_lines(documents.select("doc_id", "text"), least).groupBy("doc_id").agg(F.collect_set("line").alias("_dropped"))
    joined = documents.join(dropped, "doc_id", "left")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda x: ~F.array_contains("_dropped", F.xxhash64(x)))
    has = F.col("_dropped").isNotNull() & F.col("text").isNotNull()
    counted = joined.withColumn("n_dropped", F.when(has, F.size(lines) - F.size(kept)).otherwise(0))
    return with_text(counted, F.when(has, F.array_join(kept, "\n")).otherwise(F.col("text"))).select(*documents.columns, "n_dropped")
