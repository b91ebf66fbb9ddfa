r"""Quotation linking: find what each message quotes and who wrote it.

A quoted line starts with ``>``, once per level of quotation, with or without blanks between.
Neighbouring lines of one level form a passage, so it does not matter how a mail program wrapped
them.  Passages are compared by the hashes of their normalised sentences (lower case, single
blanks), as replies often quote a part only, and each is linked to the latest earlier message of
its conversation that wrote one of them.  A message replies to the latest author among its least
deeply quoted passages.  The line that introduces a quotation ("On Monday Jo wrote:") leaves the
message with it.

Common sentences cost no more than others: each turn that writes or quotes one counts once, and
the turns are scanned in stretches, so authors and quotations are never paired.  Only hashes and
turns are compared; texts are shuffled once, for the order of the result.

Defined cases: a NULL text has no passages.  Passages without an author are counted, not linked.
A message never replies to itself or to a later one.  Messages that share conversation and
turn stay apart.  Messages without a conversation or turn are returned without links.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.expressions import let
from logsift.llm.tables import staged
from logsift.operators.sequences import newest_before

MARKS = r"^\s*((?:>[ \t]*)+)"
#: Ends of sentences, and the last words of lines that introduce a quotation.
SENTENCE = "(?<=[.!?]) "
INTRODUCTION = r"(?i)\b(wrote|schrieb.*|a écrit|escribió)\s*:\s*$"
#: Stands between passages while they are joined; a blank in texts.
BREAK = "\x00"
#: Turns of a conversation that are scanned together.
STRETCH = 1000


def parsed_lines(text: Column) -> Column:
    """Every line of a text with its quotation ``level`` (0 for own lines) and ``content``."""

    def parsed(line: Column) -> Column:
        marks = F.regexp_extract(line, MARKS, 1)
        return F.struct(
            (F.length(marks) - F.length(F.replace(marks, F.lit(">"), F.lit("")))).alias("level"),
            F.when(marks == "", line).otherwise(F.regexp_replace(line, MARKS, "")).alias("content"))

    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), parsed)


def _at(lines: Column, place: Column) -> Column:
    return F.get(lines, place.cast("int"))


def passages(lines: Column) -> Column:
    """Each passage with its ``level`` and the hashes of its ``sentences``."""

    def marked(line: Column, k: Column) -> Column:
        before = _at(lines, k - 1)
        goes_on = (before["level"] == line["level"]) & (F.trim(before["content"]) != "") & (F.trim(line["content"]) != "")
        content = F.translate(line["content"], BREAK, " ")
        return F.when(F.coalesce(goes_on, F.lit(False)), F.concat(F.lit(" "), content)).otherwise(
            F.concat(F.lit(BREAK), line["level"].cast("string"), F.lit(" "), content))

    def hashed(passage: Column) -> Column:
        level = F.substring_index(passage, " ", 1)
        text = F.regexp_replace(F.lower(F.substring(passage, F.length(level) + 2, F.length(passage))), r"\s+", " ")
        sentences = F.split(text, SENTENCE)
        known = F.filter(F.transform(sentences, sentence_hash), lambda h: h.isNotNull())
        return F.struct(level.cast("int").alias("level"), known.alias("sentences"))

    joined = F.array_join(F.transform(lines, marked), "")
    return F.filter(F.transform(F.split(F.substring(joined, 2, F.length(joined)), BREAK), hashed), lambda p: F.size(p["sentences"]) > 0)


def sentence_hash(sentence: Column) -> Column:
    """Hash of a sentence; NULL for a blank one."""
    return F.when(F.trim(sentence) != "", F.xxhash64(F.trim(sentence)))


def own_text(lines: Column) -> Column:
    """What a message adds, without the quotations and the lines that introduce them."""

    def added(line: Column, k: Column) -> Column:
        after = _at(lines, k + 1)
        after = F.when(F.trim(after["content"]) == "", _at(lines, k + 2)).otherwise(after)
        introduces = (after["level"] > 0) & line["content"].rlike(INTRODUCTION)
        return (line["level"] == 0) & ~F.coalesce(introduces, F.lit(False))

    own = F.transform(F.filter(lines, added), lambda l: l["content"])
    return F.btrim(F.array_join(own, "\n"), F.lit(" \t\r\n"))


def link_quotations(messages: DataFrame, conversation: str, turn: str, text: str) -> DataFrame:
    """Messages in reply order, without quotations, each with the turn it replies to.

    Returns conversation, turn, row, text, n_passages, n_linked, depth (deepest quotation)
    and reply_to, sorted by conversation and turn, so every message follows the one it
    replies to.
    """
    read = let(parsed_lines(F.col(text)), lambda lines: F.struct(own_text(lines).alias("text"), passages(lines).alias("passages")))
    rows = staged(messages.select(
        F.col(conversation).alias("conversation"), F.col(turn).alias("turn"),
        F.monotonically_increasing_id().alias("row"), read.alias("read")).select("conversation", "turn", "row", "read.*"), "messages")
    lines = rows.where("conversation IS NOT NULL AND turn IS NOT NULL") \
        .select("conversation", "turn", "row", F.posexplode("passages").alias("passage", "of")) \
        .select("conversation", "turn", "row", "passage", "of.level", F.explode("of.sentences").alias("hash"))
    uses = staged(lines.groupBy("conversation", "hash", "turn").agg(
        F.max(F.when(F.col("level") == 0, F.col("turn"))).alias("wrote"), (F.max("level") > 0).alias("quotes")), "uses")
    # Stored, so that both sides of the join are plain shuffles, which Spark can split.
    authors = staged(
        newest_before(uses, "turn", "wrote", STRETCH, ["conversation", "hash"]).filter("quotes AND newest IS NOT NULL")
        .select("conversation", "hash", "turn", F.col("newest").alias("author")), "authors")
    linked = lines.filter("level > 0").join(authors, ["conversation", "hash", "turn"], "left") \
        .groupBy("conversation", "turn", "row", "passage", "level").agg(F.max("author").alias("author")) \
        .groupBy("conversation", "turn", "row").agg(
            F.count("*").alias("n_passages"), F.count("author").alias("n_linked"), F.max("level").alias("depth"),
            F.min(F.when(F.col("author").isNotNull(), F.struct("level", (-F.col("author")).alias("latest")))).alias("reply"))
    # Links travel to their messages within the final order, so texts are shuffled once.
    order, none = ("conversation", "turn", "row"), F.lit(0).cast("long")
    links = staged(linked.select(*order, F.struct("n_passages", "n_linked", "depth", "reply").alias("link")), "links")
    both = rows.select(*order, "text", F.lit(True).alias("message")).unionByName(links, allowMissingColumns=True)
    link = F.max("link").over(Window.partitionBy(*order))
    return both.repartitionByRange(*order).withColumn("link", link).where("message").select(
        *order, "text",
        F.coalesce("link.n_passages", none).alias("n_passages"), F.coalesce("link.n_linked", none).alias("n_linked"),
        F.coalesce("link.depth", F.lit(0)).alias("depth"), (-F.col("link.reply.latest")).alias("reply_to"),
    ).orderBy(*order)
