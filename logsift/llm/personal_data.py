r"""Personal data: patterns propose spans, boosted trees judge the doubtful ones.

The base kinds (e-mail and IP addresses, card and phone numbers) have strict patterns and
checks, and every match that passes is kept.  Looser generators, which may overlap, propose
e-mail addresses in words ("jane at example dot com"), national phone numbers, and whatever
else is written like a number people give out.  Gradient-boosted trees score each proposal by
its format and the words before it, and proposals above a threshold are added.

The trees learn from proposals that are decided: a base match confirms them, or their form
refutes them (dates, parts of identifiers, digits in one run that no word announces, numbers of
books, orders and the like, too many digits, prose around "at").  They judge
the others.  They do not see what confirms: country prefixes are cut off, an address with a sign
looks like one in words, numbers count by the sizes of their digit groups, however they are
separated, and neither the check digit nor adjoining letters are features.  So
an open proposal scores like the confirmed ones that share its layout and context.  The trees are
fitted on ``TRAINING_ROWS`` decided proposals at most, half of a small table, in hash order.
The threshold is set on all other decided ones, so that ``PRECISION`` of those it accepts are
confirmed.  Everything runs as native expressions and Spark's own trees.

Defined cases: a NULL or empty text has no spans.  Without decided proposals of both sorts
there is nothing to learn, and only base spans are returned.  Spans are [start, end) in code
points.
"""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logsift.llm.expressions import let
from logsift.llm.tables import staged

#: A match starts where its run of characters starts, or where the last match ended.  Trying
#: every later start too would find nothing new and take quadratic time on long runs.
MAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ADDRESS = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
NUMBER = r"[+(]?[0-9][\x20()./0-9-]{6,}[0-9]"

#: "At" and "dot" as signs, in brackets, or as words between blanks.
AT_WORD, DOT_WORD = "(?i:at|arroba|arobase)", "(?i:dot|punkt|punto|point)"
AT = rf"(?:\x20?[(\[{{<]\x20?(?:{AT_WORD}|@)\x20?[)\]}}>]\x20?|\x20{AT_WORD}\x20|\x20?@\x20?)"
DOT = rf"(?:\x20?[(\[{{<]\x20?(?:{DOT_WORD}|\.)\x20?[)\]}}>]\x20?|\x20{DOT_WORD}\x20|\.)"
WRITTEN = rf"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++{AT}[A-Za-z0-9-]++(?:{DOT}[A-Za-z0-9-]++)++"
#: An area code in brackets, with a leading zero or of three digits, then groups of digits.
NATIONAL = (r"(?<![0-9+(])(?<![0-9][./-])(?:\([0-9]{2,5}\)|0[0-9]{1,4}|[2-9][0-9]{2}(?=[\x20.-]))"
            r"[\x20./-]{0,2}[0-9]{2,8}(?:[\x20./-][0-9]{2,8}){0,4}(?![0-9])")

KINDS = ("email", "ip", "card", "phone", "written", "national", "number")
TRAINING_ROWS = 20_000
PRECISION = 0.99
#: Scores are told apart in so many steps, which bounds the rows that the threshold is taken from.
STEPS = 10_000
CONTEXT = 24

DATE = r"^(?:[0-9]{4}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2[0-9]{4})(?![0-9])"
#: A book number.
ISBN = r"^97[89](?:[\x20-]?[0-9]){10}$"

#: Words that announce a number to call or to pay with, or an address to write to.
CALL_WORDS = r"phone|telefon|\b(?:tel|call|mobile|fax|ring|whatsapp|móvil|téléphone)"
PAY_WORDS = "card|visa|master|pay|credit|karte|tarjeta|carte"
MAIL_WORDS = "mail|write|contact|reach|schreib|kontakt|correo|escrib|courriel|écri"
#: What stands just before a number that names a thing.
THING_WORDS = (r"\b(?:isbn|order|invoice|ref|reference|serial|part|item|bestellung|rechnung|pedido|factura|commande|facture)"
               r"\W*(?:(?:no|nr|number|id)\b\W*)?$")


def matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches as structs of start, rank, end, kind, value, the text just before and the character after."""
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string,before:string,after:string>>")

    def step(a: Column, part: Column) -> Column:
        start = a["at"] + F.length(part["gap"])
        end = start + F.length(part["value"])
        span = F.struct(
            start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            part["value"].alias("value"), F.right(part["gap"], F.lit(CONTEXT)).alias("before"),
            F.left(part["next"], F.lit(1)).alias("after"))
        return F.struct(F.coalesce(end, start).alias("at"), F.when(
            part["value"].isNull(), a["out"]).otherwise(F.concat(a["out"], F.array(span))).alias("out"))

    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = let(F.split(text, pattern, -1), lambda gaps: F.arrays_zip(
        gaps.alias("gap"), F.slice(gaps, 2, F.size(gaps)).alias("next"), values.alias("value")))
    return F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("out")), step, lambda a: a["out"])


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column) -> Column:
    """Valid matches of the base kinds, by start, then kind."""
    # Longer numbers overflow to NULL; leading zeros do not count.
    small = lambda part: F.coalesce(F.ltrim(part, F.lit("0")).try_cast("int"), F.when(
        F.ltrim(part, F.lit("0")) == "", 0), F.lit(256)) <= 255
    right_address = lambda s: F.forall(F.split(s["value"], r"\."), small)
    right_card = lambda s: F.length(digits(s["value"])).between(12, 19) & F.call_function("luhn_check", digits(s["value"]))
    right_phone = lambda s: F.length(digits(s["value"])).between(9, 15)
    found = F.concat(
        F.when(F.contains(text, F.lit("@")), matches(text, MAIL, "email")).otherwise(F.array()),
        F.filter(matches(text, ADDRESS, "ip"), right_address),
        F.filter(matches(text, CARD, "card"), right_card),
        F.when(F.contains(text, F.lit("+")), F.filter(matches(text, PHONE, "phone"), right_phone)).otherwise(F.array()))
    return F.when(text.rlike("[0-9@]"), F.sort_array(found)).otherwise(F.array())


def proposed_spans(text: Column) -> Column:
    """What the looser generators find."""
    right_length = lambda s: F.length(digits(s["value"])).between(7, 15)
    return F.concat(
        F.when(text.rlike(rf"@|\b{AT_WORD}\b"), matches(text, WRITTEN, "written")).otherwise(F.array()),
        F.when(text.rlike("[0-9]{2}"), F.concat(
            F.filter(matches(text, NATIONAL, "national"), right_length), matches(text, NUMBER, "number"))).otherwise(F.array()))


def marked(span: Column) -> Column:
    """Whether an address in words has what prose has not: a sign, a bracket, a "dot", or a name like jo.roe or jo7."""
    return span["value"].rlike(rf"[@(\[{{<]|\x20{DOT_WORD}\x20|^[A-Za-z][^\x20]*(?:[._][A-Za-z0-9]|[0-9])")


def refuted(span: Column) -> Column:
    """Whether the form of a proposal tells that it is something else."""
    value, before = span["value"], F.lower(span["before"])
    prose = ~marked(span) & ~before.rlike(MAIL_WORDS)
    bare = value.rlike("^[0-9]+$") & ~before.rlike(f"{CALL_WORDS}|{PAY_WORDS}")
    other = bare | value.rlike(f"{DATE}|{ISBN}") | before.rlike(rf"\w$|{THING_WORDS}") | F.coalesce(span["after"].rlike(r"^\w"), F.lit(False)) \
        | (F.length(digits(value)) > 15)
    return F.when(span["kind"] == "written", prose).otherwise(other)


def features(span: Column) -> dict[str, Column]:
    """Layout and context of a proposal, without what confirms it."""
    written, before = span["kind"] == "written", F.lower(span["before"])
    # An address in words has no digits that count; a number's are taken from the area code on.
    value = F.when(written, "").otherwise(F.regexp_replace(span["value"], r"^(?:\+(?:[0-9]{1,3}[\x20./-]+)?|\(?0)", ""))
    groups = let(F.split(value, "[^0-9]+"), lambda parts: F.filter(F.transform(parts, F.length), lambda size: size > 0))
    return {
        "written": written.cast("int"), "marked": (written & marked(span)).cast("int"),
        "groups": F.size(groups), "first": F.coalesce(F.get(groups, F.lit(0)), F.lit(0)),
        "last": F.coalesce(F.get(F.reverse(groups), F.lit(0)), F.lit(0)), "longest": F.coalesce(F.array_max(groups), F.lit(0)),
        "call_words": before.rlike(CALL_WORDS).cast("int"),
        "pay_words": before.rlike(PAY_WORDS).cast("int"), "mail_words": before.rlike(MAIL_WORDS).cast("int"),
        "thing_words": before.rlike(THING_WORDS).cast("int"),
    }


def lowest_score(scored: DataFrame) -> int | None:
    """The lowest ``score`` from which on ``PRECISION`` of all rows have ``label`` 1."""
    down = Window.orderBy(F.desc("score"))
    return scored.groupBy("score").agg(F.sum("label").alias("right"), F.count("*").alias("n")) \
        .select("score", F.sum("right").over(down).alias("right"), F.sum("n").over(down).alias("n")) \
        .filter(F.col("right") >= PRECISION * F.col("n")).agg(F.min("score")).first()[0]


def _judged(proposals: DataFrame) -> DataFrame | None:
    """Open proposals that the trees accept."""
    names = list(features(F.col("span")))
    order = F.xxhash64("span.value", "span.kind", "span.start", "row")
    table = VectorAssembler(inputCols=names, outputCol="features").transform(proposals.select(
        "row", "span", "label", order.alias("order"), *(c.cast("double").alias(n) for n, c in features(F.col("span")).items())))
    decided = table.filter("label IS NOT NULL").select("features", "label", "order")
    training = staged(decided.filter("order % 2 = 0").orderBy("order").limit(TRAINING_ROWS), "training")
    last, low, high = training.agg(F.max("order"), F.min("label"), F.max("label")).first()
    if low == high:
        return None
    model = GBTClassifier(maxIter=10, maxDepth=4, seed=1).fit(training)
    score = F.floor(vector_to_array("probability")[1] * STEPS).alias("score")
    others = decided.filter((F.col("order") % 2 != 0) | (F.col("order") > last))
    threshold = lowest_score(model.transform(others).select(score, "label"))
    if threshold is None:
        return None
    return model.transform(table.filter("label IS NULL")).select("row", "span", score).filter(F.col("score") >= threshold)


def find_personal_data(docs: DataFrame, doc_id: str, text: str) -> DataFrame:
    """``doc_id`` and ``found``: spans of all kinds, by start, then kind; one row per document."""

    def spans(value: Column) -> Column:
        return F.struct(base_spans(value).alias("base"), proposed_spans(value).alias("proposed"))

    rows = staged(
        docs.select(F.col(doc_id).alias("doc_id"), F.monotonically_increasing_id().alias("row"),
                    let(F.coalesce(F.col(text), F.lit("")), spans).alias("s")).select("doc_id", "row", "s.*"), "spans")
    overlaps = lambda span: F.exists("base", lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))
    label = lambda span: F.when(overlaps(span), 1.0).when(refuted(span), 0.0)
    proposals = rows.filter(F.size("proposed") > 0) \
        .select("row", F.explode(F.transform("proposed", lambda s: F.struct(s.alias("span"), label(s).alias("label")))).alias("p")) \
        .select("row", "p.*")
    accepted = _judged(proposals)
    if accepted is None:
        return rows.select("doc_id", F.col("base").alias("found"))
    added = staged(accepted.groupBy("row").agg(F.collect_list("span").alias("added")), "accepted")
    return rows.join(added, "row", "left").select(
        "doc_id", F.when(F.col("added").isNull(), F.col("base")).otherwise(F.sort_array(F.concat("base", "added"))).alias("found"))
