"""Find credentials in texts, also when only their parts together give them away.

Strong patterns count on their own: assignments of long values, access key
ids, and long hexadecimal strings.  Weak parts (short passwords, bare random
strings) are reported only when an access identifier or an endpoint lies in
the same scope, however far away, or within ``REACH`` characters.  Scopes are
outermost objects in braces, sections below a header, and blocks of lines between blank
lines or headers; a text of one line has no blocks.  That interval join is a
sweep over a document's parts in text order, so it takes no pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.staging import read_table, staged

REACH = 200
VALUE = r"[\"']?\x20*[:=]\x20*[\"']?"
ASSIGNMENT = r"(?i:password|passwd|secret|token|api_?key)" + VALUE + r"[A-Za-z0-9+/_.=-]"
#: kinds in their order, with the pattern of each; the first three are strong
PATTERNS = {
    "assign": ASSIGNMENT + "+",
    "access": r"AKIA[A-Z0-9]{14,}",
    "hex": r"[0-9a-f]{16,}",
    "weak": r"(?i:password|passwd|passphrase|pwd|secret|token|api_?key|auth)" + VALUE
            + r"[^\s\"']{6,}|(?<![A-Za-z0-9+/])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])",
    "identifier": r"AKIA[A-Z0-9]+|(?i:user|username|user_?id|login|account|client_?id)" + VALUE + r"[^\s\"']{3,}",
    "endpoint": r"(?i:https?|ftp|ssh|jdbc:[a-z]+|postgres|postgresql|mysql|mongodb|redis|amqp)://[^\s\"']+|"
                r"(?i:host|hostname|server|endpoint)" + VALUE + r"[^\s\"']{4,}",
    # bounds of scopes, looked for only in texts with weak parts
    "open": r"\{",
    "close": r"\}",
    "header": r"(?m)^[ \t]*\[[^\]\n\",]+\][ \t\r]*$|^##+[ \t][^\n]*$",
    "blank": r"\n[ \t\r]*\n",
}
SCOPES = ["open", "close", "header", "blank"]
STRONG = ["assign", "access", "hex"]
#: what a match must also meet; one that fails still uses up its text
CONDITIONS = {"assign": f"^{ASSIGNMENT}{{12,}}$"}


def _lengths(text: Column, order: int, kind: str, pattern: str) -> Column:
    """Lengths of the matches and of the gaps before them, null without a match."""
    def match(span: Column) -> Column:
        valid = span.rlike(CONDITIONS[kind]) if kind in CONDITIONS else F.lit(True)
        return F.struct(F.length(span).alias("length"), valid.alias("valid"))

    found = F.struct(
        F.lit(order).alias("kind_order"), F.lit(kind).alias("kind"),
        F.transform(F.split(text, pattern, -1), F.length).alias("gaps"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), match).alias("matches"))
    wanted = text.rlike(pattern)
    return F.when(wanted & text.rlike(PATTERNS["weak"]) if kind in SCOPES else wanted, found)


def text_parts(docs: DataFrame) -> DataFrame:
    """Spans of all patterns: ``doc_id, text_hash, lined, kind_order, kind, start, end``.

    Positions are code points, ends exclusive; they are running sums of the
    lengths of gaps and matches.  Equal rows share their spans.
    """
    kinds = F.array(*[_lengths(F.col("text"), i, k, p) for i, (k, p) in enumerate(PATTERNS.items())])
    found = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.col("text").contains("\n").alias("lined"), F.explode(kinds).alias("found"))
    places = found.where("found is not null").dropDuplicates(["doc_id", "text_hash", "found"]).select(
        "doc_id", "text_hash", "lined", "found.kind_order", "found.kind",
        F.posexplode(F.arrays_zip("found.gaps", "found.matches")).alias("at", "lengths"))
    key = ["doc_id", "text_hash", "kind_order"]
    so_far = Window.partitionBy(*key).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    length = F.col("lengths.matches.length")
    end = F.sum(F.col("lengths.gaps") + F.coalesce(length, F.lit(0))).over(so_far)
    placed = places.select(*key, "lined", "kind", (end - length).alias("start"), end.alias("end"),
                           F.col("lengths.matches.valid").alias("valid"))
    return placed.where("valid").drop("valid")


def credential_spans(docs: DataFrame) -> DataFrame:
    """Strong spans, and weak ones (kind ``linked``) with a complementary part near or in their scope."""
    parts = text_parts(docs)
    rank = F.when(F.col("kind").isin(SCOPES), -1).otherwise(F.col("kind_order"))
    text = Window.partitionBy("doc_id", "text_hash")
    # both frames grow from their first row, so each row costs the same
    order, backwards = text.orderBy("start", rank), text.orderBy(F.desc("start"), rank.desc())
    before, after = (o.rowsBetween(Window.unboundedPreceding, -1) for o in (order, backwards))
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    step = F.when(F.col("kind") == "open", 1).when(F.col("kind") == "close", -1).otherwise(0)

    def last_end(condition: Column) -> Column:
        return F.max(F.when(condition, F.col("end"))).over(before)

    def next_start(condition: Column) -> Column:
        return F.min(F.when(condition, F.col("start"))).over(after)

    strong = F.col("kind").isin(STRONG)
    partner = F.col("kind").isin("identifier", "endpoint")
    header, blank = F.col("kind") == "header", F.col("kind") == "blank"
    placed = parts.withColumns({
        "level": F.sum(step).over(so_far), "covered": last_end(strong), "left": last_end(partner),
        "header": last_end(header), "blank": last_end(blank)})
    placed = placed.withColumn("low_before", F.least(F.lit(0), F.min("level").over(before)))
    placed = placed.withColumns({
        "low_after": F.min("level").over(after), "covers": next_start(strong), "right": next_start(partner),
        "next_header": next_start(header), "next_blank": next_start(blank)})
    # braces without a counterpart bound nothing; the others nest to any depth
    paired = F.when(F.col("kind") == "open", F.col("low_after") < F.col("level")).otherwise(
        F.col("low_before") <= F.col("level"))
    placed = placed.withColumn("depth", F.sum(F.when(paired, step).otherwise(0)).over(so_far))
    outer = paired & (F.col("depth") == F.when(F.col("kind") == "open", 1).otherwise(0))
    placed = placed.withColumn("object", last_end((F.col("kind") == "open") & outer)).withColumn(
        "object_end", next_start((F.col("kind") == "close") & outer))
    apart = F.coalesce(F.col("covered") <= F.col("start"), F.lit(True)) & F.coalesce(
        F.col("covers") >= F.col("end"), F.lit(True))
    near = (F.col("start") - F.col("left") <= REACH) | (F.col("right") - F.col("end") <= REACH)

    def shared(begin: Column, end: Column) -> Column:
        """Whether the scope holds a partner; a missing bound is the text's."""
        return (F.col("left") > F.coalesce(begin, F.lit(0))) | F.coalesce(F.col("right") < end, F.col("right").isNotNull())

    in_object = (F.col("depth") > 0) & shared(F.col("object"), F.col("object_end"))
    in_section = F.col("header").isNotNull() & shared(F.col("header"), F.col("next_header"))
    in_block = F.col("lined") & shared(F.greatest("header", "blank"), F.least("next_header", "next_blank"))
    together = F.coalesce(near, F.lit(False)) | F.coalesce(in_object, F.lit(False)) | F.coalesce(
        in_section, F.lit(False)) | F.coalesce(in_block, F.lit(False))
    linked = (F.col("kind") == "weak") & apart & together
    return placed.where(strong | linked).select(
        "doc_id", "text_hash", "kind_order", F.when(strong, F.col("kind")).otherwise("linked").alias("kind"),
        "start", "end")


def secret_report(docs: DataFrame) -> DataFrame:
    """One row per document: counts of strong spans, and all spans as text.

    Spans are ``kind:start:end`` by start, then kind, joined by commas.  Null
    and empty texts have none; repeated rows give repeated rows.
    """
    spans = credential_spans(docs)
    label = F.concat_ws(":", "kind", "start", "end")
    row = F.struct("start", "kind_order", label.alias("label"))
    strong = F.col("kind").isin(STRONG)
    found = staged(spans.groupBy("doc_id", "text_hash").agg(
        *[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in STRONG],
        F.array_sort(F.collect_list(F.when(strong, row))).alias("base"),
        F.array_sort(F.collect_list(row)).alias("spans")), "secrets")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"))
    joined = rows.alias("d").join(found.alias("f"), F.expr(
        "d.doc_id <=> f.doc_id and d.text_hash = f.text_hash"), "left")

    def text(spans_: str) -> Column:
        return F.coalesce(F.array_join(F.col(f"f.{spans_}.label"), ","), F.lit(""))

    return joined.select(
        "d.doc_id", *[F.coalesce(f"f.n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG],
        F.sha2(text("base").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credentials in each document."""
    return secret_report(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
