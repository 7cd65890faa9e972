"""Find personal data in texts: exact formats, and likely spans that a model selects.

Validated formats (e-mail and IP addresses, card and phone numbers) are always
reported.  Generous generators propose further spans, such as "name (at) host
dot com", national phone numbers or numbers with unusual grouping.  Boosted
trees judge them by format and context.  Their examples have known labels:
validated values written in other ways are the positive ones, look-alikes such
as dates, order numbers and web sites put in the same places the negative
ones.  All validated values of all texts give examples.  Candidates above a
threshold calibrated for ``MIN_PRECISION`` are added.
"""

from __future__ import annotations

import random
import re
import zlib
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from geotally.llm.staging import read_table, staged

KINDS = ["email", "ip", "card", "phone"]
MIN_PRECISION = 0.98
#: scores are told apart in steps of one part in so many
SCORE_STEPS = 10_000

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
SPACE = r"[\x20\t\r\n]"
OPEN, CLOSE = r"[(\[{<]\x20?", r"\x20?[)\]}>]"
AT_WORD, DOT_WORD = "(?:at|ät|arroba)", "(?:dot|punkt|punto|point)"
END_OF_NAME = "(?:com|org|net|edu|gov|info)"
AT = f"(?:{SPACE}?(?:@|{OPEN}(?:{AT_WORD}|@){CLOSE}){SPACE}?|{SPACE}{AT_WORD}{SPACE})"
WRITTEN_DOT = rf"(?:{SPACE}?{OPEN}(?:{DOT_WORD}|\.){CLOSE}{SPACE}?|{SPACE}(?:{DOT_WORD}|\.){SPACE})"
#: a full stop and a space end a sentence, unless the end of a host name follows
DOT = rf"(?:{WRITTEN_DOT}|\.(?:{SPACE}(?={END_OF_NAME}\b))?)"
WRITTEN_EMAIL = re.compile(
    rf"(?i)(?<![\w.+-])[\w.+-]{{1,64}}(?:{WRITTEN_DOT}[\w.+-]{{1,64}}){{0,2}}{AT}[\w-]{{1,64}}(?:{DOT}[\w-]{{1,64}}){{1,4}}")
WRITTEN_IP = re.compile(rf"(?i)(?<![\w.])[0-9]{{1,3}}(?:(?:{WRITTEN_DOT}|\.)[0-9]{{1,3}}){{3}}(?![\w.])")
BETWEEN = r"[\x20()./ ‑–-]"
NUMBER = re.compile(rf"(?<!\w)(?<![0-9][.,/-])[+(]?[0-9](?:{BETWEEN}{{0,3}}[0-9]){{6,24}}(?!\w)")
#: a text without a match of this has neither spans nor candidates
ANY = (rf"(?i)@|{OPEN}{AT_WORD}{CLOSE}|{SPACE}{AT_WORD}{SPACE}\S+(?:\.\S|\.{SPACE}{END_OF_NAME}|{SPACE}?{OPEN}|"
       rf"{SPACE}(?:{DOT_WORD}|\.){SPACE})|\+[0-9]|[0-9](?:(?:{WRITTEN_DOT}|\.)[0-9]+){{3}}|"
       + rf"[0-9](?:{BETWEEN}{{0,3}}[0-9]){{6}}".replace(r" ‑–", " ‑–"))
CONTACT = re.compile(r"(?i)\b(?:tele)?(?:phone|fon|fono)|\btel\b|\bcall|\bfax|mobil|handy|\bcard|karte|tarjeta|carte|visa|credit|"
                     r"mail|contact|kontakt|\bip\b|server|\bhost|reach|write to|whatsapp|\bsms\b|\btext me")
OTHER = re.compile(r"(?i)\b(?:order|invoice|isbn|issn|serial|ref|reference|article|item|part|version|price|total|date|id|case|"
                   r"ticket|tracking|population|batch|model|bestellung|rechnung|pedido|factura|commande|facture)\b[^0-9]*$")

SPANS = "array<struct<kind:int,start:int,end:int>>"
CANDIDATES = "array<struct<kind:int,start:int,end:int,features:array<double>>>"
EXAMPLES = "checking boolean, label int, features array<double>, n long"


def luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if c in "0123456789")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each ``@`` is looked at once, so long texts stay linear."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _is_byte(digits: str) -> bool:
    """Whether a number of any length, leading zeros included, is at most 255."""
    digits = digits.lstrip("0")
    return len(digits) < 4 and int(digits or "0") < 256


def exact_spans(text: str) -> list[tuple[int, int, int]]:
    """``(kind, start, end)`` of all validated formats, by kind and start."""
    spans = [(0, *span) for span in emails(text)]
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(map(_is_byte, m.group().split(".")))]
    spans += [(2, *m.span()) for m in CARD.finditer(text)
              if 13 <= len(d := _digits(m.group())) <= 19 and luhn(d)]
    spans += [(3, *m.span()) for m in PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return spans


def _features(text: str, kind: int, start: int, end: int) -> list[float]:
    span, before = text[start:end], text[max(0, start - 40):start]
    digits, groups = _digits(span), re.findall("[0-9]+", span) or [""]
    sizes = [len(g) for g in groups]
    return [float(x) for x in (
        kind, len(span), len(digits), len(groups), sizes[0], sizes[-1], max(sizes), min(sizes),
        *[span.count(c) for c in ".-/ ("], digits.startswith("0"), groups[0][:2] in ("19", "20") and sizes[0] == 4,
        groups[-1][:2] in ("19", "20") and sizes[-1] == 4, kind == 1 and not all(map(_is_byte, groups)),
        13 <= len(digits) <= 19 and luhn(digits), bool(re.search(f"(?i)@|{OPEN}{AT_WORD}", span)),
        len(re.findall(f"(?i){WRITTEN_DOT}", span)), len(re.split(r"\W+", span)[-1]),
        bool(CONTACT.search(before)), bool(OTHER.search(before)))]


def candidate_spans(text: str, exact: list[tuple[int, int, int]]) -> list[dict]:
    """Proposed spans beside the validated ones, with their features."""
    found, starts, ends = [], [], []  # the places taken so far, apart from each other and ascending
    for start, end in sorted((start, end) for _, start, end in exact):
        if ends and start < ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    for pattern in (WRITTEN_EMAIL, WRITTEN_IP, NUMBER):
        for m in pattern.finditer(text):
            start, end = m.span()
            after = bisect_left(starts, end)
            if after and ends[after - 1] > start:
                continue
            starts.insert(after, start)
            ends.insert(after, end)
            kind = 0 if pattern is WRITTEN_EMAIL else 1 if pattern is WRITTEN_IP else (
                2 if len(_digits(m.group())) >= 13 else 3)
            found.append({"kind": kind, "start": start, "end": end, "features": _features(text, kind, start, end)})
    return found


def other_forms(kind: int, value: str, rng: random.Random) -> tuple[list[str], list[str]]:
    """A validated value as people also write it, and look-alikes that are no personal data."""
    digits = _digits(value)
    if kind == 0:
        name, host = value.split("@", 1)
        at, dot = rng.choice([" (at) ", "(at)", " [at] ", "[at]", " {at} ", " @ "]), rng.choice(
            [" (dot) ", "(dot)", " [dot] ", "[dot]", " dot ", " . "])
        word = rng.choice(["look", "is", "available", "us", "shop", "sold", "more", "and"])
        return ([name + at + host.replace(".", dot), name + " at " + host.replace(".", " dot "), name + " (at) " + host],
                [f"{word} at {host}", f"{word} at {rng.choice(['home', 'last', 'once', 'that'])}.{rng.choice(['Then', 'The', 'It'])}"])
    if kind == 1:
        parts = value.split(".")
        return ([rng.choice(["[.]", " . ", "(dot)", " dot ", "[dot]"]).join(parts)],
                [rng.choice(["[.]", " . ", " dot ", "."]).join(str(rng.randrange(1, 999)) for _ in parts[1:]) + ".999"])
    if kind == 2:
        fours = [digits[i:i + 4] for i in range(0, len(digits), 4)]
        broken = digits[:-1] + str((int(digits[-1]) + rng.randrange(1, 10)) % 10)
        return ([rng.choice([".", "/", "  ", " - ", "–"]).join(fours)],
                [broken, rng.choice([" ", ".", "-"]).join(broken[i:i + 4] for i in range(0, len(broken), 4))])
    grouped = f"{digits[-10:-7]}-{digits[-7:-4]}-{digits[-4:]}"
    national = digits[1:].lstrip("0")[-rng.choice([9, 10, 10, 11]):]
    cut = rng.choice([2, 3, 3, 4])
    area, middle, last = national[:cut], national[cut:-4], national[-4:]
    whole = rng.randrange(10**6, 10**rng.randrange(7, 13))
    day, month, year = f"{rng.randrange(1, 29):02}", f"{rng.randrange(1, 13):02}", str(rng.randrange(1900, 2040))
    return (rng.sample([grouped, f"({grouped[:3]}) {grouped[4:]}", grouped.replace("-", "."), grouped.replace("-", " "),
                        f"(0{area}) {middle}-{last}", f"0{area}/{middle}{last}", f"0{area} {middle}{last}", f"0{area}-{middle}{last}",
                        f"0{area} {middle} {last[:2]} {last[2:]}", f"(0{area}) {middle}{last}"], 6),
            [str(whole), rng.choice([f"{whole:,}".replace(",", "."), f"{whole:,}".replace(",", " "), f"{whole % 10}.{whole}"]),
             rng.choice([f"{year}-{month}-{day}", f"{day}.{month}.{year}", f"{month}/{day}/{year}", f"{year}-{month}-{day} {day}",
                         f"{year}-{int(year) + 4}", f"{year}{month}{day}"]),
             rng.choice(["order ", "invoice no. ", "ticket ", "ref. ", "serial "]) + rng.choice([grouped, f"0{area} {middle}{last}"]),
             f"978-{rng.randrange(10)}-{middle[:2]}-{rng.randrange(10**5, 10**6)}-{last[0]}"])


def labelled_examples(text: str, exact: list[tuple[int, int, int]]) -> Iterator[tuple[int, tuple[float, ...]]]:
    """``label, features`` of candidates with known labels: other forms of the text's validated values, in their places."""
    for kind, start, end in exact:
        rng = random.Random(text[start:end])
        for label, forms in zip((1, 0), other_forms(kind, text[start:end], rng)):
            for form in forms:
                before = text[max(0, start - 40):start]
                before = before + rng.choice(["", "", "call ", "contact: "]) if label else CONTACT.sub("", before)
                changed = before + form + text[end:end + 40]
                for c in candidate_spans(changed, exact_spans(changed)):
                    if len(before) <= c["start"] + 1 and c["end"] <= len(before) + len(form) + 1:
                        yield label, tuple(c["features"])


def invented_texts(n: int = 300) -> Iterator[str]:
    """Texts with invented values, for corpora that hold few validated ones of a kind."""
    rng = random.Random(1)
    for _ in range(n):
        name = "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randrange(2, 10)))
        card = "".join(rng.choices("0123456789", k=15))
        card += next(d for d in "0123456789" if luhn(card + d))
        for value in (f"{name}@{rng.choice(['example', 'mail.example', name[::-1]])}.{rng.choice(['com', 'org', 'de', 'net'])}",
                      ".".join(str(rng.randrange(1, 256)) for _ in range(4)), card,
                      f"+{rng.randrange(1, 99)} {rng.randrange(200, 999)} {rng.randrange(200, 999)} {rng.randrange(1000, 9999)}"):
            yield f"this is what they gave us: {value} and then more"


def count_examples(texts: Iterator[tuple[int | None, str]], most: int = 20_000) -> Iterator[list[tuple]]:
    """Lists of ``checking, label, features, n``: how often each example occurs in texts with their ids.

    A quarter of the examples, by hash, is for checking.  A list ends at
    ``most`` different examples, so texts with very many values need little memory.
    """
    counts = Counter()
    for doc_id, text in texts:
        for at, (label, features) in enumerate(labelled_examples(text, exact_spans(text))):
            counts[zlib.crc32(f"{doc_id}:{at}".encode()) % 4 == 0, label, features] += 1
            if len(counts) == most:
                yield [(*example, n) for example, n in counts.items()]
                counts.clear()
    yield [(*example, n) for example, n in counts.items()]


def all_examples(docs: DataFrame) -> DataFrame:
    """``checking, label, features, n`` of the examples from all texts and from the invented ones."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (row for batch in batches for found in [batch.filter(pc.match_substring_regex(batch.column(1), ANY))]
                 for row in zip(found.column(0).to_pylist(), found.column(1).to_pylist()))
        for rows in count_examples(texts):
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(types)],
                                             names=["checking", "label", "features", "n"])

    types = [pa.bool_(), pa.int32(), pa.list_(pa.float64()), pa.int64()]
    invented = [row for rows in count_examples(enumerate(invented_texts())) for row in rows]
    examples = docs.where("text is not null").select("doc_id", "text").mapInArrow(counted, EXAMPLES).unionByName(
        docs.sparkSession.createDataFrame(invented, EXAMPLES))
    return examples.groupBy("checking", "label", "features").agg(F.sum("n").cast("double").alias("n"))


def find_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, exact, candidates`` of the texts that may have any."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pc.match_substring_regex(batch.column(2), ANY))
            texts = batch.column(2).to_pylist()
            exact = [exact_spans(text) for text in texts]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), batch.column(1),
                pa.array([[dict(zip(("kind", "start", "end"), s)) for s in e] for e in exact], span_type),
                pa.array(map(candidate_spans, texts, exact), candidate_type)],
                names=["doc_id", "text_hash", "exact", "candidates"])

    place = [("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]
    span_type = pa.list_(pa.struct(place))
    candidate_type = pa.list_(pa.struct([*place, ("features", pa.list_(pa.float64()))]))
    return docs.where("text is not null").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
            found, f"doc_id long, text_hash long, exact {SPANS}, candidates {CANDIDATES}")


def selected_candidates(found: DataFrame, docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, span`` of candidates that the model selects.

    The model learns from all examples of ``docs`` but those for checking, which
    all set the threshold.  Equal examples are one row that weighs as much as they do.
    """
    rows = found.select("doc_id", "text_hash", F.explode("candidates").alias("c")).select(
        "doc_id", "text_hash", F.struct("c.kind", "c.start", "c.end").alias("span"),
        array_to_vector("c.features").alias("features"))
    none = rows.select("doc_id", "text_hash", "span")
    if none.isEmpty():
        return none
    examples = staged(all_examples(docs).sortWithinPartitions("features", "label", "checking").select(
        "checking", "label", array_to_vector("features").alias("features"), "n"), "personal-examples")
    trees = GBTClassifier(labelCol="label", weightCol="n", maxIter=15, maxDepth=5, seed=1).fit(examples.where("not checking"))

    def scored(data: DataFrame) -> DataFrame:
        return trees.transform(data).withColumn("score", F.floor(vector_to_array("probability")[1] * SCORE_STEPS))

    steps = scored(examples.where("checking")).groupBy("score").agg(
        F.sum("n").alias("n"), F.sum(F.col("n") * F.col("label")).alias("right"))
    down = Window.orderBy(F.desc("score"))  # over one row per step
    threshold = steps.select("score", (F.sum("right").over(down) / F.sum("n").over(down)).alias("precision")).where(
        F.col("precision") >= MIN_PRECISION).agg(F.min("score")).first()[0]
    if threshold is None:
        return none.where("false")
    return scored(rows).where(F.col("score") >= threshold).select("doc_id", "text_hash", "span")


def personal_data(docs: DataFrame) -> DataFrame:
    """One row per document: counts of validated spans, and all spans as text.

    Spans are ``kind:start:end`` in code points, by kind, then start.  Null
    and empty texts have none; repeated rows give repeated rows.
    """
    found = staged(find_spans(docs), "pii")
    chosen = selected_candidates(found, docs).groupBy("doc_id", "text_hash").agg(F.collect_set("span").alias("added"))
    distinct = found.dropDuplicates(["doc_id", "text_hash"]).select("doc_id", "text_hash", "exact").alias("e")
    spans = distinct.join(chosen.alias("a"), F.expr("e.doc_id <=> a.doc_id and e.text_hash = a.text_hash"), "left")
    spans = staged(spans.select("e.*", F.array_sort(F.array_union(
        "exact", F.coalesce("added", F.array().cast(SPANS)))).alias("spans")), "pii-spans")
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).alias("d")
    joined = rows.join(spans.alias("s"), F.expr("d.doc_id <=> s.doc_id and d.text_hash = s.text_hash"), "left")

    def text(column: str) -> Column:
        names = F.array(*map(F.lit, KINDS))
        labels = F.transform(column, lambda s: F.concat_ws(":", names[s["kind"]], s["start"], s["end"]))
        return F.coalesce(F.array_join(labels, ","), F.lit(""))

    def count(kind: int) -> Column:
        return F.coalesce(F.when(F.col("exact").isNotNull(), F.size(F.filter("exact", lambda s: s["kind"] == kind))),
                          F.lit(0)).cast("long")

    return joined.select("d.doc_id", *[count(i).alias(f"n_{k}") for i, k in enumerate(KINDS)],
                         F.sha2(text("exact").cast("binary"), 256).alias("base_sha256"), text("spans").alias("spans"))


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
