"""Personal data in texts, found by form and by context.

E-mail addresses, IP addresses, card numbers and phone numbers are first found
by their form. These seeds then teach contexts. The two words before an
identifier are a pattern, and patterns and identifiers form a graph. A pattern
is as reliable as the share of its identifiers that are known; an unknown
identifier becomes known when the reliable patterns around it make it likely.
This goes on until no identifier is added. So identifiers that no form covers
are found where people write them the way they write the seeds.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from tripflow.llm.tables import materialise, with_row_id
from tripflow.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
UNKNOWN = len(KINDS)
#: A pattern counts once it stands before this many known identifiers of one kind,
LEAST_SEEDS = 3
#: and they are this share of its identifiers.
LEAST_SHARE = 0.5
#: An identifier becomes known at this chance.
KNOWN_FROM = 0.8

LOCAL = re.compile(r"[A-Za-z0-9._%+-]")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: All characters that numbers are written with; ip, card and phone numbers never reach beyond one such stretch.
STRETCH = re.compile(r"[0-9][0-9 ().-]+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
NOT_DIGIT = re.compile(r"[^0-9]")
SPACE = re.compile(r"\s")
WORD = re.compile(r"\S+")
#: Blanks, dots, dashes, slashes and brackets that stand between the digits of a number.
MARKS = " \u00a0\u202f.\u2010\u2011\u2012\u2013/()[]-"
NUMBER_OR_AT = re.compile(rf"[0-9](?:[{re.escape(MARKS)}]*+[0-9])*+|@")
#: Shorter numbers of no known form are not looked at.
LEAST_DIGITS = 5
#: Characters looked at before an identifier for the two words of its context.
REACH = 80


def luhn(digits: str) -> bool:
    doubled = [int(d) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(2 * d - 9 * (d > 4) for d in doubled)) % 10 == 0


def entities(text: str) -> list[tuple[int, int, int]]:
    """Kind, start and end of each identifier found by its form, in the order of ``KINDS``."""
    emails, ips, cards, phones = [], [], [], []
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and LOCAL.match(text[start - 1]):
            start -= 1
        found = DOMAIN.match(text, at + 1) if start < at else None
        if found:
            emails.append((0, start, found.end()))
            done = found.end()
        at = text.find("@", max(at + 1, done))
    for stretch in STRETCH.finditer(text):
        low, high = stretch.span()
        if high - low < 7 and text[low - 1:low] != "+":
            continue
        ips += [(1, m.start(), m.end()) for m in IP.finditer(text, low, high)
                if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in CARD.finditer(text, low, high):
            digits = NOT_DIGIT.sub("", m[0])
            if 13 <= len(digits) <= 19 and luhn(digits):
                cards.append((2, m.start(), m.end()))
        if text[low - 1:low] == "+":
            number = stretch[0].rstrip(" ().-")
            if len(number) > 2 and 9 <= len(NOT_DIGIT.sub("", number)) <= 15:
                phones.append((3, low - 1, low + len(number)))
    return emails + ips + cards + phones


def context(text: str, start: int) -> str | None:
    """The two words before ``start``, in lower case without marks around them; None if they are too long."""
    low = max(0, start - REACH)
    before = text[low:start]
    if low and not text[low - 1].isspace():  # the first word is cut off
        before = SPACE.split(before, maxsplit=1)[1:]
        before = before[0] if before else ""
    words = [w.strip(".,;:!?\"'()[]<>|*#=") for w in before.lower().split()]
    words = [w for w in words if w][-2:]
    return " ".join(words) if len(words) == 2 else None


class Borders:
    """Widens spans to whole words. A long word is searched once, however many rising spans it holds."""

    def __init__(self, text: str):
        self.text, self.low, self.high = text, 0, 0  # the last word found

    def around(self, start: int, end: int) -> tuple[int, int]:
        if self.low <= start < self.high:
            low = self.low
        else:
            reach = REACH
            while not SPACE.search(self.text, max(0, start - reach), start) and reach < start:
                reach *= 2
            low = start - len(SPACE.split(self.text[max(0, start - reach):start])[-1])
        if not self.low <= end <= self.high:
            after = SPACE.search(self.text, end)
            last = SPACE.split(self.text[start:end])
            self.low, self.high = low if len(last) == 1 else end - len(last[-1]), after.start() if after else len(self.text)
        return low, self.high


def long_enough(number: str) -> bool:
    return len(NOT_DIGIT.sub("", number)) >= LEAST_DIGITS


def mentions(text: str) -> list[dict]:
    """Entities, other words that hold an @, and other numbers of at least five digits, with their contexts.

    A number reaches over all blanks and marks between its digits. Words of it
    that are long enough by themselves follow without a context: they count
    only if they are known from another place.
    """
    known = entities(text)
    found = [(kind, start, end, context(text, start)) for kind, start, end in known]
    done, borders, own = 0, Borders(text), Borders(text)
    for low, high in [*sorted(borders.around(start, end) for start, end in sorted(k[1:] for k in known)), (len(text), len(text))]:
        while done < low and (m := NUMBER_OR_AT.search(text, done, low)):
            if m[0] != "@" and not long_enough(m[0]):
                done = m.end()
                continue
            start, end = own.around(*m.span())
            start, end = max(start, done), min(end, low)
            done = end  # what the next line cuts off holds no letter or digit
            while end > m.end() and not text[end - 1].isalnum():
                end -= 1
            found.append((UNKNOWN, start, end, context(text, start)))
            words = [(w.start(), w.start() + len(w[0].rstrip(MARKS))) for w in WORD.finditer(text, start, end)]
            if len(words) > 1:
                found += [(UNKNOWN, *w, None) for w in words if long_enough(text[slice(*w)])]
        done = max(done, high)
    return [{"kind": kind, "start": start, "end": end, "value": text[start:end].lower(), "pattern": pattern}
            for kind, start, end, pattern in found]


def _mentions_of():
    kind = ArrayType(StructType([StructField("kind", IntegerType()), StructField("start", LongType()), StructField("end", LongType()),
                                 StructField("value", StringType()), StructField("pattern", StringType())]))
    arrow = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64()), ("value", pa.string()), ("pattern", pa.string())]))

    def find(text: pa.Array) -> pa.Array:
        return pa.array([mentions(t.as_py() or "") for t in text], arrow)

    return F.arrow_udf(find, kind)


def learnt_identifiers(found: DataFrame) -> DataFrame:
    """``value`` and ``kind`` of identifiers that the contexts of known ones reveal.

    ``found`` has ``kind``, ``value`` and ``pattern``. Only counts over distinct
    pairs of pattern and value are kept, however often a pair occurs.
    """
    edges = materialise(found.filter("pattern is not null").groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "contexts")
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("size"))
    seeds = edges.filter(F.col("kind") < UNKNOWN).select("value", "kind", F.lit(1.0).alias("chance")).distinct()
    known, count, grown = seeds, 0, True
    while grown:
        patterns = (edges.select("pattern", "value").join(known, "value").groupBy("pattern", "kind").agg(F.sum("chance").alias("known"))
                    .join(sizes, "pattern").withColumn("share", F.col("known") / (F.col("size") + 1))
                    .filter((F.col("known") >= LEAST_SEEDS) & (F.col("share") >= LEAST_SHARE)))
        new = (edges.filter(F.col("kind") == UNKNOWN).select("pattern", "value").join(patterns, "pattern")
               .groupBy("value", "kind").agg((1 - F.exp(F.sum(F.log1p(-F.col("share"))))).alias("chance")))
        new = materialise(new.filter(F.col("chance") >= KNOWN_FROM), "identifiers")
        known, before, count = seeds.union(new), count, new.count()
        grown = count > before  # chances only rise, so what is known stays known
    return new.groupBy("value").agg(F.max_by("kind", F.struct("chance", "kind")).alias("kind"))


def personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` with ``plain`` and ``learnt`` spans (kind, start, end; code points) of each document.

    ``plain`` holds what the forms find, ``learnt`` what the contexts add. A
    missing text counts as empty and has two empty lists. An empty table gives
    an empty result. Repeated rows are
    searched each on its own; columns other than ``doc_id`` and ``text`` are
    ignored.
    """
    rows = materialise(with_row_id(docs.select("doc_id", "text")).select("row_id", "doc_id", _mentions_of()("text").alias("found")), "mentions")
    each = rows.select("row_id", F.inline("found"))
    span = "array<struct<kind:int,start:bigint,end:bigint>>"
    earlier = Window.partitionBy("row_id").orderBy("start", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    learnt = (each.filter(F.col("kind") == UNKNOWN).drop("kind").join(learnt_identifiers(each), "value")
              .withColumn("reached", F.max("end").over(earlier)).filter("reached is null or end > reached")  # no word of a learnt number
              .groupBy("row_id").agg(F.sort_array(F.collect_list(F.struct("kind", "start", "end"))).alias("learnt")))
    plain = F.transform(F.filter("found", lambda m: m["kind"] < UNKNOWN), lambda m: F.struct(m["kind"], m["start"], m["end"]))
    return rows.join(learnt, "row_id", "left").select(
        "doc_id", plain.cast(span).alias("plain"), F.coalesce("learnt", F.array().cast(span)).alias("learnt"))


def personal_data_digest(docs: DataFrame) -> DataFrame:
    """Counts and spans of the personal data in each document, as text and as a checksum."""
    names = F.array(*map(F.lit, KINDS))

    def text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: int) -> Column:
        return F.size(F.filter("plain", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")

    return personal_data(docs).select("doc_id", *map(count, range(len(KINDS))), F.sha2(text(F.col("plain")).cast("binary"), 256).alias("base_sha256"),
                                      text(F.sort_array(F.concat("plain", "learnt"))).alias("spans"))


def personal_data_job(spark: SparkSession, folder: str) -> DataFrame:
    """Search the folder's whole ``documents`` table."""
    return personal_data_digest(read_table(spark, folder, "documents"))
