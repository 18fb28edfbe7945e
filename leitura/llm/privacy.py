"""Personal data in texts: patterns propose spans, checksums confirm them and
nearby words raise their score.

Positions count characters, the end is exclusive. Within a kind, spans are the
leftmost matches that do not overlap. A span is reported when its score
reaches ``MIN_SCORE``; e-mail and IP addresses, cards and international phone
numbers get there by form and checksum alone, the other kinds are weaker
evidence and mostly need a telling word just before them.
"""

from __future__ import annotations

import string
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leitura.llm.expressions import let, starts

MIN_SCORE = 0.6
#: How far back, in characters, a telling word counts.
CONTEXT = 40
# Stands before and after each match while a text is cut up; where a text has
# this private-use character itself, its neighbour takes the place.
MARK, INSTEAD = "\ue000", "\ue001"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a string of digits has a right Luhn check digit."""

    def add(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(place % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def mod97_valid(account: Column) -> Column:
    """Whether an international account number leaves 1 modulo 97."""
    compact = F.replace(account, F.lit(" "))
    turned = F.concat(F.substring(compact, 5, 64), F.substring(compact, 1, 4))

    def step(rest: Column, letter: Column) -> Column:
        value = F.instr(F.lit(string.digits + string.ascii_uppercase), letter) - 1
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes, ``accept`` confirms; ``score`` is what a confirmed
    span has by itself and ``context`` the words that add ``bonus``."""

    name: str
    pattern: str
    accept: Callable[[Column], Column]
    score: float
    context: str
    bonus: float = 0.4


def _digit_count(low: int, high: int) -> Callable[[Column], Column]:
    return lambda match: F.length(_digits(match)).between(low, high)


# Possessive repeats (++) and the look-behinds keep matching linear in the
# text, also on very long runs of letters or digits, without changing matches.
CONTACT_KINDS = (
    Kind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: F.lit(True),
        0.8,
        "mail|contact|write",
    ),
    Kind(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        lambda match: F.forall(F.split(match, r"\."), lambda part: part.rlike("^0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$")),
        0.8,
        "ip|address|host|server",
    ),
    Kind(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        lambda match: F.when(_digit_count(16, 19)(match), luhn_valid(_digits(match))).otherwise(F.lit(False)),
        0.7,
        "card|visa|credit|payment",
    ),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", _digit_count(8, 15), 0.7, "phone|tel|call|fax|mobile"),
)
FURTHER_KINDS = (
    Kind(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        mod97_valid,
        0.7,
        "iban|account|bank",
    ),
    Kind("secret", r"(?<![A-Za-z0-9])[0-9A-Fa-f]{32,}+(?![A-Za-z0-9])", lambda match: F.lit(True), 0.3, "token|key|secret|password"),
    Kind(
        "tax_id",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|-0000$"),
        0.3,
        "ssn|social security|tax",
    ),
)
SPAN = "array<struct<kind:string,start:long,end:long,score:double>>"


def find_spans(text: Column, kind: Kind) -> Column:
    """The spans of one kind in ``text``, in order."""
    none = F.array().cast(SPAN)

    def read(pieces: Column) -> Column:
        def span(at: Column) -> Column:
            def judge(piece: Column, i: Column) -> Column:
                near = F.lower(F.right(F.get(pieces, i - 1), F.lit(CONTEXT))).rlike(rf"(?<![a-z])(?:{kind.context})")
                score = F.lit(kind.score) + F.when(near, kind.bonus).otherwise(0.0)
                begin = F.get(at, i)
                found = F.struct(
                    F.lit(kind.name).alias("kind"), begin.alias("start"), (begin + F.length(piece)).alias("end"), score.alias("score")
                )
                return F.when((i % 2 == 1) & kind.accept(piece) & (score >= MIN_SCORE), found)

            return F.filter(F.transform(pieces, judge), lambda x: x.isNotNull())

        return let(starts(F.transform(pieces, lambda p: F.length(p))), span)

    marked = F.regexp_replace(text, f"({kind.pattern})", f"{MARK}$1{MARK}")
    return F.when(text.rlike(kind.pattern), let(F.split(marked, MARK), read).cast(SPAN)).otherwise(none)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, text, contact, further) for every row: ``contact`` holds the
    spans of CONTACT_KINDS and ``further`` those of FURTHER_KINDS, by kind and
    position. NULL texts count as empty. Rows are judged one by one, so
    repeated or missing ids change nothing; other columns are not read.
    """
    text = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(MARK), F.lit(INSTEAD))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), text.alias("_plain"))
    return rows.select(
        "doc_id",
        "text",
        F.concat(*[find_spans(F.col("_plain"), k) for k in CONTACT_KINDS]).alias("contact"),
        F.concat(*[find_spans(F.col("_plain"), k) for k in FURTHER_KINDS]).alias("further"),
    )


def redact(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in capitals and brackets;
    spans that overlap are replaced together, under the first one's kind."""

    def merge(done: Column, x: Column) -> Column:
        last = F.get(done, F.size(done) - 1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], x["end"]).alias("end"), last["kind"].alias("kind"))
        return F.when(x["start"] < last["end"], F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(longer))).otherwise(
            F.concat(done, F.array(x))
        )

    def replace(apart: Column) -> Column:
        end_before = lambda i: F.coalesce(F.get(apart, i - 1)["end"], F.lit(0)).cast("int")
        parts = F.transform(
            apart,
            lambda x, i: F.concat(
                F.substring(text, end_before(i) + 1, x["start"].cast("int") - end_before(i)), F.lit("["), F.upper(x["kind"]), F.lit("]")
            ),
        )
        return F.concat(F.array_join(parts, ""), F.substring(text, end_before(F.size(apart)) + 1, F.length(text)))

    ordered = F.array_sort(F.transform(spans, lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    apart = F.aggregate(ordered, F.array().cast("array<struct<start:long,end:long,kind:string>>"), merge)
    return F.when(F.size(spans) > 0, let(apart, replace)).otherwise(text)


def redact_documents(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with all personal data in ``text_col`` replaced by its kind;
    rows, other columns and NULL texts stay as they are."""
    plain = F.replace(F.coalesce(F.col(text_col), F.lit("")), F.lit(MARK), F.lit(INSTEAD))
    spans = F.concat(*[find_spans(F.col("_plain"), k) for k in (*CONTACT_KINDS, *FURTHER_KINDS)])
    found = docs.withColumn("_plain", plain).withColumn("_spans", spans)
    return found.withColumn(text_col, redact(F.col(text_col), F.col("_spans"))).select(docs.columns)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def personal_data_report(spark: SparkSession, root: str) -> DataFrame:
    """Counts, a digest and the list of personal data in every document under
    ``root``."""
    found = find_personal_data(spark.read.parquet(f"{root}/documents.parquet"))

    def count(kind: Kind) -> Column:
        return F.size(F.filter("contact", lambda x: x["kind"] == kind.name)).cast("long").alias(f"n_{kind.name}")

    return found.select(
        "doc_id", *map(count, CONTACT_KINDS), F.sha2(_listed(F.col("contact")), 256).alias("base_sha256"),
        _listed(F.concat("contact", "further")).alias("spans"),
    )
