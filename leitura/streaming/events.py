"""Encoding student records as JSON broker events and decoding them back.

Both directions are column expressions, so they run on batch and streaming
DataFrames alike and stay inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType, TimestampType

from leitura.functions import numeral_to_double

# Fields of one student record in an event payload, in order.
RECORD_FIELDS = [
    "ano", "id_municipio", "id_escola", "id_aluno", "serie", "rede",
    "presenca", "preenchimento_caderno", "alfabetizado", "proficiencia", "peso_aluno",
]
STAMP = "ts_submissao"
NUMBER_FIELDS = ["proficiencia", "peso_aluno"]
INTEGER_FIELDS = ["ano"]

# Delivered broker messages: id, publish time, producer attributes, payload.
EVENT_SCHEMA = StructType(
    [
        StructField("message_id", LongType()),
        StructField("publish_time", TimestampType()),
        StructField("attr_uf", StringType()),
        StructField("attr_ano", StringType()),
        StructField("value", BinaryType()),
    ]
)

# Every payload field is first read as text, so that one mistyped field
# (a quoted number, say) does not void the whole record; types are applied
# afterwards.
_RAW_PAYLOAD = StructType([StructField(f, StringType()) for f in RECORD_FIELDS + [STAMP]])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

LANDED_COLUMNS = RECORD_FIELDS + [STAMP]
DECODED_COLUMNS = ["message_id", "publish_time"] + LANDED_COLUMNS
QUARANTINE_COLUMNS = ["message_id", "publish_time", "value"]

_OK = "__decodable"
_PAYLOAD = "__payload"

# Bare non-finite number tokens come back from the JSON reader as quoted text.
_BARE_NONFINITE = r'^"(NaN|[+-]?Infinity)"$'


def _number(text: Column) -> Column:
    """A JSON number, or a string holding a decimal numeral, as double."""
    return F.when(text.rlike(_BARE_NONFINITE), F.regexp_extract(text, _BARE_NONFINITE, 1).try_cast("double")).otherwise(
        numeral_to_double(text)
    )


def _integer(text: Column) -> Column:
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("long"))


def mark_decodable(df: DataFrame, value: str = "value") -> DataFrame:
    """Parse each payload and flag whether it is valid UTF-8 holding one
    JSON object (bare NaN and Infinity count as numbers)."""
    text = F.col(value).cast("string")
    # Read as the only element of an array, so that anything after the object
    # makes the payload invalid instead of being ignored.
    records = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(_RAW_PAYLOAD), _JSON_OPTIONS)
    parsed = F.get(records, F.lit(0))
    ok = F.is_valid_utf8(text) & text.rlike(r"(?s)^\s*\{.*\}\s*$") & (F.size(records) == 1) & parsed.isNotNull()
    return df.withColumn(_PAYLOAD, parsed).withColumn(_OK, F.coalesce(ok, F.lit(False)))


def decoded(marked: DataFrame, keep: Sequence[str] = ("message_id", "publish_time")) -> DataFrame:
    """Typed records of the decodable payloads of ``mark_decodable``'s output.

    Fields are taken by name (a missing one is NULL); texts are kept as
    sent; ``ano`` must be an integer; scores and weights may be numbers or
    decimal numerals in strings, other text gives NULL.
    """
    p = F.col(_PAYLOAD)
    cols = []
    for f in LANDED_COLUMNS:
        raw = p[f]
        if f in INTEGER_FIELDS:
            cols.append(_integer(raw).alias(f))
        elif f in NUMBER_FIELDS:
            cols.append(_number(raw).alias(f))
        else:
            cols.append(raw.alias(f))
    return marked.where(F.col(_OK)).select(*keep, *cols)


def quarantined(marked: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The undecodable messages with their id, publish time and raw bytes."""
    return marked.where(~F.col(_OK)).select(*QUARANTINE_COLUMNS, *keep)


def decode_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(decoded records, quarantined messages) of a batch or stream of
    delivered messages. Redeliveries are kept; nothing is dropped."""
    marked = mark_decodable(events)
    return decoded(marked), quarantined(marked)


def encode_events(records: DataFrame, stamp: str, attr_uf: str, attr_ano: str) -> DataFrame:
    """One JSON event per record: the record fields by name plus the
    submission stamp. NULLs are written as null, never omitted; scores and
    weights are JSON numbers (NaN as the bare token). Returns value,
    attr_uf and attr_ano."""
    payload = F.struct(*[F.col(c) for c in RECORD_FIELDS], F.lit(stamp).alias(STAMP))
    text = F.to_json(payload, {"ignoreNullFields": "false"})
    # Spark quotes non-finite doubles; the payload format writes bare tokens.
    fields = "|".join(NUMBER_FIELDS)
    text = F.regexp_replace(text, rf'"({fields})":"(NaN|-?Infinity)"', '"$1":$2')
    return records.select(text.alias("value"), F.lit(attr_uf).alias("attr_uf"), F.lit(attr_ano).alias("attr_ano"))
