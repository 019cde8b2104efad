"""JSON-lines telemetry dumps and message payloads.

Raw lines arrive as bytes (``telemetry_lines``: file_name, line_no, line;
message values from a topic).  Decoding is JVM-side:

* bytes are read as UTF-8 with invalid sequences replaced by U+FFFD
  (``make_valid_utf8``);
* ``from_json`` parses a text once with the fixed frame schema and a
  corrupt-record column, so a line that is not a JSON object, is cut off, or
  holds a declared field of another JSON type is flagged as a whole instead of
  being half-read.  Text fields are parsed as VARIANT, which keeps numbers and
  texts apart.  Of a repeated key the last value counts.

Blank lines carry no frame and are skipped, not quarantined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructField, StructType, VariantType

from fleetlake.schemas import CORRUPT_COLUMN, TELEMETRY_SCHEMA


def _texts_as_variants(schema: StructType) -> StructType:
    kinds = {StructType: _texts_as_variants, StringType: lambda _: VariantType()}
    return StructType([StructField(f.name, kinds.get(type(f.dataType), lambda kind: kind)(f.dataType)) for f in schema.fields])


def _text_paths(schema: StructType, above: str = "") -> list[str]:
    """Paths of the schema's text fields."""
    return [path for field in schema.fields
            for path in (_text_paths(field.dataType, f"{above}{field.name}.") if isinstance(field.dataType, StructType)
                         else [above + field.name] if isinstance(field.dataType, StringType) else [])]


_PARSE_SCHEMA = StructType([*_texts_as_variants(TELEMETRY_SCHEMA).fields, StructField(CORRUPT_COLUMN, StringType())])
_TEXT_PATHS = _text_paths(TELEMETRY_SCHEMA)
_JSON_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_COLUMN, "mode": "PERMISSIVE", "allowSingleQuotes": "false",
                 "allowNonNumericNumbers": "false"}


def utf8_text(raw: Column) -> Column:
    """Bytes (or text) as valid UTF-8 text, invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(raw.cast("string"))


def stands_alone(text: Column) -> Column:
    """Whether a text is one JSON value and nothing else: as the first item of a list, it is followed by the list's own end."""
    return F.coalesce(F.get_json_object(F.concat(F.lit("["), text, F.lit(',"#end"]')), "$[1]") == "#end", F.lit(False))


def _with_texts(schema: StructType, above: str) -> Column:
    """The struct at ``above`` with its text fields turned from VARIANT into text; parts without text fields stay as they are."""
    def field(name: str, kind: DataType) -> Column:
        path = f"{above}.{name}"
        if isinstance(kind, StringType):
            return F.try_variant_get(path, "$", "string")
        return _with_texts(kind, path) if isinstance(kind, StructType) and _text_paths(kind) else F.col(path)

    return F.when(F.col(above).isNotNull(), F.struct(*[field(f.name, f.dataType).alias(f.name) for f in schema.fields]))


def parsed_frames(texts: DataFrame) -> DataFrame:
    """``texts`` with ``frame`` and ``decodable`` from its column ``text``.

    ``decodable`` is true for a JSON object that fits the frame schema; the
    frame then has exactly the columns of the telemetry table.
    """
    parsed = texts.withColumn("parsed", F.from_json("text", _PARSE_SCHEMA, _JSON_OPTIONS))
    kinds = F.array(*[F.schema_of_variant(f"parsed.{path}") for path in _TEXT_PATHS])
    only_texts = F.size(F.array_except(kinds, F.array(F.lit("STRING"), F.lit("VOID"), F.lit(None)))) == 0
    decodable = (F.col("parsed").isNotNull() & F.col(f"parsed.{CORRUPT_COLUMN}").isNull() & only_texts
                 & stands_alone(F.col("text")))
    return parsed.select(*texts.columns, _with_texts(TELEMETRY_SCHEMA, "parsed").alias("frame"), decodable.alias("decodable"))


def is_blank(text: Column) -> Column:
    return text.isNull() | (F.trim(text) == F.lit(""))


def decode_lines(lines: DataFrame, keys: list[str], value: str = "line") -> DataFrame:
    """Decode byte lines into ``keys`` + ``text`` + ``frame`` + ``decodable`` (see :func:`parsed_frames`)."""
    return parsed_frames(lines.select(*keys, utf8_text(F.col(value)).alias("text")))


def frames_of(decoded: DataFrame) -> DataFrame:
    """Decodable frames as a telemetry-shaped DataFrame."""
    return decoded.where(F.col("decodable")).select("frame.*")


def quarantined_lines(decoded: DataFrame, keys: list[str]) -> DataFrame:
    """Non-blank lines that are not decodable frames."""
    return decoded.where(~F.col("decodable") & ~is_blank(F.col("text"))).select(*keys, "text")
