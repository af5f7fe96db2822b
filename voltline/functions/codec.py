"""Column codecs: decode reading and average payloads, encode and render them.

Everything here is a ``Column`` expression evaluated inside the JVM, so it runs
in whole-stage code generation on whole tables or streams. No Python runs per row.

Decoding is deliberately lenient where sensors are (numbers sent as strings,
``"NaN"``, missing numbers) and strict where a reading would otherwise become
a false alert (missing id, unparseable numbers, broken JSON): such records are
classified with a reason before any default is applied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voltline.schemas import READING_COLUMNS, READING_JSON

# Text accepted as a number when a sensor sends it as a JSON string: a decimal
# literal with optional sign, fraction and exponent, or NaN / Infinity.
NUMBER_TEXT = r"^[+-]?(NaN|Infinity|([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?)\z"

# Reasons a raw reading record cannot be decoded, in the order they are tested.
NULL_VALUE = "null_value"
MALFORMED_JSON = "malformed_json"
MISSING_ID = "missing_id"
BAD_NUMBER = "bad_number"

ALERT_PREFIX = "Low voltage detected for sensor "


def bind_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, evaluated exactly once per row.

    The optimizer substitutes a column's definition into every filter and
    projection that uses it, so a parse referenced by several fields would run
    several times per row. A one-element ``explode`` is a generator, which
    definitions are not substituted through. The expression itself is in a
    projection below it, as that is compiled and a generator's input is not.
    """
    return df.withColumn("_once", expr).select("*", F.explode(F.array("_once")).alias(name)).drop("_once")


STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _only_object(value: Column, schema: T.StructType) -> Column:
    """The one JSON object that ``value`` consists of, or null.

    Read as the only element of an array, as the parser would otherwise ignore
    whatever follows the first object.
    """
    found = F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(schema), STRICT)
    return F.when(F.size(found) == 1, F.get(found, F.lit(0)))


def _quick_object(value: Column, schema: T.StructType) -> Column:
    """As ``_only_object``, but an object with all fields null may also stand for broken JSON.

    Nothing can follow an object whose first closing brace ends the text, so it is parsed as it is, which is faster.
    """
    alone = value.startswith("{") & (F.instr(value, "}") == F.length(value))
    return F.when(alone, F.from_json(value, schema, STRICT)).otherwise(_only_object(value, schema))


def _lenient_number(text: Column) -> Column:
    """Absent or null -> 0.0; number or numeric text -> double; anything else -> null."""
    return (F.when(text.isNull(), F.lit(0.0))
            .when(text.rlike(NUMBER_TEXT), text.cast("double")))


def _non_scalar_id(value: Column, id_text: Column) -> Column:
    """True when the payload's id is a JSON object or array.

    The text decoder renders such an id as its JSON text, so only ids that
    start like one are checked again with the variant parser.
    """
    looks_nested = id_text.startswith("{") | id_text.startswith("[")
    id_type = F.schema_of_variant(F.variant_get(F.try_parse_json(value), "$.id", "variant"))
    return F.when(looks_nested, id_type.rlike("^(OBJECT|ARRAY)")).otherwise(F.lit(False))


def decode_readings(topic: DataFrame) -> DataFrame:
    """Decode ``value`` of a readings topic with the fixed reading schema.

    Adds ``id``, ``temperature``, ``voltage`` and ``reason`` (null for a good
    record). A good record is a JSON object with a non-null scalar id whose
    temperature and voltage are each absent, null, a number, or text holding a
    number, NaN or Infinity; absent or null numbers become 0.0.
    """
    df = bind_once(topic, "_j", _quick_object(F.col("value"), READING_JSON))
    # Every later filter on a number would otherwise match and convert its text again.
    df = bind_once(df, "_n", F.struct(*(_lenient_number(F.col("_j")[name]).alias(name) for name in ("temperature", "voltage"))))
    temperature, voltage = F.col("_n.temperature"), F.col("_n.voltage")
    reason = (F.when(F.col("value").isNull(), F.lit(NULL_VALUE))
              .when(F.col("_j").isNull(), F.lit(MALFORMED_JSON))
              .when(F.col("_j.id").isNull() & _only_object(F.col("value"), READING_JSON).isNull(), F.lit(MALFORMED_JSON))
              .when(F.col("_j.id").isNull() | _non_scalar_id(F.col("value"), F.col("_j.id")), F.lit(MISSING_ID))
              .when(temperature.isNull() | voltage.isNull(), F.lit(BAD_NUMBER)))
    return (df.withColumn("id", F.col("_j.id"))
              .withColumn("temperature", temperature)
              .withColumn("voltage", voltage)
              .withColumn("reason", reason)
              .drop("_j", "_n"))


def good_readings(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_readings`` that decoded, as typed readings."""
    return decoded.filter(F.col("reason").isNull()).select(*READING_COLUMNS)


def bad_readings(decoded: DataFrame) -> DataFrame:
    """Rows of ``decode_readings`` that did not decode, as stored plus the reason."""
    return decoded.filter(F.col("reason").isNotNull()).select("part_id", "seq", "ts", "key", "value", "reason")


def java_double_text(x: Column) -> Column:
    """A double as its shortest round-trip decimal: 20.1, 3.0, 1.0E7, NaN."""
    return x.cast("string")


def format_reading(id_col: Column, temperature: Column, voltage: Column) -> Column:
    """Render a reading as ``SensorData{id='1111', temperature=20.1, voltage=2.6}``."""
    text = [F.lit("SensorData{id='"), F.coalesce(id_col, F.lit("null")), F.lit("', temperature="),
            F.coalesce(java_double_text(temperature), F.lit("null")), F.lit(", voltage="),
            F.coalesce(java_double_text(voltage), F.lit("null")), F.lit("}")]
    return F.concat(*text)


def encode_reading(id_col: Column, temperature: Column, voltage: Column) -> Column:
    """JSON ``{"id":..,"temperature":..,"voltage":..}`` in that field order, nulls kept."""
    return F.to_json(F.struct(id_col.alias("id"), temperature.alias("temperature"), voltage.alias("voltage")),
                     {"ignoreNullFields": "false"})


def alert_text(id_col: Column) -> Column:
    """The low-voltage alert for a sensor id."""
    return F.concat(F.lit(ALERT_PREFIX), id_col)


def clock_text(epoch_ms: Column) -> Column:
    """``HH:mm:ss`` of an epoch-millisecond instant in UTC, whatever the session zone."""
    second_of_day = F.pmod(F.floor(epoch_ms / 1000), F.lit(86400))
    parts = [F.floor(second_of_day / 3600), F.floor(F.pmod(second_of_day, F.lit(3600)) / 60),
             F.pmod(second_of_day, F.lit(60))]
    return F.concat_ws(":", *[F.lpad(p.cast("int").cast("string"), 2, "0") for p in parts])


def format_average(average: Column, start_ms: Column, end_ms: Column) -> Column:
    """Render a window average as ``20.10 for 10:00:00-10:05:00`` (two decimals, half up)."""
    return F.concat(F.format_string("%.2f", average), F.lit(" for "), clock_text(start_ms), F.lit("-"),
                    clock_text(end_ms))


def average_log_line(key: Column, average: Column, start_ms: Column, end_ms: Column) -> Column:
    """'Received average 20.10 for 10:00:00-10:05:00 for id <key> on average-temps'."""
    return F.concat(F.lit("Received average "), format_average(average, start_ms, end_ms), F.lit(" for id "),
                    F.coalesce(key, F.lit("null")), F.lit(" on average-temps"))


_NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL)"
NOT_FINITE = ("NaN", "Infinity", "-Infinity")  # how an average that is no finite number is written


def decode_averages(topic: DataFrame) -> DataFrame:
    """Decode an averages topic: ``{"average": number, "start": ms, "end": ms}``.

    Adds ``average``, ``window_start_ms``, ``window_end_ms`` and ``good``. A
    record is good when the value is a JSON object whose start and end are
    numbers with an integral value, however written, and whose average is a
    number or one of the strings "NaN", "Infinity" and "-Infinity". Field order
    and other fields do not matter.
    """
    # The variant parser ignores what follows the first value, so the text is read as the only element of an array.
    df = bind_once(topic, "_v", F.when(
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$[1]", "variant").isNull(),
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "value", F.lit("]"))), "$[0]", "variant")))

    def field_type(name: str) -> Column:
        return F.coalesce(F.schema_of_variant(F.variant_get("_v", f"$.{name}", "variant")), F.lit(""))

    def integer(name: str) -> Column:
        whole = F.try_variant_get("_v", f"$.{name}", "bigint")
        same = F.try_variant_get("_v", f"$.{name}", "decimal(38,18)") == whole
        return F.when(field_type(name).rlike(_NUMERIC_TYPE) & same, whole)

    text = F.when(field_type("average") == "STRING", F.try_variant_get("_v", "$.average", "string"))
    average = (F.when(text.isin(*NOT_FINITE), text.cast("double"))
               .when(field_type("average").rlike(_NUMERIC_TYPE), F.try_variant_get("_v", "$.average", "double")))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT"), F.lit(False))
    fields = {"average": average, "window_start_ms": integer("start"), "window_end_ms": integer("end")}
    df = df.withColumns({name: F.when(is_object, value) for name, value in fields.items()}).drop("_v")
    good = F.lit(True)
    for name in fields:
        good = good & F.col(name).isNotNull()
    return df.withColumn("good", good)


AVERAGE_RECORD = "average DOUBLE, start BIGINT, `end` BIGINT"


def decode_average_records(topic: DataFrame) -> DataFrame:
    """Decode averages that this library encoded itself (``average_record``).

    A typed parse for uniformly encoded values: the fields are numbers, and
    NaN or Infinity averages arrive as the quoted text JSON encoders write.
    Dirty topics go through ``decode_averages`` instead.
    """
    parsed = F.from_json("value", AVERAGE_RECORD)
    return (bind_once(topic, "_a", parsed)
            .withColumn("average", F.col("_a.average"))
            .withColumn("window_start_ms", F.col("_a.start"))
            .withColumn("window_end_ms", F.col("_a.end"))
            .drop("_a"))
