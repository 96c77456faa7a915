"""Lenient loading of CSV files, and of CSV records delivered as text.

``read_csv_files`` reads any landing table from files. ``landing_files`` holds
CSV files as dropped, one record per row (a quoted field may span lines inside
the record). Both are parsed with Spark's own CSV parser into text fields by
position, then converted:

* fields bind by position; missing trailing fields are null, extra ones ignored;
* double quotes may enclose a field, ``""`` inside is a quote;
* spaces outside quotes are trimmed, spaces inside kept;
* an empty unquoted field is null, ``""`` is the empty string;
* integers: optional sign and digits, or a decimal with only zeros after the
  point (``4.0``), within 64 bits;
* amounts: optional sign, digits and a decimal part, rounded half up to cents;
* flags: true/false, t/f, yes/no, y/n or 1/0 in any case;
* dates and timestamps: ``yyyy-MM-dd`` optionally followed by a space or ``T``
  and ``HH:mm:ss``; a date drops the time, a bare date is midnight.

A record whose non-null field fails conversion is rejected whole and kept,
with the name of the first failing field, for quarantine. Line 1 of each file
is its header and is skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martlet.schemas import LANDING, MONEY

# Kinds of fields by the type of their landing column.
_KINDS = {"bigint": "int", "decimal(12,2)": "money", "string": "text", "date": "date", "timestamp_ntz": "timestamp", "boolean": "flag"}
# Field layouts by position: (column, kind). Files do not hold the batch they came with.
CSV_LAYOUTS = {
    table: [(f.name, _KINDS[f.dataType.simpleString()]) for f in schema.fields if f.name != "batch_id"]
    for table, schema in LANDING.items()
}
RECORD_TABLES = ("reviews", "inventory")  # those that ``landing_files`` holds

# Parser options: quote and escape are both the double quote; an empty
# unquoted field is null while a quoted "" stays the empty string (the null
# marker is a character that never occurs in the files).
PARSE_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
    "ignoreTrailingWhiteSpace": "true",
    "mode": "PERMISSIVE",
    "nullValue": "\u0000",
}

_INT_SHAPE = r"^[+-]?[0-9]+(\.0+)?\z"
_MONEY_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
_DATETIME_SHAPE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})([ T]([0-9]{2}):([0-9]{2}):([0-9]{2}))?\z"
KEY = ["batch_id", "file_name", "line_no"]


def to_long(s: Column) -> Column:
    """Integer text to bigint; null when the text is not an integer within 64 bits."""
    digits = F.regexp_replace(s, r"\.0+$", "")
    return F.when(s.rlike(_INT_SHAPE), digits.try_cast("long"))


def to_money(s: Column) -> Column:
    """Decimal text to an amount in cents; null when it is no number or too large."""
    return F.when(s.rlike(_MONEY_SHAPE), s.try_cast(MONEY))


def to_flag(s: Column) -> Column:
    """Truth words to a boolean; null for any other text."""
    word = F.lower(s)
    return F.when(word.isin("true", "t", "yes", "y", "1"), True).when(word.isin("false", "f", "no", "n", "0"), False)


def _parts(s: Column) -> list[Column]:
    return [F.regexp_extract(s, _DATETIME_SHAPE, i) for i in (1, 2, 3, 5, 6, 7)]


def _valid_datetime(s: Column) -> Column:
    y, m, d, hh, mi, ss = _parts(s)
    text = F.concat_ws(
        " ",
        F.concat_ws("-", y, m, d),
        F.concat_ws(":", F.coalesce(F.nullif(hh, F.lit("")), F.lit("00")),
                    F.coalesce(F.nullif(mi, F.lit("")), F.lit("00")),
                    F.coalesce(F.nullif(ss, F.lit("")), F.lit("00"))),
    )
    return s.rlike(_DATETIME_SHAPE) & F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull()


def to_date(s: Column) -> Column:
    """Date text (optionally with a time, which is dropped) to date; null when invalid."""
    y, m, d, *_ = _parts(s)
    return F.when(_valid_datetime(s), F.make_date(y.cast("int"), m.cast("int"), d.cast("int")))


def to_timestamp_ntz(s: Column) -> Column:
    """Date-time text to a timestamp without zone; a bare date is midnight; null when invalid."""
    y, m, d, hh, mi, ss = _parts(s)

    def num(c: Column) -> Column:
        return F.coalesce(F.nullif(c, F.lit("")), F.lit("0")).cast("int")

    value = F.make_timestamp_ntz(num(y), num(m), num(d), num(hh), num(mi), num(ss).cast("decimal(8,6)"))
    return F.when(_valid_datetime(s), value)


_CONVERT = {
    "int": to_long, "money": to_money, "flag": to_flag, "date": to_date, "timestamp": to_timestamp_ntz, "text": lambda s: s,
}


_FRACTION = r"(:[0-9]{2})\.([0-9]{1,9})\z"


def _with_fraction(convert):
    """The same conversion for times whose seconds may have a fraction; microseconds are kept."""

    def converted(s: Column) -> Column:
        value = convert(F.regexp_replace(s, _FRACTION, "$1"))
        if convert is to_date:
            return value
        micros = F.rpad(F.regexp_extract(s, _FRACTION, 2), 6, "0").cast("long")
        return value + F.make_dt_interval(secs=(micros / 1_000_000).cast("decimal(18,6)"))

    return converted


def _text_schema(table: str) -> str:
    return ", ".join(f"f{i} string" for i in range(len(CSV_LAYOUTS[table])))


def _converted(table: str, prefix: str = "", fractions: bool = False) -> list[Column]:
    """The typed fields of ``table``, and ``_rejected_field``: the first that failed conversion."""
    typed, failures = [], []
    times = {kind: _with_fraction(_CONVERT[kind]) for kind in ("date", "timestamp")} if fractions else {}
    for i, (name, kind) in enumerate(CSV_LAYOUTS[table]):
        text = F.col(f"{prefix}f{i}")
        value = (_CONVERT | times)[kind](text)
        typed.append(value.alias(name))
        failures.append(F.when(text.isNotNull() & value.isNull(), F.lit(name)))
    return [*typed, F.coalesce(*failures).alias("_rejected_field")]


def parse_records(records: DataFrame, table: str) -> DataFrame:
    """Typed fields of one CSV table's records, with ``_rejected_field`` naming the
    first field that failed conversion (null when the record is accepted)."""
    rows = records.where((F.col("table_name") == table) & (F.col("line_no") != 1))
    parsed = rows.withColumn("_f", F.from_csv(F.col("line"), _text_schema(table), PARSE_OPTIONS))
    return parsed.select(*KEY, "table_name", "line", *_converted(table, "_f."))


def accepted(records: DataFrame, table: str) -> DataFrame:
    """Records of ``table`` that convert, as typed rows keyed by (batch_id, file_name, line_no)."""
    cols = [n for n, _ in CSV_LAYOUTS[table]]
    return parse_records(records, table).where(F.col("_rejected_field").isNull()).select(*KEY, *cols)


def rejected(records: DataFrame, tables=RECORD_TABLES) -> DataFrame:
    """Records that fail conversion, exactly as stored, with the first failing field as reason."""
    out = None
    for t in tables:
        bad = parse_records(records, t).where(F.col("_rejected_field").isNotNull()).select(
            *KEY, "table_name", "line", F.concat(F.lit("bad "), F.col("_rejected_field")).alias("reason")
        )
        out = bad if out is None else out.unionByName(bad)
    return out


# --- files on disk --------------------------------------------------------------------


def read_csv_files(spark: SparkSession, path: str, table: str, multiline: bool = True) -> DataFrame:
    """Headed CSV files of a landing table, bound by position: its typed columns,
    ``file_name``, ``line`` (the fields as read) and ``_rejected_field``.

    Fields may hold line breaks, so one task reads a whole file. Where they do
    not, ``multiline=False`` lets several tasks share a large file. Seconds may
    have fractions.
    """
    options = {**PARSE_OPTIONS, "header": "true", "multiLine": str(multiline).lower()}
    rows = spark.read.schema(_text_schema(table)).options(**options).csv(path)
    fields = F.to_csv(F.struct(*rows.columns), {"escape": '"'})
    return rows.select(F.col("_metadata.file_name").alias("file_name"), fields.alias("line"), *_converted(table, fractions=True))


# Writer and reader options for headed CSV that keeps every value as it is:
# no trimming, RFC 4180 quoting, quoted "" for empty strings, bare empty for null.
EXPORT_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}
IMPORT_OPTIONS = {
    **EXPORT_OPTIONS,
    "multiLine": "true",
    "mode": "FAILFAST",
    "nullValue": "\u0000",
}


def export_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as headed CSV files (no index column) into the new folder ``path``."""
    df.write.options(**EXPORT_OPTIONS).csv(path)


def import_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read headed CSV files written by ``export_csv`` back with a fixed schema, by position."""
    return spark.read.schema(schema).options(**IMPORT_OPTIONS).csv(path)


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read headed CSV files by header name, with column types inferred from the values."""
    return spark.read.options(
        header="true", inferSchema="true", multiLine="true", quote='"', escape='"',
        ignoreLeadingWhiteSpace="true", ignoreTrailingWhiteSpace="true",
    ).csv(path)
