"""Parsing delimited text that arrives as one row per line.

Lines are parsed with column expressions only (split, regular
expressions, ``from_csv``), so parsing runs inside whole-stage code
generation on the executors. A line that does not meet its layout is kept
with ``is_bad`` true and null values, never dropped, so it can be routed to
a quarantine table with its file name and line number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER = r"^[+-]?[0-9]+\z"


def strip_cr(line: str | Column) -> Column:
    """Remove one trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, r"\r\z", "")


def _checked(lines: DataFrame, fits: Column, values: dict[str, Column], is_missing: dict[str, Column]) -> DataFrame:
    """Typed columns and ``is_bad``; a line is bad unless it ``fits`` and every value is there or missing.

    Values, verdict and result are separate steps, so that each is computed once.
    """
    keys = ["file_name", "line_no"]
    typed = lines.select(*keys, fits.alias("_fits"), *[v.alias(n) for n, v in values.items()], *[m.alias(f"_missing_{n}") for n, m in is_missing.items()])
    good = F.col("_fits")
    for n in values:
        good = good & (F.col(n).isNotNull() | F.col(f"_missing_{n}"))
    judged = typed.select(*keys, (~F.coalesce(good, F.lit(False))).alias("is_bad"), *values)
    return judged.select(*keys, "is_bad", *[F.when(~F.col("is_bad"), F.col(n)).alias(n) for n in values])


def parse_tsv(lines: DataFrame, names: list[str], types: list[str], missing: str = "?") -> DataFrame:
    """Headerless tab-separated lines into typed columns.

    ``lines`` has file_name, line_no and line. A good line has exactly
    len(names) fields, each a decimal number or ``missing`` (which becomes
    null). Every line gives one row; bad lines have is_bad true and nulls.
    """
    text = strip_cr("line")
    df = lines.select("file_name", "line_no", (text != "").alias("_full"), F.split(text, "\t", -1).alias("_f"))
    raw = {n: F.get(F.col("_f"), i) for i, n in enumerate(names)}
    # A number outside its type's range makes the line bad.
    values = {n: F.when(f.rlike(DECIMAL), f.try_cast("double").try_cast(t)) for (n, f), t in zip(raw.items(), types, strict=True)}
    return _checked(df, F.col("_full") & (F.size("_f") == len(names)), values, {n: f == F.lit(missing) for n, f in raw.items()})


# Commas that are followed by an even number of double quotes lie outside quoted fields.
CSV_SEPARATOR = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def csv_fields(line: Column) -> Column:
    """Fields of one CSV line: split on commas outside quotes, then unquote ("" inside quotes is one ")."""
    raw = F.split(line, CSV_SEPARATOR, -1)

    def unquote(f: Column) -> Column:
        quoted = f.rlike('^".*"$')
        inner = F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def parse_csv_with_header(
    lines: DataFrame,
    wanted: dict[str, str],
    renames: dict[str, str] | None = None,
    missing: tuple[str, ...] = ("NA", ""),
) -> DataFrame:
    """Comma-separated lines whose line 1 (per file) is a header, fields picked by header name.

    ``wanted`` maps header names to types (int or double); ``renames``
    renames them in the output. Quoted fields follow standard CSV rules.
    The header is read once per file and joined to that file's lines (one
    header row per file). A data line is good when it has as many fields as
    its header and every wanted field is missing or parses under its type.
    """
    renames = renames or {}
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", csv_fields(strip_cr("line")).alias("_header")
    )
    data = lines.where(F.col("line_no") > 1).join(headers, "file_name", "left")
    df = data.select("file_name", "line_no", "_header", csv_fields(strip_cr("line")).alias("_f"))
    fits = F.col("_header").isNotNull() & (F.size("_f") == F.size("_header"))
    values, is_missing = {}, {}
    for name, typ in wanted.items():
        pos = F.array_position(F.col("_header"), F.lit(name)).cast("int")
        raw = F.trim(F.try_element_at(F.col("_f"), F.when(pos > 0, pos)))
        value = F.when(raw.rlike(INTEGER if typ == "int" else DECIMAL), raw.try_cast("double").try_cast(typ))
        column = renames.get(name, name)
        values[column], is_missing[column] = value, (pos > 0) & (raw.isNull() | raw.isin(*missing))
    return _checked(df, fits, values, is_missing)
