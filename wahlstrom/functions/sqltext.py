"""SQL expression text for wide projections.

A projection over dozens of generated columns is cheaper to build as SQL text
handed to ``selectExpr`` / ``F.expr`` (parsed once on the JVM) than as a tree
of ``Column`` objects built call by call from Python. The resulting plans are
identical; only driver-side planning time differs.
"""

from __future__ import annotations

from wahlstrom.functions.columns import WHITE_SPACE


def ident(name: str) -> str:
    """Backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def lit(value) -> str:
    """SQL literal for a Python string, number, boolean or None."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    text = str(value).replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'"


def strip(expr: str) -> str:
    """Trim white space (Unicode spaces included) from both ends."""
    return f"btrim({expr}, {lit(WHITE_SPACE)})"


def blank_to_null(expr: str) -> str:
    """NULL for a NULL or blank value, else the value unchanged."""
    return f"CASE WHEN {strip(expr)} <> '' THEN {expr} END"


def field(values: str, header: str, name: str, offset: int = 0) -> str:
    """The value under header column ``name`` (shifted by ``offset``); NULL when the column is absent."""
    pos = f"array_position({header}, {lit(name)})"
    return f"CASE WHEN {pos} > 0 THEN try_element_at({values}, CAST({pos} AS INT) + {offset}) END"


def no_value_to_bigint(expr: str, tokens=("", "-", "x")) -> str:
    """Trimmed no-value tokens give NULL; other text is cast to bigint, NULL when it does not parse."""
    toks = ", ".join(lit(t) for t in tokens)
    return f"CASE WHEN {strip(expr)} NOT IN ({toks}) THEN try_cast({strip(expr)} AS BIGINT) END"


def grouped_integer(expr: str, separators: str, tokens=("", "-", "x")) -> str:
    """Integer with thousands separators (a regex character class) stripped."""
    toks = ", ".join(lit(t) for t in tokens)
    cleaned = f"regexp_replace({strip(expr)}, {lit(separators)}, '')"
    return f"CASE WHEN {strip(expr)} NOT IN ({toks}) THEN try_cast({cleaned} AS BIGINT) END"


def decimal_percent(expr: str, tokens=("", "-", "x")) -> str:
    """``12,5%`` as 12.5."""
    toks = ", ".join(lit(t) for t in tokens)
    cleaned = strip(f"replace(replace({strip(expr)}, '%', ''), ',', '.')")
    return f"CASE WHEN {strip(expr)} NOT IN ({toks}) THEN try_cast({cleaned} AS DOUBLE) END"


def project(df, exprs, where: str | None = None, distinct: bool = False):
    """``SELECT exprs FROM df [WHERE ...]`` as one SQL statement over the DataFrame.

    The whole projection is parsed and analysed in one call, however many
    columns it has.
    """
    body = ", ".join(exprs).replace("{", "{{").replace("}", "}}")
    cond = "" if where is None else " WHERE " + where.replace("{", "{{").replace("}", "}}")
    head = "SELECT DISTINCT " if distinct else "SELECT "
    return df.sparkSession.sql(head + body + " FROM {src}" + cond, src=df)


def columns_of(schema) -> list[str]:
    """Quoted column references of a schema, in order."""
    return [ident(f.name) for f in schema.fields]


def cast_to(schema) -> list[str]:
    """``CAST(col AS type) AS col`` for every field of a schema."""
    return [f"CAST({ident(f.name)} AS {f.dataType.simpleString()}) AS {ident(f.name)}" for f in schema.fields]
