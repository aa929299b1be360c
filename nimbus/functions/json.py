"""Reading JSON text into Spark VARIANT values and taking typed fields out of them.

The accepted dialect is standard JSON plus the bare tokens NaN, Infinity and -Infinity, with a
repeated key keeping its last value and white space allowed around the document. Spark's
``try_parse_json`` covers standard JSON; repeated keys need the session setting applied by
:func:`allow_duplicate_keys`, and the rare payloads holding a non-finite token are parsed a second
time after those tokens (outside string literals only) are rewritten to a number that overflows
to infinity. Such values therefore keep the JSON type "number" and read as null in numeric
columns.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Everything before the first NaN/Infinity token that lies outside a string literal (group 1).
# \G chains the matches, and string literals are consumed whole, so tokens inside strings stay.
_NON_FINITE_TOKEN = (
    r'\G([^"NI]*+(?:(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|N(?!aN)|I(?!nfinity))[^"NI]*+)*+)'
    r"(?:NaN|Infinity)"
)
_OVERFLOWING_NUMBER = "1E+9999"

# A JSON number literal.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"

_INTEGRAL_TYPES = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Make JSON parsing keep the last value of a key given twice instead of failing."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_json_text(text: Column) -> Column:
    """Parse JSON text to a VARIANT; null for empty, truncated or otherwise invalid text, and
    for text that goes on after its document."""
    first = _parse_whole(text)
    repaired = _parse_whole(F.regexp_replace(text, _NON_FINITE_TOKEN, "$1" + _OVERFLOWING_NUMBER))
    return F.coalesce(first, F.when(text.rlike("NaN|Infinity"), repaired))


def _parse_whole(text: Column) -> Column:
    """Parse text that is one document. Spark's parser stops at a document's end and ignores what
    follows, so the text must also parse as an array's element and as an object's member."""
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"":'), text, F.lit("}")))
    return F.when(element.isNotNull() & member.isNotNull(), F.try_parse_json(text))


def document_kind(text: Column, parsed: Column) -> Column:
    """JSON type of a whole parsed document, read from the first non-blank character of its
    text (cheaper than describing the parsed value); SQL null when the text did not parse."""
    lead = F.regexp_extract(text, r"^[ \t\n\r]*(.)", 1)
    return (
        F.when(parsed.isNull(), F.lit(None).cast("string"))
        .when(lead == "{", "object")
        .when(lead == "[", "array")
        .when(lead == '"', "string")
        .when(lead.isin("t", "f"), "boolean")
        .when(lead == "n", "null")
        .otherwise("number")
    )


def field(variant: Column, path: str) -> Column:
    """The VARIANT at a JSON path: SQL null when the path is absent, a variant null for JSON null."""
    return F.try_variant_get(variant, path, "variant")


def variant_type(value: Column) -> Column:
    """Spark's type name of a VARIANT value (for example OBJECT<...>, STRING, DECIMAL(4,2))."""
    return F.schema_of_variant(value)


def kind_of_type(type_name: Column) -> Column:
    """JSON type from :func:`variant_type`'s result.

    One of object, array, string, integer (a number token without fraction or exponent),
    number, boolean or null; SQL null when the value is absent.
    """
    t = type_name
    return (
        F.when(t.isNull(), F.lit(None).cast("string"))
        .when(t.startswith("OBJECT"), "object")
        .when(t.startswith("ARRAY"), "array")
        .when(t == "STRING", "string")
        .when(t.isin(*_INTEGRAL_TYPES), "integer")
        .when(t.rlike(r"^DECIMAL\((19|[2-9][0-9]|[0-9]{3,}),0\)$"), "integer")
        .when(t == "BOOLEAN", "boolean")
        .when(t == "VOID", "null")
        .otherwise("number")
    )


def json_kind(value: Column) -> Column:
    """JSON type of a VARIANT value; see :func:`kind_of_type`."""
    return kind_of_type(variant_type(value))


def select_where(df: DataFrame, condition: Column, columns: list) -> DataFrame:
    """Rows meeting ``condition``, projected to ``columns``.

    The rows pass through a generator, which the optimizer cannot push a predicate below, so a
    condition on columns derived from a parsed payload never re-parses the payload.
    """
    return df.select(F.inline(F.when(condition, F.array(F.struct(*columns)))))


# SQL-text forms of typed field access. A projection over many JSON paths is submitted as one
# ``selectExpr`` call instead of hundreds of Column constructions.


def sql_string(text: str) -> str:
    """A Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def field_sql(variant: str, path: str) -> str:
    return f"try_variant_get({variant}, {sql_string(path)}, 'variant')"


def kind_of_type_sql(type_name: str) -> str:
    t = type_name
    integral = ", ".join(f"'{x}'" for x in _INTEGRAL_TYPES)
    return (
        f"CASE WHEN {t} IS NULL THEN CAST(NULL AS STRING) "
        f"WHEN startswith({t}, 'OBJECT') THEN 'object' "
        f"WHEN startswith({t}, 'ARRAY') THEN 'array' "
        f"WHEN {t} = 'STRING' THEN 'string' "
        f"WHEN {t} IN ({integral}) THEN 'integer' "
        f"WHEN {t} RLIKE {sql_string(r'^DECIMAL\((19|[2-9][0-9]|[0-9]{3,}),0\)$')} THEN 'integer' "
        f"WHEN {t} = 'BOOLEAN' THEN 'boolean' "
        f"WHEN {t} = 'VOID' THEN 'null' ELSE 'number' END"
    )


def _numeric_string_sql(value: str, kind: str) -> str:
    return (
        f"{kind} = 'string' AND try_variant_get({value}, '$', 'string') "
        f"RLIKE {sql_string(JSON_NUMBER)}"
    )


def number_sql(value: str, kind: str, exact: bool = False) -> str:
    """The numeric value of a JSON number or numeric string as a DOUBLE.

    With ``exact``, a DECIMAL for integral columns: null for values that are not integral, however
    close, since a cast to DECIMAL would round them.
    """
    double = (
        f"CASE WHEN {kind} IN ('integer', 'number') THEN try_variant_get({value}, '$', 'double') "
        f"WHEN {_numeric_string_sql(value, kind)} THEN try_cast(try_variant_get({value}, '$', 'string') AS DOUBLE) END"
    )
    if not exact:
        return double
    return (
        f"CASE WHEN rint({double}) <> {double} THEN NULL "
        f"WHEN {kind} IN ('integer', 'number') THEN try_variant_get({value}, '$', 'decimal(38,10)') "
        f"WHEN {_numeric_string_sql(value, kind)} THEN "
        f"try_cast(try_variant_get({value}, '$', 'string') AS DECIMAL(38,10)) END"
    )


def finite_sql(number: str) -> str:
    """A DOUBLE column with NaN and infinities turned into null."""
    return f"CASE WHEN isnan({number}) OR abs({number}) = double('Infinity') THEN NULL ELSE {number} END"


def integral_of_sql(number: str, type_name: str) -> str:
    """An exact DECIMAL column as ``type_name`` when it is integral and in range, else null."""
    return f"try_cast(CASE WHEN {number} = floor({number}) THEN {number} END AS {type_name.upper()})"


def text_sql(value: str, kind: str) -> str:
    return f"CASE WHEN {kind} = 'string' THEN try_variant_get({value}, '$', 'string') END"
