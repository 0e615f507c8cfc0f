"""Landing of raw request logs.

Logs are shipped at least once, so a request can appear more than once with
identical columns; bodies are raw JSON as the client sent it.  Landing keeps
one row per request id and parses the body into fields with Spark's JSON
reader in strict mode (no single quotes, bare NaN, comments or unquoted
names), flagging bodies that are NULL, unparsable or not a JSON object as
malformed.

Spark's JSON reader stops after the first complete value, so text trailing a
valid object (``{"a":1}}``) would go unnoticed.  The body is therefore parsed
as the first element of a JSON array closed by a sentinel object: the array
parses only if the body is exactly one JSON value, and the body is an object
only if that first element is a struct without the sentinel's key.

The reader also writes numbers, objects and arrays anew (``1.50`` becomes
``1.5``, and ``{"a": 1}`` loses its space), so they are put in quotes before
parsing and come back as the client wrote them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_END = "__casebook_end__"

# Everything up to a number outside strings, then that number.
_NUMBER_TOKEN = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)'
    r"(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?)(?=\s*[,}\]])"
)

# One bracket, or everything up to the next bracket outside strings.
_BRACKET_OR_REST = r'[\[\]{}]|(?:[^"\[\]{}]++|"(?:[^"\\]++|\\.)*+")++'

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowBackslashEscapingAnyCharacter": "false",
    "allowUnquotedControlChars": "false",
    "allowComments": "false",
}


def distinct_requests(log: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request id.  Copies of a request are identical in every
    column, so any copy may stand for it; the aggregation combines copies on
    the map side before the shuffle."""
    return log.dropDuplicates([key])


def quote_nested(body: Column) -> Column:
    """A JSON object with each object or array in it replaced by a JSON string
    that holds its literal text.

    The body is cut at its brackets, and one pass over the parts follows the
    depth of nesting and notes where a value of the outermost object opens and
    closes.  Strings are parts of their own, so brackets in them do not count.
    """
    parts = F.regexp_extract_all(body, F.lit(_BRACKET_OR_REST), F.lit(0))
    spans = F.array().cast("array<struct<first:int,last:int>>")
    start = F.struct(F.lit(0).alias("depth"), F.lit(1).alias("at"), F.lit(0).alias("first"), spans.alias("spans"))

    def step(state: Column, part: Column) -> Column:
        opens, closes = part.isin("{", "["), part.isin("}", "]")
        span = F.array(F.struct(state["first"].alias("first"), state["at"].alias("last")))
        return F.struct(
            (state["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0)).alias("depth"),
            (state["at"] + 1).alias("at"),
            F.when(opens & (state["depth"] == 1), state["at"]).otherwise(state["first"]).alias("first"),
            F.when(closes & (state["depth"] == 2), F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"),
        )

    def text(parts: Column, first: Column, last: Column) -> Column:
        return F.array_join(F.slice(parts, first, F.greatest(last - first + 1, F.lit(0))), "")

    def rewritten(found: Column) -> Column:
        parts, spans = found["parts"], found["spans"]

        def piece(span: Column, i: Column) -> Column:
            behind = F.coalesce(F.get(spans, i - 1)["last"], F.lit(0)) + 1
            literal = F.to_json(F.array(text(parts, span["first"], span["last"])))
            return F.concat(text(parts, behind, span["first"] - 1), F.substring(literal, F.lit(2), F.char_length(literal) - 2))

        end = F.coalesce(F.get(spans, F.size(spans) - 1)["last"], F.lit(0)) + 1
        return F.concat(F.array_join(F.transform(spans, piece), ""), text(parts, end, F.size(parts)))

    # One element, so that the parts and spans are found once for all their uses.
    found = F.struct(parts.alias("parts"), F.aggregate(parts, start, step)["spans"].alias("spans"))
    return F.transform(F.array(found), rewritten)[0]


def body_struct(body: Column, fields: list[str], string_only: bool = False) -> tuple[Column, Column]:
    """Parse a JSON body; return ``(fields_struct, malformed)``.

    With ``string_only=False`` each field is a string: a JSON string gives
    its decoded text, any other JSON value its literal text, and an absent key
    or JSON null gives NULL.  With ``string_only=True`` each field is a
    VARIANT, so callers can tell a JSON string from a number with the same
    digits.  When a key repeats, the last value wins, as in JavaScript.
    """
    kind = T.VariantType() if string_only else T.StringType()
    element = T.StructType([T.StructField(f, kind) for f in fields] + [T.StructField(_END, T.IntegerType())])

    def parse(text: Column) -> Column:
        wrapped = F.concat(F.lit("["), text, F.lit('\n,{"%s":1}]' % _END))
        return F.from_json(wrapped, T.ArrayType(element), JSON_OPTIONS)

    parsed = parse(body if string_only else F.regexp_replace(body, _NUMBER_TOKEN, '$1"$2"'))
    first = parsed[0]
    well_formed = (
        (F.size(parsed) == 2) & first.isNotNull() & first[_END].isNull() & (parsed[1][_END] == 1)
    )
    if not string_only:
        # Only bodies that hold an object or array in a field are parsed again.
        literal = parse(quote_nested(body))[0]
        values = [F.when(first[f].rlike(r"^[\[{]"), literal[f]).otherwise(first[f]).alias(f) for f in fields]
        return F.struct(*values), F.coalesce(~well_formed, F.lit(True))
    return first, F.coalesce(~well_formed, F.lit(True))


def _string_of_variant(v: Column) -> Column:
    """The decoded text of a VARIANT holding a JSON string, else NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.variant_get(v, "$", "string"))


def parse_body(df: DataFrame, fields: list[str], body: str = "body", string_only: bool = False) -> DataFrame:
    """Replace the ``body`` column with ``malformed`` and one column per field.

    ``malformed`` is true when the body is NULL, blank, unparsable JSON or a
    JSON value other than an object; fields of a malformed body are NULL.
    Keys not listed in ``fields`` are dropped.  With ``string_only=True`` a
    field counts only when its value is a JSON string.
    """
    parsed, malformed = body_struct(F.col(body), fields, string_only)
    cols = [c for c in df.columns if c != body]
    out = df.select(*cols, malformed.alias("malformed"), parsed.alias("_parsed"))

    def field(f: str) -> Column:
        raw = F.col("_parsed")[f]
        value = _string_of_variant(raw) if string_only else raw
        return F.when(F.col("malformed"), F.lit(None).cast("string")).otherwise(value).alias(f)

    return out.select(*cols, "malformed", *[field(f) for f in fields])


def land_log(log: DataFrame, fields: list[str], string_only: bool = False) -> DataFrame:
    """Distinct requests of a log with their bodies parsed into fields."""
    return parse_body(distinct_requests(log), fields, string_only=string_only)
