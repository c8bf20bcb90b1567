"""Strict, typed access to JSON documents, parsed once into Spark's ``VARIANT``.

Spark's parser stops after the first JSON value and ignores trailing content. To detect trailing content,
the text is parsed as the first element of an array whose second element is the text's checksum. The
other functions here take that wrapped *document*, with paths relative to the original text.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

DOCUMENT_ROOT = "$[0]"
# Matches a path to a top-level member, such as $.q1.
MEMBER_PATH = r"\A\$\.[^.\[]+\z"
# Spark's parser has a nesting limit of 1,000. No survey question is nested anywhere near this deep.
MAX_NESTING_DEPTH = 900
# Matches a string, a bracket, or a run of any other characters.
JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^"\[\]{}]++'
# Without this setting the parser rejects objects with duplicate keys, which are valid JSON.
ALLOW_DUPLICATE_KEYS_CONF = ("spark.sql.variant.allowDuplicateKeys", "true")


def parse_document(text: Column) -> Column:
    """Parse JSON into a wrapped document, or null if invalid. Requires ``ALLOW_DUPLICATE_KEYS_CONF`` on the session.

    If parsing fails and the text may exceed the nesting limit, retry with the deepest values replaced by null.
    """

    def try_parse(document: Column, is_retry: Column) -> Column:
        may_exceed_depth = F.regexp_count(text, F.lit(r"[\[{]")) > MAX_NESTING_DEPTH
        body = F.when(~is_retry, text).when(may_exceed_depth, _truncate_nesting(text))
        wrapped = F.concat(
            F.lit("["), body, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")
        )
        return F.coalesce(document, F.try_parse_json(wrapped))

    return F.aggregate(F.lit([False, True]), F.lit(None).cast("variant"), try_parse)


def is_single_object(document: Column, text: Column) -> Column:
    """Return whether the document's source text is exactly one JSON object. Never null."""
    checksum_matches = F.try_variant_get(document, "$[1]", "bigint") == F.xxhash64(text)
    return F.coalesce(checksum_matches & text.rlike(r"\A\s*\{"), F.lit(False))


def value_at(
    document: Column, path: Column | str, data_type: str = "variant"
) -> Column:
    """Extract the value at a JSON path such as ``$.q3[0].options``, or null if it is missing or cannot be cast."""
    path = F.lit(path) if isinstance(path, str) else path
    return F.try_variant_get(
        document, F.concat(F.lit(DOCUMENT_ROOT), F.substr(path, F.lit(2))), data_type
    )


def values_at(document: Column, paths: Column, data_type: str) -> Column:
    """Extract the value at each JSON path in an array.

    Spark re-parses non-literal paths for every row, which costs more than reading the value. To avoid this,
    top-level members are read into a map and looked up by key, and only nested paths are parsed.
    """

    def look_up(members: Column, path: Column) -> Column:
        member = F.when(path.rlike(MEMBER_PATH), members[F.substr(path, F.lit(3))])
        return member.otherwise(value_at(document, path, data_type))

    # Wrap the map in a single-element array so it is evaluated once rather than once per path.
    wrapped_members = F.array(value_at(document, "$", f"map<string,{data_type}>"))
    return F.transform(
        wrapped_members,
        lambda members: F.transform(paths, lambda path: look_up(members, path)),
    )[0]


def text_at(document: Column, path: Column | str) -> Column:
    """Extract the JSON string at a path, or null. Any value casts to string, but only strings cast to binary."""
    return value_at(document, path, "binary").cast("string")


def is_true(value: Column) -> Column:
    """Return whether a variant is JSON ``true``, as opposed to ``"true"`` or ``1``. Never null."""
    return F.to_json(value).eqNullSafe("true")


def _truncate_nesting(text: Column) -> Column:
    """Replace arrays and objects deeper than ``MAX_NESTING_DEPTH`` with null. Only their brackets are checked."""

    def consume_token(state: Column, token: Column) -> Column:
        is_open = token.isin("[", "{")
        is_close = token.isin("]", "}")
        depth = state["depth"] + is_open.cast("int")
        output = (
            F.when(depth <= MAX_NESTING_DEPTH, token)
            .when(is_open & (depth == MAX_NESTING_DEPTH + 1), "null")
            .otherwise("")
        )
        return F.struct(
            (depth - is_close.cast("int")).alias("depth"),
            F.concat(state["text"], output).alias("text"),
        )

    initial_state = F.struct(F.lit(0).alias("depth"), F.lit("").alias("text"))
    return F.aggregate(
        F.regexp_extract_all(text, F.lit(JSON_TOKEN), 0), initial_state, consume_token
    )["text"]
