"""Chat template rendering for training data, with round-trip validation, using built-in Spark functions.

    conversation = turn*
    turn         = OPEN field SAYS field CLOSE "\\n"
    field        = any text without a marker, in which a backslash escapes the next character

Each turn is rendered, parsed back and compared with its source. On a mismatch, the next escaping level is tried, so
ordinary text is unchanged and no text can inject a turn. The concatenated conversation is then validated again.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lintel.llm.columns import let, null_to_empty


@dataclass(frozen=True)
class ChatTemplate:
    """The three markers that delimit a turn. They must share a first character that occurs nowhere else in them."""

    open: str = "<turn>"
    says: str = "<says>"
    close: str = "</turn>"

    def __post_init__(self):
        prefix = self.open[:1]
        well_formed = all(
            marker[1:] and marker.rfind(prefix) == 0 and "\\" not in marker
            for marker in self.markers
        )
        if not well_formed or sum(
            a.startswith(b) for a in self.markers for b in self.markers
        ) > len(self.markers):
            raise ValueError(
                "Markers share a first character that they do not repeat, and none starts another"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.open, self.says, self.close

    def render(self, role: Column, text: Column) -> Column:
        """Render one turn from fields that are already escaped."""
        return F.concat(
            F.lit(self.open), role, F.lit(self.says), text, F.lit(f"{self.close}\n")
        )

    def escapings(self, field: Column) -> list[Column]:
        """Return the field at each escaping level: unescaped, backslashes escaped, and markers escaped as well."""
        backslash_escaped = fully_escaped = F.replace(field, F.lit("\\"), F.lit("\\\\"))
        for marker in self.markers:
            fully_escaped = F.replace(
                fully_escaped, F.lit(marker), F.lit(f"{marker[0]}\\{marker[1:]}")
            )
        return [field, backslash_escaped, fully_escaped]

    def parse(self, formatted: Column | str) -> Column:
        """Parse turns into ``array<struct<role, text>>`` without backtracking, stopping at the first malformed turn."""
        opening, separator, closing = map(re.escape, self.markers)
        prefix = re.escape(self.open[0])
        field_pattern = (
            f"((?:[^{prefix}]++|(?!{opening}|{separator}|{closing}){prefix})*+)"
        )
        turn_pattern = F.lit(
            rf"\G{opening}{field_pattern}{separator}{field_pattern}{closing}\n"
        )
        roles, texts = (
            F.regexp_extract_all(formatted, turn_pattern, group) for group in (1, 2)
        )
        return F.zip_with(
            roles,
            texts,
            lambda role, text: _turn_struct(unescape(role), unescape(text)),
        )


def unescape(field: Column) -> Column:
    """Remove backslash escaping from a field."""
    return F.when(
        field.contains("\\"), F.regexp_replace(field, r"(?s)\\(.?)", "$1")
    ).otherwise(field)


def format_turns(
    turns: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Render each turn, returning ``conv_id``, ``turn``, ``role``, ``rendered`` and a ``checksum`` of the source turn.

    This requires no shuffle, so it also handles conversations that are too long to fit in a single value.
    """
    source = _turn_struct(null_to_empty("role"), null_to_empty("text"))

    def keep_if_round_trips(rendered: Column) -> Column:
        return F.when(template.parse(rendered) == F.array(source), rendered)

    candidates = map(
        template.render,
        template.escapings(source["role"]),
        template.escapings(source["text"]),
    )
    rendered = F.coalesce(
        *(let(candidate, keep_if_round_trips) for candidate in candidates)
    )
    output_columns = (
        source["role"].alias("role"),
        rendered.alias("rendered"),
        _checksum(source).alias("checksum"),
    )
    return turns.select("conv_id", "turn", *output_columns)


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    trained_role: str = "assistant",
    part_turns: int | None = None,
) -> DataFrame:
    """Aggregate rows of ``conv_id``, ``turn``, ``role`` and ``text`` into one ``formatted`` text per conversation.

    ``loss_mask`` lists the UTF-8 byte ranges (zero-based ``start``, ``length``) of the ``trained_role`` texts, and
    ``verified`` is true if the whole text parses back to the source. Setting ``part_turns`` splits a conversation into
    one row per ``part`` of that many turn numbers, so no task has to hold all of it; otherwise ``part`` is 0.

    Null roles and texts are treated as empty, and rows with a null ``conv_id`` form one conversation. Turns are sorted
    by number (nulls last), then by role and text. Duplicate rows are kept as separate turns. Other columns are ignored.
    """
    part = F.floor(F.col("turn") / part_turns) if part_turns else F.lit(0).cast("long")
    rendered_df = format_turns(turns, template).withColumn("part", part)
    turn_bytes = F.octet_length("rendered")
    header_bytes = F.octet_length(
        F.substring_index("rendered", template.says, 1)
    ) + len(template.says.encode())
    text_bytes = turn_bytes - header_bytes - len(f"{template.close}\n".encode())
    text = unescape(
        F.substring(
            F.col("rendered").cast("binary"), header_bytes + 1, text_bytes
        ).cast("string")
    )
    window = Window.partitionBy("conv_id", "part").orderBy(
        F.asc_nulls_last("turn"), "role", text
    )
    rendered_df = rendered_df.withColumn(
        "at",
        F.sum(turn_bytes).over(window.rowsBetween(Window.unboundedPreceding, 0))
        - turn_bytes,
    )
    span = F.struct(
        (F.col("at") + header_bytes).cast("int").alias("start"),
        text_bytes.alias("length"),
    )
    piece = F.struct(
        "at",
        "rendered",
        "checksum",
        F.when(F.col("role") == trained_role, span).alias("span"),
    )
    conversations_df = rendered_df.groupBy("conv_id", "part").agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    conversations_df = conversations_df.withColumn(
        "formatted", F.array_join("pieces.rendered", "")
    )
    verified = F.transform(template.parse("formatted"), _checksum) == F.col(
        "pieces.checksum"
    )
    loss_mask = F.array_compact("pieces.span").alias("loss_mask")
    return conversations_df.select(
        "conv_id", "part", "formatted", loss_mask, verified.alias("verified")
    )


def extract_masked_texts(formatted: Column, loss_mask: Column) -> Column:
    """Return an array of the unescaped texts covered by a loss mask."""

    def extract_spans(encoded: Column) -> Column:
        spans = F.transform(
            loss_mask,
            lambda span: F.substring(encoded, span["start"] + 1, span["length"]),
        )
        return F.transform(spans, lambda span: unescape(span.cast("string")))

    return let(formatted.cast("binary"), extract_spans)


def _turn_struct(role: Column, text: Column) -> Column:
    return F.struct(role.alias("role"), text.alias("text"))


def _checksum(turn: Column) -> Column:
    return F.xxhash64(turn["role"], turn["text"])
