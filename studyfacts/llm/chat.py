"""Conversations of typed content parts as ChatML training text, with a loss mask and attachment references.

A turn becomes ``<|im_start|>role``, a line break, its content, ``<|im_end|>`` and a line break. A visitor walks
the turn's parts in order: text is escaped and copied, and an image, audio clip or document leaves a numbered
placeholder such as ``<|image_1|>``, which a model later expands to many tokens. Only built-in functions run.

Every control string begins with ``<|``. Inside a text, that pair gets a backslash in between, or one more if it
has some there already. So no text can forge a turn, other text stays as it is, and ``unescape`` restores it.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame

from studyfacts.functions import sql
from studyfacts.functions.sql import to_columns, literal
from studyfacts.operators.chunks import with_exclusive_running_sum
from studyfacts.operators.rows import join_evenly
from studyfacts.scratch import checkpoint

PART_SCHEMA = "struct<type: string, text: string, uri: string, width: int, height: int, seconds: double, pages: int>"

# For each type of attachment, SQL for the tokens that its placeholder expands to: one per patch of 28 pixels
# squared, 25 per second, 256 per page. Unknown sizes count as 448 pixels, 30 seconds and one page.
ATTACHMENT_TOKEN_EXPRS = {
    "image": "ceil(coalesce(part.width, 448) / 28) * ceil(coalesce(part.height, 448) / 28)",
    "audio": "ceil(coalesce(part.seconds, 30) * 25)",
    "document": "coalesce(part.pages, 1) * 256L",
}

TURNS_PER_SECTION = 1024

_START, _END = "<|im_start|>", "<|im_end|>\n"
_SECTION_KEYS = ["conv_id", "section", "is_whole"]
_TURN_SORT_COLUMNS = ["is_last", "turn", "role", "parts"]
_SPANS_SCHEMA = "array<struct<start: bigint, length: bigint>>"
_ATTACHMENTS_SCHEMA = "array<struct<number: bigint, type: string, uri: string, tokens: bigint, start: bigint>>"

_RunningTotalFn = Callable[[DataFrame, str, str], DataFrame]
"""Adds a named column with the sum of a value over the turns of lower ``rank`` in the same conversation."""


def escape(text: str) -> str:
    return rf"regexp_replace({text}, r'<(\\*+\|)', r'<\\$1')"


def unescape(text: str) -> str:
    return rf"regexp_replace({text}, r'<\\(\\*+\|)', r'<$1')"


def with_text_parts(turns: DataFrame) -> DataFrame:
    """Turns with a plain ``text``, as turns whose ``parts`` are that one text."""
    part = f"CAST(struct('text', text, NULL, NULL, NULL, NULL, NULL) AS {PART_SCHEMA})"
    return turns.selectExpr("conv_id", "turn", "role", f"array({part}) AS parts")


def format_chats(
    turns: DataFrame,
    expansions: Mapping[str, str] = ATTACHMENT_TOKEN_EXPRS,
    trained_role: str = "assistant",
    turns_per_section: int = TURNS_PER_SECTION,
) -> DataFrame:
    """Format rows of ``conv_id``, ``turn``, ``role`` and ``parts``, an array of ``PART``.

    Each conversation gets a row with its ``text``, the ``loss_spans`` that cover the text parts of
    ``trained_role``, its ``attachments`` in the order of their placeholders, and their total of
    ``attachment_tokens``. Places are UTF-8 bytes of the conversation's text, from 0.

    So that none outgrows a task, a conversation of more than ``turns_per_section`` turns gets a row for each
    ``section`` of so many, and ``is_whole`` is false. Numbers and places run on through its sections, and ``start``
    is the place at which each begins.

    Turns are ordered by number, null last, then by role and content; repeated rows all appear. A null role,
    text or list of parts is empty, a part of any other type counts as its text, a very long text is kept whole,
    and the rows with a null ``conv_id`` are one conversation. Other columns are ignored, and no rows give no rows.
    """
    is_attachment = f"coalesce(part.type IN ({', '.join(map(literal, [None, *expansions]))}), false)"

    def visit(
        rows: DataFrame, total_before: _RunningTotalFn, is_whole: bool
    ) -> DataFrame:
        numbered = total_before(
            rows, "numbered", f"size(filter(parts, part -> {is_attachment}))"
        )
        shown = numbered.selectExpr(
            "*",
            f"{_render_parts_sql(is_attachment, expansions, trained_role)} AS shown",
        )
        placed = total_before(
            shown.select("conv_id", "rank", "shown.*"), "start", "octet_length(text)"
        )
        return placed.selectExpr(
            "*", f"rank DIV {turns_per_section:d} AS section", f"{is_whole} AS is_whole"
        )

    parts = f"coalesce(CAST(parts AS array<{PART_SCHEMA}>), array()) AS parts"
    rows = turns.selectExpr(
        "conv_id",
        "turn IS NULL AS is_last",
        "turn",
        "coalesce(role, '') AS role",
        parts,
    )
    short, long = _split_by_turn_count(rows, turns_per_section)
    ranked = short.selectExpr(
        "*",
        f"row_number() OVER (PARTITION BY conv_id ORDER BY {', '.join(_TURN_SORT_COLUMNS)}) - 1L rank",
    )
    chats = _assemble_sections(visit(ranked, _running_total_windowed, is_whole=True))
    if long is None:
        return chats
    ranked = with_exclusive_running_sum(
        long, "rank", "1", [*_TURN_SORT_COLUMNS, "row_no"], ["conv_id"]
    )
    return chats.unionByName(
        _assemble_sections(visit(ranked, _running_total_chunked, is_whole=False))
    )


def parse_chats(chats: DataFrame) -> DataFrame:
    """Add what a reader finds in formatted chats: the ``turns``, and the unescaped ``loss_text`` under the mask."""
    line_break = "instr(turn, '\\n')"
    turn = sql.struct(
        role=f"url_decode(left(turn, {line_break} - 1))",
        text=unescape(
            f"substr(turn, {line_break} + 1, length(turn) - {line_break} - {len(_END)})"
        ),
    )
    pieces = f"filter(split(text, r'\\Q{_START}\\E'), (piece, at) -> at > 0)"
    span = unescape(
        "string(substr(bytes, int(span.start - start + 1), int(span.length)))"
    )
    # As the variable of a lambda, the text is turned into bytes once and not for every span.
    masked = f"transform(array(binary(text)), bytes -> array_join(transform(loss_spans, span -> {span}), ''))[0]"
    return chats.selectExpr(
        "*", f"transform({pieces}, turn -> {turn}) AS turns", f"{masked} AS loss_text"
    )


def audit_chats(chats: DataFrame) -> DataFrame:
    """Per conversation, counts and digests of what ``parse_chats`` reads back, to hold against its source.

    SHA-256 can't be computed in parts, so the texts of a conversation with several sections do meet in one task.
    """

    def digest_or_part(text: str) -> str:
        return f"if(is_whole, sha2({text}, 256), {text})"

    def digest(parts: str) -> str:
        return f"if(is_whole, {parts}[0], sha2(array_join({parts}, ''), 256))"

    transcript = "array_join(transform(turns, turn -> concat(turn.role, '\\n', turn.text, '\\n')), '')"
    read = sql.struct(
        "section", turns=digest_or_part(transcript), loss=digest_or_part("loss_text")
    )
    counts = {
        "n_turns": "size(turns)",
        "loss_chars": "length(loss_text)",
        "formatted_chars": "length(text)",
        "n_attachments": "size(attachments)",
        "attachment_tokens": "attachment_tokens",
    }
    totals = (f"sum({count}) AS {name}" for name, count in counts.items())
    conversations = parse_chats(chats).groupBy("conv_id", "is_whole")
    return conversations.agg(
        *to_columns(*totals, f"sort_array(collect_list({read})) AS sections")
    ).selectExpr(
        "conv_id",
        "n_turns",
        f"{digest('sections.turns')} AS turns_sha256",
        "loss_chars",
        f"{digest('sections.loss')} AS loss_sha256",
        "formatted_chars",
        "n_attachments",
        "attachment_tokens",
    )


def _split_by_turn_count(
    turns: DataFrame, most_turns: int
) -> tuple[DataFrame, DataFrame | None]:
    """The turns of the conversations that have no more than ``most_turns``, and those of the others, if any."""
    named = turns.selectExpr("*", "struct(conv_id) AS chat")
    long = checkpoint(named.groupBy("chat").count().filter(f"count > {most_turns:d}"))
    if not (n_long := long.count()):
        return turns, None
    marked = join_evenly(
        named, long, ["chat"], spread_by="turn, role, parts", rows=n_long
    )
    # A number of its own lets even a mass of equal rows be cut into chunks.
    numbered = marked.filter("count IS NOT NULL").selectExpr(
        *turns.columns, "monotonically_increasing_id() AS row_no"
    )
    return marked.filter("count IS NULL").select(*turns.columns), checkpoint(numbered)


def _running_total_windowed(turns: DataFrame, name: str, value: str) -> DataFrame:
    before = "PARTITION BY conv_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return turns.selectExpr("*", f"coalesce(sum({value}) OVER ({before}), 0) AS {name}")


def _running_total_chunked(turns: DataFrame, name: str, value: str) -> DataFrame:
    return with_exclusive_running_sum(turns, name, value, ["rank"], ["conv_id"])


def _assemble_sections(visited: DataFrame) -> DataFrame:
    spans = "transform(turn.spans, span -> struct(turn.start + span.start AS start, span.length AS length))"
    moved = sql.struct(
        "each.number",
        "each.type",
        "each.uri",
        "each.tokens",
        start="turn.start + each.start",
    )
    return (
        visited.groupBy(*_SECTION_KEYS)
        .agg(
            *to_columns(
                "sort_array(collect_list(struct(start, text, spans, attachments))) AS turns"
            )
        )
        .selectExpr(
            *_SECTION_KEYS,
            "turns[0].start AS start",
            "array_join(turns.text, '') AS text",
            f"flatten(transform(turns, turn -> {spans})) AS loss_spans",
            f"flatten(transform(turns, turn -> transform(turn.attachments, each -> {moved}))) AS attachments",
        )
        .selectExpr(
            "*",
            "aggregate(attachments, 0L, (total, each) -> total + each.tokens) AS attachment_tokens",
        )
    )


def _render_parts_sql(
    is_attachment: str, expansions: Mapping[str, str], trained_role: str
) -> str:
    """SQL that folds a turn's parts into its ``text``, loss ``spans`` and ``attachments``.

    Neighbouring text parts wait in ``pending`` and are escaped together, so that they can't spell a control
    string between them.
    """
    opening = sql.struct(
        text=f"concat({literal(_START)}, url_encode(role), '\\n')",
        pending="''",
        spans=f"CAST(array() AS {_SPANS_SCHEMA})",
        attachments=f"CAST(array() AS {_ATTACHMENTS_SCHEMA})",
    )
    escaped = escape("seen.pending")
    written = f"concat(seen.text, {escaped})"
    span = sql.struct(
        start="bigint(octet_length(seen.text))",
        length=f"bigint(octet_length({escaped}))",
    )
    spans = f"if(role = {literal(trained_role)} AND seen.pending != '', concat(seen.spans, array({span})), seen.spans)"

    number = "numbered + size(seen.attachments) + 1"
    sizes = " ".join(
        f"WHEN part.type = {literal(kind)} THEN {size}"
        for kind, size in expansions.items()
    )
    reference = sql.struct(
        number=number,
        type="part.type",
        uri="part.uri",
        tokens=f"greatest(1L, bigint(CASE WHEN false THEN 0 {sizes} END))",
        start=f"bigint(octet_length({written}))",
    )
    after_attachment = sql.struct(
        text=f"concat({written}, '<|', part.type, '_', string({number}), '|>')",
        pending="''",
        spans=spans,
        attachments=f"concat(seen.attachments, array({reference}))",
    )
    after_text = sql.struct(
        text="seen.text",
        pending="concat(seen.pending, coalesce(part.text, ''))",
        spans="seen.spans",
        attachments="seen.attachments",
    )
    closing = sql.struct(
        text=f"concat({written}, {literal(_END)})",
        spans=spans,
        attachments="seen.attachments",
    )
    step = f"if({is_attachment}, {after_attachment}, {after_text})"
    return f"aggregate(parts, {opening}, (seen, part) -> {step}, seen -> {closing})"
