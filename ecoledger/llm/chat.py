"""Chat formatting with any template, and the span of every turn in its output.

A template is a function from a list of (role, text) turns to a string.
Nothing else is known of it. Rendering a conversation turn by turn and
comparing each output with the one before shows where a turn's text went,
and whether the template changed what it had written earlier.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import lru_cache
from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Turns = list[tuple[str, str]]
PROBE = "\ue000"

# The strings by which the template below marks turns.
CONTROL = ("<s>", "</s>", "[INST]", "[/INST]", "[SYS]", "[/SYS]", "[ROLE]", "[/ROLE]", "[TURN]", "[/TURN]")
MARKS = {"user": ("[INST] ", " [/INST]"), "system": ("[SYS] ", " [/SYS]"), "assistant": ("<s> ", " </s>")}
_ESCAPED = re.compile(r"\\|[<\[](?=" + "|".join(re.escape(mark[1:]) for mark in CONTROL) + ")")
_TURN = re.compile(r"\[INST\] (.*?) \[/INST\]|\[SYS\] (.*?) \[/SYS\]|<s> (.*?) </s>"
                   r"|\[ROLE\] (.*?) \[/ROLE\]\[TURN\] (.*?) \[/TURN\]", re.S)


@lru_cache(maxsize=4096)  # every prefix of a conversation repeats its earlier turns
def escape(text: str) -> str:
    """Break every control string with a backslash after its first character, and double backslashes."""
    return _ESCAPED.sub(lambda found: found[0] + "\\", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def instruction_template(turns: Turns) -> str:
    """Turns between the marks of their role; other roles are named in a mark of their own."""
    parts = []
    for role, text in turns:
        before, after = MARKS.get(role) or (f"[ROLE] {escape(role)} [/ROLE][TURN] ", " [/TURN]")
        parts += [before, escape(text), after]
    return "".join(parts)


def read_turns(formatted: str) -> Turns:
    """The turns that ``instruction_template`` wrote."""
    turns = []
    for user, system, assistant, role, text in (found.groups() for found in _TURN.finditer(formatted)):
        known = {"user": user, "system": system, "assistant": assistant}
        name = next((k for k, v in known.items() if v is not None), None)
        turns.append((name, unescape(known[name])) if name else (unescape(role), unescape(text)))
    return turns


def _span_in(turns: Turns, at: int, template: Callable[[Turns], str], output: str) -> tuple[int, int] | tuple[None, None]:
    """Where the text of one turn stands in the final output; nothing if the text changes more than its own place."""
    marked = template([*turns[:at], (turns[at][0], PROBE), *turns[at + 1:]])
    start = marked.find(PROBE)
    end = len(output) - (len(marked) - start - 1)
    if start >= 0 and start <= end and marked[:start] == output[:start] and marked[start + 1:] == output[end:]:
        return start, end
    return None, None


def render_spans(turns: Turns, template: Callable[[Turns], str]) -> tuple[str, list[tuple], bool]:
    """Output, (start, end) of each turn's text in it, and whether a turn changed the output before it.

    Each turn is also rendered with a single unusual character as its text,
    whose place in the output is where the text begins. A template that drops a
    text or writes it more than once gives that turn an empty span. If the
    template changes what it wrote earlier, all texts are looked up again in
    the final output; a text that can't be told apart there has no span (None).
    """
    before, spans, rewrites = "", [], False
    for at, (role, _) in enumerate(turns):
        output = template(turns[:at + 1])
        if not output.startswith(before):
            rewrites = True
        marked = template([*turns[:at], (role, PROBE)])
        start = marked.find(PROBE, 0 if rewrites else len(before))
        if start < 0 or marked.find(PROBE, start + 1) >= 0 and PROBE not in output:
            spans.append((len(output), len(output)))
        else:
            spans.append((start, len(output) - (len(marked) - start - 1)))
        before = output
    if rewrites:
        spans = [_span_in(turns, at, template, before) for at in range(len(turns))]
    return before, spans, rewrites


def format_conversations(turns: DataFrame, template: Callable[[Turns], str] = instruction_template) -> DataFrame:
    """One row per conversation: conv_id, ``formatted``, ``spans`` (role, start, end) and ``rewrites_history``.

    ``turns`` has conv_id, turn, role and text. Null texts and roles are empty
    strings. Turns with the same number follow each other by role, then text, and repeated
    rows are repeated turns. Rows without a conv_id form one conversation.
    Where a template rewrites history, spans are those of the final output, null for texts that can't be found in it.
    """
    fields = "formatted string, spans array<struct<role:string,start:int,end:int>>, rewrites_history boolean"

    @F.pandas_udf(fields)
    def render(conversations: pd.Series) -> pd.DataFrame:
        rows = []
        for conversation in conversations:
            said = [(turn["role"], turn["text"]) for turn in conversation]
            formatted, spans, rewrites = render_spans(said, template)
            rows.append((formatted, [{"role": r, "start": s, "end": e} for (r, _), (s, e) in zip(said, spans)], rewrites))
        return pd.DataFrame(rows, columns=["formatted", "spans", "rewrites_history"])

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return conversations.select("conv_id", render("turns").alias("_r")).select("conv_id", "_r.*")


def training_digests(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: their turns, and the assistant texts that the loss covers."""
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    @F.pandas_udf(fields)
    def digest(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text, found in zip(texts, spans):
            turns = read_turns(text)
            loss = "".join(unescape(text[s["start"]:s["end"]]) for s in found if s["role"] == "assistant" and s["start"] is not None)
            said = "".join(f"{role}\n{content}\n" for role, content in turns)
            rows.append((len(turns), sha256(said.encode()).hexdigest(), len(loss), sha256(loss.encode()).hexdigest(),
                         len(text)))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in fields.split(", ")])

    return formatted.select("conv_id", digest("formatted", "spans").alias("_d")).select("conv_id", "_d.*")
