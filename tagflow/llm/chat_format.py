"""Format conversations with any chat template and find each turn in the result.

A template is a function from a list of messages to text; nothing is known of its
inside. Rendering the first turn, then the first two and so on, and comparing
each output with the one before, shows which stretch a turn added. A template
that changes what it wrote before (one that drops old turns, say) is found out the
same way. A second rendering with a mark in place of a turn's text shows where in
the stretch that text stands.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from os.path import commonprefix

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagflow.shipping import ship_by_value

ship_by_value(__name__)

Message = dict[str, str]
FORMATTED = ("conv_id long, formatted string, keeps_history boolean, "
             "turns array<struct<start:int,end:int,text_start:int,text_end:int,in_loss:boolean>>")
#: A character that no text should hold; it marks a text's place in a trial rendering.
MARK = "\ue000"
ESCAPED = re.compile(r"\\(.)", re.DOTALL)


def escape(text: str) -> str:
    """Put a backslash before every backslash and angle bracket, so that no text can pass for a turn's mark."""
    return text.replace("\\", "\\\\").replace("<", "\\<")


def unescape(text: str) -> str:
    return ESCAPED.sub(r"\1", text)


def turn_template(messages: list[Message]) -> str:
    """``<turn>``, the role, a line break, the text and ``</turn>`` for each message, texts and roles escaped."""
    return "".join(f"<turn>{escape(m['role'])}\n{escape(m['text'])}</turn>\n" for m in messages)


def read_turn(piece: str, text_start: int, text_end: int) -> tuple[str, str]:
    """Role and text of one turn as ``turn_template`` wrote it."""
    return unescape(piece[len("<turn>"):text_start - 1]), unescape(piece[text_start:text_end])


def format_turns(messages: list[Message], template: Callable[[list[Message]], str], loss_role: str) -> tuple[str, bool, list[dict]]:
    """The formatted conversation, whether each turn only adds to it, and where each turn stands.

    Where history is rewritten no stretch can be trusted, and the list of turns is empty.
    """
    before, turns = template([]), []
    for n, message in enumerate(messages, 1):
        now = template(messages[:n])
        trial = template([*messages[:n - 1], {**message, "text": MARK}])
        start = len(commonprefix([before, now]))
        text_start = trial.rfind(MARK)
        text_end = text_start + len(now) - len(trial) + 1
        kept = start == len(before) and text_start >= start and now[:text_start] == trial[:text_start] and now[text_end:] == trial[text_start + 1:]
        if not kept:
            return template(messages), False, []
        turns.append({"start": start, "end": len(now), "text_start": text_start, "text_end": text_end, "in_loss": message["role"] == loss_role})
        before = now
    return before, True, turns


def format_conversations(turns: DataFrame, template: Callable[[list[Message]], str] = turn_template, loss_role: str = "assistant") -> DataFrame:
    """Format each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), in the order of ``turn``.

    Returns ``conv_id``, the text ``formatted``, ``keeps_history``, and for each turn the
    stretch it takes, its text's place in it, and whether the loss covers that text (it has
    the role ``loss_role``). Null roles and texts count as empty, null turns come
    first, and of equal turns the smaller role and text does. Repeated rows are turns
    of their own. A row without a ``conv_id`` is a conversation by itself, with a null ``conv_id`` in the
    result too. Tasks read sorted rows and hold one conversation at a time.
    """
    def lone_turns(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [(None, *format_turns([{"role": role, "text": text}], template, loss_role)) for role, text in zip(batch["role"], batch["text"], strict=True)]
            yield pd.DataFrame(found, columns=["conv_id", "formatted", "keeps_history", "turns"])

    def formatted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        conv, messages = None, []

        def done() -> pd.DataFrame:
            return pd.DataFrame([(conv, *format_turns(messages, template, loss_role))], columns=["conv_id", "formatted", "keeps_history", "turns"])

        for batch in batches:
            for own, role, text in zip(batch["conv_id"].tolist(), batch["role"], batch["text"], strict=True):
                if own != conv:
                    if messages:
                        yield done()
                    conv, messages = own, []
                messages.append({"role": role, "text": text})
        if messages:
            yield done()

    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    whole = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    # Lone turns stay where they are, or a null would bring them all to one task.
    lone = rows.where("conv_id is null").select("role", "text").mapInPandas(lone_turns, FORMATTED)
    return whole.select("conv_id", "role", "text").mapInPandas(formatted, FORMATTED).union(lone)


def turn_digests(formatted: DataFrame) -> DataFrame:
    """Read turns back from conversations written by ``turn_template`` and digest them.

    ``turns_sha256`` covers role, line break, text, line break of each turn; ``loss_sha256`` the
    texts under the loss, one after another.
    """
    from hashlib import sha256

    def digest(text: str) -> str:
        return sha256(text.encode("utf-8", "surrogatepass")).hexdigest()

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for conv, text, spans in zip(batch["conv_id"], batch["formatted"], batch["turns"], strict=True):
                turns = [read_turn(text[s["start"]:s["end"]], s["text_start"] - s["start"], s["text_end"] - s["start"]) for s in spans]
                loss = "".join(unescape(text[s["text_start"]:s["text_end"]]) for s in spans if s["in_loss"])
                found.append((None if pd.isna(conv) else int(conv), len(turns), digest("".join(f"{role}\n{said}\n" for role, said in turns)), len(loss), digest(loss), len(text)))
            digested = pd.DataFrame(found, columns=["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])
            yield digested.astype({"conv_id": "Int64"})

    return formatted.mapInPandas(digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
