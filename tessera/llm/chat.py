"""Chat formatting as prefix trees of conversations.

Conversations are sorted by the hashes of their turns, so those that share
initial turns stand next to each other, and cut into packs of bounded size.
Within a pack every shared turn is tokenized and emitted once, depth first.  A
token's position id counts from its own conversation's start; it may attend to
its ancestors' token intervals and to earlier tokens of its own turn.

A prefix shared by more conversations than a pack holds is repeated once per
pack, so a very common opening never gathers in one task.

Turns are written as ``<s>role``, a line break, the text and ``</s>``.  Control
strings inside a text get a backslash after their first character, which
reading takes away again.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tokenizer import ByteTokenizer

PACK_TOKENS = 8192
ASSISTANT = "assistant"
_CONTROL = r"(?=/?(?:s>|INST\]|SYS>>|\|))"
_ESCAPE = re.compile(r"([<\[])(\\*)" + _CONTROL)
_UNESCAPE = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_TURN = re.compile(r"<s>(.*?)\n(.*?)</s>", re.DOTALL)
_PACK = ("pack_id long, tokens array<int>, position_ids array<int>, loss_mask array<boolean>, "
         "segments array<struct<begin:int,end:int,parent:int,attends:array<array<int>>>>, "
         "conversations array<struct<conv_id:long,segment:int>>")


def escape(text: str) -> str:
    return _ESCAPE.sub(r"\1\\\2", text)


def unescape(text: str) -> str:
    return _UNESCAPE.sub(r"\1\2", text)


def _role(role: str) -> str:
    """Roles also have their line breaks escaped."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def _plain_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Pack:
    """A forest of turns in depth-first order."""

    def __init__(self):
        self.tokens: list[int] = []
        self.positions: list[int] = []
        self.mask: list[bool] = []
        self.segments: list[dict] = []
        self.conversations: list[dict] = []
        self.path: list[tuple[tuple[str, str], int]] = []  # turns of the latest conversation and their segments

    def add(self, conv_id: int | None, turns: list[tuple[str, str]], tokenizer: ByteTokenizer) -> None:
        shared = 0
        while shared < min(len(turns), len(self.path)) and self.path[shared][0] == turns[shared]:
            shared += 1
        del self.path[shared:]
        for role, text in turns[shared:]:
            parts = [(f"<s>{_role(role)}\n", False), (escape(text), role == ASSISTANT), ("</s>", False)]
            parent = self.path[-1][1] if self.path else -1
            attends, position = [], 0
            if parent >= 0:
                above = self.segments[parent]
                attends = [list(x) for x in above["attends"]]
                if attends and attends[-1][1] == above["begin"]:
                    attends[-1][1] = above["end"]
                else:
                    attends.append([above["begin"], above["end"]])
                position = sum(b - a for a, b in attends)
            begin = len(self.tokens)
            for part, learned in parts:
                tokens = tokenizer.encode(part)
                self.tokens += tokens
                self.mask += [learned] * len(tokens)
            self.positions += range(position, position + len(self.tokens) - begin)
            self.path.append(((role, text), len(self.segments)))
            self.segments.append({"begin": begin, "end": len(self.tokens), "parent": parent, "attends": attends})
        self.conversations.append({"conv_id": conv_id, "segment": self.path[-1][1] if self.path else -1})


def format_conversations(rows: DataFrame, tokenizer: ByteTokenizer, pack_tokens: int = PACK_TOKENS) -> DataFrame:
    """One row per pack from rows of ``conv_id``, ``turn``, ``role``, ``text``.

    Turns go by ``turn``, ties by role and text; repeated rows are turns of
    their own.  Null roles and texts count as empty, rows of a null ``conv_id``
    as one conversation.  A pack is closed once it has ``pack_tokens`` tokens or
    a quarter as many conversations; a conversation is never cut."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer)
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    whole = (rows.select(F.col("conv_id").cast("long"), "turn", empty("role"), empty("text"))
             .groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns")))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = whole.withColumn("path", path).repartitionByRange(n, "path", "conv_id").sortWithinPartitions(
        "path", "conv_id").select("conv_id", "turns")

    def build(batches):
        number, pack = TaskContext.get().partitionId() << 32, Pack()

        def row():
            return pa.RecordBatch.from_pylist([{
                "pack_id": number, "tokens": pack.tokens, "position_ids": pack.positions, "loss_mask": pack.mask,
                "segments": pack.segments, "conversations": pack.conversations}], schema=_ARROW)

        for batch in batches:
            for conv_id, turns in zip(batch.column("conv_id").to_pylist(), batch.column("turns").to_pylist()):
                pack.add(conv_id, [(t["role"], t["text"]) for t in turns], shared.value)
                if len(pack.tokens) >= pack_tokens or 4 * len(pack.conversations) >= pack_tokens:
                    yield row()
                    number, pack = number + 1, Pack()
        if pack.conversations:
            yield row()

    return ordered.mapInArrow(build, _PACK)


_INT = pa.int32()
_ARROW = pa.schema([
    ("pack_id", pa.int64()), ("tokens", pa.list_(_INT)), ("position_ids", pa.list_(_INT)),
    ("loss_mask", pa.list_(pa.bool_())),
    ("segments", pa.list_(pa.struct([("begin", _INT), ("end", _INT), ("parent", _INT),
                                     ("attends", pa.list_(pa.list_(_INT)))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("segment", _INT)])))])


def read_conversation(pack: dict, segment: int, tokenizer: ByteTokenizer) -> tuple[str, list[tuple[str, str]], str]:
    """Formatted text, (role, text) turns and the text under the loss mask of
    the conversation that ends in ``segment``, from the tokens it attends to."""
    last = pack["segments"][segment]
    spans = [*last["attends"], [last["begin"], last["end"]]]
    tokens = [t for a, b in spans for t in pack["tokens"][a:b]]
    mask = [m for a, b in spans for m in pack["loss_mask"][a:b]]
    text = tokenizer.decode(tokens)
    learned, run = [], []
    for token, under in zip([*tokens, 0], [*mask, False]):
        if under:
            run.append(token)
        elif run:
            learned.append(unescape(tokenizer.decode(run)))
            run = []
    return text, [(_plain_role(r), unescape(t)) for r, t in _TURN.findall(text)], "".join(learned)


def conversation_digests(packs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """Per conversation, what reading it back from its pack gives: number of
    turns, digest of roles and texts, size and digest of the text under the
    loss mask, and size of the formatted text."""
    shared = packs.sparkSession.sparkContext.broadcast(tokenizer)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()

    def read(batches):
        for batch in batches:
            for pack in batch.to_pylist():
                out, known = [], {}
                for c in pack["conversations"]:
                    if c["segment"] not in known:
                        text, turns, learned = read_conversation(pack, c["segment"], shared.value)
                        known[c["segment"]] = {
                            "n_turns": len(turns), "turns_sha256": digest("".join(f"{r}\n{t}\n" for r, t in turns)),
                            "loss_chars": len(learned), "loss_sha256": digest(learned), "formatted_chars": len(text)}
                    out.append({"conv_id": c["conv_id"]} | known[c["segment"]])
                yield pa.RecordBatch.from_pylist(out, schema=_DIGESTS)

    return packs.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                  "loss_sha256 string, formatted_chars long")


_DIGESTS = pa.schema([
    ("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()),
    ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
