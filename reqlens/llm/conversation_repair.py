"""Cheapest repair of damaged conversations, by weighted parsing of their roles.

A repaired conversation is empty, or an optional system turn and then pairs of a
user and an assistant turn. Edits keep a turn, give it another role, delete it or
insert an empty one. The grammar is in Chomsky normal form: its symbols are pairs
of states (what came before a span, what came last in it), a pair derives two
adjoining spans that share the state between them, and single turns derive by an
edit with any insertions around it. Each cell of the chart holds the least (cost,
audit) of its symbol over a span, the audit being the initials of the edits.

As symbols are pairs of states, every place to cut a span gives the same cells, so
one cut for each span suffices and the chart grows in proportion to the turns:
spans are combined bottom-up, each level twice as long as the one below. A
conversation may be dealt over many tasks. Each of them parses its stretch, and the
stretches are combined last.
"""

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.window import Window

from reqlens.llm.storage import stored

SPACE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
REPLIES = ("user", "assistant")
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
CUT_SHORT = 1
# States: nothing yet, after a system, a user and an assistant turn. A conversation may end in the first and the last.
_NEXT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
_LEGAL = {"su", "ua", "au"}
# A turn's letter: its role's initial (x for other roles), in upper case if its text is
# cut short, or a digit if the turn has to go.
_INITIALS = str.maketrans("SUAX0123", "suaxsuax")
_SHORT = 8
_ORDER = ["turn", "role", "digest"]

Cells = tuple[tuple[int, str] | None, ...]


def _cells(found: dict[tuple[int, int], list[tuple[int, str]]]) -> Cells:
    return tuple(min(found.get((p, q), []), default=None) for p in range(4) for q in range(4))


def _joined(left: Cells, right: Cells) -> Cells:
    """Cells of two adjoining spans taken together."""
    out = []
    for p in range(0, 16, 4):
        for q in range(4):
            ways = ((left[p + r], right[4 * r + q]) for r in range(4))
            out.append(min(((a[0] + b[0], a[1] + b[1]) for a, b in ways if a and b), default=None))
    return tuple(out)


def _combined(spans: list[Cells]) -> Cells:
    while len(spans) > 1:
        pairs = [_joined(a, b) for a, b in zip(spans[::2], spans[1::2], strict=False)]
        spans = pairs + spans[2 * len(pairs) :]
    return spans[0]


_nothing = _cells({(p, p): [(0, "")] for p in range(4)})
_inserted = {(p, q): [(COSTS[INSERT], INSERT)] for (p, role), q in _NEXT.items() if role != "s"}
_one_more = _cells({(p, p): [(0, "")] for p in range(4)} | _inserted)
# What insertions alone derive. Two of them lead from any state to every state that more would reach.
INSERTIONS = _joined(_one_more, _one_more)


def _edited(letter: str) -> Cells:
    """Cells of a single turn, with insertions before and after it."""
    found = {(p, p): [(COSTS[DELETE], DELETE)] for p in range(4)}
    if not letter.isdigit():
        more = CUT_SHORT if letter.isupper() else 0
        for (p, role), q in _NEXT.items():
            edits = found.setdefault((p, q), [])
            if role == letter.lower():
                edits.append((COSTS[KEEP] + more, KEEP))
            if role != "s":
                edits.append((COSTS[REROLE] + more, REROLE))
    return _joined(_joined(INSERTIONS, _cells(found)), INSERTIONS)


@lru_cache(1 << 16)
def _short_span(letters: str) -> Cells:
    return _combined([_edited(letter) for letter in letters])


def chart(letters: str) -> Cells:
    """The top cells over a stretch of turns: least (cost, audit) from every state to every state."""
    starts = range(0, len(letters), _SHORT)
    return _combined([_short_span(letters[at : at + _SHORT]) for at in starts] or [INSERTIONS])


def cheapest(cells: Cells) -> tuple[int, str]:
    """Cost and audit of the best repair of a whole conversation."""
    return min(cells[end] for end in (0, 3) if cells[end])


def _illegal(initials: str) -> int:
    return sum(a + b not in _LEGAL for a, b in pairwise(initials))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def _batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 2048) -> Iterator[pa.RecordBatch]:
    """Record batches of bounded length and, for long texts, of bounded size."""
    held, weight = [], 0
    for row in rows:
        held.append(row)
        weight += sum(len(v) for v in row if isinstance(v, str))
        if len(held) >= size or weight > 1 << 22:
            yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)
            held, weight = [], 0
    yield pa.RecordBatch.from_pylist([dict(zip(schema.names, r, strict=True)) for r in held], schema)


def _map(df: DataFrame, work, names: str) -> DataFrame:
    """Run ``work`` over the rows of each partition; its rows have the id column of ``df`` and the columns ``names``."""
    schema = T.StructType([df.schema[0], *T.StructType.fromDDL(names)])
    arrow = to_arrow_schema(schema)
    return df.mapInArrow(lambda batches: _batches(work(_rows(batches)), arrow), schema)


def _parse_stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        first = next(group)
        letters = first[4] + "".join(row[4] for row in group)
        initials, cells = letters.translate(_INITIALS), chart(letters)
        costs, audits = zip(*(cell or (None, None) for cell in cells), strict=True)
        yield conversation, *first[1:4], _illegal(initials), initials[0] + initials[-1], list(costs), list(audits)


def _join_stretches(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        illegal, last, spans = 0, "", []
        for *_, inside, ends, costs, audits in group:
            illegal += inside + (_illegal(last + ends[0]) if last else 0)
            last = ends[1]
            spans.append(tuple(None if c is None else (c, a) for c, a in zip(costs, audits, strict=True)))
        yield conversation, illegal, *cheapest(_combined(spans))


def _ordered(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c), F.lit(" ")) for c in (role_col, text_col))
    return turns.select(
        F.col(id_col).alias("conversation"),
        F.col(turn_col).alias("turn"),
        role.alias("role"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        text.alias("text"),
    )


def parse_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Faults and cheapest repair of every conversation.

    Turns count in the order of their number, nulls first and ties by role and a
    hash of the text; a null role or text is one space. Returns a row for each
    conversation: ``conversation``, ``gaps`` (numbers missing between the first and the
    last), the number of turns that are ``blank``, ``duplicate`` (role and text of an
    earlier turn) or ``truncated`` (no full stop, exclamation or question mark at the
    end), each turn counted for its first fault only, ``illegal`` (neighbours whose roles may not follow each
    other), and the ``cost`` and ``audit`` of the repair. Blank and duplicate turns are always deleted.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)
    last = F.right(F.rtrim("text", F.lit(SPACE)), F.lit(1))
    rows = rows.select("conversation", *_ORDER, last.alias("last"))
    copies = F.row_number().over(Window.partitionBy("conversation", "role", "digest").orderBy("turn"))
    fault = F.when(F.col("last") == "", "blank").when(copies > 1, "duplicate").when(~F.col("last").isin(*".!?"), "truncated")
    initial = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("x")
    letter = (
        F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, "suax", "0123"))
        .when(F.col("fault") == "truncated", F.upper(initial))
        .otherwise(initial)
    )
    rows = rows.withColumn("fault", fault).select("conversation", *_ORDER, letter.alias("letter"), "fault")
    rows = stored(rows, "conversation-letters")
    counts = rows.groupBy("conversation").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("long").alias("gaps"),
        *(F.count_if(F.col("fault") == kind).alias(kind) for kind in ("blank", "duplicate", "truncated")),
    )
    order = ["conversation", *_ORDER]
    kind = rows.schema["turn"].dataType.simpleString()
    stretches = _map(
        rows.drop("fault").repartitionByRange(*order).sortWithinPartitions(*order),
        _parse_stretches,
        f"turn {kind}, role string, digest binary, inside long, ends string, costs array<long>, audits array<string>",
    )
    repairs = _map(
        stretches.repartition("conversation").sortWithinPartitions(*order),
        _join_stretches,
        "illegal long, cost long, audit string",
    )
    same = counts["conversation"].eqNullSafe(repairs["conversation"])
    return counts.join(repairs, same).drop(repairs["conversation"])


def _apply(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Edited turns of conversations. A conversation's audit comes first, then its turns in order."""
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        audit = next(group)[1]
        place, at = 0, 0
        # Only a repair that begins with a system turn has an odd number of turns.
        odd = (len(audit) - audit.count(DELETE)) % 2
        for _, _, role, text in chain(group, [(None,) * 4]):
            while audit[at : at + 1] == INSERT:
                yield conversation, place, REPLIES[(place - odd) % 2], "", INSERT
                place, at = place + 1, at + 1
            edit = audit[at : at + 1]
            if edit and edit != DELETE:
                yield conversation, place, role if edit == KEEP else REPLIES[(place - odd) % 2], text, edit
                place += 1
            at += 1


def repaired_turns(
    turns: DataFrame,
    parsed: DataFrame,
    id_col: str = "conv_id",
    turn_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> DataFrame:
    """The turns of the repaired conversations: ``conversation``, ``place`` (from 0), ``role``, ``text`` and ``edit``.

    ``parsed`` is the result of :func:`parse_conversations` for the same turns.
    Rows come in order within their partition, and a conversation lies in one.
    Its turns are read one after the other, never held together.
    """
    rows = _ordered(turns, id_col, turn_col, role_col, text_col)
    rows = parsed.select("conversation", "audit").unionByName(rows, allowMissingColumns=True)
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", F.col("audit").isNull(), *_ORDER)
    return _map(rows.select("conversation", "audit", "role", "text"), _apply, "place long, role string, text string, edit string")


def _hash(rows: Iterator[tuple]) -> Iterator[tuple]:
    for conversation, group in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for number, (_, role, text) in enumerate(group):
            digest.update((f"\n{role}:{text}" if number else f"{role}:{text}").encode())
        yield conversation, digest.hexdigest()


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The report of :func:`parse_conversations` with ``repaired_sha256``, the hash of the repaired text.

    That text has a line ``role:text`` for each turn of :func:`repaired_turns`. It is
    empty where every turn had to go.
    """
    names = (id_col, turn_col, role_col, text_col)
    parsed = stored(parse_conversations(turns, *names), "conversation-repairs")
    hashes = _map(repaired_turns(turns, parsed, *names).select("conversation", "role", "text"), _hash, "hash string")
    hashes = hashes.withColumnRenamed("conversation", "hashed")
    joined = parsed.join(hashes, F.col("conversation").eqNullSafe(F.col("hashed")), "left")
    return joined.select(
        *parsed.columns, F.coalesce("hash", F.sha2(F.lit(""), 256)).alias("repaired_sha256")
    )
